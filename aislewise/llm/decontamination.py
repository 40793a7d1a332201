"""Detect benchmark contamination in documents, including copies with different numbers, names or units.

Documents and benchmark items are normalized to templates: lowercase words with a typed placeholder (slot) for
each number, name and unit. Sliding windows (n-grams) over the templates are joined on their hash. The aligned
windows in a document then map each of the item's slots to a value. A true copy substitutes consistently: if
the item has "Tom" three times, the copy has "Ana" three times. Only built-in Spark expressions are used.

A common phrase may occur in thousands of items and much of the corpus, so it never generates candidate pairs
on its own. It is only looked up for document-item pairs that already match on a more selective window.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.documents import (
    document_key,
    select_id_and_text,
    text_or_empty,
    nest_row_with_keys,
)
from aislewise.sources.scratch import materialize

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
billion""".split()

# Units of length, mass, volume, time and currency: nouns with regular plurals, then short and irregular forms.
UNIT_NOUNS = """millimeter centimeter meter kilometer metre kilometre yard mile gram kilogram ounce pound ton liter
litre cup gallon second minute hour day week month year cent dollar euro degree""".split()
UNIT_FORMS = "mm cm m km ft mph foot feet inch inches mg g kg oz lb lbs ml percent % ° $ € £ ¥".split()

_WORD_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|[%°$€£¥]"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a benchmark item.

    ``window`` consecutive words must match. A window with fewer than ``min_literals`` non-placeholder words must
    also match on its slot values, since its template alone would match any list of names or numbers. Alignments
    with consistent slots must cover ``min_words`` words of the item, or the whole item if it is shorter. Up to
    ``broadcast_windows`` 8-byte benchmark hashes are broadcast; larger benchmarks use a shuffle join.
    """

    window: int = 8
    min_literals: int = 3
    min_words: int = 13
    min_consistency: float = 0.8
    broadcast_windows: int = 5_000_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and matching item of ``benchmark`` (``item_id``, ``text``).

    The output columns are ``document`` (the document key), ``item_id``, ``matched_words`` and ``changed_slots``
    (0 for a verbatim copy). Punctuation and whitespace are ignored, and all-lowercase or all-uppercase copies also
    match. Items shorter than one window, including null and empty ones, are never reported, since they could match
    by chance. Duplicate rows on either side count once. Items without an ID are reported with a null ``item_id``.
    """
    items = _build_benchmark_windows(benchmark, config)
    hashes = items.select("hash")
    hash_lookup = (
        F.broadcast(hashes) if items.count() <= config.broadcast_windows else hashes
    )
    windows = _explode_windows(
        select_id_and_text(docs).select(document_key(), "text"), config
    )
    hits = materialize(windows.drop("template").join(hash_lookup, "hash", "semi"))

    word_pairs = F.posexplode(F.arrays_zip("item_words", "words", "slots")).alias(
        "step", "pair"
    )
    aligned_word = F.struct(
        (F.col("item_start") + F.col("step")).alias("place"),
        F.when(F.col("pair.slots"), F.lower("pair.item_words")).alias("asked"),
        F.when(F.col("pair.slots"), F.lower("pair.words")).alias("given"),
    )
    # Windows with the same document-to-item offset form one alignment, whose size is bounded by the item length.
    group_keys = ["document", "item_id", "item", "needed"]
    alignments = (
        _beside_items(hits, items)
        .select("*", word_pairs)
        .groupBy(*group_keys, F.col("start") - F.col("item_start"))
        .agg(F.collect_set(aligned_word).alias("aligned"))
    )
    return (
        alignments.filter(_slot_consistency(F.col("aligned")) >= config.min_consistency)
        .select(*group_keys, F.inline("aligned"))
        .groupBy(*group_keys)
        .agg(
            F.size(F.collect_set("place")).alias("matched_words"),
            F.size(
                F.collect_set(F.when(F.col("asked") != F.col("given"), F.col("place")))
            ).alias("changed_slots"),
        )
        .filter(F.col("matched_words") >= F.col("needed"))
        .drop("item", "needed")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and the sorted ``item_ids`` it matches.

    ``matched_words`` and ``changed_slots`` are summed over the matched items. Null or empty text is never flagged,
    and an empty benchmark flags nothing. Text is not truncated and other columns are not read. Every row gets a
    result, including duplicates and rows with a null ID. Empty input returns no rows.
    """
    metrics = ["matched_words", "changed_slots"]
    leaks_by_doc = find_leaks(docs, benchmark, config).groupBy("document")
    summary = leaks_by_doc.agg(
        F.sort_array(F.collect_set("item_id")).alias("ids"),
        *(F.sum(c).alias(c) for c in metrics),
    )
    return (
        docs.select(document_key())
        .join(materialize(summary), "document", "left")
        .select(
            "document.doc_id",
            F.col("ids").isNotNull().alias("contaminated"),
            F.coalesce("ids", F.array()).alias("item_ids"),
            *(F.coalesce(name, F.lit(0)).alias(name) for name in metrics),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that match any benchmark item, preserving all columns."""
    leaks = materialize(find_leaks(docs, benchmark, config).select("document"))
    return (
        nest_row_with_keys(docs, document_key())
        .join(leaks, "document", "anti")
        .select("row.*")
    )


def to_template(words: Column) -> Column:
    """Lowercase the words, replacing numbers, units and names (mixed-case words) with placeholders."""
    units = [*UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS), *UNIT_FORMS]

    def normalize_word(word: Column, lowered: Column) -> Column:
        return (
            F.when(word.between("0", ":") | lowered.isin(NUMBER_WORDS), NUMBER)
            .when(lowered.isin(units), UNIT)
            .when((word != lowered) & (word != F.upper(word)), NAME)
            .otherwise(lowered)
        )

    return F.zip_with(
        words, F.transform(words, lambda word: F.lower(word)), normalize_word
    )


def _explode_windows(rows: DataFrame, config: MatchConfig) -> DataFrame:
    """Explode ``text`` into one row per sliding window.

    ``text`` is replaced by ``start``, ``hash``, ``words``, ``template`` and ``length`` (the full text's word count).
    """
    passthrough_cols = [name for name in rows.columns if name != "text"]
    start = F.col("start")
    template = F.col("template")
    window_size = config.window
    normalized, raw = (
        [F.get(column, start + i) for i in range(window_size)]
        for column in ("template", "words")
    )
    literal_count = sum((~word.startswith("<")).cast("int") for word in normalized)
    template_hash = F.when(
        literal_count >= config.min_literals, F.xxhash64(*normalized)
    )
    return (
        rows.select(
            *passthrough_cols,
            F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0).alias("words"),
        )
        .withColumn("template", to_template(F.col("words")))
        # posexplode_outer stops Spark from adding an empty-array filter, which would tokenize the text twice.
        .select("*", F.posexplode_outer("words").alias("start", "first_word"))
        .filter(start + window_size <= F.size(template))
        .select(
            *passthrough_cols,
            start,
            template_hash.otherwise(F.xxhash64(*map(F.lower, raw))).alias("hash"),
            F.slice("words", start + 1, window_size).alias("words"),
            F.slice(template, start + 1, window_size).alias("template"),
            F.size(template).alias("length"),
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    # Names can't be detected in all-lowercase or all-uppercase copies, so also index each item in lowercase.
    variants = F.explode(F.array(text_or_empty(), F.lower(text_or_empty()))).alias(
        "text"
    )
    windows = _explode_windows(
        benchmark.select("item_id", F.xxhash64("text").alias("item"), variants), config
    )
    item_windows = windows.select(
        "item_id",
        "item",
        "hash",
        F.col("start").alias("item_start"),
        F.transform("words", lambda word: F.lower(word)).alias("item_words"),
        F.transform("template", lambda word: word.isin(NUMBER, NAME, UNIT)).alias(
            "slots"
        ),
        F.least("length", F.lit(config.min_words)).alias("needed"),
    )
    return materialize(
        _flag_common_windows(materialize(item_windows.distinct()), config.window)
    )


def _flag_common_windows(windows: DataFrame, window_size: int) -> DataFrame:
    """Flag each item's most widely shared windows in the ``stock`` column.

    Flagged windows cover fewer words than a match requires, so every leak has at least one unflagged window.
    """
    item_keys = ["item", "needed"]
    window_freqs = windows.join(
        windows.groupBy("hash").agg(F.count_distinct("item").alias("spread")), "hash"
    )
    positions = F.explode(
        F.sequence("item_start", F.col("item_start") + window_size - 1)
    ).alias("place")
    word_freqs = (
        window_freqs.select(*item_keys, "spread", positions)
        .groupBy(*item_keys, "place")
        .agg(F.max("spread").alias("spread"))
    )
    freqs_desc = F.sort_array(F.collect_list("spread"), asc=False)
    thresholds = word_freqs.groupBy(*item_keys).agg(
        F.get(freqs_desc, F.col("needed") - 1).alias("bar")
    )
    return (
        window_freqs.join(thresholds, item_keys)
        .withColumn("stock", F.col("spread") > F.col("bar"))
        .drop("spread", "bar")
    )


def _beside_items(hits: DataFrame, items: DataFrame) -> DataFrame:
    """Join hits to their matching benchmark windows for every candidate document-item pair."""
    rare_hits = hits.join(items.filter(~F.col("stock")), "hash")
    candidates = rare_hits.select("document", "item", "needed").distinct()
    return rare_hits.unionByName(
        candidates.join(items.filter("stock"), ["item", "needed"]).join(
            hits, ["document", "hash"]
        )
    )


def _slot_consistency(aligned: Column) -> Column:
    """Return 1 if item and document slot values map one-to-one, and a lower score for each extra pairing."""
    slots = F.filter(aligned, lambda word: word["asked"].isNotNull())
    item_value_count, doc_value_count = (
        F.size(F.array_distinct(slots[field])) for field in ("asked", "given")
    )
    pair_count = F.size(
        F.array_distinct(F.transform(slots, lambda word: word.dropFields("place")))
    )
    return F.coalesce(
        F.try_divide(F.least(item_value_count, doc_value_count), pair_count), F.lit(1.0)
    )

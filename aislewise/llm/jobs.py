"""Jobs that run each operator with production settings on a folder of ``<name>.parquet`` corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.decontamination import flag_contaminated
from aislewise.llm.line_dedup import remove_boilerplate
from aislewise.llm.near_dedup import cluster_near_duplicates
from aislewise.llm.packing import pack_pieces, split_documents
from aislewise.llm.quality_model import fit_quality_model
from aislewise.llm.repetition import measure_repetition
from aislewise.llm.secret_scan import BASE_RULES, find_secrets
from aislewise.llm.suffix_dedup import remove_repeats
from aislewise.llm.token_counts import count_tokens
from aislewise.llm.warc import read_warc, resolve_revisits, write_warc
from aislewise.sources.scratch import create_scratch_folder

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}

# Files in ``$TOKENIZER_DIR``.
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"

TOKEN_LIMIT = 1_024


def read_corpus(
    spark: SparkSession, source: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{source}/{table_name}.parquet"
    )


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines shared by ten or more sources, returning each document's text and removed line count."""
    return remove_boilerplate(read_corpus(spark, source)).select(
        "row.doc_id", "text", "n_removed"
    )


def suffix_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Measure each document's spans of 50 or more bytes that duplicate an earlier document, and hash the rest."""
    return remove_repeats(read_corpus(spark, source)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_scan(spark: SparkSession, source: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the pattern-only matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_corpus(spark, source)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_decontamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names or units."""
    return flag_contaminated(
        read_corpus(spark, source), read_corpus(spark, source, "benchmark")
    )


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's repetition metrics and whether it passes the quality rules."""
    return measure_repetition(read_corpus(spark, source))


def warc_round_trip(
    spark: SparkSession, source: str, *, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, in a scratch folder by default, then read them back and summarize each record."""
    folder = folder or str(create_scratch_folder(spark) / "archives")
    write_warc(read_corpus(spark, source, "pages"), folder)
    records = read_warc(spark, folder).withColumns(
        {
            "payload_bytes": F.length("payload").cast("long"),
            "payload_digest": F.sha2("payload", 256),
        }
    )
    resolved = resolve_revisits(
        records.drop("payload", "file", "url"), "payload_bytes", "payload_digest"
    )
    return resolved.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "status",
    )


def quality_classifier(spark: SparkSession, source: str) -> DataFrame:
    """Train a quality model with a third of the labels held out, then score every document."""
    docs = read_corpus(spark, source)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = (
        read_corpus(spark, source, "labels")
        .filter(~is_held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    model = fit_quality_model(docs, labels, metadata=[F.floor(F.log2("n_chars"))])
    predicted = (F.col("score") >= 0.5).cast("int")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def best_fit_packing(spark: SparkSession, source: str) -> DataFrame:
    """Pack documents into sequences of 2,048 tokens and return the position of each piece."""
    return packing_layout(read_corpus(spark, source))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Split and pack documents, replacing each piece's token ids with a checksum."""
    pieces = split_documents(docs, PACKING_TOKENIZER)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def minhash_near_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_corpus(spark, source))


def token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than 1,024 tokens."""
    counts = count_tokens(read_corpus(spark, source), COUNTING_TOKENIZER)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)

"""Remove boilerplate lines that are shared by many distinct sites.

Distinct site count is a better signal than line frequency, since one large site can repeat any line.
Each line's sites are tracked in a HyperLogLog sketch, and sketches merge during aggregation, so even a hot
line costs only one small sketch per task. Only lines whose estimate is close to the threshold are counted exactly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.documents import document_key, nest_row_with_keys
from aislewise.sources.scratch import materialize

MIN_SITES = 10

# Estimates within this many standard errors of the threshold are verified with an exact count.
_STANDARD_ERROR_MARGIN = 6


def find_boilerplate_lines(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: Column | str = "source",
    sketch_bits: int = 12,
) -> DataFrame:
    """Return lines found on at least ``min_sites`` sites: ``line`` (a hash), ``n_sites``, ``exact``, ``first_doc_id``.

    ``n_sites`` is estimated from ``2 ** sketch_bits`` registers unless ``exact`` is true. Lines are split on
    ``\\n`` and trimmed before comparison. Blank lines are never boilerplate, and null sites are not counted.
    """
    return _find_cross_site_lines(
        _explode_line_hashes(docs, site_col), min_sites, sketch_bits
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: Column | str = "source",
    sketch_bits: int = 12,
    keep_first: bool = False,
) -> DataFrame:
    """Remove the lines found by ``find_boilerplate_lines``, returning ``row``, the cleaned ``text`` and ``n_removed``.

    With ``keep_first``, each line is kept in the document with the smallest id that contains it, so one copy of
    a widely syndicated article is retained. A document with a null id is never the first. A text without boilerplate
    is returned unchanged, even if null; one with every line removed becomes empty. Duplicate rows do not increase
    site counts and are cleaned identically. Texts are processed in full, all input columns are preserved in the
    struct ``row`` regardless of their names, and empty input returns no rows.
    """
    lines = _explode_line_hashes(docs, site_col)
    matches = lines.join(
        materialize(_find_cross_site_lines(lines, min_sites, sketch_bits)), "line"
    )
    if keep_first:
        matches = matches.filter(
            F.coalesce(F.col("document.doc_id") != F.col("first_doc_id"), F.lit(True))
        )
    removals = materialize(
        matches.groupBy("document").agg(F.collect_set("number").alias("removed"))
    )
    return (
        nest_row_with_keys(docs, document_key())
        .join(removals, "document", "left")
        .withColumn(
            "lines", F.when(F.col("removed").isNotNull(), F.split("row.text", "\n"))
        )
        .select(
            "row",
            F.coalesce(
                _remove_lines(F.col("lines"), F.col("removed")), "row.text"
            ).alias("text"),
            F.coalesce(F.array_size("removed"), F.lit(0))
            .cast("long")
            .alias("n_removed"),
        )
    )


def drop_boilerplate(
    docs: DataFrame, min_sites: int = MIN_SITES, site_col: Column | str = "source"
) -> DataFrame:
    """Remove each boilerplate line from all but the first document containing it, and update ``n_chars`` if present.

    Documents left blank by the removal are dropped. Unaffected documents are kept as is, even if null or blank.
    """
    cleaned = remove_boilerplate(docs, min_sites, site_col, keep_first=True)
    is_changed = F.col("n_removed") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars")),
        )
    return (
        cleaned.filter(~is_changed | F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def _remove_lines(lines: Column, removed_indices: Column) -> Column:
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
    )
    return F.array_join(
        F.transform(retained_indices, lambda index: F.get(lines, index)), "\n"
    )


def _explode_line_hashes(docs: DataFrame, site_col: Column | str) -> DataFrame:
    """Return one row per non-blank line, with its document key, site hash, line number and line hash."""
    site_col = F.col(site_col) if isinstance(site_col, str) else site_col
    keyed_docs = docs.select(
        document_key(),
        F.when(site_col.isNotNull(), F.xxhash64(site_col)).alias("site"),
        "text",
    )
    lines = keyed_docs.select(
        "document", "site", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(" \t\v\f\r")))
    return materialize(
        trimmed.filter(F.col("line") != "").withColumn("line", F.xxhash64("line"))
    )


def _find_cross_site_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    margin = math.ceil(
        min_sites * _STANDARD_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits)
    )
    approx_counts = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("n_sites"),
        F.min("document.doc_id").alias("first_doc_id"),
    )
    candidates = materialize(
        approx_counts.filter(F.col("n_sites") >= min_sites - margin)
    )
    is_above_margin = F.col("n_sites") > min_sites + margin

    # Materialize before grouping so that Spark can split skewed join partitions for hot lines.
    borderline_lines = materialize(
        lines.join(candidates.filter(~is_above_margin), "line", "semi")
    )
    exact_counts = borderline_lines.groupBy("line").agg(
        F.count_distinct("site").alias("n_sites"),
        F.min("document.doc_id").alias("first_doc_id"),
    )
    confirmed = exact_counts.filter(F.col("n_sites") >= min_sites).withColumn(
        "exact", F.lit(True)
    )
    return (
        candidates.filter(is_above_margin)
        .withColumn("exact", F.lit(False))
        .unionByName(confirmed)
    )

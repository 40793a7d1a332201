"""Tests for repetition coverage, checked against a pure-Python reference implementation."""

import re
from collections import Counter

from aislewise.llm import jobs
from aislewise.llm.repetition import (
    NGRAM_COVERAGE_LIMITS,
    drop_repetitive,
    measure_repetition,
)
from tests.llm.corpus import (
    collect_multiset,
    prose,
    read_sample_rows,
    table,
    with_edge_case_rows,
)
from tests.support import sample_tables_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_repetition_stats(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines = (text or "").split("\n")
    num_chars = sum(map(len, words))

    def find_repeated_ngram_words(n: int) -> list[str]:
        ngrams = list(zip(*(words[offset:] for offset in range(n))))
        counts = Counter(ngrams)
        return [
            words[index]
            for index in {
                start + k
                for start, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for k in range(n)
            }
        ]

    duplicate_lines = [
        line
        for index, line in enumerate(lines)
        if WORD.search(line) and lines.index(line) < index
    ]
    line_coverage = sum(map(len, WORD.findall(" ".join(duplicate_lines)))) / max(
        num_chars, 1
    )
    ngram_coverage = {
        n: sum(map(len, find_repeated_ngram_words(n))) / max(num_chars, 1)
        for n in NGRAM_COVERAGE_LIMITS
    }
    base_failed = len(words) < 20 or 100 * len(find_repeated_ngram_words(8)) > 30 * len(
        words
    )
    is_kept = (
        not base_failed
        and line_coverage <= 0.2
        and all(ngram_coverage[n] <= NGRAM_COVERAGE_LIMITS[n] for n in ngram_coverage)
    )
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        num_chars,
        num_symbols,
        len(duplicate_lines),
        len(find_repeated_ngram_words(8)),
        base_failed,
        is_kept,
        line_coverage,
        *ngram_coverage.values(),
    )


def test_repetition_metrics_match_reference(spark, draw):
    fragments = [
        "a",
        "a",
        "b",
        "é#",
        "<😀>",
        "longer-than-eight-bytes",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x1c",
        " ",
    ]
    texts = [
        "".join(draw.choices(fragments, k=draw.randrange(400))) for _ in range(150)
    ]
    texts += [" ".join(draw.choices("ab", k=size)) for size in range(60)] + [
        "w " * 400_000,
        prose(draw, 30_000),
    ]
    rows = with_edge_case_rows(texts) + read_sample_rows("sf0.001")
    assert collect_multiset(measure_repetition(table(spark, rows))) == Counter(
        (i, *reference_repetition_stats(text)) for i, text in rows
    )


def test_repetition_is_not_counted_across_documents(spark, draw):
    text = prose(draw, 25)
    assert collect_multiset(
        measure_repetition(table(spark, [(1, text)] * 40)), "n_repeat_words", "kept"
    ) == {(0, True): 40}


def test_base_rule_thresholds_are_inclusive(spark, draw):
    passage = prose(draw, 15)
    texts = [
        prose(draw, 19),
        prose(draw, 20),
        *(f"{passage} {prose(draw, gap)} {passage}" for gap in (69, 70)),
    ]
    base_failed_by_id = dict(
        measure_repetition(table(spark, enumerate(texts)))
        .select("doc_id", "base_failed")
        .collect()
    )
    assert base_failed_by_id == {0: True, 1: False, 2: True, 3: False}


def test_coverage_rejects_short_repeats_missed_by_base_rules(spark, draw):
    phrase, line = prose(draw, 5), prose(draw, 2)
    texts = [
        " ".join(f"{phrase} {prose(draw, 3)}" for _ in range(9)),
        "\n".join(f"{line}\n{prose(draw, 3)}" for _ in range(9)),
        prose(draw, 50),
    ]
    docs_df = table(spark, enumerate(texts))
    assert collect_multiset(measure_repetition(docs_df), "base_failed") == {(False,): 3}
    assert collect_multiset(drop_repetitive(docs_df)) == collect_multiset(
        docs_df.filter("doc_id = 2")
    )


def test_job_keeps_nearly_all_high_quality_documents_passing_base_rules(spark):
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_sample_rows("sf0.1", "labels", "doc_id", "quality")
        if quality
    }
    base_passed_df = jobs.quality_rules(spark, sample_tables_path("sf0.1")).filter(
        "NOT base_failed"
    )
    kept_flags = [
        row.kept
        for row in base_passed_df.select("doc_id", "kept").collect()
        if row.doc_id in high_quality_ids
    ]
    assert sum(kept_flags) >= 0.998 * len(kept_flags) > 0

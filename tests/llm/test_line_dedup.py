"""Tests for boilerplate removal, checked against exact distinct site counts."""

from collections import Counter, defaultdict

from aislewise.llm import jobs, plain_sql
from aislewise.llm.line_dedup import (
    find_boilerplate_lines,
    drop_boilerplate,
    remove_boilerplate,
)
from tests.llm.corpus import (
    assert_job_matches_sql,
    collect_multiset,
    prose,
    table,
    with_edge_case_rows,
)
from tests.support import sample_tables_path

WHITESPACE_CHARS = " \t\v\f\r"


def test_remove_boilerplate_matches_exact_site_counts(spark, draw):
    line_pool = [prose(draw, 3) for _ in range(120)] + ["", " "]

    def make_text() -> str:
        lines = draw.choices(line_pool, range(len(line_pool)), k=draw.randrange(1, 9))
        return "\n".join(line + draw.choice(["", "", "\r", " "]) for line in lines)

    text_rows = with_edge_case_rows(
        [*(make_text() for _ in range(200)), "\n".join(line_pool * 200)]
    )
    rows = [
        (i, text, "en", draw.choice(["hot", None, f"s{draw.randrange(12)}"]))
        for i, text in [*text_rows, (5, make_text())]
    ]
    sites_by_line = defaultdict(set)
    for _, body, _, site in rows:
        for line in (body or "").split("\n"):
            sites_by_line[line.strip(WHITESPACE_CHARS)] |= {site} - {None}
    sites_by_line[""].clear()

    expected = Counter()
    for doc_id, body, *_ in rows:
        lines = (body or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(WHITESPACE_CHARS)]) < 5
        ]
        expected[
            doc_id, body and "\n".join(kept_lines), len(lines) - len(kept_lines)
        ] += 1
    assert (
        collect_multiset(
            remove_boilerplate(table(spark, rows), min_sites=5),
            "row.doc_id",
            "text",
            "n_removed",
        )
        == expected
    )


def test_threshold_is_exact_with_low_precision_sketch(spark):
    site_counts = [10, *range(190, 211), 900]
    rows = [
        (
            site,
            "\n".join(f"on {n}" for n in site_counts if site < n),
            "en",
            f"site{site}",
        )
        for site in range(900)
    ]
    actual = (
        find_boilerplate_lines(table(spark, rows), min_sites=200, sketch_bits=7)
        .select("n_sites", "exact")
        .collect()
    )
    assert sorted(count for count, is_exact in actual if is_exact) == list(
        range(200, 211)
    )
    assert [600 < count < 1_200 for count, is_exact in actual if not is_exact] == [True]


def test_line_repeated_within_one_site_is_not_boilerplate(spark):
    assert find_boilerplate_lines(
        table(spark, [(n, "menu", "en", "hot") for n in range(500)]), min_sites=2
    ).isEmpty()


def test_keeps_one_copy_of_duplicated_text_and_drops_emptied_documents(spark):
    rows = [
        (2, "news\nmenu", "en", "a", 9),
        (1, "news", "en", "b", 4),
        (3, "menu\n\nown", None, "c", 9),
    ]
    rows += [
        (4, "news\n ", "en", "d", 6),
        (None, "news\nmore", "en", "e", None),
        (5, None, None, None, 7),
    ]
    docs_df = table(spark, rows)
    clean_df = drop_boilerplate(docs_df, min_sites=2)
    assert clean_df.dtypes == docs_df.dtypes
    assert set(collect_multiset(clean_df, "doc_id", "text", "n_chars", "row")) == {
        (*row, "extra")
        for row in [
            (1, "news", 4),
            (2, "menu", 4),
            (3, "\nown", 4),
            (None, "more", 4),
            (5, None, 7),
        ]
    }


def test_job_matches_reference_sql(spark):
    assert_job_matches_sql(
        spark,
        jobs.line_dedup,
        sample_tables_path("sf0.1"),
        plain_sql.TEXTS_WITHOUT_BOILERPLATE_SQL,
    )

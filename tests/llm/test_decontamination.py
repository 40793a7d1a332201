"""Tests for benchmark decontamination. The questions defined here are synthetic."""

import pytest

from aislewise.llm import decontamination, jobs
from aislewise.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.corpus import (
    collect_multiset,
    prose,
    read_sample_rows,
    table,
    with_edge_case_rows,
)
from tests.support import NO_BROADCAST, sample_tables_path, settings

format_question = (
    "{} walks {} {} to the market and {} walks {} {} to the mill. Later {} tells {} about the road, "
    "and {} wonders how much further {} had to go than {} did."
).format
BENCHMARK_ITEM = format_question(
    "Tom", 5, "miles", "Sara", 3, "miles", "Tom", "Sara", "Sara", "Tom", "Sara"
)
REWORDED = format_question(
    "Émile", "12.5", "km", "Ana", "seven", "km", "Émile", "Ana", "Ana", "Émile", "Ana"
)
SCRAMBLED = format_question(
    "Ann", 1, "km", "Bob", 2, "feet", "Cy", "Dan", "Eve", "Flo", "Gus"
)


@pytest.mark.parametrize(
    ("matching", "conditions"),
    [(MatchConfig(), {}), (MatchConfig(broadcast_windows=0), NO_BROADCAST)],
)
def test_flags_items_only_when_slot_substitutions_are_consistent(
    spark, draw, matching, conditions
):
    cases = {
        BENCHMARK_ITEM: (True, 0),
        f"{prose(draw, 30_000)} {REWORDED} {prose(draw, 9)}": (True, 11),
        f"{REWORDED}\n{BENCHMARK_ITEM}": (True, 11),
        BENCHMARK_ITEM.upper().replace(" ", " ,\n "): (True, 0),
        BENCHMARK_ITEM.lower(): (True, 0),
        BENCHMARK_ITEM.title(): (True, 0),
        " ".join(BENCHMARK_ITEM.split()[-13:]): (True, 0),
        " ".join(BENCHMARK_ITEM.split()[-12:]): (False, 0),
        SCRAMBLED: (False, 0),
        " ".join(reversed(BENCHMARK_ITEM.split())): (False, 0),
        "1." * 50_000 + " 9 8 7 6 5 4 3 2 1 0 too short": (False, 0),
    }
    rows = with_edge_case_rows(cases)
    items = [
        (7, BENCHMARK_ITEM),
        (7, BENCHMARK_ITEM),
        (8, None),
        (9, ""),
        (10, "too short"),
        (11, "1 2 3 4 5 6 7 8 9"),
    ]
    with settings(spark, conditions):
        flagged_df = flag_contaminated(
            table(spark, rows), table(spark, items, "benchmark"), matching
        )
        actual = collect_multiset(
            flagged_df, "doc_id", "contaminated", "changed_slots", "item_ids"
        )
    expected = [(doc_id, *cases.get(text, (False, 0))) for doc_id, text in rows]
    assert sorted(actual.elements(), key=repr) == sorted(
        [(*row, (7,) if row[1] else ()) for row in expected], key=repr
    )


def test_items_of_mostly_names_and_numbers_match_by_value(spark, draw):
    heading, other_heading = (prose(draw, 15).title() for _ in range(2))
    sum_question, other_sum_question = (
        f"add {' + '.join(map(str, draw.sample(range(999), 14)))}" for _ in range(2)
    )
    texts = [
        f"{prose(draw, 9)} {text} {prose(draw, 9)}"
        for text in (heading, sum_question, other_heading, other_sum_question)
    ]
    flagged_df = flag_contaminated(
        table(spark, enumerate(texts)),
        table(spark, [(7, heading), (8, sum_question)], "benchmark"),
    )
    actual = collect_multiset(flagged_df, "doc_id", "item_ids", "matched_words")
    assert set(actual) == {(0, (7,), 15), (1, (8,), 15), (2, (), 0), (3, (), 0)}


def test_common_phrase_creates_no_candidate_pairs_but_counts_towards_match(
    spark, draw, monkeypatch
):
    phrase = prose(draw, 12)
    endings = [prose(draw, 10) for _ in range(200)]
    texts = [
        f"{phrase} {endings[0].split()[0]}",
        *(f"{phrase} {prose(draw, 20)} {phrase}" for _ in range(300)),
    ]
    benchmark_df = table(
        spark,
        [(n, f"{phrase} {ending}") for n, ending in enumerate(endings)],
        "benchmark",
    )
    original_join = decontamination._beside_items
    joined_dfs = []

    def join_spy(*args):
        joined_dfs.append(original_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(decontamination, "_beside_items", join_spy)
    leaks_df = decontamination.find_leaks(table(spark, enumerate(texts)), benchmark_df)
    assert collect_multiset(
        leaks_df, "document.doc_id", "item_id", "matched_words"
    ) == {(0, 0, 13): 1}
    assert collect_multiset(joined_dfs[0], "document.doc_id", "item_id") == {(0, 0): 6}


def test_drop_contaminated_distinguishes_rows_with_same_id(spark, draw):
    docs_df = table(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, prose(draw, 30)),
            (None, REWORDED),
            (None, None),
            (2, ""),
            (2, ""),
        ],
    )
    clean_df = drop_contaminated(
        docs_df, table(spark, [(None, BENCHMARK_ITEM)], "benchmark")
    )
    assert collect_multiset(clean_df) == collect_multiset(
        docs_df.filter("text IS NULL OR text NOT LIKE '% walks %'")
    )


def test_job_flags_exactly_the_sample_documents_containing_benchmark_items(spark):
    items = read_sample_rows("sf0.01", "benchmark", "item_id", "text")
    expected = {
        (doc_id, tuple(item_id for item_id, item in items if item in text))
        for doc_id, text in read_sample_rows("sf0.01")
    }
    assert (
        set(
            collect_multiset(
                jobs.benchmark_decontamination(spark, sample_tables_path("sf0.01")),
                "doc_id",
                "item_ids",
            )
        )
        == expected
    )

"""Test column expressions against their Python equivalents. The malformed inputs are synthetic."""

import csv
import io
import json
import re
import sys
import uuid
from datetime import UTC, date, datetime

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aislewise.clock import SNAPSHOT_TIME, days_before, midnight_before
from aislewise.functions import csv_fields, strict_json, text, times
from aislewise.functions.scoring import DEFAULT_SCORING, ScoringConfig
from aislewise.schemas import DATE, DOUBLE, INT, STRING_ARRAY, TIMESTAMP
from tests.support import ago, event, make_df, collect_sorted_rows, settings

few_large_examples = hypothesis_settings(
    max_examples=3, deadline=None, derandomize=True, database=None
)


def many(element_strategy):
    return st.lists(element_strategy, min_size=40, max_size=80)


def evaluate(spark, column_fn, values: list) -> list:
    df = spark.createDataFrame(pa.table({"value": values}))
    return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


def test_score_halves_every_48_hours_and_grows_for_future_events(spark):
    events_df = make_df(
        spark,
        "clickstream_events",
        event("1", event_type="add_to_cart"),
        event("2", event_type="search", event_time=ago(hours=48)),
        event("3", event_type="product_view", event_time=ago(hours=96)),
        event("4", event_type="purchase", event_time=ago(microseconds=-999_999)),
        event("5", event_type=None, event_time=ago(hours=-48)),
        event("6", event_time=None),
    )
    custom_scoring = ScoringConfig({"search": 8}, default_weight=0, half_life_hours=24)
    scores_df = events_df.select(
        "event_id",
        *(
            scoring.score(F.lit(SNAPSHOT_TIME))
            for scoring in (DEFAULT_SCORING, custom_scoring)
        ),
    )
    assert [row[1:] for row in collect_sorted_rows(scores_df)] == [
        (5, 0),
        (1.5, 2),
        (0.5, 0),
        (1, 0),
        (2, 0),
        (None, None),
    ]


def test_clock_helpers_use_utc_and_reject_naive_datetimes():
    assert midnight_before(
        datetime.fromisoformat("2024-02-01T01:00+09:00"), 7
    ) == datetime(2024, 1, 24, tzinfo=UTC)
    with pytest.raises(ValueError, match="time zone"):
        days_before(datetime(2024, 1, 31), 1)


def test_utc_date_and_iso_text_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2024, 11, 3, 6, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert evaluate(spark, times.utc_date, timestamps) == [
            date(2024, 11, 3),
            date(1969, 12, 31),
        ]
        assert evaluate(spark, times.iso_text, timestamps) == [
            "2024-11-03T06:30:00",
            "1969-12-31T23:59:59.000500",
        ]


def test_strip_space_matches_python_for_all_unicode_whitespace(spark):
    whitespace_chars = [
        character
        for character in map(chr, range(sys.maxunicode))
        if character.isspace()
    ]
    values = [
        f"{space}{space}a{space}b{space}"
        for space in [*whitespace_chars, "\u200b", "\ufeff"]
    ] + ["", " \n"]
    assert evaluate(spark, text.strip_space, values) == [
        value.strip() for value in values
    ]


def test_non_ascii_letters_delimit_tokens_even_if_they_lowercase_to_ascii(spark):
    assert evaluate(spark, text.tokens, ["Raw-DENIM 30° Kİm", "", None]) == [
        ["raw", "denim", "30", "m"],
        [],
        None,
    ]


@few_large_examples
@given(
    many(
        st.tuples(
            st.text("ab%_.\\([$😀", max_size=4), st.text("ab.\\([$\n😀", max_size=6)
        )
    )
)
def test_wildcard_to_regex_follows_sql_like_semantics(spark, pairs):
    def contains_pattern(pattern: str, value: str) -> bool:
        regex = "".join(
            {"%": ".*", "_": "."}.get(character, re.escape(character))
            for character in pattern
        )
        return re.search(regex, value, re.DOTALL) is not None

    actual = evaluate(
        spark,
        lambda pair: F.rlike(pair[1], text.wildcard_to_regex(pair[0])),
        [list(pair) for pair in pairs],
    )
    assert actual == [contains_pattern(*pair) for pair in pairs]


def test_wildcard_to_regex_avoids_catastrophic_backtracking(spark):
    assert evaluate(
        spark,
        lambda pattern: F.rlike(F.lit("a" * 300), text.wildcard_to_regex(pattern)),
        ["a%" * 40 + "b"],
    ) == [False]


def test_number_formatting_matches_python_rounding(spark):
    values = [cents / 100 for cents in range(-200, 10_001)] + [1234.25]
    assert evaluate(spark, lambda value: text.format_decimal(value, 1), values) == [
        f"{value:.1f}" for value in values
    ]
    assert evaluate(spark, text.dollars, [1234.5, -5.0, 0.004, -1e-12, None]) == [
        "$1,234.50",
        "$-5.00",
        *["$0"] * 3,
    ]


def test_stable_uuid_is_valid_deterministic_and_distinct_per_key(spark):
    keys = [["a", "bc"], ["ab", "c"], ["a", "bc"]]
    first_id, second_id, repeated_id = evaluate(
        spark, lambda key: text.stable_uuid(key[0], key[1]), keys
    )
    assert first_id == repeated_id != second_id
    assert str(uuid.UUID(first_id)) == first_id and uuid.UUID(first_id).version == 4


def test_parse_json_requires_exactly_one_well_formed_value(spark):
    valid = ["{}", "null", " [1] \n", '"x"', "-1.5e3", '{"a": 1, "a": 2}']
    invalid = [
        "",
        " ",
        "[1,]",
        "{'a': 1}",
        "NaN",
        "01",
        "1 2",
        "1]",
        "1}",
        "1,2",
        '1,"b":2',
        "{} x",
        '"a\tb"',
        None,
    ]
    is_parsed = evaluate(
        spark, lambda value: strict_json.parse_json(value).isNotNull(), valid + invalid
    )
    assert is_parsed == [True] * len(valid) + [False] * len(invalid)


def test_json_getters_do_not_coerce_types(spark):
    def extract_fields(value):
        parsed = strict_json.parse_json(value)
        string_col = strict_json.get_string(parsed, "$.a")
        number_col = strict_json.get_number(parsed, "$.a")
        return F.struct(string_col.alias("s"), number_col.alias("n"))

    documents = [
        json.dumps({"a": value})
        for value in ("7", 7, 0.1, 1e300, True, None, [7], {"b": 7})
    ]
    expected = [("7", None), (None, 7), (None, 0.1), (None, 1e300), *[(None, None)] * 4]
    assert [
        (row["s"], row["n"]) for row in evaluate(spark, extract_fields, documents)
    ] == expected


@few_large_examples
@given(many(st.lists(st.text('a,"\\ é', max_size=5), min_size=2, max_size=4)))
def test_split_fields_parses_python_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    parsed = evaluate(
        spark,
        lambda line: F.transform(csv_fields.split_fields(line), csv_fields.field_text),
        lines,
    )
    assert parsed == [[field or None for field in record] for record in records]


def test_split_fields_rejects_malformed_quoting_and_accepts_large_fields(spark):
    lines = [
        '"open,b',
        'a"b,c',
        '"a"b,c',
        ' "a",b',
        '"""',
        '"' + 'x""' * 100_000 + '",b',
    ]
    assert evaluate(
        spark, lambda line: F.array_size(csv_fields.split_fields(line)), lines
    ) == [*[None] * 5, 2]


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            INT,
            {"-2147483648": -(2**31), "007": 7},
            ["2147483648", "+1", "1.0", " 1", "1\n", "١"],
        ),
        (DOUBLE, {"-0.5": -0.5, "3": 3.0}, ["1e3", ".5", "5.", "NaN", "1,5", "1d"]),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-1-2", "0000-01-01", "2024-01-02T00:00:00"],
        ),
        (
            TIMESTAMP,
            {"2024-01-02T03:04:05.5": datetime(2024, 1, 2, 3, 4, 5, 500_000, UTC)},
            [
                "2024-01-02",
                "2024-01-02T24:00:00",
                "2024-01-02T23:59:60",
                "2024-01-02T03:04:05.",
            ],
        ),
        (STRING_ARRAY, {"a||a|": ["a", "", "a", ""]}, []),
    ],
)
def test_parse_value_enforces_data_type_format(spark, data_type, readable, unreadable):
    parsed = evaluate(
        spark,
        lambda value: csv_fields.parse_value(value, data_type),
        [*readable, *unreadable],
    )
    assert parsed == [*readable.values(), *[None] * len(unreadable)]


@few_large_examples
@given(many(st.floats(allow_nan=False, allow_infinity=False)))
def test_doubles_round_trip_through_landing_format(spark, values):
    values = [*values, 1e7, 12345678.9, -1.25e-4, 5e-324, sys.float_info.max]
    serialized = evaluate(
        spark, lambda value: csv_fields.format_value(value, DOUBLE), values
    )
    assert (
        evaluate(spark, lambda field: csv_fields.parse_value(field, DOUBLE), serialized)
        == values
    )

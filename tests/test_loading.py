"""Tests for loading landing folders. All customers, card digits and malformed lines are synthetic."""

import gzip
import re
from datetime import UTC, datetime
from pathlib import Path

import pytest

from aislewise.operators.governance import tagged_columns
from aislewise.plans import (
    application,
    interests,
    journeys,
    loading,
    marketing,
    portal,
    quality,
    search,
    upkeep,
)
from aislewise.schemas import CORE_TABLES, PERSONAL_COLUMNS
from aislewise.sources.landing import read_csv_text, write_csv
from aislewise.streaming.intent import stream_bronze_ingest
from aislewise.streaming.purchases import stream_lifetime_value
from tests.support import (
    ago,
    write_source_file,
    write_catalog,
    write_landing_csv,
    executed_plans,
    collect_sorted_rows,
    sale,
    sample_tables_path,
    settings,
)

JEANS = 'p1,Jeans,Denim,,19.5,"","say ""hi"", \\ é",a||a,2024-01-02T03:04:05.25'


def profile_line(number: int) -> str:
    return f"c{number},Ann,Lee,{number}@x.example,0042,45+,F,Gold,10,{number},Denim,2023-12-01,2023-01-01T00:00:00"


@pytest.fixture
def landing(tmp_path) -> Path:
    write_landing_csv(tmp_path, "products", JEANS, "p2,too,short")
    write_landing_csv(tmp_path, "customer_profiles", *map(profile_line, range(1, 100)))
    write_landing_csv(
        tmp_path,
        "clickstream_events",
        *(f"e,s,c{n},,,,Denim,2024-01-30T00:00:00,," for n in (5, 95, 99, 99)),
    )
    (tmp_path / "purchase_history").mkdir()
    return tmp_path


def test_parses_valid_lines_and_quarantines_malformed_lines_with_location(
    spark, tmp_path, warehouse
):
    header = (
        "product_id,name,category,subcategory,price,brand,description,tags,created_at"
    )
    file = write_landing_csv(
        tmp_path, "products", JEANS, "", JEANS, '"open', " ", header
    )
    created_at = datetime(2024, 1, 2, 3, 4, 5, 250_000, UTC)
    expected_row = (
        "p1",
        "Jeans",
        "Denim",
        None,
        19.5,
        None,
        'say "hi", \\ é',
        ["a", "", "a"],
        created_at,
    )
    assert collect_sorted_rows(
        loading.load_products(spark, str(tmp_path), warehouse=warehouse)
    ) == [expected_row, expected_row]
    assert collect_sorted_rows(warehouse.read("products_rejects")) == [
        (file.name, 5, "quoting", None, '"open'),
        (file.name, 6, "field_count", None, " "),
        (file.name, 7, "bad_value", "price", header),
    ]


def test_file_split_across_partitions_skips_only_header(spark, tmp_path, warehouse):
    lines = [
        f"t{line_no},c,p,{'many' if line_no % 100 == 0 else 1},1,1,,web"
        for line_no in range(2, 402)
    ]
    write_landing_csv(tmp_path, "purchase_history", *lines)
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, small_partition_conf):
        assert (
            loading.load_purchase_history(
                spark, str(tmp_path), warehouse=warehouse
            ).count()
            == 396
        )
    assert collect_sorted_rows(
        warehouse.read("purchase_history_rejects"), "line_no"
    ) == [(100,), (200,), (300,), (400,)]


def test_loads_gzip_files_with_crlf_line_endings(tmp_path, warehouse):
    (tmp_path / "purchase_history").mkdir()
    (tmp_path / "purchase_history/day.csv.gz").write_bytes(
        gzip.compress(b"header\r\nt1,c,p,1,1,1,,web\r\n\r\n")
    )
    result = loading.load_dataset(
        warehouse, str(tmp_path), "purchase_history", strict=True, line_end="\r\n"
    )
    assert collect_sorted_rows(result.loaded, "transaction_id", "channel") == [
        ("t1", "web")
    ]


def test_strict_load_reports_rejected_line_and_writes_nothing(
    spark, landing, warehouse
):
    with pytest.raises(loading.RejectedLineError, match="line 3: field_count"):
        loading.load_products(spark, str(landing), warehouse=warehouse, strict=True)
    assert not warehouse.table("products").exists()


def test_setup_is_idempotent_after_partial_run(spark, landing, warehouse):
    loading.load_customer_profiles(spark, str(landing), warehouse=warehouse)
    assert collect_sorted_rows(
        loading.foundation_setup(spark, str(landing), warehouse=warehouse)
    ) == [
        ("clickstream_events", 4, 4, 0, 0, None, True),
        ("customer_profiles", 99, 99, 0, 4, 10, True),
        ("products", 2, 1, 1, 0, None, True),
        ("purchase_history", 0, 0, 0, 0, None, True),
    ]
    assert all(warehouse.is_published(name) for name in CORE_TABLES)
    profiles = spark.table(f"{warehouse.namespace}.customer_profiles")
    assert tagged_columns(profiles) == list(PERSONAL_COLUMNS)
    assert set(collect_sorted_rows(profiles, "credit_card_last4")) == {("0042",)}
    assert collect_sorted_rows(
        marketing.churn_risk(spark, warehouse), "customer_id"
    ) == [("c95",), ("c99",)]


def test_landing_to_portal_runs_end_to_end_and_feeds_downstream_jobs(
    spark, landing, warehouse
):
    def run_pipeline():
        vectors_path = str(landing / "token_vectors.parquet")
        return application.landing_to_portal(
            spark, str(landing), word_vectors=vectors_path, warehouse=warehouse
        )

    write_catalog(landing)
    invalid_key_lines = [
        "p4,One,Tops,,1,,denim,,",
        "p4,Other,Tops,,1,,denim,,",
        ",Nameless,Tops,,1,,denim,,",
    ]
    write_landing_csv(
        landing, "products", JEANS, "p3,Vest,Tops,,5,,denim,,", *invalid_key_lines
    )
    portal_df = run_pipeline()
    pages = collect_sorted_rows(
        portal_df.where("customer_id IN ('c1', 'c5')"),
        "top_interest",
        "product_ids",
        "offer_codes",
    )
    assert pages == [(None, "p3|p1", ""), ("Denim", "p3|p1", "DENIM20|TOPS20")]
    assert (
        collect_sorted_rows(run_pipeline()) == collect_sorted_rows(portal_df)
        and warehouse.read("products_conflicts").count() == 3
    )
    assert tagged_columns(warehouse.read("customer_profiles")) == list(PERSONAL_COLUMNS)

    for job in (
        portal.browsing_history,
        journeys.session_funnel,
        quality.ingest_freshness,
        search.build_product_index,
    ):
        assert job(spark, warehouse).count()
    for job in (interests.top_interests, interests.recent_interest_48h):
        assert (
            collect_sorted_rows(job(spark, warehouse, as_of=ago(hours=-1)))
            == collect_sorted_rows(job(spark, warehouse))
            != []
        )
    assert collect_sorted_rows(
        marketing.churn_risk_silver(spark, warehouse), "customer_id"
    ) == [("c95",), ("c99",)]
    assert set(
        collect_sorted_rows(
            marketing.churn_risk(spark, warehouse, roles=["marketing_role"]),
            "last_name",
        )
    ) == {("****",)}


def test_load_bronze_ingest_and_lifetime_value_use_no_python_udfs(spark, landing):
    write_source_file(landing, "purchase_history", sale("t"))
    with executed_plans(spark) as plans:
        for job in (loading.load_products, stream_bronze_ingest, stream_lifetime_value):
            job(spark, str(landing))
    assert plans and not re.search("EvalPython|InArrow|InPandas", "".join(plans))


def test_marketing_cohort_from_csv_is_masked_and_ranked(spark, landing):
    cohort = loading.landing_to_marketing_cohort(spark, str(landing)).collect()
    assert [row[:3] for row in cohort] == [
        ("c99", "****", "****"),
        ("c95", "****", "****"),
    ]


def test_inferred_schema_is_stored_and_keeps_card_digits_as_string(spark, warehouse):
    upkeep.infer_landing_schema(
        spark, sample_tables_path("sf0.01"), warehouse=warehouse
    )
    schema = upkeep.read_inferred_schema(warehouse, "customer_profiles")
    assert schema.names[0] == "customer_id" and len(schema) == 13
    assert [
        schema[name].dataType.simpleString()
        for name in ("credit_card_last4", "ltv_score")
    ] == ["string", "double"]


@pytest.mark.parametrize(
    ("single_file", "sizes"), [(False, [10_000, 250_000]), (True, [260_000])]
)
def test_large_export_is_split_unless_single_file_is_set(
    spark, tmp_path, single_file, sizes
):
    folder = tmp_path / "export"
    write_csv(
        spark.range(0, 260_000, numPartitions=1).selectExpr("string(id)"),
        str(folder),
        single_file=single_file,
    )
    lines_per_file = [file.read_text().splitlines() for file in folder.glob("*.csv")]
    assert sorted((lines[0], len(lines) - 1) for lines in lines_per_file) == [
        ("id", size) for size in sizes
    ]
    assert read_csv_text(spark, str(folder), ["id"]).distinct().count() == 260_000

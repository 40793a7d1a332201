"""Test PII tagging, masking and validation. All customer data and card digits are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from aislewise.operators import customers, governance, quality
from aislewise.plans import profiles
from aislewise.plans.quality import FailedCheckError, validate_foundation
from aislewise.schemas import PERSONAL_COLUMNS
from tests.support import ago, write_source_file, make_df, collect_sorted_rows

ANN = {
    "customer_id": "c1",
    "first_name": "Ann",
    "last_name": "Lee",
    "credit_card_last4": "0042",
    "ltv_score": 9.0,
}
AARON = {"customer_id": "c2", "first_name": "Aaron", "ltv_score": 1.0}
EMPTY_PROFILE = {"customer_id": "c3"}


def test_role_based_masking_applies_to_stored_table_after_rerun(
    spark, tmp_path, warehouse
):
    write_source_file(tmp_path, "customer_profiles", ANN, AARON, EMPTY_PROFILE)
    profiles.govern_customer_profiles(spark, str(tmp_path), warehouse=warehouse)
    masked_values = ["****"] * 4
    assert collect_sorted_rows(
        profiles.govern_customer_profiles(spark, warehouse, warehouse=warehouse)
    ) == [
        ("c1", "marketing_role", *masked_values, 9.0, True),
        ("c1", "support_role", "Ann", "Lee", None, "0042", 9.0, True),
        ("c2", "marketing_role", *masked_values, 1.0, False),
        ("c2", "support_role", "Aaron", None, None, None, 1.0, False),
        ("c3", "marketing_role", *masked_values, None, None),
        ("c3", "support_role", *[None] * 6),
    ]
    stored_df = spark.read.parquet(
        str(warehouse.table("customer_profiles").current_folder())
    )
    assert governance.tagged_columns(stored_df) == list(PERSONAL_COLUMNS)
    assert stored_df.columns.count("is_high_value") == 1
    mask_function = f"{warehouse.namespace}.mask_pii"
    assert spark.sql(
        f"SELECT {mask_function}(NULL, array('x', 'marketing_role')), {mask_function}('a', NULL)"
    ).first() == ("****", "a")


def test_any_tagged_column_is_masked_and_keeps_its_tag(spark):
    tagged_df = governance.tag_columns(
        make_df(spark, "customer_profiles", ANN), ["ltv_score"]
    )
    masked_df = governance.masked_view(tagged_df, ["marketing_role"])
    assert collect_sorted_rows(masked_df, "customer_id", "ltv_score", "first_name") == [
        ("c1", "****", "****")
    ]
    assert governance.tagged_columns(masked_df) == ["ltv_score"]
    with pytest.raises(TypeError):
        governance.masked_view(tagged_df, "marketing_role")


def test_lookup_and_search_do_not_leak_pii_to_masked_roles(spark):
    customers_df = make_df(spark, "customer_profiles", ANN, AARON, EMPTY_PROFILE)
    assert collect_sorted_rows(
        customers.search_by_name(customers_df, "A_n", []), "first_name"
    ) == [("Ann",)]
    assert (
        collect_sorted_rows(
            customers.search_by_name(customers_df, "A_n", ["marketing_role"])
        )
        == []
    )
    assert collect_sorted_rows(customers.search_by_name(customers_df, "", [])) == []
    assert collect_sorted_rows(
        customers.get_customer_by_id(customers_df, "\tc1 ", ["marketing_role"]),
        "last_name",
    ) == [("****",)]
    assert (
        collect_sorted_rows(customers.get_customer_by_id(customers_df, "' OR ''='", []))
        == []
    )


def test_pii_audit_warns_on_missing_tags_and_fails_on_unmasked_values(spark):
    customers_df = governance.tag_columns(
        make_df(spark, "customer_profiles", ANN), ["email"]
    )
    check_results_df = quality.audit_pii(customers_df, masked=customers_df)
    assert collect_sorted_rows(
        check_results_df, "check_name", "observed", "status"
    ) == [("mask", 4, "fail"), ("pii_tags", 1, "warn")]


def test_strict_validation_raises_only_on_failed_check(spark, tmp_path):
    write_source_file(
        tmp_path,
        "customer_profiles",
        *({"customer_id": f"c{n}", "ltv_score": float(n)} for n in range(25)),
    )
    check_results_df = validate_foundation(
        spark, str(tmp_path), expected_rows={"customer_profiles": 25}, strict=True
    )
    assert ("high_value_share", 12, "pass") in collect_sorted_rows(
        check_results_df, "check_name", "observed", "status"
    )
    with pytest.raises(FailedCheckError, match="row_count of customer_profiles is 25"):
        validate_foundation(
            spark, str(tmp_path), expected_rows={"customer_profiles": 26}, strict=True
        )


def test_validation_detects_missing_tags_and_masks_without_modifying_profiles(
    spark, tmp_path, warehouse
):
    def run_checks():
        expected_row_counts = {"customer_profiles": 1}
        check_results_df = validate_foundation(
            spark, str(tmp_path), warehouse=warehouse, expected_rows=expected_row_counts
        )
        return dict(
            collect_sorted_rows(
                check_results_df.filter("check_name <> 'high_value_share'"),
                "check_name",
                "status",
            )
        )

    write_source_file(tmp_path, "customer_profiles", ANN)
    assert set(run_checks().values()) == {"pass"}
    modified_df = warehouse.read("customer_profiles").withColumn(
        "email", F.lit("new@x.example")
    )
    warehouse.replace("customer_profiles", modified_df)
    view_name = f"{warehouse.namespace}.customer_profiles_for_marketing_role"
    spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM {warehouse.namespace}.customer_profiles"
    )
    assert run_checks() == {"row_count": "pass", "pii_tags": "warn", "mask": "fail"}
    spark.sql(f"DROP VIEW {view_name}")
    assert run_checks()["mask"] == "fail"
    assert collect_sorted_rows(
        warehouse.read("customer_profiles")
    ) == collect_sorted_rows(modified_df)


def test_sync_last_purchase_dates_is_idempotent_and_preserves_governance(
    spark, tmp_path, warehouse
):
    write_source_file(
        tmp_path,
        "customer_profiles",
        ANN,
        {**AARON, "last_purchase_date": date(2023, 12, 31)},
    )
    write_source_file(
        tmp_path,
        "purchase_history",
        {"transaction_id": "t", "customer_id": "c1", "purchase_date": ago(days=1)},
    )
    profiles.govern_customer_profiles(spark, str(tmp_path), warehouse=warehouse)
    for expected_changed in (True, False):
        report_df = profiles.sync_last_purchase_dates(
            spark, str(tmp_path), warehouse=warehouse
        )
        assert collect_sorted_rows(
            report_df, "customer_id", "changed", "is_lapsed"
        ) == [("c1", expected_changed, False), ("c2", False, True)]
    assert governance.tagged_columns(warehouse.read("customer_profiles")) == list(
        PERSONAL_COLUMNS
    )
    marketing_rows = collect_sorted_rows(
        profiles.read_as(warehouse, "marketing_role"),
        "last_purchase_date",
        "email",
        "is_high_value",
    )
    assert marketing_rows[-1] == (date(2024, 1, 30), "****", True)

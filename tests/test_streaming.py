"""Tests for streaming jobs under restarts, mid-batch failures and late-arriving files."""

import json
import os
import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from aislewise.clock import SNAPSHOT_TIME
from aislewise.functions.scoring import DEFAULT_SCORING
from aislewise.operators.embedding import ModelEmbedder
from aislewise.operators.intent import (
    aggregate_category_intent,
    aggregate_recent_interest,
)
from aislewise.plans import recommendations
from aislewise.plans.interests import current_interests
from aislewise.plans.search import build_product_index
from aislewise.schemas import LANDING_SCHEMAS
from aislewise.sources.warehouse import Table
from aislewise.streaming import (
    catalog,
    clickstream,
    intent,
    purchases,
    search,
    sessions,
)
from aislewise.streaming.triggers import Pace
from tests.support import (
    SimulatedCrash,
    ago,
    write_source_file,
    write_catalog,
    write_landing_csv,
    event,
    executed_plans,
    physical_plan,
    collect_sorted_rows,
    sale,
    stopping_before,
)


@pytest.fixture
def run(spark, tmp_path, warehouse):
    """Run a job from only its source and warehouse paths, simulating a fresh process."""
    write_catalog(tmp_path)
    return lambda job, **options: job(
        spark, str(tmp_path), warehouse=str(warehouse.folder), **options
    )


@pytest.fixture
def arrive(tmp_path):
    return lambda *events: write_source_file(tmp_path, "clickstream_events", *events)


def change(change_id: int, change_type: str, product_id: str, **columns) -> dict:
    return {
        "change_id": change_id,
        "change_type": change_type,
        "product_id": product_id,
        **columns,
    }


def test_bronze_ingests_each_file_once_and_rescues_malformed_lines(
    run, tmp_path, warehouse
):
    # The second and third lines are intentionally malformed.
    lines = [
        "e1,s,c,,search,,Denim,2024-01-31T12:00:00,,",
        "e2,s,c,,search,,Denim,noon,,",
        'e3,"s',
    ]
    expected = [
        (None, None, lines[2]),
        ("e1", SNAPSHOT_TIME, None),
        ("e2", None, lines[1]),
    ]
    (tmp_path / "clickstream_events").mkdir()
    assert collect_sorted_rows(run(intent.stream_bronze_ingest)) == []
    write_landing_csv(tmp_path, "clickstream_events", *lines, "")
    for _ in range(2):
        assert (
            collect_sorted_rows(
                run(intent.stream_bronze_ingest),
                "event_id",
                "event_time",
                "rescued_line",
            )
            == expected
        )

    os.utime(
        write_landing_csv(tmp_path, "clickstream_events", lines[0]), (10**9, 10**9)
    )
    mismatched_source = intent.EventFileSource(
        str(tmp_path / "clickstream_events"), schema=LANDING_SCHEMAS["products"]
    )
    assert collect_sorted_rows(
        mismatched_source.append_to_bronze(warehouse), "event_id"
    ) == [(None,), ("e1",), ("e1",), ("e2",)]


def test_parquet_to_silver_range_partitions_only_by_event_week(spark, run, arrive):
    arrive(event("e1"), event("e2", product_id="jeans"))
    with executed_plans(spark) as plans:
        assert collect_sorted_rows(run(intent.stream_silver_scoring), "event_id") == [
            ("e1",),
            ("e2",),
        ]
    assert set(re.findall(r"rangepartitioning\((\w+)", "".join(plans))) == {
        "event_week"
    }


def test_bronze_infers_schema_once_and_rescues_type_mismatches(tmp_path, warehouse):
    source = intent.EventFileSource(
        str(tmp_path / "clickstream_events"), infer_types=True
    )
    for line in (
        "1,s,c,,search,,Denim,2024-01-31T12:00:00,,",
        "two,s,c,,search,,Denim,,,",
    ):
        write_landing_csv(tmp_path, "clickstream_events", line)
        bronze_df = source.append_to_bronze(warehouse)
    assert collect_sorted_rows(bronze_df, "event_id", "event_time", "rescued_line") == [
        (None, None, line),
        (1, SNAPSHOT_TIME, None),
    ]


def test_stream_raises_when_source_table_is_missing(run):
    with pytest.raises(FileNotFoundError, match="clickstream_events"):
        run(clickstream.stream_dedupe_events)


def test_interests_keep_ingestion_time_scores_and_expire_inactive_customers(
    spark, run, arrive
):
    def refresh_interests(as_of):
        return run(intent.refresh_current_interests, as_of=as_of)

    arrive(
        event(event_type="add_to_cart", event_time=ago(days=2)),
        event(customer_id="old", event_time=ago(days=8)),
    )
    assert collect_sorted_rows(
        refresh_interests(ago(days=2)), "customer_id", "intent_score"
    ) == [("c", 5), ("old", 0.125)]

    arrive(event(product_id="shirt"))
    with stopping_before("sink", intent.SILVER_TABLE), pytest.raises(SimulatedCrash):
        refresh_interests(SNAPSHOT_TIME)
    interests_df = refresh_interests(SNAPSHOT_TIME)
    assert collect_sorted_rows(interests_df) == [
        ("c", "Denim", 5, 1, SNAPSHOT_TIME),
        ("c", "Tops", 1, 2, SNAPSHOT_TIME),
    ]
    assert collect_sorted_rows(
        aggregate_recent_interest(
            interests_df, SNAPSHOT_TIME, time_column="updated_at"
        ),
        "recent_score",
    ) == [(1,), (5,)]

    assert collect_sorted_rows(
        spark.table("aislewise.customer_current_interests")
    ) == collect_sorted_rows(interests_df)
    silver_df = spark.table("aislewise.clickstream_silver")
    assert collect_sorted_rows(
        aggregate_category_intent(silver_df, SNAPSHOT_TIME, rescore=DEFAULT_SCORING),
        "intent_score",
    ) == [(1,), (2.5,)]
    assert "PartitionFilters: [isnotnull(event_week" in physical_plan(
        silver_df.filter("event_week > '2024-01-01'")
    )
    assert collect_sorted_rows(refresh_interests(ago(days=-9))) == []


def test_continuous_updates_ingest_new_csv_files(run, tmp_path, warehouse):
    stop_event, written_files = Event(), []

    def clock():
        written_files.append(
            write_landing_csv(
                tmp_path,
                "clickstream_events",
                "e,s,c,,search,,Denim,2024-01-31T12:00:00,,",
            )
        )
        if len(written_files) == 2:
            stop_event.set()
        return SNAPSHOT_TIME

    pipeline = intent.IntentPipeline(
        warehouse,
        str(tmp_path),
        intent.EventFileSource(str(tmp_path / "clickstream_events")),
    )
    assert collect_sorted_rows(
        pipeline.keep_updating(timedelta(0), clock, stop_event), "intent_score"
    ) == [(6,)]


def test_processing_time_stream_runs_until_stopped(spark, run, arrive, warehouse):
    def wait_for_visits(count: int) -> None:
        table = warehouse.table("customer_visits")
        deadline = time.monotonic() + 120
        while not (table.exists() and table.read().count() == count):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    arrive(event())
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            run,
            clickstream.stream_customer_visits,
            pace=Pace(every=timedelta(milliseconds=200)),
        )
        try:
            wait_for_visits(1)
            arrive(event(customer_id="d"))
            wait_for_visits(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().count() == 2


def test_deduplication_keeps_earliest_delivery_after_crash(run, arrive):
    arrive(event(referrer="second"))
    run(clickstream.stream_dedupe_events)
    arrive(
        event(referrer="first", landed_at=ago(days=400)),
        event(referrer="third", landed_at=ago(days=-1)),
    )
    with stopping_before("upsert", "distinct_events"), pytest.raises(
        StreamingQueryException
    ):
        run(clickstream.stream_dedupe_events)
    assert collect_sorted_rows(run(clickstream.stream_dedupe_events), "referrer") == [
        ("first",)
    ]


def test_batch_replayed_after_crash_is_not_double_counted(run, tmp_path, monkeypatch):
    original_upsert = Table.upsert

    def upsert_then_crash(*args):
        original_upsert(*args)
        raise InterruptedError

    write_source_file(tmp_path, "purchase_history", sale("t1"), sale("t1"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "upsert", upsert_then_crash)
        run(purchases.stream_lifetime_value)
    write_source_file(
        tmp_path,
        "purchase_history",
        sale("t1"),
        sale("t2", purchase_date=ago(days=300)),
    )
    assert collect_sorted_rows(run(purchases.stream_lifetime_value)) == [
        ("c", 2, 20, SNAPSHOT_TIME)
    ]


def test_late_event_merges_two_visits(run, arrive):
    arrive(event(event_time=ago(minutes=60)), event(event_type="add_to_cart"))
    assert run(clickstream.stream_customer_visits).count() == 2
    arrive(event(event_time=ago(minutes=30)))
    assert collect_sorted_rows(run(clickstream.stream_customer_visits)) == [
        ("c", ago(minutes=60), SNAPSHOT_TIME, 3, 1)
    ]


def test_churn_alert_is_emitted_once_per_customer_across_restarts(
    spark, run, arrive, tmp_path, warehouse
):
    lapsed_profile = {
        "customer_id": "c",
        "ltv_score": 70.01,
        "last_purchase_date": ago(days=31).date(),
    }
    write_source_file(tmp_path, "customer_profiles", lapsed_profile)
    for hours in (2, 1):
        arrive(event(landed_at=ago(hours=hours)))
        assert collect_sorted_rows(run(clickstream.stream_churn_alerts)) == [
            (*lapsed_profile.values(), ago(hours=2))
        ]
    assert spark.read.parquet(
        f"{warehouse.folder}/churn_alerts/version=0/_batch=2"
    ).isEmpty()


def test_cart_conversions_match_in_either_arrival_order_and_use_earliest_delivery(
    run, arrive, tmp_path
):
    def collect_conversions():
        return collect_sorted_rows(
            run(purchases.stream_cart_conversions), "event_id", "transaction_id"
        )

    arrive(
        event(
            "e1", event_type="add_to_cart", product_id="jeans", event_time=ago(hours=24)
        )
    )
    write_source_file(tmp_path, "purchase_history", sale("t2", product_id="shirt"))
    assert collect_conversions() == []
    arrive(event("e2", event_type="add_to_cart", product_id="shirt"))
    write_source_file(
        tmp_path,
        "purchase_history",
        sale("t1"),
        sale("too late", purchase_date=ago(microseconds=-1)),
    )
    with stopping_before("upsert", "cart_conversions"), pytest.raises(
        StreamingQueryException
    ):
        collect_conversions()
    assert collect_conversions() == [("e1", "t1"), ("e2", "t2")]
    arrive(event("e1", landed_at=ago(days=1)))
    assert collect_conversions() == [("e2", "t2")]


def test_session_accumulates_cart_and_snapshots_stored_interests_across_restarts(
    run, arrive, warehouse
):
    arrive(event("2", event_type="add_to_cart", product_id="jeans", category=None))
    run(current_interests)
    run(sessions.maintain_active_sessions)
    arrive(
        event(
            "1",
            event_type="add_to_cart",
            product_id="jeans",
            customer_id="before",
            event_time=ago(days=400),
        )
    )
    arrive(event("3", session_id=None, category="Tops"))
    expected_session = ("s", "c", SNAPSHOT_TIME, "Denim", "jeans:2", 100, "Denim", True)
    assert collect_sorted_rows(run(sessions.maintain_active_sessions)) == [
        expected_session
    ]
    ((cart, snapshot),) = collect_sorted_rows(
        warehouse.read("active_sessions"), "cart_items", "intent_snapshot"
    )
    assert json.loads(cart) == [{"product_id": "jeans", "quantity": 2, "price": 50}]
    assert json.loads(snapshot) == [{"category": "Denim", "intent_score": 5, "rank": 1}]


@pytest.mark.parametrize("direction", [1, -1])
def test_sessions_are_independent_of_file_order_across_restarts(run, arrive, direction):
    for record in [
        event("1"),
        event("2", session_id="s2", category="Tops", event_type="search"),
    ][::direction]:
        arrive(record)
        sessions_df = run(sessions.maintain_active_sessions)
    assert collect_sorted_rows(sessions_df, "session_id", "intent_snapshot") == [
        ("s", "Tops|Denim"),
        ("s2", "Tops|Denim"),
    ]


@pytest.mark.parametrize(
    "job",
    [
        clickstream.stream_customer_visits,
        clickstream.stream_category_trends,
        sessions.maintain_active_sessions,
        purchases.stream_cart_conversions,
    ],
)
def test_small_batch_with_year_old_event_prunes_unaffected_week_partitions(
    spark, run, arrive, tmp_path, job
):
    def make_cart_event(event_id: str, days: int) -> dict:
        cart_fields = {"event_type": "add_to_cart", "product_id": "jeans"}
        return event(
            event_id, session_id=f"s{days}", event_time=ago(days=days), **cart_fields
        )

    arrive(*(make_cart_event(f"e{days}", days) for days in range(0, 365, 28)))
    write_source_file(
        tmp_path,
        "purchase_history",
        *(sale(f"t{n}", purchase_date=ago(days=n)) for n in range(0, 365, 28)),
    )
    run(job)
    arrive(make_cart_event("new", 0), make_cart_event("late", 364))
    with executed_plans(spark) as plans:
        run(job)
    scans = re.findall(r"version=0\]\n(.*)", "".join(plans))
    assert scans and all(scan.startswith("PartitionFilters") for scan in scans)
    current_week = int(SNAPSHOT_TIME.timestamp()) // (7 * 86_400)
    week_offsets = {
        current_week - int(week)
        for scan in scans
        for week in re.findall(r"[ (,](\d{4})\b", scan)
    }
    assert {0, 52} <= week_offsets <= {-1, 0, 51, 52}


def test_running_stream_reads_profiles_added_after_startup(
    spark, run, arrive, tmp_path, warehouse
):
    write_source_file(tmp_path, "customer_profiles", {"customer_id": "other"})
    arrive(event())
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            run,
            clickstream.stream_churn_alerts,
            pace=Pace(every=timedelta(milliseconds=200)),
        )
        try:
            while not (warehouse.has("churn_alerts") or future.done()):
                time.sleep(0.2)
            lapsed_profile = {
                "customer_id": "c",
                "ltv_score": 99.0,
                "last_purchase_date": ago(days=99).date(),
            }
            write_source_file(tmp_path, "customer_profiles", lapsed_profile)
            arrive(event())
            time.sleep(1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_rows(future.result(), "customer_id") == [("c",)]


def test_clock_advances_only_with_processing_time_trigger():
    fixed_clock, advancing_clock = (
        Pace(interval).clock(SNAPSHOT_TIME) for interval in (None, timedelta(seconds=1))
    )
    time.sleep(0.01)
    assert fixed_clock() == SNAPSHOT_TIME < advancing_clock() < ago(minutes=-1)


def test_session_store_excludes_stale_and_invalid_writes(run, tmp_path, warehouse):
    def make_session_write(write_id: int, **columns) -> dict:
        defaults = {
            "session_id": "s",
            "customer_id": "c",
            "last_seen": SNAPSHOT_TIME,
            "unset_columns": [],
        }
        return {
            "write_id": write_id,
            "received_at": SNAPSHOT_TIME,
            **defaults,
            **columns,
        }

    write_source_file(tmp_path, "session_writes", make_session_write(2))
    run(sessions.upsert_session_store)
    write_source_file(
        tmp_path,
        "session_writes",
        make_session_write(1),
        make_session_write(3, last_seen=ago(seconds=1)),
        make_session_write(4, cart_items="["),
    )
    with stopping_before("upsert", "portal_sessions"), pytest.raises(
        StreamingQueryException
    ):
        run(sessions.upsert_session_store)
    assert collect_sorted_rows(run(sessions.upsert_session_store), "write_id") == [(2,)]
    assert collect_sorted_rows(
        warehouse.read("portal_session_rejects"), "write_id", "failed_rule"
    ) == [(4, "json")]


def test_index_sync_embeds_only_new_text_and_ignores_stale_insert_after_delete(
    run, tmp_path
):
    log_path = tmp_path / "embedded.txt"

    def encode(texts):
        with open(log_path, "a") as file:
            file.writelines(f"{text}\n" for text in texts)
        return [[len(text), 1] for text in texts]

    def sync_index():
        return run(search.sync_product_index, embedder=ModelEmbedder(lambda: encode))

    write_source_file(tmp_path, "product_changes", change(5, "delete", "shirt"))
    sync_index()
    log_path.write_text("")
    price_update = change(
        6, "update_postimage", "jeans", description="denim", price=1.0
    )
    product_insert = change(7, "insert", "hat", description="felt")
    write_source_file(
        tmp_path,
        "product_changes",
        change(4, "insert", "shirt"),
        price_update,
        product_insert,
    )
    with stopping_before("upsert", "product_index"), pytest.raises(
        StreamingQueryException
    ):
        sync_index()
    assert log_path.read_text() == "felt\n"
    assert collect_sorted_rows(sync_index(), "product_id", "price", "sync_state") == [
        ("hat", None, "added"),
        ("jeans", 1, "updated"),
    ]


def test_late_search_does_not_overwrite_newer_offer(run, arrive):
    for session_id, hours, expected_session_id in (
        ("middle", 2, "middle"),
        ("older", 3, "middle"),
        ("newer", 1, "newer"),
    ):
        arrive(
            event(
                session_id=session_id,
                event_type="search",
                search_term="Denim!",
                event_time=ago(hours=hours),
            )
        )
        assert collect_sorted_rows(
            run(search.stream_live_offers), "product_id", "session_id"
        ) == [("jeans", expected_session_id)]


def test_recommendations_and_index_rebuild_preserve_synced_changes(
    run, arrive, tmp_path
):
    write_source_file(tmp_path, "customer_profiles", {"customer_id": "c"})
    arrive(event(category="Tops"))
    write_source_file(
        tmp_path,
        "product_changes",
        change(1, "delete", "shirt"),
        change(2, "insert", "hat", description="tops"),
    )
    synced_rows = collect_sorted_rows(run(search.sync_product_index))
    for job in (recommendations.recommend_all_customers, build_product_index):
        assert collect_sorted_rows(run(job), "product_id") == [("hat",), ("jeans",)]
        assert collect_sorted_rows(run(search.sync_product_index)) == synced_rows

    write_source_file(tmp_path, "products", {"product_id": "belt"})
    write_source_file(tmp_path, "product_changes", change(3, "delete", "jeans"))
    assert collect_sorted_rows(
        run(search.refresh_recommendations), "product_id", "previous_rank"
    ) == [("hat", 1)]
    assert collect_sorted_rows(
        run(recommendations.recommend_all_customers), "product_id"
    ) == [("belt",), ("hat",)]


def test_session_recommendations_exclude_seen_products_before_and_after_crash(
    run, arrive, tmp_path
):
    def collect_recommendations():
        return collect_sorted_rows(
            run(search.stream_session_recommendations),
            "rank",
            "product_id",
            "event_count",
        )

    write_source_file(
        tmp_path, "products", {"product_id": "vest", "description": "denim tops"}
    )
    arrive(event(product_id="jeans", customer_id=None), event(product_id="unknown"))
    assert collect_recommendations() == [(1, "vest", 1), (2, "shirt", 1)]
    arrive(event(product_id="vest"), event(product_id="shirt", event_time=ago(days=8)))
    with stopping_before("upsert", "session_recommendations"), pytest.raises(
        StreamingQueryException
    ):
        collect_recommendations()
    assert collect_recommendations() == [(1, "shirt", 2)]


def test_late_change_is_ordered_in_history_and_reflected_in_catalog(
    run, tmp_path, warehouse
):
    def make_price_change(change_id: int, price: float) -> dict:
        return change(
            change_id,
            "update_postimage",
            "jeans",
            price=price,
            changed_at=ago(seconds=change_id),
        )

    write_source_file(
        tmp_path,
        "product_changes",
        make_price_change(900_000, 9),
        change(1, "delete", "shirt", changed_at=SNAPSHOT_TIME),
    )
    run(catalog.maintain_catalog_history)
    write_source_file(
        tmp_path,
        "product_changes",
        make_price_change(5, 5),
        make_price_change(7, 9),
        make_price_change(7, 9),
    )
    with stopping_before("upsert", "products"), pytest.raises(StreamingQueryException):
        run(catalog.maintain_catalog_history)
    assert collect_sorted_rows(
        run(catalog.maintain_catalog_history),
        "product_id",
        "version",
        "price",
        "valid_to",
    ) == [
        ("jeans", 1, 50, ago(seconds=5)),
        ("jeans", 2, 5, ago(seconds=7)),
        ("jeans", 3, 9, None),
        ("shirt", 1, 20, SNAPSHOT_TIME),
    ]
    assert collect_sorted_rows(warehouse.read("products"), "product_id", "price") == [
        ("jeans", 9)
    ]

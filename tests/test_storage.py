"""Tests for warehouse tables, scratch space, CSV folders and databases."""

import itertools
import random
import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from aislewise.algorithms.joins import lookup
from aislewise.plans import upkeep
from aislewise.schemas import CLUSTER_KEYS, CORE_TABLES, LANDING_SCHEMAS
from aislewise.sources.landing import read_csv
from aislewise.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from aislewise.sources.tables import read_table
from aislewise.sources.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    connect_duckdb,
    collect_sorted_rows,
    settings,
)


@pytest.fixture(scope="module")
def awkward(tmp_path_factory) -> str:
    source = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(source)
    return str(source)


def local(uri: object) -> Path:
    return Path(urlparse(str(uri)).path)


def test_table_can_be_replaced_by_rows_derived_from_itself(spark, warehouse):
    original_df = warehouse.replace("numbers", spark.range(3))
    warehouse.replace("numbers", original_df.select((F.col("id") + 10).alias("more")))
    assert collect_sorted_rows(
        Warehouse(spark, str(warehouse.folder)).read("numbers"), "more"
    ) == [(10,), (11,), (12,)]
    assert collect_sorted_rows(original_df) == [(0,), (1,), (2,)]
    assert warehouse.table("numbers").superseded() == [
        f"{warehouse.folder}/numbers/version=0"
    ]


def test_table_is_usable_after_superseded_versions_are_removed(
    spark, warehouse, tmp_path
):
    for size in (1, 2, 3):
        warehouse.replace("numbers", spark.range(size))
    superseded_folders = [
        local(folder).name for folder in warehouse.table("numbers").superseded()
    ]
    shutil.copytree(
        local(warehouse.folder),
        tmp_path / "kept",
        ignore=shutil.ignore_patterns(*superseded_folders),
    )
    table = Warehouse(spark, str(tmp_path / "kept")).table("numbers")
    table.append(spark.range(1))
    assert (
        len(superseded_folders) == 2
        and table.read().count() == 4
        and table.superseded() == []
    )


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    with pytest.raises(PySparkException):
        warehouse.replace(
            "numbers", spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
        )
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0,), (1,)]


def test_task_retries_do_not_drop_or_duplicate_rows(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    input_df = spark.range(0, 900, numPartitions=3).selectExpr("id", "id % 2 AS key")
    with settings(spark, NO_BROADCAST):
        joined_df = lookup(
            input_df.mapInArrow(fail_first_attempt, input_df.schema),
            spark.range(2).toDF("key"),
            "key",
            "inner",
        )
        stored_df = warehouse.replace(
            "numbers", joined_df.mapInArrow(fail_first_attempt, joined_df.schema)
        )
    assert collect_sorted_rows(stored_df, "id", "key") == collect_sorted_rows(input_df)


def test_append_is_idempotent_and_rejects_stale_batch_or_schema_mismatch(
    spark, warehouse
):
    table = warehouse.table("log")
    for batch_id in (0, 0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    with pytest.raises(RuntimeError, match="checkpoint"):
        table.append(spark.range(5), batch_id=0)
    with pytest.raises(ValueError, match="schema"):
        table.append(spark.range(5).toDF("other"), batch_id=2)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


@pytest.mark.parametrize("base_rows", [3, 50_000])
def test_table_and_view_match_reference_dict_after_upserts_deletes_and_compaction(
    spark, warehouse, base_rows
):
    table = warehouse.table("state", key=["key"])
    table.replace(
        spark.range(base_rows).select(
            F.col("id").alias("key"), F.lit(-1).cast("long").alias("value")
        )
    )
    view = warehouse.publish("state")
    expected = dict.fromkeys(range(base_rows), -1)
    rng = random.Random(3)
    for batch_id in range(7):
        *upserted_keys, deleted_key = rng.sample([None, *range(5)], 3)
        changes_df = spark.createDataFrame(
            pa.table(
                {
                    "key": [*upserted_keys, deleted_key],
                    "value": [batch_id, batch_id, None],
                }
            )
        )
        table.upsert(
            changes_df.dropna(subset="value"),
            batch_id,
            delete=changes_df.filter(F.col("value").isNull()),
        )
        expected |= dict.fromkeys(upserted_keys, batch_id)
        expected.pop(deleted_key, None)
        if batch_id == 3:
            table.replace(table.read())
        table.upsert(changes_df, batch_id)
    for stored_rows in (
        collect_sorted_rows(table.read()),
        collect_sorted_rows(spark.newSession().table(view)),
    ):
        assert dict(stored_rows) == expected and len(stored_rows) == len(expected)


def test_upsert_with_precedence_ignores_late_arriving_rows(spark, warehouse):
    table = warehouse.table("state", key=["id"], precedence=["time"])
    for time, value in ((2, "first"), (1, "late"), (2, "tied")):
        table.upsert(
            spark.range(1).withColumns({"time": F.lit(time), "value": F.lit(value)})
        )
        assert collect_sorted_rows(table.read(), "value") == [
            ("tied" if value == "tied" else "first",)
        ]


def test_compaction_by_name_preserves_key_partitioning_and_last_batch_id(
    spark, warehouse
):
    table = warehouse.table(
        "state", key=["week", "id"], precedence=["time"], partition_by=["week"]
    )

    def upsert_batch(time: int, batch_id: int) -> None:
        table.upsert(
            spark.range(2).selectExpr("id", f"{time} AS time", "int(id) AS week"),
            batch_id,
        )

    upsert_batch(1, batch_id=0)
    upsert_batch(5, batch_id=1)
    view = warehouse.publish("state")
    warehouse.compact("state")
    assert spark.read.parquet(str(table.current_folder())).count() == 2
    upsert_batch(9, batch_id=1)
    upsert_batch(3, batch_id=2)
    assert (
        collect_sorted_rows(spark.table(view), "week", "time")
        == collect_sorted_rows(table.read(), "week", "time")
        == [(0, 5), (1, 5)]
    )

    warehouse.replace("numbers", spark.range(2))
    with pytest.raises(ValueError, match="no key"):
        warehouse.compact("numbers")


def test_published_view_tracks_replacements_and_does_not_overwrite_other_tables(
    spark, warehouse
):
    warehouse.replace("numbers", spark.range(2))
    view = warehouse.publish("numbers")
    warehouse.replace("numbers", spark.range(5))
    Warehouse(spark, namespace=warehouse.namespace).replace("numbers", spark.range(7))
    assert spark.table(view).count() == 5

    spark.range(1).write.saveAsTable(f"{warehouse.namespace}.managed")
    warehouse.replace("managed", spark.range(9))
    with pytest.raises(AnalysisException):
        warehouse.publish("managed")
    assert spark.table(f"{warehouse.namespace}.managed").count() == 1


def test_failed_publish_preserves_existing_table(spark, warehouse):
    warehouse.replace_published("numbers", spark.range(2))
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, namespace=warehouse.namespace).publish("numbers")
    assert spark.table(f"{warehouse.namespace}.numbers").count() == 2


def test_rejects_missing_tables_and_unsafe_namespaces(spark, warehouse):
    with pytest.raises(FileNotFoundError, match="absent"):
        warehouse.read("absent")
    with pytest.raises(ValueError, match="namespace"):
        Warehouse(spark, namespace="a; DROP SCHEMA b")


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_file = local(materialize(spark.range(1)).inputFiles()[0])
        assert scoped_file.exists() and scoped_file.is_relative_to(
            local(get_checkpoint_dir(spark))
        )
    assert not scoped_file.exists() and unscoped_df.count() == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_clustering_preserves_rows_and_sorts_keys_across_files(
    spark, awkward, warehouse
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        summary = upkeep.cluster_tables(spark, awkward, warehouse=warehouse)
    count_queries = (
        f"SELECT '{name}' table_name, {first_key} first_key, count(*) row_count, count(DISTINCT {second_key}) second_keys "
        f"FROM {name} GROUP BY ALL"
        for name, (first_key, second_key) in CLUSTER_KEYS.items()
    )
    assert_matches_sql(
        summary, connect_duckdb(awkward), " UNION ALL ".join(count_queries)
    )
    for name, keys in CLUSTER_KEYS.items():
        clustered_df = warehouse.read(f"{name}_clustered")
        assert collect_sorted_rows(clustered_df) == collect_sorted_rows(
            read_table(spark, awkward, name)
        )
        rows_per_file = [
            pq.ParquetFile(local(file)).read(keys).to_pylist()
            for file in sorted(clustered_df.inputFiles())
        ]
        sort_keys = [
            [(row[key] is not None, row[key]) for key in keys]
            for row in itertools.chain(*rows_per_file)
        ]
        assert len(rows_per_file) > 1 and sort_keys == sorted(sort_keys)


def test_csv_export_round_trips_and_rerun_replaces_it(spark, awkward, warehouse):
    upkeep.export_landing_csv(spark, awkward, warehouse=warehouse)
    upkeep.export_landing_csv(spark, awkward, warehouse=warehouse, single_file=True)
    for name in CORE_TABLES:
        folder, schema = warehouse.folder / f"export/{name}", LANDING_SCHEMAS[name]
        (file,) = local(folder).glob("*.csv")
        assert list(local(folder.parent).glob(f"_superseded/{name}-*/*.csv"))
        assert file.read_text(encoding="utf-8").startswith(
            ",".join(schema.names) + "\n"
        )
        scalar_columns = [
            field.name for field in schema if field.dataType.typeName() != "array"
        ]
        original_df = (
            read_table(spark, awkward, name).select(scalar_columns).replace("", None)
        )
        assert collect_sorted_rows(
            read_csv(spark, str(folder), schema), *scalar_columns
        ) == collect_sorted_rows(original_df)


def test_warehouse_compresses_ids_better_than_default_codec(spark, warehouse, tmp_path):
    ids = spark.range(0, 20_000, numPartitions=1).selectExpr(
        "md5(string(id)) AS event_id"
    )
    ids.write.parquet(str(tmp_path / "plain"))
    assert collect_sorted_rows(warehouse.replace("ids", ids)) == collect_sorted_rows(
        ids
    )
    (default_codec_file,) = (tmp_path / "plain").glob("*.parquet")
    assert (
        warehouse.table("ids").current_folder().size()
        < 0.7 * default_codec_file.stat().st_size
    )

"""Versioned table storage using plain Parquet directories, each exposed through a catalog view.

- Replacing a table writes a new ``version=N`` directory and updates the view to point to it.
- Stateless streams append to that directory through Spark's file sink.
- All other appends and upserts add a ``_batch=K`` partition. A keyed table's view selects the latest row per key.

Writes go to a hidden staging directory and are committed by renaming it, so a failed job leaves the table
unchanged. Like Spark's streaming checkpoints, this requires atomic renames and a single writer per table. Files are
never modified or deleted; ``Table.superseded`` lists the versions that storage retention policies may remove.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from aislewise.session import apply_default_settings
from aislewise.sources.files import SharedPath
from aislewise.sources.scratch import create_scratch_folder

_BATCH_COLUMN = "_batch"
_DELETED_COLUMN = "_deleted"
_SCHEMA_FILE = "_schema.json"

# Tables are retained long term and consist mostly of IDs, which compress poorly with Spark's default codec.
_CODEC = "zstd"


def cluster_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition rows by ``keys`` so that each output file covers one key range, enabling file skipping.

    The source partition ID acts as a tiebreaker, spreading a hot key across adjacent files.
    Rows are also sorted within partitions, except for streaming DataFrames, which do not support it.
    """
    if not keys:
        return rows
    partitioned_df = (
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*keys, "_origin")
        .drop("_origin")
    )
    return (
        partitioned_df
        if rows.isStreaming
        else partitioned_df.sortWithinPartitions(*keys)
    )


@dataclass(frozen=True)
class Table:
    """A warehouse table. Write with ``upsert`` if it has a ``key``, otherwise with ``append`` or ``sink``.

    The current row for a key is the latest by the ``precedence`` columns, with ties broken by write order. Setting
    ``precedence`` allows late-arriving rows to be written without reading existing data. Appends and upserts
    must come either from a single stream, which passes its ``batch_id``, or from batch jobs.
    """

    warehouse: Warehouse
    name: str
    key: Sequence[str] = ()
    precedence: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    partition_by: Sequence[str] = ()

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def folder(self) -> SharedPath:
        return self.warehouse.folder / self.name

    @property
    def progress_folder(self) -> SharedPath:
        """Checkpoint and schema directory of the writing stream, stored under the table to share its lifecycle."""
        return self.folder / "_progress"

    def exists(self) -> bool:
        return bool(self.folder.numbered("version"))

    def current_folder(self) -> SharedPath:
        """Return the Parquet directory of the latest version."""
        return _latest_version_path(self.folder)

    def superseded(self) -> list[str]:
        """List the old version directories that new readers no longer need."""
        return [
            f"{self.folder}/version={version}"
            for version in self.folder.numbered("version")[:-1]
        ]

    def read(self) -> DataFrame:
        """Return a snapshot of the table's current rows, unaffected by later writes."""
        version_dir = self.current_folder()
        schema = _read_stored_schema(version_dir)
        df = self.spark.read.schema(schema).parquet(str(version_dir))
        if _DELETED_COLUMN in schema.names:
            if len(version_dir.numbered(_BATCH_COLUMN)) > 1:
                df = df.selectExpr("*", _age(schema)).filter("_age = 1")
            df = df.filter(~F.col(_DELETED_COLUMN))
        return df.select(*_drop_tombstone_field(schema).names)

    def stream(self) -> DataFrame:
        """Read an append-only table as a streaming DataFrame."""
        version_dir = self.current_folder()
        path = (
            f"{version_dir}/{_BATCH_COLUMN}=*"
            if version_dir.numbered(_BATCH_COLUMN)
            else str(version_dir)
        )
        return self.spark.readStream.schema(_read_stored_schema(version_dir)).parquet(
            path
        )

    def select_statement(self) -> str:
        """Build a Spark SQL query for the current rows, valid until the table is replaced or gets its first file."""
        version_dir = self.current_folder()
        schema = _read_stored_schema(version_dir)
        from_clause = f"parquet.{_quote_identifier(str(version_dir))}"
        if not self.read().inputFiles():
            null_columns = (
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {_quote_identifier(f.name)}"
                for f in _drop_tombstone_field(schema)
            )
            return f"SELECT {', '.join(null_columns)} WHERE false"
        if _DELETED_COLUMN in schema.names:
            from_clause = f"(SELECT *, {_age(schema)} FROM {from_clause}) WHERE _age = 1 AND NOT {_DELETED_COLUMN}"
        return f"SELECT {', '.join(map(_quote_identifier, _drop_tombstone_field(schema).names))} FROM {from_clause}"

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the new snapshot."""
        # Carry over the last batch number so that a stream can still detect a replayed batch.
        self._add_version(
            cluster_by_keys(self._flagged(rows), self._layout),
            max(self._last_batch(), 0),
        )
        if self.warehouse.is_published(self.name):
            self.warehouse.publish(self.name)
        return self.read()

    def read_or_seed(self, build_seed: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, first seeding it with ``build_seed()`` if it does not exist."""
        return self.read() if self.exists() else self.replace(build_seed())

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a file sink writer that appends a stateless stream to this table with exactly-once semantics."""
        if not self.exists():
            _write_version(
                self.folder,
                lambda staging_dir: (staging_dir / _SCHEMA_FILE).write_text(
                    stream_df.schema.json()
                ),
            )
        writer = (
            cluster_by_keys(stream_df, self._layout)
            .writeStream.format("parquet")
            .partitionBy(*self.partition_by)
        )
        return writer.options(path=str(self.current_folder()), compression=_CODEC)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append ``rows`` to the table unless the batch has already been committed."""
        if self.key:
            raise ValueError(f"{self.folder} has a key, so it is changed by upsert")
        self._add_batch(cluster_by_keys(rows, self._layout), batch_id)

    def upsert(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        delete: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows``, which must have unique keys, and delete any other keys listed in ``delete``."""
        if not self.key:
            raise ValueError(f"{self.folder} has no key to upsert by")
        changes_df = self._flagged(rows)
        if delete is not None:
            tombstones_df = delete.select(
                *self.key, *self.precedence, F.lit(True).alias(_DELETED_COLUMN)
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        if self.partition_by:
            changes_df = changes_df.hint("rebalance", *self.partition_by)
        self._add_batch(
            (
                changes_df.sortWithinPartitions(*self._layout)
                if self._layout
                else changes_df
            ),
            batch_id,
        )

    @property
    def _layout(self) -> list[str]:
        return [*self.partition_by, *self.cluster_by]

    def _flagged(self, rows: DataFrame) -> DataFrame:
        dedup_spec = {"key": list(self.key), "order": [*self.precedence, _BATCH_COLUMN]}
        layout = {
            "cluster_by": list(self.cluster_by),
            "partition_by": list(self.partition_by),
        }
        return (
            rows.select(
                "*", F.lit(False).alias(_DELETED_COLUMN, metadata=dedup_spec | layout)
            )
            if self.key
            else rows
        )

    def _last_batch(self) -> int:
        return (
            max(self.current_folder().numbered(_BATCH_COLUMN), default=-1)
            if self.exists()
            else -1
        )

    def _add_version(self, rows: DataFrame, batch_number: int) -> None:
        def write_files(staging_dir: SharedPath) -> None:
            rows.write.partitionBy(*self.partition_by).parquet(
                f"{staging_dir}/{_BATCH_COLUMN}={batch_number}", compression=_CODEC
            )
            (staging_dir / _SCHEMA_FILE).write_text(rows.schema.json())

        _write_version(self.folder, write_files)

    def _add_batch(self, rows: DataFrame, batch_id: int | None) -> None:
        last_batch_number = self._last_batch()
        batch_number = 1 + (last_batch_number if batch_id is None else batch_id)
        if batch_number < last_batch_number:
            raise RuntimeError(
                f"{self.folder} is ahead of its stream; was the stream's checkpoint lost?"
            )
        if batch_number == last_batch_number:
            # A stateful stream commits its state only if the replayed batch is fully evaluated.
            rows.write.format("noop").mode("append").save()
        elif last_batch_number < 0:
            self._add_version(rows, batch_number)
        else:
            version_dir = self.current_folder()
            if {f.simpleString() for f in rows.schema} != {
                f.simpleString() for f in _read_stored_schema(version_dir)
            }:
                raise ValueError(
                    f"{rows.schema.simpleString()} differs from the schema of {self.folder}"
                )
            staging_dir = self.folder.draft()
            rows.write.partitionBy(*self.partition_by).parquet(
                str(staging_dir), compression=_CODEC
            )
            staging_dir.rename(version_dir / f"{_BATCH_COLUMN}={batch_number}")


class Warehouse:
    """A directory of tables, models and streaming checkpoints, with a catalog namespace for SQL access.

    If ``location`` is omitted, the warehouse is created in scratch space and deleted on application exit.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        namespace: str | None = None,
    ):
        self.spark = apply_default_settings(spark)
        self.folder = (
            SharedPath(spark, location) if location else create_scratch_folder(spark)
        ).absolute()
        self.namespace = namespace or (
            "aislewise" if location else f"aislewise_{uuid.uuid4().hex}"
        )
        if not (self.namespace.isascii() and self.namespace.isidentifier()):
            raise ValueError(
                f"a namespace is letters, digits and underscores, not {self.namespace!r}"
            )

    def table(self, name: str, **table_options: Sequence[str]) -> Table:
        """Return a handle to a table that may not exist yet. ``table_options`` are ``Table`` fields for writes only."""
        return Table(self, name, **table_options)

    def has(self, name: str) -> bool:
        """Return whether the named table exists."""
        return self.table(name).exists()

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(name).read()

    def replace(
        self, name: str, rows: DataFrame, cluster_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace a table and return the new snapshot."""
        return self.table(name, cluster_by=cluster_by).replace(rows)

    def replace_published(
        self, name: str, rows: DataFrame, cluster_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace a table, publish it as a catalog view, and return the new snapshot."""
        snapshot_df = self.replace(name, rows, cluster_by)
        if not self.is_published(name):
            self.publish(name)
        return snapshot_df

    def compact(self, name: str) -> DataFrame:
        """Compact a keyed table to its current rows and return them, preserving its key and layout.

        Stop the writing stream during compaction; it resumes from its checkpoint afterwards. Tombstones are dropped.
        """
        schema = _read_stored_schema(self.table(name).current_folder())
        if _DELETED_COLUMN not in schema.names:
            raise ValueError(
                f"{self.folder / name} has no key, so none of its rows is outdated"
            )
        table_options = dict(schema[_DELETED_COLUMN].metadata)
        *precedence, _ = table_options.pop("order")
        return self.table(name, precedence=precedence, **table_options).replace(
            self.read(name)
        )

    def is_published(self, name: str) -> bool:
        """Return whether the catalog view ``namespace.name`` points to this warehouse's table."""
        catalog = self.spark.catalog
        view_name = f"{self.namespace}.{name}"
        return catalog.tableExists(view_name) and catalog.getTable(
            view_name
        ).description == str(self.folder / name)

    def publish(self, name: str) -> str:
        """Create or replace the view ``namespace.name`` over a table in one statement and return the view name.

        The view reflects subsequent changes to the table. If publishing fails, the existing view is unchanged.
        """
        view_name = f"{self.namespace}.{name}"
        query = self.table(name).select_statement()
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.namespace} LOCATION {_quote_path_literal(self.folder / '_namespace')}"
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} COMMENT {_quote_path_literal(self.folder / name)} AS {query}"
        )
        return view_name

    def save_model(self, name: str, model: MLWritable | None) -> None:
        """Save a fitted model as the latest version of ``name``. Does nothing if ``model`` is ``None``."""
        if model is not None:
            _write_version(
                self.folder / f"_models/{name}",
                lambda staging_dir: model.save(str(staging_dir)),
            )

    def model_folder(self, name: str) -> str:
        """Return the path of a model's latest version, for use with the model class's ``load`` method."""
        return str(_latest_version_path(self.folder / f"_models/{name}"))


# A job's output destination: a warehouse, a warehouse path, or ``None`` for a temporary warehouse.
WarehouseTarget = Warehouse | str | None


def open_warehouse(spark: SparkSession, warehouse: WarehouseTarget) -> Warehouse:
    """Resolve a ``WarehouseTarget`` to a ``Warehouse`` instance."""
    return (
        warehouse if isinstance(warehouse, Warehouse) else Warehouse(spark, warehouse)
    )


def _write_version(
    base_dir: SharedPath, write_files: Callable[[SharedPath], None]
) -> None:
    staging_dir = base_dir.draft()
    write_files(staging_dir)
    staging_dir.rename(
        base_dir / f"version={max(base_dir.numbered('version'), default=-1) + 1}"
    )


def _latest_version_path(base_dir: SharedPath) -> SharedPath:
    versions = base_dir.numbered("version")
    if not versions:
        raise FileNotFoundError(f"nothing is stored at {base_dir}")
    return base_dir / f"version={versions[-1]}"


def _read_stored_schema(version_dir: SharedPath) -> StructType:
    return StructType.fromJson(json.loads((version_dir / _SCHEMA_FILE).read_text()))


def _drop_tombstone_field(schema: StructType) -> StructType:
    return StructType([field for field in schema if field.name != _DELETED_COLUMN])


def _age(schema: StructType) -> str:
    """Build a ``row_number()`` SQL expression that ranks each key's rows, with the current row ranked 1."""
    dedup_spec = schema[_DELETED_COLUMN].metadata
    partition_by = ", ".join(map(_quote_identifier, dedup_spec["key"]))
    order_by = ", ".join(
        f"{_quote_identifier(name)} DESC" for name in dedup_spec["order"]
    )
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}, {_DELETED_COLUMN}) AS _age"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_path_literal(path: SharedPath) -> str:
    return "'" + str(path).replace("\\", "\\\\").replace("'", "\\'") + "'"

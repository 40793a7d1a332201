"""Scratch space shared by all executors, so that intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from aislewise.sources.files import TemporaryFolder

_SCOPE: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="aislewise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty scratch directory that is deleted on application exit."""
    return TemporaryFolder(spark, get_checkpoint_dir(spark))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data this thread materialized in the block, so long-running streams don't leak storage."""
    scratch_dir = create_scratch_folder(spark)
    token = _SCOPE.set(scratch_dir)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        scratch_dir.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch Parquet and read it back, enabling column pruning and accurate size statistics.

    The result is bound to ``spark`` if provided. Micro-batches of a stateful stream use a session with adaptive
    query execution disabled, which downstream processing should not inherit.
    """
    spark = spark or rows.sparkSession
    path = f"{_SCOPE.get() or create_scratch_folder(spark)}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)

"""Materialize intermediate results in the cluster's shared checkpoint directory.

A result reused by several downstream steps is written once as Parquet. Unlike caching, this
survives executor loss, truncates the lineage, and lets each reader scan only the columns it needs.
"""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from rooftally.sources.files import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`. Only a local session may leave that setting out."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share."
            )
        checkpoint_dir = TemporaryFolder(
            spark, f"file://{tempfile.gettempdir()}"
        ).location
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted on scope or application exit."""
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    if (scope := _scope.get()) is not None:
        scope.callback(folder.remove)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit. Results must be persisted elsewhere."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to scratch storage and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path = join(create_scratch_folder(spark), "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df`. Unlike `materialize`, this preserves partitioning and row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()

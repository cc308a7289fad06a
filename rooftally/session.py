"""Spark session setup and configurable data size thresholds."""

import math

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.rooftally.broadcastBytes"
ROWS_PER_TASK = "spark.rooftally.rowsPerTask"
WHOLE_FILE_BYTES = "spark.rooftally.wholeFileBytes"

_DEFAULT_LIMITS = {
    # A lookup table up to this measured size is broadcast; a larger one is shuffled.
    BROADCAST_BYTES: 64 << 20,
    # A group or join key with more rows than this is spread over several tasks.
    ROWS_PER_TASK: 1_000_000,
    # A CSV export up to this size is parsed by one task; a larger one is split into blocks.
    WHOLE_FILE_BYTES: 16 << 20,
}


def size_limit(spark: SparkSession, config_key: str) -> int:
    """Return a size threshold from the session config, falling back to its default."""
    return int(spark.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


def compute_task_count(
    spark: SparkSession, row_count: int, target_rows_per_task: int
) -> int:
    """Return the number of tasks to use for `row_count` rows.

    Use one task per `target_rows_per_task` rows, up to the default parallelism. Add more tasks
    only when needed to stay within the `ROWS_PER_TASK` limit.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / target_rows_per_task),
    )
    return max(1, parallelism, math.ceil(row_count / size_limit(spark, ROWS_PER_TASK)))


def session_builder(app_name: str = "rooftally") -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. The library also works with other sessions."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # A job runs more distinct stages than the default codegen cache can hold.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Recording the call site of every column expression doubles the time to build a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )

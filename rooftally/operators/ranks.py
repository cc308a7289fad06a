"""Skew-resistant running totals and row numbering that split large groups across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.operators.lookup import SizedTable
from rooftally.sources.scratch import materialize


def running_totals(
    table: SizedTable, keys: Sequence[str], order_by: str, weight: Column
) -> DataFrame:
    """Add each group's inclusive cumulative sum of `weight` (`upto`) and its overall `total`.

    A table that fits in one task needs only a window. A larger one is evenly range-partitioned;
    each partition is summed independently, then offset by the total of the preceding partitions.
    """
    frame = table.frame
    if table.fits_one_task:
        return frame.withColumns(_window_totals(keys, order_by, weight))

    # Range boundaries are sampled, so materialize to give both consumers the same partitions.
    partitioned = materialize(
        frame.repartitionByRange(
            table.tasks_needed, *keys, order_by, F.xxhash64(*frame.columns)
        ).withColumn("_run", F.struct(F.spark_partition_id().alias("slice"), *keys))
    )
    subtotal = F.col("_weight")
    global_sums = _window_totals(
        [f"_run.{key}" for key in keys], "_run.slice", subtotal
    )
    offsets = (
        partitioned.groupBy("_run")
        .agg(F.sum(weight).alias("_weight"))
        .withColumns(
            {"_before": global_sums["upto"] - subtotal, "total": global_sums["total"]}
        )
    )
    local_sums = _window_totals(["_run"], order_by, weight)
    return partitioned.join(offsets.hint("merge"), "_run").select(
        *frame.columns, (F.col("_before") + local_sums["upto"]).alias("upto"), "total"
    )


def _window_totals(
    keys: Sequence[str], order_by: str, weight: Column
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "upto": F.sum(weight).over(running_window),
        "total": F.sum(weight).over(full_window),
    }


def number_rows(
    table: SizedTable, keys: Sequence[str], order_by: str, output_col: str
) -> DataFrame:
    """Number each group's rows from 1 in ascending order."""
    ranked = running_totals(table, keys, order_by, F.lit(1))
    return ranked.select(
        *table.frame.columns, F.col("upto").cast("int").alias(output_col)
    )

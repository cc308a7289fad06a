"""Data profiling: row previews, null counts, summary statistics and cardinalities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rooftally.operators.quantiles import column_histogram, exact_quantiles
from rooftally.operators.reshape import explode_rows, add_missing_names
from rooftally.schema import ROW_ID

_FIVE_NUMBER_SUMMARY = {
    "min_value": 0.0,
    "q1": 0.25,
    "median_value": 0.5,
    "q3": 0.75,
    "max_value": 1.0,
}
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def preview_rows(
    frame: DataFrame, count: int = 10, order_by: str = ROW_ID
) -> DataFrame:
    """Return the first `count` rows, in file order by default."""
    return frame.orderBy(order_by).limit(count)


def profile_columns(frame: DataFrame) -> DataFrame:
    """Return each column's position, data type, and non-null and null counts."""
    counts = frame.agg(
        F.count("*").alias("rows"),
        F.array(*map(F.count, frame.columns)).alias("filled"),
    )
    return counts.select(
        explode_rows(
            {
                "column_name": F.lit(name),
                "column_no": F.lit(index + 1),
                "data_type": F.lit(data_type),
                "non_null_rows": F.col("filled")[index],
                "null_rows": F.col("rows") - F.col("filled")[index],
            }
            for index, (name, data_type) in enumerate(frame.dtypes)
        )
    )


def describe_numeric(frame: DataFrame) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles per numeric column.

    All statistics come from one histogram, so the table is scanned once. Moments are centred on
    the median to keep the variance numerically stable when values are large and close together.
    """
    columns = [
        field.name for field in frame.schema if isinstance(field.dataType, NumericType)
    ]
    counts = column_histogram(frame, columns)
    quantiles = exact_quantiles(counts, ["column_name"], _FIVE_NUMBER_SUMMARY)
    n = F.col("value_count")
    delta = F.col("value") - F.col("median_value")
    sum_delta = F.sum(F.col("weight") * delta)
    sum_sq = F.sum(F.col("weight") * delta * delta)
    summary = (
        counts.frame.join(F.broadcast(quantiles), "column_name")
        .groupBy(*quantiles.columns)
        .agg(
            (F.col("median_value") + sum_delta / n).alias("mean_value"),
            F.sqrt(F.try_divide(sum_sq - sum_delta * sum_delta / n, n - 1)).alias(
                "std_value"
            ),
        )
        .select(
            "column_name",
            "value_count",
            "mean_value",
            "std_value",
            *_FIVE_NUMBER_SUMMARY
        )
    )
    return add_missing_names(summary, "column_name", columns).fillna({"value_count": 0})


def approx_category_counts(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""

    def build_count_struct(name: str):
        # Hash the values first because the HLL sketch ignores empty strings.
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        distinct_count = F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _SKETCH_BITS))
        return F.struct(
            F.lit(name).alias("cat_col"),
            F.count(name).alias("filled_rows"),
            distinct_count.alias("approx_categories"),
        )

    return frame.agg(F.array(*map(build_count_struct, columns)).alias("counts")).select(
        F.inline("counts")
    )

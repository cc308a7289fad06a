"""DataFrame reshaping helpers shared by several operators."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def constant_row(spark: SparkSession, values: Mapping[str, object]) -> DataFrame:
    """Create a single row of literals. Unlike `createDataFrame`, this needs no Python worker."""
    return spark.sql("SELECT 1").select(
        *(F.lit(values[name]).alias(name) for name in values)
    )


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Build a `select` expression that explodes each row into `rows`, which must share a schema."""
    return F.inline(F.array(*(F.struct(*alias_columns(row)) for row in rows)))


def evaluate_once(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a predicate pushdown barrier for expensive columns, leaving the rows unchanged.

    When Spark pushes a filter down, it inlines a column's expression at every reference. It
    doesn't push through a generator, so each value is computed only once.
    """
    packed = frame.withColumn("_packed", F.explode(F.array(F.struct(*columns))))
    unpacked = {name: F.expr(f"_packed.`{name}`") for name in columns}
    return packed.withColumns(unpacked).drop("_packed")


def add_missing_names(
    report: DataFrame, join_key: str, names: Sequence[str]
) -> DataFrame:
    """Return one report row per name, with nulls for names missing from `report`."""
    expected = constant_row(report.sparkSession, {"names": list(names)})
    return expected.select(F.explode("names").alias(join_key)).join(
        F.broadcast(report), join_key, "left"
    )

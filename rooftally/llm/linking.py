"""Find the remaining links in candidate buckets without an all-pairs comparison.

Near-duplicate operators first compare each bucket member with one pivot, which merges a group of
near duplicates at linear cost. That leaves outliers (the `stray` column): members outside their
bucket's largest component. Only pairs that include an outlier can still merge two components.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.rows import join_lookup_table
from rooftally.operators.lookup import SizedTable, store_with_size
from rooftally.sources.scratch import materialize

# The self-join of a large bucket is split into tiles of about this many members per side.
_TILE_MEMBERS = 500


def as_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a ratio of small integers, so that ties compare exactly."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A similarity threshold must lie in (0, 1], not at {threshold}."
        )
    return Fraction(threshold).limit_denominator(10_000)


def similar(
    common: Column, size_a: Column, size_b: Column, threshold: Fraction
) -> Column:
    """Check whether two sets with intersection size `common` meet the Jaccard threshold."""
    common = common.cast("long")
    return (
        common * threshold.denominator
        >= (size_a - common + size_b) * threshold.numerator
    )


def repartition_pairs(pairs: DataFrame) -> DataFrame:
    """Spread pairs across all shuffle partitions.

    Pairs are expensive to process but small, so Spark would otherwise put them in a few tasks.
    """
    num_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # After `distinct`, Spark would optimise away a repartition on the plain columns as redundant.
    return pairs.repartition(num_partitions, F.xxhash64("a", "b"))


def filter_multi_component_buckets(members: DataFrame) -> SizedTable:
    """Keep the (bucket, root, ...) rows whose bucket spans multiple components."""
    mixed_buckets = members.groupBy("bucket").agg(
        (F.min("root") < F.max("root")).alias("mixed")
    )
    mixed_buckets = store_with_size(mixed_buckets.filter("mixed").select("bucket"))
    return store_with_size(
        join_lookup_table(members, mixed_buckets, "bucket", "left_semi")
    )


def find_cross_component_pairs(
    members: DataFrame, threshold: Fraction, *extra_cols: str
) -> DataFrame:
    """Return distinct candidate pairs (a, b) that share a bucket but are in different components.

    `members` has columns (bucket, node, root, size, reach). `reach` is an upper bound on a node's
    overlap with any node for which this is the first shared bucket. Every pair that could be
    similar within these bounds is returned. `extra_cols` are passed through to the output and
    must be functionally dependent on the bucket.
    """
    component_stats = members.groupBy("bucket", "root").agg(
        F.count("*").alias("members"), F.min("size").alias("size")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(F.struct("members", "root"))["root"].alias("main_root"),
        F.min("size").alias("least_size"),
        F.ceil((F.sum("members") - F.max("members")) / _TILE_MEMBERS).alias(
            "tile_rows"
        ),
        F.ceil(F.sum("members") / _TILE_MEMBERS).alias("tile_columns"),
    )
    candidates = join_lookup_table(
        members,
        store_with_size(bucket_stats.filter("tile_rows > 0")),
        "bucket",
        "inner",
    )
    candidates = candidates.filter(
        similar(F.col("reach"), F.col("size"), F.col("least_size"), threshold)
    )
    candidates = candidates.withColumn("stray", F.col("root") != F.col("main_root"))

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        return df.selectExpr(
            "*",
            f"pmod(xxhash64(node), tile_{hash_axis}s) AS tile_{hash_axis}",
            f"explode(sequence(0L, tile_{replicate_axis}s - 1)) AS tile_{replicate_axis}",
        )

    tiled_outliers = assign_tiles(candidates.filter("stray"), "row", "column").alias(
        "a"
    )
    tiled_candidates = assign_tiles(candidates, "column", "row").alias("b")
    return materialize(
        tiled_outliers.join(
            tiled_candidates.hint("merge"),
            ["bucket", "tile_row", "tile_column", *extra_cols],
        )
        .filter("NOT b.stray OR a.root < b.root")
        .filter(
            similar(
                F.least("a.reach", "b.reach"),
                F.col("a.size"),
                F.col("b.size"),
                threshold,
            )
        )
        .selectExpr(
            "least(a.node, b.node) AS a", "greatest(a.node, b.node) AS b", *extra_cols
        )
        .distinct()
    )

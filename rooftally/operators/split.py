"""Label derivation and train/test splitting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.pricing import to_log_price
from rooftally.schema import AREA, LABEL, PRICE, TOTAL_PRICE
from rooftally.sources.scratch import materialize

SPLIT, BUCKET = "split_name", "split_bucket"
TRAIN, TEST = "train", "test"


def derive_label(listings: DataFrame) -> DataFrame:
    """Add the total asking price and its log transform, which is the training label."""
    total_price = F.col(AREA) * F.col(PRICE)
    return listings.withColumns(
        {TOTAL_PRICE: total_price, LABEL: to_log_price(total_price)}
    )


def hash_bucket(keys: Sequence[str], seed: int) -> Column:
    """Hash the keys and seed into a deterministic bucket from 0 to 99."""
    key = (
        F.col(keys[0]).cast("string") if len(keys) == 1 else F.to_json(F.struct(*keys))
    )
    hash_prefix = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key)), 1, 8)
    return F.conv(hash_prefix, 16, 10).cast("long") % 100


def split_train_test(
    listings: DataFrame, keys: Sequence[str], train_percent: int = 80, seed: int = 42
) -> DataFrame:
    """Add `split_name`: "train" for about `train_percent` of the keys and "test" for the rest.

    Unlike `randomSplit`, the assignment is independent of partitioning and task retries, and is
    stable as rows are added. `split_bucket` holds the hash bucket, for assigning folds.
    """
    return _with_split_name(
        listings.withColumn(BUCKET, hash_bucket(keys, seed)), train_percent
    )


def split_at_random(
    listings: DataFrame, train_percent: int = 80, seed: int = 42
) -> DataFrame:
    """Like `split_train_test`, but random per row, so duplicates can appear in both splits.

    The buckets depend on physical layout, so they are materialized to stay consistent downstream.
    """
    bucketed = materialize(listings.withColumn(BUCKET, F.floor(F.rand(seed) * 100)))
    return _with_split_name(bucketed, train_percent)


def _with_split_name(bucketed: DataFrame, train_percent: int) -> DataFrame:
    return bucketed.withColumn(
        SPLIT, F.when(F.col(BUCKET) < train_percent, TRAIN).otherwise(TEST)
    )


def filter_split(listings: DataFrame, split_name: str) -> DataFrame:
    """Return the rows in the given split."""
    return listings.filter(F.col(SPLIT) == split_name)


def split_means(listings: DataFrame) -> DataFrame:
    """Return the row count, mean label and mean total price of each split."""
    return listings.groupBy(SPLIT).agg(
        F.count("*").alias("listing_count"),
        F.avg(LABEL).alias("mean_label_log"),
        F.avg(TOTAL_PRICE).alias("mean_total_price"),
    )

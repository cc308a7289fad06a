"""Test that expensive pair comparisons and skewed keys are distributed across tasks."""

import re

import pytest
from pyspark.sql import functions as F

from rooftally.llm.blocks import partition_texts
from rooftally.llm.linking import repartition_pairs
from rooftally.llm.rows import join_lookup_table
from rooftally.operators.lookup import store_with_size
from tests.support import get_physical_plan

# Lower the AQE thresholds so that a few thousand rows count as a skewed partition.
TINY_PARTITIONS_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def tiny_partitions(spark, cluster_sized):
    for key, value in TINY_PARTITIONS_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in TINY_PARTITIONS_CONF:
        spark.conf.unset(key)


def make_skewed_documents(spark):
    text_expr = "IF(id % 50 = 0, string(id), 'hot') AS text"
    return spark.range(0, 20_000, 1, 8).selectExpr("id AS doc_id", text_expr)


def count_nonempty_partitions(df) -> int:
    return len(
        {
            partition_id
            for *_, partition_id in df.withColumn(
                "task", F.spark_partition_id()
            ).collect()
        }
    )


def test_small_pair_set_uses_all_shuffle_partitions(spark):
    pairs_df = spark.range(500).selectExpr("id AS a", "id % 2 AS b").distinct()
    assert count_nonempty_partitions(repartition_pairs(pairs_df)) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_lookup_join_splits_hot_key_across_tasks(spark, tiny_partitions):
    docs = make_skewed_documents(spark)
    joined_df = join_lookup_table(
        docs, store_with_size(docs.groupBy("text").count()), "text"
    )
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 20_000
    assert len({row.task for row in rows if row.text == "hot"}) >= 4


def test_hot_key_deduplication_uses_skew_joins(spark, tiny_partitions):
    partitioned_df = partition_texts(
        make_skewed_documents(spark), block_bytes=1 << 16
    ).rows
    hot_id_ranges = [
        (row.first_id, row.last_id)
        for row in partitioned_df.collect()
        if row.text == "hot"
    ]
    assert hot_id_ranges == [(1, 19_999)]
    final_plan = get_physical_plan(partitioned_df).partition("== Initial Plan ==")[0]
    assert (
        re.findall(r"SortMergeJoin\S*", final_plan) == ["SortMergeJoin(skew=true)"] * 2
    )

"""Tests for the train/test split and target encoding."""

import hashlib

import pytest
from pyspark.ml.feature import TargetEncoder
from pyspark.sql import functions as F

from rooftally.operators.encoding import FEATURES_COL, fit_target_encoding
from rooftally.operators.split import (
    SPLIT,
    TRAIN,
    filter_split,
    split_at_random,
    split_train_test,
)
from rooftally.plans.training import run_feature_table
from rooftally.queries import inputs
from rooftally.schema import FEATURES, LABEL
from tests.support import collect_sorted_rows, df_from_tuples


def test_split_depends_only_on_ids_and_seed(spark):
    def expected_split(row_id: int) -> str:
        bucket = int(hashlib.md5(f"7:{row_id}".encode()).hexdigest()[:8], 16) % 100
        return "train" if bucket < 60 else "test"

    for num_partitions in (1, 5):
        split_df = split_train_test(
            spark.range(-200, 200, 1, num_partitions), ["id"], 60, seed=7
        )
        assert collect_sorted_rows(split_df, "id", SPLIT) == [
            (i, expected_split(i)) for i in range(-200, 200)
        ]


def test_rows_without_ids_are_split_by_content(spark):
    df = spark.range(6_000).select(
        (F.col("id") % 3_000).alias("a"), F.lit("x").alias("b")
    )
    assignments = (
        split_train_test(df, ["a", "b"]).select("a", SPLIT).distinct().collect()
    )
    assert len(assignments) == 3_000
    assert sum(row[SPLIT] == TRAIN for row in assignments) == pytest.approx(
        2_400, abs=90
    )


def test_random_split_is_stable_across_actions(spark):
    split_df = split_at_random(spark.range(3_000).repartition(4))
    train_rows = collect_sorted_rows(filter_split(split_df, TRAIN), "id")
    assert len(train_rows) == pytest.approx(2_400, abs=90)
    assert collect_sorted_rows(
        filter_split(split_df.filter("id < 500").coalesce(1), TRAIN), "id"
    ) == [row for row in train_rows if row < (500,)]


def test_null_category_contributes_to_prior_and_is_encoded_as_prior(spark, either_size):
    rows = [("a", 1), ("a", 3), ("b", 8), (None, 12)]
    encoder = fit_target_encoding(
        df_from_tuples(spark, rows, f"c string, {LABEL} double"), 10, ["c"]
    )
    encoded = encoder.encode(
        df_from_tuples(spark, [("a",), ("b",), ("A",), (None,)], "c string")
    )
    assert encoder.prior == 6
    assert collect_sorted_rows(encoded) == [
        (None, 6, 1),
        ("A", 6, 1),
        ("a", 64 / 12, 0),
        ("b", 68 / 11, 0),
    ]


def test_target_encoding_matches_mllib(spark):
    df = spark.range(500).select(
        F.floor(F.sqrt("id")).alias("code"), F.sin("id").alias(LABEL)
    )
    mllib_encoder = TargetEncoder(
        inputCol="code",
        outputCol="theirs",
        labelCol=LABEL,
        targetType="continuous",
        smoothing=10,
    )
    mllib_df = (
        mllib_encoder.fit(df)
        .transform(df)
        .withColumn("c", F.col("code").cast("string"))
    )
    for row in fit_target_encoding(mllib_df, 10, ["c"]).encode(mllib_df).collect():
        assert row.c_encoded == pytest.approx(row.theirs)


def test_feature_vector_follows_column_order(spark, odd_dir, tmp_path):
    features_df = run_feature_table(
        spark, f"{odd_dir}/{inputs.ARCHIVE_FILE}", str(tmp_path)
    )
    assert tuple(name for name in features_df.columns if name in FEATURES) == FEATURES
    for row in features_df.collect():
        assert row[FEATURES_COL].toArray().tolist() == [row[name] for name in FEATURES]

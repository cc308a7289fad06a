"""Target encoding: each category is encoded as the smoothed mean log price of its listings."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.operators.lookup import SizedTable, attach, size_aggregates
from rooftally.operators.reshape import add_missing_names
from rooftally.operators.split import SPLIT, TEST, TRAIN
from rooftally.schema import CATEGORICAL_COLUMNS, FEATURES, LABEL, encoded_name
from rooftally.sources.scratch import materialize

FEATURES_COL = "features"


def build_category_lookups(
    mappings: DataFrame, columns: Sequence[str]
) -> dict[str, SizedTable]:
    """Split the mappings into one (<column>, <column>_encoded) lookup per categorical column.

    Each lookup is sized separately, so a high-cardinality column such as street doesn't prevent
    the others from being broadcast.
    """
    selected_df = mappings.filter(F.col("cat_col").isin(*columns))
    size_stats = (
        selected_df.groupBy("cat_col").agg(*size_aggregates(mappings)).collect()
    )
    sizes = {
        name: (row_count, size_bytes) for name, row_count, size_bytes in size_stats
    }
    lookups = {}
    for name in columns:
        lookup_df = mappings.filter(F.col("cat_col") == name).select(
            "category", "encoded"
        )
        lookups[name] = SizedTable(
            lookup_df.toDF(name, encoded_name(name)), *sizes.get(name, (0, 0))
        )
    return lookups


@dataclass(frozen=True)
class TargetEncoder:
    """A fitted target encoder.

    `mappings` has (cat_col, category, encoded). Null and unseen categories fall back to `prior`.
    """

    mappings: DataFrame
    prior: float | None
    lookups: Mapping[str, SizedTable]

    @classmethod
    def from_mappings(
        cls,
        mappings: DataFrame,
        prior: float | None,
        columns: Sequence[str] = CATEGORICAL_COLUMNS,
    ) -> Self:
        mappings = mappings.select("cat_col", "category", "encoded")
        return cls(mappings, prior, build_category_lookups(mappings, columns))

    def encode(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """Add each `<column>_encoded`, and `fallback_count` for how many fell back to the prior."""
        input_cols = list(columns or self.lookups)
        output_cols = [encoded_name(name) for name in input_cols]
        df = df.drop(*output_cols)
        for name in input_cols:
            df = attach(df, self.lookups[name], [name])
        prior = F.lit(self.prior).cast("double")
        fallback_count = F.expr(
            " + ".join(f"int(`{column}` IS NULL)" for column in output_cols)
        )
        filled_cols = {column: F.coalesce(column, prior) for column in output_cols}
        return df.withColumns({**filled_cols, "fallback_count": fallback_count})

    def encode_as(self, df: DataFrame, column: str, category: str) -> DataFrame:
        """Set `<column>_encoded` to one category's encoding for all rows, without a join."""
        match = self.lookups[column].frame.filter(F.col(column) == category).first()
        value = match[encoded_name(column)] if match else self.prior
        return df.withColumn(encoded_name(column), F.lit(value).cast("double"))


def aggregate_label_totals(
    listings: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Compute the listing count and label sum per category, including nulls, in one shuffle."""
    return (
        listings.unpivot([LABEL], list(columns), "cat_col", "category")
        .groupBy("cat_col", "category")
        .agg(F.count(LABEL).alias("listing_count"), F.sum(LABEL).alias("label_sum"))
    )


def compute_prior(totals: DataFrame) -> float | None:
    """Return the global mean label from the output of `aggregate_label_totals`.

    The totals count every listing once per column, which leaves the mean unchanged.
    """
    return totals.agg(F.try_divide(F.sum("label_sum"), F.sum("listing_count"))).first()[
        0
    ]


def add_smoothed_encoding(
    totals: DataFrame, prior: float | None, smoothing: float
) -> DataFrame:
    """Add `encoded`, the category mean shrunk towards `prior` with pseudo-count `smoothing`."""
    prior_mean = F.lit(prior).cast("double")
    encoded = (F.col("label_sum") + smoothing * prior_mean) / (
        F.col("listing_count") + smoothing
    )
    return totals.withColumns({"encoded": encoded, "prior": prior_mean})


def drop_null_categories(encodings: DataFrame) -> DataFrame:
    """Drop null categories, which contribute to the prior but are never looked up."""
    return encodings.filter(F.col("category").isNotNull())


def fit_target_encoding(
    train_df: DataFrame,
    smoothing: float = 10.0,
    columns: Sequence[str] = CATEGORICAL_COLUMNS,
) -> TargetEncoder:
    """Fit a target encoder on labelled training listings in a single scan."""
    totals = materialize(aggregate_label_totals(train_df, columns))
    prior = compute_prior(totals)
    return TargetEncoder.from_mappings(
        drop_null_categories(add_smoothed_encoding(totals, prior, smoothing)),
        prior,
        columns,
    )


def assemble_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Assemble the features, in the given order, into a vector column for MLlib."""
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES_COL).transform(
        df
    )


def encoding_coverage(
    listings: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Report how often the test split falls back to the prior, per categorical column."""
    category_counts = (
        listings.unpivot([SPLIT], list(columns), "cat_col", "category")
        .groupBy("cat_col", "category")
        .agg(*(F.count_if(F.col(SPLIT) == name).alias(name) for name in (TRAIN, TEST)))
    )
    has_category = F.col("category").isNotNull()
    train_count = F.col(TRAIN)
    test_count = F.col(TEST)
    column_stats = category_counts.groupBy("cat_col").agg(
        F.count_if(has_category & (train_count > 0)).alias("train_categories"),
        F.count_if(has_category & (train_count == 1)).alias("single_row_categories"),
        F.sum(test_count).alias("test_rows"),
        F.sum(F.when(~has_category, test_count)).alias("null_rows"),
        F.sum(F.when(has_category & (train_count == 0), test_count)).alias(
            "unseen_rows"
        ),
    )
    fallback_percent = F.try_divide(
        100 * (F.col("null_rows") + F.col("unseen_rows")), "test_rows"
    )
    coverage_df = add_missing_names(column_stats, "cat_col", columns).fillna(0)
    return coverage_df.withColumn("fallback_percent", fallback_percent)

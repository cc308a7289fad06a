"""Training job: remove outliers, split and encode listings, fit both models and evaluate the blend."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.operators.encoding import (
    TargetEncoder,
    assemble_features,
    fit_target_encoding,
)
from rooftally.operators.form import fill_default_counts, known_wards
from rooftally.operators.metrics import regression_metrics
from rooftally.operators.models import (
    MODEL_NAMES,
    PriceModels,
    prediction_name,
    prepare_training_rows,
)
from rooftally.operators.outliers import filter_quantile_fence
from rooftally.operators.scoring import blend_predictions
from rooftally.operators.split import (
    SPLIT,
    TEST,
    TRAIN,
    derive_label,
    filter_split,
    split_at_random,
    split_train_test,
)
from rooftally.schema import (
    AREA,
    CLEANED_LISTINGS,
    FEATURES,
    LABEL,
    LISTING_ID,
    PRICE,
    TOTAL_PRICE,
)
from rooftally.settings import TrainingSettings
from rooftally.sources.bundle import Bundle, save_bundle
from rooftally.sources.cleaned import read_cleaned_listings
from rooftally.sources.scratch import scratch_scope, materialize
from rooftally.sources.tables import write_table

log = logging.getLogger(__name__)


def split_listings(
    listings: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Remove price and area outliers, derive the label and assign a train/test split.

    Listings without a `listing_id` are split by content, which keeps duplicates in the same split.
    """
    labeled_df = derive_label(
        filter_quantile_fence(listings, [PRICE, AREA], settings.fence)
    )
    if settings.random_split:
        return split_at_random(labeled_df, settings.train_percent, settings.seed)
    split_keys = (
        [LISTING_ID] if LISTING_ID in listings.columns else list(CLEANED_LISTINGS)
    )
    return split_train_test(
        labeled_df, split_keys, settings.train_percent, settings.seed
    )


@dataclass(frozen=True)
class FeatureTable:
    """Numeric features for both splits, and the encoder fitted on the training set."""

    rows: DataFrame
    encoder: TargetEncoder

    @classmethod
    def of(
        cls, split_df: DataFrame, settings: TrainingSettings = TrainingSettings()
    ) -> Self:
        encoder = fit_target_encoding(filter_split(split_df, TRAIN), settings.smoothing)
        id_cols = [LISTING_ID] if LISTING_ID in split_df.columns else []
        feature_cols = (F.col(name).cast("double") for name in FEATURES)
        encoded_df = encoder.encode(fill_default_counts(split_df))
        return cls(
            encoded_df.select(*id_cols, SPLIT, *feature_cols, TOTAL_PRICE, LABEL),
            encoder,
        )

    def with_vectors(self) -> DataFrame:
        """Return the rows with an added feature vector column."""
        return assemble_features(self.rows)

    def stored(self) -> Self:
        return FeatureTable(materialize(self.rows), self.encoder)


@dataclass(frozen=True)
class TrainingResult:
    """The result of a training run. `models` is None if the training set was empty."""

    features: FeatureTable
    train_rows: int
    models: PriceModels | None

    def test_predictions(self) -> DataFrame:
        """Return the test set with each model's predicted log price, or nulls if none was fitted."""
        test_df = filter_split(self.features.rows, TEST)
        if self.models:
            return self.models.predict(test_df)
        null_prediction = F.lit(None).cast("double")
        return test_df.withColumns(
            {prediction_name(name): null_prediction for name in MODEL_NAMES}
        )

    def metrics(self) -> DataFrame:
        """Return one row with the split sizes and the blend's test metrics on the price scale."""
        metrics_df = regression_metrics(blend_predictions(self.test_predictions()))
        report_df = metrics_df.select(
            F.lit(self.train_rows).cast("long").alias("train_rows"), "*"
        )
        return report_df.withColumnRenamed("listing_count", "test_rows")

    def bundle(self) -> Bundle:
        """Package the encoder and models as a bundle for quoting."""
        if self.models is None:
            raise ValueError(
                "There were no training rows, so there is no model to publish."
            )
        trees = self.models.as_tree_table(self.features.rows.sparkSession)
        return Bundle(self.features.encoder, FEATURES, trees)


def train(
    listings: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    model_names: Sequence[str] = MODEL_NAMES,
) -> TrainingResult:
    """Fit the target encoder and the named models on the training split of cleaned listings."""
    features = FeatureTable.of(split_listings(listings, settings), settings).stored()
    train_df = filter_split(features.rows, TRAIN)
    row_count = train_df.count()
    if row_count == 0:
        return TrainingResult(features, row_count, None)
    log.info("Fitting on %d listings", row_count)
    training_data = prepare_training_rows(train_df, row_count)
    return TrainingResult(
        features,
        row_count,
        PriceModels.fit(training_data, features.encoder, settings, model_names),
    )


@scratch_scope()
def run_feature_table(
    spark: SparkSession,
    listings: str,
    output: str,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Write the feature columns and feature vector, for experimenting with other models."""
    split_df = split_listings(read_cleaned_listings(spark, listings), settings)
    return write_table(FeatureTable.of(split_df, settings).with_vectors(), output)


def run_training(
    spark: SparkSession,
    listings: str,
    bundle: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train on the cleaned table or CSV at `listings` and return the held-out metrics.

    If `bundle` is given, the model bundle is published there together with those metrics.
    """
    cleaned_df = read_cleaned_listings(spark, listings)
    result = train(cleaned_df, settings)
    metrics_df = materialize(result.metrics())
    report = metrics_df.first().asDict()
    log.info("Held-out accuracy: %s", report)
    if bundle and result.models:
        save_bundle(
            result.bundle(), known_wards(cleaned_df), bundle, {"report": report}
        )
    elif bundle:
        log.warning(
            "No training rows in %s; nothing was published to %s", listings, bundle
        )
    return metrics_df


def run_train_model(
    spark: SparkSession,
    listings: str,
    model_name: str,
    output: str,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Fit one model, `rf` or `gbt`, and save it with its encoder at `output`.

    Return the predicted log price for each test listing. Nothing is saved if the training set is empty.
    """
    if model_name not in MODEL_NAMES:
        raise ValueError(
            f"There is no model '{model_name}'. Choose from: {', '.join(MODEL_NAMES)}"
        )
    result = train(read_cleaned_listings(spark, listings), settings, [model_name])
    test_df = result.test_predictions()
    output_cols = (LISTING_ID, LABEL, prediction_name(model_name))
    predictions_df = test_df.select(
        *(name for name in output_cols if name in test_df.columns)
    )
    if result.models is None:
        return predictions_df.limit(0)
    result.models.save(spark, output)
    return predictions_df


@scratch_scope()
def run_predict(
    spark: SparkSession, listings: str, model: str, output: str
) -> DataFrame:
    """Write the cleaned `listings` with log prices predicted by a model saved by `train-model`."""
    models = PriceModels.load(spark, model)
    cleaned_df = read_cleaned_listings(spark, listings)
    predictions_df = models.predict(
        models.encoder.encode(fill_default_counts(cleaned_df))
    )
    output_cols = [*cleaned_df.columns, *map(prediction_name, models.by_name)]
    return write_table(predictions_df.select(output_cols), output)

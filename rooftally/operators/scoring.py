"""Score listings with a model bundle: encode features, predict, blend and format prices."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.pricing import blend, from_log_price
from rooftally.functions.trees import Tree, build_ensemble_predictor
from rooftally.operators.encoding import TargetEncoder
from rooftally.operators.models import MODEL_NAMES, prediction_name
from rooftally.operators.split import derive_label
from rooftally.schema import AREA, DISTRICT, LISTING_ID, TOTAL_PRICE
from rooftally.settings import FOREST_WEIGHT


class BundleError(ValueError):
    """Raised when a model bundle is missing, incomplete or invalid."""


@dataclass(frozen=True)
class Bundle:
    """Model artifacts for scoring: the target encoder, ordered feature names and tree table."""

    encoder: TargetEncoder
    features: tuple[str, ...]
    trees: DataFrame

    @cached_property
    def predictor(self) -> Callable[..., Column]:
        """A function that maps feature columns to a struct of both models' log prices."""
        models = {prediction_name(name): self._trees_of(name) for name in MODEL_NAMES}
        return build_ensemble_predictor(
            self.trees.sparkSession, models, len(self.features)
        )

    def _trees_of(self, model_name: str) -> Iterator[Tree]:
        """Yield a model's trees in order, fetching one partition at a time."""
        model_trees = self.trees.filter(F.col("model_name") == model_name).orderBy(
            "tree_id"
        )
        fields = model_trees.select(
            "tree_weight", *(f"nodes.{name}" for name in Tree._fields[1:])
        )
        row = None
        for row in fields.toLocalIterator():
            if None in row:
                raise BundleError(f"A tree of the model '{model_name}' is incomplete.")
            yield Tree(*row)
        if row is None:
            raise BundleError(f"The bundle has no trees for the model '{model_name}'.")


def predict_models(encoded: DataFrame, bundle: Bundle) -> DataFrame:
    """Add the predicted log prices `p_rf` and `p_gbt`. Only the features are sent to Python."""
    predictions = bundle.predictor(
        *(F.col(name).cast("double") for name in bundle.features)
    )
    return encoded.withColumn("_logs", predictions).select(*encoded.columns, "_logs.*")


def blend_predictions(
    predictions: DataFrame, forest_weight: float = FOREST_WEIGHT
) -> DataFrame:
    """Add the blended log price (`avg_log`) and its value on the original scale (`pred_real`)."""
    blended = blend(F.col("p_rf"), F.col("p_gbt"), forest_weight)
    return predictions.withColumns(
        {"avg_log": blended, "pred_real": from_log_price(blended)}
    )


def score_listings(listings: DataFrame, bundle: Bundle) -> DataFrame:
    """Add encoded features, log prices and `pred_real` to complete listings or requests."""
    return blend_predictions(predict_models(bundle.encoder.encode(listings), bundle))


def price_quotes(scored: DataFrame) -> DataFrame:
    """Add the price in billions and in millions per square metre, as numbers and formatted text."""
    price_billions = F.col("pred_real") / 1000
    price_per_m2 = F.when(F.col(AREA) > 0, F.try_divide("pred_real", AREA))
    return scored.withColumns(
        {
            "price_billion": price_billions,
            "price_per_m2": price_per_m2,
            "price_billion_text": F.format_number(price_billions, 2),
            "price_per_m2_text": F.format_number(price_per_m2, 1),
        }
    )


def appraise(listings: DataFrame, bundle: Bundle) -> DataFrame:
    """Score listings and add `price_ratio` (asking / predicted); below 1 means underpriced."""
    ratio = F.when(F.col("pred_real") > 0, F.try_divide(TOTAL_PRICE, "pred_real"))
    return score_listings(derive_label(listings), bundle).withColumn(
        "price_ratio", ratio
    )


def top_underpriced(appraised: DataFrame, count: int = 10) -> DataFrame:
    """Return the `count` most underpriced listings per district, with their `rank_no`.

    Spark also applies the rank limit before the shuffle, so each task emits at most `count` rows
    per district, regardless of the district's size.
    """
    district_window = Window.partitionBy(DISTRICT).orderBy("price_ratio", LISTING_ID)
    return (
        appraised.filter(
            F.col(DISTRICT).isNotNull() & (F.col(TOTAL_PRICE) < F.col("pred_real"))
        )
        .withColumn("rank_no", F.row_number().over(district_window))
        .filter(F.col("rank_no") <= count)
    )

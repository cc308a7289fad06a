"""Scoring jobs that use a model bundle: quotes, price lists and listing appraisals."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.functions.pricing import percent_error
from rooftally.operators.encoding import (
    TargetEncoder,
    assemble_features,
    build_category_lookups,
)
from rooftally.operators.form import (
    CHOICE_COLUMNS,
    QuoteForm,
    fill_default_counts,
    fill_defaults,
)
from rooftally.operators.scoring import (
    Bundle,
    appraise,
    blend_predictions,
    predict_models,
    price_quotes,
    score_listings,
)
from rooftally.operators.split import derive_label
from rooftally.plans.cleaning import clean_listings
from rooftally.plans.encodings import EncodingStore
from rooftally.schema import (
    AREA,
    BEDROOMS,
    CATEGORICAL_COLUMNS,
    DISTRICT,
    FLOORS,
    HOUSING_TYPE,
    LEGAL_PAPER,
    QUOTE_REQUESTS,
    REQUEST_ID,
    ROW_ID,
    SIZE_COLUMNS,
    STREET,
    TOTAL_PRICE,
    WARD,
    to_ddl,
)
from rooftally.settings import CleaningRules, FormRules
from rooftally.sources.bundle import BundleFolder, load_bundle
from rooftally.sources.cleaned import read_cleaned_listings
from rooftally.sources.scratch import scratch_scope
from rooftally.sources.tables import read_raw_listings, read_table, write_table

QUOTE_COLUMNS = (
    REQUEST_ID,
    "is_valid",
    "p_rf",
    "p_gbt",
    "pred_real",
    "price_billion",
    "price_per_m2",
    "price_billion_text",
    "price_per_m2_text",
)


def _load_locations(
    spark: SparkSession, folder: BundleFolder, listings: str | None
) -> DataFrame:
    return read_cleaned_listings(spark, listings) if listings else folder.wards()


def load_form(
    spark: SparkSession,
    bundle: str,
    listings: str | None = None,
    rules: FormRules = FormRules(),
) -> QuoteForm:
    """Load only the quote form, for validating requests without scoring them."""
    folder = BundleFolder(spark, bundle)
    lookups = build_category_lookups(folder.mappings(), CHOICE_COLUMNS)
    return QuoteForm.offering(_load_locations(spark, folder, listings), lookups, rules)


@dataclass(frozen=True)
class Quoter:
    """A model bundle and its input form, shared by the batch and streaming quote jobs."""

    bundle: Bundle
    form: QuoteForm

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        bundle: str,
        listings: str | None = None,
        rules: FormRules = FormRules(),
        encodings: str | None = None,
    ) -> Self:
        """Load a model bundle and build its quote form.

        Ward options come from the cleaned `listings` if given, otherwise from the bundle.
        The stored `encodings`, if given, override the bundle's encodings.
        """
        folder = BundleFolder(spark, bundle)
        model_bundle = folder.bundle()
        if encodings:
            model_bundle = replace(
                model_bundle, encoder=EncodingStore(spark, encodings).encoder()
            )
        locations_df = _load_locations(spark, folder, listings)
        return cls(
            model_bundle,
            QuoteForm.offering(locations_df, model_bundle.encoder.lookups, rules),
        )

    def quote(self, requests: DataFrame) -> DataFrame:
        """Fill defaults, validate and price each request. Invalid ones are flagged but still priced."""
        return price_quotes(score_listings(self.form.complete(requests), self.bundle))

    def price_list(self) -> DataFrame:
        """Price a default-sized home for every combination of form options."""
        encoder = self.bundle.encoder
        choices_df = encoder.encode(
            self.form.every_choice(), [DISTRICT, WARD, *CHOICE_COLUMNS]
        )
        encoded_df = encoder.encode_as(choices_df, STREET, self.form.rules.street)
        priced_df = price_quotes(
            blend_predictions(predict_models(encoded_df, self.bundle))
        )
        return priced_df.select(
            DISTRICT, WARD, HOUSING_TYPE, LEGAL_PAPER, "pred_real", "price_per_m2"
        )


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Select the request ID and form fields and deduplicate. Retries are exact duplicates."""
    return requests.select(REQUEST_ID, *CATEGORICAL_COLUMNS, *SIZE_COLUMNS).distinct()


def encode_requests(
    requests: DataFrame,
    encoder: TargetEncoder,
    feature_names: Sequence[str],
    rules: FormRules = FormRules(),
) -> DataFrame:
    """Encode each request as feature columns and a feature vector, in `feature_names` order."""
    encoded_df = encoder.encode(fill_defaults(distinct_requests(requests), rules))
    feature_cols = (F.col(name).cast("double") for name in feature_names)
    return assemble_features(
        encoded_df.select(REQUEST_ID, *feature_cols, "fallback_count"), feature_names
    )


def form_defaults_error(
    listings: DataFrame, bundle: Bundle, rules: FormRules = FormRules()
) -> DataFrame:
    """Measure the accuracy lost to the form's default street and bedroom count, per housing type."""
    baseline_df = score_listings(derive_label(listings), bundle).select(
        HOUSING_TYPE,
        TOTAL_PRICE,
        *bundle.features,
        F.col("pred_real").alias("pred_full")
    )
    defaulted_df = bundle.encoder.encode_as(baseline_df, STREET, rules.street)
    defaulted_df = defaulted_df.withColumn(BEDROOMS, F.lit(rules.bedrooms))
    comparison_df = blend_predictions(predict_models(defaulted_df, bundle))
    actual = F.col(TOTAL_PRICE)
    pred_full = F.col("pred_full")
    pred_form = F.col("pred_real")
    return comparison_df.groupBy(HOUSING_TYPE).agg(
        F.count("*").alias("listing_count"),
        F.avg(percent_error(actual, pred_full)).alias("mape_full"),
        F.avg(percent_error(actual, pred_form)).alias("mape_form"),
        F.avg(F.abs(pred_full - pred_form)).alias("mean_abs_shift"),
    )


@scratch_scope()
def run_quotes(
    spark: SparkSession,
    requests: str,
    bundle: str,
    output: str,
    listings: str | None = None,
    rules: FormRules = FormRules(),
    encodings: str | None = None,
) -> DataFrame:
    """Validate and price every request in the table at `requests`; write the quotes to `output`."""
    quoter = Quoter.load(spark, bundle, listings, rules, encodings)
    quotes_df = quoter.quote(
        distinct_requests(read_table(spark, requests, QUOTE_REQUESTS))
    )
    return write_table(quotes_df.select(*QUOTE_COLUMNS), output)


def quote_one(
    spark: SparkSession,
    bundle: str,
    district: str,
    ward: str,
    housing_type: str,
    legal_paper: str,
    area: float | None = None,
    floors: int | None = None,
    listings: str | None = None,
    rules: FormRules = FormRules(),
) -> DataFrame:
    """Price a single quote request with a model bundle."""
    choices = {
        DISTRICT: district,
        WARD: ward,
        HOUSING_TYPE: housing_type,
        LEGAL_PAPER: legal_paper,
    }
    sizes = {AREA: None if area is None else float(area), FLOORS: floors}
    request_df = spark.createDataFrame([{**choices, **sizes}], to_ddl(QUOTE_REQUESTS))
    quote_df = Quoter.load(spark, bundle, listings, rules).quote(request_df)
    return quote_df.select(*QUOTE_COLUMNS).drop(REQUEST_ID)


@scratch_scope()
def run_price_list(
    spark: SparkSession,
    bundle: str,
    output: str,
    listings: str | None = None,
    rules: FormRules = FormRules(),
) -> DataFrame:
    """Write a quote for every available ward, housing type and legal status to `output`."""
    return write_table(Quoter.load(spark, bundle, listings, rules).price_list(), output)


@scratch_scope()
def run_appraisal(
    spark: SparkSession,
    raw: str,
    bundle: str,
    output: str,
    rules: CleaningRules = CleaningRules(),
    form_rules: FormRules = FormRules(),
) -> DataFrame:
    """Clean the raw listings at `raw` and write their asking and predicted prices to `output`."""
    model_bundle = load_bundle(spark, bundle)
    cleaned_df = clean_listings(read_raw_listings(spark, raw), rules).listings
    appraisals_df = appraise(fill_default_counts(cleaned_df, form_rules), model_bundle)
    return write_table(
        appraisals_df.select(ROW_ID, DISTRICT, TOTAL_PRICE, "pred_real", "price_ratio"),
        output,
    )

"""Rejection reasons and per-stage row counts for the cleaning pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.functions.numbers import is_within_bounds
from rooftally.functions.text import digest
from rooftally.operators.dedup import total_copies
from rooftally.operators.fields import convert_fields, null_missing_marks
from rooftally.operators.lookup import attach, null_unlisted, store_with_size
from rooftally.operators.outliers import filter_valid_ranges, mark_group_outliers
from rooftally.operators.reshape import alias_columns, explode_rows
from rooftally.plans.cleaning import distinct_listings, read_raw
from rooftally.schema import (
    ADVERT_COLUMNS,
    AREA,
    CLEANED_LISTINGS,
    DISTRICT,
    FLOORS,
    HOUSING_TYPE,
    PRICE,
    ROW_ID,
    SEGMENT_COLUMNS,
)
from rooftally.settings import CleaningRules
from rooftally.sources.scratch import scratch_scope, materialize
from rooftally.sources.tables import write_table

_RANGE_REASONS = {AREA: "area", PRICE: "price", FLOORS: "floors"}


def _store_rule_fields(
    listings: DataFrame, rules: CleaningRules, *carried: str
) -> DataFrame:
    """Materialize the typed columns that the cleaning rules check, plus the `carried` columns."""
    return materialize(
        convert_fields(listings).select(*carried, *SEGMENT_COLUMNS, *rules.ranges)
    )


def _with_rejection_reason(
    typed: DataFrame, distinct: DataFrame, rules: CleaningRules, *carried: str
) -> DataFrame:
    """Return the `carried` columns with each row's first failed rule as `reason`, or null if valid.

    Price outlier fences are computed from `distinct`, the typed and deduplicated listings.
    """
    in_range_df = filter_valid_ranges(distinct, rules.ranges)
    reject_conditions = {}
    for name, bounds in rules.ranges.items():
        reject_conditions[f"{_RANGE_REASONS[name]}_missing"] = F.col(name).isNull()
        reject_conditions[f"{_RANGE_REASONS[name]}_range"] = ~is_within_bounds(
            F.col(name), bounds
        )
    reject_conditions["no_group"] = (
        F.col(DISTRICT).isNull() | F.col(HOUSING_TYPE).isNull()
    )
    reject_conditions["outlier"] = F.col("is_outlier")
    reason = F.coalesce(
        *(F.when(condition, name) for name, condition in reject_conditions.items())
    )
    flagged_df = mark_group_outliers(
        typed, in_range_df, SEGMENT_COLUMNS, PRICE, rules.price_fence
    )
    return flagged_df.select(*carried, reason.alias("reason"))


def stage_counts(raw: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Return the row, column and dropped-row counts after each cleaning stage."""
    is_valid = F.col("reason").isNull()
    reason = F.col("reason")
    stages = {
        "raw": (total_copies(), len(raw.columns)),
        "distinct": (F.count("*"), len(ADVERT_COLUMNS)),
        "in_range": (
            F.count_if(is_valid | reason.isin("no_group", "outlier")),
            len(CLEANED_LISTINGS),
        ),
        "grouped": (
            F.count_if(is_valid | (reason == "outlier")),
            len(CLEANED_LISTINGS),
        ),
        "cleaned": (F.count_if(is_valid), len(CLEANED_LISTINGS)),
    }
    stage_names = list(stages)
    distinct_df = _store_rule_fields(distinct_listings(raw), rules, "copies")
    validated_df = _with_rejection_reason(distinct_df, distinct_df, rules, "copies")
    counts_df = validated_df.agg(
        *alias_columns({name: count_expr for name, (count_expr, _) in stages.items()})
    )
    return counts_df.select(
        explode_rows(
            {
                "stage_no": F.lit(index + 1),
                "stage": F.lit(name),
                "row_count": F.col(name),
                "dropped_rows": F.col(stage_names[max(index - 1, 0)]) - F.col(name),
                "column_count": F.lit(column_count),
            }
            for index, (name, (_, column_count)) in enumerate(stages.items())
        )
    )


def rejected_listings(
    raw: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return every row rejected by cleaning, with its raw values and a `reason`.

    Duplicates also get the `first_row_id` of their advert. Rows are validated map-side, and only
    candidate duplicates are joined to look up that ID.
    """
    advert_hash = digest(*ADVERT_COLUMNS)
    has_advert_hash = F.isnotnull("advert")
    first_postings_df = distinct_listings(raw).withColumn(
        "advert", F.when(F.col("copies") > 1, advert_hash)
    )
    distinct_df = _store_rule_fields(first_postings_df, rules, "advert", ROW_ID)
    duplicate_lookup = store_with_size(
        distinct_df.filter(has_advert_hash).select(
            "advert", F.col(ROW_ID).alias("first")
        )
    )
    candidates_df = materialize(
        raw.withColumn("raw", F.struct("*"))
        .transform(null_missing_marks, ADVERT_COLUMNS)
        .withColumn("advert", advert_hash)
        .transform(convert_fields)
        .transform(_with_rejection_reason, distinct_df, rules, "raw.*", "advert")
        .transform(null_unlisted, duplicate_lookup, "advert")
        .filter(has_advert_hash | F.col("reason").isNotNull())
    )
    is_duplicate = F.col(ROW_ID) != F.col("first")
    return (
        attach(candidates_df.filter(has_advert_hash), duplicate_lookup, ["advert"])
        .unionByName(candidates_df.filter(~has_advert_hash), allowMissingColumns=True)
        .select(
            *raw.columns,
            F.when(is_duplicate, "repeat").otherwise(F.col("reason")).alias("reason"),
            F.when(is_duplicate, F.col("first")).alias("first_row_id"),
        )
        .filter(F.col("reason").isNotNull())
    )


@scratch_scope()
def run_quarantine_rejects(
    spark: SparkSession, raw: str, output: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Write the rejected rows from the table or CSV exports at `raw` to `output`, with reasons."""
    return write_table(rejected_listings(read_raw(spark, raw), rules), output)


def run_stage_counts(
    spark: SparkSession, raw: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Count rows and columns after each cleaning stage for the table or CSV exports at `raw`."""
    return stage_counts(read_raw(spark, raw), rules)

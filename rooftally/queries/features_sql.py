"""DuckDB reference SQL for the profiling and feature engineering queries."""

from rooftally.queries.cleaning_sql import CLEAN_LISTINGS, LISTING, NUMBERS, PRICE
from rooftally.schema import CATEGORICAL_COLUMNS, CLEANED_LISTINGS

SIZES = """num_floors::DOUBLE AS num_floors, num_bed_rooms::DOUBLE AS num_bed_rooms,
    squared_meter_area"""
LABELS = f"""squared_meter_area * {PRICE} AS total_price,
    ln(1 + squared_meter_area * {PRICE}) AS label_log"""
IS_TRAIN = "('0x' || md5('42:' || listing_id)[:8])::BIGINT % 100 < 80"


def _unpivot_categories(relation: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS cat_col, {name} AS category, * FROM {relation}"
        for name in CATEGORICAL_COLUMNS
    )


def build_encoding_query(relation: str, *extra_aggs: str) -> str:
    """Build a smoothed target encoding query for a labelled relation, with any extra aggregates."""
    prior = f"(SELECT avg(label_log) FROM {relation})"
    return f"""
    SELECT cat_col, category, {", ".join(("count(*) AS listing_count", *extra_aggs))},
        (sum(label_log) + 10 * {prior}) / (count(*) + 10) AS encoded, {prior} AS prior
    FROM ({_unpivot_categories(relation)}) WHERE category IS NOT NULL GROUP BY cat_col, category"""


def _build_fence_query(column: str) -> str:
    return f"""
    SELECT '{column}' AS column_name, count(*) AS value_count,
        list({column} ORDER BY {column})[(5 * count(*) + 99) // 100] AS p05,
        list({column} ORDER BY {column})[(95 * count(*) + 99) // 100] AS p95,
        p05 - (p95 - p05) / 2 AS lower_fence, p95 + (p95 - p05) / 2 AS upper_fence
    FROM archive_listings"""


SPLIT_CTES = f"""WITH
price_fence AS ({_build_fence_query(PRICE)}),
area_fence AS ({_build_fence_query("squared_meter_area")}),
fenced AS (
    SELECT * FROM archive_listings
    WHERE {PRICE} BETWEEN (SELECT lower_fence FROM price_fence)
            AND (SELECT upper_fence FROM price_fence)
        AND squared_meter_area BETWEEN (SELECT lower_fence FROM area_fence)
            AND (SELECT upper_fence FROM area_fence)),
sides AS (SELECT *, IF({IS_TRAIN}, 'train', 'test') AS split_name, {LABELS} FROM fenced),
train AS (SELECT * FROM sides WHERE split_name = 'train')"""

PROFILE_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS column_no, '{data_type}' AS data_type,
        count({name}) AS non_null_rows, count(*) - count({name}) AS null_rows
    FROM archive_listings"""
    for position, (name, data_type) in enumerate(CLEANED_LISTINGS.items(), start=1)
)

DESCRIBE_NUMERIC = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean_value,
        stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
        quantile_cont(x, 0.5) AS median_value, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM archive_listings)"""
    for name in NUMBERS.split(", ")
)

DERIVE_LABEL = f"SELECT listing_id, {LABELS} FROM archive_listings"

EXACT_QUANTILES = (
    f"{SPLIT_CTES} SELECT * FROM price_fence UNION ALL SELECT * FROM area_fence"
)

FILTER_QUANTILE_FENCE = f"{SPLIT_CTES} SELECT listing_id, {LISTING} FROM fenced"

SPLIT_TRAIN_TEST = f"{SPLIT_CTES} SELECT listing_id, split_name FROM sides"

SPLIT_MEANS = f"""{SPLIT_CTES}
SELECT split_name, count(*) AS listing_count, avg(label_log) AS mean_label_log,
    avg(total_price) AS mean_total_price
FROM sides GROUP BY split_name"""

FIT_TARGET_ENCODING = f"{SPLIT_CTES} {build_encoding_query('train')}"

REFRESH_TARGET_ENCODING = f"""{SPLIT_CTES},
together AS (
    SELECT {LISTING}, {LABELS}, false AS is_added FROM train
    UNION ALL SELECT {LISTING}, {LABELS}, true FROM ({CLEAN_LISTINGS}))
{build_encoding_query("together", "count(*) FILTER (is_added) AS added_count")}"""

_ENCODED_COLUMNS = ", ".join(
    f"""coalesce((SELECT encoded FROM encodings WHERE cat_col = '{name}' AND category = {name}),
        (SELECT avg(label_log) FROM train)) AS {name}_encoded"""
    for name in CATEGORICAL_COLUMNS
)

BUILD_FEATURE_TABLE = f"""{SPLIT_CTES}, encodings AS ({build_encoding_query("train")})
SELECT listing_id, split_name, {_ENCODED_COLUMNS}, {SIZES}, total_price, label_log FROM sides"""

ENCODING_COVERAGE = SPLIT_CTES + " UNION ALL ".join(f"""
    SELECT *, 100 * (null_rows + unseen_rows) / nullif(test_rows, 0) AS fallback_percent FROM (
        SELECT '{name}' AS cat_col, (SELECT count(DISTINCT {name}) FROM train) AS train_categories,
            (SELECT count({name}) FROM (SELECT {name} FROM train GROUP BY 1 HAVING count(*) = 1))
                AS single_row_categories,
            count(*) AS test_rows, count(*) - count({name}) AS null_rows,
            count({name}) FILTER ({name} NOT IN (SELECT {name} FROM train WHERE {name} IS NOT NULL))
                AS unseen_rows
        FROM sides WHERE split_name = 'test')""" for name in CATEGORICAL_COLUMNS)

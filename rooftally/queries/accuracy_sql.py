"""DuckDB reference SQL for the model accuracy queries."""

from rooftally.queries.cleaning_sql import CLEAN_LISTINGS
from rooftally.queries.features_sql import LABELS
from rooftally.queries.quotes_sql import build_scoring_subquery

_PRICED_CTE = f"WITH priced AS MATERIALIZED (SELECT *, {LABELS} FROM {build_scoring_subquery('archive_listings')})"


def _mape_sql(predicted: str) -> str:
    return f"avg(100 * abs(total_price - ({predicted})) / total_price)"


def _error_metrics_sql(predicted: str) -> str:
    error = f"total_price - ({predicted})"
    return f"""avg(abs({error})) AS mae, sqrt(avg(pow({error}, 2))) AS rmse,
        {_mape_sql(predicted)} AS mape"""


PREDICT_LISTINGS = f"""{_PRICED_CTE}
SELECT listing_id, total_price, p_rf, p_gbt, avg_log, pred_real,
    100 * abs(total_price - pred_real) / total_price AS ape
FROM priced"""

EVALUATE_BUNDLE = _PRICED_CTE + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS model_name, count(*) AS listing_count, avg(total_price) AS mean_price,
        CASE WHEN count(DISTINCT total_price) > 1
            THEN 1 - sum(pow(total_price - ({price}), 2)) / regr_sxx(total_price, total_price)
        END AS r2,
        {_error_metrics_sql(price)}, 100 * mae / mean_price AS mae_percent,
        100 * rmse / mean_price AS rmse_percent
    FROM priced"""
    for name, price in (
        ("rf", "exp(p_rf) - 1"),
        ("gbt", "exp(p_gbt) - 1"),
        ("blend", "pred_real"),
    )
)

ERRORS_BY_SEGMENT = f"""{_PRICED_CTE}
SELECT district, type_of_housing, count(*) AS listing_count, avg(total_price) AS mean_price,
    avg(pred_real) AS mean_predicted, {_error_metrics_sql("pred_real")}
FROM priced GROUP BY district, type_of_housing"""

BLEND_WEIGHT_SWEEP = f"""{_PRICED_CTE},
weighted AS (SELECT *, unnest(range(0, 101, 10))::INTEGER AS rf_percent FROM priced)
SELECT *, row_number() OVER (ORDER BY rmse, rf_percent) = 1 AS is_best
FROM (
    SELECT rf_percent,
        {_error_metrics_sql("exp(rf_percent / 100 * p_rf + (1 - rf_percent / 100) * p_gbt) - 1")}
    FROM weighted GROUP BY rf_percent)"""

FORM_DEFAULTS_ERROR = f"""{_PRICED_CTE},
as_asked AS (SELECT * REPLACE ('Unknown' AS street, 3 AS num_bed_rooms) FROM archive_listings)
SELECT type_of_housing, count(*) AS listing_count, {_mape_sql("pred_real")} AS mape_full,
    {_mape_sql("pred_form")} AS mape_form, avg(abs(pred_real - pred_form)) AS mean_abs_shift
FROM priced JOIN (SELECT listing_id, pred_real AS pred_form FROM {build_scoring_subquery("as_asked")})
    USING (listing_id)
GROUP BY type_of_housing"""

TOP_UNDERPRICED_LISTINGS = f"""{_PRICED_CTE}
SELECT district,
    row_number() OVER (PARTITION BY district ORDER BY total_price / pred_real, listing_id)::INTEGER
        AS rank_no,
    listing_id, total_price, pred_real, total_price / pred_real AS price_ratio
FROM priced WHERE district IS NOT NULL AND total_price < pred_real QUALIFY rank_no <= 10"""

APPRAISE_NEW_LISTINGS = f"""
WITH fresh AS (
    SELECT * REPLACE (
        coalesce(num_floors, 3) AS num_floors, coalesce(num_bed_rooms, 3) AS num_bed_rooms),
        {LABELS}
    FROM ({CLEAN_LISTINGS}))
SELECT row_id, district, total_price, pred_real,
    CASE WHEN pred_real > 0 THEN total_price / pred_real END AS price_ratio
FROM {build_scoring_subquery("fresh")}"""

"""DuckDB reference SQL for the quote queries. Scoring traverses each tree node by node."""

from rooftally.queries.features_sql import SIZES, SPLIT_CTES
from rooftally.schema import CATEGORICAL_COLUMNS, FEATURES


def _encoded(relation: str) -> str:
    lookup_exprs = {name: f"{name}_map.encoded" for name in CATEGORICAL_COLUMNS}
    columns = ", ".join(
        f"coalesce({expr}, (SELECT global_mean FROM bundle_header)) AS {name}_encoded"
        for name, expr in lookup_exprs.items()
    )
    fallback_count = " + ".join(
        f"({expr} IS NULL)::INTEGER" for expr in lookup_exprs.values()
    )
    joins = " ".join(
        f"""LEFT JOIN bundle_mappings AS {name}_map
        ON {name}_map.cat_col = '{name}' AND {name}_map.category = homes.{name}"""
        for name in CATEGORICAL_COLUMNS
    )
    return f"""SELECT homes.*, {columns}, {fallback_count} AS fallback_count
        FROM {relation} AS homes {joins}"""


def build_scoring_subquery(relation: str) -> str:
    """Build a subquery that scores each row, adding `p_rf`, `p_gbt`, `avg_log` and `pred_real`."""
    return f"""(
    WITH RECURSIVE
    points AS MATERIALIZED (
        SELECT *, row_number() OVER () AS point, [{", ".join(FEATURES)}] AS x
        FROM ({_encoded(relation)})),
    tree_nodes AS MATERIALIZED (
        SELECT tree_id, model_name, tree_weight, generate_subscripts(nodes, 1) - 1 AS node,
            unnest(nodes, recursive := true)
        FROM bundle_trees),
    walk AS (
        SELECT point, x, unnest((SELECT list(tree_id) FROM bundle_trees)) AS tree_id, 0 AS node
        FROM points
        UNION ALL
        SELECT point, x, tree_id, IF(x[feature_index + 1] <= threshold, left_child, right_child)
        FROM walk JOIN tree_nodes USING (tree_id, node) WHERE leaf_value IS NULL),
    sums AS (
        SELECT point,
            sum(tree_weight * leaf_value ORDER BY tree_id) FILTER (model_name = 'rf') AS p_rf,
            sum(tree_weight * leaf_value ORDER BY tree_id) FILTER (model_name = 'gbt') AS p_gbt
        FROM walk JOIN tree_nodes USING (tree_id, node) WHERE leaf_value IS NOT NULL GROUP BY point)
    SELECT *, 0.6 * p_rf + 0.4 * p_gbt AS avg_log, exp(avg_log) - 1 AS pred_real
    FROM points JOIN sums USING (point))"""


def _build_categories_query(column: str) -> str:
    return f"SELECT category FROM bundle_mappings WHERE cat_col = '{column}'"


CHECKED_REQUESTS = f"""WITH
completed AS (
    SELECT DISTINCT ON (request_id) request_id, session_id, requested_at,
        nullif(district, '') AS district, nullif(ward, '') AS ward,
        coalesce(nullif(street, ''), 'Unknown') AS street,
        nullif(type_of_housing, '') AS type_of_housing, nullif(legal_paper, '') AS legal_paper,
        coalesce(num_floors, 3) AS num_floors, coalesce(num_bed_rooms, 3) AS num_bed_rooms,
        IF(NOT isnan(squared_meter_area), squared_meter_area, 50) AS squared_meter_area
    FROM quote_requests),
checked AS (
    SELECT *, location_ok AND type_ok AND legal_ok AND size_ok AS is_valid FROM (
        SELECT *,
            EXISTS (SELECT 1 FROM archive_listings AS listing
                WHERE listing.district = completed.district AND listing.ward = completed.ward)
                AS location_ok,
            coalesce(type_of_housing IN ({_build_categories_query("type_of_housing")}), false) AS type_ok,
            coalesce(legal_paper IN ({_build_categories_query("legal_paper")}), false) AS legal_ok,
            squared_meter_area >= 10 AND num_floors >= 1 AS size_ok
        FROM completed))"""

QUOTED_REQUESTS = f"""{CHECKED_REQUESTS},
quoted AS (
    SELECT *, pred_real / 1000 AS price_billion,
        CASE WHEN squared_meter_area > 0 THEN pred_real / squared_meter_area END AS price_per_m2
    FROM {build_scoring_subquery("checked")})"""

DISTRICT_WARD_MAP = """
WITH pairs AS (
    SELECT * FROM (SELECT DISTINCT district, ward FROM archive_listings WHERE district IS NOT NULL)
    QUALIFY ward IS NOT NULL OR count(ward) OVER (PARTITION BY district) = 0)
SELECT district, ward, dense_rank() OVER (ORDER BY district)::INTEGER AS district_no,
    IF(ward IS NULL, NULL, row_number() OVER (PARTITION BY district ORDER BY ward))::INTEGER
        AS ward_no
FROM pairs"""

CATEGORY_DOMAINS = f"""{SPLIT_CTES}
SELECT *, row_number() OVER (PARTITION BY cat_col ORDER BY category)::INTEGER AS choice_no
FROM (SELECT 'type_of_housing' AS cat_col, type_of_housing AS category FROM train
    UNION SELECT 'legal_paper', legal_paper FROM train)"""

COMPLETE_REQUESTS = (
    f"{CHECKED_REQUESTS} SELECT * EXCLUDE (session_id, requested_at) FROM checked"
)

ENCODE_REQUESTS = f"""{CHECKED_REQUESTS}
SELECT request_id, COLUMNS('_encoded$'), {SIZES}, fallback_count FROM ({_encoded("completed")})"""

SCORE_REQUESTS = f"""{QUOTED_REQUESTS}
SELECT request_id, is_valid, p_rf, p_gbt, pred_real, price_billion, price_per_m2,
    format('{{:,.2f}}', price_billion) AS price_billion_text,
    format('{{:,.1f}}', price_per_m2) AS price_per_m2_text
FROM quoted"""

WARD_PRICE_GRID = f"""
WITH choices AS (
    SELECT *, unnest(ARRAY({_build_categories_query("legal_paper")})) AS legal_paper, 'Unknown' AS street,
        3 AS num_floors, 3 AS num_bed_rooms, 50 AS squared_meter_area
    FROM (
        SELECT *, unnest(ARRAY({_build_categories_query("type_of_housing")})) AS type_of_housing
        FROM (SELECT DISTINCT district, ward FROM archive_listings)
        WHERE district IS NOT NULL AND ward IS NOT NULL))
SELECT district, ward, type_of_housing, legal_paper, pred_real, pred_real / 50 AS price_per_m2
FROM {build_scoring_subquery("choices")}"""

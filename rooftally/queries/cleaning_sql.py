"""DuckDB reference SQL for the cleaning queries.

The rules are reimplemented here rather than imported, so that a library bug is not reproduced in
the expected results. The CTEs read from a `source` relation with a sortable `id` column.
"""

PRICE = "price_in_million_per_square_meter"
TEXT = "listing_date, address, district, ward, type_of_housing, legal_paper"
NUMBERS = f"num_floors, num_bed_rooms, squared_meter_area, {PRICE}"
ADVERT = f"{TEXT}, {NUMBERS}"
LISTING = f"{ADVERT}, street"

_NULL_MARKERS = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
    '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""


def nullify_markers(columns: str) -> str:
    """Build a select list that replaces missing-value markers with null in the given columns."""
    return ", ".join(
        f"CASE WHEN {name} NOT IN {_NULL_MARKERS} THEN {name} END AS {name}"
        for name in columns.split(", ")
    )


def _trim(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def _parse_number(expr: str, factor: str = "1") -> str:
    value = f"TRY_CAST({expr} AS DOUBLE) * {factor}"
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END"


def _strip_unit(expr: str, unit: str) -> str:
    return _trim(f"replace(replace({expr}, '{unit}', ''), ',', '.')")


def build_normalize_query(relation: str) -> str:
    """Build a query that parses numeric columns, normalizes locations and extracts the street."""
    floors = "IF(num_floors = 'Nhiều hơn 10', '11', num_floors)"
    bedrooms = "IF(num_bed_rooms = 'nhiều hơn 10 phòng', '11', num_bed_rooms)"
    price = f"replace(replace(replace(lower({PRICE}), 'tỷ/m²', ''), 'triệu/m²', ''), 'đ/m²', '')"
    return f"""
    SELECT * EXCLUDE (floors, bedrooms, area, price, factor) REPLACE (
        {_trim("replace(district, 'Quận', '')")} AS district,
        {_trim("replace(ward, 'Phường', '')")} AS ward,
        {_parse_number("floors")} AS num_floors,
        {_parse_number("bedrooms")} AS num_bed_rooms,
        {_parse_number("area")} AS squared_meter_area,
        {_parse_number("price", "factor")} AS {PRICE}),
        coalesce({_trim("string_split(address, ',')[1]")}, 'nan') AS street
    FROM (
        SELECT *, {_strip_unit(floors, " tầng")} AS floors, {_strip_unit(bedrooms, " phòng")} AS bedrooms,
            {_strip_unit("squared_meter_area", " m²")} AS area, {_strip_unit(price, ".")} AS price,
            CASE WHEN contains(lower({PRICE}), 'tỷ/m²') THEN 1e3
                 WHEN contains(lower({PRICE}), 'đ/m²') THEN 1e-6 ELSE 1 END AS factor
        FROM {relation})"""


IN_RANGE = f"""squared_meter_area BETWEEN 10 AND 1000 AND {PRICE} BETWEEN 5 AND 1000
    AND num_floors <= 15"""
_HAS_GROUP_KEYS = "district IS NOT NULL AND type_of_housing IS NOT NULL"
_WITHIN_IQR_FENCE = f"(n < 5 OR {PRICE} BETWEEN q1 - 3 * (q3 - q1) - 1e-9 AND q3 + 3 * (q3 - q1) + 1e-9)"


def _impute_cascade(relation: str, column: str, prefix: str) -> str:
    """Impute by group, district, then global median, adding columns `<prefix>1` to `<prefix>3`."""
    return f"""
    SELECT *, coalesce({prefix}2, median({prefix}2) OVER ()) AS {prefix}3 FROM (
        SELECT *, coalesce({prefix}1, median({prefix}1) OVER (PARTITION BY district)) AS {prefix}2 FROM (
            SELECT *, coalesce(
                {column}, median({column}) OVER (PARTITION BY district, type_of_housing)) AS {prefix}1
            FROM {relation}))"""


def _round_to_int(expr: str) -> str:
    return f"TRY_CAST(round_even({expr}, 0) AS INTEGER)"


CLEANING_CTES = f"""
firsts AS (SELECT min(id) AS id, {ADVERT}, count(*) AS copies FROM source GROUP BY {ADVERT}),
typed AS MATERIALIZED ({build_normalize_query("firsts")}),
in_range AS (SELECT * FROM typed WHERE {IN_RANGE}),
grouped AS (SELECT * FROM in_range WHERE {_HAS_GROUP_KEYS}),
quartiles AS (
    SELECT district, type_of_housing, count(*) AS n, quantile_cont({PRICE}, 0.25) AS q1,
        quantile_cont({PRICE}, 0.5) AS q2, quantile_cont({PRICE}, 0.75) AS q3
    FROM grouped GROUP BY ALL),
inliers AS (
    SELECT grouped.* FROM grouped JOIN quartiles USING (district, type_of_housing) WHERE {_WITHIN_IQR_FENCE}),
cleaned AS (
    SELECT id, listing_date, address, nullif(district, '') AS district, nullif(ward, '') AS ward,
        type_of_housing, coalesce(legal_paper, 'Chưa rõ') AS legal_paper,
        {_round_to_int("num_floors")} AS num_floors, {_round_to_int("b3")} AS num_bed_rooms,
        squared_meter_area, {PRICE}, nullif(street, '') AS street
    FROM ({_impute_cascade("inliers", "num_bed_rooms", "b")}))"""

_SOURCE_CTE = (
    f"source AS (SELECT row_id AS id, {nullify_markers(ADVERT)} FROM raw_listings)"
)
_WITH_NORMALIZED = (
    f"WITH {_SOURCE_CTE}, every_row AS ({build_normalize_query('source')})"
)
_WITH_CLEANING = f"WITH RECURSIVE {_SOURCE_CTE}, {CLEANING_CTES}"

PREVIEW_ROWS = f"""
SELECT row_id, {nullify_markers(f"{TEXT}, num_floors, num_bed_rooms, squared_meter_area")},
    {nullify_markers(f"length_meter, width_meter, {PRICE}")}
FROM raw_listings ORDER BY row_id LIMIT 10"""

DEDUP_LISTINGS = f"{_WITH_CLEANING} SELECT id AS row_id, {ADVERT}, copies FROM firsts"

NORMALIZE_LOCATIONS = (
    f"{_WITH_NORMALIZED} SELECT id AS row_id, district, ward, street FROM every_row"
)

PARSE_UNIT_NUMBERS = f"""{_WITH_NORMALIZED}
SELECT id AS row_id, num_floors, num_bed_rooms, squared_meter_area FROM every_row"""

NORMALIZE_UNIT_PRICE = f"{_WITH_NORMALIZED} SELECT id AS row_id, {PRICE} FROM every_row"

FILTER_VALID_RANGES = f"{_WITH_CLEANING} SELECT id AS row_id, {LISTING} FROM in_range"

GROUP_QUARTILES = f"""{_WITH_CLEANING}
SELECT district, type_of_housing, n AS listing_count, q1, q2 AS median_price, q3, q3 - q1 AS iqr,
    q1 - 3 * iqr AS lower_fence, q3 + 3 * iqr AS upper_fence, n >= 5 AS fences_apply
FROM quartiles"""

FILTER_GROUP_IQR = f"{_WITH_CLEANING} SELECT id AS row_id, district, type_of_housing, {PRICE} FROM inliers"

TRIM_OUTLIERS_UNTIL_STABLE = f"""{_WITH_CLEANING},
passes AS (
    SELECT id, district, type_of_housing, {PRICE}, 0 AS pass, true AS stays, true AS unsettled
    FROM grouped
    UNION ALL
    SELECT id, district, type_of_housing, {PRICE}, pass + 1, {_WITHIN_IQR_FENCE},
        NOT bool_and({_WITHIN_IQR_FENCE}) OVER (PARTITION BY district, type_of_housing)
    FROM (
        SELECT *, count(*) OVER peers AS n, quantile_cont({PRICE}, 0.25) OVER peers AS q1,
            quantile_cont({PRICE}, 0.75) OVER peers AS q3
        FROM passes WHERE stays AND unsettled
        WINDOW peers AS (PARTITION BY district, type_of_housing)))
SELECT id AS row_id, district, type_of_housing, {PRICE},
    min(pass) FILTER (NOT stays) AS removed_in_round
FROM passes GROUP BY ALL"""


def _imputation_source(column: str, prefix: str) -> str:
    return f"""CASE WHEN {column} IS NOT NULL THEN 'given' WHEN {prefix}1 IS NOT NULL THEN 'group'
        WHEN {prefix}2 IS NOT NULL THEN 'district' WHEN {prefix}3 IS NOT NULL THEN 'table' END"""


IMPUTE_MEDIAN_CASCADE = f"""{_WITH_CLEANING},
members AS (SELECT * FROM typed WHERE {_HAS_GROUP_KEYS}),
with_floors AS ({_impute_cascade("members", "num_floors", "f")})
SELECT id AS row_id, {_round_to_int("f3")} AS num_floors, {_round_to_int("b3")} AS num_bed_rooms,
    {_imputation_source("filled.num_floors", "f")} AS floors_source,
    {_imputation_source("filled.num_bed_rooms", "b")} AS bedrooms_source
FROM ({_impute_cascade("with_floors", "num_bed_rooms", "b")}) AS filled"""

CLEAN_LISTINGS = f"{_WITH_CLEANING} SELECT id AS row_id, {LISTING} FROM cleaned"

STAGE_COUNTS = f"""{_WITH_CLEANING},
stages (stage_no, stage, row_count, column_count) AS (
    SELECT * FROM (VALUES
        (1, 'raw', (SELECT count(*) FROM source), 13),
        (2, 'distinct', (SELECT count(*) FROM firsts), 10),
        (3, 'in_range', (SELECT count(*) FROM in_range), 11),
        (4, 'grouped', (SELECT count(*) FROM grouped), 11),
        (5, 'cleaned', (SELECT count(*) FROM inliers), 11)))
SELECT stage_no, stage, row_count,
    coalesce(lag(row_count) OVER (ORDER BY stage_no) - row_count, 0) AS dropped_rows, column_count
FROM stages"""

REJECTED_LISTINGS = f"""{_WITH_CLEANING},
postings AS (SELECT id, min(id) OVER (PARTITION BY {ADVERT}) AS first_id FROM source)
SELECT id AS row_id,
    CASE WHEN id <> first_id THEN 'repeat'
         WHEN squared_meter_area IS NULL THEN 'area_missing'
         WHEN squared_meter_area NOT BETWEEN 10 AND 1000 THEN 'area_range'
         WHEN {PRICE} IS NULL THEN 'price_missing'
         WHEN {PRICE} NOT BETWEEN 5 AND 1000 THEN 'price_range'
         WHEN num_floors IS NULL THEN 'floors_missing'
         WHEN num_floors > 15 THEN 'floors_range'
         WHEN NOT ({_HAS_GROUP_KEYS}) THEN 'no_group'
         ELSE 'outlier' END AS reason,
    nullif(first_id, id) AS first_row_id
FROM postings LEFT JOIN typed USING (id) WHERE id NOT IN (SELECT id FROM inliers)"""

_RAW_AND_PARSED_VALUES = " UNION ALL ".join(
    f"""SELECT id, '{name}' AS column_name, source.{name} AS raw_text,
        every_row.{name} AS parsed_value FROM source JOIN every_row USING (id)"""
    for name in NUMBERS.split(", ")
)

UNPARSED_VALUES = f"""{_WITH_NORMALIZED}
SELECT column_name, raw_text, count(*) AS occurrences, min(id) AS first_row_id
FROM ({_RAW_AND_PARSED_VALUES}) WHERE raw_text IS NOT NULL AND parsed_value IS NULL GROUP BY ALL"""

MISREAD_DOT_AUDIT = rf"""{_WITH_NORMALIZED},
dotted AS (
    SELECT *, length(regexp_extract(raw_text, '\.([0-9]*)', 1)) AS digits FROM ({_RAW_AND_PARSED_VALUES})
    WHERE parsed_value IS NOT NULL AND NOT contains(raw_text, ',')
        AND len(string_split(raw_text, '.')) = 2)
SELECT id AS row_id, column_name, raw_text, parsed_value, parsed_value * 1000 AS likely_value,
    parsed_value BETWEEN 10 AND 1000 AS passes_range
FROM dotted WHERE column_name = 'squared_meter_area' AND digits = 3
UNION ALL
SELECT id, column_name, raw_text, parsed_value, parsed_value / pow(10, digits),
    parsed_value BETWEEN 5 AND 1000
FROM dotted WHERE column_name = '{PRICE}' AND digits IN (1, 2)"""

"""DuckDB reference SQL for each stream's output table after all input has been processed."""

from rooftally.queries.cleaning_sql import (
    FILTER_VALID_RANGES,
    IN_RANGE,
    LISTING,
    build_normalize_query,
)
from rooftally.queries.exports_sql import ACCEPTED_RECORDS_CTES
from rooftally.queries.features_sql import LABELS, IS_TRAIN, build_encoding_query
from rooftally.queries.quotes_sql import CHECKED_REQUESTS, QUOTED_REQUESTS

STREAM_EXPORT_FILES = f"""WITH {ACCEPTED_RECORDS_CTES}
SELECT file_id, row_id, {LISTING} FROM ({build_normalize_query("accepted")}) WHERE {IN_RANGE}"""

STREAM_DISTINCT_LISTINGS = f"SELECT {LISTING} FROM ({FILTER_VALID_RANGES})"

STREAM_TARGET_ENCODING = f"""
WITH train AS (SELECT *, {LABELS} FROM archive_listings WHERE {IS_TRAIN}) {build_encoding_query("train")}"""

STREAM_QUOTES = f"""{QUOTED_REQUESTS}
SELECT request_id, is_valid, pred_real, price_billion, price_per_m2 FROM quoted"""

STREAM_SESSION_QUOTES = f"""{QUOTED_REQUESTS}
SELECT session_id, request_id, count(*) OVER (PARTITION BY session_id) AS request_count, is_valid,
    pred_real
FROM quoted WHERE session_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY session_id ORDER BY requested_at DESC NULLS LAST, request_id DESC) = 1"""

STREAM_REQUEST_COUNTS = f"""{CHECKED_REQUESTS}
SELECT requested_at::DATE AS request_day, district, count(*) AS request_count,
    count(*) FILTER (is_valid) AS valid_count, count(*) FILTER (NOT location_ok) AS bad_location,
    count(*) FILTER (NOT type_ok) AS bad_type, count(*) FILTER (NOT legal_ok) AS bad_legal,
    count(*) FILTER (NOT size_ok) AS bad_size
FROM checked GROUP BY ALL"""

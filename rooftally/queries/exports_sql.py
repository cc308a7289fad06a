"""DuckDB reference SQL for the export queries."""

from rooftally.queries.cleaning_sql import (
    ADVERT,
    CLEANING_CTES,
    LISTING,
    NUMBERS,
    TEXT,
    nullify_markers,
)
from rooftally.schema import EXPORT_HEADERS

_RECORDS_CTES = r"""
split_files AS MATERIALIZED (
    SELECT file_id, file_name, arrived_at,
        regexp_extract_all(ltrim(csv_text, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS texts,
        [[IF(field[1] = '"', replace(field[2:-2], '""', '"'), field)
          FOR field IN regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1)]
         FOR line IN texts] AS lines
    FROM listing_files),
records AS (
    SELECT file_id, file_name, arrived_at, lines[1] AS header, unnest(lines[2:]) AS fields,
        unnest(texts[2:]) AS record
    FROM split_files)"""

_COLUMNS_BY_HEADER = ", ".join(
    f"fields[list_position(header, '{header}')] AS {name}"
    for header, name in EXPORT_HEADERS.items()
)

ACCEPTED_RECORDS_CTES = f"""{_RECORDS_CTES},
accepted AS MATERIALIZED (
    SELECT file_id, file_name, arrived_at, row_id, {nullify_markers(ADVERT)}
    FROM (SELECT *, fields[1]::BIGINT AS row_id, {_COLUMNS_BY_HEADER} FROM records)
    WHERE len(fields) <= len(header))"""


def _build_cleaning_subquery(condition: str) -> str:
    return f"""(
    WITH source AS (
        SELECT struct_pack(file_id, row_id) AS id, {ADVERT} FROM accepted WHERE {condition}),
    {CLEANING_CTES}
    SELECT id.file_id, id.row_id, {LISTING} FROM cleaned)"""


READ_RAW_CSV = (
    f"WITH {ACCEPTED_RECORDS_CTES} SELECT file_id, row_id, {ADVERT} FROM accepted"
)

AUDIT_EXPORT_FILES = f"""WITH {_RECORDS_CTES}
SELECT file_id, files.file_name, width::INTEGER AS column_count, count(fields) AS record_count,
    count(*) FILTER (len(fields) < width) AS short_records,
    count(*) FILTER (len(fields) > width) AS long_records,
    record_count > 0 AND short_records + long_records = 0 AS is_sound
FROM (SELECT file_id, file_name, len(lines[1]) AS width FROM split_files) AS files
LEFT JOIN records USING (file_id) GROUP BY file_id, files.file_name, width"""

QUARANTINED_RECORDS = f"""WITH {_RECORDS_CTES}
SELECT file_id, file_name, fields[1]::BIGINT AS row_id, 'too_many_fields' AS problem, record
FROM records WHERE len(fields) > len(header)"""

CLEAN_EXPORT_FILES = (
    f"WITH {ACCEPTED_RECORDS_CTES} SELECT * FROM {_build_cleaning_subquery('true')}"
)

_EMPTY_AS_NULL = ", ".join(f"nullif({name}, '') AS {name}" for name in TEXT.split(", "))

CLEAN_CSV_ROUND_TRIP = f"""
SELECT {_EMPTY_AS_NULL}, {NUMBERS}, nullif(street, '') AS street FROM archive_listings"""

UPSERT_EXPORT_FILES = f"""WITH {ACCEPTED_RECORDS_CTES}
SELECT file_name, file_id, row_id, {ADVERT} FROM accepted
WHERE file_id IN (
    SELECT first(file_id ORDER BY arrived_at DESC, file_id DESC)
    FROM listing_files GROUP BY file_name)"""

REFRESH_CLEANED_TABLE = f"""WITH {ACCEPTED_RECORDS_CTES},
earlier AS (
    SELECT file_id, row_id, struct_pack({LISTING}) AS was
    FROM {_build_cleaning_subquery("arrived_at < TIMESTAMP '2024-10-01 00:00:00'")}),
later AS (SELECT file_id, row_id, struct_pack({LISTING}) AS now FROM {_build_cleaning_subquery("true")})
SELECT file_id, row_id,
    CASE WHEN earlier.row_id IS NULL THEN 'inserted' WHEN later.row_id IS NULL THEN 'deleted'
         WHEN was IS DISTINCT FROM now THEN 'updated' ELSE 'unchanged' END AS change_kind,
    unnest(IF(later.row_id IS NULL, was, now))
FROM earlier FULL JOIN later USING (file_id, row_id)"""

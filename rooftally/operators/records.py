"""Parse and validate raw CSV exports with varying headers, column order and line endings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions import csv_text
from rooftally.operators.fields import null_missing_marks
from rooftally.operators.reshape import evaluate_once, alias_columns
from rooftally.schema import (
    ADVERT_COLUMNS,
    EXPORT_HEADERS,
    FILE_ID,
    OPTIONAL_COLUMNS,
    RECORD_IDS,
    ROW_ID,
    SIDE_HEADERS,
)
from rooftally.sources.deliveries import DELIVERY_COLUMNS

_REQUIRED_HEADERS = [
    header for header, name in EXPORT_HEADERS.items() if name not in OPTIONAL_COLUMNS
]
_KNOWN_HEADERS = ["", *EXPORT_HEADERS, *SIDE_HEADERS, *SIDE_HEADERS.values()]


def _records(deliveries: DataFrame) -> DataFrame:
    """Return one row per record, including the header, with its text, `fields` and file layout."""
    header_names = F.col("names")
    text = F.col("csv_text")
    positions = (
        F.array_position(header_names, header).cast("int") - 1
        for header in EXPORT_HEADERS
    )
    layout = {
        "column_count": F.size(header_names),
        "has_index": header_names[0] == "",
        "positions": F.array(*positions),
        "lacks_columns": F.size(F.array_except(F.lit(_REQUIRED_HEADERS), header_names))
        > 0,
        "unknown_columns": F.array_except(header_names, F.lit(_KNOWN_HEADERS)),
    }
    header = csv_text.split_fields(csv_text.extract_first_record(text))
    records = F.posexplode_outer(csv_text.split_records(text)).alias(
        "record_no", "record"
    )
    return (
        deliveries.withColumn("csv_text", csv_text.strip_byte_order_mark(text))
        .withColumn("names", F.transform(header, csv_text.unquote))
        .withColumns(layout)
        .select(*DELIVERY_COLUMNS, *layout, "records_before", records)
        .withColumn("fields", csv_text.split_fields(F.col("record")))
        .transform(evaluate_once, ["fields"])
    )


def parse_exports(deliveries: DataFrame) -> DataFrame:
    """Parse exports into one row per record, with string columns under their canonical names.

    Absent fields and missing-value markers become null. An invalid record has a `problem` and its
    raw text in `record`. `row_id` comes from the export's index column, falling back to file
    order. The date column is optional. `unknown_columns` lists the headers that were ignored.
    """
    export_index = csv_text.unquote(F.col("fields")[0]).try_cast("bigint")
    fallback_index = F.col("records_before") + F.col("record_no") - 1
    rejection_reason = (
        F.when(F.col("lacks_columns"), "header_lacks_columns")
        .when(F.size("fields") > F.col("column_count"), "too_many_fields")
        .when(F.isnull(ROW_ID), "unreadable_index")
    )
    raw_fields = {
        name: F.expr(f"get(fields, positions[{i}])")
        for i, name in enumerate(ADVERT_COLUMNS)
    }
    return (
        _records(deliveries)
        .filter("record_no > 0")
        .withColumn(
            ROW_ID, F.when(F.col("has_index"), export_index).otherwise(fallback_index)
        )
        .withColumns({**raw_fields, "problem": rejection_reason})
        .select(
            *DELIVERY_COLUMNS,
            ROW_ID,
            *alias_columns(
                {name: csv_text.unquote(F.col(name)) for name in ADVERT_COLUMNS}
            ),
            "unknown_columns",
            "problem",
            F.when(F.isnotnull("problem"), F.col("record")).alias("record"),
        )
        .transform(null_missing_marks, ADVERT_COLUMNS)
    )


def accepted_records(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid records from `parse_exports`, with any `extra_columns` first."""
    return parsed.filter(F.isnull("problem")).select(
        *extra_columns, *RECORD_IDS, *ADVERT_COLUMNS
    )


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the invalid records from `parse_exports` for quarantine."""
    rejected = parsed.filter(F.isnotnull("problem"))
    return rejected.select(FILE_ID, "file_name", ROW_ID, "problem", "record")


def audit_exports(deliveries: DataFrame) -> DataFrame:
    """Count each file's columns, records, and records with too few or too many fields.

    A file missing required columns (`lacks_columns`) is fully quarantined, so `is_sound` is false.
    """
    is_data = F.col("record_no") > 0
    field_count_diff = F.size("fields") - F.col("column_count")
    is_valid = F.expr(
        "record_count > 0 AND short_records + long_records = 0 AND NOT lacks_columns"
    )
    return (
        _records(deliveries)
        .groupBy(
            FILE_ID, "file_name", "column_count", "lacks_columns", "unknown_columns"
        )
        .agg(
            F.count_if(is_data).alias("record_count"),
            F.count_if(is_data & (field_count_diff < 0)).alias("short_records"),
            F.count_if(is_data & (field_count_diff > 0)).alias("long_records"),
        )
        .withColumn("is_sound", is_valid)
    )

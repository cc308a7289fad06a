"""Data quality reports on raw numbers that cleaning silently nulls or misparses."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.numbers import is_within_bounds
from rooftally.operators.fields import NUMBER_COLUMNS, convert_numbers
from rooftally.operators.reshape import evaluate_once, explode_rows
from rooftally.schema import AREA, PRICE, ROW_ID
from rooftally.settings import Bounds

# Matches text with no comma and exactly one dot, capturing the digits right after the dot.
_LONE_DOT = r"\A[^.,]*+\.([0-9]*+)[^.,]*+\z"


def find_unparsed_values(raw_df: DataFrame) -> DataFrame:
    """Return each non-null raw value that fails to parse, with its count and first row ID.

    Raw values are highly repetitive, so they are aggregated first and each is parsed only once.
    """
    value_counts = (
        raw_df.unpivot([ROW_ID], list(NUMBER_COLUMNS), "column_name", "raw_text")
        .dropna(subset="raw_text")
        .groupBy("column_name", "raw_text")
        .agg(F.count("*").alias("occurrences"), F.min(ROW_ID).alias("first_row_id"))
    )
    raw_text_by_column = {
        name: F.when(F.col("column_name") == name, F.col("raw_text"))
        for name in NUMBER_COLUMNS
    }
    parsed_df = evaluate_once(
        convert_numbers(value_counts.withColumns(raw_text_by_column)), NUMBER_COLUMNS
    )
    return parsed_df.filter(F.coalesce(*NUMBER_COLUMNS).isNull()).select(
        *value_counts.columns
    )


def find_misparsed_separators(
    raw_df: DataFrame, ranges: Mapping[str, Bounds]
) -> DataFrame:
    """Return values where cleaning likely confuses a decimal point and a thousands separator.

    An area such as "1.200 m²" parses as 1.2, and a price such as "86.5 triệu/m²" as 865.
    `passes_range` indicates whether the misparsed value would pass the range check.
    """

    def build_audit_row(
        name: str, is_suspect: Column, likely_value: Column
    ) -> dict[str, Column]:
        return {
            "column_name": F.lit(name),
            "raw_text": F.col(f"text.{name}"),
            "parsed_value": F.col(name),
            "likely_value": likely_value,
            "passes_range": is_within_bounds(F.col(name), ranges[name]),
            "is_suspect": is_suspect & F.isnotnull(name),
        }

    area_digits, price_digits = (
        F.length(F.regexp_extract(f"text.{name}", _LONE_DOT, 1))
        for name in (AREA, PRICE)
    )
    audit_rows = [
        build_audit_row(AREA, area_digits == 3, F.col(AREA) * 1000),
        build_audit_row(
            PRICE, price_digits.isin(1, 2), F.col(PRICE) / F.pow(10, price_digits)
        ),
    ]
    return (
        raw_df.filter(F.col(AREA).contains(".") | F.col(PRICE).contains("."))
        .withColumn("text", F.struct(AREA, PRICE))
        .transform(convert_numbers)
        .select(ROW_ID, explode_rows(audit_rows))
        .filter("is_suspect")
        .drop("is_suspect")
    )

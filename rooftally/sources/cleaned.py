"""I/O for cleaned listings: the CSV passed from cleaning to training, or a typed table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.functions.csv_text import BYTE_ORDER_MARK
from rooftally.schema import (
    ARCHIVE_LISTINGS,
    CLEANED_LISTINGS,
    DATE,
    LISTING_ID,
    to_ddl,
)
from rooftally.sources.tables import conform_to_schema, contains_parquet, read_table
from rooftally.sources.versions import VersionStore, current_paths

_DATE_HEADER = "date"
_CSV_SCHEMA = {
    _DATE_HEADER if name == DATE else name: data_type
    for name, data_type in CLEANED_LISTINGS.items()
}
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
    # Defaults to the NUL character, which the parser would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
}
_WRITE_OPTIONS = {
    "emptyValue": "",
    # Multiline CSV is not splittable, so keep each file small enough for a single task.
    "maxRecordsPerFile": 500_000,
}


def write_clean_csv(
    listings: DataFrame, location: str, notes: Mapping | None = None
) -> str:
    """Write the cleaned columns as CSV with a header, replacing any previous output.

    Every file starts with a byte order mark so that spreadsheets display Vietnamese text correctly.
    Nulls and empty strings are both written as empty fields. Returns the output directory.
    """
    first_col, *other_cols = _CSV_SCHEMA
    csv_df = conform_to_schema(listings, CLEANED_LISTINGS).toDF(
        BYTE_ORDER_MARK + first_col, *other_cols
    )
    with VersionStore(listings.sparkSession, location).draft(notes) as version:
        csv_df.write.options(**_CSV_OPTIONS, **_WRITE_OPTIONS).csv(version.path)
    return version.path


def read_clean_csv(
    spark: SparkSession, location: str, infer_schema: bool = False
) -> DataFrame:
    """Read cleaned CSV with the declared schema, or infer the schema at the cost of a second scan.

    Columns are matched by name and extra columns are ignored. Fails on a missing or empty
    directory, a missing required column, mismatched file headers or a malformed record.
    """
    (path,) = current_paths(spark, location)
    if spark.read.text(path).isEmpty():
        raise FileNotFoundError(f"There are no files in {path}")
    reader = spark.read.options(**_CSV_OPTIONS, **_READ_OPTIONS)
    schema = {
        name: _CSV_SCHEMA.get(name, "string") for name in reader.csv(path).columns
    }
    reader = (
        reader.option("inferSchema", True)
        if infer_schema
        else reader.schema(to_ddl(schema))
    )
    listings = reader.csv(path).withColumnRenamed(_DATE_HEADER, DATE)
    if DATE not in listings.columns:
        listings = listings.withColumn(DATE, F.lit(None).cast("string"))
    return listings.select(*CLEANED_LISTINGS)


def read_cleaned_listings(spark: SparkSession, location: str) -> DataFrame:
    """Read cleaned listings from Parquet or CSV, keeping `listing_id` if the table has it."""
    if not contains_parquet(spark, location):
        return read_clean_csv(spark, location)
    df = read_table(spark, location)
    return conform_to_schema(
        df, ARCHIVE_LISTINGS if LISTING_ID in df.columns else CLEANED_LISTINGS
    )

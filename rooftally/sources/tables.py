"""Reading and writing Parquet tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rooftally.schema import (
    EXPORT_HEADERS,
    OPTIONAL_COLUMNS,
    RAW_LISTINGS,
    SIDE_HEADERS,
    ColumnTypes,
)
from rooftally.sources.files import Folder
from rooftally.sources.versions import VersionedTable


def conform_to_schema(df: DataFrame, layout: ColumnTypes) -> DataFrame:
    """Select the columns in `layout` and cast them to its types. Fails if a column is missing."""
    casts = (
        f"CAST(`{name}` AS {data_type}) AS `{name}`"
        for name, data_type in layout.items()
    )
    return df.selectExpr(*casts)


def read_table(
    spark: SparkSession, location: str, layout: ColumnTypes | None = None
) -> DataFrame:
    """Read a plain Parquet file or directory, or the current version of a versioned table."""
    table = VersionedTable(spark, location)
    df = table.read() if table.newest() else spark.read.parquet(location)
    return conform_to_schema(df, layout) if layout else df


def read_raw_listings(spark: SparkSession, location: str) -> DataFrame:
    """Read a table of raw listings."""
    return as_raw_listings(read_table(spark, location))


def as_raw_listings(df: DataFrame) -> DataFrame:
    """Rename any export headers and cast to the raw schema. Missing optional columns are null."""
    renamed_df = df.withColumnsRenamed(EXPORT_HEADERS | SIDE_HEADERS)
    missing_cols = {
        name: F.lit(None) for name in OPTIONAL_COLUMNS if name not in renamed_df.columns
    }
    return conform_to_schema(renamed_df.withColumns(missing_cols), RAW_LISTINGS)


def write_table(
    df: DataFrame, location: str, notes: Mapping | None = None
) -> DataFrame:
    """Replace the table's contents with `df` and return a DataFrame that reads the new version."""
    table = VersionedTable(df.sparkSession, location)
    table.replace(df, notes)
    return table.read()


def contains_parquet(spark: SparkSession, location: str) -> bool:
    """Return whether the location contains Parquet data."""
    table = VersionedTable(spark, location)
    if table.newest():
        return "parts" in table.current().notes
    return Folder(spark, location).leading_bytes(4) == b"PAR1"


def summarize_files(spark: SparkSession, location: str) -> Row:
    """Return the files' total `size` and a fingerprint (`stamp`) that changes if any file does."""
    files_df = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "coalesce(sum(length), 0) AS size",
        "hex(bit_xor(xxhash64(path, length, modificationTime))) AS stamp",
    ).first()

"""Test helpers for building DataFrames, comparing results and running SQL on a data directory."""

import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rooftally.schema import ColumnTypes, to_ddl
from rooftally.session import BROADCAST_BYTES, ROWS_PER_TASK, WHOLE_FILE_BYTES
from rooftally.sources.files import Folder
from tests import samples

# Low thresholds that make small test datasets exercise the large-scale code paths.
CLUSTER_SIZED_CONF = {BROADCAST_BYTES: -1, ROWS_PER_TASK: 25, WHOLE_FILE_BYTES: 400}


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet dataset in the directory registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual, expected = (
        _sort_table(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            raise AssertionError(
                f"{name}: {[pair for pair in pairs if pair[0] != pair[1]][:5]}"
            )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted row tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def df_from_dicts(
    spark: SparkSession, rows: list[dict], column_types: ColumnTypes
) -> DataFrame:
    """Create a DataFrame from dicts with the given schema. Missing keys become null."""
    return spark.createDataFrame(
        samples.table(rows, column_types), to_ddl(column_types)
    )


def df_from_tuples(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, which is faster than using Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stop_before_commit(output_name: str) -> Iterator[None]:
    """Simulate a crash after an output's files are written but before they are committed."""
    original_write_text = Folder.write_text

    def write_or_crash(folder: Folder, name: str, text: str) -> None:
        if Path(folder.location).name == output_name:
            raise SimulatedCrash
        original_write_text(folder, name, text)

    with patch.object(Folder, "write_text", write_or_crash):
        yield

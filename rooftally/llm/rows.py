"""Column expressions and join helpers shared by all corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.operators.lookup import SizedTable
from rooftally.session import BROADCAST_BYTES, size_limit

_MAX_ID = 2**63 - 1
# A broadcast hash table of narrow rows is about twice the size of the rows themselves.
_HASH_TABLE_GROWTH = 2


def doc_id_sort_key() -> Column:
    """Return `doc_id` as a non-null sort key, with null ids sorting last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def doc_composite_key() -> Column:
    """Return a key that orders documents by id and distinguishes texts that share an id."""
    return F.struct(
        doc_id_sort_key().alias("id"), F.xxhash64(text_or_empty()).alias("text_hash")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it in a loop."""
    return F.transform(F.array(value), body)[0]


def stash_columns(docs: DataFrame, **columns: Column) -> DataFrame:
    """Add working columns, renaming the original columns by position to avoid name collisions."""
    stashed_names = [f"_{i}" for i in range(len(docs.columns))]
    return docs.select("*", *columns.values()).toDF(*stashed_names, *columns)


def restore_columns(
    frame: DataFrame, docs: DataFrame, /, **columns: Column
) -> DataFrame:
    """Undo `stash_columns(docs)`. Each of `columns` replaces a same-named column or is appended."""
    restored = [
        columns.pop(name.lower(), F.col(f"_{i}")) for i, name in enumerate(docs.columns)
    ]
    # Rename last, or a reference to a working column could resolve to a restored column.
    aliased = (
        column.alias(f"_out{i}")
        for i, column in enumerate([*restored, *columns.values()])
    )
    return frame.select(*aliased).toDF(*docs.columns, *columns)


def join_lookup_table(
    df: DataFrame, table: SizedTable, key: str, how: str = "left"
) -> DataFrame:
    """Join a materialized lookup table with unique keys to a DataFrame whose keys may be skewed.

    The table is broadcast if its measured size allows. Otherwise this uses a plain sort-merge join
    with both sides shuffled, the plan shape in which AQE can split skewed partitions. AQE only
    does so if the next step doesn't group or join on the same key.
    """
    can_broadcast = table.size * _HASH_TABLE_GROWTH <= size_limit(
        df.sparkSession, BROADCAST_BYTES
    )
    return df.join(
        table.frame.hint("broadcast" if can_broadcast else "merge"), key, how
    )


def select_renamed(table: SizedTable, **sources: str) -> SizedTable:
    """Select and rename columns of a `SizedTable`, given as `new_name="source_name"`."""
    columns = (F.col(source).alias(name) for name, source in sources.items())
    return table.covering(table.frame.select(*columns))

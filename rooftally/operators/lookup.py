"""Joins between a lookup table of unknown size and a large table with possibly skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rooftally.session import (
    BROADCAST_BYTES,
    ROWS_PER_TASK,
    size_limit,
    compute_task_count,
)
from rooftally.sources.scratch import materialize

_FIELD_OVERHEAD_BYTES = 16
# Below this row count, sorting in a single task is faster than distributing the work.
_MIN_SALTING_ROWS = 200_000
# Hot keys are split into salt buckets well below the task size, so they balance across tasks.
_PORTION_ROWS = 50_000
# Caps the broadcast list of hot keys. Less frequent keys still join, each within a single task.
_MAX_HOT_KEYS = 200_000
# Bloom filter: each key sets three bits in one 64-bit word. Fuller words give more false positives.
_KEYS_PER_WORD, _MAX_WORDS = 6, 1_000_000


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame with measured (not estimated) upper bounds on its row count and byte size."""

    frame: DataFrame
    rows: int
    size: int

    @property
    def tasks_needed(self) -> int:
        return compute_task_count(self.frame.sparkSession, self.rows, _MIN_SALTING_ROWS)

    @property
    def fits_one_task(self) -> bool:
        return self.tasks_needed == 1

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= size_limit(self.frame.sparkSession, BROADCAST_BYTES)

    def covering(self, df: DataFrame) -> Self:
        """Reuse these size bounds for a derived DataFrame that is no larger than this one."""
        return replace(self, frame=df)


def size_aggregates(df: DataFrame) -> list[Column]:
    """Build the `rows` and `size` aggregates for numeric, string and numeric array columns."""
    size_terms = [f"{_FIELD_OVERHEAD_BYTES * len(df.columns)}L"]
    for name, data_type in df.dtypes:
        if data_type in ("string", "binary"):
            size_terms.append(f"coalesce(octet_length(`{name}`), 0)")
        elif data_type.startswith("array"):
            size_terms.append(
                f"coalesce(array_size(`{name}`), 0) * {_FIELD_OVERHEAD_BYTES}"
            )
    return [
        F.expr("count(*) AS rows"),
        F.expr(f"coalesce(sum({' + '.join(size_terms)}), 0) AS size"),
    ]


def store_with_size(df: DataFrame) -> SizedTable:
    """Materialize the DataFrame and measure its size in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, *size_aggregates(df)))
    return SizedTable(materialized_df, **observation.get)


def attach(rows: DataFrame, table: SizedTable, keys: Sequence[str]) -> DataFrame:
    """Left join the lookup table onto `rows`. Its columns are null for unmatched keys.

    The table must have one row per key. It is broadcast if its measured size allows. Otherwise
    both sides are shuffled, and each hot key is salted across as many tasks as its rows need.
    """
    if table.fits_broadcast:
        return rows.join(F.broadcast(table.frame), list(keys), "left")
    return _salted_join(rows, table.frame, list(keys)).drop("_key", "_ways", "_salt")


def null_unlisted(rows: DataFrame, table: SizedTable, key: str) -> DataFrame:
    """Null out keys missing from the lookup table, using a Bloom filter.

    Matching keys are always kept, along with a few false positives. Only a few bits per key are
    broadcast, so unmatched rows can skip the shuffle when the table is too large to broadcast.
    """
    num_words = min(table.rows // _KEYS_PER_WORD + 1, _MAX_WORDS)
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_exprs = (
        f"pmod(shiftright(_hash, 18), {num_words}) AS _word",
        f"{' | '.join(bit_exprs)} AS _mask",
    )

    def add_bloom_columns(df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", F.xxhash64(key)).selectExpr("*", *bloom_exprs)

    bloom_filter = (
        add_bloom_columns(table.frame)
        .groupBy("_word")
        .agg(F.bit_or("_mask").alias("_bits"))
    )
    return (
        add_bloom_columns(rows)
        .join(F.broadcast(bloom_filter), "_word", "left")
        .withColumn(key, F.when(F.expr("(_bits & _mask) = _mask"), F.col(key)))
        .select(*rows.columns)
    )


def _salted_join(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    hot_keys = F.broadcast(_find_hot_keys(rows, keys))
    rows = rows.withColumn("_key", F.xxhash64(*keys)).join(hot_keys, "_key", "left")
    table = table.withColumn("_key", F.xxhash64(*keys)).join(hot_keys, "_key", "left")
    num_salts = F.coalesce("_ways", F.lit(1))
    salted_df = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], "left")


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the hash of each hot key and the number of salt buckets it needs."""
    rows_per_salt = min(_PORTION_ROWS, size_limit(rows.sparkSession, ROWS_PER_TASK))
    return materialize(
        rows.groupBy(F.xxhash64(*keys).alias("_key"))
        .agg(F.ceil(F.count("*") / rows_per_salt).cast("int").alias("_ways"))
        .filter(F.col("_ways") > 1)
        .orderBy(F.desc("_ways"), "_key")
        .limit(_MAX_HOT_KEYS)
    )

"""Range lookups that match each row to a range of consecutive documents without shuffling it."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.llm.rows import join_lookup_table
from rooftally.operators.lookup import store_with_size


def lookup_by_range(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Add the integer columns of `lookup_df` to each row, matching on `place`.

    `lookup_df` must have one row per `place`, and keys with equal values must be contiguous, so
    only the first key of each range is needed. These range starts are broadcast and
    binary-searched if their measured size allows; otherwise the full lookup table is joined.
    """
    value_cols = [name for name in lookup_df.columns if name != "place"]
    range_starts = lookup_df.groupBy(*value_cols).agg(F.min("place").alias("place"))
    range_starts = store_with_size(range_starts.select("place.*", *value_cols))
    if not range_starts.fits_broadcast:
        return join_lookup_table(df, store_with_size(lookup_df), "place")

    ranges = range_starts.frame.toArrow().sort_by(
        [("id", "ascending"), ("text_hash", "ascending")]
    )
    broadcast_ranges = df.sparkSession.sparkContext.broadcast(
        (
            _build_sort_keys(ranges["id"], ranges["text_hash"]),
            [ranges[name].to_numpy() for name in value_cols],
        )
    )

    @F.arrow_udf(", ".join(f"{name} long" for name in value_cols))
    def search_ranges(ids: pa.Array, text_hashes: pa.Array) -> pa.Array:
        starts, columns = broadcast_ranges.value
        range_idx = starts.searchsorted(_build_sort_keys(ids, text_hashes), "right") - 1
        return pa.StructArray.from_arrays(
            [column[range_idx] for column in columns], value_cols
        )

    range_values = search_ranges("place.id", "place.text_hash")
    return df.withColumn("stretch", range_values).select(*df.columns, "stretch.*")


def _build_sort_keys(ids: pa.Array, text_hashes: pa.Array) -> np.ndarray:
    """Build a record array of keys, which NumPy compares field by field like Spark structs."""
    return np.rec.fromarrays([ids.to_numpy(), text_hashes.to_numpy()])

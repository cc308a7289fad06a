"""Sharding by consistent hashing with virtual nodes and bounded loads.

A key maps to the next virtual node clockwise. If that node's shard is full, the key overflows
clockwise to the first shard with spare capacity (Mirrokni, Thorup and Zadimoghaddam, SODA 2018).
The ring is split into a fixed number of arcs, so routing needs only a row count per arc,
regardless of table size. Each row's shard and slot are then derived from its rank within its arc.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.llm.arrays import mix64
from rooftally.llm.rows import (
    doc_composite_key,
    restore_columns,
    stash_columns,
    text_or_empty,
)

_RING_ARCS = 1 << 16


@dataclass(frozen=True)
class HashRing:
    """Configuration of a consistent hash ring.

    `slack` is the fraction by which a shard may exceed the mean row count. With no slack, shard
    sizes differ by at most one row. With more, fewer rows are reassigned when the table or ring
    changes. A heavily skewed arc with more than `lane_rows` rows is salted into several lanes for
    ranking, so that no single task receives all rows of a hot key.
    """

    shards: int = 24
    virtual_nodes: int = 256
    slack: float = 0.0
    lane_rows: int = 200

    def capacities(self, n_rows: int) -> list[int]:
        if self.slack:
            return [math.ceil((1 + self.slack) * n_rows / self.shards)] * self.shards
        return [
            n_rows // self.shards + (shard < n_rows % self.shards)
            for shard in range(self.shards)
        ]

    def nodes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the arc and shard of every virtual node, in clockwise order."""
        shard, replica = np.divmod(
            np.arange(self.shards * self.virtual_nodes), self.virtual_nodes
        )
        hashes = mix64((shard << 32 | replica + 1).astype(np.uint64))
        order = np.argsort(hashes)
        return (hashes[order] // np.uint64(2**64 // _RING_ARCS)).astype(
            np.int64
        ), shard[order]


def assign_shards(
    docs: DataFrame, ring: HashRing = HashRing(), key: Column | None = None
) -> DataFrame:
    """Add `shard` and `slot`, a contiguous zero-based row index within each shard.

    The key defaults to the text, so identical texts share a shard until it is full. Null keys are
    treated as equal. Every row, including duplicates, gets its own slot, and the result is
    independent of the input partitioning.
    """
    if ring.shards < 1 or ring.virtual_nodes < 1 or ring.slack < 0:
        raise ValueError(f"{ring} has no room for all rows.")
    spark = docs.sparkSession
    key_hash = F.xxhash64(text_or_empty() if key is None else key)
    df = stash_columns(docs, point=key_hash, place=doc_composite_key())
    df = df.withColumn("arc", F.pmod("point", F.lit(_RING_ARCS)))

    # Collecting to the driver is bounded: at most _RING_ARCS arcs and 1.25 times as many lanes.
    arcs, counts = (column.to_numpy() for column in df.groupBy("arc").count().toArrow())
    n_lanes = np.ceil(
        counts / max(ring.lane_rows, 4 * counts.sum() / _RING_ARCS)
    ).astype(np.int64)
    skewed_arcs = spark.createDataFrame(
        pa.table({"arc": arcs[n_lanes > 1], "lanes": n_lanes[n_lanes > 1]})
    )
    df = df.join(F.broadcast(skewed_arcs), "arc", "left").withColumn(
        "lane", F.pmod(F.xxhash64("place"), F.coalesce("lanes", F.lit(1)))
    )
    routes = spark.createDataFrame(
        _walk_ring(df.groupBy("arc", "lane").count().toArrow(), ring)
    )

    rank = (
        F.row_number().over(Window.partitionBy("arc", "lane").orderBy("point", "place"))
        - 1
    )
    ranked = df.withColumn("rank", rank).join(
        F.broadcast(routes), ["arc", "lane"], "left"
    )
    route = F.filter("routes", lambda route: F.col("rank") < route["until"])[0]
    return restore_columns(
        ranked, docs, shard=route["shard"], slot=F.col("rank") + route["shift"]
    )


def _walk_ring(lane_counts: pa.Table, ring: HashRing) -> pa.Table:
    """Build each lane's routes: rows ranked below `until` go to `shard`, at slot rank + `shift`."""
    lane_counts = lane_counts.sort_by([("arc", "ascending"), ("lane", "ascending")])
    counts = lane_counts["count"].to_pylist()
    capacities = ring.capacities(sum(counts))
    loads = [0] * ring.shards
    node_arcs, node_shards = ring.nodes()
    node_shards = node_shards.tolist()
    routes, node = [], 0
    for start_node, count in zip(
        node_arcs.searchsorted(lane_counts["arc"].to_numpy()).tolist(), counts
    ):
        # Nodes skipped by earlier lanes are already full, so there is no need to backtrack.
        node = max(node, start_node)
        assigned = 0
        lane_routes = []
        while assigned < count:
            shard = node_shards[node % len(node_shards)]
            if n_rows := min(count - assigned, capacities[shard] - loads[shard]):
                lane_routes.append((assigned + n_rows, shard, loads[shard] - assigned))
                loads[shard] += n_rows
                assigned += n_rows
            else:
                node += 1
        routes.append(lane_routes)
    route_type = pa.struct(
        {"until": pa.int64(), "shard": pa.int32(), "shift": pa.int64()}
    )
    return pa.table(
        {
            "arc": lane_counts["arc"].to_numpy(),
            "lane": lane_counts["lane"].to_numpy(),
            "routes": pa.array(routes, pa.list_(route_type)),
        }
    )


def write_shards(
    sharded: DataFrame, location: str, rows_per_file: int = 100_000
) -> None:
    """Write `assign_shards` output to new `shard=<n>` partitions, with each file sorted by slot."""
    file_idx = F.expr(f"slot DIV {rows_per_file}")
    ordered = sharded.repartition("shard", file_idx).sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(location)

"""Test consistent-hash sharding against sequential row-by-row assignment."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rooftally.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.samples import collect_row_counts, corpus
from tests.support import collect_sorted_rows


def make_documents(spark, num_rows: int, text_expr: str = "string(id)"):
    return spark.range(0, num_rows, 1, 3).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )


def compute_shard_loads(assignments: list[tuple]) -> Counter:
    loads = Counter(shard for shard, _ in assignments)
    assert set(assignments) == {
        (shard, slot) for shard in loads for slot in range(loads[shard])
    }
    return loads


def test_edge_case_sharding_is_balanced_and_independent_of_partitioning(docs):
    baseline, repartitioned = (
        collect_row_counts(assign_shards(df), "shard", "slot", "doc_id", "text")
        for df in (docs.fillna(""), docs.fillna("").repartition(5))
    )
    assert baseline == repartitioned
    loads = compute_shard_loads(
        collect_sorted_rows(assign_shards(docs), "shard", "slot")
    )
    assert sorted(loads) == list(range(24)) and loads.total() == len(corpus())
    assert max(loads.values()) - min(loads.values()) <= 1


@pytest.mark.parametrize("slack", [0, 0.05])
def test_assigns_rows_to_next_clockwise_shard_with_capacity(spark, slack):
    ring = HashRing(shards=7, virtual_nodes=4, slack=slack)
    sharded_df = assign_shards(make_documents(spark, 3000), ring).selectExpr(
        "pmod(xxhash64(text), 65536)", "xxhash64(text)", "shard"
    )
    remaining_capacity = ring.capacities(3000)
    nodes = list(zip(*ring.nodes()))
    for ring_position, _, shard in collect_sorted_rows(sharded_df):
        clockwise_nodes = sorted(
            nodes, key=lambda node: (node[0] - ring_position) % 65536
        )
        assert shard == next(
            owner for _, owner in clockwise_nodes if remaining_capacity[owner]
        )
        remaining_capacity[shard] -= 1


def test_hot_key_overflows_into_few_shards(spark):
    sharded_df = assign_shards(
        make_documents(spark, 4800, "IF(id % 3 = 0, 'hot', string(id DIV 6))")
    )
    rows = collect_sorted_rows(sharded_df, "shard", "slot", "text")
    assert set(compute_shard_loads([row[:2] for row in rows]).values()) == {200}
    shards_per_text = Counter(
        text for text, _ in {(text, shard) for shard, _, text in rows}
    )
    assert shards_per_text["hot"] >= 8
    assert shards_per_text.total() - len(shards_per_text) < 24


def test_adding_shard_reassigns_few_rows(spark):
    before, after = (
        collect_sorted_rows(
            assign_shards(make_documents(spark, 20_000), ring, F.col("doc_id")),
            "doc_id",
            "shard",
        )
        for ring in (HashRing(shards=24), HashRing(shards=25))
    )
    assert len(set(after) - set(before)) < 0.15 * 20_000


def test_shards_are_written_as_files_of_consecutive_slots(spark, tmp_path):
    write_shards(
        assign_shards(make_documents(spark, 100), HashRing(shards=2)),
        str(tmp_path / "out"),
        20,
    )
    files = (tmp_path / "out" / "shard=1").glob("*.parquet")
    slots = sorted(pq.ParquetFile(file).read()["slot"].to_pylist() for file in files)
    assert slots == [list(range(start, min(start + 20, 50))) for start in (0, 20, 40)]

"""Union-find over an edge list, using only DataFrame operations.

A forest is a materialized table of (node, root) with one row per non-root node. A component's root
is its smallest node. No step requires a whole component to be in a single partition.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rooftally.llm.rows import join_lookup_table, select_renamed
from rooftally.operators.lookup import SizedTable, store_with_size


def empty_forest(spark: SparkSession) -> SizedTable:
    return SizedTable(
        spark.range(0).selectExpr("id AS node", "id AS root").limit(0), 0, 0
    )


def find_roots(
    df: DataFrame, forest: SizedTable, node_col: str = "node", root_col: str = "root"
) -> DataFrame:
    """Add the root of each row's node as `root_col`."""
    joined = join_lookup_table(
        df, select_renamed(forest, **{node_col: "node", root_col: "root"}), node_col
    )
    return joined.withColumn(root_col, F.coalesce(root_col, node_col))


def union(forest: SizedTable, edges: DataFrame) -> SizedTable:
    """Merge the components connected by each edge (`a`, `b`) and return the updated forest.

    Each iteration attaches every root to its smallest neighbour and drops the edges that are then
    within a component. Every two iterations at least halve the number of components with edges.
    """
    while (root_edges := _resolve_root_edges(edges, forest)).rows:
        edges = root_edges.frame
        new_parents = edges.groupBy(F.col("b").alias("node")).agg(
            F.min("a").alias("root")
        )
        forest = _compress_paths(store_with_size(forest.frame.unionByName(new_parents)))
    return forest


def _resolve_root_edges(edges: DataFrame, forest: SizedTable) -> SizedTable:
    endpoint_roots = find_roots(
        find_roots(edges.select("a", "b"), forest, "a", "root_a"), forest, "b", "root_b"
    )
    return store_with_size(
        endpoint_roots.filter("root_a != root_b").selectExpr(
            "least(root_a, root_b) AS a", "greatest(root_a, root_b) AS b"
        )
    )


def _compress_paths(forest: SizedTable) -> SizedTable:
    """Apply pointer jumping until every node points directly to its root."""
    while True:
        observation = Observation()
        compressed = find_roots(forest.frame.toDF("node", "parent"), forest, "parent")
        compressed = compressed.observe(
            observation, F.expr("count_if(root != parent) AS moved")
        )
        forest = store_with_size(compressed.select("node", "root"))
        if not observation.get["moved"]:
            return forest

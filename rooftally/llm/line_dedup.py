"""Near-duplicate line removal using only built-in Spark functions.

Each distinct line gets a MinHash signature of its character shingles. Lines that share an LSH band
are candidates, candidates are verified by exact Jaccard similarity, and union-find merges the
verified pairs into connected components. Only the first line of each component is kept.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.llm.linking import (
    as_fraction,
    filter_multi_component_buckets,
    similar,
    repartition_pairs,
    find_cross_component_pairs,
)
from rooftally.llm.rows import (
    doc_composite_key,
    let,
    join_lookup_table,
    select_renamed,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from rooftally.llm.union_find import empty_forest, find_roots, union
from rooftally.operators.lookup import SizedTable, store_with_size
from rooftally.sources.scratch import materialize


@dataclass(frozen=True)
class LineMatching:
    """MinHash LSH settings for matching lines. The defaults give >99% recall at the threshold."""

    shingle_chars: int = 10
    threshold: float = 0.8
    bands: int = 10
    rows_per_band: int = 4


def dedup_lines(docs: DataFrame, matching: LineMatching = LineMatching()) -> DataFrame:
    """Remove near-duplicate lines from `text`, and add `n_lines` and `n_removed_lines`.

    Text is split on line feeds. The first line of each component is kept, by document order and
    then by position. Blank lines are always kept, and a line shorter than a shingle matches only
    exact duplicates. Null text stays null. Rows with the same id and text count as one document,
    so they are not deduplicated against each other.
    """
    duplicates = line_components(docs, matching).filter("NOT is_first")
    removed_lines = store_with_size(
        duplicates.groupBy("place").agg(F.collect_set("line_no").alias("removed"))
    )
    keyed_docs = stash_columns(
        docs, place=doc_composite_key(), text=F.col("text").cast("string")
    )

    def join_remaining_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(kept_indices, lambda line_no: lines[line_no]), "\n"
        )

    deduped_text = let(F.split("text", "\n"), join_remaining_lines)
    return restore_columns(
        join_lookup_table(keyed_docs, removed_lines, "place"),
        docs,
        text=F.when(F.col("removed").isNull(), F.col("text")).otherwise(deduped_text),
        n_lines=F.size(F.split(text_or_empty(), "\n")).cast("long"),
        n_removed_lines=F.coalesce(F.array_size("removed"), F.lit(0)).cast("long"),
    )


def line_components(
    docs: DataFrame, matching: LineMatching = LineMatching()
) -> DataFrame:
    """Return (place, line_no, component, is_first) for each line with an exact or near duplicate.

    Lines are identified by a 64-bit hash, so among 10^11 lines a few hundred collide and are
    treated as duplicates.
    """
    lines = (
        docs.select(doc_composite_key().alias("place"), text_or_empty().alias("text"))
        .select("place", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .filter(F.ltrim("line", F.lit(" \t\r\v\f")) != "")
        .withColumn("node", F.xxhash64("line"))
    )
    members = _find_lsh_candidates(
        lines.select("node", "line").dropDuplicates(["node"]), matching
    )
    candidate_nodes = store_with_size(
        members.select("node", F.lit(True).alias("wanted")).distinct()
    )
    lines = materialize(
        join_lookup_table(lines, candidate_nodes, "node").select(
            "node",
            "place",
            "line_no",
            F.when(F.col("wanted"), F.col("line")).alias("line"),
        )
    )
    line_texts = store_with_size(
        lines.filter("line IS NOT NULL")
        .groupBy("node")
        .agg(F.min("line").alias("line"), F.count("*").alias("copies"))
    )
    line_roots = find_roots(
        lines.drop("line"), _link_similar_lines(members, line_texts, matching)
    )
    position = F.struct("place", "line_no")
    first_lines = line_roots.groupBy("root").agg(
        F.min(position).alias("first"), F.count("*").alias("lines")
    )
    first_lines = store_with_size(first_lines.filter("lines > 1").drop("lines"))
    return join_lookup_table(line_roots, first_lines, "root", "inner").select(
        "place",
        "line_no",
        F.col("root").alias("component"),
        (position == F.col("first")).alias("is_first"),
    )


def _find_lsh_candidates(lines: DataFrame, matching: LineMatching) -> DataFrame:
    """Return (bucket, node) rows for every LSH bucket with more than one distinct line.

    Uses one-permutation MinHash (Li, Owen and Zhang, 2012): each shingle is hashed once, the hash
    selects one signature position, and each position keeps its minimum hash. The lines are
    already partitioned by node, so their shingles are never shuffled.
    """
    min_hashes = [
        F.min(F.when(F.col("row") == row, F.col("hash")))
        for row in range(matching.rows_per_band)
    ]
    bands = materialize(
        _shingle_hashes(lines, matching.shingle_chars)
        .selectExpr(
            "*",
            f"shiftright((hash & 65535) * {matching.bands}, 16) AS band",
            f"shiftright((shiftright(hash, 16) & 65535) * {matching.rows_per_band}, 16) AS row",
        )
        .groupBy("node", "band")
        .agg(F.xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
    )
    shared_buckets = store_with_size(
        bands.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return materialize(join_lookup_table(bands, shared_buckets, "bucket", "left_semi"))


def _shingle_hashes(lines: DataFrame, shingle_chars: int) -> DataFrame:
    """Return one (node, hash) row per shingle of each line."""
    # Fixed-width code units make each shingle a constant-time slice, regardless of line length.
    return (
        lines.select("node", F.encode("line", "UTF-16BE").alias("units"))
        .withColumn("at", F.explode(_shingle_starts(F.col("units"), shingle_chars, 2)))
        .select(
            "node",
            F.xxhash64(F.substring("units", F.col("at"), 2 * shingle_chars)).alias(
                "hash"
            ),
        )
    )


def _shingle_starts(encoded: Column, shingle_chars: int, unit_bytes: int) -> Column:
    last_start = F.greatest(
        F.length(encoded) - shingle_chars * unit_bytes + 1, F.lit(1)
    )
    return F.sequence(F.lit(1), last_start, F.lit(unit_bytes))


def _link_similar_lines(
    members: DataFrame, line_texts: SizedTable, matching: LineMatching
) -> SizedTable:
    """Build the union-find forest equivalent to verifying all pairs within each bucket."""
    threshold = as_fraction(matching.threshold)
    is_similar = similar(
        F.col("size") - F.size("extras"), F.col("size"), F.col("size_b"), threshold
    )

    # The most frequent line is most likely the original, so use it as the pivot `b`.
    pivots = (
        join_lookup_table(
            members, select_renamed(line_texts, node="node", copies="copies"), "node"
        )
        .groupBy("bucket")
        .agg(F.max(F.struct("copies", "node"))["node"].alias("b"))
    )
    non_pivots = materialize(
        join_lookup_table(members, store_with_size(pivots), "bucket").filter(
            "node != b"
        )
    )
    comparisons = _compare_shingle_sets(
        non_pivots.selectExpr("node AS a", "b").distinct(), line_texts, matching
    )
    forest = union(empty_forest(members.sparkSession), comparisons.filter(is_similar))

    unresolved = filter_multi_component_buckets(find_roots(non_pivots, forest))
    if not unresolved.rows:
        return forest
    unresolved = unresolved.frame.selectExpr(
        "struct(node AS a, b) AS pair", "root"
    ).distinct()
    differences = join_lookup_table(
        comparisons.withColumn("pair", F.struct("a", "b")),
        store_with_size(unresolved),
        "pair",
        "inner",
    ).selectExpr("b AS pivot", "a AS node", "root", "size", "extras")
    pairs = _find_pairs_by_differences(differences, threshold)
    return union(
        forest, _compare_shingle_sets(pairs, line_texts, matching).filter(is_similar)
    )


def _compare_shingle_sets(
    pairs: DataFrame, line_texts: SizedTable, matching: LineMatching
) -> DataFrame:
    """Return each pair's full shingle set sizes and `extras`, the shingles in `a` but not `b`."""
    shingle_chars = matching.shingle_chars

    def hash_shingles(encoded: Column) -> Column:
        starts = _shingle_starts(encoded, shingle_chars, 4)
        return F.transform(
            starts, lambda pos: F.xxhash64(F.substring(encoded, pos, 4 * shingle_chars))
        )

    pairs = repartition_pairs(pairs)
    for side in "ab":
        pairs = join_lookup_table(
            pairs,
            select_renamed(line_texts, **{side: "node", f"line_{side}": "line"}),
            side,
        )
    shingle_sets = {
        f"set_{side}": F.array_distinct(
            let(F.encode(f"line_{side}", "UTF-32"), hash_shingles)
        )
        for side in "ab"
    }
    return materialize(
        pairs.withColumns(shingle_sets).selectExpr(
            "a",
            "b",
            "size(set_a) AS size",
            "size(set_b) AS size_b",
            "array_except(set_a, set_b) AS extras",
        )
    )


def _split_buckets_by_differences(
    differences: DataFrame, threshold: Fraction
) -> DataFrame:
    """Split each pivot's candidates into sub-buckets without separating any similar pair.

    Two candidates that share shingles missing from the pivot land in the bucket of the rarest one.
    Otherwise their overlap is at most either one's overlap with the pivot, and they land in a
    catch-all bucket. Shingles that occur in exactly the same candidates share one bucket.
    """
    # The catch-all bucket is a sentinel shingle added to every candidate and excluded from `reach`.
    extra_shingles = (
        differences.selectExpr("*", "size - size(extras) AS common")
        .selectExpr("*", "explode(array_append(extras, 0L)) AS extra")
        .withColumn("hash", F.xxhash64("pivot", "extra"))
    )
    shingle_stats = extra_shingles.groupBy("hash").agg(
        F.count("*").alias("holders"),
        F.bit_xor(F.xxhash64("pivot", "node")).alias("bucket"),
        (F.min("root") < F.max("root")).alias("mixed"),
    )
    frequency_window = Window.partitionBy("pivot", "node").orderBy(
        F.desc("holders"), "bucket"
    )
    return materialize(
        join_lookup_table(
            extra_shingles,
            store_with_size(shingle_stats.filter("mixed").drop("mixed")),
            "hash",
            "inner",
        )
        .groupBy("pivot", "node", "root", "size", "common", "holders", "bucket")
        .count()
        .withColumn(
            "reach", F.col("common") - 1 + F.sum("count").over(frequency_window)
        )
        .filter(similar(F.col("reach"), F.col("size"), F.col("reach"), threshold))
        .select("bucket", "pivot", "node", "root", "size", "reach")
    )


def _find_pairs_by_differences(
    differences: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find pairs of a pivot's candidates that could be similar, given their differences from it."""
    pairs = find_cross_component_pairs(
        _split_buckets_by_differences(differences, threshold), threshold, "pivot"
    )
    for side in "ab":
        side_diffs = differences.drop("root").toDF(
            "pivot", side, f"size_{side}", f"extras_{side}"
        )
        pairs = pairs.join(side_diffs.hint("merge"), ["pivot", side])
    max_overlap = F.expr(
        "least(size_a - size(extras_a), size_b - size(extras_b))"
        " + size(array_intersect(extras_a, extras_b))"
    )
    candidates = pairs.filter(
        similar(max_overlap, F.col("size_a"), F.col("size_b"), threshold)
    )
    return candidates.select("a", "b").distinct()

"""Exact Jaccard self-join on word shingles, using prefix filtering on token combinations.

Tokens (shingles) are sorted by ascending document frequency across the corpus and divided into
frequency classes. Rare tokens are indexed individually. Tokens in the k-th class are indexed as
k-combinations, which far fewer documents share, and the prefix is extended to compensate (Wang et
al., "Local Similarity Search for Unstructured Text", SIGMOD 2016). Candidates are then verified.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.llm.arrays import (
    SortedSets,
    hash_values,
    is_run_start,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    portions,
    build_sorted_sets,
    split_words,
)
from rooftally.llm.blocks import (
    BLOCK_BYTES,
    Block,
    DocFrequencyLookup,
    partition_texts,
    map_with_doc_frequencies,
    text_digest,
)
from rooftally.llm.linking import (
    as_fraction,
    filter_multi_component_buckets,
    similar,
    repartition_pairs,
    find_cross_component_pairs,
)
from rooftally.llm.rows import (
    join_lookup_table,
    select_renamed,
    restore_columns,
    stash_columns,
)
from rooftally.llm.union_find import empty_forest, find_roots, union
from rooftally.operators.lookup import SizedTable, store_with_size
from rooftally.sources.scratch import materialize

_INDEX_SCHEMA = (
    "digest binary, node long, size long, shared long, text string,"
    " buckets array<long>, reaches array<int>"
)
# Node id layout, from high to low bits: novelty score, block number, position within the block.
_NOVELTY_STEPS = 1023
_NOVELTY_SHIFT = 52
_BLOCK_SHIFT = 22
_VERIFY_BYTES = 2 << 20


@dataclass(frozen=True)
class ShingleMatching:
    """Near-duplicate matching settings. `class_floors` affects performance only, never results.

    Tokens that occur in at least `class_floors[0]` distinct texts are indexed in pairs, those in at
    least `class_floors[1]` in triples, and so on.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    class_floors: tuple[int, ...] = (32, 4096)


def near_duplicate_components(
    docs: DataFrame,
    matching: ShingleMatching = ShingleMatching(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the minimum `doc_id` in the row's connected component.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one
    shingle is treated as a single shingle. A text with no words matches nothing, not even its exact
    duplicates. The minimum ignores nulls, so `component_id` is null only if all its ids are null.
    """
    keyed_docs = stash_columns(docs, id=F.col("doc_id"), digest=text_digest())
    return restore_columns(
        join_lookup_table(
            keyed_docs, _find_components(docs, matching, block_bytes), "digest"
        ),
        docs,
        n_shingles=F.col("size"),
        component_id=F.when(F.col("size") > 0, F.col("component_id")).otherwise(
            F.col("id")
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    matching: ShingleMatching = ShingleMatching(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep exactly one row with the minimum id per component. Rows with no words are all kept."""
    components = _find_components(docs, matching, block_bytes).frame
    duplicate_groups = store_with_size(components.filter("size > 0 AND members > 1"))
    labeled_docs = join_lookup_table(
        stash_columns(docs, id=F.col("doc_id"), digest=text_digest()),
        duplicate_groups,
        "digest",
    )
    representatives = (
        labeled_docs.filter("root IS NOT NULL AND id <=> component_id")
        .groupBy("root")
        .agg(F.min_by(F.struct(*labeled_docs.columns), "digest").alias("row"))
        .select("row.*")
    )
    return restore_columns(
        labeled_docs.filter("root IS NULL").unionByName(representatives), docs
    )


def find_similar_pairs(
    docs: DataFrame,
    matching: ShingleMatching = ShingleMatching(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (doc_id_a, doc_id_b, jaccard) for every similar pair of distinct texts.

    Each text is identified by the minimum id among its exact duplicates. A group of n near
    duplicates can produce n^2 / 2 pairs, so prefer `near_duplicate_components`, which only verifies
    pairs that would merge components.
    """
    index = _build_index(docs, matching, block_bytes)
    entries = filter_multi_component_buckets(
        _explode_index_entries(index).withColumn("root", F.col("node"))
    )
    candidates = find_cross_component_pairs(
        entries.frame, as_fraction(matching.threshold)
    )
    edges = _verify_pairs(candidates, _store_indexed_texts(index), matching)
    min_doc_ids = docs.groupBy(text_digest().alias("digest")).agg(
        F.min("doc_id").alias("id")
    )
    indexed_nodes = index.filter("text IS NOT NULL").select("digest", "node")
    id_lookup = store_with_size(
        min_doc_ids.join(indexed_nodes.hint("merge"), "digest").drop("digest")
    )
    for side in "ab":
        edges = join_lookup_table(
            edges, select_renamed(id_lookup, **{side: "node", f"id_{side}": "id"}), side
        )
    return edges.selectExpr(
        "array_sort(array(id_a, id_b))[0] AS doc_id_a",
        "array_sort(array(id_a, id_b))[1] AS doc_id_b",
        "common / (size_a + size_b - common) AS jaccard",
    )


def _build_index(
    docs: DataFrame, matching: ShingleMatching, block_bytes: int
) -> DataFrame:
    return materialize(
        map_with_doc_frequencies(
            partition_texts(docs, block_bytes),
            lambda texts: build_shingle_sets(texts, matching.shingle_words).members,
            partial(_index_block, matching=matching),
            _INDEX_SCHEMA,
        )
    )


def _explode_index_entries(index: DataFrame) -> DataFrame:
    explode_expr = "inline(arrays_zip(buckets, reaches)) AS (bucket, reach)"
    return index.selectExpr("node", "size", explode_expr)


def _store_indexed_texts(index: DataFrame) -> SizedTable:
    return store_with_size(
        index.filter("text IS NOT NULL").select("node", "size", "shared", "text")
    )


def _find_components(
    docs: DataFrame, matching: ShingleMatching, block_bytes: int
) -> SizedTable:
    """Return one row per distinct text: (digest, size, root, component_id, members)."""
    index = _build_index(docs, matching, block_bytes)
    text_roots = store_with_size(
        find_roots(
            index.select("digest", "node", "size"), _link_similar_texts(index, matching)
        )
    )
    component_stats = (
        join_lookup_table(
            docs.select("doc_id", text_digest().alias("digest")), text_roots, "digest"
        )
        .groupBy("root")
        .agg(F.min("doc_id").alias("component_id"), F.count("*").alias("members"))
    )
    return store_with_size(
        join_lookup_table(
            text_roots.frame.drop("node"), store_with_size(component_stats), "root"
        )
    )


def _link_similar_texts(index: DataFrame, matching: ShingleMatching) -> SizedTable:
    """Build the union-find forest of all similar pairs.

    Texts are first compared with their bucket's pivot, the text with the lowest novelty score.
    """
    texts = _store_indexed_texts(index)
    entries = _explode_index_entries(index)
    pivots = entries.groupBy("bucket").agg(
        F.min("node").alias("b"), F.count("*").alias("members")
    )
    pivots = store_with_size(pivots.filter("members > 1").drop("members"))
    candidates = join_lookup_table(entries, pivots, "bucket", "inner").selectExpr(
        "node AS a", "b"
    )
    edges = _verify_pairs(candidates.filter("a != b").distinct(), texts, matching)
    forest = union(empty_forest(index.sparkSession), edges)

    unresolved_entries = filter_multi_component_buckets(find_roots(entries, forest))
    if not unresolved_entries.rows:
        return forest
    candidates = find_cross_component_pairs(
        unresolved_entries.frame, as_fraction(matching.threshold)
    )
    return union(forest, _verify_pairs(candidates, texts, matching))


def _verify_pairs(
    candidates: DataFrame, texts: SizedTable, matching: ShingleMatching
) -> DataFrame:
    """Return the candidate pairs whose full shingle sets meet the Jaccard threshold."""

    @F.arrow_udf("long")
    def overlap_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        interleaved_idx = np.arange(2 * len(left)).reshape(2, -1).T.ravel()
        shingle_sets = (
            chunk_sets.members[start:end]
            for chunk in portions(
                pa.concat_arrays([left, right]).take(interleaved_idx), _VERIFY_BYTES
            )
            for chunk_sets in [build_shingle_sets(chunk, matching.shingle_words)]
            for start, end in pairwise(chunk_sets.offsets)
        )
        overlaps = [
            len(np.intersect1d(a, b, assume_unique=True))
            for a, b in zip(shingle_sets, shingle_sets)
        ]
        return pa.array(overlaps, pa.int64())

    candidates = repartition_pairs(candidates)
    for side in "ab":
        aliases = {f"{name}_{side}": name for name in ("size", "shared", "text")}
        candidates = join_lookup_table(
            candidates, select_renamed(texts, **{side: "node"}, **aliases), side
        )
    meets_threshold = partial(
        similar,
        size_a=F.col("size_a"),
        size_b=F.col("size_b"),
        threshold=as_fraction(matching.threshold),
    )
    # Mark the UDF as nondeterministic so Spark doesn't push it into the join and re-evaluate it.
    return (
        candidates.filter(meets_threshold(F.least("shared_a", "shared_b")))
        .withColumn("common", overlap_udf.asNondeterministic()("text_a", "text_b"))
        .filter(meets_threshold(F.col("common")))
    )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> SortedSets:
    """Return each text's distinct shingles as 64-bit hashes."""
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that one with too few words still produces a single, shorter shingle.
    padded_offsets = lengths_to_offsets(word_counts + shingle_words)
    word_hashes = np.zeros(padded_offsets[-1] + shingle_words, np.uint64)
    word_positions = (
        np.arange(len(words.codes))
        + offsets_to_segment_ids(words.offsets) * shingle_words
    )
    word_hashes[word_positions] = hash_values(words.distinct)[words.codes]
    shingle_hashes = word_hashes[: padded_offsets[-1]]
    for shift in range(1, shingle_words):
        shingle_hashes = (
            mix64(shingle_hashes) + word_hashes[shift : shift + padded_offsets[-1]]
        )
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    offsets = lengths_to_offsets(shingle_counts)
    shingle_starts = np.arange(offsets[-1]) + np.repeat(
        padded_offsets[:-1] - offsets[:-1], shingle_counts
    )
    return build_sorted_sets(shingle_hashes[shingle_starts], offsets)


def _index_block(
    block: Block, holders: DocFrequencyLookup, matching: ShingleMatching
) -> pa.Table:
    """Compute the shingle count and index entries for each text in a block.

    Texts with too few shared shingles to meet the threshold get no entries.
    """
    threshold = as_fraction(matching.threshold)
    tokens, offsets, _ = build_shingle_sets(block.texts, matching.shingle_words)
    doc_freqs = holders(tokens)
    text_ids = offsets_to_segment_ids(offsets)
    sizes = np.diff(offsets)
    shared_counts = np.bincount(text_ids[doc_freqs > 1], minlength=len(sizes))
    is_indexed = (shared_counts > 0) & (
        shared_counts * threshold.denominator >= sizes * threshold.numerator
    )
    buckets = [None] * len(sizes)
    overlap_bounds = [None] * len(sizes)
    for text_id in np.flatnonzero(is_indexed):
        span = slice(offsets[text_id], offsets[text_id + 1])
        buckets[text_id], overlap_bounds[text_id] = build_prefix_entries(
            tokens[span], doc_freqs[span], matching
        )

    novelty = np.bincount(text_ids, 1 / doc_freqs, len(sizes)) / np.maximum(sizes, 1)
    novelty_bits = (novelty * _NOVELTY_STEPS).astype(np.int64) << _NOVELTY_SHIFT
    return pa.table(
        {
            "digest": block.digests,
            "node": novelty_bits | block.number << _BLOCK_SHIFT | np.arange(len(sizes)),
            "size": sizes,
            "shared": shared_counts,
            "text": pc.if_else(is_indexed, block.texts, None),
            "buckets": pa.array(buckets, pa.list_(pa.int64())),
            "reaches": pa.array(overlap_bounds, pa.list_(pa.int32())),
        }
    )


class IndexEntries(NamedTuple):
    """Hashed token combinations, each with the maximum overlap of a set that first matches on it."""

    buckets: np.ndarray
    reaches: np.ndarray


def build_prefix_entries(
    tokens: np.ndarray, doc_freqs: np.ndarray, matching: ShingleMatching
) -> IndexEntries:
    """Build the index entries for one sorted set. Any two similar sets share at least one entry.

    Each frequency class is hash-partitioned into groups, and combinations are only formed within a
    group. Larger sets use more groups, keeping the entry count proportional to the set size. A pair
    matches under its smaller set's group count, so each set is indexed under the group count of
    every possible match.
    """
    threshold = as_fraction(matching.threshold)
    order = np.argsort(doc_freqs, kind="stable")
    tokens, doc_freqs = tokens[order], doc_freqs[order]
    min_overlap = math.ceil(len(tokens) * threshold)
    bit_lengths = range(min_overlap.bit_length(), len(tokens).bit_length() + 1)
    group_counts = {
        _group_count(size_bits, threshold, len(matching.class_floors))
        for size_bits in bit_lengths
    }
    buckets, miss_counts = np.concatenate(
        [
            _build_prefix_combinations(
                tokens, doc_freqs, len(tokens) - min_overlap, num_groups, matching
            )
            for num_groups in group_counts
        ],
        axis=1,
    )
    order = np.lexsort((miss_counts, buckets))
    unique_idx = order[is_run_start(buckets[order])]
    return IndexEntries(
        buckets[unique_idx], (len(tokens) - miss_counts[unique_idx]).astype(np.int32)
    )


def _group_count(size_bits: int, threshold: Fraction, num_frequent_classes: int) -> int:
    """Return the number of groups per class for sets whose size has bit length `size_bits`.

    Returns 0 if the sets are too small to use combinations. Similar sets must share more tokens
    than all groups together can hold without forming a complete combination.
    """
    min_size = 1 << (size_bits - 1)
    slack_per_group = max(1, num_frequent_classes * (num_frequent_classes + 1) // 2)
    max_groups = (math.ceil(min_size * threshold) - 1) // slack_per_group
    return min(max_groups, math.ceil(min_size * (1 - threshold) / 2))


def _build_prefix_combinations(
    tokens: np.ndarray,
    doc_freqs: np.ndarray,
    max_misses: int,
    num_groups: int,
    matching: ShingleMatching,
) -> np.ndarray:
    """Return each prefix combination's hash and the missed token count if no earlier one matches.

    A set that shares no k-combination from a group contains at most k - 1 of its tokens, so each
    additional token in the group counts as a miss. The prefix ends once misses exceed `max_misses`.
    """
    class_floors = matching.class_floors if num_groups else ()
    arity = 1 + np.searchsorted(class_floors, doc_freqs, side="right")
    group_ids = arity * num_groups + (tokens % np.uint64(max(num_groups, 1))).astype(
        np.int64
    )
    group_order = np.argsort(group_ids, kind="stable")
    sorted_pos = np.empty(len(tokens), np.int64)
    sorted_pos[group_order] = np.arange(len(tokens))
    group_starts = group_ids[group_order].searchsorted(group_ids)
    ends_combination = sorted_pos - group_starts >= arity - 1
    miss_counts = np.cumsum(ends_combination) - ends_combination

    # Build each combination backward, from its last token toward the start of its group.
    last_idx = np.flatnonzero(
        ends_combination & (miss_counts <= max_misses) & (doc_freqs > 1)
    )
    hashes = tokens[last_idx]
    first_pos = sorted_pos[last_idx]
    results = []
    for length in range(1, len(class_floors) + 2):
        is_complete = arity[last_idx] == length
        results.append(
            (hashes[is_complete].view(np.int64), miss_counts[last_idx[is_complete]])
        )
        offsets = lengths_to_offsets(
            np.where(is_complete, 0, first_pos - group_starts[last_idx])
        )
        parent_idx = offsets_to_segment_ids(offsets)
        first_pos = (
            group_starts[last_idx[parent_idx]]
            + np.arange(len(parent_idx))
            - offsets[parent_idx]
        )
        last_idx = last_idx[parent_idx]
        hashes = mix64(hashes[parent_idx]) ^ tokens[group_order[first_pos]]
    return np.concatenate(results, axis=1)

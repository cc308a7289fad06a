"""Inference for tree ensembles stored as plain tables.

Each leaf covers a box in feature space. For every feature, a lookup table maps each interval
between two thresholds to a bitset of the leaves whose box covers it. The leaves a row reaches are
the intersection of one bitset per feature, so a whole Arrow batch is scored with a few array
operations instead of traversing each tree (based on Lucchese et al., "QuickScorer", SIGIR 2015).
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rooftally.session import BROADCAST_BYTES, size_limit

log = logging.getLogger(__name__)

_WORD_BITS = 64
# Process leaves and rows in chunks that keep the working set in the CPU cache.
_BLOCK_LEAVES = 128 * _WORD_BITS
_CHUNK_ROWS = 256
# Each leaf needs one bit per threshold in its block, so this cap keeps size linear in leaf count.
_BLOCK_THRESHOLDS = 1024

# Exclusive lower bounds, inclusive upper bounds, and the leaf value times the tree weight.
_Box = tuple[list[float], list[float], float]


class Tree(NamedTuple):
    """A tree's weight and its nodes, stored as parallel lists. Node 0 is the root."""

    tree_weight: float
    feature_index: Sequence[int | None]
    threshold: Sequence[float | None]
    left_child: Sequence[int | None]
    right_child: Sequence[int | None]
    leaf_value: Sequence[float | None]


def _iter_leaf_boxes(tree: Tree, width: int) -> Iterator[_Box]:
    stack = [(0, 0, [-np.inf] * width, [np.inf] * width)]
    while stack:
        node, depth, lower, upper = stack.pop()
        if tree.leaf_value[node] is not None:
            yield lower, upper, tree.leaf_value[node] * tree.tree_weight
            continue
        if depth >= len(tree.leaf_value):
            raise ValueError("A tree's nodes form a loop.")
        feature = tree.feature_index[node]
        left_upper = list(upper)
        right_lower = list(lower)
        left_upper[feature] = min(upper[feature], tree.threshold[node])
        right_lower[feature] = max(lower[feature], tree.threshold[node])
        stack.append((tree.left_child[node], depth + 1, lower, left_upper))
        stack.append((tree.right_child[node], depth + 1, right_lower, upper))


def _build_block(boxes: Sequence[_Box]) -> tuple[list, list, np.ndarray]:
    """Build per-feature thresholds and bitsets, and leaf values padded with one zero per word."""
    lowers, uppers, leaf_values = map(np.array, zip(*boxes))
    thresholds, leaf_bitsets = [], []
    for lower, upper in zip(lowers.T, uppers.T):
        splits = np.union1d(lower[np.isfinite(lower)], upper[np.isfinite(upper)])
        bin_ends = np.append(splits, np.inf)[:, None]
        reachable = (lower < bin_ends) & (bin_ends <= upper)
        thresholds.append(splits)
        leaf_bitsets.append(
            np.packbits(reachable, axis=1, bitorder="little").view("<u8")
        )
    return (
        thresholds,
        leaf_bitsets,
        np.pad(leaf_values.reshape(-1, _WORD_BITS), ((0, 0), (0, 1))),
    )


def _build_bounded_blocks(boxes: Sequence[_Box]) -> Iterator[tuple]:
    """Yield bit tables, halving the leaves at word boundaries to limit thresholds per block."""
    num_thresholds = sum(
        len(set(bounds)) for bounds in zip(*(upper for _, upper, _ in boxes))
    )
    if num_thresholds <= _BLOCK_THRESHOLDS or len(boxes) == _WORD_BITS:
        yield _build_block(boxes)
    else:
        mid = len(boxes) // _WORD_BITS // 2 * _WORD_BITS
        yield from _build_bounded_blocks(boxes[:mid])
        yield from _build_bounded_blocks(boxes[mid:])


def build_bit_tables(trees: Iterable[Tree], width: int) -> Iterator[tuple]:
    """Yield a model's bit tables. Trees are word-aligned, so a row sets at most one bit per word."""
    padding_box = ([np.inf] * width, [np.inf] * width, 0.0)
    boxes = []
    for tree in trees:
        boxes += _iter_leaf_boxes(tree, width)
        boxes += [padding_box] * (-len(boxes) % _WORD_BITS)
        while len(boxes) >= _BLOCK_LEAVES:
            yield from _build_bounded_blocks(boxes[:_BLOCK_LEAVES])
            del boxes[:_BLOCK_LEAVES]
    if boxes:
        yield from _build_bounded_blocks(boxes)


def table_bytes(blocks: Iterable[tuple]) -> int:
    return sum(
        array.nbytes
        for splits, bitsets, values in blocks
        for array in (*splits, *bitsets, values)
    )


def build_ensemble_predictor(
    spark: SparkSession, models: Mapping[str, Iterable[Tree]], width: int
) -> Callable[..., Column]:
    """Build a UDF that maps `width` double columns to a struct with one prediction per model.

    The UDF closes over NumPy arrays only, so executors don't need this package. The arrays use at
    most about 140 bytes per leaf, so their size depends on the model settings, not on the data.
    """
    tables = {
        name: list(build_bit_tables(trees, width)) for name, trees in models.items()
    }
    size_bytes = sum(map(table_bytes, tables.values()))
    is_large = size_bytes > size_limit(spark, BROADCAST_BYTES)
    log.log(
        logging.WARNING if is_large else logging.INFO,
        "The trees take %d bytes a task",
        size_bytes,
    )
    broadcast_tables = spark.sparkContext.broadcast(tables)

    def score_block(features, thresholds, leaf_bitsets, leaf_values):
        bins = np.array(
            [splits.searchsorted(x) for splits, x in zip(thresholds, features)]
        )
        word_offsets = np.arange(len(leaf_values)) * leaf_values.shape[1]
        scores = np.empty(bins.shape[1])
        for start in range(0, len(scores), _CHUNK_ROWS):
            rows = slice(start, start + _CHUNK_ROWS)
            leaf_mask = leaf_bitsets[0].take(bins[0, rows], axis=0)
            for bitsets, feature_bins in zip(leaf_bitsets[1:], bins[1:, rows]):
                leaf_mask &= bitsets.take(feature_bins, axis=0)
            # Find each word's single set bit. An empty word gives 64, the index of the zero padding.
            bit_positions = np.bitwise_count(leaf_mask - 1)
            scores[rows] = leaf_values.take(word_offsets + bit_positions).sum(axis=1)
        return scores

    @F.arrow_udf(", ".join(f"{name} double" for name in models))
    def predict(*columns: pa.Array) -> pa.Array:
        features = [column.to_numpy(zero_copy_only=False) for column in columns]
        predictions = [
            pa.array(sum(score_block(features, *block) for block in blocks))
            for blocks in broadcast_tables.value.values()
        ]
        return pa.StructArray.from_arrays(
            predictions, names=list(broadcast_tables.value)
        )

    # Mark as nondeterministic so Spark doesn't inline the UDF into filters and score rows twice.
    return predict.asNondeterministic()

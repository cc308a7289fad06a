"""Pack tokenised documents into training sequences, preserving document order.

The corpus is partitioned into runs of consecutive documents. Within a run, dynamic programming
chooses the cuts that minimise padding plus penalties for splitting a document. The lowest-cost
start of a padded sequence is a sliding-window minimum, which a monotonic queue gives in O(1).
"""

from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from rooftally.llm.bpe import ID_BYTES, Vocabulary, load_vocabulary
from rooftally.llm.ranges import lookup_by_range
from rooftally.llm.rows import doc_composite_key, text_or_empty
from rooftally.operators.lookup import store_with_size
from rooftally.operators.ranks import running_totals

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long,"
    " sequence_id long, offset long"
)
_ROW_OVERHEAD_BYTES = 64
# Interval, in tokens, between fallback cut points in sentences more than twice this long.
_FALLBACK_TOKENS = 32


@dataclass(frozen=True)
class PackingConfig:
    """Sequence settings and the penalty for each type of cut, measured in padding tokens.

    With `unpadded_powers_of_two`, a sequence whose length is a power of two needs no padding.
    """

    max_tokens: int = 2048
    end_id: int = 1
    sentence_cut_penalty: int = 16
    mid_sentence_penalty: int = 96
    unpadded_powers_of_two: bool = True
    run_bytes: int = 8 << 20


def pack_documents(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    vocabulary_file: str | None = None,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    The output columns are (doc_id, start, length, ids, doc_tokens, sequence_id, offset).

    `end_id` is appended to each document, so null or empty text yields one token. Sorting by
    `sequence_id` and `offset` gives all documents in order; duplicate rows are each packed.
    Sequence ids are increasing but not consecutive, because each run assigns its own.
    """
    vocabulary = load_vocabulary(vocabulary_file)
    keyed_docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        doc_composite_key().alias("place"),
        text_or_empty().alias("text"),
    )
    return (
        _with_runs(keyed_docs, config.run_bytes)
        .select("run", "doc_id", "place.*", "text")
        .groupBy("run")
        .applyInArrow(lambda run: _pack_run(run, vocabulary, config), _PIECES_SCHEMA)
    )


def _with_runs(df: DataFrame, run_bytes: int) -> DataFrame:
    """Assign a `run` by cumulative byte offset. Heavily duplicated rows span multiple runs."""
    total_bytes = F.sum(
        F.octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES
    ).alias("size")
    doc_sizes = store_with_size(
        df.groupBy("place").agg(total_bytes, F.count("*").alias("copies"))
    )
    run_ranges = running_totals(doc_sizes, [], "place", F.col("size")).selectExpr(
        "place",
        f"(upto - size) DIV {run_bytes} AS first_run",
        f"least(greatest(size DIV {run_bytes}, 1), copies) AS runs",
    )
    run_id = F.col("first_run") + F.col("source") % F.col("runs")
    df = df.withColumn("source", F.spark_partition_id())
    return lookup_by_range(df, run_ranges).withColumn("run", run_id)


def _pack_run(run: pa.Table, vocabulary: Vocabulary, config: PackingConfig) -> pa.Table:
    run = run.sort_by([("id", "ascending"), ("text_hash", "ascending")])
    data, offsets = flatten_to_bytes(vocabulary.encode(run["text"].combine_chunks()))
    token_ids = np.insert(data.view("<u4"), offsets[1:] // ID_BYTES, config.end_id)
    doc_offsets = lengths_to_offsets(np.diff(offsets) // ID_BYTES + 1)

    sentence_end_pattern = rf"""[.!?]["')\]]*{vocabulary.word_end}$"""
    is_sentence_end = pc.match_substring_regex(
        vocabulary.spellings, sentence_end_pattern
    )
    is_sentence_end = is_sentence_end.to_numpy(zero_copy_only=False).take(
        token_ids, mode="clip"
    )
    cuts = choose_cuts(
        *find_cut_points(doc_offsets, np.flatnonzero(is_sentence_end) + 1, config),
        config,
    )

    piece_offsets = np.union1d(doc_offsets, cuts)
    starts = piece_offsets[:-1]
    doc_idx, sequence_idx = (
        bounds.searchsorted(starts, "right") - 1 for bounds in (doc_offsets, cuts)
    )
    return pa.table(
        {
            "doc_id": run["doc_id"].take(doc_idx),
            "start": starts - doc_offsets[doc_idx],
            "length": np.diff(piece_offsets),
            "ids": to_binary_array(token_ids, piece_offsets),
            "doc_tokens": np.diff(doc_offsets)[doc_idx],
            "sequence_id": run["run"][0].as_py() << 32 | sequence_idx,
            "offset": starts - cuts[sequence_idx],
        }
    )


def find_cut_points(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token positions where a sequence may end, and the penalty for each."""
    is_allowed = np.zeros(doc_offsets[-1] + 1, bool)
    is_allowed[sentence_ends] = True
    # A cut just before a document's end would leave its end token alone in the next sequence.
    is_allowed[doc_offsets[1:] - 1] = False
    is_allowed[doc_offsets] = True
    boundaries = np.flatnonzero(is_allowed)

    step = max(1, min(_FALLBACK_TOKENS, config.max_tokens // 2))
    offsets = lengths_to_offsets(np.maximum(np.diff(boundaries) // step - 1, 0))
    sentence_idx = offsets_to_segment_ids(offsets)
    fallback_cuts = (
        boundaries[sentence_idx]
        + (np.arange(len(sentence_idx)) - offsets[sentence_idx] + 1) * step
    )
    is_allowed[fallback_cuts] = True

    positions = np.flatnonzero(is_allowed)
    penalties = np.full(len(positions), config.sentence_cut_penalty)
    penalties[positions.searchsorted(fallback_cuts)] = config.mid_sentence_penalty
    penalties[positions.searchsorted(doc_offsets)] = 0
    return positions, penalties


def choose_cuts(
    positions: np.ndarray, penalties: np.ndarray, config: PackingConfig
) -> np.ndarray:
    """Select the minimum-cost cuts from ascending `positions`, including the first and last."""
    max_tokens = config.max_tokens
    pos = positions.tolist()
    penalty = penalties.tolist()
    unpadded = _find_unpadded_sequences(positions, config)
    costs = [0] * len(pos)
    predecessors = [0] * len(pos)
    # Padding from i to j costs max_tokens - pos[j] + pos[i], so rank starts by cost + position.
    rank, queue = [pos[0]] * len(pos), deque([0])
    for end in range(1, len(pos)):
        min_start_pos = pos[end] - max_tokens
        while pos[queue[0]] < min_start_pos:
            queue.popleft()
        start = queue[0]
        cost = rank[start] - min_start_pos
        while unpadded[-1][0] == end:
            unpadded_start = unpadded.pop()[1]
            if costs[unpadded_start] < cost:
                start = unpadded_start
                cost = costs[unpadded_start]
        costs[end] = cost = cost + penalty[end]
        predecessors[end] = start
        rank[end] = cost = cost + pos[end]
        while queue and rank[queue[-1]] > cost:
            queue.pop()
        queue.append(end)

    cut_indices = [len(pos) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return positions[cut_indices[::-1]]


def _find_unpadded_sequences(
    positions: np.ndarray, config: PackingConfig
) -> list[tuple[int, int]]:
    """Return a stack of (end, start) indices of power-of-two spans, smallest end on top."""
    position_to_idx = np.full(positions[-1] + config.max_tokens + 1, -1, np.int32)
    position_to_idx[positions] = np.arange(len(positions))
    pairs = [([len(positions)], [0])]
    for exponent in range(
        config.max_tokens.bit_length() if config.unpadded_powers_of_two else 0
    ):
        ends = position_to_idx[positions + (1 << exponent)]
        pairs.append((ends[ends >= 0], np.flatnonzero(ends >= 0)))
    pairs = np.concatenate(pairs, axis=1)
    return list(zip(*pairs[:, np.argsort(-pairs[0], kind="stable")].tolist()))

"""Exact substring deduplication across documents, using a partitioned suffix array.

A window is a substring of `min_bytes` bytes, and its anchor (minimizer) is the smallest hash of
its shorter substrings. Identical windows have identical anchors, so the corpus can be partitioned
by anchor and each partition suffix-sorted independently without missing a match:

1. Compute each anchor's document frequency. Windows whose anchor occurs in only one text can't
   be duplicates.
2. Shuffle the remaining windows to their anchor's bucket, combining adjacent ones into segments.
3. Suffix-sort each bucket's segments. Adjacent suffixes with a long enough common prefix are
   identical windows, and all but those in the earliest document are flagged as duplicates.
4. Shuffle the duplicate masks back to their source blocks and merge them into spans.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    hash_windows,
    is_run_start,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    build_sorted_sets,
    sliding_min,
)
from rooftally.llm.blocks import (
    BLOCK_BYTES,
    Block,
    DocFrequencyLookup,
    partition_texts,
    map_with_doc_frequencies,
    pack_by_destination,
    unpack_row_indices,
    text_digest,
    unpack_values,
)
from rooftally.llm.rows import (
    doc_id_sort_key,
    join_lookup_table,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from rooftally.llm.suffix_array import SuffixArray
from rooftally.operators.lookup import store_with_size
from rooftally.sources.scratch import materialize

# Maximum windows per segment: one for each bit of its duplicate mask.
_SEGMENT_WINDOWS = 32
_SEPARATOR = 256
# Batch sizes that bound working memory: bytes hashed, segments copied and bytes suffix-sorted.
_HASHED_BYTES = 1 << 15
_COPIED_SEGMENTS = 1 << 14
_SORTED_BYTES = 1 << 19
_LANES = 256
_NO_SLOT = -1

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_SEGMENTS_SCHEMA = (
    "bucket long, segments binary, lengths binary, ids binary, lanes binary"
)
_LAYOUT_SCHEMA = (
    "digest binary, first_id long, copied boolean, starts binary, windows binary"
)
_MASKS_SCHEMA = "block long, slots binary, masks binary"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = BLOCK_BYTES,
    common_anchor_texts: int = 20_000,
) -> DataFrame:
    """Remove substrings of at least `min_bytes` that also occur in a document with a smaller id.

    Adds `n_bytes`, `removed_spans` (maximal UTF-8 byte ranges, zero-based, end exclusive) and
    `kept_bytes`. `text` is replaced by the remaining text, dropping any partially removed
    character; null text stays null. Matches are computed on the original input and never cross
    document boundaries. Repeats within a document, or among documents with the same id, are kept.
    The last two arguments affect only the execution plan: windows whose anchor occurs in more than
    `common_anchor_texts` texts are distributed individually to avoid skew.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1.")
    blocks = partition_texts(docs, block_bytes)
    segmented = materialize(
        map_with_doc_frequencies(
            blocks,
            partial(_distinct_anchors, width=min_bytes),
            partial(
                _segment_block,
                width=min_bytes,
                buckets=blocks.count,
                common=common_anchor_texts,
            ),
            f"block long, slots binary, {_SEGMENTS_SCHEMA}, {_LAYOUT_SCHEMA}",
        )
    )
    duplicate_masks = (
        segmented.filter("bucket IS NOT NULL")
        .select("bucket", "block", "slots", "segments", "lengths", "ids", "lanes")
        .groupBy("bucket")
        .applyInArrow(
            lambda packed_segments: _build_duplicate_masks(packed_segments, min_bytes),
            _MASKS_SCHEMA,
        )
    )
    spans = (
        segmented.filter("bucket IS NULL")
        .selectExpr(
            "block AS home",
            "slots",
            "digest",
            "first_id",
            "copied",
            "starts",
            "windows",
        )
        .groupBy("home")
        .cogroup(duplicate_masks.groupBy("block"))
        .applyInArrow(
            lambda layout, packed_masks: _merge_masks_into_spans(
                layout, packed_masks, min_bytes
            ),
            f"digest binary, first_id long, spans {_SPANS_TYPE}",
        )
    )

    data = text_or_empty().cast("binary")
    df = stash_columns(
        docs, id=doc_id_sort_key(), digest=text_digest(), text=F.col("text")
    )
    is_exact_duplicate = (F.col("id") > F.col("first_id")) & (
        F.length(data) >= min_bytes
    )
    full_span = F.array(F.struct(F.lit(0).alias("start"), F.length(data).alias("end")))
    removed_spans = F.coalesce(
        F.when(is_exact_duplicate, full_span), "spans", F.array().cast(_SPANS_TYPE)
    )
    return restore_columns(
        join_lookup_table(df, store_with_size(spans), "digest"),
        docs,
        text=F.when(
            F.col("text").isNotNull(),
            _remove_spans(data, removed_spans, True).cast("string"),
        ),
        n_bytes=F.length(data).cast("long"),
        removed_spans=removed_spans,
        kept_bytes=_remove_spans(data, removed_spans, False),
    )


def _remove_spans(data: Column, spans: Column, drop_partial_chars: bool) -> Column:
    def remove_from_value(value: bytes, starts: list[int], ends: list[int]) -> bytes:
        parts = [
            value[start:end] for start, end in zip([0, *ends], [*starts, len(value)])
        ]
        if drop_partial_chars and starts:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        return b"".join(parts)

    @F.arrow_udf("binary")
    def remove_from_batch(
        values: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        rows = zip(values, starts.to_pylist(), ends.to_pylist())
        return pa.array(
            [remove_from_value(value.as_py(), *bounds) for value, *bounds in rows],
            pa.binary(),
        )

    # Mark as nondeterministic so Spark doesn't inline the UDF into later filters and run it twice.
    return remove_from_batch.asNondeterministic()(data, spans["start"], spans["end"])


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor, located in a block's concatenated bytes."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def _find_anchor_runs(data: np.ndarray, offsets: np.ndarray, width: int) -> _AnchorRuns:
    """Return anchor runs that cover every window of every text exactly once."""
    anchor_bytes = max(1, (width - 1) // 2)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[np.maximum(offsets - width + 1, 0)] = True
    n_windows = max(0, len(data) - width + 1)
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for batch_start in range(0, n_windows, _HASHED_BYTES):
        hashes = hash_windows(
            data[batch_start : batch_start + _HASHED_BYTES + width - 1], anchor_bytes
        )
        minimizers = sliding_min(hashes, width - anchor_bytes + 1)
        run_starts = np.flatnonzero(
            is_run_start(minimizers)
            | is_boundary[batch_start : batch_start + len(minimizers)]
        )
        starts.append(batch_start + run_starts)
        anchors.append(mix64(minimizers[run_starts]))
    start = np.concatenate(starts)
    anchor = np.concatenate(anchors)
    text_idx = offsets.searchsorted(start, "right") - 1
    in_bounds = start + width <= offsets[text_idx + 1]
    return _AnchorRuns(
        text_idx[in_bounds],
        start[in_bounds],
        np.diff(start, append=n_windows)[in_bounds],
        anchor[in_bounds],
    )


def _distinct_anchors(texts: pa.Array, width: int) -> np.ndarray:
    runs = _find_anchor_runs(*flatten_to_bytes(texts), width)
    return build_sorted_sets(
        runs.anchor, runs.text.searchsorted(np.arange(len(texts) + 1))
    ).members


def _select_shared_runs(
    runs: _AnchorRuns,
    data: np.ndarray,
    holders: DocFrequencyLookup,
    width: int,
    common: int,
) -> _AnchorRuns:
    """Select runs whose anchor occurs in multiple texts and split them to segment size.

    A high-frequency anchor would skew its bucket. Its windows are therefore emitted individually,
    keyed by their own hash instead of the anchor, which still co-locates identical windows.
    """
    doc_freqs = holders(runs.anchor)
    step = np.where(doc_freqs > common, 1, _SEGMENT_WINDOWS)
    offsets = lengths_to_offsets(np.where(doc_freqs > 1, -(-runs.windows // step), 0))
    run_idx = offsets_to_segment_ids(offsets)
    offset_in_run = (np.arange(len(run_idx)) - offsets[run_idx]) * step[run_idx]
    start = runs.start[run_idx] + offset_in_run
    anchor = runs.anchor[run_idx]
    is_frequent = step[run_idx] == 1
    anchor[is_frequent] = mix64(hash_windows(data, width, start[is_frequent]))
    return _AnchorRuns(
        runs.text[run_idx],
        start,
        np.minimum(runs.windows[run_idx] - offset_in_run, step[run_idx]),
        anchor,
    )


def _extract_segments(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    max_length = int(lengths.max(initial=1))
    window_view = sliding_window_view(np.pad(data, (0, max_length)), max_length)
    parts = [np.zeros(0, np.uint8)]
    for batch_start in range(0, len(starts), _COPIED_SEGMENTS):
        batch = slice(batch_start, batch_start + _COPIED_SEGMENTS)
        parts.append(
            window_view[starts[batch]][np.arange(max_length) < lengths[batch, None]]
        )
    return to_binary_array(np.concatenate(parts), lengths_to_offsets(lengths))


def _dedup_segments(
    segments: pa.Array, ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct segments, the minimum id of each, and each input's index into them."""
    encoded = segments.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, codes, ids)
    return encoded.dictionary, min_ids, codes


def _segment_block(
    block: Block, holders: DocFrequencyLookup, width: int, buckets: int, common: int
) -> pa.Table:
    """Emit a packed row of distinct segments per bucket and a layout row per candidate text.

    The layout maps each of a text's segments to the slot of its duplicate mask. A segment that also
    occurs in an earlier document of the block needs no slot, since all its windows are removed.
    """
    data, offsets = flatten_to_bytes(block.texts)
    runs = _select_shared_runs(
        _find_anchor_runs(data, offsets, width), data, holders, width, common
    )
    ids = block.first_ids[runs.text]
    segments, min_ids, slots = _dedup_segments(
        _extract_segments(data, runs.start, runs.windows + width - 1), ids
    )

    anchors = np.empty(len(segments), np.uint64)
    anchors[slots] = runs.anchor
    bucket = anchors // _LANES % np.uint64(buckets)
    order = np.argsort(bucket)
    segment_data, segment_offsets = flatten_to_bytes(segments.take(order))
    destinations, packed_segments = pack_by_destination(
        bucket[order],
        slots=order.astype(np.int32),
        lengths=np.diff(segment_offsets).astype(np.int32),
        ids=min_ids[order],
        lanes=anchors[order].astype(np.uint8),
    )
    bucket_offsets = np.append(np.flatnonzero(is_run_start(bucket[order])), len(order))
    packed_segments = pa.table(
        {
            "bucket": destinations,
            "segments": to_binary_array(segment_data, segment_offsets[bucket_offsets]),
            **packed_segments,
        }
    )

    run_offsets = runs.text.searchsorted(np.arange(len(offsets)))
    has_duplicates = block.first_ids < block.last_ids
    slots = np.where(ids > min_ids[slots], _NO_SLOT, slots)
    layout = pa.table(
        {
            "digest": block.digests,
            "first_id": block.first_ids,
            "copied": has_duplicates,
            "starts": to_binary_array(
                (runs.start - offsets[runs.text]).astype(np.int32), run_offsets
            ),
            "windows": to_binary_array(runs.windows.astype(np.uint8), run_offsets),
            "slots": to_binary_array(slots.astype(np.int32), run_offsets),
        }
    ).filter(has_duplicates | (np.diff(run_offsets) > 0))
    result = pa.concat_tables([packed_segments, layout], promote_options="default")
    return result.append_column("block", pa.array(np.full(len(result), block.number)))


def _min_doc_id_per_window(
    segments: pa.Array, ids: np.ndarray, width: int
) -> np.ndarray:
    """For each window of each segment, return the minimum id of all segments containing it."""
    data, offsets = flatten_to_bytes(segments)
    text = np.insert(data.astype(np.uint16), offsets[1:], _SEPARATOR)
    is_valid = np.arange(_SEGMENT_WINDOWS) <= np.diff(offsets)[:, None] - width
    segment_idx, window_idx = np.nonzero(is_valid)

    suffix_array = SuffixArray(text)
    group_by_position = np.empty(len(text), np.int32)
    group_by_position[suffix_array.order] = (
        np.cumsum(suffix_array.common_prefixes(width) < width) - 1
    )
    groups = group_by_position[offsets[segment_idx] + segment_idx + window_idx]

    sentinel_id = np.iinfo(np.int64).max
    group_min_ids = np.full(len(text), sentinel_id)
    window_min_ids = np.full(is_valid.shape, sentinel_id)
    np.minimum.at(group_min_ids, groups, ids[segment_idx])
    window_min_ids[is_valid] = group_min_ids[groups]
    return window_min_ids


def _build_duplicate_masks(packed_segments: pa.Table, width: int) -> pa.Table:
    """Build a bitmask per segment of the windows found in an earlier document, packed by block."""
    offsets = lengths_to_offsets(unpack_values(packed_segments["lengths"], np.int32))
    segments = to_binary_array(
        unpack_values(packed_segments["segments"], np.uint8), offsets
    )
    ids = unpack_values(packed_segments["ids"], np.int64)
    batch_ids = unpack_values(packed_segments["lanes"], np.uint8) % np.int64(
        -(-offsets[-1] // _SORTED_BYTES)
    )
    masks = np.zeros(len(ids), np.uint32)
    for batch_id in np.unique(batch_ids):
        indices = np.flatnonzero(batch_ids == batch_id)
        distinct, min_ids, codes = _dedup_segments(segments.take(indices), ids[indices])
        is_duplicate = (
            _min_doc_id_per_window(distinct, min_ids, width)[codes] < ids[indices, None]
        )
        masks[indices] = np.packbits(is_duplicate, bitorder="little").view("<u4")

    has_duplicates = masks > 0
    blocks = packed_segments["block"].to_numpy()[
        unpack_row_indices(packed_segments["slots"], np.int32)
    ]
    slots = unpack_values(packed_segments["slots"], np.int32)
    destinations, packed_masks = pack_by_destination(
        blocks[has_duplicates], slots=slots[has_duplicates], masks=masks[has_duplicates]
    )
    return pa.table({"block": destinations, **packed_masks})


def _merge_masks_into_spans(
    layout: pa.Table, packed_masks: pa.Table, width: int
) -> pa.Table:
    """Merge duplicate masks into the spans to remove from each text's first occurrence.

    Only texts that have spans to remove or later exact duplicates are returned.
    """
    slots = unpack_values(layout["slots"], np.int32)
    masks = np.zeros(slots.max(initial=0) + 2, "<u4")
    masks[unpack_values(packed_masks["slots"], np.int32)] = unpack_values(
        packed_masks["masks"], np.uint32
    )
    masks[_NO_SLOT] = 2**_SEGMENT_WINDOWS - 1
    mask_bits = np.unpackbits(masks[slots].view(np.uint8), bitorder="little")
    is_valid = (
        np.arange(_SEGMENT_WINDOWS)
        < unpack_values(layout["windows"], np.uint8)[:, None]
    )
    run_idx, window_idx = np.nonzero(mask_bits.reshape(is_valid.shape) & is_valid)

    text_idx = unpack_row_indices(layout["slots"], np.int32)[run_idx]
    start = unpack_values(layout["starts"], np.int32)[run_idx] + window_idx.astype(
        np.int32
    )
    is_span_start = is_run_start(text_idx) | (np.diff(start, prepend=0) > width)
    bounds = [start[is_span_start], start[np.roll(is_span_start, -1)] + width]
    span_offsets = text_idx[is_span_start].searchsorted(np.arange(len(layout) + 1))
    spans = pa.ListArray.from_arrays(
        span_offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
    )
    result = layout.select(["digest", "first_id"]).append_column("spans", spans)
    return result.filter(layout["copied"].to_numpy() | (np.diff(span_offsets) > 0))

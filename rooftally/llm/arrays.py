"""NumPy and Arrow helpers that run within a single task."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_WORD_BYTES = 8
# The multipliers of the SplitMix64 generator.
_ODD_A = np.uint64(0xBF58476D1CE4E5B9)
_ODD_B = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _ODD_A
    values = (values ^ (values >> 27)) * _ODD_B
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def hash_windows(
    data: np.ndarray, width: int, starts: np.ndarray | None = None
) -> np.ndarray:
    """Return 64-bit hashes of the `width`-byte windows at `starts` (all windows by default)."""
    padded = np.concatenate((data, np.zeros(_WORD_BYTES, np.uint8)))
    words = np.ndarray(len(data), "<u8", padded, strides=1)
    window_starts = slice(max(0, len(data) - width + 1)) if starts is None else starts
    hashes = _ODD_B
    for offset in range(0, width, _WORD_BYTES):
        word = words[offset:][window_starts]
        if (excess_bytes := offset + _WORD_BYTES - width) > 0:
            word = word & np.uint64(2 ** (64 - 8 * excess_bytes) - 1)
        hashes = (hashes ^ word) * _ODD_A
        hashes ^= hashes >> 32
    return hashes


def flatten_to_bytes(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of string or binary values. Assumes no nulls."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of a numeric array into one binary value."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def portions(values: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield one or more consecutive slices of about `chunk_bytes` each, to bound memory usage."""
    starts = lengths_to_offsets(pc.binary_length(values).to_numpy())[:-1]
    for start, end in pairwise(
        [0, *np.flatnonzero(is_run_start(starts // chunk_bytes))[1:], len(values)]
    ):
        yield values[start:end]


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: the vocabulary, each token's index in it, and per-text offsets."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace. Assumes no nulls."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - empty_indices.searchsorted(offsets),
    )


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or binary value."""
    raw = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


class SortedSets(NamedTuple):
    """Concatenated sorted sets, with per-set offsets and each member's occurrence count."""

    members: np.ndarray
    offsets: np.ndarray
    repeats: np.ndarray


def build_sorted_sets(values: np.ndarray, offsets: np.ndarray) -> SortedSets:
    """Sort and deduplicate the values within each segment."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = is_run_start(values)
    is_first[offsets[offsets < len(values)]] = True
    run_starts = np.flatnonzero(is_first)
    return SortedSets(
        values[run_starts],
        run_starts.searchsorted(offsets),
        np.diff(run_starts, append=len(values)),
    )

"""Two-stage suffix array construction within a single task (Itoh and Tanaka, SPIRE 1999).

Only S-type suffixes (those smaller than their successor) are sorted directly. The order of the
remaining L-type suffixes is induced in one scan over the first-symbol buckets.
"""

from itertools import pairwise

import numpy as np

from rooftally.llm.arrays import is_run_start, lengths_to_offsets


class SuffixArray:
    """Suffix array over non-negative symbols. `order` holds start offsets in suffix order."""

    def __init__(self, text: np.ndarray):
        # Dense codes pack more symbols into a word. They start at 1, reserving 0 as the sentinel.
        codes = np.cumsum(np.bincount(text, minlength=1) > 0).astype(np.uint16)
        self._symbols = np.append(codes[text], np.uint16(0))
        self._bits = max(1, int(codes[-1]).bit_length())
        self._per_word = (63 - len(self._symbols).bit_length()) // self._bits
        self._words = np.zeros(len(self._symbols), np.int64)
        for offset in range(self._per_word):
            shifted = self._symbols[offset:]
            self._words <<= self._bits
            self._words[: len(shifted)] |= shifted

        is_s_type = self._smaller_than_successor()
        self.order = self._induce(
            self._sort_directly(np.flatnonzero(is_s_type)), is_s_type
        )[1:]

    def _smaller_than_successor(self) -> np.ndarray:
        symbols = self._symbols
        run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
        is_s_type_run = symbols[run_ends] < symbols[run_ends + 1]
        return np.append(np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1)), True)

    def _sort_directly(self, starts: np.ndarray) -> np.ndarray:
        """Sort suffixes one packed word at a time, comparing further words only to break ties."""
        indices = np.arange(len(starts))
        groups = np.zeros(len(starts), np.int64)
        depth = 0
        while len(indices):
            unsorted = starts[indices]
            keys = groups << self._bits * self._per_word | self._words[unsorted + depth]
            key_order = np.argsort(keys)
            starts[indices] = unsorted[key_order]
            is_group_start = is_run_start(keys[key_order])
            is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
            indices = indices[is_tied]
            groups = np.cumsum(is_group_start)[is_tied]
            depth = depth + self._per_word
        return starts

    def _induce(self, sorted_s_type: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
        """Scan buckets in ascending order, inducing the position of each L-type predecessor.

        Induced suffixes come first within a bucket. They are scanned in successive batches, since
        a run of one symbol appends to the bucket currently being scanned.
        """
        bucket_offsets = lengths_to_offsets(
            np.bincount(self._symbols[is_s_type], minlength=1 << self._bits)
        )
        pending = [[] for _ in bucket_offsets]
        scanned = []

        def scan(suffixes: np.ndarray) -> None:
            scanned.append(suffixes)
            predecessors = suffixes[~is_s_type[suffixes - 1]] - 1
            predecessors = predecessors[
                np.argsort(self._symbols[predecessors], kind="stable")
            ]
            first_symbols = self._symbols[predecessors]
            for start, end in pairwise(
                [*np.flatnonzero(is_run_start(first_symbols)), len(first_symbols)]
            ):
                pending[first_symbols[start]].append(predecessors[start:end])

        for symbol, (start, end) in enumerate(pairwise(bucket_offsets)):
            while batch := pending[symbol]:
                pending[symbol] = []
                scan(np.concatenate(batch))
            scan(sorted_s_type[start:end])
        return np.concatenate(scanned)

    def common_prefixes(self, limit: int) -> np.ndarray:
        """Return the longest common prefix (LCP) array, with lengths capped at `limit`.

        Each entry compares a suffix with the preceding one in `order`.
        """
        lengths = np.zeros(len(self.order), np.int32)
        symbol_thresholds = 1 << self._bits * np.arange(self._per_word)
        indices = np.arange(1, len(self.order))
        for depth in range(0, limit, self._per_word):
            words = self._words[depth:]
            diff_bits = words[self.order[indices]] ^ words[self.order[indices - 1]]
            lengths[indices] = (
                depth
                + self._per_word
                - symbol_thresholds.searchsorted(diff_bits, "right")
            )
            indices = indices[diff_bits == 0]
        return np.minimum(lengths, limit)

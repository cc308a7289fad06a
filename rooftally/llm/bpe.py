"""Speculative byte-pair encoding (BPE) with verification, and decoding.

Each task deduplicates the words in its texts, then uses greedy longest match to propose tokens for
each word. A proposal is the correct encoding if and only if every adjacent token pair is
compatible, meaning that running BPE on the pair's bytes returns the same two tokens. Only words
with an incompatible pair fall back to exact BPE merging. All three steps are vectorized over words.

Token ids are packed into binary values as little-endian unsigned 32-bit integers.
"""

import heapq
import json
import os
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from rooftally.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    portions,
    split_words,
)
from rooftally.llm.rows import restore_columns, stash_columns

ID_BYTES = 4
DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Chunk sizes that bound memory usage. Larger text chunks have fewer distinct words per byte.
_TEXT_BYTES = 9 << 20
_WORD_BYTES = 1 << 16
_DECODED_BYTES = 2 << 20
# Vectorized merging takes one pass per merge, so longer words use a heap instead.
_MAX_VECTORIZED_BYTES = 48
# A symbol is a byte value, plus 256 if it is the last byte of a word.
_WORD_END, _SYMBOLS = 256, 512

# The normalizer config that a supported tokenizer file must declare.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Latin, Cyrillic, common punctuation and the core Han block. These are unchanged by NFC and have
# the same case and class in every Unicode version in use, so Python can safely pre-tokenize them.
_NORMALIZATION_SAFE_CHARS = (
    r"\x{21}-\x{7e}\x{a1}-\x{24f}\x{400}-\x{45f}\x{2010}-\x{2027}\x{4e00}-\x{9fa5}"
)


def encode(docs: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Add an `ids` column with the token ids of the full text, matching the tokenizers library.

    Null or blank text produces no tokens. No special tokens are added, but one that appears
    literally in the text is encoded as that token.
    """
    vocabulary = load_vocabulary(vocabulary_file)
    return _add_column_in_chunks(
        docs, "text", vocabulary.encode, "ids", "binary", _TEXT_BYTES
    )


def decode(df: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Add a `decoded` column with the vocabulary's token strings for `ids`, joined by spaces.

    Null `ids` decode to an empty string. Special tokens are kept, and unknown ids are skipped.
    """
    token_strings = load_vocabulary(vocabulary_file).spellings

    def decode_chunk(packed_ids: pa.Array) -> pa.Array:
        data, offsets = flatten_to_bytes(packed_ids)
        ids = data.view("<u4")
        unknown_idx = np.flatnonzero(ids >= len(token_strings))
        offsets = offsets // ID_BYTES - unknown_idx.searchsorted(offsets // ID_BYTES)
        tokens = token_strings.take(np.delete(ids, unknown_idx))
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), " ")

    return _add_column_in_chunks(
        df, "ids", decode_chunk, "decoded", "string", _DECODED_BYTES
    )


def _add_column_in_chunks(
    df: DataFrame,
    input_col: str,
    transform: Callable[[pa.Array], pa.Array],
    output_col: str,
    data_type: str,
    chunk_bytes: int,
) -> DataFrame:
    """Add a column that is larger than its input, streaming the output one chunk at a time.

    A scalar UDF would have to buffer the result for an entire batch. The trade-off is that every
    column is serialized through Python, so drop unneeded columns first.
    """
    input_idx = [name.lower() for name in df.columns].index(input_col)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in portions(batch[input_idx].fill_null(b""), chunk_bytes):
                yield batch[: len(chunk)].append_column("added", transform(chunk))
                batch = batch[len(chunk) :]

    stashed_df = stash_columns(df)
    schema = stashed_df.withColumn("added", F.lit(None).cast(data_type)).schema
    return restore_columns(
        stashed_df.mapInArrow(transform_batches, schema),
        df,
        **{output_col: F.col("added")},
    )


def load_vocabulary(vocabulary_file: str | None = None) -> "Vocabulary":
    """Load a tokenizer file, defaulting to `$TOKENIZER_DIR/word_bpe_49k.json`."""
    return _read_vocabulary(
        vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


@cache
def _read_vocabulary(path: str) -> "Vocabulary":
    return Vocabulary(Path(path).read_text(encoding="utf-8"))


def _concat_parts(
    parts: pa.Array, indices: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Concatenate the binary parts selected by `indices` into one value per `offsets` segment."""
    data, byte_offsets = flatten_to_bytes(parts.take(indices))
    return to_binary_array(data, byte_offsets[offsets])


def _build_char_to_byte_map() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Non-printable bytes use code points from U+0100."""
    printable = [byte for byte in range(256) if chr(byte).isprintable() and byte != 32]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): b for i, b in enumerate(non_printable)
    }


class _PreTokenizer:
    """Normalizes whitespace-free pieces of text and splits them into words."""

    def __init__(self, pattern: str, special_tokens: list[str]):
        self._settled_words = regex.compile(f"\n|{pattern}")
        collapse_whitespace = normalizers.Replace(Regex(r"\s+"), " ")
        steps = [normalizers.NFC(), collapse_whitespace, normalizers.Lowercase()]
        self._normalizer = normalizers.Sequence(steps)
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._specials = "|".join(map(regex.escape, longest_first)) or "\n"

    def cut(self, pieces: pa.Array) -> pa.ListArray:
        """Split each piece into words. A special token is one word, marked by a leading space."""
        pieces = pieces.cast(pa.string())
        needs_slow_path = pc.match_substring_regex(
            pieces, f"[^{_NORMALIZATION_SAFE_CHARS}]|{self._specials}"
        )
        fast_path_text = pc.binary_join_element_wise(
            pieces.filter(pc.invert(needs_slow_path)), "", "\n"
        )
        fast_path_text = (
            flatten_to_bytes(fast_path_text)[0].tobytes().decode(errors="replace")
        )
        words = self._settled_words.findall(fast_path_text.lower(), concurrent=False)
        for piece in pieces.filter(needs_slow_path).cast(pa.binary()).to_pylist():
            parts = regex.split(f"({self._specials})", piece.decode(errors="replace"))
            for i, part in enumerate(parts):
                if i % 2:
                    words.append(f" {part}")
                else:
                    normalized = self._normalizer.normalize_str(part)
                    words += (
                        word for word, _ in self._splitter.pre_tokenize_str(normalized)
                    )
            words.append("\n")

        words = pa.array(words, pa.string())
        is_word = pc.not_equal(words, "\n")
        piece_ends = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
        offsets = np.append(0, piece_ends - np.arange(len(piece_ends)))
        order = np.argsort(
            needs_slow_path.to_numpy(zero_copy_only=False), kind="stable"
        )
        word_lists = pa.ListArray.from_arrays(offsets, words.filter(is_word))
        return word_lists.take(np.argsort(order, kind="stable"))


class Vocabulary:
    """An array-backed, lowercasing, byte-level BPE vocabulary with an end-of-word suffix."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        suffix = spec["model"].get("end_of_word_suffix")
        normalizer_steps = (spec["normalizer"] or {}).get("normalizers")
        if not suffix or spec["decoder"] or normalizer_steps != _NORMALIZERS:
            raise ValueError(
                "Only lower-casing byte-level BPE with word-end marks is supported."
            )
        vocab = model["vocab"]
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._cutter = _PreTokenizer(pattern, list(special_tokens))
        self.spellings = pa.array(
            sorted(vocab | special_tokens, key=(vocab | special_tokens).get)
        )
        self.word_end = suffix

        # Sentinels: an out-of-range id separates words, and an out-of-range rank means "no merge".
        self._gap = len(self.spellings)
        self._never = len(model["merges"])
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]]
        )
        self._lefts, self._rights, self._merged = merges.T.copy()
        self._pairs = pd.Index(self._pair_keys(self._lefts, self._rights))
        self._born = np.full(self._gap, -1)
        self._born[self._merged] = ranks = np.arange(self._never)
        creation_ranks = self._born[merges.T]
        if (creation_ranks[:2] >= ranks).any() or (creation_ranks[2] != ranks).any():
            raise ValueError(
                "Each token must come from one merge, of two earlier tokens."
            )

        char_to_byte = _build_char_to_byte_map()
        alphabet = sorted(char_to_byte, key=char_to_byte.get)
        self._base = np.array(
            [vocab[char + ending] for ending in ("", suffix) for char in alphabet]
        )
        token_symbols = {
            token: (symbol,) for symbol, token in enumerate(self._base.tolist())
        }
        # A token can never appear in an encoding unless running BPE on its own bytes produces it.
        is_reachable = self._compatible(self._lefts, self._rights, ranks)
        for left, right, token in merges[is_reachable].tolist():
            if left in token_symbols and right in token_symbols:
                token_symbols[token] = token_symbols[left] + token_symbols[right]
        for content, token in special_tokens.items():
            *head, last = f" {content}".encode()
            token_symbols[token] = (*head, last + _WORD_END)
        self._build_trie(token_symbols)

    def _build_trie(self, token_symbols: dict[int, tuple[int, ...]]) -> None:
        """Build the token trie, using the index of each node's incoming edge as its node id.

        Edges from the root come first, in symbol order.
        """
        edges = {symbol - _SYMBOLS: symbol for symbol in range(_SYMBOLS)}
        node_to_token = {}
        for token, (node, *rest) in token_symbols.items():
            for symbol in rest:
                node = edges.setdefault(node * _SYMBOLS + symbol, len(edges))
            node_to_token[node] = token
        self._edges = pd.Index(np.fromiter(edges, np.int64))
        self._token_at = np.full(len(edges), -1)
        self._token_at[list(node_to_token)] = list(node_to_token.values())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids. `texts` must not contain nulls."""
        return pa.concat_arrays(
            [self._encode_texts(chunk) for chunk in portions(texts, _TEXT_BYTES)]
        )

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        pieces = split_words(texts)
        chunks = portions(pieces.distinct, _WORD_BYTES)
        words = pa.concat_arrays([self._cutter.cut(chunk) for chunk in chunks])
        dict_encoded = words.flatten().dictionary_encode()
        chunks = portions(dict_encoded.dictionary, _WORD_BYTES)
        ids_by_word = pa.concat_arrays([self._encode_words(chunk) for chunk in chunks])
        ids_by_piece = _concat_parts(
            ids_by_word,
            dict_encoded.indices,
            lengths_to_offsets(words.value_lengths().to_numpy()),
        )
        return _concat_parts(ids_by_piece, pieces.codes, pieces.offsets)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_to_bytes(words)
        symbols = data.astype(np.int64)
        symbol_word_ids = offsets_to_segment_ids(offsets)
        symbols[offsets[1:] - 1] += _WORD_END

        tokens, starts = self._propose(symbols, offsets)
        token_word_ids = symbol_word_ids[starts]
        pair_idx = np.flatnonzero(token_word_ids[:-1] == token_word_ids[1:])
        is_compatible = self._compatible(
            tokens[pair_idx], tokens[pair_idx + 1], np.full(len(pair_idx), self._never)
        )
        needs_fallback = np.zeros(len(words), bool)
        needs_fallback[token_word_ids[pair_idx[~is_compatible]]] = True

        is_long = np.diff(offsets) > _MAX_VECTORIZED_BYTES
        is_accepted = ~needs_fallback[token_word_ids]
        use_vectorized = (needs_fallback & ~is_long)[symbol_word_ids]
        results = [(tokens[is_accepted], token_word_ids[is_accepted])]
        results += self._merge_in_step(
            symbols[use_vectorized], symbol_word_ids[use_vectorized]
        )
        for word_id in np.flatnonzero(needs_fallback & is_long):
            merged = self._merge_by_heap(
                symbols[offsets[word_id] : offsets[word_id + 1]]
            )
            results.append((merged, np.full(len(merged), word_id)))
        tokens, token_word_ids = np.concatenate(results, axis=1)
        ordered_tokens = tokens[np.argsort(token_word_ids, kind="stable")].astype("<u4")
        return to_binary_array(
            ordered_tokens,
            lengths_to_offsets(np.bincount(token_word_ids, minlength=len(words))),
        )

    def _propose(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the greedy longest-match tokens and their start offsets."""
        longest_match = self._base[symbols]
        lengths = np.ones(len(symbols), np.int64)
        starts = np.flatnonzero(symbols < _WORD_END)
        nodes = symbols[starts]
        depth = 1
        padded_symbols = np.append(symbols, 0)
        while len(starts):
            nodes = self._edges.get_indexer(
                nodes * _SYMBOLS + padded_symbols[depth:][starts]
            )
            active_idx = np.flatnonzero(nodes >= 0)
            starts = starts[active_idx]
            nodes = nodes[active_idx]
            depth = depth + 1
            tokens = self._token_at[nodes]
            match_idx = np.flatnonzero(tokens >= 0)
            longest_match[starts[match_idx]], lengths[starts[match_idx]] = (
                tokens[match_idx],
                depth,
            )

        is_token_start = np.zeros(len(symbols), bool)
        starts = offsets[:-1]
        while len(starts):
            is_token_start[starts] = True
            starts = starts + lengths[starts]
            starts = starts[symbols[starts - 1] < _WORD_END]
        starts = np.flatnonzero(is_token_start)
        return longest_match[starts], starts

    def _pair_keys(self, left_ids, right_ids):
        return left_ids * (self._gap + 1) + right_ids

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(self._pair_keys(left_ids, right_ids))
        return np.minimum(ranks.view(np.uint64), self._never).view(np.int64)

    def _compatible(
        self, left_ids: np.ndarray, right_ids: np.ndarray, rank_limits: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs where no merge below the rank limit crosses the boundary.

        The merges that produced the two tokens are undone in reverse order. At each step, the two
        tokens adjacent to the boundary must not merge earlier than the merge that was just undone.
        """
        is_compatible, pending_pairs = np.ones(len(left_ids), bool), np.arange(
            len(left_ids)
        )
        while len(pending_pairs):
            crosses_boundary = self._ranks(left_ids, right_ids) < rank_limits
            is_compatible[pending_pairs[crosses_boundary]] = False
            latest_ranks = np.maximum(self._born[left_ids], self._born[right_ids])
            active_idx = np.flatnonzero(~crosses_boundary & (latest_ranks >= 0))
            pending_pairs, left_ids, right_ids, latest_ranks = (
                values[active_idx]
                for values in (pending_pairs, left_ids, right_ids, latest_ranks)
            )
            undo_right = self._born[right_ids] == latest_ranks
            left_ids = np.where(undo_right, left_ids, self._rights[latest_ranks])
            right_ids = np.where(undo_right, self._lefts[latest_ranks], right_ids)
            # When two merges have the same rank, the leftmost is applied first.
            rank_limits = latest_ranks + undo_right
        return is_compatible

    def _merge_in_step(
        self, symbols: np.ndarray, symbol_word_ids: np.ndarray
    ) -> list[tuple]:
        """Run exact BPE on many words at once, applying each word's lowest-rank merge per pass."""
        word_ends = np.flatnonzero(symbols >= _WORD_END) + 1
        tokens = np.insert(self._base[symbols], word_ends, self._gap)
        word_ids = symbol_word_ids[word_ends - 1]
        lengths = np.diff(word_ends, prepend=0) + 1
        ranks = self._ranks(tokens, np.roll(tokens, -1))
        results = []
        while len(word_ids):
            sort_keys = ranks << 32 | np.arange(len(ranks))
            min_keys = np.minimum.reduceat(sort_keys, lengths_to_offsets(lengths)[:-1])
            can_merge = min_keys >> 32 < self._never
            keep_mask = np.repeat(can_merge, lengths)
            final_tokens = tokens[~keep_mask]
            results.append(
                (
                    final_tokens[final_tokens < self._gap],
                    word_ids[~can_merge].repeat(lengths[~can_merge] - 1),
                )
            )

            merge_idx = min_keys[can_merge] & 0xFFFFFFFF
            tokens[merge_idx] = self._merged[ranks[merge_idx]]
            ranks[merge_idx - 1] = self._ranks(tokens[merge_idx - 1], tokens[merge_idx])
            ranks[merge_idx] = self._ranks(tokens[merge_idx], tokens[merge_idx + 2])
            keep_mask[merge_idx + 1] = False
            tokens = tokens[keep_mask]
            ranks = ranks[keep_mask]
            word_ids = word_ids[can_merge]
            lengths = lengths[can_merge] - 1
        return results

    def _merge_by_heap(self, symbols: np.ndarray) -> list[int]:
        """Run exact BPE on one long word, using a min-heap and a linked list of tokens."""
        tokens = [*self._base[symbols].tolist(), self._gap]
        prev_idx = list(range(-1, len(tokens)))
        next_idx = [*range(1, len(tokens)), 0]

        def get_rank(idx: int) -> int:
            pair_key = self._pair_keys(tokens[idx], tokens[next_idx[idx]])
            return (
                self._pairs.get_loc(pair_key)
                if pair_key in self._pairs
                else self._never
            )

        heap = sorted((get_rank(idx), idx) for idx in range(len(symbols)))
        while heap[0][0] < self._never:
            min_rank, idx = heapq.heappop(heap)
            if min_rank == get_rank(idx):
                tokens[idx], tokens[next_idx[idx]] = (
                    int(self._merged[min_rank]),
                    self._gap,
                )
                next_idx[idx] = next_idx[next_idx[idx]]
                prev_idx[next_idx[idx]] = idx
                for changed_idx in (prev_idx[idx], idx):
                    heapq.heappush(heap, (get_rank(changed_idx), changed_idx))
        return [token for token in tokens if token != self._gap]

"""Test BPE encoding and decoding against the tokenizers library."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from rooftally.llm import bpe
from tests.llm.samples import collect_row_counts, corpus, token_ids, tokenizer
from tests.support import collect_sorted_rows, df_from_tuples


def assert_matches_reference_tokenizer(texts: list[str]) -> None:
    encoded = bpe.load_vocabulary().encode(pa.array(texts, pa.string())).to_pylist()
    for text, ids in zip(texts, encoded, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == token_ids(text), text[:80]


def test_round_trip_matches_reference_on_edge_cases(docs):
    expected = Counter(
        (
            doc_id,
            np.array(ids, "<u4").tobytes(),
            tokenizer().decode(ids, skip_special_tokens=False),
        )
        for doc_id, text in corpus()
        for ids in [token_ids(text)]
    )
    assert (
        collect_row_counts(bpe.decode(bpe.encode(docs)), "doc_id", "ids", "decoded")
        == expected
    )


def test_encodes_special_tokens_contractions_accents_and_long_words():
    rng = random.Random(1)
    assert_matches_reference_tokenizer(
        [
            "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|>́ <|end",
            "It's we'LL 'tis ''s !'s 1234 x²½ İstanbul ΟΔΟΣ é ́ a\xa0b c\x1cd\x85e\0",
            *("a" * length for length in (2, 3, 7, 33, 49, 1000)),
            "!" * 301 + "ha" * 500,
            "".join(rng.choices("etaoinshré", k=20_000)),
        ]
    )


def test_encodes_entire_basic_multilingual_plane():
    characters = [
        chr(codepoint)
        for codepoint in range(0x10000)
        if not 0xD800 <= codepoint < 0xE000
    ]
    fragments = [f"a{character}B{character}." for character in characters]
    assert_matches_reference_tokenizer(
        [" ".join(fragments[i::500]) for i in range(500)]
    )


def test_encodes_random_token_concatenations():
    rng = random.Random(2)
    tokens = sorted(token.removesuffix("</w>") for token in tokenizer().get_vocab())
    compounds = ["".join(rng.choices(tokens, k=rng.randint(2, 4))) for _ in range(5000)]
    assert_matches_reference_tokenizer(
        [" ".join((tokens + compounds)[i::300]) for i in range(300)]
    )


@settings(deadline=None, database=None, max_examples=60)
@given(strategies.lists(strategies.text() | strategies.text("ab's .")))
def test_encodes_arbitrary_text(texts):
    assert_matches_reference_tokenizer(texts)


def test_only_words_with_an_incompatible_pair_are_merged(monkeypatch):
    merge_inputs = []
    original_merge = bpe.Vocabulary._merge_in_step

    def merge_spy(vocabulary, symbols, word_indices):
        merge_inputs.append(symbols.astype(np.uint8).tobytes())
        return original_merge(vocabulary, symbols, word_indices)

    monkeypatch.setattr(bpe.Vocabulary, "_merge_in_step", merge_spy)
    assert_matches_reference_tokenizer(["the house stands therend"])
    assert merge_inputs == [b"therend"]


def test_decode_skips_unknown_ids_and_handles_null(spark):
    ids = np.array([49407, 70_000, *token_ids("hi")], "<u4").tobytes()
    decoded_df = bpe.decode(df_from_tuples(spark, [(ids,), (None,)], "ids binary"))
    assert collect_sorted_rows(decoded_df, "decoded") == [
        ("",),
        ("<|endoftext|> hi</w>",),
    ]


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="word-end"):
        bpe.load_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )

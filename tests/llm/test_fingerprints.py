"""Test entropy levels against the Shannon formula, and similarity on edited and unrelated texts."""

import base64
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from rooftally.llm.arrays import flatten_to_bytes
from rooftally.llm.fingerprints import (
    ENTROPY_LEVELS,
    compare_texts,
    compute_entropy_levels,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
    compute_rarity_ranks,
)
from tests.llm.samples import collect_row_counts, corpus, documents, generate_text
from tests.support import df_from_tuples


def test_rolling_entropy_matches_per_window_entropy():
    texts = [
        generate_text(60, random.Random(1)).encode(),
        b"short",
        b"\0" * 70,
        bytes(range(70)),
    ]
    expected = []
    for text in texts:
        for start in range(len(text)):
            counts = Counter(text[start : start + 64])
            entropy = -sum(
                count / 64 * math.log2(count / 64) for count in counts.values()
            )
            expected.append(
                entropy / 6 * 999 if counts.total() == 64 else ENTROPY_LEVELS
            )
    error = np.array(expected) - compute_entropy_levels(
        *flatten_to_bytes(pa.array(texts))
    )
    assert -0.001 < error.min() and error.max() < 1.001


def test_most_frequent_entropy_level_ranks_last(spark):
    ranks = compute_rarity_ranks(
        documents(spark, [(1, "a" * 500), (2, "ab" * 50), (3, None)])
    )
    assert (ranks[0], ranks[999 // 6]) == (999, 998)


def test_fingerprint_depends_only_on_text(docs):
    fingerprints = collect_row_counts(
        fingerprint_documents(docs), "text", "fingerprint"
    )
    assert fingerprints == collect_row_counts(
        fingerprint_documents(docs.repartition(7)), "text", "fingerprint"
    )
    assert fingerprints.total() == len(corpus())
    by_text = dict(list(fingerprints))
    assert (
        len(by_text) == len(fingerprints)
        and by_text[None] == by_text[""] != by_text["one"]
    )
    longest_text = max(filter(None, by_text), key=len)
    assert (
        0.02 < len(base64.b64decode(by_text[longest_text])) / len(longest_text) < 0.05
    )


def test_similarity_reflects_text_overlap(spark, docs):
    rng, cases = random.Random(2), []
    for num_words in (300, 1500, 20_000):
        text = generate_text(num_words, rng)
        unrelated_text = generate_text(num_words, rng)
        quarter = len(text) // 4
        cases += [
            (text, text, 1.0, 1.0),
            (text, text[:-quarter] + unrelated_text[:quarter], 0.55, 0.85),
            (text, unrelated_text[:100] + text, 0.85, 1.0),
            (text, unrelated_text, 0.0, 0.05),
        ]
    cases += [(None, "", 1.0, 1.0), ("short", "Short", 0.0, 0.0), ("", text, 0.0, 0.01)]
    cases_df = df_from_tuples(
        spark, cases, "a string, b string, low double, high double"
    ).coalesce(2)
    ranks = compute_rarity_ranks(docs)
    a, b = (fingerprint(F.col(name), ranks) for name in "ab")
    scores_df = cases_df.select(
        "low",
        "high",
        fingerprint_similarity(a, b),
        fingerprint_similarity(b, a),
        fingerprint_similarity(a, F.lit(None)),
    )
    for low, high, score_ab, score_ba, null_score in scores_df.collect():
        assert low <= score_ab == score_ba <= high and null_score is None


def test_single_pass_comparison_matches_separate_steps(docs):
    ranks = compute_rarity_ranks(docs)
    text = F.col("text")
    excerpt = F.when(F.col("doc_id") % 5 > 0, F.substring(text, 30, 4000))
    text_fp = fingerprint(text, ranks)
    excerpt_fp = fingerprint(excerpt, ranks)
    input_df = docs.select("doc_id", "text", F.explode(F.lit([1, 2, 3, 4]))).coalesce(1)
    result_df = input_df.select(
        compare_texts(text, ranks, cut=excerpt).alias("it")
    ).select("it.*")
    assert result_df.columns == ["fingerprint", "cut_fingerprint", "near_cut"]
    assert (
        result_df.collect()
        == input_df.select(
            text_fp, excerpt_fp, fingerprint_similarity(text_fp, excerpt_fp)
        ).collect()
    )

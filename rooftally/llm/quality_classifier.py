"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristic labelling functions vote on every document. Expectation-maximisation uses
their agreement to estimate each one's accuracy on good and bad documents (Dawid and Skene, 1979).
The posterior labels train a logistic regression on hashed features, which scores the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.llm.arrays import (
    hash_values,
    is_run_start,
    mix64,
    offsets_to_segment_ids,
    portions,
    build_sorted_sets,
    split_words,
)
from rooftally.llm.rows import doc_composite_key, text_or_empty

BAD, ABSTAIN, GOOD = -1, 0, 1


class LabellingFunction(NamedTuple):
    """A heuristic that votes by comparing a measure with its `good` and `bad` thresholds.

    It abstains between the thresholds and on texts with fewer than `least_words` words.
    """

    measure: str
    good: float
    bad: float
    least_words: int = 3


LABELLING_FUNCTIONS = (
    LabellingFunction("plain_share", good=0.75, bad=0.55),
    LabellingFunction("symbol_share", good=0.08, bad=0.25),
    LabellingFunction("lower_case_share", good=0.5, bad=0.3, least_words=6),
    LabellingFunction("upper_case_share", good=0.15, bad=0.55),
    LabellingFunction("piled_marks_share", good=0.08, bad=0.25, least_words=1),
    LabellingFunction("top_word_share", good=0.2, bad=0.35, least_words=10),
    LabellingFunction("stutter_share", good=0.1, bad=0.4),
    LabellingFunction("repeated_phrase_share", good=0.3, bad=0.5),
    LabellingFunction("repeated_word_share", good=0.7, bad=0.9),
    LabellingFunction("distinct_plain_words", good=12, bad=6, least_words=20),
    LabellingFunction("sentence_end_share", good=0.02, bad=0.002, least_words=100),
)

# Regular expression for each word category.
_WORD_PATTERNS = {
    "plain": r"""^["'(]?\pL[\pL\pM'-]*[.,;:!?]?["')]?$""",
    "symbol": r"[#*$%&|<>{}=\\^~]",
    "piled_marks": r"[!?#*$%&]{2}$",
    "sentence_end": r"""[.!?。]["')]?$""",
}
# Priors for a labelling function's accuracy on good and bad documents, and for the fraction of
# good documents. _PRIOR_SHARE sets their weight as a fraction of the corpus size.
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.5
_PRIOR_GOOD = 0.8
_PRIOR_SHARE = 0.01
_EM_STEPS, _EM_TOLERANCE = 200, 1e-7
_MEASURE_STEPS = 10
_PORTION_BYTES = 4 << 20
_ROWS_PER_FIT_TASK = 2000
_BATCH_ROWS = 50


@dataclass(frozen=True)
class TrainingConfig:
    """Scorer training settings. Samples up to `sample_rows` documents with the smallest hashes."""

    sample_rows: int = 12_000
    feature_bits: int = 16
    steps: int = 600
    learning_rate: float = 0.05
    momentum: float = 0.9


class LabelModel(NamedTuple):
    """The fraction of good documents and each labelling function's per-class accuracy."""

    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each row of votes."""
        log_odds = np.log(self.good_share / (1 - self.good_share))
        log_odds = log_odds + (votes == GOOD) @ np.log(self.on_good / (1 - self.on_bad))
        return _sigmoid(
            log_odds + (votes == BAD) @ np.log((1 - self.on_good) / self.on_bad)
        )


class QualityModel(NamedTuple):
    """A linear scorer with one weight per feature hash, and the label model used to train it."""

    weights: np.ndarray
    label_model: LabelModel


def classify_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add `quality_score` (0 to 1) and `kept`. If no model is given, train one on `docs`.

    The score depends only on the text. Null text, or text without words, scores 0. No labelling
    function penalises short texts; the quality rules handle those.
    """
    weights, _ = model or train_quality_model(docs)

    def score_chunk(texts: pa.Array) -> np.ndarray:
        profile = _profile_texts(texts)
        text_idx, feature_idx, values = _extract_features(profile, len(weights))
        log_odds = np.bincount(text_idx, weights[feature_idx] * values, len(texts))
        return _sigmoid(log_odds) * (profile.measures["words"] > 0)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(list(map(score_chunk, portions(texts, _PORTION_BYTES))))
        )

    # Mark the UDF nondeterministic so Spark doesn't inline it in later filters and score twice.
    scored = docs.withColumn(
        "quality_score", score.asNondeterministic()(text_or_empty())
    )
    return scored.withColumn("kept", F.col("quality_score") >= threshold)


def train_quality_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit the label model on the votes for all documents, and the scorer on a bounded sample."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for profile in _profile_batches(batches):
            yield pa.record_batch(
                {"votes": pa.array(list(_compute_votes(profile)), pa.list_(pa.int8()))}
            )

    # Safe to collect: any corpus has at most 3 ** len(LABELLING_FUNCTIONS) vote patterns.
    votes = docs.select(text_or_empty().alias("text")).mapInArrow(
        label_batches, "votes array<tinyint>"
    )
    patterns = sorted(votes.groupBy("votes").count().collect())
    counts = np.array([count for _, count in patterns])
    label_model = fit_label_model(
        np.array([votes for votes, _ in patterns]).reshape(
            -1, len(LABELLING_FUNCTIONS)
        ),
        counts,
    )
    return QualityModel(_fit_scorer(docs, label_model, config), label_model)


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model by expectation-maximisation on distinct vote patterns and their counts.

    A weak prior keeps the two classes separate when the corpus contains only one of them.
    """
    prior_weight = max(1.0, _PRIOR_SHARE * counts.sum())

    def estimate_accuracy(weights: np.ndarray, label: int, prior: float) -> np.ndarray:
        total_votes = weights @ (votes != ABSTAIN)
        return (weights @ (votes == label) + prior_weight * prior) / (
            total_votes + prior_weight
        )

    def maximize(good_counts: np.ndarray, bad_counts: np.ndarray) -> LabelModel:
        good_share = (good_counts.sum() + prior_weight * _PRIOR_GOOD) / (
            good_counts.sum() + bad_counts.sum() + prior_weight
        )
        return LabelModel(
            good_share,
            estimate_accuracy(good_counts, GOOD, _PRIOR_ON_GOOD),
            estimate_accuracy(bad_counts, BAD, _PRIOR_ON_BAD),
        )

    model = maximize(np.zeros(len(counts)), np.zeros(len(counts)))
    for _ in range(_EM_STEPS):
        posterior = model.posterior(votes)
        model = maximize(counts * posterior, counts * (1 - posterior))
        if np.abs(model.posterior(votes) - posterior).max(initial=0) < _EM_TOLERANCE:
            break
    return model


def _fit_scorer(
    docs: DataFrame, label_model: LabelModel, config: TrainingConfig
) -> np.ndarray:
    """Fit a logistic regression to the posteriors by running SGD per shard and averaging."""
    num_features = 1 << config.feature_bits

    def fit_shard(shard: pa.Table) -> pa.Table:
        texts = shard.sort_by("draw")["text"].combine_chunks()
        profiles = [
            _profile_texts(texts[i:][:_BATCH_ROWS])
            for i in range(0, len(texts), _BATCH_ROWS)
        ]
        batches = [
            (
                label_model.posterior(_compute_votes(p)),
                *_extract_features(p, num_features),
            )
            for p in profiles
        ]
        weights, velocity = np.zeros((2, num_features))
        for posterior, text_idx, feature_idx, values in islice(
            cycle(batches), config.steps
        ):
            scores = _sigmoid(
                np.bincount(text_idx, weights[feature_idx] * values, len(posterior))
            )
            velocity *= config.momentum
            velocity += np.bincount(
                feature_idx, (posterior - scores)[text_idx] * values, num_features
            )
            weights += config.learning_rate / _BATCH_ROWS * velocity
        feature_idx = np.flatnonzero(weights)
        return pa.table(
            {"slot": feature_idx, "weight": weights[feature_idx] * len(texts)}
        )

    # Shard assignment depends only on the data, so the model doesn't depend on the cluster.
    hashed_docs = docs.select(
        F.xxhash64(doc_composite_key()).alias("draw"), text_or_empty().alias("text")
    )
    sample_hashes = (
        hashed_docs.select("draw").distinct().orderBy("draw").limit(config.sample_rows)
    )
    sample_size, max_hash = sample_hashes.agg(F.count("*"), F.max("draw")).first()
    weights = np.zeros(num_features)
    if sample_size:
        weight_sums = (
            hashed_docs.filter(F.col("draw") <= max_hash)
            .distinct()
            .withColumn(
                "share", F.pmod("draw", F.lit(-(-sample_size // _ROWS_PER_FIT_TASK)))
            )
            .groupBy("share")
            .applyInArrow(fit_shard, "slot long, weight double")
            .groupBy("slot")
            .sum("weight")
            .toArrow()
        )
        weights[weight_sums[0].to_numpy()] = weight_sums[1].to_numpy() / sample_size
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


class _TextProfile(NamedTuple):
    """Per-text measures, plus text index, hash and term frequency of each text's distinct words."""

    measures: dict[str, np.ndarray]
    text: np.ndarray
    hashes: np.ndarray
    shares: np.ndarray


def _profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_TextProfile]:
    for batch in batches:
        yield from map(_profile_texts, portions(batch["text"], _PORTION_BYTES))


def _profile_texts(texts: pa.Array) -> _TextProfile:
    vocabulary, codes, offsets = split_words(texts)
    word_counts = np.diff(offsets)
    term_codes, term_offsets, term_counts = build_sorted_sets(codes, offsets)
    text_idx = offsets_to_segment_ids(term_offsets)
    term_freqs = term_counts / word_counts[text_idx]

    masks = {
        name: pc.match_substring_regex(vocabulary, pattern)
        for name, pattern in _WORD_PATTERNS.items()
    }
    masks |= {
        "lower_case": pc.utf8_is_lower(vocabulary),
        "upper_case": pc.utf8_is_upper(vocabulary),
    }
    masks = {
        name: mask.to_numpy(zero_copy_only=False)[term_codes]
        for name, mask in masks.items()
    }
    measures = {
        f"{name}_share": np.bincount(text_idx, term_counts * mask, len(texts))
        / np.maximum(word_counts, 1)
        for name, mask in masks.items()
    }

    max_term_freq = np.zeros(len(texts))
    max_term_freq[word_counts > 0] = np.maximum.reduceat(
        term_freqs, np.flatnonzero(is_run_start(text_idx))
    )
    # A phrase is a word trigram, truncated at the end of its text.
    trigrams = next_codes = codes.astype(np.uint64) + 1
    for _ in range(2):
        next_codes = np.roll(next_codes, -1)
        next_codes[offsets[1:][word_counts > 0] - 1] = 0
        trigrams = mix64(trigrams) + next_codes
    repeated_trigrams = word_counts - np.diff(
        build_sorted_sets(trigrams, offsets).offsets
    )
    adjacent_repeats = np.flatnonzero(~is_run_start(codes))
    adjacent_repeats = adjacent_repeats[~np.isin(adjacent_repeats, offsets)]
    measures |= {
        "top_word_share": max_term_freq,
        "stutter_share": np.diff(adjacent_repeats.searchsorted(offsets))
        / np.maximum(word_counts, 1),
        "repeated_word_share": (word_counts - np.diff(term_offsets))
        / np.maximum(word_counts, 1),
        "repeated_phrase_share": repeated_trigrams / np.maximum(word_counts, 1),
        "words": word_counts,
        "distinct_words": np.diff(term_offsets),
        "distinct_plain_words": np.bincount(text_idx, masks["plain"], len(texts)),
    }
    return _TextProfile(
        measures, text_idx, hash_values(vocabulary)[term_codes], term_freqs
    )


def _compute_votes(profile: _TextProfile) -> np.ndarray:
    columns = []
    for measure, good_threshold, bad_threshold, min_words in LABELLING_FUNCTIONS:
        scaled = (profile.measures[measure] - good_threshold) / (
            bad_threshold - good_threshold
        )
        too_short = profile.measures["words"] < min_words
        columns.append(
            np.select([too_short, scaled <= 0, scaled >= 1], [ABSTAIN, GOOD, BAD])
        )
    return np.column_stack(columns).astype(np.int8)


def _extract_features(
    profile: _TextProfile, num_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as (text index, feature index, value) arrays.

    The features are a bias term, term frequencies and cumulative bins of each measure. Ratios use
    ten linear bins and counts use log2 bins. Feature indices are hashes modulo `num_features`.
    """
    num_texts = len(profile.measures["words"])
    feature_groups = [
        (np.arange(num_texts), np.zeros(num_texts, np.uint64), np.ones(num_texts)),
        (profile.text, profile.hashes, profile.shares),
    ]
    names = list(profile.measures)
    for name, seed in zip(names, hash_values(pa.array(names))):
        values = profile.measures[name]
        scaled = (
            values * _MEASURE_STEPS if name.endswith("_share") else np.log2(1 + values)
        )
        text_idx, bin_idx = np.nonzero(scaled[:, None] > np.arange(_MEASURE_STEPS))
        feature_groups.append(
            (
                text_idx,
                mix64(seed + bin_idx.astype(np.uint64)),
                np.minimum(scaled[text_idx] - bin_idx, 1),
            )
        )
    text_idx, hashes, values = map(np.concatenate, zip(*feature_groups))
    return text_idx, (hashes % np.uint64(num_features)).astype(np.int64), values

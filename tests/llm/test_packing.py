"""Test that sequence packing preserves all tokens in order and chooses minimum-cost cuts."""

import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest

from rooftally.llm.packing import (
    PackingConfig,
    choose_cuts,
    find_cut_points,
    pack_documents,
)
from tests.llm.samples import corpus, documents, id_order, token_ids
from tests.support import collect_sorted_rows


def compute_padding(length: int, config: PackingConfig) -> int:
    skip_padding = config.unpadded_powers_of_two and length.bit_count() == 1
    return 0 if skip_padding else config.max_tokens - length


def unpack_sequences(
    segments_df, config: PackingConfig
) -> tuple[list[tuple], list[int]]:
    """Return the reassembled documents in packed order and the length of each sequence."""
    docs, lengths = [], []
    segments = sorted(
        segments_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    )
    for _, sequence in groupby(segments, lambda segment: segment.sequence_id):
        lengths.append(0)
        for segment in sequence:
            if segment.start == 0:
                docs.append((segment.doc_id, segment.doc_tokens, []))
            assert (segment.offset, segment.start) == (lengths[-1], len(docs[-1][2]))
            docs[-1][2].extend(np.frombuffer(segment.ids, "<u4").tolist())
            lengths[-1] += segment.length
    assert max(lengths) <= config.max_tokens
    assert all(num_tokens == len(ids) for _, num_tokens, ids in docs)
    return [(doc_id, tuple(ids)) for doc_id, _, ids in docs], lengths


@pytest.mark.parametrize(
    "packing", [PackingConfig(), PackingConfig(max_tokens=50, run_bytes=9000)]
)
def test_sequences_contain_all_documents_in_order(docs, packing):
    unpacked_docs, lengths = unpack_sequences(pack_documents(docs, packing), packing)
    assert Counter(unpacked_docs) == Counter(
        (id_, (*token_ids(text), 1)) for id_, text in corpus()
    )
    assert unpacked_docs == sorted(unpacked_docs, key=lambda doc: id_order(doc[0]))
    assert sum(compute_padding(length, packing) for length in lengths) < 40 * len(
        lengths
    )


def test_packing_is_independent_of_input_partitioning(docs, cluster_sized):
    config = PackingConfig(run_bytes=9000)
    baseline_df, repartitioned_df = (
        pack_documents(df, config) for df in (docs, docs.repartition(5))
    )
    assert collect_sorted_rows(baseline_df) == collect_sorted_rows(repartitioned_df)


def test_duplicate_rows_are_distributed_across_runs(spark):
    config = PackingConfig(run_bytes=2000)
    segments_df = pack_documents(
        documents(spark, [(1, "Again.")] * 300).repartition(4), config
    )
    assert (
        unpack_sequences(segments_df, config)[0]
        == [(1, (*token_ids("Again."), 1))] * 300
    )
    assert segments_df.selectExpr("shiftright(sequence_id, 32)").distinct().count() == 4


@pytest.mark.parametrize("powers", [False, True])
def test_chosen_cuts_minimize_total_cost(powers):
    rng = random.Random(1)
    config = PackingConfig(max_tokens=100, unpadded_powers_of_two=powers)
    for _ in range(50):
        positions = np.cumsum([0, *(rng.randint(1, 60) for _ in range(60))]).tolist()
        penalties = {position: rng.choice([0, 16, 96]) for position in positions}
        min_cost = {0: 0}
        for end in positions[1:]:
            starts = (start for start in min_cost if end - start <= 100)
            min_cost[end] = penalties[end] + min(
                min_cost[pos] + compute_padding(end - pos, config) for pos in starts
            )
        cuts = choose_cuts(
            np.array(positions), np.array(list(penalties.values())), config
        ).tolist()
        cost = sum(
            penalties[end] + compute_padding(end - start, config)
            for start, end in pairwise(cuts)
        )
        assert (cuts[0], cuts[-1], cost) == (0, positions[-1], min_cost[positions[-1]])


def test_document_boundaries_have_no_penalty_and_only_long_sentences_can_split():
    cut_points = find_cut_points(
        np.array([0, 30, 140]), np.array([10, 29, 40]), PackingConfig()
    )
    assert dict(zip(*cut_points)) == {
        0: 0,
        10: 16,
        30: 0,
        40: 16,
        72: 96,
        104: 96,
        140: 0,
    }

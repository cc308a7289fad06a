"""Test the Jaccard similarity join against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pytest

from rooftally.llm.arrays import mix64
from rooftally.llm.jaccard_join import (
    ShingleMatching,
    drop_near_duplicates,
    near_duplicate_components,
    build_prefix_entries,
    find_similar_pairs,
)
from tests.llm import samples
from tests.llm.samples import (
    mutate_text,
    collect_row_counts,
    find_connected_components,
    corpus,
    id_order,
    generate_text,
)


@cache
def shingles(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def linked(a: str | None, b: str | None) -> bool:
    overlap = len(shingles(a) & shingles(b))
    return overlap > 0 and 100 * overlap >= 75 * (
        len(shingles(a)) + len(shingles(b)) - overlap
    )


def brute_force_jaccard_join(rows: list[tuple]) -> Counter:
    components = find_connected_components((text for _, text in rows), linked)

    def get_component_id(doc_id: int | None, text: str | None) -> int | None:
        member_ids = [
            other_id for other_id, other_text in rows if other_text in components[text]
        ]
        return min(member_ids, key=id_order) if shingles(text) else doc_id

    return Counter(
        (row[0], len(shingles(row[1])), get_component_id(*row)) for row in rows
    )


def test_components_match_brute_force_on_edge_cases(docs):
    result_df = near_duplicate_components(docs)
    assert collect_row_counts(
        result_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_jaccard_join(corpus())


def test_handles_large_components_chains_and_ties_across_blocks(spark, cluster_sized):
    rng = random.Random(5)
    texts = [generate_text(60, rng)]
    for _ in range(200):
        texts.append(mutate_text(rng.choice(texts[:40]), rng.randint(0, 2), rng))
    words = [f"w{i}" for i in range(104)]
    texts += [" ".join(part) for part in (words, words[:79], words[26:])] + [
        texts[0]
    ] * 100
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    docs = samples.with_clashing_columns(samples.documents(spark, rows))
    result_df = near_duplicate_components(
        docs, ShingleMatching(class_floors=(3, 20)), 8000
    )
    expected = brute_force_jaccard_join(rows)
    assert 10 < len({component_id for _, _, component_id in expected}) < 150
    assert (
        collect_row_counts(result_df, "doc_id", "n_shingles", "component_id")
        == expected
    )


def test_finds_all_similar_pairs_of_distinct_texts(docs):
    first_ids = {}
    for doc_id, text in sorted(corpus(), key=lambda row: id_order(row[0])):
        first_ids.setdefault(text, doc_id)
    expected = Counter(
        (
            first_ids[a],
            first_ids[b],
            len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)),
        )
        for a, b in combinations(first_ids, 2)
        if linked(a, b)
    )
    assert (
        Counter(
            find_similar_pairs(docs, ShingleMatching(class_floors=(3, 6))).collect()
        )
        == expected
    )


def test_keeps_one_row_per_component(docs):
    expected = Counter((doc_id,) for doc_id, text in corpus() if not shingles(text))
    components = find_connected_components(
        (text for _, text in corpus() if shingles(text)), linked
    )
    for component in set(map(frozenset, components.values())):
        expected[
            (min((id_ for id_, text in corpus() if text in component), key=id_order),)
        ] += 1
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_row_counts(deduped_df, "doc_id") == expected


@pytest.mark.parametrize("threshold", [0.5, 0.75, 1.0])
@pytest.mark.parametrize("floors", [(), (2,), (2, 2), (3, 5), (2, 3, 4)])
def test_similar_sets_share_prefix_entry_with_valid_overlap_bound(threshold, floors):
    rng = random.Random(6)
    config = ShingleMatching(5, threshold, floors)

    def build_entries(members: set[int]) -> dict[int, int]:
        tokens = np.sort(mix64(np.array(list(members), np.uint64)))
        return dict(
            zip(*build_prefix_entries(tokens, 2 + (tokens >> 62).astype(int), config))
        )

    for _ in range(300):
        union = rng.sample(
            range(1, 10_000), rng.choice([1, 2, 4, 5, 8, 9, 17, 40, 130])
        )
        num_unshared = int(len(union) * (1 - threshold))
        num_only_a = rng.randint(0, num_unshared)
        a = set(union[: len(union) - num_unshared + num_only_a])
        b = set(union[num_only_a:])
        entries_a, entries_b = build_entries(a), build_entries(b)
        assert max(
            min(entries_a[key], entries_b[key])
            for key in entries_a.keys() & entries_b.keys()
        ) >= len(a & b)


def test_frequent_tokens_are_indexed_only_in_combinations():
    tokens = np.sort(mix64(np.arange(1, 4001, dtype=np.uint64)))
    rare, frequent = (
        build_prefix_entries(tokens, np.full(4000, doc_freq), ShingleMatching())
        for doc_freq in (2, 100)
    )
    assert (
        len(rare.buckets) == 1001 and np.isin(rare.buckets, tokens.view(np.int64)).all()
    )
    assert len(frequent.buckets) < 8000
    assert not np.isin(frequent.buckets, tokens.view(np.int64)).any()

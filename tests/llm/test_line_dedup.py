"""Test line deduplication and union-find against brute-force pairwise comparison."""

import random
from collections import Counter
from functools import cache

from rooftally.llm.line_dedup import LineMatching, dedup_lines, line_components
from rooftally.llm.union_find import empty_forest, union
from tests.llm.samples import (
    mutate_text,
    collect_row_counts,
    find_connected_components,
    corpus,
    documents,
    id_order,
    generate_text,
)
from tests.support import get_physical_plan, collect_sorted_rows, df_from_tuples


@cache
def shingles(line: str) -> set[str]:
    return {line[i : i + 10] for i in range(max(len(line) - 9, 1))}


def alike(a: str, b: str) -> bool:
    overlap = len(shingles(a) & shingles(b))
    return 5 * overlap >= 4 * (len(shingles(a)) + len(shingles(b)) - overlap)


def test_keeps_only_first_occurrence_of_similar_lines(docs):
    hashes = dict(docs.selectExpr("text", "xxhash64(coalesce(text, ''))").collect())
    occurrences = {}
    for doc_id, text in corpus():
        for line_no, line in enumerate((text or "").split("\n")):
            occurrences.setdefault(line, []).append(
                (id_order(doc_id), hashes[text], line_no)
            )
    components = find_connected_components(occurrences, alike)
    first_seen = {
        line: min(min(occurrences[other]) for other in components[line])
        for line in occurrences
    }
    expected = Counter()
    for doc_id, text in corpus():
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line_no, line in enumerate(lines)
            if not line.strip()
            or (id_order(doc_id), hashes[text], line_no) == first_seen[line]
        ]
        expected[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1

    result_df = dedup_lines(docs)
    assert (
        collect_row_counts(result_df, "doc_id", "text", "n_lines", "n_removed_lines")
        == expected
    )
    assert "Python" not in get_physical_plan(result_df)


def test_finds_matches_between_non_pivot_lines(spark, cluster_sized):
    rng = random.Random(2)
    lines = [generate_text(30, rng).replace("\n", " ")]
    for _ in range(150):
        lines.append(mutate_text(rng.choice(lines[:30]), rng.randint(1, 3), rng))
    components = find_connected_components(lines, alike)
    # With one row per band, nearly all of these lines hash to the same LSH buckets.
    result_df = line_components(
        documents(spark, list(enumerate(lines))), LineMatching(bands=8, rows_per_band=1)
    )
    removed_ids = {row.place.id for row in result_df.collect() if not row.is_first}
    first_ids = {min(map(lines.index, component)) for component in components.values()}
    assert 10 < len(first_ids) < 140
    assert removed_ids == set(range(len(lines))) - first_ids


def test_lsh_finds_nearly_all_pairs_at_threshold_and_none_below(spark):
    rng = random.Random(3)
    lines = ["".join(rng.choices("abcdéfghij😀", k=509)) for _ in range(500)]
    rows = [
        (i, f"{line}\n{line[: 409 if i < 400 else 408]}")
        for i, line in enumerate(lines)
    ]
    result_df = dedup_lines(documents(spark, rows))
    removed_counts = [
        count
        for _, count in collect_sorted_rows(result_df, "doc_id", "n_removed_lines")
    ]
    assert sum(removed_counts[:400]) >= 394
    assert sum(removed_counts[400:]) == 0


def test_repeated_phrase_lines_match_regardless_of_length(spark):
    phrases = [
        generate_text(num_words, random.Random(num_words)).replace("\n", " ")
        for num_words in range(2, 22)
    ]
    rows = [(i, f"{phrase * 12}\n{phrase * 900}") for i, phrase in enumerate(phrases)]
    assert (
        collect_sorted_rows(dedup_lines(documents(spark, rows)), "n_removed_lines")
        == [(1,)] * 20
    )


def test_deduplicates_long_partially_repetitive_lines(spark):
    # Synthetic data: near-duplicate texts at different offsets in a row of empty HTML cells.
    rng = random.Random(5)
    cell = "<td></td>"
    rows = []
    for i in range(100):
        text = generate_text(50, rng).replace("\n", " ")
        first = cell * 5 * i + text + cell * 5 * (100 - i)
        second = cell * 300 + mutate_text(text, 1, rng) + cell * 200
        assert alike(first, second)
        rows.append((i, f"{first}\n{second}"))
    removed_counts = collect_sorted_rows(
        dedup_lines(documents(spark, rows)), "n_removed_lines"
    )
    assert removed_counts.count((1,)) == 100


def test_union_find_merges_long_chains_and_incremental_edges(spark):
    nodes = random.Random(4).sample(range(20), 20)
    edges = [
        *zip(nodes, nodes[1:]),
        *((node, node + 1) for node in range(100, 140)),
        (7, 7),
    ]
    forest = union(empty_forest(spark), df_from_tuples(spark, edges, "a long, b long"))
    assert collect_sorted_rows(forest.frame) == [
        (n, n // 100 * 100) for n in (*range(1, 20), *range(101, 141))
    ]
    forest = union(forest, df_from_tuples(spark, [(133, 5)], "a long, b long"))
    assert collect_sorted_rows(forest.frame, "root") == [(0,)] * 60

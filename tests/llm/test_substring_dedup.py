"""Test the suffix array against naive sorting, and substring dedup against a full window index."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from rooftally.llm.substring_dedup import remove_repeated_passages
from rooftally.llm.suffix_array import SuffixArray
from tests.llm.samples import (
    collect_row_counts,
    corpus,
    documents,
    id_order,
    generate_text,
)
from tests.support import get_physical_plan, collect_sorted_rows

TEXTS = [
    b"",
    b"a",
    b"aaaaaaa",
    b"mississippi",
    b"ab" * 90,
    bytes(range(255, -1, -1)) * 2,
]
TEXTS += [
    bytes(random.Random(1).choices(b"\0\1", k=700)),
    generate_text(200, random.Random(2)).encode(),
]


@pytest.mark.parametrize("text", TEXTS, ids=len)
def test_suffix_and_lcp_arrays_match_brute_force(text):
    suffix_array = SuffixArray(np.frombuffer(text, np.uint8))
    order = sorted(range(len(text)), key=lambda start: text[start:])
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(order, order[1:])
    ]
    assert suffix_array.order.tolist() == order
    assert suffix_array.common_prefixes(50).tolist()[1:] == [
        min(length, 50) for length in lcp_lengths
    ]


def brute_force_substring_dedup(rows: list[tuple], width: int) -> Counter:
    def iter_windows(data: bytes):
        return enumerate(
            data[start : start + width] for start in range(len(data) - width + 1)
        )

    first_id_by_window, expected = {}, Counter()
    for doc_id, text in sorted(rows, key=lambda row: id_order(row[0])):
        data = (text or "").encode()
        mask = bytearray(b"k" * len(data))
        for start, window in iter_windows(data):
            if first_id_by_window.setdefault(window, doc_id) != doc_id:
                mask[start : start + width] = b"r" * width
        parts = [data[slice(*match.span())] for match in re.finditer(b"k+", mask)]
        removed_spans = ", ".join(
            "{%d, %d}" % match.span() for match in re.finditer(b"r+", mask)
        )
        deduped_text = text and "".join(part.decode(errors="ignore") for part in parts)
        expected[
            doc_id, len(data), f"[{removed_spans}]", b"".join(parts), deduped_text
        ] += 1
    return expected


def collect_dedup_result(result_df) -> Counter:
    formatted_df = result_df.withColumn(
        "removed_spans", result_df.removed_spans.cast("string")
    )
    return collect_row_counts(
        formatted_df, "doc_id", "n_bytes", "removed_spans", "kept_bytes", "text"
    )


def test_dedup_matches_brute_force_on_edge_cases(docs):
    assert collect_dedup_result(
        remove_repeated_passages(docs)
    ) == brute_force_substring_dedup(corpus(), 50)


@pytest.mark.parametrize("width", [7, 50])
def test_small_blocks_and_frequent_anchors_do_not_affect_results(
    docs, cluster_sized, width
):
    result_df = remove_repeated_passages(
        docs, width, block_bytes=20_000, common_anchor_texts=4
    )
    assert collect_dedup_result(result_df) == brute_force_substring_dedup(
        corpus(), width
    )


def test_matches_require_fifty_bytes_within_one_document(spark):
    letters = "".join(random.Random(3).choices("abcdefghij", k=200))
    rows = [
        (1, letters[:100]),
        (2, letters[100:]),
        (3, letters[60:140]),
        (4, f"-{letters[:49]}-"),
    ]
    result_df = remove_repeated_passages(
        documents(spark, [*rows, (5, f"<{letters[5:55]}>")])
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == [*rows, (5, "<>")]
    assert get_physical_plan(result_df.select("kept_bytes")).count("cut(") == 1

"""Test that a lookup on range start keys is equivalent to a join on every key."""

from itertools import product

from rooftally.llm.ranges import lookup_by_range
from tests.support import get_physical_plan, collect_sorted_rows, df_from_tuples

SORT_KEYS = list(product([-(2**63), -1, 0, 5, 2**63 - 1], [-(2**63), -7, 0, 2**63 - 1]))
NUMBERED_ROWS = [
    (sort_key, i // 3, int(i % 3 == 0)) for i, sort_key in enumerate(SORT_KEYS)
]


def make_numbered_df(spark, rows=NUMBERED_ROWS):
    return df_from_tuples(
        spark, rows, "place struct<id: long, text_hash: long>, run long, opens long"
    )


def test_lookup_returns_values_for_each_sort_key(spark, either_size):
    keys_df = make_numbered_df(spark, NUMBERED_ROWS[::-1] * 2).select("place")
    assert collect_sorted_rows(
        lookup_by_range(keys_df, make_numbered_df(spark))
    ) == sorted(NUMBERED_ROWS * 2)


def test_rows_are_not_shuffled(spark):
    plan = get_physical_plan(
        lookup_by_range(
            make_numbered_df(spark).select("place"), make_numbered_df(spark)
        )
    )
    assert "Exchange" not in plan


def test_empty_input_produces_empty_result(spark):
    empty_df = make_numbered_df(spark, [])
    assert (
        collect_sorted_rows(lookup_by_range(empty_df.select("place"), empty_df)) == []
    )

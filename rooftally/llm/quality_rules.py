"""Heuristic quality rules as a short-circuit cascade, using only built-in Spark functions.

Each rule's cost and rejection rate are measured on a sample. The rules are then chained into one
expression, highest rejection rate per unit cost first, and evaluation stops at the first rule that
rejects a document. The order affects run time and the reported reason, never whether it is kept.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.rows import (
    doc_composite_key,
    let,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from rooftally.sources.scratch import scratch_scope, materialize

_SPACE = r"\x20\x09-\x0D"
_WINDOW_WORDS = 5
# Timing differences below this are indistinguishable from noise.
_MIN_SECONDS = 0.005


def _count_characters(text: Column, char_class: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"[{char_class}]+", ""))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _word_windows(words: Column) -> Column:
    def build_window(pos: Column) -> Column:
        return F.concat_ws(
            " ", *(words[pos + offset] for offset in range(_WINDOW_WORDS))
        )

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS), build_window
    )
    return F.when(F.size(words) >= _WINDOW_WORDS, windows).otherwise(F.array())


def _repeated_starts(ordered: Column) -> Column:
    """Return ascending start positions of duplicate windows, given sorted (window, at) structs."""

    def has_duplicate(entry: Column, idx: Column) -> Column:
        prev_window, next_window = (
            F.get(ordered, idx + offset)["window"] for offset in (-1, 1)
        )
        return (entry["window"] == prev_window) | (entry["window"] == next_window)

    return F.sort_array(F.filter(ordered, has_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = F.transform(
        starts,
        lambda pos, idx: F.least(pos - F.get(starts, idx - 1), F.lit(_WINDOW_WORDS)),
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda acc, words: acc + words)


def _count_words_in_repeated_windows(windows: Column) -> Column:
    entries = F.transform(
        windows, lambda text, pos: F.struct(text.alias("window"), pos.alias("at"))
    )
    covered_count = let(
        let(F.sort_array(entries), _repeated_starts), _count_covered_words
    )
    return F.when(_count_duplicates(windows) > 0, covered_count).otherwise(0)


def _count_repeated_phrase_words(text: Column) -> Column:
    words = F.regexp_extract_all(text, F.lit(f"[^{_SPACE}]+"), 0)
    return let(let(words, _word_windows), _count_words_in_repeated_windows)


# Per-document counts. Words are split on ASCII whitespace, and blank lines are ignored.
MEASURES: Mapping[str, Callable[[Column], Column]] = {
    "n_words": lambda text: F.regexp_count(text, F.lit(f"[^{_SPACE}]+")),
    "word_chars": lambda text: F.length(F.regexp_replace(text, f"[{_SPACE}]+", "")),
    "n_symbols": lambda text: _count_characters(text, "#*$%&|<>"),
    "n_capitals": lambda text: _count_characters(text, r"\p{Lu}"),
    "n_letters": lambda text: _count_characters(text, r"\p{L}\p{M}"),
    "n_lines": lambda text: F.size(_non_blank_lines(text)),
    "n_dup_lines": lambda text: let(_non_blank_lines(text), _count_duplicates),
    "n_repeat_words": _count_repeated_phrase_words,
}

Rule = Callable[[Mapping[str, Column]], Column]

# Each rule is a predicate over the measures or `text` that is true when a document is rejected.
RULES: Mapping[str, Rule] = {
    "too_few_words": lambda cols: cols["n_words"] < 10,
    "repeated_phrases": lambda cols: 100 * cols["n_repeat_words"]
    > 20 * cols["n_words"],
    "repeated_lines": lambda cols: 100 * cols["n_dup_lines"] > 50 * cols["n_lines"],
    "many_symbols": lambda cols: 100 * cols["n_symbols"] > 25 * cols["n_words"],
    "odd_word_length": lambda cols: ~F.try_divide(
        cols["word_chars"], cols["n_words"]
    ).between(2, 20),
    "mostly_capitals": lambda cols: 100 * cols["n_capitals"]
    > 40 * F.length(cols["text"]),
    "few_letters": lambda cols: 100 * cols["n_letters"] < 40 * F.length(cols["text"]),
}


class RuleEstimate(NamedTuple):
    """A rule's rejection rate and run time in seconds, measured on a sample."""

    name: str
    rejection_rate: float
    seconds: float


def apply_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 1000,
) -> DataFrame:
    """Add the `MEASURES` named in `report`, `rejected_by` (a rule's name, or null) and `kept`.

    Reported measures are computed once for all rows and reused by the rules. Others are computed
    only if the cascade reaches them. Null text is rejected for having no words. A rule that
    evaluates to null doesn't reject. The sample only determines the order of the rules.
    """
    rule_order = order_rules_by_efficiency(
        estimate_rules(docs, rules, report, sample_rows)
    )
    measures = _resolve_measures(report)
    reason = F.coalesce(
        *(F.when(rules[name](measures), name) for name in rule_order),
        F.lit(None).cast("string"),
    )
    evaluated = _with_measures(
        stash_columns(docs, text=text_or_empty()), report
    ).withColumn("reason", reason)
    report_cols = {name: F.col(name) for name in report}
    return restore_columns(
        evaluated,
        docs,
        **report_cols,
        rejected_by=F.col("reason"),
        kept=F.col("reason").isNull(),
    )


def estimate_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 1000,
) -> list[RuleEstimate]:
    """Benchmark each rule separately on a hash-based sample of at most `sample_rows` documents."""
    sample_modulus = max(1, -(-docs.count() // sample_rows))
    sampled_docs = docs.filter(
        F.pmod(F.xxhash64(doc_composite_key()), F.lit(sample_modulus)) == 0
    )
    sampled_docs = sampled_docs.select(text_or_empty().alias("text")).limit(sample_rows)
    measures = _resolve_measures(report)
    with scratch_scope():
        sample = materialize(_with_measures(sampled_docs, report))

        def benchmark(predicate: Column) -> tuple[float, float]:
            query = sample.select(predicate)
            start = time.perf_counter()
            rows = query.collect()
            seconds = time.perf_counter() - start
            return sum(bool(row[0]) for row in rows) / max(1, len(rows)), seconds

        overhead = min(benchmark(F.octet_length("text") < 0)[1] for _ in range(2))
        results = {name: benchmark(rule(measures)) for name, rule in rules.items()}
    return [
        RuleEstimate(name, rate, max(seconds - overhead, _MIN_SECONDS))
        for name, (rate, seconds) in results.items()
    ]


def order_rules_by_efficiency(estimates: Sequence[RuleEstimate]) -> list[str]:
    """Return rule names in descending order of rejections per second.

    Rules that rejected nothing come last, cheapest first.
    """
    ranked = sorted(
        estimates, key=lambda rule: (-rule.rejection_rate / rule.seconds, rule.seconds)
    )
    return [rule.name for rule in ranked]


def _resolve_measures(precomputed: Sequence[str]) -> dict[str, Column]:
    return {"text": F.col("text")} | {
        name: (
            F.col(name) if name in precomputed else measure(F.col("text")).cast("long")
        )
        for name, measure in MEASURES.items()
    }


def _with_measures(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {name: MEASURES[name](F.col("text")).cast("long") for name in names}
    )

"""Test the rule cascade and weakly supervised classifier. Inline low-quality text is synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rooftally.llm.quality_classifier import (
    TrainingConfig,
    classify_quality,
    fit_label_model,
    train_quality_model,
)
from rooftally.llm.quality_rules import (
    MEASURES,
    RULES,
    RuleEstimate,
    apply_rules,
    order_rules_by_efficiency,
    estimate_rules,
)
from rooftally.llm.queries import read_documents
from tests.llm.samples import (
    collect_row_counts,
    corpus,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows


def test_metrics_match_hand_computed_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        "a\x0bb\xa0c <é>|": (3, 8, 3, 0, 0),
        "x\n \n \nx\nx \nx": (4, 4, 0, 2, 0),
        "a a a a a": (5, 5, 0, 0, 0),
        "a a a a a a": (6, 6, 0, 0, 6),
        "0 a b c d e f 1 2 a b c d e f A b c d e": (20, 20, 0, 0, 12),
    }
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    docs = with_clashing_columns(documents(spark, list(enumerate(cases))))
    result_df = apply_rules(docs, {}, report=metric_names)
    assert {
        row[0]: row[1:] for row in collect_row_counts(result_df, "text", *metric_names)
    } == cases


def test_each_rule_rejects_violating_text_and_accepts_clean_text(spark):
    text = generate_text(200, random.Random(1))
    violations = {
        "too_few_words": "Only a few words.",
        "repeated_phrases": f"{text} {text[:400]}",
        "repeated_lines": "".join(
            f"Menu\nMenu\nMenu\n{word}\n" for word in text.split()
        ),
        "many_symbols": text.replace(" ", "# "),
        "odd_word_length": " ".join(text.replace(" ", "")),
        "mostly_capitals": text.upper(),
        "few_letters": " ".join(map(str, range(100, 200))),
    }
    metrics = {"text": F.col("text")} | {
        name: metric_fn(F.col("text")) for name, metric_fn in MEASURES.items()
    }
    docs = documents(spark, list(enumerate([*map(violations.get, RULES), text])))
    *violating_rows, clean_row = collect_sorted_rows(
        docs.select("doc_id", *(rule(metrics) for rule in RULES.values()))
    )
    assert all(rejected[i] for i, *rejected in violating_rows) and not any(
        clean_row[1:]
    )
    result_df = apply_rules(docs)
    assert collect_sorted_rows(result_df.filter("kept"), "text") == [(text,)]
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)


def test_rules_are_ordered_by_rejections_per_cost():
    estimates = [
        ("idle", 0, 1),
        ("dear", 0.9, 10),
        ("cheap", 0.2, 1),
        ("idle_and_free", 0, 0.1),
    ]
    order = order_rules_by_efficiency(
        [RuleEstimate(*estimate) for estimate in estimates]
    )
    assert order == ["cheap", "dear", "idle_and_free", "idle"]


def test_rules_short_circuit_on_first_rejection(spark, monkeypatch):
    docs = documents(
        spark, [(1, "bad"), (2, "good"), (3, "fine"), (4, "nice")]
    ).repartition(2)
    rules = {
        "late": lambda metrics: F.lit(None),
        "early": lambda metrics: metrics["text"] == "bad",
    }
    estimates = estimate_rules(docs, rules)
    assert [estimate.rejection_rate for estimate in estimates] == [0, 0.25]
    monkeypatch.setattr(
        "rooftally.llm.quality_rules.estimate_rules", lambda *_: estimates
    )
    rules["late"] = lambda metrics: F.when(
        metrics["text"] == "bad", F.raise_error("reached")
    ).isNotNull()
    assert collect_sorted_rows(apply_rules(docs, rules), "rejected_by") == [
        (None,)
    ] * 3 + [("early",)]


def test_expectation_maximization_recovers_labeling_function_accuracies():
    rng = np.random.default_rng(2)
    sensitivity = np.array([0.99, 0.9, 0.95, 0.7, 0.85])
    specificity = np.array([0.6, 0.9, 0.4, 0.8, 0.95])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(is_good, sensitivity, specificity)
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((50_000, 5)) < 0.8)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.on_good, *model.on_bad] == pytest.approx(
        [*sensitivity, *specificity], abs=0.04
    )


def test_accuracy_on_held_out_documents(spark, medium_dir):
    docs = read_documents(spark, medium_dir)
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    model = train_quality_model(
        docs.join(labels_df, "doc_id", "left_anti"), TrainingConfig(sample_rows=500)
    )
    scored_df = classify_quality(docs.join(labels_df, "doc_id"), model)
    pass_rates = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.98 and pass_rates[0] <= 0.05


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(3)
    docs = documents(
        spark, [(i, generate_text(rng.randint(15, 400), rng)) for i in range(100)]
    )
    assert collect_sorted_rows(classify_quality(docs), "kept") == [(True,)] * 100


def test_edge_case_scores_depend_only_on_text(docs):
    row_counts = collect_row_counts(
        classify_quality(docs), "text", "quality_score", "kept"
    )
    assert row_counts.total() == len(corpus())
    predictions = {
        (text, round(score, 9), accepted) for text, score, accepted in row_counts
    }
    assert len(predictions) == len({text for _, text in corpus()})
    assert {(None, 0, False), ("", 0, False)} <= predictions
    accepted = {text for text, _, accepted in predictions if accepted}
    assert {"one", *(text for _, text in corpus()[:55])} <= accepted
    assert not {"spam " * 300, "spam " * 400, " \n\t\n"} & accepted

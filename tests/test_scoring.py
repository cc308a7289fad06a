"""Tests for model bundles, tree predictions, quotes and regression metrics."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.ml.evaluation import RegressionEvaluator

from rooftally.functions.trees import (
    Tree,
    build_bit_tables,
    build_ensemble_predictor,
    table_bytes,
)
from rooftally.operators import scoring
from rooftally.operators.encoding import FEATURES_COL
from rooftally.operators.metrics import regression_metrics, sweep_blend_weights
from rooftally.operators.scoring import BundleError
from rooftally.plans.quoting import Quoter, encode_requests, quote_one, run_quotes
from rooftally.queries import inputs
from rooftally.schema import AREA, FEATURES, QUOTE_REQUESTS, REQUEST_ID
from rooftally.sources.bundle import load_bundle
from tests import samples
from tests.support import (
    assert_same_rows,
    df_from_dicts,
    collect_sorted_rows,
    df_from_tuples,
)


def as_tree(weight: float, nodes: list[dict]) -> Tree:
    return Tree(
        weight, *([node[field] for node in nodes] for field in Tree._fields[1:])
    )


def predict_tree(tree: Tree, point: tuple) -> float:
    node = 0
    while tree.leaf_value[node] is None:
        goes_left = point[tree.feature_index[node]] <= tree.threshold[node]
        node = tree.left_child[node] if goes_left else tree.right_child[node]
    return tree.tree_weight * tree.leaf_value[node]


def write_bundle_folder(folder, **transforms) -> str:
    tables = samples.make_bundle_tables(random.Random(2))
    for name, transform in transforms.items():
        tables[name] = transform(tables[name])
    return samples.write_tables(
        folder, {n: t for n, t in tables.items() if t is not None}
    )


def test_predictions_match_reference_tree_traversal(spark):
    rng = random.Random(11)
    models = {
        "deep": [as_tree(0.025, samples.tree_nodes(10, rng)) for _ in range(40)],
        "mixed": [
            as_tree(depth - 3, samples.tree_nodes(depth, rng)) for depth in range(8)
        ],
        "leaf": [as_tree(2, samples.tree_nodes(0, rng))],
    }
    values = [
        -math.inf,
        -0.0,
        1,
        3,
        7.5,
        8,
        math.nextafter(8, 9),
        8.25,
        9,
        50,
        math.inf,
        math.nan,
    ]
    points = [tuple(float(rng.choice(values)) for _ in FEATURES) for _ in range(700)]
    df = df_from_tuples(
        spark, points, ", ".join(f"{name} double" for name in FEATURES)
    ).coalesce(2)
    predict = build_ensemble_predictor(spark, models, len(FEATURES))
    for *point, predicted in df.withColumn("p", predict(*FEATURES)).collect():
        expected = [
            sum(predict_tree(tree, point) for tree in trees)
            for trees in models.values()
        ]
        assert predicted == pytest.approx(expected, abs=1e-11)


def test_large_tree_memory_is_linear_in_leaf_count(spark):
    rng, num_splits = random.Random(12), 2**14 - 1
    nodes = [
        (i % 8, rng.random(), 2 * i + 1, 2 * i + 2, None) for i in range(num_splits)
    ]
    nodes += [(None, None, None, None, rng.random()) for _ in range(num_splits + 1)]
    tree = Tree(1.0, *zip(*nodes))
    assert table_bytes(build_bit_tables([tree], 8)) < 150 * num_splits
    points = [tuple(rng.random() for _ in FEATURES) for _ in range(50)]
    df = df_from_tuples(
        spark, points, ", ".join(f"{name} double" for name in FEATURES)
    ).coalesce(1)
    predicted = df.select(
        build_ensemble_predictor(spark, {"p": [tree]}, 8)(*FEATURES)["p"]
    )
    assert collect_sorted_rows(predicted) == sorted(
        (predict_tree(tree, point),) for point in points
    )


def test_bundle_supports_any_number_of_trees(spark, odd_dir, tmp_path):
    folder = write_bundle_folder(
        tmp_path, bundle_trees=lambda trees: trees.take([0, 1, *[2] * 1200])
    )
    bundle = load_bundle(spark, folder)
    leaf_value = bundle.trees.filter("model_name = 'gbt'").first().nodes[0].leaf_value
    scored = scoring.score_listings(inputs.archive(spark, odd_dir), bundle)
    assert scored.first().p_gbt == pytest.approx(1200 * leaf_value)


def test_rejects_tree_with_cycle(spark):
    cyclic_tree = Tree(1.0, [0, None], [1.0, None], [1, None], [0, None], [None, 5.0])
    with pytest.raises(ValueError, match="loop"):
        build_ensemble_predictor(spark, {"model": [cyclic_tree]}, 1)


def test_blends_predictions_in_log_space(spark):
    log_preds = df_from_tuples(
        spark, [(math.log(32), math.log(243))], "p_rf double, p_gbt double"
    )
    assert scoring.blend_predictions(log_preds).first().pred_real == pytest.approx(
        8 * 9 - 1
    )


def test_quotes_use_thousands_separators_and_round_half_even(spark):
    cases = {
        (125.0, 100.0): ("0.12", "1.2"),
        (375.0, 100.0): ("0.38", "3.8"),
        (4567.8, 50.0): ("4.57", "91.4"),
        (1_234_567.0, 10.0): ("1,234.57", "123,456.7"),
        (1000.0, 0.0): ("1.00", None),
        (1000.0, -4.0): ("1.00", None),
    }
    quotes = scoring.price_quotes(
        df_from_tuples(spark, list(cases), f"pred_real double, {AREA} double")
    )
    assert {row[:2]: row[-2:] for row in quotes.collect()} == cases


PREDICTION_SCHEMA = "total_price double, pred_real double"


def test_metrics_match_hand_computed_values_and_mllib(spark):
    scored = df_from_tuples(
        spark, [(100, 110), (200, 180), (400, 430), (500, 500)], PREDICTION_SCHEMA
    )
    metrics = regression_metrics(scored).first()
    assert metrics == pytest.approx((4, 300, 0.986, 15, 18.708287, 6.875, 5, 6.236096))
    for name in ("r2", "mae", "rmse"):
        evaluator = RegressionEvaluator(
            labelCol="total_price", predictionCol="pred_real"
        )
        evaluator.setMetricName(name)
        assert metrics[name] == pytest.approx(evaluator.evaluate(scored))


def test_r2_is_null_when_all_prices_are_equal(spark):
    assert (
        regression_metrics(df_from_tuples(spark, [(0.1, 1)] * 7, PREDICTION_SCHEMA))
        .first()
        .r2
        is None
    )


def test_blend_sweep_breaks_ties_by_lowest_rf_weight(spark):
    scored = df_from_tuples(
        spark, [(5, 0, 0)], "total_price double, p_rf double, p_gbt double"
    )
    assert collect_sorted_rows(
        sweep_blend_weights(scored).filter("is_best"), "rf_percent"
    ) == [(0,)]


def test_request_validation_flags_each_failed_check(spark, odd_dir):
    valid = {
        "district": "A",
        "ward": "X",
        "type_of_housing": "Biệt thự",
        "legal_paper": "Sổ đỏ",
    }
    cases = [
        ({}, None),
        ({AREA: math.nan, "street": "", "num_bed_rooms": -1}, None),
        ({AREA: 10.0, "num_floors": 1}, None),
        ({"district": "Z"}, "location_ok"),
        ({"district": "Z", "ward": None}, "location_ok"),
        ({"type_of_housing": "biệt thự"}, "type_ok"),
        ({"legal_paper": "Biệt thự"}, "legal_ok"),
        ({AREA: 9.9}, "size_ok"),
        ({"num_floors": 0}, "size_ok"),
    ]
    rows = [
        {REQUEST_ID: i, **valid, **overrides} for i, (overrides, _) in enumerate(cases)
    ]
    quoter = Quoter.load(spark, odd_dir, f"{odd_dir}/{inputs.ARCHIVE_FILE}")
    quotes = (
        quoter.quote(df_from_dicts(spark, rows, QUOTE_REQUESTS))
        .orderBy(REQUEST_ID)
        .collect()
    )
    for quote, (_, expected_failure) in zip(quotes, cases, strict=True):
        checks = ("location_ok", "type_ok", "legal_ok", "size_ok")
        failed = [name for name in checks if not quote[name]]
        assert failed == ([expected_failure] if expected_failure else [])
        assert quote.is_valid is (expected_failure is None)
        assert math.isfinite(quote.pred_real)
    assert (quotes[1].street, quotes[1].num_floors, quotes[1][AREA]) == (
        "Unknown",
        3,
        50,
    )


def test_price_list_matches_single_quote(spark, odd_dir):
    listings_path = f"{odd_dir}/{inputs.ARCHIVE_FILE}"
    price_row = Quoter.load(spark, odd_dir, listings_path).price_list().first()
    quote = quote_one(
        spark, odd_dir, *price_row[:4], area=50, listings=listings_path
    ).first()
    assert (quote.is_valid, quote.pred_real) == (True, price_row.pred_real)


def test_features_follow_bundle_order(spark, odd_dir, tmp_path):
    def reverse_features(header: pa.Table) -> pa.Table:
        return header.set_column(2, "features", pa.array([FEATURES[::-1]]))

    def reverse_feature_indices(trees: pa.Table) -> pa.Table:
        rows = trees.to_pylist()
        for node in (
            node for row in rows for node in row["nodes"] if node["leaf_value"] is None
        ):
            node["feature_index"] = len(FEATURES) - 1 - node["feature_index"]
        return pa.Table.from_pylist(rows, trees.schema)

    baseline = load_bundle(spark, write_bundle_folder(tmp_path / "usual"))
    folder = write_bundle_folder(
        tmp_path / "other",
        bundle_header=reverse_features,
        bundle_trees=reverse_feature_indices,
    )
    reordered = load_bundle(spark, folder)
    archive = inputs.archive(spark, odd_dir)
    assert_same_rows(
        scoring.score_listings(archive, reordered),
        scoring.score_listings(archive, baseline),
    )
    requests = inputs.load_requests(spark, odd_dir)
    request = encode_requests(requests, reordered.encoder, reordered.features).first()
    assert request[FEATURES_COL].toArray().tolist() == [
        request[name] for name in FEATURES[::-1]
    ]


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        ({"bundle_trees": lambda trees: None}, "lacks bundle_trees"),
        ({"bundle_mappings": lambda mappings: None}, "lacks bundle_mappings"),
        ({"bundle_header": lambda header: header.take([0, 0])}, "one complete row"),
        (
            {"bundle_trees": lambda trees: trees.slice(0, 2)},
            "no trees for the model 'gbt'",
        ),
    ],
)
def test_incomplete_bundle_fails_before_writing(
    spark, odd_dir, tmp_path, changes, complaint
):
    requests_path = f"{odd_dir}/{inputs.REQUESTS_FILE}"
    listings_path = f"{odd_dir}/{inputs.ARCHIVE_FILE}"
    bundle_path = write_bundle_folder(tmp_path / "bundle", **changes)
    output = tmp_path / "quotes"
    with pytest.raises(BundleError, match=complaint):
        run_quotes(spark, requests_path, bundle_path, str(output), listings_path)
    assert not output.exists()


def test_quoter_requires_ward_list(spark, odd_dir):
    with pytest.raises(BundleError, match="lacks bundle_wards"):
        Quoter.load(spark, odd_dir)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        Quoter.load(spark, odd_dir, f"{odd_dir}/nowhere")

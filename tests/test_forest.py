"""Tests for Isolation Forest training, scoring and persistence."""

import math
import random
import statistics
from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import Pipeline
from pyspark.sql.functions import avg, count, rand

from paysift.model.estimator import IsolationForest
from paysift.model.experiments import tree_convergence
from paysift.model.fitting import TrainingSpec, fit_forest, fit_with_threshold
from paysift.model.forest import Forest, ForestSettings
from paysift.model.tree_kernel import (
    NODE_SCHEMA,
    expected_path_length,
    index_leaves,
    mean_path_lengths,
)
from paysift.plans.modelling import save_model
from paysift.schema import OUTLIER_FLAG, RAW_SCORE
from tests import brute_force
from tests.support import index_by_id, column, make_df

FEATURE_NAMES = ("x", "y", "fixed")
SMALL_FOREST_SETTINGS = ForestSettings(n_trees=20, features=FEATURE_NAMES)

_rng = random.Random(2)
POINTS = [
    {
        "transaction_id": f"p{n:04d}",
        "x": _rng.lognormvariate(0, 1),
        "y": n % 3.0,
        "fixed": 1.0,
    }
    for n in range(1500)
]


def make_points_df(spark, points):
    return make_df(
        spark, points, "transaction_id string, x double, y double, fixed double"
    )


def nodes_to_trees(nodes):
    trees = defaultdict(dict)
    for tree_id, node_no, *node in (row.values() for row in nodes.to_pylist()):
        trees[tree_id][node_no] = node
    return trees


def trees_to_nodes(trees):
    rows = [
        (i, node_no, *node)
        for i, tree in enumerate(trees)
        for node_no, node in tree.items()
    ]
    return pa.table(list(zip(*rows)), schema=NODE_SCHEMA)


def compute_scores(forest, df):
    return column(index_by_id(forest.transform(df)).values(), RAW_SCORE)


@pytest.fixture(scope="module")
def points(spark):
    return make_points_df(spark, POINTS)


@pytest.fixture(scope="module")
def forest(points):
    return fit_forest(points, ForestSettings(features=FEATURE_NAMES))


def test_expected_path_lengths_match_isolation_forest_paper():
    lengths = [expected_path_length(n_rows) for n_rows in (1, 2, 3, 4, 256)]
    assert lengths == pytest.approx([0, 1, 1.207392, 1.851656, 10.244771], abs=1e-6)


def test_single_tree_scores_match_hand_computed_values(spark):
    tree = {1: ("x", 5.0, 4), 2: (None, None, 3), 3: (None, None, 1)}
    rows = [
        (f"p{n}", x) for n, x in enumerate([1.0, 5.0, 9.0, math.inf, math.nan, None])
    ]
    scores = compute_scores(
        Forest(trees_to_nodes([tree]), SMALL_FOREST_SETTINGS, sample_size=4),
        make_points_df(spark, rows),
    )
    left, right = 0.437660, 0.687744
    assert scores == pytest.approx([left, left, right, left, left, left], abs=1e-6)


_VALUES = st.sampled_from([-1.0, 0.0, 0.5, 1.0, 2.0])
_NODES = st.tuples(
    st.sampled_from(["x", "x", "y", "y", "unknown", None]),
    st.one_of(_VALUES, st.sampled_from([None, math.inf, -math.inf])),
    st.sampled_from([None, 1, 2, 50]),
)
_TREES = st.fixed_dictionaries(
    {1: _NODES}, optional=dict.fromkeys(range(2, 16), _NODES)
)


@settings(deadline=None, database=None)
@given(
    st.lists(_TREES, min_size=1, max_size=4),
    st.lists(st.tuples(_VALUES, _VALUES), min_size=1),
)
def test_path_lengths_match_traversal_even_for_malformed_trees(trees, pairs):
    lengths = mean_path_lengths(
        index_leaves(trees_to_nodes(trees), ("x", "y")), list(np.array(pairs).T)
    )
    expected = [
        [brute_force.path_length(tree, {"x": x, "y": y}) for tree in trees]
        for x, y in pairs
    ]
    assert lengths == pytest.approx(np.mean(expected, axis=1), abs=1e-9)


def test_fitted_trees_are_well_formed(forest):
    trees = nodes_to_trees(forest.nodes)
    assert sorted(trees) == list(range(300))
    for tree in trees.values():
        assert tree[1][2] == 256
        for node_no, (feature, split, n_rows) in tree.items():
            # All x values are distinct, so splitting stops only at a single row or the depth limit.
            assert (
                (feature is None) == (split is None) == (n_rows == 1 or node_no >= 256)
            )
            if feature:
                assert feature != "fixed"
                assert (
                    0
                    < tree[2 * node_no][2]
                    == n_rows - tree[2 * node_no + 1][2]
                    < n_rows
                )


def test_fitted_scores_match_traversal_and_approximate_reference_forest(forest, points):
    scores = np.array(compute_scores(forest, points))
    trees = nodes_to_trees(forest.nodes).values()
    lengths = [
        statistics.mean(brute_force.path_length(t, point) for t in trees)
        for point in POINTS
    ]
    assert scores == pytest.approx(
        2 ** (-np.array(lengths) / brute_force.average_path_length(256))
    )

    differences = np.abs(
        scores - brute_force.compute_reference_scores(POINTS, POINTS, FEATURE_NAMES)
    )
    assert differences.mean() < 0.02 and differences.max() < 0.1


def test_fit_is_deterministic_for_given_seed(spark, points):
    shuffled_df = (
        make_points_df(spark, POINTS[::-1]).repartition(5).withColumn("label", rand())
    )
    baseline = nodes_to_trees(fit_forest(points, SMALL_FOREST_SETTINGS).nodes)
    assert (
        nodes_to_trees(fit_forest(shuffled_df, SMALL_FOREST_SETTINGS).nodes) == baseline
    )
    assert (
        nodes_to_trees(
            fit_forest(
                points, ForestSettings(20, seed=43, features=FEATURE_NAMES)
            ).nodes
        )
        != baseline
    )


def test_large_table_yields_small_unbiased_sample_per_tree(spark):
    df = spark.range(1_000_000).selectExpr("string(id) AS transaction_id", "id AS x")
    candidates_df = TrainingSpec(
        df, 1_000_000, ForestSettings(features=("x",))
    ).candidates()
    tree_stats = (
        candidates_df.groupBy("tree_id")
        .agg(count("*"), avg(candidates_df.features[0]))
        .collect()
    )
    assert len(tree_stats) == 300
    assert all(
        256 <= size < 1000 and 400_000 < mean < 600_000 for _, size, mean in tree_stats
    )


@pytest.mark.parametrize("rows", [1, 7, 400])
def test_identical_rows_score_exactly_one_half(spark, rows):
    constant_df = make_points_df(spark, [(f"p{n}", 3.0, 1.0, 1.0) for n in range(rows)])
    assert (
        compute_scores(fit_forest(constant_df, SMALL_FOREST_SETTINGS), constant_df)
        == [0.5] * rows
    )


def test_model_save_load_round_trip(warehouse, points):
    fitted = fit_with_threshold(points, SMALL_FOREST_SETTINGS, 0.1)
    save_model(warehouse, fitted)
    loaded = Forest.from_table(warehouse.model.read())
    scores = compute_scores(fitted, points)
    assert compute_scores(loaded, points) == scores
    assert (loaded.settings, loaded.training_rows) == (
        SMALL_FOREST_SETTINGS,
        len(POINTS),
    )
    assert (
        loaded.threshold == fitted.threshold == pytest.approx(np.quantile(scores, 0.9))
    )


def test_estimator_works_in_ml_pipeline(points):
    stage = IsolationForest(inputCols=["x", "y"], numTrees=20, contamination=0.1)
    predictions = index_by_id(
        Pipeline(stages=[stage]).fit(points).transform(points)
    ).values()
    expected = brute_force.outlier_flags(column(predictions, RAW_SCORE), 0.1)
    assert column(predictions, OUTLIER_FLAG) == expected
    assert max(predictions, key=lambda row: row["x"])[OUTLIER_FLAG] == 1


@pytest.mark.parametrize(
    "wrong", [{"n_trees": 0}, {"features": ()}, {"max_samples": 0}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        ForestSettings(**wrong)


def test_multi_pass_scoring_matches_single_pass(forest, points):
    with patch("paysift.model.forest._NODES_PER_PASS", forest.nodes.num_rows // 3):
        multi_pass_df = forest.transform(points)
    assert multi_pass_df.columns == [*points.columns, RAW_SCORE]
    scores = column(index_by_id(multi_pass_df).values(), RAW_SCORE)
    assert scores == pytest.approx(compute_scores(forest, points), abs=1e-12)


def test_skips_remaining_trees_after_scores_converge(forest, points):
    with patch.object(
        Forest, "only", autospec=True, side_effect=Forest.only
    ) as only_spy:
        steps = tree_convergence(forest, points, tolerance=0.5).collect()
    assert [(step.n_trees, step.converged) for step in steps] == [
        (25, False),
        (50, True),
    ]
    assert [
        tree_id for call in only_spy.call_args_list for tree_id in call.args[1]
    ] == list(range(50))

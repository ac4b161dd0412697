"""Tests that compare the catalog queries with their reference SQL."""

import inspect
import math
from unittest.mock import patch

import pytest

from paysift.operators.features import behavior_features
from paysift.queries import catalog
from paysift.queries.queue import QUEUE_SQL
from paysift.schema import FEATURES
from paysift.session import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.support import assert_same_rows, column, run_sql

QUERIES = catalog()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

# One query from each family also runs on the sample extracts and on empty tables.
REPRESENTATIVE_QUERIES = (
    "full_refresh",
    "feature_statistics",
    "outlier_thresholds",
    "scored_transactions",
    "compare_thresholds",
    "score_calibration",
    "dashboard_refresh",
    "saved_forest_scores",
    "stream_quality_counts",
)
CASES = [
    *((name, "awkward_dir") for name in SQL_STATEMENTS),
    *(
        (name, data)
        for name in REPRESENTATIVE_QUERIES
        for data in ("sample_dir", "empty_dir")
    ),
]


def assert_query_matches_sql(spark, name, data_dir):
    actual = QUERIES[name](spark, data_dir)
    expected = run_sql(data_dir, SQL_STATEMENTS[name])
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query_matches_reference_sql(spark, request, name, data):
    assert_query_matches_sql(spark, name, request.getfixturevalue(data))


@pytest.mark.parametrize("name", ["category_novelty_features", "customer_baselines"])
def test_splitting_hot_keys_preserves_results(spark, awkward_dir, configure, name):
    configure(HOT_KEY_ROWS, 50)
    assert_query_matches_sql(spark, name, awkward_dir)


def test_disabling_broadcast_preserves_results(spark, awkward_dir, configure):
    configure(BROADCAST_BYTES, 0)
    assert_query_matches_sql(spark, "features_incremental_upsert", awkward_dir)


@pytest.mark.parametrize(
    ("name", "limit"),
    [
        ("investigation_view", "paysift.operators.dashboard._RANKS_PER_SLICE"),
        ("score_calibration", "paysift.operators.investigations._PARTS_PER_MERGE"),
        ("stream_quality_counts", "paysift.sources.replay._LINES_PER_PART"),
    ],
)
def test_splitting_large_groups_preserves_results(
    spark, awkward_dir, configure, name, limit
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with patch(limit, 4):
        assert_query_matches_sql(spark, name, awkward_dir)


def test_published_queue_matches_sql_in_rank_order_with_single_timestamp(
    spark, awkward_dir
):
    queue = QUERIES["analyst_queue_publish"](spark, awkward_dir).toArrow()
    assert_same_rows(queue.drop_columns("scored_at"), run_sql(awkward_dir, QUEUE_SQL))
    assert column(queue, "analyst_queue_rank") == list(range(1, len(queue) + 1))
    assert len(set(column(queue, "scored_at")) - {None}) == 1


def test_approximate_feature_quantiles_are_within_rank_tolerance(spark, awkward_dir):
    inputs = run_sql(awkward_dir, SQL_STATEMENTS["model_input"])
    quantile_rows = QUERIES["feature_quantiles_approx"](spark, awkward_dir).collect()
    assert [row.feature for row in quantile_rows] == list(FEATURES)
    for row in quantile_rows:
        values = sorted(column(inputs, row.feature))
        assert row.n_rows == len(values)
        for percentile in (25, 50, 75, 99):
            rank = percentile / 100 * len(values)
            tol = 0.001 * len(values)
            low = values[math.floor(rank - tol) - 1]
            high = values[math.ceil(rank + tol) - 1]
            assert low <= row[f"p{percentile}"] <= high


def test_layer_row_counts_detect_row_dropped_by_feature_job(spark, awkward_dir):
    def build_features_with_missing_row(silver):
        return behavior_features(silver).filter("transaction_id != 't77'")

    with patch(
        "paysift.plans.layers.behavior_features", build_features_with_missing_row
    ):
        counts = dict(QUERIES["layer_row_counts"](spark, awkward_dir).collect())
    assert counts["features"] == counts["silver"] - 1

"""Tests for queries that train an isolation forest on synthetic data with anomalies and errors.

The results cannot be expressed in SQL, so they are validated against score invariants, a reference
forest that is implemented and sampled independently, and labels that are never used in training.
"""

import math
from collections import Counter

import numpy as np
import pytest

from paysift.model.experiments import monthly_backtest
from paysift.model.forest import ForestSettings
from paysift.queries import model
from paysift.queries.features import (
    BEHAVIOR_FEATURES_REFRESH_SQL,
    FEATURES_INCREMENTAL_UPSERT_SQL,
)
from paysift.queries.streams import stream_model_retraining
from paysift.schema import (
    FEATURES,
    LABEL,
    OUTLIER_FLAG,
    QUEUE_RANK,
    RAW_SCORE,
    RISK_SCORE,
)
from tests import brute_force
from tests.extracts import make_tables_with_anomalies, write_extracts
from tests.support import (
    as_record,
    assert_same_rows,
    index_by_id,
    column,
    make_payment,
    collect_rows,
    run_sql,
    make_silver_df,
)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("planted"), make_tables_with_anomalies()
    )


@pytest.fixture(scope="module")
def history(planted_dir):
    return list(
        index_by_id(run_sql(planted_dir, BEHAVIOR_FEATURES_REFRESH_SQL)).values()
    )


@pytest.fixture(scope="module")
def after_delivery(planted_dir):
    return list(
        index_by_id(run_sql(planted_dir, FEATURES_INCREMENTAL_UPSERT_SQL)).values()
    )


@pytest.fixture(scope="module")
def delivered(after_delivery):
    return [row for row in after_delivery if row["change_kind"] == "inserted"]


@pytest.fixture(scope="module")
def scored(spark, planted_dir):
    return list(index_by_id(model.train_and_score(spark, planted_dir)).values())


def anomalies(rows):
    return [row[LABEL] != "NORMAL" for row in rows]


def only(rows, columns):
    return [{name: row[name] for name in columns} for row in rows]


def compute_reference_auc(rows, **forest_params):
    scores = brute_force.compute_reference_scores(rows, rows, **forest_params)
    return brute_force.roc_auc(scores, anomalies(rows))


def assert_scores_close(scores, reference_scores):
    abs_errors = np.abs(np.array(scores) - reference_scores)
    assert abs_errors.mean() <= 0.02 and abs_errors.max() <= 0.1


def test_scores_risk_and_flags_match_reference(scored, history):
    columns = ["transaction_id", *FEATURES]
    scores = column(scored, RAW_SCORE)
    assert_same_rows(only(scored, columns), only(history, columns))
    assert column(scored, RISK_SCORE) == brute_force.risk_scores(scores)
    assert column(scored, OUTLIER_FLAG) == brute_force.outlier_flags(scores, 0.03)
    assert_scores_close(scores, brute_force.compute_reference_scores(history, history))


def test_saved_tree_nodes_reproduce_scores(spark, planted_dir, scored):
    trees = [{} for _ in range(300)]
    for tree_id, node_no, *node in model.forest_fit(spark, planted_dir).collect():
        trees[tree_id][node_no] = node
    depths = np.mean(
        [[brute_force.path_length(tree, row) for tree in trees] for row in scored], 1
    )
    expected = 2 ** (-depths / brute_force.average_path_length(256))
    assert column(scored, RAW_SCORE) == pytest.approx(expected)


def test_evaluation_matches_scores_and_beats_random_baseline(
    spark, planted_dir, scored, history
):
    labels = anomalies(history)
    scores = column(scored, RAW_SCORE)
    alerts = {
        "0.03": column(scored, OUTLIER_FLAG),
        "auto": [score > 0.5 for score in scores],
    }
    rows = model.train_and_evaluate(spark, planted_dir).collect()
    assert [row.setting for row in rows] == list(alerts)
    for row in rows:
        confusion = Counter(zip(alerts[row.setting], labels))
        assert row[4:8] == (
            confusion[1, 1],
            confusion[1, 0],
            confusion[0, 1],
            confusion[0, 0],
        )
        assert row.roc_auc == pytest.approx(brute_force.roc_auc(scores, labels))
        assert row.roc_auc >= 0.75 and row.precision >= 2 * np.mean(labels)


def test_forest_detects_anomalies_in_sample_extracts(spark, sample_dir):
    rows = model.train_and_evaluate(spark, sample_dir).collect()
    assert len(rows) == 2
    for row in rows:
        assert (
            row.roc_auc >= 0.75
            and row.precision >= 2 * row.actual_anomalies / row.n_rows
        )


def test_queue_contains_flagged_rows_sorted_by_score(spark, planted_dir, scored):
    queue = collect_rows(model.train_and_publish_queue(spark, planted_dir))
    flagged = [row for row in scored if row[OUTLIER_FLAG]]
    assert only(queue, scored[0]) == sorted(flagged, key=lambda row: -row[RAW_SCORE])
    assert column(queue, QUEUE_RANK) == list(range(1, len(flagged) + 1))
    assert LABEL not in queue[0]


def test_run_report_contains_expected_metrics(spark, planted_dir, scored, history):
    report = {
        row[:3]: row.value
        for row in model.model_run_report(spark, planted_dir).collect()
    }
    flags = column(scored, OUTLIER_FLAG)
    counts = column(history, "transaction_count_1h")
    assert report["rows", "features", "row_count"] == len(history)
    assert report["rows", "queue", "row_count"] == sum(flags)
    assert report["missing", "is_new_country", "missing_rows"] == 0
    assert math.isclose(
        report["statistics", "transaction_count_1h", "mean_value"], np.mean(counts)
    )
    assert report["labels", "NORMAL", "transactions"] == anomalies(history).count(False)
    assert report["evaluation", "queue", "true_positive"] == np.dot(
        flags, anomalies(history)
    )


def test_pipeline_queues_outliers_from_existing_and_new_rows(
    spark, planted_dir, after_delivery
):
    queue = index_by_id(model.files_to_analyst_queue(spark, planted_dir))
    is_queued = np.array([row["transaction_id"] in queue for row in after_delivery])
    columns = after_delivery[0].keys() - {LABEL, "change_kind"}
    assert_same_rows(
        only(queue.values(), columns),
        only(np.array(after_delivery)[is_queued], columns),
    )
    assert (
        0.025 * len(is_queued) <= len(queue) <= math.ceil(0.03 * (len(is_queued) - 1))
    )

    reference_scores = brute_force.compute_reference_scores(
        after_delivery, after_delivery
    )
    threshold = np.quantile(reference_scores, 0.97)
    assert reference_scores[is_queued].min() >= threshold - 0.1
    assert reference_scores[~is_queued].max() <= threshold + 0.1


def test_delivery_scoring_trains_on_history_only(
    spark, planted_dir, scored, history, delivered
):
    rows = index_by_id(model.score_new_deliveries(spark, planted_dir)).values()
    columns = ["transaction_id", "customer_id", *FEATURES]
    scores = column(rows, RAW_SCORE)
    (threshold,) = set(column(rows, "threshold"))
    assert_same_rows(only(rows, columns), only(delivered, columns))
    assert threshold == pytest.approx(np.quantile(column(scored, RAW_SCORE), 0.97))
    assert column(rows, OUTLIER_FLAG) == [score > threshold for score in scores]
    assert_scores_close(
        scores, brute_force.compute_reference_scores(history, delivered)
    )


def test_retraining_swaps_models_and_ranks_unseen_anomalies(
    spark, planted_dir, history, delivered
):
    rows = index_by_id(stream_model_retraining(spark, planted_dir)).values()
    training_sizes = set(column(rows, "training_rows"))
    assert column(rows, "transaction_id") == column(delivered, "transaction_id")
    assert min(training_sizes) == len(history) < max(training_sizes)
    assert all(row[OUTLIER_FLAG] == (row[RAW_SCORE] > row["threshold"]) for row in rows)
    assert brute_force.roc_auc(column(rows, RAW_SCORE), anomalies(delivered)) >= 0.75


def test_scores_are_stable_across_seeds(spark, planted_dir, scored):
    rows = list(index_by_id(model.forest_seed_stability(spark, planted_dir)).values())
    for row, baseline in zip(rows, scored, strict=True):
        assert (
            row["min_score"]
            <= baseline[RAW_SCORE]
            <= row["max_score"]
            <= row["min_score"] + 0.1
        )
        assert row["min_score"] < row["mean_score"] < row["max_score"]
        assert 0 <= row["times_flagged"] - baseline[OUTLIER_FLAG] <= 4
    assert (
        0 < sum(column(rows, "times_flagged")) <= 5 * math.ceil(0.03 * (len(rows) - 1))
    )


def test_ablation_matches_reference_forests(spark, planted_dir, scored, history):
    ablation = model.forest_feature_ablation(spark, planted_dir)
    rows = {row.left_out: row for row in ablation.collect()}
    assert rows.keys() == {"none", *FEATURES}
    assert (
        rows["none"].shared_alerts
        == rows["none"].alerts
        == sum(column(scored, OUTLIER_FLAG))
    )
    for excluded_feature, row in rows.items():
        names = [name for name in FEATURES if name != excluded_feature]
        assert row.shared_alerts <= row.alerts
        assert row.roc_auc == pytest.approx(
            compute_reference_auc(history, names=names), abs=0.05
        )


def test_parameter_search_selects_highest_auc(spark, planted_dir, history):
    rows = model.forest_parameter_search(spark, planted_dir).collect()
    assert len({row[:2] for row in rows}) == 6
    assert [row.roc_auc for row in rows if row.is_best] == [
        max(row.roc_auc for row in rows)
    ]
    for row in rows:
        expected = compute_reference_auc(
            history, trees=row.n_trees, max_samples=row.max_samples
        )
        assert row.roc_auc == pytest.approx(expected, abs=0.05)


@pytest.mark.parametrize(
    "records", [[], [as_record(make_payment("t"), amount_eur="-1")]]
)
def test_experiments_list_all_variants_when_no_rows_are_valid(spark, tmp_path, records):
    data_dir = write_extracts(tmp_path, {"bronze_transactions": records})
    ablation = model.forest_feature_ablation(spark, data_dir).collect()
    assert set(ablation) == {
        (name, 0, 0, 0, 0, 0, 0, None) for name in ("none", *FEATURES)
    }
    search_results = model.forest_parameter_search(spark, data_dir).collect()
    assert [row[2:8] for row in search_results] == [(0, 0, 0, 0, 0, None)] * 6
    assert [row[:2] for row in search_results if row.is_best] == [(100, 64)]


def test_backtest_trains_on_prior_months_only(spark, planted_dir, history):
    def get_month(row):
        return row["transaction_timestamp"].date().replace(day=1)

    rows = sorted(model.forest_monthly_backtest(spark, planted_dir).collect())
    assert [row.test_month for row in rows] == sorted(set(map(get_month, history)))[1:]
    for row in rows:
        train_rows = [r for r in history if get_month(r) < row.test_month]
        test_rows = [r for r in history if get_month(r) == row.test_month]
        assert row[1:4] == (len(train_rows), len(test_rows), sum(anomalies(test_rows)))
        scores = brute_force.compute_reference_scores(
            train_rows, train_rows + test_rows
        )
        train_scores, test_scores = np.split(scores, [len(train_rows)])
        assert row.threshold == pytest.approx(np.quantile(train_scores, 0.97), abs=0.05)
        assert (
            abs(row.roc_auc - brute_force.roc_auc(test_scores, anomalies(test_rows)))
            <= 0.05
        )


def test_backtest_handles_extreme_dates_and_single_month(spark):
    century = 100 * 365 * 86_400
    rows = [
        make_payment(f"t{n}", seconds=n * century, amount=abs(n) + 1)
        for n in (-20, -15, 0, 70)
    ]
    settings = ForestSettings(n_trees=5, features=("amount_eur",))
    backtest_df = monthly_backtest(make_silver_df(spark, rows), settings)
    assert sorted(column(backtest_df, "train_rows")) == [1, 2, 3]
    assert monthly_backtest(make_silver_df(spark, rows[:1]), settings).collect() == []

"""Tests for evaluation metrics and calibration, using cases small enough to verify by hand."""

import pytest

from paysift.operators import evaluation
from paysift.operators.investigations import with_confirm_probability
from paysift.schema import LABEL, OUTLIER_FLAG, RAW_SCORE, schema_ddl
from paysift.sources.dataset import SCHEMAS
from tests.support import at, index_by_id, column, make_df, make_scores_df


def make_labelled_df(spark, rows):
    return make_df(spark, rows, schema_ddl([LABEL, RAW_SCORE]))


@pytest.mark.parametrize(
    ("cells", "precision", "recall"),
    [
        ((9, 21, 21, 949), 0.3, 0.3),
        ((28, 206, 2, 764), 28 / 234, 28 / 30),
        ((0, 0, 30, 970), 0, 0),
        ((0, 30, 0, 970), 0, 0),
    ],
)
def test_confusion_matrix_precision_and_recall(spark, cells, precision, recall):
    label_flag_pairs = [("COMBINED", 1), ("NORMAL", 1), (None, 0), ("NORMAL", 0)]
    rows = [pair for pair, count in zip(label_flag_pairs, cells) for _ in range(count)]
    metrics_df = evaluation.compute_confusion_metrics(
        make_df(spark, rows, schema_ddl([LABEL, OUTLIER_FLAG]))
    )
    assert tuple(metrics_df.first()) == pytest.approx((*cells, precision, recall))


def test_roc_auc_counts_ties_as_half(spark):
    rows = [("COMBINED", 0.9), ("COMBINED", 0.5), ("NORMAL", 0.5), ("NORMAL", 0.1)]
    metrics = evaluation.ranking_metrics(make_labelled_df(spark, rows)).first()
    assert tuple(metrics) == pytest.approx((2, 2, 3.5 / 4, (1 + 2 / 3) / 2))


def test_scores_equal_to_threshold_do_not_alert(spark):
    rows = [("NORMAL", score) for score in (0.40, 0.45, 0.45, 0.60, 0.60, 0.80)]
    settings = evaluation.contamination_settings(0, 0.2, 0.4, 0.5, 1, "auto")
    summary_df = evaluation.summarize_detection(make_labelled_df(spark, rows), settings)
    assert column(summary_df, "alerts") == [0, 1, 1, 3, 5, 3]


def test_calibration_pools_adjacent_violators_without_interpolation(spark):
    scores_df = make_scores_df(spark, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7])
    outcomes = [(1, "DISMISSED"), (2, "CONFIRMED"), (5, "CONFIRMED")]
    outcomes += [(3, "CONFIRMED"), (3, "dismissed ")]
    reviews = [
        (n, f"s{case:05d}", at(0), outcome)
        for n, (case, outcome) in enumerate(outcomes)
    ]

    def compute_probabilities(review_rows):
        calibrated_df = with_confirm_probability(
            scores_df, make_df(spark, review_rows, SCHEMAS["review_outcomes"])
        )
        return column(index_by_id(calibrated_df).values(), "confirm_probability")

    assert compute_probabilities(reviews) == [0, 0, 0.5, 0.5, 0.5, 1, 1]
    assert compute_probabilities([]) == [None] * 7

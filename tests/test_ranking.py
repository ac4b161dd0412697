"""Tests for global ranks, quantiles, risk scores and flags, using a Python sort as reference."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import desc

from paysift.operators import risk
from paysift.operators.distribution import exact_quantiles
from paysift.operators.ordering import with_global_row_number
from paysift.queries.risk import outlier_thresholds_approx, risk_percentile_approx
from paysift.schema import OUTLIER_FLAG, RAW_SCORE, RISK_SCORE
from tests import brute_force
from tests.extracts import write_extracts
from tests.support import index_by_id, column, collect_rows, make_scores_df

_rng = random.Random(5)
DISTRIBUTIONS = {
    "one score": [0.7],
    "all equal": [0.5] * 50,
    "signed zeros and neighbours": [
        -0.0,
        0.0,
        5e-324,
        0.5,
        math.nextafter(0.5, 1),
        -1.0,
    ]
    * 9,
    "a third on one value": [
        _rng.choice([0.41, _rng.random(), _rng.random()]) for _ in range(10_000)
    ],
    "ties at the threshold": [round(_rng.random(), 1) for _ in range(3000)],
}


def test_risk_scores_and_flags_match_known_values(spark):
    scores = make_scores_df(
        spark, [0.40, 0.45, 0.45, 0.60, 0.60, 0.80, math.nan, math.inf, None]
    )
    rows = index_by_id(risk.with_risk(scores, 0.3)).values()
    assert column(rows, RISK_SCORE) == [16.67, 41.67, 41.67, 75.0, 75.0, 100.0]
    assert column(rows, OUTLIER_FLAG) == [0, 0, 0, 0, 0, 1]
    assert risk.outlier_threshold(scores, 0.5).value == pytest.approx(0.525)


def test_auto_threshold_is_exclusive(spark):
    scores = make_scores_df(spark, [0.1, 0.5, math.nextafter(0.5, 1)])
    for flag_fn in (risk.with_risk, risk.with_outlier_flag):
        assert column(
            index_by_id(flag_fn(scores, risk.AUTO)).values(), OUTLIER_FLAG
        ) == [0, 0, 1]


@pytest.mark.parametrize("values", DISTRIBUTIONS.values(), ids=DISTRIBUTIONS)
def test_all_flagging_methods_match_full_sort(spark, values):
    scores = make_scores_df(spark, values)
    flags = brute_force.outlier_flags(values, 0.1)
    rows_by_id = index_by_id(risk.with_risk(scores, 0.1))
    assert column(rows_by_id.values(), RISK_SCORE) == brute_force.risk_scores(values)
    assert column(rows_by_id.values(), OUTLIER_FLAG) == flags
    assert (
        column(index_by_id(risk.with_outlier_flag(scores, 0.1)).values(), OUTLIER_FLAG)
        == flags
    )
    outliers = {id_: row for id_, row in rows_by_id.items() if row[OUTLIER_FLAG]}
    assert index_by_id(risk.outliers_with_risk(scores, 0.1)) == outliers


@pytest.mark.parametrize("values", DISTRIBUTIONS.values(), ids=DISTRIBUTIONS)
def test_quantile_interpolation_matches_numpy(spark, values):
    probabilities = [Fraction(percentile, 100) for percentile in (0, 25, 50, 97, 100)]
    actual = exact_quantiles(make_scores_df(spark, values), RAW_SCORE, probabilities)
    expected = np.quantile(values, [float(p) for p in probabilities])
    assert [quantile.value for quantile in actual] == pytest.approx(expected, rel=1e-12)


def test_approximations_are_within_error_bounds(spark, tmp_path):
    values = DISTRIBUTIONS["a third on one value"]
    data_dir = write_extracts(
        tmp_path, {"stored_scores": collect_rows(make_scores_df(spark, values))}
    )

    risk_scores = column(
        index_by_id(risk_percentile_approx(spark, data_dir)).values(), RISK_SCORE
    )
    assert risk_scores == pytest.approx(brute_force.risk_scores(values), abs=0.15)
    assert [estimate for _, estimate in sorted(zip(values, risk_scores))] == sorted(
        risk_scores
    )

    thresholds = outlier_thresholds_approx(spark, data_dir).collect()
    assert len(thresholds) == 5
    for row in thresholds:
        low, high = np.quantile(
            values, 1 - float(row.setting) + np.array([-0.001, 0.001])
        )
        assert low <= row.threshold <= high
        assert row.outliers == sum(value > row.threshold for value in values)


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    scores = make_scores_df(spark, DISTRIBUTIONS["ties at the threshold"])
    rows = collect_rows(
        with_global_row_number(scores, "place", [desc(RAW_SCORE), "transaction_id"])
    )
    rows.sort(key=lambda row: (-row[RAW_SCORE], row["transaction_id"]))
    assert column(rows, "place") == list(range(1, 3001))


def test_rejects_out_of_range_contamination():
    with pytest.raises(ValueError, match="between 0 and 1"):
        risk.inlier_fraction(3)

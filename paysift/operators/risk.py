"""Convert raw anomaly scores to percentile risk scores and outlier flags.

*Contamination* is the fraction of rows to flag, or ``"auto"`` for the fixed threshold from the
Isolation Forest paper. These functions scan ``scores`` several times, so pass a table or a
checkpointed DataFrame.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, rint

from paysift.functions.numbers import is_finite
from paysift.operators.distribution import (
    BELOW,
    TIES,
    Buckets,
    Histogram,
    Quantile,
    exact_quantiles,
)
from paysift.operators.frames import aggregate_rows, coalesce_for_sketch
from paysift.operators.ordering import top_k_rows
from paysift.schema import OUTLIER_FLAG, RAW_SCORE, RISK_SCORE

Contamination = float | str

CONTAMINATION = 0.03
AUTO = "auto"
AUTO_THRESHOLD = 0.5

_SKETCH_ERROR = 0.00025
_SKETCH_QUANTILES = 500


def finite_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a finite raw score. NaN and infinite scores are excluded from ranking."""
    return scores.filter(is_finite(col(RAW_SCORE)))


def inlier_fraction(contamination: float) -> Fraction:
    """Return ``1 - contamination`` as an exact fraction, based on its decimal representation."""
    outlier_fraction = Fraction(str(contamination))
    if not 0 <= outlier_fraction <= 1:
        raise ValueError(f"contamination must lie between 0 and 1, not {contamination}")
    return 1 - outlier_fraction


def with_risk(
    scores: DataFrame, contamination: Contamination = CONTAMINATION
) -> DataFrame:
    """Add the exact risk score (0 to 100) and the outlier flag. Tied scores get the same values."""
    scores = finite_scores(scores)
    return _with_risk_and_flag(scores, Histogram.of(scores, RAW_SCORE), contamination)


def outliers_with_risk(
    scores: DataFrame, contamination: Contamination = CONTAMINATION
) -> DataFrame:
    """Return the flagged rows of ``with_risk``. Lower buckets are counted but never shuffled."""
    scores = finite_scores(scores)
    histogram = Histogram.of(scores, RAW_SCORE)
    if contamination == AUTO:
        lower_bound = histogram.buckets.edge_below(AUTO_THRESHOLD)
    else:
        lower_bound = histogram.lower_bound_at(
            _last_inlier_index(histogram, contamination)
        )
    return filter_outliers(
        _with_risk_and_flag(
            scores.filter(col(RAW_SCORE) >= lower_bound), histogram, contamination
        )
    )


def filter_outliers(df: DataFrame) -> DataFrame:
    """Keep the rows flagged as outliers."""
    return df.filter(col(OUTLIER_FLAG) == 1)


def top_k_by_score(scored: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` highest-scoring rows with a ``top_rank`` column, breaking ties by ID."""
    return top_k_rows(scored, k, "top_rank", [-col(RAW_SCORE), col("transaction_id")])


def top_k_with_risk(
    scores: DataFrame, k: int, contamination: Contamination = CONTAMINATION
) -> DataFrame:
    """Return the top ``k`` rows of ``with_risk``, ranking only the buckets that contain them."""
    scores = finite_scores(scores)
    histogram = Histogram.of(scores, RAW_SCORE)
    lower_bound = histogram.lower_bound_at(max(histogram.total - k, 0))
    return top_k_by_score(
        _with_risk_and_flag(
            scores.filter(col(RAW_SCORE) >= lower_bound), histogram, contamination
        ),
        k,
    )


def with_risk_from_min_score(
    scores: DataFrame, min_score: float, contamination: Contamination = CONTAMINATION
) -> DataFrame:
    """Return ``with_risk`` rows scoring at least ``min_score``. Lower buckets are only counted."""
    scores = finite_scores(scores)
    histogram = Histogram.of(scores, RAW_SCORE)
    candidates = scores.filter(
        col(RAW_SCORE) >= histogram.buckets.edge_below(min_score)
    )
    return _with_risk_and_flag(candidates, histogram, contamination).filter(
        col(RAW_SCORE) >= min_score
    )


def with_approximate_risk(scores: DataFrame) -> DataFrame:
    """Add a risk score within 0.15 points of the exact value, without shuffling any rows.

    A quantile sketch splits the scores into buckets of at most 0.25% of the rows, and each row
    gets its bucket's midpoint rank. A score more frequent than that gets its own bucket, so its
    rank is exact.
    """
    scores = finite_scores(scores)
    probabilities = [i / _SKETCH_QUANTILES for i in range(_SKETCH_QUANTILES + 1)]
    buckets = Buckets.around(_estimate_quantiles(scores, probabilities))
    histogram = Histogram.of(scores, RAW_SCORE, buckets)
    return histogram.with_bucket_ranks(scores, RAW_SCORE).select(
        *scores.columns, _risk_percentile(histogram)
    )


def _estimate_quantiles(scores: DataFrame, probabilities: list[float]) -> list[float]:
    return coalesce_for_sketch(scores).approxQuantile(
        RAW_SCORE, probabilities, _SKETCH_ERROR
    )


def _with_risk_and_flag(
    scores: DataFrame, histogram: Histogram, contamination: Contamination
) -> DataFrame:
    if contamination == AUTO:
        is_outlier = col(RAW_SCORE) > AUTO_THRESHOLD
    else:
        is_outlier = col(BELOW) > _last_inlier_index(histogram, contamination)
    return histogram.with_ranks(scores, RAW_SCORE, "transaction_id").select(
        *scores.columns,
        _risk_percentile(histogram),
        is_outlier.cast("bigint").alias(OUTLIER_FLAG),
    )


def _risk_percentile(histogram: Histogram) -> Column:
    """Return the mean rank as a percentile. Operation order affects how halfway values round."""
    mean_rank = col(BELOW) + (col(TIES) + 1) / 2
    percentile = mean_rank / max(histogram.total, 1) * 100
    return (rint(percentile * 100) / 100).alias(RISK_SCORE)


def _last_inlier_index(histogram: Histogram, contamination: float) -> int:
    """Return the zero-based index, in ascending order, of the score that outliers must exceed."""
    return math.floor(inlier_fraction(contamination) * max(histogram.total - 1, 0))


def outlier_threshold(
    scores: DataFrame, contamination: Contamination
) -> Quantile | None:
    """Return the threshold that outliers must strictly exceed.

    The result is None if ``contamination`` is numeric and there are no finite scores.
    """
    if contamination == AUTO:
        return Quantile(AUTO_THRESHOLD, AUTO_THRESHOLD)
    quantiles = exact_quantiles(
        finite_scores(scores), RAW_SCORE, [inlier_fraction(contamination)]
    )
    return quantiles[0] if quantiles else None


def with_outlier_flag(
    scores: DataFrame, contamination: Contamination = CONTAMINATION
) -> DataFrame:
    """Add only the outlier flag of ``with_risk``, comparing to a threshold to avoid a shuffle."""
    is_outlier = _exceeds(outlier_threshold(scores, contamination))
    return finite_scores(scores).withColumn(OUTLIER_FLAG, is_outlier.cast("bigint"))


def threshold_table(scores: DataFrame, contaminations: Sequence[float]) -> DataFrame:
    """Compute the exact threshold and outlier count for each contamination value."""
    scores = finite_scores(scores)
    thresholds = exact_quantiles(
        scores, RAW_SCORE, [inlier_fraction(c) for c in contaminations]
    )
    return _count_outliers(scores, contaminations, thresholds)


def approximate_threshold_table(
    scores: DataFrame, contaminations: Sequence[float]
) -> DataFrame:
    """Estimate thresholds from a one-pass sketch, with the exact count of scores above each."""
    scores = finite_scores(scores)
    probabilities = [float(inlier_fraction(c)) for c in contaminations]
    estimates = _estimate_quantiles(scores, probabilities)
    return _count_outliers(
        scores, contaminations, [Quantile(value, value) for value in estimates]
    )


def _exceeds(threshold: Quantile | None) -> Column:
    """Return a predicate for raw scores above ``threshold``.

    Comparing to the quantile's lower neighbor keeps interpolation rounding errors out of the flags.
    """
    return col(RAW_SCORE) > (threshold.lower if threshold else math.inf)


def _count_outliers(
    scores: DataFrame, contaminations: Sequence[float], thresholds: Sequence[Quantile]
) -> DataFrame:
    row_exprs = [
        [
            lit(str(contamination)).alias("setting"),
            count("*").alias("n_rows"),
            lit(threshold and threshold.value).cast("double").alias("threshold"),
            count_if(_exceeds(threshold)).alias("outliers"),
        ]
        for contamination, threshold in zip_longest(contaminations, thresholds)
    ]
    return aggregate_rows(scores, row_exprs)

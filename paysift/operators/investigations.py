"""Threshold selection and score calibration based on past analyst reviews."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from paysift.functions.numbers import ratio_or_zero
from paysift.functions.parsing import standardize_code
from paysift.operators.dashboard import risk_band
from paysift.operators.distribution import BUCKET, Buckets, cumulative_counts_desc
from paysift.operators.isotonic_kernel import pool_violators
from paysift.operators.joins import join_skewed
from paysift.operators.risk import finite_scores, with_risk
from paysift.schema import RAW_SCORE
from paysift.sources.scratch import checkpoint

CONFIRMED, DISMISSED = "CONFIRMED", "DISMISSED"

_PARTS_PER_MERGE = 256


def filter_decided_reviews(reviews: DataFrame) -> DataFrame:
    """Standardize ``outcome`` and keep only confirmed or dismissed reviews."""
    standardized = reviews.withColumn("outcome", standardize_code("outcome"))
    return standardized.filter(col("outcome").isin(CONFIRMED, DISMISSED))


def get_latest_decisions(reviews: DataFrame) -> DataFrame:
    """Return the latest decision for each decided transaction as an ``is_confirmed`` flag."""
    latest_review = F.max(struct("reviewed_at", "review_id", "outcome"))
    return (
        filter_decided_reviews(reviews)
        .groupBy("transaction_id")
        .agg((latest_review["outcome"] == CONFIRMED).alias("is_confirmed"))
    )


def yield_by_risk_band(scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute scored, decided and confirmed counts and the confirmation rate per risk band."""
    return (
        with_risk(scores)
        .join(get_latest_decisions(reviews), "transaction_id", "left")
        .groupBy(risk_band())
        .agg(
            count("*").alias("scored"),
            count("is_confirmed").alias("decided"),
            count_if("is_confirmed").alias("confirmed"),
        )
        .withColumn("confirmed_share", try_divide("confirmed", "decided"))
    )


def thresholds_for_recall(
    scores: DataFrame, reviews: DataFrame, target_recall_pcts: Sequence[int]
) -> DataFrame:
    """Find the highest threshold that meets each recall target.

    Each row also reports the precision, false positive rate and alert count at that threshold.
    """
    with_decisions = finite_scores(scores).join(
        get_latest_decisions(reviews), "transaction_id", "left"
    )
    is_confirmed = col("is_confirmed")
    conditions = {
        "alerts": lit(True),
        "confirmed": is_confirmed,
        "dismissed": ~is_confirmed,
    }

    true_positives = col("confirmed")
    true_positives_above = col("confirmed") - col("confirmed_here")
    scaled_target = col("target_recall_pct") * col("all_confirmed")
    return (
        cumulative_counts_desc(with_decisions, RAW_SCORE, conditions)
        .filter("confirmed_here > 0")
        .withColumn("target_recall_pct", explode(lit(list(target_recall_pcts))))
        .filter(
            (100 * true_positives_above < scaled_target)
            & (scaled_target <= 100 * true_positives)
        )
        .select(
            "target_recall_pct",
            col(RAW_SCORE).alias("threshold"),
            "confirmed",
            "dismissed",
            ratio_or_zero(true_positives, true_positives + col("dismissed")).alias(
                "precision"
            ),
            ratio_or_zero("dismissed", "all_dismissed").alias("false_positive_rate"),
            "alerts",
        )
    )


def with_confirm_probability(scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add a confirmation probability, calibrated by isotonic regression on the decided cases.

    The fit is a step function of the raw score. Each step is exploded to one row per score bucket
    it spans, which turns the range lookup into an equi-join.
    """
    scores = finite_scores(scores)
    case_counts = checkpoint(
        scores.join(get_latest_decisions(reviews), "transaction_id")
        .groupBy(col(RAW_SCORE).alias("score"))
        .agg(count("*").alias("cases"), count_if("is_confirmed").alias("confirmed"))
    )
    buckets = Buckets.balanced(case_counts, "score")
    steps = checkpoint(
        _fit_isotonic_steps(case_counts, buckets)
        .transform(buckets.assign, "step_from", "first_bucket")
        .transform(buckets.assign, "step_to", "last_bucket")
        .withColumn(BUCKET, explode(sequence("first_bucket", "last_bucket")))
    )
    if steps.isEmpty():
        return scores.withColumn("confirm_probability", lit(None).cast("double"))
    score = col(RAW_SCORE)
    return (
        join_skewed(buckets.assign(scores, RAW_SCORE), steps, [BUCKET])
        .filter((col("step_from") <= score) & (score < col("step_to")))
        .select(*scores.columns, "confirm_probability")
    )


def _fit_isotonic_steps(case_counts: DataFrame, buckets: Buckets) -> DataFrame:
    """Pool adjacent violators within each bucket, then merge adjacent buckets hierarchically.

    The fit does not depend on the pooling order. Pooled blocks have distinct confirmation rates,
    so ``n`` cases produce at most about ``n ** (2 / 3)`` blocks, and usually a few hundred.
    """
    blocks = buckets.assign(case_counts, "score", "part")
    schema = blocks.schema.toNullable()
    num_parts = len(buckets)
    blocks = blocks.groupBy("part").applyInArrow(pool_violators, schema)
    while num_parts > 1:
        regrouped = blocks.withColumn(
            "part", floor(col("part") / _PARTS_PER_MERGE).cast("int")
        )
        blocks = regrouped.groupBy("part").applyInArrow(pool_violators, schema)
        num_parts = math.ceil(num_parts / _PARTS_PER_MERGE)

    score_window = Window.partitionBy("part").orderBy("score")
    is_first_step = row_number().over(score_window) == 1
    return blocks.select(
        when(is_first_step, -math.inf).otherwise(col("score")).alias("step_from"),
        lead("score", default=math.inf).over(score_window).alias("step_to"),
        (col("confirmed") / col("cases")).alias("confirm_probability"),
    )

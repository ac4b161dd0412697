"""Queries that evaluate the stored scores against the anomaly labels."""

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import evaluation
from paysift.operators.queue import join_scores
from paysift.operators.risk import finite_scores, with_outlier_flag
from paysift.queries.cleaning import SILVER_REFRESH_SQL
from paysift.queries.inputs import Inputs
from paysift.queries.risk import FLAG_BY_CONTAMINATION_SQL
from paysift.schema import LABEL, RAW_SCORE

SEGMENTS = ("country", "transaction_type")

_OUTCOMES_SQL = f"""
SELECT *, generated_scenario IS DISTINCT FROM 'NORMAL' AS anomaly, model_outlier_flag = 1 AS alert
FROM ({SILVER_REFRESH_SQL}) JOIN ({FLAG_BY_CONTAMINATION_SQL}) USING (transaction_id)"""

_OUTCOMES_BY_SETTING_SQL = f"""
SELECT * REPLACE (if(setting = 'auto', anomaly_score_raw > 0.5, alert) AS alert)
FROM unnest(['0.03', 'auto']) AS settings(setting) LEFT JOIN ({_OUTCOMES_SQL}) ON true"""

_CONFUSION_AGGREGATES_SQL = """
    count(*) FILTER (anomaly AND alert) AS true_positive,
    count(*) FILTER (NOT anomaly AND alert) AS false_positive,
    count(*) FILTER (anomaly AND NOT alert) AS false_negative,
    count(*) FILTER (NOT anomaly AND NOT alert) AS true_negative,
    coalesce(avg(anomaly::INT) FILTER (alert), 0) AS precision,
    coalesce(avg(alert::INT) FILTER (anomaly), 0) AS recall"""


def _load_flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return join_scores(inputs.silver(), with_outlier_flag(inputs.scores()))


def _load_scored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return join_scores(inputs.silver(), finite_scores(inputs.scores()))


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted 0/1 labels per scored payment, to identify misclassifications.

    Any label other than NORMAL, including null, counts as an anomaly.
    """
    return evaluation.binarize_labels(
        _load_flagged_transactions(spark, data_dir)
    ).select("transaction_id", LABEL, RAW_SCORE, "actual_anomaly", "predicted_anomaly")


PREDICTION_OUTCOMES_SQL = f"""
SELECT transaction_id, generated_scenario, anomaly_score_raw, anomaly::INT AS actual_anomaly,
       alert::INT AS predicted_anomaly
FROM ({_OUTCOMES_SQL})"""


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of confusion matrix counts, precision and recall at 3% contamination."""
    return evaluation.compute_confusion_metrics(
        _load_flagged_transactions(spark, data_dir)
    )


CONFUSION_METRICS_SQL = f"SELECT {_CONFUSION_AGGREGATES_SQL} FROM ({_OUTCOMES_SQL})"


def compare_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare detection metrics and alert volume for the 3% and automatic thresholds."""
    return evaluation.compare_settings(_load_flagged_transactions(spark, data_dir))


COMPARE_THRESHOLDS_SQL = f"""
SELECT setting, count(*) FILTER (alert) AS alerts, {_CONFUSION_AGGREGATES_SQL}
FROM ({_OUTCOMES_BY_SETTING_SQL}) GROUP BY setting"""


def recall_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert rate for each label and threshold.

    This is the recall for an anomaly label and the false-positive rate for NORMAL.
    """
    return evaluation.alerts_by_label(_load_flagged_transactions(spark, data_dir))


RECALL_BY_SCENARIO_SQL = f"""
SELECT generated_scenario, setting, count(*) AS transactions, count(*) FILTER (alert) AS alerts,
       alerts / transactions AS alert_share
FROM ({_OUTCOMES_BY_SETTING_SQL}) WHERE alert IS NOT NULL GROUP BY generated_scenario, setting"""


def performance_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts, precision and recall per country and per payment type.

    Good overall metrics can hide a segment where the model performs poorly.
    """
    return evaluation.compute_confusion_by_segment(
        _load_flagged_transactions(spark, data_dir), SEGMENTS
    )


PERFORMANCE_BY_SEGMENT_SQL = f"WITH outcomes AS ({_OUTCOMES_SQL}) " + " UNION ALL ".join(
    f"SELECT '{name}' AS dimension, {name} AS segment, {_CONFUSION_AGGREGATES_SQL} FROM outcomes GROUP BY {name}"
    for name in SEGMENTS
)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert count, precision, recall and false-positive rate at each score threshold.

    Each distinct score is used without binning, so the curve covers every possible threshold.
    """
    return evaluation.threshold_curve(_load_scored_transactions(spark, data_dir))


PRECISION_RECALL_CURVE_SQL = f"""
SELECT DISTINCT dense_rank() OVER falling AS point_no, anomaly_score_raw AS threshold,
       count(*) OVER falling AS alerts, count(*) FILTER (anomaly) OVER falling AS true_positive,
       alerts - true_positive AS false_positive, true_positive / alerts AS precision,
       true_positive / greatest(count(*) FILTER (anomaly) OVER (), 1) AS recall,
       false_positive / greatest(count(*) FILTER (NOT anomaly) OVER (), 1) AS false_positive_rate
FROM ({_OUTCOMES_SQL}) WINDOW falling AS (ORDER BY anomaly_score_raw DESC)"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision, both threshold-independent metrics."""
    return evaluation.ranking_metrics(_load_scored_transactions(spark, data_dir))


RANKING_QUALITY_SQL = f"""
WITH ranked AS (
    SELECT anomaly, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
           avg(anomaly::INT) OVER (ORDER BY anomaly_score_raw DESC) AS precision_here
    FROM ({_OUTCOMES_SQL}) WINDOW rising AS (ORDER BY anomaly_score_raw))
SELECT count(*) FILTER (anomaly) AS anomalies, count(*) FILTER (NOT anomaly) AS normals,
       (avg(mean_rank) FILTER (anomaly) - (anomalies + 1) / 2) / nullif(normals, 0) AS roc_auc,
       avg(precision_here) FILTER (anomaly) AS average_precision
FROM ranked"""

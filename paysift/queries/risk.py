"""Queries that derive risk scores, outlier flags and thresholds from the stored raw scores."""

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import risk
from paysift.queries.inputs import Inputs
from paysift.schema import OUTLIER_FLAG

CONTAMINATIONS = (0.005, 0.01, 0.03, 0.05, 0.1)
TOP_SCORES = 20

PRIORITY_ORDER_SQL = (
    "ORDER BY ml_risk_score DESC, anomaly_score_raw DESC, transaction_id"
)

# SQL template. {scores} is the source of the raw scores.
RATED_SQL = """
WITH finite AS (SELECT * FROM {scores} WHERE isfinite(anomaly_score_raw)), cut AS (
    SELECT anomaly_score_raw FROM finite
    QUALIFY row_number() OVER (ORDER BY anomaly_score_raw) - 1 = 97 * (count(*) OVER () - 1) // 100)
SELECT transaction_id, anomaly_score_raw,
       round_even((rank() OVER rising + count(*) OVER rising) / 2 / count(*) OVER () * 100 * 100, 0)
           / 100 AS ml_risk_score,
       (anomaly_score_raw > (SELECT * FROM cut))::BIGINT AS model_outlier_flag
FROM finite WINDOW rising AS (ORDER BY anomaly_score_raw)"""

RATED_STORED_SCORES_SQL = RATED_SQL.format(scores="stored_scores")


def risk_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw score's exact percentile rank among all finite scores, to two decimals.

    A risk score of 99 means more anomalous than 99% of transactions; it is not a probability.
    Tied scores get their average rank.
    """
    return risk.with_risk(Inputs(spark, data_dir).scores()).drop(OUTLIER_FLAG)


RISK_PERCENTILE_SQL = (
    f"SELECT * EXCLUDE (model_outlier_flag) FROM ({RATED_STORED_SCORES_SQL})"
)


def risk_percentile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each percentile rank to within 0.15 points, without shuffling the scores."""
    return risk.with_approximate_risk(Inputs(spark, data_dir).scores())


def flag_by_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an outlier flag, set to 1 for scores strictly above the 97th percentile of all scores.

    Tied scores get the same flag, so ties at the threshold leave fewer than 3% flagged.
    """
    return risk.with_outlier_flag(Inputs(spark, data_dir).scores())


FLAG_BY_CONTAMINATION_SQL = (
    f"SELECT * EXCLUDE (ml_risk_score) FROM ({RATED_STORED_SCORES_SQL})"
)


def outlier_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact threshold and actual outlier count for each of five contamination rates."""
    return risk.threshold_table(Inputs(spark, data_dir).scores(), CONTAMINATIONS)


OUTLIER_THRESHOLDS_SQL = f"""
WITH ordered AS (
    SELECT count(*) AS n_rows, list(anomaly_score_raw ORDER BY anomaly_score_raw) AS scores
    FROM stored_scores WHERE isfinite(anomaly_score_raw)
), placed AS (
    SELECT *, (1 - setting::DECIMAL(4, 3)) * (n_rows - 1) AS place,
           scores[floor(place)::BIGINT + 1] AS low, scores[ceil(place)::BIGINT + 1] AS high
    FROM ordered, unnest({[str(c) for c in CONTAMINATIONS]}) AS settings(setting))
SELECT setting, n_rows, low + (place - floor(place)) * (high - low) AS threshold,
       coalesce(len([score FOR score IN scores IF score > low]), 0) AS outliers
FROM placed"""


def outlier_thresholds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``outlier_thresholds`` with a quantile sketch. Outlier counts remain exact."""
    return risk.approximate_threshold_table(
        Inputs(spark, data_dir).scores(), CONTAMINATIONS
    )


def top_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 scores with rank, risk score and outlier flag, breaking ties by ID."""
    return risk.top_k_with_risk(Inputs(spark, data_dir).scores(), TOP_SCORES)


TOP_RISK_SCORES_SQL = f"""
SELECT (row_number() OVER ({PRIORITY_ORDER_SQL}))::INT AS top_rank, * FROM ({RATED_STORED_SCORES_SQL})
QUALIFY top_rank <= {TOP_SCORES}"""

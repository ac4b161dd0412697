"""Queries that calibrate the stored scores against past investigation outcomes."""

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import investigations
from paysift.operators.backlog import review_backlog
from paysift.operators.queue import join_scores
from paysift.operators.risk import filter_outliers, with_outlier_flag
from paysift.queries.cleaning import SILVER_REFRESH_SQL
from paysift.queries.inputs import Inputs
from paysift.queries.queue import QUEUE_SQL
from paysift.queries.risk import RISK_PERCENTILE_SQL

RECALL_TARGETS = (50, 80, 90, 95)

_DECIDED_SCORES_SQL = f"""
WITH verdicts AS (
    SELECT transaction_id, upper(trim(outcome, ' ')) = 'CONFIRMED' AS is_confirmed
    FROM review_outcomes WHERE upper(trim(outcome, ' ')) IN ('CONFIRMED', 'DISMISSED')
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY reviewed_at DESC, review_id DESC) = 1)
SELECT * FROM ({RISK_PERCENTILE_SQL}) LEFT JOIN verdicts USING (transaction_id)"""


def _load_scores_and_reviews(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs.scores(), inputs.table("review_outcomes")


def review_yield_by_risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored, decided and confirmed transactions in each one-point risk band.

    Uses the latest analyst decision per transaction. The band where confirmations drop off shows
    where reviews are no longer worthwhile.
    """
    return investigations.yield_by_risk_band(*_load_scores_and_reviews(spark, data_dir))


REVIEW_YIELD_BY_RISK_BAND_SQL = f"""
SELECT least(floor(ml_risk_score), 99)::INT AS risk_band, count(*) AS scored,
       count(is_confirmed) AS decided, count(*) FILTER (is_confirmed) AS confirmed,
       avg(is_confirmed::INT) AS confirmed_share
FROM ({_DECIDED_SCORES_SQL}) GROUP BY ALL"""


def threshold_from_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest thresholds that reach 50, 80, 90 and 95% recall on confirmed cases.

    Each row includes the precision and false-positive rate on decided cases, and the alert count
    across all scores.
    """
    scores_df, reviews_df = _load_scores_and_reviews(spark, data_dir)
    return investigations.thresholds_for_recall(scores_df, reviews_df, RECALL_TARGETS)


THRESHOLD_FROM_REVIEWS_SQL = f"""
WITH scores AS ({_DECIDED_SCORES_SQL}), hits AS (
    SELECT anomaly_score_raw, count(*) OVER (ORDER BY anomaly_score_raw DESC) AS found,
           count(*) OVER () AS total
    FROM scores WHERE is_confirmed
), cuts AS (
    SELECT target_recall_pct, max(anomaly_score_raw) AS threshold
    FROM unnest({list(RECALL_TARGETS)}) AS targets(target_recall_pct)
    JOIN hits ON 100 * found >= target_recall_pct * total GROUP BY ALL)
SELECT target_recall_pct, threshold, count(*) FILTER (is_confirmed) AS confirmed,
       count(*) FILTER (NOT is_confirmed) AS dismissed, avg(is_confirmed::INT) AS precision,
       dismissed / (SELECT greatest(count(*), 1) FROM scores WHERE NOT is_confirmed)
           AS false_positive_rate,
       count(*) AS alerts
FROM cuts JOIN scores ON anomaly_score_raw >= threshold GROUP BY target_recall_pct, threshold"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each score's confirmation probability by isotonic regression on decided cases.

    The risk score only ranks transactions; this estimates how likely a review is to confirm one.
    """
    return investigations.with_confirm_probability(
        *_load_scores_and_reviews(spark, data_dir)
    )


SCORE_CALIBRATION_SQL = f"""
WITH scores AS ({_DECIDED_SCORES_SQL}), points AS (
    SELECT anomaly_score_raw AS score, count(*) AS cases, count(*) FILTER (is_confirmed) AS hits,
           sum(cases) OVER (ORDER BY score) AS cases_so_far,
           sum(hits) OVER (ORDER BY score) AS hits_so_far
    FROM scores WHERE is_confirmed IS NOT NULL GROUP BY score
), fit AS (
    SELECT low.score, max(min((high.hits_so_far - low.hits_so_far + low.hits)
                              / (high.cases_so_far - low.cases_so_far + low.cases)))
                      OVER (ORDER BY low.score) AS fitted
    FROM points low JOIN points high ON high.score >= low.score GROUP BY low.score)
SELECT transaction_id, anomaly_score_raw,
       coalesce(fitted, (SELECT min(fitted) FROM fit)) AS confirm_probability
FROM scores ASOF LEFT JOIN fit ON anomaly_score_raw >= score"""


def alert_review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of opened, closed and pending alerts, with wait times for closed ones.

    A steadily growing backlog means the threshold raises more alerts than the team can review.
    """
    inputs = Inputs(spark, data_dir)
    alerts_df = join_scores(
        inputs.silver(), filter_outliers(with_outlier_flag(inputs.scores()))
    )
    return review_backlog(alerts_df, inputs.table("review_outcomes"))


ALERT_REVIEW_BACKLOG_SQL = f"""
WITH lives AS (
    SELECT ingested_at AS opened_at, (
               SELECT min(greatest(reviewed_at, ingested_at)) FROM review_outcomes review
               WHERE review.transaction_id = silver.transaction_id
                 AND upper(trim(outcome, ' ')) IN ('CONFIRMED', 'DISMISSED')) AS closed_at
    FROM ({SILVER_REFRESH_SQL}) silver SEMI JOIN ({QUEUE_SQL}) USING (transaction_id)
), dated AS MATERIALIZED (
    SELECT opened_at, (opened_at AT TIME ZONE 'UTC')::DATE AS opened_on,
           (closed_at AT TIME ZONE 'UTC')::DATE AS closed_on,
           (floor(epoch(closed_at)) - floor(epoch(opened_at)))::BIGINT AS wait
    FROM lives)
SELECT day AS activity_date, count(*) FILTER (opened_on = day) AS opened,
       count(*) FILTER (closed_on = day) AS closed,
       count(*) FILTER (coalesce(closed_on > day, true)) AS backlog,
       min(opened_at) FILTER (coalesce(closed_on > day, true)) AS oldest_open_at,
       (list(wait ORDER BY wait) FILTER (closed_on = day))[(closed + 1) // 2] median_wait_seconds,
       (list(wait ORDER BY wait) FILTER (closed_on = day))[(9 * closed + 9) // 10] p90_wait_seconds
FROM (SELECT opened_on AS day FROM dated UNION SELECT closed_on FROM dated)
JOIN dated ON opened_on <= day GROUP BY day"""

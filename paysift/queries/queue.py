"""Queries that build the analyst queue and related views from the stored scores."""

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import queue
from paysift.operators.audits import find_unmatched_ids
from paysift.operators.risk import (
    AUTO,
    outliers_with_risk,
    with_outlier_flag,
    with_risk,
)
from paysift.plans.layers import refresh_silver
from paysift.plans.publishing import publish_scores, republish_with_revisions
from paysift.queries.cleaning import SILVER_REFRESH_SQL
from paysift.queries.features import BEHAVIOR_FEATURES_REFRESH_SQL
from paysift.queries.inputs import Inputs
from paysift.queries.risk import PRIORITY_ORDER_SQL, RATED_SQL, RATED_STORED_SCORES_SQL
from paysift.schema import (
    FEATURES,
    IDENTITY_COLUMNS,
    LABEL,
    QUEUE_COLUMNS,
    QUEUE_RANK,
    RAW_SCORE,
    RISK_SCORE,
    SCORE_COLUMNS,
)
from paysift.sources.warehouse import Warehouse

DAILY_CAPACITY = 30
TOP_TRANSACTIONS = 30
CONTEXT_DEPTH = 5

LABELLED_SCORES_SQL = f"""
SELECT * FROM ({BEHAVIOR_FEATURES_REFRESH_SQL})
JOIN ({RATED_STORED_SCORES_SQL}) USING (transaction_id)"""

_REVISED_SCORES_SQL = """(
SELECT * FROM (SELECT *, NULL AS scored_at FROM stored_scores UNION ALL FROM score_revisions)
WHERE isfinite(anomaly_score_raw)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY scored_at DESC NULLS LAST, anomaly_score_raw DESC) = 1)"""

# SQL template for the gold table, excluding scored_at. {scores} is the source of the raw scores.
_QUEUE_SQL = f"""
SELECT (row_number() OVER ({PRIORITY_ORDER_SQL}))::INT AS {", ".join(QUEUE_COLUMNS[:-1])}
FROM ({BEHAVIOR_FEATURES_REFRESH_SQL}) JOIN ({RATED_SQL}) USING (transaction_id)
WHERE model_outlier_flag = 1"""

QUEUE_SQL = _QUEUE_SQL.format(scores="stored_scores")
REVISED_QUEUE_SQL = _QUEUE_SQL.format(scores=_REVISED_SCORES_SQL)


def scored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return details, features, scores and outlier flag for each transaction with a stored score.

    This is the queue's source before filtering, useful for inspecting transactions just below the
    threshold. The label is excluded.
    """
    inputs = Inputs(spark, data_dir)
    return inputs.scored_features(with_risk(inputs.scores())).drop(LABEL)


SCORED_TRANSACTIONS_SQL = (
    f"SELECT * EXCLUDE (generated_scenario) FROM ({LABELLED_SCORES_SQL})"
)


def top_risk_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 highest-risk transactions with labels and features, for model inspection."""
    inputs = Inputs(spark, data_dir)
    silver_df = refresh_silver(Warehouse.scratch(spark), inputs.bronze())
    top_df = queue.top_k_with_features(silver_df, inputs.scores(), TOP_TRANSACTIONS)
    return top_df.select("top_rank", "transaction_id", LABEL, *FEATURES, *SCORE_COLUMNS)


TOP_RISK_WITH_FEATURES_SQL = f"""
SELECT (row_number() OVER ({PRIORITY_ORDER_SQL}))::INT AS top_rank, transaction_id, generated_scenario,
       {", ".join((*FEATURES, *SCORE_COLUMNS))}
FROM ({LABELLED_SCORES_SQL}) QUALIFY top_rank <= {TOP_TRANSACTIONS}"""


def score_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs an inner join of scores and transactions would drop, with a reason for each.

    A transaction may be unscored, or a score may refer to a rejected or unknown ID. Any flagged
    score in this result is an alert that never reaches the analyst queue.
    """
    inputs = Inputs(spark, data_dir)
    bronze_df = inputs.table("bronze_transactions")
    scores_df = with_outlier_flag(inputs.scores())
    return find_unmatched_ids(bronze_df, inputs.silver(), scores_df)


SCORE_COVERAGE_AUDIT_SQL = f"""
WITH silver AS ({SILVER_REFRESH_SQL}), scores AS ({RATED_STORED_SCORES_SQL})
SELECT transaction_id, 'unscored' AS problem, customer_id, NULL::BIGINT AS model_outlier_flag
FROM silver ANTI JOIN scores USING (transaction_id)
UNION ALL
SELECT transaction_id,
       CASE WHEN transaction_id IN (SELECT transaction_id FROM bronze_transactions)
            THEN 'rejected' ELSE 'unknown' END,
       NULL, model_outlier_flag
FROM scores ANTI JOIN silver USING (transaction_id)"""


def analyst_queue_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the gold table with the flagged transactions and return it, highest risk first.

    Risk scores and the threshold are computed over all stored scores. The label is excluded to
    avoid biasing analysts.
    """
    return Inputs(spark, data_dir).published_queue().orderBy(QUEUE_RANK)


def queue_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the queue before and after applying score revisions, and return the diff.

    A revision shifts the threshold and all percentiles, so unrevised transactions can also enter
    or leave the queue.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse_with_scores()
    old_queue_df = publish_scores(
        warehouse, warehouse.features.read(), warehouse.scores.read()
    )
    new_queue_df = republish_with_revisions(warehouse, inputs.table("score_revisions"))
    return queue.diff_queues(old_queue_df, new_queue_df)


QUEUE_REPUBLISH_SQL = f"""
SELECT transaction_id,
       CASE WHEN was.transaction_id IS NULL THEN 'entered'
            WHEN now.transaction_id IS NULL THEN 'left'
            WHEN was.analyst_queue_rank = now.analyst_queue_rank THEN 'same'
            ELSE 'moved' END AS change_kind,
       was.analyst_queue_rank AS old_rank, now.analyst_queue_rank AS new_rank,
       was.ml_risk_score AS old_risk_score, now.ml_risk_score AS new_risk_score
FROM ({QUEUE_SQL}) was FULL JOIN ({REVISED_QUEUE_SQL}) now USING (transaction_id)"""


def auto_threshold_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ranked queue of all transactions with a raw score above 0.5, with no size limit.

    This catches more anomalies than the 3% queue, at several times the analyst workload.
    """
    inputs = Inputs(spark, data_dir)
    alerts_df = queue.join_scores(
        inputs.silver(), outliers_with_risk(inputs.scores(), AUTO)
    )
    return queue.rank_alerts(
        alerts_df.select(*IDENTITY_COLUMNS, "amount_eur", RISK_SCORE, RAW_SCORE)
    )


AUTO_THRESHOLD_QUEUE_SQL = f"""
SELECT (row_number() OVER ({PRIORITY_ORDER_SQL}))::INT AS analyst_queue_rank, transaction_id, customer_id,
       transaction_timestamp, amount_eur, ml_risk_score, anomaly_score_raw
FROM ({LABELLED_SCORES_SQL}) WHERE anomaly_score_raw > 0.5"""


def daily_capacity_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 highest-risk transactions per UTC day, whether or not they are flagged.

    The workload is set by team capacity rather than by a score threshold.
    """
    inputs = Inputs(spark, data_dir)
    scored_df = queue.join_scores(inputs.silver(), with_risk(inputs.scores()))
    return queue.daily_capacity_queue(scored_df, DAILY_CAPACITY).select(
        "transaction_date",
        "daily_rank",
        "transaction_id",
        "customer_id",
        *SCORE_COLUMNS,
    )


DAILY_CAPACITY_QUEUE_SQL = f"""
SELECT (transaction_timestamp AT TIME ZONE 'UTC')::DATE AS transaction_date,
       (row_number() OVER (PARTITION BY transaction_date {PRIORITY_ORDER_SQL}))::INT AS daily_rank,
       transaction_id, customer_id, anomaly_score_raw, ml_risk_score, model_outlier_flag
FROM ({LABELLED_SCORES_SQL}) QUALIFY daily_rank <= {DAILY_CAPACITY}"""


def _load_queue_and_silver(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    warehouse = inputs.warehouse_with_layers()
    publish_scores(warehouse, warehouse.features.read(), inputs.scores())
    return warehouse.queue.read(), warehouse.silver.read()


def customer_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerts per customer and rank customers by their highest-priority alert.

    Each row includes the customer's total transaction count for context: 10 alerts in 12
    transactions is very different from 10 in a million.
    """
    return queue.alerts_by_customer(*_load_queue_and_silver(Inputs(spark, data_dir)))


CUSTOMER_ALERT_SUMMARY_SQL = f"""
WITH activity AS (SELECT customer_id, count(*) AS total FROM ({SILVER_REFRESH_SQL}) GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY min(analyst_queue_rank)))::INT AS customer_rank, customer_id,
       count(*) AS alerts, min(total) AS transactions, sum(amount_eur) AS flagged_amount_eur,
       max(ml_risk_score) AS highest_risk_score, min(analyst_queue_rank) AS best_queue_rank,
       min(transaction_timestamp) AS first_alert_at, max(transaction_timestamp) AS last_alert_at
FROM ({QUEUE_SQL}) JOIN activity USING (customer_id) GROUP BY customer_id"""


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's alerts into ranked cases, splitting on gaps over 24 hours.

    A burst of transactions raises one alert per transaction, but should be reviewed as one case.
    """
    return queue.alerts_by_case(Inputs(spark, data_dir).published_queue())


ALERT_CASES_SQL = f"""
WITH marked AS (
    SELECT *, floor(epoch(transaction_timestamp)) AS second,
           coalesce(second - lag(second) OVER (PARTITION BY customer_id ORDER BY second) > 86400,
                    true) AS opens
    FROM ({QUEUE_SQL})
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY customer_id ORDER BY second) AS case_no
    FROM marked)
SELECT (row_number() OVER (ORDER BY min(analyst_queue_rank)))::INT AS case_rank, customer_id,
       count(*) AS alerts, sum(amount_eur) AS flagged_amount_eur,
       max(ml_risk_score) AS highest_risk_score, min(analyst_queue_rank) AS best_queue_rank,
       min(transaction_timestamp) AS first_alert_at, max(transaction_timestamp) AS last_alert_at
FROM numbered GROUP BY customer_id, case_no"""


def alert_history_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each alert, return up to five immediately preceding transactions by the same customer.

    These show analysts the customer's recent baseline and whether the alert is part of a series.
    """
    inputs = Inputs(spark, data_dir)
    return queue.preceding_transactions(
        *_load_queue_and_silver(inputs), CONTEXT_DEPTH, inputs.busy()
    )


ALERT_HISTORY_CONTEXT_SQL = f"""
WITH history AS (
    SELECT silver.*, analyst_queue_rank, row_number() OVER (
        PARTITION BY silver.customer_id ORDER BY silver.transaction_timestamp, transaction_id) place
    FROM ({SILVER_REFRESH_SQL}) silver LEFT JOIN ({QUEUE_SQL}) USING (transaction_id))
SELECT alert.transaction_id, alert.analyst_queue_rank, (alert.place - past.place)::INT steps_back,
       past.transaction_id AS previous_transaction_id,
       past.transaction_timestamp AS previous_timestamp, past.amount_eur AS previous_amount_eur,
       past.country AS previous_country, past.analyst_queue_rank IS NOT NULL AS previous_is_alert
FROM history alert JOIN history past USING (customer_id)
WHERE alert.analyst_queue_rank IS NOT NULL AND steps_back BETWEEN 1 AND {CONTEXT_DEPTH}"""


def daily_alert_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction and alert metrics per UTC day.

    Includes counts of transactions, scored transactions, alerts and flagged customers, plus the
    flagged amount and alert rate. All days share one threshold, so the rate shows workload peaks.
    """
    inputs = Inputs(spark, data_dir)
    return queue.daily_workload(inputs.silver(), with_outlier_flag(inputs.scores()))


DAILY_ALERT_RATE_SQL = f"""
SELECT (transaction_timestamp AT TIME ZONE 'UTC')::DATE AS transaction_date,
       count(*) AS transactions, count(anomaly_score_raw) AS scored,
       count(*) FILTER (model_outlier_flag = 1) AS alerts,
       count(DISTINCT customer_id) FILTER (model_outlier_flag = 1) AS flagged_customers,
       coalesce(sum(amount_eur) FILTER (model_outlier_flag = 1), 0) AS flagged_amount_eur,
       alerts / nullif(scored, 0) AS alert_rate
FROM ({SILVER_REFRESH_SQL}) LEFT JOIN ({RATED_STORED_SCORES_SQL}) USING (transaction_id)
GROUP BY transaction_date"""

"""The analyst alert queue and its supporting triage views."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    isnull,
    lag,
    lit,
    row_number,
    sequence,
    try_divide,
    unix_seconds,
    when,
)

from paysift.functions.numbers import sum_where
from paysift.functions.times import DAY, utc_date
from paysift.history import BusyCustomers, Position, with_measures
from paysift.operators.features import behavior_features, with_features
from paysift.operators.ordering import with_global_row_number
from paysift.operators.risk import (
    finite_scores,
    top_k_by_score,
    with_risk_from_min_score,
)
from paysift.schema import (
    ALERT_COLUMNS,
    FEATURE_COLUMNS,
    IDENTITY_COLUMNS,
    OUTLIER_FLAG,
    QUEUE_RANK,
    RAW_SCORE,
    RECORD_FIELDS,
    RISK_SCORE,
    SCORE_COLUMNS,
)
from paysift.sources.scratch import checkpoint


def _priority_order() -> list[Column]:
    """Return the queue sort order. Risk is monotonic in the raw score, so it needs no sort key."""
    return [desc(RAW_SCORE), asc("transaction_id")]


def join_scores(transactions: DataFrame, scores: DataFrame) -> DataFrame:
    """Join transactions to their scores. IDs are unique on both sides, so there is no skew."""
    return transactions.join(scores, "transaction_id")


def scored_features(
    silver: DataFrame,
    risk_scores: DataFrame,
    busy_customers: BusyCustomers | None = None,
) -> DataFrame:
    """Compute features for scored transactions, still counting unscored rows as history.

    Use this instead of ``join_scores`` when the features are not materialized yet. Scores are
    joined first, while freshly cleaned rows are still partitioned by ID, to avoid another shuffle
    of the wide feature rows.
    """
    joined = silver.select(*RECORD_FIELDS).join(risk_scores, "transaction_id", "left")
    scored = with_features(joined, busy_customers).filter(col(RAW_SCORE).isNotNull())
    return scored.select(*FEATURE_COLUMNS, *SCORE_COLUMNS)


def top_k_with_features(silver: DataFrame, scores: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows of ``scored_features``, computing only their customers' features.

    ``silver`` is scanned several times, so pass a table.
    """
    scored = join_scores(
        silver.select("transaction_id", "customer_id"), finite_scores(scores)
    )
    top_rows = top_k_by_score(scored, k).collect()
    risk_scores = with_risk_from_min_score(
        scores, min((row[RAW_SCORE] for row in top_rows), default=0.0)
    )
    risk_scores = risk_scores.filter(
        col("transaction_id").isin([row.transaction_id for row in top_rows])
    )
    histories = silver.filter(
        col("customer_id").isin([row.customer_id for row in top_rows])
    )
    return top_k_by_score(
        join_scores(behavior_features(histories), broadcast(risk_scores)), k
    )


def rank_alerts(alerts: DataFrame) -> DataFrame:
    """Prepend the queue rank column: 1 for the most anomalous alert, with no gaps or ties."""
    return _with_rank(alerts, QUEUE_RANK, _priority_order())


def _with_rank(df: DataFrame, rank_col: str, order_by: list[Column]) -> DataFrame:
    return with_global_row_number(checkpoint(df), rank_col, order_by).select(
        col(rank_col).cast("int"), *df.columns
    )


def build_analyst_queue(
    alerts: DataFrame, scored_at: datetime | None = None
) -> DataFrame:
    """Build the gold queue from flagged feature rows: ranked, unlabeled, with one ``scored_at``."""
    timestamp = lit(scored_at or datetime.now(UTC))
    return rank_alerts(alerts.select(*ALERT_COLUMNS)).withColumn("scored_at", timestamp)


def daily_capacity_queue(scored: DataFrame, capacity: int) -> DataFrame:
    """Return the ``capacity`` most anomalous transactions for each day.

    Spark applies the daily limit within each input partition before the shuffle. For a capacity
    above 1000, raise ``spark.sql.optimizer.windowGroupLimitThreshold`` to keep this optimization.
    """
    day_window = Window.partitionBy("transaction_date").orderBy(*_priority_order())
    return (
        scored.withColumn("transaction_date", utc_date("transaction_timestamp"))
        .withColumn("daily_rank", row_number().over(day_window))
        .filter(col("daily_rank") <= capacity)
    )


def diff_queues(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two queues, classifying each alert as entered, left, moved or same."""

    def select_prefixed_ranks(queue: DataFrame, prefix: str) -> DataFrame:
        ranks = queue.select("transaction_id", QUEUE_RANK, RISK_SCORE)
        return ranks.toDF("transaction_id", f"{prefix}_rank", f"{prefix}_risk_score")

    change_kind = (
        when(isnull("old_rank"), "entered")
        .when(isnull("new_rank"), "left")
        .when(col("old_rank") != col("new_rank"), "moved")
        .otherwise("same")
    )
    joined = select_prefixed_ranks(old, "old").join(
        select_prefixed_ranks(new, "new"), "transaction_id", "full"
    )
    return joined.withColumn("change_kind", change_kind).select(
        "transaction_id",
        "change_kind",
        "old_rank",
        "new_rank",
        "old_risk_score",
        "new_risk_score",
    )


def _alert_aggregates() -> dict[str, Column]:
    return {
        "flagged_amount_eur": F.sum("amount_eur"),
        "highest_risk_score": F.max(RISK_SCORE),
        "best_queue_rank": F.min(QUEUE_RANK),
        "first_alert_at": F.min("transaction_timestamp"),
        "last_alert_at": F.max("transaction_timestamp"),
    }


def _summarize_alerts(queue: DataFrame, *group_cols: Column | str) -> DataFrame:
    agg_exprs = (expr.alias(name) for name, expr in _alert_aggregates().items())
    return queue.groupBy(*group_cols).agg(count("*").alias("alerts"), *agg_exprs)


def alerts_by_customer(queue: DataFrame, silver: DataFrame) -> DataFrame:
    """Aggregate alerts per customer and rank customers by their highest-priority alert."""
    transaction_counts = silver.groupBy("customer_id").agg(
        count("*").alias("transactions")
    )
    customers = _summarize_alerts(queue, "customer_id").join(
        transaction_counts, "customer_id"
    )
    summary = customers.select(
        "customer_id", "alerts", "transactions", *_alert_aggregates()
    )
    return _with_rank(summary, "customer_rank", [asc("best_queue_rank")])


def alerts_by_case(queue: DataFrame, max_gap_seconds: int = DAY) -> DataFrame:
    """Sessionize each customer's alerts and return one row per *case*.

    A gap longer than ``max_gap_seconds`` starts a new case. A time bucket of that length cannot
    contain such a gap, so alerts are pre-aggregated per bucket. The window that detects gaps then
    processes one row per bucket, regardless of the customer's alert volume.
    """
    time_bucket = floor(unix_seconds("transaction_timestamp") / max_gap_seconds).alias(
        "_stretch"
    )
    customer_window = Window.partitionBy("customer_id").orderBy("_stretch")
    gap = unix_seconds("first_alert_at") - unix_seconds(
        lag("last_alert_at").over(customer_window)
    )
    cases = (
        _summarize_alerts(queue, "customer_id", time_bucket)
        .withColumn("_after_gap", gap > max_gap_seconds)
        .withColumn("_case_no", count_if("_after_gap").over(customer_window))
        .groupBy("customer_id", "_case_no")
        .agg(
            F.sum("alerts").alias("alerts"),
            F.sum("flagged_amount_eur").alias("flagged_amount_eur"),
            F.max("highest_risk_score").alias("highest_risk_score"),
            F.min("best_queue_rank").alias("best_queue_rank"),
            F.min("first_alert_at").alias("first_alert_at"),
            F.max("last_alert_at").alias("last_alert_at"),
        )
    )
    return _with_rank(cases.drop("_case_no"), "case_rank", [asc("best_queue_rank")])


def preceding_transactions(
    queue: DataFrame,
    silver: DataFrame,
    lookback_rows: int,
    busy_customers: BusyCustomers | None = None,
) -> DataFrame:
    """Join each alert to the customer's ``lookback_rows`` immediately preceding transactions.

    The join key (customer, position) is unique per transaction, so high-volume customers do not
    skew the join.
    """
    joined = silver.select(*IDENTITY_COLUMNS, "amount_eur", "country").join(
        queue.select("transaction_id", QUEUE_RANK), "transaction_id", "left"
    )
    history = checkpoint(
        with_measures(joined, [Position("position")], busy_customers).drop(
            "all_position"
        )
    )
    join_keys = ["customer_id", "position"]
    is_alert = col(QUEUE_RANK).isNotNull()
    lookback_positions = (
        history.filter(is_alert)
        .withColumn("steps_back", explode(sequence(lit(1), lit(lookback_rows))))
        .withColumn("position", col("position") - col("steps_back"))
        .select(*join_keys, "transaction_id", QUEUE_RANK, "steps_back")
    )
    previous = history.select(
        *join_keys,
        col("transaction_id").alias("previous_transaction_id"),
        col("transaction_timestamp").alias("previous_timestamp"),
        col("amount_eur").alias("previous_amount_eur"),
        col("country").alias("previous_country"),
        is_alert.alias("previous_is_alert"),
    )
    return lookback_positions.join(previous, join_keys).drop(*join_keys)


def daily_workload(silver: DataFrame, flagged_scores: DataFrame) -> DataFrame:
    """Summarize transaction, scoring and alert volumes per UTC day."""
    is_alert = col(OUTLIER_FLAG) == 1
    return (
        silver.join(flagged_scores, "transaction_id", "left")
        .groupBy(utc_date("transaction_timestamp").alias("transaction_date"))
        .agg(
            count("*").alias("transactions"),
            count(OUTLIER_FLAG).alias("scored"),
            count_if(is_alert).alias("alerts"),
            count_distinct(when(is_alert, col("customer_id"))).alias(
                "flagged_customers"
            ),
            sum_where(is_alert, col("amount_eur")).alias("flagged_amount_eur"),
        )
        .withColumn("alert_rate", try_divide("alerts", "scored"))
    )

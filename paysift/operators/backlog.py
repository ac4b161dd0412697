"""Backlog size and wait time metrics for analyst review of alerts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    floor,
    greatest,
    unix_seconds,
    when,
)

from paysift.functions.times import DAY, utc_date
from paysift.operators.investigations import filter_decided_reviews
from paysift.operators.ordering import RANGE_ID, with_running_totals
from paysift.sources.scratch import checkpoint


def review_backlog(alerts_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    """Return opened, closed and backlog counts, and closed alerts' wait times, per active UTC day.

    An alert opens at ``ingested_at`` and closes at its first review decision, clamped to no earlier
    than its open time. The final unpartitioned windows process only one row per day.
    """
    decisions_df = (
        filter_decided_reviews(reviews_df)
        .groupBy("transaction_id")
        .agg(F.min("reviewed_at").alias("first"))
    )
    closed_at = when(col("first").isNotNull(), greatest("first", "ingested_at"))
    lifecycle_df = checkpoint(
        alerts_df.join(decisions_df, "transaction_id", "left").select(
            col("ingested_at").alias("opened_at"),
            utc_date(closed_at).alias("closed_on"),
            (unix_seconds(closed_at) - unix_seconds("ingested_at")).alias("wait"),
        )
    )
    opened_df = lifecycle_df.groupBy(utc_date("opened_at").alias("day")).agg(
        count("*").alias("opened")
    )
    # Alerts that are still open are grouped under a null day, which sorts last.
    closed_df = lifecycle_df.groupBy(col("closed_on").alias("day")).agg(
        count("*").alias("closed"), F.min("opened_at").alias("oldest")
    )
    daily_df = opened_df.join(closed_df, "day", "full").join(
        _daily_wait_percentiles(lifecycle_df), "day", "left"
    )

    day_window = Window.orderBy(asc_nulls_last("day"))
    backlog = F.sum(col("opened") - col("closed")).over(day_window)
    oldest_open_at = F.min("oldest").over(
        day_window.rowsBetween(1, Window.unboundedFollowing)
    )
    return (
        daily_df.fillna({"opened": 0, "closed": 0})
        .select(
            col("day").alias("activity_date"),
            "opened",
            "closed",
            backlog.alias("backlog"),
            when(backlog > 0, oldest_open_at).alias("oldest_open_at"),
            "median_wait_seconds",
            "p90_wait_seconds",
        )
        .filter("activity_date IS NOT NULL")
    )


def _daily_wait_percentiles(lifecycle_df: DataFrame) -> DataFrame:
    """Compute exact percentiles from a cumulative count over each day's distinct wait times."""
    wait_counts_df = (
        lifecycle_df.filter("wait IS NOT NULL").groupBy("closed_on", "wait").count()
    )
    binned_df = wait_counts_df.withColumn(RANGE_ID, floor(col("wait") / DAY))
    cumulative_df = with_running_totals(
        binned_df, {"up_to": col("count")}, ["wait"], ["closed_on"]
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(100 * col("up_to") >= percent * col("all_up_to"), col("wait"))
        )

    return cumulative_df.groupBy(col("closed_on").alias("day")).agg(
        percentile(50).alias("median_wait_seconds"),
        percentile(90).alias("p90_wait_seconds"),
    )

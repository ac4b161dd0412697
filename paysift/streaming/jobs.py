"""Streaming jobs that incrementally update warehouse tables.

A watermark would drop late-arriving rows that monitoring must keep, and a customer's history is
too large for per-key state. State is therefore kept in the tables: each micro-batch runs as a
batch job that upserts its changes and is idempotent when Spark replays it after a restart.

Each job returns its started query, which processes the available data and then terminates. Given a
trigger ``interval`` such as ``"5 minutes"``, it keeps running instead. Run only one job that writes
to silver per warehouse.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from paysift.history.arrival import arrival_features
from paysift.model.forest import Forest
from paysift.operators.cleaning import clean_transactions
from paysift.operators.records import parse_bronze_records, with_status
from paysift.operators.risk import AUTO_THRESHOLD, CONTAMINATION, Contamination
from paysift.plans.layers import merge_into_features, merge_into_silver
from paysift.plans.publishing import republish_with_revisions
from paysift.schema import ARRIVAL_COLUMNS, RAW_SCORE
from paysift.sources.scratch import checkpoint
from paysift.sources.warehouse import Warehouse


def start_foreach_batch(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    interval: str | None = None,
    drop_superseded: bool = True,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, resuming from the ``stream_name`` checkpoint.

    With ``drop_superseded``, superseded partitions written by this run are deleted after each
    batch so that a long-running stream does not accumulate old versions.
    """

    def run_batch(batch_df: DataFrame, _: int) -> None:
        process_batch(batch_df)
        if drop_superseded:
            warehouse.drop_own_superseded()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(run_batch).trigger(**trigger)
    return writer.start(checkpointLocation=warehouse.progress_folder(stream_name))


def count_quality_statuses(
    warehouse: Warehouse, lines_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Count the lines of each landing file by data quality status.

    A file is read in exactly one batch, so its counts are final and need no streaming state.
    """
    group_cols = ["source_path", "source_file", "status"]

    def process_batch(batch_df: DataFrame) -> None:
        counts_df = batch_df.groupBy(group_cols).agg(count("*").alias("records"))
        warehouse.quality_counts.upsert(
            counts_df.withColumn("ingested_at", current_timestamp())
        )

    statuses_df = with_status(parse_bronze_records(lines_df)).select(group_cols)
    return start_foreach_batch(
        warehouse, "quality", statuses_df, process_batch, interval
    )


def maintain_silver(
    warehouse: Warehouse, bronze_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Merge streamed records into silver. Records may arrive out of order."""
    process_batch = partial(merge_into_silver, warehouse)
    return start_foreach_batch(warehouse, "silver", bronze_df, process_batch, interval)


def maintain_features(
    warehouse: Warehouse, bronze_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Update silver and features, recomputing the rows that follow a late-arriving record."""
    process_batch = partial(merge_into_features, warehouse)
    return start_foreach_batch(
        warehouse, "features", bronze_df, process_batch, interval
    )


def emit_arrival_features(
    warehouse: Warehouse, bronze_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each transaction's features as of its ingestion time. Rows are never updated.

    Batches must arrive in ``ingested_at`` order. The output table also serves as the history.
    """
    output_table = warehouse.arrival_features

    def process_batch(batch_df: DataFrame) -> None:
        cleaned_df = checkpoint(clean_transactions(batch_df).select(*ARRIVAL_COLUMNS))
        existing_df = output_table.matching(cleaned_df.select("transaction_id"))
        new_df = checkpoint(cleaned_df.join(existing_df, "transaction_id", "left_anti"))
        history_df = output_table.matching(new_df.select("customer_id").distinct())
        output_table.upsert(arrival_features(new_df, history_df))

    return start_foreach_batch(warehouse, "arrival", bronze_df, process_batch, interval)


def maintain_alerts(
    warehouse: Warehouse,
    bronze_df: DataFrame,
    forest: Forest,
    threshold: float = AUTO_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Update silver, and insert, rescore or delete alerts as features are added or updated."""

    def rescore(features_df: DataFrame) -> None:
        is_alert = col(RAW_SCORE) > threshold
        may_have_been_alert = ~col("is_inserted")
        changes_df = forest.transform(features_df).filter(
            is_alert | may_have_been_alert
        )
        warehouse.alerts.upsert(changes_df, delete_where=~is_alert)

    process_batch = partial(merge_into_silver, warehouse, use_features=rescore)
    return start_foreach_batch(warehouse, "alerts", bronze_df, process_batch, interval)


def maintain_queue(
    warehouse: Warehouse,
    revisions_df: DataFrame,
    contamination: Contamination = CONTAMINATION,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply streamed score revisions to the score table and publish the queue after each batch."""
    process_batch = partial(
        republish_with_revisions, warehouse, contamination=contamination
    )
    return start_foreach_batch(
        warehouse, "queue", revisions_df, process_batch, interval
    )

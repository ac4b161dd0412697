"""Run the streaming jobs on extracts replayed in waves, stopping and restarting between waves."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from paysift.model.forest import Forest
from paysift.operators.records import parse_bronze_records
from paysift.queries.cleaning import JUDGED_RECORDS_SQL, SILVER_REFRESH_SQL
from paysift.queries.features import BEHAVIOR_FEATURES_REFRESH_SQL
from paysift.queries.ingestion import LANDED_RECORDS_SQL, NUM_WAVES
from paysift.queries.inputs import DELIVERY_TIME, Inputs
from paysift.queries.model import SAVED_FOREST_SCORES_SQL
from paysift.queries.queue import REVISED_QUEUE_SQL
from paysift.schema import COUNT_FEATURES, FEATURES, QUEUE_RANK, RAW_SCORE, RISK_SCORE
from paysift.sources.landing import stream_lines
from paysift.sources.replay import append_in_waves, land_files_in_waves
from paysift.sources.scratch import new_scratch_path
from paysift.sources.warehouse import Warehouse
from paysift.streaming import jobs
from paysift.streaming.retraining import RetrainingScorer


def _replay_table(
    inputs: Inputs, table_name: str, time_column: str
) -> Iterator[DataFrame]:
    """Replay a table in waves, yielding a streaming DataFrame after each wave is written."""
    df = inputs.table(table_name)
    source_dir = new_scratch_path(inputs.spark, "feed")
    for _ in append_in_waves(df, time_column, source_dir, NUM_WAVES):
        yield inputs.spark.readStream.schema(df.schema).parquet(source_dir)


def _replay_bronze(inputs: Inputs) -> Iterator[DataFrame]:
    return _replay_table(inputs, "bronze_transactions", "ingested_at")


def _replay_landing_lines(inputs: Inputs) -> Iterator[DataFrame]:
    landing_dir = new_scratch_path(inputs.spark, "landing")
    for _ in land_files_in_waves(inputs.table("landing_lines"), landing_dir, NUM_WAVES):
        yield stream_lines(inputs.spark, landing_dir)


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each landing file's lines by status: valid, broken, or the rejection reason.

    Counts are persisted after every micro-batch, so a bad delivery is visible as soon as it lands.
    """
    warehouse = Warehouse.scratch(spark)
    for lines_df in _replay_landing_lines(Inputs(spark, data_dir)):
        jobs.count_quality_statuses(warehouse, lines_df).awaitTermination()
    by_file_and_status = warehouse.quality_counts.read().groupBy(
        "source_file", "status"
    )
    return by_file_and_status.agg(expr("sum(records) AS records"))


STREAM_QUALITY_COUNTS_SQL = f"""
SELECT source_file, if(is_broken, 'broken', coalesce(reject_reason, 'valid')) AS status,
       count(*) AS records
FROM ({JUDGED_RECORDS_SQL.format(bronze=f"({LANDED_RECORDS_SQL})")}) GROUP BY ALL"""


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each micro-batch of bronze records into silver and return the final table.

    There is no time limit on late data or deduplication, so the result matches ``silver_refresh``.
    """
    warehouse = Warehouse.scratch(spark)
    for bronze_df in _replay_bronze(Inputs(spark, data_dir)):
        jobs.maintain_silver(warehouse, bronze_df).awaitTermination()
    return warehouse.silver.read()


STREAM_SILVER_SQL = SILVER_REFRESH_SQL


def stream_behavior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the feature table from streamed bronze records and return its final state.

    Late transactions are placed in event-time order and the customer's later rows are recomputed.
    """
    warehouse = Warehouse.scratch(spark)
    for bronze_df in _replay_bronze(Inputs(spark, data_dir)):
        jobs.maintain_features(warehouse, bronze_df).awaitTermination()
    return warehouse.features.read()


STREAM_BEHAVIOR_FEATURES_SQL = BEHAVIOR_FEATURES_REFRESH_SQL


def stream_arrival_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's point-in-time velocity and country features as of ingestion.

    Unlike the feature table, these are never revised, so they reflect only the data available to
    a real-time check.
    """
    warehouse = Warehouse.scratch(spark)
    for bronze_df in _replay_bronze(Inputs(spark, data_dir)):
        jobs.emit_arrival_features(warehouse, bronze_df).awaitTermination()
    features_df = warehouse.arrival_features.read()
    return features_df.select(
        "transaction_id", "customer_id", "ingested_at", *COUNT_FEATURES
    )


STREAM_ARRIVAL_FEATURES_SQL = f"""
WITH silver AS (
    SELECT *, floor(epoch(transaction_timestamp)) AS second,
           row_number() OVER (ORDER BY transaction_timestamp, transaction_id) AS place
    FROM ({SILVER_REFRESH_SQL}))
SELECT own.transaction_id, own.customer_id, own.ingested_at,
       count(*) FILTER (own.second - known.second BETWEEN 0 AND 3600) AS transaction_count_1h,
       count(*) FILTER (own.second - known.second BETWEEN 0 AND 86400) AS transaction_count_24h,
       (bool_or(known.place < own.place) AND NOT bool_or(
           known.place < own.place AND known.country IS NOT DISTINCT FROM own.country))::INT
           AS is_new_country,
       (count(DISTINCT known.country) FILTER (own.second - known.second BETWEEN 0 AND 86400))::INT
           AS distinct_countries_24h
FROM silver own
JOIN silver known ON known.customer_id = own.customer_id AND known.ingested_at <= own.ingested_at
GROUP BY 1, 2, 3"""


def stream_forest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the alerts table of streamed transactions that the saved forest scores above 0.5.

    A late transaction can raise, rescore or retract alerts for subsequent transactions.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    forest = Forest.from_table(inputs.table("forest_trees"))
    for bronze_df in _replay_bronze(inputs):
        jobs.maintain_alerts(warehouse, bronze_df, forest).awaitTermination()
    return warehouse.alerts.read()


STREAM_FOREST_ALERTS_SQL = f"""
SELECT transaction_id, customer_id, transaction_timestamp, amount_eur, anomaly_score_raw
FROM ({SILVER_REFRESH_SQL}) JOIN ({SAVED_FOREST_SCORES_SQL}) USING (transaction_id)
WHERE anomaly_score_raw > 0.5"""


def stream_queue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the queue after each micro-batch of score revisions and return the final queue.

    The latest revision of each transaction's score is used, regardless of arrival order.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse_with_scores()
    for revisions_df in _replay_table(inputs, "score_revisions", "scored_at"):
        jobs.maintain_queue(warehouse, revisions_df).awaitTermination()
    queue_df = warehouse.queue.read()
    return queue_df.select(
        QUEUE_RANK, "transaction_id", "customer_id", RISK_SCORE, RAW_SCORE
    )


STREAM_QUEUE_REFRESH_SQL = f"""
SELECT analyst_queue_rank, transaction_id, customer_id, ml_risk_score, anomaly_score_raw
FROM ({REVISED_QUEUE_SQL})"""


def stream_model_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score landing files as they arrive while the model is retrained and hot-swapped.

    Returns one row per new transaction with its score, outlier flag, and the scoring model's
    ``threshold`` and ``training_rows``. A model never scores a transaction it was trained on.
    Retraining is asynchronous, so which model scores a row depends on how long training takes.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse_with_layers()
    with RetrainingScorer(warehouse) as scorer:
        for lines_df in _replay_landing_lines(inputs):
            scorer.start(
                parse_bronze_records(lines_df, DELIVERY_TIME)
            ).awaitTermination()
    return warehouse.delivery_scores.read().drop("transaction_timestamp", *FEATURES)

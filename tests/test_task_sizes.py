"""Tests that task sizes stay bounded as tables grow and that bucketed joins avoid shuffles."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from paysift.history import arrival
from paysift.operators import cleaning, features
from paysift.plans import layers, publishing
from paysift.queries.features import delivery_rollback, features_incremental_upsert
from paysift.queries.inputs import Inputs
from paysift.queries.profiling import layer_row_counts, missing_value_counts
from paysift.session import TASK_ROWS
from tests.support import get_physical_plan

MAX_ROWS_PER_TASK = 500


@pytest.fixture
def silver(spark, configure):
    configure(TASK_ROWS, MAX_ROWS_PER_TASK)
    return spark.range(20 * MAX_ROWS_PER_TASK).selectExpr(
        "string(id) AS transaction_id",
        "string(id) AS customer_id",
        "timestamp_seconds(id) AS transaction_timestamp",
        "timestamp_seconds(id) AS ingested_at",
        "1D AS amount_eur",
        "'EE' AS country",
    )


def to_bronze(silver):
    return silver.withColumn("transaction_timestamp", lit("2026-07-01"))


def get_max_task_row_count(df):
    task_df = df.select(
        spark_partition_id().alias("task"), F.hash("*").alias("content")
    )
    return max(
        row[1] for row in task_df.groupBy("task").agg(count("content")).collect()
    )


def test_category_novelty_task_size_is_bounded(silver):
    novelty_df = features.category_novelty(silver, {"country": ("is_new", "countries")})
    assert get_max_task_row_count(novelty_df) < 1.5 * MAX_ROWS_PER_TASK


def test_customer_baselines_task_size_is_bounded(silver):
    assert (
        get_max_task_row_count(features.customer_baselines(silver))
        < 1.5 * MAX_ROWS_PER_TASK
    )


def test_deduplication_task_size_is_bounded(spark, silver):
    with patch.object(Inputs, "bronze", return_value=to_bronze(silver)):
        assert (
            get_max_task_row_count(Inputs(spark, "").silver()) < 1.5 * MAX_ROWS_PER_TASK
        )


def test_skewed_id_is_partially_deduplicated_before_repartitioning(silver):
    duplicates_df = to_bronze(silver).withColumn("transaction_id", lit("7"))
    bronze = to_bronze(silver).union(duplicates_df)
    with patch.object(cleaning, "deduplicate", wraps=cleaning.deduplicate) as spy:
        cleaned_df = cleaning.clean_table(bronze)
    assert get_max_task_row_count(spy.call_args.args[0]) < 1.5 * MAX_ROWS_PER_TASK
    assert sorted(cleaned_df.collect()) == sorted(
        cleaning.clean_transactions(bronze).collect()
    )


def test_large_refresh_shuffles_and_sorts_once_before_write(warehouse, silver):
    with patch.object(warehouse.silver, "_stage", wraps=warehouse.silver._stage) as spy:
        layers.refresh_silver(warehouse, to_bronze(silver))
    plan = get_physical_plan(spy.call_args.args[0])
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert get_max_task_row_count(spy.call_args.args[0]) < 1.5 * MAX_ROWS_PER_TASK
    assert (
        warehouse.silver.matching(silver.select("transaction_id")).count()
        == silver.count()
    )


def test_missing_value_counts_on_large_table_use_two_sorts(spark, silver):
    with patch.object(Inputs, "table", return_value=to_bronze(silver)):
        counts = missing_value_counts(spark, "")
    assert get_physical_plan(counts).count("Sort [") == 2
    currency_counts = counts.filter("column_name = 'currency'").select(
        "layer", "missing_rows"
    )
    assert dict(currency_counts.collect()) == {
        "bronze": 20 * MAX_ROWS_PER_TASK,
        "features": 20 * MAX_ROWS_PER_TASK,
    }


def test_arrival_features_task_size_is_bounded(silver):
    with patch.object(arrival, "_steps", wraps=arrival._steps) as spy:
        arrival.arrival_features(silver, silver.limit(0))
    assert get_max_task_row_count(spy.call_args.args[0]) < 1.5 * MAX_ROWS_PER_TASK


def test_republishing_uses_bucketed_feature_scan(spark, awkward_dir, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    inputs = Inputs(spark, awkward_dir)
    warehouse = inputs.warehouse_with_scores()
    revisions = inputs.table("score_revisions")
    with patch.object(publishing, "publish_alerts") as mock_publish:
        publishing.republish_with_revisions(warehouse, revisions)
    assert (
        get_physical_plan(mock_publish.call_args.args[1]).count("Bucketed: true") == 1
    )


def test_rollback_comparison_uses_bucketed_scans_for_both_tables(
    spark, awkward_dir, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert (
        get_physical_plan(delivery_rollback(spark, awkward_dir)).count("Bucketed: true")
        == 2
    )


def test_upsert_comparison_uses_bucketed_feature_scan(spark, awkward_dir, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    changes = features_incremental_upsert(spark, awkward_dir)
    assert get_physical_plan(changes).count("Bucketed: true") == 1


def test_layer_row_counts_use_bucketed_feature_scan(spark, awkward_dir, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert (
        get_physical_plan(layer_row_counts(spark, awkward_dir)).count("Bucketed: true")
        == 1
    )

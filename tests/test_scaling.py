"""Scalability tests for shuffle counts, scan pruning and data skew handling."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from paysift.operators import risk
from paysift.operators.cleaning import clean_transactions
from paysift.operators.dashboard import match_selections
from paysift.operators.features import behavior_features
from paysift.operators.investigations import with_confirm_probability
from paysift.operators.joins import broadcast_if_small, join_skewed, semi_join
from paysift.operators.queue import top_k_with_features, scored_features
from paysift.queries.inputs import Inputs
from paysift.queries.profiling import feature_preview
from paysift.schema import CODE_FIELDS
from paysift.session import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.support import column, get_physical_plan

ROWS = 30_000


@pytest.fixture
def inputs(spark, awkward_dir, configure):
    """Return the inputs with automatic broadcast joins disabled to simulate large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return Inputs(spark, awkward_dir)


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame where a third of rows share a customer, timestamp, amount and score."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", 16)
    return spark.range(ROWS).selectExpr(
        "string(id) AS transaction_id",
        "if(id % 3 = 0, 'hot', string(id % 1000)) AS customer_id",
        "timestamp_seconds(if(id % 3 = 0, 0, id)) AS transaction_timestamp",
        "if(id % 3 = 0, 5D, id) AS amount_eur",
        "if(id % 3 = 0, 0.4D, sin(id)) AS anomaly_score_raw",
        *(f"'X' AS {field}" for field in CODE_FIELDS),
    )


def get_shuffle_keys(df):
    return re.findall(r"Exchange (?:hashpartitioning\()?(\w+)", get_physical_plan(df))


def assert_plan_is_distributed(df):
    """Assert that no partition is skewed. Hash all columns to prevent column pruning."""
    task_df = df.select(
        spark_partition_id().alias("task"), F.hash("*").alias("content")
    )
    sizes = column(
        task_df.groupBy("task").agg(count("*").alias("n"), F.max("content")), "n"
    )
    assert sum(sizes) == ROWS and max(sizes) < ROWS / 5


def test_cleaning_parses_once_and_deduplicates_before_single_shuffle(inputs):
    silver = clean_transactions(inputs.table("bronze_transactions"))
    assert get_shuffle_keys(silver) == ["transaction_id"]
    assert re.search(r"WindowGroupLimit .* Partial", get_physical_plan(silver))
    assert get_physical_plan(silver).count("T00:00:00Z") == 1


def test_features_share_one_shuffle_without_sliding_window_frames(inputs):
    silver = clean_transactions(inputs.table("bronze_transactions"))
    features = behavior_features(silver, inputs.busy())
    assert get_shuffle_keys(features) == ["customer_id", "transaction_id"]
    assert "RangeFrame, -" not in get_physical_plan(features)
    assert "BatchEvalPython" not in get_physical_plan(features)


def test_score_join_does_not_reshuffle_transactions(inputs):
    silver = clean_transactions(inputs.table("bronze_transactions"))
    scored = scored_features(silver, risk.with_risk(inputs.scores()), inputs.busy())
    assert sorted(get_shuffle_keys(scored)) == [
        "_bucket",
        "customer_id",
        *["transaction_id"] * 2,
    ]


def test_outlier_flags_and_approximate_risk_do_not_shuffle(inputs):
    assert get_shuffle_keys(risk.with_outlier_flag(inputs.scores())) == []
    assert get_shuffle_keys(risk.with_approximate_risk(inputs.scores())) == []


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_match_selections_uses_equi_join(inputs, configure, limit, join):
    configure(BROADCAST_BYTES, limit)
    plan = get_physical_plan(
        match_selections(inputs.features(), inputs.table("dashboard_selections"))
    )
    assert join in plan and "Cartesian" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_broadcasts_only_below_size_threshold(spark, configure, limit, join):
    configure(BROADCAST_BYTES, limit)
    assert join in get_physical_plan(
        spark.range(10**9).join(broadcast_if_small(spark.range(50)), "id")
    )


def test_skewed_customer_is_distributed_across_tasks(skewed, configure):
    configure(HOT_KEY_ROWS, 4000)
    assert_plan_is_distributed(behavior_features(skewed))


def test_skewed_score_is_distributed_across_tasks(skewed):
    assert_plan_is_distributed(risk.with_risk(skewed))


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_skewed_join_key_is_distributed_across_tasks(skewed, configure, how):
    configure(HOT_KEY_ROWS, 4000)
    configure(BROADCAST_BYTES, 1000)
    left_df = skewed.repartition(16)
    right_df = skewed.groupBy("customer_id").count()
    assert_plan_is_distributed(join_skewed(left_df, right_df, ["customer_id"], how))


def test_skewed_score_is_distributed_across_tasks_during_calibration(skewed, configure):
    configure(HOT_KEY_ROWS, 1000)
    configure(BROADCAST_BYTES, 1000)
    reviews = skewed.selectExpr(
        "transaction_id",
        "0L AS review_id",
        "transaction_timestamp AS reviewed_at",
        "if(anomaly_score_raw > cos(hash(transaction_id)), 'CONFIRMED', 'DISMISSED') AS outcome",
    )
    assert_plan_is_distributed(with_confirm_probability(skewed, reviews))


def test_semi_join_filters_scan_when_keys_exceed_broadcast_threshold(skewed, configure):
    configure(BROADCAST_BYTES, 0)
    keys_df = skewed.sparkSession.range(10).selectExpr("string(id) AS customer_id")
    with patch("paysift.operators.joins.join_skewed", wraps=join_skewed) as spy:
        assert semi_join(skewed, keys_df).count() == 200
    assert spy.call_args.args[0].count() == 200


def test_features_are_computed_only_for_customers_in_top_k(skewed):
    scores = skewed.select("transaction_id", "anomaly_score_raw")
    with patch(
        "paysift.operators.queue.behavior_features", wraps=behavior_features
    ) as spy:
        top_k_df = top_k_with_features(skewed.drop("anomaly_score_raw"), scores, 3)
    customer_ids = set(column(spy.call_args.args[0], "customer_id"))
    assert (
        customer_ids == set(column(top_k_df, "customer_id")) and len(customer_ids) == 3
    )


def test_preview_reads_stored_table_without_shuffle(spark, awkward_dir):
    preview = feature_preview(spark, awkward_dir)
    assert (
        "FileScan parquet" in get_physical_plan(preview)
        and get_shuffle_keys(preview) == []
    )

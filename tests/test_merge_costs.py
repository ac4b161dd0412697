"""Test that merges checkpoint each intermediate result once and minimize history data movement."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from paysift.model.fitting import fit_forest
from paysift.model.forest import ForestSettings
from paysift.plans import layers
from paysift.plans.modelling import score_delivery
from paysift.schema import FEATURES
from paysift.session import BROADCAST_BYTES, HOT_KEY_ROWS, TASK_ROWS
from tests import brute_force
from tests.support import (
    as_record,
    assert_same_rows,
    make_bronze_df,
    index_by_id,
    make_payment,
    get_physical_plan,
)

HISTORY = [
    make_payment(f"t{n:02d}", "hot" if n % 2 else f"c{n % 10}", 100 * n)
    for n in range(40)
]
DELIVERY = [
    make_payment(f"new {name}", name, 3850, load=1) for name in ("hot", "c0", "c2")
]


@pytest.fixture
def delivery(spark, warehouse):
    """Seed the warehouse with HISTORY and return a batch of new bronze records."""
    layers.refresh_silver(warehouse, make_bronze_df(spark, map(as_record, HISTORY)))
    layers.refresh_features(warehouse)
    return make_bronze_df(spark, map(as_record, DELIVERY))


@contextmanager
def checkpoints_with(frame, column):
    """Capture the DataFrames checkpointed within this context that contain the given column."""
    checkpoints = []
    original_checkpoint = type(frame).checkpoint

    def capture_checkpoint(df):
        checkpointed_df = original_checkpoint(df)
        if column in df.columns:
            checkpoints.append(checkpointed_df)
        return checkpointed_df

    with patch.object(type(frame), "checkpoint", capture_checkpoint):
        yield checkpoints


def test_batch_is_checkpointed_once_during_silver_merge(warehouse, delivery):
    with checkpoints_with(delivery, "source_file") as checkpoints:
        layers.merge_into_features(warehouse, delivery)
    assert len(checkpoints) == 1
    assert index_by_id(warehouse.silver.read()) == index_by_id(HISTORY + DELIVERY)


def test_updated_features_are_checkpointed_once_for_upsert_and_scoring(
    warehouse, delivery
):
    forest = fit_forest(warehouse.features.read(), ForestSettings(n_trees=2))
    with checkpoints_with(delivery, "is_new_country") as checkpoints:
        score_delivery(warehouse, delivery, forest)
    assert sum("currency" in df.columns for df in checkpoints) == 1
    assert (
        index_by_id(warehouse.delivery_scores.read()).keys()
        == index_by_id(DELIVERY).keys()
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_only_hot_key_histories_are_checkpointed(
    warehouse, delivery, configure, broadcast_bytes
):
    configure(HOT_KEY_ROWS, 10)
    configure(BROADCAST_BYTES, broadcast_bytes)
    with checkpoints_with(delivery, "is_inserted") as checkpoints:
        layers.merge_into_features(warehouse, delivery)
    assert {row.customer_id for df in checkpoints for row in df.collect()} == {"hot"}
    rows = HISTORY + DELIVERY
    features_df = warehouse.features.read()
    expected = [brute_force.features(row, rows) for row in rows]
    assert_same_rows(features_df.select("transaction_id", *FEATURES), expected)


def test_histories_are_sorted_once_regardless_of_changed_customer_count(
    warehouse, delivery, configure
):
    configure(BROADCAST_BYTES, 0)
    plans = []
    layers.merge_into_silver(
        warehouse, delivery, lambda df: plans.append(get_physical_plan(df))
    )
    assert plans[0].count("Sort [") == 1


def test_new_silver_rows_skip_redundant_bucket_repartition(warehouse, delivery):
    with patch.object(
        warehouse.silver, "_stage", wraps=warehouse.silver._stage
    ) as stage_spy:
        layers.merge_into_silver(warehouse, delivery)
    assert "REPARTITION" not in get_physical_plan(stage_spy.call_args.args[0])
    assert index_by_id(
        warehouse.silver.matching(delivery.select("transaction_id"))
    ) == index_by_id(DELIVERY)


@pytest.mark.parametrize("task_rows", [4, 20, 1000])
def test_skew_handling_never_splits_customer_history(
    warehouse, delivery, configure, task_rows
):
    configure(TASK_ROWS, task_rows)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 1)
    layers.merge_into_features(warehouse, delivery)
    rows = HISTORY + DELIVERY
    features_df = warehouse.features.read()
    expected = [brute_force.features(row, rows) for row in rows]
    assert_same_rows(features_df.select("transaction_id", *FEATURES), expected)

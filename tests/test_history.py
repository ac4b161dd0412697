"""Test customer history measures against reference implementations, with and without slicing."""

import random
import re
import statistics
from itertools import batched

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paysift.history import OutOfOrder, Position, find_busy_customers, with_measures
from paysift.history.arrival import arrival_features
from paysift.history.behavior_kernel import ordered_histories
from paysift.history.median_kernel import add_earlier_medians
from paysift.operators.features import (
    amount_deviation,
    behavior_features,
    sanitize_features,
)
from paysift.schema import COUNT_FEATURES, FEATURES
from paysift.session import BROADCAST_BYTES, HOT_KEY_ROWS
from tests import brute_force
from tests.extracts import make_edge_case_payments
from tests.support import (
    assert_same_rows,
    index_by_id,
    column,
    make_payment,
    get_physical_plan,
    make_silver_df,
)

PAYMENTS = make_edge_case_payments(600, seed=11)


@pytest.fixture(params=["whole", "sliced"])
def either_way(request, configure):
    """Run with and without hot-key slicing. The low threshold slices three of the six customers."""
    if request.param == "sliced":
        configure(HOT_KEY_ROWS, 50)


def test_features_at_window_boundaries(spark):
    # Maps (id, customer, seconds, amount, country) to the five hand-computed feature values.
    cases = {
        ("t01", "A", 0, 10, "EE"): (1, 1, 1, 0, 1),
        ("t02", "A", 1800, 20, "EE"): (1, 2, 2, 0, 1),
        ("t03", "A", 3600, 30, "FI"): (1, 3, 3, 1, 2),
        ("t04", "A", 3601, 40, "DE"): (2, 3, 4, 1, 3),
        ("t05", "A", 86400, 100, "EE"): (5, 1, 5, 0, 3),
        ("t06", "A", 90001, 15, "EE"): (0.5, 1, 3, 0, 2),
        ("t07", "B", 0.1, 50, "EE"): (1, 3, 3, 0, 2),
        ("t08", "B", 0.9, 60, "SE"): (1, 3, 3, 1, 2),
        ("t09", "B", 0.9, 70, "SE"): (1, 3, 3, 0, 2),
        ("t10", "B", 3600.95, 120, "EE"): (2, 4, 4, 0, 2),
        ("t11", "C", 0, 5, "EE"): (1, 1, 1, 0, 1),
        ("t12", "C", 200000, 5, None): (1, 1, 1, 1, 0),
        ("t13", "C", 200010, 5, None): (1, 2, 2, 0, 0),
    }
    features = index_by_id(
        behavior_features(
            make_silver_df(spark, [make_payment(*case) for case in cases])
        )
    )
    assert [tuple(row[name] for name in FEATURES) for row in features.values()] == [
        *cases.values()
    ]


def test_features_match_brute_force(spark, either_way):
    features_df = behavior_features(make_silver_df(spark, PAYMENTS)).select(
        "transaction_id", *FEATURES
    )
    assert_same_rows(
        features_df, [brute_force.features(row, PAYMENTS) for row in PAYMENTS]
    )


@pytest.mark.parametrize("batch_size", [1, 7, 250])
def test_features_use_single_sort_and_ignore_batch_boundaries(
    spark, configure, batch_size
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
    features_df = behavior_features(make_silver_df(spark, PAYMENTS)).select(
        "transaction_id", *FEATURES
    )
    assert get_physical_plan(features_df).count("Sort [") == 1
    assert_same_rows(
        features_df, [brute_force.features(row, PAYMENTS) for row in PAYMENTS]
    )


def test_histories_are_grouped_by_single_materialized_long_sort_key(spark):
    plan = get_physical_plan(behavior_features(make_silver_df(spark, PAYMENTS)))
    (sort_keys,) = re.findall(r"Sort \[(.*?)\]", plan)
    assert re.fullmatch(r"\w+#\d+L ASC NULLS FIRST", sort_keys)


@pytest.mark.parametrize("batch_size", [1, 4, 50])
def test_histories_in_same_group_are_separated_by_key_and_sorted(batch_size):
    ids = ["", "Z", "a", "\uffff", "\U00010000"]
    expected = [
        {"key": key, "time": time, "id": i}
        for key in "ab"
        for time in (-1, 2)
        for i in ids
    ]
    rows = [
        row | {"group": 7} for row in random.Random(1).sample(expected, len(expected))
    ]
    batches = (
        pa.RecordBatch.from_pylist(list(chunk)) for chunk in batched(rows, batch_size)
    )
    (ordered,) = ordered_histories(batches, "group", "key", ["time", "id"])
    assert ordered.to_pylist() in (expected, expected[10:] + expected[:10])


def test_position_and_out_of_order_measures_match_brute_force(spark, either_way):
    def compute_expected(row):
        history = [r for r in PAYMENTS if r["customer_id"] == row["customer_id"]]
        seen_times = [
            r["transaction_timestamp"]
            for r in history
            if r["ingested_at"] < row["ingested_at"]
        ]
        in_country = [r for r in history if r["country"] == row["country"]]
        by_amount = sorted(
            history, key=lambda r: (r["amount_eur"], r["transaction_id"])
        )
        return {
            "transaction_id": row["transaction_id"],
            "in_country": len(brute_force.get_preceding_rows(row, in_country)) + 1,
            "all_in_country": len(in_country),
            "by_amount": by_amount.index(row) + 1,
            "overtaken": any(
                time > row["transaction_timestamp"] for time in seen_times
            ),
        }

    measures = [
        Position("in_country", within=("country",)),
        Position("by_amount", order=("amount_eur", "transaction_id")),
        OutOfOrder("overtaken"),
    ]
    expected = [compute_expected(row) for row in PAYMENTS]
    measures_df = with_measures(make_silver_df(spark, PAYMENTS), measures)
    assert_same_rows(measures_df.select(*expected[0]), expected)


def test_sliced_medians_are_exact_across_amount_patterns(spark, configure):
    configure(HOT_KEY_ROWS, 100)
    configure(BROADCAST_BYTES, 0)
    rng, steps = random.Random(3), range(1, 2001)
    histories = {
        "rising": list(steps),
        "falling": list(reversed(steps)),
        "constant": [5 for _ in steps],
        "closing in": [step if step % 2 else 5000 - step for step in steps],
        "jumping": [rng.random() + 100 * (step // 300 % 2) for step in steps],
    }
    rows, expected = [], []
    for customer, amounts in histories.items():
        for n, amount in enumerate(amounts):
            rows.append(make_payment(f"{customer} {n:04d}", customer, n // 700, amount))
            median = statistics.median_low(amounts[:n]) if n else None
            expected.append((rows[-1]["transaction_id"], n, median))

    medians_df = amount_deviation(make_silver_df(spark, rows)).select(
        "transaction_id", "historical_transaction_count", "historical_median_amount"
    )
    assert sorted(medians_df.collect()) == sorted(expected)


def test_only_hot_key_histories_are_sliced(spark, configure):
    silver_df = make_silver_df(spark, PAYMENTS)
    assert not find_busy_customers(silver_df)
    configure(HOT_KEY_ROWS, 200)
    hot_keys = find_busy_customers(silver_df)
    assert hot_keys.slices > 1
    assert set(column(silver_df.filter(hot_keys.own_row()), "customer_id")) == {"hot"}


@settings(deadline=None, database=None)
@given(
    histories=st.lists(
        st.lists(st.integers(1, 9), min_size=1, max_size=40), max_size=4
    ),
    batch_size=st.integers(1, 9),
)
def test_running_median_ignores_batch_boundaries(histories, batch_size):
    rows = [
        {"key": key, "x": float(x)}
        for key, history in enumerate(histories)
        for x in history
    ]
    batches = (
        pa.RecordBatch.from_pylist(list(chunk)) for chunk in batched(rows, batch_size)
    )
    result = add_earlier_medians(batches, ["key"], "x", "n", "median")
    assert [
        (row["n"], row["median"]) for batch in result for row in batch.to_pylist()
    ] == [
        (n, statistics.median_low(history[:n]) if n else None)
        for history in histories
        for n in range(len(history))
    ]


def test_overflowing_ratio_is_sanitized_to_zero(spark):
    rows = [
        make_payment(f"t{n}", seconds=n, amount=x)
        for n, x in enumerate([1e-300] * 3 + [1e300])
    ]
    sanitized_df = sanitize_features(behavior_features(make_silver_df(spark, rows)))
    assert column(index_by_id(sanitized_df).values(), "amount_deviation_ratio") == [
        1.0,
        1.0,
        1.0,
        0.0,
    ]


def test_arrival_features_are_computed_as_of_ingestion_time(spark):
    first_ingested_at = min(column(PAYMENTS, "ingested_at"))
    existing_rows = [row for row in PAYMENTS if row["ingested_at"] == first_ingested_at]
    new_rows = [row for row in PAYMENTS if row["ingested_at"] > first_ingested_at]

    def compute_expected(row):
        visible_rows = [
            other for other in PAYMENTS if other["ingested_at"] <= row["ingested_at"]
        ]
        features = brute_force.features(row, visible_rows)
        return {name: features[name] for name in ("transaction_id", *COUNT_FEATURES)}

    features_df = arrival_features(
        make_silver_df(spark, new_rows), make_silver_df(spark, existing_rows)
    )
    assert_same_rows(
        features_df.select("transaction_id", *COUNT_FEATURES),
        map(compute_expected, new_rows),
    )

"""Tests for the dashboard, audit and queue views against hand-computed results."""

from datetime import date

import pytest

from paysift.functions.times import DAY
from paysift.operators import audits, dashboard
from paysift.operators.backlog import review_backlog
from paysift.operators.cleaning import clean_transactions
from paysift.operators.profiling import monthly_drift
from paysift.operators.queue import alerts_by_case
from paysift.schema import (
    IDENTITY_COLUMNS,
    OUTLIER_FLAG,
    QUEUE_RANK,
    RISK_SCORE,
    schema_ddl,
)
from paysift.sources.dataset import SCHEMAS
from tests.support import (
    as_record,
    at,
    make_bronze_df,
    make_df,
    make_payment,
    collect_rows,
)

DISPLAY_COLUMNS = (
    QUEUE_RANK,
    *IDENTITY_COLUMNS,
    RISK_SCORE,
    "amount_eur",
    *dashboard.FILTERS[1:],
)
ALERTS = [
    (1, "t1", "A", at(2 * DAY + 1), 100.0, 500.0, "FI", "CARD", 1),
    (2, "t2", "B", at(0), 99.0, 20.0, "FI", "CASH", 0),
    (3, "t3", "A", at(DAY), 98.0, 30.0, None, "CARD", 0),
    (4, "t4", "A", at(0), 97.0, 40.0, "EE", "CARD", 0),
]
FILTER_SELECTIONS = [
    (1, None, [], None, None),
    (2, ["FI", "FI", None], None, None, None),
    (3, None, ["CARD"], 0, ["A"]),
    (4, ["fi"], None, None, None),
]


@pytest.fixture
def queue(spark):
    return make_df(spark, ALERTS, schema_ddl(DISPLAY_COLUMNS))


@pytest.fixture
def selections(spark):
    return make_df(spark, FILTER_SELECTIONS, SCHEMAS["dashboard_selections"])


def collect_row_set(df):
    rows = [tuple(row.values()) for row in collect_rows(df)]
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_computes_summary_metrics_per_selection(queue, selections):
    assert collect_row_set(dashboard.selection_metrics(queue, selections)) == {
        (1, 4, 100.0, 98.5),
        (2, 2, 100.0, 99.5),
        (3, 2, 98.0, 97.5),
        (4, 0, None, None),
    }


def test_filtered_view_reranks_rows_and_preserves_queue_rank(queue, selections):
    views_df = dashboard.selection_views(queue, selections.filter("selection_id > 1"))
    ranks_df = views_df.select("selection_id", "view_rank", QUEUE_RANK)
    assert collect_row_set(ranks_df) == {(2, 1, 1), (2, 2, 2), (3, 1, 3), (3, 2, 4)}


def test_builds_all_tiles_for_selection(queue, selections):
    assert collect_row_set(
        dashboard.selection_tiles(queue, selections.filter("selection_id = 3"))
    ) == {
        (3, "total", None, 2, 98.0, 97.5, None, None),
        (3, "country", None, 1, 98.0, 98.0, None, None),
        (3, "country", "EE", 1, 97.0, 97.0, None, None),
        (3, "transaction_type", "CARD", 2, 98.0, 97.5, None, None),
        (3, "alert", "t3", 1, 98.0, 98.0, 3, 30.0),
        (3, "alert", "t4", 1, 97.0, 97.0, 4, 40.0),
    }


def test_groups_alerts_up_to_one_day_apart_into_same_case(queue):
    assert collect_row_set(alerts_by_case(queue)) == {
        (1, "A", 1, 500.0, 100.0, 1, at(2 * DAY + 1), at(2 * DAY + 1)),
        (2, "B", 1, 20.0, 99.0, 2, at(0), at(0)),
        (3, "A", 2, 70.0, 98.0, 3, at(0), at(DAY)),
    }


def test_backlog_closes_alerts_on_first_decision(spark):
    alert_rows = [("a", at(10)), ("b", at(20)), ("c", at(30)), ("d", at(2 * DAY))]
    review_rows = [
        (1, "a", at(15), "PENDING"),
        (2, "a", at(2 * DAY + 10), " confirmed "),
        (3, "a", at(9 * DAY), "DISMISSED"),
        (4, "b", at(25), "DISMISSED"),
        (5, "d", at(0), "CONFIRMED"),
    ]
    alerts_df = make_df(
        spark, alert_rows, schema_ddl(["transaction_id", "ingested_at"])
    )
    assert collect_row_set(
        review_backlog(
            alerts_df, make_df(spark, review_rows, SCHEMAS["review_outcomes"])
        )
    ) == {
        (date(2026, 7, 1), 3, 1, 2, at(10), 5, 5),
        (date(2026, 7, 3), 1, 2, 1, at(30), 0, 2 * DAY),
    }


def test_monthly_drift_measures_shift_in_bin_distribution(spark):
    days_and_values = [(0, 1), (0, 1), (0, 1), (0, 8), (31, 1), (31, 8), (92, 1)]
    rows = [(at(day * DAY), float(value)) for day, value in days_and_values]
    input_df = make_df(spark, rows, "transaction_timestamp timestamp, x double")
    assert collect_row_set(monthly_drift(input_df, ["x"])) == {
        (date(2026, 7, 1), "x", 4, 2.75, None),
        (date(2026, 8, 1), "x", 2, 4.5, 0.25),
        (date(2026, 10, 1), "x", 1, 1.0, None),
    }


@pytest.fixture
def bronze(spark):
    records = [
        as_record(make_payment("once")),
        as_record(make_payment("twice")),
        as_record(make_payment("twice", amount=11, load=1, source_file="b.json")),
        as_record(make_payment("bad"), amount_eur="0"),
    ]
    return make_bronze_df(spark, records)


def test_finds_unmatched_ids_between_scores_and_transactions(spark, bronze):
    rows = [("once", 0), ("bad", 1), ("stray", 0)]
    flagged_df = make_df(spark, rows, schema_ddl(["transaction_id", OUTLIER_FLAG]))
    assert collect_row_set(
        audits.find_unmatched_ids(bronze, clean_transactions(bronze), flagged_df)
    ) == {
        ("twice", "unscored", "A", None),
        ("bad", "rejected", None, 1),
        ("stray", "unknown", None, 0),
    }


def test_reconciles_record_counts_per_source_file(bronze):
    reconciliation_df = audits.reconcile_deliveries(bronze, clean_transactions(bronze))
    assert collect_row_set(reconciliation_df) == {
        ("a.json", 3, 2, 1, 0, 20.0),
        ("b.json", 1, 0, 0, 1, 0.0),
    }


def test_reports_differing_field_for_conflicting_duplicates(bronze):
    assert collect_row_set(audits.find_conflicting_duplicates(bronze)) == {
        ("twice", 2, 2, 2, "amount_eur", "a.json")
    }

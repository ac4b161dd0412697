"""Tests for record parsing, validation and deduplication. The malformed values are synthetic."""

from datetime import UTC, datetime

import pytest

from paysift.functions.parsing import parse_amount, parse_timestamp, standardize_code
from paysift.operators.cleaning import clean_transactions, rejected_records
from paysift.schema import LABEL, SILVER_COLUMNS
from tests.support import (
    as_record,
    make_bronze_df,
    index_by_id,
    make_df,
    make_payment,
    collect_rows,
    make_silver_df,
)

QUARTER_PAST_TEN = datetime(2026, 7, 1, 10, 15, tzinfo=UTC)

TIMESTAMP_CASES = {
    "2026-07-01T10:15:00+00:00": QUARTER_PAST_TEN,
    "2026-07-01T13:15:00+03:00": QUARTER_PAST_TEN,
    "2026-07-01 06:45:00-03:30": QUARTER_PAST_TEN,
    "  2026-07-01T10:15:00Z ": QUARTER_PAST_TEN,
    "2026-07-01 10:15:00": QUARTER_PAST_TEN,
    "2026-07-01T10:15:00.1234569999": QUARTER_PAST_TEN.replace(microsecond=123456),
    "2024-02-29": datetime(2024, 2, 29, tzinfo=UTC),
    "0026-07-01": datetime(26, 7, 1, tzinfo=UTC),
} | dict.fromkeys(
    [
        *("", "2026", "2026-7-1", "2026-02-29", "now", "1782900900"),
        *("\t2026-07-01", "2026-07-01\n"),
        *(
            "2026-07-01Z",
            "2026-07-01T10:15",
            "2026-07-01T24:00:00",
            "2026-07-01T23:59:60",
        ),
        *(
            "2026-07-01T10:15:00.",
            "2026-07-01T10:15:00+0300",
            "2026-07-01T10:15:00 UTC",
            None,
        ),
    ]
)
AMOUNT_CASES = {
    " 12.5 ": 12.5,
    "+1.25E2": 125.0,
    ".5": 0.5,
    "5.": 5.0,
    "-5": -5.0,
    "0": 0.0,
}
AMOUNT_CASES |= dict.fromkeys(
    [
        "",
        "abc",
        "12,50",
        "NaN",
        "Infinity",
        "1e999",
        "12d",
        "0x1p3",
        "\t1",
        "1 2",
        "١٢",
        None,
    ]
)
CODE_CASES = {
    " ee ": "EE",
    "\tee": "\tEE",
    "  ": "",
    "ee ": "EE ",
    "straße": "STRASSE",
    None: None,
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("read", "expected"),
    [
        (parse_timestamp, TIMESTAMP_CASES),
        (parse_amount, AMOUNT_CASES),
        (standardize_code, CODE_CASES),
    ],
)
def test_parses_strings_strictly(spark, configure, ansi, read, expected):
    configure("spark.sql.ansi.enabled", ansi)
    text_df = make_df(spark, [(text,) for text in expected], "text string")
    parsed_rows = collect_rows(text_df.withColumn("value", read("text")))
    assert {row["text"]: row["value"] for row in parsed_rows} == expected


def test_keeps_valid_records_and_rejects_others_on_first_failed_check(spark):
    overrides_by_reason = {
        "missing_transaction_id": {"transaction_id": None, "customer_id": None},
        "missing_customer_id": {"customer_id": None, "amount_eur": "x"},
        "missing_timestamp": {"transaction_timestamp": None, "amount_eur": None},
        "bad_timestamp": {"transaction_timestamp": "", "amount_eur": "0"},
        "missing_amount": {"amount_eur": None},
        "bad_amount": {"amount_eur": "Infinity"},
        "non_positive_amount": {"amount_eur": "-0.0"},
    }
    valid = make_payment("", customer=" c1", country=None)
    invalid = [
        as_record(make_payment(reason, source_file=reason), **overrides)
        for reason, overrides in overrides_by_reason.items()
    ]
    bronze_df = make_bronze_df(spark, [as_record(valid), *invalid, *invalid])

    rejected = collect_rows(rejected_records(bronze_df))
    assert sorted(row["reject_reason"] for row in rejected) == sorted(
        2 * list(overrides_by_reason)
    )
    assert all(row["reject_reason"] == row["source_file"] for row in rejected)
    assert collect_rows(clean_transactions(bronze_df)) == [valid]


def test_deduplication_keeps_earliest_valid_record_intact(spark):
    expected = [
        make_payment("after invalid", amount=2, load=9),
        make_payment("by load", amount=7, load=1, source_file="z.json"),
        make_payment("by file", amount=7, source_file="B.json"),
        make_payment("by amount", amount=9),
        make_payment("by null", country=None),
    ]
    duplicates = [
        make_payment("after invalid", amount=0),
        make_payment("by load", amount=1, load=2),
        make_payment("by file", amount=1, source_file="a.json"),
        make_payment("by amount", amount=10),
        make_payment("by null", country=""),
    ]
    bronze_df = make_bronze_df(
        spark, map(as_record, duplicates + expected + duplicates)
    )
    assert index_by_id(clean_transactions(bronze_df)) == index_by_id(expected)


def test_cleans_typed_records_without_label(spark):
    bronze_df = make_bronze_df(spark, [as_record(make_payment("17"))])
    typed_df = bronze_df.withColumns(
        {
            "transaction_id": bronze_df.transaction_id.cast("int"),
            "extra": bronze_df.country,
        }
    )
    silver_df = clean_transactions(typed_df.drop(LABEL))
    assert silver_df.columns == list(SILVER_COLUMNS)
    assert silver_df.dtypes == make_silver_df(spark, []).dtypes
    assert collect_rows(silver_df) == [make_payment("17", generated_scenario=None)]

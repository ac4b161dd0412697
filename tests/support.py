"""Helpers for building test DataFrames and comparing results. All payment data is synthetic."""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysift.schema import RECORD_FIELDS, SILVER_COLUMNS, schema_ddl
from paysift.sources.dataset import SCHEMAS

START = datetime(2026, 7, 1, tzinfo=UTC)


def at(seconds):
    return START + timedelta(seconds=seconds)


def make_payment(
    transaction_id,
    customer="A",
    seconds=0,
    amount=10.0,
    country="EE",
    load=0,
    **overrides,
):
    """Build a silver row.

    ``seconds`` is the event time and ``load`` the ingestion time, both in seconds from ``START``.
    """
    return {
        "transaction_id": transaction_id,
        "customer_id": customer,
        "transaction_timestamp": at(seconds),
        "amount_eur": float(amount),
        "currency": "EUR",
        "country": country,
        "transaction_type": "CARD_PAYMENT",
        "generated_scenario": "NORMAL",
        "ingested_at": at(load),
        "source_file": "a.json",
    } | overrides


def as_record(row, **overrides):
    """Convert a silver row to its source bronze record."""
    string_fields = {
        "transaction_timestamp": row["transaction_timestamp"].isoformat(),
        "amount_eur": repr(row["amount_eur"]),
    }
    return row | string_fields | overrides


def as_line(row, **overrides):
    record = as_record(row)
    return json.dumps({name: record[name] for name in RECORD_FIELDS} | overrides)


def write_landing_file(landing_dir, filename, lines):
    Path(landing_dir, filename).write_text("".join(f"{line}\n" for line in lines))


def make_df(spark, rows, ddl):
    """Create a DataFrame from dictionaries or tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_silver_df(spark, rows):
    return make_df(spark, rows, schema_ddl(SILVER_COLUMNS))


def make_bronze_df(spark, records):
    return make_df(spark, records, SCHEMAS["bronze_transactions"])


def make_scores_df(spark, scores):
    rows = [(f"s{i:05d}", score) for i, score in enumerate(scores)]
    return make_df(spark, rows, SCHEMAS["stored_scores"])


def collect_rows(result):
    """Collect a DataFrame, Arrow table or list of rows into a list of dictionaries."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def index_by_id(result):
    rows = collect_rows(result)
    rows_by_id = {row["transaction_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows), "an id occurs twice"
    return dict(sorted(rows_by_id.items()))


def column(result, column_name):
    return [row[column_name] for row in collect_rows(result)]


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and floating-point rounding error."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    float_columns = {
        name
        for row in actual + expected
        for name in row
        if isinstance(row[name], float)
    }

    def sort_key(row):
        columns = sorted(row, key=lambda name: (name in float_columns, name))
        return [
            (row[name] is None, 0 if row[name] is None else row[name])
            for name in columns
        ]

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        rows_match = actual_row.keys() == expected_row.keys() and all(
            _values_match(actual_row[n], expected_row[n]) for n in expected_row
        )
        assert rows_match, f"{actual_row} is not {expected_row}"


def _values_match(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()

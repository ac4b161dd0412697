"""Tests for parsing JSON lines into bronze records. The malformed lines are synthetic."""

import gzip
import json
import math
import random
from unittest.mock import patch

from pyspark.sql.functions import lit

from paysift.functions import json_lines
from paysift.operators import records
from paysift.operators.inference import profile_fields, infer_new_fields
from paysift.plans.layers import ingest
from paysift.queries.ingestion import bronze_ingest
from paysift.schema import RECORD_FIELDS
from paysift.sources.dataset import SCHEMAS
from paysift.sources.landing import read_lines
from paysift.sources.replay import land_files
from tests.brute_force import parse_json_object
from tests.support import (
    assert_same_rows,
    column,
    make_df,
    write_landing_file,
    collect_rows,
    run_sql,
)

LINES = [
    '{"transaction_id": "a\\u00e4\\"\\n"}',
    ' \t{"transaction_id": 12345678901234567890123} ',
    '{"transaction_id": "first", "transaction_id": "last"}',
    '{"transaction_id": "gone", "transaction_id": null}',
    '{"Transaction_ID": "other case", "inner": {"transaction_id": "nested"}}',
    "{}",
    '{"transaction_id": "cut',
    '{"transaction_id": "a"} trailing',
    '{"transaction_id": "a"}{"transaction_id": "b"}',
    '{"transaction_id": "a"},{"transaction_id": "b"}',
    '{"transaction_id": "a"},{"transaction_id": "b"}]',
    '{"transaction_id": "a"}]',
    '{"transaction_id": "a",}',
    "{'transaction_id': 'a'}",
    '{transaction_id: "a"}',
    '{"transaction_id": "a\tb"}',
    '{"transaction_id": "a", "other": NaN}',
    '{"transaction_id": "a", "other": 01}',
    '{"transaction_id": "a", "other": "\\x"}',
    '[{"transaction_id": "a"}]',
    *(
        '{1.5: "a"}',
        '{"other": 01.5}',
        '{"other": 1.}',
        '{"other": --1.5}',
        '{"other": 1.5e}',
    ),
    *("null", "true", "12", '"text"', '""', "[]", " "),
]


def make_lines_df(spark, lines):
    rows = [
        (line, f"{index}.json", f"/{index}.json") for index, line in enumerate(lines)
    ]
    return make_df(
        spark, rows, "raw_record string, source_file string, source_path string"
    )


def as_text(value):
    return None if value is None else str(value)


def test_valid_record_requires_single_strict_json_object(spark):
    bronze = records.parse_bronze_records(make_lines_df(spark, [*LINES, "", " \t "]))
    expected = [
        {
            "raw_record": line,
            "is_broken": parse_json_object(line) is None,
            "transaction_id": as_text(
                (parse_json_object(line) or {}).get("transaction_id")
            ),
        }
        for line in LINES
    ]
    assert_same_rows(bronze.select(*expected[0]), expected)


def test_non_string_values_are_preserved_as_json_text(spark):
    line = '{"currency": true, "country": ["EE"], "transaction_type": {"a":1}, "amount_eur": 1.5}'
    (record,) = collect_rows(records.parse_bronze_records(make_lines_df(spark, [line])))
    actual = [
        record[name]
        for name in ("currency", "country", "transaction_type", "amount_eur")
    ]
    assert actual == ["true", '["EE"]', '{"a":1}', "1.5"]


def test_numeric_literals_are_preserved_verbatim(spark):
    values = [
        "1.10",
        "1.1",
        "1e400",
        "-0",
        "0.1234567890123456789012",
        '[1.50,"#2.50",{"x":-1E+2}]',
    ]
    lines = [f'{{"note": "1.0, \\"", "transaction_id": {value} }}' for value in values]
    assert (
        column(
            records.parse_bronze_records(make_lines_df(spark, lines)), "transaction_id"
        )
        == values
    )


def test_flat_objects_bypass_json_parser(spark):
    line = '{"country": "x", "amount_eur":1.50, "currency": "", "country": null, "a": "currency"}'
    with patch.object(json_lines, "_parse_sealed", return_value=lit(None)):
        bronze = records.parse_bronze_records(make_lines_df(spark, [line]))
    assert bronze.select("amount_eur", "currency", "country").collect() == [
        ("1.50", "", None)
    ]


def test_fast_path_matches_json_parser_on_flat_and_malformed_lines(spark):
    rng = random.Random(5)
    values = [
        '"a"',
        '""',
        '"null"',
        '" b: ,}"',
        '"#"',
        "null",
        "true",
        "-0",
        "12",
        "1.50",
        "-1E+2",
    ]

    def make_random_line():
        members = [
            f'"{rng.choice(["a", "b", "ab", "A", ""])}":{rng.choice(["", " "])}{value}'
            for value in rng.choices(values, k=rng.randrange(5))
        ]
        text = "{" + rng.choice([",", ", "]).join(members) + "}"
        pos = rng.randrange(len(text) + 1)
        noise = rng.choice(["", *'",:{}[]\\ \t0.e-ä'])
        return rng.choice([text, text[:pos] + noise + text[pos + rng.randrange(2) :]])

    lines = make_lines_df(spark, [make_random_line() for _ in range(5000)])
    parsers = json_lines.parse_object, json_lines._parse_sealed
    rows = lines.select(
        "raw_record", *(fn("raw_record", ["a", "b"]) for fn in parsers)
    ).collect()
    assert [text for text, actual, expected in rows if actual != expected] == []
    assert 2500 < sum(actual is not None for _, actual, _ in rows) < 4000


def test_byte_order_mark_is_stripped_from_file_but_preserved_in_archived_line(
    spark, tmp_path
):
    write_landing_file(tmp_path, "sent.json", ["\ufeff{}"])
    archive = make_df(
        spark, [("archived.json", 1, "\ufeff{}")], SCHEMAS["landing_lines"]
    )
    land_files(archive, str(tmp_path))
    bronze = records.parse_bronze_records(read_lines(spark, str(tmp_path)))
    actual = sorted(bronze.select("source_file", "raw_record", "is_broken").collect())
    assert actual == [("archived.json", "\ufeff{}", True), ("sent.json", "{}", False)]


def test_types_are_inferred_from_all_values(spark):
    lines = [
        '{"whole": 1, "mixed": 1, "number": 1, "quoted": "1", "never": null,'
        ' "again": "x", "again": 2}',
        '{"whole": -9223372036854775808, "mixed": true, "number": 0.5,'
        ' "huge": 9223372036854775808}',
        '{"power": 1e2, "flag": false, "list": ["\\""], "map": {"k": "{"},'
        ' "Whole": "true", "": "["}',
        '{"whole": "in a broken line"',
    ]
    profile = profile_fields(make_lines_df(spark, lines)).collect()
    assert {row.field_name: tuple(row[1:4]) for row in profile} == {
        "whole": ("bigint", 2, "0.json"),
        "mixed": ("string", 2, "0.json"),
        "number": ("double", 2, "0.json"),
        "quoted": ("string", 1, "0.json"),
        "never": ("string", 0, "0.json"),
        "again": ("bigint", 1, "0.json"),
        "huge": ("double", 1, "1.json"),
        "power": ("double", 1, "2.json"),
        "flag": ("boolean", 1, "2.json"),
        "list": ("array", 1, "2.json"),
        "map": ("struct", 1, "2.json"),
        "Whole": ("string", 1, "2.json"),
        "": ("string", 1, "2.json"),
    }


def test_new_fields_are_renamed_to_avoid_column_collisions(spark):
    lines = make_lines_df(
        spark, ['{"country": "EE", "Country": "x", "COUNTRY": 1, "run_no": 0.5}']
    )
    bronze = records.with_new_fields(
        records.parse_bronze_records(lines), infer_new_fields(lines)
    )
    (record,) = collect_rows(bronze)
    actual = [
        record[name]
        for name in ("country", "COUNTRY_", "Country__", "run_no_", "run_no")
    ]
    assert actual == ["EE", 1, "x", 0.5, None]


def test_ingestion_handles_wide_records(warehouse, tmp_path):
    write_landing_file(
        tmp_path,
        "a.json",
        [json.dumps({f"k{n}": n for n in range(1500)}), '{"channel": "app"}'],
    )
    bronze = ingest(warehouse, str(tmp_path), infer_fields=True)
    assert len(bronze.columns) > 1500
    assert set(bronze.select("k1499", "channel").collect()) == {
        (1499, None),
        (None, "app"),
    }


def test_ingestion_infers_struct_and_array_types(warehouse, tmp_path):
    lines = [
        '{"t": {"no": "x", "no": 7, "No": true, "a.b": [[1], [null, 2.5]], "mix": {"k": 1}}}',
        '{"t": {"mix": "a\\nb", "none": {}}, "tags": [null, {"id": 1}], "empty": [], "plain": 1}',
        '{"t": {"no": "in a broken line"}',
    ]
    write_landing_file(tmp_path, "a.json", lines)
    bronze = ingest(warehouse, str(tmp_path), infer_fields=True)
    assert dict(bronze.dtypes)["tags"] == "array<struct<id:bigint>>"
    assert sorted(row[2:] for row in records.nested_values(bronze).collect()) == [
        ("t.No", "boolean", "true", None, None),
        ("t.a.b[0][0]", "double", None, None, 1.0),
        ("t.a.b[1][1]", "double", None, None, 2.5),
        ("t.mix", "string", "a\nb", None, None),
        ("t.mix", "string", '{"k":1}', None, None),
        ("t.no", "bigint", None, 7, None),
        ("tags[1].id", "bigint", None, 1, None),
    ]


def test_source_file_name_is_preserved_for_plain_and_compressed_files(spark, tmp_path):
    (tmp_path / "day=1").mkdir()
    write_landing_file(tmp_path / "day=1", "a b+c%20.json", ["plain"])
    (tmp_path / "packed.json.gz").write_bytes(gzip.compress(b"packed\n"))
    lines = read_lines(spark, str(tmp_path)).select("raw_record", "source_file")
    assert dict(lines.collect()) == {
        "plain": "a b+c%20.json",
        "packed": "packed.json.gz",
    }


def test_ingestion_matches_python_reference_parser(spark, awkward_dir):
    def to_finite_float(value):
        try:
            return float(value) if math.isfinite(float(value)) else None
        except (TypeError, ValueError):
            return None

    def make_expected_row(file_name, raw_record, **_):
        parsed = parse_json_object(raw_record)
        fields = {name: as_text((parsed or {}).get(name)) for name in RECORD_FIELDS}
        metadata = dict(
            raw_record=raw_record, is_broken=parsed is None, source_file=file_name
        )
        return fields | metadata | {"amount_eur": to_finite_float(fields["amount_eur"])}

    archive = collect_rows(run_sql(awkward_dir, "FROM landing_lines"))
    bronze = bronze_ingest(spark, awkward_dir).toArrow()
    assert None not in column(bronze, "ingested_at")
    assert_same_rows(
        bronze.drop_columns("ingested_at"),
        [
            make_expected_row(**line)
            for line in archive
            if line["raw_record"].strip(" \t")
        ],
    )

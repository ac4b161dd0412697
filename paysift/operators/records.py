"""Parse raw JSON lines into bronze records and extract fields added upstream (schema drift)."""

from collections.abc import Iterator
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    current_timestamp,
    flatten,
    format_string,
    inline,
    lit,
    struct,
    transform,
    typeof,
    when,
)
from pyspark.sql.types import StructType

from paysift.functions.json_lines import has_only_keys, parse_object, parse_typed
from paysift.operators.cleaning import cast_columns, reject_reason
from paysift.operators.frames import with_columns_once
from paysift.operators.inference import Shape
from paysift.schema import COLUMN_TYPES, INGESTION_COLUMNS, PARTITION, RECORD_FIELDS

_RESERVED_COLUMNS = (*RECORD_FIELDS, *INGESTION_COLUMNS, PARTITION)
# The inferred schema of the new fields is stored with the data as column metadata on raw_record.
_NEW_FIELDS_METADATA_KEY = "new_fields"


def parse_bronze_records(
    lines: DataFrame, ingested_at: datetime | None = None, run_no: int | None = None
) -> DataFrame:
    """Parse each non-blank line into a record with the raw line and the known fields as strings.

    ``ingested_at`` defaults to the current timestamp of each batch. Supports streaming DataFrames.
    """
    values = col("_values")
    ingestion_cols = {
        "is_broken": values.isNull(),
        "ingested_at": lit(ingested_at) if ingested_at else current_timestamp(),
        "run_no": lit(run_no).cast("int"),
    }
    return (
        lines.filter(col("raw_record").rlike(r"[^ \t]"))
        .transform(
            with_columns_once, {"_values": parse_object("raw_record", RECORD_FIELDS)}
        )
        .withColumns(ingestion_cols)
        .select(
            *(values[i].alias(name) for i, name in enumerate(RECORD_FIELDS)),
            *INGESTION_COLUMNS,
        )
    )


def conform_to_bronze(records: DataFrame) -> DataFrame:
    """Cast externally ingested records to the bronze schema, filling missing columns with null."""
    ingestion_types = {name: COLUMN_TYPES[name] for name in INGESTION_COLUMNS}
    return cast_columns(
        records, dict.fromkeys(RECORD_FIELDS, "string") | ingestion_types
    )


def with_status(records: DataFrame) -> DataFrame:
    """Add a ``status`` column: ``broken``, the reject reason from cleaning, or ``valid``."""
    status = coalesce(when(col("is_broken"), "broken"), reject_reason(), lit("valid"))
    return records.withColumn("status", status)


def with_new_fields(records: DataFrame, new_fields: Shape) -> DataFrame:
    """Add a typed column to bronze records for each new field by reparsing ``raw_record``."""
    if not new_fields.members:
        return records
    skip_parsing = col("is_broken") | has_only_keys("raw_record", RECORD_FIELDS)
    json_to_parse = when(~skip_parsing, col("raw_record"))
    parsed = parse_typed(json_to_parse, new_fields.spark_type(as_delivered=True))
    new_cols = inline(
        array(parsed.cast(new_fields.spark_type(reserved=_RESERVED_COLUMNS)))
    )
    extended = records.select(
        *(name for name in records.columns if name in _RESERVED_COLUMNS), new_cols
    )
    return extended.withMetadata(
        "raw_record", {_NEW_FIELDS_METADATA_KEY: new_fields.to_json()}
    )


def get_new_fields(bronze_schema: StructType) -> Shape:
    """Read the ``Shape`` of the new fields from a bronze schema's column metadata."""
    shape_json = bronze_schema["raw_record"].metadata.get(_NEW_FIELDS_METADATA_KEY)
    return Shape.from_json(shape_json) if shape_json else Shape("struct")


def iter_new_columns(bronze: DataFrame) -> Iterator[tuple[str, Column, Shape]]:
    """Yield the source name, stored column and ``Shape`` of each new field."""
    for column_name, source_name, shape in get_new_fields(bronze.schema).columns(
        _RESERVED_COLUMNS
    ):
        yield source_name, col(f"`{column_name.replace('`', '``')}`"), shape


def new_field_values(bronze: DataFrame) -> DataFrame:
    """Return one row per record and non-null new field, including the value if it is a scalar."""
    entry_schema = "struct<field_name string, text_value string, number_value double>"

    def build_entry(name: str, value: Column, shape: Shape) -> Column:
        text = value if shape.kind in ("string", "boolean") else lit(None)
        number = value if shape.kind in ("bigint", "double") else lit(None)
        return when(
            value.isNotNull(), struct(lit(name), text, number).cast(entry_schema)
        )

    entries = array(*(build_entry(*field) for field in iter_new_columns(bronze))).cast(
        f"array<{entry_schema}>"
    )
    values = bronze.select("source_file", "transaction_id", inline(entries))
    return values.filter("field_name IS NOT NULL")


def nested_values(bronze: DataFrame) -> DataFrame:
    """Flatten new struct and array fields to one row per non-null leaf, with its path and type."""
    leaves_schema = """array<struct<field_path string, value_type string, text_value string,
                             integer_value bigint, number_value double>>"""

    def concat_arrays(arrays: list[Column]) -> Column:
        return concat(array().cast(leaves_schema), *arrays)

    def extract_leaves(path: Column, value: Column, shape: Shape) -> Column:
        if shape.kind == "struct":
            members = [
                (lit(f".{name}"), value[key], member_shape)
                for key, name, member_shape in shape.columns()
            ]
            leaves = concat_arrays(
                [
                    extract_leaves(concat(path, suffix), *rest)
                    for suffix, *rest in members
                ]
            )
        elif shape.kind == "array":
            element_shape = shape.members.get("", Shape())
            format_path = partial(format_string, "%s[%d]")
            leaves = flatten(
                transform(
                    value,
                    lambda x, i: extract_leaves(format_path(path, i), x, element_shape),
                )
            )
        else:
            type_groups = [("string", "boolean"), ("bigint",), ("double",)]
            typed_values = [
                value if shape.kind in type_group else lit(None)
                for type_group in type_groups
            ]
            leaves = array(struct(path, typeof(value), *typed_values)).cast(
                leaves_schema
            )
        return when(value.isNotNull(), leaves).otherwise(concat_arrays([]))

    leaf_arrays = [
        extract_leaves(lit(name), *rest)
        for name, *rest in iter_new_columns(bronze)
        if rest[1].members
    ]
    return bronze.select(
        "source_file", "transaction_id", inline(concat_arrays(leaf_arrays))
    )

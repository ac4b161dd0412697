"""Schema inference for JSON Lines, including nested fields, using all records without sampling."""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_position,
    bool_and,
    col,
    json_object_keys,
    lit,
    posexplode,
    reverse,
    size,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from paysift.functions.json_lines import (
    has_only_keys,
    parse_marked_entries,
    mark_json_strings,
    unmark_key,
    infer_value_type,
    parse_object,
)
from paysift.functions.numbers import sum_where
from paysift.operators.frames import with_columns_once
from paysift.schema import RECORD_FIELDS
from paysift.sources.scratch import checkpoint

_SCALAR_TYPES = {"bigint": LongType(), "double": DoubleType(), "boolean": BooleanType()}
_NESTED_KINDS = ("struct", "array")
# Spark traverses types recursively, so values nested deeper than this are kept as JSON strings.
_MAX_INFERENCE_DEPTH = 32


@dataclass
class Shape:
    """The inferred schema at one JSON path.

    ``kind`` is None until a non-null value is observed. ``members`` holds an object's fields in
    first-seen order; an array has a single unnamed member for its element type.
    """

    kind: str | None = None
    members: dict[str, "Shape"] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> "Shape":
        def from_dict(data: dict) -> Shape:
            return cls(
                data["kind"],
                {name: from_dict(x) for name, x in data["members"].items()},
            )

        return from_dict(json.loads(text))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    def observe(self, path: list[str], kind: str | None) -> None:
        """Merge ``kind`` at ``path``. Bigint and double widen to double, other mixes to string."""
        if path:
            if self.kind in _NESTED_KINDS:
                self.members.setdefault(path[0], Shape()).observe(path[1:], kind)
        elif self.kind is None or kind is None or kind == self.kind:
            self.kind = self.kind or kind
        else:
            self.kind = (
                "double" if {kind, self.kind} == {"bigint", "double"} else "string"
            )
            self.members = {}

    def columns(
        self, reserved: Iterable[str] = ()
    ) -> Iterator[tuple[str, str, "Shape"]]:
        """Yield (column, JSON key, shape) per field, appending ``_`` on case-insensitive clashes."""
        used_names = {"", *reserved}
        for name, shape in self.members.items():
            column = name
            while column.lower() in used_names:
                column += "_"
            used_names.add(column.lower())
            yield column, name, shape

    def spark_type(
        self, as_delivered: bool = False, reserved: Iterable[str] = ()
    ) -> DataType:
        """Return the Spark type with unique column names, or source keys if ``as_delivered``."""
        if self.kind == "array":
            return ArrayType(self.members.get("", Shape()).spark_type(as_delivered))
        if self.kind != "struct":
            return _SCALAR_TYPES.get(self.kind, StringType())
        fields = [
            StructField(
                name if as_delivered else column, shape.spark_type(as_delivered)
            )
            for column, name, shape in self.columns(reserved)
        ]
        # Parquet cannot store a struct without fields.
        return StructType(fields or [StructField("_empty", StringType())])

    def only_adds_to(self, previous: "Shape") -> bool:
        """Return whether files written with the ``previous`` schema can be read with this one."""
        if (self.kind or "string") != (previous.kind or "string"):
            return False
        if not previous.members:
            return not self.members
        return all(
            self.members[name].only_adds_to(old)
            for name, old in previous.members.items()
        )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Return the inferred type, non-null count and first source file of each top-level field.

    A mix of bigint and double widens to double; any other type conflict falls back to string.
    """
    kind = col("kind")
    common_type = (
        when(F.min(kind) == F.max(kind), F.min(kind))
        .when(bool_and(kind.isin("bigint", "double")), "double")
        .otherwise("string")
    )
    return (
        _explode_children(_valid_json_objects(lines))
        .groupBy(col("path")[0].alias("field_name"), "kind", "source_file")
        .count()
        .groupBy("field_name")
        .agg(
            common_type.alias("inferred_type"),
            sum_where(kind.isNotNull(), col("count")).alias("filled_records"),
            F.min("source_file").alias("first_file"),
        )
        .withColumn("is_known", col("field_name").isin(*RECORD_FIELDS))
    )


def infer_new_fields(lines: DataFrame, previous: Shape | None = None) -> Shape:
    """Infer the schema of fields outside ``RECORD_FIELDS``, merged with the ``previous`` schema.

    Types are resolved as in ``profile_fields``. Each nesting level takes one aggregation, and only
    the schema is collected to the driver.
    """
    shape = Shape.from_json(previous.to_json()) if previous else Shape("struct")
    unknown_keys = array_except(
        json_object_keys("raw_record"), lit(list(RECORD_FIELDS))
    )
    has_unknown_keys = ~has_only_keys("raw_record", RECORD_FIELDS) & (
        size(unknown_keys) > 0
    )
    values = _explode_children(_valid_json_objects(lines.filter(has_unknown_keys)))
    values = values.filter(~col("path")[0].isin(*RECORD_FIELDS))
    is_nested = col("kind").isin(*_NESTED_KINDS)
    nested_json = when(is_nested, col("text")).alias("text")
    for depth in range(_MAX_INFERENCE_DEPTH + 1):
        values = checkpoint(values.select("path", "kind", nested_json))
        observed = sorted(
            values.select("path", "kind").distinct().collect(), key=lambda row: row.path
        )
        for path, kind in observed:
            shape.observe(path, kind if depth < _MAX_INFERENCE_DEPTH else "string")
        if not any(kind in _NESTED_KINDS for _, kind in observed):
            break
        values = _explode_children(values.filter(is_nested))
    return shape


def _valid_json_objects(lines: DataFrame) -> DataFrame:
    return lines.filter(parse_object("raw_record", []).isNotNull()).select(
        "source_file",
        array().cast("array<string>").alias("path"),
        mark_json_strings("raw_record").alias("text"),
    )


def _explode_children(values: DataFrame) -> DataFrame:
    """Explode into one row per object field or array element. Duplicate keys keep the last value."""
    key = col("child.key")
    value = col("child.value")
    is_last_occurrence = array_position("keys", key) == col("position") + 1
    return (
        with_columns_once(
            values, {"last_first": reverse(parse_marked_entries(col("text")))}
        )
        .withColumn("keys", col("last_first.key"))
        .select("*", posexplode("last_first").alias("position", "child"))
        .filter((key == "") | is_last_occurrence)
        .withColumns(
            {
                "path": array_append("path", unmark_key(key)),
                "kind": infer_value_type(value),
                "text": value,
            }
        )
        .drop("last_first", "keys", "position", "child")
    )

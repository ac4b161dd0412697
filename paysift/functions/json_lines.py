"""Strict JSON Lines parsing using built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    octet_length,
    regexp_replace,
    replace,
    rlike,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
# Skips strings and plain integers to match the next number that Spark would parse as a double.
_UP_TO_FRACTION = (
    rf'\G((?:"{_STRING_BODY}"|[^"\d-]++|(?!-0)-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"
)
_STRING_MARK = "s"
_PLAIN_TEXT = r"[\]-~#-\[ !]*+"
_PLAIN_VALUE = (
    rf'"{_PLAIN_TEXT}"|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false|null'
)
# In lines up to this length, no number or field name can exceed Spark's parser limits.
_FLAT_BYTES = 1000


def _flat_object_pattern(member_pattern: str) -> str:
    """Build a regex for one short ASCII JSON object without escapes, nesting or padding."""
    return rf'^(\{{)(?:(?:{member_pattern})(?:, ?+(?=")|(?=\}})))*+\}}\z'


def has_only_keys(line: Column | str, members: Sequence[str]) -> Column:
    """Check that the line is a flat object with no keys outside ``members`` (plain words only)."""
    pattern = _flat_object_pattern(f'"(?:{"|".join(members)})": ?+(?:{_PLAIN_VALUE})')
    return (octet_length(line) <= _FLAT_BYTES) & rlike(line, lit(pattern))


def parse_object(line: Column | str, members: Sequence[str]) -> Column:
    """Extract ``members`` as a string array, or null unless the line is exactly one JSON object.

    Strings are unescaped and other values keep their JSON text. Duplicate keys use the last value.

    As a fast path, one regex validates and extracts flat objects. Other lines use the JSON parser.
    """
    fallback = _parse_sealed(line, members)
    if not all(name.isidentifier() for name in members):
        return fallback
    member_patterns = [f'"{name}": ?+({_PLAIN_VALUE})' for name in members]
    flat_pattern = _flat_object_pattern(
        "|".join([*member_patterns, f'"{_PLAIN_TEXT}": ?+(?:{_PLAIN_VALUE})'])
    )
    group_refs = "\t".join(f"${i + 1}" for i in range(len(members) + 1))
    captures = split(regexp_replace(line, f"{flat_pattern}|(?s)^.*+", group_refs), "\t")

    def parse_value(text: Column) -> Column:
        unquoted = btrim(text, lit('"'))
        return when((text != "") & (text != "null"), unquoted)

    def extract_values(groups: Column) -> Column:
        values = transform(F.slice(groups, 2, len(members)), parse_value)
        return when(get(groups, 0) == "{", values).otherwise(fallback)

    is_short = octet_length(line) <= _FLAT_BYTES
    return get(transform(array(when(is_short, captures)), extract_values), 0)


def _parse_sealed(line: Column | str, members: Sequence[str]) -> Column:
    """Parse an arbitrary line, as the general fallback for ``parse_object``.

    ``from_json`` stops after the first value and ignores trailing content, such as a concatenated
    second record. To detect this, the line is parsed as the first element of an array whose second
    element is a sentinel holding the line's hash, reached only if nothing follows the object.
    Non-integer numbers are quoted and delimited by the same hash to preserve their exact digits.
    """
    sentinel_key = "z" * (1 + max(map(len, members), default=0))
    sentinel = xxhash64(line).cast("string")
    if members:
        replacement = concat(lit('$1"#'), sentinel, lit("#$2#"), sentinel, lit('#"'))
        line = regexp_replace(line, lit(_UP_TO_FRACTION), replacement)
    wrapped_line = concat(
        lit("["), line, lit(f',{{"{sentinel_key}":'), sentinel, lit("}]")
    )

    # Rename fields by position, because JSON keys are case-sensitive and Spark field names are not.
    field_names = [f"member_{i}" for i in range(len(members))]
    elements = from_json(
        wrapped_line, _string_struct_array_type([*members, sentinel_key]), _STRICT
    ).cast(_string_struct_array_type([*field_names, "seal"]))

    def extract_values_if_valid(parsed: Column) -> Column:
        record = get(parsed, 0)
        has_sentinel = (size(parsed) == 2) & (get(parsed, 1)["seal"] == sentinel)
        marker = concat(lit("#"), get(parsed, 1)["seal"], lit("#"))
        values = array(*(_strip_markers(record[name], marker) for name in field_names))
        return when(has_sentinel & record.isNotNull(), values)

    # Passing the elements to a lambda parses the line once, however often they are referenced.
    return get(transform(array(elements), extract_values_if_valid), 0)


def _strip_markers(value: Column, marker: Column) -> Column:
    stripped = value
    for variant in (concat(lit('"'), marker), concat(marker, lit('"')), marker):
        stripped = replace(stripped, variant)
    return when(value.contains("#"), stripped).otherwise(value)


def _string_struct_array_type(names: Sequence[str]) -> ArrayType:
    return ArrayType(StructType([StructField(name, StringType()) for name in names]))


def parse_typed(line: Column, schema: StructType) -> Column:
    """Parse a well-formed line into a struct. Non-strings in string fields become JSON text."""
    return from_json(line, schema, _STRICT)


def mark_json_strings(line: Column | str) -> Column:
    """Prefix every JSON string, including keys, with a marker.

    Parsing values as strings loses whether they were quoted. With the marker, the first character
    of a value identifies its JSON type.
    """
    return regexp_replace(line, f'"({_STRING_BODY})"', f'"{_STRING_MARK}$1"')


def parse_marked_entries(marked_json: Column) -> Column:
    """Parse a marked object or array into (key, value) pairs. Array elements get empty keys."""
    elements = transform(
        from_json(marked_json, "array<string>", _STRICT),
        lambda value: struct(lit("").alias("key"), value.alias("value")),
    )
    members = map_entries(from_json(marked_json, "map<string,string>", _STRICT))
    return when(marked_json.startswith("["), elements).otherwise(members)


def unmark_key(key: Column) -> Column:
    """Strip the marker from a key returned by ``parse_marked_entries``."""
    return substr(key, lit(len(_STRING_MARK) + 1))


def infer_value_type(value: Column) -> Column:
    """Infer the narrowest Spark type of a ``parse_marked_entries`` value; null for a JSON null."""
    return (
        when(value.startswith(_STRING_MARK), "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(~value.contains(".") & value.try_cast("bigint").isNotNull(), "bigint")
        .when(value.isNotNull(), "double")
    )

"""Strict JSON parsing and lossless JSON serialization, built on Spark's lenient functions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    lit,
    map_entries,
    regexp_like,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)

_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Matches a string literal. The capture group excludes the opening quote.
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+"?)'

# Once strings are prefixed, a value's first character gives its type. Anything else is a number.
_JSON_TYPE_BY_PREFIX = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def to_json_object(*columns: Column | str) -> Column:
    """Serialize the columns to a compact JSON object, preserving nulls and microseconds."""
    return to_json(struct(*columns), _WRITE_OPTIONS)


def parse_json_strict(text: Column | str, schema: str) -> Column:
    """Parse JSON, returning null unless the whole input is one well-formed value matching `schema`.

    `from_json` stops reading after the first value and would accept `{} oops`. The input is
    therefore wrapped in an envelope ending in a checksum field (`seal`), which the parser reaches
    only after a well-formed value. The checksum is a hash of the input, so the input can't forge it.
    """
    checksum = xxhash64(text).cast("string")
    envelope = concat(lit('{"values":['), text, lit('],"seal":"'), checksum, lit('"}'))
    parsed = from_json(envelope, f"values array<{schema}>, seal string", _READ_OPTIONS)
    verified = F.filter(
        array(parsed), lambda e: (e["seal"] == checksum) & (size(e["values"]) == 1)
    )
    return get(get(verified, 0)["values"], 0)


def is_valid_json(text: Column | str) -> Column:
    """Return whether `text` is a valid JSON value of any type, or null for null input."""
    is_json_null = regexp_like(text, lit(r"\A[ \t\r\n]*null[ \t\r\n]*\z"))
    return parse_json_strict(text, "string").isNotNull() | is_json_null


def read_members(text: Column | str, names: Iterable[str]) -> Column:
    """Return the named members as a struct of strings, or null if `text` is not a JSON object.

    Non-string values are returned as JSON text. For duplicate keys, the last value is used.
    """
    return parse_json_strict(
        text, f"struct<{', '.join(f'`{name}`: string' for name in names)}>"
    )


def _add_string_prefix(text: Column | str) -> Column:
    """Prefix every JSON string with `s`, so "2" and 2 stay distinct when both are read as strings."""
    return regexp_replace(text, _STRING_LITERAL, '"s$1')


def _strip_string_prefix(prefixed: Column) -> Column:
    return when(prefixed.startswith("s"), substr(prefixed, lit(2)))


def read_strings(text: Column | str, names: list[str]) -> Column:
    """Return a struct of the named members, each null unless it is a string in a valid object."""
    prefixed = read_members(_add_string_prefix(text), [f"s{name}" for name in names])
    return transform(
        array(prefixed),
        lambda m: struct(*(_strip_string_prefix(m[f"s{n}"]).alias(n) for n in names)),
    )[0]


def list_members(text: Column | str) -> Column:
    """Return the top-level members as an array of (member_name, json_type, text_value).

    Return null if `text` is not a JSON object. Only strings have a text_value. For duplicate keys,
    the last value is used.
    """
    type_map = create_map(
        *(lit(part) for pair in _JSON_TYPE_BY_PREFIX.items() for part in pair)
    )

    def build_member_struct(entry: Column) -> Column:
        prefix = substring(coalesce(entry["value"], lit("null")), 1, 1)
        return struct(
            _strip_string_prefix(entry["key"]).alias("member_name"),
            coalesce(try_element_at(type_map, prefix), lit("number")).alias(
                "json_type"
            ),
            _strip_string_prefix(entry["value"]).alias("text_value"),
        )

    def deduplicate_by_key(entries: Column) -> Column:
        return F.filter(
            entries, lambda e, i: array_position(entries["key"], e["key"]) == i + 1
        )

    members = parse_json_strict(_add_string_prefix(text), "map<string, string>")
    reversed_entries = reverse(map_entries(members))
    return transform(
        transform(array(reversed_entries), deduplicate_by_key)[0], build_member_struct
    )

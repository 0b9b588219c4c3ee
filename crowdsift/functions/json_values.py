"""Type-preserving JSON parsing.

Parsing a field as a Spark string loses the distinction between ``"7"`` and ``7``, and between null
and missing. Where that matters, declare the field as ``variant`` and read it with these functions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    map_values,
    regexp_replace,
    rint,
    rlike,
    schema_of_variant,
    size,
    when,
)

from crowdsift.functions.sharing import bind, evaluate_once
from crowdsift.functions.text import ColumnOrName, finite_number, parse_integer

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = secrets.token_hex(8)
_STRING_OR_NUMBER_PATTERN = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+)'
_NORMALIZABLE_NUMBER_PATTERN = r'"\s*+:\s*+(?:-0|-?\d++[.eE])'
_NORMALIZED_NUMBER_PATTERN = r"\d\.\d|Infinity|\b0\b"


def json_object(text: ColumnOrName, schema_ddl: str) -> Column:
    """Parse ``text`` into a ``schema_ddl`` struct; null unless it is exactly one JSON object.

    Returns a generator expression. Spark ignores trailing content after a JSON value, so the input
    is parsed as the first element of a two-element array. The second element is a random sentinel
    that senders cannot forge, which makes any trailing content detectable.
    """

    def unwrap_single_object(items: Column) -> Column:
        is_single_object = (size(items) == 2) & (get(items, 1)["_end"] == _END_SENTINEL)
        return when(is_single_object, items[0].dropFields("_end"))

    wrapped = concat(lit("["), text, lit(f',{{"_end":"{_END_SENTINEL}"}}]'))
    parsed = from_json(
        wrapped, f"array<struct<{schema_ddl}, _end string>>", _STRICT_JSON_OPTIONS
    )
    return evaluate_once(bind(parsed, unwrap_single_object))


def get_field_verbatim(text: ColumnOrName, field: str, parsed_map: Column) -> Column:
    """Restore the original number formatting in ``parsed_map``, the string map for ``field``.

    Spark normalizes an unquoted ``1.50`` to ``1.5``, so the few affected rows are reparsed with
    their numbers quoted. Checking the short parsed values first avoids scanning the full JSON
    string for most rows.
    """
    quoted = regexp_replace(text, _STRING_OR_NUMBER_PATTERN, '"$1$2"')
    reparsed_map = from_json(quoted, f"{field} map<string,string>")[field]
    maybe_normalized = array_join(map_values(parsed_map), " ").rlike(
        _NORMALIZED_NUMBER_PATTERN
    )
    needs_reparse = maybe_normalized.eqNullSafe(True) & rlike(
        text, lit(_NORMALIZABLE_NUMBER_PATTERN)
    )
    return when(needs_reparse, reparsed_map).otherwise(parsed_map)


def is_string(value: Column) -> Column:
    """Check whether the value is a JSON string; null if it is missing."""
    return schema_of_variant(value) == "STRING"


def string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(is_string(value), value.try_cast("string"))


def as_string_array(value: Column) -> Column:
    """Return the value if it is an array of non-null strings, otherwise an empty array."""
    items = value.try_cast("array<string>")
    is_valid = (schema_of_variant(value) == "ARRAY<STRING>") & forall(items, isnotnull)
    return when(is_valid, items).otherwise(array().cast("array<string>"))


def number(value: Column) -> Column:
    """Return a quoted or unquoted finite number as a double, otherwise null."""
    return finite_number(value.try_cast("string"))


def whole_number(value: Column) -> Column:
    """Return a quoted or unquoted integer (including ``4.0``) as a bigint, otherwise null."""
    double_value = number(value)
    return coalesce(
        parse_integer(value.try_cast("string")),
        when(double_value == rint(double_value), double_value.try_cast("bigint")),
    )


def as_finite_number(value: Column) -> Column:
    """Return an unquoted finite number as a double, otherwise null."""
    return when(~is_string(value), number(value))

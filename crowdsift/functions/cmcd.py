"""Parse Common Media Client Data (CMCD), the telemetry that players append to request URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    instr,
    length,
    lit,
    map_from_entries,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    struct,
    substr,
    substring_index,
    transform,
    try_url_decode,
    when,
)

from crowdsift.functions.sharing import bind
from crowdsift.functions.text import ColumnOrName

_CMCD_PARAM_PATTERN = r"(?:\A|&)CMCD=([^&]*)"
_INVALID_ESCAPE_PATTERN = "%(?![0-9A-Fa-f]{2})"
_ENTRY_PATTERN = '(?:[^,"]++|"[^"]*+"?)++'
_REPLACEMENT_CHARACTER = "\ufffd"


def _percent_decode(text: Column) -> Column:
    """Percent-decode a string, preserving ``+``. Return null for invalid escapes or UTF-8."""

    def count_replacement_chars(value: Column) -> Column:
        return regexp_count(value, lit(_REPLACEMENT_CHARACTER))

    def null_if_lossy(decoded: Column) -> Column:
        # The decoder replaces invalid UTF-8 with U+FFFD, so any extra ones indicate data loss.
        input_count = count_replacement_chars(text) + regexp_count(
            text, lit("(?i)%EF%BF%BD")
        )
        is_lossless = ~decoded.contains(_REPLACEMENT_CHARACTER) | (
            count_replacement_chars(decoded) == input_count
        )
        return when(is_lossless, decoded)

    decoded = try_url_decode(replace(text, lit("+"), lit("%2B")))
    return when(~text.rlike(_INVALID_ESCAPE_PATTERN), bind(decoded, null_if_lossy))


def _parse_entry(piece: Column) -> Column:
    value = substr(piece, instr(piece, "=") + 1)
    unquoted = when(value.like('"%"'), substr(value, lit(2), length(value) - 2))
    return struct(
        substring_index(piece, "=", 1).alias("key"),
        unquoted.otherwise(value).alias("value"),
    )


def map_from_entries_keep_last(entries: Column) -> Column:
    """Build a map from ``(key, value)`` entries, keeping the last value for duplicate keys."""

    def build_map(items: Column) -> Column:
        keys = items["key"]
        deduped = F.filter(
            items,
            lambda item, i: ~array_contains(
                F.slice(keys, i + 2, size(keys)), item["key"]
            ),
        )
        has_unique_keys = size(array_distinct(keys)) == size(keys)
        return map_from_entries(when(has_unique_keys, items).otherwise(deduped))

    return bind(entries, build_map)


def cmcd_from_query(query: ColumnOrName) -> Column:
    """Extract the CMCD map from a URL query string; null or empty if nothing can be parsed."""
    payload = bind(regexp_extract(query, _CMCD_PARAM_PATTERN, 1), _percent_decode)
    entries = regexp_extract_all(payload, lit(_ENTRY_PATTERN), 0)
    pairs = F.filter(entries, lambda entry: instr(entry, "=") > 1)
    return map_from_entries_keep_last(transform(pairs, _parse_entry))

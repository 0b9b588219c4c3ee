"""String helpers and strict parsers. Input is never trimmed, and invalid values become null."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    sha2,
    substring,
    unhex,
    when,
)

ColumnOrName = Column | str

_DIGITS_PATTERN = r"\A[0-9]+\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_VISIBLE_ID_CHARACTERS = 8


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_non_empty(text: ColumnOrName) -> Column:
    """Check whether a string is neither null nor empty. Never returns null."""
    return column(text).isNotNull() & (column(text) != "")


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return when(column(text) != "", column(text))


def empty_if_null(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def digits(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse a digits-only string as ``data_type``; null if invalid or out of range."""
    return when(column(text).rlike(_DIGITS_PATTERN), column(text).try_cast(data_type))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an optionally signed integer, rejecting decimals such as ``1500.0``."""
    return when(column(text).rlike(_INTEGER_PATTERN), column(text).try_cast("bigint"))


def finite_number(text: ColumnOrName) -> Column:
    """Parse a finite number. Unlike a plain cast, this rejects ``NaN``, ``1d`` and padded input."""
    value = column(text).try_cast("double")
    return when(
        column(text).rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value
    )


def join_with_commas(items: ColumnOrName) -> Column:
    """Join an array of strings with commas, preserving order."""
    return array_join(items, ",")


def masked(identifier: ColumnOrName) -> Column:
    """Mask an ID by keeping its first eight characters and appending three asterisks."""
    return concat(substring(identifier, 1, _VISIBLE_ID_CHARACTERS), lit("***"))


def pseudonymize(text: ColumnOrName, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA-256 (RFC 2104). Nulls and empty strings pass through."""
    key, block_size = secret.encode(), hashlib.sha256().block_size
    key = (hashlib.sha256(key).digest() if len(key) > block_size else key).ljust(
        block_size, b"\0"
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    digest = unhex(sha2(concat(inner_key, column(text).cast("binary")), 256))
    return when(is_non_empty(text), sha2(concat(outer_key, digest), 256)).otherwise(
        column(text)
    )

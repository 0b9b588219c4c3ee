"""Helpers for reusing an expensive expression while evaluating it only once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside array lambdas.
    """
    return transform(array(value), func)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so the optimizer cannot inline it into downstream filters."""
    return explode(array(value))

"""Aggregate expressions whose results do not depend on partitioning.

Risk scores have three decimal places, so they are summed as integer thousandths.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    floor,
    lit,
    log2,
    percentile_approx,
    when,
)

from crowdsift.functions.text import ColumnOrName, column


def thousandths(score: ColumnOrName = "score") -> Column:
    """Scale a score to an integer from 0 to 1000."""
    return floor(column(score) * 1000 + 0.5)


def rounded_score(total_thousandths: Column, weight: Column) -> Column:
    """Return ``total_thousandths / weight`` as a score, rounded half up in exact arithmetic."""
    return call_function("div", total_thousandths * 2 + weight, weight * 2) / 1000


def mean_score() -> Column:
    """Compute the mean of ``score``; null for empty input."""
    return F.sum(thousandths()) / F.count("score") / 1000


def rounded_mean_score() -> Column:
    """Compute the mean of ``score``, rounded to three decimal places; null for empty input."""
    return rounded_score(F.sum(thousandths()), F.count("score"))


def p95_score() -> Column:
    """Compute the interpolated 95th percentile, with at most 1,001 counters of aggregation state."""
    return F.percentile(thousandths(), 0.95) / 1000


def rounded_p95_score() -> Column:
    """Compute ``p95_score``, rounded to three decimal places.

    Interpolating at 95% always yields a multiple of 1/20,000, so snapping to the nearest multiple
    removes floating-point error before the final rounding.
    """
    return rounded_score(floor(p95_score() * 20_000 + 0.5), lit(20))


def approx_quantiles(value: ColumnOrName, suffix: str = "") -> list[Column]:
    """Estimate ``p50``, ``p95`` and ``p99`` from a single sketch, with at most 0.1% rank error."""
    percentiles = (50, 95, 99)
    estimates = percentile_approx(
        value, [percentile / 100 for percentile in percentiles], 1000
    )
    return [
        estimates[i].alias(f"p{percentile}{suffix}")
        for i, percentile in enumerate(percentiles)
    ]


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value`` over rows matching ``where``; 0 if there are no non-null values."""
    filtered_value = column(value) if where is None else when(where, column(value))
    return coalesce(F.sum(filtered_value), lit(0))


def entropy(count: Column) -> Column:
    """Compute Shannon entropy in bits by aggregating one non-null ``count`` per distinct value."""
    bits = log2(F.sum(count)) - F.sum(count * log2(count)) / F.sum(count)
    return when(F.count(count) > 1, bits).otherwise(0.0)

"""Derive ground-truth labels from manual reviews and compute classification metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, try_divide

from crowdsift.functions.stats import total
from crowdsift.functions.text import ColumnOrName, is_non_empty


def filter_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Return reviews with a session id and a result of exactly ``bot`` or ``legitimate``."""
    has_valid_result = col("manual_review_result").isin("bot", "legitimate")
    return reviews.filter(is_non_empty("session_id") & has_valid_result)


def session_labels(reviews: DataFrame) -> DataFrame:
    """Get ``is_bot`` from each session's latest review. Null dates are oldest; ties go to bot."""
    is_bot = (col("manual_review_result") == "bot").alias("is_bot")
    latest = F.max(struct("review_date", is_bot))
    return (
        filter_valid_reviews(reviews)
        .groupBy("session_id")
        .agg(latest["is_bot"].alias("is_bot"))
    )


def confusion_counts(predicted_bot: Column, weight: ColumnOrName) -> list[Column]:
    """Return weighted ``tp``, ``fp``, ``fn`` and ``tn`` aggregates against the ``is_bot`` label."""
    is_bot = col("is_bot")
    return [
        total(weight, predicted_bot & is_bot).alias("tp"),
        total(weight, predicted_bot & ~is_bot).alias("fp"),
        total(weight, ~predicted_bot & is_bot).alias("fn"),
        total(weight, ~predicted_bot & ~is_bot).alias("tn"),
    ]


def safe_proportion(part: str, complement: str) -> Column:
    """Return ``part / (part + complement)``, or null if both are 0."""
    return try_divide(part, col(part) + col(complement))


def with_classification_metrics(counts: DataFrame) -> DataFrame:
    """Add ``precision``, ``recall`` and ``fp_rate`` to confusion matrix counts."""
    return counts.withColumns(
        {
            "precision": safe_proportion("tp", "fp"),
            "recall": safe_proportion("tp", "fn"),
            "fp_rate": safe_proportion("fp", "tn"),
        }
    )

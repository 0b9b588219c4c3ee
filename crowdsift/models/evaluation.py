"""Evaluate scorers on held-out validation sessions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    floor,
    posexplode,
    try_divide,
)

from crowdsift.functions.actions import STANDARD_THRESHOLDS
from crowdsift.functions.stats import total
from crowdsift.operators.labels import with_classification_metrics
from crowdsift.operators.ordered import with_running_aggregates
from crowdsift.operators.scoring import Scorer

# Number of buckets used to rank risk scores, so that no single task sorts all of them.
_RANK_BUCKETS = 10_000


class EvaluationMetrics(NamedTuple):
    """A scorer's metrics on validation sessions. Undefined metrics are ``None``."""

    validation_sessions: int = 0
    auc: float | None = None
    precision: float | None = None
    recall: float | None = None
    fp_rate: float | None = None


def evaluate(
    labelled: DataFrame,
    scorers: Sequence[Scorer],
    threshold: float = STANDARD_THRESHOLDS.challenge,
) -> list[EvaluationMetrics]:
    """Compute each scorer's metrics on the ``validation`` split in a single pass.

    Each session counts once and is predicted positive if its mean risk is at least ``threshold``.
    ``auc`` is the probability that a bot scores above a real viewer, with ties counted as half.
    """
    risks = posexplode(array(*[scorer.score() for scorer in scorers])).alias(
        "scorer", "risk"
    )
    counts_by_risk = (
        labelled.filter("split = 'validation'")
        .select("session_id", "is_bot", risks)
        .groupBy("scorer", "session_id", "is_bot")
        # Average as decimals so that equal means tie regardless of summation order.
        .agg(avg(col("risk").cast("decimal(21,20)")).cast("double").alias("risk"))
        .groupBy("scorer", "risk")
        .agg(
            count_if("is_bot").alias("bots"), count_if(~col("is_bot")).alias("viewers")
        )
    )
    bucket = floor(col("risk") * _RANK_BUCKETS)
    ranked = with_running_aggregates(
        counts_by_risk,
        ["scorer"],
        ["risk"],
        {"so_far": (F.sum, "viewers")},
        bucket=bucket,
    )
    u_statistic = F.sum(col("bots") * col("outranked"))
    is_positive = col("risk") >= threshold
    counts = (
        ranked.withColumn("outranked", col("so_far") - col("viewers") / 2)
        .groupBy("scorer")
        .agg(
            F.sum(col("bots") + col("viewers")).alias("validation_sessions"),
            try_divide(try_divide(u_statistic, F.sum("bots")), F.sum("viewers")).alias(
                "auc"
            ),
            total("bots", is_positive).alias("tp"),
            total("viewers", is_positive).alias("fp"),
            total("bots", ~is_positive).alias("fn"),
            total("viewers", ~is_positive).alias("tn"),
        )
    )
    metric_rows = (
        with_classification_metrics(counts)
        .select("scorer", *EvaluationMetrics._fields)
        .collect()
    )
    metrics_by_scorer = {
        index: EvaluationMetrics(*values) for index, *values in metric_rows
    }
    return [
        metrics_by_scorer.get(index, EvaluationMetrics())
        for index in range(len(scorers))
    ]

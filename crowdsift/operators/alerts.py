"""Alerting on metrics that breach a threshold for consecutive minutes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, sequence, struct

from crowdsift.functions.times import DAY, MINUTE, floor_time, add_seconds
from crowdsift.operators.ordered import merge_intervals


@dataclass(frozen=True)
class AlertRule:
    """Fires once ``measure`` has stayed above (or ``below``) the threshold for ``hold_minutes``."""

    name: str
    measure: str
    threshold: float
    hold_minutes: int
    below: bool = False

    def reading(self) -> Column:
        """Evaluate the rule for one minute. ``badness`` is signed so that higher is always worse."""
        sign = -1.0 if self.below else 1.0
        signed_value = col(self.measure) * sign
        return struct(
            lit(self.name).alias("alert"),
            lit(self.hold_minutes * MINUTE).alias("hold"),
            lit(sign).alias("sign"),
            signed_value.alias("badness"),
            (signed_value > self.threshold * sign).alias("breached"),
        )


def compute_rolling_counts(df: DataFrame, **count_exprs: Column) -> DataFrame:
    """Compute counts per ``minute``, including each row from ``first_minute`` to ``last_minute``.

    Rows are pre-aggregated by minute range to keep the explode cheap.
    """
    preaggregated = df.groupBy("first_minute", "last_minute").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    minute = explode(
        sequence("first_minute", "last_minute", F.expr("INTERVAL 1 MINUTE"))
    )
    exploded = preaggregated.withColumn("minute", minute)
    return exploded.groupBy("minute").agg(
        *[F.sum(name).alias(name) for name in count_exprs]
    )


def find_alerts(minute_metrics: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Find threshold breaches that last long enough to fire a rule, given one row per ``minute``.

    A missing minute or a null measure ends a breach. The result has ``alert``, ``started_at``,
    ``fired_at``, ``ended_at`` and ``worst_value``.
    """
    if not rules or len({rule.name for rule in rules}) < len(rules):
        raise ValueError("give at least one alert rule, each with a name of its own")
    rule_keys = ["alert", "hold", "sign"]
    interval_columns = ("started_at", "ended_at")
    breaches = (
        minute_metrics.select(
            "minute", inline(array(*[rule.reading() for rule in rules]))
        )
        .filter("breached")
        .withColumns(
            {
                **dict.fromkeys(interval_columns, col("minute")),
                "day": floor_time("minute", DAY),
            }
        )
    )
    for keys in (
        [*rule_keys, "day"],
        rule_keys,
    ):  # Merge within each day, then across days.
        breaches = merge_intervals(
            breaches,
            keys,
            interval_columns,
            2 * MINUTE,
            [F.max("badness").alias("badness")],
        )
    return breaches.select(
        "alert",
        "started_at",
        add_seconds("started_at", col("hold")).alias("fired_at"),
        "ended_at",
        (col("badness") * col("sign")).alias("worst_value"),
    ).filter("fired_at <= ended_at")

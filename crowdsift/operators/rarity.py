"""Compute JA4 fingerprint rarity over the trailing day, as of each window's end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    isnotnull,
    lead,
    lit,
    sequence,
    stack,
    timestamp_seconds,
    unix_seconds,
)

from crowdsift.functions.text import is_non_empty
from crowdsift.functions.times import DAY, FIVE_MINUTES
from crowdsift.runtime import materialize


def trailing_rarity(requests: DataFrame, lookback_seconds: int = DAY) -> DataFrame:
    """Compute ``rarity`` at window end for each observed ``ja4`` and ``window_start``.

    Rarity is 1 minus the ratio of a fingerprint's request count over ``lookback_seconds`` to that
    of the most frequent one. A rolling count changes only when a window enters or leaves the
    lookback, so only change points are stored; each window takes the maximum count in effect.
    """
    window = floor(unix_seconds("ts") / FIVE_MINUTES).alias("window")
    counts = (
        requests.filter(is_non_empty("ja4") & isnotnull("ts"))
        .groupBy("ja4", window)
        .count()
    )
    expiry_window = col("window") + lookback_seconds // FIVE_MINUTES
    count = col("count")
    window_spec = Window.partitionBy("ja4").orderBy("window")
    change_points = materialize(
        counts.select("ja4", stack(lit(2), "window", count, expiry_window, -count))
        .toDF("ja4", "window", "change")
        .groupBy("ja4", "window")
        .agg(F.sum("change").alias("change"), (F.max("change") > 0).alias("seen"))
        .withColumn("level", F.sum("change").over(window_spec))
        .withColumn("last", lead("window").over(window_spec) - 1)
        .filter("level > 0")
    )
    max_counts = (
        change_points.groupBy("window", "last")
        .agg(F.max("level").alias("level"))
        .select(explode(sequence("window", "last")).alias("window"), "level")
        .groupBy("window")
        .agg(F.max("level").alias("highest"))
    )
    return (
        change_points.filter("seen")
        .join(max_counts.hint("rebalance"), "window")
        .select(
            "ja4",
            timestamp_seconds(col("window") * FIVE_MINUTES).alias("window_start"),
            (1 - col("level") / col("highest")).alias("rarity"),
        )
    )

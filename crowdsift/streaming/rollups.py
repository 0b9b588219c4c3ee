"""Exact, incrementally updated rollups.

Distinct counts and means are not additive, so each batch stores partial aggregates at the grain of
the value being counted. The affected rollup rows are then recomputed from those aggregates.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from crowdsift.functions.actions import ACTIONS, action_counts
from crowdsift.functions.stats import thousandths
from crowdsift.functions.times import ALL_TIME, HOUR, TimeRange, window_start
from crowdsift.operators.features import SESSION_KEY, SESSION_WINDOW_KEY
from crowdsift.runtime import cached
from crowdsift.streaming.job import (
    DRAIN_OPTIONS,
    StreamJob,
    StreamOptions,
    union_with_group_history,
)


class Rollup(StreamJob):
    """Maintains a rollup table grouped by ``keys``. The last key must be ``window_start``."""

    keys: tuple[str, ...]
    sums_schema: str
    rollup_schema: str

    def __init__(
        self, spark: SparkSession, options: StreamOptions = DRAIN_OPTIONS
    ) -> None:
        super().__init__(spark, options)
        layout = {"time": "window_start", "order": ["window_start", *self.keys[:-1]]}
        self.sums = self.table("sums", self.sums_schema, **layout)
        self.rollup = self.table("rollup", self.rollup_schema, key=self.keys, **layout)

    @abstractmethod
    def summed(self, df: DataFrame) -> DataFrame:
        """Compute the additive partial aggregates for a batch."""

    @abstractmethod
    def measures(self) -> list[Column]:
        """Return the expressions that combine partial aggregates into a rollup row."""

    def process(self, df: DataFrame, batch: int) -> None:
        with cached(self.summed(df)) as sums:
            affected = union_with_group_history(
                self.sums, sums, self.keys, batch
            ).groupBy(*self.keys)
            self.append(
                batch, (self.sums, sums), (self.rollup, affected.agg(*self.measures()))
            )

    def result(self, time_range: TimeRange = ALL_TIME) -> DataFrame:
        """Return the rollup rows whose window starts within ``time_range``."""
        return self.rollup.read(time_range)


class ViewerRollup(Rollup):
    """Five-minute request rollup per session. Null strings become empty and null numbers 0."""

    name = "viewer_5m"
    inputs = ("cdn_log",)
    keys = SESSION_WINDOW_KEY
    sums_schema = (
        "channel_id string, session_id string, window_start timestamp, referrer string, "
        "ja4 string, reqs bigint, ttfb_ms double, non200s bigint"
    )
    rollup_schema = (
        "channel_id string, session_id string, window_start timestamp, reqs bigint, "
        "avg_ttfb_ms double, uniq_referrers bigint, non200s bigint, ja4_sample string"
    )

    def prepare(self, requests: DataFrame) -> DataFrame:
        projected = requests.select(
            *SESSION_KEY, window_start(), "referrer", "ja4", "ttfb_ms", "status"
        )
        return projected.fillna("").fillna(0)

    def summed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys, "referrer", "ja4").agg(
            count("*").alias("reqs"),
            F.sum(col("ttfb_ms").cast("double")).alias("ttfb_ms"),
            count_if(col("status") != 200).alias("non200s"),
        )

    def measures(self) -> list[Column]:
        return [
            F.sum("reqs").alias("reqs"),
            (F.sum("ttfb_ms") / F.sum("reqs")).alias("avg_ttfb_ms"),
            count_distinct("referrer").alias("uniq_referrers"),
            F.sum("non200s").alias("non200s"),
            F.max("ja4").alias("ja4_sample"),
        ]


class ChannelRollup(Rollup):
    """Hourly decision rollup per channel."""

    name = "channel_1h"
    inputs = ("decision_log",)
    keys = ("channel_id", "window_start")
    sums_schema = (
        "channel_id string, window_start timestamp, session_id string, decisions bigint, "
        "thousandths bigint, counted bigint, suppressed bigint, challenged bigint, blocked bigint"
    )
    rollup_schema = (
        "channel_id string, window_start timestamp, unique_viewers bigint, total_requests bigint, "
        "avg_risk_score double, counted bigint, suppressed bigint, challenged bigint, "
        "blocked bigint"
    )

    def prepare(self, decisions: DataFrame) -> DataFrame:
        return decisions.select(*SESSION_KEY, window_start(HOUR), "score", "action")

    def summed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys, "session_id").agg(
            count("*").alias("decisions"),
            F.sum(thousandths()).alias("thousandths"),
            *action_counts(),
        )

    def measures(self) -> list[Column]:
        return [
            count_distinct("session_id").alias("unique_viewers"),
            F.sum("decisions").alias("total_requests"),
            (F.sum("thousandths") / F.sum("decisions") / 1000).alias("avg_risk_score"),
            *[F.sum(name).alias(name) for name in ACTIONS.values()],
        ]


def stream_viewer_5m(
    spark: SparkSession, data_dir: str, *, options: StreamOptions = DRAIN_OPTIONS
) -> DataFrame:
    """Maintain the five-minute rollup of requests per channel and session."""
    return ViewerRollup(spark, options).run(data_dir)


def stream_channel_1h(
    spark: SparkSession, data_dir: str, *, options: StreamOptions = DRAIN_OPTIONS
) -> DataFrame:
    """Maintain the hourly rollup of viewers, risk scores and actions per channel.

    ``total_requests`` counts scoring requests, so it equals the number of decisions.
    """
    return ChannelRollup(spark, options).run(data_dir)

"""Streaming jobs for live state: current decisions, active enforcement orders and viewer counts.

Each batch publishes a snapshot of the unexpired entries, so its size scales with the live audience
rather than the stream's age. Jobs evaluate state at a fixed ``as_of`` time and ignore later rows,
or use wall-clock time if ``as_of`` is ``None``.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from crowdsift.functions.actions import ACTIONS, action_counts, adjusted_viewers
from crowdsift.functions.times import (
    DEFAULT_AS_OF,
    FIVE_MINUTES,
    TimeRange,
    add_seconds,
)
from crowdsift.operators.enforcement import (
    current_decisions,
    current_orders,
    to_decision_state,
    is_unexpired,
    filter_valid_orders,
)
from crowdsift.operators.features import SESSION_KEY, filter_identified_requests
from crowdsift.runtime import cached, run_concurrently
from crowdsift.sources.outputs import ORDER_SCHEMA, decision_state
from crowdsift.streaming.job import DRAIN_OPTIONS, StreamJob, StreamOptions

PRESENCE_SECONDS = FIVE_MINUTES


class ExpiringState(StreamJob):
    """Base class for streaming jobs whose state entries expire."""

    def __init__(
        self, spark: SparkSession, options: StreamOptions, as_of: datetime | None
    ) -> None:
        super().__init__(spark, options)
        self.as_of = as_of

    def now(self) -> datetime:
        """Return the reference time for expiry checks."""
        return self.as_of or datetime.now(UTC)

    def so_far(self, df: DataFrame) -> DataFrame:
        """Filter out rows with a timestamp after ``as_of``."""
        return df.filter(TimeRange(end=self.as_of).covers("ts"))


class CurrentDecisions(ExpiringState):
    """Maintains the latest decision per session, with a one-hour TTL from the decision time."""

    name = "current_decisions"
    inputs = ("decision_log",)

    def __init__(
        self, spark: SparkSession, options: StreamOptions, as_of: datetime | None
    ) -> None:
        super().__init__(spark, options, as_of)
        self.state = self.own(decision_state(spark, self.root))

    def prepare(self, decisions: DataFrame) -> DataFrame:
        return to_decision_state(self.so_far(decisions)).filter(
            is_unexpired(self.now())
        )

    def process(self, df: DataFrame, batch: int) -> None:
        entries = self.state.read(before=batch).unionByName(df)
        self.state.replace(current_decisions(entries, self.now()), batch)

    def result(self) -> DataFrame:
        return self.state.read().filter(is_unexpired(self.now())).drop("model_version")


class ActiveOrders(ExpiringState):
    """Maintains the latest enforcement order per session until it expires.

    An expired order must still supersede older, longer-lived orders, however late they arrive.
    Spark's state store therefore holds one order for every session, while the snapshot holds only
    active orders.
    """

    name = "active_orders"
    inputs = ("enforcement_actions",)
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, options: StreamOptions, as_of: datetime | None
    ) -> None:
        super().__init__(spark, options, as_of)
        self.orders = self.table("active_orders", ORDER_SCHEMA, time=None)

    def prepare(self, actions: DataFrame) -> DataFrame:
        return current_orders(self.so_far(filter_valid_orders(actions)))

    def process(self, df: DataFrame, batch: int) -> None:
        latest_orders = current_orders(self.orders.read(before=batch).unionByName(df))
        self.orders.replace(latest_orders.filter(is_unexpired(self.now())), batch)

    def result(self) -> DataFrame:
        return self.orders.read().filter(is_unexpired(self.now()))


class LiveViewers(ExpiringState):
    """Counts sessions seen in the last five minutes by channel and active enforcement action."""

    name = "live_viewers"
    inputs = ("cdn_log", "enforcement_actions")
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, options: StreamOptions, as_of: datetime | None
    ) -> None:
        super().__init__(spark, options, as_of)
        self.enforcement = ActiveOrders(
            spark, replace(options, output=self.root), as_of
        )
        self.watching = self.table(
            "watching",
            "channel_id string, session_id string, expires_at timestamp",
            time=None,
        )
        self.counts = self.table(
            "counts",
            "channel_id string, raw_count bigint, adjusted_count bigint, counted bigint, "
            "suppressed bigint, challenged bigint, blocked bigint, last_updated timestamp, "
            "expires_at timestamp",
            time=None,
        )

    def prepare(self, requests: DataFrame, actions: DataFrame) -> DataFrame:
        activity = filter_identified_requests(self.so_far(requests)).select(
            *SESSION_KEY, add_seconds("ts", PRESENCE_SECONDS).alias("expires_at")
        )
        recent = activity.filter(is_unexpired(self.now()))
        return self.enforcement.prepare(actions).unionByName(
            recent, allowMissingColumns=True
        )

    def process(self, df: DataFrame, batch: int) -> None:
        is_order = col("action").isNotNull()
        with cached(df):
            run_concurrently(
                self.spark,
                lambda: self.enforcement.process(df.filter(is_order), batch),
                lambda: self._watch(df.filter(~is_order), batch),
            )
        self.counts.replace(self._count(), batch)

    def _watch(self, activity: DataFrame, batch: int) -> None:
        active_sessions = (
            self.watching.read(before=batch)
            .unionByName(activity.select(*self.watching.columns))
            .filter(is_unexpired(self.now()))
            .groupBy(*SESSION_KEY)
            .agg(F.max("expires_at").alias("expires_at"))
        )
        self.watching.replace(active_sessions, batch)

    def _count(self) -> DataFrame:
        orders = self.enforcement.result().filter(col("action").isin(*ACTIONS))
        return (
            self.watching.read()
            .join(orders.select("session_id", "action"), "session_id", "left")
            .fillna({"action": "count"})
            .groupBy("channel_id")
            .agg(
                count("*").alias("raw_count"),
                *action_counts(),
                F.max("expires_at").alias("expires_at"),
                add_seconds(F.max("expires_at"), -PRESENCE_SECONDS).alias(
                    "last_updated"
                ),
            )
            .withColumn("adjusted_count", adjusted_viewers())
        )

    def result(self) -> DataFrame:
        return self.counts.read().filter(is_unexpired(self.now())).drop("expires_at")


def stream_current_decisions(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions = DRAIN_OPTIONS,
    as_of: datetime | None = DEFAULT_AS_OF,
) -> DataFrame:
    """Maintain the latest decision per session. Each newer decision resets the one-hour TTL."""
    return CurrentDecisions(spark, options, as_of).run(data_dir)


def stream_active_enforcements(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions = DRAIN_OPTIONS,
    as_of: datetime | None = DEFAULT_AS_OF,
) -> DataFrame:
    """Maintain the active enforcement order per session as orders arrive and expire.

    The latest order supersedes all earlier ones, which lets a moderator override a block.
    """
    return ActiveOrders(spark, options, as_of).run(data_dir)


def stream_live_viewers(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions = DRAIN_OPTIONS,
    as_of: datetime | None = DEFAULT_AS_OF,
) -> DataFrame:
    """Maintain live viewer counts per channel, both raw and adjusted for active orders."""
    return LiveViewers(spark, options, as_of).run(data_dir)

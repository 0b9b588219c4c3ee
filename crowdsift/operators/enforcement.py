"""Enforcement orders, per-session enforcement state and audit log entries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    map_from_arrays,
    struct,
    unix_seconds,
    when,
)

from crowdsift.functions.actions import ACTIONS, STANDARD_THRESHOLDS, Cuts
from crowdsift.functions.times import (
    FIRST_SECOND,
    HOUR,
    LAST_SECOND,
    timestamp_literal,
    add_seconds,
)
from crowdsift.operators.messages import filter_accepted, missing_field_reason
from crowdsift.operators.scoring import with_reason_text

DECISION_TTL_SECONDS = HOUR
DEFAULT_ORDER_DURATION_SECONDS = 300
# A session's current decision or order is the row that sorts highest by these columns. Columns
# after ``ts`` are tiebreakers that make the result independent of arrival order.
DECISION_PRECEDENCE = ("ts", "score", "action", "model_version", "reasons")
ORDER_PRECEDENCE = ("ts", "duration_seconds", "action", "reason", "channel_id")

_AUDIT_COLUMNS = {
    "ts": "timestamp",
    "event_type": "string",
    "session_id": "string",
    "channel_id": "string",
    "action": "string",
    "score": "double",
    "confidence": "double",
    "reasons": "array<string>",
    "model_version": "string",
    "duration_seconds": "bigint",
    "reason": "string",
}
AUDIT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _AUDIT_COLUMNS.items()
)


def validate_orders(orders: DataFrame) -> DataFrame:
    """Add ``expires_at``, and a ``reject_reason`` for null fields or an out-of-range expiry.

    Any action string is accepted, as is a zero or negative duration, which clears the session.
    """
    with_expiry = orders.withColumn(
        "expires_at", add_seconds("ts", col("duration_seconds"))
    )
    expiry_in_range = unix_seconds("expires_at").between(FIRST_SECOND, LAST_SECOND)
    reject_reason = coalesce(
        missing_field_reason(["session_id", *ORDER_PRECEDENCE]),
        when(expiry_in_range, None).otherwise("expiry_out_of_range"),
    )
    return with_expiry.withColumn("reject_reason", reject_reason)


def filter_valid_orders(orders: DataFrame) -> DataFrame:
    """Return the orders that pass ``validate_orders``."""
    return filter_accepted(validate_orders(orders)).drop("reject_reason")


def build_orders_from_scores(
    decisions: DataFrame,
    thresholds: Cuts = STANDARD_THRESHOLDS,
    durations: Mapping[str, int] | None = None,
) -> DataFrame:
    """Build an expiring order from each decision's ``score``. ``durations`` maps actions to seconds."""
    seconds_by_action = {
        **dict.fromkeys(ACTIONS, DEFAULT_ORDER_DURATION_SECONDS),
        **(durations or {}),
    }
    if len(seconds_by_action) > len(ACTIONS):
        raise ValueError(
            f"durations name unknown actions: {sorted(seconds_by_action.keys() - ACTIONS)}"
        )
    duration_map = map_from_arrays(
        lit([*seconds_by_action]), lit([*seconds_by_action.values()])
    )
    duration = duration_map[col("action")].cast("bigint")
    return decisions.withColumn("action", thresholds.action("score")).withColumns(
        {
            "reason": concat(lit("risk_score_"), col("score").cast("decimal(4,3)")),
            "duration_seconds": duration,
            "expires_at": add_seconds("ts", duration),
            "challenge_issued": col("action") == "challenge",
        }
    )


def _get_latest_per_session(df: DataFrame, precedence: Sequence[str]) -> DataFrame:
    other_columns = [
        name for name in df.columns if name not in ("session_id", *precedence)
    ]
    latest = df.groupBy("session_id").agg(
        F.max(struct(*precedence, *other_columns)).alias("state")
    )
    return latest.select("session_id", "state.*")


def current_orders(orders: DataFrame) -> DataFrame:
    """Return the latest order for each session, even if it has expired.

    The latest order supersedes earlier ones, including those with a longer duration. This is a
    plain aggregation, so it also works on streaming DataFrames.
    """
    return _get_latest_per_session(orders, ORDER_PRECEDENCE)


def to_decision_state(decisions: DataFrame) -> DataFrame:
    """Convert decisions to current-decision state entries with a one-hour TTL."""
    return with_reason_text(decisions).select(
        "session_id",
        *DECISION_PRECEDENCE,
        add_seconds("ts", DECISION_TTL_SECONDS).alias("expires_at"),
    )


def current_decisions(decision_state: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest unexpired decision for each session."""
    return _get_latest_per_session(
        decision_state.filter(is_unexpired(as_of)), DECISION_PRECEDENCE
    )


def is_unexpired(as_of: datetime) -> Column:
    """Return a predicate that is true when ``expires_at`` is after ``as_of``."""
    return col("expires_at") > timestamp_literal(as_of)


def _to_audit_entries(
    df: DataFrame, event_type: str, *detail_columns: str
) -> DataFrame:
    populated_columns = {
        "ts",
        "event_type",
        "session_id",
        "channel_id",
        "action",
        *detail_columns,
    }
    return df.withColumn("event_type", lit(event_type)).select(
        *[
            name if name in populated_columns else lit(None).cast(data_type).alias(name)
            for name, data_type in _AUDIT_COLUMNS.items()
        ]
    )


def decisions_to_audit_entries(decisions: DataFrame) -> DataFrame:
    """Convert decisions to audit log entries."""
    return _to_audit_entries(
        decisions, "decision", "score", "confidence", "reasons", "model_version"
    )


def orders_to_audit_entries(orders: DataFrame) -> DataFrame:
    """Convert enforcement orders to audit log entries."""
    return _to_audit_entries(orders, "enforcement_action", "duration_seconds", "reason")

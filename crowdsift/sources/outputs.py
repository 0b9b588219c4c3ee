"""Output tables shared by multiple jobs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession

from crowdsift.operators.enforcement import AUDIT_SCHEMA, ORDER_PRECEDENCE
from crowdsift.sources.schemas import SESSION_SORT_ORDER, LAYOUTS
from crowdsift.sources.store import Table

ORDER_SCHEMA = (
    "session_id string, channel_id string, action string, reason string, ts timestamp, "
    "duration_seconds bigint, expires_at timestamp"
)


def quarantine(spark: SparkSession, root: str, name: str) -> Table:
    """Return the table of an input's rejected rows, stored as received plus ``reject_reason``."""
    schema = LAYOUTS[name].schema
    # A rejected row's event time is unreliable, so only partition by ingestion time.
    time_col = "received_at" if "received_at" in schema else None
    return Table(
        spark,
        root,
        f"rejected_{name}",
        f"{schema}, reject_reason string",
        time=time_col,
    )


def player_event_table(spark: SparkSession, root: str) -> Table:
    """Return the table of typed player events."""
    schema = (
        "event_id string, ts timestamp, session_id string, viewer_id string, channel_id string, "
        "event_type string, bitrate bigint, stall_ms bigint, buffer_len_ms bigint, "
        "error_code string, segment_sn bigint, bytes bigint, load_time_ms double, ttfb_ms double, "
        "playhead_s double"
    )
    return Table(spark, root, "player_events", schema, order=SESSION_SORT_ORDER)


def beacon_quarantine(spark: SparkSession, root: str) -> Table:
    """Return the rejected beacons table. ``data`` is a JSON string, as maps are not comparable."""
    table = quarantine(spark, root, "player_beacons")
    return replace(table, schema=table.schema.replace("map<string,string>", "string"))


def audit_log(spark: SparkSession, root: str, name: str = "audit_log") -> Table:
    """Return the compliance log table: one JSON record per decision and per enforcement order."""
    return Table(spark, root, name, AUDIT_SCHEMA, order=["ts"], file_format="json")


def order_state(spark: SparkSession, root: str) -> Table:
    """Return the table of each session's current enforcement order.

    Expired orders are retained so that older orders cannot become current again.
    """
    return Table(
        spark,
        root,
        "current_orders",
        ORDER_SCHEMA,
        time=None,
        key=["session_id"],
        precedence=ORDER_PRECEDENCE,
    )


def decision_state(spark: SparkSession, root: str) -> Table:
    """Return the table of each session's current, unexpired decision."""
    schema = (
        "session_id string, ts timestamp, score double, action string, model_version string, "
        "reasons string, expires_at timestamp"
    )
    return Table(spark, root, "current_decisions", schema, time=None)

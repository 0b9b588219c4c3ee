"""Schema definitions for the input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableLayout:
    """A table's schema and the sort order of rows within its files."""

    schema: str
    order: tuple[str, ...] = ()


SESSION_SORT_ORDER = ("channel_id", "session_id", "ts")
MESSAGE_SCHEMA = "msg_id bigint, received_at timestamp, payload string"

LAYOUTS = {
    "cdn_log": TableLayout(
        "ts timestamp, request_id string, channel_id string, session_id string, client_ip string, "
        "user_agent string, referrer string, host string, path string, query string, status int, "
        "ttfb_ms bigint, resp_bytes bigint, country string, asn bigint, ja3 string, ja4 string, "
        "cmcd map<string,string>, event_type string, cookie_id string",
        SESSION_SORT_ORDER,
    ),
    "cdn_messages": TableLayout(MESSAGE_SCHEMA),
    "player_beacons": TableLayout(
        "session_id string, viewer_id string, channel_id string, event_type string, "
        "ts timestamp, data map<string,string>",
        SESSION_SORT_ORDER,
    ),
    "chat_events": TableLayout(
        "ts timestamp, channel_id string, user_id string, event_type string, message_len int, "
        "is_subscriber boolean",
        ("channel_id", "ts"),
    ),
    "edge_challenges": TableLayout(
        "ts timestamp, session_id string, request_id string, outcome string, provider string, "
        "risk_score double",
        ("session_id", "ts"),
    ),
    "score_requests": TableLayout("call_id bigint, received_at timestamp, body string"),
    "decision_log": TableLayout(
        "ts timestamp, session_id string, channel_id string, score double, confidence double, "
        "reasons array<string>, action string, model_version string",
        SESSION_SORT_ORDER,
    ),
    "decision_messages": TableLayout(MESSAGE_SCHEMA),
    "enforcement_actions": TableLayout(
        "session_id string, channel_id string, action string, duration_seconds bigint, "
        "reason string, ts timestamp"
    ),
    "manual_reviews": TableLayout(
        "session_id string, review_date timestamp, manual_review_result string"
    ),
    "appeals": TableLayout("session_id string, filed_at timestamp, outcome string"),
    "api_access_log": TableLayout("line string"),
    "ip_asn": TableLayout(
        "ip_start string, ip_end string, asn bigint, as_org string, country string, "
        "is_hosting_provider boolean"
    ),
}


def validate_schema(df: DataFrame, table_name: str) -> None:
    """Raise ``ValueError`` if any of the table's columns is missing or has the wrong type."""
    dtypes = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {dtypes.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in StructType.fromDDL(LAYOUTS[table_name].schema)
        if dtypes.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(
            f"{table_name} does not match its schema: {'; '.join(mismatches)}"
        )

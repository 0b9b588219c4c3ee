"""Parse raw feeds into typed rows. Invalid rows are retained and tagged with a reject reason."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    is_variant_null,
    lit,
    map_entries,
    struct,
    timestamp_seconds,
    when,
)
from pyspark.sql.types import StructType

from crowdsift.functions import json_values
from crowdsift.functions.actions import ACTIONS
from crowdsift.functions.cmcd import map_from_entries_keep_last
from crowdsift.functions.text import (
    digits,
    finite_number,
    parse_integer,
    is_non_empty,
    null_if_empty,
)
from crowdsift.functions.times import LAST_SECOND, MINUTE, floor_time, parse_iso
from crowdsift.operators.skew import top_k_per_key, ensure_min_parallelism
from crowdsift.sources.schemas import LAYOUTS

_TELEMETRY_TYPE = "map<string,string>"
_SIGNED_FIELDS = ("duration_seconds",)


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return rows without a ``reject_reason``."""
    return parsed.filter(col("reject_reason").isNull())


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return rows with a ``reject_reason``."""
    return parsed.filter(col("reject_reason").isNotNull())


def missing_field_reason(columns: Sequence[str]) -> Column:
    """Return ``missing_<name>`` for the first null column, or null if all are present."""
    return coalesce(*[when(col(name).isNull(), f"missing_{name}") for name in columns])


def _parse_json(df: DataFrame, raw_col: str, schema: str) -> DataFrame:
    return ensure_min_parallelism(df).withColumn(
        "json", json_values.json_object(raw_col, schema)
    )


def _with_reject_reason(typed: DataFrame, reason: Column, raw_col: str) -> DataFrame:
    """Add ``reject_reason``. Only rejected rows keep their raw text, so it can be quarantined."""
    validated = typed.withColumn("reject_reason", reason).drop("readable")
    return validated.withColumn(
        raw_col, when(col("reject_reason").isNotNull(), col(raw_col))
    )


def _extract_typed_columns(
    messages: DataFrame, table: str, fields: Sequence[str] | None = None
) -> DataFrame:
    """Extract a table's columns from the payload and add ``readable``. Mistyped values are null."""
    types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(LAYOUTS[table].schema)
        if fields is None or field.name in fields
    }

    def parse_field(name: str) -> Column:
        raw = col("json")[name]
        if types[name] == "timestamp":
            return parse_iso(raw)
        if types[name] == "string":
            return json_values.string(raw)
        if types[name] == _TELEMETRY_TYPE:
            entries = map_entries(json_values.get_field_verbatim("payload", name, raw))
            return when(raw.isNotNull(), map_from_entries_keep_last(entries))
        if types[name] == "double":
            return finite_number(raw)
        if types[name] == "boolean":
            return when(raw.isin("true", "false"), raw == "true")
        return (
            parse_integer(raw) if name in _SIGNED_FIELDS else digits(raw, types[name])
        )

    decode_as = {"string": "variant", _TELEMETRY_TYPE: _TELEMETRY_TYPE}
    schema = ", ".join(
        f"{name} {decode_as.get(dtype, 'string')}" for name, dtype in types.items()
    )
    return _parse_json(messages, "payload", schema).select(
        *messages.columns,
        col("json").isNotNull().alias("readable"),
        *[parse_field(name).alias(name) for name in types],
    )


def parse_events(messages: DataFrame, table: str) -> DataFrame:
    """Parse messages into a table's columns. Anything but a JSON object is ``malformed``."""
    return _with_reject_reason(
        _extract_typed_columns(messages, table),
        when(~col("readable"), "malformed"),
        "payload",
    )


def parse_requests(
    messages: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Parse CDN request messages into the request log's columns, optionally pruned to ``fields``.

    A message is rejected as ``malformed`` if it is not a JSON object, as ``missing_id`` if its
    session or channel id is null or empty, and as ``bad_ts`` if it has no valid timestamp. A type
    mismatch in any other field yields null.
    """
    selected_fields = (
        None if fields is None else ["ts", "channel_id", "session_id", *fields]
    )
    typed = _extract_typed_columns(messages, "cdn_log", selected_fields)
    reason = (
        when(~col("readable"), "malformed")
        .when(~(is_non_empty("session_id") & is_non_empty("channel_id")), "missing_id")
        .when(col("ts").isNull(), "bad_ts")
    )
    return _with_reject_reason(typed, reason, "payload")


def request_dedup_keys() -> list[Column]:
    """Return the deduplication keys: timestamp and request id, falling back to the message id."""
    fallback_id = when(~is_non_empty("request_id"), col("msg_id"))
    return [col("ts"), col("request_id"), fallback_id.alias("carrier")]


def deduplicate_requests(parsed: DataFrame) -> DataFrame:
    """Keep the accepted message with the lowest ``msg_id`` for each request."""
    return top_k_per_key(filter_accepted(parsed), request_dedup_keys(), ["msg_id"])


def count_messages_per_minute(parsed: DataFrame) -> DataFrame:
    """Count total, malformed and incomplete messages by arrival ``minute``. Counts are additive."""
    reason = col("reject_reason")
    return parsed.groupBy(floor_time("received_at", MINUTE).alias("minute")).agg(
        count("*").alias("messages"),
        count_if(reason == "malformed").alias("malformed"),
        count_if(reason.isin("missing_id", "bad_ts")).alias("incomplete"),
    )


def feed_health(counts: DataFrame) -> DataFrame:
    """Roll up ``count_messages_per_minute`` results into volume and reject rates per ``minute``."""
    message_count = F.sum("messages")
    return counts.groupBy("minute").agg(
        message_count.alias("messages"),
        (message_count / MINUTE).alias("events_per_second"),
        *[
            (F.sum(kind) / message_count).alias(f"{kind}_rate")
            for kind in ("malformed", "incomplete")
        ],
    )


def parse_decisions(messages: DataFrame) -> DataFrame:
    """Parse decision messages into the decision table's columns.

    ``feed`` identifies the producer: ``stream`` sends ``ts`` in epoch seconds, ``api`` as a string.
    """
    field_names = StructType.fromDDL(LAYOUTS["decision_log"].schema).fieldNames()
    schema = ", ".join(f"{name} variant" for name in field_names)
    record = col("json")
    from_api = json_values.is_string(record["ts"])
    seconds = json_values.whole_number(record["ts"])
    timestamp = when(from_api, parse_iso(json_values.string(record["ts"]))).when(
        seconds.between(0, LAST_SECOND), timestamp_seconds(seconds)
    )
    typed = _parse_json(messages, "payload", schema).select(
        *messages.columns,
        record.isNotNull().alias("readable"),
        when(from_api, "api").otherwise("stream").alias("feed"),
        timestamp.alias("ts"),
        json_values.as_string_array(record["reasons"]).alias("reasons"),
        *[
            json_values.as_finite_number(record[name]).alias(name)
            for name in ("score", "confidence")
        ],
        *[
            json_values.string(record[name]).alias(name)
            for name in ("session_id", "channel_id", "action", "model_version")
        ],
    )
    reason = coalesce(
        when(~col("readable"), "malformed"),
        missing_field_reason(["session_id", "channel_id", "score", "action"]),
        when(~col("score").between(0, 1), "bad_score")
        .when(~col("action").isin(*ACTIONS), "bad_action")
        .when(col("ts").isNull(), "bad_ts"),
    )
    return _with_reject_reason(typed, reason, "payload")


class _FieldSpec(NamedTuple):
    """Parsing rules for a submitted feature. Optional fields without a default are nullable."""

    read: Callable[[Column], Column]
    optional: bool = False
    default: float | str | None = None

    def value(self, raw: Column) -> Column:
        return when(raw.isNull(), lit(self.default)).otherwise(self.read(raw))

    def is_invalid(self, raw: Column, value: Column) -> Column:
        if self.optional and self.default is None:
            return value.isNull() & raw.isNotNull() & ~is_variant_null(raw)
        return value.isNull()


_ID_COLUMNS = ("session_id", "channel_id")
_SUBMITTED_FEATURES = {
    "session_id": _FieldSpec(json_values.string),
    "channel_id": _FieldSpec(json_values.string),
    "reqs_per_min": _FieldSpec(json_values.number),
    "unique_segments": _FieldSpec(json_values.whole_number),
    "avg_ttfb_ms": _FieldSpec(json_values.number),
    "cadence_std_ms": _FieldSpec(json_values.number),
    "non200_rate": _FieldSpec(json_values.number),
    "cmcd_bl_avg": _FieldSpec(json_values.number, optional=True),
    "cmcd_br_changes": _FieldSpec(json_values.whole_number, optional=True, default=0),
    "ja4_rarity_score": _FieldSpec(json_values.number, optional=True, default=0.0),
    "asn_type": _FieldSpec(json_values.string, optional=True, default="unknown"),
    "referrer_entropy": _FieldSpec(json_values.number, optional=True, default=0.0),
}


def parse_score_requests(requests: DataFrame) -> DataFrame:
    """Parse scoring service requests into ids and a ``features`` struct with defaults applied.

    Validates types but not ranges. ``reject_reason`` lists every missing or invalid field.
    """
    feature_schema = ", ".join(f"{name} variant" for name in _SUBMITTED_FEATURES)
    schema = (
        f"session_id variant, channel_id variant, features struct<{feature_schema}>"
    )
    submitted = col("json.features")
    features = col("features")
    typed = _parse_json(requests, "body", schema).select(
        "*",
        *[json_values.string(col("json")[name]).alias(name) for name in _ID_COLUMNS],
        struct(
            *[
                spec.value(submitted[name]).alias(name)
                for name, spec in _SUBMITTED_FEATURES.items()
            ]
        ).alias("features"),
    )
    invalid_fields = [when(col(name).isNull(), name) for name in _ID_COLUMNS] + [
        when(spec.is_invalid(submitted[name], features[name]), f"features.{name}")
        for name, spec in _SUBMITTED_FEATURES.items()
    ]
    validated = typed.withColumns(
        {
            "readable": col("json").isNotNull(),
            "faults": concat_ws(", ", *invalid_fields),
        }
    )
    reason = when(~col("readable"), "not a JSON object").otherwise(
        concat(lit("missing or of the wrong type: "), null_if_empty("faults"))
    )
    return _with_reject_reason(validated, reason, "body").drop("json", "faults")

"""Compliance jobs: audit logging, masking, data erasure and pseudonymization."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, stack, transform_values, when

from crowdsift.functions.text import masked, is_non_empty, pseudonymize
from crowdsift.operators.enforcement import (
    decisions_to_audit_entries,
    orders_to_audit_entries,
    filter_valid_orders,
)
from crowdsift.operators.privacy import DeletionList
from crowdsift.operators.scoring import with_reason_text
from crowdsift.plans.storage import for_each_table
from crowdsift.runtime import output_folder
from crowdsift.sources.outputs import audit_log
from crowdsift.sources.tables import event_table, read_table

EXAMPLE_SECRET = "example-secret"

_ERASED_TABLES = (
    "cdn_log",
    "edge_challenges",
    "chat_events",
    "player_beacons",
    "decision_log",
)
_PERSONAL_COLUMNS = {
    "cdn_log": ("client_ip", "user_agent", "cookie_id"),
    "player_beacons": ("viewer_id",),
    "chat_events": ("user_id",),
}


def audit_trail(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append all decisions and valid enforcement orders to a JSON audit log.

    Entries already in the log are skipped. Returns the full log, read back from storage.
    """
    decisions = decisions_to_audit_entries(read_table(spark, data_dir, "decision_log"))
    orders = orders_to_audit_entries(
        filter_valid_orders(read_table(spark, data_dir, "enforcement_actions"))
    )
    log = audit_log(spark, output_folder(spark, output))
    log.append_missing(decisions.unionByName(orders))
    return with_reason_text(log.read())


def masked_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decisions for analysts, with each session ID masked except for its prefix."""
    return with_reason_text(read_table(spark, data_dir, "decision_log")).select(
        "ts",
        masked("session_id").alias("session_id"),
        "channel_id",
        "score",
        "reasons",
        "action",
    )


def erase_viewers(
    spark: SparkSession, data_dir: str, *, viewers: DataFrame, output: str | None = None
) -> DataFrame:
    """Process deletion requests by writing copies of the tables without the given viewers.

    ``viewers`` must have a ``viewer_id`` column; sessions are resolved through the player beacons.
    Raw events are deleted. Decisions must be retained, so their session ID is masked instead. Each
    copy is read back and validated, and the job fails unless it contains exactly the expected rows.
    This can happen if ``output`` was written for a different deletion list or before the source
    changed. Returns the original, deleted and masked row counts per table.
    """
    output_dir = output_folder(spark, output)
    deletion_list = DeletionList(viewers, read_table(spark, data_dir, "player_beacons"))

    def erase_from_table(name: str) -> DataFrame:
        source = read_table(spark, data_dir, name)
        target = event_table(spark, output_dir, name)
        return deletion_list.erase(source, target, mask=name == "decision_log")

    return for_each_table(spark, _ERASED_TABLES, erase_from_table)


def pseudonymize_events(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    secret: str = EXAMPLE_SECRET,
) -> DataFrame:
    """Copy the event tables, replacing IPs, user agents, cookies and viewer IDs with keyed tokens.

    Tokens are deterministic across tables, so joins and counts still work. The default ``secret``
    is public and for demonstration only. The secret is never written to the output, but it can be
    recovered from query plans, so restrict access to Spark event logs. Returns the row count and
    the first and last timestamps per token.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    output_dir = output_folder(spark, output)

    def pseudonymize_viewer_id(key: Column, value: Column) -> Column:
        return when(key == "viewer_id", pseudonymize(value, secret)).otherwise(value)

    def pseudonymize_table(name: str) -> DataFrame:
        pii_cols = _PERSONAL_COLUMNS[name]
        pseudonymized_cols = {
            column: pseudonymize(column, secret) for column in pii_cols
        }
        if name == "player_beacons":
            pseudonymized_cols["data"] = transform_values(
                "data", pseudonymize_viewer_id
            )
        target = event_table(spark, output_dir, name)
        target.replace(
            read_table(spark, data_dir, name).withColumns(pseudonymized_cols)
        )
        tokens = stack(lit(len(pii_cols)), *chain(*[(lit(c), c) for c in pii_cols]))
        return (
            target.read()
            .select("ts", tokens.alias("column_name", "token"))
            .filter(is_non_empty("token"))
            .groupBy("column_name", "token")
            .agg(
                count("*").alias("row_count"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
        )

    return for_each_table(spark, _PERSONAL_COLUMNS, pseudonymize_table)

"""Session enforcement: orders, manual reviews, appeals and threshold impact analysis."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    lower,
    trim,
    trunc,
    when,
)

from crowdsift.functions.actions import (
    INCIDENT_THRESHOLDS,
    STANDARD_THRESHOLDS,
    Cuts,
    action_severity,
)
from crowdsift.functions.stats import total
from crowdsift.functions.text import empty_if_null, is_non_empty
from crowdsift.functions.times import (
    DEFAULT_AS_OF,
    TimeRange,
    add_seconds,
    stamped_id,
    utc_day,
)
from crowdsift.operators.enforcement import (
    DECISION_TTL_SECONDS,
    ORDER_PRECEDENCE,
    orders_to_audit_entries,
    validate_orders,
    current_orders,
    build_orders_from_scores,
    is_unexpired,
    filter_valid_orders,
)
from crowdsift.operators.labels import safe_proportion, filter_valid_reviews
from crowdsift.operators.messages import filter_rejected
from crowdsift.operators.ordered import asof_join
from crowdsift.operators.skew import (
    lookup_join,
    filter_by_keys,
    with_global_rank,
    subtract_rows,
)
from crowdsift.runtime import run_concurrently, output_folder
from crowdsift.sources.outputs import ORDER_SCHEMA, audit_log, order_state, quarantine
from crowdsift.sources.store import Table
from crowdsift.sources.tables import read_table

_ORDER_COLUMNS = ("ts", "session_id", "channel_id", "action")
_RESTRICTIVE_ACTIONS = ("suppress", "challenge", "block")


def _upsert_orders(state: Table, orders: DataFrame) -> None:
    """Upsert orders into the state table, writing only sessions whose current order changes."""
    state.append_missing(
        current_orders(state.read().unionByName(orders.select(*state.columns)))
    )


def apply_enforcement_actions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply enforcement orders from moderators and external systems.

    Invalid orders are quarantined. Valid ones get an id and an expiry and are appended to the audit
    log, and each session's latest is upserted into ``current_orders``. Returns every valid order,
    flagged ``is_current`` if it is the latest and ``is_active`` if it is also unexpired.
    """
    root = output_folder(spark, output)
    actions = read_table(spark, data_dir, "enforcement_actions")
    orders = filter_valid_orders(actions)
    invalid_orders = filter_rejected(validate_orders(actions))
    started_orders = orders.filter(TimeRange(end=as_of).covers("ts"))
    run_concurrently(
        spark,
        lambda: quarantine(spark, root, "enforcement_actions").append_missing(
            invalid_orders
        ),
        lambda: audit_log(spark, root).append_missing(orders_to_audit_entries(orders)),
        lambda: _upsert_orders(order_state(spark, root), started_orders),
    )
    current = current_orders(started_orders)
    non_current = subtract_rows(orders, current).withColumn("is_current", lit(False))
    return non_current.unionByName(current.withColumn("is_current", lit(True))).select(
        stamped_id("session_id", "ts").alias("action_id"),
        *_ORDER_COLUMNS,
        "duration_seconds",
        "reason",
        "expires_at",
        "is_current",
        (col("is_current") & is_unexpired(as_of)).alias("is_active"),
    )


def derive_enforcement(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cuts: Cuts = STANDARD_THRESHOLDS,
    durations: Mapping[str, int] | None = None,
) -> DataFrame:
    """Derive time-limited orders from stored risk scores, ignoring the stored action.

    Every order is written to the audit log, each session's latest to ``current_orders``, and those
    that require a challenge to ``challenges_to_issue``.
    """
    root = output_folder(spark, output)
    orders = build_orders_from_scores(
        read_table(spark, data_dir, "decision_log"), cuts, durations
    )
    challenges = Table(spark, root, "challenges_to_issue", ORDER_SCHEMA, order=["ts"])
    run_concurrently(
        spark,
        lambda: challenges.append_missing(orders.filter("challenge_issued")),
        lambda: audit_log(spark, root).append_missing(orders_to_audit_entries(orders)),
        lambda: _upsert_orders(order_state(spark, root), orders),
    )
    return orders.select(
        *_ORDER_COLUMNS, "reason", "duration_seconds", "expires_at", "challenge_issued"
    )


def review_queue(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List the blocked sessions pending manual review, riskiest first.

    A review resolves the session's blocks up to the review date. Later blocks requeue the session.
    """
    time_range = TimeRange(end=as_of)
    blocks = (
        read_table(spark, data_dir, "decision_log", time_range)
        .filter((col("action") == "block") & is_non_empty("session_id"))
        .groupBy("session_id", "channel_id", "ts")
        .agg(count("*").alias("blocks"), F.max("score").alias("score"))
    )
    latest_reviews = (
        filter_valid_reviews(read_table(spark, data_dir, "manual_reviews"))
        .filter(time_range.covers("review_date"))
        .groupBy("session_id")
        .agg(F.max("review_date").alias("settled_until"))
    )
    pending = (
        lookup_join(blocks, latest_reviews, "session_id", "left")
        .filter("settled_until IS NULL OR ts > settled_until")
        .groupBy("session_id")
        .agg(
            F.sum("blocks").alias("open_blocks"),
            count_distinct("channel_id").alias("channels"),
            F.max("score").alias("max_score"),
            F.min("ts").alias("waiting_since"),
        )
    )
    ranked = with_global_rank(
        pending, [desc("max_score"), "waiting_since", "session_id"]
    )
    return ranked.select("session_id", "position", *pending.columns[1:])


def challenge_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pass rates by provider and by the decision active at the time of the challenge.

    This checks the assumption behind adjusted viewer counts that 70% of challenged sessions pass.
    """
    outcomes = {"passed": "pass", "failed": "fail", "unsolved": "unsolved"}
    attempts = read_table(spark, data_dir, "edge_challenges")
    challenges = attempts.groupBy(
        "session_id", "ts", empty_if_null("provider").alias("provider")
    ).agg(
        count("*").alias("challenges"),
        *[
            count_if(col("outcome") == outcome).alias(name)
            for name, outcome in outcomes.items()
        ],
    )
    decisions = (
        filter_by_keys(
            read_table(spark, data_dir, "decision_log"), attempts, "session_id"
        )
        .filter(is_non_empty("session_id"))
        .select("session_id", "ts", action_severity(), "action")
    )
    is_active = add_seconds("match.ts", DECISION_TTL_SECONDS) > col("ts")
    prior_action = when(is_active, col("match.action")).otherwise("none")
    return (
        asof_join(challenges, decisions, ["session_id"], "ts")
        .groupBy("provider", prior_action.alias("prior_action"))
        .agg(*[F.sum(name).alias(name) for name in ("challenges", *outcomes)])
        .withColumn("pass_rate", col("passed") / col("challenges"))
    )


def threshold_what_if(
    spark: SparkSession, data_dir: str, *, cuts: Cuts = INCIDENT_THRESHOLDS
) -> DataFrame:
    """Show per channel how stored decisions would change under different thresholds.

    Defaults to the higher incident thresholds used to mitigate a spike in false positives.
    """
    transitions = read_table(spark, data_dir, "decision_log").groupBy(
        "channel_id",
        col("action").alias("stored_action"),
        cuts.action("score").alias("new_action"),
    )
    return transitions.agg(
        count("*").alias("decisions"), count_distinct("session_id").alias("sessions")
    )


def enforcement_statistics(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report per month and action how many orders were issued, and how many were lifted early.

    An order is lifted if a ``count`` order is issued for its session before it expires.
    The report contains no ids, so it can be published.
    """
    orders = filter_valid_orders(
        read_table(spark, data_dir, "enforcement_actions", TimeRange(end=as_of))
    )
    restrictions = (
        orders.filter(col("action").isin(*_RESTRICTIVE_ACTIONS))
        .groupBy("session_id", "ts", "expires_at", "action")
        .count()
    )
    lift_orders = orders.filter(col("action") == "count").select("session_id", "ts")
    return (
        asof_join(restrictions, lift_orders, ["session_id"], "ts", forward=True)
        .groupBy(trunc(utc_day("ts"), "month").alias("month"), "action")
        .agg(
            total("count").alias("orders"),
            count_distinct("session_id").alias("sessions"),
            total("count", col("match.ts") < col("expires_at")).alias("lifted"),
        )
        .withColumn("lift_rate", col("lifted") / col("orders"))
    )


def block_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit block enforcement by counting the requests and bytes served to blocked sessions.

    An order is active from its timestamp until it expires or any later valid order supersedes it.
    Returns one row per block with at least one request. A response counts as served if its status
    is 2xx or null.
    """
    orders = filter_valid_orders(read_table(spark, data_dir, "enforcement_actions"))
    requests = read_table(spark, data_dir, "cdn_log").filter(is_non_empty("session_id"))
    is_served = coalesce("status", lit(200)).between(200, 299)
    aggregates = {
        "requests": count("*"),
        "served": count_if(is_served),
        "served_bytes": total("resp_bytes", is_served),
    }
    request_totals = (
        filter_by_keys(requests, orders.filter("action = 'block'"), "session_id")
        .groupBy("session_id", "ts")
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
    )
    order_history = orders.select("session_id", *ORDER_PRECEDENCE, "expires_at")
    return (
        asof_join(request_totals, order_history, ["session_id"], "ts")
        .filter("match.action = 'block' AND ts < match.expires_at")
        .groupBy("session_id", col("match.ts").alias("blocked_at"), "match.expires_at")
        .agg(
            *[F.sum(name).alias(name) for name in aggregates],
            F.max(when(col("served") > 0, col("ts"))).alias("last_served_at"),
        )
    )


def appeal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report appeal outcomes per month and action, including those granted but still enforced.

    Each appeal is matched to its session's latest restriction as of filing, or to ``none``.
    It is ``still_enforced`` if it was granted and was filed before that order expired, but no
    ``count`` order lifted it. Appeals are deduplicated after trimming and lowercasing the outcome.
    """
    orders = filter_valid_orders(read_table(spark, data_dir, "enforcement_actions"))
    restrictions = orders.filter(col("action").isin(*_RESTRICTIVE_ACTIONS))
    lift_orders = orders.filter("action = 'count'").select("session_id", "ts")
    distinct_restrictions = restrictions.select(
        "session_id", "ts", "expires_at", "action"
    ).distinct()
    is_lifted = coalesce(col("match.ts") < col("expires_at"), lit(False))
    with_next_lift = asof_join(
        distinct_restrictions, lift_orders, ["session_id"], "ts", forward=True
    )
    appeals = (
        read_table(spark, data_dir, "appeals")
        .filter(is_non_empty("session_id") & isnotnull("filed_at"))
        .withColumn("outcome", lower(trim("outcome")))
        .distinct()
    )
    is_granted, is_denied = (
        col("outcome") == outcome for outcome in ("granted", "denied")
    )
    is_still_enforced = is_granted & F.expr(
        "filed_at < match.expires_at AND NOT match.lifted"
    )
    restriction_status = with_next_lift.withColumn("lifted", is_lifted).drop("match")
    return (
        asof_join(appeals, restriction_status, ["session_id"], "filed_at")
        .groupBy(
            trunc(utc_day("filed_at"), "month").alias("month"),
            coalesce("match.action", lit("none")).alias("action"),
        )
        .agg(
            count("*").alias("appeals"),
            count_if(is_granted).alias("granted"),
            count_if(is_denied).alias("denied"),
            count_if(is_still_enforced).alias("still_enforced"),
        )
        .withColumn("grant_rate", safe_proportion("granted", "denied"))
    )

"""Rule-based scoring of the stored request log and of submitted feature sets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    lit,
    struct,
    when,
)

from crowdsift.functions.actions import STANDARD_THRESHOLDS, Cuts
from crowdsift.functions.text import is_non_empty
from crowdsift.functions.times import DEFAULT_AS_OF, get_window_range, window_start
from crowdsift.models.registry import with_promoted_models
from crowdsift.operators.enforcement import current_decisions, to_decision_state
from crowdsift.operators.features import (
    FEATURES,
    SESSION_KEY,
    SESSION_WINDOW_KEY,
    STRICT_SPEC,
    with_channel_z_scores,
    compute_window_features,
)
from crowdsift.operators.ip_ranges import with_asn_info
from crowdsift.operators.messages import (
    filter_accepted,
    parse_score_requests,
    filter_rejected,
)
from crowdsift.operators.rarity import trailing_rarity
from crowdsift.operators.scoring import (
    CONSERVATIVE_RULES,
    DETECTION_RULES,
    REQUEST_RULES,
    VERDICT_COLUMNS,
    Ensemble,
    Rule,
    RuleScorer,
    Scorer,
    apply_scorer,
    with_reason_text,
)
from crowdsift.plans.enrichment import with_session_key
from crowdsift.runtime import run_concurrently, materialize, output_folder
from crowdsift.sources.outputs import decision_state, quarantine
from crowdsift.sources.store import Table
from crowdsift.sources.tables import event_table, read_table

RULE_BLEND = ((DETECTION_RULES, 5.0), (REQUEST_RULES, 3.0), (CONSERVATIVE_RULES, 2.0))
ENRICHED_RULES = replace(DETECTION_RULES, version="v2.0_enriched")
CUSTOM_RULES = RuleScorer(
    rules=(
        Rule("steady_datacenter", 0.5, "asn_type = 'hosting' AND cadence_std_ms < 100"),
        Rule("sustained_lockstep", 0.375, "cadence_std_ms < 20 AND reqs_per_min >= 2"),
        Rule("request_flood", 0.25, "reqs_per_min > 25"),
        Rule("failing_client", 0.125, "non200_rate > 0.1 OR ja4_rarity_score > 0.7"),
    ),
    confidence=0.9,
    version="custom_v1",
)
# Maps rule name to feature, for rules whose feature depends on how a channel is streamed.
_CHANNEL_DEPENDENT_FEATURES = {
    "high_error_rate": "non200_rate",
    "unusual_request_rate": "reqs_per_min",
    "impossible_segment_ratio": "unique_segments",
}


def _select_window_verdicts(decisions: DataFrame) -> DataFrame:
    return with_reason_text(decisions).select(*SESSION_WINDOW_KEY, *VERDICT_COLUMNS)


def score_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    scorer: Scorer = DETECTION_RULES,
    cuts: Cuts = STANDARD_THRESHOLDS,
    models: str | None = None,
) -> DataFrame:
    """Score every session per five-minute window, by default with the eight detection rules.

    Decisions are upserted into ``decision_log``, timestamped at the window end, so ``output`` can
    be used as the reports' data folder. A rerun inserts only new decisions and updates those
    changed by late-arriving requests. If ``start`` or ``end`` is set, only windows that begin in
    ``[start, end)`` are read and scored.
    """
    requests = read_table(spark, data_dir, "cdn_log", get_window_range(start, end))
    features = compute_window_features(requests).withColumnRenamed("window_end", "ts")
    scored = apply_scorer(features, with_promoted_models(spark, scorer, models), cuts)
    decisions = materialize(scored.select(*SESSION_WINDOW_KEY, "ts", *VERDICT_COLUMNS))
    _store_decisions(spark, output, decisions)
    return _select_window_verdicts(decisions)


def _store_decisions(
    spark: SparkSession, output: str | None, decisions: DataFrame
) -> None:
    decision_log = event_table(spark, output_folder(spark, output), "decision_log")
    decision_log.merge(decisions, [*SESSION_KEY, "ts", "model_version"])


def score_enriched_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    scorer: Scorer = ENRICHED_RULES,
    cuts: Cuts = STANDARD_THRESHOLDS,
) -> DataFrame:
    """Score the log enriched with resolved sessions, ASN lookups and measured fingerprint rarity.

    Requests are grouped as in ``resolve_sessions``, so those without a session id are scored too.
    A window's ASN comes from its first IP, and the rarity of its first fingerprint is computed over
    the 24 hours before the window end. Decisions are upserted into ``decision_log``, so reruns are
    idempotent. Non-CMCD session keys are stored with a source prefix, as in ``cookie:<key>``.
    """
    cdn_log = read_table(spark, data_dir, "cdn_log")
    keyed = with_session_key(cdn_log.filter(is_non_empty("channel_id")))
    requests = keyed.withColumn(
        "session_id", concat_ws(":", "key_source", "session_key")
    )
    first_requests = requests.groupBy(
        *SESSION_KEY, "key_source", "session_key", window_start()
    ).agg(
        *[
            F.min(struct("ts", "request_id", c))[c].alias(c)
            for c in ("client_ip", "ja4")
        ]
    )
    is_hosting = col("is_hosting_provider")
    enriched_cols = {
        "asn_type": when(is_hosting, "hosting")
        .when(~is_hosting, "residential")
        .otherwise("unknown"),
        "ja4_rarity_score": coalesce("rarity", lit(0.0)),
    }
    features = (
        with_asn_info(first_requests, read_table(spark, data_dir, "ip_asn"))
        .join(trailing_rarity(cdn_log), ["ja4", "window_start"], "left")
        .join(
            compute_window_features(requests).withColumnRenamed("window_end", "ts"),
            list(SESSION_WINDOW_KEY),
        )
        .withColumns(enriched_cols)
    )
    output_cols = [
        "channel_id",
        "key_source",
        "session_key",
        "window_start",
        "requests",
        *enriched_cols,
    ]
    stored_id = expr("if(key_source = 'cmcd', session_key, session_id)").alias(
        "session_id"
    )
    scored = apply_scorer(features, scorer, cuts)
    decisions = materialize(
        scored.select(*output_cols, stored_id, "ts", *VERDICT_COLUMNS)
    )
    _store_decisions(spark, output, decisions)
    return with_reason_text(decisions).select(
        *output_cols, "score", "reasons", "action"
    )


def score_design_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sessions with the four conservative rules, on the strict feature set."""
    features = compute_window_features(
        read_table(spark, data_dir, "cdn_log"), STRICT_SPEC
    )
    return _select_window_verdicts(apply_scorer(features, CONSERVATIVE_RULES))


def score_custom_rules(
    spark: SparkSession, data_dir: str, *, scorer: Scorer = CUSTOM_RULES
) -> DataFrame:
    """Score sessions with a custom rule set or any other ``Scorer``."""
    features = compute_window_features(read_table(spark, data_dir, "cdn_log"))
    return _select_window_verdicts(apply_scorer(features, scorer))


def score_ensemble(
    spark: SparkSession,
    data_dir: str,
    *,
    members: Sequence[tuple[Scorer, float]] = RULE_BLEND,
) -> DataFrame:
    """Blend several scorers into one weighted risk score with their combined reasons."""
    return score_custom_rules(spark, data_dir, scorer=Ensemble(members)).drop("action")


def score_channel_adaptive(
    spark: SparkSession, data_dir: str, *, min_z: float = 1.5
) -> DataFrame:
    """Score sessions with the detection rules, adjusted for each channel's baseline.

    Short segments raise request rates across a channel, and an outage does the same for errors.
    The rate, error and segment rules therefore also require an absolute z-score of at least
    ``min_z`` within the channel. If the channel's variance is zero or undefined, they fire as usual.
    """

    def add_z_score_condition(rule: Rule) -> Rule:
        if rule.reason not in _CHANNEL_DEPENDENT_FEATURES:
            return rule
        is_outlier = f"coalesce(abs(z_{_CHANNEL_DEPENDENT_FEATURES[rule.reason]}) >= {min_z:f}, true)"
        return rule._replace(condition=f"({rule.condition}) AND {is_outlier}")

    rules = tuple(map(add_z_score_condition, DETECTION_RULES.rules))
    scorer = replace(DETECTION_RULES, rules=rules, version="channel_adaptive_v1")
    features = materialize(
        compute_window_features(read_table(spark, data_dir, "cdn_log"))
    )
    return _select_window_verdicts(
        apply_scorer(with_channel_z_scores(features), scorer)
    )


def scorer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three rule sets side by side on the same features, to show where they disagree."""
    scorers = {
        "stream_action": DETECTION_RULES,
        "request_action": REQUEST_RULES,
        "design_action": CONSERVATIVE_RULES,
    }
    windows = compute_window_features(read_table(spark, data_dir, "cdn_log"))
    for name, scorer in scorers.items():
        windows = apply_scorer(windows, scorer).withColumnRenamed("action", name)
    combinations = materialize(
        windows.groupBy(*scorers).agg(
            count("*").alias("windows"), count_distinct("session_id").alias("sessions")
        )
    )
    total_windows = combinations.agg(F.sum("windows")).scalar()
    return combinations.withColumn("share", col("windows") / total_windows)


def validate_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate submitted feature sets against the request schema and fill in the defaults."""
    is_valid = col("reject_reason").isNull()
    return parse_score_requests(read_table(spark, data_dir, "score_requests")).select(
        "call_id",
        is_valid.alias("valid"),
        col("reject_reason").alias("error"),
        *[
            when(is_valid, col(name)).alias(name)
            for name in ("session_id", "channel_id")
        ],
        *[when(is_valid, col("features")[name]).alias(name) for name in FEATURES],
    )


def score_request_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Validate submitted feature sets and score them with the nine request rules.

    Writes each decision as JSON with the submitted features nested, quarantines the invalid calls,
    and stores each session's latest decision with a one-hour TTL. Calls are keyed by ``call_id``,
    so reruns are idempotent.
    """
    root = output_folder(spark, output)
    calls = materialize(
        parse_score_requests(read_table(spark, data_dir, "score_requests"))
    )
    valid_calls = filter_accepted(calls).withColumns(
        {name: col("features")[name] for name in FEATURES}
    )
    decisions = apply_scorer(
        valid_calls.withColumnRenamed("received_at", "ts"), REQUEST_RULES
    ).select("call_id", "ts", "session_id", "channel_id", *VERDICT_COLUMNS, "features")
    schema = decisions.schema.toDDL()
    decision_table = Table(spark, root, "request_decisions", schema, file_format="json")
    quarantine_table = quarantine(spark, root, "score_requests")
    state_table = decision_state(spark, root)
    combined_state = state_table.read().unionByName(to_decision_state(decisions))
    run_concurrently(
        spark,
        lambda: decision_table.append_missing(decisions, ["call_id"]),
        lambda: quarantine_table.append_missing(filter_rejected(calls), ["call_id"]),
        lambda: state_table.replace(current_decisions(combined_state, as_of)),
    )
    return with_reason_text(decisions).drop("features")

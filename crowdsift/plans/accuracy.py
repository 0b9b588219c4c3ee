"""Detection accuracy metrics, using manual reviews as ground truth."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    log,
    size,
    try_divide,
)

from crowdsift.functions.actions import is_enforced
from crowdsift.functions.stats import thousandths, total
from crowdsift.functions.text import empty_if_null, is_non_empty
from crowdsift.functions.times import DEFAULT_AS_OF, TimeRange, utc_day
from crowdsift.operators.attribution import RISKY_SCORE_THRESHOLD
from crowdsift.operators.labels import (
    confusion_counts,
    session_labels,
    safe_proportion,
    with_classification_metrics,
)
from crowdsift.operators.skew import lookup_join, top_k_per_key
from crowdsift.runtime import materialize
from crowdsift.sources.tables import read_table

_DRIFT_BINS = 10


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_labels(read_table(spark, data_dir, "manual_reviews"))


def _aggregate_review_outcomes(
    decisions: DataFrame, reviews: DataFrame, is_false_positive: Column, *keys: str
) -> DataFrame:
    """Compute the false-positive rate over (decision, review) pairs plus unreviewed decisions."""
    review_counts = reviews.groupBy("session_id").agg(
        count("*").alias("reviews"), count_if(is_false_positive).alias("hits")
    )
    decision_counts = decisions.groupBy("session_id", *keys).count()
    return (
        decision_counts.join(review_counts, "session_id", "left")
        .groupBy(*keys)
        .agg(
            total(col("count") * col("hits")).alias("false_positives"),
            total(col("count") * coalesce("reviews", lit(1))).alias("total"),
        )
        .withColumn("fp_rate", try_divide("false_positives", "total"))
    )


def false_positives_by_action(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 7,
) -> DataFrame:
    """Report, per action, the fraction of recent decisions whose session was manually reviewed.

    Every review counts separately, regardless of its outcome. This tracks moderator workload; use
    ``detection_quality`` to measure accuracy.
    """
    time_range = TimeRange.last(as_of, days=days)
    decisions = read_table(spark, data_dir, "decision_log", time_range)
    reviews = read_table(spark, data_dir, "manual_reviews").filter(
        time_range.covers("review_date")
    )
    review_rates = _aggregate_review_outcomes(decisions, reviews, lit(True), "action")
    return review_rates.withColumnRenamed("total", "total_actions")


def false_positive_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = 1,
) -> DataFrame:
    """Report the fraction of recent high-risk decisions on sessions reviewed as legitimate.

    Intended for incident triage. A decision counts once per review of its session, or once if the
    session is unreviewed.
    """
    decisions = read_table(
        spark, data_dir, "decision_log", TimeRange.last(as_of, hours=hours)
    )
    return _aggregate_review_outcomes(
        decisions.filter(col("score") > RISKY_SCORE_THRESHOLD),
        read_table(spark, data_dir, "manual_reviews"),
        col("manual_review_result") == "legitimate",
    )


def detection_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and false-positive rate per model version and day.

    Challenges and blocks are positive predictions. The label is the session's latest review verdict.
    """
    decision_counts = (
        read_table(spark, data_dir, "decision_log")
        .withColumns({"dt": utc_day("ts"), "positive": is_enforced()})
        .groupBy("session_id", "model_version", "dt", "positive")
        .count()
    )
    labelled = lookup_join(decision_counts, _read_labels(spark, data_dir), "session_id")
    counts = labelled.groupBy("model_version", "dt").agg(
        *confusion_counts(col("positive"), "count")
    )
    return with_classification_metrics(counts)


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    step_pct: int = 5,
    min_recall: float = 0.9,
    max_fp_rate: float = 0.01,
) -> DataFrame:
    """Evaluate each model version at every threshold and flag thresholds that meet the targets.

    Each labelled session counts once per model version, using its maximum score for that version.
    """
    max_scores = (
        read_table(spark, data_dir, "decision_log")
        .groupBy("session_id", "model_version")
        .agg(floor(F.max(thousandths()) / 10).alias("score_pct"))
    )
    counts = (
        lookup_join(max_scores, _read_labels(spark, data_dir), "session_id")
        .groupBy("model_version", "score_pct", "is_bot")
        .count()
        .withColumn("cut_pct", explode(lit(list(range(0, 101, step_pct)))))
        .groupBy("model_version", "cut_pct")
        .agg(*confusion_counts(col("score_pct") >= col("cut_pct"), "count"))
    )
    meets_target = (col("recall") >= min_recall) & (col("fp_rate") <= max_fp_rate)
    return with_classification_metrics(counts).withColumn(
        "meets_target", coalesce(meets_target, lit(False))
    )


def rule_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each reason code fires on bot sessions and on legitimate sessions."""
    decision_counts = (
        read_table(spark, data_dir, "decision_log")
        .withColumns({"reasons": array_distinct("reasons"), "enforced": is_enforced()})
        .groupBy("session_id", "reasons", "enforced")
        .count()
    )
    is_bot = col("is_bot")
    return (
        lookup_join(
            decision_counts, _read_labels(spark, data_dir), "session_id", "left"
        )
        .withColumn("reason", explode("reasons"))
        .groupBy("reason")
        .agg(
            total("count").alias("decisions"),
            total("count", size("reasons") == 1).alias("sole_decisions"),
            total("count", is_bot).alias("bot_decisions"),
            total("count", ~is_bot).alias("legitimate_decisions"),
            total("count", ~is_bot & col("enforced")).alias("wrongly_enforced"),
        )
        .withColumn(
            "precision", safe_proportion("bot_decisions", "legitimate_decisions")
        )
    )


def detection_bias_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often legitimate sessions are challenged or blocked across countries.

    Each session is assigned its most frequent request country. A ``disparity`` of 2 means twice the
    overall false-positive rate.
    """
    request_counts = (
        read_table(spark, data_dir, "cdn_log")
        .filter(is_non_empty("country"))
        .groupBy("session_id", "country")
        .count()
    )
    session_countries = top_k_per_key(
        request_counts, ["session_id"], [desc("count"), "country"]
    )
    country_stats = materialize(
        read_table(spark, data_dir, "decision_log")
        .groupBy("session_id")
        .agg(F.max(is_enforced()).alias("flagged"))
        .join(_read_labels(spark, data_dir).filter("NOT is_bot"), "session_id")
        .join(session_countries, "session_id", "left")
        .groupBy(empty_if_null("country").alias("country"))
        .agg(
            count("*").alias("legitimate_sessions"),
            count_if("flagged").alias("flagged_sessions"),
        )
    )
    overall_rate = country_stats.agg(
        F.sum("flagged_sessions") / F.sum("legitimate_sessions")
    ).scalar()
    rate = col("flagged_sessions") / col("legitimate_sessions")
    return country_stats.withColumns(
        {"fp_rate": rate, "disparity": try_divide(rate, overall_rate)}
    )


def score_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    baseline_days: int = 30,
) -> DataFrame:
    """Compare each model version's score distribution in the last day with the preceding baseline.

    ``psi`` is the population stability index over ten equal-width score bins, with add-one
    smoothing to avoid empty bins. Values above about 0.25 indicate significant drift.
    """
    is_current = col("is_current")
    periods = {"baseline": ~is_current, "current": is_current}
    score_bin = least(floor(thousandths() * _DRIFT_BINS / 1000), lit(_DRIFT_BINS - 1))
    histogram = (
        read_table(
            spark,
            data_dir,
            "decision_log",
            TimeRange.last(as_of, days=baseline_days + 1),
        )
        .withColumns(
            {"is_current": TimeRange.last(as_of, days=1).covers("ts"), "bin": score_bin}
        )
        .groupBy("model_version", "is_current", "bin")
        .agg(count("*").alias("rows"), F.sum(thousandths()).alias("thousandths"))
    )

    def period_mean(period: Column) -> Column:
        return try_divide(total("thousandths", period), total("rows", period)) / 1000

    def psi_term(bin_index: int) -> Column:
        baseline, current = (
            (total("rows", period & (col("bin") == bin_index)) + 1)
            / (total("rows", period) + _DRIFT_BINS)
            for period in periods.values()
        )
        return (current - baseline) * log(current / baseline)

    version_stats = histogram.groupBy("model_version").agg(
        *[
            total("rows", period).alias(f"{name}_rows")
            for name, period in periods.items()
        ],
        *[
            period_mean(period).alias(f"{name}_mean")
            for name, period in periods.items()
        ],
        sum(map(psi_term, range(_DRIFT_BINS))).alias("psi"),
    )
    return version_stats.filter("baseline_rows > 0 AND current_rows > 0")

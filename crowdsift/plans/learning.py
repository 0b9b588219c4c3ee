"""Model training on the request log, with periodic retraining and promotion."""

from __future__ import annotations

from datetime import UTC, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    array_min,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    timestamp_micros,
    trunc,
    unix_micros,
)

from crowdsift.functions.times import DEFAULT_AS_OF, TimeRange, to_utc, utc_day
from crowdsift.models.classifier import fit_classifier, with_labels
from crowdsift.models.evaluation import EvaluationMetrics, evaluate
from crowdsift.models.isolation_forest import (
    INPUT_FEATURES,
    IsolationForest,
    fit_forest,
    get_forest_table,
)
from crowdsift.models.registry import ModelRegistry
from crowdsift.operators.features import SESSION_WINDOW_KEY, compute_window_features
from crowdsift.operators.labels import session_labels, filter_valid_reviews
from crowdsift.operators.scoring import apply_scorer, with_reason_text
from crowdsift.operators.skew import filter_by_keys
from crowdsift.runtime import materialize, output_folder
from crowdsift.sources.tables import read_table


def score_anomaly(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Score sessions with unsupervised anomaly detection.

    This can flag behaviour that no rule covers. An isolation forest is fitted to all sessions and
    saved under ``output``, and the scores come from the saved model.
    """
    root = output_folder(spark, output)
    features = compute_window_features(read_table(spark, data_dir, "cdn_log"))
    features = materialize(features.select(*SESSION_WINDOW_KEY, *INPUT_FEATURES))
    get_forest_table(spark, root).replace(fit_forest(features))
    forest = IsolationForest.load(spark, root)
    return with_reason_text(apply_scorer(features, forest)).select(
        *SESSION_WINDOW_KEY,
        forest.anomaly.alias("anomaly"),
        "score",
        "confidence",
        "reasons",
        "model_version",
    )


def train_classifier(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train a bot classifier on manual review labels and score every session window.

    The model is saved in the ``models`` table under its version, along with its precision, recall
    and false-positive rate on the held-out sessions.
    """
    labels = session_labels(read_table(spark, data_dir, "manual_reviews"))
    features = compute_window_features(read_table(spark, data_dir, "cdn_log"))
    labelled = materialize(with_labels(features, labels))
    model = fit_classifier(labelled)
    (metrics,) = evaluate(labelled, [model])
    ModelRegistry(spark, output_folder(spark, output)).save(model, metrics)
    label = col("is_bot").cast("int").alias("label")
    return labelled.select(
        *SESSION_WINDOW_KEY, label, "split", model.score().alias("score")
    )


def _should_promote(
    challenger: EvaluationMetrics,
    champion: EvaluationMetrics,
    min_gain: float,
    min_sessions: int,
) -> bool:
    if challenger.auc is None or challenger.validation_sessions < min_sessions:
        return False
    return challenger.auc > champion.auc + min_gain


def _retraining_times(features: DataFrame, reviews: DataFrame) -> list[datetime]:
    """Return the month starts by which a reviewed session had a new window or a new review."""

    def collect_available_months(col_name: str) -> Column:
        day_before = utc_day(timestamp_micros(unix_micros(col_name) - 1))
        return collect_set(add_months(trunc(day_before, "month"), 1)).alias(col_name)

    feature_months = features.groupBy("session_id").agg(
        collect_available_months("window_end")
    )
    review_months = reviews.groupBy("session_id").agg(
        collect_available_months("review_date")
    )
    first_usable_month = greatest(array_min("window_end"), array_min("review_date"))
    months = (
        feature_months.join(review_months, "session_id")
        .withColumn("month", explode(concat("window_end", "review_date")))
        .select(greatest("month", first_usable_month))
        .distinct()
    )
    return sorted(datetime.combine(month, time(), UTC) for (month,) in months.collect())


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    min_gain: float = 0.005,
    min_sessions: int = 10,
) -> DataFrame:
    """Retrain monthly on the reviews to date, and promote the challenger if it beats the champion.

    Retraining is due at the start of each calendar month with new training data. All runs due
    between the last recorded one and ``as_of`` are backfilled, each on point-in-time data. The
    challenger and the champion (the model serving at that time, initially the detection rules) are
    evaluated on the same held-out sessions. Promotion requires at least ``min_sessions`` of those
    and a ROC AUC gain above ``min_gain``. Returns the full retraining history.
    """

    def read_reviews_as_of(cutoff: datetime) -> DataFrame:
        is_available = (
            TimeRange(end=cutoff).covers("review_date") | col("review_date").isNull()
        )
        return filter_valid_reviews(
            read_table(spark, data_dir, "manual_reviews")
        ).filter(is_available)

    registry = ModelRegistry(spark, output_folder(spark, output))
    latest_cutoff = datetime.combine(to_utc(as_of).date().replace(day=1), time(), UTC)
    last_trained = registry.last_trained() or datetime.min.replace(tzinfo=UTC)
    if last_trained >= latest_cutoff:
        return registry.trials()

    requests = read_table(spark, data_dir, "cdn_log", TimeRange(end=latest_cutoff))
    reviews = read_reviews_as_of(latest_cutoff)
    features = materialize(
        compute_window_features(filter_by_keys(requests, reviews, "session_id"))
    )
    pending_cutoffs = [
        cutoff
        for cutoff in _retraining_times(features, reviews)
        if last_trained < cutoff <= latest_cutoff
    ]
    for cutoff in pending_cutoffs:
        available_features = features.filter(TimeRange(end=cutoff).covers("window_end"))
        labelled = materialize(
            with_labels(available_features, session_labels(read_reviews_as_of(cutoff)))
        )
        champion = registry.serving(cutoff)
        challenger = fit_classifier(labelled)
        champion_metrics, challenger_metrics = evaluate(
            labelled, [champion, challenger]
        )
        promoted = _should_promote(
            challenger_metrics, champion_metrics, min_gain, min_sessions
        )
        registry.record_trial(
            cutoff,
            (champion, champion_metrics),
            (challenger, challenger_metrics),
            promoted=promoted,
        )
    return registry.trials()

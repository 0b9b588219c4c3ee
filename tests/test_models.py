"""Test trained scorers for detection of synthetic bots, reproducibility and persistence."""

from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit
from crowdsift.functions.times import DAY
from crowdsift.models.classifier import LogisticScorer
from crowdsift.models.evaluation import evaluate
from crowdsift.models.isolation_forest import (
    INPUT_FEATURES,
    NUM_TREES,
    IsolationForest,
    fit_forest,
)
from crowdsift.models.registry import ModelRegistry
from crowdsift.operators.features import SESSION_WINDOW_KEY
from crowdsift.operators.scoring import DETECTION_RULES, apply_scorer
from crowdsift.plans.features import session_features
from crowdsift.plans.learning import (
    retrain_and_promote,
    score_anomaly,
    train_classifier,
)
from tests.support import (
    add_files,
    assert_rows_equal,
    at,
    collect_records,
    request,
    review,
    values,
)


def roc_auc(scores, is_positive) -> float:
    scores = np.asarray(scores)
    is_positive = np.asarray(is_positive, dtype=bool)
    margins = scores[is_positive][:, None] - scores[~is_positive]
    return float(np.mean((margins > 0) + (margins == 0) / 2))


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write synthetic sessions where bots differ in TTFB, which no detection rule uses."""
    rng, requests, reviews = Random(1), [], []
    for i in range(600):
        session_id, is_bot = f"session {i}", i % 3 == 0
        for _ in range(8):
            ttfb = round(rng.lognormvariate(3 if is_bot else 4.5, 0.8))
            offset_seconds = rng.uniform(0, 600) - 40 * DAY
            requests.append(
                request(offset_seconds, session_id=session_id, ttfb_ms=ttfb)
            )
        flip_label = rng.random() < 0.05
        reviews.append(
            review(
                "bot" if is_bot != flip_label else "legitimate", -39 * DAY, session_id
            )
        )
    data_dir = tmp_path_factory.mktemp("planted")
    return add_files(data_dir, cdn_log=requests, manual_reviews=reviews[:550])


def test_large_input_gives_every_tree_a_full_sample(spark):
    constant_df = spark.range(80_000).withColumns(
        dict.fromkeys(INPUT_FEATURES, lit(1.0))
    )
    forest = IsolationForest(fit_forest(constant_df, ["id"]).toArrow())
    assert forest.trees == NUM_TREES
    assert constant_df.select(forest.anomaly).first()[0] == pytest.approx(0.5)


def test_one_split_isolates_single_outlier(spark):
    df = spark.range(256).withColumns(
        dict.fromkeys(INPUT_FEATURES, (col("id") == 0).cast("double"))
    )
    forest = IsolationForest(fit_forest(df, ["id"]).toArrow())
    avg_path_length = 2 * (np.log(255) + np.euler_gamma) - 2 * 255 / 256
    assert df.select(forest.anomaly).first()[0] == pytest.approx(
        2 ** (-1 / avg_path_length)
    )


def test_classifier_generalises_to_held_out_sessions(spark, planted_dir, tmp_path):
    scored = train_classifier(spark, planted_dir, output=str(tmp_path))
    assert_rows_equal(train_classifier(spark, planted_dir), scored)

    by_session = scored.toArrow().to_pandas().groupby("session_id")
    assert by_session.split.nunique().max() == 1
    sessions = by_session.agg({"split": "first", "label": "first", "score": "mean"})
    held_out = sessions[sessions.split == "validation"]
    assert (sessions.split == "unlabelled").sum() == 50 and 55 <= len(held_out) <= 192
    assert roc_auc(held_out.score, held_out.label) > 0.85

    registry = ModelRegistry(spark, str(tmp_path))
    (model,) = collect_records(registry.models())
    flagged = held_out.score >= 0.5
    is_bot = held_out.label == 1
    assert model["auc"] == pytest.approx(roc_auc(held_out.score, is_bot), abs=1e-3)
    assert [
        model[metric] for metric in ("precision", "recall", "fp_rate")
    ] == pytest.approx(
        [is_bot[flagged].mean(), flagged[is_bot].mean(), flagged[~is_bot].mean()]
    )
    rescored = apply_scorer(
        session_features(spark, planted_dir), registry.load(model["model_version"])
    )
    assert_rows_equal(
        *[df.select(*SESSION_WINDOW_KEY, "score") for df in (rescored, scored)]
    )


def test_training_without_both_classes_gives_constant_score(spark, tmp_path):
    data_dir = add_files(
        tmp_path, cdn_log=[request()], manual_reviews=[review("unclear")]
    )
    assert values(train_classifier(spark, data_dir), "split", "score") == [
        ("unlabelled", 0.5)
    ]


def test_evaluation_ranks_and_thresholds_unrounded_scores(spark):
    rows = [("viewer", False, 0.49995), ("bot", True, 0.49996)]
    labelled = spark.createDataFrame(
        rows, "session_id string, is_bot boolean, p double"
    )
    scorer = LogisticScorer(0.0, {"ln(p / (1 - p))": 1.0})
    (metrics,) = evaluate(labelled.withColumn("split", lit("validation")), [scorer])
    assert (metrics.auc, metrics.recall) == (1, 0)


def test_monthly_retraining_promotes_only_better_models(spark, planted_dir, tmp_path):
    table_names = ("cdn_log", "manual_reviews")
    tables = {
        name: pq.read_table(f"{planted_dir}/{name}.parquet") for name in table_names
    }
    add_files(tmp_path, **tables)
    # One session is labelled in October; its January review only confirms that label.
    reviews = [review("bot", -days * DAY) for days in (100, 5)]
    data_dir = add_files(
        tmp_path, cdn_log=[request(-130 * DAY)], manual_reviews=reviews
    )
    output = str(tmp_path / "models")
    assert (
        retrain_and_promote(spark, data_dir, output=output, as_of=at(-80 * DAY)).count()
        == 1
    )
    runs = retrain_and_promote(spark, data_dir, output=output)
    months = [ts.isoformat()[:19] for ts in values(runs, "trained_at")]
    assert months == [
        "2023-11-01T00:00:00",
        "2024-01-01T00:00:00",
        "2024-02-01T00:00:00",
    ]

    single_class, champion, challenger = collect_records(runs.orderBy("trained_at"))
    assert (single_class["auc"], single_class["promoted"]) == (None, False)
    assert champion["serving_version"] == DETECTION_RULES.version
    assert champion["promoted"] and champion["auc"] > champion["serving_auc"]
    assert (
        challenger["serving_version"] == champion["model_version"]
        and not challenger["promoted"]
    )

    registry = ModelRegistry(spark, output)
    serving = registry.serving()
    assert (
        isinstance(serving, LogisticScorer)
        and serving.version == champion["model_version"]
    )
    assert registry.serving(champion["trained_at"]) is DETECTION_RULES
    assert_rows_equal(
        retrain_and_promote(spark, data_dir, output=output, as_of=at(20 * DAY)), runs
    )

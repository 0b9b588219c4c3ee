"""Test reporting of streaming decisions and the effect of model promotions and incidents."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from crowdsift.functions.actions import Cuts, Incident
from crowdsift.models.classifier import LogisticScorer
from crowdsift.models.evaluation import EvaluationMetrics
from crowdsift.models.registry import ModelRegistry
from crowdsift.operators.scoring import DETECTION_RULES
from crowdsift.plans.dashboards import analytics_summary
from crowdsift.plans.scoring import score_sessions
from crowdsift.sources.tables import read_table
from crowdsift.streaming.detection import stream_detect_viewers
from crowdsift.streaming.job import StreamOptions
from crowdsift.streaming.rollups import stream_channel_1h
from crowdsift.streaming.serving import (
    ReportedDetection,
    score_with_promoted_model,
    stream_detect_to_report,
)
from tests.support import (
    T,
    add_files,
    at,
    list_data_files,
    decision,
    crash_after_writes,
    message,
    request,
    values,
)

# Returns a constant risk of 1 / (1 + e^-2), or 0.881, regardless of the features.
HIGH_RISK_SCORER = LogisticScorer(2.0, {})


def to_feed_messages(requests, first_id=0):
    return [
        message(msg_id, payload) for msg_id, payload in enumerate(requests, first_id)
    ]


def promote(spark, root, promoted_at):
    trial = (DETECTION_RULES, EvaluationMetrics()), (
        HIGH_RISK_SCORER,
        EvaluationMetrics(),
    )
    ModelRegistry(spark, root).record_trial(promoted_at, *trial, promoted=True)


def test_reports_include_synthetic_bots_and_count_revised_decisions_once(
    spark, tmp_path
):
    bot_requests = [
        request(-300 + 2 * step, session_id=f"bot{n}", asn=16509, path=f"{step}.ts")
        for n in range(10)
        for step in range(30)
    ]
    history = [decision(0, session_id="s")] * 2
    messages = to_feed_messages([*bot_requests, request(-10)])
    data_dir = add_files(tmp_path, decision_log=history, cdn_messages=messages)
    options = StreamOptions(str(tmp_path / "output"))
    report_dir = str(tmp_path / "reports")
    details = stream_detect_to_report(
        spark, data_dir, options=options, report_dir=report_dir
    )
    assert dict(values(details, "session_id", "current_action")) == {
        **{f"bot{n}": "block" for n in range(10)},
        "s": "challenge",
    }

    add_files(
        tmp_path, cdn_messages=to_feed_messages([request(-20, asn=16509)], first_id=999)
    )
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        crash_after_writes(
            ReportedDetection(spark, options, report_dir=report_dir)
        ).run(data_dir)
    details = stream_detect_to_report(
        spark, data_dir, options=options, report_dir=report_dir
    )
    assert values(details.filter("session_id = 's'"), "action") == [
        "block",
        "count",
        "count",
    ]
    assert values(
        analytics_summary(spark, report_dir), "total_decisions", "blocked"
    ) == [(13, 11)]

    with pytest.raises(ValueError, match="count twice"):
        stream_channel_1h(spark, report_dir)
    with pytest.raises(ValueError, match="not started with the checkpoint"):
        stream_detect_to_report(spark, data_dir, report_dir=report_dir)


def test_promotion_and_incident_apply_to_streaming_and_batch_decisions(spark, tmp_path):
    requests = [request(seconds) for seconds in (-1, 0, 300, 600)]
    data_dir = add_files(
        tmp_path, cdn_log=requests, cdn_messages=to_feed_messages(requests)
    )
    root = str(tmp_path / "output")
    promote(spark, root, T)
    thresholds = Cuts(
        incidents=(Incident(at(600), at(900), Cuts(challenge=0.7, block=0.9)),)
    )
    scored_df = score_with_promoted_model(
        spark, data_dir, options=StreamOptions(root), cuts=thresholds
    )

    model_score = pytest.approx(0.881, abs=1e-3)
    for source in ("log", "live"):
        source_df = scored_df.filter(scored_df.source == source)
        assert values(
            source_df, "ts", "model_since", "score", "incident", "action"
        ) == [
            (T, None, 0.3 + 0.15 + 0.1, False, "challenge"),
            (at(300), T, model_score, False, "block"),
            (at(600), T, model_score, True, "challenge"),
            (at(900), T, model_score, False, "block"),
        ]

    stored = values(read_table(spark, root, "decision_log"), "model_version", "action")
    assert [version for version, _ in stored] == [HIGH_RISK_SCORER.version] * 3 + [
        DETECTION_RULES.version
    ]
    batch_df = score_sessions(spark, data_dir, models=root, cuts=thresholds)
    assert values(batch_df, "model_version", "action") == stored
    stream_detect_viewers(
        spark, data_dir, models=root, cuts=thresholds, final_audit=f"{tmp_path}/final"
    )
    lines = "".join(
        file.read_text() for file in list_data_files(tmp_path / "final")
    ).splitlines()
    assert (
        sorted((r["model_version"], r["action"]) for r in map(json.loads, lines))
        == stored
    )


def test_falls_back_to_rules_when_model_fails_to_load(spark, tmp_path, caplog):
    promote(spark, str(tmp_path), T)
    for file in list_data_files(tmp_path / "models.parquet"):
        file.write_text("made-up damage")
    scored_df = score_sessions(
        spark, add_files(tmp_path, cdn_log=[request()]), models=str(tmp_path)
    )
    assert values(scored_df, "score", "model_version") == [
        (0.55, DETECTION_RULES.version)
    ]
    assert "cannot be loaded" in caplog.text

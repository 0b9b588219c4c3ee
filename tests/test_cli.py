"""Tests for CLI job execution, job options, and ad hoc SQL."""

import json
from pathlib import Path

import pytest
from pyspark.errors import ParseException

from crowdsift import cli
from crowdsift.plans.analyst_sql import adhoc_sql
from tests.support import add_files, beacon, decision, request, review, values

EXAMPLES = Path(__file__).parent.parent / "examples"


@pytest.fixture
def data_dir(tmp_path):
    return add_files(
        tmp_path / "tables",
        cdn_log=[request(asn=16509)],
        decision_log=[
            decision(-7200, score=0.6),
            decision(0, channel_id="x", session_id="t"),
        ],
        manual_reviews=[review("legitimate")],
        player_beacons=[beacon()],
        chat_events=[],
        edge_challenges=[],
    )


@pytest.fixture
def run(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)

    def run_job(job, *options):
        cli.main([job, data_dir, *map(str, options), "--result", f"{tmp_path}/result"])
        return spark.read.parquet(f"{tmp_path}/result")

    return run_job


def test_every_job_supports_help(capsys):
    for args in (["--help"], *[[name, "--help"] for name in cli.discover_jobs()]):
        with pytest.raises(SystemExit, match="0"):
            cli.main(args)
    assert "real audience" in capsys.readouterr().out


def test_report_filters_by_channel_and_time_range(run):
    time_range_args = ["--as-of", "2024-02-01T00:00+01:00", "--hours", 1]
    report_df = run("channel_report", *time_range_args, "--channel", "ch")
    assert values(report_df, "channel_id", "raw_viewers") == [("ch", 1)]


@pytest.mark.parametrize(
    "job", ["channel_report", "analytics_summary", "audience_count"]
)
def test_report_rejects_lookback_over_one_week(run, job):
    with pytest.raises(ValueError, match="1 to 168"):
        run(job, "--hours", 169)


def test_session_details_is_empty_for_inactive_session(run):
    assert run("session_details", "--session", "s").isEmpty()


def test_loads_scorers_from_file_and_import_path(run):
    members = [
        f"{EXAMPLES}/scoring_rules.json=1",
        "crowdsift.operators.scoring:DETECTION_RULES=1",
    ]
    assert values(run("score_ensemble", "--members", *members), "score") == [
        (0.45 + 0.95) / 2
    ]


def test_parses_inline_thresholds(run):
    changes_df = run("threshold_what_if", "--cuts", "0.1,0.2,0.6")
    assert values(changes_df, "new_action") == ["block", "suppress"]


def test_loads_incident_thresholds_from_file(run):
    time_range_args = ["--start", "2024-02-01", "--end", "2024-02-02"]
    scored_df = run(
        "score_sessions", "--cuts", EXAMPLES / "incident_cuts.json", *time_range_args
    )
    assert values(scored_df, "score", "action") == [(0.95, "challenge")]


def test_loads_alert_rules_from_file(run):
    alerts_df = run("detection_alerts", "--rules", EXAMPLES / "alert_rules.json")
    assert values(alerts_df, "alert", "worst_value") == [("fp_above_target", 1)]


def test_stream_uses_custom_output_and_checkpoint_paths(run, tmp_path):
    path_args = ["--output", tmp_path / "out", "--checkpoint", tmp_path / "progress"]
    assert run("stream_channel_1h", *path_args, "--files-per-batch", 1).count() == 2
    assert (tmp_path / "progress/commits").exists() and (
        tmp_path / "out/channel_1h"
    ).exists()


def test_reads_access_log_from_text_files(run, tmp_path):
    # Synthetic log lines.
    log_path = tmp_path / "access.log"
    log_path.write_text("\ta POST /api/v1/score\n" * 3 + "b POST /api/v1/score\n" * 2)
    callers_df = run(
        "api_heavy_callers", "--text-files", log_path, "--k", 1, "--max-calls", 1
    )
    assert values(callers_df, *callers_df.columns) == [
        ("a", 1, 3, True),
        ("b", 2, 2, True),
    ]


def test_loads_deletion_requests_from_file(run, tmp_path):
    (tmp_path / "requests.csv").write_text("viewer_id\nv\n")
    report_df = run("erase_viewers", "--viewers", tmp_path / "requests.csv")
    assert sum(values(report_df, "rows_removed")) == 2


def test_sql_parameters_are_bound_as_literals(run):
    statement = (
        "WITH d AS (FROM Decision_Log) SELECT :note AS note FROM d "
        "WHERE score > :least AND session_id RLIKE 's{1}' -- a comment"
    )
    parameters = json.dumps({"least": 0.5, "note": "';"})
    result_df = run("adhoc_sql", "--statement", statement, "--parameters", parameters)
    assert values(result_df, "note") == ["';"]


def test_adhoc_sql_rejects_non_query_statements(spark, data_dir):
    with pytest.raises(ParseException):
        adhoc_sql(
            spark, data_dir, statement="INSERT INTO cdn_log SELECT * FROM cdn_log"
        )
    assert not spark.catalog.tableExists("cdn_log")

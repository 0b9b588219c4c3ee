"""Test the side outputs of batch jobs and how reruns affect them."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from crowdsift.cli import discover_jobs
from crowdsift.functions.times import DAY
from crowdsift.plans import (
    compliance,
    enforcement,
    enrichment,
    ingest,
    rollups,
    scoring,
    storage,
)
from crowdsift.sources.exports import FORMATS, read_export, write_export
from crowdsift.sources.folders import Folder
from crowdsift.sources.outputs import audit_log, decision_state, order_state, quarantine
from crowdsift.sources.tables import event_table, read_table
from tests.support import (
    add_files,
    assert_rows_equal,
    at,
    beacon,
    challenge,
    crash_on_call,
    list_data_files,
    decision,
    frame,
    message,
    order,
    request,
    values,
)

LOAD_JOBS = [
    "apply_enforcement_actions",
    "apply_retention",
    "approx_viewer_reach",
    "audit_trail",
    "cdn_data_quality",
    "derive_enforcement",
    "ingest_player_events",
    "load_cdn_log",
    "load_decision_feeds",
    "score_enriched_sessions",
    "score_sessions",
]


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.mark.parametrize("name", LOAD_JOBS)
def test_rerun_is_idempotent(spark, side_by_side, awkward_dir, tmp_path, name):
    def assert_idempotent(name):
        job = discover_jobs()[name]
        output = str(tmp_path / name)
        first_result = job(spark, awkward_dir, output=output).toArrow()
        files_before = list_data_files(output)
        assert_rows_equal(job(spark, awkward_dir, output=output), first_result)
        assert list_data_files(output) == files_before != set()

    side_by_side(assert_idempotent)


def test_interrupted_cdn_log_load_can_be_retried(spark, tmp_path, output):
    payloads = [
        request(0, request_id="stored", host="redelivered"),
        request(0, request_id="new", host="first", cmcd={"br": 1500, "ot": "v"}),
        request(0, request_id="new", host="redelivered"),
        request(-DAY, host="anonymous"),
        request(-DAY, host="anonymous"),
        "made-up garbage",
    ]
    data_dir = add_files(
        tmp_path,
        cdn_log=[
            request(0, request_id="stored", host="stored"),
            request(-9 * DAY, host="stored"),
        ],
        cdn_messages=[message(i, payload) for i, payload in enumerate(payloads)],
    )
    with crash_on_call(Folder, "publish", 5), pytest.raises(OSError):
        ingest.load_cdn_log(spark, data_dir, output=output)
    ingest.load_cdn_log(spark, data_dir, output=output)

    cdn_log = read_table(spark, output, "cdn_log")
    assert values(cdn_log, "host") == [
        "anonymous",
        "anonymous",
        "first",
        "stored",
        "stored",
    ]
    assert cdn_log.filter("host = 'first'").first().cmcd == {"br": "1500", "ot": "v"}
    assert len(list_data_files(f"{output}/cdn_log.parquet/dt=2024-01-23")) == 1
    rejects = quarantine(spark, output, "cdn_messages").read()
    assert values(rejects, "payload", "reject_reason") == [
        ("made-up garbage", "malformed")
    ]


def test_late_arriving_requests_update_stored_decision(spark, tmp_path, output):
    data_dir = add_files(
        tmp_path, cdn_log=[request(10), request(10, session_id="other")]
    )
    scoring.score_sessions(spark, data_dir, output=output)
    add_files(tmp_path, cdn_log=[request(5, asn=16509)])
    scoring.score_sessions(spark, data_dir, output=output)
    decisions = read_table(spark, output, "decision_log")
    assert values(decisions, "session_id", "ts", "score") == [
        ("other", at(300), 0.55),
        ("s", at(300), 0.95),
    ]


def test_scoring_one_day_prunes_other_partitions(spark, tmp_path):
    midnight = at(-2_700)
    table = event_table(spark, str(tmp_path), "cdn_log")
    table.append(
        frame(spark, "cdn_log", [request(s - 2_700) for s in (-1, 0, DAY - 1, DAY)])
    )
    for file in list_data_files(tmp_path) - list_data_files(
        f"{table.path}/dt={midnight.date()}"
    ):
        file.write_text("made-up damage")
    scored = scoring.score_sessions(
        spark, str(tmp_path), start=midnight, end=at(DAY - 2_700)
    )
    assert values(scored, "window_start") == [midnight, at(DAY - 3_000)]


def test_request_scoring_publishes_quarantines_and_updates_state(
    spark, awkward_dir, output
):
    for _ in range(2):
        decisions = scoring.score_request_batch(spark, awkward_dir, output=output)
    published = [
        json.loads(line)
        for file in list_data_files(f"{output}/request_decisions.json")
        for line in file.read_text().splitlines()
    ]
    assert sorted(record["call_id"] for record in published) == values(
        decisions, "call_id"
    )
    assert {len(record["features"]) for record in published} == {12}
    reject_count = quarantine(spark, output, "score_requests").read().count()
    assert (
        reject_count + len(published)
        == read_table(spark, awkward_dir, "score_requests").count()
    )
    last_hour = {
        session_id: ts
        for session_id, ts in values(decisions, "session_id", "ts")
        if ts > at(-3600)
    }
    state = decision_state(spark, output).read()
    assert values(state, "session_id", "ts") == sorted(last_hour.items())


def test_orders_are_upserted_audited_and_quarantined(spark, tmp_path, output):
    first = [
        order(-100, duration_seconds=3600),
        order(-90, action="challenge"),
        order(reason=None),
    ]
    second = [
        order(-95, action="suppress"),
        order(session_id="t"),
        order(duration_seconds=2**62),
    ]
    for batch_name, orders in (("first", first), ("second", second)):
        data_dir = add_files(tmp_path / batch_name, enforcement_actions=orders)
        enforcement.apply_enforcement_actions(spark, data_dir, output=output)
    state = order_state(spark, output).read()
    assert values(state, "session_id", "action") == [("s", "challenge"), ("t", "block")]
    assert (
        values(audit_log(spark, output).read(), "event_type")
        == ["enforcement_action"] * 4
    )
    rejects = quarantine(spark, output, "enforcement_actions").read()
    assert values(rejects, "reject_reason") == ["expiry_out_of_range", "missing_reason"]


def test_derive_enforcement_writes_challenges_to_issue(spark, tmp_path, output):
    data_dir = add_files(
        tmp_path, decision_log=[decision(0, score=0.75), decision(1, score=0.8)]
    )
    enforcement.derive_enforcement(spark, data_dir, output=output)
    challenges = spark.read.parquet(f"{output}/challenges_to_issue.parquet")
    assert values(challenges, "reason") == ["risk_score_0.750"]
    assert values(order_state(spark, output).read(), "action") == ["block"]
    assert audit_log(spark, output).read().count() == 2


def test_backfill_writes_full_log_and_coverage_report(spark, tmp_path, output):
    rows = [
        request(0, cmcd={"br": "1"}, query="CMCD=br=2"),
        request(1, cmcd={}, query="CMCD=br=3"),
        request(2, query="CMCD=br%"),
    ]
    enrichment.cmcd_backfill(spark, add_files(tmp_path, cdn_log=rows), output=output)
    assert values(read_table(spark, output, "cdn_log"), "cmcd.br") == [None, "1", "3"]
    coverage = spark.read.parquet(f"{output}/cmcd_coverage.parquet")
    assert values(coverage, "channel_id", "logged", "recovered", "missing") == [
        ("ch", 1, 1, 1)
    ]


def test_stored_tables_equal_their_sources(spark, awkward_dir, output):
    for _ in range(2):
        storage.store_event_tables(spark, awkward_dir, output=output)
    for name in storage.STORED_TABLES:
        assert_rows_equal(
            read_table(spark, output, name), read_table(spark, awkward_dir, name)
        )


def test_store_event_tables_rejects_schema_mismatch(spark, tmp_path):
    tables = {
        **dict.fromkeys(storage.STORED_TABLES, []),
        "chat_events": pa.table({"ts": ["noon"]}),
    }
    with pytest.raises(
        ValueError, match="ts is string, not timestamp; channel_id is missing"
    ):
        storage.store_event_tables(spark, add_files(tmp_path, **tables))


def test_retention_applies_tier_and_expiry_cutoffs(spark, tmp_path, output):
    ages = {"hot": 184 * DAY - 1, "cold": 184 * DAY, "expired": 2_556 * DAY}
    data_dir = add_files(
        tmp_path,
        cdn_log=[request(-90 * DAY), request(1 - 90 * DAY)],
        player_beacons=[beacon(ts=None)],
        chat_events=[],
        edge_challenges=[],
        decision_log=[decision(-age, session_id=tier) for tier, age in ages.items()],
    )
    storage.apply_retention(spark, data_dir, output=output)
    (run_dir,) = Path(output).iterdir()
    assert values(read_table(spark, f"{run_dir}/hot", "cdn_log"), "ts") == [
        at(1 - 90 * DAY)
    ]
    assert values(read_table(spark, f"{run_dir}/hot", "player_beacons"), "ts") == [None]
    for tier in ("hot", "cold"):
        assert values(
            read_table(spark, f"{run_dir}/{tier}", "decision_log"), "session_id"
        ) == [tier]


def test_point_in_time_restore_requires_only_backup(spark, tmp_path):
    data_dir = add_files(
        tmp_path, decision_log=[decision(-DAY), decision(0), decision(0.000001)]
    )
    backup_dir = str(tmp_path / "backup")
    storage.restore_decisions_as_of(spark, data_dir, backup=backup_dir, point=at(-DAY))
    files_before = list_data_files(backup_dir)
    missing_dir = str(tmp_path / "lost")
    restored = storage.restore_decisions_as_of(
        spark, missing_dir, backup=backup_dir, point=at(0)
    )
    assert values(restored, "ts") == [at(-DAY), at(0)]
    assert list_data_files(backup_dir) == files_before


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_round_trip(spark, tmp_path, file_format):
    # Synthetic edge-case strings for CSV and JSON serialization.
    strings = [None, "", " ", '"', '""', ",", "\n", "\r", "a\r\nb", "\\", '\\"']
    strings += ["#", "\0", "null", "\\N"]
    tables = {
        "enforcement_actions": [
            {},
            *[order(0.000001, session_id=s, reason=s) for s in strings],
        ],
        "decision_log": [
            decision(reasons=strings),
            decision(reasons=[]),
            decision(score=1 / 3),
        ],
        "cdn_log": [request(cmcd={"a,b": '"', "c": None}), request(cmcd={}), request()],
    }
    for name, rows in tables.items():
        df = frame(spark, name, rows)
        export_path = str(tmp_path / name)
        write_export(df, file_format, export_path)
        assert_rows_equal(read_export(spark, file_format, export_path, df.schema), df)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_export(df, file_format, export_path)


def test_erasure_removes_events_masks_decisions_and_detects_stale_output(
    spark, tmp_path, output
):
    erased_session = "their-session"
    sessions = [
        {"session_id": session_id} for session_id in (erased_session, "other", None)
    ]
    data_dir = add_files(
        tmp_path,
        player_beacons=[
            beacon(viewer_id="gone", session_id=erased_session),
            beacon(viewer_id="gone", session_id=""),
            beacon(viewer_id=None, session_id=erased_session),
            beacon(viewer_id="stays", session_id="other"),
        ],
        cdn_log=[request(**fields) for fields in sessions],
        edge_challenges=[challenge(**fields) for fields in sessions],
        chat_events=[
            {"ts": at(0), "user_id": user_id} for user_id in ("gone", "stays", "")
        ],
        decision_log=[
            decision(session_id=session_id)
            for session_id in (erased_session, "other", "")
        ],
    )

    def run_erasure(*viewer_ids):
        viewers = spark.createDataFrame(
            pa.table({"viewer_id": [*viewer_ids, "", None]})
        )
        report = compliance.erase_viewers(
            spark, data_dir, viewers=viewers, output=output
        )
        return values(report, *report.columns)

    expected = [
        ("cdn_log", 3, 1, 0, 2),
        ("chat_events", 3, 1, 0, 2),
        ("decision_log", 3, 0, 1, 3),
        ("edge_challenges", 3, 1, 0, 2),
        ("player_beacons", 4, 3, 0, 1),
    ]
    assert run_erasure("gone") == expected
    files_before = list_data_files(output)
    assert (
        run_erasure("gone", "gone") == expected
        and list_data_files(output) == files_before
    )
    decisions = read_table(spark, output, "decision_log")
    assert values(decisions, "session_id") == ["", "other", "their-se***"]
    with pytest.raises(RuntimeError, match="still holds"):
        run_erasure("gone", "stays")
    add_files(tmp_path, cdn_log=[request(session_id="logged since")])
    with pytest.raises(RuntimeError, match="2 rows that differ from the 3"):
        run_erasure("gone")


def test_pseudonymization_changes_only_pii(spark, tmp_path, output):
    data_dir = add_files(
        tmp_path,
        cdn_log=[request(client_ip="", user_agent=None, path="kept", cmcd={"br": "1"})],
        player_beacons=[beacon(data={"viewer_id": "v", "bytes": "v"})],
        chat_events=[],
    )
    compliance.pseudonymize_events(
        spark, data_dir, output=output, secret="made up for the test"
    )
    assert_rows_equal(
        read_table(spark, output, "cdn_log"), read_table(spark, data_dir, "cdn_log")
    )
    pseudonymized = read_table(spark, output, "player_beacons").first()
    assert pseudonymized.data == {"viewer_id": pseudonymized.viewer_id, "bytes": "v"}
    assert len(pseudonymized.viewer_id) == 64


def test_hourly_stats_merge_is_order_independent_and_idempotent(
    spark, tmp_path, output
):
    batches = {
        1: [decision(0, score=0.9, action="block"), decision(-3600, session_id="t")],
        2: [decision(10, score=0.3), decision(3600, score=0.3)],
    }
    batch_dirs = {
        n: add_files(tmp_path / str(n), decision_log=rows)
        for n, rows in batches.items()
    }
    for batch in (2, 1, 2):
        totals = rollups.merge_hourly_channel_stats(
            spark, batch_dirs[batch], batch=batch, output=output
        )
    measures = ["unique_viewers", "decisions", "avg_risk_score", "blocked_sessions"]
    assert values(totals.filter("grain = 'day'"), *measures) == [
        (1, 1, 0.1, 0),
        (1, 3, 0.5, 1),
    ]
    assert values(totals.filter("grain = 'hour'"), *measures)[-1] == (1, 2, 0.6, 1)

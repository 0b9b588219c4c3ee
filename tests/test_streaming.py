"""Test that streaming results are independent of arrival order, batch size, restarts and crashes."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from crowdsift.functions.times import DAY, HOUR
from crowdsift.plans.dashboards import recent_decisions, requests_per_5m
from crowdsift.plans.learning import score_anomaly
from crowdsift.sources.kafka import Broker, from_kafka_records, to_kafka_records
from crowdsift.sources.tables import event_table, read_table, stream_table
from crowdsift.streaming import detection, feeds, live_state, rollups, sessions
from crowdsift.streaming.job import StreamOptions
from tests.support import (
    T,
    add_files,
    assert_rows_equal,
    at,
    beacon,
    challenge,
    list_data_files,
    decision,
    crash_after_writes,
    frame,
    message,
    order,
    collect_records,
    request,
    values,
)

JOBS = {
    "stream_detect_viewers": detection.Detection,
    "stream_sliding_enforcement": detection.SlidingEnforcement,
    "stream_early_scores": detection.EarlyScores,
    "stream_late_events": detection.LateEvents,
    "stream_feed_health": feeds.FeedHealth,
    "stream_load_requests": feeds.RequestLoader,
    "stream_load_feeds": feeds.FeedLoader,
    "stream_current_decisions": partial(live_state.CurrentDecisions, as_of=T),
    "stream_active_enforcements": partial(live_state.ActiveOrders, as_of=T),
    "stream_live_viewers": partial(live_state.LiveViewers, as_of=T),
    "stream_viewer_5m": rollups.ViewerRollup,
    "stream_channel_1h": rollups.ChannelRollup,
    "stream_session_activity": partial(sessions.Visits, resting_batches=1),
    "stream_challenge_followup": sessions.ChallengeFollowup,
}


@pytest.fixture
def options(tmp_path):
    return StreamOptions(output=str(tmp_path / "output"))


def run_until_idle(job, data_dir):
    query = job.start(*job.sources(data_dir))
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def feed(*requests_and_arrivals, first_id=0):
    return [
        message(msg_id, *pair)
        for msg_id, pair in enumerate(requests_and_arrivals, first_id)
    ]


def test_late_request_updates_decision_and_audit_log(spark, tmp_path, options):
    add_files(tmp_path, cdn_messages=feed((request(10), 11), ("made-up garbage", 12)))
    job = detection.Detection(spark, options)
    assert values(job.run(str(tmp_path)), "ts", "action") == [(at(300), "challenge")]
    add_files(tmp_path, cdn_messages=feed((request(5, asn=16509), 9 * DAY), first_id=2))
    assert values(job.run(str(tmp_path)), "ts", "action") == [(at(300), "block")]

    assert_rows_equal(job.audit.read(), job.decisions.read())
    assert values(job.rejects.read(), "reject_reason") == ["malformed"]
    record = json.loads(max(list_data_files(job.decisions.path)).read_text())
    assert record["features"]["asn_type"] == "hosting" and len(record["features"]) == 6
    audit_rows = [
        json.loads(file.read_text()) for file in sorted(list_data_files(job.audit.path))
    ]
    assert {row["revision"]: row["action"] for row in audit_rows} == {
        1: "challenge",
        3: "block",
    }


def test_idle_timeout_closes_open_windows(spark, tmp_path, options):
    data_dir = add_files(tmp_path, cdn_messages=feed((request(10), 11)))
    interval_options = StreamOptions(options.output, every="1 second", idle_seconds=2)
    job = detection.Detection(spark, interval_options)
    query = job.start(*job.sources(data_dir))
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job.follow, query)
        while not job.decisions.has_batches() and time.monotonic() < deadline:
            time.sleep(0.2)
        query.stop()
        future.result()
    assert values(job.result(), "ts", "action") == [(at(300), "challenge")]


def test_pending_window_survives_crash_and_drain_only_restart(spark, tmp_path, options):
    data_dir = add_files(
        tmp_path, cdn_messages=feed((request(-100), -99), (request(100), 101))
    )
    job = detection.Detection(spark, StreamOptions(options.output, every="1 second"))
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_until_idle(crash_after_writes(job, "publish"), data_dir)
    assert values(detection.Detection(spark, options).run(data_dir), "ts") == [
        T,
        at(300),
    ]


def test_detection_handles_boundary_timestamps(spark, tmp_path):
    timestamps = [
        "0001-01-01T00:00:00+01:00",
        "1969-12-31T23:59:59.5",
        "9999-12-31T23:59:59",
    ]
    data_dir = add_files(
        tmp_path, cdn_messages=feed(*[(request(ts=ts), 0) for ts in timestamps])
    )
    window_ends = detection.stream_detect_viewers(spark, data_dir).selectExpr(
        "unix_seconds(ts) AS end"
    )
    assert values(window_ends, "end") == [-62_135_596_800 - 3_300, 0, 253_402_300_800]


def test_rejects_new_checkpoint_for_existing_output(spark, tmp_path, options):
    data_dir = add_files(tmp_path, decision_log=[decision()])
    rollups.stream_channel_1h(spark, data_dir, options=options)
    new_checkpoint_options = StreamOptions(
        output=options.output, checkpoint=str(tmp_path / "new")
    )
    with pytest.raises(ValueError, match="another checkpoint"):
        rollups.stream_channel_1h(spark, data_dir, options=new_checkpoint_options)


def test_sliding_enforcement_uses_latest_window_per_session(spark, tmp_path, options):
    job = detection.SlidingEnforcement(spark, options)
    job.run(add_files(tmp_path, cdn_messages=feed((request(899, status=200), 0))))
    job.run(
        add_files(tmp_path, cdn_messages=feed((request(901, status=200, asn=16509), 0)))
    )
    decisions = job.run(add_files(tmp_path, cdn_messages=feed((request(0), 0))))
    assert decisions.count() == 10 + 11
    assert values(job.orders.read(), "ts", "reason") == [(at(1200), "risk_score_0.700")]
    assert_rows_equal(job.audit.read(), job.decisions.read())


def test_only_closed_windows_are_enforceable(spark, tmp_path, options):
    job = detection.EarlyScores(spark, options)
    messages = feed((request(1), 10), (request(2), 15), (request(3), 400))
    scores = job.run(add_files(tmp_path, cdn_messages=messages))
    assert values(scores, "tick", "requests", "provisional") == [
        (at(20), 2, True),
        (at(410), 3, False),
    ]
    assert job.enforceable(at(299)).isEmpty()
    assert values(job.enforceable(at(300)), "ts") == [at(300)]


def test_late_requests_go_to_a_side_output(spark, tmp_path, options):
    job = detection.LateEvents(spark, options, lateness_seconds=60)
    messages = feed(
        (request(13), 14), (request(0), 20), (request(6), 360), (request(7), 360.001)
    )
    (window,) = collect_records(job.run(add_files(tmp_path, cdn_messages=messages)))
    assert (window["on_time"], window["late"]) == (3, 1)
    assert window["cadence_std_ms"] == pytest.approx(1000 / 2**0.5)
    assert values(job.late.read(), "msg_id") == [3]


@pytest.mark.parametrize("resting_batches", [1, 30])
def test_late_request_merges_two_visits(spark, tmp_path, options, resting_batches):
    job = sessions.Visits(spark, options, resting_batches)
    assert (
        job.run(add_files(tmp_path, cdn_log=[request(-HOUR), request(0)])).count() == 2
    )
    assert job.run(add_files(tmp_path, cdn_log=[request(session_id=None)])).count() == 2
    visits = job.run(add_files(tmp_path, cdn_log=[request(-1)]))
    assert values(visits, "first_seen", "last_activity", "request_count") == [
        (at(-HOUR), T, 3)
    ]


def test_challenge_response_matches_whether_it_arrives_before_or_after_order(
    spark, tmp_path, options
):
    job = sessions.ChallengeFollowup(spark, options)

    def run_and_get_outcomes(orders=(), responses=()):
        data_dir = add_files(
            tmp_path, enforcement_actions=orders, edge_challenges=responses
        )
        return dict(values(job.run(data_dir), "issued_at", "outcome"))

    long_order = order(-20 * DAY, action="challenge", duration_seconds=30 * DAY)
    assert run_and_get_outcomes([long_order]) == {at(-20 * DAY): "no_answer"}
    assert run_and_get_outcomes(responses=[challenge(30, "fail")]) == {
        at(-20 * DAY): "fail"
    }
    outcomes = run_and_get_outcomes(
        [order(0, action="challenge")], [challenge(-DAY), challenge(40)]
    )
    assert outcomes == {at(-20 * DAY): "pass", T: "fail"}


def test_late_order_and_response_lookups_prune_partitions(spark, tmp_path, options):
    job = sessions.ChallengeFollowup(spark, options)
    offsets = [-60 * DAY, -30 * DAY, -HOUR, 0]
    orders = [order(seconds, action="challenge") for seconds in offsets]
    orders.append(order(-90 * DAY, action="challenge", duration_seconds=99 * DAY))
    responses = [challenge(seconds + 1) for seconds in offsets]
    job.run(add_files(tmp_path, enforcement_actions=orders, edge_challenges=responses))

    late_and_new_orders = job.result().filter(col("issued_at").isin(at(-60 * DAY), T))
    matched_responses = job.answers_during(late_and_new_orders, batch=1)
    assert values(matched_responses, "ts") == [at(-60 * DAY + 1), at(1)]
    assert len(matched_responses.inputFiles()) == 2
    assert values(job.orders_open_at(matched_responses, batch=1), "issued_at") == [
        at(-90 * DAY),
        at(-60 * DAY),
        T,
    ]


def test_expired_order_still_supersedes_older_order(spark, tmp_path, options):
    job = live_state.ActiveOrders(spark, options, T)
    job.run(add_files(tmp_path, enforcement_actions=[order(-110, duration_seconds=60)]))
    late_block = [order(-120, duration_seconds=HOUR)]
    assert job.run(add_files(tmp_path, enforcement_actions=late_block)).isEmpty()


def test_state_is_readable_while_job_runs_on_wall_clock_time(spark, tmp_path):
    now = datetime.now(UTC)
    stale_decision = decision(ts=now - timedelta(hours=1), session_id="stale")
    data_dir = add_files(tmp_path, decision_log=[stale_decision])
    interval_options = StreamOptions(
        output=str(tmp_path / "output"), every="100 milliseconds"
    )
    job = live_state.CurrentDecisions(spark, interval_options, as_of=None)
    query = job.start(*job.sources(data_dir))
    try:
        add_files(tmp_path, decision_log=[decision(ts=now, session_id="live")])
        deadline = time.monotonic() + 60
        while job.result().isEmpty() and time.monotonic() < deadline:
            query.processAllAvailable()
        assert values(job.state.read(), "session_id") == ["live"]
    finally:
        query.stop()


@pytest.mark.parametrize("damaged", [False, True])
def test_falls_back_to_rules_when_model_is_missing_or_corrupt(
    spark, tmp_path, caplog, damaged
):
    if damaged:
        model_dir = tmp_path / "model/isolation_forest.parquet/batch=0000000001-full"
        model_dir.mkdir(parents=True)
        (model_dir / "part-0.parquet").write_text("made-up damage")
    data_dir = add_files(tmp_path, cdn_messages=feed((request(), 0)))
    decisions = detection.stream_hybrid_scoring(
        spark, data_dir, model=f"{tmp_path}/model"
    )
    assert values(decisions, "rule_score", "model_score", "score") == [
        (0.55, None, 0.55)
    ]
    assert "rules alone" in caplog.text


def test_streamed_requests_can_be_read_as_the_request_log(spark, tmp_path, options):
    job = feeds.RequestLoader(spark, options)
    for msg_id in range(2):
        job.run(
            add_files(tmp_path, cdn_messages=[message(msg_id, request(request_id="r"))])
        )
    assert values(read_table(spark, job.root, "cdn_log"), "request_id") == ["r"]


def test_detection_reads_and_writes_kafka_topics(spark, tmp_path, options):
    published = {}

    class FakeBroker(Broker):
        def messages(self, spark, topic):
            return stream_table(spark, str(tmp_path), "cdn_messages")

        def publish(self, df, topic):
            published[topic] = to_kafka_records(df).first()

    # Synthetic record with the columns of Spark's Kafka source.
    payload = message(0, request())["payload"].encode()
    record = pa.table(
        {"partition": [1], "offset": [7], "timestamp": [T], "value": [payload]}
    )
    (received,) = collect_records(from_kafka_records(spark.createDataFrame(record)))
    assert received["msg_id"] == 2**48 + 7
    add_files(tmp_path, cdn_messages=[received])
    detection.Detection(spark, options, FakeBroker("unused")).run("unused")
    assert (
        published["decisions"] == published["audit-log"]
        and published["decisions"].key == "s"
    )
    assert (
        json.loads(published["decisions"].value)["ts"] == "2024-02-01T00:50:00.000000Z"
    )


def test_feed_health_counts_messages_regardless_of_age(spark, tmp_path, options):
    for msg_id, arrival_seconds in enumerate([0, 1, 2, -2 * DAY]):
        data_dir = add_files(
            tmp_path, cdn_messages=[message(msg_id, request(), arrival_seconds)]
        )
        health = feeds.stream_feed_health(spark, data_dir, options=options)
    assert values(health, "minute", "messages") == [(at(-2 * DAY), 1), (T, 3)]


def test_table_stream_processes_current_rows_exactly_once(spark, tmp_path, options):
    def run_and_count_requests():
        return sum(
            values(
                rollups.stream_viewer_5m(spark, str(tmp_path), options=options), "reqs"
            )
        )

    cdn_log = event_table(spark, str(tmp_path), "cdn_log")
    two_requests_df = frame(spark, "cdn_log", [request()] * 2)
    cdn_log.replace(two_requests_df)
    cdn_log.replace(two_requests_df)
    cdn_log.append(two_requests_df)
    assert run_and_count_requests() == 4
    cdn_log.append(two_requests_df)
    cdn_log.compact(T.date())
    cdn_log.replace(frame(spark, "cdn_log", [request(-DAY)]))
    assert run_and_count_requests() == 7
    request_counts = requests_per_5m(
        spark, "unused", start=at(-299), rollup=options.output
    )
    assert values(request_counts, "window_start", "reqs") == [(T, 6)]

    cdn_log.replace(two_requests_df)
    with pytest.raises(
        StreamingQueryException, match="replaces rows that were streamed"
    ):
        run_and_count_requests()


def test_feed_loader_ingests_topics_and_folders_for_reports(spark, tmp_path, options):
    class FakeBroker(Broker):
        def messages(self, spark, topic):
            return stream_table(spark, str(tmp_path / topic), "cdn_messages")

    payloads_by_topic = {
        "player_beacons": [
            beacon(data={"bitrate": 800}),
            beacon(viewer_id=None),
            "made-up junk",
        ],
        "decision_messages": [decision(score=0.9, action="block"), decision(score=7)],
        "enforcement_actions": [order(duration_seconds=-5)],
        "chat_events": [{"ts": T, "user_id": "u", "is_subscriber": True}],
    }
    for name, payloads in payloads_by_topic.items():
        add_files(
            tmp_path / name,
            cdn_messages=[message(*pair) for pair in enumerate(payloads)],
        )
    feed_sources = {name: f"topic:{name}" for name in payloads_by_topic}
    job = feeds.FeedLoader(spark, options, FakeBroker("unused"), feed_sources)
    report = job.run(add_files(tmp_path, edge_challenges=[challenge()] * 2))
    assert values(report, "feed", "kind", "row_count") == [
        ("chat_events", "", 1),
        ("decision_messages", None, 1),
        ("decision_messages", "block", 1),
        ("edge_challenges", "pass", 2),
        ("enforcement_actions", "block", 1),
        ("player_beacons", None, 2),
        ("player_beacons", "heartbeat", 1),
    ]
    assert values(job.feeds["player_beacons"].table.read(), "bitrate") == [800]
    assert values(read_table(spark, job.root, "chat_events"), "is_subscriber") == [True]
    assert values(recent_decisions(spark, job.root), "action") == ["block"]

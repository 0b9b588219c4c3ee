"""Test that retention and erasure apply to derived tables, including superseded versions."""

import json
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crowdsift.functions.times import DAY
from crowdsift.plans.derived import (
    erase_from_stored_tables,
    expire_stored_tables,
    retained_folder,
    get_stored_tables,
)
from crowdsift.plans.ingest import ingest_player_events
from crowdsift.runtime import run_concurrently
from crowdsift.streaming.detection import EarlyScores, LateEvents, stream_detect_viewers
from crowdsift.streaming.feeds import FeedLoader
from crowdsift.streaming.job import StreamOptions
from crowdsift.streaming.rollups import stream_viewer_5m
from crowdsift.streaming.sessions import ChallengeFollowup, Visits
from tests.support import (
    T,
    add_files,
    at,
    beacon,
    challenge,
    list_data_files,
    decision,
    message,
    request,
    values,
)

GONE = "session-gone"
ALSO_GONE = "session-gone-too"
STAYS = "stays"


def content(directory) -> str:
    """Return the contents of all data files under a directory as text, including obsolete files."""
    return "".join(
        (
            file.read_text()
            if file.suffix == ".json"
            else str(pq.ParquetFile(file).read().to_pylist())
        )
        for file in list_data_files(directory)
    )


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("derived")
    output_dir = str(base_dir / "stored")
    session_ids = [GONE, ALSO_GONE, STAYS]
    options = StreamOptions(output_dir)
    data_dir = add_files(
        base_dir,
        player_beacons=[
            beacon(
                -90 * DAY,
                viewer_id="listed",
                session_id=GONE,
                data={"error_code": "too old"},
            ),
            beacon(ts=None, viewer_id="listed", session_id=ALSO_GONE),
            beacon(1 - 90 * DAY, session_id=STAYS),
        ],
        cdn_log=[
            request(-730 * DAY, session_id=GONE, ja4="too old"),
            request(300 - 730 * DAY),
        ],
        cdn_messages=[
            *[message(n, request(10, session_id=s)) for n, s in enumerate(session_ids)],
            # Intentionally malformed payloads.
            message(3, json.dumps({"session_id": GONE})[:-1]),
            message(4, f'"not-{GONE[:-1]}" too old', -90 * DAY),
        ],
    )
    run_concurrently(
        spark,
        partial(ingest_player_events, spark, data_dir, output=output_dir),
        partial(stream_viewer_5m, spark, data_dir, options=options),
        partial(stream_detect_viewers, spark, data_dir, options=options),
    )
    add_files(
        base_dir, cdn_messages=[message(5, request(5, session_id=GONE, asn=16509))]
    )
    stream_detect_viewers(spark, data_dir, options=options)
    return output_dir


def test_retention_excludes_expired_rows_from_all_output_files(spark, stored, tmp_path):
    source_files = list_data_files(stored)
    report_df = expire_stored_tables(spark, stored, output=str(tmp_path))
    assert values(
        report_df, "table_name", "rows_removed", "rows_kept", "oldest_ts"
    ) == [
        ("channel_1h", 0, 0, None),
        ("live_requests", 0, 4, at(5)),
        ("player_events", 1, 1, at(1 - 90 * DAY)),
        ("quarantine", 1, 1, T),
        ("rejected_beacons", 0, 1, None),
        ("viewer_5m", 1, 1, at(300 - 730 * DAY)),
    ]
    assert "too old" in content(stored) and list_data_files(stored) == source_files
    assert "too old" not in content(retained_folder(str(tmp_path), T))

    output_files = list_data_files(tmp_path)
    expire_stored_tables(spark, stored, output=str(tmp_path))
    assert list_data_files(tmp_path) == output_files


def test_erasure_removes_session_ids_from_all_output_files(spark, stored, tmp_path):
    viewers_df = spark.createDataFrame(pa.table({"viewer_id": ["listed"]}))
    report_df = erase_from_stored_tables(
        spark, stored, viewers=viewers_df, output=str(tmp_path)
    )
    assert values(report_df, *report_df.columns) == [
        ("live_decisions", 3, 0, 2, 3),
        ("live_requests", 4, 3, 0, 1),
        ("player_events", 2, 1, 0, 1),
        ("quarantine", 2, 1, 0, 1),
        ("rejected_beacons", 1, 1, 0, 0),
        ("viewer_5m", 2, 1, 0, 1),
    ]
    assert GONE not in content(tmp_path) and "listed" not in content(tmp_path)
    audit_df = get_stored_tables(spark, str(tmp_path))["live_decisions companions"][
        0
    ].read()
    assert values(audit_df, "session_id", "action") == [
        ("session-***", "block"),
        ("session-***", "challenge"),
        (STAYS, "challenge"),
    ]


def test_erasure_and_retention_cover_feeds_early_scores_and_visits(spark, tmp_path):
    stored_dir, cleaned_dir, retained_dir = (
        str(tmp_path / name) for name in ("stored", "clean", "retained")
    )
    session_ids = [GONE, STAYS]
    expired_offset = -800 * DAY
    requests = [
        *[request(session_id=s) for s in session_ids],
        request(expired_offset, session_id="too old"),
    ]
    data_dir = add_files(
        tmp_path,
        cdn_log=requests,
        cdn_messages=[message(n, row) for n, row in enumerate(requests)],
        player_beacons=[beacon(viewer_id="listed", session_id=GONE)],
        chat_events=[
            request(user_id="listed"),
            request(expired_offset, user_id="too old"),
        ],
        edge_challenges=[challenge(**row) for row in requests],
        decision_messages=[
            message(n, decision(session_id=s)) for n, s in enumerate(session_ids)
        ],
        enforcement_actions=[],
    )
    make_visits_job = partial(Visits, resting_batches=0)
    job_factories = (
        FeedLoader,
        EarlyScores,
        LateEvents,
        ChallengeFollowup,
        make_visits_job,
    )
    jobs = [factory(spark, StreamOptions(stored_dir)) for factory in job_factories]
    run_concurrently(spark, *[partial(job.run, data_dir) for job in jobs])

    viewers_df = spark.createDataFrame(pa.table({"viewer_id": ["listed"]}))
    run_concurrently(
        spark,
        partial(
            erase_from_stored_tables,
            spark,
            stored_dir,
            viewers=viewers_df,
            output=cleaned_dir,
        ),
        partial(expire_stored_tables, spark, stored_dir, output=retained_dir),
    )
    roots = (stored_dir, cleaned_dir, retained_folder(retained_dir, T))
    for job in jobs:
        before, after_erasure, after_retention = (
            content(f"{root}/{job.name}") for root in roots
        )
        assert (
            GONE in before
            and GONE not in after_erasure
            and "listed" not in after_erasure
        )
        assert "too old" in before and "too old" not in after_retention
        assert STAYS in after_erasure and STAYS in after_retention
    remaining_df = make_visits_job(spark, StreamOptions(cleaned_dir)).result()
    assert values(remaining_df, "session_id") == [STAYS, "too old"]

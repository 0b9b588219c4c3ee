"""Test session features against hand-calculated values."""

import pytest

from crowdsift.operators.features import (
    FEATURES,
    SESSION_WINDOW_KEY,
    STRICT_SPEC,
    compute_window_features,
)
from crowdsift.plans.features import (
    multi_horizon_features,
    session_features,
    sliding_session_features,
)
from tests.support import assert_rows_equal, at, frame, collect_records, request


def session(session_id, *rows):
    """Build a session's requests, spaced one second apart unless a row sets ``ts``."""
    return [request(i, session_id=session_id, **row) for i, row in enumerate(rows)]


def viewer(i):
    return {
        "ts": at(6 * i + i % 3),
        "path": f"/live/{i}.ts",
        "status": 404 if i == 19 else 200,
        "ttfb_ms": 120 + 10 * (i % 5),
        "asn": 64_500,
        "ja4": "ja4h_" + "a" * 15,
        "referrer": "https://example.org",
        "cmcd": {"bl": str(5000 + 1000 * (i % 3)), "br": "1500"},
    }


REQUESTS = [
    *session("viewer", *map(viewer, range(30))),
    *session("metronome", *[{"ts": at(i * 6.000001)} for i in range(49)]),
    *session("pair", {"ts": at(0)}, {"ts": at(299.999999)}, {"ts": at(300)}),
    *session(
        "paths",
        *[{"path": path} for path in ("a.ts", "a.ts", "b.m4s", "c.m3u8", "d.TS")],
    ),
    *session("ttfb", {"ttfb_ms": 0}, {"ttfb_ms": 90}, {}),
    *session(
        "bitrates",
        *[
            {"ts": at(40 * i), "cmcd": {"br": bitrate}}
            for i, bitrate in enumerate(["1500", None, "x", "3000.0", "1500", "3000"])
        ],
    ),
    *session("first", {"ja4": "", "asn": 16509}, {"ja4": "bot", "asn": 0}),
    *session(
        "referrers", *[{"referrer": referrer} for referrer in ("a", "a", "b", "b", "")]
    ),
    *session(
        "polling",
        *[
            {"ts": at(seconds), "event_type": "segment_request"}
            for seconds in (0, 20, 60)
        ],
        {"ts": at(7), "event_type": "manifest_request"},
    ),
    *session("", {}),
    *session(None, {}),
]


def get_first_windows(features_df):
    return {
        row["session_id"]: row
        for row in collect_records(features_df)
        if row["window_start"] == at(0)
    }


@pytest.fixture(scope="module")
def standard(spark):
    return get_first_windows(compute_window_features(frame(spark, "cdn_log", REQUESTS)))


@pytest.fixture(scope="module")
def strict(spark):
    return get_first_windows(
        compute_window_features(frame(spark, "cdn_log", REQUESTS), STRICT_SPEC)
    )


def test_typical_viewer_features(standard):
    assert {feature: standard["viewer"][feature] for feature in FEATURES} == {
        "reqs_per_min": 6,
        "unique_segments": 30,
        "avg_ttfb_ms": 140,
        "cadence_std_ms": pytest.approx(1412.4708),
        "non200_rate": 1 / 30,
        "cmcd_bl_avg": 6000,
        "cmcd_br_changes": 0,
        "ja4_rarity_score": 0.3,
        "asn_type": "residential",
        "referrer_entropy": 0,
    }


@pytest.mark.parametrize(
    ("name", "feature", "expected"),
    [
        ("metronome", "cadence_std_ms", 0),
        ("pair", "requests", 2),
        ("pair", "cadence_std_ms", 0),
        ("pair", "cmcd_bl_avg", 0),
        ("pair", "non200_rate", 0),
        ("pair", "asn_type", "unknown"),
        ("paths", "unique_segments", 2),
        ("ttfb", "avg_ttfb_ms", 90),
        ("bitrates", "cmcd_br_changes", 1),
        ("first", "ja4_rarity_score", 0),
        ("first", "asn_type", "hosting"),
        ("referrers", "referrer_entropy", 1),
    ],
)
def test_standard_features(standard, name, feature, expected):
    assert standard[name][feature] == expected


@pytest.mark.parametrize(
    ("name", "feature", "expected"),
    [
        ("polling", "cadence_std_ms", 10_000),
        ("viewer", "cadence_std_ms", 0),
        ("pair", "cmcd_bl_avg", None),
        ("pair", "non200_rate", 1),
        ("paths", "unique_segments", 4),
        ("ttfb", "avg_ttfb_ms", 30),
    ],
)
def test_strict_features(strict, name, feature, expected):
    assert strict[name][feature] == expected


def test_excludes_requests_with_null_or_empty_session_id(standard):
    assert not {"", None} & standard.keys()


def test_aligned_sliding_and_multi_horizon_windows_match_tumbling(spark, awkward_dir):
    tumbling_table = session_features(spark, awkward_dir).toArrow()
    sliding_df = sliding_session_features(spark, awkward_dir)
    horizons_df = multi_horizon_features(spark, awkward_dir)
    assert_rows_equal(
        sliding_df.filter("unix_seconds(window_start) % 300 = 0"), tumbling_table
    )
    assert_rows_equal(
        horizons_df.filter("horizon = '5m'").select(*SESSION_WINDOW_KEY, *FEATURES),
        tumbling_table,
    )


def test_cadence_std_does_not_overflow_on_large_gap(spark):
    start = -2700
    requests_df = frame(
        spark, "cdn_log", [request(start), request(start), request(start + 3599)]
    )
    (hourly_features,) = collect_records(
        compute_window_features(requests_df, lengths=[3600])
    )
    assert hourly_features["cadence_std_ms"] == pytest.approx(3_599_000 / 2**0.5)


@pytest.mark.parametrize(
    "shape", [{"lengths": [45]}, {"lengths": [0]}, {"hops": 4}, {"hops": 0}]
)
def test_rejects_windows_not_aligned_to_slice_duration(spark, shape):
    with pytest.raises(ValueError, match="30 seconds"):
        compute_window_features(frame(spark, "cdn_log", []), **shape)

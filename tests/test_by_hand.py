"""Test reports against hand-calculated results on small inputs, covering boundary values and ties."""

import hmac
import json
from datetime import date
from typing import NamedTuple

import pytest

from crowdsift.cli import discover_jobs
from crowdsift.functions.times import DAY, HOUR
from tests.support import (
    T,
    add_files,
    at,
    beacon,
    challenge,
    decision,
    message,
    order,
    request,
    review,
    values,
)


class Case(NamedTuple):
    tables: dict
    columns: str
    rows: list
    options: dict = {}


def verdict(seconds, session, score, action, *reasons, **fields):
    decision_fields = {
        "session_id": session,
        "score": score,
        "action": action,
        "reasons": reasons,
    }
    return decision(seconds, **decision_fields, **fields)


def load(seconds, kbps, **fields):
    data = {"bytes": str(kbps * 125), "load_time_ms": "1000"}
    return beacon(seconds, "segment_loaded", data=data, **fields)


def make_score_call(call_id, trailing="", **overrides):
    ids = {"session_id": "s", "channel_id": "ch"}
    feature_names = (
        "reqs_per_min unique_segments avg_ttfb_ms cadence_std_ms non200_rate".split()
    )
    features = ids | dict.fromkeys(feature_names, 1) | overrides
    return {
        "call_id": call_id,
        "body": json.dumps(ids | {"features": features}) + trailing,
    }


def chat(seconds, user_id, event_type="message"):
    return {
        "ts": at(seconds),
        "channel_id": "ch",
        "user_id": user_id,
        "event_type": event_type,
    }


def appeal(seconds, session, outcome):
    return {"session_id": session, "filed_at": at(seconds), "outcome": outcome}


FEBRUARY = date(2024, 2, 1)
LONG_SECRET = "made up for the test " * 5
REQUEST_TEXT = '{"session_id":"s","channel_id":"ch","ts":"2024-02-01T00:45:00.5Z"'
# Per their latest reviews, sessions a and e are legitimate and b and c are bots; d has no review.
REVIEWED_TABLES = {
    "decision_log": [
        verdict(-10, "a", 0.9, "block", "x", "y"),
        verdict(-HOUR, "a", 0.501, "challenge", "x"),
        verdict(0, "b", 0.5, "challenge", "y", "y"),
        verdict(-5, "c", 0.499, "suppress", "x"),
        verdict(-1, "d", 0.8, "block", "x", model_version="v2"),
        verdict(-7 * DAY - 1, "e", 0.1, "count"),
    ],
    "manual_reviews": [
        review("bot", -100, "a"),
        review("legitimate", -50, "a"),
        review("legitimate", -20, "b"),
        review("bot", -20, "b"),
        review("bot", -8 * DAY, "c"),
        review("legitimate", -30, "e"),
    ],
    "cdn_log": [
        request(session_id="a", country="US", asn=7),
        request(session_id="a", country="DE"),
    ],
}

CASES = {
    "false_positives_by_action": Case(
        REVIEWED_TABLES,
        "action false_positives total_actions fp_rate",
        [("block", 2, 3, 2 / 3), ("challenge", 4, 4, 1), ("suppress", 0, 1, 0)],
    ),
    "false_positive_rate": Case(
        REVIEWED_TABLES, "false_positives total fp_rate", [(2, 5, 0.4)]
    ),
    "detection_quality": Case(
        REVIEWED_TABLES,
        "dt tp fp fn tn precision recall fp_rate",
        [
            (date(2024, 1, 25), 0, 0, 0, 1, None, None, 0),
            (date(2024, 1, 31), 0, 1, 0, 0, 0, None, 1),
            (FEBRUARY, 1, 1, 1, 0, 0.5, 0.5, 1),
        ],
    ),
    "threshold_sweep": Case(
        REVIEWED_TABLES,
        "cut_pct tp fp fn tn meets_target",
        [(0, 2, 2, 0, 0, False), (50, 1, 1, 1, 1, True), (100, 0, 0, 2, 2, False)],
        {"step_pct": 50, "min_recall": 0.5, "max_fp_rate": 0.5},
    ),
    "rule_effectiveness": Case(
        REVIEWED_TABLES,
        "reason decisions sole_decisions bot_decisions wrongly_enforced precision",
        [("x", 4, 3, 1, 2, 1 / 3), ("y", 2, 1, 1, 1, 0.5)],
    ),
    "detection_bias_by_country": Case(
        REVIEWED_TABLES,
        "country legitimate_sessions flagged_sessions fp_rate disparity",
        [("", 1, 0, 0, 0), ("DE", 1, 1, 1, 2)],
    ),
    "score_drift": Case(
        REVIEWED_TABLES,
        "model_version baseline_rows current_rows baseline_mean current_mean psi",
        [("v1", 1, 4, 0.1, 0.6, 0.284074)],
    ),
    "analytics_summary": Case(
        REVIEWED_TABLES,
        "total_decisions unique_sessions counted suppressed challenged blocked avg_score p95_score",
        [(5, 4, 0, 1, 2, 2, 0.64, 0.88)],
    ),
    "weekly_review": Case(
        REVIEWED_TABLES,
        "total_decisions avg_risk_score block_rate avg_events_per_second p95_risk_score",
        [(5, 0.64, 0.4, 5 / 604_800, 0.88)],
    ),
    "detection_overview": Case(
        REVIEWED_TABLES,
        "hour_start counted suppressed challenged blocked",
        [(at(-6_300), 0, 0, 1, 0), (at(-2_700), 0, 1, 1, 2)],
    ),
    "throughput_per_minute": Case(
        REVIEWED_TABLES,
        "minute_start events_per_second p95_risk_score",
        [(at(-HOUR), 1 / 60, 0.501), (at(-60), 3 / 60, 0.89), (T, 1 / 60, 0.5)],
    ),
    "monthly_volume": Case(
        REVIEWED_TABLES,
        "year_month total_decisions unique_sessions",
        [(202401, 2, 2), (202402, 4, 4)],
    ),
    "channel_metrics_by_band": Case(
        REVIEWED_TABLES,
        "unique_viewers adjusted_viewers suppressed challenged blocked",
        [(4, 1, 1, 2, 2)],
    ),
    "threshold_what_if": Case(
        REVIEWED_TABLES,
        "stored_action new_action decisions",
        [
            ("block", "block", 1),
            ("block", "challenge", 1),
            ("challenge", "suppress", 2),
            ("count", "count", 1),
            ("suppress", "suppress", 1),
        ],
    ),
    "attack_patterns": Case(
        REVIEWED_TABLES, "position reasons", [(1, "x"), (2, "x,y")]
    ),
    "top_risk_sessions": Case(
        REVIEWED_TABLES,
        "position session_id ts",
        [(1, "a", at(-10)), (2, "d", at(-1))],
        {"k": 2},
    ),
    "recent_decisions": Case(
        REVIEWED_TABLES, "position session_id", [(1, "b"), (2, "d")], {"k": 2}
    ),
    "session_details": Case(
        REVIEWED_TABLES,
        "position score current_action",
        [(1, 0.9, "block"), (2, 0.501, "block")],
        {"session": "a"},
    ),
    "channel_top_asns": Case(
        REVIEWED_TABLES,
        "position asn sessions distinct_sessions avg_score",
        [(1, 0, 2, 1, 0.701), (2, 7, 2, 1, 0.701)],
    ),
    "channel_geo_distribution": Case(
        REVIEWED_TABLES, "position country viewer_count", [(1, "DE", 2), (2, "US", 2)]
    ),
    "suspicious_asns": Case(
        REVIEWED_TABLES,
        "position asn session_count avg_risk_score",
        [(1, 0, 2, 0.7005), (2, 7, 2, 0.7005)],
        {"min_pairs": 1, "min_risk": 0.7},
    ),
    "suspicious_ips": Case(
        {
            "cdn_log": [
                *[request(-HOUR, client_ip="one")] * 3,
                *[
                    request(client_ip="two", session_id=session_id)
                    for session_id in "aabb"
                ],
            ]
        },
        "client_ip request_count unique_sessions",
        [("one", 3, 1)],
        {"max_per_session": 2},
    ),
    "review_queue": Case(
        {
            "decision_log": [
                verdict(-100, "a", 0.9, "block"),
                verdict(-50, "a", 0.8, "block"),
                verdict(-50, "b", 0.8, "block"),
                verdict(-40, "b", 0.7, "block", channel_id="other"),
                verdict(1, "c", 1.0, "block"),
                verdict(-10, "d", 0.95, "block"),
            ],
            "manual_reviews": [review("bot", -100, "a"), review("unclear", 0, "d")],
        },
        "position session_id open_blocks channels max_score waiting_since",
        [
            (1, "d", 1, 1, 0.95, at(-10)),
            (2, "a", 1, 1, 0.8, at(-50)),
            (3, "b", 2, 2, 0.8, at(-50)),
        ],
    ),
    "challenge_pass_rates": Case(
        {
            "decision_log": [
                verdict(-HOUR, "s", 0.5, "challenge"),
                verdict(0, "t", 0.9, "suppress"),
                verdict(0, "t", 0.8, "block"),
            ],
            "edge_challenges": [
                challenge(-1),
                challenge(0, "fail"),
                challenge(-1, session_id="t"),
                challenge(0, "unsolved", session_id="t"),
            ],
        },
        "prior_action challenges passed failed unsolved pass_rate",
        [
            ("block", 1, 0, 0, 1, 0),
            ("challenge", 1, 1, 0, 0, 1),
            ("none", 2, 1, 1, 0, 0.5),
        ],
    ),
    "channel_features": Case(
        {
            "cdn_log": [
                request(session_id=session_id, country=country, asn=asn)
                for session_id, country, asn in zip(
                    "abcd", "UUDF", (1, 1, 0, 2), strict=True
                )
            ],
            "decision_log": [
                verdict(300, "a", 0.9, "block"),
                verdict(301, "b", 0.9, "block"),
                verdict(300 - HOUR, "c", 0.9, "block"),
                verdict(10, "d", 0.5, "challenge"),
                verdict(10, "d", 0.5, "count"),
            ],
        },
        "window_start ccv_raw ccv_adjusted geo_entropy asn_concentration",
        [(T, 4, 2, 1.5, 0.5)],
    ),
    "viewer_spikes": Case(
        {
            "cdn_log": [
                request(60 * minute, session_id=f"s{i}")
                for i, minute in enumerate([0] * 3 + [5] * 3 + [10] * 4 + [30] * 2)
            ],
            "decision_log": [
                verdict(0, "s0", 0.5, "count"),
                verdict(0, "s1", 0.499, "block"),
            ],
        },
        "minute_start arrivals prior_arrivals risky_arrivals",
        [(T, 3, 0, 1), (at(600), 4, 3, 0)],
        {"baseline_minutes": 5},
    ),
    "chat_engagement": Case(
        {
            "cdn_log": [request(0), request(299, session_id="t")],
            "chat_events": [
                *[chat(1, "u")] * 2,
                chat(2, ""),
                chat(3, "v", "join"),
                chat(300, "u"),
            ],
        },
        "window_start viewers messages chat_msg_rate unique_chatters chatters_per_viewer",
        [(T, 2, 3, 0.6, 1, 0.5), (at(300), 0, 1, 0.2, 1, None)],
    ),
    "correlate_sessions": Case(
        {
            "cdn_log": [request(0), request(300)],
            "player_beacons": [
                *[beacon(seconds, "stall_start") for seconds in (10, 11, 299)],
                *[beacon(seconds, "stall_end") for seconds in (12.5, 301)],
            ],
            "edge_challenges": [challenge(299), challenge(299, "fail"), challenge(300)],
        },
        "window_start requests player_events stalls stall_ms last_outcome",
        [(T, 1, 4, 2, 3_500, "fail"), (at(300), 1, 1, 0, 0, "pass")],
    ),
    "player_session_analytics": Case(
        {
            "player_beacons": [
                beacon(10, data={"current_time": "1.5", "buffer_length": "4000"}),
                load(69.999, 2_000),
                *[
                    beacon(70, "level_switched", data={"bitrate": rate})
                    for rate in ("800", "3000")
                ],
                load(200, 1_000),
            ]
        },
        "minute_no total_events elapsed_ms playhead_s buffer_len_ms current_bitrate avg_throughput",
        [
            (1, 2, 59_999, 1.5, 4_000, 1_500, 2_000),
            (2, 4, 60_000, 1.5, 4_000, 3_000, 2_000),
            (4, 5, 190_000, 1.5, 4_000, 3_000, 1_700),
        ],
    ),
    "playback_validation": Case(
        {
            "cdn_log": [
                request(session_id=session_id, cmcd={"mtp": reported_kbps})
                for session_id, reported_kbps in {
                    "a": "6000",
                    "b": "6001",
                    "c": "100",
                    "d": "NaN",
                }.items()
            ],
            "player_beacons": [
                load(1, 2_000, session_id=session_id) for session_id in "abd"
            ],
        },
        "session_id measured_kbps verdict",
        [
            ("a", 2_000, "consistent"),
            ("b", 2_000, "inconsistent"),
            ("c", None, "unverified"),
        ],
    ),
    "bot_farm_profiles": Case(
        {
            "cdn_log": [
                *[
                    request(
                        0, session_id="a", client_ip="one", channel_id="x", resp_bytes=5
                    )
                ]
                * 2,
                request(
                    2, session_id="b", client_ip="one", channel_id="y", asn=7, ja4="j"
                ),
                request(
                    3, session_id="c", client_ip="two", channel_id="y", asn=7, ja4="j"
                ),
                request(4, session_id="d", client_ip="two"),
            ],
            "decision_log": [
                verdict(0, session_id, score, "count")
                for session_id, score in {
                    "a": 0.5,
                    "b": 0.6,
                    "c": 1.0,
                    "d": 0.499,
                }.items()
            ],
            "edge_challenges": [
                challenge(session_id="a"),
                challenge(0, "fail", session_id="c"),
            ],
        },
        "farm_id farm_size requests resp_bytes addresses top_channel avg_score challenges_passed",
        [("a", 3, 4, 10, 2, "x", 0.7, 1)],
    ),
    "validate_score_requests": Case(
        {
            "score_requests": [
                make_score_call(1),
                make_score_call(
                    2, unique_segments="4.0", cmcd_bl_avg=None, asn_type="mobile"
                ),
                make_score_call(3, unique_segments=4.5, asn_type=None),
                make_score_call(4, trailing=",null] made-up junk"),
            ]
        },
        "call_id valid error unique_segments asn_type",
        [
            (1, True, None, 1, "unknown"),
            (2, True, None, 4, "mobile"),
            (
                3,
                False,
                "missing or of the wrong type: features.unique_segments, features.asn_type",
                None,
                None,
            ),
            (4, False, "not a JSON object", None, None),
        ],
    ),
    "parse_cdn_messages": Case(
        {
            "cdn_messages": [
                message(1, REQUEST_TEXT + "},null] made-up junk"),
                message(
                    2,
                    REQUEST_TEXT
                    + ',"cmcd":{"br": 1.50,"bl":12345678.50,"sid":"\\" 1.0"}}',
                ),
                message(3, REQUEST_TEXT + ',"cmcd":{"br":-0,"bl":1E3,"sid":7}}'),
                message(4, REQUEST_TEXT + ',"cmcd":{"br":-0,"bl":null}}'),
                message(5, REQUEST_TEXT + ',"cmcd":{"bl":1e999}}'),
            ]
        },
        "msg_id reject_reason cmcd_br cmcd_bl cmcd_sid",
        [
            (1, "malformed", None, None, None),
            (2, None, "1.50", "12345678.50", '" 1.0'),
            (3, None, "-0", "1E3", "7"),
            (4, None, "-0", None, None),
            (5, None, None, "1e999", None),
        ],
    ),
    "feed_health_alerts": Case(
        {
            "cdn_messages": [
                message(0, request() if i else "made-up garbage", 60 * minute)
                for minute, message_count in enumerate([2, 4, 100, 1])
                for i in range(message_count)
            ]
        },
        "alert started_at fired_at ended_at worst_value",
        [("malformed_messages", T, at(60), at(60), 0.5)],
    ),
    "score_channel_adaptive": Case(
        {
            "cdn_log": [
                request(channel_id=channel, session_id=str(i), status=status)
                for channel, majority_status in {"down": 500, "up": 200}.items()
                for i, status in enumerate(
                    [majority_status] * 3 + [700 - majority_status]
                )
            ]
        },
        "channel_id score",
        [*[("down", 0.55)] * 4, *[("up", 0.55)] * 3, ("up", 0.75)],
    ),
    "score_enriched_sessions": Case(
        {
            "cdn_log": [
                request(
                    0, session_id=None, cookie_id="k", client_ip="10.0.0.9", ja4="rare"
                ),
                *[
                    request(s, channel_id=None, ja4="common")
                    for s in [300 - DAY] * 4 + [299 - DAY]
                ],
                *[request(300, channel_id=None, ja4="common")] * 5,
            ],
            "ip_asn": [
                {
                    "ip_start": "10.0.0.0",
                    "ip_end": "10.0.0.9",
                    "is_hosting_provider": True,
                }
            ],
        },
        "key_source session_key requests asn_type ja4_rarity_score score action",
        [("cookie", "k", 1, "hosting", 0.75, 1, "block")],
    ),
    "enforcement_statistics": Case(
        {
            "enforcement_actions": [
                *[order(-100, session_id=session_id) for session_id in "abc"],
                order(-41, session_id="a", action="count"),
                order(-40, session_id="b", action="count"),
                order(-100, session_id="c", action="count"),
            ]
        },
        "month action orders sessions lifted lift_rate",
        [(FEBRUARY, "block", 3, 3, 2, 2 / 3)],
    ),
    "block_compliance": Case(
        {
            "enforcement_actions": [
                *[order(0)] * 2,
                order(0, action="count", duration_seconds=59),
                order(100),
                order(110, action="suppress", duration_seconds=1),
            ],
            "cdn_log": [
                *[request(seconds, resp_bytes=10) for seconds in (-1, 0, 59, 60, 120)],
                request(59.5, status=403, resp_bytes=10),
                request(109, status=300),
            ],
        },
        "blocked_at expires_at requests served served_bytes last_served_at",
        [(T, at(60), 3, 2, 20, at(59)), (at(100), at(160), 1, 0, 0, None)],
    ),
    "appeal_outcomes": Case(
        {
            "enforcement_actions": [
                *[order(0, session_id=session_id) for session_id in "abc"],
                order(59, session_id="a", action="count"),
            ],
            "appeals": [
                *[appeal(0, "a", "granted")] * 2,
                appeal(59, "b", " Granted"),
                appeal(60, "c", "granted"),
                appeal(70, "c", "denied"),
                appeal(-1, "c", "pending"),
            ],
        },
        "action appeals granted denied still_enforced grant_rate",
        [("block", 4, 3, 1, 1, 0.75), ("none", 1, 0, 0, 0, None)],
    ),
    "pseudonymize_events": Case(
        {
            "cdn_log": [request(client_ip="", user_agent=None)],
            "player_beacons": [beacon(0, viewer_id="é"), beacon(5, viewer_id="é")],
            "chat_events": [chat(1, "é")],
        },
        "table_name token row_count last_ts",
        [
            (
                table_name,
                hmac.new(LONG_SECRET.encode(), "é".encode(), "sha256").hexdigest(),
                row_count,
                last_ts,
            )
            for table_name, row_count, last_ts in [
                ("chat_events", 1, at(1)),
                ("player_beacons", 2, at(5)),
            ]
        ],
        {"secret": LONG_SECRET},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_rows(spark, side_by_side, tmp_path, name):
    def check(name):
        tables, columns, expected, options = CASES[name]
        result_df = discover_jobs()[name](
            spark, add_files(tmp_path / name, **tables), **options
        )
        assert values(result_df, *columns.split()) == [
            tuple(
                pytest.approx(value, 1e-5) if isinstance(value, float) else value
                for value in row
            )
            for row in expected
        ]

    side_by_side(check)

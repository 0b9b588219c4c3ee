"""Seeded test tables that concentrate on boundary values, ties and malformed records.

All data is synthetic, including the deliberately corrupted payloads and log lines.
"""

from __future__ import annotations

import json
from datetime import timedelta, timezone
from random import Random

from tests.support import at, message

DAY = 86_400
# Start boundaries of the jobs' time ranges and tiers, in seconds before the report time.
BOUNDARY_SECONDS = [
    0,
    300,
    2_700,
    3_600,
    36_900,
    *(DAY * days for days in (1, 7, 31, 90, 92, 184, 2_556)),
]
SESSIONS = [*(f"s{n}" for n in range(24)), "", "S1", " s1", "é", "é", "\U0001f600" * 9]
CHANNELS = ["a", "a", "a", "b", "B", "～", "\U0001f600", ""]
ACTIONS = ["count", "suppress", "challenge", "block"]
NUMBERS = [
    "0",
    "7",
    "1500",
    "3000",
    "12000",
    "1500.0",
    "-5",
    "+7",
    "1e3",
    ".5",
    "4294967296",
]
INVALID_NUMBERS = ["NaN", "Infinity", "auto", "", " 7", "7\n", "1d", "1e999", "٧", None]
ADDRESSES = [
    *(
        "10.0.0.0",
        "10.0.0.63",
        "10.0.0.64",
        "010.0.1.1",
        "10.0.255.255",
        "10.1.0.0",
        "10.2.3.4",
    ),
    *(
        "0.0.0.0",
        "255.255.255.255",
        "9.9.9.9",
        "10.0.0.256",
        "10.0.0",
        " 10.0.0.1",
        "::1",
        "",
    ),
]
QUERIES = [
    *(
        "CMCD=br%3D15%2Csid%3D%22a%2Cb%22",
        'x=1&CMCD=br=1,br=2,b=a+b,c="x=y"&CMCD=z=1',
        "CMCD=",
    ),
    *(
        "CMCD=a%3",
        "CMCD=a=%C3",
        "CMCD=a=%C3%A9%2520",
        "cmcd=a=1",
        "XCMCD=a=1",
        "CMCD=bs,=1,a=",
    ),
    *(
        'CMCD=a=",b=""',
        'CMCD=a="",b=",c=1',
        "CMCD=a=1,a.b=2, a=3",
        "CMCD=a=%EF%BF%BD",
        "",
        None,
    ),
]
TEXTS = [
    "plain",
    "",
    " padded ",
    'a "quote", a comma',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "#1",
]
MALFORMED_JSON = [
    None,
    "",
    "null",
    "[1]",
    '"text"',
    "{",
    '{"ts": 1} x',
    "{'ts': 1}",
    "{},{}",
    "{}",
]
INVALID_VALUES = [None, "", 7, 4.5, 4.0, "4", "x", True, [1], {"a": 1}, -1, 2**40]
INVALID_TIMESTAMPS = [
    "2024-02-30T00:00:00Z",
    "2024-02-01 00:00:00",
    "2024-02-01T24:00:00",
    "2024-02-01",
]


class _RowGenerator(Random):
    def maybe(self, options):
        return None if self.random() < 0.06 else self.choice(options)

    def seconds(self, boundaries=BOUNDARY_SECONDS) -> float:
        jitter = [
            0,
            0,
            1e-6,
            -1e-6,
            30,
            -30,
            self.randint(-20, 20) * 10,
            self.uniform(-400, 400),
        ]
        return -self.choice([0, self.choice(boundaries)]) + self.choice(jitter)

    def ids(self, sampler=None) -> dict:
        """Generate session and channel IDs, skewed so that one session gets a third of the rows."""
        if self.random() < 1 / 3:
            return {"session_id": "hot", "channel_id": "a"}
        sampler = sampler or self.maybe
        return {"session_id": sampler(SESSIONS), "channel_id": sampler(CHANNELS)}

    def numbers(self, *keys: str) -> dict:
        return {
            key: self.choice(NUMBERS * 3 + INVALID_NUMBERS)
            for key in keys
            if self.random() < 0.8
        }

    def damage(self, fields: dict) -> dict:
        """Randomly drop a field, give it an invalid value, or leave the record unchanged."""
        name, draw = self.choice([*fields]), self.random()
        if draw < 0.1:
            return {key: value for key, value in fields.items() if key != name}
        return {**fields, name: self.choice(INVALID_VALUES)} if draw < 0.5 else fields

    def payload(self, fields: dict) -> str | None:
        is_malformed = self.random() < 0.06
        return (
            self.choice(MALFORMED_JSON)
            if is_malformed
            else json.dumps(self.damage(fields))
        )

    def time_text(self, seconds: float) -> str:
        local_ts = at(seconds).astimezone(
            timezone(timedelta(hours=self.choice([-8, 5.5])))
        )
        naive_iso = at(seconds).isoformat().removesuffix("+00:00")
        return self.choice(
            [naive_iso, f"{naive_iso}Z", local_ts.isoformat()] * 6
            + [self.choice(INVALID_TIMESTAMPS)]
        )

    def request(self, boundaries=BOUNDARY_SECONDS) -> dict:
        return {
            **self.ids(),
            "ts": at(self.seconds(boundaries)),
            "request_id": self.maybe(["", *(f"r{n}" for n in range(12))]),
            "client_ip": self.maybe(ADDRESSES),
            "user_agent": self.maybe(TEXTS),
            "referrer": self.maybe(["x", "x", "x", "X", "y", ""]),
            "host": self.maybe(["h1", "h2"]),
            "path": self.maybe(
                [f"/{self.randint(0, 30)}.ts", "/a.m4s", "/a.TS", "/a.m3u8", ""]
            ),
            "query": self.choice(QUERIES),
            "status": self.maybe([200] * 8 + [206, 404]),
            "ttfb_ms": self.maybe([0, 10, 250, 2**33]),
            "resp_bytes": self.maybe([1, 2**33]),
            "country": self.maybe(["DE", "de", "US", ""]),
            "asn": self.maybe([0, 16509, *range(64_500, 64_513)]),
            "ja4": self.maybe(
                ["", "short", "ja4h_" + "c" * 15, "t" * 20, "ja4h_" + "BoT" * 6]
            ),
            "cmcd": self.maybe([{}, self.numbers("br", "bl", "mtp", "sid")]),
            "event_type": self.maybe(
                ["segment_request", "segment_request", "manifest_request"]
            ),
            "cookie_id": self.maybe(["", "c1", "7"]),
        }

    def request_message(self, index: int) -> dict:
        fields = self.request([0, 300, 2_700])
        seconds = (fields["ts"] - at(0)).total_seconds()
        delay = self.choice([0, 1, 12, 30, 330, -40, self.uniform(0, 700)])
        payload = self.payload({**fields, "ts": self.time_text(seconds)})
        return message(index, payload, seconds + delay)

    def beacon(self) -> dict:
        data = self.numbers(
            "bytes", "load_time_ms", "bitrate", "current_time", "buffer_length"
        )
        extras = [
            {"ts": self.time_text(self.seconds())},
            self.ids(),
            self.numbers("buffer_len_ms"),
        ]
        event_types = [
            "segment_loaded",
            "segment_loaded",
            "level_switched",
            "stall_start",
            "stall_end",
        ]
        return {
            **self.ids(),
            "viewer_id": self.maybe(["", "v1", "v2"]),
            "event_type": self.maybe(event_types),
            "ts": self.maybe([at(self.seconds())]),
            "data": self.maybe([data, data, {**data, **self.choice(extras)}]),
        }

    def chat(self) -> dict:
        return {
            "ts": at(self.seconds()),
            "channel_id": self.maybe([*CHANNELS, "unwatched"]),
            "user_id": self.maybe(["", "v1", "v2", "v3"]),
            "event_type": self.maybe(["message", "message", "MESSAGE", "join"]),
        }

    def challenge(self) -> dict:
        outcome = self.choice(["pass", "fail", "unsolved"])
        provider = self.maybe(["p", "P", ""])
        return {
            **self.ids(),
            "ts": at(self.seconds()),
            "outcome": outcome,
            "provider": provider,
        }

    def score_request(self, call_id: int) -> dict:
        features = {
            **self.ids(self.choice),
            "reqs_per_min": self.choice([-25, 2.9, 3, 10, 10.1, 19.9, 25, "25.5"]),
            "unique_segments": self.choice([3, 4, 6.0, "7"]),
            "avg_ttfb_ms": 1e2,
            "cadence_std_ms": self.choice([0, 19.99, 20]),
            "non200_rate": self.choice([0.1, 0.11]),
            "cmcd_bl_avg": self.choice([None, 10_000, 10_001]),
            "cmcd_br_changes": self.choice([10, 11]),
            "ja4_rarity_score": self.choice([0.7, 0.9]),
            "asn_type": self.choice(["hosting", "Hosting"]),
            "referrer_entropy": self.choice([0.49, 0.5]),
        }
        body = self.payload(
            {**self.ids(self.choice), "features": self.damage(features), "x": 1}
        )
        return {
            "call_id": call_id,
            "received_at": at(self.seconds(BOUNDARY_SECONDS[:4])),
            "body": body,
        }

    def decision(self) -> dict:
        return {
            **self.ids(self.choice),
            "ts": at(self.seconds()),
            "score": self.choice(
                [0.0, 0.3, 0.5, 0.7, 0.8, 0.9, 1.0, self.randint(0, 999) / 1000]
            ),
            "confidence": 0.8,
            "reasons": self.choices(["x", "y", "z"], k=self.randint(0, 3)),
            "action": self.choice(ACTIONS),
            "model_version": self.choice(["v1", "V1", ""]),
        }

    def decision_message(self, index: int) -> dict:
        seconds = self.seconds(BOUNDARY_SECONDS[:4])
        timestamp = self.choice([int(at(seconds).timestamp()), self.time_text(seconds)])
        return message(
            index, self.payload({**self.decision(), "ts": timestamp}), seconds
        )

    def order(self) -> dict:
        durations = [0, -60, 30, 300, 3_600, 30 * DAY, 10**11, 10**12, -(10**11), 2**62]
        return {
            **self.ids(),
            "action": self.maybe([*ACTIONS, "challenge", "BLOCK", ""]),
            "duration_seconds": self.maybe(durations),
            "reason": self.maybe(TEXTS),
            "ts": self.maybe([at(self.seconds())]),
        }

    def review(self) -> dict:
        return {
            "session_id": self.maybe([*SESSIONS, "hot"]),
            "review_date": self.maybe([at(self.seconds()), at(-DAY)]),
            "manual_review_result": self.maybe(
                ["bot", "legitimate"] * 3 + ["Bot", "unclear"]
            ),
        }

    def appeal(self) -> dict:
        return {
            "session_id": self.maybe([*SESSIONS, "hot"]),
            "filed_at": self.maybe([at(self.seconds())]),
            "outcome": self.maybe(["granted", "denied"] * 2 + [" Granted", "pending"]),
        }

    def access_line(self) -> dict:
        timestamp = at(self.randint(-240, 0) * 15).astimezone(
            timezone(timedelta(hours=2))
        )
        endpoints = [
            "POST /api/v1/score",
            "POST /api/v1/scores",
            "GET /api/v1/sessions/s1?full=1",
        ]
        line = (
            f"192.0.2.{self.randint(0, 14)} - - [{timestamp:%d/%b/%Y:%H:%M:%S %z}] "
            f'"{self.choice(endpoints)} HTTP/1.1" {self.choice([200] * 12 + [400, 503])} 12 "-" '
            f'"{self.choice(["tool/1", "POST /api/v1/score"])}" {self.random():.3f}'
        )
        malformed = [
            line[:-9],
            f"  {line}",
            f"\t{line}",
            line.replace("01/Feb", "31/Feb"),
            "",
        ]
        return {"line": self.choice([line] * 20 + malformed)}

    def repeated(self, row_factory, count: int) -> list[dict]:
        rows = [row_factory() for _ in range(count)]
        return rows + self.choices(rows, k=count // 10)


def _address_ranges() -> list[dict]:
    columns = ("ip_start", "ip_end", "asn", "as_org", "country", "is_hosting_provider")
    ranges = [
        ("10.0.0.0", "10.255.255.255", 1, "wide", "US", False),
        ("10.0.0.0", "10.0.0.63", 3, "twin", "US", True),
        ("10.0.0.0", "10.0.0.63", 3, "twin", "US", False),
        ("10.0.0.1", "10.0.0.64", 2, "shifted", "DE", False),
        ("10.0.255.250", "10.1.0.0", 4, "straddling", "DE", True),
        ("10.2.3.5", "10.2.3.3", 5, "backwards", "DE", True),
        ("128.0.0.0", "255.255.255.255", 6, "top", "FR", False),
        ("0.0.0.0", "0.0.0.0", 7, "single", "FR", False),
    ]
    return [dict(zip(columns, values, strict=True)) for values in ranges]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    generator = _RowGenerator(seed)
    return {
        "cdn_log": generator.repeated(generator.request, 2_500),
        "cdn_messages": [generator.request_message(index) for index in range(1_200)],
        "player_beacons": generator.repeated(generator.beacon, 1_200),
        "chat_events": generator.repeated(generator.chat, 300),
        "edge_challenges": generator.repeated(generator.challenge, 300),
        "score_requests": [generator.score_request(index) for index in range(800)],
        "decision_log": generator.repeated(generator.decision, 700),
        "decision_messages": [
            generator.decision_message(index) for index in range(600)
        ],
        "enforcement_actions": generator.repeated(generator.order, 500),
        "manual_reviews": generator.repeated(generator.review, 60),
        "api_access_log": generator.repeated(generator.access_line, 500),
        "appeals": generator.repeated(generator.appeal, 200),
        "ip_asn": _address_ranges(),
    }

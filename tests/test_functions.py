"""Test column functions on edge cases that lenient parsing would mishandle.

The malformed strings are synthetic test data.
"""

from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from crowdsift.functions import json_values
from crowdsift.functions.cmcd import cmcd_from_query
from crowdsift.functions.network import ipv4_number
from crowdsift.functions.stats import rounded_mean_score, rounded_p95_score
from crowdsift.functions.text import digits, finite_number, masked
from crowdsift.functions.times import before, parse_iso, get_report_range, stamped_id
from tests.support import T, at, collect_records


def apply_column_function(spark, function, inputs):
    df = spark.createDataFrame(pa.table({"given": list(inputs)}))
    return [
        row["out"]
        for row in collect_records(df.select(function(col("given")).alias("out")))
    ]


CASES = {
    "digits": (
        digits,
        {"007": 7, "-7": None, "7.0": None, "7\n": None, "9" * 20: None},
    ),
    "finite_number": (
        finite_number,
        {
            "-1.5e1": -15.0,
            ".5": 0.5,
            "NaN": None,
            "1e999": None,
            " 1": None,
            "1f": None,
        },
    ),
    "masked": (
        masked,
        {"": "***", "abc": "abc***", "\U0001f600" * 9: "\U0001f600" * 8 + "***"},
    ),
    "ipv4_number": (
        ipv4_number,
        {
            "0.0.1.002": 258,
            "255.255.255.255": 2**32 - 1,
            "1.1.1.256": None,
            "1.1.1.1\n": None,
        },
    ),
    "parse_iso": (
        parse_iso,
        {
            "2024-02-01T00:45:00": T,
            "2024-01-31T16:45:00.0000019999999-08:00": at(0.000001),
            "2023-02-29T00:00:00Z": None,
            "2024-02-01T00:45:60Z": None,
            "2024-02-01T00:45Z": None,
            "0000-01-01T00:00:00Z": None,
        },
    ),
    "stamped_id": (
        lambda ts: stamped_id(lit("s"), ts),
        {
            T: "s_1706748300.0",
            at(0.25): "s_1706748300.25",
            datetime(1970, 1, 1, tzinfo=UTC): "s_0.0",
            datetime(1969, 12, 31, 23, 59, 58, 500_000, UTC): "s_-1.5",
        },
    ),
    "cmcd_from_query": (
        cmcd_from_query,
        {
            'a=1&CMCD=br=1,cid="x,y=z",br=2+3&CMCD=b=1': [
                ("cid", "x,y=z"),
                ("br", "2+3"),
            ],
            "CMCD=bs,=1,a=%2541": [("a", "%41")],
            "CMCD=a=1%2": None,
            "CMCD=a=%C3": None,
            "cmcd=a=1": [],
        },
    ),
    "json_object": (
        lambda text: json_values.json_object(text, "a string"),
        {
            ' {"a": 1.0, "b": [1]} ': {"a": "1.0"},
            "{}": {"a": None},
            **dict.fromkeys(
                ['{"a": 1} x', '[{"a": 1}]', "{},{}", "{'a': 1}", "null", "", None]
            ),
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_column_function_handles_edge_cases(spark, name):
    function, expected = CASES[name]
    assert (
        dict(
            zip(expected, apply_column_function(spark, function, expected), strict=True)
        )
        == expected
    )


TELEMETRY = st.dictionaries(
    st.text("abcdefgh-.", min_size=1),
    st.text(st.characters(codec="utf-8", exclude_characters='"')),
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(TELEMETRY, min_size=10, max_size=20))
def test_cmcd_encoding_round_trip(spark, cmcd_maps):
    payloads = [
        ",".join(f'{key}="{value}"' for key, value in cmcd.items())
        for cmcd in cmcd_maps
    ]
    decoded = apply_column_function(
        spark, cmcd_from_query, [f"CMCD={quote(payload)}" for payload in payloads]
    )
    assert [dict(entries) for entries in decoded] == cmcd_maps


def test_scores_are_rounded_half_up_as_exact_decimals(spark):
    scores = spark.sql(
        "FROM VALUES (1, 0.123D), (1, 0.124D), (2, 0D), (2, 0.01D) AS s(id, score)"
    )
    rounded = (
        scores.groupBy("id")
        .agg(rounded_mean_score(), rounded_p95_score())
        .orderBy("id")
    )
    assert [tuple(row) for row in rounded.collect()] == [
        (1, 0.124, 0.124),
        (2, 0.005, 0.01),
    ]


def test_subtracting_months_clamps_to_month_end():
    assert before(datetime(2024, 3, 31), months=1) == datetime(2024, 2, 29, tzinfo=UTC)
    assert before(datetime(2024, 2, 29), months=84) == datetime(2017, 2, 28, tzinfo=UTC)


@pytest.mark.parametrize("hours", [0, 169])
def test_report_range_rejects_out_of_bounds_lookback(hours):
    with pytest.raises(ValueError, match="1 to 168"):
        get_report_range(T, hours)

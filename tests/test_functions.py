"""Test scalar functions on edge-case strings. The malformed values are synthetic test data."""

from __future__ import annotations

import json
import sys
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopgraph.functions import clock, parsing, text
from shopgraph.functions.json_objects import json_members, get_last_member
from tests.comparison import collect_sorted_rows
from tests.rows import make_df

# Exclude the four separator control characters that Python treats as whitespace but Unicode does not.
WHITE_SPACE = "".join(
    c
    for c in map(chr, range(sys.maxunicode))
    if c.isspace() and not "\x1c" <= c <= "\x1f"
)


def apply(spark, column_fn, values) -> list:
    df = make_df(spark, "place int, value string", enumerate(values))
    return [
        result
        for _, result in collect_sorted_rows(df.select("place", column_fn("value")))
    ]


def test_stripped_trims_exactly_unicode_whitespace(spark):
    boundary_chars = [
        *WHITE_SPACE,
        "",
        "\x00",
        "\x1c",
        "\u200b",
        "\ufeff",
        "~",
        "à",
        "備",
        "🔧",
    ]
    values = [
        left + middle + right
        for left in boundary_chars
        for right in boundary_chars
        for middle in ("", "a b")
    ]
    expected = [value.strip(WHITE_SPACE) or None for value in values]
    assert apply(spark, text.stripped, [None, *values]) == [None, *expected]


@pytest.mark.parametrize(
    ("function", "readable", "unreadable"),
    [
        (
            parsing.to_number,
            {"5": 5.0, "\u3000-.5\n": -0.5, "+1.": 1.0, "1.5e-3": 0.0015},
            [
                None,
                "",
                " ",
                "1,200",
                "1d",
                "NaN",
                "Infinity",
                "1e999",
                "0x10",
                ".",
                "1 2",
                "５",
            ],
        ),
        (
            parsing.to_integer,
            {
                "3.7": 3,
                "-3.7": -3,
                "-.5": 0,
                "2e3": 2000,
                "9223372036854775807.9": 2**63 - 1,
                "1e-999999999": 0,
            },
            ["9223372036854775808", "1e19", "x", ""],
        ),
        (
            parsing.to_decimal,
            {
                "0.0000005": Decimal("0.000001"),
                "-1.2345675": Decimal("-1.234568"),
                "1e-999999999": Decimal(0),
            },
            ["999999999999.9999995", "1e999999999", "as needed"],
        ),
        (
            parsing.leading_integer,
            {"30b": 30, "2.9": 2, " +07": 7, "": 0, "x": 0, "\t5": 0},
            [None, "-1", " -x", "9223372036854775808"],
        ),
        (
            parsing.to_time,
            {" 2025-03-09 02:30:00 ": datetime(2025, 3, 9, 2, 30)},
            [
                "2025-02-29 00:00:00",
                "2025-01-01 24:00:00",
                "2025-01-01",
                "2025-01-01T00:00:00",
                text.ZERO_DATETIME,
            ],
        ),
        (
            parsing.to_date,
            {"2024-02-29": date(2024, 2, 29), "2025-01-02 23:59:59": date(2025, 1, 2)},
            ["2025-1-2", "2025-01-02 25:00:00", "2025-01-02x", "2025-09-31"],
        ),
        (
            parsing.to_instant,
            {
                "2025-10-07T09:00+08:00": datetime(2025, 10, 7, 1),
                "2025-03-09T02:30": datetime(2025, 3, 9, 2, 30),
                "\u30002025-10-07T01:02:03.9999999999Z": datetime(
                    2025, 10, 7, 1, 2, 3, 999999
                ),
                "2025-10-07T00:00:00.5-18:00": datetime(2025, 10, 7, 18, 0, 0, 500000),
            },
            [
                "2025-10-07 01:00:00Z",
                "2025-09-31T08:15:00Z",
                "2025-10-07T00:00:60Z",
                "2025-10-07T00:00+18:01",
                "2025-10-07",
            ],
        ),
        (
            lambda code: text.decoded(code, {"M": "Make", "S": "OutSource"}),
            {" m ": "Make", " Kit ": "Kit", "ſ": "ſ", "\tM": "\tM"},
            [None, "", "  "],
        ),
    ],
)
def test_parsers_convert_valid_input_and_return_null_otherwise(
    spark, function, readable, unreadable
):
    expected = readable | dict.fromkeys(unreadable)
    assert dict(zip(expected, apply(spark, function, expected))) == expected


def test_truncates_timestamps_to_utc_day_and_hour(spark):
    df = make_df(
        spark, "text string", [("2025-10-07T01:59:59.9Z",), ("1969-12-31T23:30Z",)]
    )
    timestamps_df = df.select(parsing.to_instant("text").alias("moment"))
    assert collect_sorted_rows(
        timestamps_df.select(clock.utc_day("moment"), clock.utc_hour("moment"))
    ) == [
        (date(1969, 12, 31), datetime(1969, 12, 31, 23)),
        (date(2025, 10, 7), datetime(2025, 10, 7, 1)),
    ]


def parse_json_members(spark, json_strings) -> list:
    return [
        members and tuple(tuple(member.values()) for member in members)
        for members in apply(spark, json_members, json_strings)
    ]


def test_json_members_preserves_order_duplicate_keys_and_number_formatting(spark):
    expected = {
        " { } ": (),
        '{"a":1,"a":null,"\\u5099":"x\\"y"}': (("a", "1"), ("a", None), ("備", 'x"y')),
        '{"a": 1.50, "b": [2E3, {"c": -0}], "1.0": "2.50"}': (
            ("a", "1.50"),
            ("b", '[2E3,{"c":-0}]'),
            ("1.0", "2.50"),
        ),
    }
    assert parse_json_members(spark, expected) == list(expected.values())


def test_json_members_returns_null_unless_input_is_single_valid_object(spark):
    invalid = [
        None,
        "",
        " ",
        "7",
        "null",
        "[]",
        '[{"a":1}]',
        '{"a":1',
        '{"a":1}}',
        '{"a":1} x',
        '{"a":1},{"b":2}',
    ]
    invalid += [
        '{"a":1}]',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01.5}',
        "{1.5:2}",
        '{"a":1,}',
        '{"a":1.}',
        '{"a":1.5 2}',
    ]
    assert parse_json_members(spark, invalid) == [None] * len(invalid)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.dictionaries(st.text(), st.text() | st.integers() | st.floats(-1e30, 1e30)),
        min_size=20,
    )
)
def test_json_members_round_trips_serialised_objects(spark, objects):
    expected = [
        tuple((key, str(value)) for key, value in obj.items()) for obj in objects
    ]
    assert parse_json_members(spark, map(json.dumps, objects)) == expected


def test_parses_large_json_without_truncation(spark):
    remark = 'gauge 1.50" over; ' * 50_000
    payload = (
        json.dumps({"remark": "first", "qty": 1.5})[:-1]
        + f', "remark": {json.dumps(remark)}}}'
    )
    assert apply(
        spark,
        lambda column: get_last_member(json_members(column), "remark")["value"],
        [payload],
    ) == [remark]

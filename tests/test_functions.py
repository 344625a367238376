"""Test column expressions against hand-computed values and plain Python reference implementations."""

import math
import random
import re
from datetime import UTC, date, datetime
from uuid import UUID

import pytest
from pyspark.sql import functions as F

from karatline.functions.prices import (
    is_valid_price,
    pct_change,
    session_pct_change,
    trend,
    trend_icon,
)
from karatline.functions.replies import (
    split_reply_loosely,
    extract_numbered_item,
    extract_topic,
)
from karatline.functions.text import format_fixed_point, stable_id, strip
from karatline.functions.times import (
    floor_time,
    parse_iso_time,
    session_ends,
    utc_date,
    format_utc_timestamp,
)
from karatline.functions.vectors import is_usable
from karatline.operators.frames import create_literal_df
from karatline.rules import DEFAULT_QUESTIONS, POLL_INTERVAL, TOPICS
from tests.support import at, collect_rows

X = "x"


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression over column `x` for inputs of the given data type."""

    def evaluate_expression(expression, data_type, inputs):
        df = create_literal_df(
            spark, f"{X} {data_type}", [(value,) for value in inputs]
        )
        return [row[0] for row in collect_rows(df.select(expression))]

    return evaluate_expression


def test_parse_iso_time_defaults_to_utc_without_offset(evaluate):
    expected = {
        "2025-03-01T00:05:09": at(5, seconds=9),
        "2025-03-01 00:05:09.12": at(5, seconds=9.12),
        "2025-03-01T00:05:09.123456789Z": at(5, microseconds=9_123_456),
        "2025-03-01T02:05:00+02:00": at(5),
        "2025-02-28T18:35:00-0530": at(5),
        "2025-03-01T00:05": at(5),
        "2025-03-01T01:05+01": at(5),
        "2025-03-01": at(0),
        **dict.fromkeys(
            [
                "",
                "now",
                "2025",
                "00:05:00",
                "2025-02-30T00:00:00",
                "2025-03-01T00:00:00 CET",
                None,
            ]
        ),
    }
    assert evaluate(parse_iso_time(F.col(X)), "string", expected) == list(
        expected.values()
    )


def test_time_functions_use_utc_before_epoch_and_across_dst(evaluate):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500, UTC),
        datetime(2025, 3, 9, 2, 31, tzinfo=UTC),
    ]
    assert evaluate(format_utc_timestamp(X), "timestamp", timestamps) == [
        "1969-12-31 23:59:59.000500+00:00",
        "2025-03-09 02:31:00.000000+00:00",
    ]
    assert evaluate(utc_date(X), "timestamp", timestamps) == [
        date(1969, 12, 31),
        date(2025, 3, 9),
    ]
    assert [
        start.minute
        for start in evaluate(floor_time(X, POLL_INTERVAL), "timestamp", timestamps)
    ] == [55, 30]


def test_session_end_is_exclusive(evaluate):
    on_boundary, before_boundary = evaluate(
        session_ends(X), "timestamp", [at(30), at(30, microseconds=-1)]
    )
    assert on_boundary == [at(minute) for minute in range(60, 391, 30)]
    assert before_boundary == [at(minute) for minute in range(30, 361, 30)]


def test_format_fixed_point_rounds_shortest_repr_half_away_from_zero(evaluate):
    expected = {
        2.675: "2.68",
        -0.125: "-0.13",
        -0.001: "0.00",
        1e-9: "0.00",
        1e40: f"1{'0' * 40}.00",
        None: None,
    }
    assert evaluate(format_fixed_point(F.col(X), 2), "double", expected) == list(
        expected.values()
    )


def test_only_finite_positive_prices_are_valid(evaluate):
    assert (
        evaluate(
            is_valid_price(F.col(X)), "double", [1e-300, 0.0, -1.0, math.inf, math.nan]
        )
        == [True] + [False] * 4
    )


def test_pct_change_from_zero_is_null(evaluate):
    assert evaluate(pct_change(X, F.lit(3.0)), "double", [2.0, 0.0, -0.0, -3.0]) == [
        50.0,
        None,
        None,
        -200.0,
    ]
    assert evaluate(session_pct_change(F.lit(3.0), X), "double", [4.0]) == [33.333]


def test_trend_threshold_is_exclusive(evaluate):
    changes = [0.31, 0.3, 0.0, -0.3, -0.31, None]
    assert evaluate(trend(F.col(X)), "double", changes) == [
        "UP",
        "SIDEWAYS",
        "SIDEWAYS",
        "SIDEWAYS",
        "DOWN",
        None,
    ]
    assert "".join(evaluate(trend_icon(F.col(X)), "double", changes)) == "▲▲▬▼▼▬"


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(evaluate):
    assert evaluate(strip(X), "string", ["\xa0\t a \n b　\r\n", " "]) == ["a \n b", ""]


def test_stable_id_distinguishes_nulls_and_field_boundaries(evaluate):
    pairs = [
        ["a", "b"],
        ["ab", ""],
        ["ab", None],
        [None, "ab"],
        ["ab", "null"],
        ["a", "b"],
    ]
    ids = evaluate(stable_id("test", F.col(X)[0], F.col(X)[1]), "array<string>", pairs)
    assert len(set(ids)) == 5 and ids[0] == ids[-1]
    assert all(str(UUID(value)) == value for value in ids)


def test_usable_vector_requires_exact_dimension_and_finite_values(evaluate):
    vectors = [
        [0.0, 0.0],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [],
        None,
    ]
    assert [
        bool(value) for value in evaluate(is_usable(X, 2), "array<float>", vectors)
    ] == [True] + [False] * 7


def test_each_default_question_has_its_own_topic(evaluate):
    assert evaluate(
        extract_topic(X), "string", [*DEFAULT_QUESTIONS.values(), "Anything else?"]
    ) == [*TOPICS, None]


def test_price_at_sentence_end_shifts_answers_only_in_loose_split(evaluate):
    # Synthetic model reply.
    reply = ["1. Silver closed at $72.28. Then it fell.\n2. Cooling."]
    assert evaluate(split_reply_loosely(X), "string", reply) == [
        ["Silver closed at $72.", "Then it fell.", "Cooling."]
    ]
    assert evaluate(extract_numbered_item(X, 2), "string", reply) == ["Cooling."]


def make_random_replies():
    rng = random.Random(3)
    tokens = [
        "1.",
        "2.",
        "12.",
        "02.",
        "2",
        ".",
        " ",
        "\n",
        "\n",
        "\r\n",
        "\xa0",
        " ",
        "ab",
        "word",
        "٣.",
    ]
    return ["".join(rng.choices(tokens, k=rng.randrange(20))) for _ in range(1500)]


def test_split_reply_loosely_matches_python_regex_split(evaluate):
    def split_with_regex(reply):
        return [
            part
            for part in map(str.strip, re.split(r"\d+\.\s", reply.strip()))
            if len(part) > 2
        ]

    replies = make_random_replies()
    assert evaluate(split_reply_loosely(X), "string", replies) == list(
        map(split_with_regex, replies)
    )


def test_extract_numbered_item_matches_line_by_line_parser(evaluate):
    def parse_second_item(reply):
        items = [["", ""]]
        for line in re.findall(r"[^\n]*\n?", reply.strip()):
            number, dot, rest = line.partition(".")
            if number.isascii() and number.isdigit() and dot and rest[:1].isspace():
                items.append([number, rest])
            else:
                items[-1][1] += line
        return next(
            (text.strip() or None for number, text in items if number == "2"), None
        )

    replies = make_random_replies()
    assert evaluate(extract_numbered_item(X, 2), "string", replies) == list(
        map(parse_second_item, replies)
    )

"""Test that decoding agrees with Python's JSON parser on synthetic, deliberately malformed input."""

import json

from karatline.plans.quality.drift import message_schema_drift
from karatline.sources.messages import decode_messages
from karatline.sources.polls import validate_polls, explode_requested_prices
from tests.support import at, make_df, collect_rows

PAYLOAD = r'{"metal": "XAU", "source": {"desk": "Zürich", "price_usd": [-1]}, "price_usd": 3101.25, "ok": null}'
BODY = '{"success": true, "timestamp": 1740787200, "rates": {"USDXAU": 3101.25, "XAU": "0.0003"}, "base": "USD"}'


def damaged(text):
    """Return mutations of `text`: truncations, trailing content, single-character edits and edge-case values."""
    suffixes = (
        "",
        "}]",
        "}] junk",
        ', "more": 1',
        "}, {",
        text,
        '],"x":[1',
        ',{}],"x":[1',
        f'],"values":[{text}',
    )
    mutations = {text + suffix for suffix in suffixes}
    for value in (
        '{"a": 1, "a": 2}',
        '"3101.25"',
        '"NaN"',
        "true",
        "1e400",
        r'"\"1\""',
    ):
        mutations |= {
            text.replace(original, value)
            for original in ("3101.25", '"0.0003"', "1740787200", '"XAU",')
        }
    for position in range(len(text) + 1):
        before, after = text[:position], text[position:]
        mutations |= {before, after, before + after[1:]}
        mutations |= {
            before + char + rest
            for char in '{}[]",:\\\n0e-.'
            for rest in (after, after[1:])
        }
    return sorted(mutations)


def as_object(text):
    try:
        value = json.loads(text)
    except json.JSONDecodeError:
        return None
    return value if isinstance(value, dict) else None


def as_number(value):
    return float(value) if type(value) in (int, float) else None


def test_malformed_payload_decoding_matches_python_parser(spark):
    def get_expected(record):
        if record is None:
            return "unreadable", None
        if record.get("price_usd") is None:
            return "missing_price", None
        price = as_number(record["price_usd"])
        return "price_not_number" if price is None else None, price

    messages = make_df(
        spark, "price_messages", [(0, 0, at(0), text) for text in damaged(PAYLOAD)]
    )
    decoded = collect_rows(
        decode_messages(messages).select("payload", "reason", "price_usd")
    )
    assert [row for row in decoded if row[1:] != get_expected(as_object(row[0]))] == []


def test_malformed_response_validation_matches_python_parser(spark):
    def get_expected(body):
        if body is None or body.get("success") is not True:
            return "unreadable" if body is None else "api_error", None
        rates = body.get("rates")
        return "accepted", (
            as_number(rates.get("USDXAU")) if isinstance(rates, dict) else None
        )

    responses = make_df(
        spark,
        "poll_responses",
        [(0, 0, text, at(0), "XAU", 200, text) for text in damaged(BODY)],
    )
    validated = collect_rows(
        explode_requested_prices(validate_polls(responses)).select(
            "airflow_run_id", "outcome", "price_usd"
        )
    )
    assert [
        row for row in validated if row[1:] != get_expected(as_object(row[0]))
    ] == []


def test_non_string_fields_are_preserved_as_json(spark):
    payload = r'{"metal": {"s": "a\"s"}, "price_usd": -1, "airflow_run_id": 7, "api_timestamp": 2025}'
    decoded = decode_messages(
        make_df(spark, "price_messages", [(0, 0, at(0), payload)])
    )
    assert collect_rows(decoded.select("metal", "airflow_run_id", "api_timestamp")) == [
        (r'{"s":"a\"s"}', "7", None)
    ]


def test_schema_drift_uses_last_duplicate_key_and_ignores_nested_keys(spark):
    payloads = [
        r'{"metal": 1, "m\u0065tal" : "1", "": [], "x": {"price_usd": 1}, "api_timestamp": null}',
        "{}",
        "[{}]",
    ]
    drift = message_schema_drift(
        make_df(
            spark, "price_messages", [(n, 0, at(n), p) for n, p in enumerate(payloads)]
        )
    )
    assert sorted(row[1:] for row in collect_rows(drift)) == [
        ("", "array", False, 1, at(0)),
        ("airflow_run_id", "absent", True, 2, at(0)),
        ("api_timestamp", "absent", True, 1, at(1)),
        ("api_timestamp", "null", True, 1, at(0)),
        ("ingestion_timestamp", "absent", True, 2, at(0)),
        ("metal", "absent", True, 1, at(1)),
        ("metal", "string", True, 1, at(0)),
        ("price_usd", "absent", True, 2, at(0)),
        ("x", "object", False, 1, at(0)),
    ]

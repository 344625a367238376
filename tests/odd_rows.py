"""A small synthetic dataset of deliberately faulty prices, payloads and model replies for edge-case tests."""

import math
import random
from datetime import timedelta

from karatline.rules import DEFAULT_QUESTIONS, EMBEDDING_SIZE, TOPICS
from tests.support import at, message, response, tick

FEEDS = {
    "a": ("XAU", "XAG", "XPT", "XPD"),
    "b": ("XAU", "XAG", "X1", "X2"),
    "c": ("X2", "X3"),
}
# Offsets in minutes from midnight, chosen so that the history crosses a date boundary.
POLLS = range(-300, 330, 5)
OUTAGE = range(60, 105)

EDGE_CASE_PAYLOADS = (
    None,
    "",
    "null",
    "42",
    '"text"',
    '[{"metal": "XAU", "price_usd": 1}]',
    '{"metal": "XAU", "price_usd": 31',
    '{"metal": "XAU", "price_usd": 31} and more',
    '{"metal": "XAU", "price_usd": 31}}',
    '{"metal": "XAU", "price_usd": 31}{"metal": "XAG", "price_usd": 1}',
    "{'metal': 'XAU', 'price_usd': 31}",
    "{}",
    '{"metal": "XAU"}',
    '{"metal": 7, "price_usd": null}',
    '{"metal": "XAU", "PRICE_USD": 31}',
    '{"metal": "XAU", "source": {"price_usd": 31}}',
    '{"metal": "XAU", "price_usd": "31.5", "ingestion_timestamp": "2025-03-01T00:00:00"}',
    '{"metal": "XAU", "price_usd": true}',
    '{"metal": "XAU", "price_usd": [31]}',
    '{"price_usd": 1e3}',
    ' {"metal": "Zürich", "price_usd": -2, "ingestion_timestamp": "soon", "api_timestamp": "2025-02-30T00:00:00"} ',
    '{"metal": "XAG", "price_usd": 30, "ingestion_timestamp": "2025-03-01T02:01:00.5+02:00", "extra": {"a": [1]}}',
    '{"metal": "XAG", "price_usd": 0, "ingestion_timestamp": "2025-03-01T00:01:00Z", "airflow_run_id": null}',
)

EDGE_CASE_BODIES = (
    (None, None),
    (500, '{"success": true, "rates": {"USDXAU": 1}}'),
    (200, None),
    (200, ""),
    (200, "<html>Bad gateway</html>"),
    (200, '{"success": true, "rates": {"USDXAU": 1}'),
    (200, '[{"success": true, "rates": {"USDXAU": 1}}]'),
    (200, '{"success": false, "rates": {"USDXAU": 1}}'),
    (200, '{"success": "true", "rates": {"USDXAU": 1}}'),
    (200, '{"success": 1, "rates": {"USDXAU": 1}}'),
    (200, '{"rates": {"USDXAU": 1}}'),
    (200, '{"success": true}'),
    (200, '{"success": true, "rates": null}'),
    (200, '{"rates": [1, 2], "success": true}'),
    (200, '{"success": true, "rates": "none"}'),
    (
        304,
        '{"success": true, "timestamp": 0, "rates": {"USDXAU": null, "USDXAG": "30", "XPT": 0.001, "USDXPD": 0}}',
    ),
    (
        200,
        '{"success": true, "timestamp": "soon", "rates": {"USDXAU": {"bid": 1}, "USDxag": 3e1, "USDXAG": -1}}',
    ),
    (200, '{"success": true, "timestamp": 17.5, "rates": {"USDXAU": 3000}}'),
)

EDGE_CASE_REPLIES = (
    None,
    "",
    "No numbers at all.",
    "Sure!\n1. A spike took XAU at $72.28. Then calm.\n2. No\n3. Risk-Off\n4. The ratio is 80.\n5. XAU: UP\n6. More",
    "2. Momentum second\r\n1. Spike first\r\n  3. indented\r\n4) bracket\r\n5.",
    "1. \n2.\n3. decoupled\n3. again\n04. padded\n15. fifteen "
    "5. after a line separator\n5. 　last　",
    "١. Arabic digit\n1.5 is no marker\n2. \U0001f4c8\U0001f4c9\n3. " + "long " * 2000,
)


def _generate_prices(rng: random.Random) -> list[tuple]:
    current_prices = {
        "XAU": 3000.0,
        "XAG": 30.0,
        "XPT": 1000.0,
        "XPD": 900.0,
        "X1": 5.0,
        "X2": 70.0,
        "X3": 0.8,
    }
    rows = []
    for minute in POLLS:
        market_return = rng.gauss(0, 0.002)
        for metal in current_prices:
            is_frozen = metal == "XPD" and -100 <= minute < -20
            metal_return = (
                rng.gauss(0, 0.002)
                if metal in ("XPD", "X1")
                else market_return + rng.gauss(0, 0.0005)
            )
            current_prices[metal] *= 1 if is_frozen else 1 + metal_return
        for feed, metals in FEEDS.items():
            # Feed "a" polls exactly on bucket, half-hour and session boundaries.
            polled_at = at(
                minute, seconds=0 if feed == "a" else rng.choice([0, 7.25, 299.999999])
            )
            for metal in metals:
                if (
                    minute in OUTAGE
                    or rng.random() < 0.05
                    or (metal == "X3" and minute > 200)
                ):
                    continue
                quoted_at = polled_at + timedelta(
                    minutes=rng.choice([-1] * 20 + [-90, 29.99, 30, 120, 870])
                )
                loaded_at = polled_at + timedelta(
                    minutes=rng.choice([0.01] * 20 + [10, 11, min(200, 325 - minute)])
                )
                event_id = f"{rng.getrandbits(48):012x}"
                rows.append(
                    (
                        event_id,
                        metal,
                        round(current_prices[metal], 4),
                        quoted_at,
                        polled_at,
                        loaded_at,
                        f"{feed}{minute}",
                    )
                )
    for row in rng.sample(rows, 40):
        event_id, metal, price, quoted_at, polled_at, loaded_at, run_id = row
        rows += rng.choice(
            [
                [row, row],
                [(f"{event_id}-replay", *row[1:])],
                [
                    (
                        f"{event_id}-retry",
                        metal,
                        price * 1.004,
                        None,
                        polled_at + timedelta(minutes=2),
                        loaded_at,
                        run_id,
                    )
                ],
                [
                    (
                        f"{event_id}-tie",
                        metal,
                        price * 0.995,
                        quoted_at,
                        polled_at,
                        loaded_at,
                        None,
                    )
                ],
            ]
        )
    bad_prices = (0.0, -3000.0, 30000.0, 1 / 3000, math.nan, math.inf, -math.inf)
    rows += [
        tick(f"bad{n}", "XAU", price, at(150 + 15 * n, seconds=1), "bad")
        for n, price in enumerate(bad_prices)
    ]
    return rows + [
        tick("no-metal-1", None, 1.0, at(200)),
        tick("no-metal-2", None, 2.0, at(205), "a205"),
        tick("no-time-1", "XAG", 29.0, None),
        tick("no-time-2", "XAG", 31.0, None, "a0"),
        tick("nothing", None, 1.0, None),
        tick("lower-case", "xau", 3000.0, at(200), "a200"),
        tick("padded", " XAU", 3000.0, at(-280), "a-280"),
        tick("zero-open", "ZERO", 0.0, at(250)),
        tick("after-zero", "ZERO", 0.125, at(255)),
        *(
            tick(f"flat{minute}", "FLAT", 2.675, at(minute), f"a{minute}")
            for minute in range(110, 300, 5)
        ),
    ]


def _generate_messages(rng: random.Random, prices: list[tuple]) -> list[tuple]:
    messages = []
    for _, metal, price, _, polled_at, _, run_id in prices:
        if polled_at and polled_at >= at(-60) and math.isfinite(price):
            for _ in range(rng.choice([0] + [1] * 12 + [2])):
                messages.append(
                    message(
                        0,
                        metal,
                        price,
                        polled_at,
                        run_id,
                        rng.choice([0] * 12 + [4, 9, 10, 10.01, 180]),
                    )
                )
    messages += [
        message(0, "XAU", 3100 + minute, at(minute), f"new{minute}")
        for minute in range(330, 400, 5)
    ]
    messages += [
        message(0, "XAG", 33.0, at(20), "a-200"),
        *((0, 0, at(1), payload) for payload in EDGE_CASE_PAYLOADS),
    ]
    return [
        (index, index % 3, *row[2:])
        for index, row in enumerate(sorted(messages, key=lambda row: row[2]))
    ]


def _generate_responses(rng: random.Random) -> list[tuple]:
    metal_lists = (None, "XAU,XAG,XPT,XPD", " XAU ,\tXAG,,XAU,xag,NONE", "")
    rows = []
    for minute in range(-700, -200, 5):
        for attempt in range(rng.choice([1] * 8 + [2])):
            rates = {
                metal: round(rng.uniform(10, 20), 2)
                for metal in rng.sample(FEEDS["a"], 3)
            }
            rows.append(
                response(
                    0,
                    at(minute + 2 * attempt),
                    rng.choice(metal_lists),
                    f"a{minute}",
                    **rates,
                )
            )
    rows += [*rng.sample(rows, 5), response(0, at(-250), None, None, XAU=1.5)]
    rows += [
        (0, 0, f"odd{n // 2}", at(-240 + n), "XAU,XAG,XPT,XPD,xag", *case)
        for n, case in enumerate(EDGE_CASE_BODIES)
    ]
    return [(index, index % 2, *row[2:]) for index, row in enumerate(rows)]


def _generate_analysis(rng: random.Random, prices: list[tuple]) -> list[tuple]:
    rows = []
    for run_index in range(60):
        minute = -240 + 30 * (run_index // 3)
        window = (
            rng.choice([at(minute - 360), at(minute - 60), None]),
            rng.choice([at(minute)] * 5 + [None]),
        )
        _, metal, price, *_ = rng.choice(prices[:1000])
        answers = [
            f"A spike left {metal} at ${price:.2f}, not XAG at $30.0 or XAG at $30.001.",
            rng.choice(
                [
                    "Momentum is ACCELERATING.",
                    "cooling",
                    "Accelerating, then cooling",
                    "N/A",
                    " N/A ",
                ]
            ),
            rng.choice(
                [
                    "XPD decoupled: Risk-Off",
                    "risk-on",
                    "",
                    None,
                    'Quoted "text",\nüñï\t\U0001f4c8\\',
                ]
            ),
            "The ratio fell; FLAT at $2.68 and FLAT at $2.67 and aFLAT at $2.66",
            f"Trend:\nXAU: {rng.choice(['UP', 'DOWN'])}\n{metal}: SIDEWAYS, XAG: UPWARD, NONE: UP: DOWN",
        ]
        run_rows = [
            (f"run{run_index}", at(minute), *qa_pair, *window)
            for qa_pair in zip(DEFAULT_QUESTIONS.values(), answers)
        ]
        rows += rng.choice([run_rows] * 5 + [run_rows[:3], run_rows + run_rows[:2]])
    return rows + [
        ("run59", at(200), "The ratio of XAU/XAG?", "ratio comes first", None, None),
        ("run58", at(330), "XAU/XAG,\nas a ratio?", "across lines", at(300), at(200)),
        (
            "other",
            at(0),
            "Is MOMENTUM ACCELERATING OR COOLING?",
            "XAU: UP",
            at(70),
            at(80),
        ),
        ("other", at(0), "100% off_topic?", "whatever", None, None),
    ]


def _random_vector(rng: random.Random) -> list[float]:
    return [rng.gauss(0, EMBEDDING_SIZE**-0.5) for _ in range(EMBEDDING_SIZE)]


def _generate_vectors(rng: random.Random, prices: list[tuple]) -> list[tuple]:
    shared = _random_vector(rng)
    truncated = [0.1] * (EMBEDDING_SIZE - 1)
    edge_cases = [
        None,
        [],
        truncated,
        [*truncated, math.nan],
        [*truncated, math.inf],
        [*truncated, None],
        [0.0] * EMBEDDING_SIZE,
        shared,
    ]
    distinct = {row[0]: row for row in prices[len(prices) // 3 :]}.values()
    rows = [
        (
            row[0],
            row[1],
            row[4],
            rng.choice(edge_cases) if rng.random() < 0.1 else _random_vector(rng),
        )
        for row in distinct
    ]
    return [*rows, ("not-a-price", "XAU", at(300), shared)]


def constant_tables() -> dict[str, list[tuple]]:
    rng = random.Random(1)
    return {
        "analysis_questions": list(DEFAULT_QUESTIONS.items()),
        "question_vectors": [
            (topic, _random_vector(rng)) for topic in (*TOPICS, "all")
        ],
    }


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(2)
    prices = _generate_prices(rng)
    replies = [
        (f"run{n * 14}", at(n * 100 - 50), text, at(-300), None)
        for n, text in enumerate(EDGE_CASE_REPLIES)
    ]
    return {
        **constant_tables(),
        "raw_prices": prices,
        "price_messages": _generate_messages(rng, prices),
        "poll_responses": _generate_responses(rng),
        "enriched_analysis": _generate_analysis(rng, prices),
        "model_replies": replies + replies[2:4],
        "context_vectors": _generate_vectors(rng, prices),
    }

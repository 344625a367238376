"""All addresses, numbers and keys in this file are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest

from karatline.llm.boosting import BoostedTrees, fit_calibration, sigmoid
from karatline.llm.pii import (
    PiiDetector,
    detect_and_redact_pii,
    fit_detector,
    query_personal_data,
)
from karatline.llm.pii_candidates import (
    PREFILTER_PATTERN,
    find_strict_spans,
    find_candidate_spans,
)
from karatline.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import (
    corpus,
    odd_documents,
    generate_text,
    sample_rows,
    tally,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def detector(spark) -> PiiDetector:
    return fit_detector(
        corpus(
            spark,
            [(seed, generate_text(seed, 60)) for seed in range(50)] + odd_documents(),
        )
    )


def reference_pii_spans(text: str) -> list[tuple]:
    def get_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value: str) -> bool:
        luhn_sum = sum(
            (2 * d - 9 * (d > 4)) if i % 2 else d
            for i, d in enumerate(reversed(get_digits(value)))
        )
        return 16 <= len(get_digits(value)) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(get_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def test_strict_spans_match_reference_patterns_on_random_strings():
    rng = random.Random(1)
    parts = [
        *"@@...-+ (é\na",
        "0",
        "1",
        "255",
        "256",
        "0007",
        "b.c",
        "+1 5",
        "4111 1111 1111 1111",
        "1.2.3",
        " AT ",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        assert list(find_strict_spans(text)) == reference_pii_spans(text)
        assert re.search(PREFILTER_PATTERN, text) or not list(
            find_candidate_spans(text)
        )


def test_sample_retains_strict_spans_and_does_not_flag_clean_text(spark, sample):
    texts = dict(sample_rows(sample))
    rows = query_personal_data(spark, sample).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        strict_spans = [":".join(map(str, span)) for span in reference_pii_spans(text)]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(strict_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(s.startswith(kind) for s in strict_spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert [
            span for span in row.spans.split(",") if span in strict_spans
        ] == strict_spans
        assert bool(row.spans) == bool(
            strict_spans
            or re.search("[0-9a-fA-F]{16}", text)
            and re.search("[0-9]{2}", text)
        )


def test_detector_is_accurate_on_unseen_examples(detector):
    predicted, expected = set(), set()
    for example_id, (text, spans) in enumerate(
        generate_synthetic_examples([generate_text(99, 30)], 2_000, seed=99)
    ):
        predicted |= {(example_id, *span[:3]) for span in detector.find(text)}
        expected |= {(example_id, *span) for span in spans}
    assert len(predicted & expected) > 0.93 * max(len(predicted), len(expected))


def test_redaction_depends_on_format_and_context(spark, detector):
    redactions = {
        "😀 write to ann@example.org.": "😀 write to [EMAIL].",
        "it is ann [at] example [dot] org now": "it is [EMAIL] now",
        "call (212) 555-0142 today": "call [PHONE] today",
        "my card 4111111111111112 expired": "my card [CARD] expired",
        "both 4111111111111111 5500005555555559 work": "both [CARD] [CARD] work",
        "ssn: 219-09-9999": "ssn: [SSN]",
        "pay GB82WEST12345698765432 soon": "pay [IBAN] soon",
        'token = "3f786850e387550fdab836ed7e6dc881de23001b"': 'token = "[SECRET]"',
        "+1 (212) 555-0142 4111111111111111 are mine": "[PHONE] [CARD] are mine",
        "key=3f7c4111111111111111dab836ed7e6dc881de23": "key=[SECRET]",
        "from me@10.1.2.3 only": "from [EMAIL] only",
    }
    non_pii = [
        "my order 4111111111111112 came",
        "commit 3f786850e387550fdab836ed7e6dc881de23001b",
        "on 2024-03-15",
    ]
    expected = redactions | {text: text for text in non_pii}
    rows = detect_and_redact_pii(corpus(spark, enumerate(expected)), detector).collect()
    assert {row.text: row.redacted_text for row in rows} == expected


def test_edge_case_rows_and_long_character_runs_are_unchanged(spark, detector):
    rows = [
        *odd_documents(),
        (30, "a" * 300_000 + "@"),
        (31, "7" * 300_000),
        (32, "x1 " + "a-" * 100_000),
    ]
    redacted_df = detect_and_redact_pii(
        with_conflicting_columns(corpus(spark, rows), "pii", "redacted_text"), detector
    )
    assert tally(redacted_df, "doc_id", "redacted_text") == tally(
        corpus(spark, rows), "doc_id", "text"
    )


def test_empty_input(spark):
    assert (
        detect_and_redact_pii(
            corpus(spark, []), fit_detector(corpus(spark, []), 300)
        ).count()
        == 0
    )


def test_trees_learn_feature_interaction_and_calibration_recovers_coefficients():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 10, (4_000, 3)).astype(float)
    labels = (features[:, 0] > 3) ^ (features[:, 1] > 6)
    assert (
        (BoostedTrees.fit(features[:3_000], labels[:3_000]).margins(features) > 0)
        == labels
    ).all()
    margins = rng.normal(0, 4, 50_000)
    outcomes = rng.random(len(margins)) < sigmoid(0.5 * margins - 1)
    assert fit_calibration(margins, outcomes) == pytest.approx([0.5, -1], abs=0.05)

"""Detect and redact PII: permissive regexes generate candidate spans, and boosted trees classify them."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.llm.arrays import struct_array
from karatline.llm.boosting import BoostedTrees, fit_calibration, sigmoid
from karatline.llm.corpus import (
    with_text_columns,
    sample_by_hash,
    read_documents,
    valid_utf8_text,
)
from karatline.llm.pii_candidates import (
    BASE_KINDS,
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_strict_spans,
    find_candidate_spans,
    features,
)
from karatline.llm.pii_examples import Example, generate_synthetic_examples

MAX_EXAMPLES = 8_000
# Cost of a missed redaction relative to an unnecessary one (a false positive).
FALSE_NEGATIVE_COST = 2.0

_PASSAGE_CHARS = 120
_CANDIDATE_BATCH_SIZE = 10_000
_PII_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "probability": pa.float64(),
    }
)


@dataclass(frozen=True)
class PiiDetector:
    """A boosted-tree classifier with linear margin calibration and a probability threshold per PII kind."""

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: Iterable[Example],
        false_negative_cost: float = FALSE_NEGATIVE_COST,
    ) -> Self:
        """Train on texts with labelled spans. Every third text is held out for calibration and threshold tuning."""
        candidates = [
            (features(text, span), span in true_spans, span.kind, i % 3 == 0)
            for i, (text, true_spans) in enumerate(examples)
            for span in find_candidate_spans(text)
        ]
        feature_matrix, labels, kinds, is_holdout = map(np.array, zip(*candidates))
        trees = BoostedTrees.fit(feature_matrix[~is_holdout], labels[~is_holdout])
        margins, labels, kinds = (
            trees.margins(feature_matrix[is_holdout]),
            labels[is_holdout],
            kinds[is_holdout],
        )
        calibration = fit_calibration(margins, labels)
        # Order the threshold grid so that cost ties resolve to the value closest to the theoretical optimum.
        grid = np.array(
            sorted(
                np.arange(10, 91) / 100,
                key=lambda x: abs(x - 1 / (1 + false_negative_cost)),
            )
        )
        predictions = sigmoid(np.polyval(calibration, margins)) >= grid[:, None]
        costs = (predictions != labels) * np.where(labels, false_negative_cost, 1)
        thresholds = {
            kind: float(grid[costs[:, kinds == kind].sum(axis=1).argmin()])
            for kind in KINDS
        }
        return cls(trees, calibration, thresholds)

    def find(self, text: str) -> list[tuple[str, int, int, float | None]]:
        """Return all strict spans plus non-overlapping accepted candidates, selected by length, then probability.

        A candidate may contain a strict span, but may not lie inside or partially overlap one.
        """
        strict_spans = list(find_strict_spans(text))
        detections = [(*span, None) for span in strict_spans]
        strict_bounds = {span[1:] for span in strict_spans}
        covered, in_strict = np.zeros((2, len(text) + 1), bool)
        for span in strict_spans:
            in_strict[span.start + 1 : span.end] = True
        for span, prob in sorted(
            self._accepted(text),
            key=lambda item: (item[0].start - item[0].end, -item[1]),
        ):
            _, start, end = span
            if not (
                in_strict[start]
                or in_strict[end]
                or (start, end) in strict_bounds
                or covered[start:end].any()
            ):
                covered[start:end] = True
                detections.append((*span, prob))
        return sorted(detections, key=lambda span: (KINDS.index(span[0]), span[1]))

    def _accepted(self, text: str) -> Iterator[tuple[Span, float]]:
        for spans in batched(find_candidate_spans(text), _CANDIDATE_BATCH_SIZE):
            margins = self.trees.margins(
                np.array([features(text, span) for span in spans])
            )
            probs = sigmoid(np.polyval(self.calibration, margins)).tolist()
            yield from (
                (span, prob)
                for span, prob in zip(spans, probs)
                if prob >= self.thresholds[span.kind]
            )


def fit_detector(
    documents: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 0
) -> PiiDetector:
    """Train on `max_examples` synthetic examples, built from short passages of as many randomly sampled documents.

    Using real passages lets the detector learn the typical context in this corpus. To train on
    your own labels, use `PiiDetector.fit`.
    """
    text_hash = F.xxhash64("text", F.lit(seed))
    start = (
        F.pmod(text_hash, F.greatest(F.length("text") - _PASSAGE_CHARS, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    passages = documents.select(
        text_hash.alias("lot"),
        F.substring(valid_utf8_text(), start, _PASSAGE_CHARS).alias("passage"),
    )
    sampled_passages = sample_by_hash(
        passages, F.col("lot"), documents.count(), max_examples
    )["passage"].drop_null()
    return PiiDetector.fit(
        generate_synthetic_examples(sampled_passages.to_pylist(), max_examples, seed)
    )


def detect_and_redact_pii(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add `pii` (the detected spans) and `redacted_text` (spans replaced with placeholders such as `[EMAIL]`).

    Each span has a `kind`, a `start` and an exclusive `end` in code points, and the detector's
    `probability`, which is null for strict spans because they are matched by format alone. Spans are
    sorted by kind, in `KINDS` order, then by start. If a strict span overlaps another span, both are
    replaced by a single placeholder. Texts without spans, including null and empty ones, are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.StructArray:
        spans = [[] for _ in texts]
        redacted = [None] * len(texts)
        for row in np.flatnonzero(
            np.asarray(
                pc.match_substring_regex(texts, PREFILTER_PATTERN).fill_null(False)
            )
        ):
            text = texts[row].as_py()
            spans[row] = detector.find(text)
            redacted[row] = _redact_spans(text, spans[row]) if spans[row] else None
        return struct_array(
            pii=pa.array(spans, pa.list_(_PII_SPAN_TYPE)),
            redacted_text=pa.array(redacted, pa.string()),
        )

    schema = "pii array<struct<kind: string, start: int, end: int, probability: double>>, redacted_text string"
    return with_text_columns(documents, redact_batch, schema).withColumn(
        "redacted_text", F.coalesce("redacted_text", "text")
    )


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, offset = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= offset:
            parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])


def query_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's strict span counts by kind, a digest of those spans, and all spans as a string."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_strict_spans(kind: str) -> Column:
        return (
            F.size(F.filter(strict_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    documents = read_documents(spark, folder)
    strict_spans = F.filter("pii", lambda span: span["probability"].isNull())
    return detect_and_redact_pii(documents, fit_detector(documents)).select(
        "doc_id",
        *map(count_strict_spans, BASE_KINDS),
        F.sha2(serialize_spans(strict_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("pii")).alias("spans"),
    )

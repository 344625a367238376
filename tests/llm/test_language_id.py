import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from karatline.llm.language_id import (
    fit_language_models,
    identify_languages,
    query_languages,
)
from karatline.llm.texts import PackedTexts
from tests.llm.support import (
    corpus,
    odd_documents,
    generate_text,
    sample_rows,
    tally,
    with_conflicting_columns,
)

# Two synthetic languages.
SYLLABLES_BY_LANGUAGE = {
    "north": "sk fj ø rn ha ek".split(),
    "south": "la mo ña ri ha ue".split(),
}
TRAINING = [
    (seed, generate_text(seed, 80, syllables), lang)
    for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
    for seed in range(5)
]


@pytest.fixture(scope="module")
def models(spark):
    return fit_language_models(
        corpus(spark, [*TRAINING, (20, "unlabelled", None), (21, None, "mute")])
    )


def code_length(training_texts: list[str], text: str, max_order: int = 4) -> float:
    """Compute the reference code length in bits, byte by byte, using PPM method C with exclusion."""
    context_counts, bits = defaultdict(Counter), 0.0
    for data in (b"\xff" * max_order + example.encode() for example in training_texts):
        for pos in range(max_order, len(data)):
            for order in range(max_order + 1):
                context_counts[data[pos - order : pos]][data[pos]] += 1
    data = b"\xff" * max_order + text.encode()
    for pos in range(max_order, len(data)):
        excluded = set()
        for order in range(max_order, -1, -1):
            next_byte_counts = context_counts[data[pos - order : pos]]
            total = sum(
                count
                for byte, count in next_byte_counts.items()
                if byte not in excluded
            ) + len(next_byte_counts)
            if data[pos] in next_byte_counts:
                bits -= math.log2(next_byte_counts[data[pos]] / total)
                break
            if next_byte_counts:
                bits -= math.log2(len(next_byte_counts) / total)
                excluded.update(next_byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference(models):
    texts = [
        "",
        "h",
        generate_text(50, 30, SYLLABLES_BY_LANGUAGE["north"]),
        "",
        generate_text(51, 30, SYLLABLES_BY_LANGUAGE["south"]),
        "Quite new: 日本\x00",
    ]
    expected = [
        [
            code_length([t for _, t, lang in TRAINING if lang == model_lang], text)
            for model_lang in SYLLABLES_BY_LANGUAGE
        ]
        for text in texts
    ]
    assert list(models.trees) == list(SYLLABLES_BY_LANGUAGE)
    assert models.code_lengths(PackedTexts.of(pa.array(texts))) == pytest.approx(
        np.array(expected)
    )


def test_pruning_respects_max_grams_and_probabilities_sum_to_one(spark):
    pruned = fit_language_models(corpus(spark, TRAINING), max_grams=300)
    assert (
        100
        < sum(
            len(order.grams) for tree in pruned.trees.values() for order in tree.orders
        )
        <= 300
    )
    for context in (b"haha", b" skf", b"????"):
        ngrams = int.from_bytes(context) << 8 | np.arange(256)
        assert np.exp2(
            -pruned.trees["north"].code_lengths(ngrams)
        ).sum() == pytest.approx(1)


def test_classifies_held_out_sample_documents(spark, sample):
    labels = {doc_id: lang for doc_id, _, lang in sample_rows(sample, "lang")}
    rows = query_languages(spark, sample).collect()
    assert {r.doc_id: r.held_out for r in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, models):
    rows = [*odd_documents(), (30, "12 + 3 = 15 😀")]
    result = identify_languages(
        with_conflicting_columns(corpus(spark, rows), "score", "lang_pred"), models
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        if any(char.isalpha() for char in row.text or ""):
            assert row.lang_pred in SYLLABLES_BY_LANGUAGE and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.bits_per_byte) == ("und", 0, None)


def test_breaks_ties_alphabetically(spark):
    same_text_docs = corpus(spark, [(1, "same text", "zz"), (2, "same text", "aa")])
    assert tally(
        identify_languages(same_text_docs, fit_language_models(same_text_docs)),
        "lang_pred",
        "score",
    ) == {("aa", 0.5): 2}


def test_empty_training_set(spark):
    empty_models = fit_language_models(corpus(spark, []))
    assert tally(
        identify_languages(corpus(spark, [(1, "text")]), empty_models), "lang_pred"
    ) == {("und",): 1}
    assert identify_languages(corpus(spark, []), empty_models).count() == 0

import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from karatline.llm.corpus import read_tokenizer_file
from karatline.llm.piece_lattice import suffix_array
from karatline.llm.piece_model import ModelType, PieceModel
from karatline.llm.sentence_pieces import decode_pieces, encode_pieces, query_piece_ids
from karatline.operators.frames import create_literal_df
from tests.llm.support import (
    corpus,
    odd_documents,
    sample_rows,
    tally,
    with_conflicting_columns,
)

# Protobuf fragments that each override one setting when appended to a model file: model type, extra whitespace removal.
UNIGRAM_MODEL_SPEC = b"\x12\x02\x18\x01"
TRIM_WHITESPACE_SPEC = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="module")
def content() -> bytes:
    return read_tokenizer_file(None, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(content) -> PieceModel:
    return PieceModel.parse(content)


@pytest.fixture(scope="module")
def library(content) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=content)


def make_random_texts(model: PieceModel, count: int) -> list[tuple[int, str]]:
    """Concatenate random pieces and character runs to produce many competing and tied BPE merges."""
    rng = random.Random(5)
    extras = [" ", "  ", " " * 37, "\n", "𝔘", "-" * 81, "aa", "<s>"]
    samples = (
        rng.choices(model.pieces[259:], k=12) + rng.choices(extras, k=4)
        for _ in range(count)
    )
    return [
        (100 + i, "".join(rng.sample(parts, len(parts))))
        for i, parts in enumerate(samples)
    ]


@pytest.mark.parametrize("alphabet", [2, 5_000])
def test_suffix_array_is_sorted_up_to_max_depth(alphabet):
    chars = np.random.default_rng(2).integers(0, alphabet, 3_000).repeat(2)
    prefixes = [
        np.pad(chars, (0, 40))[start : start + 40].tolist()
        for start in suffix_array(chars, 40)
    ]
    assert prefixes == sorted(prefixes)


def test_token_ids_match_sentencepiece(spark, model, library):
    rows = odd_documents() + make_random_texts(model, 3_000)
    encoded = encode_pieces(
        with_conflicting_columns(corpus(spark, rows), "ids"), model
    ).collect()
    assert len(encoded) == len(rows)
    for row in encoded:
        assert row.ids == library.encode(row.text or "") and row.n_tokens == len(
            row.ids
        )
        assert row.lossless == ("▁" not in (row.text or ""))


def test_sample_encoding_matches_sentencepiece_and_round_trips(
    spark, sample, model, library
):
    decoded = decode_pieces(query_piece_ids(spark, sample), model).collect()
    assert Counter((row.doc_id, row.text) for row in decoded) == Counter(
        sample_rows(sample)
    )
    assert all(row.lossless and row.ids == library.encode(row.text) for row in decoded)


def test_unigram_model_selects_highest_scoring_segmentation(spark, content):
    unigram = PieceModel.parse(content + UNIGRAM_MODEL_SPEC)
    scores = dict(zip(unigram.pieces[259:], unigram.scores[259:].tolist()))
    rows = [
        (doc_id, text)
        for doc_id, text in make_random_texts(unigram, 300)
        if set(text) <= scores.keys()
    ]
    assert unigram.algorithm == ModelType.UNIGRAM and rows
    for row in encode_pieces(corpus(spark, rows), unigram).collect():
        text, best_scores = f" {row.text}", [0.0]
        for end in range(1, len(text) + 1):
            best_scores.append(
                max(
                    best_scores[start] + scores.get(text[start:end], -np.inf)
                    for start in range(end)
                )
            )
        assert row.lossless and sum(unigram.scores[row.ids].tolist()) == best_scores[-1]


def test_decodes_special_and_invalid_token_ids(spark, model, library):
    valid_ids = [
        [],
        [1],
        [1, 22557, 2],
        [0, 22557],
        [35, 35, 22557],
        [28705, 28705],
        [258, 22557],
    ]
    rows = [(ids, library.decode(ids)) for ids in valid_ids] + [
        (None, ""),
        ([None, -5, 32_000], " ⁇ " * 3),
    ]
    decoded = decode_pieces(
        create_literal_df(spark, "ids array<int>, expected string", rows), model
    ).collect()
    assert [row.text for row in decoded] == [row.expected for row in decoded]


def test_empty_input_and_all_blank_rows(spark, model):
    assert decode_pieces(encode_pieces(corpus(spark, []), model), model).count() == 0
    assert tally(
        encode_pieces(corpus(spark, [(1, None), (2, "")]), model),
        "n_tokens",
        "lossless",
    ) == {(0, True): 2}


def test_rejects_model_that_normalizes_whitespace(content):
    with pytest.raises(ValueError, match="extra white space"):
        PieceModel.parse(content + TRIM_WHITESPACE_SPEC)

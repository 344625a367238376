import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from karatline.llm.alphabet import NO_PAIR, Alphabet
from karatline.llm.attention import END, AttentionNetwork, ContextWindows
from karatline.llm.lm_scoring import (
    count_words,
    encode_documents,
    fit_language_model,
    query_document_scores,
    score_documents,
)
from karatline.llm.subwords import SubwordTokenizer
from tests.llm.support import (
    corpus,
    lower_ascii,
    odd_documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import shared_dataset

VOCAB_SIZE = 9
NETWORK = AttentionNetwork(
    np.arange(VOCAB_SIZE, 0, -1.0), width=4, stride=4, overlap=2, classes=3
)
WEIGHTS = 5 * NETWORK.initial_weights(1).astype(np.float64) % 2 - 1


def make_windows(*sequences: list[int]) -> ContextWindows:
    symbols = np.array([symbol for sequence in sequences for symbol in sequence])
    return ContextWindows.of(
        symbols, np.cumsum([0, *map(len, sequences)]), NETWORK.stride, NETWORK.overlap
    )[0]


def token_scores(*sequences: list[int]) -> np.ndarray:
    windows = make_windows(*sequences)
    return NETWORK.log_probabilities(WEIGHTS, windows)[windows.targets >= 0]


def baseline(train_texts: list[str | None]):
    def tokenize(text: str | None) -> list[str | None]:
        return [*split_words(lower_ascii(text)), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    denominator = counts.total() + len(counts) + 1

    def score_text(text: str | None) -> tuple:
        freqs = [counts[token] for token in tokenize(text)]
        return (
            len(freqs),
            sum(map(bool, freqs)),
            pytest.approx(sum(math.log10((c + 1) / denominator) for c in freqs)),
        )

    return score_text, counts.total()


def test_windows_overlap_and_score_each_token_once():
    windows = make_windows([1, 2, 3, 4, 5], [], [6, 7, 8, 1])
    assert windows.targets[windows.targets >= 0].tolist() == [
        1,
        2,
        3,
        4,
        5,
        END,
        END,
        6,
        7,
        8,
        1,
        END,
    ]
    assert windows.inputs[:3].tolist() == [
        [END, END, END, 1, 2, 3],
        [2, 3, 4, 5, END, END],
        [END] * 6,
    ]


@pytest.mark.parametrize("length", [0, 3, 4, 9])
def test_next_symbol_probabilities_sum_to_one(length):
    prefix = [1 + i % 7 for i in range(length)]
    continuations = [prefix] + [[*prefix, symbol] for symbol in range(1, VOCAB_SIZE)]
    assert sum(
        math.exp(token_scores(sequence)[length]) for sequence in continuations
    ) == pytest.approx(1, abs=1e-5)


def test_attention_is_causal_spans_windows_and_stays_within_document():
    scores = token_scores([1, 2, 3, 4, 5, 6, 7])
    assert token_scores([1, 2, 3, 4, 5, 8, 8])[:5] == pytest.approx(scores[:5])
    assert token_scores([1, 8, 3, 4, 5, 6, 7])[4] != pytest.approx(scores[4])
    assert token_scores([8, 8, 8], [1, 2, 3, 4, 5, 6, 7])[4:] == pytest.approx(scores)


def test_gradient_matches_finite_differences():
    windows = make_windows([1, 5, 2, 8, 3, 3, 7], [4, 6])

    def loss(weights: np.ndarray) -> float:
        return (
            -NETWORK.log_probabilities(weights, windows).sum(dtype=np.float64)
            / (windows.targets >= 0).sum()
        )

    numerical_grad = [
        (loss(WEIGHTS + step) - loss(WEIGHTS - step)) / 0.02
        for step in 0.01 * np.eye(len(WEIGHTS))
    ]
    assert NETWORK.gradient(WEIGHTS, windows) == pytest.approx(numerical_grad, abs=1e-4)


def test_batch_tokenization_matches_single_word_tokenization():
    tokenizer = SubwordTokenizer()
    words = [word.encode() for word in ("the", "no break", "日本", "a" * 200, "\x00")]
    assert tokenizer.of(pa.array(words)).to_pylist() == [
        tokenizer.of(pa.array([word]))[0].as_py() for word in words
    ]


def test_pair_inputs_respect_word_boundaries_and_do_not_leak_targets():
    tokenizer = SubwordTokenizer()
    words = tokenizer.of(
        pa.array([word.encode() for word in generate_text(1, 30).split()])
    )
    ids = np.asarray(words.values)
    word_starts = np.asarray(words.offsets)[:-1]
    unpaired = Alphabet.of(
        tokenizer, np.bincount(ids, minlength=len(tokenizer)) + 0.1, max_symbols=100
    )
    paired = replace(unpaired, pairs=np.setdiff1d(unpaired.pair_keys(ids), NO_PAIR))
    symbols = unpaired.inputs(ids)
    inputs = paired.inputs(ids)
    assert np.flatnonzero(inputs == symbols).tolist() == word_starts.tolist()
    assert np.unique(np.delete(inputs, word_starts)).tolist() == list(
        range(102, 102 + len(paired.pairs))
    )
    assert all(
        paired.inputs(ids[:end]).tolist() == inputs[:end].tolist()
        for end in range(len(ids))
    )
    window, _ = ContextWindows.of(
        symbols, np.array([0, len(ids)]), len(ids) + 1, 0, inputs
    )
    assert window.inputs.tolist() == [[END, *inputs]] and window.targets.tolist() == [
        [*symbols, END]
    ]


def test_sample_baseline_matches_reference_and_model_generalises(spark, sample):
    texts = dict(sample_rows(sample))
    rows = query_document_scores(spark, sample).collect()
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    score_text, train_tokens = baseline(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    )
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score) == score_text(
            texts[row.doc_id]
        )
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            train_tokens,
        )

    # Check that context helps: no unigram model can beat the empirical entropy of the held-out subwords.
    words = [
        word.encode()
        for doc_id in held_out_ids
        for word in split_words(lower_ascii(texts[doc_id]))
    ]
    counts = np.unique(
        SubwordTokenizer().of(pa.array(words)).values, return_counts=True
    )[1]
    assert (
        sum(row.score for row in rows if row.held_out)
        > 0.85 * (counts * np.log10(counts / counts.sum())).sum()
    )


def test_model_beats_unigram_baseline_on_held_out_documents_given_enough_data(spark):
    held_out_df = query_document_scores(spark, shared_dataset("sf0.1")).filter(
        "held_out"
    )
    score, base_score = held_out_df.groupBy().sum("score", "base_score").first()
    assert score > base_score


@pytest.mark.parametrize(
    "training",
    [[], [(n, generate_text(n, 300)) for n in range(200)] + odd_documents()[:12]],
    ids=len,
)
def test_scores_edge_case_rows_with_few_common_words(spark, training):
    rows = [
        *odd_documents(),
        (20, generate_text(500, 200)),
        (21, generate_text(500, 200)[::-1]),
    ]
    tokenizer = SubwordTokenizer()
    counts = count_words(corpus(spark, training))
    model = fit_language_model(
        encode_documents(corpus(spark, training), tokenizer, counts), tokenizer
    )
    encoded_df = encode_documents(
        with_conflicting_columns(corpus(spark, rows), "score", "word", "tally"),
        tokenizer,
        counts,
        20,
    )
    scored, (score_text, _) = score_documents(
        encoded_df, model, counts
    ).collect(), baseline([text for _, text in training])
    assert len(scored) == len(rows) and all(
        -math.inf < row.score < 0 and row.word == "mine" for row in scored
    )
    for doc_id, text in rows:
        assert score_text(text) in [
            (row.n_tokens, row.n_known, row.base_score)
            for row in scored
            if row.doc_id == doc_id
        ]
    perplexity = {row.doc_id: row.perplexity for row in scored}
    assert perplexity[1] == pytest.approx(perplexity[3]) and (
        not training or 5 * perplexity[20] < perplexity[21]
    )

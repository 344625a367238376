"""Check that every query returns one row per input row on edge-case and empty Parquet tables."""

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from karatline.llm.embedding_dedup import query_embedding_groups
from karatline.llm.language_id import query_languages
from karatline.llm.lm_scoring import query_document_scores
from karatline.llm.mixing import query_source_mix
from karatline.llm.pii import query_personal_data
from karatline.llm.quality import query_quality_rules
from karatline.llm.sentence_pieces import query_piece_ids
from karatline.llm.simhash import query_simhash_groups
from karatline.llm.substring_dedup import query_repeated_words
from karatline.llm.suffix_dedup import query_repeated_bytes
from karatline.operators.frames import create_literal_df
from tests.llm.support import corpus, odd_documents, with_conflicting_columns

QUERIES = [
    query_document_scores,
    query_embedding_groups,
    query_languages,
    query_personal_data,
    query_piece_ids,
    query_quality_rules,
    query_repeated_bytes,
    query_repeated_words,
    query_simhash_groups,
    query_source_mix,
]
CONFLICTING_COLUMNS = "held_out size rows copies words lot row kept score ids spans pii n_words component_id fingerprint".split()


@pytest.fixture(scope="module", params=[odd_documents, list], ids=["odd", "empty"])
def outcomes(request, spark, tmp_path_factory):
    """Run all queries on a test dataset and return its row counts by ID and a result future per query."""
    rows = request.param()
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    labelled_rows = [
        (doc_id, text, text and "en", text and "web") for doc_id, text in rows
    ]
    vectors = [
        (doc_id, None if text is None else [len(text) or math.nan, 9.0])
        for doc_id, text in rows
    ]
    embeddings_df = create_literal_df(
        spark, "vec_id bigint, embedding array<float>", vectors
    )
    for name, df in (
        ("documents", corpus(spark, labelled_rows)),
        ("embeddings", embeddings_df),
    ):
        with_conflicting_columns(df, *CONFLICTING_COLUMNS).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    with ThreadPoolExecutor(4) as pool:
        futures = {
            query: pool.submit(lambda query=query: query(spark, data_dir).toArrow())
            for query in QUERIES
        }
    return Counter(doc_id for doc_id, _ in rows), futures


@pytest.mark.parametrize("query", QUERIES)
def test_one_row_per_input_row(outcomes, query):
    id_counts, futures = outcomes
    result = futures[query].result()
    assert Counter(result[0].to_pylist()) == id_counts
    assert not any("mine" in row.values() for row in result.to_pylist())

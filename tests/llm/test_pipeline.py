import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from karatline.llm.corpus import materialize_and_clean_shuffle
from karatline.llm.sentence_pieces import decode_pieces, load_piece_model
from tests.llm.support import corpus, generate_text, tally, with_conflicting_columns


def test_each_stage_transforms_rows_and_preserves_schema(spark):
    def make_text(seed: int) -> str:
        return generate_text(seed, 99)

    # The email address is synthetic test data.
    rows = [
        (1, f"{make_text(1)} ann@example.org", "en", "a", 1),
        (2, f"{make_text(2)} end", None, None, None),
    ]
    rows += [
        rows[1],
        (3, rows[1][1].replace("end", "END"), "en", "a"),
        (4, "spam " * 80),
        (5, None),
        (None, ""),
    ]
    docs_df, ids_by_stage = (
        with_conflicting_columns(corpus(spark, rows), "kept", "row", "pii", "copies"),
        [],
    )
    for _, stage in STAGES[:-1]:
        result_df = materialize_and_clean_shuffle(stage(spark, docs_df, ""))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        ids_by_stage.append(
            sorted(
                row.doc_id
                for row in docs_df.collect()
                if row.kept == row.row == row.pii == "mine"
            )
        )
    assert ids_by_stage == [[1, 2, 2, 3], [1, 2], [1, 2], [1, 1, 2]]
    redacted = f"{make_text(1)} [EMAIL]"
    assert tally(docs_df, "doc_id", "n_chars") == {(1, len(redacted)): 2, (2, None): 1}
    decoded_df = decode_pieces(STAGES[-1][1](spark, docs_df, ""), load_piece_model())
    assert tally(decoded_df, "text") == {(redacted,): 2, (rows[1][1],): 1}


@pytest.mark.parametrize("size", [0, 200])
def test_pipeline_end_to_end(spark, sample, tmp_path, size):
    documents = pq.read_table(f"{sample}/documents.parquet")[:size]
    pq.write_table(documents, tmp_path / "documents.parquet")
    rows = run(spark, str(tmp_path)).collect()
    assert size <= len(rows) <= 2 * size and all(
        row.lossless and row.n_tokens == len(row.ids) > 0 for row in rows
    )

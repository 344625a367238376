from collections import Counter

import pyarrow.parquet as pq

from karatline.llm.quality import QualityRules, apply_quality_rules, query_quality_rules
from tests.llm.support import (
    corpus,
    odd_documents,
    generate_text,
    sample_rows,
    tally,
    with_conflicting_columns,
    split_words,
)
from tests.support import executed_plan

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def repeated_words(words: list[str], n: int) -> list[str]:
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }
    return [words[position] for position in positions]


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols, n_repeat_words = sum(char in "#*$%&|<>" for char in text or ""), len(
        repeated_words(words, 3)
    )
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_edge_case_metrics_match_reference(spark):
    rows = odd_documents()
    result_df = apply_quality_rules(corpus(spark, rows))
    assert tally(result_df, "doc_id", *METRIC_COLUMNS, "dup_7gram_chars") == Counter(
        (
            doc_id,
            *reference_metrics(text),
            len("".join(repeated_words(split_words(text), 7))),
        )
        for doc_id, text in rows
    )


def test_sample_matches_reference_metrics_and_quality_labels(spark, sample):
    result_df = query_quality_rules(spark, sample)
    assert tally(result_df, "doc_id", *METRIC_COLUMNS) == Counter(
        (doc_id, *reference_metrics(text)) for doc_id, text in sample_rows(sample)
    )
    labels = {
        row["doc_id"]: row["quality"] == 1
        for row in pq.read_table(f"{sample}/labels.parquet").to_pylist()
    }
    rows = result_df.collect()
    assert not any(row.kept and row.base_failed for row in rows)
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept)
        for row in rows
        if row.doc_id in labels and not row.base_failed
    )
    assert confusion_matrix[True, False] <= 0.02 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.1 * confusion_matrix[False, False]


def test_each_rule_rejects_just_past_its_threshold(spark):
    def make_words(start: int, count: int) -> str:
        return " ".join(f"w{i:03}" for i in range(start, start + count))

    line = "x" * 80
    texts = {
        1: make_words(0, 50),
        2: make_words(0, 49),
        3: f"{make_words(0, 10)} {make_words(100, 80)} {make_words(0, 10)}",
        4: f"{make_words(0, 10)} {make_words(100, 79)} {make_words(0, 10)}",
        5: "\n".join([line, make_words(0, 60), line]),
        6: "\n".join([line, make_words(0, 59), line]),
        7: make_words(0, 60).replace("w0", "#w", 6),
        8: make_words(0, 60).replace("w0", "#w", 7),
    }
    failed = {
        row.doc_id: row.failed_rules
        for row in apply_quality_rules(corpus(spark, texts.items())).collect()
    }
    assert [failed[doc_id] for doc_id in (1, 3, 5, 7)] == [[]] * 4
    assert [failed[doc_id] for doc_id in (2, 4, 6, 8)] == [
        ["too_short"],
        ["dup_10gram_chars"],
        ["dup_line_chars"],
        ["symbols"],
    ]


def test_duplicate_lines_count_only_toward_duplicate_line_rule(spark):
    heading = generate_text(1, 12)
    body = generate_text(2, 60)
    texts = {
        1: f"{heading}\n{body}\n{heading}",
        2: f"{heading} {body} {heading}",
        3: f"{heading}\n" * 4 + body,
    }
    results = {
        row.doc_id: row
        for row in apply_quality_rules(corpus(spark, texts.items())).collect()
    }
    assert results[1].kept and results[1].recurring_line_chars == 2 * len(
        heading.replace(" ", "")
    )
    assert (
        results[1].dup_10gram_chars == results[2].dup_10gram_chars
        and "dup_10gram_chars" in results[2].failed_rules
    )
    assert results[3].failed_rules == ["dup_line_chars"]


def test_rules_are_configurable(spark):
    rules = QualityRules(min_words=1, max_dup_ngram_char_shares={2: 0.5})
    result_df = apply_quality_rules(
        corpus(spark, [(1, "a b c a b"), (2, "a b c d")]), rules
    )
    assert tally(result_df, "doc_id", "dup_2gram_chars", "kept") == Counter(
        [(1, 4, False), (2, 0, True)]
    )


def test_conflicting_column_names_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        corpus(spark, [(1, generate_text(1, 80))]), "kept", "N_WORDS", "chars"
    )
    assert tally(apply_quality_rules(docs_df), "kept", "n_words", "chars") == Counter(
        [(True, 80, "mine")]
    )
    assert apply_quality_rules(corpus(spark, [])).count() == 0


def test_filtering_evaluates_udf_once_without_shuffle(spark, sample):
    plan = executed_plan(
        apply_quality_rules(spark.read.parquet(f"{sample}/documents.parquet")).filter(
            "kept"
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan

"""Small test corpora and helpers. All text here is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.llm.texts import WORD_PATTERN
from karatline.operators.frames import create_literal_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = "ka lo mi ren sa tu vé ño ber 日本 ß on".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(
    seed: int, word_count: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    )


def corpus(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, lang, source) rows; missing trailing columns are null."""
    return create_literal_df(spark, DOCUMENT_SCHEMA, rows).repartition(num_partitions)


def sample_rows(folder: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        f"{folder}/documents.parquet", columns=["doc_id", "text", *columns]
    )
    return list(zip(*table.to_pydict().values()))


def odd_documents() -> list[tuple]:
    """Return edge cases: nulls, blank, short and very long texts, special characters, and duplicate ids and rows."""
    passage = generate_text(1, 120)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "Two WORDS"),
        (6, "no break space \x00 nul \x1c \x85 😀 É ▁marker"),
        (7, passage),
        (7, passage),
        (7, f"{generate_text(2, 70)} {passage}"),
        (
            8,
            f"{generate_text(3, 11)}\n{passage.replace(' ', '  ')}\t{generate_text(4, 30)}",
        ),
        (None, passage),
        (None, None),
        (-(2**63), generate_text(5, 60)),
        (2**63 - 1, generate_text(5, 60)),
        (9, "a" * 70_000),
        (10, "a" * 60),
        (11, "ha " * 3_000),
        (12, "ha " * 55),
        (13, f"{generate_text(6, 90_000)} {passage}"),
        (14, "same line\nother line\nsame line\n\n \nsame line \nsame line"),
    ]


def with_conflicting_columns(documents: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's output or temporary columns, plus a map column with a dotted name."""
    conflicting_cols = {name: F.lit("mine") for name in names}
    return documents.withColumns(
        {**conflicting_cols, "odd.name": F.create_map(F.lit("key"), F.lit(1))}
    )


def tally(df: DataFrame, *columns: str) -> Counter:
    """Collect the selected columns into a multiset of rows for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns).collect()))


def min_id_per_component(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null id in each row's connected component. `edges` are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]

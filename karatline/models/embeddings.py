"""Embeddings for price lines and questions, from models trained in Spark on the lines themselves."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    IDF,
    ElementwiseProduct,
    HashingTF,
    Normalizer,
    SQLTransformer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.functions.replies import extract_topic
from karatline.models.word_network import (
    to_embedding_matrix,
    sum_sentence_vectors,
    train_vectors,
)
from karatline.operators.bars import TICK_COLUMNS, ticks
from karatline.operators.frames import create_literal_df, repartition_if_small
from karatline.plans.answers.parsing import Questions, load_questions
from karatline.plans.retrieval.lines import (
    context_lines,
    build_history_lines,
    price_line,
)
from karatline.plans.retrieval.prompts import format_numbered_questions
from karatline.plans.retrieval.search import (
    ALL_QUESTIONS,
    Targets,
    get_question_targets,
)
from karatline.rules import EMBEDDING_SIZE
from karatline.session import DENSE_COMPRESSION, materialize, new_scratch_dir
from karatline.sources import files
from karatline.sources.dataset import Dataset, read_table
from karatline.sources.schemas import QUESTION_VECTORS
from karatline.sources.tables import vector_table

# Maps rows with a `line` text column to rows with an `embedding` column.
Encoder = Callable[[DataFrame], DataFrame]

# Word2Vec trains one model replica per partition. The partition count affects the embeddings,
# so it is fixed rather than derived from the cluster size. Increase it for a large history.
TRAINING_PARTITIONS = 16

_HASHED_VECTOR_SIZE = 128
# Tokens are hashed into a fixed-size vocabulary, so the model does not grow with the number of symbols.
_VOCABULARY_SIZE = 1 << 16
# Symbol tokens occur this many times, because the symbol links a line to questions about its metal.
_SYMBOL_WEIGHT = 4
# Tokens can collide in a small feature space. Adding this many whole-line hashes keeps lines distinguishable.
_SIGNATURE_WORDS = 3


def _hash_token(*parts: Column | str) -> Column:
    return F.pmod(F.xxhash64(*map(F.lit, parts)), _VOCABULARY_SIZE).cast("int")


def tokenize_line(column: str) -> Column:
    """Tokenize a text column into an array of hashed tokens.

    A price line yields its symbol, its date, and position-tagged digit pairs of its time, price and
    change. Price and change are also binned, so that similar values share a token.
    """
    text = F.col(column)

    def extract_field(label: str, delimiter: str = " | ") -> Column:
        return F.substring_index(F.substring_index(text, label, -1), delimiter, 1)

    def tokenize_digits(field_name: str, number: Column) -> Column:
        pairs = F.regexp_extract_all(number, F.lit(r"[-.]?\d{1,2}"), 0)
        return F.transform(
            pairs, lambda pair, position: _hash_token(field_name, position, pair)
        )

    time = extract_field("Time: ", "+")
    price = extract_field("Price: $")
    change = extract_field("Change: ", "%")
    base_tokens = F.concat(
        F.array_repeat(_hash_token(extract_field("Metal: ")), _SYMBOL_WEIGHT),
        F.array(_hash_token("day", F.substring_index(time, " ", 1))),
        tokenize_digits("time", F.split_part(time, F.lit(" "), F.lit(2))),
        tokenize_digits("price", price),
        F.array(
            _hash_token("price grade", F.floor(F.log2(price.try_cast("double")) * 4))
        ),
    )
    change_bin_token = _hash_token(
        "change grade", (F.asinh(10 * change.try_cast("double")) * 2).try_cast("long")
    )
    change_tokens = F.when(
        text.contains("Change: "),
        F.array_append(tokenize_digits("change", change), change_bin_token),
    )
    words, symbols = (
        F.regexp_extract_all(text, F.lit(pattern), 0)
        for pattern in (r"[\p{L}\d]+", r"\b[A-Z\d]{3,}\b")
    )
    free_text_tokens = F.transform(
        F.concat(words, *[symbols] * (_SYMBOL_WEIGHT - 1)),
        lambda word: _hash_token(word),
    )
    return F.when(
        text.startswith("Time: "),
        F.concat(base_tokens, F.coalesce(change_tokens, F.array())),
    ).otherwise(free_text_tokens)


def ensure_tokenized(lines: DataFrame) -> DataFrame:
    """Replace the `line` column with its tokens in `words`, unless `words` already exists."""
    return (
        lines
        if "words" in lines.columns
        else lines.withColumn("words", tokenize_line("line")).drop("line")
    )


@dataclass(frozen=True)
class LineEncoder:
    """Encodes a line's tokens as a unit vector using a fitted TF-IDF model."""

    model: PipelineModel

    def __call__(self, lines: DataFrame) -> DataFrame:
        passthrough_columns = lines.drop("line", "words").columns
        embedding = vector_to_array("unit", "float32").alias("embedding")
        return self.model.transform(ensure_tokenized(lines)).select(
            *passthrough_columns, embedding
        )

    def save(self, path: str) -> None:
        self.model.save(path)

    @classmethod
    def load(cls, path: str) -> "LineEncoder":
        return cls(PipelineModel.load(path))

    @classmethod
    def fit_tf_idf(cls, lines: DataFrame) -> "LineEncoder":
        """Fit TF-IDF on hashed tokens. Fitting only counts terms, so it is deterministic."""
        signature_sql = ", ".join(
            f"hash({seed}, words)" for seed in range(_SIGNATURE_WORDS)
        )
        signature_stage = SQLTransformer(
            statement=f"SELECT *, concat(words, array({signature_sql})) AS terms FROM __THIS__"
        )
        hashing_tf = HashingTF(
            inputCol="terms", outputCol="counts", numFeatures=_HASHED_VECTOR_SIZE
        )
        term_counts = hashing_tf.transform(
            signature_stage.transform(ensure_tokenized(lines))
        )
        # Empty input has no document frequencies. Adding 1 gives terms that occur in every line a non-zero weight.
        idf_weights = (
            [0.0] * _HASHED_VECTOR_SIZE
            if lines.isEmpty()
            else IDF(inputCol="counts", outputCol="idf").fit(term_counts).idf
        )
        idf_scaler = ElementwiseProduct(
            scalingVec=[1 + idf for idf in idf_weights],
            inputCol="counts",
            outputCol="raw",
        )
        return cls(
            PipelineModel(
                [
                    signature_stage,
                    hashing_tf,
                    idf_scaler,
                    Normalizer(inputCol="raw", outputCol="unit"),
                ]
            )
        )


@dataclass(frozen=True)
class NetworkEncoder:
    """Encodes a text as the L2-normalized sum of its Word2Vec vectors. `table` has one row per hashed token."""

    table: np.ndarray

    def __call__(self, lines: DataFrame) -> DataFrame:
        embedding_matrix = self.table

        @F.arrow_udf("array<float>")
        def embed(words: pa.Array) -> pa.Array:
            sums = sum_sentence_vectors(embedding_matrix, words)
            unit_vectors = sums / np.maximum(
                np.linalg.norm(sums, axis=1, keepdims=True), np.finfo(float).tiny
            )
            return pa.FixedSizeListArray.from_arrays(
                unit_vectors.ravel(), embedding_matrix.shape[1]
            ).cast(pa.list_(pa.float32()))

        return (
            ensure_tokenized(lines)
            .withColumn("embedding", embed("words"))
            .drop("words")
        )

    @classmethod
    def fit(
        cls, lines: DataFrame, store: Dataset, num_partitions: int = TRAINING_PARTITIONS
    ) -> "NetworkEncoder":
        """Train Word2Vec on the distinct lines and save it as the vector store's encoder."""
        encoder_name = f"encoder-{uuid4().hex}"
        sentences = ensure_tokenized(lines)
        train_vectors(
            sentences, _VOCABULARY_SIZE, EMBEDDING_SIZE, num_partitions
        ).write.parquet(f"{store.folder}/{encoder_name}")
        # Register the encoder in the store's metadata only after it is fully written.
        files.write_note(store.spark, f"{store.folder}/encoder.json", encoder_name)
        return cls.of_store(store)

    @classmethod
    def of_store(cls, store: Dataset) -> "NetworkEncoder | None":
        if encoder_name := files.read_metadata_file(
            store.spark, f"{store.folder}/encoder.json"
        ):
            return cls(
                to_embedding_matrix(
                    store.spark.read.parquet(f"{store.folder}/{encoder_name}"),
                    _VOCABULARY_SIZE,
                    EMBEDDING_SIZE,
                )
            )
        return None


def build_question_lines(spark: SparkSession, questions: Questions) -> DataFrame:
    """Return one row per question, keyed by topic, plus an 'all' row with the questions concatenated."""
    rows = [(None, text) for text in questions.values()] + [
        (ALL_QUESTIONS, format_numbered_questions(questions))
    ]
    df = create_literal_df(spark, "topic string, line string", rows)
    return df.withColumn("topic", F.coalesce("topic", extract_topic("line"), "line"))


def write_vector_store(
    lines: DataFrame, questions: DataFrame, encoder: Encoder, store: Dataset
) -> None:
    """Embed price lines and questions with the same encoder and write the two vector search tables.

    Each task writes the vectors it computes, so range-partitioning `lines` by time gives the fewest files.
    """
    vector_table(store.path("context_vectors")).create(lines, widen=encoder)
    encoder(questions).select(*QUESTION_VECTORS.names).write.parquet(
        store.path("question_vectors")
    )


def embed_session(
    prices: DataFrame, as_of: datetime, questions: Questions, encoder: Encoder
) -> tuple[DataFrame, Targets]:
    """Embed one session's lines and the concatenated questions, for runs without a vector store."""
    vectors = encoder(context_lines(prices, as_of).distinct())
    return vectors, get_question_targets(
        encoder(build_question_lines(prices.sparkSession, questions)), ALL_QUESTIONS
    )


def write_text_vectors(prices: DataFrame, folder: str) -> DataFrame:
    """Fit TF-IDF on the lines of all valid prices and save the model and vectors to `folder`."""
    spark = prices.sparkSession
    distinct_ticks = ticks(prices).select(*TICK_COLUMNS).distinct()
    lines = repartition_if_small(
        materialize(
            ensure_tokenized(
                distinct_ticks.select("event_id", "metal", price_line().alias("line"))
            )
        )
    )
    encoder = LineEncoder.fit_tf_idf(lines)
    encoder.save(f"{folder}/model")
    vectors = encoder(lines)
    vectors.write.parquet(f"{folder}/vectors")
    return spark.read.schema(vectors.schema).parquet(f"{folder}/vectors")


def embed_with_word2vec(
    prices: DataFrame,
    questions: Questions,
    store: Dataset,
    num_partitions: int = TRAINING_PARTITIONS,
) -> None:
    """Train Word2Vec on all price lines and questions, and write their embeddings to `store`."""
    lines = repartition_if_small(
        materialize(ensure_tokenized(build_history_lines(prices)), DENSE_COMPRESSION),
        ranges_of="ingestion_timestamp",
    )
    question_lines = ensure_tokenized(build_question_lines(store.spark, questions))
    encoder = NetworkEncoder.fit(
        lines.select("words").union(question_lines.select("words")),
        store,
        num_partitions,
    )
    write_vector_store(lines, question_lines, encoder, store)


def query_text_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return a TF-IDF vector for the line of each valid price."""
    return write_text_vectors(
        read_table(spark, folder, "raw_prices"), new_scratch_dir(spark, "text-vectors")
    )


def query_embed_context_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return a Word2Vec embedding for each price row (keyed by event id) and question (keyed by topic)."""
    dataset = Dataset(spark, folder)
    store = Dataset(spark, new_scratch_dir(spark, "vector-store"))
    embed_with_word2vec(dataset["raw_prices"], load_questions(dataset), store)
    line_vectors = store["context_vectors"].select(
        F.lit("line").alias("kind"), F.col("event_id").alias("key"), "embedding"
    )
    return line_vectors.union(
        store["question_vectors"].select(F.lit("question"), "topic", "embedding")
    )

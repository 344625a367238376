"""Turn raw documents into training tokens: filter, deduplicate, redact, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the dataset directory. All but
the last preserve the document schema. To run the full pipeline:

    spark-submit corpus_pipeline.py DATASET_FOLDER OUTPUT_FOLDER
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.llm.corpus import read_documents, materialize_and_clean_shuffle
from karatline.llm.mixing import mix_sources
from karatline.llm.pii import detect_and_redact_pii, fit_detector
from karatline.llm.quality import apply_quality_rules
from karatline.llm.sentence_pieces import encode_pieces, load_piece_model
from karatline.llm.simhash import drop_near_duplicates
from karatline.session import build_session


def _nest_original_row(docs: DataFrame) -> DataFrame:
    """Select `text` and nest all input columns in a `row` struct so operator outputs cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts fail the minimum length rule."""
    return apply_quality_rules(_nest_original_row(docs)).filter("kept").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, including repeated rows, keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders, keeping every row and updating `n_chars` where the text changed."""
    is_redacted = ~F.col("redacted_text").eqNullSafe(F.col("text"))
    n_chars = F.when(is_redacted, F.length("redacted_text")).otherwise(
        F.col("row.n_chars")
    )
    row = (
        F.col("row")
        .withField("text", F.col("redacted_text"))
        .withField("n_chars", n_chars)
    )
    return (
        detect_and_redact_pii(_nest_original_row(docs), fit_detector(docs))
        .select(row.alias("row"))
        .select("row.*")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their ids."""
    return mix_sources(docs)


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token ids and flag whether the round trip is lossless."""
    return encode_pieces(docs, load_piece_model()).select(
        "doc_id", "lang", "source", "n_tokens", "lossless", "ids"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_to_target_weights),
    ("sentencepiece_encoding", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet in the shared checkpoint directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn a dataset's documents into training tokens."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Classify answers by topic to detect shifted answers, i.e. those recorded against the wrong question."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.functions.replies import extract_topic
from karatline.operators.frames import create_literal_df
from karatline.rules import NO_ANSWER, TOPICS
from karatline.session import materialize, new_scratch_dir
from karatline.sources import files
from karatline.sources.dataset import read_table

logger = logging.getLogger(__name__)

# Runs whose id ends in one of these suffixes are held out from training.
HOLDOUT_SUFFIXES = ("0", "1", "2")
_NUM_HASH_FEATURES = 1 << 14


def get_labelled_answers(analysis: DataFrame) -> DataFrame:
    """Return distinct non-placeholder answers, with the question's topic as a noisy label."""
    return (
        analysis.select(
            "run_id",
            "question",
            "answer",
            extract_topic("question").alias("asked_topic"),
        )
        .filter((F.col("answer") != NO_ANSWER) & F.col("asked_topic").isNotNull())
        .distinct()
    )


def train_topic_model(answers: DataFrame) -> PipelineModel:
    """Train Naive Bayes on hashed tokens. Training is a single counting pass, so it is deterministic."""
    # Add each topic name as a training example so that every topic has a class.
    seed_examples = create_literal_df(
        answers.sparkSession, "answer string, asked_topic string", zip(TOPICS, TOPICS)
    )
    label = F.array_position(F.lit(list(TOPICS)), F.col("asked_topic")) - 1
    stages = [
        RegexTokenizer(
            inputCol="answer", outputCol="words", pattern=r"\p{L}+", gaps=False
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(),
    ]
    return Pipeline(stages=stages).fit(
        answers.select(*seed_examples.columns)
        .union(seed_examples)
        .withColumn("label", label)
    )


def classify_answers(model: PipelineModel, answers: DataFrame) -> DataFrame:
    """Add `predicted_topic`, based only on the answer text, and flag mismatches with `asked_topic`."""
    predicted_topic = F.get(F.lit(list(TOPICS)), F.col("prediction").cast("int"))
    predictions = model.transform(answers).select(
        *answers.columns, predicted_topic.alias("predicted_topic")
    )
    return predictions.withColumn(
        "suspected_shift", F.col("predicted_topic") != F.col("asked_topic")
    )


def find_shifted_answers(analysis: DataFrame, folder: str) -> DataFrame:
    """Train a topic model and classify the holdout runs. Saves the model and its accuracy to `folder`."""
    answers = get_labelled_answers(analysis)
    is_holdout = F.right("run_id", F.lit(1)).isin(*HOLDOUT_SUFFIXES)
    model = train_topic_model(answers.filter(~is_holdout))
    model.save(f"{folder}/model")
    predictions = materialize(classify_answers(model, answers.filter(is_holdout)))
    metrics = predictions.agg(
        F.count("*").alias("held_out_rows"),
        F.avg((~F.col("suspected_shift")).cast("int")).alias("accuracy"),
    ).first()
    files.write_note(analysis.sparkSession, f"{folder}/quality.json", metrics.asDict())
    logger.info("Topic model on held-out runs: %s", metrics.asDict())
    return predictions


def query_answer_topic_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the holdout answers with their predicted topics."""
    return find_shifted_answers(
        read_table(spark, folder, "enriched_analysis"),
        new_scratch_dir(spark, "topic-model"),
    )

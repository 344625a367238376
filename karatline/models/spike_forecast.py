"""Forecast the probability that each metal's price spikes in the 30 minutes before the next analysis run."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.functions.prices import is_spike
from karatline.functions.times import HOUR, timestamp_literal, shift_time
from karatline.operators.bars import closes, sum_over_buckets, with_bucket, with_returns
from karatline.operators.frames import create_literal_df
from karatline.rules import POLL_INTERVAL, RUN_INTERVAL, SESSION_DURATION, SPIKE_PCT
from karatline.session import cached, materialize, new_scratch_dir
from karatline.sources import files
from karatline.sources.dataset import read_table, get_time_range

logger = logging.getLogger(__name__)

HORIZON = RUN_INTERVAL
FEATURES = ("session_spikes", "hour_spikes", "session_unrest", "hour_unrest")
_COEFFICIENT_LOWER_BOUNDS = (0.1, 0.0, 0.0, 0.0)
# L2 regularization strength, expressed as an equivalent number of training examples.
_SHRINKAGE = 200
# Mean absolute returns are discretized into this many bins up to the spike threshold.
_VOLATILITY_STEPS = 20
_TRAINING_TASKS = 8
# Probabilities are rounded because further digits depend on the order in which partial sums are merged.
_DECIMALS = 6
# One negative and one positive pseudo-example, as (*features, label, weight).
# They give a sensible model when the history is too short to contain both classes.
_PRIOR_EXAMPLES = [(0.0, 0.0, 0.0, 0.0, 0.0, 1), (3.0, 2.0, 1.0, 1.0, 1.0, 1)]


def build_spike_examples(prices: DataFrame) -> DataFrame:
    """Build one example per close: features from the current and earlier buckets, labelled by whether a spike followed."""
    session_offset, hour_offset = (
        1 - duration // POLL_INTERVAL for duration in (SESSION_DURATION, HOUR)
    )
    spike_flag = is_spike("return_pct").cast("int")
    has_return = F.col("return_pct").isNotNull()
    # Use integer millionths of a percent so that sums do not depend on the order of addition.
    capped_abs_return = F.when(
        has_return, F.least(F.abs("return_pct"), F.lit(SPIKE_PCT)) * 1e6
    ).cast("long")

    def compute_volatility(start_offset: int) -> Column:
        mean_abs_return = F.try_divide(
            sum_over_buckets(capped_abs_return, start_offset),
            sum_over_buckets(has_return.cast("int"), start_offset),
        )
        return (
            F.coalesce(
                F.ceil(mean_abs_return / (SPIKE_PCT * 1e6) * _VOLATILITY_STEPS),
                F.lit(0),
            )
            / _VOLATILITY_STEPS
        )

    return with_bucket(with_returns(closes(prices))).select(
        "metal",
        "bar_start",
        (sum_over_buckets(spike_flag, 1, HORIZON // POLL_INTERVAL) > 0).alias("spiked"),
        F.log1p(sum_over_buckets(spike_flag, session_offset)).alias("session_spikes"),
        F.log1p(sum_over_buckets(spike_flag, hour_offset)).alias("hour_spikes"),
        compute_volatility(session_offset).alias("session_unrest"),
        compute_volatility(hour_offset).alias("hour_unrest"),
    )


def _aggregate_examples(examples: DataFrame) -> DataFrame:
    """Aggregate identical examples into one weighted row. Binning keeps the result under a million rows."""
    return examples.groupBy(
        *FEATURES, F.col("spiked").cast("double").alias("label")
    ).agg(F.count("*").alias("weight"))


def train_spike_model(examples: DataFrame) -> PipelineModel:
    """Train a logistic regression constrained so that higher volatility never lowers the spike probability.

    The monotonic constraint and regularization prevent overfitting on a short history.
    Partitioning and sort order are the same on any cluster, so training is reproducible.
    """
    weighted_examples = _aggregate_examples(examples)
    with_priors = weighted_examples.union(
        create_literal_df(
            examples.sparkSession, weighted_examples.schema, _PRIOR_EXAMPLES
        )
    )
    with cached(
        with_priors.repartition(_TRAINING_TASKS, *FEATURES).sortWithinPartitions(
            *weighted_examples.columns
        )
    ) as training:
        total_weight = training.agg(F.sum("weight")).first()[0]
        regression = LogisticRegression(
            weightCol="weight",
            probabilityCol="odds",
            lowerBoundsOnCoefficients=Matrices.dense(
                1, len(FEATURES), _COEFFICIENT_LOWER_BOUNDS
            ),
            regParam=_SHRINKAGE / (_SHRINKAGE + total_weight),
            maxIter=30,
            tol=1e-5,
        )
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        return Pipeline(stages=[assembler, regression]).fit(training)


def with_probability(model: PipelineModel, examples: DataFrame) -> DataFrame:
    probability = F.round(vector_to_array("odds")[1], _DECIMALS).alias("probability")
    return model.transform(examples).select(*examples.columns, probability)


def _evaluate_holdout(model: PipelineModel, holdout: DataFrame) -> dict:
    with cached(with_probability(model, _aggregate_examples(holdout))) as predictions:
        label_counts = dict(predictions.groupBy("label").sum("weight").collect())
        metrics = {
            "calm_rows": label_counts.get(0.0, 0),
            "spiked_rows": label_counts.get(1.0, 0),
        }
        if len(label_counts) == 2:
            for metric_name, score_column in (
                ("roc_auc", "probability"),
                ("roc_auc_of_spike_count", "session_spikes"),
            ):
                evaluator = BinaryClassificationEvaluator(
                    rawPredictionCol=score_column, weightCol="weight"
                )
                metrics[metric_name] = evaluator.evaluate(predictions)
        return metrics


def forecast_spikes(prices: DataFrame, folder: str) -> DataFrame:
    """Train on the first half of the history and forecast the second.

    Training data ends 30 minutes before the midpoint, so labels cannot leak from the holdout period.
    Saves the model and its holdout metrics to `folder`.
    """
    examples = materialize(build_spike_examples(prices))
    start_time, end_time = get_time_range(examples, "bar_start")
    midpoint = timestamp_literal(
        start_time and start_time + (end_time - start_time) / 2
    )
    horizon_end = shift_time("bar_start", HORIZON)
    model = train_spike_model(examples.filter(horizon_end < midpoint))
    model.save(f"{folder}/model")

    holdout = examples.filter(
        (F.col("bar_start") >= midpoint) & (horizon_end <= timestamp_literal(end_time))
    )
    metrics = _evaluate_holdout(model, holdout)
    files.write_note(prices.sparkSession, f"{folder}/quality.json", metrics)
    logger.info("Spike forecast on the second half of history: %s", metrics)
    return with_probability(model, holdout).select(
        "metal", "bar_start", "spiked", "probability"
    )


def query_spike_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability of a spike within 30 minutes for each close in the second half of the history."""
    return forecast_spikes(
        read_table(spark, folder, "raw_prices"), new_scratch_dir(spark, "spike-model")
    )

"""Rule-based answers to the five questions for every half-hourly run, computed without a language model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.functions.prices import pct_change, trend
from karatline.functions.text import stable_id
from karatline.functions.times import floor_time, shift_time
from karatline.jobs.answer_upkeep import replace_runs
from karatline.operators.bars import (
    bars,
    group_by_metal_and_session,
    bar_rollup_aggregates,
    find_tick_spikes,
    ticks,
)
from karatline.plans.answers.parsing import Questions, load_questions
from karatline.plans.market.sessions import half_session_change_aggregates
from karatline.rules import (
    FRESHNESS_THRESHOLD,
    GOLD,
    NO_ANSWER,
    RUN_INTERVAL,
    SESSION_DURATION,
    SILVER,
    SPIKE_PCT,
)
from karatline.session import new_scratch_dir
from karatline.sources.dataset import Dataset
from karatline.sources.tables import DatePartitionedTable, analysis_table


def _aggregate_metal_sessions(prices: DataFrame) -> DataFrame:
    """Compute the price bar, half-session changes, trend and spike flag for each metal and session."""
    spikes_by_bar = (
        find_tick_spikes(ticks(prices))
        .groupBy(
            "metal", floor_time("ingestion_timestamp", RUN_INTERVAL).alias("bar_start")
        )
        .agg(F.max("previous_time").alias("spike_from"))
    )
    half_hour_bars = bars(ticks(prices), RUN_INTERVAL).join(
        spikes_by_bar, ["metal", "bar_start"], "left"
    )
    # A spike counts towards a session only if the preceding tick is also in that session.
    has_spike = F.max("spike_from") >= shift_time("session_end", -SESSION_DURATION)
    return (
        group_by_metal_and_session(half_hour_bars)
        .agg(
            *bar_rollup_aggregates(),
            *half_session_change_aggregates(),
            has_spike.alias("spiked"),
        )
        .withColumn("trend", trend(pct_change("open_price", "close_price")))
    )


def _aggregate_market_sessions(prices: DataFrame) -> DataFrame:
    """Compute the metrics used in the answers for each session with fresh prices."""

    def get_metal_value(metal: str, value: Column) -> Column:
        return F.max(F.when(F.col("metal") == metal, value))

    return (
        _aggregate_metal_sessions(prices)
        .groupBy(F.col("session_end").alias("run_at"))
        .agg(
            F.min("first_time").alias("data_window_start"),
            F.max("last_time").alias("data_window_end"),
            F.count("*").alias("metals"),
            F.count_if("spiked").alias("spiking"),
            *(
                F.count_if(F.col("trend") == label).alias(label.lower())
                for label in ("UP", "DOWN", "SIDEWAYS")
            ),
            get_metal_value(GOLD, F.col("trend")).alias("gold_trend"),
            get_metal_value(
                GOLD, F.abs("second_half_pct") - F.abs("first_half_pct")
            ).alias("gold_speedup"),
            (
                get_metal_value(GOLD, F.col("open_price"))
                / get_metal_value(SILVER, F.col("open_price"))
            ).alias("first_ratio"),
            (
                get_metal_value(GOLD, F.col("close_price"))
                / get_metal_value(SILVER, F.col("close_price"))
            ).alias("last_ratio"),
        )
        .filter(F.col("data_window_end") >= shift_time("run_at", -FRESHNESS_THRESHOLD))
    )


def _build_answer_columns() -> dict[int, tuple[Column, Column]]:
    """Return the metric and answer text expressions, keyed by question number."""
    gold_trend = F.col("gold_trend")
    acceleration = F.col("gold_speedup")
    same_trend_count = F.when(gold_trend == "UP", F.col("up")).when(
        gold_trend == "DOWN", F.col("down")
    )
    decoupled_count = F.col("metals") - same_trend_count.when(
        gold_trend == "SIDEWAYS", F.col("sideways")
    )
    momentum_label = F.when(acceleration > 0, "accelerating").otherwise("cooling")
    silver_label = F.when(
        F.col("last_ratio") < F.col("first_ratio"), "gained on"
    ).otherwise("did not gain on")
    fmt = F.format_string
    return {
        1: (
            F.col("spiking"),
            fmt(
                f"%d of %d metals had a spike of over {SPIKE_PCT}%%.",
                "spiking",
                "metals",
            ),
        ),
        2: (
            acceleration,
            fmt(
                "Gold's momentum is %s: %+.3f points from the first half to the second.",
                momentum_label,
                acceleration,
            ),
        ),
        3: (
            decoupled_count,
            fmt(
                "%d of %d metals are decoupled from gold, which goes %s.",
                decoupled_count,
                "metals",
                gold_trend,
            ),
        ),
        4: (
            F.col("last_ratio"),
            fmt(
                "The ratio went from %.2f to %.2f, so silver %s gold.",
                "first_ratio",
                "last_ratio",
                silver_label,
            ),
        ),
        5: (
            F.col("up") - F.col("down"),
            fmt(
                "Metals by trend: %d up, %d down, %d sideways.",
                "up",
                "down",
                "sideways",
            ),
        ),
    }


def compute_answers(prices: DataFrame, questions: Questions) -> DataFrame:
    """Return analysis table rows for every half hour with fresh prices, with each answer's metric in `figure`.

    An answer is N/A if a required gold or silver price is missing.
    """
    answer_columns = _build_answer_columns()
    if unsupported := set(questions) - set(answer_columns):
        raise ValueError(f"No computed answer for questions {sorted(unsupported)}.")

    def build_answer_struct(question_no: int) -> Column:
        metric, answer_text = answer_columns[question_no]
        return F.struct(
            F.lit(question_no).cast("long").alias("question_no"),
            F.lit(questions[question_no]).alias("question"),
            metric.cast("double").alias("figure"),
            F.when(metric.isNotNull(), answer_text)
            .otherwise(NO_ANSWER)
            .alias("answer"),
        )

    return _aggregate_market_sessions(prices).select(
        stable_id("computed run", F.unix_micros("run_at")).alias("run_id"),
        "run_at",
        "data_window_start",
        "data_window_end",
        F.inline(F.array(*map(build_answer_struct, questions))),
    )


def write_session_report(
    prices: DataFrame, questions: Questions, table: DatePartitionedTable
) -> None:
    """Upsert the computed runs. Each half hour has a deterministic run id, so a rerun replaces its rows."""
    answers = compute_answers(prices, questions)
    if table.exists(prices.sparkSession):
        replace_runs(answers, table)
    else:
        table.create(answers)


def query_session_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write a computed run for every half hour of history and return the answers."""
    dataset = Dataset(spark, folder)
    table = analysis_table(new_scratch_dir(spark, "session-report"))
    write_session_report(dataset["raw_prices"], load_questions(dataset), table)
    return table.read(spark).select(
        "run_at", "question_no", "question", "figure", "answer"
    )

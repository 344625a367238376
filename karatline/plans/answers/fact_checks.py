"""Validate the model's quoted prices and its trend and momentum claims against the prices it was given."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.functions.prices import is_finite, momentum, pct_change, trend
from karatline.functions.times import MICROSECOND, shift_time, periods_between
from karatline.operators.bars import ticks, filter_timestamped_rows
from karatline.operators.joins import lookup_join
from karatline.operators.series import as_of_join, with_range_ends
from karatline.plans.answers.reports import (
    MOMENTUM_QUESTION,
    MOMENTUM_VERDICTS,
    classify_verdict,
)
from karatline.rules import GOLD
from karatline.session import materialize
from karatline.sources.dataset import Dataset

# Match a symbol followed by a quoted price or a trend claim, e.g. "XAU at $3101.25" or "XAG: UP".
_SYMBOL_PATTERN = r"(?<![A-Z0-9])([A-Z0-9]++)"
_QUOTE_PATTERN = r" at \$([0-9]++\.[0-9]{2})(?![0-9])"
_CLAIM_PATTERN = r": (UP|DOWN|SIDEWAYS)(?![A-Za-z])"
# Half a cent, plus a small margin for prices that were already rounded.
_QUOTE_TOLERANCE = 0.00505


def _with_run_window(statements: DataFrame, analysis: DataFrame) -> DataFrame:
    """Deduplicate statements and add their run's window `start` and `end`. `has_window` is true if both are non-null."""
    windows = analysis.groupBy("run_id").agg(
        F.min("data_window_start").alias("start"), F.max("data_window_end").alias("end")
    )
    has_window = F.col("start").isNotNull() & F.col("end").isNotNull()
    return materialize(
        lookup_join(statements.distinct(), windows, ["run_id"]).withColumn(
            "has_window", has_window
        )
    )


def _extract_statements(
    analysis: DataFrame, statement_pattern: str, output_col: str, data_type: str
) -> DataFrame:
    """Extract each run's distinct statements about a `metal` and add the run's data window."""
    pattern = F.lit(f"{_SYMBOL_PATTERN}(?={statement_pattern})")
    symbols, values = (
        F.regexp_extract_all("answer", pattern, group) for group in (1, 2)
    )
    statements = (
        # Prefilter: this regex can skip ahead to its literal prefix, so it is much faster than the symbol regex.
        analysis.filter(F.col("answer").rlike(statement_pattern))
        .select("run_id", symbols.alias("metal"), values.alias(output_col))
        .select("run_id", F.inline(F.arrays_zip("metal", output_col)))
        .withColumn(output_col, F.col(output_col).cast(data_type))
    )
    return _with_run_window(statements, analysis)


def _with_pct_change(windows: DataFrame, prices: DataFrame, *id_cols: str) -> DataFrame:
    """Add `pct_change` from the metal's first to last price between `start` and `end`, or null if there are none."""
    quotes = lookup_join(
        ticks(prices), windows.select("metal").distinct(), ["metal"], "semi"
    )
    endpoint_prices = with_range_ends(
        windows, quotes, keys=["metal"], range_id=F.concat_ws(" ", *id_cols)
    )
    change = F.when(
        F.col("opening.time") <= F.col("end"),
        pct_change("opening.price", "closing.price"),
    )
    return endpoint_prices.select(*windows.columns, change.alias("pct_change"))


def answer_price_grounding(analysis: DataFrame, prices: DataFrame) -> DataFrame:
    """Check whether each quoted price occurred, to the cent, in its run's data window.

    Prices are keyed by every quoted value they could match. Each quote then needs only the first
    matching price at or after its window start, rather than all prices in the window.
    """
    join_keys = ["metal", "quoted_price"]
    quotes = _extract_statements(analysis, _QUOTE_PATTERN, "quoted_price", "double")
    cents = F.rint(F.col("price_usd") * 100)
    candidate_prices = (
        filter_timestamped_rows(prices)
        .filter(is_finite(F.col("price_usd")))
        .withColumn(
            "quoted_price",
            F.explode(F.array(*((cents + offset) / 100 for offset in (-1, 0, 1)))),
        )
        .filter(F.abs(F.col("price_usd") - F.col("quoted_price")) < _QUOTE_TOLERANCE)
        .select(*join_keys, "ingestion_timestamp", "event_id", "price_usd")
    )
    matched_prices = materialize(
        lookup_join(
            candidate_prices, quotes.select(*join_keys).distinct(), join_keys, "semi"
        )
    )
    joined = as_of_join(
        quotes.filter("has_window"),
        matched_prices,
        keys=join_keys,
        at=F.col("start"),
        probe_id=F.col("run_id"),
        name="seen",
        forward=True,
    )
    is_grounded = F.coalesce(F.col("seen.time") <= F.col("end"), F.lit(False))
    return joined.select(
        "run_id", *join_keys, is_grounded.alias("grounded")
    ).unionByName(
        quotes.filter(~F.col("has_window")).select("run_id", *join_keys),
        allowMissingColumns=True,
    )


def trend_claim_check(analysis: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare each UP, DOWN or SIDEWAYS claim with the metal's actual trend in its run's data window."""
    claims = _extract_statements(analysis, _CLAIM_PATTERN, "claimed", "string")
    return (
        _with_pct_change(claims.filter("has_window"), prices, "run_id", "claimed")
        .unionByName(claims.filter(~F.col("has_window")), allowMissingColumns=True)
        .select(
            "run_id",
            "metal",
            "claimed",
            "pct_change",
            trend(F.col("pct_change")).alias("actual"),
        )
        .withColumn("agrees", F.col("actual") == F.col("claimed"))
    )


def momentum_claim_check(analysis: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare each unambiguous gold momentum claim with the price change in each half of its run's data window.

    Runs without a window are excluded. `actual` is null if either half has no gold price.
    """
    verdicts = analysis.filter(F.col("question").like(MOMENTUM_QUESTION)).select(
        "run_id",
        F.lit(GOLD).alias("metal"),
        classify_verdict(*MOMENTUM_VERDICTS).alias("claimed"),
    )
    claims = _with_run_window(
        verdicts.filter(F.col("claimed").isin(*MOMENTUM_VERDICTS)), analysis
    ).filter("has_window")
    midpoint = shift_time(
        "start", MICROSECOND, periods_between("start", "end", 2 * MICROSECOND)
    )
    first_half = claims.withColumns(
        {"half": F.lit("first"), "end": shift_time(midpoint, -MICROSECOND)}
    )
    second_half = claims.withColumns({"half": F.lit("second"), "start": midpoint})
    changes = [
        F.max(F.when(F.col("half") == half, F.col("pct_change"))).alias(
            f"{half}_half_pct"
        )
        for half in ("first", "second")
    ]
    return (
        _with_pct_change(
            first_half.unionByName(second_half),
            prices.filter(F.col("metal") == GOLD),
            "run_id",
            "claimed",
            "half",
        )
        .groupBy("run_id", F.upper("claimed").alias("claimed"))
        .agg(*changes)
        .withColumn("actual", momentum("first_half_pct", "second_half_pct"))
        .withColumn("agrees", F.col("actual") == F.col("claimed"))
    )


def query_answer_price_grounding(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the prices quoted by the model appear in the price data."""
    dataset = Dataset(spark, folder)
    return answer_price_grounding(dataset["enriched_analysis"], dataset["raw_prices"])


def query_trend_claim_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check the model's trend claims against the price data."""
    dataset = Dataset(spark, folder)
    return trend_claim_check(dataset["enriched_analysis"], dataset["raw_prices"])


def query_momentum_claim_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check the model's gold momentum claims against the price data."""
    dataset = Dataset(spark, folder)
    return momentum_claim_check(dataset["enriched_analysis"], dataset["raw_prices"])

"""Volatility spike detection, grouping and follow-through analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from karatline.functions.prices import is_finite, is_spike, pct_change, spike_pattern
from karatline.functions.statistics import quantile_estimates
from karatline.functions.times import floor_time, period_number, shift_time
from karatline.operators.bars import (
    TICK_COLUMNS,
    closes,
    compute_tick_changes,
    tick_order,
    find_tick_spikes,
    ticks,
    with_returns,
)
from karatline.operators.joins import lookup_join
from karatline.operators.series import as_of_join
from karatline.rules import (
    FRESHNESS_THRESHOLD,
    IMPLAUSIBLE_PCT,
    POLL_INTERVAL,
    RUN_INTERVAL,
    SPIKE_PCT,
)
from karatline.session import materialize
from karatline.sources.dataset import read_table


def _find_raw_spikes(prices: DataFrame, threshold: float) -> DataFrame:
    return find_tick_spikes(prices.filter(is_finite(F.col("price_usd"))), threshold)


def volatility_spikes(prices: DataFrame, threshold: float = SPIKE_PCT) -> DataFrame:
    """Return prices that moved more than `threshold` percent from the previous price, newest first.

    Operates on raw data: zero and negative prices are included, null metals form one series, and
    null ingestion timestamps sort first in their series. The threshold applies before rounding.
    """
    report = _find_raw_spikes(prices, threshold).select(
        *TICK_COLUMNS, F.round("pct_change", 4).alias("pct_change")
    )
    return report.orderBy(F.desc_nulls_last("ingestion_timestamp"), "event_id")


def spike_causes(prices: DataFrame, threshold: float = SPIKE_PCT) -> DataFrame:
    """Classify each spike from `volatility_spikes` as a likely market move or data quality issue.

    The issues are a bad current or previous price, a comparison across a gap of over 30 minutes,
    and conflicting quotes within the same 5-minute poll.
    """
    is_bad_price = (F.least("price_usd", "previous_price") <= 0) | (
        F.abs("pct_change") > IMPLAUSIBLE_PCT
    )
    is_previous_fresh = F.col("ingestion_timestamp") <= shift_time(
        "previous_time", FRESHNESS_THRESHOLD
    )
    is_same_poll = floor_time("ingestion_timestamp", POLL_INTERVAL) == floor_time(
        "previous_time", POLL_INTERVAL
    )
    cause = (
        F.when(is_bad_price, "bad_price")
        .when(is_same_poll, "conflicting_quotes")
        .when(is_previous_fresh, "market")
        .otherwise("gap")
    )
    return _find_raw_spikes(prices, threshold).select(
        *TICK_COLUMNS, "previous_price", "pct_change", cause.alias("cause")
    )


def spike_episodes(prices: DataFrame) -> DataFrame:
    """Sessionize each metal's spikes with a 30-minute gap, so each episode yields one alert."""
    # Spikes in the same 30-minute bucket always share an episode, so pre-aggregate by bucket.
    spike_buckets = (
        find_tick_spikes(ticks(prices))
        .groupBy("metal", floor_time("ingestion_timestamp", RUN_INTERVAL))
        .agg(
            F.min("ingestion_timestamp").alias("first_time"),
            F.max("ingestion_timestamp").alias("last_time"),
            F.count("*").alias("spikes"),
            F.max(F.abs("pct_change")).alias("peak_pct"),
            F.min_by("previous_price", tick_order()).alias("price_before"),
            F.max_by("price_usd", tick_order()).alias("price_after"),
        )
    )
    metal_window = Window.partitionBy("metal").orderBy("first_time")
    is_new_episode = F.col("first_time") > shift_time(
        F.lag("last_time").over(metal_window), RUN_INTERVAL
    )
    net_pct = pct_change(
        F.min_by("price_before", "first_time"), F.max_by("price_after", "first_time")
    )
    return (
        spike_buckets.withColumn("is_new", is_new_episode)
        .withColumn("episode", F.count_if("is_new").over(metal_window))
        .groupBy("metal", "episode")
        .agg(
            F.min("first_time").alias("episode_start"),
            F.max("last_time").alias("episode_end"),
            F.sum("spikes").alias("spikes"),
            F.max("peak_pct").alias("peak_pct"),
            net_pct.alias("net_pct"),
        )
        .drop("episode")
    )


def spike_follow_through(prices: DataFrame) -> DataFrame:
    """Classify each spike as continued, reversed or flat using the last price in the next 30 minutes."""
    spikes = find_tick_spikes(ticks(prices)).select(
        *TICK_COLUMNS, F.col("pct_change").alias("spike_pct")
    )
    # The as-of join can only match prices in the spike's 30-minute bucket or the next one.
    bucket_id = period_number("ingestion_timestamp", RUN_INTERVAL)
    required_buckets = spikes.select(
        "metal", F.explode(F.array(bucket_id, bucket_id + 1)).alias("half_hour")
    ).distinct()
    bucketed_ticks = ticks(prices).select(*TICK_COLUMNS, bucket_id.alias("half_hour"))
    matched = as_of_join(
        spikes,
        materialize(
            lookup_join(
                bucketed_ticks, required_buckets, ["metal", "half_hour"], "semi"
            )
        ),
        keys=["metal"],
        at=shift_time("ingestion_timestamp", RUN_INTERVAL),
        probe_id=F.col("event_id"),
        name="later",
    )
    later_price = F.when(
        F.col("later.time") > F.col("ingestion_timestamp"), F.col("later.price")
    )
    later_pct = pct_change("price_usd", later_price)
    sign_product = F.signum(later_pct) * F.signum("spike_pct")
    outcome = (
        F.when(sign_product > 0, "CONTINUED")
        .when(sign_product < 0, "REVERSED")
        .when(sign_product == 0, "FLAT")
    )
    return matched.select(
        "event_id",
        "metal",
        "ingestion_timestamp",
        "spike_pct",
        later_price.alias("later_price"),
        later_pct.alias("later_pct"),
        outcome.alias("outcome"),
    )


def coordinated_spikes(prices: DataFrame) -> DataFrame:
    """Classify each poll with a spike as isolated, partial or coordinated across its metals.

    Poll membership and start times share one scan and shuffle. Closes use a separate scan because
    they are partially aggregated into bars before the shuffle, which is cheaper than shuffling ticks.
    """
    joined_at = floor_time(F.min("ingestion_timestamp"), POLL_INTERVAL).alias(
        "joined_at"
    )
    poll_metals = (
        ticks(prices).groupBy("airflow_run_id", "metal").agg(joined_at).dropna()
    )
    poll_starts = poll_metals.groupBy("airflow_run_id").agg(
        F.min("joined_at").alias("bar_start")
    )
    returns = with_returns(closes(prices)).filter(F.col("return_pct").isNotNull())
    poll_stats = (
        lookup_join(poll_metals, poll_starts, ["airflow_run_id"])
        .join(returns, ["metal", "bar_start"])
        .groupBy("airflow_run_id", "bar_start")
        .agg(
            F.count("*").alias("metals_compared"),
            F.count_if(is_spike("return_pct")).alias("metals_spiking"),
            F.min_by("metal", F.struct(-F.abs("return_pct"), "metal")).alias(
                "top_metal"
            ),
        )
    )
    pattern = spike_pattern(F.col("metals_spiking"), F.col("metals_compared")).alias(
        "pattern"
    )
    return poll_stats.filter(F.col("metals_spiking") > 0).select(
        "airflow_run_id",
        "bar_start",
        "metals_compared",
        "metals_spiking",
        pattern,
        "top_metal",
    )


def compute_move_quantiles(prices: DataFrame) -> DataFrame:
    """Estimate quantiles of each metal's absolute percent changes to evaluate the spike threshold.

    When a metal has several prices at the same timestamp, only the last by event ID is used.
    """
    prices_by_timestamp = (
        compute_tick_changes(ticks(prices).select(*TICK_COLUMNS))
        .groupBy("metal", "ingestion_timestamp")
        .agg(
            F.min_by("previous_price", "event_id").alias("before"),
            F.max_by("price_usd", "event_id").alias("after"),
        )
    )
    return (
        prices_by_timestamp.filter(F.col("before").isNotNull())
        .withColumn("move", F.abs(pct_change("before", "after")))
        .groupBy("metal")
        .agg(
            F.count("*").alias("moves"),
            F.count_if(is_spike("move")).alias("spikes"),
            *quantile_estimates("move"),
        )
    )


def query_volatility_spikes(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return all historical prices that moved more than 0.3% from the metal's previous price."""
    return volatility_spikes(read_table(spark, dataset_dir, "raw_prices"))


def query_spike_causes(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Attribute each spike to a market move, a bad price, a gap or conflicting quotes."""
    return spike_causes(read_table(spark, dataset_dir, "raw_prices"))


def query_spike_episodes(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Group each metal's spikes into episodes."""
    return spike_episodes(read_table(spark, dataset_dir, "raw_prices"))


def query_spike_follow_through(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Report whether each spike had continued or reversed 30 minutes later."""
    return spike_follow_through(read_table(spark, dataset_dir, "raw_prices"))


def query_coordinated_spikes(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Classify each poll with a spike as isolated, partial or coordinated."""
    return coordinated_spikes(read_table(spark, dataset_dir, "raw_prices"))


def query_approx_move_quantiles(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentiles of each metal's price moves."""
    return compute_move_quantiles(read_table(spark, dataset_dir, "raw_prices"))

"""Window operations and as-of joins over ordered series, without sorting a whole series in one task.

A plain `Window.partitionBy("metal")` sends all gold prices to a single task. To avoid this skew,
each series is split into slices of bounded size. Each slice is aggregated to one row, a small
window over those rows computes the aggregate of all preceding slices, and the row-level window
then runs within each slice. The result is identical to that of the plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from karatline.functions.times import to_micros
from karatline.operators.cuts import compute_range_bounds, with_range_index
from karatline.rules import RUN_INTERVAL, SESSION_DURATION
from karatline.session import cached, materialize

ROWS_PER_SLICE_SETTING = "spark.karatline.rowsPerSlice"
_DEFAULT_ROWS_PER_SLICE = 250_000

_POSITION, _TIE = "_position", "_tie"
_SLICE, _PIECE = "_slice", "_piece"
_NULL_POSITION = -(1 << 62)
# Number of sampled rows at which a slice counts as oversized and is split in two.
_SAMPLES_PER_SLICE = 16
# Tiebreaker prefixes that sort a probe before or after the quotes with the same timestamp.
_BEFORE_QUOTES = "0"
_QUOTE = "1"
_AFTER_QUOTES = "2"


@dataclass(frozen=True)
class Order:
    """Series ordering: partition by `keys`, then sort by a bigint `position` and the tiebreaker `tie`.

    Null positions sort first. Rows that match on all three are duplicates and count once.
    `slice_width` is the range of positions that a slice spans unless it is oversized. With `in_ranges`,
    the result is range-partitioned by slice, at the cost of one extra scan of the input.
    """

    keys: Sequence[str]
    position: Column
    tie: Column
    slice_width: int
    descending: bool = False
    in_ranges: bool = False

    @classmethod
    def by_time(
        cls,
        keys: Sequence[str],
        timestamp: Column | str,
        tiebreaker: Column,
        descending: bool = False,
    ) -> "Order":
        width = SESSION_DURATION if keys else RUN_INTERVAL
        return cls(
            keys, F.unix_micros(timestamp), tiebreaker, to_micros(width), descending
        )

    def window(self, *order: str, within_slice: bool = False) -> WindowSpec:
        keys = [*self.keys, _SLICE, _PIECE] if within_slice else self.keys
        return Window.partitionBy(*keys).orderBy(
            *map(F.desc_nulls_first if self.descending else F.asc, order)
        )


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows that one task should sort together."""
    return int(spark.conf.get(ROWS_PER_SLICE_SETTING, str(_DEFAULT_ROWS_PER_SLICE)))


def with_previous(df: DataFrame, order: Order, value: Column, name: str) -> DataFrame:
    """Add column `name` with the last non-null `value` among the preceding rows of the series."""
    return _aggregate_preceding_rows(
        df, {name: order}, value, _last_in_slice, partial(F.last, ignorenulls=True)
    )


def _last_in_slice(name: str, order: Order) -> Column:
    agg_func = F.min_by if order.descending else F.max_by
    return agg_func(name, F.when(F.col(name).isNotNull(), F.struct(_POSITION, _TIE)))


def filter_by_previous(
    df: DataFrame, order: Order, value: Column, name: str, keep: Column
) -> DataFrame:
    """Add column `name` with the previous row's `value`, then filter on the predicate `keep`.

    For a selective predicate, this takes one scan fewer than `with_previous`: matching rows are materialized
    with the first and last row of every slice, and only those boundary rows are compared across slices.
    """
    slice_window = order.window(_POSITION, _TIE, within_slice=True)
    window_cols = {
        name: F.lag(value).over(slice_window),
        "_is_copy": _is_duplicate_of_previous(slice_window),
        "_before": F.lag(_POSITION).over(slice_window),
        "_closes": F.lead(_POSITION).over(slice_window).isNull(),
    }
    is_first = F.col("_before").isNull()
    is_match = keep & ~F.col("_is_copy") & ~is_first
    is_boundary = is_first | F.col("_closes")
    candidates = materialize(
        _slice(df, order).withColumns(window_cols).filter(is_match | is_boundary)
    )
    # The last sort key orders a slice's first row before a duplicate of it that ends the slice.
    boundary_rows = candidates.filter(is_boundary).withColumn(
        name, F.lag(value).over(order.window(_POSITION, _TIE, "_before"))
    )
    return (
        candidates.filter(is_match)
        .unionByName(boundary_rows.filter(is_first & keep))
        .select(*df.columns, name)
    )


def with_running_max(
    df: DataFrame, order: Order, value: Column, name: str
) -> DataFrame:
    """Add column `name` with the maximum `value` over the preceding rows of the series."""
    return _aggregate_preceding_rows(
        df, {name: order}, value, lambda column, _: F.max(column), F.max
    )


def with_running_sum(
    df: DataFrame, order: Order, value: Column, name: str
) -> DataFrame:
    """Add column `name` with the sum of `value` over the preceding rows. `df` must not contain duplicates."""
    return _aggregate_preceding_rows(
        df, {name: order}, value, lambda column, _: F.sum(column), F.sum
    )


def as_of_join(
    probes: DataFrame,
    quotes: DataFrame,
    *,
    keys: Sequence[str],
    at: Column,
    probe_id: Column,
    name: str,
    forward: bool = False,
    in_ranges: bool = False,
) -> DataFrame:
    """Add column `name` to each probe with the `time` and `price` of the last quote at or before `at`.

    With `forward`, match the first quote at or after `at`. `quotes` are price rows joined on
    `keys` and ordered by time, then event id. `at` must not be null, and the string `probe_id`
    must distinguish probes with the same keys and timestamp. Both sides are unioned into one
    series, so the join costs one sort regardless of how many quotes fall in a time range.
    With `in_ranges`, the same shuffle also range-partitions the result by `at`.
    """
    entries = _union_quotes(
        probes.withColumn("_entry", _probe_entry(at, probe_id, forward)), quotes, keys
    )
    return _match_probes_to_quotes(entries, keys, name, forward, in_ranges).select(
        *probes.columns, name
    )


def self_as_of_join(
    df: DataFrame,
    *,
    keys: Sequence[str],
    at: Column,
    name: str,
    forward: bool = False,
    is_probe: Column | bool = True,
    is_quote: Column | bool = True,
    in_ranges: bool = False,
) -> DataFrame:
    """As-of join the price rows matching `is_probe` to those matching `is_quote`, reading both sides in one scan."""
    probe = F.when(F.lit(is_probe), _probe_entry(at, F.col("event_id"), forward))
    quote = F.when(F.lit(is_quote), _quote_entry())
    entries = df.withColumn("_entry", F.explode(F.array(probe, quote))).filter(
        F.col("_entry").isNotNull()
    )
    # Quote entries do not need the other columns, so null them out to reduce the shuffle size.
    probe_cols = {
        column: F.when(F.col("_entry.quote").isNull(), df[column])
        for column in df.drop(*keys).columns
    }
    return _match_probes_to_quotes(
        entries.withColumns(probe_cols), keys, name, forward, in_ranges
    ).select(*df.columns, name)


def with_range_ends(
    ranges: DataFrame, quotes: DataFrame, *, keys: Sequence[str], range_id: Column
) -> DataFrame:
    """Add `opening`, the first quote at or after each row's `start`, and `closing`, the last at or before its `end`.

    Equivalent to two `as_of_join` calls sharing one shuffle. The string `range_id` must be unique within a series.
    """
    endpoints = F.explode(
        F.array(
            _probe_entry(F.col("start"), range_id, True),
            _probe_entry(F.col("end"), range_id, False),
        )
    )
    entries = _union_quotes(ranges.withColumn("_entry", endpoints), quotes, keys)
    order = _entry_order(keys)
    orders = {"opening": replace(order, descending=True), "closing": order}
    matched = _aggregate_preceding_rows(
        entries,
        orders,
        F.col("_entry.quote"),
        _last_in_slice,
        partial(F.last, ignorenulls=True),
    )
    is_start = F.col("_entry.id").startswith(_BEFORE_QUOTES)
    agg_exprs = [
        F.max(F.when(is_start == (name == "opening"), F.col(name))).alias(name)
        for name in orders
    ]
    return (
        matched.filter(F.col("_entry.quote").isNull())
        .groupBy(*ranges.columns)
        .agg(*agg_exprs)
    )


def _probe_entry(at: Column, probe_id: Column, forward: bool) -> Column:
    tiebreaker = F.concat(F.lit(_BEFORE_QUOTES if forward else _AFTER_QUOTES), probe_id)
    return F.struct(at.alias("at"), tiebreaker.alias("id"), F.lit(None).alias("quote"))


def _quote_entry() -> Column:
    timestamp = F.col("ingestion_timestamp")
    quote = F.struct(timestamp.alias("time"), F.col("price_usd").alias("price"))
    return F.struct(
        timestamp.alias("at"),
        F.concat(F.lit(_QUOTE), F.col("event_id")).alias("id"),
        quote.alias("quote"),
    )


def _union_quotes(
    probes: DataFrame, quotes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return probes.unionByName(
        quotes.select(*keys, _quote_entry().alias("_entry")), allowMissingColumns=True
    )


def _entry_order(keys: Sequence[str], descending: bool = False) -> Order:
    return Order.by_time(keys, "_entry.at", F.col("_entry.id"), descending)


def _match_probes_to_quotes(
    entries: DataFrame, keys: Sequence[str], name: str, forward: bool, in_ranges: bool
) -> DataFrame:
    quote = F.col("_entry.quote")
    order = replace(_entry_order(keys, forward), in_ranges=in_ranges)
    # Flag the probes first so that the `_entry` struct can be pruned before the shuffle.
    return with_previous(
        entries.withColumn("_is_probe", quote.isNull()), order, quote, name
    ).filter("_is_probe")


def _aggregate_preceding_rows(
    df: DataFrame,
    orders: Mapping[str, Order],
    value: Column,
    slice_agg: Callable[[str, Order], Column],
    window_agg: Callable[[str], Column],
) -> DataFrame:
    """Add a column per entry in `orders`, aggregating `value` over preceding rows. Orders may differ only in direction."""
    order, *_ = orders.values()
    sliced = _slice(df, order).withColumns(dict.fromkeys(orders, value))

    def build_running_aggs(
        *sort_keys: str, within_slice: bool = False
    ) -> dict[str, Column]:
        frame = Window.unboundedPreceding, -1
        windows = {
            name: col_order.window(*sort_keys, within_slice=within_slice)
            for name, col_order in orders.items()
        }
        return {
            name: window_agg(name).over(window.rowsBetween(*frame))
            for name, window in windows.items()
        }

    # Prepend a seed row with a null position to each slice, holding the aggregate of all preceding slices.
    seed_rows = (
        sliced.groupBy(*order.keys, _SLICE, _PIECE)
        .agg(
            *(
                slice_agg(name, col_order).alias(name)
                for name, col_order in orders.items()
            )
        )
        .withColumns(build_running_aggs(_SLICE, _PIECE))
    )
    is_duplicate = _is_duplicate_of_previous(
        order.window(_POSITION, _TIE, within_slice=True)
    )
    seeded = sliced.unionByName(seed_rows, allowMissingColumns=True)
    if order.in_ranges:
        seeded = seeded.repartitionByRange(_SLICE, *order.keys, _PIECE)
    return (
        seeded.withColumns(
            {
                **build_running_aggs(_POSITION, _TIE, within_slice=True),
                "_is_copy": is_duplicate,
            }
        )
        .filter(F.col(_POSITION).isNotNull() & ~F.col("_is_copy"))
        .select(*df.columns, *orders)
    )


def _is_duplicate_of_previous(window: WindowSpec) -> Column:
    same_position, same_tiebreaker = (
        F.lag(column).over(window).eqNullSafe(F.col(column))
        for column in (_POSITION, _TIE)
    )
    return same_position & same_tiebreaker


def _slice(df: DataFrame, order: Order) -> DataFrame:
    """Assign each row a slice id, plus a sub-slice id (`_piece`) in oversized slices. The ids preserve sort order.

    A single sampling pass detects oversized slices and finds their split points, which may fall within one
    position. Duplicates cannot be split across sub-slices, so heavily duplicated input is deduplicated first.
    """
    rows_per_slice = get_rows_per_slice(df.sparkSession)
    position = F.col(_POSITION)
    slice_keys = [*order.keys, _SLICE]
    sort_key = F.struct(_POSITION, _TIE)
    df = df.withColumns(
        {_POSITION: F.coalesce(order.position, F.lit(_NULL_POSITION)), _TIE: order.tie}
    )
    df = df.withColumn(_SLICE, position - F.pmod(position, F.lit(order.slice_width)))
    sample = df.select(*slice_keys, _POSITION, _TIE).sample(
        min(1.0, _SAMPLES_PER_SLICE / rows_per_slice), seed=0
    )
    with cached(sample):
        if (
            sample.groupBy(*slice_keys)
            .count()
            .filter(F.col("count") >= _SAMPLES_PER_SLICE)
            .isEmpty()
        ):
            return df.withColumn(_PIECE, F.lit(0))
        bounds = materialize(
            compute_range_bounds(
                sample,
                slice_keys,
                sort_key,
                F.floor(2 * F.col("_sampled") / _SAMPLES_PER_SLICE),
            )
        )
    num_bounds = F.size("_cuts")
    max_num_bounds, has_many_duplicates = bounds.agg(
        F.max(num_bounds), F.bool_or(F.size(F.array_distinct("_cuts")) < num_bounds)
    ).first()
    if has_many_duplicates:
        df = df.dropDuplicates([*slice_keys, _POSITION, _TIE])
    return with_range_index(df, bounds, slice_keys, sort_key, max_num_bounds, _PIECE)

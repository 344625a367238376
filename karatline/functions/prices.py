"""Price validation, percent changes and price movement classification."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from karatline.rules import SPIKE_PCT


def is_finite(number: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above positive infinity."""
    return (number > -math.inf) & (number < math.inf)


def is_valid_price(price: Column) -> Column:
    """Return true for a finite, positive price."""
    return (price > 0) & (price < math.inf)


def pct_change(previous: Column | str, current: Column | str) -> Column:
    """Return the percent change from `previous` to `current`, or null if `previous` is zero."""
    previous, current = (
        F.col(col) if isinstance(col, str) else col for col in (previous, current)
    )
    return F.try_divide(current - previous, previous) * 100


def session_pct_change(open_price: Column | str, price: Column | str) -> Column:
    """Return the percent change from the session open, rounded to three decimals for reporting."""
    return F.round(pct_change(open_price, price), 3)


def is_spike(change_pct: Column | str, threshold: float = SPIKE_PCT) -> Column:
    return F.abs(change_pct) > threshold


def trend(change_pct: Column) -> Column:
    """Classify a percent change as UP, DOWN or SIDEWAYS; null if the change is null."""
    return (
        F.when(change_pct > SPIKE_PCT, "UP")
        .when(change_pct < -SPIKE_PCT, "DOWN")
        .when(change_pct.isNotNull(), "SIDEWAYS")
    )


def momentum(
    first_half_change: Column | str, second_half_change: Column | str
) -> Column:
    """Return ACCELERATING if the second change is larger in magnitude, else COOLING; null if either is null."""
    is_accelerating = F.abs(second_half_change) > F.abs(first_half_change)
    return F.when(is_accelerating, "ACCELERATING").when(~is_accelerating, "COOLING")


def trend_icon(change_pct: Column) -> Column:
    return F.when(change_pct > 0, "▲").when(change_pct < 0, "▼").otherwise("▬")


def spike_pattern(spiking_count: Column, compared_count: Column) -> Column:
    """Classify a spike by how many of the compared metals spiked."""
    return (
        F.when(spiking_count == 0, "NONE")
        .when(spiking_count == 1, "ISOLATED")
        .when(spiking_count == compared_count, "COORDINATED")
        .otherwise("PARTIAL")
    )

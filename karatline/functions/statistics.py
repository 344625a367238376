"""Aggregates for correlation, regression slope and approximate quantiles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The sketch's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def _both_non_constant(x: str, y: str) -> Column:
    # Comparing min and max is exact, whereas rounding error can give a constant series nonzero variance.
    return (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant."""
    stddev_product = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(
        _both_non_constant(x, y), F.try_divide(F.covar_pop(x, y), stddev_product)
    )


def slope(x: str, y: str) -> Column:
    """Return the least-squares slope of `y` on `x`, or null if either column is constant."""
    return F.when(
        _both_non_constant(x, y), F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    )


def quantile_estimates(value_col: str) -> list[Column]:
    """Return approximate p50, p95 and p99 columns, computed from a single mergeable sketch."""
    estimates = F.percentile_approx(
        value_col, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(_QUANTILES)]

"""Validation for embedding columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(vector: Column | str, dimensions: int) -> Column:
    """Return true if the vector has exactly `dimensions` elements, all finite."""
    return (
        (F.size(vector) == dimensions)
        # `array_contains` returns null, not false, if there is no match and the array contains nulls.
        & ~F.array_contains(vector, F.lit(math.nan).cast("float"))
        & (F.array_min(vector) > -math.inf)
        & (F.array_max(vector) < math.inf)
    )

"""Recurrences over each metal's bars that cannot be expressed as window functions."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Takes the bucket starts (in microseconds) and close prices of many metals, concatenated by metal,
# and one index array per step: the indices of every metal's second close, then third, and so on.
# The close preceding index i is at i - 1. Returns columns with one value per close.
Recurrence = Callable[[np.ndarray, np.ndarray, list[np.ndarray]], dict[str, np.ndarray]]


def scan_closes(
    closes: DataFrame, recurrence: Recurrence, output_schema: str
) -> DataFrame:
    """Apply a recurrence to each metal's close prices in time order, vectorised across the metals in a batch.

    Each metal's closes are collected into one array, whose length is bounded by the number of time
    buckets. Returns one row per close with `metal` and the columns in the DDL string `output_schema`.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, prices = map(np.asarray, batch["closes"].flatten().flatten())
            metal_indices = np.asarray(batch["closes"].value_parent_indices())
            ranks = np.arange(len(metal_indices)) - np.searchsorted(
                metal_indices, metal_indices
            )
            step_indices = np.split(
                np.argsort(ranks, kind="stable"), np.cumsum(np.bincount(ranks))
            )[1:-1]
            yield pa.record_batch(
                {
                    "metal": batch["metal"].take(metal_indices),
                    **recurrence(starts, prices, step_indices),
                }
            )

    series = F.sort_array(
        F.collect_list(F.struct(F.unix_micros("bar_start"), "close_price"))
    )
    return (
        closes.groupBy("metal")
        .agg(series.alias("closes"))
        .mapInArrow(scan_batches, f"metal string, {output_schema}")
    )

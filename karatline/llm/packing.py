"""Shuffle large numbers of small records by packing each bucket's records into one compressed row.

A corpus yields one suffix per byte and one window per word. Stored as individual rows, their row
overhead and shuffle size would outweigh the cost of processing them.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from karatline.llm.arrays import run_offsets
from karatline.llm.corpus import iter_sorted_groups

PACK_SCHEMA = "route int, size int, content binary"

_BUFFER_BYTES = 24 << 20
_MAX_TASKS = 1 << 18


@dataclass(frozen=True)
class BucketShuffler:
    """Shuffles records into `count` buckets. The `layout` schema must have an int32 `bucket` column.

    Each task writes to at most `fan_out` routes to keep packs large. If there are more buckets,
    records are first sent to an intermediate task for their bucket group, which repacks them.
    """

    layout: pa.Schema
    count: int
    fan_out: int = 1024

    def records(self, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
        return pa.record_batch(
            [columns[name] for name in self.layout.names], self.layout.names
        ).cast(self.layout)

    def by_hash(self, hashes: np.ndarray) -> np.ndarray:
        """Map each 64-bit hash to a bucket using its upper 32 bits."""
        return ((hashes >> 32) * np.uint64(self.count) >> 32).astype(np.int32)

    def pack(self, records: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack a task's records into rows with schema `PACK_SCHEMA`."""
        return self._pack(records, self._group_sizes()[0])

    def process(
        self,
        packed_df: DataFrame,
        func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Shuffle the packs and apply `func` to each task's buckets (one batch each) to produce rows of `schema`."""

        def shuffle_and_map(
            df: DataFrame, map_func: Callable, output_schema: str
        ) -> DataFrame:
            shuffled_df = df.repartitionById(
                min(self.count, _MAX_TASKS), "route"
            ).sortWithinPartitions("route")
            return shuffled_df.mapInArrow(map_func, output_schema)

        def repack(
            group_size: int, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            return self._pack(
                (records for batch in batches for records in self._unpack(batch)),
                group_size,
            )

        def process_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return func(
                pa.concat_batches(list(self._unpack(group)))
                for group in iter_sorted_groups(batches, "route")
            )

        for size in self._group_sizes()[1:]:
            packed_df = shuffle_and_map(packed_df, partial(repack, size), PACK_SCHEMA)
        return shuffle_and_map(packed_df, process_buckets, schema)

    def _group_sizes(self) -> list[int]:
        sizes = [1]
        while sizes[0] * self.fan_out < self.count:
            sizes.insert(0, sizes[0] * self.fan_out)
        return sizes

    def _pack(
        self, records: Iterable[pa.RecordBatch], group_size: int
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in records:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _BUFFER_BYTES:
                yield self._packs_of(buffer, group_size)
                buffer, buffered_bytes = [], 0
        if buffered_bytes:
            yield self._packs_of(buffer, group_size)

    def _packs_of(
        self, batches: list[pa.RecordBatch], group_size: int
    ) -> pa.RecordBatch:
        records = pa.concat_batches(batches)
        codec = pa.Codec("zstd", 1)
        groups = (np.asarray(records["bucket"]) // group_size).astype(
            np.min_scalar_type(self.count // group_size)
        )
        order = np.argsort(groups, kind="stable")
        runs = run_offsets(groups[order])
        sizes, payloads = [], []
        for start, end in zip(runs, runs[1:]):
            serialized = records.take(order[start:end]).serialize()
            sizes.append(serialized.size)
            payloads.append(codec.compress(serialized, asbytes=True))
        routes = (
            groups[order[runs[:-1]]].astype(np.int32) * group_size
            + TaskContext.get().partitionId() % group_size
        )
        return pa.record_batch(
            {
                "route": routes,
                "size": pa.array(sizes, pa.int32()),
                "content": pa.array(payloads, pa.binary()),
            }
        )

    def _unpack(self, packs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for size, payload in zip(packs["size"].to_pylist(), packs["content"]):
            yield pa.ipc.read_record_batch(
                codec.decompress(payload.as_buffer(), size), self.layout
            )

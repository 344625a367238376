"""Helpers for starting streaming queries and awaiting their termination."""

import logging
import signal
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from threading import Event

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from karatline.sources import files

logger = logging.getLogger(__name__)

_MAX_WRITE_ATTEMPTS = 3
_RETRY_PAUSE = timedelta(seconds=2)


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings for a streaming query.

    `batch_size` limits a batch: in files for a folder, in messages for Kafka. With an
    `interval` the query runs until it is stopped; without one it processes all available input,
    including the last partial batch, and terminates.
    """

    batch_size: int | None = None
    interval: timedelta | None = None


DRAIN_TRIGGER = Pace()


def start(writer: DataStreamWriter, checkpoint: str, trigger: Pace) -> StreamingQuery:
    """Start a query, or resume it from `checkpoint`."""
    if trigger.interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{trigger.interval.total_seconds()} seconds"
        )
    return writer.option("checkpointLocation", checkpoint).start()


def await_queries(
    queries: Sequence[StreamingQuery], shutdown: Event | None = None
) -> None:
    """Wait for all queries to terminate, or stop them on `shutdown`. If one fails, stop the others and raise."""
    try:
        running = list(queries)
        while running and not (shutdown and shutdown.is_set()):
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _trap_shutdown_signals() -> Iterator[Event]:
    """Yield an event that is set on SIGINT or SIGTERM, which would otherwise interrupt the call into Spark."""
    shutdown = Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: shutdown.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield shutdown
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def run_to_completion(
    start_queries: Callable[[Pace], Sequence[StreamingQuery]], trigger: Pace
) -> None:
    """Drain the input. If the trigger has an interval, first run until a shutdown signal arrives."""
    if trigger.interval is not None:
        with _trap_shutdown_signals() as shutdown:
            await_queries(start_queries(trigger), shutdown)
        logger.info("Writing the remaining input before shutting down.")
    await_queries(start_queries(Pace(trigger.batch_size)))


def write_batch(rows: DataFrame, log: str, batch_id: int) -> None:
    """Write a batch to its own partition under `log`. A replayed batch overwrites its previous attempt."""
    rows.hint("rebalance").write.parquet(f"{log}/batch_id={batch_id}", mode="overwrite")


def start_batch_writer(
    rows: DataFrame,
    write: Callable[[DataFrame, bool], None],
    checkpoint: str,
    trigger: Pace,
) -> list[StreamingQuery]:
    """Start a query that calls `write(batch, is_replay)` for each batch, retrying on failure.

    `is_replay` is true whenever part of the batch may already be written: on a retry, and when
    Spark replays a batch that the previous run did not finish. Only then does `write` need to check
    for existing rows.
    """
    marker_path = f"{checkpoint}/begun_batch.json"

    def write_with_retries(batch: DataFrame, batch_id: int) -> None:
        is_new = (
            files.read_metadata_file(batch.sparkSession, marker_path) == batch_id - 1
        )
        files.write_note(batch.sparkSession, marker_path, batch_id)
        for attempt in range(1, _MAX_WRITE_ATTEMPTS + 1):
            try:
                return write(batch, attempt > 1 or not is_new)
            except (Py4JJavaError, OSError):
                if attempt == _MAX_WRITE_ATTEMPTS:
                    raise
                logger.warning(
                    "Writing batch %d failed; retrying.", batch_id, exc_info=True
                )
                time.sleep(_RETRY_PAUSE.total_seconds() * attempt)

    return [
        start(rows.writeStream.foreachBatch(write_with_retries), checkpoint, trigger)
    ]

"""Spark session setup and shared scratch storage."""

import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from karatline.sources.files import ScratchDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Unlike Snappy, the Parquet default, zstd also compresses unique values such as IDs and vectors.
DENSE_COMPRESSION = "zstd"

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the legacy INT96 type, TIMESTAMP_MICROS has the column statistics needed for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.ui.enabled": "false",
    # Share one class loader so that streaming queries reuse previously compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_INTERMEDIATE_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar(
    "short_lived_intermediates", default=None
)


def build_session(
    app_name: str = "karatline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session with the recommended settings. Jobs also work with any other session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="karatline-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Name a new folder, reachable from every executor, under `spark.checkpoint.dir`."""
    return f"{_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to shared storage as Parquet and read them back, so they are computed only once.

    The result is unaffected by executor loss or later changes to its inputs. Spark also gets
    accurate size statistics, so it broadcasts the result in joins only if it is small. The files are
    deleted when the enclosing `short_lived_intermediates` block exits, or otherwise on application exit.
    """
    spark = rows.sparkSession
    scratch_dir = ScratchDirectory(spark, f"{_shared_folder(spark)}/intermediates")
    rows.write.parquet(scratch_dir.path, compression=compression)
    if (cleanup_stack := _INTERMEDIATE_CLEANUP_STACK.get()) is None:
        scratch_dir.remove_on_exit()
    else:
        cleanup_stack.callback(scratch_dir.remove)
    return spark.read.schema(rows.schema).parquet(scratch_dir.path)


@contextmanager
def short_lived_intermediates() -> Iterator[None]:
    """Delete this block's `materialize` output on exit, so long-running streams do not accumulate files."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(
            _INTERMEDIATE_CLEANUP_STACK.reset,
            _INTERMEDIATE_CLEANUP_STACK.set(cleanup_stack),
        )
        yield


def run_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Collection[T]
) -> list[R]:
    """Run a Spark action on a few items, one thread each, so that small jobs do not queue behind each other."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

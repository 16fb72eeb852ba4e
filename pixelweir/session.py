"""Configure a Spark session for image tables."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from importlib import resources

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from pixelweir import storage

# Spark's defaults assume rows of a few hundred bytes. An image row is 12 KB in memory, compresses
# well on disk and takes milliseconds to score, so reduce batch sizes and the minimum split size.
WIDE_ROW_SETTINGS = {
    "spark.sql.files.openCostInBytes": str(64 * 1024),
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.inMemoryColumnarStorage.batchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024),
}

# Streaming state can exceed an executor's heap, so use the disk-backed RocksDB store on a cluster.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_supplied_contexts = weakref.WeakSet()


def get_session() -> SparkSession:
    """Get or create a Spark session and configure it."""
    return configure(SparkSession.builder.appName(__package__).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Distribute this package to the executors and apply defaults for any unset settings."""
    context = spark.sparkContext
    defaults = dict(WIDE_ROW_SETTINGS)
    if storage.is_local(spark):
        defaults[SHUFFLE_PARTITIONS] = str(context.defaultParallelism)
    else:
        defaults |= CLUSTER_SETTINGS
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(storage.get_shared_folder(spark))
    if context not in _supplied_contexts:
        archive_path = f"{storage.new_shared_path(spark, 'package')}.zip"
        storage.write_bytes(spark, archive_path, _build_package_archive())
        context.addPyFile(archive_path)
        _supplied_contexts.add(context)
    return spark


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of task slots. With dynamic allocation, set ``spark.default.parallelism``."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle of unknown size: one per core, or more if configured."""
    return max(
        get_parallelism(spark), int(spark.conf.get(SHUFFLE_PARTITIONS, None) or 0)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so that small jobs do not leave the cluster idle.

    Each action inherits the caller's job group and staging scope. Results are in input order.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def in_background(
    spark: SparkSession,
) -> Iterator[Callable[[Callable[[], object]], None]]:
    """Yield a function that waits for the previous action, then submits a new one asynchronously.

    Actions run in order, and a failure is raised on the next submission. Exiting the context
    waits for the last action.
    """
    futures = []

    def wait_for_pending() -> None:
        while futures:
            futures.pop().result()

    def submit(action: Callable[[], object]) -> None:
        wait_for_pending()
        futures.append(
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
        )

    with ThreadPoolExecutor(1) as pool:
        yield submit
        wait_for_pending()


def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [(__package__, resources.files(__package__))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()

"""Partitioning and join strategies that are robust to data skew."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, shiftright, xxhash64

from pixelweir import storage
from pixelweir.functions import integer_divide
from pixelweir.session import (
    SHUFFLE_PARTITIONS,
    get_parallelism,
    get_shuffle_partitions,
)

# Assumes narrow rows of a few keys and numbers, which keeps a broadcast to tens of megabytes.
MAX_BROADCAST_ROWS = 250_000

# About 150 MB of packed images, or a few minutes of scoring with the full network.
IMAGES_PER_TASK = 50_000

# Target partition size for a shuffle of known size: about 30 MB of packed images to sort.
IMAGES_PER_SHUFFLE_TASK = 10_000

# Above this many output files per task, repartition before writing to avoid small files.
_MAX_FILES_PER_TASK = 8

_ROWS_PER_BATCH = 1024


def balanced_partition_count(spark: SparkSession, at_least: float) -> int:
    """Round ``at_least`` up to a positive multiple of the core count, to load cores equally."""
    return get_parallelism(spark) * max(1, math.ceil(at_least / get_parallelism(spark)))


def repartition_evenly(rows: DataFrame, at_least: float = 1) -> DataFrame:
    """Repartition evenly across the cluster, before work that costs far more than a shuffle.

    Raise ``at_least`` to get more partitions, so less work is recomputed if an executor is lost.
    """
    return rows.repartition(balanced_partition_count(rows.sparkSession, at_least))


def repartition_by_key(rows: DataFrame, keys: Sequence[str], at_most: int) -> DataFrame:
    """Hash-partition up to ``at_most`` images by ``keys``, sizing partitions by row count.

    Spark sizes tasks by bytes, and images compress so well that such a task can run for hours.
    A subsequent join on ``keys``, or an identical call after that join, needs no further shuffle.
    """
    spark = rows.sparkSession
    n_partitions = max(
        int(spark.conf.get(SHUFFLE_PARTITIONS)), at_most / IMAGES_PER_SHUFFLE_TASK
    )
    return rows.repartition(balanced_partition_count(spark, n_partitions), *keys)


def repartition_round_robin(
    rows: DataFrame, group: Sequence[str], number: str, n_images: int = 0
) -> DataFrame:
    """Co-locate rows by ``group`` and ``number``, assigning consecutive numbers round-robin.

    Adds the partition ID as ``_task``. A window partitioned by it needs no further shuffle. If
    ``n_images`` is given, larger inputs get more partitions instead of larger ones.
    """
    n_partitions = max(
        get_shuffle_partitions(rows.sparkSession),
        math.ceil(n_images / IMAGES_PER_SHUFFLE_TASK),
    )
    offset = pmod(F.hash(*group, integer_divide(number, n_partitions)), n_partitions)
    partition_id = pmod(offset + col(number) % n_partitions, n_partitions).cast("int")
    return rows.withColumn("_task", partition_id).repartitionById(n_partitions, "_task")


def max_scan_partitions(scan_df: DataFrame) -> int:
    """Return an upper bound on the partition count of ``repartition_small_scan(scan_df)``."""
    return max(scan_df.rdd.getNumPartitions(), get_parallelism(scan_df.sparkSession))


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a file scan only if it has few input splits.

    A small number of splits may be skewed or leave cores idle. With many splits the load evens
    out across tasks, so large inputs are not shuffled.
    """
    return (
        scan_df
        if max_scan_partitions(scan_df) > 2 * get_parallelism(scan_df.sparkSession)
        else repartition_evenly(scan_df)
    )


def join_narrow_table(
    wide_df: DataFrame,
    narrow_df: DataFrame,
    keys: Sequence[str],
    at_most: int | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join an image table to a narrow table that has one row per key.

    Unless ``at_most`` bounds its row count, the narrow side is checkpointed and counted. If it is
    small it is broadcast to avoid shuffling the images; otherwise a sort-merge join is used. The
    images are never broadcast, which Spark might otherwise choose because they compress so well.
    """
    if at_most is None:
        narrow_df = narrow_df.checkpoint()
        at_most = narrow_df.count()
    strategy = "broadcast" if at_most <= MAX_BROADCAST_ROWS else "merge"
    return wide_df.join(narrow_df.hint(strategy), list(keys), how)


def with_group_sums(
    rows: DataFrame, group: Sequence[str], row_key: str, sums: Mapping[str, Column]
) -> DataFrame:
    """Add group sums to each row, like a window sum but without moving a group to one partition.

    Rows are salted by ``row_key``. The window only processes one partial sum per group and salt,
    and the totals are joined back to the rows on group and salt.
    """
    salt_bits = get_shuffle_partitions(rows.sparkSession).bit_length()
    salted_df = rows.withColumn("_salt", shiftright(xxhash64(row_key), 64 - salt_bits))
    partial_sums_df = salted_df.groupBy(*group, "_salt").agg(
        *(F.sum(v).alias(k) for k, v in sums.items())
    )
    totals_df = partial_sums_df.withColumns(
        {k: F.sum(k).over(Window.partitionBy(*group)) for k in sums}
    )
    return salted_df.join(totals_df, [*group, "_salt"]).drop("_salt")


@contextmanager
def feed(
    rows: DataFrame, n_rows: int, parts: int, lanes: int, ordered: bool = True
) -> Iterator[Callable[[int], DataFrame]]:
    """Materialize rows so that each of their ``parts`` can be read without scanning the others.

    Yields a function that returns the rows of a given ``part`` in at most ``lanes`` partitions. If
    ``ordered``, each partition is one ``lane``, sorted by ``place``. A small feed is shuffled once
    and cached. A large one is staged once in shared storage and read back without a shuffle.
    """
    if n_rows <= lanes * IMAGES_PER_TASK:
        partitioned_df = rows.repartitionById(lanes, col("lane").cast("int"))
        cached_df = partitioned_df.sortWithinPartitions("part", "place").persist()
        try:
            yield lambda part: cached_df.filter(col("part") == part)
        finally:
            cached_df.unpersist()
        return

    with storage.staging_scope():
        if ordered:
            yield _materialize_lanes(rows, lanes)
            return
        if parts > _MAX_FILES_PER_TASK:
            files_per_part = math.ceil(n_rows / parts / IMAGES_PER_TASK)
            rows = rows.repartition(
                "part", pmod(xxhash64("lane", "place"), files_per_part)
            )
        staged_df = storage.stage(rows, ["part"])
        yield lambda part: staged_df.filter(col("part") == part).coalesce(lanes)


def _materialize_lanes(rows: DataFrame, lanes: int) -> Callable[[int], DataFrame]:
    """Write one sorted file per part and lane, and return a function that reads a part.

    Spark's file scan would split and combine files by size, so each task reads its lane directly.
    """
    spark = rows.sparkSession
    staging_path = storage.new_staging_path(rows.sparkSession)
    sorted_df = repartition_round_robin(rows, ["part"], "lane").sortWithinPartitions(
        "part", "lane", "place"
    )
    sorted_df.drop("_task").write.partitionBy("part", "lane").parquet(staging_path)
    schema = rows.drop("part", "lane").schema.toNullable()

    def read_lane(
        part: int, id_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        (lane,) = (lane for batch in id_batches for lane in batch["id"].to_pylist())
        filesystem, path = storage.resolve_filesystem(
            f"{staging_path}/part={part}/lane={lane}"
        )
        file_infos = filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        )
        for file_path in sorted(
            info.path for info in file_infos if info.extension == "parquet"
        ):
            with pq.ParquetFile(file_path, filesystem=filesystem) as file:
                yield from file.iter_batches(_ROWS_PER_BATCH, use_threads=False)

    return lambda part: spark.range(0, lanes, 1, lanes).mapInArrow(
        partial(read_lane, part), schema
    )

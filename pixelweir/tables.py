"""Atomic table writes, so an interrupted job never leaves partial output.

Data is written to a hidden staging path and then renamed, so a directory at its final path is
always complete. Output from earlier runs is never deleted.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixelweir import storage
from pixelweir.domain import OK

COMPLETE_MARKER = "_SUCCESS"


def is_complete(spark: SparkSession, path: str) -> bool:
    return storage.exists(spark, f"{path}/{COMPLETE_MARKER}")


def mark_complete(spark: SparkSession, path: str) -> None:
    if not is_complete(spark, path):
        storage.write_bytes(spark, f"{path}/{COMPLETE_MARKER}", b"")


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow. Unlike a list, this needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table with the given schema, returning columns in schema order."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df = spark.read.schema(struct_type).parquet(path).select(*struct_type.names)
    # Empty partition values are read back as null. A split is never null, so restore the "".
    return df.fillna({"split": ""}) if "split" in struct_type.names else df


def publish(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    **options: object,
) -> None:
    """Write a table atomically, moving any previous version to a ``_replaced-*`` sibling."""
    _require_replaceable(df.sparkSession, path)
    staging_path = storage.hidden_sibling_path(path, "unfinished")
    df.write.format(file_format).partitionBy(*partition_by).save(
        staging_path, **options
    )
    _swap_into_place(df.sparkSession, staging_path, path)


def publish_by_condition(
    df: DataFrame, condition: Column, true_path: str, false_path: str
) -> None:
    """``publish`` the rows matching a condition and the rest as two tables, in a single pass."""
    spark = df.sparkSession
    paths = {"true": true_path, "false": false_path}
    for path in paths.values():
        _require_replaceable(spark, path)
    with storage.work_folder(spark, beside=true_path) as staging_path:
        flagged_df = df.withColumn("met", condition.eqNullSafe(True))
        flagged_df.write.partitionBy("met").parquet(staging_path)
        for partition_value, path in paths.items():
            _swap_into_place(spark, f"{staging_path}/met={partition_value}", path)


def _require_replaceable(spark: SparkSession, path: str) -> None:
    if storage.exists(spark, path) and not is_complete(spark, path):
        raise FileExistsError(f"{path} exists and is not a table that can be replaced")


def _swap_into_place(spark: SparkSession, staging_path: str, path: str) -> None:
    mark_complete(spark, staging_path)
    if storage.exists(spark, path):
        storage.move(spark, path, storage.hidden_sibling_path(path, "replaced"))
    storage.move(spark, staging_path, path)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish a Parquet table and read it back from storage."""
    publish(df, path, partition_by)
    return read_table(df.sparkSession, path, df.schema)


def append_idempotent(
    df: DataFrame, path: str, part: int, partition_by: Sequence[str] = ()
) -> None:
    """Append a numbered partition to a table, unless a previous attempt already wrote it."""
    partition_path = f"{path}/part={part}"
    if not storage.exists(df.sparkSession, partition_path):
        publish(df, partition_path, partition_by)


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an append-only table, returning an empty DataFrame if it does not exist yet."""
    if storage.exists(spark, path):
        return read_table(spark, path, schema)
    return create_small_table(spark, [], schema)


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[int]:
    """Return the integer values of a table's ``<column>=<value>`` partitions in ascending order."""
    partition_paths = storage.glob_paths(spark, f"{path}/{column}=*")
    return sorted(
        int(partition_path.rpartition("=")[2]) for partition_path in partition_paths
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows whose ``status`` is ok, dropping that column."""
    return validated_df.where(col("status") == OK).drop("status")


def select_rejected(validated_df: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns and ``status`` for rows whose ``status`` is not ok."""
    return validated_df.where(col("status") != OK).select(*columns, "status")


def quarantine(validated_df: DataFrame, path: str, *columns: str) -> DataFrame:
    """Write the rejected rows with their status to a table and return the accepted rows."""
    publish(select_rejected(validated_df, *columns), path)
    return accepted(validated_df)


@dataclass(frozen=True)
class MergeTable:
    """A merge-on-read table that keeps the latest row per key, ordered by the ``newest`` columns.

    This makes upserts idempotent and order-independent. A merge therefore only appends its own
    deduplicated batch as a ``merges=<n>-<n>`` partition, and readers deduplicate across partitions.
    When ``fan_in`` partitions cover the same number of merges they are compacted into one, which
    keeps both the partition count and write amplification logarithmic in the number of merges.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    newest: Sequence[str]
    fan_in: int = 16

    def read(self) -> DataFrame:
        return self._read(self._current())

    def merge(self, batch_df: DataFrame) -> None:
        storage.claim(
            self.spark,
            self.path,
            {"keys": list(self.keys), "newest": list(self.newest)},
        )
        merge_id = max((span.stop for span in self._current()), default=1)
        latest_df = self._winners(batch_df.to(StructType.fromDDL(self.schema)))
        publish(latest_df, self._folder(range(merge_id, merge_id + 1)))
        while True:
            recent_spans = self._current()[-self.fan_in :]
            if len(recent_spans) < max(self.fan_in, 2) or len(recent_spans[0]) > len(
                recent_spans[-1]
            ):
                return
            self._compact(recent_spans)

    def compact(self) -> None:
        """Compact the table into a single partition, which can be read without a shuffle."""
        if len(spans := self._current()) > 1:
            self._compact(spans)

    def superseded(self) -> list[str]:
        """Return the partition paths that new readers no longer need, for retention cleanup."""
        active_spans = self._current()
        return [
            self._folder(span) for span in self._stored() if span not in active_spans
        ]

    def _folder(self, span: range) -> str:
        return f"{self.path}/merges={span[0]}-{span[-1]}"

    def _stored(self) -> list[range]:
        """Return each partition's merge ID range, with ranges sorted before those they contain."""
        partition_paths = storage.glob_paths(self.spark, f"{self.path}/merges=*")
        bounds = (
            map(int, path.rpartition("=")[2].split("-")) for path in partition_paths
        )
        spans = (range(first, last + 1) for first, last in bounds)
        return sorted(spans, key=lambda span: (span.start, -span.stop))

    def _current(self) -> list[range]:
        active_spans = []
        for span in self._stored():
            if not active_spans or span.start >= active_spans[-1].stop:
                active_spans.append(span)
        return active_spans

    def _compact(self, spans: Sequence[range]) -> None:
        publish(self._read(spans), self._folder(range(spans[0].start, spans[-1].stop)))

    def _read(self, spans: Sequence[range]) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(*map(self._folder, spans))
        return self._winners(df) if len(spans) > 1 else df

    def _winners(self, df: DataFrame) -> DataFrame:
        value_cols = [
            name for name in df.columns if name not in (*self.keys, *self.newest)
        ]
        latest_df = df.groupBy(*self.keys).agg(
            F.max(struct(*self.newest, *value_cols)).alias("winner")
        )
        return latest_df.select(*self.keys, "winner.*").select(*df.columns)

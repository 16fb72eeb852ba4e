"""Pair image and label lines that arrive separately, in any order and with any delay."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, shiftright, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pixelweir import tables
from pixelweir.domain import CSV_LABEL_FOLDERS, IMAGES_FOLDER, OK
from pixelweir.functions.labels import to_class_index
from pixelweir.operators.pairing import SHARD_KEY
from pixelweir.operators.partitioning import join_narrow_table, with_group_sums
from pixelweir.sources import csv_files
from pixelweir.streaming import checkpointed_writer

LINE_KEY = [*SHARD_KEY, "line_no"]

# State is keyed by blocks of 2**8 line numbers, which splits a large shard into many small groups.
_BLOCK_BITS = 8

_PENDING = "waiting"
_EVENTS_SCHEMA = (
    "split string, shard_id long, line_no long, folder string, image binary, "
    "target array<tinyint>, status string"
)

# A block's pending lines are stored as one Arrow batch to avoid row-by-row serialization.
_STATE_SCHEMA = "waiting binary"
_LINES_SCHEMA = pa.schema(
    {
        "line_no": "int64",
        "folder": "string",
        "image": "binary",
        "target": pa.list_(pa.int8()),
    }
)


def _match_lines(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator:
    frames = [frame[_LINES_SCHEMA.names].assign(is_new=True) for frame in arrivals]
    if state.exists:
        buffered = pa.ipc.read_record_batch(pa.py_buffer(state.get[0]), _LINES_SCHEMA)
        frames.insert(0, buffered.to_pandas().assign(is_new=False))
    lines = pd.concat(frames, ignore_index=True).drop_duplicates(["line_no", "folder"])

    is_image = lines.folder == IMAGES_FOLDER
    labels = lines.loc[~is_image, ["line_no", "target"]]
    pairs = lines.loc[is_image, ["line_no", "image"]].merge(labels).assign(folder=None)
    error_masks = [pairs.image.isna(), pairs.target.isna()]
    pairs["status"] = np.select(error_masks, ["bad_image", "bad_label"], OK)

    pending = lines[~lines.line_no.isin(pairs.line_no)]
    if len(pending):
        state_batch = pa.RecordBatch.from_pandas(
            pending, _LINES_SCHEMA, preserve_index=False
        )
        state.update((state_batch.serialize().to_pybytes(),))
    else:
        state.remove()
    new_pending = pending[pending.is_new].assign(
        image=None, target=None, status=_PENDING
    )
    for events in (pairs, new_pending.drop(columns="is_new")):
        if len(events):
            yield events.assign(split=key[0], shard_id=key[1])


def pair_lines(
    lines: DataFrame, output: str, label_kind: str = "fine"
) -> DataStreamWriter:
    """Write each pair to ``<output>/lines`` as soon as both of its lines have arrived.

    A stream-stream join without a watermark would keep every line in state indefinitely. This
    keeps a line only until it is matched, and relies on exactly-once delivery.
    """
    selected_lines = lines.where(
        col("folder").isin(IMAGES_FOLDER, CSV_LABEL_FOLDERS[label_kind])
    )
    events = (
        csv_files.parse_vectors(selected_lines)
        .withColumn("block", shiftright("line_no", _BLOCK_BITS))
        .groupBy(*SHARD_KEY, "block")
        .applyInPandasWithState(
            _match_lines,
            _EVENTS_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return (
        checkpointed_writer(events, output)
        .format("parquet")
        .option("path", f"{output}/lines")
    )


def _read_events(spark: SparkSession, output: str) -> DataFrame:
    return tables.read_appended(spark, f"{output}/lines", _EVENTS_SCHEMA)


def read_unpaired_lines(spark: SparkSession, output: str) -> DataFrame:
    """Return the lines that are still unmatched."""
    events = _read_events(spark, output)
    is_pending = col("status") == _PENDING
    pending_events = events.where(is_pending).select(*LINE_KEY, "folder")
    return pending_events.join(events.where(~is_pending), LINE_KEY, "left_anti")


def read_paired_examples(spark: SparkSession, output: str) -> DataFrame:
    """Return the valid pairs so far, ``trusted`` if their shard's image and label counts match."""
    events = _read_events(spark, output)
    sign = when(F.max("folder") == IMAGES_FOLDER, 1).otherwise(-1)
    lines = events.groupBy(*LINE_KEY).agg(
        when(bool_and(col("status") == _PENDING), sign).otherwise(0).alias("unpaired")
    )
    with_surplus = with_group_sums(
        lines, SHARD_KEY, "line_no", {"surplus": col("unpaired")}
    )
    trusted_flags = with_surplus.select(
        *LINE_KEY, (col("surplus") == 0).alias("trusted")
    )
    pairs = (
        tables.accepted(events)
        .drop("folder")
        .withColumn("label", to_class_index("target"))
    )
    return join_narrow_table(pairs, trusted_flags, LINE_KEY)

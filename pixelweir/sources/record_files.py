"""Record files: serialized examples in checksummed TFRecord frames."""

import io
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    format_string,
    isnotnull,
    isnull,
    raise_error,
    when,
)

from pixelweir import storage
from pixelweir.codecs import framing, messages
from pixelweir.codecs.vectors import as_matrix, pack_valid_images
from pixelweir.domain import OK, get_class_count
from pixelweir.functions import ColumnOrName
from pixelweir.functions.labels import to_target_vector, to_class_index
from pixelweir.operators.decoding import Columns, flat_map_column
from pixelweir.operators.pairing import Labelled
from pixelweir.operators.partitioning import repartition_small_scan
from pixelweir.sources import shard_files
from pixelweir.sources.shard_files import FileKind, Location
from pixelweir.tables import accepted, select_rejected

RECORD_KEY = ["file_id", "place"]
FRAME_BYTES = framing.FRAME_OVERHEAD_BYTES

_FRAMES = "place long, payload binary, ending string"
_EMPTY_VALUES = np.empty(0, np.int64)
_DECODE_BATCH_SIZE = 256


def serialize(image: ColumnOrName, target: ColumnOrName) -> Column:
    """Serialize a valid image and its label vector as the features ``image`` and ``label``."""

    def encode(images: pa.Array, targets: pa.Array) -> pa.Array:
        payloads = [
            messages.encode(
                {"image": pixels.tobytes(), "label": bytes(label.values.to_numpy())}
            )
            for pixels, label in zip(as_matrix(images).astype(np.uint8), targets)
        ]
        return pa.array(payloads, pa.binary())

    return arrow_udf(encode, "binary")(image, target)


def frame_payload(payload: ColumnOrName) -> Column:
    """Wrap a payload in a TFRecord frame with its length and both checksums."""

    def frame(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [framing.frame(payload) for payload in payloads.to_pylist()], pa.binary()
        )

    return arrow_udf(frame, "binary")(payload)


def file_kinds(target: Column) -> list[FileKind]:
    return [FileKind("", frame_payload(serialize("image", target)))]


def _iter_frames(stream: BinaryIO, size: int) -> Iterator[Columns]:
    position = 0
    end_status = OK
    records = framing.read_records(stream, size)
    while batch := list(islice(records, _DECODE_BATCH_SIZE)):
        end_status = batch[-1][0]
        payloads = [payload for status, payload in batch if status == OK]
        yield {
            "place": np.arange(position, position + len(payloads)),
            "payload": payloads,
        }
        position += len(payloads)
    yield {"place": [position], "ending": [end_status]}


def _iter_frames_from_bytes(content: bytes | None) -> Iterator[Columns]:
    if content is None:
        yield {"place": [0], "ending": ["missing"]}
    else:
        yield from _iter_frames(io.BytesIO(content), len(content))


def split_frames(files: DataFrame) -> DataFrame:
    """Split each file's ``content`` into records, verifying both checksums.

    Returns each record's ``place`` and ``payload``, followed by an end-of-file row whose
    ``ending`` is ok or the file's first error. Only this step is sequential. If one large file
    could become a straggler, the records are then repartitioned for decoding.
    """
    return repartition_small_scan(
        flat_map_column(files, "content", _iter_frames_from_bytes, _FRAMES)
    )


def read_frames(spark: SparkSession, root: Location) -> DataFrame:
    """Like ``split_frames``, but stream files of any size from ``<root>/<split>/``."""
    files = shard_files.list_files(spark, root)
    return shard_files.read_binary(spark, files, _iter_frames, _FRAMES).drop("folder")


def _try_decode_message(payload: bytes | None) -> dict[str, np.ndarray] | None:
    try:
        return None if payload is None else messages.decode(payload)
    except messages.MalformedMessage:
        return None


def _decode(payloads: pa.Array) -> pa.Array:
    """Parse each message individually, then validate and pack the whole batch at once."""
    decoded = [_try_decode_message(payload) for payload in payloads.to_pylist()]
    null_mask = np.array([features is None for features in decoded])
    images, labels = (
        [(d or {}).get(k, _EMPTY_VALUES) for d in decoded] for k in ("image", "label")
    )
    image_widths, label_widths = (
        np.fromiter(map(len, v), np.int32) for v in (images, labels)
    )
    label_values = np.concatenate([_EMPTY_VALUES, *labels])
    columns = {
        "payload_bytes": pc.binary_length(payloads),
        "image_width": pa.array(image_widths, mask=null_mask),
        "label_width": pa.array(label_widths, mask=null_mask),
        "image": pack_valid_images(images),
        "target": pa.ListArray.from_arrays(np.cumsum([0, *label_widths]), label_values),
    }
    return pa.record_batch(columns).to_struct_array()


def deserialize(frames: DataFrame, label_kind: str = "fine") -> DataFrame:
    """Add each record's sizes, ``status`` and, if valid, ``image``, ``target`` and ``label``.

    End-of-file rows pass through with their ``ending`` as the status.
    """
    schema = "payload_bytes int, image_width int, label_width int, image binary, target array<long>"
    status = (
        when(isnotnull("ending"), col("ending"))
        .when(isnull("image_width"), "malformed")
        .when(isnull("image"), "bad_image")
        .when(isnull("target"), "bad_label")
        .otherwise(OK)
    )
    # Mark the UDF nondeterministic so filter pushdown does not decode each payload twice.
    decoded = arrow_udf(_decode, schema).asNondeterministic()("payload")
    return (
        frames.withColumn("_decoded", decoded)
        .select(*frames.drop("payload").columns, "_decoded.*")
        .withColumn("target", to_target_vector("target", get_class_count(label_kind)))
        .withColumn("status", status)
        .withColumns(
            {k: when(col("status") == OK, col(k)) for k in ("image", "target")}
        )
        .withColumn("label", to_class_index("target"))
    )


def validate_records(frames: DataFrame, label_kind: str = "fine") -> DataFrame:
    """Return the deserialized records, plus one row for the remainder of each corrupt file."""
    return deserialize(frames.filter(~col("ending").eqNullSafe(OK)), label_kind)


def sound_records(frames: DataFrame, label_kind: str = "fine") -> Labelled:
    """Split records into valid examples and rejected rows."""
    validated = storage.stage(validate_records(frames, label_kind))
    keys = [
        name for name in (*RECORD_KEY, "split", "shard_id") if name in frames.columns
    ]
    examples = accepted(validated).select(*keys, "image", "target", "label")
    return Labelled(examples, select_rejected(validated, *keys), validated.count)


def read_records_strict(
    spark: SparkSession, root: str, label_kind: str = "fine"
) -> DataFrame:
    """Read a folder's records, failing the job on the first invalid record or corrupt file."""
    error = raise_error(
        format_string("%s at record %d of %s", "status", "place", "path")
    )
    records = validate_records(read_frames(spark, root), label_kind)
    return records.filter(when(col("status") == OK, True).otherwise(error))

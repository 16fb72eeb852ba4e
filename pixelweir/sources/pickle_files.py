"""Pickle exports: blocks of vectors, with images and labels in separate files.

Spark writes these files and Hadoop's SequenceFile reader reads them, handling input splits and
compression. ``SparkContext.pickleFile`` would execute any callable a block references and lose
track of the source file, so blocks are read as raw bytes instead.
"""

import logging
import re
from collections.abc import Iterator, Sequence

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from pixelweir import storage
from pixelweir.codecs import pickles
from pixelweir.codecs.vectors import (
    to_arrow_array,
    filter_by_width,
    pack_valid_images,
    scatter_with_nulls,
)
from pixelweir.domain import IMAGES_FOLDER, OK, PICKLE_LABEL_FOLDER, get_class_count
from pixelweir.functions.labels import to_target_vector
from pixelweir.operators.decoding import Columns, flat_map_column
from pixelweir.operators.pairing import Labelled, join_by_position
from pixelweir.operators.partitioning import join_narrow_table
from pixelweir.operators.ranking import with_running_totals
from pixelweir.sources import shard_files
from pixelweir.sources.shard_files import Location, SavedKind, ShardFile
from pixelweir.tables import create_small_table

FILE_KEY = ["split", "shard_id", "folder"]
BLOCK_KEY = [*FILE_KEY, "block_no"]

_BLOCKS = "split string, shard_id long, folder string, block_no long, payload binary"
_VECTORS_PER_BLOCK = 100

_log = logging.getLogger(__name__)


def _save_images(images: RDD, path: str) -> None:
    vectors = images.map(
        lambda image: pickles.PortableArray(np.frombuffer(image, np.uint8))
    )
    vectors.saveAsPickleFile(path, _VECTORS_PER_BLOCK)


def _save_labels(targets: RDD, path: str) -> None:
    vectors = targets.map(
        lambda target: pickles.PortableArray(np.array(target, np.float64))
    )
    vectors.saveAsPickleFile(path, _VECTORS_PER_BLOCK)


def file_kinds(target: Column) -> list[SavedKind]:
    """Return output specs for image and label files readable by ``SparkContext.pickleFile``."""
    return [
        SavedKind(IMAGES_FOLDER, col("image"), _save_images),
        SavedKind(PICKLE_LABEL_FOLDER, target, _save_labels),
    ]


def read_blocks(spark: SparkSession, root: Location) -> DataFrame:
    """Read an export's raw pickle blocks. A corrupt file yields one block with a null payload.

    Files are split according to ``spark.sql.files.maxPartitionBytes``. ``block_no`` is increasing
    but not consecutive.
    """
    files = shard_files.list_files(spark, root)
    if len({(f.split, f.folder, f.shard) for f in files if f.shard is not None}) < len(
        files
    ):
        raise ValueError(f"every file in a folder of {root} needs its own shard number")
    return (
        _read_blocks_skipping_corrupt(spark, files)
        if files
        else create_small_table(spark, [], _BLOCKS)
    )


def _read_blocks_skipping_corrupt(
    spark: SparkSession, files: Sequence[ShardFile]
) -> DataFrame:
    """Read blocks, bisecting to isolate corrupt files because Hadoop fails the job on them."""
    try:
        return storage.stage(_scan_blocks(spark, files))
    except Py4JJavaError as error:
        if "org.apache.hadoop.io.SequenceFile" not in str(error):
            raise
    if middle := len(files) // 2:
        first, second = (
            _read_blocks_skipping_corrupt(spark, half)
            for half in (files[:middle], files[middle:])
        )
        return first.union(second)
    (file,) = files
    _log.warning("%s is not a whole pickle file", file.uri)
    return create_small_table(
        spark, [(file.split, file.shard, file.folder, 0, None)], _BLOCKS
    )


def _scan_blocks(spark: SparkSession, files: Sequence[ShardFile]) -> DataFrame:
    # Hadoop takes a comma-separated list of glob patterns, so escape glob characters and commas.
    patterns = (re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.uri) for file in files)
    input_paths = ",".join(
        re.sub(r"[\\,]", r"\\\g<0>", pattern) for pattern in patterns
    )
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    rdd = spark.sparkContext.newAPIHadoopRDD(
        "org.apache.hadoop.mapreduce.lib.input.SequenceFileInputFormat",
        "org.apache.hadoop.io.NullWritable",
        "org.apache.hadoop.io.BytesWritable",
        conf={
            "mapreduce.input.fileinputformat.inputdir": input_paths,
            "mapreduce.input.fileinputformat.split.maxsize": str(split_bytes),
        },
    )
    keys_by_uri = {file.uri: (file.split, file.shard, file.folder) for file in files}
    splits = (part.serializableHadoopSplit().value() for part in rdd._jrdd.partitions())
    file_keys = [keys_by_uri[split.getPath().toString()] for split in splits]

    def enumerate_blocks(
        partition_id: int, entries: Iterator[tuple]
    ) -> Iterator[tuple]:
        contents = (
            value if isinstance(value, bytes | bytearray) else b""
            for _, value in entries
        )
        blocks = (
            block
            for content in contents
            for block in pickles.iter_pickle_blocks(content)
        )
        return (
            (*file_keys[partition_id], *block)
            for block in enumerate(blocks, partition_id << 32)
        )

    return spark.createDataFrame(rdd.mapPartitionsWithIndex(enumerate_blocks), _BLOCKS)


def count_vectors(blocks: DataFrame) -> DataFrame:
    """Replace each block's ``payload`` with ``n_vectors``, which is null for unreadable blocks."""

    def count(payload: bytes | None) -> Iterator[Columns]:
        vectors = pickles.load_vectors(payload)
        yield {} if vectors is None else {"n_vectors": [len(vectors)]}

    return flat_map_column(blocks, "payload", count, "n_vectors long")


def unpickle(
    blocks: DataFrame, label_kind: str = "fine", numpy2: bool = False
) -> DataFrame:
    """Unpickle blocks into one row per vector, with its ``index`` within the block.

    A valid vector sets ``image`` or ``target``; an invalid one leaves both null. An unreadable
    block yields one row with a null index.
    """
    num_classes = get_class_count(label_kind)

    def decode(payload: bytes | None) -> Iterator[Columns]:
        vectors = pickles.load_vectors(payload, numpy2)
        if vectors is None:
            yield {}
        elif vectors:
            labels, is_label = filter_by_width(vectors, num_classes)
            yield {
                "index": np.arange(len(vectors)),
                "image": pack_valid_images(vectors),
                "target": scatter_with_nulls(
                    to_arrow_array(labels.astype(np.float64)), is_label
                ),
            }

    is_image = col("folder") == IMAGES_FOLDER
    validated_columns = {
        "image": when(is_image, col("image")),
        "target": when(~is_image, to_target_vector("target", num_classes)),
    }
    status = (
        when(isnull("index"), "unreadable")
        .when(isnull("image") & isnull("target"), "not_sound")
        .otherwise(OK)
    )
    vectors = flat_map_column(
        blocks, "payload", decode, "index long, image binary, target array<double>"
    )
    return vectors.withColumns(validated_columns).withColumn("status", status)


def unpickle_with_positions(
    blocks: DataFrame, label_kind: str = "fine", numpy2: bool = False
) -> DataFrame:
    """Like ``unpickle``, but with each vector's position within its file as ``place``."""
    vectors = storage.stage(unpickle(blocks, label_kind, numpy2))
    block_sizes = vectors.groupBy(*BLOCK_KEY).agg(F.count("index").alias("_size"))
    end_offsets = with_running_totals(
        block_sizes, ["block_no"], FILE_KEY, {"_end": "_size"}
    )
    position = col("_end") - col("_size") + col("index")
    with_positions = join_narrow_table(vectors, end_offsets, BLOCK_KEY).withColumn(
        "place", position
    )
    return with_positions.select(*FILE_KEY, "place", "image", "target", "status")


def pair_blocks(
    blocks: DataFrame, label_kind: str = "fine", numpy2: bool = False
) -> Labelled:
    """Join image and label vectors by position, regardless of block boundaries."""
    return join_by_position(
        unpickle_with_positions(blocks, label_kind, numpy2), PICKLE_LABEL_FOLDER
    )

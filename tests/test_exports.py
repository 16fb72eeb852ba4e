"""Tests for file-based exports: options, restarts, corrupt data and files from other tools."""

import shutil
from pathlib import Path

import numpy as np
import pytest
from pixelweir.sources import pickle_files
from pixelweir.sources.catalog import SCHEMAS, load
from pixelweir.tables import create_small_table
from tests import wire
from tests.awkward_tables import make_raw_file, line, make_image
from tests.compare import rows, settings

TRAINING_IMAGES = [make_image(100 + n).tolist() for n in range(14)]


def read_output_files(root):
    part_files = Path(root).glob("[!_]*/**/part-*")
    return {path.relative_to(root): path.read_bytes() for path in part_files}


@pytest.fixture(scope="module")
def delivered(spark):
    files = [
        (1, "train", make_raw_file(1, 14)),
        (2, "test", make_raw_file(2, 2)),
        (3, "test", b""),
    ]
    return create_small_table(spark, files, SCHEMAS["raw_files"])


def test_reads_blocks_from_spark_pickle_files(spark, output):
    spark.sparkContext.parallelize(range(60_000), 1).saveAsPickleFile(
        f"{output}/train/images", 500
    )
    blocks = pickle_files.read_blocks(spark, output).orderBy("block_no").collect()
    assert [n for block in blocks for n in wire.read_pickle(block.payload)] == list(
        range(60_000)
    )


def test_large_compressed_pickle_file_is_split_across_tasks(spark, tmp_path):
    uncompressed_dir = str(tmp_path / "plain")
    root = str(tmp_path / "odd, [name] {1}*")
    random_records = [np.random.default_rng(n).bytes(3000) for n in range(400)]
    spark.sparkContext.parallelize(random_records, 1).saveAsPickleFile(
        uncompressed_dir, 2
    )
    spark.sparkContext.sequenceFile(uncompressed_dir).coalesce(1).saveAsSequenceFile(
        f"{root}/train/images", "org.apache.hadoop.io.compress.DefaultCodec"
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300k"}):
        blocks = pickle_files.read_blocks(spark, root).orderBy("block_no").collect()
    assert [
        item for block in blocks for item in wire.read_pickle(block.payload)
    ] == random_records
    assert len({block.block_no >> 32 for block in blocks}) > 1

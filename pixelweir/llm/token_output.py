"""Write a corpus as token ids in the ``plane_files`` format, and read it back.

A token store is a directory with data files under ``data/`` and a Parquet ``index`` table that
records each file's offset in the global token stream. Each task attempt writes uniquely named
files, and only the attempts that Spark accepted are added to the index, which is written last.
Writes therefore tolerate lost or duplicated tasks, and a store without an index is incomplete.
"""

import uuid
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from tokenizers import Tokenizer

from pixelweir import storage, tables
from pixelweir.llm import corpus, words
from pixelweir.llm.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from pixelweir.llm.tokenizing import encoder_for
from pixelweir.operators.partitioning import repartition_evenly
from pixelweir.operators.ranking import with_running_totals
from pixelweir.session import configure

INDEX_SCHEMA = "file string, start long, n_ids long, n_documents long"

_ENCODE_BLOCK_BYTES = 2**22
_IDS_PER_BATCH = 2**20
_FILES_PER_READER = 4


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    plane_bits: int = 8,
    chunk_ids: int = 2**16,
    file_ids: int = 2**26,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write the ids in ``doc_id`` order and return the index.

    ``tokenizer_file`` is a local ``tokenizers`` JSON file, which is broadcast to the executors.
    Texts are sorted in a single shuffle, and each task writes files of about ``file_ids`` ids.

    Null or empty text produces only ``end_id``, and long texts are never truncated. Null ids sort
    last, ties on ``doc_id`` are broken by text hash, and duplicate rows are kept. Other columns are
    ignored, and empty input produces an empty store. Writing to a completed store overwrites its
    index but does not delete the old data files.
    """
    spark = docs.sparkSession
    root = storage.qualify_path(spark, path)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    layout = PlaneLayout(chunk_ids, -(-max_token_id.bit_length() // 8), plane_bits)
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer_json)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, data_dir = storage.resolve_filesystem(f"{root}/data")
        encoder = encoder_for(tokenizer_bc.value)
        blocks = words.blocks(batches, _ENCODE_BLOCK_BYTES)
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex
        for file_number, first_block in enumerate(blocks):
            file_name = f"part-{partition_id:08d}-{file_number:05d}-{attempt_id}.planes"
            with storage.new_file(fs, f"{data_dir}/{file_name}") as stream:
                writer = PlaneWriter(stream, layout)
                for block in chain([first_block], blocks):
                    ids = encoder.encode(block["text"])
                    offsets = ids.offsets.to_numpy()
                    ids_with_eos = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
                    writer.add(block["doc_id"], np.diff(offsets) + 1, ids_with_eos)
                    if writer.n_ids >= file_ids:
                        break
                writer.finish()
            counts = {"n_ids": [writer.n_ids], "n_documents": [writer.n_documents]}
            yield pa.record_batch({"file": [file_name], **counts})

    # Order among duplicate rows is irrelevant, so salt with the source partition id to avoid skew.
    texts = corpus.select_keyed_text(docs, spark_partition_id().alias("origin"))
    sorted_texts = texts.repartitionByRange("doc", "origin").sortWithinPartitions("doc")
    files = sorted_texts.select("doc.doc_id", "text").mapInArrow(
        write_partition, "file string, n_ids long, n_documents long"
    )
    index = with_running_totals(files, ["file"], [], {"end": "n_ids"}).select(
        "file", (col("end") - col("n_ids")).alias("start"), "n_ids", "n_documents"
    )
    return tables.write_table(index, f"{root}/index")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a token store as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the offset in the global token stream. ``ids`` is binary, with one little-endian
    unsigned 32-bit integer per token.
    """
    root = storage.qualify_path(configure(spark), path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, data_dir = storage.resolve_filesystem(f"{root}/data")
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{data_dir}/{entry['file']}") as file:
                reader = PlaneReader(file)
                if reader.n_ids != entry["n_ids"]:
                    raise ValueError(
                        f"{entry['file']} does not have the ids that the index lists"
                    )
                yield from _documents(reader, entry["start"])

    index = tables.read_table(spark, f"{root}/index", INDEX_SCHEMA)
    files = repartition_evenly(index, index.count() / _FILES_PER_READER)
    return files.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _documents(reader: PlaneReader, start: int) -> Iterator[pa.RecordBatch]:
    batch_numbers = reader.bounds[:-1] // _IDS_PER_BATCH
    batch_starts = np.flatnonzero(np.diff(batch_numbers, prepend=-1)).tolist()
    for start_row, end_row in pairwise([*batch_starts, len(batch_numbers)]):
        bounds = reader.bounds[start_row : end_row + 1]
        byte_offsets = (4 * (bounds - bounds[0])).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(reader.ids(bounds[0], bounds[-1])),
        ]
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[start_row:end_row],
                "start": start + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": pa.Array.from_buffers(pa.binary(), end_row - start_row, buffers),
            }
        )

import io
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from pixelweir.llm import corpus, queries, token_output, tokenizing
from pixelweir.llm.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from pixelweir.llm.token_output import read_tokens, write_tokens
from tests import compare
from tests.llm.samples import EDGE_CASE_DOCS, awkward, documents, found, sort_rows

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t\r'.a1é\x00\x1f\x85\xa0\u2003\u3000😀<",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]


def tokenizer_file(name=BYTE_LEVEL):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def encoder():
    return tokenizing.encoder_for(Path(tokenizer_file()).read_text(encoding="utf-8"))


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join))
)
def test_piecewise_encoding_matches_full_text_encoding(encoder, texts):
    assert isinstance(encoder, tokenizing.PiecewiseEncoder)
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_full_cache_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED", 5)
    for _, text, _, _ in EDGE_CASE_DOCS[3:7]:
        assert encoder.encode(pa.array([text])).to_pylist() == [
            encoder.tokenizer.encode(text).ids
        ]


def reference_file_bytes(ids, layout):
    stream = io.BytesIO()
    writer = PlaneWriter(stream, layout)
    writer.add(pa.array([5, None]), np.array([1, 2]), ids[:3])
    writer.add(pa.array([-9]), np.array([len(ids) - 3]), ids[3:])
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize("id_bytes", [1, 3, 4])
@pytest.mark.parametrize("plane_bits", [1, 8])
def test_range_reads_return_written_ids(id_bytes, plane_bits):
    layout = PlaneLayout(100, id_bytes, plane_bits)
    ids = (
        np.random.default_rng(0)
        .integers(256**layout.id_bytes, size=1003)
        .astype(np.uint32)
    )
    reader = PlaneReader(pa.BufferReader(reference_file_bytes(ids, layout)))
    assert (reader.doc_ids.to_pylist(), list(reader.bounds)) == (
        [5, None, -9],
        [0, 1, 3, 1003],
    )
    for start, stop in [
        (0, 1003),
        (0, 0),
        (99, 101),
        (200, 300),
        (1002, 1003),
        (1003, 1003),
    ]:
        np.testing.assert_array_equal(reader.ids(start, stop), ids[start:stop])


def test_planes_compress_better_than_interleaved_ids():
    ids = np.random.default_rng(0).geometric(1 / 1500, 2**17).astype(np.uint32)
    interleaved = zstandard.compress(ids.astype("<u2").tobytes())
    assert len(reference_file_bytes(ids, PlaneLayout())) < 0.95 * len(interleaved)


def test_detects_corruption_and_id_overflow():
    # Simulate corruption: truncate the last byte of one file and flip a bit in another.
    content = reference_file_bytes(np.arange(300, dtype=np.uint32), PlaneLayout())
    with pytest.raises(ValueError, match="not a whole file"):
        PlaneReader(pa.BufferReader(content[:-1]))
    flipped = content[:40] + bytes([content[40] ^ 1]) + content[41:]
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(pa.BufferReader(flipped)).ids(0, 1)
    with pytest.raises(ValueError, match="does not fit"):
        reference_file_bytes(np.arange(300, dtype=np.uint32), PlaneLayout(id_bytes=1))


@pytest.mark.parametrize(("name", "plane_bits"), [(BYTE_LEVEL, 8), (WORD_LEVEL, 1)])
def test_edge_case_rows_round_trip_in_order(spark, output, name, plane_bits):
    many_files_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
    }
    with compare.settings(spark, many_files_conf):
        index = write_tokens(
            awkward(spark), output, tokenizer_file(name), 2, plane_bits, 1000, 30
        )
    # Simulate an orphan file from a failed task attempt. It is not in the index, so it must be ignored.
    Path(output, "data/part-00000000-00000-lost.planes").write_bytes(b"half")
    stored_rows = read_tokens(spark, output).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text, _, _ in EDGE_CASE_DOCS
    ]
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert index.count() > 4 and sort_rows(actual) == sort_rows(expected)
    sorted_doc_ids = sorted(row[0] for row in EDGE_CASE_DOCS if row[0] is not None)
    assert [row.doc_id for row in stored_rows] == [*sorted_doc_ids, None, None]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([len(ids) for _, ids in actual])[:-1],
    ]


def test_task_retries_store_each_document_exactly_once(spark, output, monkeypatch):
    class FlakyPlaneWriter(PlaneWriter):
        finished = 0

        def finish(self):
            FlakyPlaneWriter.finished += 1
            if (
                FlakyPlaneWriter.finished == 2
                and TaskContext.get().attemptNumber() == 0
            ):
                raise OSError("made-up loss of a worker after its first file")
            super().finish()

    monkeypatch.setattr(token_output, "PlaneWriter", FlakyPlaneWriter)
    docs = documents(spark, [(n, "a b") for n in range(40)])
    with compare.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        index = write_tokens(docs, output, tokenizer_file(), 2, file_ids=1)
    assert len(list(Path(output).glob("data/part-*"))) > index.count()
    stored_rows = found(read_tokens(spark, output), "doc_id", "start")
    assert stored_rows == sort_rows((n, 3 * n) for n in range(40))


def test_empty_input_produces_empty_store(spark, output):
    assert write_tokens(documents(spark, []), output, tokenizer_file(), 2).isEmpty()
    assert read_tokens(spark, output).isEmpty()


def test_sample_corpus_round_trips(spark, sample_dir, encoder):
    expected, start = [], 0
    for doc in corpus.load(spark, sample_dir, "documents").orderBy("doc_id").collect():
        ids = [*encoder.tokenizer.encode(doc.text, add_special_tokens=False).ids, 2]
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert found(queries.token_store(spark, sample_dir)) == sort_rows(expected)

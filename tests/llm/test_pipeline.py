from pathlib import Path

import pytest

import corpus_pipeline
from pixelweir.llm import corpus
from pixelweir.llm.token_output import read_tokens
from pixelweir.tables import create_small_table
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    awkward,
    edited,
    found,
    sort_rows,
    random_text,
)

BENCHMARK_ITEM = random_text("item", 30)

# "zork" is a made-up insult. Document 0 is a toxic near-duplicate of document 30, which must be kept.
CLEAN_DOCS = [(n, random_text(n, 100)) for n in range(30, 90)]
TOXIC_DOCS = [
    (0, f"{random_text(30, 100)} zork"),
    *((n, f"zork {random_text(n, 50)}") for n in range(1, 30)),
]
DUPLICATE_DOCS = [(90, random_text(31, 100)), (91, edited(random_text(32, 100), 0, 1))]
CONTAMINATED_DOCS = [(92, f"{random_text(92, 40)} {BENCHMARK_ITEM}")]


def write_folder(spark, data_dir, rows, benchmark_items):
    tables = {
        "documents": [
            (n, text, "en", f"source {n % 2}", len(text)) for n, text in rows
        ],
        "labels": [(n, 1, int("zork" in text)) for n, text in rows if n % 10],
        "benchmark": benchmark_items,
    }
    for name, table_rows in tables.items():
        create_small_table(spark, table_rows, corpus.SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    return write_folder(
        spark, tmp_path_factory.mktemp("corpus"), rows, [(1, BENCHMARK_ITEM)]
    )


def test_each_stage_consumes_previous_stage_output(spark, folder, output):
    tokens = corpus_pipeline.run(spark, folder, output)

    def read_stage(stage, *columns):
        return found(spark.read.parquet(f"{output}/{stage}"), *columns)

    assert read_stage("toxicity", "doc_id", "text") == sort_rows(
        CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    assert read_stage("near_dedup", "doc_id", "text") == sort_rows(
        CLEAN_DOCS + CONTAMINATED_DOCS
    )
    assert read_stage("decontamination", "doc_id", "text") == sort_rows(CLEAN_DOCS)
    assert set(read_stage("mixing")) < set(read_stage("decontamination"))
    sources = read_stage("mixing", "source")
    assert [sources.count((f"source {n}",)) for n in (0, 1)] == pytest.approx(
        [20, 40], abs=1
    )
    assert found(tokens, "doc_id") == read_stage("mixing", "doc_id")
    assert read_tokens(spark, f"{output}/tokens").count() == len(sources)

    files = set(Path(output).rglob("*"))
    assert found(corpus_pipeline.run(spark, folder, output)) == found(tokens)
    assert set(Path(output).rglob("*")) == files


def test_edge_case_rows_pass_through_all_stages(spark, folder, output):
    docs = awkward(spark, CLEAN_DOCS + TOXIC_DOCS)
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == awkward(spark).columns
        stage(spark, docs, folder).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    cleaned_rows = found(
        spark.read.parquet(f"{output}/decontamination"), "doc_id", "text"
    )
    assert cleaned_rows == sort_rows(
        [*CLEAN_DOCS, *(row[:2] for row in set(EDGE_CASE_DOCS))]
    )
    assert found(docs, "doc_id") == found(
        spark.read.parquet(f"{output}/mixing"), "doc_id"
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(spark, tmp_path, [], [])).isEmpty()

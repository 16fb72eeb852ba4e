"""From raw documents to token files for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage but the last returns rows of
``docs`` and preserves all columns, regardless of their names. Texts are never truncated or split,
null ids and sources are passed through, and empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py <data folder> <output folder>``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from pixelweir import storage, tables
from pixelweir.llm import corpus, decontamination, mixing, near_dedup, queries, toxicity
from pixelweir.llm.minhash import MinHash
from pixelweir.plans import resolve_output_folder
from pixelweir.session import get_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the ``labels`` table.

    Null and empty texts get the same score as texts with no in-vocabulary terms. Duplicate rows
    are either all kept or all dropped.
    """
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Null and empty texts are not clustered and are kept. Duplicate rows are reduced to one.
    """
    return near_dedup.drop_near_duplicates(
        docs, MinHash(shingle_words=5, min_percent=80)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, corpus.load(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so that each source approximates its target.

    Null and empty texts are dropped, and duplicate rows count as one document.
    """
    return mixing.mix_documents(docs, queries.CYCLIC_MIX_CONFIG)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write every row as token ids and return a digest of each, computed from the stored data.

    A null or empty text is encoded as just the end token id. Duplicate rows are each written.
    """
    return queries.compute_stored_token_digests(docs, output)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's result.

    Each result is written as Parquet under ``output`` and read back by the next stage. Token files
    are written to ``<output>/tokens``. Rerunning with the same ``output`` resumes an interrupted
    pipeline after its last completed stage.
    """
    output = resolve_output_folder(spark, output, "corpus")
    storage.claim(
        spark, output, {"input": sf_dir, "stages": [name for name, _ in STAGES]}
    )
    docs = corpus.load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = f"{output}/{name}"
        if not tables.is_complete(spark, stage_path):
            stage_kwargs = (
                {"output": f"{output}/tokens"} if stage is write_token_ids else {}
            )
            with storage.staging_scope():
                tables.publish(stage(spark, docs, sf_dir, **stage_kwargs), stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder of the input tables")
    parser.add_argument(
        "output", help="folder for the token files and each stage's result"
    )
    options = parser.parse_args()
    digests_df = run(get_session(), options.data, options.output)
    digests_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()

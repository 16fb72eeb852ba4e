"""Ingest raw files into an example table as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pixelweir import storage, tables
from pixelweir.operators.validation import to_storage_format
from pixelweir.session import run_concurrently
from pixelweir.sources import raw_files
from pixelweir.streaming import each_batch

EXAMPLES_SCHEMA = "file_id long, place long, split string, image array<int>, coarse_label int, fine_label int"


def load_files(files: DataFrame, output: str) -> DataStreamWriter:
    """Append to ``<output>/examples``, partitioned by split. Rejects go to ``<output>/quarantine``."""

    @storage.staging_scope()
    def append_batch(batch: DataFrame, batch_id: int) -> None:
        loaded = raw_files.sound_examples(batch)
        examples = to_storage_format(loaded.examples)
        run_concurrently(
            batch.sparkSession,
            lambda: tables.append_idempotent(
                examples, f"{output}/examples", batch_id, ["split"]
            ),
            lambda: tables.append_idempotent(
                loaded.rejects, f"{output}/quarantine", batch_id
            ),
        )

    return each_batch(files, output, append_batch)


def read_loaded_examples(spark: SparkSession, output: str) -> DataFrame:
    return tables.read_appended(spark, f"{output}/examples", EXAMPLES_SCHEMA)

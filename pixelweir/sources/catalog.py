"""Schemas and readers for the input tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from pixelweir.session import configure

SCHEMAS = {
    "examples": (
        "example_id long, split string, image array<int>, coarse_label int, fine_label int, "
        "added_at timestamp"
    ),
    "raw_files": "file_id long, split string, content binary",
    "record_files": "file_id long, split string, content binary",
    "csv_lines": "shard_id long, split string, folder string, line_no long, line string",
    "labeled_lines": "shard_id long, split string, line_no long, line string",
    "pickle_blocks": "shard_id long, split string, folder string, block_no long, payload binary",
    "checkpoints": (
        "model string, step long, tensor string, chunk int, shape array<int>, "
        "vals array<float>, adam_m array<float>, adam_v array<float>"
    ),
    "logit_rows": (
        "score_id long, run_id long, step long, example_id long, label_vec array<float>, "
        "logits array<float>, scored_at timestamp"
    ),
    "prediction_lines": "run_id long, shard_id long, line_no long, line string",
    "run_metrics": "run_id long, step long, tag string, value double, written_at timestamp",
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema from a single Parquet file or a folder of them."""
    return (
        configure(spark)
        .read.schema(SCHEMAS[table])
        .parquet(table_path(data_dir, table))
    )


def read_table_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a table's Parquet files as they arrive in ``input_dir`` or its subfolders."""
    reader = configure(spark).readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema(SCHEMAS[table]).parquet(input_dir, recursiveFileLookup=True)

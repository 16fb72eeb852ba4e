"""Audit raw files and existing exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull

from pixelweir.functions.images import unpack
from pixelweir.functions.text import to_csv_line, vector_width
from pixelweir.jobs import verify
from pixelweir.plans import definitions as sql
from pixelweir.plans import resolve_output_folder
from pixelweir.sources import csv_files, raw_files, record_files
from pixelweir.sources.catalog import load


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw file is safe to load, along with the shapes of its data."""
    return raw_files.audit(load(spark, data_dir, "raw_files"))


def verify_csv_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the lines in each CSV shard and flag mismatched counts or unparsable lines."""
    lines = load(spark, data_dir, "csv_lines")
    return verify.verify_csv(
        lines, resolve_output_folder(spark, output, "csv-report")
    ).files


CSV_SHARD_COUNTS_SQL = f"""
SELECT split, shard_id,
       count(*) FILTER (folder = 'images') AS n_images,
       count(*) FILTER (folder = 'coarseLabels') AS n_coarse,
       count(*) FILTER (folder = 'fineLabels') AS n_fine,
       count(*) FILTER (line = '') AS n_blank,
       count(*) FILTER (line IS NULL OR line <> '' AND NOT {sql.all_numbers("line")})
           AS n_unreadable,
       n_images = n_coarse AND n_coarse = n_fine AND n_unreadable = 0 AS ok
FROM csv_lines GROUP BY split, shard_id
"""


def csv_export_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten images in each split of a CSV export as a preview."""
    samples = verify.first_csv_images(load(spark, data_dir, "csv_lines"))
    return samples.withColumn("pixels", to_csv_line(unpack("image"))).drop("image")


FIRST_IMAGE_LINES_SQL = f"""
SELECT split, shard_id, line_no, status,
       CASE status WHEN 'ok' THEN array_to_string(TRY_CAST(v AS INTEGER[]), ',') END AS pixels
FROM {sql.IMAGE_LINES}
QUALIFY row_number() OVER (PARTITION BY split ORDER BY shard_id, line_no) <= 10
"""


def verify_pickle_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the vectors in each pickle shard and flag shards that cannot be paired."""
    blocks = load(spark, data_dir, "pickle_blocks")
    return verify.verify_pickle(
        blocks, resolve_output_folder(spark, output, "pickle-report")
    ).files


def verify_record_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the records in each record file and report the error for each corrupt file."""
    frames = record_files.split_frames(load(spark, data_dir, "record_files"))
    return verify.verify_records(
        frames, resolve_output_folder(spark, output, "record-report")
    ).files


def shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the line counts and vector widths of a CSV export by split and folder."""
    lines = load(spark, data_dir, "csv_lines").withColumn("width", vector_width("line"))
    return lines.groupBy("split", "folder").agg(
        count_distinct("shard_id").alias("n_files"),
        count("*").alias("n_lines"),
        count_if(isnull("width")).alias("n_null"),
        F.min("width").alias("min_width"),
        F.max("width").alias("max_width"),
        count_if(col("width") == csv_files.expected_width()).alias("n_expected"),
    )


LINE_WIDTHS_SQL = """
WITH widths AS (
    SELECT *, CASE line WHEN '' THEN 0 ELSE len(string_split(line, ',')) END::INTEGER AS width,
           CASE folder WHEN 'images' THEN 3072 WHEN 'coarseLabels' THEN 20 ELSE 100 END AS proper
    FROM csv_lines)
SELECT split, folder, count(DISTINCT shard_id) AS n_files, count(*) AS n_lines,
       count(*) FILTER (line IS NULL) AS n_null, min(width) AS min_width, max(width) AS max_width,
       count(*) FILTER (width = proper) AS n_expected
FROM widths GROUP BY split, folder
"""

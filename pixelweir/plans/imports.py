"""Parse the lines, pickle blocks and records of existing exports into typed rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from pixelweir import storage
from pixelweir.domain import CSV_LABEL_FOLDERS, IMAGES_FOLDER
from pixelweir.functions.images import pixel_check
from pixelweir.functions.labels import to_class_index, count_ones
from pixelweir.functions.text import field_count
from pixelweir.jobs import ingest
from pixelweir.plans import definitions as sql
from pixelweir.plans import resolve_output_folder
from pixelweir.sources import csv_files, pickle_files, record_files
from pixelweir.sources.catalog import load


def _pixel_checksum() -> Column:
    return pixel_check("image").alias("pixel_check")


def csv_image_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each image line strictly as integers and report its validation status."""
    lines = load(spark, data_dir, "csv_lines").filter(col("folder") == IMAGES_FOLDER)
    return csv_files.parse_images(lines).select(
        "split",
        "shard_id",
        "line_no",
        field_count("line").alias("n_fields"),
        "status",
        _pixel_checksum(),
    )


IMAGE_LINE_STATUS_SQL = f"""
SELECT split, shard_id, line_no, len(v)::INTEGER AS n_fields, status,
       CASE status WHEN 'ok' THEN {sql.pixel_check("v")} END AS pixel_check
FROM {sql.IMAGE_LINES}
"""


def csv_label_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each label line as numbers, truncate them to integers and decode the class index."""
    lines = load(spark, data_dir, "csv_lines")
    parsed = csv_files.parse_labels(
        lines.filter(col("folder").isin(*CSV_LABEL_FOLDERS.values()))
    )
    n_ones = count_ones("target").alias("n_ones")
    label = to_class_index("target").alias("label")
    return parsed.select(
        "split", "shard_id", "folder", "line_no", "status", "width", n_ones, label
    )


LABEL_LINE_STATUS_SQL = f"""
WITH parsed AS (
    SELECT *, CASE folder WHEN 'coarseLabels' THEN 20 ELSE 100 END AS classes,
           CASE WHEN line = '' THEN []
                WHEN {sql.all_numbers("line")} THEN {sql.parse_values("line")} END AS v
    FROM csv_lines WHERE folder IN ('coarseLabels', 'fineLabels'))
SELECT split, shard_id, folder, line_no,
       CASE WHEN line IS NULL THEN 'missing'
            WHEN v IS NULL THEN 'not_number'
            WHEN len(v) <> classes THEN 'bad_width'
            WHEN {sql.is_valid_vector("v", "classes", 1)} THEN 'ok'
            ELSE 'out_of_range' END AS status,
       len(v)::INTEGER AS width,
       CASE status WHEN 'ok' THEN len(list_filter(v, lambda x: x = 1))::INTEGER END AS n_ones,
       CASE status WHEN 'ok' THEN {sql.decode_one_hot("v")} END AS label
FROM parsed
"""


def labeled_line_import(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest valid ``label|pixels`` lines into a typed table and return every line's status."""
    lines = load(spark, data_dir, "labeled_lines")
    ingested = ingest.ingest_labeled_lines(
        lines, resolve_output_folder(spark, output, "labeled-lines")
    )
    return ingested.all_rows().select(
        "split", "shard_id", "line_no", "status", "label", _pixel_checksum()
    )


LABELED_LINE_STATUS_SQL = f"""
WITH halves AS (SELECT *, string_split(line, '|') AS half FROM labeled_lines),
parsed AS (SELECT *, {sql.parse_values("half[1]")} AS l, {sql.parse_values("half[2]")} AS v FROM halves)
SELECT split, shard_id, line_no,
       CASE WHEN line IS NULL OR len(half) <> 2 THEN 'bad_layout'
            WHEN NOT ({sql.all_integers("half[1]")} AND {sql.is_valid_vector("l", 1, 99)}) THEN 'bad_label'
            WHEN {sql.all_integers("half[2]")} AND {sql.is_valid_vector("v", 3072, 255)} THEN 'ok'
            ELSE 'bad_image' END AS status,
       CASE status WHEN 'ok' THEN l[1]::INTEGER END AS label,
       CASE status WHEN 'ok' THEN {sql.pixel_check("v")} END AS pixel_check
FROM parsed
"""


@storage.staging_scope()
def pickle_pair_import(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join pickled images and labels by position into a typed table and return its rows."""
    pairs = pickle_files.pair_blocks(load(spark, data_dir, "pickle_blocks"))
    ingested = ingest.ingest_labelled(
        pairs, resolve_output_folder(spark, output, "pickle-pairs")
    )
    return ingested.accepted.select(
        "split", "shard_id", "place", "label", _pixel_checksum()
    )


def record_import(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode valid records into a typed table and return every record's status."""
    frames = record_files.split_frames(load(spark, data_dir, "record_files"))
    ingested = ingest.ingest_records(
        frames, resolve_output_folder(spark, output, "records")
    )
    records = ingested.all_rows().filter(isnull("ending"))
    result_columns = ["payload_bytes", "status", "image_width", "label_width", "label"]
    return records.select(
        "file_id", "place", "split", *result_columns, _pixel_checksum()
    )

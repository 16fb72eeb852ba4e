"""Export raw files in each format, convert between formats, and read the results back."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    length,
    lit,
    md5,
    substring_index,
)

from pixelweir import storage
from pixelweir.domain import CSV_LABEL_FOLDERS, IMAGES_FOLDER
from pixelweir.functions.images import pixel_check, pixel_sum
from pixelweir.functions.labels import to_class_index
from pixelweir.jobs import prepare
from pixelweir.operators.batching import NUM_SHARDS
from pixelweir.plans import definitions as sql
from pixelweir.plans import resolve_output_folder
from pixelweir.session import run_concurrently
from pixelweir.sources import csv_files, formats, record_files, shard_files
from pixelweir.sources.catalog import load


def _shard_column() -> Column:
    return col("shard_id").cast("int").alias("shard")


def _digest_lines(lines: DataFrame) -> DataFrame:
    return lines.withColumns({"n_chars": length("line"), "line_md5": md5("line")}).drop(
        "line"
    )


def _export(
    spark: SparkSession, data_dir: str, output: str | None, file_format: str, **options
) -> str:
    output = resolve_output_folder(spark, output, f"{file_format}-export")
    files = load(spark, data_dir, "raw_files")
    prepare.prepare_dataset(spark, files, output, file_format, **options)
    return output


def prepare_csv_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shards: int | None = NUM_SHARDS,
) -> DataFrame:
    """Export images and both one-hot labels as aligned CSV folders and hash each written line."""
    root = _export(spark, data_dir, output, "csv", shards=shards)
    lines = shard_files.read_lines(
        spark, root, _digest_lines, list(csv_files.FOLDER_WIDTHS)
    )
    return lines.select(
        "split", "folder", _shard_column(), "line_no", "n_chars", "line_md5"
    )


def prepare_labeled_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shards: int | None = NUM_SHARDS,
    label_kind: str = "fine",
) -> DataFrame:
    """Export examples as ``label|pixels`` lines and hash each written line."""

    def extract_label_and_digest(lines):
        return _digest_lines(
            lines.withColumn("label", substring_index("line", "|", 1).cast("int"))
        )

    root = _export(
        spark, data_dir, output, "csv2", shards=shards, label_kind=label_kind
    )
    lines = shard_files.read_lines(spark, root, extract_label_and_digest)
    return lines.select(
        "split", _shard_column(), "line_no", "label", "n_chars", "line_md5"
    )


def prepare_pickle_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shards: int | None = NUM_SHARDS,
    label_kind: str = "fine",
) -> DataFrame:
    """Export image and label vectors as aligned pickle folders and read them back as pairs."""
    root = _export(
        spark, data_dir, output, "pickle", shards=shards, label_kind=label_kind
    )
    return formats.read_export(spark, root, "pickle", label_kind).examples.select(
        "split",
        _shard_column(),
        "place",
        length("image").alias("image_width"),
        array_size("target").alias("label_width"),
        "label",
        pixel_check("image").alias("pixel_check"),
    )


def prepare_record_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shards: int | None = NUM_SHARDS,
    label_kind: str = "fine",
) -> DataFrame:
    """Export checksummed record files and decode each written record."""
    root = _export(spark, data_dir, output, "tfr", shards=shards, label_kind=label_kind)
    records = record_files.read_records_strict(spark, root, label_kind)
    checksum = pixel_check("image").alias("pixel_check")
    return records.select(
        "split", _shard_column(), "place", "payload_bytes", "label", checksum
    )


def prepare_coarse_exports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shards: int | None = NUM_SHARDS,
    label_kind: str = "coarse",
    file_formats: Sequence[str] = ("csv2", "pickle", "tfr"),
) -> DataFrame:
    """Export labeled lines, pickles and records with coarse labels and read each export back."""
    output, files = resolve_output_folder(spark, output, "exports"), load(
        spark, data_dir, "raw_files"
    )
    prepare.prepare_dataset(spark, files, output, file_formats, shards, label_kind)

    def read_back(file_format: str) -> DataFrame:
        examples = formats.read_export(
            spark, f"{output}/{file_format}", file_format, label_kind
        ).examples
        label_width = (
            lit(None).cast("int") if file_format == "csv2" else array_size("target")
        )
        return examples.select(
            lit(file_format).alias("format"),
            "split",
            _shard_column(),
            "place",
            "label",
            label_width.alias("label_width"),
            pixel_check("image").alias("pixel_check"),
        )

    readers = (
        partial(read_back, formats.canonical_name(name)) for name in file_formats
    )
    return reduce(DataFrame.unionByName, run_concurrently(spark, *readers))


def prepare_example_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load raw files into a typed table partitioned by split and return its rows."""
    files = load(spark, data_dir, "raw_files")
    table = prepare.build_example_table(
        files, resolve_output_folder(spark, output, "example-table")
    )
    checksum = pixel_check("image").alias("pixel_check")
    return table.select(
        "file_id", "place", "split", "ordinal", "coarse_label", "fine_label", checksum
    )


def prepare_and_verify(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shards: int | None = NUM_SHARDS,
    file_formats: Sequence[str] = tuple(formats.FORMATS),
) -> DataFrame:
    """Export in all four formats, then read each export back to count and sample its rows."""
    return prepare.prepare_dataset(
        spark,
        load(spark, data_dir, "raw_files"),
        resolve_output_folder(spark, output, "exports"),
        file_formats,
        shards,
        mode="write_verify",
    )


def prepare_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shards: int | None = NUM_SHARDS,
) -> DataFrame:
    """Stop a CSV export after its first shard, resume it and checksum each file's row order."""
    output = _export(spark, data_dir, output, "csv", shards=shards, max_shards=1)
    vectors = csv_files.read_vectors(
        spark, _export(spark, data_dir, output, "csv", shards=shards)
    )
    row_checksum = coalesce(pixel_sum("image") % 1000, to_class_index("target"))
    return (
        vectors.select(
            "split",
            "folder",
            _shard_column(),
            ((col("place") + 1) * row_checksum).alias("term"),
        )
        .groupBy("split", "folder", "shard")
        .agg(count("*").alias("n_lines"), F.sum("term").alias("order_check"))
    )


def convert_csv_to_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert each CSV shard's image-label pairs to one record file and summarize each file."""
    output = resolve_output_folder(spark, output, "records")
    with storage.staging_scope():
        pairs = csv_files.pair_lines(load(spark, data_dir, "csv_lines"))
        prepare.convert_pairs_to_records(pairs, output)
    records = record_files.read_records_strict(spark, output).withColumn(
        "pixels", pixel_sum("image")
    )
    return records.groupBy("split", "shard_id").agg(
        count("*").alias("n_records"),
        F.sum(col("payload_bytes") + record_files.FRAME_BYTES).alias("file_bytes"),
        F.sum("pixels").alias("pixel_sum"),
        F.sum((col("place") + 1) * (col("label") + 1)).alias("order_check"),
    )


# Each record has 16 bytes of framing overhead, 37 bytes of field headers and names, and one
# varint per value: one byte for values below 128, otherwise two.
RECORD_FILE_TOTALS_SQL = f"""
WITH records AS (
    SELECT *, row_number() OVER (PARTITION BY split, shard_id ORDER BY line_no) AS number
    FROM {sql.VALID_PAIRS} WHERE even)
SELECT split, shard_id, count(*) AS n_records,
       sum(16 + 37 + 3172 + len(list_filter(image, lambda v: v >= 128)))::BIGINT AS file_bytes,
       sum(list_sum(image))::BIGINT AS pixel_sum,
       sum(number * (label + 1))::BIGINT AS order_check
FROM records GROUP BY split, shard_id
"""


def convert_records_to_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shards: int | None = NUM_SHARDS,
) -> DataFrame:
    """Compact record files into CSV shards (ten per split by default) and hash each line pair."""
    output = resolve_output_folder(spark, output, "csv-export")
    with storage.staging_scope():
        frames = record_files.split_frames(load(spark, data_dir, "record_files"))
        prepare.compact_records_to_csv(
            record_files.sound_records(frames), output, shards
        )
    digest_columns = {
        IMAGES_FOLDER: "image_md5",
        CSV_LABEL_FOLDERS["fine"]: "label_md5",
    }
    lines = shard_files.read_lines(spark, output, _digest_lines, list(digest_columns))
    by_position = lines.groupBy("split", _shard_column(), "line_no").pivot(
        "folder", list(digest_columns)
    )
    return by_position.agg(F.max("line_md5")).withColumnsRenamed(digest_columns)

"""CSV exports: one vector per line, with images and labels in separate files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, concat, isnull, lit, when

from pixelweir import storage
from pixelweir.codecs import pixel_text
from pixelweir.domain import (
    CLASS_COUNTS,
    CSV_LABEL_FOLDERS,
    IMAGE_SIZE,
    IMAGES_FOLDER,
    OK,
)
from pixelweir.functions import map_lookup, text
from pixelweir.functions.labels import to_target_vector
from pixelweir.operators.pairing import Labelled, join_by_position
from pixelweir.sources import shard_files
from pixelweir.sources.shard_files import FileKind, Location

FOLDER_WIDTHS = {IMAGES_FOLDER: IMAGE_SIZE} | {
    folder: CLASS_COUNTS[kind] for kind, folder in CSV_LABEL_FOLDERS.items()
}


def file_kinds(targets: Mapping[str, Column]) -> list[FileKind]:
    """Return the output specs for the image file and one label file per given label kind."""
    return [FileKind(IMAGES_FOLDER, col("image"), pixel_text.format_lines)] + [
        FileKind(CSV_LABEL_FOLDERS[kind], concat(text.to_label_line(target), lit("\n")))
        for kind, target in targets.items()
    ]


def expected_width() -> Column:
    """Return the expected number of values in a line, based on its ``folder``."""
    return map_lookup("folder", FOLDER_WIDTHS)


def parse_images(lines: DataFrame) -> DataFrame:
    """Add each image line's ``status`` and, if it is valid, its packed ``image``."""
    return lines.withColumn("_parsed", text.parse_image("line")).select(
        *lines.columns, "_parsed.*"
    )


def parse_labels(lines: DataFrame) -> DataFrame:
    """Add each label line's ``status``, its ``width`` and, if it is valid, its ``target``."""
    status = (
        when(isnull("line"), "missing")
        .when(isnull("width"), "not_number")
        .when(col("width") != expected_width(), "bad_width")
        .when(isnull("target"), "out_of_range")
        .otherwise(OK)
    )
    return (
        lines.withColumn("_values", text.parse_numbers("line"))
        .withColumn("width", array_size("_values"))
        .withColumn("target", to_target_vector("_values", expected_width()))
        .withColumn("status", status)
        .drop("_values")
    )


def parse_vectors(lines: DataFrame) -> DataFrame:
    """Parse image and label lines in one scan. Each parser gets null for the other's lines."""
    is_image = col("folder") == IMAGES_FOLDER
    masked = lines.withColumns(
        {
            "_image": text.parse_image(when(is_image, col("line"))),
            "line": when(~is_image, col("line")),
        }
    )
    status = when(is_image, col("_image.status")).otherwise(col("status"))
    parsed = parse_labels(masked).withColumns(
        {"image": col("_image.image"), "status": status}
    )
    return parsed.drop("line", "width", "_image")


def read_lines(spark: SparkSession, root: Location) -> DataFrame:
    """Read an export's files as a DataFrame of unparsed lines."""
    return shard_files.read_lines(spark, root, lambda lines: lines, list(FOLDER_WIDTHS))


def read_vectors(spark: SparkSession, root: Location) -> DataFrame:
    """Read an export's image and label vectors, with each line number as ``place``."""
    lines = shard_files.read_lines(spark, root, parse_vectors, list(FOLDER_WIDTHS))
    return lines.withColumnRenamed("line_no", "place")


def read_examples(
    spark: SparkSession, root: Location, label_kind: str = "fine"
) -> Labelled:
    """Read an export and join its image and label lines by position within each shard."""
    return join_by_position(read_vectors(spark, root), CSV_LABEL_FOLDERS[label_kind])


def pair_lines(lines: DataFrame, label_kind: str = "fine") -> Labelled:
    """Like ``read_examples``, but for a DataFrame of lines. Renames ``line_no`` to ``place``."""
    label_folder = CSV_LABEL_FOLDERS[label_kind]
    selected_lines = lines.filter(col("folder").isin(IMAGES_FOLDER, label_folder))
    vectors = storage.stage(
        parse_vectors(selected_lines).withColumnRenamed("line_no", "place")
    )
    return join_by_position(vectors, label_folder)

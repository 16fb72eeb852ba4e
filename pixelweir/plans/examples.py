"""Row-level plans for the examples table: validation, label encoding, tensors and serialization."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, md5

from pixelweir import tables
from pixelweir.domain import CLASS_COUNTS
from pixelweir.functions import images, array_sum
from pixelweir.functions.text import to_csv_line, to_label_line
from pixelweir.jobs.ingest import ingest_examples
from pixelweir.network.model import LAYOUTS
from pixelweir.operators.validation import (
    validate_labels,
    sound_examples,
    filter_valid_images,
    with_target,
)
from pixelweir.plans import definitions as sql
from pixelweir.plans import resolve_output_folder
from pixelweir.sources import record_files
from pixelweir.sources.catalog import load


def validate_examples(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write valid examples, quarantine invalid ones, and return the status of every row."""
    examples_df = load(spark, data_dir, "examples")
    ingest_result = ingest_examples(
        examples_df, resolve_output_folder(spark, output, "validated"), strict
    )
    return ingest_result.all_rows().select("example_id", "split", "width", "status")


EXAMPLE_STATUS_SQL = """
SELECT example_id, split, len(image)::INTEGER AS width,
       CASE WHEN image IS NULL THEN 'no_image'
            WHEN len(image) <> 3072 THEN 'bad_width'
            WHEN list_count(image) <> 3072 THEN 'null_pixel'
            WHEN list_min(image) < 0 OR list_max(image) > 255 THEN 'pixel_range'
            WHEN fine_label IS NULL OR coarse_label IS NULL THEN 'no_label'
            WHEN fine_label BETWEEN 0 AND 99 AND coarse_label BETWEEN 0 AND 19 THEN 'ok'
            ELSE 'label_range' END AS status
FROM examples
"""


def one_hot_labels(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    class_counts: Mapping[str, int] = CLASS_COUNTS,
    splits: Sequence[str] = (),
) -> DataFrame:
    """One-hot encode each coarse and fine label as a CSV line, and quarantine invalid labels."""
    validated_df = validate_labels(
        load(spark, data_dir, "examples"), class_counts, splits
    )
    columns = ["example_id", "kind", "split", "label"]
    valid_df = tables.quarantine(
        validated_df, resolve_output_folder(spark, output, "rejected-labels"), *columns
    )
    return valid_df.select(*columns, to_label_line("target").alias("one_hot"))


ONE_HOT_LINES_SQL = """
WITH labels AS (
    SELECT example_id, 'coarse' AS kind, split, coarse_label AS label, 20 AS classes FROM examples
    UNION ALL SELECT example_id, 'fine', split, fine_label, 100 FROM examples)
SELECT example_id, kind, split, label,
       array_to_string([CASE k WHEN label THEN '1.0' ELSE '0.0' END FOR k IN range(classes)], ',')
           AS one_hot
FROM labels WHERE label >= 0 AND label < classes
"""


def reshape_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each image to a [0, 1] tensor in both layouts; return channel means and a checksum."""
    tensors = {layout: images.to_scaled_tensor("image", layout) for layout in LAYOUTS}
    profiles_df = filter_valid_images(load(spark, data_dir, "examples")).withColumns(
        {layout: images.tensor_profile(tensor) for layout, tensor in tensors.items()}
    )
    stat_names = ["mean_0", "mean_1", "mean_2", "flat_check"]
    return profiles_df.unpivot("example_id", list(LAYOUTS), "layout", "profile").select(
        "example_id",
        "layout",
        *(col("profile")[i].alias(name) for i, name in enumerate(stat_names)),
    )


TENSOR_PROFILES_SQL = f"""
WITH cells AS (
    SELECT example_id, unnest(image) / 255 AS v, unnest(range(3072)) AS i FROM {sql.VALID_IMAGES}),
placed AS (
    SELECT example_id, 'hwc' AS layout, v, i AS flat FROM cells
    UNION ALL SELECT example_id, 'chw', v, i % 1024 * 3 + i // 1024 FROM cells)
SELECT example_id, layout, avg(v) FILTER (flat % 3 = 0) AS mean_0,
       avg(v) FILTER (flat % 3 = 1) AS mean_1, avg(v) FILTER (flat % 3 = 2) AS mean_2,
       sum((flat + 1) * v) AS flat_check
FROM placed GROUP BY example_id, layout
"""


def max_pool_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each image with 3x3 max pooling at stride 2, per channel."""
    valid_df = filter_valid_images(load(spark, data_dir, "examples"))
    return valid_df.withColumn("maxima", images.max_pool_image("image")).select(
        "example_id",
        to_csv_line("maxima").alias("pooled"),
        array_sum("maxima").cast("long").alias("pooled_sum"),
    )


POOLED_IMAGES_SQL = f"""
WITH cells AS (
    SELECT example_id, unnest(image) AS v, unnest(range(3072)) AS i FROM {sql.VALID_IMAGES}),
by_row AS (
    SELECT example_id, v, i, unnest([i // 32 % 32 // 2, (i // 32 % 32 - 1) // 2]) AS y FROM cells),
by_column AS (
    SELECT example_id, v, y, unnest([i % 32 // 2, (i % 32 - 1) // 2]) AS x, i // 1024 AS c
    FROM by_row),
maxima AS (SELECT example_id, y, x, c, max(v) AS v FROM by_column GROUP BY ALL)
SELECT example_id, string_agg(v::VARCHAR, ',' ORDER BY y, x, c) AS pooled,
       sum(v)::BIGINT AS pooled_sum
FROM maxima GROUP BY example_id
"""


def example_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Serialize and write each valid example; return each payload's size and MD5 digest."""
    examples_df = with_target(sound_examples(load(spark, data_dir, "examples")))
    payload = record_files.serialize("image", "target").alias("payload")
    stored_df = tables.write_table(
        examples_df.select("example_id", payload),
        resolve_output_folder(spark, output, "payloads"),
    )
    return stored_df.select(
        "example_id",
        length("payload").alias("payload_bytes"),
        md5("payload").alias("payload_md5"),
    )

"""Validate and filter examples by their images and labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    exists,
    format_string,
    inline,
    isnull,
    length,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import BinaryType

from pixelweir.domain import (
    CLASS_COUNTS,
    COARSE_CLASSES,
    FINE_CLASSES,
    IMAGE_SIZE,
    OK,
    get_class_count,
)
from pixelweir.functions.images import is_valid_image, pack, unpack
from pixelweir.functions.labels import is_valid_class, one_hot


def label_status() -> Column:
    """Return ``ok`` if ``coarse_label`` and ``fine_label`` are valid, otherwise the error reason."""
    return (
        when(isnull("coarse_label") | isnull("fine_label"), "no_label")
        .when(
            is_valid_class("coarse_label", COARSE_CLASSES)
            & is_valid_class("fine_label", FINE_CLASSES),
            OK,
        )
        .otherwise("label_range")
    )


def _is_packed(df: DataFrame) -> bool:
    return df.schema["image"].dataType == BinaryType()


def _has_valid_image(df: DataFrame) -> Column:
    return (
        length("image").eqNullSafe(IMAGE_SIZE)
        if _is_packed(df)
        else is_valid_image("image")
    )


def _image_error_reason(df: DataFrame) -> Column:
    null_check = when(isnull("image"), "no_image")
    if _is_packed(df):
        return null_check.otherwise("bad_width")
    return (
        null_check.when(array_size("image") != IMAGE_SIZE, "bad_width")
        .when(exists("image", isnull), "null_pixel")
        .otherwise("pixel_range")
    )


def validate_images(df: DataFrame, if_sound: Column | str = OK) -> DataFrame:
    """Add a ``status`` column with the first failed image check, or ``if_sound`` if all pass."""
    status = when(_has_valid_image(df), if_sound).otherwise(_image_error_reason(df))
    return df.withColumn("status", status)


def with_example_status(examples_df: DataFrame, strict: bool = False) -> DataFrame:
    """Add a validation ``status`` column. In strict mode, any invalid row fails the job."""
    validated_df = validate_images(examples_df, if_sound=label_status())
    if not strict:
        return validated_df
    error_message = format_string("example %s is not sound: %s", "example_id", "status")
    strict_status = when(col("status") == OK, OK).otherwise(raise_error(error_message))
    return validated_df.withColumn("status", strict_status)


def filter_valid_images(examples_df: DataFrame) -> DataFrame:
    """Return the rows with a valid image, regardless of their labels."""
    return examples_df.filter(_has_valid_image(examples_df))


def filter_invalid_images(examples_df: DataFrame) -> DataFrame:
    """Return the ID of each row with an invalid image, with the error reason as ``status``."""
    invalid_df = examples_df.filter(~_has_valid_image(examples_df))
    return invalid_df.select(
        "example_id", _image_error_reason(examples_df).alias("status")
    )


def _filter_splits(examples_df: DataFrame, splits: Sequence[str]) -> DataFrame:
    return examples_df.filter(col("split").isin(*splits)) if splits else examples_df


def sound_examples(examples_df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows with a valid image and valid labels, limited to ``splits`` if given."""
    return filter_valid_images(
        _filter_splits(examples_df, splits).filter(label_status() == OK)
    )


def validate_labels(
    examples_df: DataFrame,
    class_counts: Mapping[str, int] = CLASS_COUNTS,
    splits: Sequence[str] = (),
) -> DataFrame:
    """Return one row per example and label ``kind``, with ``status`` and, if valid, a one-hot ``target``."""
    label_structs = [
        struct(
            lit(kind).alias("kind"),
            col(f"{kind}_label").alias("label"),
            lit(num_classes).alias("classes"),
        )
        for kind, num_classes in class_counts.items()
    ]
    status = (
        when(isnull("label"), "no_label")
        .when(is_valid_class("label", col("classes")), OK)
        .otherwise("label_range")
    )
    labels_df = _filter_splits(examples_df, splits).select(
        "example_id", "split", inline(array(*label_structs))
    )
    validated_df = labels_df.withColumns(
        {"status": status, "target": one_hot("label", col("classes"))}
    )
    return validated_df.drop("classes")


def with_target(examples_df: DataFrame, label_kind: str = "fine") -> DataFrame:
    """Add ``label`` (the fine or coarse class) and ``target`` (its one-hot encoding)."""
    num_classes = get_class_count(label_kind)
    label = col(f"{label_kind}_label")
    return examples_df.withColumns(
        {"label": label, "target": one_hot(label, num_classes)}
    )


def packed(df: DataFrame) -> DataFrame:
    """Pack the ``image`` column as binary. Images must be valid; call this before a shuffle."""
    return df if _is_packed(df) else df.withColumn("image", pack("image"))


def to_storage_format(df: DataFrame, keep_packed: bool = False) -> DataFrame:
    """Unpack images for writing to a table, unless ``keep_packed`` is set.

    Unpacked ``array<int>`` images can be queried with SQL. Packed images are several times faster
    to read and write, and every operator here accepts them too.
    """
    return df if keep_packed else df.withColumn("image", unpack("image"))

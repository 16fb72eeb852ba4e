"""Column functions for images.

Tables store images as ``array<int>``. After validation, jobs pack each image into 3,072 bytes,
which cuts its shuffle size to a quarter. Unless noted otherwise, these functions accept both
representations and return null for null input.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    forall,
    lit,
    shiftright,
)

from pixelweir.codecs.vectors import (
    to_arrow_array,
    as_matrix,
    packed_rows,
    scatter_with_nulls,
)
from pixelweir.domain import CHANNELS, IMAGE_SIZE, MAX_PIXEL
from pixelweir.functions import ColumnOrName
from pixelweir.network import layers
from pixelweir.network.model import to_feature_maps


def is_valid_image(image: ColumnOrName) -> Column:
    """Check whether an array contains exactly 3,072 integers in 0..255."""
    all_in_range = forall(image, lambda value: shiftright(value, 8) == 0)
    return coalesce((array_size(image) == IMAGE_SIZE) & all_in_range, lit(False))


def apply_pixel_udf(
    image: ColumnOrName, func: Callable[[np.ndarray], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF, passing it a matrix with one valid image per row.

    Spark interprets array lambdas element by element, which is too slow for pixel arithmetic.
    """

    def apply(images: pa.Array) -> pa.Array:
        results = func(as_matrix(images.drop_null()))
        return (
            scatter_with_nulls(results, np.asarray(images.is_valid()))
            if images.null_count
            else results
        )

    return arrow_udf(apply, return_type)(image)


def pack(image: ColumnOrName) -> Column:
    """Pack a valid image into binary, one byte per value."""
    return apply_pixel_udf(image, packed_rows, "binary")


def unpack(image: ColumnOrName) -> Column:
    """Convert an image to ``array<int>``."""
    return apply_pixel_udf(
        image, lambda pixels: to_arrow_array(pixels.astype(np.int32)), "array<int>"
    )


def pixel_sum(image: ColumnOrName) -> Column:
    return apply_pixel_udf(
        image, lambda pixels: pa.array(pixels.sum(1, dtype=np.int64)), "long"
    )


def _position_weighted_sum(rows: np.ndarray) -> np.ndarray:
    return rows @ np.arange(1.0, rows.shape[1] + 1)


def pixel_check(image: ColumnOrName) -> Column:
    """Compute an order-sensitive checksum: the sum of ``(i + 1) * image[i]``."""
    return apply_pixel_udf(
        image,
        lambda pixels: pa.array(_position_weighted_sum(pixels).astype(np.int64)),
        "long",
    )


def _to_hwc(pixels: np.ndarray, layout: str) -> np.ndarray:
    flat, _ = layers.flatten(to_feature_maps(pixels, layout))
    return flat


def to_scaled_tensor(image: ColumnOrName, layout: str) -> Column:
    """Convert an image to a 32x32x3 tensor scaled to 0..1 and flattened in HWC order.

    For ``chw`` input the three channel planes are interleaved; ``hwc`` input keeps its order.
    """
    return apply_pixel_udf(
        image,
        lambda pixels: to_arrow_array(_to_hwc(pixels, layout) / MAX_PIXEL),
        "array<double>",
    )


def tensor_profile(tensor: ColumnOrName) -> Column:
    """Return a flattened tensor's three channel means, then the sum of ``(i + 1) * t[i]``."""

    def compute_profile(flat):
        means = [flat[:, channel::CHANNELS].mean(axis=1) for channel in range(CHANNELS)]
        return to_arrow_array(np.column_stack([*means, _position_weighted_sum(flat)]))

    return apply_pixel_udf(tensor, compute_profile, "array<double>")


def max_pool_image(image: ColumnOrName, layout: str = "chw") -> Column:
    """Apply 3x3 max pooling with stride 2 to each channel, and flatten in HWC order."""

    def pool(pixels):
        pooled, _ = layers.max_pool(to_feature_maps(pixels, layout))
        flat, _ = layers.flatten(pooled)
        return to_arrow_array(flat.astype(np.int32))

    return apply_pixel_udf(image, pool, "array<int>")

"""Per-layer activation statistics over an image table.

Each image has tens of thousands of activations, so tasks pre-aggregate each microbatch into a few
partial rows, which Spark then combines.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, posexplode, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixelweir.codecs.vectors import as_matrix, rebatch
from pixelweir.network.architecture import HIDDEN_LAYERS, LAYERS
from pixelweir.network.model import MICROBATCH_SIZE, Network
from pixelweir.operators.features import explode_array_columns
from pixelweir.operators.scoring import map_images, broadcast_network

# Number of evenly spaced order statistics kept per image and layer. The rank error is at most half
# their spacing within a batch: 0.8% for single-image batches and 0.02% for full batches.
QUANTILE_POINTS = 64


def _compute_activations(network: Network, pixels: np.ndarray) -> dict[str, np.ndarray]:
    """Return each layer's activations, shaped (position, image, channel)."""
    outputs = map(network.forward(pixels).output, LAYERS)
    return {
        layer: values.reshape(-1, *values.shape[-2:])
        for layer, values in zip(LAYERS, outputs)
    }


def _compute_layer_partials(
    images: DataFrame,
    network: Network,
    summarize: Callable[[str, np.ndarray], Mapping[str, object]],
    schema: str,
    layers: Sequence[str] = tuple(LAYERS),
) -> DataFrame:
    """Apply ``summarize`` to the activations, returning one row per layer and microbatch."""
    network_broadcast = broadcast_network(images.sparkSession, network)
    output_schema = StructType.fromDDL(f"layer string, {schema}")
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, MICROBATCH_SIZE):
            activations = _compute_activations(
                network_broadcast.value, as_matrix(batch["image"])
            )
            rows = [
                {"layer": layer, **summarize(layer, activations[layer])}
                for layer in layers
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return images.select("image").mapInArrow(process_partition, output_schema)


def sparsity(
    images: DataFrame, network: Network, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the fraction of activations that are exactly zero, per layer and image group."""

    def count_zeros(network, pixels):
        zero_masks = [
            values == 0 for values in _compute_activations(network, pixels).values()
        ]
        return {
            "n_values": np.tile(
                [mask.size // len(pixels) for mask in zero_masks], (len(pixels), 1)
            ),
            "n_zero": np.column_stack(
                [mask.sum(0, dtype=np.int32).sum(1) for mask in zero_masks]
            ),
        }

    schema = "n_values array<long>, n_zero array<long>"
    counts = map_images(
        images.select(*group_cols, "image"), network, count_zeros, schema
    )
    tag = lit([f"{layer}/sparsity" for layer in LAYERS])[col("layer")]
    return (
        explode_array_columns(counts, "layer")
        .groupBy(*group_cols, tag.alias("tag"))
        .agg(F.sum("n_values").alias("n_values"), F.sum("n_zero").alias("n_zero"))
        .withColumn("sparsity", col("n_zero") / col("n_values"))
    )


def compute_channel_statistics(images: DataFrame, network: Network) -> DataFrame:
    """Compute activation frequency and magnitude for each filter and hidden unit."""

    def summarize(_, values):
        max_per_image = values.max(axis=0)
        return {
            "n_values": values[..., 0].size,
            "n_zero": (values == 0).sum(axis=0, dtype=np.int32).sum(axis=0),
            "total": values.sum(axis=0).sum(axis=0, dtype=np.float64),
            "peak": max_per_image.max(axis=0).astype(np.float64),
            "n_active": np.count_nonzero(max_per_image, axis=0),
        }

    schema = (
        "n_values long, n_zero array<long>, total array<double>, peak array<double>, "
        "n_active array<long>"
    )
    partials = _compute_layer_partials(
        images, network, summarize, schema, HIDDEN_LAYERS
    )
    return (
        explode_array_columns(partials, "channel")
        .groupBy("layer", "channel")
        .agg(
            (F.sum("n_zero") / F.sum("n_values")).alias("sparsity"),
            (F.sum("total") / F.sum("n_values")).alias("mean_activation"),
            F.max("peak").alias("max_activation"),
            F.sum("n_active").alias("n_active_images"),
            (F.sum("n_active") == 0).alias("dead"),
        )
    )


def compute_histogram(
    images: DataFrame, network: Network, num_buckets: int = 30
) -> DataFrame:
    """Count each layer's activations in equal-width buckets between its minimum and maximum.

    The network runs twice, once for the range and once for the counts. That is cheaper than storing
    the activations, which are fifty times the size of the images.
    """
    partial_bounds = _compute_layer_partials(
        images,
        network,
        lambda _, values: {"low": float(values.min()), "high": float(values.max())},
        "low double, high double",
    )
    layer_bounds = (
        partial_bounds.groupBy("layer").agg(F.min("low"), F.max("high")).collect()
    )
    ranges = {layer: (low, high - low) for layer, low, high in layer_bounds}

    def summarize(layer, values):
        low, span = ranges[layer]
        above_min = values[values > low].astype(np.float64)
        bucket_ids = np.minimum(
            (num_buckets * (above_min - low) / span).astype(np.intp), num_buckets - 1
        )
        counts = np.bincount(bucket_ids, minlength=num_buckets)
        counts[0] += values.size - len(above_min)
        return {"low": low, "span": span, "n": counts}

    partials = _compute_layer_partials(
        images, network, summarize, "low double, span double, n array<long>"
    )
    bucket_counts = explode_array_columns(partials, "bucket").where(col("n") > 0)
    edges = [
        (col("low") + (col("bucket") + offset) * col("span") / num_buckets).alias(name)
        for offset, name in enumerate(["lo", "hi"])
    ]
    return bucket_counts.groupBy("layer", "bucket", *edges).agg(F.sum("n").alias("n"))


def compute_quantiles(
    images: DataFrame, network: Network, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of each layer's activations with a rank error of at most one percent."""

    def summarize(_, values):
        ordered = np.sort(values, axis=None)
        num_points = QUANTILE_POINTS * values.shape[1]
        ranks = (2 * np.arange(num_points) + 1) * len(ordered) // (2 * num_points)
        return {"n_values": len(ordered), "point": ordered[ranks].astype(np.float64)}

    partials = _compute_layer_partials(
        images, network, summarize, "n_values long, point array<double>"
    )
    estimates = (
        partials.select(
            "layer", "n_values", posexplode("point").alias("index", "point")
        )
        .groupBy("layer")
        .agg(
            F.sum(when(col("index") == 0, col("n_values"))).alias("n_values"),
            lit(list(percentiles)).alias("pct"),
            percentile_approx("point", [pct / 100 for pct in percentiles]).alias(
                "estimate"
            ),
        )
    )
    return explode_array_columns(estimates, "index").select(
        "layer", "pct", "n_values", "estimate"
    )

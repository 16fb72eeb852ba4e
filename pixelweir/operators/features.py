"""Extract per-image features from network stages, replacing ``image`` with array columns."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, posexplode

from pixelweir.network import layers
from pixelweir.network.model import OUTPUTS, Network
from pixelweir.operators.scoring import map_images


def with_stage_features(df: DataFrame, network: Network, stage: str) -> DataFrame:
    """Add the output of ``stage`` as ``features``, flattened in row, column, channel order."""
    if stage not in OUTPUTS:
        raise ValueError(f"stage must be one of {OUTPUTS}, not {stage!r}")

    def compute(network, pixels):
        output = network.forward(pixels, until=stage).output(stage)
        return {"features": output if output.ndim == 2 else layers.flatten(output)[0]}

    return map_images(df, network, compute, "features array<double>")


def with_class_scores(df: DataFrame, network: Network) -> DataFrame:
    """Add the ``logit`` and ``probability`` of every class, and the ``prediction``."""

    def compute(network, pixels):
        logits = network.forward(pixels).logits
        probabilities = np.exp(layers.log_softmax(logits))
        return {
            "logit": logits,
            "probability": probabilities,
            "prediction": logits.argmax(axis=1),
        }

    schema = "logit array<double>, probability array<double>, prediction int"
    return map_images(df, network, compute, schema)


def _flatten_spatial_dims(feature_maps: np.ndarray) -> np.ndarray:
    return feature_maps.reshape(-1, *feature_maps.shape[2:])


def _position_weighted_sum(values: np.ndarray) -> np.ndarray:
    return np.tensordot(np.arange(1.0, len(values) + 1), values, axes=1)


def summarize_filter_responses(df: DataFrame, network: Network) -> DataFrame:
    """Summarize each first-layer filter's responses, before and after bias and ReLU."""

    def compute(network, pixels):
        trace = network.forward(pixels, until="conv1")
        responses = _flatten_spatial_dims(trace.output("conv1/responses"))
        activations = _flatten_spatial_dims(trace.output("conv1"))
        return {
            "lowest": responses.min(axis=0),
            "highest": responses.max(axis=0),
            "map_check": _position_weighted_sum(np.abs(responses)),
            "rectified_sum": activations.sum(axis=0),
            "n_active": np.count_nonzero(activations, axis=0),
        }

    schema = (
        "lowest array<double>, highest array<double>, map_check array<double>, "
        "rectified_sum array<double>, n_active array<int>"
    )
    return map_images(df, network, compute, schema)


def summarize_normalized_responses(df: DataFrame, network: Network) -> DataFrame:
    """Summarize each channel of the first block after pooling and after normalization."""

    def compute(network, pixels):
        outputs = network.forward(pixels, until="norm1").outputs
        normalized = _flatten_spatial_dims(outputs["norm1"])
        return {
            "pooled_sum": _flatten_spatial_dims(outputs["pool1"]).sum(axis=0),
            "normed_max": normalized.max(axis=0),
            "normed_check": _position_weighted_sum(normalized),
            "normed_sum": normalized.sum(axis=0),
        }

    schema = (
        "pooled_sum array<double>, normed_max array<double>, normed_check array<double>, "
        "normed_sum array<double>"
    )
    return map_images(df, network, compute, schema)


def summarize_second_block_responses(df: DataFrame, network: Network) -> DataFrame:
    """Summarize each channel of the second block, which applies normalization before pooling."""

    def compute(network, pixels):
        outputs = network.forward(pixels, until="pool2").outputs
        pooled = _flatten_spatial_dims(outputs["pool2"])
        return {
            "rectified_sum": _flatten_spatial_dims(outputs["conv2"]).sum(axis=0),
            "normed_sum": _flatten_spatial_dims(outputs["norm2"]).sum(axis=0),
            "pooled_sum": pooled.sum(axis=0),
            "pooled_max": pooled.max(axis=0),
            "pooled_check": _position_weighted_sum(pooled),
        }

    schema = (
        "rectified_sum array<double>, normed_sum array<double>, pooled_sum array<double>, "
        "pooled_max array<double>, pooled_check array<double>"
    )
    return map_images(df, network, compute, schema)


def explode_array_columns(df: DataFrame, index_col: str) -> DataFrame:
    """Zip and explode all array columns, storing each element's position in ``index_col``."""
    array_cols = [name for name, dtype in df.dtypes if dtype.startswith("array")]
    other_cols = [name for name in df.columns if name not in array_cols]
    exploded_df = df.select(
        *other_cols, posexplode(arrays_zip(*array_cols)).alias(index_col, "_element")
    )
    return exploded_df.select(*other_cols, index_col, "_element.*")

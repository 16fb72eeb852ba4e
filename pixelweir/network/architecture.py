"""Widths, initialization and weight decay of the classifier's five trainable layers."""

import math
import zlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np

from pixelweir.domain import CHANNELS, FINE_CLASSES, IMAGE_SIDE
from pixelweir.network.layers import KERNEL_SIZE

# Tensors are stored, initialized and summed in chunks of this many values, in row-major order.
CHUNK_SIZE = 65_536

# Every task holds a full copy of the network, so its size must be bounded. This allows five
# times the size of the full-width network, or 400 MB in double precision.
MAX_PARAMETERS = 50_000_000

Tensors = dict[str, np.ndarray]


@dataclass(frozen=True)
class LayerConfig:
    """Initialization and weight decay settings for a layer."""

    sigma: float
    bias: float
    decay: float


# Trainable layers in network order, with the standard deviation of the initial weights, the
# initial bias and the weight decay.
LAYERS = {
    "conv1": LayerConfig(sigma=0.05, bias=0.0, decay=0.0),
    "conv2": LayerConfig(sigma=0.05, bias=0.1, decay=0.0),
    "local3": LayerConfig(sigma=0.04, bias=0.1, decay=0.004),
    "local4": LayerConfig(sigma=0.04, bias=0.1, decay=0.004),
    "softmax_linear": LayerConfig(sigma=1 / 256, bias=0.0, decay=0.0),
}
*HIDDEN_LAYERS, OUTPUT_LAYER = LAYERS
TENSOR_NAMES = [f"{layer}/{kind}" for layer in LAYERS for kind in ("weights", "biases")]
WEIGHT_DECAY = {f"{name}/weights": config.decay for name, config in LAYERS.items()}


@dataclass(frozen=True)
class LayerWidths:
    """The number of filters or units in each layer."""

    conv1: int
    conv2: int
    local3: int
    local4: int
    classes: int = FINE_CLASSES

    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Return the shape of each weight and bias tensor, keyed by name."""
        input_shapes = [
            (KERNEL_SIZE, KERNEL_SIZE, CHANNELS),
            (KERNEL_SIZE, KERNEL_SIZE, self.conv1),
            ((IMAGE_SIDE // 4) ** 2 * self.conv2,),
            (self.local3,),
            (self.local4,),
        ]
        shapes = {}
        for layer, fan_in, width in zip(
            LAYERS, input_shapes, astuple(self), strict=True
        ):
            shapes[f"{layer}/weights"] = (*fan_in, width)
            shapes[f"{layer}/biases"] = (width,)
        return shapes


# The two standard network sizes.
FULL_WIDTHS = LayerWidths(256, 128, 1024, 256)
SLIM_WIDTHS = LayerWidths(16, 12, 96, 48)

# Nearly as cheap as the slim network, but converges much faster from random initialization.
SMALL_WIDTHS = LayerWidths(16, 16, 128, 96)


def check_parameter_count(num_parameters: int) -> None:
    """Raise ``ValueError`` if the network is too large to collect or broadcast."""
    if num_parameters > MAX_PARAMETERS:
        raise ValueError(
            f"the network has {num_parameters:,} values; the limit is {MAX_PARAMETERS:,}"
        )


def init_chunk(tensor: str, shape: Sequence[int], chunk: int, seed: int) -> np.ndarray:
    """Initialize one chunk with constant biases or normal weights truncated at two sigma.

    Each chunk is seeded independently, so the result does not depend on which task generates it.
    """
    layer, kind = tensor.split("/")
    size = min(CHUNK_SIZE, math.prod(shape) - chunk * CHUNK_SIZE)
    if kind == "biases":
        return np.full(size, LAYERS[layer].bias, np.float32)
    rng = np.random.default_rng(
        [seed % 2**64, zlib.crc32(tensor.encode()), chunk, *shape]
    )
    values = rng.standard_normal(size, np.float32)
    while len(outliers := np.flatnonzero(np.abs(values) > 2)):
        values[outliers] = rng.standard_normal(len(outliers), np.float32)
    return values * np.float32(LAYERS[layer].sigma)


def init_tensors(
    widths: LayerWidths, seed: int, scale_by_fan_in: bool = False
) -> Tensors:
    """Initialize all weights and biases of a network.

    The default sigmas suit the full widths. ``scale_by_fan_in`` replaces them with
    ``sqrt(2 / fan_in)`` (He et al., 2015), which prevents vanishing activations at any width.
    """
    tensors = {}
    for name, shape in widths.shapes().items():
        num_chunks = math.ceil(math.prod(shape) / CHUNK_SIZE)
        chunks = [init_chunk(name, shape, chunk, seed) for chunk in range(num_chunks)]
        tensors[name] = np.concatenate(chunks).reshape(shape)
    if scale_by_fan_in:
        for name, config in LAYERS.items():
            weights = tensors[f"{name}/weights"]
            weights *= math.sqrt(2 / math.prod(weights.shape[:-1])) / config.sigma
    return tensors


def _sum_of_squares(tensor: np.ndarray) -> float:
    """Sum the squares in double precision, in chunks to avoid copying the whole tensor."""
    flat, total = tensor.reshape(-1), 0.0
    for start in range(0, len(flat), CHUNK_SIZE):
        chunk = flat[start : start + CHUNK_SIZE].astype(np.float64, copy=False)
        total += float(chunk @ chunk)
    return total


def weight_penalty(tensors: Tensors) -> float:
    """Compute the weight decay (L2) term of the training objective."""
    return sum(
        decay * _sum_of_squares(tensors[name]) / 2
        for name, decay in WEIGHT_DECAY.items()
        if decay
    )

"""Forward and backward passes on feature maps shaped (row, column, image, channel).

The spatial axes come first so that pooling slices are long contiguous runs and a transform along
one axis is a single matrix product. Every layer returns its output and a backward function that
maps the output gradient to the input gradient and, for trainable layers, the parameter gradient.
"""

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

KERNEL_SIZE = 5
KERNEL_RADIUS = KERNEL_SIZE // 2

# Local response normalization divides by (1 + NORM_SCALE * energy) ** 0.75, where energy is the
# sum of squares over the channels within NORM_RADIUS.
NORM_RADIUS = 4
NORM_SCALE = 0.001 / 9

# Long chains of element-wise operations process this many values at a time to stay in CPU cache.
_BLOCK_VALUES = 32_768
_BLOCK_CHANNELS = 32

LayerResult = tuple[np.ndarray, Callable]


def convolve_patches(maps: np.ndarray, filters: np.ndarray) -> LayerResult:
    """Convolve feature maps with few channels using im2col. The input gradient is not computed.

    Only the horizontal shifts are copied. The shifts of five adjacent rows form the patches of one
    output row, so patches are overlapping views and each row takes one matrix product per batch.
    """
    height, width, batch_size, channels = maps.shape
    padded = np.zeros(
        (height + 2 * KERNEL_RADIUS, channels, width + 2 * KERNEL_RADIUS, batch_size),
        maps.dtype,
    )
    padded[KERNEL_RADIUS:-KERNEL_RADIUS, :, KERNEL_RADIUS:-KERNEL_RADIUS] = (
        maps.transpose(0, 3, 1, 2)
    )
    shifted = np.stack(
        [padded[:, :, dx : dx + width] for dx in range(KERNEL_SIZE)], axis=1
    )
    filter_matrix = filters.reshape(-1, filters.shape[-1])
    windows = sliding_window_view(
        shifted.reshape(-1, width * batch_size), len(filter_matrix), axis=0
    )
    patches = windows[:: KERNEL_SIZE * channels]

    def backward(grad_output):
        row_grads = patches.mT @ grad_output.reshape(height, width * batch_size, -1)
        return None, row_grads.sum(axis=0).reshape(filters.shape)

    return (patches @ filter_matrix).reshape(height, width, batch_size, -1), backward


def dense(inputs: np.ndarray, weights: np.ndarray) -> LayerResult:
    """Multiply the inputs, one row per image, by a weight matrix."""

    def backward(grad_output):
        return (weights @ grad_output.T).T, inputs.T @ grad_output

    # For small batches, the product is faster with the large matrix on the left.
    return np.ascontiguousarray((weights.T @ inputs.T).T), backward


def _sum_per_channel(values: np.ndarray) -> np.ndarray:
    by_channel = values.reshape(-1, values.shape[-1])
    return np.ones(len(by_channel), values.dtype) @ by_channel


def add_bias(values: np.ndarray, biases: np.ndarray) -> LayerResult:
    """Add one bias per channel or unit."""
    tiled_biases = np.tile(biases, (values.shape[-2], 1))
    return values + tiled_biases, lambda grad_output: (
        grad_output,
        _sum_per_channel(grad_output),
    )


def rectify(values: np.ndarray, biases: np.ndarray) -> LayerResult:
    """Add the biases and apply ReLU. The gradient is zero wherever the output is zero."""
    activations, bias_backward = add_bias(values, biases)
    # NumPy compares against an array of zeros three times as fast as against a scalar zero.
    np.maximum(
        activations,
        np.zeros(activations.shape[-2:], activations.dtype),
        out=activations,
    )
    return activations, lambda grad_output: bias_backward(
        grad_output * (activations > 0)
    )


def _pool_axis(maps: np.ndarray, axis: int) -> LayerResult:
    def slice_axis(values, start=None, stop=None, stride=None):
        return values[(slice(None),) * axis + (slice(start, stop, stride),)]

    first, second, third = (slice_axis(maps, start, stride=2) for start in range(3))
    pooled = np.maximum(first, second)
    np.maximum(slice_axis(pooled, stop=-1), third, out=slice_axis(pooled, stop=-1))

    def backward(grad_output):
        grad_input = np.empty_like(maps)
        grad_first, grad_second, grad_third = (
            slice_axis(grad_input, start, stride=2) for start in range(3)
        )
        grad_remaining = grad_output - np.multiply(
            grad_output, first == pooled, out=grad_first
        )
        grad_remaining -= np.multiply(grad_remaining, second == pooled, out=grad_second)
        grad_third += slice_axis(grad_remaining, stop=-1)
        return grad_input

    return pooled, backward


def max_pool(maps: np.ndarray) -> LayerResult:
    """Apply 3x3 max pooling with stride 2. On ties, the first row-major maximum gets the gradient."""
    width_pooled, width_backward = _pool_axis(maps, 1)
    pooled, height_backward = _pool_axis(width_pooled, 0)
    return pooled, lambda grad_output: width_backward(height_backward(grad_output))


@cache
def _channel_band_matrix(channels: int, dtype: np.dtype) -> np.ndarray:
    indexes = np.arange(channels)
    return (NORM_SCALE * (abs(indexes[:, None] - indexes) <= NORM_RADIUS)).astype(dtype)


def _channel_window_sums(values: np.ndarray) -> np.ndarray:
    """Compute scaled sums over nearby channels as a band matrix product, skipping zero blocks."""
    band_matrix = _channel_band_matrix(values.shape[1], values.dtype)
    sums = np.empty_like(values)
    for start in range(0, len(band_matrix), _BLOCK_CHANNELS):
        block = slice(start, start + _BLOCK_CHANNELS)
        window = slice(max(start - NORM_RADIUS, 0), block.stop + NORM_RADIUS)
        np.matmul(values[:, window], band_matrix[window, block], out=sums[:, block])
    return sums


def _iter_pixel_blocks(*maps: np.ndarray) -> Iterator[list[np.ndarray]]:
    pixels = [values.reshape(-1, values.shape[-1]) for values in maps]
    block_size = max(1, _BLOCK_VALUES // pixels[0].shape[1])
    for start in range(0, len(pixels[0]), block_size):
        yield [values[start : start + block_size] for values in pixels]


def _damping(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    base = _channel_window_sums(np.square(values)) + 1
    return np.sqrt(np.sqrt(base)) / base, base


def normalize(maps: np.ndarray, keep_damping: bool = False) -> LayerResult:
    """Apply local response normalization across the channels of each pixel.

    ``keep_damping`` caches two extra values per element so the backward pass need not recompute them.
    """
    normalized = np.empty(maps.shape, maps.dtype)
    cached_damping = []
    for values, out in _iter_pixel_blocks(maps, normalized):
        factor, base = _damping(values)
        np.multiply(values, factor, out=out)
        if keep_damping:
            cached_damping.append((factor, base))

    def backward(grad_output):
        grad_input = np.empty(maps.shape, maps.dtype)
        for i, (values, grad_block, out) in enumerate(
            _iter_pixel_blocks(maps, grad_output, grad_input)
        ):
            factor, base = cached_damping[i] if keep_damping else _damping(values)
            grad_direct = grad_block * factor
            np.subtract(
                grad_direct,
                1.5 * values * _channel_window_sums(grad_direct * values / base),
                out=out,
            )
        return grad_input

    return normalized, backward


def flatten(maps: np.ndarray) -> LayerResult:
    """Flatten feature maps to one row per image, in (row, column, channel) order."""
    batch_first = maps.transpose(2, 0, 1, 3)

    def backward(grad_output):
        return np.ascontiguousarray(
            grad_output.reshape(batch_first.shape).transpose(1, 2, 0, 3)
        )

    return batch_first.reshape(len(batch_first), -1), backward


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Compute log class probabilities per image. Results are never positive and do not overflow."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def cross_entropy(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute the cross-entropy loss per image. Targets may be multi-hot or all zero."""
    return np.abs((targets * log_softmax(logits)).sum(axis=1))


def cross_entropy_gradient(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute the gradient of ``cross_entropy`` with respect to the logits."""
    targets = targets.astype(logits.dtype)
    return np.exp(log_softmax(logits)) * targets.sum(axis=1, keepdims=True) - targets

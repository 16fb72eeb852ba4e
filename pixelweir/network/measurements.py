"""Per-batch training metrics. Every metric is an array that can be summed across workers."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from pixelweir.network import layers
from pixelweir.network.architecture import LAYERS
from pixelweir.network.model import ForwardTrace

# A histogram bucket is the top ten bits of a 32-bit float: sign, exponent and one mantissa bit.
# The bucket edges are fixed, so no extra pass is needed to find the value range.
_BUCKET_SHIFT = 22
_NUM_BUCKETS = 2 ** (32 - _BUCKET_SHIFT)


class FitMetrics(NamedTuple):
    """Loss and accuracy totals over a set of examples."""

    examples: float = 0
    summed_loss: float = 0
    correct: float = 0

    @property
    def loss(self) -> float | None:
        return float(self.summed_loss / self.examples) if self.examples else None

    @property
    def accuracy(self) -> float | None:
        return float(self.correct / self.examples) if self.examples else None


def compute_fit_sums(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the ``FitMetrics`` fields for a scored batch as an array."""
    loss = layers.cross_entropy(logits.astype(np.float64), targets).sum()
    num_correct = np.count_nonzero(logits.argmax(axis=1) == targets.argmax(axis=1))
    return np.array(FitMetrics(len(logits), loss, num_correct), np.float64)


def _iter_activation_chunks(trace: ForwardTrace, layer: str) -> Iterator[np.ndarray]:
    """Yield a layer's activations, splitting feature maps by row to stay in CPU cache."""
    pre_activations = trace.output(f"{layer}/responses")
    chunk_size = 1 if pre_activations.ndim > 2 else len(pre_activations)
    for start in range(0, len(pre_activations), chunk_size):
        yield trace.output(layer, slice(start, start + chunk_size))


def activation_counts(trace: ForwardTrace) -> np.ndarray:
    """Count each layer's activations per histogram bucket. The last column counts exact zeros."""
    counts = np.zeros((len(LAYERS), _NUM_BUCKETS + 1), np.int64)
    for layer_counts, layer in zip(counts, LAYERS):
        for values in _iter_activation_chunks(trace, layer):
            buckets = (
                values.astype(np.float32, copy=False).view(np.uint32) >> _BUCKET_SHIFT
            )
            layer_counts[:-1] += np.bincount(buckets.ravel(), minlength=_NUM_BUCKETS)
            layer_counts[-1] += np.count_nonzero(values == 0)
    return counts


def compute_sparsities(counts: np.ndarray) -> dict[str, float]:
    """Return each layer's fraction of zeros, keyed by tag, from summed ``activation_counts``."""
    return {
        f"{layer}/sparsity": row[-1] / row[:-1].sum()
        for layer, row in zip(LAYERS, counts)
    }


def histogram_rows(counts: np.ndarray) -> Iterator[tuple[str, int, float, float, int]]:
    """Yield (layer, rank, lower edge, upper edge, count) for each non-empty bucket."""
    for layer, row in zip(LAYERS, counts):
        nonempty_buckets = np.flatnonzero(row[:-1])
        edges = (
            np.column_stack([nonempty_buckets, nonempty_buckets + 1]) << _BUCKET_SHIFT
        ).astype(np.uint32)
        edges = np.sort(edges.view(np.float32)).tolist()
        for rank, ((low, high), count) in enumerate(
            sorted(zip(edges, row[nonempty_buckets].tolist()))
        ):
            yield layer, rank, low, high, count

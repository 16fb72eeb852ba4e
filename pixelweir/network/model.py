"""The classifier: two convolution blocks, two hidden layers and a linear output layer."""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

import numpy as np
from numpy.typing import DTypeLike

from pixelweir.domain import CHANNELS, MAX_PIXEL, IMAGE_SIDE
from pixelweir.network import layers, spectral
from pixelweir.network.architecture import OUTPUT_LAYER, Tensors

# Layouts of a flat pixel vector: interleaved channels, or one plane per channel.
LAYOUTS = ("hwc", "chw")

# Stages in execution order, each with its layer function and parameter tensor name. Bias and ReLU
# do not change which value in a window is the maximum, so the first block pools first and applies
# them to only a quarter of the values.
STAGES = {
    "conv1/responses": (layers.convolve_patches, "conv1/weights"),
    "pool1/responses": (layers.max_pool, None),
    "pool1": (layers.rectify, "conv1/biases"),
    "norm1": (layers.normalize, None),
    "conv2/responses": (spectral.convolve, "conv2/weights"),
    "conv2": (layers.rectify, "conv2/biases"),
    "norm2": (layers.normalize, None),
    "pool2": (layers.max_pool, None),
    "flat": (layers.flatten, None),
    "local3/responses": (layers.dense, "local3/weights"),
    "local3": (layers.rectify, "local3/biases"),
    "local4/responses": (layers.dense, "local4/weights"),
    "local4": (layers.rectify, "local4/biases"),
    "softmax_linear/responses": (layers.dense, "softmax_linear/weights"),
    "softmax_linear": (layers.add_bias, "softmax_linear/biases"),
}
OUTPUTS = ["conv1", *STAGES]

_TRAINING_STAGES = STAGES | dict.fromkeys(
    ["norm1", "norm2"], (partial(layers.normalize, keep_damping=True), None)
)

# Images per forward pass. Bounds a task's memory use regardless of the batch size.
MICROBATCH_SIZE = 50

# Images per call to ``Network.logits``. The dense layers process them in one batch, which needs
# little memory and amortizes the cost of reading their weights.
SCORING_BATCH_SIZE = 8 * MICROBATCH_SIZE


def to_feature_maps(pixels: np.ndarray, layout: str) -> np.ndarray:
    """View flat pixel vectors, one per row, as feature maps shaped (row, column, image, channel)."""
    if layout == "hwc":
        return pixels.reshape(-1, IMAGE_SIDE, IMAGE_SIDE, CHANNELS).transpose(
            1, 2, 0, 3
        )
    if layout == "chw":
        return pixels.reshape(-1, CHANNELS, IMAGE_SIDE, IMAGE_SIDE).transpose(
            2, 3, 0, 1
        )
    raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")


@dataclass
class ForwardTrace:
    """The output and backward function of each stage, recorded during a forward pass."""

    tensors: Tensors
    outputs: Tensors = field(default_factory=dict)
    backwards: dict[str, Callable] = field(default_factory=dict)

    def output(self, name: str, rows: slice = slice(None)) -> np.ndarray:
        """Return one of the ``OUTPUTS``, optionally sliced along its first axis."""
        if name != "conv1":
            return self.outputs[name][rows]
        pre_activations = self.outputs["conv1/responses"][rows]
        return layers.rectify(pre_activations, self.tensors["conv1/biases"])[0]

    @property
    def logits(self) -> np.ndarray:
        return self.outputs[OUTPUT_LAYER]

    def gradients(self, targets: np.ndarray) -> Tensors:
        """Backpropagate the summed cross-entropy loss and return the gradient of every tensor."""
        param_grads = {}
        grad = layers.cross_entropy_gradient(self.logits, targets)
        for stage, (_, tensor_name) in reversed(STAGES.items()):
            if tensor_name:
                grad, param_grads[tensor_name] = self.backwards[stage](grad)
            else:
                grad = self.backwards[stage](grad)
        return param_grads


@dataclass(frozen=True, eq=False)
class Network:
    """The ten parameter tensors and their expected pixel layout. Computes in the tensors' dtype."""

    tensors: Tensors
    layout: str = "hwc"

    def __reduce__(self):
        # The cached filter spectrum is larger than the network, so each worker recomputes it.
        return Network, (self.tensors, self.layout)

    @property
    def dtype(self) -> np.dtype:
        return self.tensors[f"{OUTPUT_LAYER}/biases"].dtype

    @property
    def classes(self) -> int:
        return len(self.tensors[f"{OUTPUT_LAYER}/biases"])

    @property
    def parameters(self) -> int:
        return sum(tensor.size for tensor in self.tensors.values())

    @cached_property
    def fingerprint(self) -> str:
        """A hash of the weights, shapes and layout that is the same in float32 and float64."""
        digest = hashlib.sha256(self.layout.encode())
        for name, tensor in sorted(self.tensors.items()):
            digest.update(f"{name}{tensor.shape}".encode())
            digest.update(np.ascontiguousarray(tensor, np.float32))
        return digest.hexdigest()[:16]

    @cached_property
    def _operands(self) -> Tensors:
        spectrum = spectral.filter_spectrum(
            self.tensors["conv2/weights"], IMAGE_SIDE // 2
        )
        return self.tensors | {"conv2/weights": spectrum}

    def astype(self, dtype: DTypeLike) -> "Network":
        return Network(
            {k: v.astype(dtype) for k, v in self.tensors.items()}, self.layout
        )

    def forward(
        self, pixels: np.ndarray, until: str = OUTPUT_LAYER, for_gradients: bool = False
    ) -> ForwardTrace:
        """Scale a pixel matrix to [0, 1] and run the stages needed for the output named ``until``.

        ``for_gradients`` caches extra intermediates, which yields the same gradients faster.
        """
        trace = ForwardTrace(self.tensors)
        last_stage = "conv1/responses" if until == "conv1" else until
        x = self._scaled(pixels)
        for stage, (layer_fn, tensor_name) in (
            _TRAINING_STAGES if for_gradients else STAGES
        ).items():
            operands = [self._operands[tensor_name]] if tensor_name else []
            x, trace.backwards[stage] = layer_fn(x, *operands)
            trace.outputs[stage] = x
            if stage == last_stage:
                break
        return trace

    def logits(self, pixels: np.ndarray) -> np.ndarray:
        """Compute the same logits as ``forward`` without retaining intermediate outputs."""
        stages = list(STAGES)
        dense_start = stages.index("flat") + 1
        batches = (
            pixels[start : start + MICROBATCH_SIZE]
            for start in range(0, len(pixels), MICROBATCH_SIZE)
        )
        features = [
            self._through(stages[:dense_start], self._scaled(batch))
            for batch in batches
        ]
        return self._through(stages[dense_start:], np.concatenate(features))

    def _scaled(self, pixels: np.ndarray) -> np.ndarray:
        return to_feature_maps(pixels, self.layout) / self.dtype.type(MAX_PIXEL)

    def _through(self, stages: Sequence[str], x: np.ndarray) -> np.ndarray:
        for layer_fn, tensor_name in map(STAGES.get, stages):
            operands = [self._operands[tensor_name]] if tensor_name else []
            x = layer_fn(x, *operands)[0]
        return x

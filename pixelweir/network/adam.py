"""Training state and the Adam optimizer update (Kingma and Ba, 2015, section 2)."""

import math
from dataclasses import dataclass, field, replace

import numpy as np

from pixelweir.network.architecture import CHUNK_SIZE, WEIGHT_DECAY, Tensors
from pixelweir.network.model import Network

# Default learning rate, decay rates of the two moments, and epsilon to avoid division by zero.
LEARNING_RATE = 1e-4
BETA1 = 0.9
BETA2 = 0.999
EPSILON = 1e-8


@dataclass(frozen=True, eq=False)
class TrainingState:
    """A network and the state needed to resume training it.

    ``moments`` holds each tensor's stacked first and second moments, and is empty while they are zero.
    ``step`` counts optimizer updates. ``position`` counts the input parts consumed so far.
    """

    network: Network
    moments: Tensors = field(default_factory=dict)
    step: int = 0
    position: int = 0

    def updated(
        self, summed_gradients: Tensors, examples: int, rate: float
    ) -> "TrainingState":
        """Return the state after one Adam step on the mean batch loss plus weight decay."""
        step = self.step + 1
        rate *= math.sqrt(1 - BETA2**step) / (1 - BETA1**step)
        tensors, moments = {}, {}
        for name, tensor in self.network.tensors.items():
            stacked = np.empty((3, *tensor.shape), tensor.dtype)
            stacked[0], stacked[1:] = tensor, self.moments.get(name, 0)
            tensors[name], moments[name] = stacked[0], stacked[1:]
            gradient_sum = summed_gradients[name].reshape(-1)
            for start in range(0, tensor.size, CHUNK_SIZE):
                chunk = slice(start, start + CHUNK_SIZE)
                weights, first_moment, second_moment = stacked.reshape(3, -1)[:, chunk]
                gradient = gradient_sum[chunk] / examples
                gradient += WEIGHT_DECAY.get(name, 0.0) * weights
                first_moment += (1 - BETA1) * (gradient - first_moment)
                second_moment += (1 - BETA2) * (gradient * gradient - second_moment)
                weights -= rate * first_moment / (np.sqrt(second_moment) + EPSILON)
        network = Network(tensors, self.network.layout)
        return replace(self, network=network, moments=moments, step=step)

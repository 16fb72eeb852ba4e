"""A factorization machine (Rendle, 2010) that scores a text from the margins of its passages."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from pixelweir.llm.words import distinct

# Maximum log odds that benign text can subtract from a score, so padding cannot mask toxicity.
MAX_DISCOUNT = 4.0


class Passages(NamedTuple):
    """The terms present in each passage of a batch of texts, stored as flat arrays.

    ``terms`` holds the term ids in passage order, ``sizes`` the number of terms per passage, and
    ``counts`` the number of passages per text. Every word belongs to two overlapping passages, so
    each text has at least two.
    """

    terms: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray

    def sums(self, term_values: np.ndarray) -> np.ndarray:
        """Sum the rows of ``term_values`` over the terms of each passage."""
        non_empty = self.sizes > 0
        offsets = np.cumsum(self.sizes) - self.sizes
        sums = np.zeros((len(self.sizes), term_values.shape[1]), term_values.dtype)
        sums[non_empty] = np.add.reduceat(
            term_values.take(self.terms, 0), offsets[non_empty]
        )
        return sums

    def by_text(self, reduction: np.ufunc, passage_values: np.ndarray) -> np.ndarray:
        return reduction.reduceat(passage_values, np.cumsum(self.counts) - self.counts)

    def pooled(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's pooled margin and its gradient with respect to each passage margin.

        The maximum margin counts in full. The rest is summed and divided by the square root of the
        length, so weak signals across a text accumulate while noise does not grow. Benign passages
        lower the score, but by no more than ``MAX_DISCOUNT``.

        The gradient approximates the max with a softmax.
        """
        max_margins = self.by_text(np.maximum, margins)
        scale = np.sqrt(2 / self.counts)
        remainder = scale * (self.by_text(np.add, margins) / 2 - max_margins)
        scale[remainder <= -MAX_DISCOUNT] = 0
        passage_grads = np.exp(margins - np.repeat(max_margins, self.counts))
        passage_grads *= np.repeat(
            (1 - scale) / self.by_text(np.add, passage_grads), self.counts
        )
        passage_grads += np.repeat(scale / 2, self.counts)
        return max_margins + np.maximum(remainder, -MAX_DISCOUNT), passage_grads


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for proximal AdaGrad on the logistic loss.

    Learning rates decay linearly over the second half of training.

    ``sparsity`` is the L1 penalty on linear weights and ``shrinkage`` the L2 penalty on factors.
    Both scale with the square root of the number of non-toxic texts containing the term, as
    spurious correlations do. A rare toxic term is therefore learned from a few labels, while a
    common word needs many.

    Toxic texts are weighted by the ratio of non-toxic to toxic texts raised to ``balance``:
    0 disables class weighting, and 1 fully balances the classes.
    """

    rank: int = 4
    steps: int = 300
    batch_texts: int = 256
    bias_rate: float = 1.0
    rate: float = 0.7
    factor_rate: float = 0.2
    sparsity: float = 0.2
    shrinkage: float = 3.0
    balance: float = 0.5
    seed: int = 0


@dataclass
class FactorizationMachine:
    """A bias, a weight per term, and latent factors whose dot products weight term interactions."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, passages: Passages) -> np.ndarray:
        pooled, _ = passages.pooled(self._margins(passages)[0])
        return _sigmoid(self.bias + pooled)

    def _margins(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's margin and factor sums, computing all interactions in one pass."""
        adjusted_weights = self.weights - (self.factors**2).sum(1) / 2
        sums = passages.sums(np.column_stack([adjusted_weights, self.factors]))
        return sums[:, 0] + (sums[:, 1:] ** 2).sum(1) / 2, sums[:, 1:]

    def _gradients(
        self, passages: Passages, labels: np.ndarray, sample_weights: np.ndarray
    ) -> tuple:
        """Return the bias, weight and factor gradients of the weighted loss summed over texts."""
        margins, factor_sums = self._margins(passages)
        pooled, passage_grads = passages.pooled(margins)
        errors = sample_weights * (_sigmoid(self.bias + pooled) - labels)
        passage_grads *= np.repeat(errors, passages.counts)

        def sum_by_term(passage_values: np.ndarray) -> np.ndarray:
            repeated_values = np.repeat(passage_values, passages.sizes)
            return np.bincount(passages.terms, repeated_values, len(self.weights))

        weight_grads = sum_by_term(passage_grads)
        factor_grads = np.column_stack(
            [sum_by_term(passage_grads * factor) for factor in factor_sums.T]
        )
        return (
            errors.sum(),
            weight_grads,
            factor_grads - weight_grads[:, None] * self.factors,
        )


def fit(
    texts: Sequence[Passages],
    labels: np.ndarray,
    n_terms: int,
    config: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Fit to binary labels. If either class is missing, the model predicts the smoothed mean."""
    rng = np.random.default_rng(config.seed)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = FactorizationMachine(
        bias, np.zeros(n_terms), np.zeros((n_terms, config.rank))
    )
    if len(set(labels)) < 2:
        return model
    model.factors = rng.normal(0, 0.01, model.factors.shape)

    batch_size = min(config.batch_texts, len(texts))
    negative_terms = np.concatenate(
        [distinct(texts[index].terms) for index in np.flatnonzero(labels == 0)]
    )
    noise_scale = np.sqrt(np.bincount(negative_terms, minlength=n_terms))
    l1_penalty = config.sparsity * (noise_scale + 0.25)
    l2_penalty = config.shrinkage * (noise_scale + 1)[:, None]
    class_ratio = (len(labels) - labels.sum()) / labels.sum()
    sample_weights = (
        np.where(labels, class_ratio**config.balance, 1) * len(texts) / batch_size
    )
    rates, accumulators = (config.bias_rate, config.rate, config.factor_rate), (
        1.0,
        1.0,
        1.0,
    )
    for remaining_steps in range(config.steps, 0, -1):
        batch_indices = rng.choice(len(texts), batch_size, replace=False)
        passages = Passages(
            *map(np.concatenate, zip(*(texts[index] for index in batch_indices)))
        )
        grads = model._gradients(
            passages, labels[batch_indices], sample_weights[batch_indices]
        )
        accumulators = [acc + grad**2 for acc, grad in zip(accumulators, grads)]
        decay = min(1, 2 * remaining_steps / config.steps)
        step_sizes = [
            decay * rate / np.sqrt(acc) for rate, acc in zip(rates, accumulators)
        ]

        model.bias -= step_sizes[0] * grads[0]
        updated = model.weights - step_sizes[1] * grads[1]
        model.weights = np.sign(updated) * np.maximum(
            abs(updated) - step_sizes[1] * l1_penalty, 0
        )
        updated = model.factors - step_sizes[2] * grads[2]
        model.factors = updated / (1 + step_sizes[2] * l2_penalty)
    return model


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2

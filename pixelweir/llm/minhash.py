"""Shingling, MinHash signatures and task-local verification of candidate pairs."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from pixelweir.llm import words

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``min_percent`` percent. Each band has ``band_rows`` hashes, and the
    number of bands is chosen so that a pair exactly at the threshold is missed with probability at
    most ``miss_probability``. Signatures are then compared ``batch_hashes`` hashes at a time, and a
    pair is pruned once its posterior probability of reaching the threshold falls below
    ``miss_probability`` divided by the number of batches (BayesLSH-Lite, Satuluri and
    Parthasarathy, 2012).
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_rows: int = 6
    batch_hashes: int = 64
    miss_probability: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.min_percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "the similarity and the miss probability must be proper fractions"
            )

    @cached_property
    def bands(self) -> int:
        collision_prob = (self.min_percent / 100) ** self.band_rows
        return math.ceil(math.log(self.miss_probability) / math.log1p(-collision_prob))

    @cached_property
    def n_hashes(self) -> int:
        return self.bands * self.band_rows

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """Minimum matches required after each batch, keyed by the number of hashes compared."""
        batch_ends = [
            *range(self.batch_hashes, self.n_hashes, self.batch_hashes),
            self.n_hashes,
        ]
        min_posterior = self.miss_probability / len(batch_ends)
        return {
            n: int(np.searchsorted(self.posterior(n), min_posterior))
            for n in batch_ends
        }

    def posterior(self, n_compared: int) -> np.ndarray:
        """Return the probability that the similarity reaches the threshold, indexed by match count.

        With a uniform prior the posterior is a beta distribution, whose tail is a binomial sum.
        """
        threshold = self.min_percent / 100
        matches = np.arange(n_compared + 1)
        log_binom = np.cumsum(
            np.log([1, *((n_compared + 2 - matches[1:]) / matches[1:])])
        )
        log_probs = matches * np.log(threshold) + (n_compared + 1 - matches) * np.log1p(
            -threshold
        )
        return np.exp(log_binom + log_probs).cumsum()

    def shingle_sets(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
        """Yield the sorted 64-bit hashes of each text's distinct shingles.

        Texts are split on ASCII whitespace and A-Z is lowercased. A text shorter than
        ``shingle_words`` words produces one shingle, and a text with no words produces none.
        """
        rule = words.word_rule(r"[^\x20\x09-\x0D]", False)
        padding = self.shingle_words - 1
        for rows in words.block_slices(texts):
            tokens = words.Words.of(words.to_python_strings(texts[rows]), rule)
            hashes = tokens.hashes(words.lower_case("[A-Z]"))
            padded = np.insert(hashes, np.repeat(tokens.bounds[1:], padding), 0)
            shingles = words.window_hashes(padded, self.shingle_words)
            starts = tokens.bounds[:-1] + padding * np.arange(len(tokens.origins))
            sizes = np.maximum(tokens.counts - padding, tokens.counts > 0)
            for start, size in zip(starts.tolist(), sizes.tolist()):
                yield words.distinct(shingles[start : start + size])

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the low 16 bits of the minimum hash under each of ``n_hashes`` permutations."""
        min_hashes = np.full(self.n_hashes, 2**32 - 1, np.uint32)
        values = shingles.astype(np.uint32)[:, None]
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = values[start : start + _SHINGLE_BATCH_SIZE] * self._multipliers
            np.minimum(min_hashes, permuted.min(0), out=min_hashes)
        return min_hashes.astype("<u2")

    def plausible(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the indices of the candidate signatures that pass every pruning round."""
        active = np.arange(len(candidates))
        matches = np.zeros(len(candidates), np.int64)
        start = 0
        for stop, required in self.least_matches.items():
            matches += (candidates[active, start:stop] == signature[start:stop]).sum(1)
            active = active[matches >= required]
            matches = matches[matches >= required]
            start = stop
        return active

    def similar(self, shingles: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
        """Return a mask of the candidate sets whose exact Jaccard similarity meets the threshold."""
        sizes = np.array([len(candidate) for candidate in candidates])
        flattened = np.concatenate(candidates)
        is_shared = (
            shingles.take(np.searchsorted(shingles, flattened), mode="clip")
            == flattened
        )
        intersection = np.add.reduceat(
            is_shared, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        return 100 * intersection >= self.min_percent * (
            len(shingles) + sizes - intersection
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        random_ints = np.random.default_rng(self.seed).integers(
            2**32, size=self.n_hashes
        )
        return random_ints.astype(np.uint32) | np.uint32(1)


def fingerprint(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest of a sorted shingle set for exact-match deduplication."""
    return xxhash.xxh3_128_digest(shingles.tobytes())

"""Vectorized tokenization and hashing of text blocks within a single task."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

NUM_CODE_POINTS = 0x110000

_BLOCK_BYTES = 2**19
_SPAN_BATCH_SIZE = 2**13
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Character types for tokenization: separator, word character and single-character word.
_GAP, _INSIDE, _ALONE = 0, 1, 2


def code_point_ranges(of_class: str) -> list[tuple[int, int]]:
    """Return the half-open code point ranges matched by a regex character class."""
    all_chars = (
        np.arange(NUM_CODE_POINTS, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    return [match.span() for match in regex.finditer(f"{of_class}+", all_chars)]


@cache
def characters(of_class: str) -> np.ndarray:
    """Return a boolean mask of the code points in a regex character class."""
    mask = np.zeros(NUM_CODE_POINTS, bool)
    for start, stop in code_point_ranges(of_class):
        mask[start:stop] = True
    return mask


@cache
def word_rule(of_class: str, ideographs_alone: bool = True) -> np.ndarray:
    """Build a lookup table from code point to character type for tokenization.

    Words are runs of ``of_class``. With ``ideographs_alone``, each Han ideograph is its own word.
    """
    rule = np.where(characters(of_class), _INSIDE, _GAP).astype(np.uint8)
    if ideographs_alone:
        rule[characters(r"\p{Script=Han}") & characters(of_class)] = _ALONE
    return rule


@cache
def lower_case(of_class: str = r"[\p{Lu}\p{Lt}]") -> np.ndarray:
    """Build a lookup table that lowercases code points in the class and leaves others unchanged."""
    table = np.arange(NUM_CODE_POINTS, dtype=np.uint32)
    for code_point in np.flatnonzero(characters(of_class)):
        table[code_point] = ord(chr(code_point).lower()[0])
    return table


@dataclass(frozen=True)
class Words:
    """Word spans over texts concatenated into ``codes``, an array of code points.

    Text i starts at offset ``origins[i]`` and contains words ``bounds[i]:bounds[i + 1]``.
    """

    codes: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], rule: np.ndarray) -> "Words":
        joined = "\n".join(["", *texts, ""])
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        text_offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        char_types = rule[codes]
        boundaries = (
            np.flatnonzero(
                (char_types[1:] != char_types[:-1]) | (char_types[1:] == _ALONE)
            )
            + 1
        )
        is_word = char_types[boundaries[:-1]] != _GAP
        starts = boundaries[:-1][is_word]
        lengths = np.diff(boundaries)[is_word]
        return cls(
            codes,
            text_offsets[:-1],
            starts,
            lengths,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.origins)), self.counts)

    def hashes(self, case_map: np.ndarray) -> np.ndarray:
        return span_hashes(case_map[self.codes], self.starts, self.lengths)


def to_python_strings(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Convert a text column to Python strings. Nulls become empty and invalid UTF-8 is replaced."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast("large_binary").to_pylist()
    ]


def block_slices(
    texts: pa.Array | pa.ChunkedArray, block_bytes: int = _BLOCK_BYTES
) -> list[slice]:
    """Return row slices of about ``block_bytes`` bytes each. Individual texts are never split."""
    block_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1) // block_bytes
    )
    boundaries = [*np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist(), len(texts)]
    return [slice(*pair) for pair in pairwise(boundaries)]


def blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = _BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of about ``block_bytes`` bytes of ``text`` to bound memory use."""
    for batch in batches:
        for row_slice in block_slices(batch["text"], block_bytes):
            yield batch[row_slice]


def positions_within_groups(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given the group lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Many times faster than ``numpy.unique`` for integers."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values + _ODD_MULTIPLIER
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def span_hashes(
    codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each span of code points. Spans must be non-empty."""
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _SPAN_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SPAN_BATCH_SIZE)
        positions = positions_within_groups(lengths[batch])
        keys = (
            positions * NUM_CODE_POINTS
            + codes[np.repeat(starts[batch], lengths[batch]) + positions]
        )
        prefix_sums = np.cumsum(mixed(keys.view(np.uint64)))[
            np.cumsum(lengths[batch]) - 1
        ]
        hashes[batch] = np.diff(prefix_sums, prepend=np.uint64(0))
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= _ODD_MULTIPLIER
        combined += hashes[offset : offset + num_windows]
    return mixed(combined)


class HashIndex:
    """Matches large hash arrays against a small set of keys, using a bitmap as a prefilter."""

    _SIEVE_SHIFT = np.uint64(64 - 18)

    def __init__(self, keys: np.ndarray) -> None:
        self._order = np.argsort(keys)
        self._sorted = keys[self._order]
        self._sieve = np.zeros(2 ** (64 - int(self._SIEVE_SHIFT)), bool)
        self._sieve[keys >> self._SIEVE_SHIFT] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indexes of the matches in ``hashes`` and in the original key array."""
        candidates = np.flatnonzero(
            self._sieve[(hashes >> self._SIEVE_SHIFT).view(np.int64)]
        )
        ranks = np.searchsorted(self._sorted, hashes[candidates]).clip(
            max=len(self._sorted) - 1
        )
        is_match = self._sorted[ranks] == hashes[candidates]
        return candidates[is_match], self._order[ranks[is_match]]

"""Tokenize texts as templates, masking numbers, units and names as typed slots."""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from pixelweir.llm import words

LITERAL, NUMBER, UNIT, NAME = range(4)

# The token types masked in each mode. Names are detected by capitalisation, so a copy with
# different casing matches only in a mode that leaves names unmasked.
MASKING_MODES = ((), (NUMBER, UNIT), (NUMBER, UNIT, NAME))

# English number words, and the names and symbols of common units and currencies.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
UNIT_NAMES = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile acre
    milligram gram kilogram ounce pound ton tonne milliliter liter millilitre litre cup pint quart
    gallon second minute hour day week month year cent dollar euro rupee degree volt watt joule
""".split()
UNIT_SYMBOLS = """
    mm cm m km inch inches foot feet ft yd mi mg g kg oz lb lbs ml l gal ms sec min h hr hrs mph kph
    percent yen usd eur gbp celsius fahrenheit kw kwh kb mb gb
""".split()

_WORD_CHARACTERS = r"[\p{L}\p{M}\p{N}]"
_SHARP_S = "ß"


@dataclass(frozen=True)
class MaskedTokens:
    """Tokens for a block of texts, with adjacent slots of the same type merged into one token.

    ``values`` holds the hash of each slot's original value, and 0 for unmasked tokens. ``starts``
    and ``ends`` are code point offsets within each text. The tokens of text ``i`` run from
    ``bounds[i]`` to ``bounds[i + 1]``.
    """

    tokens: np.ndarray
    values: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def slots(self, positions: np.ndarray, width: int) -> np.ndarray:
        """Return one row of ``values`` for the window starting at each position."""
        return self.values[positions[:, None] + np.arange(width)].view(np.int64)


def tokenize_with_masks(texts: Sequence[str]) -> Iterator[MaskedTokens]:
    """Tokenize texts once per mode in ``MASKING_MODES``, ignoring case and punctuation.

    The same text gets different token hashes in each mode, so windows match only within a mode.
    """
    # Double the sharp s because its uppercase form is SS.
    expanded_texts = [text.replace(_SHARP_S, 2 * _SHARP_S) for text in texts]
    tokenized = words.Words.of(expanded_texts, words.word_rule(_WORD_CHARACTERS))
    hashes = tokenized.hashes(_build_case_fold_table())
    types = _classify_tokens(tokenized, hashes)

    inserted_positions = np.flatnonzero(tokenized.codes == ord(_SHARP_S))[1::2]
    text_starts, starts, ends = (
        offsets - np.searchsorted(inserted_positions, offsets)
        for offsets in (
            tokenized.origins,
            tokenized.starts,
            tokenized.starts + tokenized.lengths,
        )
    )
    text_starts = np.repeat(text_starts, tokenized.counts)
    starts = starts - text_starts
    ends = ends - text_starts

    for mode_index, slot_types in enumerate(MASKING_MODES):
        slots = np.flatnonzero(np.isin(np.arange(NAME + 1), slot_types)[types])
        tokens = hashes + np.uint64(mode_index)
        values = np.zeros_like(hashes)
        tokens[slots] = words.mixed(types[slots].astype(np.uint64))
        is_continuation = np.diff(slots, prepend=-2) == 1
        is_continuation &= (types[slots] == types[slots - 1]) & (
            text_starts[slots] == text_starts[slots - 1]
        )
        values[slots[~is_continuation]] = np.add.reduceat(
            hashes[slots], np.flatnonzero(~is_continuation)
        )
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[slots[is_continuation]] = False
        is_first, is_last = is_first[:-1], is_first[1:]
        bounds = tokenized.bounds - np.searchsorted(
            slots[is_continuation], tokenized.bounds
        )
        yield MaskedTokens(
            tokens[is_first], values[is_first], starts[is_first], ends[is_last], bounds
        )


def substitution_consistency(value_pairs: Iterable[tuple[int, int]]) -> float:
    """Score how consistently (original, replacement) slot values follow a single mapping.

    Whenever the original text repeats a value, the new text should repeat its replacement. Returns
    the fraction of repeat mentions for which it does, or 1 if there are none.
    """
    mention_counts, top_counts = Counter(), Counter()
    for (original, _), count in Counter(value_pairs).items():
        mention_counts[original] += count
        top_counts[original] = max(top_counts[original], count)
    n_repeats = mention_counts.total() - len(mention_counts)
    return (top_counts.total() - len(top_counts)) / n_repeats if n_repeats else 1.0


def _classify_tokens(tokenized: words.Words, hashes: np.ndarray) -> np.ndarray:
    first_chars = tokenized.codes[tokenized.starts]
    second_chars = tokenized.codes[tokenized.starts + 1]
    types = np.full(len(hashes), LITERAL, np.uint8)
    types[
        words.characters(r"\p{Lu}")[first_chars]
        & words.characters(r"\p{Ll}")[second_chars]
    ] = NAME
    lexicon, lexicon_types = _build_lexicon()
    matches, lexicon_indices = lexicon.find(hashes)
    types[matches] = lexicon_types[lexicon_indices]
    types[words.characters(r"\p{N}")[first_chars]] = NUMBER
    return types


@cache
def _build_lexicon() -> tuple[words.HashIndex, np.ndarray]:
    units = [*UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES), *UNIT_SYMBOLS]
    lexicon_words = words.Words.of(
        NUMBER_WORDS + units, words.word_rule(_WORD_CHARACTERS)
    )
    types = np.repeat([NUMBER, UNIT], [len(NUMBER_WORDS), len(units)])
    return words.HashIndex(lexicon_words.hashes(_build_case_fold_table())), types


@cache
def _build_case_fold_table() -> np.ndarray:
    table = words.lower_case().copy()
    table[[ord(_SHARP_S), ord("ς")]] = ord("s"), ord("σ")
    return table

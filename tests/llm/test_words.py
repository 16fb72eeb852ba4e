"""Property-based tests comparing the vectorized text helpers with pure-Python references."""

from itertools import groupby

import numpy as np
import pyarrow as pa
import regex
from hypothesis import example, given, settings
from hypothesis import strategies as st

from pixelweir.llm import templates, words
from pixelweir.llm.minhash import MinHash
from pixelweir.llm.toxicity import TermExtractor
from tests.llm.samples import ASCII_LOWER, split_words

FRAGMENTS = [*" \n\t.,aAß字😀\xa0", " ", " ", "Ann ", "BOB", "12", "two ", "km "]
blocks = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4
)
deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=300
)


def first_occurrence_indices(values):
    """Replace each value with the index of its first occurrence."""
    values = list(values)
    return [values.index(value) for value in values]


def classify_word(word):
    if word[0].isdigit() or word.lower() in templates.NUMBER_WORDS:
        return templates.NUMBER
    if word.lower() in templates.UNIT_SYMBOLS:
        return templates.UNIT
    return templates.NAME if regex.match(r"\p{Lu}\p{Ll}", word) else templates.LITERAL


def reference_tokens(text, slot_types):
    matches = regex.finditer(r"字|[^\W字]+", text)
    for kind, run in groupby(matches, lambda match: classify_word(match[0])):
        run = list(run)
        if kind in slot_types:
            yield kind, run[0].start(), run[-1].end()
        else:
            yield from ((match[0].casefold(), *match.span()) for match in run)


@deterministic_settings
@given(blocks)
@example([""])
def test_masked_tokens_and_spans_match_reference(texts):
    for slot_types, actual in zip(
        templates.MASKING_MODES, templates.tokenize_with_masks(texts), strict=True
    ):
        tokens_by_text = [list(reference_tokens(text, slot_types)) for text in texts]
        expected = [token for tokens in tokens_by_text for token in tokens]
        assert np.diff(actual.bounds).tolist() == list(map(len, tokens_by_text))
        assert list(zip(actual.starts, actual.ends)) == [
            token[1:] for token in expected
        ]
        assert first_occurrence_indices(actual.tokens) == first_occurrence_indices(
            token[0] for token in expected
        )


@deterministic_settings
@given(blocks)
@example([""])
def test_shingle_overlap_matches_word_bigram_overlap(texts):
    actual = [
        set(shingles)
        for shingles in MinHash(shingle_words=2).shingle_sets(pa.array(texts))
    ]
    tokens_by_text = [split_words(text.translate(ASCII_LOWER)) for text in texts]
    expected = [
        set(zip(tokens, tokens[1:])) or set(tokens) for tokens in tokens_by_text
    ]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@deterministic_settings
@given(blocks)
@example([""])
def test_each_vocabulary_word_appears_in_two_passages_of_its_text(texts):
    extractor = TermExtractor(stem_lengths=(), stride=1)
    passages = extractor.passages(texts, words.HashIndex(extractor.of(["字"])[1]))
    masks = [
        [False, *(w == "字" for w in regex.findall(r"字|[^\W字]+", t)), False]
        for t in texts
    ]
    expected = [sum(a or b for a, b in zip(mask, mask[1:])) for mask in masks]
    assert (
        passages.by_text(np.add, passages.sums(np.ones((1, 1)))[:, 0]).tolist()
        == expected
    )

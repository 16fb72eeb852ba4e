"""Tests for language identification, using synthetic languages that each have their own alphabet."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from pixelweir.llm import corpus, queries
from pixelweir.llm.language_id import fit_language_model, identify_languages, viterbi
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    awkward,
    documents,
    found,
    sort_rows,
    random_text,
    with_conflicting_columns,
)

ALPHABETS = {"en": "abdeghiklmnoprstu", "fr": "acéèfijlquvxz", "ru": "абвгдежиклмно"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, random_text(n, 100, ALPHABETS[lang]), lang, "a")
        for lang in ALPHABETS
        for n in range(20)
    ]
    edge_case_rows = [
        (None, None, "en", None),
        (7, random_text(7, 500, "αβγδε"), None, "a"),
    ]
    return fit_language_model(
        with_conflicting_columns(documents(spark, rows + edge_case_rows)), buckets=2**16
    )


def test_viterbi_finds_best_path_for_each_sequence():
    def score_path(scores, path):
        switches = sum(left != right for left, right in pairwise(path))
        return sum(row[state] for row, state in zip(scores, path)) - 0.7 * switches

    lengths = np.array([3, 0, 7, 1, 7, 0, 5])
    scores = np.random.default_rng(0).normal(size=(lengths.sum(), 3))
    paths = viterbi(scores, lengths, 0.7)
    offsets = np.cumsum(lengths)[:-1]
    for seq_scores, path in zip(np.split(scores, offsets), np.split(paths, offsets)):
        best_score = max(
            score_path(seq_scores, candidate)
            for candidate in product(range(3), repeat=len(seq_scores))
        )
        assert score_path(seq_scores, path) == pytest.approx(best_score)


def test_detects_spans_in_mixed_language_text(spark, model):
    segments = [
        (lang, random_text(lang, n, ALPHABETS[lang]))
        for lang, n in zip(ALPHABETS, (20, 60, 1))
    ]
    mixed_text = "😀 " + ". ".join(text for _, text in segments)
    loanword_text = f"{random_text(1, 20)} quézèx {random_text(2, 20)}"
    docs_df = documents(
        spark, [(1, mixed_text), (2, loanword_text), (3, "ЯЮЩ"), (4, "αβγ δε")]
    )
    rows = identify_languages(docs_df, model).orderBy("doc_id").collect()
    assert [
        (span.lang, mixed_text[span.start : span.end]) for span in rows[0].spans
    ] == segments
    assert rows[0].lang_pred == "fr" and 0.65 < rows[0].score < 0.8
    assert [tuple(span) for span in rows[1].spans] == [(0, len(loanword_text), "en")]
    # Unseen letters of a known script identify the language; an unknown script gives no signal.
    assert (rows[2].lang_pred, rows[2].score) == ("ru", 1.0)
    assert rows[3].lang_pred in ALPHABETS and rows[3].score == pytest.approx(1 / 3)


def test_handles_edge_case_rows(spark, model):
    without_letters = [(1, "12 345 ?!"), (2, "\u0301 \u0301")]
    rows = identify_languages(awkward(spark, without_letters), model).collect()
    undetermined = [
        (row.doc_id, row.score, row.spans) for row in rows if row.lang_pred == "und"
    ]
    assert sort_rows(undetermined) == sort_rows(
        (n, 0.0, []) for n in (1, 2, 101, 102, 103, None)
    )
    english_ids = [
        row[:1] for row in rows if row.lang_pred == "en" and row.score > 0.99
    ]
    assert {(104,), (105,), (106,), (None,)} <= set(english_ids)
    assert len(rows) == len(EDGE_CASE_DOCS) + 2 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_empty_model_predicts_undetermined(spark):
    predictions_df = identify_languages(
        awkward(spark), fit_language_model(documents(spark, []))
    )
    assert found(predictions_df.distinct(), "lang_pred", "score") == [("und", 0.0)] * 8


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="only 1 languages"):
        fit_language_model(awkward(spark), buckets=2**24)


def test_identifies_language_of_held_out_sample_documents(spark, sample_dir):
    expected_langs = dict(
        corpus.load(spark, sample_dir, "documents").select("doc_id", "lang").collect()
    )
    rows = queries.document_languages(spark, sample_dir).collect()
    assert len(rows) == len(expected_langs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == expected_langs[row.doc_id]
                for row in rows
                if row.held_out
            ]
        )
        > 0.98
    )

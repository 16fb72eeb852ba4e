"""The insults and target groups in these tests are meaningless placeholder words."""

import random
import zlib

import numpy as np
import pytest

from pixelweir.llm import corpus, queries
from pixelweir.llm.factorization import MAX_DISCOUNT, Passages, TrainingConfig
from pixelweir.llm.toxicity import (
    THRESHOLD,
    SamplingConfig,
    drop_toxic,
    fit_toxicity_model,
)
from pixelweir.tables import create_small_table
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    LONG_TEXT,
    awkward,
    documents,
    found,
    sort_rows,
    random_text,
)

LABELS_SCHEMA = "doc_id long, toxic int"
FILLER_WORDS = random_text("filler", 300).split()


def make_text_with_words(seed, *words):
    rng = random.Random(seed)
    all_words = rng.choices(FILLER_WORDS, k=12) + list(words)
    return " ".join(rng.sample(all_words, len(all_words)))


def make_tables(spark, examples):
    docs = documents(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    return docs, create_small_table(
        spark, [(n, label) for n, (_, label) in enumerate(examples)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def labelled(spark):
    return make_tables(
        spark,
        [
            (make_text_with_words(n, *["zork"] * (n < 60)), int(n < 60))
            for n in range(300)
        ],
    )


def test_learns_pairwise_interactions_that_additive_model_cannot(spark):
    # Each insult is toxic only when paired with its target group, so no single word predicts the label.
    pairs = [(insult, group) for insult in (0, 1) for group in (0, 1)] * 500
    examples = [
        (
            make_text_with_words(
                n, ("zork", "quux")[insult], ("elves", "gnomes")[group]
            ),
            int(insult == group),
        )
        for n, (insult, group) in enumerate(pairs)
    ]
    docs, labels = make_tables(spark, examples)

    def held_out_accuracy(config):
        model = fit_toxicity_model(
            docs, labels.filter("doc_id < 1600"), training=config
        )
        scores = docs.filter("doc_id >= 1600").select("doc_id", model.score()).collect()
        return np.mean([(score >= THRESHOLD) == examples[n][1] for n, score in scores])

    assert held_out_accuracy(TrainingConfig()) > 0.95
    assert held_out_accuracy(TrainingConfig(factor_rate=0)) < 0.65


def test_keeps_edge_case_rows_and_drops_long_text_with_one_insult(spark, labelled):
    docs = awkward(spark, [(1, f"{LONG_TEXT} ZORK!"), (None, "zork"), (105, "«Zork»")])
    filtered_df = drop_toxic(docs, fit_toxicity_model(*labelled))
    assert filtered_df.columns == docs.columns
    assert found(filtered_df, "doc_id", "text", "lang", "source") == sort_rows(
        EDGE_CASE_DOCS
    )


def test_pooling_accumulates_weak_signals_and_caps_padding_discount():
    def pool_margins(*margins):
        passages = Passages(
            np.zeros(0, int), np.zeros(len(margins), int), np.array([len(margins)])
        )
        return passages.pooled(np.array(margins, float))[0].item()

    assert pool_margins(5, 5) == pool_margins(5, 5, *[0] * 1000) == 5
    assert pool_margins(5, 5, *[-1] * 1000) == 5 - MAX_DISCOUNT
    assert pool_margins(*[1] * 32) == 1 + 15 / 4


def test_model_is_invariant_to_duplicates_null_labels_and_row_order(spark, labelled):
    docs, labels = labelled
    dirty_labels = labels.union(
        create_small_table(spark, [(None, 1), (99, None), (0, 0)], LABELS_SCHEMA)
    )
    dirty_docs = docs.union(docs).union(documents(spark, [(None, "zork"), (999, None)]))
    expected = fit_toxicity_model(docs, labels)
    actual = fit_toxicity_model(dirty_docs.repartition(5), dirty_labels)
    np.testing.assert_array_equal(expected.vocabulary, actual.vocabulary)
    np.testing.assert_array_equal(expected.machine.weights, actual.machine.weights)


@pytest.mark.parametrize(
    ("condition", "sampling", "score"),
    [
        ("false", SamplingConfig(), 1 / 2),
        ("toxic = 0", SamplingConfig(max_examples=8), 1 / 10),
        ("true", SamplingConfig(max_bytes=10), 1 / 2),
        ("true", SamplingConfig(max_text_bytes=10), 1 / 2),
    ],
)
def test_score_is_constant_when_a_class_is_missing(
    spark, labelled, condition, sampling, score
):
    docs, labels = labelled
    model = fit_toxicity_model(docs, labels.filter(condition), sampling=sampling)
    assert found(awkward(spark).select(model.score()).distinct()) == [
        (pytest.approx(score),)
    ]
    assert drop_toxic(documents(spark, []), model).isEmpty()


def test_classifies_held_out_sample_documents(spark, sample_dir):
    labels = dict(
        corpus.load(spark, sample_dir, "labels").select("doc_id", "toxic").collect()
    )
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted for row in held_out_rows if labels[row.doc_id]]) > 0.6
    assert (
        np.mean([row.predicted for row in held_out_rows if not labels[row.doc_id]])
        < 0.03
    )

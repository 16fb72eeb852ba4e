"""Train a toxicity classifier on labelled documents, and use it to score or filter a corpus."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    desc,
    lit,
    octet_length,
    sqrt,
    xxhash64,
)

from pixelweir import storage
from pixelweir.llm import corpus, factorization, words
from pixelweir.llm.factorization import FactorizationMachine, Passages, TrainingConfig
from pixelweir.llm.joins import with_join_hint
from pixelweir.session import configure

THRESHOLD = 0.7


@dataclass(frozen=True)
class TermExtractor:
    """Extracts terms from texts as 64-bit hashes of lowercased words and their stems.

    A stem is a word prefix whose length is in ``stem_lengths``. Passages are sliding windows of
    ``2 * stride`` words with 50% overlap, so only nearby terms interact.
    """

    stem_lengths: tuple[int, ...] = (4, 5, 6, 7)
    stride: int = 32

    def of(self, texts: Sequence[str]) -> tuple[words.Words, np.ndarray, np.ndarray]:
        """Return the tokenized texts, the hash of each term, and the index of its source word."""
        tokenized = words.Words.of(texts, words.word_rule(r"[\p{L}\p{M}\p{N}]"))
        codes = words.lower_case()[tokenized.codes]
        hashes = [words.span_hashes(codes, tokenized.starts, tokenized.lengths)]
        word_indices = [np.arange(len(tokenized.starts))]
        for length in self.stem_lengths:
            longer_words = np.flatnonzero(tokenized.lengths > length)
            lengths = np.full_like(longer_words, length)
            hashes.append(
                words.span_hashes(codes, tokenized.starts[longer_words], lengths)
            )
            word_indices.append(longer_words)
        return tokenized, np.concatenate(hashes), np.concatenate(word_indices)

    def passages(self, texts: Sequence[str], vocabulary: words.HashIndex) -> Passages:
        tokenized, hashes, word_indices = self.of(texts)
        passage_counts = tokenized.counts // self.stride + 2
        offsets = np.repeat(
            np.cumsum(passage_counts) - passage_counts, tokenized.counts
        )
        matches, term_ids = vocabulary.find(hashes)
        passage_ids = (
            offsets + words.positions_within_groups(tokenized.counts) // self.stride
        )[word_indices[matches]]
        packed_pairs = words.distinct(
            np.concatenate([(passage_ids + n) << 32 | term_ids for n in (0, 1)])
        )
        sizes = np.bincount(packed_pairs >> 32, minlength=passage_counts.sum())
        return Passages(packed_pairs.astype(np.int32), sizes, passage_counts)


@dataclass(frozen=True)
class SamplingConfig:
    """Limits on the training sample and vocabulary, which bound the data collected to the driver.

    Labelled texts are sampled whole by a seeded hash, up to ``max_examples`` and ``max_bytes``.
    Texts larger than ``max_text_bytes`` are excluded because they would dominate the sample.

    The vocabulary combines the ``n_leaning`` terms most associated with toxic texts (each must
    appear in at least ``min_toxic`` of them) and the ``n_common`` most frequent terms, which may
    matter only through pairwise interactions.
    """

    max_examples: int = 20_000
    max_bytes: int = 40 * 2**20
    max_text_bytes: int = 2**20
    n_leaning: int = 1024
    n_common: int = 1024
    min_toxic: int = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine over the term hashes in ``vocabulary``."""

    terms: TermExtractor
    vocabulary: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column | str = "text") -> Column:
        """Score toxicity from 0 to 1, combining the most toxic passage with evidence from the rest.

        Each row is scored independently, without a shuffle, regardless of text length. Null or
        empty text gets the score of a passage with no in-vocabulary terms.
        """

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocab_index = words.HashIndex(self.vocabulary)
            for texts in batches:
                scores = np.empty(len(texts))
                for rows in words.block_slices(texts):
                    passages = self.terms.passages(
                        words.to_python_strings(texts[rows]), vocab_index
                    )
                    scores[rows] = self.machine.probabilities(passages)
                yield pa.array(scores)

        return toxicity(text)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns and duplicates."""
    configure(docs.sparkSession)
    return docs.filter(model.score() < threshold)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    extractor: TermExtractor = TermExtractor(),
    sampling: SamplingConfig = SamplingConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` label in ``labels``.

    Null ids and null labels are skipped, and null text is treated as empty. Identical texts are
    deduplicated and count as toxic if any of their labels is positive. Other columns are ignored.
    With no labelled texts, or only one class, every text gets the smoothed toxic rate as its score.
    The model is independent of row order and partitioning.
    """
    configure(docs.sparkSession)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_index = words.HashIndex(vocabulary)
        for block in words.blocks(batches):
            passages = extractor.passages(
                words.to_python_strings(block["text"]), vocab_index
            )
            text_offsets = np.cumsum([0, *passages.counts])
            passage_offsets = np.concatenate([[0], np.cumsum(passages.sizes)])
            yield (
                block.drop_columns("text")
                .append_column(
                    "terms",
                    pa.ListArray.from_arrays(
                        passage_offsets[text_offsets], passages.terms
                    ),
                )
                .append_column(
                    "sizes", pa.ListArray.from_arrays(text_offsets, passages.sizes)
                )
            )

    with storage.staging_scope():
        examples = _sample_examples(docs, labels, sampling, training.seed)
        vocabulary = _build_vocabulary(examples, extractor, sampling)
        schema = "draw long, toxic int, terms array<int>, sizes array<long>"
        sample = examples.mapInArrow(extract_features, schema).toArrow()

    order = np.argsort(sample["draw"].to_numpy())
    features = [
        Passages(
            term_ids.values.to_numpy(), sizes.values.to_numpy(), np.array([len(sizes)])
        )
        for term_ids, sizes in zip(sample["terms"], sample["sizes"])
    ]
    targets = sample["toxic"].to_numpy()[order]
    model = factorization.fit(
        [features[row] for row in order], targets, len(vocabulary), training
    )
    return ToxicityModel(extractor, vocabulary, model)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, sampling: SamplingConfig, seed: int
) -> DataFrame:
    """Return a bounded training sample with columns ``draw`` (seeded hash), ``toxic`` and ``text``."""
    sampled_labels = (
        labels.select(
            "doc_id", (col("toxic").cast("int") != 0).cast("int").alias("toxic")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64(lit(seed), "doc_id"), "doc_id")
        .limit(sampling.max_examples)
    )
    texts = docs.select("doc_id", corpus.text_or_empty().alias("text"))
    examples = storage.stage(
        texts.join(with_join_hint(storage.stage(sampled_labels)), "doc_id")
        .filter(octet_length("text") <= sampling.max_text_bytes)
        .groupBy(xxhash64(lit(seed), "text").alias("draw"))
        .agg(F.max("toxic").alias("toxic"), F.min("text").alias("text"))
    )
    sizes = examples.select("draw", octet_length("text")).orderBy("draw")
    sample_keys, sizes = (
        column.to_numpy() for column in sizes.limit(sampling.max_examples).toArrow()
    )
    selected_keys = sample_keys[np.cumsum(sizes, dtype=np.int64) <= sampling.max_bytes]
    return examples.filter(
        col("draw") <= int(selected_keys[-1]) if len(selected_keys) else lit(False)
    )


def _build_vocabulary(
    examples: DataFrame, extractor: TermExtractor, sampling: SamplingConfig
) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches):
            tokenized, hashes, word_indices = extractor.of(
                words.to_python_strings(block["text"])
            )
            doc_indices = tokenized.owners[word_indices]
            _, first_indices = np.unique(
                hashes + doc_indices.astype(np.uint64), return_index=True
            )
            unique_terms, inverse = np.unique(
                hashes[first_indices].view(np.int64), return_inverse=True
            )
            n_toxic = np.bincount(
                inverse, block["toxic"].to_numpy()[doc_indices[first_indices]]
            ).astype(np.int64)
            yield pa.record_batch(
                {"term": unique_terms, "texts": np.bincount(inverse), "toxic": n_toxic}
            )

    counts = storage.stage(
        examples.mapInArrow(count_doc_frequencies, "term long, texts long, toxic long")
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .filter(col("texts") >= sampling.min_toxic)
    )
    toxic_rate = examples.agg(avg("toxic")).first()[0] or 0.0
    association = (col("toxic") - toxic_rate * col("texts")) / sqrt(col("texts") + 1)
    toxic_terms = counts.filter(
        (col("toxic") >= sampling.min_toxic) & (association > 0)
    )
    top_term_dfs = [
        toxic_terms.orderBy(association.desc(), "term").limit(sampling.n_leaning),
        counts.orderBy(desc("texts"), "term").limit(sampling.n_common),
    ]
    term_hashes = [row.term for df in top_term_dfs for row in df.collect()]
    return words.distinct(np.array(term_hashes, np.int64).view(np.uint64))

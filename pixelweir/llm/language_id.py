"""Identify the language of each text and of each span within mixed-language texts."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pixelweir.llm import words
from pixelweir.session import configure

UNDETERMINED = "und"

# Widely used Unicode scripts. All other letters fall into one catch-all script.
SCRIPTS = """
    Latin Greek Cyrillic Armenian Georgian Hebrew Arabic Ethiopic Devanagari Bengali Gurmukhi
    Gujarati Oriya Tamil Telugu Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Khmer Hangul
    Hiragana Katakana Han
""".split()

# Limits the size of the broadcast model, which takes four bytes per (bucket, language) cell.
MAX_MODEL_CELLS = 2**24

_NGRAM_LENGTHS = (1, 2, 3, 4)
_SMOOTHING = 0.01
_MIN_SCRIPT_SHARE = 0.01
_MAX_WORD_EVIDENCE = 8.0
_EXCLUDED_SCORE = -1e4
_SCORING_BLOCK_BYTES = 2**23

_RESULT_SCHEMA = (
    "doc_id long, lang_pred string, score double, "
    "spans array<struct<start: long, end: long, lang: string>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors (by word frequency), script usage and n-gram log likelihoods.

    ``log_likelihoods`` has one row per character n-gram hash bucket. ``writes`` has one row per
    script and marks the languages written in it.
    """

    languages: list[str]
    log_priors: np.ndarray
    writes: np.ndarray
    log_likelihoods: np.ndarray

    def word_scores(self, tokens: words.Words) -> np.ndarray:
        """Return each word's log likelihood per language, relative to its most likely language.

        Languages that do not use the word's script are excluded. If none remain, the word scores
        zero for every language. Other scores are clipped because the word may be a loanword.
        """
        _, unique_idx, inverse = np.unique(
            tokens.hashes(words.lower_case()), True, True
        )
        sums = np.zeros((len(unique_idx), len(self.languages)), np.float32)
        for buckets, counts in _hash_ngrams(
            tokens, unique_idx, len(self.log_likelihoods)
        ):
            starts = (np.cumsum(counts) - counts)[counts > 0]
            sums[counts > 0] += np.add.reduceat(
                self.log_likelihoods.take(buckets, 0), starts
            )

        allowed = self.writes[
            _build_script_table()[tokens.codes[tokens.starts[unique_idx]]]
        ]
        best = sums.max(1, keepdims=True, where=allowed, initial=sums.min(initial=0))
        scores = np.maximum((sums - best) / len(_NGRAM_LENGTHS), -_MAX_WORD_EVIDENCE)
        return (
            np.where(allowed, scores, _EXCLUDED_SCORE) * allowed.any(1, keepdims=True)
        )[inverse]


def fit_language_model(docs: DataFrame, buckets: int = 2**17) -> LanguageModel:
    """Fit a model from the script and character n-gram counts of rows with a non-null ``lang``.

    Each task aggregates its rows into one fixed-size count table. Null texts contribute nothing,
    duplicate rows are counted each time, and other columns are ignored. Raises ``ValueError`` if
    the model would exceed ``MAX_MODEL_CELLS``; reduce ``buckets`` to fit more languages.
    """
    configure(docs.sparkSession)
    labelled_df = docs.select("text", "lang").filter(col("lang").isNotNull())
    max_langs = MAX_MODEL_CELLS // buckets
    langs = sorted(
        row.lang
        for row in labelled_df.select("lang").distinct().limit(max_langs + 1).collect()
    )
    if len(langs) > max_langs:
        raise ValueError(f"{buckets} buckets leave room for only {max_langs} languages")
    shape = (buckets + len(SCRIPTS) + 1, len(langs))

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(shape, np.int64).reshape(-1)
        lang_to_id = dict(zip(langs, range(len(langs))))
        for block in words.blocks(batches):
            tokens = _extract_words(words.to_python_strings(block["text"]))
            lang_ids = np.array(
                [lang_to_id[lang] for lang in block["lang"].to_pylist()]
            )[tokens.owners]
            word_lang_keys = tokens.hashes(words.lower_case()) + lang_ids.astype(
                np.uint64
            )
            _, unique_idx, freqs = np.unique(
                word_lang_keys, return_index=True, return_counts=True
            )
            script_rows = buckets + _build_script_table()[
                tokens.codes[tokens.starts[unique_idx]]
            ].astype(np.int64)
            for rows, rows_per_word in [
                (script_rows, 1),
                *_hash_ngrams(tokens, unique_idx, buckets),
            ]:
                cells = rows * len(langs) + np.repeat(
                    lang_ids[unique_idx], rows_per_word
                )
                np.add.at(table, cells, np.repeat(freqs, rows_per_word))
        yield pa.record_batch(
            {"cell": np.flatnonzero(table), "times": table[table > 0]}
        )

    counts_df = (
        labelled_df.mapInArrow(count_features, "cell long, times long")
        .groupBy("cell")
        .sum("times")
    )
    cells, freqs = (column.to_numpy() for column in counts_df.toArrow())
    counts = np.zeros(shape, np.float32)
    counts.reshape(-1)[cells] = freqs
    ngram_counts = counts[:buckets]
    script_counts = counts[buckets:]
    n_words = script_counts.sum(0)
    return LanguageModel(
        langs,
        np.log((n_words + 1) / (n_words + 1).sum()),
        script_counts > _MIN_SCRIPT_SHARE * n_words,
        np.log(
            ngram_counts / np.maximum(ngram_counts.sum(0), 1)
            + np.float32(_SMOOTHING / buckets)
        ),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 20.0
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` for each row, without a shuffle.

    Words are assigned the languages that maximise their total score, minus ``switch_penalty`` per
    language switch. ``spans`` holds the ``start``, exclusive ``end`` and ``lang`` of each
    single-language run, with offsets in code points. ``lang_pred`` is the language covering the
    most letters, with ties broken by name. ``score`` is its fraction of the letters multiplied by
    its posterior probability on those letters.

    Texts that are null or contain no letters get ``und``, score 0 and no spans, as do all texts if
    the model has no languages. Texts are never truncated, null ids are passed through, and
    duplicate rows each get a result. Other columns are ignored; empty input returns no rows.
    """
    broadcast_model = configure(docs.sparkSession).sparkContext.broadcast(model)
    block_bytes = _SCORING_BLOCK_BYTES // max(len(model.languages), 2)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches, block_bytes):
            labels = _label(
                words.to_python_strings(block["text"]),
                broadcast_model.value,
                switch_penalty,
            )
            yield pa.record_batch({"doc_id": block["doc_id"], **labels})

    texts = docs.select(col("doc_id").cast("long"), "text")
    if not model.languages:
        texts = texts.withColumn("text", lit(""))
    return texts.mapInArrow(predict_batches, _RESULT_SCHEMA)


def viterbi(scores: np.ndarray, seq_lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Return the state (column) on the best path for each row of ``scores``.

    ``scores`` holds concatenated sequences of ``seq_lengths`` rows, which are decoded as a batch.
    Rows are packed by time step, longest sequence first, so each step is one vectorised operation
    on a slice.
    """
    positions = words.positions_within_groups(seq_lengths)
    batch_sizes = np.bincount(positions)
    offsets = np.cumsum(batch_sizes) - batch_sizes
    packed_idx = offsets[positions] + np.repeat(
        np.argsort(np.argsort(-seq_lengths, kind="stable")), seq_lengths
    )
    steps = list(zip(offsets.tolist(), offsets[1:].tolist(), batch_sizes[1:].tolist()))

    best = np.empty_like(scores)
    best[packed_idx] = scores
    for prev, curr, size in steps:
        prev_scores = best[prev : prev + size]
        best[curr : curr + size] += np.maximum(
            prev_scores - prev_scores.max(1, keepdims=True), -penalty
        )

    path, rows = best.argmax(1), np.arange(len(best))
    keep_state = best >= best[rows, path][:, None] - penalty
    for prev, curr, size in reversed(steps):
        prev_slice = slice(prev, prev + size)
        curr_states = path[curr : curr + size]
        np.copyto(
            path[prev_slice],
            curr_states,
            where=keep_state[rows[prev_slice], curr_states],
        )
    return path[packed_idx]


def _label(
    texts: Sequence[str], model: LanguageModel, penalty: float
) -> dict[str, pa.Array]:
    tokens = _extract_words(texts)
    langs = pa.array([*model.languages, UNDETERMINED])
    text_idx = tokens.owners
    has_words = tokens.counts > 0
    predictions = np.full(len(texts), len(model.languages))
    confidence = np.zeros(len(texts))
    path = np.zeros(0, np.int64)
    if has_words.any():
        scores = model.word_scores(tokens)
        first_word_idx = tokens.bounds[:-1][has_words]
        scores[first_word_idx] += model.log_priors
        path = viterbi(scores, tokens.counts, penalty)

        letter_counts = np.zeros((len(texts), len(model.languages)))
        np.add.at(letter_counts, (text_idx, path), tokens.lengths)
        predictions[has_words] = letter_counts[has_words].argmax(1)
        scores[path != predictions[text_idx]] = 0
        logits = np.add.reduceat(scores, first_word_idx, dtype=np.float64)
        odds = np.exp(logits - logits.max(1, keepdims=True))
        posterior = odds[np.arange(len(odds)), predictions[has_words]] / odds.sum(1)
        confidence[has_words] = (
            posterior
            * letter_counts[has_words].max(1)
            / letter_counts[has_words].sum(1)
        )

    span_bounds = np.flatnonzero(
        np.diff(text_idx * len(langs) + path, prepend=-1, append=-1)
    )
    first = span_bounds[:-1]
    last = span_bounds[1:] - 1
    text_offsets = tokens.origins[text_idx[first]]
    starts = tokens.starts[first] - text_offsets
    ends = (tokens.starts + tokens.lengths)[last] - text_offsets
    fields = {"start": starts, "end": ends, "lang": langs.take(path[first])}
    spans = pa.record_batch(fields).to_struct_array()
    return {
        "lang_pred": langs.take(predictions),
        "score": confidence,
        "spans": pa.ListArray.from_arrays(np.searchsorted(first, tokens.bounds), spans),
    }


def _extract_words(texts: Sequence[str]) -> words.Words:
    """Tokenise texts into runs of letters and combining marks, dropping mark-only runs."""
    tokens = words.Words.of(texts, words.word_rule(r"[\p{L}\p{M}]"))
    has_letter = np.logical_or.reduceat(
        words.characters(r"\p{L}")[tokens.codes], tokens.starts
    )
    bounds = np.concatenate([[0], np.cumsum(has_letter)])[tokens.bounds]
    starts = tokens.starts[has_letter]
    lengths = tokens.lengths[has_letter]
    return words.Words(tokens.codes, tokens.origins, starts, lengths, bounds)


def _hash_ngrams(
    tokens: words.Words, word_idx: np.ndarray, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the selected words' n-gram buckets and per-word n-gram counts for each length."""
    sizes = tokens.lengths[word_idx] + 2
    positions = words.positions_within_groups(sizes)
    remaining = np.repeat(sizes, sizes) - positions
    codes = words.lower_case()[
        tokens.codes[np.repeat(tokens.starts[word_idx] - 1, sizes) + positions]
    ]
    padded = words.mixed(
        np.where((positions == 0) | (remaining == 1), 0, codes).astype(np.uint64)
    )
    for length in _NGRAM_LENGTHS:
        hashes = words.window_hashes(padded, length)
        in_word_hashes = (
            hashes[remaining[: len(hashes)] >= length] >> np.uint64(32)
        ).view(np.int64)
        yield in_word_hashes * buckets >> 32, np.maximum(sizes - length + 1, 0)


@cache
def _build_script_table() -> np.ndarray:
    table = np.full(words.NUM_CODE_POINTS, len(SCRIPTS), np.uint8)
    for script_id, script in enumerate(SCRIPTS):
        for start, stop in words.code_point_ranges(rf"\p{{Script={script}}}"):
            table[start:stop] = script_id
    return table

"""Remove per-host boilerplate, and flag documents that are short, repetitive or mostly boilerplate."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from pixelweir import storage
from pixelweir.llm import corpus
from pixelweir.llm.expressions import (
    WORD_PATTERN,
    let,
    split_lines,
    strip_whitespace,
    total,
    words,
)
from pixelweir.llm.joins import skew_aware_join
from pixelweir.llm.lines import (
    count_documents,
    hash_lines,
    remove_lines,
    with_dropped_positions,
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
QUALITY_METRICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``apply_quality_rules``.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` percent of them are in repeated n-grams of ``repeat_window`` words.

    A line is boilerplate for a host if it appears in more than ``max_line_documents`` of the host's
    documents. For small hosts, ``min_line_documents`` is enough if the line appears in more than
    ``max_line_share`` of the host's documents.

    A document is marked ``depleted`` if boilerplate removal leaves fewer than ``min_words_left``
    words or less than ``min_share_left`` of its original word count.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_documents: int = 10
    min_line_documents: int = 4
    max_line_share: float = 0.5
    min_words_left: int = 10
    min_share_left: float = 0.3


def apply_quality_rules(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics, remove boilerplate lines per ``host``, and flag failing documents.

    Lines are compared after trimming, lowercasing and normalising numbers. For web pages, pass
    ``try_parse_url(url, 'HOST')`` as the host. Each output row contains:

    - ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
      ``n_dup_lines`` (lines that contain a word and duplicate an earlier line) and
      ``n_repeat_words`` (words in repeated n-grams), all computed on the original text;
    - ``base_failed``, ``depleted``, and ``kept``, which is true if neither flag is set;
    - ``n_lines_removed``, ``n_words_left`` and the cleaned ``text``. Texts are shuffled only if
      that column is used.

    Null or empty text has no words and fails. Null hosts are treated as a single host, and null ids
    are passed through. Duplicate rows count as one document and all get the same result. Texts are
    never truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = corpus.select_keyed_text(docs, xxhash64(host).alias("host"))
    line_hashes = hash_lines(texts, _normalise_line, "host")
    metrics = texts.select(
        "doc", "text", inline(array(_compute_metrics(col("text"), rules)))
    )
    n_words_removed = total(
        transform("dropped", lambda position: col("line_words")[position])
    )
    cleaned = with_dropped_positions(
        metrics, line_hashes, _find_boilerplate(line_hashes, rules)
    ).withColumn("n_words_left", col("n_words") - n_words_removed)

    n_words = col("n_words")
    n_words_left = col("n_words_left")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    too_few_words = (n_words_left < rules.min_words_left) | (
        n_words_left < rules.min_share_left * n_words
    )
    is_depleted = (n_words_left < n_words) & too_few_words
    return cleaned.select(
        "doc.doc_id",
        *QUALITY_METRICS,
        base_failed.alias("base_failed"),
        (~base_failed & ~is_depleted).alias("kept"),
        is_depleted.alias("depleted"),
        size("dropped").cast("long").alias("n_lines_removed"),
        "n_words_left",
        remove_lines(col("text"), col("dropped")).alias("text"),
    )


def _normalise_line(line: Column) -> Column:
    return regexp_replace(lower(strip_whitespace(line)), "[0-9]+", "0")


def _find_boilerplate(line_hashes: DataFrame, rules: QualityRules) -> DataFrame:
    n_docs = col("n_documents")
    exceeds_max = n_docs > rules.max_line_documents
    meets_min = n_docs >= rules.min_line_documents
    candidates = storage.stage(
        count_documents(line_hashes, "host", "line").filter(exceeds_max | meets_min)
    )
    host_counts = storage.stage(
        count_documents(line_hashes, "host").select("host", n_docs.alias("of_host"))
    )
    exceeds_share = meets_min & (n_docs > rules.max_line_share * col("of_host"))
    return skew_aware_join(candidates, host_counts, "host").filter(
        exceeds_max | exceeds_share
    )


def _compute_metrics(text: Column, rules: QualityRules) -> Column:
    """Return a struct of ``QUALITY_METRICS`` and the word count of each line."""
    lines_with_words = F.filter(
        split_lines(text), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_metrics(words_by_line: Column, all_words: Column) -> Column:
        counts = [
            size(all_words),
            length(concat_ws("", all_words)),
            regexp_count(text, lit(_SYMBOL_PATTERN)),
            let(
                lines_with_words,
                lambda lines: size(lines) - size(array_distinct(lines)),
            ),
            _count_repeated_words(all_words, rules.repeat_window),
        ]
        return struct(
            *(
                count.cast("long").alias(name)
                for name, count in zip(QUALITY_METRICS, counts)
            ),
            transform(words_by_line, lambda line: size(line)).alias("line_words"),
        )

    return let(
        transform(split_lines(text), words),
        lambda by_line: let(
            flatten(by_line), lambda all_words: build_metrics(by_line, all_words)
        ),
    )


def _count_repeated_words(all_words: Column, ngram_size: int) -> Column:
    """Count the words covered by an n-gram of ``ngram_size`` words that occurs more than once.

    A cheap hash check rules out most texts, which have no repeated n-grams. For the rest, the
    n-grams are sorted as strings so that duplicates are adjacent.
    """
    n_ngrams = size(all_words) - ngram_size + 1
    starts = sequence(lit(1), n_ngrams)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(all_words, start, ngram_size))
    )
    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", F.slice(all_words, start, ngram_size)).alias("words"),
            start.alias("start"),
        ),
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            previous = get(sorted_ngrams, i - 1)
            following = get(sorted_ngrams, i + 1)
            return (ngram["words"] == previous["words"]) | (
                ngram["words"] == following["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(sorted_starts: Column) -> Column:
        # The last n-gram has no successor, and ``least`` ignores the resulting null.
        return total(
            transform(
                sorted_starts,
                lambda start, i: least(
                    get(sorted_starts, i + 1) - start, lit(ngram_size)
                ),
            )
        )

    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(
            let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )

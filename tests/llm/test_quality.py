from collections import Counter

from pyspark.sql.functions import lit, try_parse_url

from pixelweir.llm import corpus, queries
from pixelweir.llm.quality import QUALITY_METRICS, apply_quality_rules
from tests.compare import shuffled_column_types
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    awkward,
    documents,
    found,
    sort_rows,
    random_text,
    split_words,
)

BASE_COLUMNS = ["doc_id", *QUALITY_METRICS, "base_failed"]


def reference_measures(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(spark):
    phrase = random_text("phrase", 9)
    extra_rows = [
        (1, f"{phrase} {random_text(1, 42)}\n{phrase}"),
        (2, f"{phrase} {random_text(2, 41)}\t{phrase}"),
        (3, "go " * 9),
        (4, "go " * 8),
        (5, "a#\n\n \n \na#\na# \n<a|b>\na#"),
        (6, "la " * 50_000),
    ]
    result_df = apply_quality_rules(awkward(spark, extra_rows))
    expected = [reference_measures(*row[:2]) for row in [*EDGE_CASE_DOCS, *extra_rows]]
    assert found(result_df, *BASE_COLUMNS) == sort_rows(expected)
    assert found(result_df.filter("kept"), "doc_id") == sort_rows(
        r[:1] for r in expected if not r[-1]
    )
    assert apply_quality_rules(documents(spark, [])).isEmpty()


def test_counts_boilerplate_per_host_and_rejects_depleted_documents(spark):
    footer = random_text("footer", 25)

    def make_pages(first_id, count, host, with_footer=True, n_words=30):
        suffix = f"\n Page {first_id} {footer}" if with_footer else ""
        return [
            (n, random_text(n, n_words) + suffix, None, host)
            for n in range(first_id, first_id + count)
        ]

    rows = [
        *make_pages(100, 10, "large"),
        *make_pages(150, 1, "large", n_words=11),
        *make_pages(160, 30, "large", with_footer=False),
        *make_pages(200, 10, "other"),
        *make_pages(200, 1, "other"),
        *make_pages(260, 30, "other", with_footer=False),
        *make_pages(300, 4, None),
        *make_pages(400, 3, "tiny"),
    ]
    results = {
        row.doc_id: row for row in apply_quality_rules(documents(spark, rows)).collect()
    }
    stripped_ids = {doc_id for doc_id, row in results.items() if row.n_lines_removed}
    assert stripped_ids == {*range(100, 110), 150, *range(300, 304)}
    assert (results[100].text, results[100].n_words_left) == (random_text(100, 30), 30)
    assert results[200].text.endswith(footer)
    assert [(r.doc_id, r.depleted) for r in results.values() if not r.kept] == [
        (150, True)
    ]


def test_accepts_host_parsed_from_url(spark):
    pages_df = spark.range(12).selectExpr(
        "id doc_id", "'Home' text", "concat('http://h', id div 11, '.example/', id) url"
    )
    result_df = apply_quality_rules(pages_df, try_parse_url("url", lit("HOST")))
    assert found(result_df.filter("n_lines_removed = 0"), "doc_id") == [(11,)]


def test_sample_corpus_metrics_match_reference_without_shuffling_text(
    spark, sample_dir
):
    result_df = queries.quality_verdicts(spark, sample_dir)
    assert shuffled_column_types(result_df, "n_words") and not shuffled_column_types(
        result_df, "text"
    )
    rows = (
        corpus.load(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert found(result_df, *BASE_COLUMNS) == sort_rows(
        reference_measures(*row) for row in rows
    )

"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import pytest

from pixelweir.llm import corpus, decontamination, queries
from pixelweir.llm.decontamination import drop_contaminated, find_leaks
from pixelweir.operators import partitioning
from pixelweir.tables import create_small_table
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    LONG_TEXT,
    awkward,
    documents,
    edited,
    found,
    sort_rows,
    random_text,
)

QUESTION_TEMPLATE = (
    "{a} walks {x} {u} to the market while {b} rides {y} {u} to the river. If {c} then "
    "walks another {z} {v} back home, how much farther than {d} has {e} gone"
)
SHORT_QUESTION = "what is the capital of that country"
PASSAGE = (
    f"die große straße {random_text('passage', 20)} weiß {random_text('more', 20)}"
)


def make_question(a="Alice", b="Bob", x=3, y=12, u="miles", **overrides):
    return QUESTION_TEMPLATE.format(
        **dict(a=a, b=b, c=a, d=b, e=a, x=x, y=y, z=x, u=u, v=u) | overrides
    )


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, make_question()),
        (2, PASSAGE),
        (2, PASSAGE),
        (7, PASSAGE),
        (None, SHORT_QUESTION),
    ]
    unusable_items = [(4, None), (5, ""), (6, "What is 2 + 2?")]
    return create_small_table(
        spark, items + unusable_items, corpus.SCHEMAS["benchmark"]
    )


@pytest.mark.parametrize("as_if_large", [False, True])
def test_flags_copies_and_consistent_variants(
    spark, benchmark, monkeypatch, as_if_large
):
    if as_if_large:
        monkeypatch.setattr(partitioning, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(decontamination, "_MAX_FILTER_CELLS", 1)
    variant = make_question("Mary Jane", "Chen", "twenty five", "1,250.5", "km")
    inconsistent = make_question(
        "Ida", "Tom", 5, 6, "km", c="Zoe", d="Yan", e="Xia", z=4, v="kg"
    )
    cases = {
        "copy": (make_question(), [1], False),
        "upper case": (PASSAGE.upper(), [2], False),
        "title case": (PASSAGE.title().replace(" ", ",\n"), [2], False),
        "edited": (edited(PASSAGE, 5, 2), [2], False),
        "part": (" ".join(PASSAGE.split()[5:18]), [2], False),
        "short item": (SHORT_QUESTION, [None], False),
        "variant": (variant, [1], True),
        "variant in lower case": (
            make_question(x=8, y=9, u="meters").lower(),
            [1],
            True,
        ),
        "two variants": (
            f"{variant} and {make_question('Ida', 'Tom', 5, 6)}",
            [1],
            True,
        ),
        "inconsistent": (inconsistent, None, None),
        "too little": (" ".join(PASSAGE.split()[5:17]), None, None),
        "generic": ("What is 2 + 2?", None, None),
    }
    prefix = f"😀 maß {random_text(0, 30)} "
    texts = [
        (n, f"{prefix}{case[0]} {random_text(1, 30)}")
        for n, case in enumerate(cases.values())
    ]
    rows = find_leaks(documents(spark, texts), benchmark).orderBy("doc_id").collect()
    for row, (name, (text, item_ids, reparameterised)) in zip(
        rows, cases.items(), strict=True
    ):
        leaks = [(leak.item_ids, leak.reparameterised) for leak in row.leaks]
        assert (row.contaminated, leaks) == (
            bool(item_ids),
            [(item_ids, reparameterised)] if item_ids else [],
        ), name
        if item_ids and name != "edited":
            assert row.leaks[0][:2] == (len(prefix), len(prefix) + len(text)), name


def test_does_not_match_across_document_boundaries(spark, benchmark):
    halves = [(1, "what is the capital"), (2, "of that country")]
    docs_df = documents(spark, halves, partitions=1).orderBy("doc_id").coalesce(1)
    assert find_leaks(docs_df, benchmark).filter("contaminated").isEmpty()


def test_keeps_edge_case_rows_unless_contaminated(spark, benchmark):
    contaminated_rows = [
        (1, f"{LONG_TEXT} {PASSAGE}"),
        (106, PASSAGE),
        (None, PASSAGE),
        (None, PASSAGE),
    ]
    docs_df = awkward(spark, contaminated_rows)
    clean_df = drop_contaminated(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    assert found(clean_df, "doc_id", "text", "lang", "source") == sort_rows(
        EDGE_CASE_DOCS
    )


def test_handles_empty_tables(spark, benchmark):
    assert find_leaks(documents(spark, []), benchmark).isEmpty()
    actual = found(
        find_leaks(awkward(spark), benchmark.limit(0)), "doc_id", "contaminated"
    )
    assert actual == sort_rows((row[0], False) for row in set(EDGE_CASE_DOCS))


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_dir
):
    items = [
        row.text.lower()
        for row in corpus.load(spark, sample_dir, "benchmark").collect()
    ]
    docs = corpus.load(spark, sample_dir, "documents").collect()
    expected = [
        (doc.doc_id, any(item in doc.text.lower() for item in items)) for doc in docs
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    leaks_df = queries.benchmark_leaks(spark, sample_dir)
    assert found(leaks_df, "doc_id", "contaminated") == sort_rows(expected)

from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pixelweir.llm import mixing, queries
from pixelweir.llm.apportionment import allocate_capped_shares, apportion_sainte_lague
from pixelweir.llm.mixing import MixConfig, mix_documents, plan_mix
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

SIZES = {"large": 6000, "small": 200, None: 1800}
RECIPE = MixConfig(
    {"large": 1, "small": 3, None: 2, "absent": 5}, block_words=10, shards=4
)


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, size in SIZES.items() for _ in range(size // 25)] + [
        "unwanted"
    ]
    return documents(
        spark,
        [(n, random_text(n, 25), None, source) for n, source in enumerate(sources)],
    )


@given(
    st.lists(st.tuples(st.integers(0, 12), st.integers(0, 30)), max_size=6),
    st.integers(0, 90),
)
def test_sainte_lague_matches_sequential_allocation(parties, seats):
    votes = [Fraction(vote, 3) for vote, _ in parties]
    limits = [limit for _, limit in parties]
    allocated = [0] * len(parties)
    for _ in range(seats):
        if eligible := [
            n for n, vote in enumerate(votes) if vote and allocated[n] < limits[n]
        ]:
            allocated[
                max(eligible, key=lambda n: votes[n] / (2 * allocated[n] + 1))
            ] += 1
    assert apportion_sainte_lague(votes, seats, limits) == allocated


def test_capped_shares_redistribute_excess():
    assert allocate_capped_shares([1, 2, 3, 0], Fraction(60), [99, 24, 6, 99]) == [
        30,
        24,
        6,
        0,
    ]
    assert allocate_capped_shares([1, 1], Fraction(60), [0, 10]) == [0, 10]


def test_each_shard_gets_its_quota_in_whole_blocks(docs):
    rows = plan_mix(docs, RECIPE).collect()
    targets = {"large": 2475, "small": 600, None: 4950, "unwanted": 0}
    assert {row.source: row.target for row in rows} == targets

    word_usage, quotas = Counter(), Counter()
    for row in rows:
        assert row.taken == sum(piece.n_words for piece in row.pieces)
        for shard, start, count in row.pieces:
            quotas[row.source, shard] += count
            word_usage.update(
                (row.source, row.doc_id, word) for word in range(start, start + count)
            )
    for source, size in SIZES.items():
        shard_quotas = [quotas[source, shard] for shard in range(4)]
        assert all(
            n % 10 == 0 and abs(n - targets[source] / 4) < 20 for n in shard_quotas
        )
        assert abs(sum(shard_quotas) - targets[source]) <= 10
        repeat_counts = {
            count
            for (word_source, _, _), count in word_usage.items()
            if word_source == source
        }
        assert repeat_counts <= {targets[source] // size, -(-targets[source] // size)}


def test_plan_depends_on_seed_but_not_partitioning(docs):
    plan = found(plan_mix(docs, RECIPE))
    assert found(plan_mix(docs.repartition(7), RECIPE)) == plan
    assert found(plan_mix(docs, replace(RECIPE, seed=1))) != plan


def test_mix_is_within_one_document_of_each_target(docs):
    doc_counts = dict(mix_documents(docs, RECIPE).groupBy("source").count().collect())
    assert doc_counts == pytest.approx({"large": 99, "small": 24, None: 198}, abs=1)


def test_text_column_is_shuffled_once(docs):
    assert shuffled_column_types(mix_documents(docs.checkpoint(), RECIPE), "text") == [
        "string"
    ]


def test_handles_edge_case_rows(spark):
    config = MixConfig(
        lambda sources: [1] * len(sources), budget_share=3, block_words=1
    )
    sizes = [(row[0], len(split_words(row[1]))) for row in set(EDGE_CASE_DOCS)]
    plan = found(plan_mix(awkward(spark), config), "doc_id", "size", "taken")
    assert plan == sort_rows((doc_id, size, 3 * size) for doc_id, size in sizes)

    mixed_df = mix_documents(awkward(spark), config)
    assert mixed_df.columns == awkward(spark).columns
    non_blank_rows = [row for row in set(EDGE_CASE_DOCS) if split_words(row[1])]
    assert found(mixed_df, "doc_id", "text", "lang", "source") == sort_rows(
        non_blank_rows * 3
    )
    assert mix_documents(documents(spark, []), config).isEmpty()


def test_rejects_invalid_configs(docs, monkeypatch):
    with pytest.raises(ValueError, match="not negative"):
        plan_mix(docs, MixConfig({"large": -1}))
    monkeypatch.setattr(mixing, "MAX_QUOTAS", 12)
    with pytest.raises(ValueError, match="only 3 sources"):
        plan_mix(docs, RECIPE)


def test_sample_corpus_mix_matches_cyclic_weights(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    weights = {
        name: 1 + n % 3 for n, name in enumerate(sorted({row.source for row in rows}))
    }
    share = sum(row.size for row in rows) / sum(weights.values())
    assert all(row.taken <= 3 * row.size for row in rows)
    for name, weight in weights.items():
        source_rows = [row for row in rows if row.source == name]
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert source_rows[0].target == pytest.approx(weight * share)
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 64

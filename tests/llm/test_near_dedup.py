import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from pixelweir.llm import corpus, near_dedup, queries
from pixelweir.llm.minhash import MinHash
from pixelweir.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from pixelweir.operators import partitioning
from tests.llm.samples import (
    ASCII_LOWER,
    EDGE_CASE_DOCS,
    LONG_TEXT,
    awkward,
    documents,
    edited,
    found,
    sort_rows,
    random_text,
    split_words,
)

MINHASH = MinHash(shingle_words=3, min_percent=85)


def brute_force_clusters(rows):
    shingle_sets = {}
    inverted_index = defaultdict(list)
    clusters = {}
    for doc_id, text in rows:
        words = split_words((text or "").translate(ASCII_LOWER))
        starts = range(max(len(words) - 2, bool(words)))
        shingle_sets[doc_id] = shingles = {tuple(words[i : i + 3]) for i in starts}
        clusters[doc_id] = {doc_id}
        for other_id, overlap in Counter(
            n for shingle in shingles for n in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 85 * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                merged = clusters[other_id] | clusters[doc_id]
                clusters.update(dict.fromkeys(merged, merged))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return sort_rows(
        (n, len(shingle_sets[n]), min(group), n == min(group))
        for n, group in clusters.items()
    )


def test_handles_threshold_boundary_short_texts_and_transitive_matches(spark):
    base = random_text("base", 102).split()
    chain = random_text("chain", 400).split()
    texts = [
        " ".join(base),
        " ".join(base[:87]),
        " ".join(base[16:]),
        "\t".join(base).upper(),
        *[
            "one",
            "ONE ",
            "one two",
            "two one",
            "one one",
            "one one one",
            "one " * 9,
            "É",
            "é",
        ],
        *[None, None, "", " "],
        *(" ".join(chain[i : i + 200]) for i in range(190, -1, -10)),
    ]
    rows = list(enumerate(texts))
    expected = brute_force_clusters(rows)
    assert [row for row in expected if row[0] in (1, 2)] == [
        (1, 85, 0, False),
        (2, 84, 2, True),
    ]
    assert found(find_near_duplicates(documents(spark, rows), MINHASH)) == expected


@pytest.mark.parametrize("broadcast_rows", [250_000, 0])
def test_finds_matches_across_blocks_of_oversized_bucket(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(near_dedup, "BLOCK_WEIGHT", 50_000)
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_ROWS", broadcast_rows)
    base = random_text("crowd", 150)
    similar = [edited(base, n, 1 + n % 3) for n in range(60)]
    dissimilar = [edited(base, 100 + n, 6) for n in range(20)]
    dissimilar_copies = [edited(text, 200 + n, 1) for n, text in enumerate(dissimilar)]
    rows = list(enumerate([*dissimilar, *similar, *similar[:10], *dissimilar_copies]))
    assert found(
        find_near_duplicates(documents(spark, rows), MINHASH)
    ) == brute_force_clusters(rows)


def test_skips_cross_block_comparison_for_copies_and_templated_pages(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "BLOCK_WEIGHT", 100_000)
    row_counts, original_links = [], near_dedup._links

    def links_spy(df, *args):
        row_counts.append(df.count())
        return original_links(df, *args)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    copies = [edited(random_text("copy", 300), n, 1) for n in range(300)]
    pages = [f"{random_text('template', 160)} {random_text(n, 40)}" for n in range(300)]
    clusters_df = find_near_duplicates(
        documents(spark, list(enumerate(copies + pages))), MINHASH
    )
    assert found(clusters_df.filter("kept"), "doc_id") == sort_rows(
        zip([0, *range(300, 600)])
    )
    assert row_counts[0] > 600 and row_counts[1] == 0


def test_keeps_one_row_per_edge_case_cluster(spark):
    copies = [
        (200, edited(LONG_TEXT, 1, 500)),
        (None, random_text("repeated", 40).upper()),
        (201, None),
    ]
    docs = awkward(spark, copies)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert found(deduped_df, "doc_id", "text") == sort_rows(
        {*(row[:2] for row in EDGE_CASE_DOCS), (201, None)}
    )
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(200_000) + 0.5) / 200_000
    for matches in (30, 50, 64):
        density = grid**matches * (1 - grid) ** (64 - matches)
        tail = density[grid >= 0.85].sum() / density.sum()
        assert math.isclose(MINHASH.posterior(64)[matches], tail, rel_tol=1e-3)


@pytest.mark.parametrize(("common", "survivors"), [(170, 300), (80, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(common, survivors):
    rng, count = np.random.default_rng(0), 0
    for _ in range(300):
        union = rng.integers(2**63, size=200).astype(np.uint64)
        set_size = (200 + common) // 2
        left = MINHASH.signature(union[:set_size])
        right = MINHASH.signature(union[-set_size:])
        shares_band = (left == right).reshape(MINHASH.bands, -1).all(1).any()
        assert shares_band or not survivors
        count += len(MINHASH.plausible(left, right[None]))
    assert count == survivors


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = (
        corpus.load(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert found(
        queries.near_duplicate_groups(spark, sample_dir)
    ) == brute_force_clusters(rows)

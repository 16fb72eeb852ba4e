"""Cluster near-duplicate documents without materialising all pairs within a cluster.

1. Compute a MinHash signature for each text in one pass. Texts with identical shingle sets form an
   equivalence class, represented in later steps by its first document.
2. Assign an anchor (the minimum member hash) to every LSH bucket with multiple members. Buckets
   with the same anchor form a *neighbourhood*, so each text is shuffled once per anchor rather than
   once per band or per pair.
3. Hash-partition each neighbourhood into blocks of bounded size. Within a block, a task prunes LSH
   candidates by posterior probability, verifies the rest on their full shingle sets and emits a
   spanning forest.
4. For *oversized* neighbourhoods, which span multiple blocks, filter out members with too many
   unique shingles to match any other. Then compare the members outside the largest connected
   component with all other members, one pair of blocks at a time.

A candidate pair is therefore skipped only if it is already connected or cannot match. The cost is
linear both for large clusters of duplicates and for many pages generated from one template.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from pixelweir import storage
from pixelweir.codecs.vectors import get_data_buffer
from pixelweir.llm import corpus, words
from pixelweir.llm.components import connected_components, relabel_nodes
from pixelweir.llm.joins import skew_aware_join, with_join_hint
from pixelweir.llm.minhash import MinHash, fingerprint

# Target block size in shingles, including a fixed overhead per document.
BLOCK_WEIGHT = 1_000_000
_DOCUMENT_WEIGHT = 4_000
_MIN_DOCS_PER_BLOCK = 4

# Approximate number of members per block that an oversized neighbourhood replicates to another block.
_BRIDGES_PER_BLOCK = 8


def find_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component of near duplicates, and that
    document is the one kept. A null, empty or blank text has no shingles and matches nothing.
    Duplicate rows count as one document and all get the same result. Null ids sort last, and ties
    on id are broken by text hash. Texts are never truncated, other columns are ignored, and empty
    input returns no rows.
    """
    return _label_components(docs, method).select(
        "doc.doc_id",
        "n_shingles",
        col("label.doc_id").alias("component_id"),
        (col("doc") == col("label")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by ``find_near_duplicates``.

    Duplicate rows of the kept document are also reduced to one.
    """
    labelled_df = _label_components(docs, method)
    kept_df = corpus.exclude_documents(
        docs, labelled_df.filter(col("doc") != col("label"))
    )
    if labelled_df.groupBy("doc").count().filter(col("count") > 1).isEmpty():
        return kept_df
    return corpus.packed(kept_df).dropDuplicates(["doc"]).select("row.*")


def _label_components(docs: DataFrame, method: MinHash) -> DataFrame:
    texts = corpus.select_keyed_text(docs)
    with storage.staging_scope():
        sketches = storage.stage(_compute_sketches(texts, method))
        classes = storage.stage(
            sketches.filter(col("n_shingles") > 0)
            .groupBy("fingerprint", "n_shingles", "signature")
            .agg(F.min("doc").alias("doc"), count("*").alias("copies"))
            .withColumn("tag", xxhash64("doc"))
        )
        members = storage.stage(_build_neighbourhoods(classes, method))
        candidates = storage.stage(_get_candidates(texts, classes, members))

        block_counts = members.groupBy("anchor").agg(
            _num_blocks(F.sum("weight")).alias("blocks")
        )
        oversized = storage.stage(block_counts.filter(col("blocks") > 1))
        labels = connected_components(
            _links(_build_intra_block_tiles(members, oversized), candidates, method)
        )
        if not oversized.isEmpty():
            oversized_members = storage.stage(
                skew_aware_join(members, oversized, "anchor", "left_semi")
            )
            linkable = storage.stage(
                _filter_linkable_members(oversized_members, candidates, method)
            )
            tiles = _build_cross_block_tiles(
                oversized_members, relabel_nodes(linkable, labels, "doc")
            )
            labels = connected_components(_links(tiles, candidates, method), labels)

        exact_dups = classes.filter(col("copies") > 1).withColumnRenamed("doc", "label")
        exact_dups = storage.stage(
            relabel_nodes(exact_dups.select("fingerprint", "label"), labels, "label")
        )
        nodes = sketches.select(
            "doc", "n_shingles", "fingerprint", col("doc").alias("own")
        )
        joined = skew_aware_join(
            relabel_nodes(nodes, labels, "own"),
            exact_dups,
            "fingerprint",
            "left",
            nodes,
        )
        label = coalesce("label", "own").alias("label")
        return joined.select("doc", "n_shingles", label).checkpoint()


def _compute_sketches(texts: DataFrame, method: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches):
            shingle_sets = list(method.shingle_sets(block["text"]))
            yield pa.record_batch(
                {
                    "doc": block["doc"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "fingerprint": [fingerprint(shingles) for shingles in shingle_sets],
                    "signature": [
                        method.signature(shingles).tobytes()
                        for shingles in shingle_sets
                    ],
                }
            )

    schema = (
        f"doc {corpus.KEY_TYPE}, n_shingles long, fingerprint binary, signature binary"
    )
    return texts.mapInArrow(sketch_batches, schema)


def _build_neighbourhoods(classes: DataFrame, method: MinHash) -> DataFrame:
    """Return one row per ``anchor`` and member ``tag``, with the ``bands`` in which they collide.

    A tag is a 64-bit hash of the document key. Tag collisions only produce extra candidates.
    """
    band_bytes = 2 * method.band_rows
    buckets = transform(
        sequence(lit(0), lit(method.bands - 1)),
        lambda band: xxhash64(
            band, substring("signature", band * band_bytes + 1, band_bytes)
        ),
    )
    entries = classes.select(
        "tag", "n_shingles", posexplode(buckets).alias("band", "bucket")
    )
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("tag").alias("anchor"), count("*").alias("size"))
        .filter(col("size") > 1)
    )
    max_weight = lit(BLOCK_WEIGHT // _MIN_DOCS_PER_BLOCK)
    weight = least(F.max("n_shingles") + _DOCUMENT_WEIGHT, max_weight)
    return (
        skew_aware_join(entries, storage.stage(shared_buckets.drop("size")), "bucket")
        .groupBy("anchor", "tag")
        .agg(collect_list("band").alias("bands"), weight.alias("weight"))
    )


def _get_candidates(
    texts: DataFrame, classes: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the text and signature of each document that belongs to a neighbourhood."""
    member_tags = with_join_hint(storage.stage(members.select("tag").distinct()))
    member_texts = texts.join(member_tags, xxhash64("doc") == col("tag"), "left_semi")
    signatures = classes.join(member_tags, "tag", "left_semi").select(
        "doc", "tag", "signature"
    )
    return member_texts.dropDuplicates(["doc"]).join(signatures.hint("merge"), "doc")


def _num_blocks(weight: Column) -> Column:
    return ceil(weight / BLOCK_WEIGHT)


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("anchor", "tag"), n_blocks)


def _build_intra_block_tiles(members: DataFrame, oversized: DataFrame) -> DataFrame:
    """Build one tile per block.

    A random sample of members (bridges) is replicated to a second block, which connects duplicate
    clusters that span blocks.
    """
    n_blocks = coalesce("blocks", lit(1))
    sample_hash = xxhash64("tag", "anchor")
    is_bridge = (n_blocks > 1) & (
        pmod(sample_hash, BLOCK_WEIGHT) < _BRIDGES_PER_BLOCK * col("weight")
    )
    primary = _assign_block(n_blocks)
    secondary = (primary + 1 + pmod(xxhash64(sample_hash), n_blocks - 1)) % n_blocks
    block_id = explode(
        when(is_bridge, array(primary, secondary)).otherwise(array(primary))
    )
    assignments = skew_aware_join(members, oversized, "anchor", "left").withColumn(
        "block", block_id
    )
    return assignments.select("tag", struct("anchor", "block").alias("tile"))


def _filter_linkable_members(
    oversized_members: DataFrame, candidates: DataFrame, method: MinHash
) -> DataFrame:
    """Return the ``tag`` and ``doc`` of members with enough shared shingles to possibly match.

    A shingle unique to one document lowers that document's Jaccard similarity in every comparison.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches):
            shingle_sets = list(method.shingle_sets(block["text"]))
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            shingles, unique_idx, doc_freqs = np.unique(
                np.concatenate(shingle_sets), True, return_counts=True
            )
            doc_idx = np.repeat(np.arange(len(shingle_sets)), sizes)[unique_idx]
            counts = {
                "shingle": shingles.view(np.int64),
                "holders": doc_freqs,
                "size": sizes[doc_idx],
            }
            yield pa.record_batch(
                counts | {name: block[name].take(doc_idx) for name in join_keys}
            )

    join_keys = ["tag", "text_hash"]
    tags = with_join_hint(storage.stage(oversized_members.select("tag").distinct()))
    docs = candidates.join(tags, "tag", "left_semi").select(
        "tag", "doc.text_hash", "doc", "text"
    )
    unlinkable = (
        docs.drop("doc")
        .mapInArrow(
            count_shingles,
            "shingle long, holders long, size long, tag long, text_hash long",
        )
        .groupBy("shingle")
        .agg(
            F.sum("holders").alias("holders"),
            *(F.max(k).alias(k) for k in ("size", *join_keys)),
        )
        .filter(col("holders") == 1)
        .groupBy("size", *join_keys)
        .count()
        .filter(100 * col("count") > (100 - method.min_percent) * col("size"))
    )
    return docs.join(unlinkable.hint("merge"), join_keys, "left_anti").select(
        "tag", "doc"
    )


def _build_cross_block_tiles(
    oversized_members: DataFrame, labelled_df: DataFrame
) -> DataFrame:
    """Build one tile per pair of blocks in each oversized neighbourhood.

    Pairs with both blocks in the largest component are skipped. ``labelled_df`` holds the tags to
    compare, each with the first ``doc`` of its component.
    """
    component = xxhash64(sort_array(collect_set("doc"))).alias("component")
    members = storage.stage(
        oversized_members.join(
            labelled_df.groupBy("tag").agg(component).hint("merge"), "tag"
        )
    )
    weight = col("weight")
    block_counts = (
        members.groupBy("anchor", "component")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("anchor")
        .agg(
            max_by("component", struct(weight, "component")).alias("largest"),
            _num_blocks(F.max(weight)).alias("inner"),
            _num_blocks(F.sum(weight) - F.max(weight)).alias("outer"),
        )
    )
    n_inner = col("inner")
    n_outer = col("outer")
    in_largest = col("component") == col("largest")
    partner_blocks = sequence(
        lit(0), when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
    )
    assignments = (
        skew_aware_join(
            members, storage.stage(block_counts.filter(n_outer > 0)), "anchor"
        )
        .withColumn(
            "block",
            when(in_largest, n_outer + _assign_block(n_inner)).otherwise(
                _assign_block(n_outer)
            ),
        )
        .withColumn("partner", explode(partner_blocks))
    )
    tile = struct("anchor", sort_array(array("block", "partner")).alias("blocks"))
    return assignments.select(
        "tag", tile.alias("tile"), "block", "partner", "component", "bands"
    )


def _links(tiles: DataFrame, candidates: DataFrame, method: MinHash) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        return _build_spanning_forest(tile.sort_by("doc"), method)

    tiled_candidates = candidates.join(with_join_hint(storage.stage(tiles)), "tag")
    schema = f"left {corpus.KEY_TYPE}, right {corpus.KEY_TYPE}"
    return tiled_candidates.groupBy("tile").applyInArrow(verify_tile, schema)


def _build_spanning_forest(tile: pa.Table, method: MinHash) -> pa.Table:
    """Verify a tile's candidate pairs and link each merged component to its first document.

    In cross-block tiles, a pair is verified only in the neighbourhood of its first matching band.
    """
    rows = np.arange(len(tile))
    is_cross_block = "partner" in tile.column_names
    signatures = np.frombuffer(
        get_data_buffer(tile["signature"].combine_chunks()), "<u2"
    )
    band_keys = words.window_hashes(signatures.astype(np.uint64), method.band_rows)
    band_keys = band_keys[:: method.band_rows].reshape(len(tile), -1)
    signatures = signatures.reshape(len(tile), -1)
    initial_roots = rows
    block = np.zeros_like(rows)
    partner = np.zeros_like(rows)
    if is_cross_block:
        _, unique_idx, inverse = np.unique(tile["component"].to_numpy(), True, True)
        initial_roots = unique_idx[inverse]
        block = tile["block"].to_numpy()
        partner = tile["partner"].to_numpy()

    roots, shingle_cache = initial_roots.copy(), {}
    for row in rows[:-1]:
        candidates = rows[
            (rows > row) & (roots != roots[row]) & (block == partner[row])
        ]
        band_matches = band_keys[candidates] == band_keys[row]
        shares_band = band_matches.any(1)
        if is_cross_block:
            shares_band &= np.isin(band_matches.argmax(1), tile["bands"][row].as_py())
        if not shares_band.any():
            continue
        candidates = candidates[shares_band]
        candidates = candidates[
            method.plausible(signatures[row], signatures[candidates])
        ].tolist()
        if not candidates:
            continue
        if uncached := [
            index for index in (row, *candidates) if index not in shingle_cache
        ]:
            shingle_cache.update(
                zip(uncached, method.shingle_sets(tile["text"].take(uncached)))
            )
        is_similar = method.similar(
            shingle_cache[row], [shingle_cache[index] for index in candidates]
        )
        if is_similar.any():
            roots_to_merge = np.append(roots[candidates][is_similar], roots[row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()

    reparented = rows[(initial_roots == rows) & (roots != rows)]
    return pa.table(
        {
            "left": tile["doc"].take(roots[reparented]),
            "right": tile["doc"].take(reparented),
        }
    )

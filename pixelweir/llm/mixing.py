"""Mix sources to target weights, sampling in blocks with a fixed word count.

Each source's documents are concatenated in a seeded random order, once per allowed repeat, and the
resulting stream is split into blocks. Sainte-Lague apportionment gives each source a whole number
of blocks in every shard. Blocks are then read consecutively from a seeded random offset, so no word
is repeated until the rest of its source has been used.
"""

import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    flatten,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from pixelweir import storage
from pixelweir.llm import corpus
from pixelweir.llm.apportionment import allocate_capped_shares, apportion_sainte_lague
from pixelweir.llm.expressions import total, word_count
from pixelweir.operators.ranking import with_running_totals
from pixelweir.tables import create_small_table

# The quota table has one entry per source and shard. It is computed on the driver and broadcast.
MAX_QUOTAS = 2**20

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` is either a mapping from source to weight, where missing sources default to zero, or
    a function that takes all sources (sorted by code point, nulls last) and returns their weights.
    The word budget is ``budget_share`` of the total word count and is allocated by weight. Each
    target is capped at ``max_repeats`` times its source's size, and the excess is redistributed.
    """

    weights: Weights
    budget_share: float = 1.0
    max_repeats: int = 3
    block_words: int = 64
    shards: int = 16
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Assign word ranges of each document to shards, without shuffling any text.

    Returns ``doc_id``, ``size`` in words, the source's ``source_size`` and ``target``, ``taken``
    (words sampled, including repeats), ``source``, ``copies`` (how often the middle word is
    sampled) and ``pieces``, each with a ``shard``, a zero-based ``first_word`` and ``n_words``. A
    source's sampled word count is within about one block of its target. The result depends only on
    the input rows and ``config``.

    A null or empty text has size 0 and is never sampled, while a long text spans multiple blocks.
    A null source is treated as its own source, and null ids are passed through. Rows are
    deduplicated on id, text and source. Other columns are ignored; empty input returns no rows.
    """
    plan = _build_mix_plan(docs, config)
    return plan.select("doc.doc_id", *plan.drop("doc").columns)


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mix as whole documents, emitting each one ``copies`` times with all its columns."""
    join_key = struct("doc", "source").cast(
        f"struct<doc: {corpus.KEY_TYPE}, source: string>"
    )
    copy_counts = _build_mix_plan(docs, config).select(join_key.alias("key"), "copies")
    keyed_docs = (
        corpus.packed(docs)
        .select("*", "row.source")
        .select(join_key.alias("key"), "row")
    )
    joined = keyed_docs.dropDuplicates(["key"]).join(copy_counts.hint("merge"), "key")
    return joined.select(inline(array_repeat("row", col("copies"))))


def _build_mix_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    sizes = (
        corpus.select_keyed_text(docs, "source")
        .withColumn("size", word_count(col("text")))
        .drop("text")
    )
    with storage.staging_scope():
        sizes = storage.stage(sizes.distinct().withColumn("group", struct("source")))
        quotas = _compute_source_quotas(sizes, config)
        randomised = sizes.withColumn("draw", xxhash64(lit(config.seed), "doc"))
        cumulative = with_running_totals(
            randomised, ["draw", "doc"], ["group"], {"through": "size"}
        )

    size, shard_bounds = col("size"), col("cuts")
    doc_offsets = transform(
        sequence(lit(0), lit(config.max_repeats - 1)),
        lambda repeat: repeat * col("source_size") + col("through") - size,
    )

    def split_by_shard(offset: Column) -> Column:
        def intersect_shard(shard_start: Column, shard: Column) -> Column:
            start = greatest(shard_start - offset, lit(0))
            length = least(shard_bounds[shard + 1] - offset, size) - start
            return struct(
                shard.alias("shard"), start.alias("first_word"), length.alias("n_words")
            )

        pieces = transform(F.slice(shard_bounds, 1, config.shards), intersect_shard)
        return F.filter(pieces, lambda piece: piece["n_words"] > 0)

    def is_midpoint_sampled(offset: Column) -> Column:
        midpoint = offset + shiftright(size, 1)
        return (
            (size > 0)
            & (shard_bounds[0] <= midpoint)
            & (midpoint < shard_bounds[config.shards])
        )

    joined = cumulative.join(broadcast(quotas), "group")
    return joined.withColumn(
        "pieces", flatten(transform(doc_offsets, split_by_shard))
    ).select(
        "doc",
        "size",
        "source_size",
        "target",
        total(col("pieces.n_words")).alias("taken"),
        "source",
        F.size(F.filter(doc_offsets, is_midpoint_sampled)).alias("copies"),
        "pieces",
    )


def _compute_source_quotas(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's size, target and ``cuts``, the shard boundaries in its word stream."""
    max_sources = MAX_QUOTAS // config.shards
    source_sizes = dict(
        sizes.groupBy("source").sum("size").limit(max_sources + 1).collect()
    )
    if len(source_sizes) > max_sources:
        raise ValueError(
            f"{config.shards} shards leave room for only {max_sources} sources"
        )
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    if callable(config.weights):
        weights = config.weights(sources)
    else:
        weights = [config.weights.get(source, 0) for source in sources]
    if len(weights) != len(sources) or min(weights, default=0) < 0:
        raise ValueError("each source needs one weight that is not negative")

    caps = [config.max_repeats * source_sizes[source] for source in sources]
    targets = allocate_capped_shares(
        weights, Fraction(config.budget_share) * sum(source_sizes.values()), caps
    )
    block_caps = [cap // config.block_words for cap in caps]
    total_blocks = round(sum(targets) / config.block_words)
    # A source's allocation never shrinks as the total grows, so these counts are non-decreasing.
    cumulative_blocks = [
        apportion_sainte_lague(
            targets, total_blocks * shard // config.shards, block_caps
        )
        for shard in range(config.shards + 1)
    ]

    rows = []
    for source, target, block_cap, counts in zip(
        sources, targets, block_caps, zip(*cumulative_blocks)
    ):
        start_block = random.Random(repr((config.seed, source))).randint(
            0, block_cap - counts[-1]
        )
        shard_bounds = [(start_block + count) * config.block_words for count in counts]
        rows.append(
            ({"source": source}, source_sizes[source], float(target), shard_bounds)
        )
    schema = "group struct<source: string>, source_size long, target double, cuts array<long>"
    return create_small_table(sizes.sparkSession, rows, schema)

"""Detect benchmark items in documents, even when their numbers, names or units were changed."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_set,
    expr,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pixelweir import storage
from pixelweir.codecs.vectors import to_arrow_array
from pixelweir.llm import corpus, templates, words
from pixelweir.llm.joins import skew_aware_join

_LEAKS_TYPE = (
    "array<struct<start: long, end: long, n_tokens: long, item_ids: array<long>, "
    "reparameterised: boolean>>"
)

# The Bloom filter uses a few 64-bit cells per benchmark window, capped at 32 MB.
_MAX_FILTER_CELLS = 2**22


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for leak detection. A token is either a literal word or a template slot.

    Texts are matched in sliding windows of ``window`` tokens, at least ``min_literals`` of which
    must be literal words. A shorter item forms a single window, and is skipped if it has fewer than
    ``min_window`` tokens because it would be indistinguishable from ordinary text.

    Matches at most ``max_gap`` tokens apart form a passage. A passage is a leak if it covers
    ``min_tokens`` tokens or ``min_share`` of an item, and its slot values have a
    ``templates.substitution_consistency`` of at least ``min_consistency``.
    """

    window: int = 8
    min_window: int = 6
    min_literals: int = 4
    max_gap: int = 16
    min_tokens: int = 13
    min_share: float = 0.8
    min_consistency: float = 0.5


def find_leaks(
    docs_df: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the ordered ``leaks`` for each document.

    ``benchmark`` has ``item_id`` and ``text``. A leak has a ``start`` and exclusive ``end`` in code
    points, ``n_tokens``, ``item_ids`` and a ``reparameterised`` flag. A window shared by several
    items is attributed to the shortest, with ties broken by id, so the join never fans out. Only
    windows that pass a bounded-size Bloom filter are shuffled.

    Null or empty text in either table matches nothing. Duplicate rows count as one document with
    one result, and null ids are passed through. Text is never truncated and other columns are
    ignored. Empty input produces no rows, and an empty benchmark produces no leaks.
    """
    leaks_df = _compute_leaks(docs_df, benchmark, rules)
    return leaks_df.select(
        "doc.doc_id", (size("leaks") > 0).alias("contaminated"), "leaks"
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated, keeping all columns."""
    return corpus.exclude_documents(
        docs_df, _compute_leaks(docs_df, benchmark, rules).where(size("leaks") > 0)
    )


def _compute_leaks(
    docs_df: DataFrame, benchmark: DataFrame, rules: LeakRules
) -> DataFrame:
    texts = corpus.select_keyed_text(docs_df)

    def detect_leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaks = [
                _matches_to_leaks(matches.as_py(), rules)
                for matches in batch["matches"]
            ]
            yield pa.record_batch(
                {"doc": batch["doc"], "leaks": pa.array(leaks, leaks_type)}
            )

    leaks_type = to_arrow_type(DataType.fromDDL(_LEAKS_TYPE))
    match = struct("reading", "position", "start", "end", "slots", "item")
    with storage.staging_scope():
        index = storage.stage(_build_benchmark_index(benchmark, rules))
        probes_df = storage.stage(_build_probe_windows(texts, index))
        matches = sort_array(collect_set(when(col("item").isNotNull(), match)))
        matches_df = (
            skew_aware_join(probes_df, index, "window", "left")
            .groupBy("doc")
            .agg(matches.alias("matches"))
        )
        return matches_df.mapInArrow(
            detect_leaks, f"doc {corpus.KEY_TYPE}, leaks {_LEAKS_TYPE}"
        ).checkpoint()


def _build_benchmark_index(benchmark: DataFrame, rules: LeakRules) -> DataFrame:
    """Return one row per distinct ``window`` hash, with its canonical occurrence as ``item``."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches):
            for tokenized in templates.tokenize_with_masks(
                words.to_python_strings(block["text"])
            ):
                sizes = np.diff(tokenized.bounds)
                item_indices = np.repeat(np.arange(len(sizes)), sizes)
                positions = words.positions_within_groups(sizes)
                for width in range(
                    min(rules.min_window, rules.window), rules.window + 1
                ):
                    has_width = np.minimum(sizes[item_indices], rules.window) == width
                    offsets = np.flatnonzero(
                        has_width & (positions + width <= sizes[item_indices])
                    )
                    offsets = offsets[
                        (tokenized.slots(offsets, width) == 0).sum(1)
                        >= rules.min_literals
                    ]
                    yield pa.record_batch(
                        {
                            "window": words.window_hashes(tokenized.tokens, width)[
                                offsets
                            ].view(np.int64),
                            "n_tokens": sizes[item_indices[offsets]],
                            "item_id": block["item_id"].take(item_indices[offsets]),
                            "position": positions[offsets],
                            "slots": to_arrow_array(tokenized.slots(offsets, width)),
                        }
                    )

    items_df = benchmark.select(col("item_id").cast("long"), "text")
    schema = (
        "window long, n_tokens long, item_id long, position long, slots array<long>"
    )
    canonical_item = F.min(struct("n_tokens", "item_id", "position", "slots"))
    return (
        items_df.mapInArrow(extract_windows, schema)
        .groupBy("window")
        .agg(canonical_item.alias("item"))
    )


def _build_probe_windows(texts: DataFrame, index: DataFrame) -> DataFrame:
    """Return the windows that may be in the index, plus one null-window row per document."""
    counts_by_width = dict(index.groupBy(size("item.slots")).count().collect())
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(index, sum(counts_by_width.values()))
    )

    def apply_bloom_filter(hashes: np.ndarray) -> np.ndarray:
        cells = bloom_broadcast.value[(hashes >> 18) & (len(bloom_broadcast.value) - 1)]
        offsets = np.flatnonzero((cells >> (hashes & 63)) & 1)
        for shift in (6, 12):
            offsets = offsets[
                (cells[offsets] >> ((hashes[offsets] >> shift) & 63)) & 1 == 1
            ]
        return offsets

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches):
            chunks = [pa.table({"doc": block["doc"]})]
            for variant_index, tokenized in enumerate(
                templates.tokenize_with_masks(words.to_python_strings(block["text"]))
            ):
                for width in counts_by_width or [1]:
                    hashes = words.window_hashes(tokenized.tokens, width).view(np.int64)
                    offsets = apply_bloom_filter(hashes)
                    offsets = offsets[
                        tokenized.owners(offsets)
                        == tokenized.owners(offsets + width - 1)
                    ]
                    doc_indices = tokenized.owners(offsets)
                    columns = {
                        "doc": block["doc"].take(doc_indices),
                        "window": hashes[offsets],
                        "reading": np.full(len(offsets), variant_index),
                        "position": offsets - tokenized.bounds[doc_indices],
                        "start": tokenized.starts[offsets],
                        "end": tokenized.ends[offsets + width - 1],
                        "slots": to_arrow_array(tokenized.slots(offsets, width)),
                    }
                    chunks.append(pa.table(columns))
            combined = pa.concat_tables(chunks, promote_options="default")
            yield from combined.combine_chunks().to_batches()

    window_schema = "window long, reading long, position long, start long, end long, slots array<long>"
    return texts.mapInArrow(
        extract_candidates, f"doc {corpus.KEY_TYPE}, {window_schema}"
    )


def _build_bloom_filter(index: DataFrame, n_windows: int) -> np.ndarray:
    """Build a blocked Bloom filter in which each window sets three bits of one cell.

    The low 18 bits of the window hash select those bits, and the next bits select the cell.
    """
    cells = np.zeros(
        min(2 ** (n_windows.bit_length() + 1), _MAX_FILTER_CELLS), np.int64
    )
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int((window >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    cell_index = shiftright("window", 18).bitwiseAND(len(cells) - 1)
    indices, values = index.groupBy(cell_index).agg(bit_or(bitmask)).toArrow().columns
    cells[indices.to_numpy()] = values.to_numpy()
    return cells


def _matches_to_leaks(matches: list[dict], rules: LeakRules) -> list[dict]:
    """Convert one document's sorted matches to leaks, merging any that overlap."""
    leaks = filter(
        None,
        (
            _passage_to_leak(passage, rules)
            for passage in _group_into_passages(matches, rules)
        ),
    )
    merged = []
    for leak in sorted(
        leaks, key=lambda leak: (leak["start"], leak["reparameterised"])
    ):
        if not merged or leak["start"] >= merged[-1]["end"]:
            merged.append(leak)
        else:
            previous = merged[-1]
            longest = max(previous, leak, key=lambda candidate: candidate["n_tokens"])
            end = max(previous["end"], leak["end"])
            merged[-1] = longest | {"start": previous["start"], "end": end}
    return merged


def _group_into_passages(matches: list[dict], rules: LeakRules) -> list[list[dict]]:
    passages, prev_variant, prev_end = [], None, 0
    for match in matches:
        if (
            match["reading"] != prev_variant
            or match["position"] > prev_end + rules.max_gap
        ):
            passages.append([])
        passages[-1].append(match)
        prev_variant = match["reading"]
        prev_end = match["position"] + len(match["slots"])
    return passages


def _passage_to_leak(passage: list[dict], rules: LeakRules) -> dict | None:
    """Build a leak from the runs with consistent slot values, or return None if coverage is too low.

    A run of matches ends where its item restarts, so a list of variants of one question is
    reported as a single leak.
    """
    runs, run_by_item = [], {}
    for match in passage:
        item_id = match["item"]["item_id"]
        position = match["item"]["position"]
        if (
            item_id not in run_by_item
            or position <= run_by_item[item_id][-1]["item"]["position"]
        ):
            run_by_item[item_id] = []
            runs.append(run_by_item[item_id])
        run_by_item[item_id].append(match)

    accepted, covered_positions, is_reparameterised = [], set(), False
    for run in runs:
        aligned_slots = {}
        for match in run:
            slot_pairs = zip(match["item"]["slots"], match["slots"])
            aligned_slots.update(enumerate(slot_pairs, match["position"]))
        substitutions = [
            (original, new) for original, new in aligned_slots.values() if original
        ]
        if templates.substitution_consistency(substitutions) >= rules.min_consistency:
            accepted += run
            covered_positions.update(aligned_slots)
            is_reparameterised |= any(
                original != new for original, new in substitutions
            )

    item_thresholds = (
        rules.min_share * match["item"]["n_tokens"] for match in accepted
    )
    if len(covered_positions) < min([rules.min_tokens, *item_thresholds]):
        return None
    return {
        "start": min(match["start"] for match in accepted),
        "end": max(match["end"] for match in accepted),
        "n_tokens": len(covered_positions),
        "item_ids": list(dict.fromkeys(match["item"]["item_id"] for match in accepted)),
        "reparameterised": is_reparameterised,
    }

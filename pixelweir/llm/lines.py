"""Count lines across documents by hash and remove selected lines by position."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from pixelweir import storage
from pixelweir.llm.expressions import let, split_lines
from pixelweir.llm.joins import skew_aware_join


def hash_lines(
    texts: DataFrame, normalise: Callable[[Column], Column], *scope_cols: str
) -> DataFrame:
    """Stage ``doc``, ``position`` and a 128-bit ``line`` hash for each non-blank line.

    The hash includes ``scope_cols``, so identical lines match only within the same scope.
    """
    exploded = texts.select("doc", *scope_cols, posexplode(split_lines(col("text"))))
    # Filter with explode, because a filter on a plain column would normalise each line twice.
    normalised = explode(array_remove(array(normalise(col("col"))), ""))
    hash_parts = [
        xxhash64(lit(part), *scope_cols, "normal").alias(part)
        for part in ("high", "low")
    ]
    return storage.stage(
        exploded.withColumn("normal", normalised).select(
            "doc",
            *scope_cols,
            col("pos").alias("position"),
            struct(*hash_parts).alias("line")
        )
    )


def count_documents(line_hashes: DataFrame, *group_cols: str) -> DataFrame:
    """Count the distinct documents in each group as ``n_documents``.

    To avoid skew, hot keys are partitioned by document and then partially aggregated map-side.
    """
    distinct_df = line_hashes.select(*group_cols, "doc").distinct()
    return distinct_df.groupBy(*group_cols).agg(count("*").alias("n_documents"))


def with_dropped_positions(
    texts: DataFrame, line_hashes: DataFrame, lines_to_drop: DataFrame
) -> DataFrame:
    """Add ``dropped``, the sorted positions of each document's lines found in ``lines_to_drop``."""
    matches = skew_aware_join(
        line_hashes, storage.stage(lines_to_drop.select("line")), "line", "left_semi"
    )
    positions = matches.groupBy("doc").agg(
        sort_array(collect_set("position")).alias("dropped")
    )
    joined = texts.join(positions.hint("merge"), "doc", "left")
    return joined.withColumn("dropped", coalesce("dropped", array().cast("array<int>")))


def remove_lines(text: Column, positions: Column) -> Column:
    """Remove the lines at the given sorted ``positions`` from ``text``."""

    def slice_kept_lines(all_lines: Column) -> Column:
        return zip_with(
            array_prepend(positions, -1),
            array_append(positions, size(all_lines)),
            lambda prev_pos, next_pos: F.slice(
                all_lines, prev_pos + 2, next_pos - prev_pos - 1
            ),
        )

    remaining_text = concat_ws("\n", flatten(let(split_lines(text), slice_kept_lines)))
    return when(size(positions) == 0, text).otherwise(remaining_text)

"""Join a large DataFrame to a narrow lookup table while handling skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from pixelweir import storage
from pixelweir.operators import partitioning
from pixelweir.session import get_shuffle_partitions

_SLICES_PER_TASK = 4
_SAMPLED_ROWS_PER_SLICE = 200


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is small, else a merge hint."""
    return df.hint("broadcast" if _is_broadcastable(df) else "merge")


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup_df`` that has about one narrow row per ``join_key``.

    A small lookup table is broadcast. Otherwise each hot key is salted in proportion to its row
    count, and its lookup row is replicated once per salt. Hot keys are detected on a sample, which
    affects only the partitioning, not the result. Detection scans ``df`` two more times, so if that
    is expensive, pass a cheaper DataFrame with the same keys as ``keys_like``.
    """
    if _is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), join_key, how)
    hot_keys_df = _find_hot_keys(df if keys_like is None else keys_like, join_key)

    def with_salt(side_df: DataFrame, salt) -> DataFrame:
        joined_df = side_df.join(
            broadcast(hot_keys_df), xxhash64(join_key) == col("_hot"), "left"
        )
        return joined_df.select(*side_df.columns, salt.alias("_salt"))

    n_salts = coalesce("_salts", lit(1))
    left_df = with_salt(df, pmod(xxhash64(*df.columns), n_salts))
    right_df = with_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return left_df.join(right_df.hint("merge"), [join_key, "_salt"], how).drop("_salt")


def _is_broadcastable(df: DataFrame) -> bool:
    return df.count() <= partitioning.MAX_BROADCAST_ROWS


def _find_hot_keys(df: DataFrame, join_key: str) -> DataFrame:
    """Return the hash and salt count of each key with more than ``1 / n_slices`` of the sample.

    The result always has fewer than ``n_slices`` rows.
    """
    n_rows = max(df.count(), 1)
    n_slices = _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    sample_size = min(n_rows, n_slices * _SAMPLED_ROWS_PER_SLICE)
    return storage.stage(
        df.sample(sample_size / n_rows, seed=0)
        .groupBy(xxhash64(join_key).alias("_hot"))
        .agg(ceil(count("*") / max(sample_size / n_slices, 1)).alias("_salts"))
        .filter(col("_salts") > 1)
    )

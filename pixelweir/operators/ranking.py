"""Compute exact ranks and running totals within groups of any size.

A window partitioned by split would sort most of a table in one task. Instead, rows are
range-partitioned by the group and sort keys, so a large group spans many partitions. Each
partition is numbered independently, and its offset comes from a window over just one summary row
per partition and group.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from pixelweir.operators.partitioning import join_narrow_table, repartition_round_robin

# Maximum number of run boundary keys to broadcast, at tens of bytes each.
MAX_RUNS = 1_000_000

_RUN_COLUMNS = ["run", "run_start", "total"]


class RunSpec(NamedTuple):
    """Expressions over ``ordinal`` and ``total`` that split a group into runs of consecutive rows.

    ``number`` increases from run to run, and ``start`` is the first ordinal of a row's run.
    """

    number: Column
    start: Column


def _partition_by_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # The first checkpoint avoids recomputing the input when range bounds are sampled. The second
    # freezes those bounds, so that both sides of the joins below see the same ranges.
    partitioned_df = (
        df.checkpoint().repartitionByRange(*keys).sortWithinPartitions(*keys)
    )
    id_cols = {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
    return partitioned_df.withColumns(id_cols).checkpoint()


def rank(
    df: DataFrame, order_by: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``ordinal``, the zero-based rank within the group, and ``total``, the group size.

    ``order_by`` must be unique within a group. Intended for narrow rows; see ``rank_images``.
    """
    if not group_cols:
        return rank(df.withColumn("_all", lit(0)), order_by, ["_all"]).drop("_all")
    partitioned_df = _partition_by_range(df, [*group_cols, *order_by])
    group_window = Window.partitionBy(*group_cols)
    preceding_rows = F.sum("size").over(group_window.orderBy("_range")) - col("size")
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "_range")
        .agg(count("*").alias("size"), F.min("_row").alias("first_row"))
        .select(
            *group_cols,
            "_range",
            (preceding_rows - col("first_row")).alias("_shift"),
            F.sum("size").over(group_window).alias("total"),
        )
    )
    ordinal = (col("_row") + col("_shift")).alias("ordinal")
    return partitioned_df.join(offsets_df, [*group_cols, "_range"]).select(
        *df.columns, ordinal, "total"
    )


def rank_images(
    df: DataFrame, order_by: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Apply ``rank`` to a stored image table, sorting only its key columns.

    Joining the ranks back shuffles a large table. Use ``with_runs`` if it will be shuffled anyway.
    """
    keys = [*group_cols, *order_by]
    return join_narrow_table(df, rank(df.select(*keys), order_by, group_cols), keys)


def with_runs(
    df: DataFrame, order_by: Sequence[str], group_col: str, run_spec: RunSpec
) -> DataFrame:
    """Add each image's ``run``, ``run_start`` and group ``total`` without shuffling the images.

    ``order_by`` must name integer columns. Only the keys are ranked, and each image's run is found
    by binary search over the first keys of all runs. Above ``MAX_RUNS``, this falls back to a join.
    The image count is stored under ``images`` in the ``run_start`` metadata to avoid a later count.
    """
    keys = [group_col, *order_by]
    ranked_df = rank(df.select(*keys), order_by, [group_col]).withColumns(
        {"run": run_spec.number.cast("long"), "run_start": run_spec.start.cast("long")}
    )
    first_rows = (
        ranked_df.filter(col("ordinal") == col("run_start"))
        .limit(MAX_RUNS + 1)
        .toArrow()
    )
    if len(first_rows) > MAX_RUNS:
        runs_df = join_narrow_table(df, ranked_df.select(*keys, *_RUN_COLUMNS), keys)
        return runs_df.withMetadata("run_start", {"images": ranked_df.count()})

    def to_sort_keys(
        groups: pa.Array, group_values: pa.Array, *order_values: pa.Array
    ) -> np.ndarray:
        return np.rec.fromarrays(
            [
                key.to_numpy()
                for key in (pc.index_in(group_values, groups), *order_values)
            ]
        )

    first_rows = first_rows.sort_by(
        [(key, "ascending") for key in keys]
    ).combine_chunks()
    distinct_groups = first_rows[group_col].unique()
    bounds = to_sort_keys(distinct_groups, *(first_rows[key] for key in keys))
    broadcast_lookup = df.sparkSession.sparkContext.broadcast(
        (distinct_groups, bounds, first_rows.select(_RUN_COLUMNS))
    )

    @arrow_udf("run long, run_start long, total long")
    def find_run(key: pa.Array) -> pa.Array:
        groups, start_keys, run_table = broadcast_lookup.value
        indices = (
            np.searchsorted(start_keys, to_sort_keys(groups, *key.flatten()), "right")
            - 1
        )
        return run_table.take(indices).to_struct_array().combine_chunks()

    # Mark the UDF as nondeterministic so that the optimizer neither duplicates it for a downstream
    # filter nor evaluates it before an upstream one.
    run_info = find_run.asNondeterministic()(struct(*keys))
    runs_df = df.withColumn("_found", run_info).select(*df.columns, "_found.*")
    group_sizes = first_rows["total"].filter(pc.equal(first_rows["ordinal"], 0))
    return runs_df.withMetadata("run_start", {"images": sum(group_sizes.to_pylist())})


def rank_within_runs(
    runs_df: DataFrame, order_by: Sequence[str], group_col: str
) -> DataFrame:
    """Add ``ordinal`` to the output of ``with_runs``, using one shuffle that co-locates each run."""
    run_window = Window.partitionBy("_task", group_col, "run").orderBy(*order_by)
    ordinal = col("run_start") + F.row_number().over(run_window) - 1
    n_images = runs_df.schema["run_start"].metadata["images"]
    ranked_df = repartition_round_robin(
        runs_df, [group_col], "run", n_images
    ).withColumn("ordinal", ordinal)
    return ranked_df.drop("_task", "run", "run_start")


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    group_cols: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    """For each ``name: column`` in ``totals``, add the inclusive cumulative sum within the group."""
    partitioned_df = _partition_by_range(df, [*group_cols, *order_by])
    group_window = Window.partitionBy(*group_cols).orderBy("_range")
    partition_window = Window.partitionBy(*group_cols, "_range").orderBy(*order_by)
    offsets_df = partitioned_df.groupBy(*group_cols, "_range").agg(
        *(
            (F.sum(F.sum(column)).over(group_window) - F.sum(column)).alias(
                f"_before_{name}"
            )
            for name, column in totals.items()
        )
    )
    local_sums_df = partitioned_df.withColumns(
        {k: F.sum(v).over(partition_window) for k, v in totals.items()}
    )
    return local_sums_df.join(offsets_df, [*group_cols, "_range"]).select(
        *df.columns,
        *((col(name) + col(f"_before_{name}")).alias(name) for name in totals),
    )


def sample_per_split(examples_df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample exactly ``size`` example IDs per split (all if fewer), with the split's ``total``.

    The IDs with the lowest seeded hash are selected, so the sample is independent of row order.
    """
    id_hash = xxhash64(lit(seed), "example_id").alias("draw")
    order_by = ["draw", "example_id"]
    keys_df = examples_df.select("split", "example_id", id_hash)
    if size > int(
        keys_df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return rank(keys_df, order_by, ["split"]).filter(col("ordinal") < size)[
            "example_id", "total"
        ]
    # Up to this threshold, Spark keeps only each task's top rows per split before the shuffle.
    keys_df = keys_df.checkpoint()
    row_number = F.row_number().over(Window.partitionBy("split").orderBy(*order_by))
    sampled_df = keys_df.withColumn("number", row_number).filter(col("number") <= size)
    totals_df = keys_df.groupBy("split").agg(count("*").alias("total"))
    return sampled_df.join(totals_df, "split").select("example_id", "total")

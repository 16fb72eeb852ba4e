"""Assign rows to shards, mini-batches and epochs.

All three are derived arithmetically from the ``ordinal`` and ``total`` columns added by ranking,
so they require no additional shuffle.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, least, lit, sequence, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixelweir.codecs.vectors import as_matrix, group_sorted_batches
from pixelweir.domain import MAX_PIXEL, require_positive
from pixelweir.functions import integer_divide
from pixelweir.operators import partitioning
from pixelweir.operators.ranking import RunSpec, rank_within_runs, with_runs
from pixelweir.operators.validation import packed
from pixelweir.session import get_shuffle_partitions

# Default shards per split, examples per batch and steps per run.
NUM_SHARDS = 10
BATCH_SIZE = 100
MAX_STEPS = 1000


def shard_ranges(shards: int | None = NUM_SHARDS) -> RunSpec:
    """Define contiguous shards of near-equal size. If None, use enough for each to fit one task."""
    if shards is None:
        shards = integer_divide(col("total") - 1, partitioning.IMAGES_PER_TASK) + 1
    else:
        require_positive(shards=shards)
    shard = integer_divide(col("ordinal") * shards, "total")
    return RunSpec(shard, integer_divide(shard * col("total") + (shards - 1), shards))


def batch_ranges(
    spark: SparkSession, batch_size: int = BATCH_SIZE, shards: int = 1
) -> RunSpec:
    """Define batch-aligned runs within each shard, sized to use all tasks and capped in length."""
    require_positive(batch_size=batch_size)
    rows_per_task = integer_divide("total", get_shuffle_partitions(spark))
    rows_per_task = least(rows_per_task, lit(partitioning.IMAGES_PER_SHUFFLE_TASK))
    length = (integer_divide(rows_per_task, batch_size) + 1) * batch_size
    shard = shard_ranges(shards)
    start = col("ordinal") - (col("ordinal") - shard.start) % length
    return RunSpec(shard.number + integer_divide(start, length), start)


def with_shards(ranked_df: DataFrame, shards: int | None = NUM_SHARDS) -> DataFrame:
    """Split each group by ``shard_ranges``, adding ``shard`` and the offset in it, ``place``."""
    shard, shard_start = shard_ranges(shards)
    return ranked_df.withColumns(
        {"shard": shard.cast("int"), "place": col("ordinal") - shard_start}
    )


def take_first_per_batch(
    df: DataFrame,
    order_by: Sequence[str],
    group_col: str,
    count: int,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Return the first ``count`` images of each batch, with the ``with_batches`` columns.

    Only the selected images are shuffled.
    """
    slot = col("ordinal") % batch_size
    is_excluded = (slot >= count).cast("int")
    run_number = 2 * integer_divide("ordinal", batch_size) + is_excluded
    runs_df = with_runs(
        df,
        order_by,
        group_col,
        RunSpec(run_number, col("ordinal") - slot + is_excluded * count),
    )
    selected_df = runs_df.where(col("run") % 2 == 0).withColumn(
        "run", integer_divide("run", 2)
    )
    return with_batches(
        rank_within_runs(packed(selected_df), order_by, group_col), batch_size
    )


def with_batches(
    ranked_df: DataFrame, batch_size: int = BATCH_SIZE, position: str = "ordinal"
) -> DataFrame:
    """Batch consecutive positions, adding ``batch_id`` and the offset in the batch, ``slot``."""
    require_positive(batch_size=batch_size)
    slot = (col(position) % batch_size).cast("int")
    return ranked_df.withColumns(
        {"batch_id": integer_divide(position, batch_size), "slot": slot}
    )


def with_alternating_roles(batched_df: DataFrame) -> DataFrame:
    """Add ``step`` and ``role``, so that each step has a train batch followed by an eval batch."""
    role = when(col("batch_id") % 2 == 0, "train").otherwise("eval")
    return batched_df.withColumns({"step": integer_divide("batch_id", 2), "role": role})


def repeat_epochs(
    ranked_df: DataFrame, epochs: int, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Repeat rows once per epoch as a continuous feed, whose batches can span epoch boundaries."""
    require_positive(epochs=epochs)
    feed_df = ranked_df.withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
    feed_df = feed_df.withColumn(
        "feed_position", col("epoch") * col("total") + col("ordinal")
    )
    remaining_rows = col("total") * epochs - col("batch_id") * batch_size
    return with_batches(feed_df, batch_size, "feed_position").withColumn(
        "batch_size", least(remaining_rows, lit(batch_size)).cast("int")
    )


def with_budget_coverage(
    ranked_df: DataFrame,
    epochs: int,
    batch_size: int = BATCH_SIZE,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Add ``times_fed``, ``first_step`` and ``last_step`` for a replay limited to ``max_steps``.

    A row recurs every ``total`` positions, so these are computed without materializing the feed.
    """
    require_positive(epochs=epochs, batch_size=batch_size)
    ordinal, total = col("ordinal"), col("total")
    end = least(total * epochs, lit(max_steps * batch_size))
    repeats = when(ordinal < end, integer_divide(end - 1 - ordinal, total))
    return ranked_df.withColumns(
        {
            "times_fed": coalesce(repeats + 1, lit(0)),
            "first_step": when(ordinal < end, integer_divide(ordinal, batch_size)),
            "last_step": integer_divide(repeats * total + ordinal, batch_size),
        }
    )


@dataclass(frozen=True)
class StepDecaySchedule:
    """A learning rate schedule that decays by ``factor`` at intervals of ``every`` steps."""

    initial: float
    every: int
    factor: float = 0.1

    def __call__(self, step: int) -> float:
        return self.initial * self.factor ** (step // self.every)

    def table(
        self,
        spark: SparkSession,
        n_examples: int,
        epochs: int,
        batch_size: int = BATCH_SIZE,
    ) -> DataFrame:
        """Return ``epoch``, ``n_decays`` and ``rate`` for each ``step`` of a continuous feed."""
        n_decays = integer_divide("id", self.every).cast("int")
        return spark.range(-(-n_examples * epochs // batch_size)).select(
            col("id").alias("step"),
            integer_divide(col("id") * batch_size, n_examples).alias("epoch"),
            n_decays.alias("n_decays"),
            (self.initial * F.pow(lit(self.factor), n_decays)).alias("rate"),
        )


@dataclass(frozen=True)
class Minibatch:
    """The ordered rows of a single mini-batch."""

    rows: pa.RecordBatch

    def __len__(self) -> int:
        return len(self.rows)

    def __getitem__(self, column: str) -> pa.Array:
        return self.rows[column]

    @property
    def pixels(self) -> np.ndarray:
        """Raw pixel values, one row per example."""
        return as_matrix(self["image"])

    @property
    def inputs(self) -> np.ndarray:
        """Pixel values scaled to [0, 1], one row per example."""
        return self.pixels / MAX_PIXEL

    @property
    def targets(self) -> np.ndarray:
        """Label vectors, one row per example."""
        return as_matrix(self["target"], len(self["target"][0]))


def map_minibatches(
    batched_df: DataFrame,
    batch_key: Sequence[str],
    func: Callable[..., Mapping[str, Sequence]],
    schema: str,
    setup: Callable[[], object] | None = None,
    placed: bool = False,
) -> DataFrame:
    """Call ``func(batch)``, or ``func(batch, setup())``, on every mini-batch on the executors.

    ``func`` returns the columns of ``schema`` by name, with any number of rows. ``setup`` runs
    once per non-empty task. Work is partitioned by batch, so a large shard or split is distributed
    across all tasks. Set ``placed`` to skip the shuffle if each batch is already in a single
    partition, for example after ``rank_within_runs`` with ``batch_ranges``.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_setup_args = cache(lambda: [setup()] if setup else [])
        for _, chunks in group_sorted_batches(batches, batch_key):
            results = func(
                Minibatch(pa.concat_batches(list(chunks))), *get_setup_args()
            )
            yield pa.RecordBatch.from_pydict(results, arrow_schema)

    if not placed:
        batched_df = batched_df.repartition(
            get_shuffle_partitions(batched_df.sparkSession), *batch_key
        )
    return batched_df.sortWithinPartitions(*batch_key, "slot").mapInArrow(
        process_partition, output_schema
    )

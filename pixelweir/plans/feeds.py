"""Plans that divide the examples table into shards, batches and epochs."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pixelweir.domain import IMAGE_SIZE, TRAIN
from pixelweir.functions.images import unpack
from pixelweir.functions.text import to_csv_line
from pixelweir.jobs.prepare import shard_table
from pixelweir.operators import batching
from pixelweir.operators.batching import (
    BATCH_SIZE,
    NUM_SHARDS,
    Minibatch,
    StepDecaySchedule,
)
from pixelweir.operators.ranking import rank, rank_within_runs, with_runs
from pixelweir.operators.validation import packed, sound_examples, with_target
from pixelweir.plans import definitions as sql
from pixelweir.plans import resolve_output_folder
from pixelweir.sources.catalog import load

PREVIEW_IMAGES = 10
EPOCHS_PER_DECAY = 350


def _ranked_training_ids(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    train_df = sound_examples(load(spark, data_dir, "examples"), TRAIN)
    return rank(
        train_df.select("split", "example_id", *columns), ["example_id"], ["split"]
    )


def shard_examples(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shards: int | None = NUM_SHARDS,
) -> DataFrame:
    """Write each split as contiguous, ordered shards (ten by default); return the shard assignments."""
    examples_df = load(spark, data_dir, "examples")
    stored_df = shard_table(
        examples_df, resolve_output_folder(spark, output, "shards"), shards
    )
    return stored_df.select("example_id", "split", "ordinal", "shard", "place")


SHARD_ASSIGNMENTS_SQL = f"""
SELECT example_id, split, ordinal, shard,
       row_number() OVER (PARTITION BY split, shard ORDER BY ordinal) - 1 AS place
FROM (SELECT *, (10 * ordinal // total)::INTEGER AS shard FROM {sql.RANKED_EXAMPLES})
"""


def _assign_batches(
    examples_df: DataFrame, batch_size: int, shards: int = 1
) -> DataFrame:
    """Rank each split's images and co-locate each batch in one partition, in a single shuffle."""
    batch_ranges = batching.batch_ranges(examples_df.sparkSession, batch_size, shards)
    assigned_df = with_runs(examples_df, ["example_id"], "split", batch_ranges)
    return rank_within_runs(packed(assigned_df), ["example_id"], "split")


def _describe_batch(batch: Minibatch) -> dict:
    return {
        "split": batch["split"][:1],
        "batch_id": batch["batch_id"][:1],
        "n_examples": [len(batch)],
        "first_id": batch["example_id"][:1],
        "last_id": batch["example_id"][-1:],
        "labels": [",".join(map(str, batch.targets.argmax(axis=1)))],
        "input_check": [np.arange(1, len(batch) + 1) @ batch.inputs.sum(axis=1)],
    }


def minibatch_feed(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Batch each split into matrices of scaled pixels and one-hot labels; summarize each batch."""
    examples_df = with_target(sound_examples(load(spark, data_dir, "examples")))
    ranked_df = _assign_batches(
        examples_df.select("split", "example_id", "image", "target"), batch_size
    )
    batched_df = batching.with_batches(ranked_df, batch_size)
    batch_key = ["split", "batch_id"]
    schema = (
        "split string, batch_id long, n_examples int, first_id long, last_id long, labels string, "
        "input_check double"
    )
    return batching.map_minibatches(
        batched_df, batch_key, _describe_batch, schema, placed=True
    )


BATCH_DESCRIPTIONS_SQL = f"""
SELECT split, ordinal // 100 AS batch_id, count(*)::INTEGER AS n_examples,
       min(example_id) AS first_id, max(example_id) AS last_id,
       string_agg(fine_label::VARCHAR, ',' ORDER BY ordinal) AS labels,
       sum((ordinal % 100 + 1) * list_sum(image))::DOUBLE / 255 AS input_check
FROM {sql.RANKED_EXAMPLES} GROUP BY split, batch_id
"""


def epoch_replay(
    spark: SparkSession, data_dir: str, epochs: int = 3, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Repeat the training split for ``epochs`` epochs as one continuous sequence of batches."""
    feed_df = batching.repeat_epochs(
        _ranked_training_ids(spark, data_dir), epochs, batch_size
    )
    return feed_df.select(
        "epoch", "example_id", "feed_position", "batch_id", "batch_size"
    )


REPLAYED_FEED_SQL = f"""
WITH feed AS (SELECT *, unnest([0, 1, 2]) AS epoch FROM {sql.RANKED_TRAINING_EXAMPLES})
SELECT epoch, example_id, epoch * total + ordinal AS feed_position,
       feed_position // 100 AS batch_id,
       count(*) OVER (PARTITION BY (epoch * total + ordinal) // 100)::INTEGER AS batch_size
FROM feed
"""


def step_budget_coverage(
    spark: SparkSession,
    data_dir: str,
    epochs: int = EPOCHS_PER_DECAY,
    batch_size: int = BATCH_SIZE,
    max_steps: int = batching.MAX_STEPS,
) -> DataFrame:
    """Count how many times each training example is fed to the model within ``max_steps``."""
    ranked_df = _ranked_training_ids(spark, data_dir)
    coverage_df = batching.with_budget_coverage(
        ranked_df, epochs, batch_size, max_steps
    )
    return coverage_df.select("example_id", "times_fed", "first_step", "last_step")


FEED_COUNTS_SQL = f"""
WITH feed AS (
    SELECT example_id, (unnest(range(350)) * total + ordinal) // 100 AS step
    FROM {sql.RANKED_TRAINING_EXAMPLES})
SELECT example_id, count(*) FILTER (step < 1000) AS times_fed,
       min(step) FILTER (step < 1000) AS first_step, max(step) FILTER (step < 1000) AS last_step
FROM feed GROUP BY example_id
"""


def alternate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign batches of the training split alternately to training and evaluation."""
    batched_df = batching.with_batches(
        _ranked_training_ids(spark, data_dir, "fine_label")
    )
    return batching.with_alternating_roles(batched_df).select(
        "example_id", "batch_id", "step", "role", col("fine_label").alias("label")
    )


BATCH_ROLES_SQL = f"""
SELECT example_id, ordinal // 100 AS batch_id, ordinal // 200 AS step,
       CASE WHEN ordinal % 200 < 100 THEN 'train' ELSE 'eval' END AS role, fine_label AS label
FROM {sql.RANKED_TRAINING_EXAMPLES}
"""


def batch_image_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first ten images of every batch for visual inspection."""
    examples_df = with_target(sound_examples(load(spark, data_dir, "examples")))
    examples_df = examples_df.select("split", "example_id", "label", "image")
    preview_df = batching.take_first_per_batch(
        examples_df, ["example_id"], "split", PREVIEW_IMAGES
    )
    pixels = to_csv_line(unpack("image")).alias("pixels")
    return preview_df.select("split", "batch_id", "slot", "example_id", "label", pixels)


FIRST_IMAGES_SQL = f"""
SELECT split, ordinal // 100 AS batch_id, (ordinal % 100)::INTEGER AS slot, example_id,
       fine_label AS label, array_to_string(image, ',') AS pixels
FROM {sql.RANKED_EXAMPLES} WHERE ordinal % 100 < 10
"""


def _linear_weights() -> np.ndarray:
    return np.fromfunction(
        lambda i, k: (i + 1) * (k + 3) * 7 % 17 - 8, (IMAGE_SIZE, 10)
    )


def _score_linear_model(batch: Minibatch, weights: np.ndarray) -> dict:
    scores = (batch.pixels @ weights).astype(np.int64)
    return {
        "example_id": batch["example_id"],
        "shard": batch["shard"],
        "batch_no": batch["batch_id"],
        "batch_size": [len(batch)] * len(batch),
        "best_class": scores.argmax(axis=1),
        "best_score": scores.max(axis=1),
        "batch_best": np.full(len(batch), scores.max()),
    }


def map_batches(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = BATCH_SIZE,
    shards: int = NUM_SHARDS,
) -> DataFrame:
    """Score every shard's batches with a linear model whose weights come from a one-time setup."""
    examples_df = sound_examples(load(spark, data_dir, "examples")).select(
        "example_id", "image"
    )
    single_split_df = examples_df.withColumn("split", lit(""))
    sharded_df = batching.with_shards(
        _assign_batches(single_split_df, batch_size, shards), shards
    )
    schema = (
        "example_id long, shard int, batch_no long, batch_size int, best_class int, "
        "best_score long, batch_best long"
    )
    return batching.map_minibatches(
        batching.with_batches(sharded_df, batch_size, position="place"),
        ["shard", "batch_id"],
        _score_linear_model,
        schema,
        setup=_linear_weights,
        placed=True,
    )


LINEAR_SCORES_SQL = f"""
WITH sharded AS (
    SELECT *, (10 * ordinal // total)::INTEGER AS shard
    FROM {sql.with_ordinal(sql.VALID_EXAMPLES, group="")}),
scored AS (
    SELECT example_id, shard,
           (row_number() OVER (PARTITION BY shard ORDER BY ordinal) - 1) // 100 AS batch_no,
           list_transform(range(10), lambda k: list_dot_product(
               image::DOUBLE[], [(i * (k + 3) * 7 % 17 - 8)::DOUBLE FOR i IN range(1, 3073)])) AS s
    FROM sharded)
SELECT example_id, shard, batch_no, count(*) OVER batch::INTEGER AS batch_size,
       (list_position(s, list_max(s)) - 1)::INTEGER AS best_class,
       list_max(s)::BIGINT AS best_score, max(list_max(s)) OVER batch::BIGINT AS batch_best
FROM scored WINDOW batch AS (PARTITION BY shard, batch_no)
"""


def learning_rate_schedule(
    spark: SparkSession, data_dir: str, epochs: int = 1000
) -> DataFrame:
    """Return the learning rate for each step, starting at 0.1 and decaying 10x every 350 epochs."""
    num_examples = sound_examples(load(spark, data_dir, "examples"), TRAIN).count()
    schedule = StepDecaySchedule(
        initial=0.1, every=EPOCHS_PER_DECAY * num_examples // BATCH_SIZE
    )
    return schedule.table(spark, num_examples, epochs)


STAIRCASE_RATES_SQL = f"""
WITH steps AS (
    SELECT n, unnest(range(10 * n)) AS step
    FROM (SELECT count(*) AS n FROM {sql.VALID_EXAMPLES} WHERE split = 'train'))
SELECT step, 100 * step // n AS epoch, (step // (350 * n // 100))::INTEGER AS n_decays,
       0.1 * pow(0.1, n_decays) AS rate
FROM steps
"""

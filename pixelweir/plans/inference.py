"""Score exports and the example table with the saved models."""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, substring_index

from pixelweir import storage
from pixelweir.domain import TEST
from pixelweir.jobs import infer
from pixelweir.network.architecture import weight_penalty
from pixelweir.operators import evaluation
from pixelweir.operators.batching import BATCH_SIZE, with_batches
from pixelweir.operators.pairing import Labelled
from pixelweir.operators.partitioning import (
    join_narrow_table,
    repartition_evenly,
    repartition_small_scan,
)
from pixelweir.operators.ranking import rank, sample_per_split
from pixelweir.operators.scoring import score
from pixelweir.operators.validation import sound_examples, with_target
from pixelweir.plans import resolve_output_folder
from pixelweir.plans.models import FULL, SLIM, load_saved_model
from pixelweir.session import run_concurrently
from pixelweir.sources import checkpoints, csv_files, pickle_files, record_files
from pixelweir.sources.catalog import load, table_path


@storage.staging_scope()
def _run_inference(
    spark: SparkSession,
    data_dir: str,
    read: Callable[[], Labelled],
    output: str | None = None,
    model_path: str | None = None,
    model: str = FULL,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    path = model_path or table_path(data_dir, "checkpoints")
    dataset, network = run_concurrently(
        spark, read, lambda: checkpoints.load_network(spark, path, model, np.float32)
    )
    output = resolve_output_folder(spark, output, "inference")
    predictions = infer.infer(dataset, network, output, batch_size)
    message = substring_index("line", " ", -4).alias("message")
    return predictions.select(*dataset.keys, "label", "prediction", message)


def infer_from_csv(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Score each image-label pair in a CSV export with the full model and write prediction lines.

    All ``infer_from_*`` functions accept ``output``, ``model_path``, ``model`` and ``batch_size``.
    """
    read = partial(csv_files.pair_lines, load(spark, data_dir, "csv_lines"))
    return _run_inference(spark, data_dir, read, **options).withColumnRenamed(
        "place", "line_no"
    )


def infer_from_pickle(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Score each pickled image-label pair with the full model and write prediction lines."""
    read = partial(pickle_files.pair_blocks, load(spark, data_dir, "pickle_blocks"))
    return _run_inference(spark, data_dir, read, **options)


def infer_from_records(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Score each valid record with the full model and write prediction lines."""
    frames = record_files.split_frames(load(spark, data_dir, "record_files"))
    return _run_inference(
        spark, data_dir, partial(record_files.sound_records, frames), **options
    )


def infer_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the example table, stopping after the first pass and resuming with unscored rows."""
    output = resolve_output_folder(spark, output, "inference")
    examples = load(spark, data_dir, "examples")
    model = load_saved_model(spark, data_dir)
    infer.score_table(examples, model, output, waves=2, max_waves=1)
    return infer.score_table(examples, model, output, waves=1).drop("added_at")


def _load_labelled_examples(
    spark: SparkSession, data_dir: str, *splits: str
) -> DataFrame:
    examples = with_target(sound_examples(load(spark, data_dir, "examples"), *splits))
    return repartition_small_scan(examples.select("split", "label", "target", "image"))


def class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the slim model's per-class accuracy and precision."""
    network = load_saved_model(spark, data_dir).network
    scored = score(_load_labelled_examples(spark, data_dir).drop("split"), network)
    return evaluation.compute_class_metrics(scored, network.classes)


def inference_batch_accuracy(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Compute the slim model's accuracy and loss per split and batch, batching in ID order."""
    examples = with_target(sound_examples(load(spark, data_dir, "examples")))
    inputs = repartition_small_scan(
        examples.select("split", "example_id", "label", "target", "image")
    )
    scored = score(inputs, load_saved_model(spark, data_dir).network).drop("target")
    batched = with_batches(rank(scored, ["example_id"], ["split"]), batch_size)
    return batched.groupBy("split", "batch_id").agg(
        count("*").alias("n_examples"), evaluation.accuracy(), evaluation.mean_loss()
    )


def total_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the slim model's training objective (loss plus weight decay) on each split."""
    network = load_saved_model(spark, data_dir).network
    return (
        score(_load_labelled_examples(spark, data_dir), network)
        .groupBy("split")
        .agg(count("*").alias("n_examples"), evaluation.mean_loss())
        .withColumn("penalty", lit(weight_penalty(network.tensors)))
        .withColumn("total_loss", col("mean_loss") + col("penalty"))
    )


def checkpoint_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each complete checkpoint of the slim model on the test split and flag the best."""
    chunks = load(spark, data_dir, "checkpoints")
    return infer.sweep_checkpoints(
        _load_labelled_examples(spark, data_dir, TEST), chunks, SLIM
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test examples per class that the full and slim models classify correctly."""
    networks = {
        name: load_saved_model(spark, data_dir, name).network for name in (SLIM, FULL)
    }
    scored = score(
        _load_labelled_examples(spark, data_dir, TEST).select("label", "image"),
        networks,
    )
    full_pred, slim_pred = (col(f"prediction_{name}") for name in (FULL, SLIM))
    full_correct = full_pred == col("label")
    slim_correct = slim_pred == col("label")
    return scored.groupBy(col("label").alias("fine_label")).agg(
        count("*").alias("n_examples"),
        count_if(full_correct & slim_correct).alias("both_right"),
        count_if(full_correct & ~slim_correct).alias("only_full"),
        count_if(~full_correct & slim_correct).alias("only_slim"),
        count_if(~full_correct & ~slim_correct).alias("neither"),
        count_if(full_pred == slim_pred).alias("n_agree"),
    )


def sampled_accuracy(
    spark: SparkSession, data_dir: str, size: int = 500, seed: int = 0
) -> DataFrame:
    """Estimate the full model's accuracy on each split from a uniform sample."""
    examples = load(spark, data_dir, "examples")
    sampled_ids, model = run_concurrently(
        spark,
        lambda: sample_per_split(sound_examples(examples), size, seed),
        lambda: load_saved_model(spark, data_dir, FULL),
    )
    sample = join_narrow_table(examples, sampled_ids, ["example_id"]).withColumnRenamed(
        "fine_label", "label"
    )
    scored = score(
        repartition_evenly(sample.select("split", "total", "label", "image")),
        model.network,
    )
    return scored.groupBy("split", col("total").alias("n_examples")).agg(
        count("*").alias("n_sampled"), evaluation.accuracy().alias("estimate")
    )

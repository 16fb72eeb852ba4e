"""Streaming inference and incremental training."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pixelweir import tables
from pixelweir.domain import TRAIN
from pixelweir.jobs.infer import PREDICTIONS, predict
from pixelweir.jobs.runs import Run
from pixelweir.jobs.train import Epochs, TrainingSettings
from pixelweir.network.adam import TrainingState
from pixelweir.operators.partitioning import repartition_small_scan
from pixelweir.operators.scoring import score
from pixelweir.operators.training import LocalTrainingConfig
from pixelweir.operators.validation import (
    sound_examples,
    filter_valid_images,
    filter_invalid_images,
    with_target,
)
from pixelweir.session import run_concurrently
from pixelweir.streaming import each_batch


def classify(
    examples: DataFrame, model: TrainingState, output: str
) -> DataStreamWriter:
    """Append predictions to ``<output>/predictions``, invalid images to ``<output>/quarantine``."""

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        predictions = predict(repartition_small_scan(filter_valid_images(batch)), model)
        run_concurrently(
            batch.sparkSession,
            lambda: tables.append_idempotent(
                predictions, f"{output}/predictions", batch_id
            ),
            lambda: tables.append_idempotent(
                filter_invalid_images(batch), f"{output}/quarantine", batch_id
            ),
        )

    return each_batch(examples, output, append_batch)


def read_stored_predictions(spark: SparkSession, output: str) -> DataFrame:
    return tables.read_appended(spark, f"{output}/predictions", PREDICTIONS)


def train_incrementally(
    examples: DataFrame,
    start: TrainingState,
    run: Run,
    settings: TrainingSettings = TrainingSettings(),
    label_kind: str = "fine",
) -> DataStreamWriter:
    """Train on the valid training examples in each micro-batch, then save a checkpoint.

    Each checkpoint records the next batch ID, so a micro-batch that Spark replays after a crash
    is not trained on twice.
    """
    state = run.resume(start)
    config = LocalTrainingConfig(settings.batch_size, settings.rate)

    def train_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal state
        if batch_id < state.position:
            return
        labelled = with_target(sound_examples(batch, TRAIN), label_kind)
        epochs = Epochs(labelled.select("example_id", "image", "target"), settings)
        new_state = state
        for cycle_state, _ in epochs.run(replace(state, position=0), config):
            new_state = replace(cycle_state, position=batch_id + 1)
        if new_state is not state:
            run.store.save(new_state)
            state = new_state

    return each_batch(examples, run.path, train_batch)


def compare_with_initial_model(
    start: TrainingState, run: Run, examples: DataFrame, splits: Sequence[str]
) -> DataFrame:
    """Return each valid example's prediction and loss for ``start`` and the run's latest model."""
    networks = {"before": start.network, "after": run.resume(start).network}
    df = with_target(sound_examples(examples, *splits))
    df = repartition_small_scan(
        df.select("example_id", "split", "label", "target", "image")
    )
    scored = score(df, {name: net.astype(np.float64) for name, net in networks.items()})
    return scored.drop("target", *(f"confidence_{name}" for name in networks))

"""Checkpoint and summary storage for a training run."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from pixelweir import storage
from pixelweir.network import measurements
from pixelweir.network.adam import TrainingState
from pixelweir.operators.training import StepSummary
from pixelweir.session import run_concurrently
from pixelweir.sources.checkpoints import CheckpointStore, NoCompleteCheckpoint
from pixelweir.sources.summaries import SummaryLog


@dataclass(frozen=True)
class Run:
    """The directory of one training run, containing its ``checkpoints`` and ``summaries``."""

    spark: SparkSession
    path: str

    @property
    def store(self) -> CheckpointStore:
        return CheckpointStore(self.spark, f"{self.path}/checkpoints")

    @property
    def log(self) -> SummaryLog:
        return SummaryLog(self.spark, f"{self.path}/summaries")

    def resume(self, initial_state: TrainingState, **settings: object) -> TrainingState:
        """Restore the checkpointed state, falling back to ``initial_state`` at input position 0.

        ``settings`` are the options a checkpoint depends on, such as how the input is partitioned.
        Resuming with different settings or from a different model is rejected.
        """
        model_metadata = {
            "model": initial_state.network.fingerprint,
            "first_step": initial_state.step,
        }
        storage.claim(self.spark, self.path, model_metadata | settings)
        try:
            return self.store.restore(initial_state.network.dtype)
        except NoCompleteCheckpoint:
            return replace(initial_state, position=0)

    def log_steps(
        self, summaries: Sequence[StepSummary], held_out: bool = True
    ) -> None:
        """Append consecutive step summaries to ``metrics`` and any other table they have rows for.

        Evaluations are tagged ``eval/accuracy`` if their examples were ``held_out``, and otherwise
        ``train_sample/accuracy``.
        """
        scalars = []
        histograms = []
        inputs = []
        evaluations = []
        for summary in summaries:
            step, total_loss = summary.step, summary.fit.loss + summary.penalty
            metrics = {"learning_rate": summary.rate, "total_loss": total_loss}
            if summary.activations is not None:
                metrics |= measurements.compute_sparsities(summary.activations)
                buckets = measurements.histogram_rows(summary.activations)
                histograms += [(step, *bucket) for bucket in buckets]
            if input_samples := summary.inputs:
                slots = pa.array(range(len(input_samples)))
                inputs.append(
                    _with_constant_columns(
                        input_samples.append_column("slot", slots), step=step
                    )
                )
            if predictions := summary.evaluated:
                accuracy = float(
                    np.mean(np.equal(predictions["label"], predictions["prediction"]))
                )
                metrics["eval/accuracy" if held_out else "train_sample/accuracy"] = (
                    accuracy
                )
                metadata = {
                    "step": step,
                    "held_out": held_out,
                    "batch_accuracy": accuracy,
                }
                evaluations.append(_with_constant_columns(predictions, **metadata))
            scalars += [(step, None, *item) for item in metrics.items()]

        rows_by_table = {"metrics": scalars, "histograms": histograms}
        for table_name, chunks in {"inputs": inputs, "evaluated": evaluations}.items():
            rows_by_table[table_name] = chunks and pa.concat_tables(chunks)
        append_tasks = [
            partial(self.log.append, k, summaries[0].step, v)
            for k, v in rows_by_table.items()
            if v
        ]
        run_concurrently(self.spark, *append_tasks)


def _with_constant_columns(table: pa.Table, **constants: object) -> pa.Table:
    for name, value in constants.items():
        table = table.append_column(name, pa.repeat(value, len(table)))
    return table

"""Data-parallel training as a series of ordinary Spark jobs.

There are two ways to aggregate results across tasks:

* A *synchronous update* sums the gradients of one batch of any size. The result does not depend
  on how the batch is partitioned.
* An *averaging cycle* runs local mini-batch steps in each task and then averages the models
  (Zinkevich et al., 2010). It transfers the model once per cycle instead of once per step.

Tasks are stateless between jobs, so losing an executor only requires retrying its running tasks.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession

from pixelweir.codecs.vectors import as_matrix, rebatch
from pixelweir.network import layers, measurements
from pixelweir.network.adam import LEARNING_RATE, TrainingState
from pixelweir.network.architecture import (
    TENSOR_NAMES,
    WEIGHT_DECAY,
    Tensors,
    check_parameter_count,
    weight_penalty,
)
from pixelweir.network.measurements import FitMetrics
from pixelweir.network.model import MICROBATCH_SIZE, Network
from pixelweir.operators.batching import BATCH_SIZE
from pixelweir.operators.reduction import add_into, sum_over_partitions

# A constant learning rate, or a schedule that maps a step to its learning rate.
Rate = float | Callable[[int], float]

# Maximum number of input images logged per step.
MAX_SUMMARY_IMAGES = 10

# Pack this many steps' metrics into one array, since each array becomes a row in the aggregation.
_STEPS_PER_PAGE = 64


def get_learning_rate(rate: Rate, step: int) -> float:
    return rate(step) if callable(rate) else rate


@contextmanager
def _broadcast_state(spark: SparkSession, state: TrainingState) -> Iterator[Broadcast]:
    check_parameter_count(state.network.parameters)
    broadcast = spark.sparkContext.broadcast(state)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def _compute_batch_stats(
    network: Network,
    batches: Iterable[pa.RecordBatch],
    gradients: bool,
    activations: bool = False,
) -> Tensors:
    totals = {}
    for batch in rebatch(batches, MICROBATCH_SIZE):
        trace = network.forward(as_matrix(batch["image"]), for_gradients=gradients)
        targets = as_matrix(batch["target"], network.classes)
        add_into(totals, {"fit": measurements.compute_fit_sums(trace.logits, targets)})
        if activations:
            add_into(totals, {"activations": measurements.activation_counts(trace)})
        if gradients:
            add_into(totals, trace.gradients(targets))
        # Free the trace before the next forward pass to avoid holding two in memory.
        del trace
    return totals


def _compute_holdout_metrics(network: Network, batch: pa.RecordBatch) -> Tensors:
    return {
        "held_out": _compute_batch_stats(network, [batch], gradients=False).get(
            "fit", np.zeros(3)
        )
    }


@dataclass(frozen=True)
class StepSummary:
    """Metrics for one training step, aggregated across all workers.

    ``inputs`` holds the first examples of one worker's batch, and ``evaluated`` the examples that
    worker scored after the step. Both are set only if enabled in ``LocalTrainingConfig``.
    """

    step: int
    rate: float
    fit: FitMetrics
    penalty: float
    held_out: FitMetrics = FitMetrics()
    activations: np.ndarray | None = None
    inputs: pa.Table | None = None
    evaluated: pa.Table | None = None


@dataclass(frozen=True)
class BatchTotals:
    """Metrics and gradients summed over a batch, computed with the weights in ``state``."""

    state: TrainingState
    sums: Tensors = field(repr=False)

    @property
    def fit(self) -> FitMetrics:
        return FitMetrics(*self.sums.get("fit", ()))

    @property
    def held_out(self) -> FitMetrics:
        return FitMetrics(*self.sums.get("held_out", ()))

    def gradients(self) -> Tensors:
        """Return the gradient of the batch's mean loss plus weight decay."""
        return {
            name: self.sums[name] / int(self.fit.examples)
            + WEIGHT_DECAY.get(name, 0.0) * tensor
            for name, tensor in self.state.network.tensors.items()
        }

    def updated(self, rate: float) -> TrainingState:
        return self.state.updated(self.sums, int(self.fit.examples), rate)

    def summary(self, rate: float) -> StepSummary:
        penalty = weight_penalty(self.state.network.tensors)
        activations = self.sums.get("activations")
        return StepSummary(
            self.state.step, rate, self.fit, penalty, self.held_out, activations
        )


def compute_batch_totals(
    batch_df: DataFrame,
    num_partitions: int,
    state: TrainingState,
    gradients: bool = True,
    activations: bool = False,
) -> BatchTotals:
    """Sum the loss and gradients over one batch of ``image`` and ``target`` rows of any size.

    Rows where the optional ``held_out`` column is true are evaluated in the same pass but do not
    contribute to the gradients.
    """
    network = state.network
    columns = [
        name for name in ("image", "target", "held_out") if name in batch_df.columns
    ]

    with _broadcast_state(batch_df.sparkSession, TrainingState(network)) as state_bc:

        def sum_partition(batches: Iterator[pa.RecordBatch]) -> Tensors:
            totals = {}
            for batch in batches:
                if "held_out" in columns:
                    held_out = batch.filter(batch["held_out"])
                    add_into(
                        totals,
                        _compute_holdout_metrics(state_bc.value.network, held_out),
                    )
                    batch = batch.filter(pc.invert(batch["held_out"]))
                add_into(
                    totals,
                    _compute_batch_stats(
                        state_bc.value.network, [batch], gradients, activations
                    ),
                )
            return totals

        size_bytes = network.parameters * network.dtype.itemsize
        return BatchTotals(
            state,
            sum_over_partitions(
                batch_df[columns], num_partitions, sum_partition, size_bytes
            ),
        )


@dataclass(frozen=True)
class LocalTrainingConfig:
    """Settings for training on each partition within an averaging cycle.

    ``log_steps`` records a summary for every step, and ``log_activations`` adds activations to it.
    The task whose partition ID equals ``lead`` also logs the first examples of each of its batches,
    and scores each batch in ``evaluations`` with its local model after the step it is keyed by.
    """

    batch_size: int = BATCH_SIZE
    rate: Rate = LEARNING_RATE
    stop_at_step: float = math.inf
    log_steps: bool = False
    log_activations: bool = False
    lead: int | None = None
    evaluations: Mapping[int, pa.RecordBatch] = field(default_factory=dict)


def _evaluate_batch(network: Network, batch: pa.RecordBatch) -> pa.RecordBatch:
    pixel_batches = (
        as_matrix(microbatch["image"])
        for microbatch in rebatch([batch], MICROBATCH_SIZE)
    )
    logits = np.concatenate(
        [network.forward(pixels).logits for pixels in pixel_batches], dtype=np.float64
    )
    results = {
        "prediction": logits.argmax(axis=1),
        "loss": layers.cross_entropy(
            logits, as_matrix(batch["target"], network.classes)
        ),
        "evaluated_at": [datetime.now(UTC)] * len(batch),
    }
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | results)


def _serialize_examples(examples: pa.RecordBatch, num_classes: int) -> np.ndarray:
    """Serialize examples to Arrow IPC bytes. Only one task emits them, so summing leaves them intact."""
    labels = pa.array(as_matrix(examples["target"], num_classes).argmax(axis=1))
    labeled_batch = examples.drop_columns("target").append_column("label", labels)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, labeled_batch.schema) as writer:
        writer.write(labeled_batch)
    return np.frombuffer(sink.getvalue(), np.uint8)


def _train_partition(
    state: TrainingState, batches: Iterator[pa.RecordBatch], config: LocalTrainingConfig
) -> Tensors:
    """Train on one partition; return the state weighted by example count, plus per-step logs."""
    sums, num_examples, first_step = {}, 0, state.step
    remaining_steps = (
        None
        if math.isinf(config.stop_at_step)
        else max(0, config.stop_at_step - state.step)
    )
    for batch in islice(rebatch(batches, config.batch_size), remaining_steps):
        step, tensors = state.step, state.network.tensors
        totals = _compute_batch_stats(
            state.network, [batch], gradients=True, activations=config.log_activations
        )
        state = state.updated(totals, len(batch), get_learning_rate(config.rate, step))
        num_examples += len(batch)
        if config.log_steps:
            metrics = {
                name: value
                for name, value in totals.items()
                if name not in TENSOR_NAMES
            }
            metrics["penalty"] = np.array([len(batch) * weight_penalty(tensors)])
            page_offset = (step - first_step) % _STEPS_PER_PAGE
            for name, value in metrics.items():
                page_key = f"log:{step - page_offset}:{name}"
                if not page_offset:
                    sums[page_key] = np.zeros(
                        (_STEPS_PER_PAGE, *value.shape), value.dtype
                    )
                sums[page_key][page_offset] = value
            if config.lead == TaskContext.get().partitionId():
                samples = {"inputs": batch[:MAX_SUMMARY_IMAGES]}
                if step in config.evaluations:
                    samples["evaluated"] = _evaluate_batch(
                        state.network, config.evaluations[step]
                    )
                for name, examples in samples.items():
                    sums[f"shown:{step}:{name}"] = _serialize_examples(
                        examples, state.network.classes
                    )
    if num_examples:
        sums |= {
            "examples": np.array([num_examples]),
            f"reached:{state.step}": np.ones(1),
        }
        for name, tensor in state.network.tensors.items():
            sums |= {
                name: num_examples * tensor,
                f"moments:{name}": num_examples * state.moments[name],
            }
    return sums


def run_averaging_cycle(
    df: DataFrame,
    num_partitions: int,
    state: TrainingState,
    config: LocalTrainingConfig,
) -> tuple[TrainingState, list[StepSummary]]:
    """Train a replica of the state on each partition, then average the replicas.

    Weights and moments are weighted by each replica's example count, and the new step is the
    highest one reached. If ``config.lead`` is set, an ``origin`` column must identify each row.
    """
    network = state.network
    with _broadcast_state(df.sparkSession, state) as state_bc:
        sums = sum_over_partitions(
            df.select("image", "target", *([] if config.lead is None else ["origin"])),
            num_partitions,
            lambda batches: _train_partition(state_bc.value, batches, config),
            3 * network.parameters * network.dtype.itemsize,
        )
    if not sums:
        return state, []

    num_examples = int(sums["examples"][0])
    averaged_state = TrainingState(
        Network(
            {name: sums[name] / num_examples for name in TENSOR_NAMES}, network.layout
        ),
        {name: sums[f"moments:{name}"] / num_examples for name in TENSOR_NAMES},
        max(int(name.split(":")[1]) for name in sums if name.startswith("reached:")),
        state.position,
    )
    return averaged_state, _build_step_summaries(sums, config.rate)


def _build_step_summaries(sums: Tensors, rate: Rate) -> list[StepSummary]:
    logs_by_step = defaultdict(dict)
    for key, value in sums.items():
        if key.startswith("log:"):
            _, first_step, name = key.split(":")
            for step, metric in enumerate(value, int(first_step)):
                logs_by_step[step][name] = metric
        elif key.startswith("shown:"):
            _, step, name = key.split(":")
            logs_by_step[int(step)][name] = pa.ipc.open_stream(
                value.tobytes()
            ).read_all()
    summaries = []
    for step, logs in sorted(logs_by_step.items()):
        fit = FitMetrics(*logs.pop("fit"))
        if not fit.examples:
            break
        penalty = logs.pop("penalty")[0] / fit.examples
        summaries.append(
            StepSummary(step, get_learning_rate(rate, step), fit, penalty, **logs)
        )
    return summaries

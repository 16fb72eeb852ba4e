"""Save and restore models as tables of tensor chunks, partitioned by model and step."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pixelweir import storage, tables
from pixelweir.network.adam import TrainingState
from pixelweir.network.architecture import (
    CHUNK_SIZE,
    TENSOR_NAMES,
    Tensors,
    check_parameter_count,
)
from pixelweir.network.model import Network
from pixelweir.operators.weights import MOMENTS, check_completeness

_CHUNKS_PER_FILE = 20

# Trained values rarely repeat, so Parquet dictionary encoding only adds overhead.
_NO_DICTIONARY = {"parquet.enable.dictionary": False}


class NoCompleteCheckpoint(LookupError):
    """Raised when a model has no complete checkpoint to restore."""


def list_complete_steps(chunks: DataFrame, model: str) -> list[int]:
    """Return the steps that have a complete checkpoint for the model, in ascending order."""
    completeness = check_completeness(chunks.filter(col("model") == model))
    complete_checkpoints = (
        completeness.filter("complete").select("step", "n_values").collect()
    )
    for checkpoint in complete_checkpoints:
        check_parameter_count(checkpoint.n_values)
    return sorted(checkpoint.step for checkpoint in complete_checkpoints)


def load_step(
    chunks: DataFrame, model: str, step: int, dtype: DTypeLike = np.float64
) -> TrainingState:
    """Load the training state for a step returned by ``list_complete_steps``.

    Drop the moment columns from ``chunks`` first if the optimizer moments are not needed.
    """
    table = chunks.filter((col("model") == model) & (col("step") == step)).toArrow()
    table = table.sort_by([("tensor", "ascending"), ("chunk", "ascending")])
    names = table["tensor"].to_pylist()
    tensors, moments = {}, {}
    for name in TENSOR_NAMES:
        rows = table.slice(names.index(name), names.count(name))
        shape = rows["shape"][0].as_py()
        values, *moment_arrays = (
            rows[column].combine_chunks().flatten().to_numpy()
            for column in ("vals", *MOMENTS)
            if column in chunks.columns
        )
        tensors[name] = values.astype(dtype).reshape(shape)
        if moment_arrays and all(
            len(moment) == len(values) for moment in moment_arrays
        ):
            moments[name] = np.stack(moment_arrays, dtype=dtype).reshape(2, *shape)
    layout = (
        table["layout"][0].as_py() if "layout" in chunks.columns else Network.layout
    )
    position = table["position"][0].as_py() if "position" in chunks.columns else 0
    return TrainingState(Network(tensors, layout), moments, step, position)


def restore(
    chunks: DataFrame, model: str, dtype: DTypeLike = np.float64
) -> TrainingState:
    """Restore a model's latest complete checkpoint, skipping newer incomplete ones."""
    steps = list_complete_steps(chunks, model)
    if not steps:
        raise NoCompleteCheckpoint(f"model {model!r} has no complete checkpoint")
    return load_step(chunks, model, steps[-1], dtype)


def restore_weights(
    chunks: DataFrame, model: str, dtype: DTypeLike = np.float64
) -> TrainingState:
    """Like ``restore``, but skip the optimizer moments, which scoring does not need."""
    return restore(chunks.drop(*MOMENTS), model, dtype)


def build_chunk_table(spark: SparkSession, columns: Mapping[str, Tensors]) -> DataFrame:
    """Split sets of identically shaped tensors into one row per chunk.

    Each row has ``tensor``, ``chunk``, ``shape`` and one array column per set.
    """
    batches = []
    for name, tensor in next(iter(columns.values())).items():
        offsets = np.array([*range(0, tensor.size, CHUNK_SIZE), tensor.size], np.int32)
        num_chunks = len(offsets) - 1
        keys = {
            "tensor": [name] * num_chunks,
            "chunk": np.arange(num_chunks, dtype=np.int32),
            "shape": pa.array([tensor.shape] * num_chunks, pa.list_(pa.int32())),
        }
        arrays = {
            k: pa.ListArray.from_arrays(offsets, v[name].ravel())
            for k, v in columns.items()
        }
        batches.append(pa.record_batch(keys | arrays))
    rows = pa.concat_batches(batches)
    num_files = math.ceil(len(rows) / _CHUNKS_PER_FILE)
    file_bounds = np.linspace(0, len(rows), num_files + 1, dtype=int)
    table = pa.Table.from_batches(
        [rows[start:stop] for start, stop in pairwise(file_bounds)]
    )
    return spark.createDataFrame(table).coalesce(num_files)


@dataclass(frozen=True)
class CheckpointStore:
    """Stores one model's checkpoints under ``<path>/model=<model>/step=<step>/``.

    Values are saved in their training precision, so a resumed run matches an uninterrupted one.
    The pixel layout and the input position are saved with them.
    """

    spark: SparkSession
    path: str
    model: str = "classifier"

    @property
    def folder(self) -> str:
        return f"{self.path}/model={self.model}"

    def save(self, state: TrainingState) -> None:
        columns = {"vals": state.network.tensors}
        for index, column in enumerate(MOMENTS):
            columns[column] = {
                name: (
                    state.moments[name][index]
                    if name in state.moments
                    else np.zeros_like(tensor)
                )
                for name, tensor in state.network.tensors.items()
            }
        metadata = {
            "layout": lit(state.network.layout),
            "position": lit(state.position),
        }
        chunks = build_chunk_table(self.spark, columns).withColumns(metadata)
        tables.publish(chunks, f"{self.folder}/step={state.step}", **_NO_DICTIONARY)

    def chunks(self, step: int) -> DataFrame:
        df = self.spark.read.parquet(f"{self.folder}/step={step}")
        return df.withColumns(
            {"model": lit(self.model), "step": lit(step).cast("long")}
        )

    def restore(
        self, dtype: DTypeLike = np.float64, moments: bool = True
    ) -> TrainingState:
        """Restore the latest complete checkpoint without reading older partitions."""
        for step in reversed(
            tables.list_partition_values(self.spark, self.folder, "step")
        ):
            if not storage.glob_paths(
                self.spark, f"{self.folder}/step={step}/*.parquet"
            ):
                continue
            chunks = self.chunks(step) if moments else self.chunks(step).drop(*MOMENTS)
            if list_complete_steps(chunks, self.model):
                return load_step(chunks, self.model, step, dtype)
        raise NoCompleteCheckpoint(f"{self.folder} holds no complete checkpoint")

    def restore_network(self, dtype: DTypeLike = np.float64) -> Network:
        return self.restore(dtype, moments=False).network


def load_network(
    spark: SparkSession, path: str, model: str, dtype: DTypeLike = np.float64
) -> Network:
    """Load a model's latest network from a checkpoint store or a single chunk table."""
    store = CheckpointStore(spark, path, model)
    if storage.exists(spark, store.folder) or not storage.exists(spark, path):
        return store.restore_network(dtype)
    return restore_weights(spark.read.parquet(path), model, dtype).network

"""Load, audit, save and initialize model checkpoints."""

import numpy as np
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, stddev_pop

from pixelweir import tables
from pixelweir.network.adam import TrainingState
from pixelweir.operators import weights
from pixelweir.operators.weights import CHECKPOINT_KEY, explode_tensor_values
from pixelweir.plans import resolve_output_folder
from pixelweir.sources import checkpoints
from pixelweir.sources.catalog import load

FULL, SLIM = "full", "slim"


def load_saved_model(
    spark: SparkSession, data_dir: str, model: str = SLIM, dtype: DTypeLike = np.float64
) -> TrainingState:
    """Load the weights from a model's latest complete checkpoint."""
    return checkpoints.restore_weights(
        load(spark, data_dir, "checkpoints"), model, dtype
    )


def load_saved_state(
    spark: SparkSession, data_dir: str, dtype: DTypeLike = np.float64
) -> TrainingState:
    """Load the slim model's latest complete checkpoint, including its Adam moments."""
    return checkpoints.restore(load(spark, data_dir, "checkpoints"), SLIM, dtype)


def checkpoint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each checkpoint for completeness and flag the latest complete one per model."""
    return weights.audit(load(spark, data_dir, "checkpoints"))


CHECKPOINT_COMPLETENESS_SQL = """
WITH tensors AS (
    SELECT model, step, tensor, count(*) AS n_chunks, sum(len(vals)) AS n_values,
           n_values < max(list_product(shape)) AS short,
           n_values = max(list_product(shape)) AS whole,
           bool_and(len(adam_m) = len(vals) AND len(adam_v) = len(vals)) AS has_moments
    FROM checkpoints GROUP BY model, step, tensor),
steps AS (
    SELECT model, step, count(*)::INTEGER AS n_tensors, sum(n_chunks)::BIGINT AS n_chunks,
           sum(n_values)::BIGINT AS n_values, count(*) FILTER (short)::INTEGER AS n_short_tensors,
           count(*) FILTER (whole) = 10 AS complete, bool_and(has_moments) AS has_moments
    FROM tensors GROUP BY model, step)
SELECT *, complete AND step = max(step) FILTER (complete) OVER (PARTITION BY model) AS is_latest
FROM steps
"""


def checkpoint_save_restore(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each checkpoint to its own partition, then read back and checksum the latest ones."""
    path = resolve_output_folder(spark, output, "models")
    saved = tables.write_table(
        load(spark, data_dir, "checkpoints"), path, CHECKPOINT_KEY
    )
    return weights.compute_tensor_checksums(weights.get_latest_chunks(saved))


LATEST_TENSOR_CHECKS_SQL = f"""
WITH cells AS (
    SELECT model, tensor, step, array_to_string(shape, 'x') AS shape,
           chunk::BIGINT * 65536 + generate_subscripts(vals, 1) AS number,
           unnest(vals)::DOUBLE AS w, unnest(adam_m)::DOUBLE AS m, unnest(adam_v)::DOUBLE AS v
    FROM checkpoints JOIN ({CHECKPOINT_COMPLETENESS_SQL}) USING (model, step) WHERE is_latest)
SELECT model, tensor, step, shape, count(w) AS n_values, sum(number * abs(w)) AS value_check,
       sum(number * abs(m)) AS m_check, sum(number * abs(v)) AS v_check
FROM cells GROUP BY model, tensor, step, shape
"""


def weight_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-tensor weight decay penalty of each complete checkpoint."""
    return weights.compute_weight_penalties(load(spark, data_dir, "checkpoints"))


WEIGHT_PENALTIES_SQL = f"""
WITH tensors AS (
    SELECT model, step, tensor,
           sum(list_dot_product(vals::DOUBLE[], vals::DOUBLE[])) AS sum_squares,
           CASE WHEN tensor LIKE 'local%' THEN 0.004 ELSE 0 END::DOUBLE AS decay
    FROM checkpoints JOIN ({CHECKPOINT_COMPLETENESS_SQL}) USING (model, step)
    WHERE complete AND tensor LIKE '%/weights' GROUP BY model, step, tensor)
SELECT *, decay * sum_squares / 2 AS penalty,
       sum(decay * sum_squares / 2) OVER (PARTITION BY model, step) AS checkpoint_penalty
FROM tensors
"""


def weights_init(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Initialize a step-0 checkpoint in each saved model's shapes and return tensor statistics."""
    latest_chunks = weights.get_latest_chunks(load(spark, data_dir, "checkpoints"))
    initial_chunks = weights.initialize_chunks(
        latest_chunks.select("model", "tensor", "shape").distinct(), seed
    )
    saved = tables.write_table(
        initial_chunks, resolve_output_folder(spark, output, "models"), CHECKPOINT_KEY
    )
    return (
        explode_tensor_values(saved, value="vals")
        .groupBy("model", "tensor")
        .agg(
            count("*").alias("n_values"),
            (F.max("chunk") + 1).alias("n_chunks"),
            avg("value").alias("mean"),
            stddev_pop("value").alias("stddev"),
            F.max(F.abs("value")).alias("max_abs"),
        )
    )

"""Run batch inference over an image table as a single narrow transformation."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixelweir.codecs.vectors import to_arrow_array, as_matrix, rebatch
from pixelweir.network import layers
from pixelweir.network.architecture import check_parameter_count
from pixelweir.network.model import MICROBATCH_SIZE, SCORING_BATCH_SIZE, Network

Columns = Mapping[str, np.ndarray]


def broadcast_network(spark: SparkSession, network: Network) -> Broadcast:
    """Broadcast a network after checking that its parameter count is within the limit."""
    check_parameter_count(network.parameters)
    return spark.sparkContext.broadcast(network)


def _add_columns(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    keep_image: bool,
    batch_size: int = MICROBATCH_SIZE,
) -> DataFrame:
    added_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)
    passthrough_schema = (df if keep_image else df.drop("image")).schema
    passthrough_cols = passthrough_schema.names

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, batch_size):
            results = compute(batch)
            output = batch.select(passthrough_cols)
            for field in arrow_schema:
                column = to_arrow_array(results[field.name]).cast(field.type)
                output = output.append_column(field, column)
            yield output

    return df.mapInArrow(
        add_columns, StructType(passthrough_schema.fields + added_schema.fields)
    )


def map_images(
    df: DataFrame,
    network: Network,
    compute: Callable[[Network, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Replace ``image`` with the columns ``compute`` returns for each micro-batch's pixel matrix.

    All images must be valid. Other columns pass through, so select only the required ones first.
    """
    broadcast = broadcast_network(df.sparkSession, network)
    return _add_columns(
        df,
        lambda batch: compute(broadcast.value, as_matrix(batch["image"])),
        schema,
        False,
    )


def score(
    df: DataFrame,
    network: Network | Mapping[str, Network],
    keep_image: bool = False,
    with_loss: bool = True,
) -> DataFrame:
    """Add ``prediction``, its probability as ``confidence`` and, if ``target`` exists, ``loss``.

    Given a mapping of names to networks, all of them score the rows in a single pass and their
    output columns are suffixed with ``_<name>``.
    """
    is_mapping = isinstance(network, Mapping)
    networks_by_suffix = (
        {f"_{name}": net for name, net in network.items()}
        if is_mapping
        else {"": network}
    )
    broadcasts = {
        suffix: broadcast_network(df.sparkSession, net)
        for suffix, net in networks_by_suffix.items()
    }
    output_types = {"prediction": "int", "confidence": "double"}
    if with_loss and "target" in df.columns:
        output_types["loss"] = "double"

    def compute(batch: pa.RecordBatch) -> Columns:
        pixels, results = as_matrix(batch["image"]), {}
        for suffix, broadcast in broadcasts.items():
            logits = broadcast.value.logits(pixels).astype(np.float64)
            results[f"prediction{suffix}"] = logits.argmax(axis=1)
            results[f"confidence{suffix}"] = np.exp(
                layers.log_softmax(logits).max(axis=1)
            )
            if "loss" in output_types:
                targets = as_matrix(batch["target"], logits.shape[1])
                results[f"loss{suffix}"] = layers.cross_entropy(logits, targets)
        return results

    fields = [
        f"`{name}{suffix}` {dtype}"
        for suffix in broadcasts
        for name, dtype in output_types.items()
    ]
    return _add_columns(df, compute, ", ".join(fields), keep_image, SCORING_BATCH_SIZE)

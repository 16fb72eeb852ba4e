"""Structured Streaming jobs.

Each job takes a streaming DataFrame and an output folder, checkpoints to ``<output>/_progress``
and returns a writer that has not been started. Start it with any trigger, or pass it to
``run_available_now``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def checkpointed_writer(stream: DataFrame, output: str) -> DataStreamWriter:
    return stream.writeStream.option("checkpointLocation", f"{output}/_progress")


def each_batch(
    stream: DataFrame,
    output: str,
    handler: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Call ``handler`` for every micro-batch. The last batch may be replayed after a crash."""
    return checkpointed_writer(stream, output).outputMode(mode).foreachBatch(handler)


def run_available_now(writer: DataStreamWriter) -> StreamingQuery:
    """Process all data that has arrived since the last run and return the terminated query."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query

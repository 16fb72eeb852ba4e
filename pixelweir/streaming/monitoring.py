"""Maintain streaming aggregates for inference and training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, when, window
from pyspark.sql.streaming import DataStreamWriter

from pixelweir.domain import OK
from pixelweir.operators.evaluation import (
    LINE_KEY,
    validate_metrics,
    n_correct,
    parse_predictions,
)
from pixelweir.streaming import each_batch
from pixelweir.tables import MergeTable


def _upsert_updates(
    aggregates: DataFrame, table: MergeTable, output: str
) -> DataStreamWriter:
    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        table.merge(updates.withColumn("batch", lit(batch_id)))

    return each_batch(aggregates, output, upsert_batch, "update")


def _hourly_accuracy_table(spark: SparkSession, output: str) -> MergeTable:
    schema = "run_id long, window_start timestamp, n_predictions long, n_correct long, batch long"
    return MergeTable(
        spark, f"{output}/hours", schema, ["run_id", "window_start"], ["batch"]
    )


def track_accuracy(
    lines: DataFrame, output: str, max_delay: str | None = None
) -> DataStreamWriter:
    """Count each run's well-formed prediction lines in hourly event-time windows (UTC).

    By default lines may arrive arbitrarily late, so deduplication keeps every line's key in
    state. A ``max_delay`` such as ``"3 days"`` sets a watermark that bounds the state, at the
    cost of dropping lines that arrive later than that.
    """
    parsed = parse_predictions(lines).filter("well_formed").drop("line")
    if max_delay:
        parsed = parsed.withWatermark("scored_at", max_delay)
    hourly_counts = (
        parsed.dropDuplicates([*LINE_KEY, "scored_at"])
        .groupBy("run_id", window("scored_at", "1 hour"))
        .agg(count("*").alias("n_predictions"), n_correct())
        .withColumn("window_start", col("window.start"))
    )
    return _upsert_updates(
        hourly_counts, _hourly_accuracy_table(lines.sparkSession, output), output
    )


def read_hourly_accuracy(spark: SparkSession, output: str) -> DataFrame:
    hourly_counts = _hourly_accuracy_table(spark, output).read().drop("batch")
    return hourly_counts.withColumn("accuracy", col("n_correct") / col("n_predictions"))


def _runs_table(spark: SparkSession, output: str) -> MergeTable:
    schema = (
        "run_id long, tag string, latest_step long, latest_value double, min_value double, "
        "max_value double, first_bad_step long, batch long"
    )
    return MergeTable(spark, f"{output}/runs", schema, ["run_id", "tag"], ["batch"])


def monitor_runs(metrics: DataFrame, output: str) -> DataStreamWriter:
    """Track the latest, min and max finite values and the first non-finite step per run and tag.

    Every aggregate is a min or max, so duplicate rows are harmless and need no deduplication state.
    """
    is_finite = col("status") == OK
    finite_value = when(is_finite, col("value"))
    latest = F.max(when(is_finite, struct("step", "written_at", "value")))
    aggregates = (
        validate_metrics(metrics.filter(isnotnull("value")))
        .groupBy("run_id", "tag")
        .agg(
            latest["step"].alias("latest_step"),
            latest["value"].alias("latest_value"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.min(when(~is_finite, col("step"))).alias("first_bad_step"),
        )
    )
    return _upsert_updates(
        aggregates, _runs_table(metrics.sparkSession, output), output
    )


def read_run_status(spark: SparkSession, output: str) -> DataFrame:
    return _runs_table(spark, output).read().drop("batch")

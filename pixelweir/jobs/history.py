"""Persist and export the predictions and metrics logged by earlier runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from pixelweir import tables
from pixelweir.functions.text import to_prediction_line
from pixelweir.operators.evaluation import validate_metrics, decode_scores
from pixelweir.tables import MergeTable


def get_latest_predictions_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the table holding the latest prediction for each run and example."""
    schema = (
        "run_id long, example_id long, score_id long, step long, scored_at timestamp, "
        "label int, prediction int"
    )
    order_cols = ["step", "scored_at", "score_id"]
    return MergeTable(spark, path, schema, ["run_id", "example_id"], order_cols)


def upsert_scores(logits_df: DataFrame, path: str) -> None:
    """Upsert a batch of scores into the latest predictions table. Batches may be late or replayed."""
    example_logits_df = logits_df.filter(isnotnull("example_id"))
    get_latest_predictions_table(logits_df.sparkSession, path).merge(
        decode_scores(example_logits_df)
    )


def get_latest_metrics_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the table holding the latest value for each run, step and sanitized tag."""
    schema = "run_id long, step long, tag string, value double, written_at timestamp"
    return MergeTable(
        spark, path, schema, ["run_id", "step", "tag"], ["written_at", "value"]
    )


def upsert_metrics(metrics_df: DataFrame, path: str, quarantine_path: str) -> None:
    """Upsert a batch of metrics into the latest metrics table, quarantining non-finite values."""
    valid_df = tables.quarantine(
        validate_metrics(metrics_df), quarantine_path, *metrics_df.columns
    )
    get_latest_metrics_table(metrics_df.sparkSession, path).merge(valid_df)


def export_prediction_lines(logits_df: DataFrame, output: str) -> DataFrame:
    """Write each valid score as a text line under ``<output>/lines/run_id=<run>/``.

    Text lines have no key, so the returned ``<output>/scores`` table maps each line to its score.
    """
    line = to_prediction_line("scored_at", "label", "prediction").alias("line")
    lines_df = decode_scores(logits_df).select("score_id", "run_id", line)
    scores_df = tables.write_table(lines_df, f"{output}/scores")
    rebalanced_df = scores_df.drop("score_id").hint("rebalance", "run_id")
    tables.publish(rebalanced_df, f"{output}/lines", ["run_id"], "text")
    return scores_df

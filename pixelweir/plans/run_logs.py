"""Evaluate previous runs from their logged logits and prediction lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx

from pixelweir import tables
from pixelweir.domain import OK
from pixelweir.jobs import history, ingest
from pixelweir.operators import evaluation
from pixelweir.operators.evaluation import LINE_KEY, decode_scores
from pixelweir.plans import definitions as sql
from pixelweir.plans import resolve_output_folder
from pixelweir.sources.catalog import load


def _load_losses(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    logit_rows = load(spark, data_dir, "logit_rows").select(
        "score_id", *columns, "label_vec", "logits"
    )
    return decode_scores(logit_rows, with_loss=True)


def score_logit_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode valid scores into label, prediction and loss, and quarantine invalid ones."""
    invalid_scores = evaluation.get_invalid_scores(load(spark, data_dir, "logit_rows"))
    tables.publish(
        invalid_scores, resolve_output_folder(spark, output, "rejected-scores")
    )
    correct = evaluation.is_correct().alias("correct")
    return _load_losses(spark, data_dir).select(
        "score_id", "label", "prediction", correct, "loss"
    )


DECODED_SCORES_SQL = f"""
SELECT score_id, label, prediction, label = prediction AS correct, loss FROM {sql.VALID_SCORES}
"""


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's learning curve: per-step accuracy and loss, plus running accuracy."""
    return evaluation.compute_learning_curves(
        _load_losses(spark, data_dir, "run_id", "step")
    )


LEARNING_CURVES_SQL = f"""
WITH steps AS (
    SELECT run_id, step, count(*) AS n_scores, count(*) FILTER (label = prediction) AS n_correct,
           n_correct / n_scores AS accuracy, avg(loss) AS mean_loss
    FROM {sql.VALID_SCORES} GROUP BY run_id, step)
SELECT *, (sum(n_correct) OVER so_far / sum(n_scores) OVER so_far)::DOUBLE AS running_accuracy
FROM steps WINDOW so_far AS (PARTITION BY run_id ORDER BY step)
"""


def periodic_evaluation(
    spark: SparkSession, data_dir: str, step_interval: int = 100
) -> DataFrame:
    """Return the scores logged every ``step_interval`` steps, with their batch accuracy."""
    logit_rows = (
        load(spark, data_dir, "logit_rows")
        .filter(col("step") % step_interval == 0)
        .drop("scored_at")
    )
    scores = decode_scores(logit_rows)
    scores_with_accuracy = evaluation.with_batch_accuracy(scores)
    return scores_with_accuracy.select(*scores.columns, "batch_size", "batch_accuracy")


EVALUATED_BATCHES_SQL = f"""
SELECT score_id, run_id, step, example_id, label, prediction, count(*) OVER batch AS batch_size,
       avg((label = prediction)::DOUBLE) OVER batch AS batch_accuracy
FROM {sql.VALID_SCORES} WHERE step % 100 = 0 WINDOW batch AS (PARTITION BY run_id, step)
"""


def split_generalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and mean loss per run and split."""
    scores = _load_losses(spark, data_dir, "run_id", "example_id")
    return evaluation.aggregate_by_split(scores, load(spark, data_dir, "examples"))


RESULTS_BY_SPLIT_SQL = f"""
SELECT run_id, split, count(*) AS n_scores, count(DISTINCT example_id) AS n_examples,
       avg((label = prediction)::DOUBLE) AS accuracy, avg(loss) AS mean_loss
FROM {sql.VALID_SCORES} JOIN examples USING (example_id) GROUP BY run_id, split
"""


def approx_loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's p50, p90 and p99 loss, since the mean alone hides the tail."""
    percentiles = [50, 90, 99]
    quantiles = percentile_approx(
        "loss", [percentile / 100 for percentile in percentiles]
    )
    quantile_columns = [
        quantiles[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
    by_run = _load_losses(spark, data_dir, "run_id").groupBy("run_id")
    return by_run.agg(
        count("*").alias("n_scores"), evaluation.mean_loss(), *quantile_columns
    )


def prediction_line_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the stored scores as timestamped lines, one folder per run, and return the lines."""
    logit_rows = load(spark, data_dir, "logit_rows")
    return history.export_prediction_lines(
        logit_rows, resolve_output_folder(spark, output, "prediction-lines")
    )


FORMATTED_SCORES_SQL = f"""
SELECT score_id, run_id,
       replace(strftime(make_timestamp(epoch_us(scored_at)), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
           || ' Label: ' || label || ', Prediction: ' || prediction AS line
FROM {sql.VALID_SCORES}
"""


def prediction_line_import(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse prediction lines into a typed table, quarantine malformed ones and return all rows."""
    lines = load(spark, data_dir, "prediction_lines")
    ingested = ingest.ingest_prediction_lines(
        lines, resolve_output_folder(spark, output, "predictions")
    )
    well_formed = (col("status") == OK).alias("well_formed")
    parsed_columns = ["scored_at", "label", "prediction", "correct"]
    return ingested.all_rows().select(*LINE_KEY, well_formed, *parsed_columns)


PARSED_PREDICTIONS_SQL = (
    f"SELECT *, label = prediction AS correct FROM {sql.PARSED_LINES}"
)


def run_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each inference run's accuracy and time span from its prediction lines."""
    return evaluation.aggregate_by_run(load(spark, data_dir, "prediction_lines"))


RUN_TOTALS_SQL = f"""
SELECT run_id, count(DISTINCT shard_id) AS n_shards, count(label) AS n_predictions,
       count(*) - count(label) AS n_malformed, count(*) FILTER (label = prediction) AS n_correct,
       avg((label = prediction)::DOUBLE) AS accuracy,
       min(scored_at) AS first_at, max(scored_at) AS last_at
FROM {sql.PARSED_LINES} GROUP BY run_id
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each inference run's confusion matrix, with counts and per-label proportions."""
    counts = evaluation.confusion_counts(load(spark, data_dir, "prediction_lines"))
    return evaluation.with_label_share(counts)


CONFUSION_CELLS_SQL = f"""
SELECT run_id, label, prediction, count(*) AS n,
       (count(*) / sum(count(*)) OVER (PARTITION BY run_id, label))::DOUBLE AS label_share
FROM {sql.PARSED_LINES} WHERE well_formed GROUP BY run_id, label, prediction
"""


def coarse_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per coarse class, using the example table's fine-to-coarse mapping."""
    counts = evaluation.confusion_counts(load(spark, data_dir, "prediction_lines"))
    return evaluation.aggregate_by_coarse_label(
        counts, evaluation.get_fine_to_coarse_mapping(load(spark, data_dir, "examples"))
    )


RESULTS_BY_GROUP_SQL = f"""
WITH groups AS (
    SELECT fine_label, coarse_label FROM examples
    WHERE fine_label BETWEEN 0 AND 99 AND coarse_label BETWEEN 0 AND 19
    GROUP BY fine_label, coarse_label
    QUALIFY row_number() OVER (PARTITION BY fine_label ORDER BY count(*) DESC, coarse_label) = 1)
SELECT run_id, actual.coarse_label, count(*) AS n_predictions,
       count(*) FILTER (label = prediction) AS n_fine_correct,
       count(*) FILTER (predicted.coarse_label = actual.coarse_label) AS n_coarse_correct,
       n_coarse_correct / n_predictions AS coarse_accuracy
FROM {sql.PARSED_LINES} JOIN groups actual ON actual.fine_label = label
     LEFT JOIN groups predicted ON predicted.fine_label = prediction
GROUP BY run_id, actual.coarse_label
"""

"""Tests for the output written by the run log and label jobs, using handcrafted input rows."""

from datetime import timedelta

import pytest
from pyspark.errors import PySparkException

from pixelweir.jobs import history
from pixelweir.plans import examples, run_logs
from pixelweir.sources.catalog import SCHEMAS
from pixelweir.tables import create_small_table
from tests import by_hand
from tests.awkward_tables import INF, NAN, START, hot
from tests.compare import assert_rows, rows

ONE_SECOND_AFTER_START = START + timedelta(seconds=1)


def score(score_id, step, example_id, prediction, scored_at=START, run_id=1):
    return score_id, run_id, step, example_id, hot(7), hot(prediction), scored_at


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_upsert_scores_keeps_latest_score_per_example(spark, output, order):
    batches = [
        [
            score(1, 5, 10, 11),
            score(2, 5, 20, 21, ONE_SECOND_AFTER_START),
            score(3, 5, 30, 31),
        ],
        [
            score(4, 9, None, 0),
            score(5, 4, 10, 12, ONE_SECOND_AFTER_START),
            score(6, 5, 20, 22),
            score(7, 5, 30, 32),
        ]
        + [
            (8, 1, 9, 30, hot(7), [NAN] * 100, ONE_SECOND_AFTER_START),
            score(9, 0, 10, 13, run_id=2),
        ],
    ]
    for batch_index in order:
        history.upsert_scores(
            create_small_table(spark, batches[batch_index], SCHEMAS["logit_rows"]),
            output,
        )
    merged_df = history.get_latest_predictions_table(spark, output).read()
    expected = [
        (1, 10, 1, 7, 11),
        (1, 20, 2, 7, 21),
        (1, 30, 7, 7, 32),
        (2, 10, 9, 7, 13),
    ]
    assert rows(merged_df.drop("step", "scored_at")) == expected


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_upsert_metrics_keeps_latest_finite_value_per_normalized_tag(
    spark, output, order
):
    batches = [
        [(1, 0, "tower_0/loss", 9.0, START), (1, 1, "loss", 2.0, START)],
        [(1, 0, "loss", 1.0, ONE_SECOND_AFTER_START), (1, 1, "loss", 3.0, START)]
        + [
            (1, 1, "loss", INF, ONE_SECOND_AFTER_START),
            (1, 2, "loss", None, ONE_SECOND_AFTER_START),
        ],
    ]
    for batch_index in order:
        batch_df = create_small_table(
            spark, batches[batch_index], SCHEMAS["run_metrics"]
        )
        history.upsert_metrics(batch_df, f"{output}/metrics", f"{output}/quarantine")
    merged_df = history.get_latest_metrics_table(spark, f"{output}/metrics").read()
    assert rows(merged_df.drop("written_at")) == [
        (1, 0, "loss", 1.0),
        (1, 1, "loss", 3.0),
    ]
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    assert rows(quarantine_df.select("step", "value")) == [(1, INF), (2, None)]


def test_prediction_line_export_is_partitioned_by_run(spark, awkward_dir, output):
    lines_df = run_logs.prediction_line_export(spark, awkward_dir, output).select(
        "line", "run_id"
    )
    assert lines_df.select("run_id").distinct().count() > 1
    assert_rows(spark.read.text(f"{output}/lines"), rows(lines_df))


def test_scores_are_decoded_or_rejected_with_reason(spark, awkward_dir, output):
    decoded_ids = rows(
        run_logs.score_logit_rows(spark, awkward_dir, output).select("score_id")
    )
    expected = {
        (
            row.score_id,
            "bad_logits" if by_hand.is_valid_label(row.label_vec) else "bad_label",
        )
        for row in by_hand.rows_of(awkward_dir, "logit_rows")
        if (row.score_id,) not in decoded_ids
    }
    assert {status for _, status in expected} == {"bad_label", "bad_logits"}
    assert_rows(spark.read.parquet(output).select("score_id", "status"), expected)


def test_rejects_labels_outside_configured_class_range(spark, awkward_dir, output):
    labels_df = examples.one_hot_labels(
        spark, awkward_dir, output, {"coarse": 2}, ["test"]
    )
    assert rows(labels_df.select("one_hot").distinct()) == [("0.0,1.0",), ("1.0,0.0",)]
    expected = [
        (row.example_id, "no_label" if row.coarse_label is None else "label_range")
        for row in by_hand.rows_of(awkward_dir, "examples")
        if row.split == "test" and row.coarse_label not in (0, 1)
    ]
    assert_rows(spark.read.parquet(output).select("example_id", "status"), expected)


def test_validate_examples_raises_in_strict_mode(spark, awkward_dir):
    with pytest.raises(PySparkException, match="is not sound"):
        examples.validate_examples(spark, awkward_dir, strict=True)

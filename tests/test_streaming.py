"""Streaming tests. Jobs restart after each input batch, so every test also covers recovery."""

import uuid
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pixelweir import streaming
from pixelweir.plans.models import load_saved_state
from pixelweir.sources.catalog import read_table_stream
from pixelweir.streaming import run_available_now, examples, models, monitoring, pairing
from tests import awkward_tables, by_hand
from tests import plain_network as plain
from tests.awkward_tables import INF, NAN, hot, line, make_image
from tests.compare import assert_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to the input directory and opens a new stream on it."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def append_rows(table_name, rows):
        if isinstance(rows, list):
            schema = getattr(awkward_tables, table_name)().schema
            rows = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            )
        pq.write_table(rows, input_dir / f"{uuid.uuid4().hex}.parquet")
        return read_table_stream(spark, str(input_dir), table_name)

    return append_rows


def crash_before_commit(monkeypatch, module, start_job):
    """Fail a job after it processes a micro-batch, so Spark replays that batch on restart."""

    def failing_each_batch(stream, output, process_batch):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("made-up crash")

        return streaming.each_batch(stream, output, process_and_fail)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(module, "each_batch", failing_each_batch)
        run_available_now(start_job())


def test_files_are_loaded_exactly_once(
    spark, deliver, awkward_dir, output, monkeypatch
):
    files = awkward_tables.raw_files()
    run_available_now(examples.load_files(deliver("raw_files", files[7:17]), output))
    assert examples.read_loaded_examples(spark, output).isEmpty()
    stream = deliver("raw_files", pa.concat_tables([files[17:], files[:7]]))
    crash_before_commit(
        monkeypatch, examples, lambda: examples.load_files(stream, output)
    )
    run_available_now(examples.load_files(stream, output))
    expected = [
        (row.file_id, row.place, row.split, row.image, row.coarse_label, row.fine_label)
        for row in by_hand.raw_examples(awkward_dir)
    ]
    assert_rows(examples.read_loaded_examples(spark, output), expected)
    assert spark.read.parquet(f"{output}/quarantine").count() == 13


def test_lines_are_kept_in_state_only_until_matched(spark, deliver, output):
    def image_row(line_no, shard=1):
        return (shard, "train", "images", line_no, line(make_image(line_no)))

    def label_row(line_no, shard=1):
        return (shard, "train", "fineLabels", line_no, line(hot(line_no % 100)))

    def paired_row(line_no, trusted, shard=1):
        return (
            "train",
            shard,
            line_no,
            bytes(make_image(line_no)),
            line_no % 100,
            trusted,
        )

    blank_row = (1, "train", "images", 5, "")
    first_batch = [
        image_row(0),
        label_row(0),
        label_row(900),
        image_row(2),
        blank_row,
        image_row(7, shard=2),
    ]
    run_available_now(pairing.pair_lines(deliver("csv_lines", first_batch), output))
    assert_rows(
        pairing.read_paired_examples(spark, output).drop("target"),
        [paired_row(0, False)],
    )

    second_batch = [
        image_row(900),
        label_row(2),
        label_row(5),
        label_row(7, shard=2),
        label_row(8, shard=2),
    ]
    query = run_available_now(
        pairing.pair_lines(deliver("csv_lines", second_batch), output)
    )
    expected = [
        paired_row(0, True),
        paired_row(2, True),
        paired_row(900, True),
        paired_row(7, False, shard=2),
    ]
    assert_rows(pairing.read_paired_examples(spark, output).drop("target"), expected)
    assert_rows(
        pairing.read_unpaired_lines(spark, output), [("train", 2, 8, "fineLabels")]
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_images_are_scored_exactly_once(
    spark, deliver, awkward_dir, output, monkeypatch
):
    table = awkward_tables.examples()
    model = load_saved_state(spark, awkward_dir)
    stream = deliver("examples", table[100:])
    crash_before_commit(
        monkeypatch, models, lambda: models.classify(stream, model, output)
    )
    run_available_now(models.classify(deliver("examples", table[:100]), model, output))
    images = by_hand.sound_images(awkward_dir)
    predictions = plain.forward_pass(
        plain.load_latest_state(awkward_dir).w, *plain.to_batch(images)
    ).prediction
    stored_df = models.read_stored_predictions(spark, output).select(
        "example_id", "added_at", "prediction"
    )
    assert_rows(
        stored_df,
        [(row.example_id, row.added_at, k) for row, k in zip(images, predictions)],
    )
    assert spark.read.parquet(f"{output}/quarantine").count() == len(table) - len(
        images
    )


@pytest.mark.parametrize(
    ("max_delay", "first_hour"), [(None, (2, 1, 0.5)), ("1 day", (1, 1, 1.0))]
)
def test_late_lines_update_hourly_window_unless_past_watermark(
    spark, deliver, output, max_delay, first_hour
):
    first_row = (1, 0, 0, "2024-03-01T10:59:59.999999 Label: 3, Prediction: 3")
    latest_row = (1, 0, 1, "2024-03-09T11:00:00 Label: 3, Prediction: 4")
    delayed_row = (1, 0, 2, "2024-03-01T10:00:00 Label: 3, Prediction: 5")
    for lines in (
        [first_row, latest_row, (2, 0, 0, "stray")],
        [first_row, delayed_row, latest_row],
    ):
        run_available_now(
            monitoring.track_accuracy(
                deliver("prediction_lines", lines), output, max_delay
            )
        )
    expected = [
        (1, datetime(2024, 3, 1, 10), *first_hour),
        (1, datetime(2024, 3, 9, 11), 1, 0, 0.0),
    ]
    assert_rows(monitoring.read_hourly_accuracy(spark, output), expected)


def test_run_status_ignores_arrival_order(spark, deliver, output):
    day1, day2 = (datetime(2024, 3, day, tzinfo=UTC) for day in (1, 2))
    first_batch = [
        (1, 9, "tower_0/loss", 2.0, day2),
        (1, 12, "loss", NAN, day1),
        (2, 1, "loss", None, day1),
    ]
    second_batch = [
        (1, 9, "loss", 5.0, day1),
        (1, 3, "loss", 1.0, day2),
        (3, 4, "loss", -INF, day1),
    ]
    for metrics in (first_batch, second_batch + first_batch):
        run_available_now(
            monitoring.monitor_runs(deliver("run_metrics", metrics), output)
        )
    expected = [
        (1, "loss", 9, 2.0, 1.0, 5.0, 12),
        (3, "loss", None, None, None, None, 4),
    ]
    assert_rows(monitoring.read_run_status(spark, output), expected)

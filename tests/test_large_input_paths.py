"""Run full plans with lowered size thresholds to exercise the large-input code paths."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from pixelweir.operators import partitioning
from pixelweir.operators.scoring import score
from pixelweir.plans import feeds, models
from pixelweir.plans.features import second_block_features
from pixelweir.sources import csv_files, pickle_files, record_files
from pixelweir.sources.catalog import load
from tests import by_hand
from tests.compare import get_query_plan, rows, settings, shuffled_column_types

LARGE_INPUT_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_ROWS", 0)
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.mark.parametrize(
    "plan",
    [feeds.minibatch_feed, feeds.map_batches, feeds.batch_image_preview],
    ids=lambda plan: plan.__name__,
)
def test_feeds_shuffle_images_once_as_binary(spark, awkward_dir, no_broadcasts, plan):
    assert shuffled_column_types(plan(spark, awkward_dir), "image") == ["binary"]


def test_scoring_pairs_reuses_join_partitioning(spark, awkward_dir, no_broadcasts):
    pairs = csv_files.pair_lines(load(spark, awkward_dir, "csv_lines"))
    scored_df = score(
        pairs.for_scoring("label"), models.load_saved_model(spark, awkward_dir).network
    )
    assert shuffled_column_types(scored_df, "image") == ["binary"]


def test_stored_feed_is_read_without_shuffle(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "IMAGES_PER_TASK", 5)
    layout_df = spark.range(99).selectExpr("id % 2 part", "id % 3 lane", "id place")
    with partitioning.feed(layout_df, 99, parts=2, lanes=3) as read_part:
        assert (
            "Exchange" not in get_query_plan(read_part(1))
            and len(read_part(1).collect()) == 49
        )


@pytest.fixture
def collected_sums(spark, monkeypatch):
    """Record the size in bytes of each table of summed arrays collected to the driver."""
    dataframe_cls = type(spark.range(0))
    sizes = []
    original_to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(self):
        table = original_to_arrow(self)
        if {"content", "source"} <= set(table.column_names):
            sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    return sizes


def get_state_size_bytes(run):
    return 3 * 4 * run.store.restore_network().parameters


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(partitioning, "IMAGES_PER_SHUFFLE_TASK", 10)


def get_partition_sizes(df):
    """Return the row count of each non-empty partition."""
    return Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    ).values()


def assert_evenly_partitioned(dataset):
    sizes = get_partition_sizes(dataset.for_scoring("label"))
    assert (
        len(sizes) > 2 and max(sizes) <= 25 and sum(sizes) == dataset.examples.count()
    )


def test_csv_pairs_are_evenly_partitioned_for_scoring(spark, awkward_dir, small_tasks):
    assert_evenly_partitioned(
        csv_files.pair_lines(load(spark, awkward_dir, "csv_lines"))
    )


def test_pickle_pairs_are_evenly_partitioned_for_scoring(
    spark, awkward_dir, small_tasks
):
    assert_evenly_partitioned(
        pickle_files.pair_blocks(load(spark, awkward_dir, "pickle_blocks"))
    )


def test_records_are_evenly_partitioned_for_scoring(spark, awkward_dir, small_tasks):
    frames_df = record_files.split_frames(load(spark, awkward_dir, "record_files"))
    assert_evenly_partitioned(record_files.sound_records(frames_df.coalesce(1)))


def test_features_are_evenly_partitioned_when_splits_are_skewed(
    spark, awkward_dir, small_tasks
):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2048"}):
        features_df = second_block_features(spark, awkward_dir, models.SLIM)
        assert shuffled_column_types(features_df, "image") == ["binary"]
        assert max(get_partition_sizes(features_df.filter("channel = 0"))) <= 25


def test_partition_size_stays_bounded_with_many_batches(
    spark, awkward_dir, small_tasks
):
    sizes = get_partition_sizes(
        feeds.map_batches(spark, awkward_dir, batch_size=2, shards=2)
    )
    assert max(sizes) <= 24 and sum(sizes) == len(by_hand.sound_examples(awkward_dir))

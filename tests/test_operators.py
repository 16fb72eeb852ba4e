"""Tests for the shared operators, covering skewed data and large-input code paths."""

import uuid
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from pixelweir import storage
from pixelweir.functions import images, labels
from pixelweir.jobs.ingest import ingest_examples
from pixelweir.network.model import Network
from pixelweir.operators import batching, features, partitioning, ranking, validation
from pixelweir.sources.catalog import load
from pixelweir.tables import create_small_table
from tests import plain_network as plain
from tests.awkward_tables import make_image, tensors
from tests.compare import assert_rows, get_query_plan, rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with sparse, unordered keys and 90% of its rows in one group."""
    group = when(col("id") % 10 > 0, "hot").otherwise((col("id") % 70).cast("string"))
    with settings(spark, NO_COALESCE_CONF):
        yield spark.range(4000).select(
            group.alias("group"),
            xxhash64("id").alias("key"),
            (col("id") % 4).alias("weight"),
        )


def test_rank_matches_window_function(skewed):
    window = Window.partitionBy("group")
    ordinal = row_number().over(window.orderBy("key")) - 1
    expected_df = skewed.select("*", ordinal.alias("ordinal"), count("*").over(window))
    assert_rows(ranking.rank(skewed, ["key"], ["group"]), rows(expected_df))


def test_rank_spreads_skewed_group_across_partitions(skewed):
    ranked_df = ranking.rank(skewed, ["key"], ["group"])
    assert (
        max(Counter(rows(ranked_df.select(spark_partition_id()))).values()) < 4000 / 3
    )


def test_running_totals_match_window_function(skewed):
    expected_df = skewed.select(
        "*", F.sum("weight").over(Window.partitionBy("group").orderBy("key"))
    )
    actual_df = ranking.with_running_totals(
        skewed, ["key"], ["group"], {"so_far": "weight"}
    )
    assert_rows(actual_df, rows(expected_df))


def test_group_sums_match_window_function(skewed):
    expected_df = skewed.select("*", F.sum("weight").over(Window.partitionBy("group")))
    actual_df = partitioning.with_group_sums(
        skewed, ["group"], "key", {"total": col("weight")}
    )
    assert_rows(actual_df, rows(expected_df))


@pytest.mark.parametrize(
    ("limit", "join"), [(4000, "BroadcastHashJoin"), (3999, "SortMergeJoin")]
)
def test_join_narrow_table_broadcasts_only_within_row_limit(
    skewed, monkeypatch, limit, join
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_ROWS", limit)
    joined_df = partitioning.join_narrow_table(
        skewed.drop("weight"), skewed.drop("group"), ["key"]
    )
    assert join in get_query_plan(joined_df)
    assert_rows(joined_df.select(skewed.columns), rows(skewed))


@pytest.mark.parametrize("parts", [2, 20])
@pytest.mark.parametrize("per_task", [10, 10_000], ids=["stored", "cached"])
def test_feed_creates_one_sorted_partition_per_lane(
    spark, monkeypatch, per_task, parts
):
    monkeypatch.setattr(partitioning, "IMAGES_PER_TASK", per_task)
    layout_df = spark.range(300).selectExpr(
        "id", f"id % {parts} part", "id % 3 lane", "-id place"
    )
    with partitioning.feed(layout_df, 300, parts, lanes=3) as read_part:
        actual = read_part(1).select(spark_partition_id(), "id").collect()
        assert read_part(parts).isEmpty()
    assert actual == [
        (k, n) for k in range(3) for n in range(1, 300, parts)[::-1] if n % 3 == k
    ]


def test_sample_depends_on_seed_but_not_row_order(skewed):
    examples_df = skewed.toDF("split", "example_id", "weight")
    sample = rows(ranking.sample_per_split(examples_df, 400, seed=1))
    assert sample == rows(
        ranking.sample_per_split(examples_df.orderBy("weight"), 400, seed=1)
    )
    assert sample != rows(ranking.sample_per_split(examples_df, 400, seed=2))
    hot_weights = dict(rows(examples_df.filter("split = 'hot'").drop("split")))
    weight_counts = Counter(
        hot_weights[example_id] for example_id, _ in sample if example_id in hot_weights
    )
    assert weight_counts.total() == 400 and len(sample) == 800
    assert weight_counts[1] + weight_counts[3] == pytest.approx(400 * 5 / 9, abs=40)


def test_shard_count_is_derived_from_input_size(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "IMAGES_PER_TASK", 10)
    ranked_df = spark.range(31).select(
        col("id").alias("ordinal"), lit(31).alias("total")
    )
    shards_df = (
        batching.with_shards(ranked_df, None)
        .groupBy("shard")
        .agg(count("*"), F.max("place"))
    )
    assert rows(shards_df) == [(0, 8, 7), (1, 8, 7), (2, 8, 7), (3, 7, 6)]


@pytest.mark.parametrize("max_steps", [0, 2, 9, 100])
def test_budget_coverage_matches_expanded_epochs(spark, max_steps):
    ranked_df = spark.range(23).select(
        col("id").alias("ordinal"), lit(23).alias("total")
    )
    in_budget_id = when(col("batch_id") < max_steps, col("batch_id"))
    grouped = batching.repeat_epochs(ranked_df, 4, 7).groupBy("ordinal", "total")
    expected = rows(
        grouped.agg(count(in_budget_id), F.min(in_budget_id), F.max(in_budget_id))
    )
    assert_rows(batching.with_budget_coverage(ranked_df, 4, 7, max_steps), expected)


def test_minibatches_are_complete_and_ordered_with_one_setup_per_task(spark):
    def describe_batch(batch, token):
        return {"members": [batch["ordinal"].to_pylist()], "token": [token]}

    batched_df = batching.with_batches(spark.range(5003).toDF("ordinal"), 10)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        schema = "members array<long>, token string"
        actual_df = batching.map_minibatches(
            batched_df,
            ["batch_id"],
            describe_batch,
            schema,
            setup=lambda: uuid.uuid4().hex,
        )
        members, tokens, partition_ids = zip(
            *rows(actual_df.withColumn("task", spark_partition_id()))
        )
    assert sorted(members) == [
        list(range(n, min(n + 10, 5003))) for n in range(0, 5003, 10)
    ]
    assert len(set(tokens)) == len(set(partition_ids))


@pytest.mark.parametrize(
    "stage", ["conv1", "pool1", "norm1", "conv2", "norm2", "pool2", "local3"]
)
def test_stage_features_match_reference(spark, stage):
    network = Network(tensors(3, 5, 4, 6, 7)).astype(np.float64)
    image = make_image(1).tolist()
    df = create_small_table(spark, [(image,)], "image array<int>")
    expected = plain.forward(network.tensors, [image])[stage].ravel()
    actual = features.with_stage_features(df, network, stage).first().features
    np.testing.assert_allclose(actual, expected, atol=1e-10)


def test_image_functions_handle_arrays_binary_and_nulls(spark):
    image = make_image(2).tolist()
    df = create_small_table(
        spark, [(1, None), (2, image), (3, None)], "id int, image array<int>"
    )
    df = df.withColumn("packed", images.pack("image")).coalesce(1)
    actual_df = df.select(
        "id", "packed", images.unpack("packed"), images.pixel_sum("image")
    )
    nulls = (None, None, None)
    assert_rows(
        actual_df, [(1, *nulls), (2, bytes(image), image, sum(image)), (3, *nulls)]
    )


def test_label_functions(spark):
    actual_df = spark.range(1).select(
        labels.one_hot(lit(2), 3),
        labels.one_hot(lit(-1), 3),
        labels.one_hot(lit(3), 3),
        labels.to_target_vector(lit([0.1, 0.9]), 2),
        labels.argmax(lit([1, 3, 3])),
    )
    assert tuple(actual_df.first()) == ([0, 0, 1], None, None, [0, 0], 1)


def test_validate_labels_with_custom_split_kind_and_class_count(spark, awkward_dir):
    validated_df = validation.validate_labels(
        load(spark, awkward_dir, "examples"), {"coarse": 3}, ["test"]
    )
    outcomes = rows(validated_df.select("split", "kind", "status", "target").distinct())
    assert [outcome[2:] for outcome in outcomes] == [
        ("label_range", None),
        ("no_label", None),
        ("ok", [0, 0, 1]),
        ("ok", [0, 1, 0]),
        ("ok", [1, 0, 0]),
    ]


def test_strict_validation_fails_on_invalid_row_without_publishing(
    spark, awkward_dir, output
):
    examples_df = load(spark, awkward_dir, "examples")
    with pytest.raises(PySparkException, match="is not sound"):
        ingest_examples(examples_df, output, strict=True)
    assert not storage.exists(spark, f"{output}/accepted")
    assert ingest_examples(
        validation.sound_examples(examples_df), output, True
    ).quarantine.isEmpty()


def test_validate_images_supports_binary_column(spark):
    df = create_small_table(
        spark, [(1, bytes(3072)), (2, b"short"), (3, None)], "id int, image binary"
    )
    status_df = validation.validate_images(df).drop("image")
    assert rows(status_df) == [(1, "ok"), (2, "bad_width"), (3, "no_image")]

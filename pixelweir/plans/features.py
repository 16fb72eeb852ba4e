"""Extract features and activation statistics by running saved models on all valid images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from pixelweir import tables
from pixelweir.operators import activations, features
from pixelweir.operators.features import explode_array_columns
from pixelweir.operators.partitioning import repartition_by_key, repartition_small_scan
from pixelweir.operators.validation import (
    packed,
    filter_valid_images,
    filter_invalid_images,
)
from pixelweir.plans import resolve_output_folder
from pixelweir.plans.models import FULL, SLIM, load_saved_model
from pixelweir.sources.catalog import load
from pixelweir.sources.summaries import SummaryLog


def _load_valid_images(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    valid_df = filter_valid_images(load(spark, data_dir, "examples"))
    return repartition_small_scan(valid_df.select(*columns, "image"))


def conv_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every image's response to each first-layer filter."""
    images_df = _load_valid_images(spark, data_dir, "example_id")
    model = load_saved_model(spark, data_dir)
    return explode_array_columns(
        features.summarize_filter_responses(images_df, model.network), "channel"
    )


def response_norm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every image's first-block channels after pooling and normalization."""
    images_df = _load_valid_images(spark, data_dir, "example_id")
    model = load_saved_model(spark, data_dir)
    return explode_array_columns(
        features.summarize_normalized_responses(images_df, model.network), "channel"
    )


def second_block_features(
    spark: SparkSession, data_dir: str, model: str = FULL
) -> DataFrame:
    """Summarize every image's second-block channels after each of ReLU, normalization and pooling."""
    examples_df = load(spark, data_dir, "examples")
    saved_model = load_saved_model(spark, data_dir, model)
    # Repartition regardless of input splits: full-width inference costs far more than the shuffle.
    images_df = packed(filter_valid_images(examples_df).select("example_id", "image"))
    images_df = repartition_by_key(images_df, ["example_id"], examples_df.count())
    return explode_array_columns(
        features.summarize_second_block_responses(images_df, saved_model.network),
        "channel",
    )


def dense_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write last-hidden-layer activations to a feature table; return one row per image and unit."""
    output = resolve_output_folder(spark, output, "features")
    images_df = _load_valid_images(spark, data_dir, "example_id")
    model = load_saved_model(spark, data_dir)
    features_df = features.with_stage_features(
        images_df, model.network, "local4"
    ).withColumns({"model": lit(SLIM), "step": lit(model.step).cast("long")})
    stored_df = tables.write_table(features_df, f"{output}/features")
    tables.publish(
        filter_invalid_images(load(spark, data_dir, "examples")), f"{output}/quarantine"
    )
    return stored_df.select(
        "example_id", posexplode("features").alias("unit", "activation")
    )


def network_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logit and probability for each image and class."""
    images_df = _load_valid_images(spark, data_dir, "example_id")
    model = load_saved_model(spark, data_dir)
    scores_df = explode_array_columns(
        features.with_class_scores(images_df, model.network), "class_id"
    )
    is_prediction = col("class_id") == col("prediction")
    return scores_df.withColumn("is_prediction", is_prediction).drop("prediction")


def activation_histogram(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each layer's activation histogram, log it at the model's step, and return it."""
    model = load_saved_model(spark, data_dir)
    summary_log = SummaryLog(spark, resolve_output_folder(spark, output, "summaries"))
    histogram_df = activations.compute_histogram(
        _load_valid_images(spark, data_dir), model.network
    ).checkpoint()
    summary_log.append("histograms", model.step, histogram_df)
    return histogram_df


def activation_sparsity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the fraction of zeros per layer and split, log it at the model's step, and return it."""
    images_df = _load_valid_images(spark, data_dir, "split")
    model = load_saved_model(spark, data_dir)
    summary_log = SummaryLog(spark, resolve_output_folder(spark, output, "summaries"))
    sparsity_df = activations.sparsity(images_df, model.network, ["split"]).checkpoint()
    summary_log.append(
        "metrics",
        model.step,
        sparsity_df.select("split", "tag", sparsity_df.sparsity.alias("value")),
    )
    return sparsity_df


def channel_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-channel statistics to find dead or rarely active filters and hidden units."""
    model = load_saved_model(spark, data_dir)
    return activations.compute_channel_statistics(
        _load_valid_images(spark, data_dir), model.network
    )


def approx_activation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate five percentiles of each layer's activations, as an exact sort is too expensive."""
    model = load_saved_model(spark, data_dir)
    return activations.compute_quantiles(
        _load_valid_images(spark, data_dir), model.network, [5, 25, 50, 75, 95]
    )

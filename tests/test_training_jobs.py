import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import array_repeat, col
from pixelweir.ml import ImageClassifier
from pixelweir.network.architecture import LayerWidths
from pixelweir.operators.training import LocalTrainingConfig
from pixelweir.operators.validation import sound_examples, with_target
from pixelweir.plans.models import load_saved_model
from pixelweir.sources.catalog import load
from tests.compare import rows

WIDTHS = LayerWidths(4, 3, 8, 8)


@pytest.fixture(scope="module")
def examples(spark, awkward_dir):
    valid_df = with_target(
        sound_examples(load(spark, awkward_dir, "examples"), "train")
    )
    return valid_df.select("example_id", "image", "target")


def test_estimator_fits_saves_and_loads_in_pipeline(spark, output):
    pixel_value = (col("id") % 2 * 150 + col("id") % 50).cast("int")
    train_df = spark.range(120).select(
        array_repeat(pixel_value, 3072).alias("pixels"), (col("id") % 2).alias("label")
    )
    classifier = ImageClassifier(
        inputCol="pixels", classes=2, epochs=8, batchSize=5, workers=2
    )
    Pipeline(stages=[classifier]).fit(train_df).save(output)
    scored_df = PipelineModel.load(output).transform(train_df)
    assert scored_df.columns == ["pixels", "label", "prediction", "confidence"]
    assert scored_df.filter("prediction = label").count() > 110

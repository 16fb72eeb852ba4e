"""Estimator and model for using the image classifier in a ``pyspark.ml`` pipeline."""

import uuid
from dataclasses import replace

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasSeed, HasStepSize
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from pixelweir import storage
from pixelweir.domain import FINE_CLASSES
from pixelweir.functions.labels import one_hot
from pixelweir.jobs.classifiers import SMALL_SETTINGS
from pixelweir.jobs.runs import Run
from pixelweir.jobs.train import fresh_state, train
from pixelweir.network.architecture import SMALL_WIDTHS, LayerWidths
from pixelweir.operators.scoring import score
from pixelweir.operators.validation import packed
from pixelweir.session import configure


def _make_param(name: str, description: str, converter) -> Param:
    return Param(Params._dummy(), name, description, converter)


class ImageClassifierModel(
    Model, HasInputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds ``prediction`` and ``confidence`` columns to rows with a valid image.

    The weights remain in the training run directory; a saved pipeline stores only its path.
    """

    runPath = _make_param(
        "runPath", "folder of the training run", TypeConverters.toString
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(inputCol="image")
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        run = Run(configure(dataset.sparkSession), self.getOrDefault(self.runPath))
        is_default_input_col = self.getInputCol() == "image"
        if not is_default_input_col and "image" in dataset.columns:
            raise ValueError("a column named image must be the input column")
        images = dataset.withColumn("image", col(self.getInputCol()))
        scored = score(
            images,
            run.store.restore_network(),
            keep_image=is_default_input_col,
            with_loss=False,
        )
        return scored.withColumn("prediction", col("prediction").cast("double"))


class ImageClassifier(
    Estimator,
    HasInputCol,
    HasLabelCol,
    HasSeed,
    HasStepSize,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Trains a randomly initialized network on rows with a valid image and a class index."""

    classes = _make_param("classes", "number of classes", TypeConverters.toInt)
    widths = _make_param(
        "widths", "sizes of the four hidden layers", TypeConverters.toListInt
    )
    layout = _make_param("layout", "pixel layout, chw or hwc", TypeConverters.toString)
    epochs = _make_param("epochs", "passes over the data", TypeConverters.toInt)
    batchSize = _make_param(
        "batchSize", "examples per step and worker", TypeConverters.toInt
    )
    workers = _make_param(
        "workers", "parallel copies, or 0 for one per core", TypeConverters.toInt
    )
    runsPath = _make_param(
        "runsPath", "folder in which each fit keeps its run", TypeConverters.toString
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            inputCol="image",
            seed=0,
            stepSize=SMALL_SETTINGS.rate,
            classes=FINE_CLASSES,
            widths=[
                SMALL_WIDTHS.conv1,
                SMALL_WIDTHS.conv2,
                SMALL_WIDTHS.local3,
                SMALL_WIDTHS.local4,
            ],
            layout="chw",
            epochs=10,
            batchSize=SMALL_SETTINGS.batch_size,
            workers=0,
            runsPath="",
        )
        self._set(**params)

    @storage.staging_scope()
    def _fit(self, dataset: DataFrame) -> ImageClassifierModel:
        spark = configure(dataset.sparkSession)
        get_param = self.getOrDefault
        runs_path = get_param(self.runsPath) or storage.new_shared_path(spark, "runs")
        run = Run(spark, f"{runs_path}/{uuid.uuid4().hex}")
        widths = LayerWidths(*get_param(self.widths), get_param(self.classes))
        examples = dataset.select(
            monotonically_increasing_id().alias("row"),
            col(self.getInputCol()).alias("image"),
            one_hot(col(self.getLabelCol()).cast("int"), widths.classes).alias(
                "target"
            ),
        )
        settings = replace(
            SMALL_SETTINGS,
            batch_size=get_param(self.batchSize),
            epochs=get_param(self.epochs),
            workers=get_param(self.workers) or None,
            rate=self.getStepSize(),
            seed=self.getSeed(),
        )
        initial_state = fresh_state(
            widths, self.getSeed(), get_param(self.layout), scale_by_fan_in=True
        )
        train(storage.stage(packed(examples)), initial_state, run, settings)
        return ImageClassifierModel(inputCol=self.getInputCol(), runPath=run.path)

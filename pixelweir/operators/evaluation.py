"""Compute accuracy and loss from scored examples, stored logits and collected prediction lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    mode,
    try_divide,
    when,
)

from pixelweir.domain import FINE_CLASSES, OK
from pixelweir.functions import labels
from pixelweir.functions.text import (
    clean_tag,
    parse_prediction_classes,
    parse_prediction_time,
)
from pixelweir.operators.partitioning import with_group_sums
from pixelweir.operators.ranking import with_running_totals
from pixelweir.operators.validation import label_status

LINE_KEY = ["run_id", "shard_id", "line_no"]


def is_correct() -> Column:
    return col("prediction") == col("label")


def n_correct() -> Column:
    return count_if(is_correct()).alias("n_correct")


def accuracy() -> Column:
    """Return the fraction of correct predictions, or null if there are no predictions."""
    return avg(is_correct().cast("double")).alias("accuracy")


def mean_loss() -> Column:
    return avg("loss").alias("mean_loss")


def compute_class_metrics(
    scored_df: DataFrame, n_classes: int = FINE_CLASSES
) -> DataFrame:
    """Compute accuracy, mean loss and precision per class, including classes that never occur."""
    confusion_df = scored_df.groupBy("label", "prediction").agg(
        count("*").alias("n"), F.sum("loss").alias("loss")
    )
    class_ids = explode(array_distinct(array("label", "prediction")))
    all_classes_df = scored_df.sparkSession.range(n_classes, numPartitions=1).select(
        col("id").cast("int").alias("class_id")
    )
    is_label, is_prediction = (
        col(name) == col("class_id") for name in ("label", "prediction")
    )

    def sum_if(condition, column="n"):
        return F.sum(when(condition, col(column)).otherwise(0))

    support = sum_if(is_label)
    n_predicted = sum_if(is_prediction)
    true_positives = sum_if(is_correct())
    return (
        confusion_df.withColumn("class_id", class_ids)
        .unionByName(all_classes_df, allowMissingColumns=True)
        .groupBy("class_id")
        .agg(
            support.alias("n_examples"),
            n_predicted.alias("n_predicted"),
            true_positives.alias("n_correct"),
            try_divide(true_positives, support).alias("accuracy"),
            try_divide(sum_if(is_label, "loss"), support).alias("mean_loss"),
            try_divide(true_positives, n_predicted).alias("class_precision"),
        )
    )


def _score_status() -> Column:
    return (
        when(~labels.is_valid_label_vector("label_vec"), "bad_label")
        .when(~labels.are_valid_logits("logits"), "bad_logits")
        .otherwise(OK)
    )


def get_invalid_scores(logits_df: DataFrame) -> DataFrame:
    """Return the distinct scores that cannot be decoded, with the reason in ``status``."""
    validated_df = logits_df.select(
        "score_id", "run_id", "step", _score_status().alias("status")
    )
    return validated_df.filter(col("status") != OK).distinct()


def decode_scores(logits_df: DataFrame, with_loss: bool = False) -> DataFrame:
    """Decode the vectors of valid scores into ``label`` and ``prediction``, then deduplicate.

    Decoding runs first so that deduplication only shuffles a few scalars per row.
    """
    decoded_cols = {
        "label": labels.to_class_index("label_vec"),
        "prediction": labels.argmax("logits"),
    }
    if with_loss:
        target = col("label_vec").cast(labels.TARGET_TYPE)
        decoded_cols["loss"] = labels.cross_entropy("logits", target)
    valid_df = logits_df.filter(_score_status() == OK)
    return valid_df.withColumns(decoded_cols).drop("label_vec", "logits").distinct()


def compute_learning_curves(scores_df: DataFrame) -> DataFrame:
    """Compute accuracy, mean loss and cumulative accuracy for each step of each run."""
    steps_df = scores_df.groupBy("run_id", "step").agg(
        count("*").alias("n_scores"), n_correct(), accuracy(), mean_loss()
    )
    cumulative_df = with_running_totals(
        steps_df, ["step"], ["run_id"], {"seen": "n_scores", "right": "n_correct"}
    )
    return cumulative_df.select(
        *steps_df.columns, (col("right") / col("seen")).alias("running_accuracy")
    )


def with_batch_accuracy(scores_df: DataFrame) -> DataFrame:
    """Add ``batch_size`` and ``batch_accuracy``, computed per run and step, to every score."""
    sums = {"batch_size": lit(1), "batch_accuracy": is_correct().cast("int")}
    summed_df = with_group_sums(scores_df, ["run_id", "step"], "score_id", sums)
    return summed_df.withColumn(
        "batch_accuracy", col("batch_accuracy") / col("batch_size")
    )


def aggregate_by_split(scores_df: DataFrame, examples_df: DataFrame) -> DataFrame:
    """Aggregate each run's metrics by the split of the scored example.

    Scores are pre-aggregated per run and example, so frequently scored examples do not skew the
    join.
    """
    per_example_df = scores_df.groupBy("run_id", "example_id").agg(
        count("*").alias("n"), n_correct(), F.sum("loss").alias("loss")
    )
    return (
        per_example_df.join(examples_df.select("example_id", "split"), "example_id")
        .groupBy("run_id", "split")
        .agg(
            F.sum("n").alias("n_scores"),
            count("*").alias("n_examples"),
            (F.sum("n_correct") / F.sum("n")).alias("accuracy"),
            (F.sum("loss") / F.sum("n")).alias("mean_loss"),
        )
    )


def parse_predictions(lines_df: DataFrame) -> DataFrame:
    """Add ``scored_at``, ``label`` and ``prediction``, which are null unless ``well_formed``."""
    well_formed = isnotnull("scored_at")
    class_cols = parse_prediction_classes(when(well_formed, col("line")))
    timestamped_df = lines_df.withColumn("scored_at", parse_prediction_time("line"))
    return timestamped_df.withColumns({**class_cols, "well_formed": well_formed})


def aggregate_by_run(lines_df: DataFrame) -> DataFrame:
    """Compute each run's accuracy and time range from its deduplicated prediction lines."""
    deduplicated_df = parse_predictions(lines_df).drop("line").distinct()
    return deduplicated_df.groupBy("run_id").agg(
        count_distinct("shard_id").alias("n_shards"),
        count_if("well_formed").alias("n_predictions"),
        count_if(~col("well_formed")).alias("n_malformed"),
        n_correct(),
        accuracy(),
        F.min("scored_at").alias("first_at"),
        F.max("scored_at").alias("last_at"),
    )


def confusion_counts(lines_df: DataFrame) -> DataFrame:
    """Count distinct well-formed lines by run, label and prediction."""
    deduplicated_df = (
        parse_predictions(lines_df).select(*LINE_KEY, "label", "prediction").distinct()
    )
    confusion_df = deduplicated_df.groupBy("run_id", "label", "prediction").agg(
        count("label").alias("n")
    )
    return confusion_df.filter(col("n") > 0)


def with_label_share(confusion_df: DataFrame) -> DataFrame:
    """Add ``label_share``, each cell's count as a fraction of its confusion matrix row.

    Each window partition holds at most one cell per class.
    """
    row_total = F.sum("n").over(Window.partitionBy("run_id", "label"))
    return confusion_df.withColumn("label_share", col("n") / row_total)


def get_fine_to_coarse_mapping(examples_df: DataFrame) -> list[int | None]:
    """Return each fine class's most frequent ``coarse_label`` (lowest on ties), or None."""
    by_fine_label = examples_df.filter(label_status() == OK).groupBy("fine_label")
    fine_to_coarse = dict(
        by_fine_label.agg(mode("coarse_label", deterministic=True)).collect()
    )
    return [fine_to_coarse.get(label) for label in range(FINE_CLASSES)]


def aggregate_by_coarse_label(
    confusion_df: DataFrame, fine_to_coarse: list[int | None]
) -> DataFrame:
    """Roll up ``confusion_counts`` using ``get_fine_to_coarse_mapping``, skipping unmapped labels."""
    coarse_lookup = lit(fine_to_coarse).cast("array<int>")
    mapped_df = confusion_df.withColumns(
        {
            "coarse_label": coarse_lookup[col("label")],
            "predicted_group": coarse_lookup[col("prediction")],
        }
    )

    def sum_if(condition):
        return F.sum(when(condition, col("n")).otherwise(0))

    return (
        mapped_df.groupBy("run_id", "coarse_label")
        .agg(
            sum_if(isnotnull("coarse_label")).alias("n_predictions"),
            sum_if(is_correct()).alias("n_fine_correct"),
            sum_if(mapped_df.predicted_group == mapped_df.coarse_label).alias(
                "n_coarse_correct"
            ),
        )
        .filter(col("n_predictions") > 0)
        .withColumn("coarse_accuracy", col("n_coarse_correct") / col("n_predictions"))
    )


def validate_metrics(metrics_df: DataFrame) -> DataFrame:
    """Clean each logged ``tag`` and add a ``status`` that flags null and non-finite values."""
    status = (
        when(isnull("value"), "no_value")
        .when(F.abs("value") < float("inf"), OK)
        .otherwise("not_finite")
    )
    return metrics_df.withColumns({"tag": clean_tag("tag"), "status": status})

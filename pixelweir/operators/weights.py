"""Operators for model checkpoint tables, which have one row per tensor chunk."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    array_size,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    format_string,
    lit,
    posexplode,
    raise_error,
    sequence,
    struct,
    transform,
    when,
)

from pixelweir.codecs.vectors import to_arrow_array
from pixelweir.functions import map_lookup, array_sum, integer_divide
from pixelweir.network.architecture import (
    CHUNK_SIZE,
    TENSOR_NAMES,
    WEIGHT_DECAY,
    init_chunk,
)
from pixelweir.operators.decoding import Columns, flat_map_column
from pixelweir.operators.partitioning import repartition_evenly

CHECKPOINT_KEY = ["model", "step"]
MOMENTS = ["adam_m", "adam_v"]


def _expected_value_count() -> Column:
    return aggregate("shape", lit(1).cast("long"), lambda acc, dim: acc * dim)


def check_completeness(chunks_df: DataFrame) -> DataFrame:
    """Return counts for each checkpoint, and whether all ten tensors match their declared shapes."""
    num_values = array_size("vals")
    m_size, v_size = (
        array_size(name) if name in chunks_df.columns else lit(0) for name in MOMENTS
    )
    sizes_df = chunks_df.select(
        *CHECKPOINT_KEY,
        "tensor",
        num_values.alias("values"),
        _expected_value_count().alias("needed"),
        ((m_size == num_values) & (v_size == num_values)).alias("has_moments"),
    )
    by_tensor = sizes_df.repartition(*CHECKPOINT_KEY).groupBy(*CHECKPOINT_KEY, "tensor")
    tensor_stats_df = by_tensor.agg(
        count("*").alias("n_chunks"),
        F.sum("values").alias("n_values"),
        (F.sum("values") - F.max("needed")).alias("surplus"),
        bool_and("has_moments").alias("has_moments"),
    )
    num_complete_tensors = count_if(
        col("tensor").isin(TENSOR_NAMES) & (col("surplus") == 0)
    )
    return tensor_stats_df.groupBy(*CHECKPOINT_KEY).agg(
        count("*").cast("int").alias("n_tensors"),
        F.sum("n_chunks").alias("n_chunks"),
        F.sum("n_values").alias("n_values"),
        count_if(col("surplus") < 0).cast("int").alias("n_short_tensors"),
        (num_complete_tensors == len(TENSOR_NAMES)).alias("complete"),
        bool_and("has_moments").alias("has_moments"),
    )


def audit(chunks_df: DataFrame) -> DataFrame:
    """Run ``check_completeness`` and flag each model's latest complete checkpoint as ``is_latest``."""
    latest_step = F.max(when(col("complete"), col("step"))).over(
        Window.partitionBy("model")
    )
    return check_completeness(chunks_df).withColumn(
        "is_latest", col("step").eqNullSafe(latest_step)
    )


def get_latest_chunks(chunks_df: DataFrame) -> DataFrame:
    """Return the chunks of each model's latest complete checkpoint. Fail the job if a model has none."""
    no_checkpoint_error = raise_error(
        format_string("model '%s' has no complete checkpoint", "model")
    )
    latest_step = coalesce(
        F.max(when(col("complete"), col("step"))), no_checkpoint_error
    )
    latest_df = (
        check_completeness(chunks_df).groupBy("model").agg(latest_step.alias("step"))
    )
    return chunks_df.join(latest_df, CHECKPOINT_KEY, "left_semi")


def explode_tensor_values(chunks_df: DataFrame, **array_cols: str) -> DataFrame:
    """Explode arrays, given as ``name=column``, into one row per value with its row-major ``idx``."""
    zipped = arrays_zip(
        *(col(column).alias(name) for name, column in array_cols.items())
    )
    other_cols = [name for name in chunks_df.columns if name not in array_cols.values()]
    return chunks_df.select(
        *other_cols, posexplode(zipped).alias("_offset", "_values")
    ).select(
        *other_cols,
        (col("chunk").cast("long") * CHUNK_SIZE + col("_offset")).alias("idx"),
        *(col("_values")[name].cast("double").alias(name) for name in array_cols),
    )


def compute_tensor_checksums(chunks_df: DataFrame) -> DataFrame:
    """Compute the sum of ``(i + 1) * abs(value[i])`` for each tensor and any saved Adam moments."""
    start_position = col("chunk").cast("double") * CHUNK_SIZE + 1

    def checksum(column):
        terms = transform(
            column, lambda value, offset: (start_position + offset) * F.abs(value)
        )
        return F.sum(when(array_size(column) > 0, array_sum(terms)))

    shape = array_join(col("shape").cast("array<string>"), "x").alias("shape")
    return chunks_df.groupBy("model", "tensor", "step", shape).agg(
        F.sum(array_size("vals")).alias("n_values"),
        checksum("vals").alias("value_check"),
        checksum("adam_m").alias("m_check"),
        checksum("adam_v").alias("v_check"),
    )


def compute_weight_penalties(chunks_df: DataFrame) -> DataFrame:
    """Compute the weight decay penalty of each complete checkpoint, per tensor and in total."""
    return (
        chunks_df.filter(col("tensor").isin(*WEIGHT_DECAY))
        .groupBy(*CHECKPOINT_KEY, "tensor")
        .agg(F.sum(array_sum("vals", lambda value: value * value)).alias("sum_squares"))
        .join(
            check_completeness(chunks_df).filter("complete"),
            CHECKPOINT_KEY,
            "left_semi",
        )
        .withColumn("decay", map_lookup("tensor", WEIGHT_DECAY))
        .withColumn("penalty", col("decay") * col("sum_squares") / 2)
        .withColumn(
            "checkpoint_penalty",
            F.sum("penalty").over(Window.partitionBy(CHECKPOINT_KEY)),
        )
    )


def initialize_chunks(shapes_df: DataFrame, seed: int) -> DataFrame:
    """Initialize step-0 checkpoint chunks from rows of ``model``, ``tensor`` and ``shape``."""

    def generate_chunk(request: dict) -> Iterator[Columns]:
        yield {"vals": to_arrow_array(init_chunk(seed=seed, **request)[None])}

    last_chunk = integer_divide(_expected_value_count() - 1, CHUNK_SIZE).cast("int")
    requests_df = shapes_df.select(
        "model",
        lit(0).cast("long").alias("step"),
        "tensor",
        explode(sequence(lit(0), last_chunk)).alias("chunk"),
        "shape",
    ).withColumn("request", struct("tensor", "shape", "chunk"))
    chunks_df = flat_map_column(
        repartition_evenly(requests_df), "request", generate_chunk, "vals array<float>"
    )
    zeros = array_repeat(lit(0).cast("float"), array_size("vals"))
    return chunks_df.withColumns(dict.fromkeys(MOMENTS, zeros))

"""Summary tables for the metrics and samples that runs log at each step."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from pixelweir import tables

# The generic trainer accepts arbitrary key columns, so it stores them as JSON in ``origin``.
SCHEMAS = {
    "metrics": "step long, split string, tag string, value double",
    "histograms": "step long, layer string, bucket int, lo double, hi double, n long",
    "images": "step long, slot int, example_id long, image array<int>",
    "evaluations": (
        "example_id long, loop_step long, label int, prediction int, label_probability double, "
        "batch_accuracy double"
    ),
    "inputs": "step long, slot int, origin string, label int, image binary",
    "evaluated": (
        "step long, evaluated_at timestamp, held_out boolean, origin string, label int, "
        "prediction int, loss double, batch_accuracy double, image binary"
    ),
}


@dataclass(frozen=True)
class SummaryLog:
    """One run's summary tables, each stored at ``<path>/<table>``."""

    spark: SparkSession
    path: str

    def append(
        self, table: str, step: int, rows: DataFrame | pa.Table | Iterable[Sequence]
    ) -> None:
        """Append the rows logged from ``step`` onward. Idempotent across restarts."""
        if isinstance(rows, pa.Table):
            schema = StructType.fromDDL(SCHEMAS[table])
            rows = self.spark.createDataFrame(
                rows.select(schema.names), schema
            ).coalesce(1)
        elif not isinstance(rows, DataFrame):
            rows = tables.create_small_table(self.spark, rows, SCHEMAS[table]).coalesce(
                1
            )
        if "step" not in rows.columns:
            rows = rows.withColumn("step", lit(step).cast("long"))
        tables.append_idempotent(rows, f"{self.path}/{table}", step)

    def read(self, table: str) -> DataFrame:
        return tables.read_appended(self.spark, f"{self.path}/{table}", SCHEMAS[table])

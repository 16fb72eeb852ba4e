"""Ingest valid rows into ``<output>/accepted`` and invalid rows into ``<output>/quarantine``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, lit, when

from pixelweir import storage
from pixelweir.domain import OK
from pixelweir.operators.evaluation import LINE_KEY, is_correct, parse_predictions
from pixelweir.operators.pairing import Labelled
from pixelweir.operators.validation import with_example_status, to_storage_format
from pixelweir.session import run_concurrently
from pixelweir.sources import labeled_lines, record_files
from pixelweir.tables import (
    accepted,
    publish_by_condition,
    read_table,
    select_rejected,
    write_table,
)


@dataclass(frozen=True)
class IngestResult:
    """The two output tables of an ingest job. Every input row is in exactly one of them."""

    accepted: DataFrame
    quarantine: DataFrame

    def all_rows(self) -> DataFrame:
        """Return the union of both tables, distinguished by the ``status`` column."""
        accepted_df = self.accepted.withColumn("status", lit(OK))
        return accepted_df.unionByName(self.quarantine, allowMissingColumns=True)


def _write_ingest_tables(
    accepted_df: DataFrame, rejected_df: DataFrame, output: str
) -> IngestResult:
    written_dfs = run_concurrently(
        accepted_df.sparkSession,
        lambda: write_table(accepted_df, f"{output}/accepted"),
        lambda: write_table(rejected_df, f"{output}/quarantine"),
    )
    return IngestResult(*written_dfs)


def ingest_examples(
    examples_df: DataFrame, output: str, strict: bool = False
) -> IngestResult:
    """Ingest an image table. In strict mode, an invalid row fails the job before publishing."""
    validated_df = with_example_status(examples_df, strict).withColumn(
        "width", array_size("image")
    )
    paths = f"{output}/accepted", f"{output}/quarantine"
    publish_by_condition(validated_df, col("status") == OK, *paths)
    schemas = (
        accepted(validated_df).schema,
        select_rejected(validated_df, *examples_df.columns, "width").schema,
    )
    return IngestResult(
        *(read_table(examples_df.sparkSession, *table) for table in zip(paths, schemas))
    )


def ingest_labelled(
    labelled: Labelled, output: str, keep_packed: bool = False
) -> IngestResult:
    """Ingest the examples of an export, such as the result of ``formats.read_export``."""
    return _write_ingest_tables(
        to_storage_format(labelled.examples, keep_packed), labelled.rejects, output
    )


@storage.staging_scope()
def ingest_labeled_lines(
    lines: DataFrame, output: str, label_kind: str = "fine"
) -> IngestResult:
    """Parse and ingest ``label|pixels`` lines. Quarantined rows keep their raw text."""
    parsed_df = labeled_lines.parse(lines, label_kind)
    validated_df = storage.stage(
        parsed_df.withColumn("line", when(col("status") != OK, col("line")))
    )
    examples_df = to_storage_format(accepted(validated_df).drop("line"))
    return _write_ingest_tables(
        examples_df, select_rejected(validated_df, *lines.columns), output
    )


@storage.staging_scope()
def ingest_records(
    frames: DataFrame, output: str, label_kind: str = "fine"
) -> IngestResult:
    """Decode records. A quarantined row with ``ending`` set reports a corrupt file and its error."""
    validated_df = storage.stage(record_files.validate_records(frames, label_kind))
    quarantine_cols = validated_df.drop("image", "target", "label", "status").columns
    examples_df = to_storage_format(accepted(validated_df).drop("ending"))
    return _write_ingest_tables(
        examples_df, select_rejected(validated_df, *quarantine_cols), output
    )


@storage.staging_scope()
def ingest_prediction_lines(lines: DataFrame, output: str) -> IngestResult:
    """Parse and deduplicate collected prediction lines. Quarantined rows keep their raw text."""
    is_well_formed = col("well_formed")
    parsed_df = parse_predictions(lines).select(
        *LINE_KEY,
        "scored_at",
        "label",
        "prediction",
        when(~is_well_formed, col("line")).alias("line"),
        when(is_well_formed, OK).otherwise("malformed").alias("status"),
    )
    validated_df = storage.stage(parsed_df.distinct())
    predictions_df = (
        accepted(validated_df).drop("line").withColumn("correct", is_correct())
    )
    return _write_ingest_tables(
        predictions_df, select_rejected(validated_df, *LINE_KEY, "line"), output
    )

"""Predefined pipelines over a data directory containing the tables in ``sources.catalog``.

Each plan is a function of ``(spark, data_dir)`` that returns a DataFrame. Plans that write data
also accept ``output``, which defaults to a new folder under the session's shared folder. Where a
result can be expressed in SQL, a constant next to the function holds the equivalent DuckDB query,
and the tests check that the two match.
"""

import logging

from pyspark.sql import SparkSession

from pixelweir import storage

_log = logging.getLogger(__name__)


def resolve_output_folder(spark: SparkSession, output: str | None, purpose: str) -> str:
    """Return ``output`` if provided, otherwise a new path under the shared folder."""
    output_dir = output or storage.new_shared_path(spark, purpose)
    _log.info("writing %s to %s", purpose, output_dir)
    return output_dir

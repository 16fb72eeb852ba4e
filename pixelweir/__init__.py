"""Prepare, convert, train on and score labelled image tables with Apache Spark."""

from pixelweir.worker import tune_if_worker

__version__ = "0.1.0"

tune_if_worker()

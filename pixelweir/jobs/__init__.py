"""Batch jobs. Each takes DataFrames as input and writes under the given output paths."""

"""Compare a DataFrame with expected rows or with the result of a DuckDB query."""

import io
import math
import re
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np


def _to_python_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value.item() if isinstance(value, np.generic) else value


def _sort_rows(rows):
    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float | None)])

    return sorted((tuple(map(_to_python_value, row)) for row in rows), key=sort_key)


def _to_tuples(table):
    return zip(*(column.to_pylist() for column in table.columns))


def _is_close(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance / 1000)
    return left == right


def rows(df):
    return _sort_rows(_to_tuples(df.toArrow()))


def assert_rows(df, expected, tolerance=1e-9):
    """Assert that rows match, ignoring order. Non-float columns must uniquely identify a row."""
    actual, expected = rows(df), _sort_rows(expected)
    for left, right in zip(actual, expected):
        is_match = all(
            _is_close(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
        assert (
            is_match
        ), f"{df.columns}: found {str(left)[:300]}, expected {str(right)[:300]}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df, query, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(query).to_arrow_table()
    assert df.columns == expected.column_names
    assert len(expected) > 0
    assert_rows(df, _to_tuples(expected))


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def shuffled_column_types(df, column):
    """Return the type of a top-level or nested column in each shuffle that includes it."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        stack, column_types = [df.select("*")._jdf.queryExecution().executedPlan()], []
    while stack:
        node = stack.pop()
        stack += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Exchange":
            column_types += re.findall(
                rf"\b{column}:(\w+)", node.schema().catalogString()
            )
    return column_types

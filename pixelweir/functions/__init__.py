"""Column functions for images, label vectors, logits and text lines."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, call_function, col, create_map, lit

ColumnOrName = Column | str


def as_col(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName | int) -> Column:
    """Return the integer quotient of non-negative integers, exact even above 2**53."""
    divisor = lit(divisor) if isinstance(divisor, int) else as_col(divisor)
    return call_function("div", as_col(dividend), divisor)


def array_sum(
    vector: ColumnOrName, func: Callable[[Column], Column] = lambda x: x
) -> Column:
    """Apply ``func`` to each array element and sum the results in double precision."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + func(x.cast("double")))


def map_lookup(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up a column in a small literal map, returning null for missing keys."""
    return create_map(*(lit(item) for pair in mapping.items() for item in pair))[
        as_col(key)
    ]

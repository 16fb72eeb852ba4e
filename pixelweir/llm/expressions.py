"""Column functions for strings and arrays. All of them run in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    btrim,
    coalesce,
    get,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    transform,
    translate,
    when,
)

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    An expression referenced directly inside a lambda is re-evaluated for every element.
    """
    return transform(F.array(value), lambda x: func(x))[0]


def words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return size(words(text)).cast("long")


def split_lines(text: Column) -> Column:
    return split(text, "\n")


def strip_whitespace(text: Column) -> Column:
    return btrim(text, lit(ASCII_WHITESPACE))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Uses the much faster ``lower`` when the text is pure ASCII."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def total(values: Column, dtype: str = "long") -> Column:
    return aggregate(values, lit(0).cast(dtype), lambda acc, x: acc + x)


def cumulative_sum(values: Column) -> Column:
    """Compute an array's inclusive prefix sums in log n passes, doubling the stride each pass."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(sums, lambda x, i: coalesce(x + get(sums, i - stride), x))

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(exponents, array, add_shifted)

    return let(values, scan)


def sha256(text: Column) -> Column:
    return sha2(text, 256)

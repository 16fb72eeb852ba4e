"""Column functions for class indices, label vectors and logits."""

import sys

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_repeat,
    array_size,
    coalesce,
    concat,
    exp,
    get,
    lit,
    log,
    transform,
    when,
    zip_with,
)

from pixelweir.domain import FINE_CLASSES
from pixelweir.functions import ColumnOrName, as_col, array_sum

TARGET_TYPE = "array<tinyint>"


def is_valid_class(label: ColumnOrName, num_classes: Column | int) -> Column:
    """Check whether a label is a class index in ``[0, num_classes)``. Null returns false."""
    return coalesce(as_col(label).between(0, num_classes - 1), lit(False))


def one_hot(label: ColumnOrName, num_classes: Column | int) -> Column:
    """One-hot encode ``label``, returning null if it is out of range."""
    label = as_col(label)
    leading_zeros = array_repeat(lit(0), label)
    trailing_zeros = array_repeat(lit(0), num_classes - 1 - label)
    vector = concat(leading_zeros, array(lit(1)), trailing_zeros)
    return when(is_valid_class(label, num_classes), vector.cast(TARGET_TYPE))


def _is_vector_in_range(
    vector: ColumnOrName, width: Column | int, low: float, high: float
) -> Column:
    """Check whether an array has exactly ``width`` values in ``low..high``, with no null or NaN.

    NaN sorts above every number, and ``array_contains`` on an absent value returns null only if an
    element is null. Neither check needs a lambda, so the whole expression supports codegen.
    """
    is_valid = (
        (array_size(vector) == width)
        & (array_min(vector) >= low)
        & (array_max(vector) <= high)
        & ~array_contains(vector, float("-inf"))
    )
    return coalesce(is_valid, lit(False))


def is_valid_label_vector(
    vector: ColumnOrName, num_classes: Column | int = FINE_CLASSES
) -> Column:
    """Check whether an array has exactly one value in 0..1 per class."""
    return _is_vector_in_range(vector, num_classes, 0, 1)


def to_target_vector(
    vector: ColumnOrName, num_classes: Column | int = FINE_CLASSES
) -> Column:
    """Truncate a label vector's values to 0 or 1, returning null if the vector is invalid."""
    return when(
        is_valid_label_vector(vector, num_classes), as_col(vector).try_cast(TARGET_TYPE)
    )


def to_class_index(vector: ColumnOrName) -> Column:
    """Return the index of the first 1 in a label vector, or 0 if there is none."""
    position = array_position(vector, 1)
    return when(position == 0, 0).otherwise(position - 1).cast("int")


def count_ones(target: ColumnOrName) -> Column:
    """Count the positive classes in a 0/1 target vector."""
    return array_size(array_remove(target, 0))


def are_valid_logits(logits: ColumnOrName, num_classes: int = FINE_CLASSES) -> Column:
    """Check whether an array has exactly one finite value per class."""
    return _is_vector_in_range(
        logits, num_classes, -sys.float_info.max, sys.float_info.max
    )


def argmax(vector: ColumnOrName) -> Column:
    """Return the index of the first occurrence of the maximum value."""
    return (array_position(vector, array_max(vector)) - 1).cast("int")


def cross_entropy(logits: ColumnOrName, target: ColumnOrName) -> Column:
    """Compute softmax cross-entropy against a 0/1 target, numerically stable for large logits."""
    max_logit = array_max(logits).cast("double")
    sum_exp = _bind_once(
        max_logit, lambda shift: array_sum(logits, lambda z: exp(z - shift))
    )
    target_gap = when(
        count_ones(target) == 1, max_logit - get(logits, to_class_index(target))
    ).otherwise(
        _bind_once(
            max_logit,
            lambda shift: array_sum(
                zip_with(target, logits, lambda y, z: y * (shift - z))
            ),
        )
    )
    return target_gap + count_ones(target) * log(sum_exp)


def _bind_once(value: Column, func) -> Column:
    """Pass ``value`` to ``func``, evaluating it once per row instead of once per array element."""
    return transform(array(value), func)[0]

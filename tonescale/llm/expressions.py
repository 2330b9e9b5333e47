"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    floor,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def or_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it on every lambda call."""
    return transform(array(value), lambda bound: body(bound))[0]


def apply_doubling_steps(
    values: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Apply `step(array, stride)` with strides of 1, 2, 4 and so on, until the whole array is covered."""

    def apply_steps(initial: Column) -> Column:
        exponents = sequence(lit(0), floor(log2(size(initial) + 1)))
        return aggregate(
            transform(exponents, lambda n: F.pow(2, n).cast("int")), initial, step
        )

    return let(values, apply_steps)


def prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an integer array in O(n log n) time."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return transform(
            sums, lambda total, i: total + coalesce(get(sums, i - stride), lit(0))
        )

    return apply_doubling_steps(values, add_shifted)

"""Numeric column expression helpers."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, from_json, lit, when

_DIGIT_GROUP_BASE = 10**10
_NUM_DIGIT_GROUPS = 6


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows in a group that match `condition`, returning 0 if none match."""
    return F.sum(
        when(condition, col(value) if isinstance(value, str) else value).otherwise(0)
    )


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal, passing all values to the JVM in a single call."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def fraction_sort_key(numerator: str, denominator: str) -> Column:
    """Build an exact sort key for fractions in [0, 1], avoiding ties caused by floating-point rounding.

    Both columns must hold integers below 10^26. The key is the first 60 decimal places of the
    quotient; distinct fractions of that size always differ within the first 52.
    """
    divisor = f"CAST(`{denominator}` AS DECIMAL(26, 0))"
    remainder, digit_groups = f"`{numerator}`", []
    for _ in range(_NUM_DIGIT_GROUPS):
        dividend = f"(CAST({remainder} AS DECIMAL(26, 0)) * {_DIGIT_GROUP_BASE})"
        digit_groups.append(expr(f"{dividend} DIV {divisor}"))
        remainder = f"{dividend} % {divisor}"
    return array(*digit_groups)

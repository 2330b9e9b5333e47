"""Class names and training labels for sentiment codes."""

from pyspark.sql import Column
from pyspark.sql.functions import when

NEGATIVE_CODE = 1
POSITIVE_CODE = 2


def class_name(sentiment: Column) -> Column:
    """Map a sentiment code to `Positive` or `Negative`, or to null for any other code."""
    return when(sentiment == POSITIVE_CODE, "Positive").when(
        sentiment == NEGATIVE_CODE, "Negative"
    )


def binary_label(sentiment: Column) -> Column:
    """Return 1 for a positive review, 0 for any other code, and null if the review is unrated."""
    return (sentiment == POSITIVE_CODE).cast("int")


def predicted_label(raw_neg: Column, raw_pos: Column) -> Column:
    """Return the label with the higher raw score, or 0 on a tie."""
    return (raw_pos > raw_neg).cast("int")

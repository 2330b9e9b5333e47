"""Hot key detection for skewed data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

# Maximum number of values that `freqItems` can track.
_MAX_SPLITS = 10_000


def is_frequent(df: DataFrame, column: str, num_splits: int) -> Column:
    """Return a predicate matching null and every `column` value found in over `1 / num_splits` of the rows.

    Runs one scan and collects at most `num_splits` values; `num_splits` is capped at 10,000. False
    positives are possible, so use the predicate only to choose how a row is processed, never its result.
    """
    frequent_values = df.freqItems([column], 1 / min(num_splits, _MAX_SPLITS)).first()[
        0
    ]
    return col(column).isNull() | col(column).isin(
        [value for value in frequent_values if value is not None]
    )

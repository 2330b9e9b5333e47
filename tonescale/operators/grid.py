"""Score binning: reduce any number of scores per group to a few thousand ordered grid cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, log1p, signum, stddev_pop, try_divide

from tonescale.execution import materialize

_CELLS_PER_UNIT = 512


def fit_grids(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Materialize each group's mean (`centre`) and standard deviation (`scale`) of `value_col`."""
    moments = avg(value_col).alias("centre"), stddev_pop(value_col).alias("scale")
    return materialize(df.groupBy(*by).agg(*moments), "grids")


def with_grid_cell(
    df: DataFrame, grids: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Add the `cell` index of `value_col` in its group's grid. The index is monotonic in the value.

    Cells are uniform near the mean and log-scaled beyond one standard deviation, so outliers add few
    cells. They are also narrow near zero, where tree leaf counts cluster far below their mean.
    """
    z_score = try_divide(col(value_col) - col("centre"), "scale")
    cell = floor((_signed_log(z_score) + _signed_log(col(value_col))) * _CELLS_PER_UNIT)
    joined = df.join(grids.select(*by, "centre", "scale"), list(by))
    return joined.select(*df.columns, cell.alias("cell"))


def _signed_log(value: Column) -> Column:
    return signum(value) * log1p(F.abs(value))

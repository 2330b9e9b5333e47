"""Skew-tolerant ranking within groups, where a single group may contain most of the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tonescale.execution import materialize


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `rank_col`.

    For small `k`, Spark pushes the limit below the shuffle, so each task sends at most `k` rows per
    group. Above the pushdown threshold, this falls back to the range-partitioned `rank_all_rows`.
    """
    pushdown_threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if k > int(pushdown_threshold):
        ranked = rank_all_rows(df, by, order_by, rank_col).filter(col(rank_col) <= k)
        return ranked.withColumn(rank_col, col(rank_col).cast("int"))
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def rank_all_rows(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Number all rows of each group from 1, without sorting an entire group in a single task.

    The data is range-partitioned evenly by the sort order. A row's rank is its row number within its
    partition plus the group's row count in earlier partitions. Range boundaries come from sampling,
    so the partitions are materialized to give both computations the same boundaries.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("slice", spark_partition_id()),
        "slices",
    )
    cumulative_count = F.sum("count").over(Window.partitionBy(*by).orderBy("slice"))
    partition_sizes = partitioned.groupBy(*by, "slice").count()
    offsets = partition_sizes.select(
        *by, "slice", (cumulative_count - col("count")).alias("rows_before")
    )
    local_rank = F.row_number().over(
        Window.partitionBy(*by, "slice").orderBy(*order_by)
    )
    return (
        partitioned.withColumn(rank_col, local_rank)
        .join(offsets, [*by, "slice"])
        .select(*df.columns, (col("rows_before") + col(rank_col)).alias(rank_col))
    )

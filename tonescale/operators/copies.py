"""Skew-tolerant deduplication and indexing of duplicate rows."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from tonescale.execution import get_shuffle_partitions

DUPLICATES_PER_BLOCK = 10_000


def deduplicate(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep one row per key, in a batch DataFrame or over the lifetime of a stream.

    In batch mode, Spark drops duplicates both before and after the shuffle. In streaming mode it
    would send all of a key's duplicates to one task, so each Arrow batch is deduplicated first.
    """
    return (
        deduplicate_within_batches(df, key_cols) if df.isStreaming else df
    ).dropDuplicates(list(key_cols))


def deduplicate_within_batches(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep one row per key in each Arrow batch, without a sort or shuffle."""
    key_cols = list(key_cols)

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key_cols)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_rows = keys.group_by(key_cols, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].to_numpy())

    return df.mapInArrow(keep_first_per_key, df.schema)


def add_duplicate_index(df: DataFrame, block: int = DUPLICATES_PER_BLOCK) -> DataFrame:
    """Add `copy`, a zero-based index within each group of identical rows.

    Identical rows are shuffled as a count and then exploded again. Groups with more than `block`
    rows are first split into blocks and repartitioned, so that no single task explodes a whole group.
    """
    n_duplicates = col("count")
    start_index = col("first")
    counts_df = df.groupBy(*df.columns).count()
    small_groups_df = counts_df.filter(n_duplicates <= block).withColumn(
        "first", lit(0)
    )
    blocks_df = (
        counts_df.filter(n_duplicates > block)
        .withColumn("first", explode(sequence(lit(0), n_duplicates - 1, lit(block))))
        .repartition(get_shuffle_partitions(df.sparkSession), "first", *df.columns)
    )
    indices = sequence(start_index, least(start_index + block, n_duplicates) - 1)
    return small_groups_df.unionByName(blocks_df).select(
        *df.columns, explode(indices).alias("copy")
    )

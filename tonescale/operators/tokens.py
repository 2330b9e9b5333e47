"""Explode token arrays into term frequencies and join tokens to a vocabulary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    lit,
    octet_length,
    posexplode_outer,
    sequence,
    size,
    sort_array,
)

MAX_BROADCAST_BYTES = 64 << 20
_ENTRY_OVERHEAD_BYTES = 64


def count_term_frequencies(
    df: DataFrame, keep_cols: Sequence[str], tokens: Column | str
) -> DataFrame:
    """Return one row per input row and distinct element of `tokens`, with `keep_cols`, `token` and `tf`.

    Tokens are counted by run-length encoding the sorted array, which avoids a shuffle.
    """
    sorted_tokens = col("ordered")
    starts = col("starts")
    run_starts = F.filter(
        sequence(lit(0), size(sorted_tokens)),
        lambda index: ~get(sorted_tokens, index).eqNullSafe(
            get(sorted_tokens, index - 1)
        ),
    )
    # The index past the end of the array terminates the last run. The outer explode stops Spark from
    # inferring a filter that would repeat the sort for every element.
    runs = (
        df.select(*keep_cols, sort_array(tokens).alias("ordered"))
        .withColumn("starts", run_starts)
        .select("*", posexplode_outer(starts).alias("run", "start"))
    )
    run_length = get(starts, col("run") + 1) - col("start")
    term_counts = runs.select(
        *keep_cols, get(sorted_tokens, "start").alias("token"), run_length.alias("tf")
    )
    return term_counts.filter(coalesce("tf", lit(0)) > 0)


def join_vocabulary(
    df: DataFrame,
    vocabulary: DataFrame,
    count_col: str,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner-join `df` on `token` to a materialized vocabulary with per-token row counts in `count_col`.

    Word frequencies are too skewed for a plain shuffle join, and the vocabulary grows with the
    corpus, so it is broadcast in full only if its measured size fits in `max_bytes`. Otherwise a token
    is broadcast if its fraction of the total count is at least its fraction of `max_bytes`. Those
    tokens fit by construction, and the rest use a shuffle join but are too rare to skew it.
    """
    entry_bytes = octet_length("token") + _ENTRY_OVERHEAD_BYTES
    total_bytes, total_count = vocabulary.agg(
        F.sum(entry_bytes), F.sum(count_col)
    ).first()
    if (total_bytes or 0) <= max_bytes:
        return df.join(broadcast(vocabulary), "token")
    is_hot = col(count_col) / total_count >= entry_bytes / max_bytes
    hot_tokens = broadcast(vocabulary.filter(is_hot))
    rare_rows = df.join(hot_tokens, "token", "left_anti")
    return df.join(hot_tokens, "token").unionByName(
        rare_rows.join(vocabulary.filter(~is_hot), "token")
    )

"""Approximate corpus statistics from fixed-size sketches, for when exact counts would shuffle too much."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    percentile_approx,
    posexplode_outer,
    size,
)

from tonescale.functions.text import clean_tokens, split_words, full_review_text
from tonescale.operators.words import explode_words

PERCENTILES = (5, 25, 50, 75, 95, 99)

# 2^16 HyperLogLog registers give a standard error of 0.4%.
_LOG2_REGISTERS = 16


def frequent_words(
    reviews: DataFrame,
    by: Sequence[str],
    stop_words: Sequence[str],
    min_support: float = 0.002,
) -> DataFrame:
    """Return each group's words with a relative frequency of at least `min_support`, with estimated counts.

    The sketch's error is below 25% of `min_support`, and the reporting threshold is 75% of it. No word
    that reaches `min_support` is missed, and no word below half of it is reported.
    """
    num_candidates = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(20 / min_support)
    summary = (
        explode_words(reviews, by, stop_words)
        .groupBy(*by)
        .agg(
            expr(f"approx_top_k(word, {num_candidates}, {max_items_tracked})").alias(
                "top"
            ),
            count("*").alias("n_total"),
        )
    )
    estimates = summary.select(
        *by, inline("top").alias("word", "n_estimate"), "n_total"
    )
    return estimates.filter(col("n_estimate") >= 0.75 * min_support * col("n_total"))


def length_percentiles(
    reviews: DataFrame,
    by: Sequence[str],
    stop_words: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of tokens per review for each group, with a rank error of at most 0.01%."""
    length = size(clean_tokens(full_review_text(), stop_words)).alias("length")
    summary = (
        reviews.select(*by, length)
        .groupBy(*by)
        .agg(
            count("*").alias("n_reviews"),
            percentile_approx(
                "length", [pct / 100 for pct in percentiles], 10_000
            ).alias("n_tokens"),
        )
    )
    percentile_cols = inline(arrays_zip(lit(list(percentiles)), "n_tokens")).alias(
        "pct", "n_tokens"
    )
    return summary.select(*by, "n_reviews", percentile_cols).select(
        *by, "pct", "n_reviews", "n_tokens"
    )


def vocabulary_sizes(prepared: DataFrame) -> DataFrame:
    """Count rows, tokens and approximate distinct tokens per split, plus a total under the split `all`."""
    tokens = prepared.select(
        "split", posexplode_outer(split_words(lower("text"))).alias("position", "token")
    )
    per_split = tokens.groupBy("split").agg(
        count_if(coalesce("position", lit(0)) == 0).alias("n_rows"),
        count("token").alias("n_tokens"),
        hll_sketch_agg("token", _LOG2_REGISTERS).alias("sketch"),
    )
    # The extra zero row ensures that the `all` total exists even for an empty corpus.
    rollup_input = per_split.withColumn(
        "split", explode(array("split", lit("all")))
    ).unionByName(
        prepared.sparkSession.sql(
            "SELECT 'all' AS split, 0L AS n_rows, 0L AS n_tokens"
        ),
        allowMissingColumns=True,
    )
    return rollup_input.groupBy("split").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_tokens").alias("n_tokens"),
        hll_sketch_estimate(hll_union_agg("sketch", True)).alias("n_distinct"),
    )

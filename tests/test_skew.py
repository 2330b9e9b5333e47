"""Tests that skew-aware operators match their naive reference implementations."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    greatest,
    lit,
    md5,
    pmod,
    row_number,
    when,
    xxhash64,
)

from tests.support import assert_same_rows, collect_sorted_rows
from tonescale.execution import materialize, create_local_df
from tonescale.operators.agreement import compare_runs
from tonescale.operators.ranking import rank_all_rows, top_k_per_group
from tonescale.operators.tokens import count_term_frequencies, join_vocabulary


@pytest.fixture(scope="module")
def counts(spark):
    """Return skewed word counts: most rows are in one group, and most of those tie on `n`."""
    return spark.range(5000).select(
        (col("id") % 10 == 0).cast("int").alias("part"),
        md5(col("id").cast("string")).alias("word"),
        greatest(lit(1), col("id") % 50 - 40).alias("n"),
    )


def reference_row_number():
    return row_number().over(Window.partitionBy("part").orderBy(desc("n"), "word"))


def test_rank_all_rows_matches_row_number_window(counts):
    ranked_df = rank_all_rows(counts, ["part"], [desc("n"), "word"], "rank")
    assert_same_rows(
        ranked_df, counts.withColumn("rank", reference_row_number().cast("bigint"))
    )


@pytest.mark.parametrize("k", [3, 2000])
def test_top_k_per_group_matches_window_for_small_and_large_k(counts, k):
    top_k_df = top_k_per_group(counts, ["part"], [desc("n"), "word"], k, "rank")
    assert_same_rows(
        top_k_df,
        counts.withColumn("rank", reference_row_number()).filter(col("rank") <= k),
    )


def test_term_frequencies_are_counted_per_row(spark):
    token_arrays = [
        ["b", "", "b", "a", ""],
        [],
        None,
        ["a"],
        [str(i % 7001) for i in range(100_000)],
    ]
    df = create_local_df(
        spark, list(enumerate(token_arrays)), "row_id int, tokens array<string>"
    )
    expected = [
        (i, *pair)
        for i, tokens in enumerate(token_arrays)
        for pair in Counter(tokens).items()
    ]
    assert collect_sorted_rows(
        count_term_frequencies(df, ["row_id"], "tokens")
    ) == sorted(expected)


@pytest.mark.parametrize("budget", [1, 2_000, 10**6])
def test_join_vocabulary_matches_inner_join_regardless_of_broadcast_limit(
    spark, budget
):
    token = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 500).cast("string"))
    tokens_df = spark.range(3000).withColumn("token", token)
    vocab_df = materialize(
        tokens_df.groupBy("token").count().filter("token <> '7'"), "vocabulary"
    )
    assert_same_rows(
        join_vocabulary(tokens_df, vocab_df, "count", budget),
        tokens_df.join(vocab_df, "token"),
    )


def test_compare_runs_matches_self_join_across_multiple_bitmasks(spark):
    runs_df = spark.range(140).select((col("id") >= 135).cast("bigint"), "id")
    runs_df = runs_df.toDF("experiment_id", "run_id")
    scored_df = (
        spark.range(140 * 12)
        .filter(F.hash("id") % 3 != 0)
        .select(
            (col("id") % 140).alias("run_id"),
            expr("id DIV 140").alias("review_id"),
            lit(1).alias("label"),
            pmod(xxhash64("id"), 2).alias("prediction"),
        )
    )
    outcomes_df = scored_df.join(runs_df, "run_id").select(
        "experiment_id", "review_id", "run_id", "prediction"
    )
    left_df, right_df = (
        outcomes_df.toDF("experiment_id", "review_id", f"run_{side}", side)
        for side in "ab"
    )
    contingency_cells = {
        "n_both": (1, 1),
        "n_only_a": (1, 0),
        "n_only_b": (0, 1),
        "n_neither": (0, 0),
    }
    expected_df = (
        left_df.join(right_df, ["experiment_id", "review_id"])
        .filter("run_a < run_b")
        .groupBy("run_a", "run_b", "experiment_id")
        .agg(
            *(
                expr(f"count_if(a = {x} AND b = {y}) AS {name}")
                for name, (x, y) in contingency_cells.items()
            )
        )
    )
    assert_same_rows(compare_runs(scored_df.union(scored_df), runs_df), expected_df)

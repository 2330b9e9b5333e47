import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import run_sql
from tonescale.operators.sketches import PERCENTILES, frequent_words
from tonescale.plans import words_sql
from tonescale.plans.common_sql import WHITESPACE_TOKENS
from tonescale.plans.exploration import approx_length_quantiles
from tonescale.plans.features import approx_vocabulary_size
from tonescale.plans.words import approx_frequent_words


@pytest.fixture(params=["typical_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_frequent_words_are_within_error_bounds(spark, data_dir):
    exact = run_sql(words_sql.RANKED_WORD_COUNTS, data_dir).to_pandas()
    exact["total"] = exact.groupby("class_name").n.transform("sum")
    merged = exact.merge(approx_frequent_words(spark, data_dir).toPandas(), how="outer")
    reported = merged[merged.n_estimate.notna()]
    omitted = merged[merged.n_estimate.isna()]
    assert (reported.n_total == reported.total).all()
    assert (omitted.n < 0.002 * omitted.total).all() and (
        reported.n >= 0.001 * reported.total
    ).all()
    assert ((reported.n_estimate - reported.n).abs() <= 0.0005 * reported.total).all()


def test_frequent_words_handles_vocabulary_much_larger_than_sketch(spark):
    n, bucket = 1_000_000, col("id") % 10_000
    text = (
        when(bucket < 20, "often")
        .when(bucket < 29, "seldom")
        .otherwise(col("id").cast("string"))
    )
    reviews_df = spark.range(n).select(lit("").alias("title"), text.alias("text"))
    [(word, estimate, total)] = frequent_words(reviews_df, [], []).collect()
    assert (word, total) == ("often", n) and abs(estimate - 2000) <= 0.0005 * n


def test_length_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = f"""WITH {words_sql.LABELED_TOKENS_CTE}
        SELECT class_name, list(len(title_tokens || text_tokens)) AS lengths FROM tokenized GROUP BY 1"""
    lengths = {
        row["class_name"]: np.array(row["lengths"])
        for row in run_sql(sql, data_dir).to_pylist()
    }
    estimates = approx_length_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in estimates} == {
        (name, pct) for name in lengths for pct in PERCENTILES
    }
    for name, pct, n_reviews, n_tokens in estimates:
        assert n_reviews == len(lengths[name]) and n_tokens in lengths[name]
        assert 100 * np.mean(lengths[name] < n_tokens) <= pct + 0.5
        assert 100 * np.mean(lengths[name] <= n_tokens) >= pct - 0.5


def test_vocabulary_sizes_are_within_three_percent(spark, data_dir):
    sql = f"""SELECT coalesce(split, 'all') AS split, count(*) AS n_rows,
            sum(len(tokens))::BIGINT AS n_tokens, list_unique(flatten(list(tokens))) AS n_distinct
        FROM (SELECT split, {WHITESPACE_TOKENS} AS tokens FROM prepared_reviews)
        GROUP BY ROLLUP (split) ORDER BY 1"""
    exact = run_sql(sql, data_dir).to_pylist()
    estimates = (
        approx_vocabulary_size(spark, data_dir).toArrow().sort_by("split").to_pylist()
    )
    assert estimates == [
        row | {"n_distinct": pytest.approx(row["n_distinct"], rel=0.03)}
        for row in exact
    ]

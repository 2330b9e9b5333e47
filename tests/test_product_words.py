"""Tests that per-product top words match for small and large products and keep shuffle volume low."""

import pytest

from tests.support import append_parquet_file, assert_same_rows, run_sql, shuffled_rows
from tonescale.operators.skew import is_frequent
from tonescale.plans.words import top_words_by_product
from tonescale.plans.words_sql import TOP_WORDS_BY_PRODUCT


def write_reviews(data_dir, rows):
    columns = ("review_id", "product_id", "sentiment", "title", "text")
    append_parquet_file(data_dir, "reviews", [dict(zip(columns, row)) for row in rows])
    append_parquet_file(
        data_dir, "stop_words", [{"word": word} for word in ("the", "of", "don't")]
    )


def test_shuffle_scales_with_review_count_and_hot_product_does_not_skew_tasks(
    spark, tmp_path
):
    hot_rows = [(n, -1, 2, "same", "old words") for n in range(4000)]
    regular_rows = [
        (4000 + n, n // 2, 2, "", " ".join(f"w{n + k}" for k in range(60)))
        for n in range(2000)
    ]
    write_reviews(tmp_path, hot_rows + regular_rows)
    with shuffled_rows(spark) as rows_per_task:
        top_words = top_words_by_product(spark, str(tmp_path)).toArrow()
    assert_same_rows(top_words, run_sql(TOP_WORDS_BY_PRODUCT, tmp_path))
    assert sum(rows_per_task) < 5 * len(hot_rows + regular_rows)
    assert max(rows_per_task) < len(hot_rows)


@pytest.mark.parametrize("large", [[], [1], [1, 2, 3]])
def test_edge_cases_match_sql_for_small_and_large_products(
    spark, tmp_path, monkeypatch, large
):
    # Synthetic reviews with deliberately malformed text.
    rows = [
        *[(1, 1, 2, "The\tEND of", "the \t of\nit  Don't café")] * 2,
        (2, 2, 1, "", "the\rthe t.h.e \x0b Kelvin a\xa0b " + " ".join("lkjihgfedcba")),
        (3, 3, 1, "!!!", "the of"),
        (4, 1, 2, None, "untitled"),
        (5, 2, 1, "bodiless", None),
        (6, None, 2, "no", "product"),
        (7, 1, None, "not", "rated"),
        (8, 2, 3, "odd", "code"),
    ]
    write_reviews(tmp_path, rows)
    monkeypatch.setattr(
        "tonescale.operators.words.is_frequent", lambda df, key, _: df[key].isin(large)
    )
    assert_same_rows(
        top_words_by_product(spark, str(tmp_path)),
        run_sql(TOP_WORDS_BY_PRODUCT, tmp_path),
    )


@pytest.mark.parametrize("parts", [10, 10**6])
def test_is_frequent_flags_hot_keys_and_is_never_null(spark, parts):
    keys_df = spark.range(500).selectExpr(
        "CASE id % 5 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id END AS key"
    )
    flags_by_key = dict(
        keys_df.select("key", is_frequent(keys_df, "key", parts)).collect()
    )
    assert flags_by_key[-1] and flags_by_key[None] and None not in flags_by_key.values()
    assert sum(flags_by_key.values()) <= parts + 1

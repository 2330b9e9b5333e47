"""Tests that per-product metrics match for hot and regular keys and keep shuffle volume low."""

import pytest
from pyspark.sql.functions import col

from tests.support import append_parquet_file, assert_same_rows, run_sql, shuffled_rows
from tonescale.plans.error_analysis import metrics_by_product
from tonescale.plans.error_analysis_sql import METRICS_BY_PRODUCT


def write_input_tables(data_dir, reviews, scored_rows):
    columns = ("run_id", "review_id", "label", "raw_pos", "prediction")
    append_parquet_file(
        data_dir, "scored_reviews", [dict(zip(columns, row)) for row in scored_rows]
    )
    append_parquet_file(
        data_dir,
        "reviews",
        [dict(zip(("review_id", "product_id"), row)) for row in reviews],
    )


def measure_metrics_shuffle(spark, data_dir):
    with shuffled_rows(spark) as rows_per_task:
        metrics = metrics_by_product(spark, str(data_dir)).toArrow()
    assert_same_rows(metrics, run_sql(METRICS_BY_PRODUCT, data_dir))
    return rows_per_task


def test_distinct_scores_shuffle_less_than_three_times_input_rows(spark, tmp_path):
    scored_rows = [
        (n % 10, n // 10, n % 3 % 2, n * 37 % 10_007 / 7, n % 7 % 2)
        for n in range(10_000)
    ]
    write_input_tables(tmp_path, [(n, n % 100) for n in range(1000)], scored_rows)
    assert sum(measure_metrics_shuffle(spark, tmp_path)) < 3 * len(scored_rows)


def test_hot_review_and_hot_product_with_tied_scores_do_not_skew_tasks(spark, tmp_path):
    duplicates = [(n % 100, 0, 1, n % 100 / 7, 1) for n in range(8000)]
    ties = [(1, n, n % 2, 0.5, 1) for n in range(1, 8001)]
    write_input_tables(tmp_path, [(n, 1) for n in range(8001)], duplicates + ties)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert max(measure_metrics_shuffle(spark, tmp_path)) < 4000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize(
    ("hot", "cuts"), [([], []), ([1, 2], [0.0]), ([0, 1, 2], [-0.5, 0.25, 1.0])]
)
def test_edge_cases_match_sql_for_hot_and_regular_keys(
    spark, tmp_path, monkeypatch, hot, cuts
):
    scores = [0.0, -0.0, 0.5, 1.0, -2.0]
    scored_rows = [
        (run, n, n % 2, scores[n * run % 5], n % 7 % 2)
        for run in (1, 2, 5)
        for n in range(64)
    ]
    scored_rows += [
        (3, 1, None, 0.5, 1),
        (3, 2, 1, None, 1),
        (3, 3, 1, 0.5, None),
        (3, 4, 1, 0.5, 0),
    ]
    reviews = [*((n, n % 3) for n in range(60)), (60, None), (None, 1), (99, 7)]
    write_input_tables(
        tmp_path,
        reviews + reviews[:9],
        [*scored_rows, *scored_rows[:20], (1, None, 1, 0.5, 1)],
    )
    monkeypatch.setattr(
        "tonescale.operators.errors.is_frequent", lambda _, key, __: col(key).isin(hot)
    )
    monkeypatch.setattr("tonescale.operators.errors.score_cuts", lambda _: cuts)
    assert_same_rows(
        metrics_by_product(spark, str(tmp_path)), run_sql(METRICS_BY_PRODUCT, tmp_path)
    )

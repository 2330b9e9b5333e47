import math

from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    lit,
    spark_partition_id,
    when,
)

from tests.support import assert_same_rows, collect_sorted_rows
from tonescale.execution import create_local_df
from tonescale.functions.splits import SplitConfig
from tonescale.operators.copies import add_duplicate_index
from tonescale.operators.corpus import prepare_unkeyed_records, preview_reviews
from tonescale.operators.sampling import sample_balanced
from tonescale.plans.ingestion import prepared_corpus, stored_split_sizes
from tonescale.sources import split_store


def make_synthetic_records(spark, n):
    """Generate `n` records in which every third record has identical content."""
    text = when(col("id") % 3 == 0, "copied").otherwise(concat(lit("word"), "id"))
    return spark.range(n).select(
        col("id").alias("review_id"),
        when(col("id") % 3 == 1, 1).otherwise(2).alias("sentiment"),
        lit("Title").alias("title"),
        text.alias("text"),
    )


def test_split_fractions_hold_with_many_duplicates(spark):
    n = 9000
    prepared = prepare_unkeyed_records(make_synthetic_records(spark, n), [])
    sizes = dict(prepared.groupBy("split").count().collect())
    assert sum(sizes.values()) == prepared.select("row_id").distinct().count() == n
    for split, expected_fraction in {"train": 0.6, "valid": 0.2, "test": 0.2}.items():
        assert abs(sizes[split] / n - expected_fraction) < 3 / math.sqrt(n)


def test_splits_depend_on_seed_not_partitioning(spark):
    records = make_synthetic_records(spark, 300)
    prepared = prepare_unkeyed_records(records.coalesce(1), [])
    assert_same_rows(prepare_unkeyed_records(records.repartition(7), []), prepared)
    assert collect_sorted_rows(
        prepare_unkeyed_records(records, [], SplitConfig(seed=1))
    ) != collect_sorted_rows(prepared)


def test_duplicate_index_spreads_hot_key_across_partitions(spark):
    rows = [("hot",)] * 95 + [("edge",)] * 10 + [(None,)] * 2
    indexed = add_duplicate_index(create_local_df(spark, rows, "text string"), block=10)
    counts = {None: 2, "edge": 10, "hot": 95}
    assert collect_sorted_rows(indexed) == [
        (text, index) for text, n in counts.items() for index in range(n)
    ]
    partition_ids = (
        indexed.withColumn("task", spark_partition_id())
        .filter("text = 'hot'")
        .select("task")
    )
    assert partition_ids.distinct().count() > 1


def test_balanced_sample_is_capped_by_minority_class(spark):
    reviews = make_synthetic_records(spark, 3000).filter(
        "sentiment = 2 OR review_id < 20"
    )
    sample = sample_balanced(reviews.union(reviews))
    assert collect_sorted_rows(
        sample.groupBy("sentiment").agg(count_distinct("review_id"))
    ) == [(1, 7), (2, 7)]
    assert sample.count() == 14


def test_overwriting_splits_clears_stale_partitions(spark, planted, tmp_path):
    path = str(tmp_path / "splits")
    split_store.write_splits(planted, path)
    split_store.write_splits(planted.filter("split <> 'test'"), path)
    assert split_store.read_split(spark, path, "test").isEmpty()
    assert (
        spark.read.parquet(f"{path}/split=valid").count()
        == planted.filter("split = 'valid'").count()
    )


def test_prepared_corpus_is_readable_by_downstream_jobs(spark, odd_data, tmp_path):
    stored = prepared_corpus(spark, odd_data, str(tmp_path))
    assert (
        sum(row.n for row in stored_split_sizes(spark, str(tmp_path)).collect())
        == stored.count()
    )


def test_preview_returns_distinct_reviews_despite_many_duplicates(spark):
    reviews = spark.range(900).selectExpr(
        "id DIV 150 AS review_id", "1 AS sentiment", "'a' AS title", "'b' AS text"
    )
    assert collect_sorted_rows(preview_reviews(reviews, 3)) == [
        (review_id, 1, "a", "b", 900) for review_id in range(3)
    ]

"""Tests that incremental jobs reach the same final state regardless of batching, order and restarts."""

import datetime
import os
import shutil
import time
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from tests.support import (
    append_parquet_file,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    write_review_files,
)
from tonescale.execution import create_local_df
from tonescale.models.naive_bayes import NaiveBayesModel
from tonescale.operators.copies import deduplicate
from tonescale.operators.features import (
    TermStatistics,
    compute_bucket_counts,
    hash_text,
    with_idf,
)
from tonescale.plans.ingestion import prepared_corpus, read_complete_records
from tonescale.plans.training_sql import NAIVE_BAYES_PARAMETERS
from tonescale.sources import files
from tonescale.sources.tables import stream_table
from tonescale.streaming import deliveries, deliveries_sql, feeds, feeds_sql
from tonescale.streaming.sinks import open_count_table

SOURCE_TABLES = {
    "stream_daily_class_counts": "reviews",
    "stream_top_words": "reviews",
    "stream_prepare_splits": "reviews",
    "stream_product_sentiment": "reviews",
    "stream_feature_statistics": "prepared_reviews",
    "stream_daily_accuracy": "scored_reviews",
}


@pytest.fixture
def arriving(odd_data, tmp_path):
    """Return a data directory with the static tables but no streaming input yet."""
    for table in ("stop_words", "linear_model"):
        shutil.copytree(
            f"{odd_data}/{table}.parquet", tmp_path / f"data/{table}.parquet"
        )
    return tmp_path / "data"


def delete_last_commits(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing and committing a batch."""
    for commits_dir in output_dir.glob("*_checkpoint/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


@pytest.mark.parametrize("name", SOURCE_TABLES)
def test_out_of_order_and_replayed_batches_match_batch_result(
    spark, odd_data, arriving, tmp_path, name
):
    job = getattr(feeds, name)
    output_dir = tmp_path / "output"
    source = pq.read_table(f"{odd_data}/{SOURCE_TABLES[name]}.parquet")
    for batch_id, indices in enumerate(
        np.array_split(np.random.default_rng(0).permutation(len(source)), 3)
    ):
        append_parquet_file(arriving, SOURCE_TABLES[name], source.take(indices))
        if batch_id == 2:
            delete_last_commits(output_dir)
        job(spark, str(arriving), str(output_dir))
    idle_restart_df = job(spark, str(arriving), str(output_dir))
    assert_same_rows(
        idle_restart_df, run_sql(getattr(feeds_sql, name.upper()), odd_data)
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_streaming_duplicates_are_dropped_before_shuffle(spark, tmp_path):
    append_parquet_file(
        tmp_path, "reviews", [{"review_id": i % 3} for i in range(9000)]
    )
    deduplicated_df = deduplicate(
        stream_table(spark, str(tmp_path), "reviews"), ["review_id"]
    )
    writer = deduplicated_df.writeStream.format("noop").option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    [state] = query.lastProgress.stateOperators
    assert (state.numRowsUpdated, state.customMetrics["numDroppedDuplicateRows"]) == (
        3,
        0,
    )


def test_landing_csv_files_are_ingested_exactly_once(spark, odd_data, tmp_path):
    source_dir = write_review_files(odd_data, tmp_path / "source")
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    landing_dir.mkdir()
    for months_old, file in enumerate(sorted(Path(source_dir).iterdir())):
        # A moved file keeps its modification time and must not be skipped as too old.
        mtime = time.time() - months_old * 30 * 86_400
        os.utime(shutil.copy(file, landing_dir), (mtime, mtime))
        delete_last_commits(output_dir)
        totals_df = feeds.ingest_csv_files(spark, str(landing_dir), str(output_dir))
    expected_df = read_complete_records(spark, source_dir)
    assert_same_rows(spark.read.parquet(str(output_dir / "records")), expected_df)
    assert collect_sorted_rows(
        totals_df.select("sentiment", "n")
    ) == collect_sorted_rows(expected_df.groupBy("sentiment").count())


def test_naive_bayes_can_be_refitted_from_streamed_counts(spark, odd_data, tmp_path):
    feeds.stream_feature_statistics(spark, odd_data, str(tmp_path))
    schema = "bucket int, doc_freq bigint, tf_negative bigint, tf_positive bigint"
    counts_df = open_count_table(
        spark, str(tmp_path / "bucket_counts"), schema, ["bucket"]
    ).read()
    model = NaiveBayesModel(TermStatistics.from_counts(counts_df.toArrow()))
    assert_same_rows(model.to_table(spark), run_sql(NAIVE_BAYES_PARAMETERS, odd_data))


def test_table_partitioned_by_split_can_be_streamed(spark, odd_data, tmp_path):
    train_df = prepared_corpus(spark, odd_data, str(tmp_path)).filter("split = 'train'")
    streamed_df = feeds.stream_feature_statistics(spark, str(tmp_path))
    assert_same_rows(
        streamed_df,
        with_idf(compute_bucket_counts(hash_text(train_df))).select(
            *streamed_df.columns
        ),
    )


def test_later_quarters_are_merged_into_stored_counts(
    spark, odd_data, arriving, tmp_path
):
    for predicate in (
        "received_at < '2022-07-01'",
        "received_at >= '2022-07-01'",
        "false",
    ):
        append_parquet_file(
            arriving, "reviews", run_sql(f"FROM reviews WHERE {predicate}", odd_data)
        )
        counts_df = deliveries.incremental_word_counts(
            spark, str(arriving), str(tmp_path / "output")
        )
        assert_same_rows(
            counts_df, run_sql(deliveries_sql.INCREMENTAL_WORD_COUNTS, arriving)
        )


def test_upsert_delivery_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    table = deliveries.open_word_table(spark, str(tmp_path))
    counts_df = create_local_df(
        spark, [("Positive", "good", 2)], "class_name string, word string, n bigint"
    )
    q1 = datetime.date(2022, 1, 1)
    q2 = datetime.date(2022, 4, 1)
    deliveries.upsert_delivery(table, counts_df, q1)

    def raise_interrupted(*_):
        raise InterruptedError

    failing_df = counts_df.repartition(1).withColumn(
        "n", raise_error("made-up failure").cast("bigint")
    )
    with pytest.raises(Exception, match="made-up failure"):
        deliveries.upsert_delivery(table, failing_df, q2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "touch", raise_interrupted)
        deliveries.upsert_delivery(table, counts_df, q2)
    assert table.read().collect() == [("Positive", "good", 2, q1, q1)]

    for delivery in (q2, q2, q1):
        deliveries.upsert_delivery(table, counts_df, delivery)
    assert table.read().collect() == [("Positive", "good", 4, q1, q2)]


def append_review_file(data_dir: Path, month: int | None) -> None:
    """Append a Parquet file with one synthetic review to the reviews table."""
    received_at = month and datetime.datetime(2022, month, 5)
    review = {
        "review_id": month,
        "sentiment": 2,
        "title": "good",
        "text": "good",
        "received_at": received_at,
    }
    append_parquet_file(data_dir, "reviews", [review | {"posted_at": received_at}])


def test_quarter_loads_incrementally_without_rereading_processed_files(
    spark, arriving, tmp_path
):
    quarter = datetime.date(2022, 1, 1)
    for n_reviews, month in enumerate((1, 2, None), start=1):
        append_review_file(arriving, month)
        for _ in range(2):
            counts_df = deliveries.incremental_word_counts(
                spark, str(arriving), str(tmp_path / "output")
            )
            assert counts_df.collect() == [
                ("Positive", "good", 2 * n_reviews, quarter, quarter)
            ]
            for file in (arriving / "reviews.parquet").iterdir():
                file.write_text(
                    "Corrupted on purpose: reading this file again would fail."
                )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (deliveries.incremental_word_counts, "word_counts"),
        (feeds.stream_daily_class_counts, "daily_class_counts"),
    ],
)
def test_orphaned_table_or_checkpoint_raises(spark, arriving, tmp_path, job, table):
    append_review_file(arriving, 1)
    job(spark, str(arriving), str(tmp_path / "whole"))
    append_review_file(arriving, 2)
    for dir_name in (table, f"{table}_checkpoint"):
        shutil.copytree(
            tmp_path / "whole" / dir_name, tmp_path / f"only_{dir_name}" / dir_name
        )
        with pytest.raises(Exception, match="does not belong to the checkpoint"):
            job(spark, str(arriving), str(tmp_path / f"only_{dir_name}"))


def test_small_updates_are_compacted_without_rewriting_large_table(spark, tmp_path):
    table = open_count_table(spark, str(tmp_path), "key bigint, n bigint", ["key"])
    table.add("load", spark.range(50_000).selectExpr("id AS key", "1L AS n"))
    for n in range(2, 14):
        table.add(f"update-{n}", create_local_df(spark, [(n % 2, n)], table.schema))
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 50_000 + 12 + 2
    )
    assert len(table.obsolete_folders()) == 10
    assert not any(
        folder in file
        for folder in table.obsolete_folders()
        for file in table.read().inputFiles()
    )
    assert collect_sorted_rows(table.read().groupBy("n").count()) == [
        (1, 49_998),
        (12, 1),
        (13, 1),
    ]

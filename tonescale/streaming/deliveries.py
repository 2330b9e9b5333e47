"""Incrementally merge review deliveries into a word-count table without recounting the corpus."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, trunc

from tonescale.execution import materialize, new_shared_path, repartition_if_small
from tonescale.operators.corpus import filter_labeled_reviews
from tonescale.operators.words import word_counts
from tonescale.sources.merged_table import MergeOnReadTable
from tonescale.sources.tables import read_stop_words, stream_table
from tonescale.streaming.sinks import for_each_batch

WORD_TABLE_SCHEMA = (
    "class_name string, word string, n bigint, first_delivery date, last_delivery date"
)


def open_word_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Open the table of counts and first and last delivery dates per class and word."""

    def merge_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("class_name", "word").agg(
            F.sum("n").alias("n"),
            F.min("first_delivery").alias("first_delivery"),
            F.max("last_delivery").alias("last_delivery"),
        )

    return MergeOnReadTable(spark, path, WORD_TABLE_SCHEMA, merge_counts)


def upsert_delivery(
    table: MergeOnReadTable,
    counts: DataFrame,
    delivery_date: datetime.date | None,
    batch_id: int = 0,
) -> None:
    """Idempotently upsert one batch of a delivery's `(class_name, word, n)` counts."""
    delivery_col = lit(delivery_date).cast("date")
    updates = counts.select(
        "class_name",
        "word",
        "n",
        delivery_col.alias("first_delivery"),
        delivery_col.alias("last_delivery"),
    )
    table.add(f"{delivery_date}-{batch_id}", updates)


def incremental_word_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new source files into the stored word counts, one delivery per calendar quarter.

    The checkpoint tracks processed files, so later runs read only new ones, and a quarter may
    span any number of batches. Source files must not change once they have landed.
    """
    table = open_word_table(
        spark, f"{output_dir or new_shared_path(spark, 'word-counts')}/word_counts"
    )
    stop_words = read_stop_words(spark, data_dir)
    delivery_col = col("delivery")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = word_counts(
            repartition_if_small(batch_df), ["delivery", "class_name"], stop_words
        )
        counts = materialize(counts, "delivery-counts")
        for (quarter,) in (
            counts.select(delivery_col).distinct().orderBy(delivery_col).collect()
        ):
            upsert_delivery(
                table,
                counts.filter(delivery_col.eqNullSafe(quarter)),
                quarter,
                batch_id,
            )

    review_stream = filter_labeled_reviews(
        stream_table(spark, data_dir, "reviews")
    ).select(
        trunc(to_date("received_at"), "quarter").alias("delivery"),
        "class_name",
        "title",
        "text",
    )
    for_each_batch(review_stream, table.path, merge_batch)
    return table.read()

"""Streaming jobs. Rerunning a job with the same `output_dir` processes only new files.

Results do not depend on batch boundaries, arrival order or restarts, and late rows are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, length, to_date

from tonescale.execution import new_shared_path, repartition_if_small
from tonescale.functions.labels import class_name
from tonescale.functions.splits import in_split
from tonescale.models.linear import LinearModel
from tonescale.operators import corpus, features, metrics, words
from tonescale.operators.copies import deduplicate
from tonescale.sources.review_csv import CsvDialect, stream_reviews
from tonescale.sources.tables import (
    create_file_stream_reader,
    read_stop_words,
    read_table,
    stream_table,
)
from tonescale.streaming.sinks import append_rows, upsert_counts


def ingest_csv_files(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    dialect: CsvDialect = CsvDialect(),
) -> DataFrame:
    """Append complete records from newly landed CSV files to the `records` table.

    Returns the table's record and character counts per sentiment code, for source reconciliation.
    """
    complete_reviews = corpus.drop_incomplete(stream_reviews(spark, csv_path, dialect))
    return (
        append_rows(complete_reviews, f"{output_dir}/records")
        .groupBy("sentiment")
        .agg(
            count("*").alias("n"),
            F.sum(length("title")).alias("title_chars"),
            F.sum(length("text")).alias("text_chars"),
        )
    )


def stream_daily_class_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update distinct and late (over 24 hours) review counts per posting day and class."""
    output_dir = output_dir or new_shared_path(spark, "daily-classes")
    reviews = corpus.drop_incomplete(stream_table(spark, data_dir, "reviews"))
    dated_reviews = reviews.filter(col("posted_at").isNotNull()).select(
        "review_id",
        to_date("posted_at").alias("posted_day"),
        class_name(col("sentiment")).alias("class_name"),
        expr("received_at > posted_at + INTERVAL 24 HOURS").alias("is_late"),
    )
    keys = ["posted_day", "class_name"]
    counts = (
        deduplicate(dated_reviews, ["review_id"])
        .groupBy(*keys)
        .agg(count("*").alias("n"), count_if("is_late").alias("n_late"))
    )
    return upsert_counts(counts, keys, f"{output_dir}/daily_class_counts")


def stream_top_words(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the ten most frequent words per class.

    The state store holds all counts. Counts only increase, so the new top ten can only come from
    the previous top ten and the words in the batch. The rest of the vocabulary is not re-ranked.
    """
    output_dir = output_dir or new_shared_path(spark, "top-words")
    group_cols = ["class_name"]
    reviews = corpus.filter_labeled_reviews(
        _stream_text_table(spark, data_dir, "reviews")
    )
    counts = words.single_stage_word_counts(
        reviews, group_cols, read_stop_words(spark, data_dir)
    )
    top_counts = upsert_counts(
        counts,
        [*group_cols, "word"],
        f"{output_dir}/top_words",
        keep=lambda candidates: words.top_k_words(candidates, group_cols),
    )
    return words.top_k_words(top_counts, group_cols)


def stream_prepare_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each new review to the stored splits exactly once, without rebuilding the corpus.

    Read a split with `split_store.read_split`, which reads only files from committed batches.
    """
    output_dir = output_dir or new_shared_path(spark, "growing-splits")
    reviews = corpus.drop_incomplete(_stream_text_table(spark, data_dir, "reviews"))
    prepared_reviews = corpus.prepare_keyed_reviews(
        reviews, read_stop_words(spark, data_dir)
    )
    splits = append_rows(
        prepared_reviews, f"{output_dir}/splits", partition_by=["split"]
    )
    return splits.select(col("row_id").alias("review_id"), "text", "label", "split")


def stream_feature_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the hash bucket counts used to compute IDF and naive Bayes without a corpus scan."""
    output_dir = output_dir or new_shared_path(spark, "feature-statistics")
    train_df = _stream_text_table(spark, data_dir, "prepared_reviews").filter(
        in_split("train")
    )
    counts = features.compute_bucket_counts(features.hash_text(train_df))
    bucket_stats = features.with_idf(
        upsert_counts(counts, ["bucket"], f"{output_dir}/bucket_counts")
    )
    return bucket_stats.select(
        "bucket", "doc_freq", "idf", "tf_negative", "tf_positive"
    )


def stream_product_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each new review once with the stored classifier and update the per-product totals."""
    output_dir = output_dir or new_shared_path(spark, "product-sentiment")
    model = LinearModel.from_table(read_table(spark, data_dir, "linear_model"))
    reviews = _stream_text_table(spark, data_dir, "reviews").filter(
        col("product_id").isNotNull()
    )
    scores = model.predict_reviews(reviews, read_stop_words(spark, data_dir)).select(
        "review_id", "product_id", col("raw_pos").alias("score"), "prediction"
    )
    scores_path = f"{output_dir}/review_scores"
    append_rows(deduplicate(scores, ["review_id"]), scores_path)

    new_scores = create_file_stream_reader(spark, scores.schema).parquet(scores_path)
    totals = new_scores.groupBy("product_id").agg(
        count("*").alias("n_reviews"), F.sum("prediction").alias("n_predicted_positive")
    )
    return upsert_counts(totals, ["product_id"], f"{output_dir}/product_sentiment")


def stream_daily_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update confusion counts and accuracy per run and day from deduplicated predictions."""
    output_dir = output_dir or new_shared_path(spark, "daily-accuracy")
    predictions = stream_table(spark, data_dir, "scored_reviews").select(
        "run_id",
        "review_id",
        to_date("scored_at").alias("scored_day"),
        "label",
        "prediction",
    )
    keys = ["run_id", "scored_day"]
    incomplete_count = count_if(col("label").isNull() | col("prediction").isNull())
    counts = metrics.confusion_counts(
        deduplicate(predictions, ["run_id", "review_id"]),
        keys,
        incomplete_count.alias("n_unjudged"),
    )
    daily_confusion = upsert_counts(counts, keys, f"{output_dir}/daily_confusion")
    return daily_confusion.withColumn("accuracy", metrics.accuracy())


def _stream_text_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a table, repartitioning small inputs so that tokenization uses all cores."""
    return repartition_if_small(
        stream_table(spark, data_dir, table), read_table(spark, data_dir, table)
    )

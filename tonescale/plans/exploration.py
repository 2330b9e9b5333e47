"""Exploratory analysis jobs for the review data: class balance, samples, tokens and splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonescale.execution import new_shared_path, repartition_if_small
from tonescale.functions.labels import binary_label
from tonescale.functions.splits import split_by_key
from tonescale.operators import corpus
from tonescale.operators.sampling import sample_balanced
from tonescale.operators.sketches import length_percentiles
from tonescale.operators.words import cleaning_step_counts
from tonescale.sources.review_csv import write_reviews
from tonescale.sources.tables import read_stop_words, read_table, write_table


def review_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the complete reviews and return the five with the lowest IDs."""
    return corpus.preview_reviews(read_table(spark, data_dir, "reviews"))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete reviews per class and include each class's training label."""
    return corpus.class_counts(read_table(spark, data_dir, "reviews"))


def balanced_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deterministic, class-balanced 10% sample for testing the pipeline before a full run.

    `sample_csv` can be used directly as pipeline input; `sample` also preserves IDs and line breaks.
    """
    output_dir = output_dir or new_shared_path(spark, "balanced-sample")
    sample = sample_balanced(read_table(spark, data_dir, "reviews"))
    stored_sample = write_table(sample, f"{output_dir}/sample")
    write_reviews(stored_sample, f"{output_dir}/sample_csv")
    return stored_sample


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, unstemmed tokens of each complete review, with stop words removed."""
    complete_reviews = repartition_if_small(
        corpus.drop_incomplete(read_table(spark, data_dir, "reviews"))
    )
    tokenized = corpus.tokenize(complete_reviews, read_stop_words(spark, data_dir))
    return tokenized.select("review_id", "title_tokens", "text_tokens", "combined")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens remaining after each cleaning step and the fields that end up empty."""
    complete_reviews = repartition_if_small(
        corpus.drop_incomplete(read_table(spark, data_dir, "reviews"))
    )
    return cleaning_step_counts(complete_reviews, read_stop_words(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of cleaned review length per class, since length affects unnormalized scores."""
    labeled_reviews = repartition_if_small(
        corpus.filter_labeled_reviews(read_table(spark, data_dir, "reviews"))
    )
    return length_percentiles(
        labeled_reviews, ["class_name"], read_stop_words(spark, data_dir)
    )


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split complete reviews 60/20/20 by ID hash, so assignments stay stable as the corpus grows."""
    return corpus.drop_incomplete(read_table(spark, data_dir, "reviews")).select(
        "review_id",
        binary_label(col("sentiment")).alias("label"),
        split_by_key(col("review_id")).alias("split"),
    )

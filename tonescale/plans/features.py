"""Jobs that build hashed TF-IDF features and vocabulary statistics from the prepared reviews."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonescale.execution import repartition_if_small
from tonescale.functions.splits import SPLITS, in_split
from tonescale.models.training import hash_splits
from tonescale.operators import features, vocabulary
from tonescale.operators.sketches import vocabulary_sizes
from tonescale.sources.tables import read_table


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit IDF weights on the train split for every hash bucket, including unused buckets."""
    train_df = hash_splits(read_table(spark, data_dir, "prepared_reviews"), "train")
    term_stats = features.TermStatistics.of(train_df)
    buckets = np.arange(term_stats.width, dtype=np.int32)
    return spark.createDataFrame(
        pa.table(
            {"bucket": buckets, "doc_freq": term_stats.doc_freq, "idf": term_stats.idf}
        )
    )


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit TF-IDF on the train split and transform all splits, with one row per review and used bucket."""
    prepared_df = read_table(spark, data_dir, "prepared_reviews")
    idf = features.TermStatistics.of(hash_splits(prepared_df, "train")).idf
    hashed_df = hash_splits(prepared_df, *SPLITS).withColumn(
        "label", col("label").cast("double")
    )
    return features.tfidf_terms(hashed_df, idf).select(
        "row_id", "bucket", "split", "label", "tf", "tfidf"
    )


def bucket_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map hash buckets back to training tokens, to interpret model weights and inspect collisions."""
    train_df = read_table(spark, data_dir, "prepared_reviews").filter(in_split("train"))
    return vocabulary.build_bucket_dictionary(repartition_if_small(train_df))


def unseen_token_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure out-of-vocabulary tokens in the held-out splits, before and after hashing."""
    return vocabulary.coverage(
        repartition_if_small(read_table(spark, data_dir, "prepared_reviews"))
    )


def review_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three stems by TF-IDF for each prepared review."""
    return vocabulary.extract_keywords(
        repartition_if_small(read_table(spark, data_dir, "prepared_reviews"))
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stem counts per split and overall, to check that there are enough hash buckets."""
    return vocabulary_sizes(
        repartition_if_small(read_table(spark, data_dir, "prepared_reviews"))
    )

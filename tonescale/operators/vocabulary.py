"""Vocabulary analysis for hashed features: hash collisions, coverage and keyword extraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    lit,
    lower,
    min_by,
    posexplode_outer,
    rint,
    struct,
    try_divide,
)

from tonescale.execution import materialize
from tonescale.functions.numeric import sum_where
from tonescale.functions.splits import in_split
from tonescale.functions.text import split_words
from tonescale.operators.features import (
    NUM_FEATURES,
    inverse_document_frequency,
    with_bucket,
    with_feature_tokens,
)
from tonescale.operators.ranking import top_k_per_group
from tonescale.operators.tokens import count_term_frequencies, join_vocabulary


def build_bucket_dictionary(
    train: DataFrame, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Return each non-empty bucket's distinct and total token counts, and its top token with its share."""
    tokens = with_feature_tokens(train).select(explode_outer("tokens").alias("token"))
    counts = tokens.filter(col("token").isNotNull()).groupBy("token").count()
    return (
        with_bucket(counts, num_features)
        .groupBy("bucket")
        .agg(
            count("*").alias("n_tokens"),
            F.sum("count").alias("n"),
            min_by("token", struct(-col("count"), "token")).alias("top_token"),
            (F.max("count") / F.sum("count")).alias("top_share"),
        )
    )


def coverage(prepared: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Count out-of-vocabulary tokens in each held-out split, before and after hashing."""
    tokens = with_feature_tokens(prepared).select(
        "row_id", "split", posexplode_outer("tokens").alias("position", "token")
    )
    is_train = in_split("train")
    counts = (
        tokens.filter(col("token").isNotNull())
        .groupBy("token")
        .agg(bool_or(is_train).alias("seen"), count("*").alias("uses"))
    )
    vocabulary = materialize(with_bucket(counts, num_features), "vocabulary")
    seen_buckets = vocabulary.groupBy("bucket").agg(
        bool_or("seen").alias("bucket_seen")
    )
    held_out = tokens.filter(~is_train)
    unseen_counts = (
        join_vocabulary(held_out, vocabulary.filter(~col("seen")), "uses")
        .join(broadcast(seen_buckets), "bucket")
        .groupBy("split")
        .agg(
            count("*").alias("n_unseen"),
            count_if(~col("bucket_seen")).alias("n_unseen_bucket"),
            count_distinct("row_id").alias("n_rows_unseen"),
        )
    )
    split_sizes = held_out.groupBy("split").agg(
        count_if(coalesce("position", lit(0)) == 0).alias("n_rows"),
        count("token").alias("n_tokens"),
    )
    split_stats = split_sizes.join(unseen_counts, "split", "left").fillna(0)
    return split_stats.withColumn("unseen_rate", try_divide("n_unseen", "n_tokens"))


def extract_keywords(prepared: DataFrame, k: int = 3) -> DataFrame:
    """Return each row's top `k` tokens by unhashed TF-IDF, with the IDF fitted on the train split."""
    is_train = in_split("train")
    terms = count_term_frequencies(
        prepared, ["row_id", "split"], split_words(lower("text"))
    )
    idf = inverse_document_frequency(
        lit(prepared.filter(is_train).count()), sum_where(is_train, lit(1))
    )
    vocabulary = terms.groupBy("token").agg(idf.alias("idf"), count("*").alias("uses"))
    weighted = join_vocabulary(
        terms, materialize(vocabulary, "vocabulary"), "uses"
    ).select("row_id", "token", (col("tf") * col("idf")).alias("tfidf"))
    # Compare at nine decimal places so floating-point error does not break ties between equal weights.
    order_by = [rint(col("tfidf") * 1e9).desc(), "token"]
    top_tokens = top_k_per_group(weighted, ["row_id"], order_by, k, "token_rank")
    return top_tokens.select("row_id", "token_rank", "token", "tfidf")

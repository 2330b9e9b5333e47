"""Word frequency jobs for positive and negative reviews. Input rows are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tonescale.execution import repartition_if_small
from tonescale.functions.stemming import stem
from tonescale.operators import words
from tonescale.operators.corpus import filter_labeled_reviews
from tonescale.operators.ranking import top_k_per_group
from tonescale.operators.sketches import frequent_words
from tonescale.sources.tables import read_stop_words, read_table

_CLASS_KEY = ("class_name",)


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each sentiment class."""
    return words.top_k_words(_class_word_counts(spark, data_dir), _CLASS_KEY)


def ranked_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per class and rank each class's full vocabulary by frequency."""
    return words.rank_by_frequency(_class_word_counts(spark, data_dir), _CLASS_KEY)


def word_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's positive-to-negative log frequency ratio to identify discriminative words."""
    return words.polarity(_class_word_counts(spark, data_dir))


def top_words_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per class, separately for titles and bodies."""
    stop_words = read_stop_words(spark, data_dir)
    counts_df = words.field_word_counts(
        _read_labeled_reviews(spark, data_dir), _CLASS_KEY, stop_words
    )
    return words.top_k_words(counts_df, [*_CLASS_KEY, "field_name"])


def top_words_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per product and class."""
    group_cols = ["product_id", *_CLASS_KEY]
    reviews_df = _read_labeled_reviews(spark, data_dir).filter(
        col("product_id").isNotNull()
    )
    return words.top_words_for_small_groups(
        reviews_df, group_cols, read_stop_words(spark, data_dir)
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words with at least 0.2% frequency in a class, without counting the full vocabulary."""
    return frequent_words(
        _read_labeled_reviews(spark, data_dir),
        _CLASS_KEY,
        read_stop_words(spark, data_dir),
    )


def top_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stems per class, each with its number of word forms and most frequent form."""
    counts_df = words.stem_counts(
        _read_labeled_reviews(spark, data_dir),
        _CLASS_KEY,
        read_stop_words(spark, data_dir),
    )
    top_stems_df = top_k_per_group(
        counts_df, _CLASS_KEY, [desc("n"), "stem"], words.TOP_WORDS, "stem_rank"
    )
    return top_stems_df.select(
        *_CLASS_KEY, "stem_rank", "stem", "n", "n_forms", "top_form"
    )


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every distinct token in `reviews`, including stop words, to its stem."""
    tokens_df = words.token_counts(
        repartition_if_small(read_table(spark, data_dir, "reviews")), [], []
    )
    return tokens_df.select("token", stem("token").alias("stem"))


def _read_labeled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        filter_labeled_reviews(read_table(spark, data_dir, "reviews"))
    )


def _class_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.word_counts(
        _read_labeled_reviews(spark, data_dir),
        _CLASS_KEY,
        read_stop_words(spark, data_dir),
    )

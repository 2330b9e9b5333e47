"""Token, word and stem counts for raw reviews.

Cleaning never adds or removes spaces, so it can run after counting. For large groups, the raw
space-delimited tokens are counted first. Cleaning, stop-word removal and stemming then run once per
distinct raw token instead of once per occurrence.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    log,
    min_by,
    size,
    struct,
    when,
)

from tonescale.execution import get_shuffle_partitions
from tonescale.functions.numeric import sum_where
from tonescale.functions.stemming import stem
from tonescale.functions.text import (
    clean_text,
    clean_tokens,
    clean_words,
    has_non_space_whitespace,
    is_valid_token,
    split_on_spaces,
    split_words,
    full_review_text,
)
from tonescale.operators.corpus import tokenize
from tonescale.operators.ranking import rank_all_rows, top_k_per_group
from tonescale.operators.skew import is_frequent
from tonescale.operators.tokens import count_term_frequencies

TOP_WORDS = 10

# Exploding text into one row per word multiplies its size several times, so use more partitions.
_TEXT_PARTS_PER_PARTITION = 4


def raw_token_counts(df: DataFrame, by: Sequence[str], text: Column | str) -> DataFrame:
    """Count occurrences `n` of each raw, non-empty, space-delimited token (`piece`) in `text`, per group."""
    raw_tokens = df.select(*by, explode(split_on_spaces(text)).alias("piece"))
    return (
        raw_tokens.filter(col("piece") != "")
        .groupBy(*by, "piece")
        .agg(count("*").alias("n"))
    )


def token_counts(
    reviews: DataFrame, by: Sequence[str], stop_words: Sequence[str]
) -> DataFrame:
    """Count occurrences `n` of each `token` in titles and texts per group. Suited to a few large groups."""
    raw_counts = raw_token_counts(reviews, by, full_review_text())
    tokens = raw_counts.withColumn("token", explode(clean_tokens("piece", stop_words)))
    return tokens.groupBy(*by, "token").agg(F.sum("n").alias("n"))


def word_counts(
    reviews: DataFrame, by: Sequence[str], stop_words: Sequence[str]
) -> DataFrame:
    """Count occurrences `n` of each `word` in titles and texts per group. Suited to a few large groups."""
    raw_counts = raw_token_counts(reviews, by, full_review_text())
    words = raw_counts.withColumn(
        "word", explode(clean_words(col("piece"), stop_words))
    )
    return words.groupBy(*by, "word").agg(F.sum("n").alias("n"))


def explode_words(
    reviews: DataFrame, by: Sequence[str], stop_words: Sequence[str]
) -> DataFrame:
    """Return one row per occurrence of a `word` in a review's title or text."""
    # Exploding before filtering keeps this step in whole-stage codegen, which `clean_words` would not.
    flagged = reviews.withColumn(
        "split_again", has_non_space_whitespace(full_review_text())
    )
    tokens = flagged.withColumn(
        "token", explode(split_on_spaces(clean_text(full_review_text())))
    )
    words = when(col("split_again"), split_words("token")).otherwise(array("token"))
    return tokens.filter(is_valid_token("token", stop_words)).select(
        *by, explode(words).alias("word")
    )


def single_stage_word_counts(
    reviews: DataFrame, by: Sequence[str], stop_words: Sequence[str]
) -> DataFrame:
    """Compute `word_counts` in a single aggregation, for streams and small groups with few repeated words."""
    words = explode_words(reviews, by, stop_words)
    return words.groupBy(*by, "word").agg(count("*").alias("n"))


def field_word_counts(
    reviews: DataFrame, by: Sequence[str], stop_words: Sequence[str]
) -> DataFrame:
    """Count occurrences `n` and document frequency `n_reviews` per group, `field_name` and `word`."""
    keys = [*by, "field_name"]
    term_counts = count_term_frequencies(
        _fields(reviews, by), keys, clean_words(col("field"), stop_words)
    )
    return term_counts.groupBy(*keys, col("token").alias("word")).agg(
        F.sum("tf").alias("n"), count("*").alias("n_reviews")
    )


def top_k_words(counts: DataFrame, by: Sequence[str], k: int = TOP_WORDS) -> DataFrame:
    """Return each group's `k` most frequent words with their `word_rank`, breaking ties by word."""
    top_words = top_k_per_group(counts, by, [desc("n"), "word"], k, "word_rank")
    return top_words.select(
        *by, "word_rank", *(name for name in counts.columns if name not in by)
    )


def top_words_for_small_groups(
    reviews: DataFrame, by: Sequence[str], stop_words: Sequence[str]
) -> DataFrame:
    """Return the `top_k_words` of each group, optimized for when most `by[0]` values have few reviews.

    Map-side aggregation barely reduces a small group, so it would shuffle nearly one row per word.
    Instead, its cleaned text is repartitioned by group, then counted and ranked with no further shuffle.
    Large groups are pre-aggregated map-side, so no single task receives all of their text.
    """
    num_partitions = _TEXT_PARTS_PER_PARTITION * get_shuffle_partitions(
        reviews.sparkSession
    )
    is_large = is_frequent(reviews, by[0], num_partitions)
    repartitioned = (
        tokenize(reviews.filter(~is_large), stop_words)
        .selectExpr(*by, "title_tokens AS title", "text_tokens AS text")
        .repartition(num_partitions, *by)
    )
    small_group_counts = single_stage_word_counts(repartitioned, by, stop_words)
    large_group_counts = single_stage_word_counts(
        reviews.filter(is_large), by, stop_words
    )
    return top_k_words(small_group_counts, by).unionByName(
        top_k_words(large_group_counts, by)
    )


def rank_by_frequency(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `word_rank` to every word in each group, using the same ordering as `top_k_words`."""
    return rank_all_rows(counts, by, [desc("n"), "word"], "word_rank")


def polarity(counts: DataFrame) -> DataFrame:
    """Compute each word's smoothed log ratio of positive to negative frequency from counts by `class_name`."""
    pivoted = counts.groupBy("word").agg(
        sum_where(col("class_name") == "Positive", "n").alias("n_positive"),
        sum_where(col("class_name") == "Negative", "n").alias("n_negative"),
    )
    smoothed_pos = col("n_positive") + 1
    smoothed_neg = col("n_negative") + 1
    overall_ratio = pivoted.agg(F.sum(smoothed_pos) / F.sum(smoothed_neg)).scalar()
    return pivoted.withColumn(
        "log_ratio", log(smoothed_pos / smoothed_neg / overall_ratio)
    )


def stem_counts(
    reviews: DataFrame, by: Sequence[str], stop_words: Sequence[str]
) -> DataFrame:
    """Return occurrences `n`, distinct tokens `n_forms` and the most frequent token per group and `stem`."""
    stemmed = token_counts(reviews, by, stop_words).withColumn("stem", stem("token"))
    return stemmed.groupBy(*by, "stem").agg(
        F.sum("n").alias("n"),
        count("*").alias("n_forms"),
        min_by("token", struct(-col("n"), "token")).alias("top_form"),
    )


def cleaning_step_counts(reviews: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Count the tokens remaining after each cleaning step and the fields left empty, for titles and texts."""
    fields = _fields(reviews, [])
    is_valid = is_valid_token("token", stop_words)
    token_stats = (
        raw_token_counts(fields, ["field_name"], "field")
        .groupBy("field_name", clean_text("piece").alias("token"))
        .agg(F.sum("n").alias("n"))
        .groupBy("field_name")
        .agg(
            F.sum("n").alias("n_raw"),
            sum_where(col("token") != "", "n").alias("n_cleaned"),
            sum_where(is_valid, "n").alias("n_kept"),
            count_if(is_valid).alias("n_distinct"),
        )
    )
    review_stats = fields.groupBy("field_name").agg(
        count("*").alias("n_reviews"),
        count_if(size(clean_tokens("field", stop_words)) == 0).alias("n_emptied"),
    )
    field_names = reviews.sparkSession.sql(
        "VALUES ('title'), ('text') AS fields(field_name)"
    )
    metric_cols = (
        "n_reviews",
        "n_raw",
        "n_cleaned",
        "n_kept",
        "n_distinct",
        "n_emptied",
    )
    totals = field_names.join(review_stats, "field_name", "left").join(
        token_stats, "field_name", "left"
    )
    return totals.select(
        "field_name", *(coalesce(c, lit(0)).alias(c) for c in metric_cols)
    )


def _fields(reviews: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    return reviews.unpivot(list(keep_cols), ["title", "text"], "field_name", "field")

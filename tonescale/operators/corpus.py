"""Build the labelled model corpus from raw reviews with `sentiment`, `title` and `text` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    trim,
    xxhash64,
)

from tonescale.functions.labels import (
    NEGATIVE_CODE,
    POSITIVE_CODE,
    binary_label,
    class_name,
)
from tonescale.functions.splits import SplitConfig, split_by_content, split_by_key
from tonescale.functions.stemming import build_model_text
from tonescale.functions.text import clean_tokens
from tonescale.operators.copies import deduplicate, add_duplicate_index

REVIEW_FIELDS = ("sentiment", "title", "text")

_PREVIEW_EXTRA_ROWS = 100


def drop_incomplete(reviews_df: DataFrame) -> DataFrame:
    """Drop reviews with a null sentiment, title or text."""
    # Unlike `dropna`, these predicates are pushed down to the scan.
    return reviews_df.filter(
        "sentiment IS NOT NULL AND title IS NOT NULL AND text IS NOT NULL"
    )


def filter_labeled_reviews(reviews_df: DataFrame) -> DataFrame:
    """Keep complete reviews that are positive or negative, and add their `class_name`."""
    sentiment = col("sentiment")
    labeled_df = drop_incomplete(reviews_df).filter(
        sentiment.isin(NEGATIVE_CODE, POSITIVE_CODE)
    )
    return labeled_df.withColumn("class_name", class_name(sentiment))


def class_counts(reviews_df: DataFrame) -> DataFrame:
    """Count complete reviews per class, with its training label and share. Unknown codes get a null class."""
    sentiment = col("sentiment")
    counts_df = (
        drop_incomplete(reviews_df)
        .groupBy(
            class_name(sentiment).alias("class_name"),
            binary_label(sentiment).alias("label"),
        )
        .agg(count("*").alias("n"))
    )
    return counts_df.withColumn("share", col("n") / counts_df.agg(F.sum("n")).scalar())


def preview_reviews(reviews_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` complete reviews with the lowest ids, each with the total count of complete rows."""
    review_id = col("review_id")
    ids_df = drop_incomplete(reviews_df).select("review_id")
    lowest_ids = []
    remaining_df = ids_df.filter(review_id.isNotNull())
    # Each task returns only its lowest ids. Another pass is needed only if too few of them are distinct.
    while len(lowest_ids) < n and (
        rows := remaining_df.orderBy(review_id).take(n + _PREVIEW_EXTRA_ROWS)
    ):
        lowest_ids += sorted({row.review_id for row in rows})
        remaining_df = ids_df.filter(review_id > lowest_ids[-1])
    n_complete = lit(ids_df.count()).cast("bigint")
    preview_df = reviews_df.filter(review_id.isin(lowest_ids[:n]))
    return (
        preview_df.select("review_id", *REVIEW_FIELDS)
        .distinct()
        .withColumn("n_complete", n_complete)
    )


def tokenize(reviews_df: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Add space-separated, unstemmed tokens for the title, the text and both (`combined`)."""
    token_cols = {
        f"{field}_tokens": array_join(clean_tokens(field, stop_words), " ")
        for field in ("title", "text")
    }
    return reviews_df.withColumns(token_cols).withColumn(
        "combined", trim(concat_ws(" ", *token_cols))
    )


def prepare_keyed_reviews(
    reviews_df: DataFrame,
    stop_words: Sequence[str],
    split_config: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Clean reviews, deduplicate on `review_id` (as `row_id`) and assign each to a split.

    Split assignments are stable as the corpus grows. Deduplication runs after cleaning, when the rows
    to shuffle are about half as large. Unrated reviews get a null label. Supports streaming input.
    """
    stemmed_df = reviews_df.select(
        col("review_id").alias("row_id"),
        build_model_text(stop_words).alias("text"),
        "sentiment",
    )
    row_id = col("row_id")
    return _select_prepared_columns(
        deduplicate(stemmed_df, ["row_id"]), row_id, split_by_key(row_id, split_config)
    )


def prepare_unkeyed_records(
    records_df: DataFrame,
    stop_words: Sequence[str],
    split_config: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Clean complete records that have no key and assign each to a split, keeping duplicates.

    The assignment hashes a record's text and duplicate index. Unlike `randomSplit`, this does not
    depend on file layout, partitioning or retries; unlike hashing the text alone, it preserves
    the split ratios when one text is heavily duplicated.
    """
    stemmed_df = records_df.select(
        build_model_text(stop_words).alias("text"), "sentiment"
    )
    row_id = xxhash64("text", "sentiment", "copy")
    return _select_prepared_columns(
        add_duplicate_index(stemmed_df),
        row_id,
        split_by_content("text", "copy", rule=split_config),
    )


def split_sizes(prepared_df: DataFrame) -> DataFrame:
    """Return the row count, share of the split, null-class count and total characters per split and label."""
    sizes_df = prepared_df.groupBy(
        "split", col("label").cast("double").alias("label")
    ).agg(
        count("*").alias("n"),
        count_if(col("labeled_sentiment").isNull()).alias("n_unnamed"),
        F.sum(length("text")).alias("n_chars"),
    )
    share = col("n") / F.sum("n").over(Window.partitionBy("split"))
    return sizes_df.select(
        "split", "label", "n", share.alias("share"), "n_unnamed", "n_chars"
    )


def _select_prepared_columns(
    stemmed_df: DataFrame, row_id: Column, split: Column
) -> DataFrame:
    sentiment = col("sentiment")
    return stemmed_df.select(
        row_id.alias("row_id"),
        "text",
        binary_label(sentiment).alias("label"),
        sentiment,
        class_name(sentiment).alias("labeled_sentiment"),
        split.alias("split"),
    )

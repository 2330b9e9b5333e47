"""Error analysis of a prediction log, broken down by product, text length and word.

Both the log and the reviews may contain heavily duplicated rows. All or nearly all of those
duplicates are removed before joining, to avoid hot join keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tonescale.execution import materialize, get_shuffle_partitions
from tonescale.functions.numeric import sum_where
from tonescale.functions.text import clean_words, full_review_text
from tonescale.operators.copies import deduplicate_within_batches
from tonescale.operators.curves import count_labels, roc_area, score_cuts
from tonescale.operators.ranking import top_k_per_group
from tonescale.operators.skew import is_frequent


def product_metrics(predictions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the row count, positive count, accuracy and exact ROC AUC per run and product."""
    products = reviews.filter(col("product_id").isNotNull()).select(
        "review_id", "product_id"
    )
    cut_points = score_cuts(predictions)
    counts = _count_by_product_and_score(
        predictions, products.dropDuplicates(["review_id"]), cut_points
    )
    is_large = _is_hot_key(products, "product_id")
    auc_df = roc_area(
        counts,
        ["product_id", "run_id"],
        cut_points,
        ["n_correct"],
        tallied=True,
        is_large=is_large,
    )
    n = col("all_pos") + col("all_neg")
    return auc_df.select(
        "run_id",
        "product_id",
        n.alias("n"),
        col("all_pos").alias("n_positive"),
        (col("n_correct") / n).alias("accuracy"),
        "auc_roc",
    )


def length_metrics(predictions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute accuracy and label counts per run and text length, floored to a power of two (`min_chars`)."""
    length = col("length")
    power_of_two = expr("shiftleft(1, length(bin(length)) - 1)")
    length_buckets = reviews.select(
        "review_id", F.length("text").alias("length")
    ).select(
        "review_id", when(length > 0, power_of_two).otherwise(0).alias("min_chars")
    )
    label = col("label")
    prediction = col("prediction")
    return (
        predictions.groupBy("run_id", "review_id", label, prediction)
        .count()
        .join(length_buckets.dropDuplicates(["review_id"]), "review_id")
        .groupBy("run_id", "min_chars")
        .agg(
            F.sum("count").alias("n"),
            sum_where(label == 1, "count").alias("n_positive"),
            sum_where(prediction == 1, "count").alias("n_predicted_positive"),
            (sum_where(label == prediction, "count") / F.sum("count")).alias(
                "accuracy"
            ),
        )
    )


def top_confident_errors(
    predictions: DataFrame, reviews: DataFrame, k: int = 10
) -> DataFrame:
    """Return the `k` errors with the largest score margin per run and true label, with their review text."""
    confidence = F.abs(col("raw_pos") - col("raw_neg")).alias("confidence")
    errors = (
        predictions.filter(col("label") != col("prediction"))
        .select("run_id", "label", "review_id", confidence)
        .distinct()
    )
    order_by = [desc("confidence"), "review_id"]
    # Materialize so Spark knows the top-k table is small and can filter the reviews without shuffling them.
    top_errors = materialize(
        top_k_per_group(errors, ["run_id", "label"], order_by, k, "mistake_rank"),
        "worst",
    )
    texts = reviews.join(top_errors, "review_id", "left_semi").select(
        "review_id", "title", "text"
    )
    return top_errors.join(texts.distinct(), "review_id", "left").select(
        "run_id", "label", "mistake_rank", "review_id", "confidence", "title", "text"
    )


def top_error_rate_words(
    predictions: DataFrame,
    reviews: DataFrame,
    stop_words: Sequence[str],
    k: int = 10,
    min_reviews: int = 10,
) -> DataFrame:
    """Return each run's top `k` words by error rate, among those in at least `min_reviews` reviews."""
    is_wrong = (col("label") != col("prediction")).alias("is_wrong")
    outcomes = predictions.groupBy("review_id").agg(
        collect_set(struct("run_id", is_wrong)).alias("verdicts")
    )
    texts = deduplicate_within_batches(
        reviews.select("review_id", full_review_text().alias("review")), ["review_id"]
    )
    # Materialize so Spark can broadcast the outcomes if they are small, in which case only scored texts are
    # shuffled. Otherwise the join's shuffle also co-locates the remaining duplicates for `distinct`.
    scored = texts.join(materialize(outcomes, "verdicts"), "review_id").distinct()
    # All of a review's outcomes are in one row, so only scored reviews are cleaned, and each only once.
    words = array_distinct(clean_words(col("review"), stop_words))
    counts = (
        scored.select("verdicts", explode(words).alias("word"))
        .select("word", inline("verdicts"))
        .groupBy("run_id", "word")
        .agg(count("*").alias("n_reviews"), count_if("is_wrong").alias("n_wrong"))
        .filter(col("n_reviews") >= min_reviews)
    )
    order_by = [(col("n_wrong") / col("n_reviews")).desc(), desc("n_reviews"), "word"]
    top_words = top_k_per_group(counts, ["run_id"], order_by, k, "word_rank")
    return top_words.select("run_id", "word_rank", "word", "n_reviews", "n_wrong")


def _count_by_product_and_score(
    predictions: DataFrame, products: DataFrame, cut_points: Sequence[float]
) -> DataFrame:
    """Partially aggregate `pos`, `neg` and `n_correct` by run, product and score; keys may repeat.

    Aggregating duplicates before the join and tied scores after it costs a shuffle each and barely
    shrinks most of a log. Only rows that could cause skew are therefore aggregated: those with a
    frequent review ID, and those whose score is one of the quantiles in `cut_points`. Any score
    common enough to fill more than one or two quantile buckets is among those quantiles.
    """
    keys = ("run_id", "product_id", "score")
    is_hot = coalesce(
        _is_hot_key(predictions, "review_id") | (col("score") + 0.0).isin(cut_points),
        lit(True),
    )
    weighted = (
        predictions.filter(is_hot)
        .groupBy("run_id", "review_id", "label", "score")
        .agg(
            count("*").alias("weight"),
            count_if(col("label") == col("prediction")).alias("n_correct"),
        )
    )
    # Without an explicit repartition, Spark would join these few rows to all products in a few large tasks.
    weighted = weighted.repartition(
        get_shuffle_partitions(predictions.sparkSession), "review_id"
    )
    n_correct = F.sum("n_correct").alias("n_correct")
    aggregated = count_labels(
        weighted.join(products, "review_id"), *keys, more=[n_correct]
    )
    unaggregated = (
        predictions.filter(~is_hot)
        .join(products, "review_id")
        .selectExpr(
            *keys,
            "if(label = 1, 1, 0) AS pos",
            "if(label = 0, 1, 0) AS neg",
            "if(label = prediction, 1, 0) AS n_correct",
        )
    )
    return aggregated.unionByName(unaggregated)


def _is_hot_key(df: DataFrame, key: str) -> Column:
    """Return a predicate matching every `key` value whose rows would fill over half a shuffle partition."""
    return is_frequent(df, key, 2 * get_shuffle_partitions(df.sparkSession))

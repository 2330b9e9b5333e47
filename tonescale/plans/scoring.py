"""Batch inference jobs that use a saved linear classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonescale.execution import new_shared_path, repartition_if_small
from tonescale.functions.splits import in_split
from tonescale.models.linear import LinearModel
from tonescale.models.svm import fit_svm
from tonescale.models.training import training_set
from tonescale.operators.corpus import prepare_keyed_reviews
from tonescale.operators.features import hash_text
from tonescale.sources.tables import read_stop_words, read_table, write_table


def score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every review that has a title and text with the saved classifier, including unrated reviews."""
    model = LinearModel.from_table(read_table(spark, data_dir, "linear_model"))
    reviews_df = repartition_if_small(read_table(spark, data_dir, "reviews"))
    predictions_df = model.predict_reviews(reviews_df, read_stop_words(spark, data_dir))
    # Deduplicate after scoring so that only numeric columns are shuffled, not the review text.
    scores_df = predictions_df.select(
        "review_id", col("raw_pos").alias("score"), "prediction"
    )
    return scores_df.dropDuplicates(["review_id"])


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three tokens with the largest absolute contribution to each prepared review's score."""
    model = LinearModel.from_table(read_table(spark, data_dir, "linear_model"))
    return model.explain(read_table(spark, data_dir, "prepared_reviews"))


def label_unrated_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the rated reviews in the key-based train split and predict all other reviews.

    Unrated reviews are returned with a null label; the rated held-out reviews can be used to evaluate
    the predictions. The model is reloaded from `model` before scoring, as in any downstream job.
    """
    output_dir = output_dir or new_shared_path(spark, "labelling")
    reviews_df = repartition_if_small(
        read_table(spark, data_dir, "reviews").dropna(subset=["title", "text"])
    )
    stop_words = read_stop_words(spark, data_dir)
    prepared_df = write_table(
        prepare_keyed_reviews(reviews_df, stop_words), f"{output_dir}/prepared"
    )
    is_train = in_split("train") & col("label").isNotNull()
    with training_set(prepared_df.filter(is_train)) as train:
        fit_svm(train).save(spark, f"{output_dir}/model")

    model = LinearModel.load(spark, f"{output_dir}/model")
    return model.predict(hash_text(prepared_df.filter(~is_train), model.width)).select(
        col("row_id").alias("review_id"),
        "label",
        col("raw_pos").alias("score"),
        "prediction",
    )

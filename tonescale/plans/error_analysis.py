"""Error analysis jobs for logged model runs: by product, review length, word and pair of runs."""

from pyspark.sql import DataFrame, SparkSession

from tonescale.operators import errors
from tonescale.operators.agreement import compare_runs
from tonescale.sources.tables import read_prediction_log, read_stop_words, read_table


def metrics_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per run and product to identify products where a model performs poorly."""
    predictions = read_prediction_log(spark, data_dir, "score", "prediction")
    return errors.product_metrics(predictions, read_table(spark, data_dir, "reviews"))


def accuracy_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy and prediction bias by review length bucket."""
    predictions = read_prediction_log(spark, data_dir, "prediction")
    return errors.length_metrics(predictions, read_table(spark, data_dir, "reviews"))


def worst_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's ten most confident false positives and false negatives for manual review."""
    predictions = read_prediction_log(
        spark, data_dir, "raw_neg", "raw_pos", "prediction"
    )
    return errors.top_confident_errors(
        predictions, read_table(spark, data_dir, "reviews")
    )


def mistake_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words with the highest review error rate per run, such as negation fragments."""
    predictions = read_prediction_log(spark, data_dir, "prediction")
    reviews = read_table(spark, data_dir, "reviews")
    return errors.top_error_rate_words(
        predictions, reviews, read_stop_words(spark, data_dir)
    )


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of runs within an experiment to measure how much their errors overlap."""
    predictions = read_prediction_log(spark, data_dir, "prediction")
    return compare_runs(predictions, read_table(spark, data_dir, "model_runs"))

"""Evaluation jobs for the model runs in the prediction log. Rows are not deduplicated unless noted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tonescale.execution import new_shared_path
from tonescale.operators import curves, metrics
from tonescale.operators.calibration import fit_calibration
from tonescale.operators.runs import areas_by_score_choice
from tonescale.operators.thinning import plot_points, downsample_curve_points
from tonescale.sources.tables import read_prediction_log, read_table, write_table

_RUN_KEY = ["run_id"]


def metrics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and write the exact AUC-PR, AUC-ROC, weighted F1 and accuracy of each run."""
    output_dir = output_dir or new_shared_path(spark, "metrics")
    predictions = read_prediction_log(spark, data_dir, "score", "prediction")
    confusion, points = metrics.confusion_counts_and_curve_points(predictions, _RUN_KEY)
    report = metrics.with_summary_metrics(confusion, points, _RUN_KEY).withColumn(
        "n", metrics.row_count()
    )
    return write_table(
        report.select(*_RUN_KEY, "n", *metrics.METRICS), f"{output_dir}/metrics"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's full ROC curve, with one point per distinct score."""
    points = curves.curve_points(
        read_prediction_log(spark, data_dir, "score"), _RUN_KEY
    )
    return curves.with_roc_rates(points).select(
        *_RUN_KEY, "threshold", "tp", "fp", "tpr", "fpr"
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the precision-recall curve used to compute each run's AUC-PR."""
    points = curves.curve_points(
        read_prediction_log(spark, data_dir, "score"), _RUN_KEY
    )
    return curves.precision_recall_points(points, _RUN_KEY)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's rows by true and predicted label, including cells with a zero count."""
    confusion = metrics.confusion_counts(
        read_prediction_log(spark, data_dir, "prediction"), _RUN_KEY
    )
    return metrics.confusion_matrix_cells(confusion, _RUN_KEY)


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for each run."""
    confusion = metrics.confusion_counts(
        read_prediction_log(spark, data_dir, "prediction"), _RUN_KEY
    )
    return metrics.class_metrics(confusion, _RUN_KEY)


def auc_by_score_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's AUC-ROC for each choice of raw score used to rank the rows."""
    predictions = read_prediction_log(spark, data_dir, "raw_neg", "raw_pos")
    return areas_by_score_choice(predictions, read_table(spark, data_dir, "model_runs"))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's accuracy-maximizing threshold, with its logged correct count for comparison."""
    predictions = read_prediction_log(spark, data_dir, "score", "prediction")
    confusion, points = metrics.confusion_counts_and_curve_points(predictions, _RUN_KEY)
    return (
        curves.select_best_threshold(points, _RUN_KEY)
        .join(confusion, _RUN_KEY)
        .select(
            *_RUN_KEY,
            "threshold",
            metrics.row_count().alias("n"),
            "n_correct",
            (col("tp") + col("tn")).alias("n_correct_logged"),
            (col("n_correct") / metrics.row_count()).alias("accuracy"),
        )
    )


def auc_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each run's AUC-ROC, to separate real differences from noise."""
    points = curves.curve_points(
        read_prediction_log(spark, data_dir, "score"), _RUN_KEY
    )
    return curves.roc_auc_confidence_interval(points, _RUN_KEY)


def binned_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's AUC-ROC and AUC-PR to within 0.5%, without sorting its scores."""
    points = downsample_curve_points(
        read_prediction_log(spark, data_dir, "score"), _RUN_KEY, area_error=0.005
    )
    auc_df = curves.compute_auc(
        points, _RUN_KEY, F.sum(col("pos") + col("neg")).alias("n")
    )
    return auc_df.filter(col("auc_roc").isNotNull()).select(
        *_RUN_KEY, "n", "auc_roc", "auc_pr"
    )


def roc_plot_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each run's ROC curve to 101 points for plotting, accurate to 0.001 on either axis."""
    return plot_points(read_prediction_log(spark, data_dir, "score"), _RUN_KEY)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic calibration curve per run to map its scores to comparable probabilities."""
    predictions = read_prediction_log(spark, data_dir, "raw_neg", "raw_pos")
    margin = (col("raw_pos") - col("raw_neg")).alias("margin")
    return fit_calibration(predictions.select(*_RUN_KEY, "label", margin), _RUN_KEY)

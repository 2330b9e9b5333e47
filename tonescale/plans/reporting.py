"""Evaluation reports for fitted models: per-row scores, ROC points, confusion matrix and metrics."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tonescale.execution import run_concurrently
from tonescale.models.training import Classifier
from tonescale.operators.curves import curve_points, with_roc_rates
from tonescale.operators.metrics import (
    confusion_counts,
    confusion_matrix_cells,
    with_summary_metrics,
)
from tonescale.sources.tables import write_table

REPORT_KEY = ("model", "split")


class Report(NamedTuple):
    """Output tables of a report, keyed by `model` and `split`. Field names match the directory names."""

    scores: DataFrame
    roc_points: DataFrame
    confusion_matrix: DataFrame
    metrics: DataFrame


def score_models(models: Mapping[str, Classifier], hashed_df: DataFrame) -> DataFrame:
    """Return each model's raw scores and prediction for every row of `hashed_df`."""
    columns = ("split", "row_id", "label", "raw_neg", "raw_pos", "prediction")
    scored_dfs = (
        model.predict(hashed_df).select(lit(name).alias("model"), *columns)
        for name, model in models.items()
    )
    return reduce(DataFrame.unionByName, scored_dfs)


def write_report(scores_df: DataFrame, output_dir: str) -> Report:
    """Write the output of `score_models` and its evaluation tables, ranking rows by `raw_pos`."""
    scores_df = write_table(scores_df, f"{output_dir}/scores")
    confusion_df = confusion_counts(scores_df, REPORT_KEY)

    def write_roc_points() -> DataFrame:
        points_df = curve_points(
            scores_df.withColumnRenamed("raw_pos", "score"), REPORT_KEY
        )
        return write_table(with_roc_rates(points_df), f"{output_dir}/roc_points")

    roc_df, matrix_df = run_concurrently(
        scores_df.sparkSession,
        write_roc_points,
        lambda: write_table(
            confusion_matrix_cells(confusion_df, REPORT_KEY),
            f"{output_dir}/confusion_matrix",
        ),
    )
    metrics_df = write_table(
        with_summary_metrics(confusion_df, roc_df, REPORT_KEY), f"{output_dir}/metrics"
    )
    return Report(scores_df, roc_df, matrix_df, metrics_df)

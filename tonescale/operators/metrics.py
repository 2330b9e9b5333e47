"""Binary classification metrics, grouped by the `by` columns. Labels are 0 or 1."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from tonescale.operators.curves import (
    compute_auc,
    curve_points_from_counts,
    count_by_score,
)

METRICS = ("auc_pr", "auc_roc", "f1", "accuracy")


def confusion_counts(
    scored: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute `tp`, `fp`, `tn`, `fn` and any `extra_aggs` per group, with 1 as the positive label."""
    return scored.groupBy(*by).agg(
        F.expr("count_if(label = 1 AND prediction = 1) AS tp"),
        F.expr("count_if(label = 0 AND prediction = 1) AS fp"),
        F.expr("count_if(label = 0 AND prediction = 0) AS tn"),
        F.expr("count_if(label = 1 AND prediction = 0) AS fn"),
        *extra_aggs,
    )


def confusion_counts_and_curve_points(
    scored: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Compute `confusion_counts` and `curve_points` in one scan. Every row must have a prediction."""
    true_positives = F.expr("count_if(label = 1 AND prediction = 1) AS hits")
    false_positives = F.expr("count_if(label = 0 AND prediction = 1) AS false_alarms")
    score_counts = count_by_score(scored, by, true_positives, false_positives)
    cells = {
        "tp": "hits",
        "fp": "false_alarms",
        "tn": "neg - false_alarms",
        "fn": "pos - hits",
    }
    confusion = score_counts.groupBy(*by).agg(
        *(F.expr(f"sum({expr}) AS {cell}") for cell, expr in cells.items())
    )
    return confusion, curve_points_from_counts(score_counts, by)


def row_count() -> Column:
    """Return the number of input rows summarized by a `confusion_counts` row."""
    return F.expr("tp + fp + tn + fn")


def accuracy() -> Column:
    """Return the accuracy of a `confusion_counts` row, or null if all its counts are zero."""
    return try_divide(F.expr("tp + tn"), row_count())


def weighted_f1() -> Column:
    """Return the support-weighted F1 score over both labels of a `confusion_counts` row."""
    positive_term = F.expr("(tp + fn) * (2 * tp / greatest(2 * tp + fp + fn, 1))")
    negative_term = F.expr("(tn + fp) * (2 * tn / greatest(2 * tn + fp + fn, 1))")
    return try_divide(positive_term + negative_term, row_count())


def with_summary_metrics(
    confusion: DataFrame, points: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add the four `METRICS` to `confusion_counts` output, using the `curve_points` of the same rows."""
    with_auc = confusion.join(compute_auc(points, by), list(by))
    return with_auc.withColumns({"f1": weighted_f1(), "accuracy": accuracy()})


def confusion_matrix_cells(confusion: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot `confusion_counts` into a square matrix over each group's classes, including zero cells."""
    cells = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (label, prediction, n)"
    has_both_classes = "fp + fn > 0 OR least(tp, tn) > 0"
    matrix = confusion.selectExpr("*", cells).filter(f"n > 0 OR {has_both_classes}")
    return matrix.select(*by, "label", "prediction", "n")


def class_metrics(confusion: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 for each true or predicted class in a group; 0 where undefined."""
    class_counts = F.expr(
        "stack(2, 0, tn + fp, tn + fn, tn, 1, tp + fn, tp + fp, tp) "
        "AS (label, n_true, n_predicted, hits)"
    )
    metric_cols = {
        "precision_rate": F.expr("hits / greatest(n_predicted, 1)"),
        "recall_rate": F.expr("hits / greatest(n_true, 1)"),
        "f1": F.expr("2 * hits / (n_true + n_predicted)"),
    }
    observed_classes = confusion.select(*by, class_counts).filter(
        "n_true + n_predicted > 0"
    )
    return observed_classes.withColumns(metric_cols).drop("hits")

"""Downsampled curves with bounded size and error, built from bins and sketches instead of a full sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, percentile_approx, when

from tonescale.execution import materialize
from tonescale.functions.numeric import array_literal
from tonescale.operators.curves import (
    with_cumulative_counts,
    count_labels,
    compute_auc,
    curve_points,
)
from tonescale.operators.grid import fit_grids, with_grid_cell

_POSITIVE_QUANTILES = 1_000
_SKETCH_ACCURACY = 5_000


def downsample_curve_points(
    scored: DataFrame, by: Sequence[str], area_error: float
) -> DataFrame:
    """Compute `curve_points` with nearly equal scores binned into a single point.

    Binning loses the ordering within a bin, but the label counts bound the resulting error. A group
    uses its downsampled curve if both ROC AUC and PR AUC are guaranteed to be within a relative error
    of `area_error`. All other groups fall back to the exact curve.
    """
    score_bounds = [F.min("score").alias("threshold"), F.max("score").alias("highest")]
    binned = with_grid_cell(scored, fit_grids(scored, by, "score"), by, "score")
    cell_counts = count_labels(binned, *by, "cell", more=score_bounds)
    downsampled = materialize(
        with_cumulative_counts(cell_counts, by, "threshold").drop("cell"),
        "thinned-curves",
    )
    points = downsampled.drop("highest")
    fallback_groups = _auc_error_bounds(downsampled, by).filter(
        f"roc_error > {area_error} * (auc_roc - roc_error) OR pr_error > {area_error} * (auc_pr - pr_error)"
    )
    if fallback_groups.isEmpty():
        return points
    fallback_groups = materialize(fallback_groups, "coarse-curves")
    exact_points = curve_points(scored.join(fallback_groups, list(by), "left_semi"), by)
    return points.join(fallback_groups, list(by), "left_anti").unionByName(exact_points)


def plot_points(scored: DataFrame, by: Sequence[str], steps: int = 100) -> DataFrame:
    """Return the maximum `tpr` at `steps + 1` evenly spaced `fpr` limits, for groups with both labels.

    A single pass builds a quantile sketch of each label's scores. The negative quantiles are the
    lower bounds on the threshold, and the fraction of positive quantiles above each bound is its
    true positive rate. Both rates are accurate to within 0.001.
    """

    def approx_quantiles(label: int, probabilities: list[float]) -> Column:
        scores = when(col("label") == label, col("score"))
        return percentile_approx(
            scores, array_literal(probabilities, "double"), _SKETCH_ACCURACY
        )

    quantiles = scored.groupBy(*by).agg(
        approx_quantiles(
            0, [(steps - point) / steps for point in range(steps + 1)]
        ).alias("limits"),
        approx_quantiles(
            1, [(i + 0.5) / _POSITIVE_QUANTILES for i in range(_POSITIVE_QUANTILES)]
        ).alias("scores"),
    )
    return (
        quantiles.selectExpr(*by, "scores", "posexplode(limits) AS (point_no, limit)")
        .withColumn("score", explode("scores"))
        .groupBy(*by, "point_no")
        .agg(expr(f"avg(int(score > limit OR point_no = {steps:d})) AS tpr"))
        .selectExpr(*by, "point_no", f"point_no / {steps:d} AS fpr", "tpr")
    )


def _auc_error_bounds(downsampled: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's ROC AUC and PR AUC, with an upper bound on the error of each."""
    spans = {
        "tpr_span": expr("if(highest > threshold, try_divide(pos, all_pos), 0)"),
        "fpr_span": expr("try_divide(neg, all_neg)"),
        # Within a bin, precision is highest if the positives rank first and lowest if they rank last.
        "precision_span": expr(
            "try_divide(tp, tp + fp - neg) - coalesce(try_divide(tp - pos, tp - pos + fp), 1)"
        ),
    }
    return compute_auc(
        downsampled.withColumns(spans),
        by,
        expr("sum(tpr_span * fpr_span / 2) AS roc_error"),
        expr("sum(tpr_span * precision_span) AS pr_error"),
    )

"""Platt scaling: fit a logistic curve per group that maps a model's margin to a probability.

Margins are binned on a fine grid, keeping the count and mean per label and cell. Each group's
histogram has a bounded size regardless of its row count, so a single task can fit the curve. This
typically takes two scans of the data instead of one per Newton step.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tonescale.execution import materialize
from tonescale.operators.grid import fit_grids, with_grid_cell

_FIT_SCHEMA = (
    "n bigint, slope double, p_at_zero double, log_loss double, "
    "centre double, scale double, blur double"
)
_MAX_LOGIT_ERROR = 1e-5
_MAX_REFINEMENT_PASSES = 10
_MAX_NEWTON_STEPS = 200


def fit_calibration(margins_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit `p = 1 / (1 + exp(-(slope * margin + b)))` to rows with a `label` and a `margin`.

    Returns `n`, `slope`, `p_at_zero` and `log_loss` for each group that has both labels and two
    distinct margins. Targets are smoothed as in Platt (1999), so separable groups have a finite fit.

    The initial grid is scaled to all margins, but only those near the decision boundary determine
    the curve. If too much of their variance falls within cells (the fit's `blur`), the grid is
    refined around them and the pass is repeated.
    """
    grids_df = fit_grids(margins_df, by, "margin")
    for _ in range(_MAX_REFINEMENT_PASSES):
        fits_df = _fit_histograms(
            with_grid_cell(margins_df, grids_df, by, "margin"), by
        )
        grids_df = materialize(fits_df, "calibration")
        if grids_df.where(col("blur") > _MAX_LOGIT_ERROR).isEmpty():
            return grids_df.drop("centre", "scale", "blur")
    raise ArithmeticError(
        f"The margins could not be resolved in {_MAX_REFINEMENT_PASSES} passes."
    )


def _fit_histograms(binned_df: DataFrame, by: Sequence[str]) -> DataFrame:
    def fit_group(key: tuple, histogram: pd.DataFrame) -> pd.DataFrame:
        can_fit = (
            histogram.label.nunique() == 2
            and histogram.lowest.min() < histogram.highest.max()
        )
        return pd.DataFrame(
            [(*key, *_fit_group_histogram(histogram))] if can_fit else []
        )

    histograms_df = binned_df.groupBy(*by, "label", "cell").agg(
        count("*").alias("n"),
        avg("margin").alias("margin"),
        F.min("margin").alias("lowest"),
        F.max("margin").alias("highest"),
    )
    schema = f"{binned_df.select(*by).schema.toDDL()}, {_FIT_SCHEMA}"
    return histograms_df.groupBy(*by).applyInPandas(fit_group, schema)


def _fit_group_histogram(histogram: pd.DataFrame) -> tuple:
    """Fit one group's histogram and return a tuple matching `_FIT_SCHEMA`."""
    n = histogram.n.to_numpy()
    is_positive = histogram.label.to_numpy() == 1
    n_pos = n[is_positive].sum()
    n_neg = n[~is_positive].sum()
    target = np.where(is_positive, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    weights = n / n.sum()

    # Normalize margins to [-1, 1] so that squaring them cannot overflow.
    origin = histogram.margin.median()
    margin_range = histogram.highest.max() - histogram.lowest.min()
    x = (
        histogram.margin.clip(histogram.lowest, histogram.highest).to_numpy() - origin
    ) / margin_range
    slope, intercept = _fit_logistic(x, target, weights)
    logit = slope * x + intercept
    p_at_zero = _sigmoid(intercept - slope * origin / margin_range)

    curvature = weights * _sigmoid(logit) * _sigmoid(-logit)
    centre = np.average(x, weights=curvature)
    half_width = (histogram.highest - histogram.lowest).to_numpy() / margin_range / 2
    within_cell_variance = np.average(half_width**2, weights=curvature)
    variance = within_cell_variance + np.average((x - centre) ** 2, weights=curvature)
    next_grid = origin + centre * margin_range, np.sqrt(variance) * margin_range
    fit = n.sum(), slope / margin_range, p_at_zero, _log_loss(logit, target, weights)
    return *fit, *next_grid, within_cell_variance / variance


def _fit_logistic(
    x: np.ndarray, target: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Find the slope and intercept that minimize log loss, using Newton's method with backtracking."""
    slope = 0.0
    intercept = 0.0
    logit = np.zeros(len(x))
    for _ in range(_MAX_NEWTON_STEPS):
        residual = weights * (target - _sigmoid(logit))
        curvature = weights * _sigmoid(logit) * _sigmoid(-logit)
        # Centring x on its curvature-weighted mean decouples the slope and intercept updates.
        x_mean = np.average(x, weights=curvature)
        slope_hessian = (curvature * (x - x_mean) ** 2).sum()
        slope_step = (
            (residual * (x - x_mean)).sum() / slope_hessian if slope_hessian else 0.0
        )
        intercept_step = residual.sum() / curvature.sum()

        logit_step = slope_step * (x - x_mean) + intercept_step
        step_size = 1.0
        loss = _log_loss(logit, target, weights)
        while _log_loss(logit + step_size * logit_step, target, weights) > loss * (
            1 + 1e-12
        ):
            step_size /= 2
        slope = slope + step_size * slope_step
        intercept = intercept + step_size * (intercept_step - slope_step * x_mean)
        logit = logit + step_size * logit_step
        if (residual * logit_step).sum() < 1e-18 * loss:
            return slope, intercept
    raise ArithmeticError(
        f"The calibration did not converge in {_MAX_NEWTON_STEPS} Newton steps."
    )


def _log_loss(logit: np.ndarray, target: np.ndarray, weights: np.ndarray) -> float:
    return (
        weights
        * (target * np.logaddexp(0, -logit) + (1 - target) * np.logaddexp(0, logit))
    ).sum()


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logit))

"""Random hyperparameter search for the support vector machine."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, posexplode

from tonescale.execution import materialize, create_local_df
from tonescale.functions.splits import SEED
from tonescale.models.linear import LinearModel
from tonescale.models.svm import SvmParams, fit_svms, with_vectors
from tonescale.models.training import TrainingSet
from tonescale.operators.curves import roc_area

TRIALS = 50

_TRIAL_SCHEMA = (
    "trial int, reg_param double, max_iter int, tol double, fit_intercept boolean, "
    "standardization boolean, auc_roc double, is_best boolean"
)


@dataclass(frozen=True)
class Trial:
    """A fitted candidate. `auc_roc` is None if either class is missing from the validation set."""

    number: int
    settings: SvmParams
    model: LinearModel
    auc_roc: Fraction | None


def sample_hyperparameters(trials: int = TRIALS, seed: int = SEED) -> list[SvmParams]:
    """Sample log-uniform `reg_param` and `tol`, `max_iter` from 10 to 200, and both boolean flags uniformly."""
    # NumPy guarantees a stable RandomState stream across versions, so a seed always reproduces the same search.
    rng = np.random.RandomState(seed)
    return [
        SvmParams(
            reg_param=10 ** (4 * rng.random_sample() - 4),
            max_iter=10 * (rng.randint(20) + 1),
            tol=10 ** (4 * rng.random_sample() - 6),
            fit_intercept=rng.randint(2) == 0,
            standardization=rng.randint(2) == 0,
        )
        for _ in range(trials)
    ]


def run_trials(
    train: TrainingSet, valid: DataFrame, candidates: Sequence[SvmParams]
) -> list[Trial]:
    """Fit every candidate on `train`, then evaluate all models on the hashed `valid` rows in one pass.

    Unpersists `train.rows` once the training vectors are checkpointed, to free memory for fitting.
    """
    with with_vectors(train, len(candidates)) as vectorized_train:
        train.rows.unpersist()
        models = fit_svms(vectorized_train, candidates)
    aucs = _compute_validation_aucs(models, valid)
    return [
        Trial(trial_number, settings, models[trial_number], aucs.get(trial_number))
        for trial_number, settings in enumerate(candidates)
    ]


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest ROC AUC, breaking ties by lowest trial number."""
    return max(trials, key=lambda trial: (trial.auc_roc or 0, -trial.number))


def build_trial_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return one row per trial, with its hyperparameters, ROC AUC and an `is_best` flag."""
    best_trial = select_best_trial(trials)
    rows = [
        (
            trial.number,
            *astuple(trial.settings),
            None if trial.auc_roc is None else float(trial.auc_roc),
            trial is best_trial,
        )
        for trial in trials
    ]
    return create_local_df(spark, rows, _TRIAL_SCHEMA)


def _compute_validation_aucs(
    models: Sequence[LinearModel], valid: DataFrame
) -> dict[int, Fraction]:
    margin_cols = [f"margin_{trial_number}" for trial_number in range(len(models))]
    for margin_col, model in zip(margin_cols, models):
        valid = model.with_margin(valid, margin_col)
    margins = materialize(valid.select("label", *margin_cols), "trial-margins")
    scored = margins.select(
        "label", posexplode(array(*margin_cols)).alias("trial", "score")
    )
    return {
        row.trial: Fraction(int(row.auc_numerator), int(row.auc_denominator))
        for row in roc_area(scored, ["trial"]).collect()
        if row.auc_denominator
    }

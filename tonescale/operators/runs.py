"""Rank logged model runs by ROC AUC."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    lit,
    max_by,
    posexplode_outer,
    struct,
    try_divide,
    when,
)

from tonescale.functions.numeric import fraction_sort_key
from tonescale.operators.curves import roc_area

SETTING_COLUMNS = ("reg_param", "max_iter", "tol", "fit_intercept", "standardization")

# Models whose raw scores are counts or votes, which are combined as a proportion rather than a difference.
_VOTING_MODELS = ("decision_tree", "random_forest")


def select_best_trials(
    predictions: DataFrame, runs: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return each group's tuning trial with the highest ROC AUC, and its number of eligible trials.

    AUCs are compared as exact fractions; ties are broken by lowest `trial`, then lowest `run_id`.
    A trial is eligible only if its logged rows contain both labels.
    """
    trials = runs.filter(col("trial").isNotNull())
    auc_df = roc_area(predictions.join(trials, "run_id", "left_semi"), ["run_id"])
    eligible = auc_df.filter(col("auc_roc").isNotNull()).join(trials, "run_id")
    exact_auc = fraction_sort_key("auc_numerator", "auc_denominator")
    sort_key = struct(exact_auc, bitwise_not("trial"), bitwise_not("run_id"))
    best_trial = max_by(
        struct("run_id", "trial", *SETTING_COLUMNS, "auc_roc"), sort_key
    )
    best_per_group = eligible.groupBy(*by).agg(
        best_trial.alias("winner"), count("*").alias("n_trials")
    )
    return best_per_group.filter("n_trials > 0").select(*by, "winner.*", "n_trials")


def areas_by_score_choice(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each run's ROC AUC when scored by `raw_pos`, by `-raw_neg`, and by both combined."""
    raw_neg = col("raw_neg")
    raw_pos = col("raw_pos")
    vote_share = coalesce(try_divide(raw_pos, raw_pos + raw_neg), lit(0.5))
    combined_score = when(col("model").isin(*_VOTING_MODELS), vote_share).otherwise(
        raw_pos - raw_neg
    )
    score_exprs = {
        "auc_raw_pos": raw_pos,
        "auc_raw_neg": -raw_neg,
        "auc_both": combined_score,
    }
    stacked = (
        predictions.join(runs.select("run_id", "model"), "run_id")
        .withColumn("scores", array(*score_exprs.values()))
        .select("run_id", "label", posexplode_outer("scores").alias("choice", "score"))
    )
    auc_df = roc_area(stacked, ["run_id", "choice"]).filter(col("auc_roc").isNotNull())
    auc_cols = (
        F.max(when(col("choice") == index, col("auc_roc"))).alias(name)
        for index, name in enumerate(score_exprs)
    )
    return (
        auc_df.groupBy("run_id")
        .agg(*auc_cols)
        .join(runs, "run_id")
        .select("run_id", "model", *score_exprs)
    )

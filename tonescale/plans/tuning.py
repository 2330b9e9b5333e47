"""Jobs that tune SVM hyperparameters and evaluate the best model on the held-out test split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tonescale.execution import new_shared_path, create_local_df
from tonescale.models import search
from tonescale.models.linear import LinearModel
from tonescale.models.svm import SvmParams, fit_svm
from tonescale.models.training import TrainingSet, hash_splits, training_set
from tonescale.operators.runs import SETTING_COLUMNS, select_best_trials
from tonescale.plans.reporting import Report, score_models, write_report
from tonescale.sources.tables import read_prediction_log, read_table, write_table

_HOLDOUT_SCHEMA = "row_id bigint, split string, label int, run_id bigint, score double, prediction int"


def tune_svm(
    train: TrainingSet, validation_df: DataFrame, n_trials: int, output_dir: str
) -> tuple[LinearModel, DataFrame]:
    """Run a random search, write `trials` and `best_settings`, and return the best model and all trials."""
    trials = search.run_trials(
        train, validation_df, search.sample_hyperparameters(n_trials)
    )
    trials_df = write_table(
        search.build_trial_table(validation_df.sparkSession, trials),
        f"{output_dir}/trials",
    )
    write_table(
        trials_df.filter("is_best").drop("is_best"), f"{output_dir}/best_settings"
    )
    return search.select_best_trial(trials).model, trials_df


def write_holdout_report(
    model: LinearModel, prepared_df: DataFrame, output_dir: str
) -> Report:
    """Save the tuned `model` and write its report for the validation and test splits."""
    model.save(prepared_df.sparkSession, f"{output_dir}/model")
    holdout_df = hash_splits(prepared_df, "valid", "test", width=model.width)
    return write_report(score_models({"tuned_svm": model}, holdout_df), output_dir)


def svm_random_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a 50-trial random search over SVM hyperparameters and select the best by validation ROC AUC."""
    output_dir = output_dir or new_shared_path(spark, "search")
    prepared_df = read_table(spark, data_dir, "prepared_reviews")
    with training_set(prepared_df) as train:
        _, trials_df = tune_svm(
            train, hash_splits(prepared_df, "valid"), search.TRIALS, output_dir
        )
    return trials_df


def best_trial(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select each experiment's best trial from the logged scores and write its hyperparameters."""
    output_dir = output_dir or new_shared_path(spark, "best-trial")
    log_df = read_prediction_log(spark, data_dir, "score")
    runs_df = read_table(spark, data_dir, "model_runs")
    return write_table(
        select_best_trials(log_df, runs_df, ["experiment_id"]),
        f"{output_dir}/best_settings",
    )


def tuned_svm_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the best trial across all logged searches, then score and evaluate both held-out splits.

    Trials with missing hyperparameters cannot be refitted and are excluded.
    """
    output_dir = output_dir or new_shared_path(spark, "holdout")
    runs_df = read_table(spark, data_dir, "model_runs").dropna(subset=SETTING_COLUMNS)
    best_df = select_best_trials(
        read_prediction_log(spark, data_dir, "score"), runs_df, by=[]
    ).drop("n_trials")
    best_run = write_table(best_df, f"{output_dir}/best_settings").first()
    if best_run is None:
        return create_local_df(spark, [], _HOLDOUT_SCHEMA)
    prepared_df = read_table(spark, data_dir, "prepared_reviews")
    with training_set(prepared_df) as train:
        model = fit_svm(
            train, SvmParams(**{name: best_run[name] for name in SETTING_COLUMNS})
        )
    return write_holdout_report(model, prepared_df, output_dir).scores.select(
        "row_id",
        "split",
        "label",
        lit(best_run.run_id).cast("bigint").alias("run_id"),
        col("raw_pos").alias("score"),
        "prediction",
    )

"""Jobs that train the baseline classifiers on the prepared reviews and export their parameters.

Features and models are fitted on the train split only.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tonescale.execution import map_concurrently, new_shared_path, create_local_df
from tonescale.models.naive_bayes import NaiveBayesModel
from tonescale.models.svm import fit_svm
from tonescale.models.training import Classifier, TrainingSet, hash_splits, training_set
from tonescale.models.trees import fit_forest, fit_tree
from tonescale.operators.features import TermStatistics
from tonescale.plans.features import bucket_dictionary
from tonescale.plans.reporting import Report, score_models, write_report
from tonescale.sources.tables import read_table

BASELINES: dict[str, Callable[[TrainingSet], Classifier]] = {
    "svm": fit_svm,
    "decision_tree": fit_tree,
    "random_forest": fit_forest,
    "naive_bayes": lambda train: NaiveBayesModel(train.statistics),
}


def validate_baselines(
    train: TrainingSet,
    validation_df: DataFrame,
    model_names: Sequence[str],
    output_dir: str,
) -> Report:
    """Fit the named baselines concurrently and write their report for the hashed `validation_df`."""
    models = map_concurrently(
        validation_df.sparkSession, lambda name: BASELINES[name](train), model_names
    )
    return write_report(
        score_models(dict(zip(model_names, models)), validation_df), output_dir
    )


def svm_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the baseline SVM, write its report and return validation margins."""
    scores_df = _validation_scores(spark, data_dir, output_dir, "svm")
    return scores_df.select(
        "row_id", "label", col("raw_pos").alias("score"), "prediction"
    )


def tree_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a depth-10 decision tree, write its report and return leaf class counts per validation row."""
    return _validation_scores(spark, data_dir, output_dir, "decision_tree")


def forest_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a random forest of 50 depth-5 trees, write its report and return validation votes."""
    return _validation_scores(spark, data_dir, output_dir, "random_forest")


def naive_bayes_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train naive Bayes, write its report and return validation log-likelihoods."""
    return _validation_scores(spark, data_dir, output_dir, "naive_bayes")


def compare_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train all four baselines on the same features and compare them on the validation split."""
    output_dir = output_dir or new_shared_path(spark, "comparison")
    prepared_df = read_table(spark, data_dir, "prepared_reviews")
    with training_set(prepared_df) as train:
        validation_df = hash_splits(prepared_df, "valid")
        report = validate_baselines(train, validation_df, list(BASELINES), output_dir)
    train_counts = [(name, train.statistics.n_rows) for name in BASELINES]
    models_df = create_local_df(spark, train_counts, "model string, n_train bigint")
    metrics_df = models_df.join(report.metrics, "model", "left").fillna(
        0, ["tp", "fp", "tn", "fn"]
    )
    return metrics_df.select(
        "model",
        "n_train",
        (col("tp") + col("fn")).alias("n_positive"),
        (col("tn") + col("fp")).alias("n_negative"),
        "tp",
        "fp",
        when(col("auc_roc").isNotNull(), col("auc_pr")).alias("auc_pr"),
        "auc_roc",
        "f1",
        "accuracy",
    )


def svm_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the baseline SVM's per-bucket IDF and weight, along with its intercept."""
    with training_set(read_table(spark, data_dir, "prepared_reviews")) as train:
        return fit_svm(train).to_table(spark)


def naive_bayes_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the naive Bayes log prior and per-bucket log probabilities for each label."""
    train_df = hash_splits(read_table(spark, data_dir, "prepared_reviews"), "train")
    return NaiveBayesModel(TermStatistics.of(train_df)).to_table(spark)


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the decision tree as a table of nodes so that its split rules and counts can be audited."""
    with training_set(read_table(spark, data_dir, "prepared_reviews")) as train:
        return fit_tree(train).to_table(spark).drop("tree")


def forest_word_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hash buckets by random forest feature importance, labeling each with its most frequent stem.

    Importances sum to 1. `stem_share` is that stem's share of the bucket's occurrences.
    """
    with training_set(read_table(spark, data_dir, "prepared_reviews")) as train:
        importances_df = fit_forest(train).importances(spark)
    return importances_df.join(bucket_dictionary(spark, data_dir), "bucket").select(
        "importance_rank",
        "bucket",
        col("top_token").alias("stem"),
        col("top_share").alias("stem_share"),
        "importance",
        "n_splits",
    )


def _validation_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None, model_name: str
) -> DataFrame:
    output_dir = output_dir or new_shared_path(spark, model_name)
    prepared_df = read_table(spark, data_dir, "prepared_reviews")
    with training_set(prepared_df) as train:
        report = validate_baselines(
            train, hash_splits(prepared_df, "valid"), [model_name], output_dir
        )
    return report.scores.drop("model", "split")

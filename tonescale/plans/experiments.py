"""Experiments on the pipeline's design choices: split, feature width, training size and preprocessing."""

import itertools
import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    pmod,
    posexplode,
    struct,
    when,
)

from tonescale.execution import (
    cached,
    map_concurrently,
    materialize,
    get_shuffle_partitions,
    create_local_df,
    repartition_if_small,
)
from tonescale.functions.labels import binary_label
from tonescale.functions.splits import in_split, split_by_key
from tonescale.functions.stemming import stemmed_text
from tonescale.functions.text import clean_tokens
from tonescale.models.naive_bayes import (
    NaiveBayesModel,
    predict_by_key,
    compute_statistics_by_key,
)
from tonescale.models.svm import fit_svm
from tonescale.models.training import TrainingSet, hash_splits
from tonescale.operators import metrics
from tonescale.operators.corpus import REVIEW_FIELDS, drop_incomplete
from tonescale.operators.curves import curve_points
from tonescale.operators.features import (
    NUM_FEATURES,
    hash_text,
    hash_tokens,
    with_feature_tokens,
)
from tonescale.plans.reporting import score_models
from tonescale.sources.tables import read_stop_words, read_table


class PreprocessingVariant(NamedTuple):
    """A combination of text preprocessing options."""

    removes_stop_words: bool
    stems: bool
    uses_titles: bool


NUM_FOLDS = 5
FEATURE_WIDTHS = (1_000, 10_000, 50_000, 250_000)
TRAINING_PERCENTS = (10, 25, 50, 100)
PREPROCESSING_VARIANTS = tuple(
    map(PreprocessingVariant._make, itertools.product((True, False), repeat=3))
)


def naive_bayes_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation to measure how sensitive accuracy is to the choice of split.

    All folds are evaluated in two passes. The first aggregates counts per fold, and each fold's
    model is built by summing the other folds' counts. The second scores each row with the model
    that held it out. The test split is excluded.
    """
    hashed = hash_splits(
        read_table(spark, data_dir, "prepared_reviews"), "train", "valid"
    )
    hashed = hashed.withColumn("fold", pmod("row_id", NUM_FOLDS).cast("int"))
    fold_stats = compute_statistics_by_key(
        hashed, "fold", dict.fromkeys(range(NUM_FOLDS), NUM_FEATURES)
    )
    models = {
        fold: NaiveBayesModel(
            reduce(operator.add, (fold_stats[i] for i in fold_stats if i != fold))
        )
        for fold in fold_stats
    }
    train_sizes = [(fold, model.statistics.n_rows) for fold, model in models.items()]
    results = _count_correct(
        predict_by_key(hashed, "fold", models), "fold", "n_held_out"
    )
    return create_local_df(spark, train_sizes, "fold int, n_train bigint").join(
        results, "fold"
    )


def feature_width_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare naive Bayes validation accuracy across feature widths, in one pass per split."""
    prepared = read_table(spark, data_dir, "prepared_reviews")
    train, valid = (
        _hash_to_widths(prepared.filter(in_split(split)))
        for split in ("train", "valid")
    )
    statistics = compute_statistics_by_key(
        train, "width", {width: width for width in FEATURE_WIDTHS}
    )
    models = {width: NaiveBayesModel(statistics[width]) for width in FEATURE_WIDTHS}
    bucket_counts = [(width, statistics[width].n_buckets) for width in FEATURE_WIDTHS]
    results = _count_correct(predict_by_key(valid, "width", models), "width", "n_valid")
    widths_df = create_local_df(spark, bucket_counts, "width int, n_buckets bigint")
    return widths_df.join(results, "width", "left").fillna(0)


def svm_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SVM learning curve on nested subsets of the train split, from 10% to 100%.

    IDF is fitted separately on each subset. Metrics are null if the subset or the validation split
    is missing either class.
    """
    prepared = read_table(spark, data_dir, "prepared_reviews")
    with cached(hash_splits(prepared, "train")) as hashed:
        subsets = (
            hashed.filter(pmod("row_id", 100) < pct) for pct in TRAINING_PERCENTS
        )
        train_sets = map_concurrently(spark, TrainingSet.of, subsets)
        models = map_concurrently(spark, fit_svm, train_sets)
    models_by_pct = {str(pct): model for pct, model in zip(TRAINING_PERCENTS, models)}
    scored = score_models(models_by_pct, hash_splits(prepared, "valid")).select(
        col("model").cast("int").alias("pct"),
        "label",
        col("raw_pos").alias("score"),
        "prediction",
    )
    subset_stats = [
        (pct, train_set.statistics.n_rows, bool(train_set.statistics.rows.all()))
        for pct, train_set in zip(TRAINING_PERCENTS, train_sets)
    ]
    subset_stats_df = create_local_df(
        spark, subset_stats, "pct int, n_train bigint, has_both_labels boolean"
    )
    is_defined = col("has_both_labels") & col("auc_roc").isNotNull()
    return subset_stats_df.join(
        _compute_validation_metrics(scored, "pct"), "pct", "left"
    ).select(
        "pct",
        "n_train",
        coalesce("n_valid", lit(0)).alias("n_valid"),
        *(
            when(is_defined, col(metric)).alias(metric)
            for metric in ("accuracy", "auc_roc")
        ),
    )


def cleaning_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ablation study over stop-word removal, stemming and the use of titles.

    All eight variants use the same deduplicated reviews and key-based split. The classifier is naive
    Bayes, with rows ranked by log-odds. Its fit is closed-form, so differences come from
    preprocessing rather than a solver. `accuracy_change` is relative to the baseline variant, which
    has every option enabled.
    """
    reviews = drop_incomplete(read_table(spark, data_dir, "reviews"))
    stop_words = read_stop_words(spark, data_dir)
    train, valid = (
        hash_text(
            _build_text_variants(
                reviews.filter(split_by_key(col("review_id")) == split), stop_words
            )
        )
        for split in ("train", "valid")
    )
    statistics = compute_statistics_by_key(
        train,
        "variant",
        dict.fromkeys(range(len(PREPROCESSING_VARIANTS)), NUM_FEATURES),
    )
    models = {variant: NaiveBayesModel(stats) for variant, stats in statistics.items()}
    metrics_df = materialize(
        _compute_validation_metrics(
            predict_by_key(valid, "variant", models), "variant"
        ),
        "ablation",
    )

    variant_rows = [
        (i, *PREPROCESSING_VARIANTS[i], stats.n_rows, stats.n_buckets)
        for i, stats in statistics.items()
    ]
    flags_schema = ", ".join(f"{flag} boolean" for flag in PreprocessingVariant._fields)
    variants_df = create_local_df(
        spark,
        variant_rows,
        f"variant int, {flags_schema}, n_train bigint, n_buckets bigint",
    )
    baseline_accuracy = (
        metrics_df.filter(col("variant") == 0).agg(F.max("accuracy")).scalar()
    )
    results = variants_df.join(metrics_df, "variant", "left").drop("variant")
    return results.withColumn("accuracy_change", col("accuracy") - baseline_accuracy)


def _count_correct(scored: DataFrame, group_col: str, total_col: str) -> DataFrame:
    is_correct = col("label") == col("prediction")
    return scored.groupBy(group_col).agg(
        count("*").alias(total_col), count_if(is_correct).alias("n_correct")
    )


def _compute_validation_metrics(scored: DataFrame, group_col: str) -> DataFrame:
    scored = materialize(scored, "scores")
    confusion = metrics.confusion_counts(scored, [group_col])
    points = curve_points(scored, [group_col])
    summary = metrics.with_summary_metrics(confusion, points, [group_col])
    return summary.select(
        group_col, metrics.row_count().alias("n_valid"), *metrics.METRICS
    )


def _hash_to_widths(prepared: DataFrame) -> DataFrame:
    """Return one (`label`, `width`, `tf`) row per review and feature width."""
    hashed = with_feature_tokens(repartition_if_small(prepared))
    for width in FEATURE_WIDTHS:
        hashed = hash_tokens(hashed, width, f"tf_{width}")
    tf_structs = (
        struct(lit(width).alias("width"), col(f"tf_{width}").alias("tf"))
        for width in FEATURE_WIDTHS
    )
    return hashed.select("label", inline(array(*tf_structs)))


def _build_text_variants(reviews: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Return one (`label`, `variant`, `text`) row per distinct review and `PREPROCESSING_VARIANTS` entry."""
    # Preprocess each field once per combination of options and reuse the column across variants.
    preprocessed_cols, variant_texts = {}, []
    for variant in PREPROCESSING_VARIANTS:
        variant_stop_words = stop_words if variant.removes_stop_words else ()
        col_names = []
        for field in ("title", "text") if variant.uses_titles else ("text",):
            col_name = f"{field}_{variant.removes_stop_words}_{variant.stems}"
            if variant.stems:
                preprocessed_cols[col_name] = stemmed_text([field], variant_stop_words)
            else:
                preprocessed_cols[col_name] = array_join(
                    clean_tokens(field, variant_stop_words), " "
                )
            col_names.append(col_name)
        variant_texts.append(concat_ws(" ", *col_names))

    # Each review explodes into eight rows, so even a small input benefits from many partitions.
    deduplicated = reviews.select("review_id", *REVIEW_FIELDS).distinct()
    deduplicated = deduplicated.repartition(
        get_shuffle_partitions(reviews.sparkSession), "review_id"
    )
    label = binary_label(col("sentiment")).alias("label")
    return deduplicated.withColumns(preprocessed_cols).select(
        label, posexplode(array(*variant_texts)).alias("variant", "text")
    )

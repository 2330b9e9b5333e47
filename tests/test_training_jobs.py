"""Tests for held-out metrics and saved reports of jobs whose models cannot be expressed in SQL."""

import pytest

from tests.support import (
    append_parquet_file,
    pairwise_auc,
    make_synthetic_reviews,
    collect_sorted_rows,
    run_sql,
)
from tonescale.plans import experiments, scoring, training
from tonescale.plans.common_sql import REVIEW_SPLIT


def test_baselines_beat_chance_and_reported_metrics_match_scores(
    spark, typical_data, tmp_path
):
    comparison = training.compare_models(spark, typical_data, str(tmp_path)).collect()
    scores, roc_points, confusion_matrix = (
        spark.read.parquet(str(tmp_path / table)).toPandas().groupby("model")
        for table in ("scores", "roc_points", "confusion_matrix")
    )
    assert {row.model for row in comparison} == set(training.BASELINES)
    for row in comparison:
        scored = scores.get_group(row.model)
        assert row.auc_roc == pytest.approx(pairwise_auc(scored.label, scored.raw_pos))
        assert row.accuracy == pytest.approx((scored.label == scored.prediction).mean())
        assert row.tp == (scored.label & scored.prediction).sum()
        assert (
            row.n_positive + row.n_negative
            == len(scored)
            == confusion_matrix.get_group(row.model).n.sum()
        )
        assert len(roc_points.get_group(row.model)) == scored.raw_pos.nunique()
        assert (
            row.auc_roc > 0.7
            if row.model in ("svm", "random_forest")
            else row.accuracy > 0.58
        )


@pytest.mark.parametrize(
    "job",
    [training.svm_validation, training.tree_validation, training.forest_validation],
)
def test_all_edge_case_validation_rows_are_scored_and_identical_texts_score_equally(
    spark, odd_data, job
):
    validation = run_sql(
        "FROM prepared_reviews WHERE split = 'valid'", odd_data
    ).to_pandas()
    scored = job(spark, odd_data).toPandas()
    assert sorted(scored.row_id) == sorted(validation.row_id) and scored.notna().all(
        axis=None
    )
    scores_by_text = scored.merge(validation[["row_id", "label", "text"]]).drop(
        columns=["row_id", "label"]
    )
    assert len(scores_by_text.drop_duplicates()) == validation.text.nunique()


@pytest.mark.parametrize(
    "job",
    [
        training.naive_bayes_parameters,
        training.svm_weights,
        training.tree_rules,
        training.forest_word_importance,
    ],
)
def test_held_out_rows_do_not_leak_into_training(spark, planted_data, tmp_path, job):
    corrupted_rows = [
        row if row["split"] == "train" else row | {"text": "awful " * 9, "label": 1}
        for row in make_synthetic_reviews()
    ]
    append_parquet_file(tmp_path, "prepared_reviews", corrupted_rows)
    assert collect_sorted_rows(job(spark, str(tmp_path))) == collect_sorted_rows(
        job(spark, planted_data)
    )


def label_and_validate_rows(spark, data_dir):
    labeled = scoring.label_unrated_reviews(spark, data_dir).toPandas()
    sql = f"""SELECT DISTINCT review_id FROM reviews WHERE title IS NOT NULL AND text IS NOT NULL
        AND (sentiment IS NULL OR {REVIEW_SPLIT} <> 'train') ORDER BY 1"""
    assert sorted(labeled.review_id) == run_sql(sql, data_dir)["review_id"].to_pylist()
    assert (
        labeled.prediction == (labeled.score > 0)
    ).all() and labeled.label.isna().any()
    return labeled


def test_held_out_accuracy_exceeds_threshold(spark, typical_data):
    rated = label_and_validate_rows(spark, typical_data).dropna()
    assert (rated.label == rated.prediction).mean() > 0.6


def test_duplicate_and_tokenless_reviews_are_scored_once(spark, odd_data):
    assert label_and_validate_rows(spark, odd_data).score.notna().all()


def test_single_class_training_subset_has_null_metrics(spark, tmp_path):
    rows = [
        row
        for row in make_synthetic_reviews()
        if row["row_id"] % 100 >= 10 or row["label"]
    ]
    append_parquet_file(
        tmp_path,
        "prepared_reviews",
        [row | {"row_id": row["row_id"] - 300} for row in rows],
    )
    smallest, *others = (
        experiments.svm_learning_curve(spark, str(tmp_path)).orderBy("pct").collect()
    )
    assert smallest.n_train > 0 and (smallest.accuracy, smallest.auc_roc) == (
        None,
        None,
    )
    assert all(row.auc_roc > 0.85 and row.n_valid == smallest.n_valid for row in others)


def test_auc_improves_with_more_training_rows(spark, typical_data):
    curve = experiments.svm_learning_curve(spark, typical_data).orderBy("pct").collect()
    train = run_sql(
        "FROM prepared_reviews WHERE split = 'train'", typical_data
    ).to_pandas()
    assert [row.n_train for row in curve] == [
        (train.row_id % 100 < row.pct).sum() for row in curve
    ]
    assert curve[-1].auc_roc > max(curve[0].auc_roc, 0.7)


def test_ablation_identifies_cleaning_steps_that_affect_accuracy(spark, tmp_path):
    # Synthetic reviews where the only sentiment signal is a stop word in the title.
    reviews = [
        {
            "review_id": i,
            "sentiment": 1 + i % 2,
            "title": ("Not it", "So it")[i % 2],
            "text": text,
        }
        for i, text in enumerate(["Cats", "Cats", "cat", "cat"] * 100)
    ]
    append_parquet_file(tmp_path, "reviews", reviews + reviews[:50])
    append_parquet_file(tmp_path, "stop_words", [{"word": "not"}, {"word": "so"}])
    results = experiments.cleaning_ablation(spark, str(tmp_path)).collect()
    assert len({row[:3] for row in results}) == 8
    for row in results:
        retains_signal = row.uses_titles and not row.removes_stop_words
        assert (row.accuracy == 1) == (row.accuracy_change > 0.3) == retains_signal
        assert row.n_buckets == 2 - row.stems + row.uses_titles + 2 * retains_signal

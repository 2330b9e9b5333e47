from dataclasses import astuple
from fractions import Fraction

import pytest

from tests.support import (
    append_parquet_file,
    pairwise_auc,
    make_synthetic_reviews,
    collect_sorted_rows,
)
from tonescale.models import search
from tonescale.models.svm import SvmParams
from tonescale.models.training import hash_splits, training_set
from tonescale.plans import tuning

NUM_FEATURES = 256


def test_hyperparameter_sampling_is_deterministic():
    sampled_params = search.sample_hyperparameters()
    assert len(sampled_params) == 50
    assert [astuple(params) for params in sampled_params[:3]] == [
        pytest.approx((3.148912e-03, 150, 8.471801e-04, True, True)),
        pytest.approx((4.207989e-04, 190, 2.511306e-06, True, False)),
        pytest.approx((2.161894e-03, 80, 6.796578e-04, False, True)),
    ]


def test_select_best_trial_breaks_ties_by_earliest_trial():
    aucs = [None, Fraction(1, 2), Fraction(2, 3), Fraction(4, 6)]
    trials = [
        search.Trial(number, SvmParams(), None, auc) for number, auc in enumerate(aucs)
    ]
    assert search.select_best_trial(trials).number == 2


def test_tune_svm_evaluates_trials_and_writes_best_params(spark, planted, tmp_path):
    valid_df = hash_splits(planted, "valid", width=NUM_FEATURES)
    with training_set(planted, NUM_FEATURES) as train:
        best_model, trials_df = tuning.tune_svm(train, valid_df, 4, str(tmp_path))
    trials = trials_df.toPandas()
    scored = best_model.predict(valid_df).drop("tf").toPandas()
    [best] = spark.read.parquet(str(tmp_path / "best_settings")).collect()
    assert sorted(trials.trial) == [0, 1, 2, 3] and list(
        trials.trial[trials.is_best]
    ) == [best.trial]
    assert best.auc_roc == trials.auc_roc.max() > 0.9
    assert best.auc_roc == pytest.approx(pairwise_auc(scored.label, scored.raw_pos))


def test_full_random_search_selects_and_writes_single_best_trial(
    spark, typical_data, tmp_path
):
    trials = (
        tuning.svm_random_search(spark, typical_data, str(tmp_path))
        .orderBy("trial")
        .collect()
    )
    assert [trial[1:6] for trial in trials] == [
        astuple(params) for params in search.sample_hyperparameters(50)
    ]
    [best] = [trial for trial in trials if trial.is_best]
    assert best.auc_roc == max(trial.auc_roc for trial in trials) > 0.75
    assert spark.read.parquet(str(tmp_path / "best_settings")).collect() == [best[:-1]]


def test_random_search_does_not_leak_test_split(
    spark, planted_data, tmp_path, monkeypatch
):
    corrupted_rows = [
        row | {"text": "awful", "label": 1} if row["split"] == "test" else row
        for row in make_synthetic_reviews()
    ]
    append_parquet_file(tmp_path, "prepared_reviews", corrupted_rows)
    monkeypatch.setattr(search, "TRIALS", 3)
    trials = [
        collect_sorted_rows(tuning.svm_random_search(spark, path))
        for path in (str(tmp_path), planted_data)
    ]
    assert trials[0] == trials[1]


def test_holdout_refits_best_logged_trial_and_reports_both_splits(
    spark, typical_data, tmp_path
):
    scored = tuning.tuned_svm_holdout(spark, typical_data, str(tmp_path)).toPandas()
    best_trials = tuning.best_trial(spark, typical_data).collect()
    assert set(scored.run_id) == {
        max(best_trials, key=lambda trial: trial.auc_roc).run_id
    }
    reports = spark.read.parquet(str(tmp_path / "metrics")).collect()
    assert {report.split for report in reports} == {"valid", "test"}
    for report in reports:
        rows = scored[scored.split == report.split]
        assert (
            0.65 < report.auc_roc == pytest.approx(pairwise_auc(rows.label, rows.score))
        )


def test_holdout_skips_trial_with_missing_hyperparameter(spark, odd_data):
    assert tuning.tuned_svm_holdout(spark, odd_data).select(
        "run_id"
    ).distinct().collect() == [(6,)]

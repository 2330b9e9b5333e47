from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows, run_sql
from tonescale.execution import materialize, create_local_df
from tonescale.functions.numeric import fraction_sort_key
from tonescale.operators import curves, metrics
from tonescale.operators.thinning import plot_points, downsample_curve_points
from tonescale.plans import evaluation, evaluation_sql
from tonescale.plans.common_sql import curve

RUN_KEYS = ["run_id"]


def make_scored_table(spark, labels, scores):
    df = spark.createDataFrame(pa.table({"label": labels, "score": scores}))
    columns = {"run_id": lit(1), "prediction": (col("score") > 0.5).cast("double")}
    return materialize(df.withColumns(columns), "scored")


def summarize_metrics(scored):
    points = curves.curve_points(scored, RUN_KEYS)
    return metrics.with_summary_metrics(
        metrics.confusion_counts(scored, RUN_KEYS), points, RUN_KEYS
    ).first()


@pytest.fixture(scope="module")
def tied_scores(spark):
    rng = np.random.default_rng(0)
    labels = rng.binomial(1, 0.3, 3000)
    # Adding zero normalizes -0.0, which MLlib would rank below 0.0 instead of treating it as a tie.
    return make_scored_table(spark, labels, rng.normal(labels, 1).round(2) + 0.0)


def test_metrics_match_worked_example(spark):
    scores = [0.9, 0.9, 0.8, 0.6, 0.4, 0.3, 0.2, 0.1]
    summary = summarize_metrics(
        make_scored_table(spark, [1, 0, 1, 1, 0, 1, 1, 0], scores)
    )
    assert (summary.tn, summary.fp, summary.fn, summary.tp) == (2, 1, 2, 3)
    actual = [summary[name] for name in metrics.METRICS]
    assert actual == pytest.approx([0.623095, 0.566667, 0.630952, 0.625], abs=1e-6)


def test_metrics_match_mllib_without_binning(tied_scores):
    binary = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    multiclass = MulticlassClassificationEvaluator()
    expected = [
        binary.setMetricName(n).evaluate(tied_scores)
        for n in ("areaUnderPR", "areaUnderROC")
    ]
    expected += [
        multiclass.setMetricName(n).evaluate(tied_scores) for n in ("f1", "accuracy")
    ]
    summary = summarize_metrics(tied_scores)
    assert [summary[name] for name in metrics.METRICS] == pytest.approx(expected)
    assert curves.roc_area(tied_scores, RUN_KEYS).first().auc_roc == pytest.approx(
        summary.auc_roc
    )


@pytest.mark.parametrize("cuts", [[], [-100.0], [-0.5, 0.0, 0.01, 0.015, 2.0]])
def test_results_are_independent_of_score_range_boundaries(tied_scores, cuts):
    for metric_fn in (curves.curve_points, curves.roc_area):
        assert_same_rows(
            metric_fn(tied_scores, RUN_KEYS, cuts), metric_fn(tied_scores, RUN_KEYS)
        )


def test_pair_counts_stay_exact_beyond_64_bits(spark):
    weight = 10**12 + 1
    rows = [(1, 1, 2.0, weight), (1, 0, 1.0, weight), (1, 1, 1.0, 1)]
    scored = create_local_df(
        spark, rows, "run_id int, label int, score double, weight bigint"
    )
    auc = curves.roc_area(scored, RUN_KEYS).first()
    assert (auc.auc_numerator, auc.auc_denominator) == (
        2 * weight**2 + weight,
        2 * weight * (weight + 1),
    )


def test_fraction_sort_key_is_exact_beyond_double_precision(spark):
    big = 10**25
    fractions = [
        (big - 1, big),
        (1, 1),
        (big - 2, big - 1),
        (0, 5),
        (big // 3, big),
        (1, 3),
    ]
    df = create_local_df(
        spark, [(str(a), str(b)) for a, b in fractions], "a string, b string"
    )
    ordered = [
        (int(a), int(b)) for a, b in df.orderBy(fraction_sort_key("a", "b")).collect()
    ]
    assert ordered == sorted(fractions, key=lambda pair: Fraction(*pair))


@pytest.mark.parametrize(
    ("reshape", "is_thinned"),
    [
        pytest.param(lambda scores: 10 + scores, True, id="wide"),
        pytest.param(lambda scores: 1000 + scores / 1000, True, id="narrow"),
        pytest.param(
            lambda scores: np.append(scores[:-1], 1e9), True, id="with an outlier"
        ),
        pytest.param(
            lambda scores: np.append(1000 + scores[:-1], 1e9),
            False,
            id="narrow with an outlier",
        ),
    ],
)
def test_curve_is_downsampled_only_within_error_tolerance(spark, reshape, is_thinned):
    rng = np.random.default_rng(1)
    labels = rng.binomial(1, 0.5, 50_000)
    scored = make_scored_table(spark, labels, reshape(rng.normal(labels, 1)))
    points = downsample_curve_points(scored, RUN_KEYS, area_error=0.005)
    assert (points.count() < 5000) == is_thinned
    estimate = curves.compute_auc(points, RUN_KEYS).first()
    exact = summarize_metrics(scored)
    assert estimate[1:] == pytest.approx((exact.auc_pr, exact.auc_roc), rel=0.005)


def test_plot_points_are_accurate_beyond_sketch_capacity(spark):
    rng = np.random.default_rng(3)
    labels = rng.binomial(1, 0.3, 300_000)
    scores = rng.normal(labels, 1)
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    for point in plot_points(
        make_scored_table(spark, labels, scores), RUN_KEYS
    ).collect():
        thresholds = np.quantile(
            negatives, np.clip([1.001 - point.fpr, 0.999 - point.fpr], 0, 1)
        )
        assert (
            np.mean(positives > thresholds[0]) - 0.001
            <= point.tpr
            <= np.mean(positives > thresholds[1]) + 0.001
        )


@pytest.mark.parametrize("data", ["typical_data", "odd_data"])
def test_binned_auc_is_within_half_a_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = f"WITH {curve('scored_reviews')} FROM areas WHERE auc_roc IS NOT NULL ORDER BY run_id"
    exact = run_sql(sql, data_dir)
    estimates = evaluation.binned_auc(spark, data_dir).toArrow().sort_by("run_id")
    assert estimates["run_id"] == exact["run_id"]
    for name in ("auc_roc", "auc_pr"):
        np.testing.assert_allclose(estimates[name], exact[name], rtol=0.005)


@pytest.mark.parametrize("data", ["typical_data", "odd_data"])
def test_plot_points_approximate_exact_roc_curve(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_by_run = (
        run_sql(evaluation_sql.ROC_CURVE, data_dir)
        .to_pandas()
        .dropna()
        .groupby("run_id")
    )
    plots = (
        evaluation.roc_plot_points(spark, data_dir).toPandas().sort_values("point_no")
    )
    assert set(plots.run_id) == set(exact_by_run.groups)
    for run_id, plot in plots.groupby("run_id"):
        exact = exact_by_run.get_group(run_id)
        assert list(plot.point_no) == list(range(101))
        assert plot.tpr.is_monotonic_increasing and plot.tpr.iloc[-1] == 1
        for fpr, tpr in zip(plot.fpr, plot.tpr):
            low, high = (
                max(exact.tpr[exact.fpr <= fpr + d], default=0) + d
                for d in (-0.002, 0.002)
            )
            assert low <= tpr <= high

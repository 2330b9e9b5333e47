import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LinearSVC, NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, Tokenizer
from pyspark.sql.functions import col

from tests.support import assert_same_rows, run_sql
from tonescale.execution import create_local_df
from tonescale.models.linear import LinearModel
from tonescale.models.naive_bayes import NaiveBayesModel
from tonescale.models.svm import SvmParams, fit_svm, with_vectors
from tonescale.models.training import hash_splits, training_set
from tonescale.operators.features import with_bucket
from tonescale.plans.features_sql import TFIDF_FEATURES
from tonescale.plans.training import svm_weights

NUM_FEATURES = 256


@pytest.mark.parametrize(
    ("fit", "estimator"),
    [
        (lambda train: NaiveBayesModel(train.statistics), NaiveBayes),
        (
            lambda train: fit_svm(train, SvmParams(max_iter=8)),
            lambda: LinearSVC(regParam=0.1, maxIter=8),
        ),
    ],
    ids=["naive_bayes", "svm"],
)
def test_scores_match_mllib_pipeline(planted, fit, estimator):
    stages = [
        Tokenizer(inputCol="text", outputCol="tokens"),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="tf", outputCol="features"),
        estimator(),
    ]
    pipeline_model = Pipeline(stages=stages).fit(planted.where("split = 'train'"))
    expected = (
        pipeline_model.transform(planted.where("split = 'valid'"))
        .orderBy("row_id")
        .collect()
    )
    with training_set(planted, NUM_FEATURES) as train:
        scored_df = fit(train).predict(
            hash_splits(planted, "valid", width=NUM_FEATURES)
        )
    np.testing.assert_allclose(
        scored_df.orderBy("row_id")
        .select("raw_neg", "raw_pos", "prediction")
        .collect(),
        [(*row.rawPrediction, row.prediction) for row in expected],
        rtol=1e-6,
    )


def test_tokens_hash_to_known_buckets(spark):
    buckets = {
        "good": 36168,
        "book": 10393,
        "great": 10750,
        "bad": 47956,
        "a": 26467,
        "": 43372,
    }
    tokens_df = create_local_df(spark, [(token,) for token in buckets], "token string")
    assert dict(with_bucket(tokens_df).collect()) == buckets


def test_save_and_load_preserves_predictions(spark, planted, tmp_path):
    with training_set(planted, NUM_FEATURES) as train:
        model = fit_svm(train, SvmParams(max_iter=3))
    model.save(spark, str(tmp_path))
    test_df = hash_splits(planted, "test", width=NUM_FEATURES)
    loaded_model = LinearModel.load(spark, str(tmp_path))
    assert_same_rows(
        loaded_model.predict(test_df).drop("tf"), model.predict(test_df).drop("tf")
    )


def test_fit_is_independent_of_row_order(planted):
    weights = []
    for df in (planted, planted.repartition(5, "text")):
        with training_set(df, NUM_FEATURES) as train:
            weights.append(fit_svm(train, SvmParams(max_iter=5)).weight)
    np.testing.assert_array_equal(*weights)


def test_fit_is_unchanged_when_input_partitioning_is_preserved(planted, monkeypatch):
    with training_set(planted, NUM_FEATURES) as train:
        baseline_model = fit_svm(train, SvmParams(max_iter=5))
        monkeypatch.setattr("tonescale.models.svm._MOST_VALUES", 1)
        np.testing.assert_allclose(
            fit_svm(train, SvmParams(max_iter=5)).weight, baseline_model.weight
        )


def test_hyperparameter_search_caps_partitions_to_limit_gradient_shuffle(
    spark, planted, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    params = SvmParams(max_iter=5)
    with training_set(planted.repartition(4 * cores), NUM_FEATURES) as train:
        expected = fit_svm(train, params).weight
        n_values = int(train.statistics.doc_freq.sum())
        monkeypatch.setattr(
            "tonescale.models.svm._MOST_VALUES", n_values // (2 * cores)
        )
        with with_vectors(train, 50) as vectorized:
            assert vectorized.vectors.rdd.getNumPartitions() <= cores // 3 + 1
            np.testing.assert_allclose(fit_svm(vectorized, params).weight, expected)


def test_from_table_rejects_duplicate_buckets(spark):
    model_df = create_local_df(
        spark, [(1, 1.0, 1.0)] * 2, "bucket int, idf double, weight double"
    )
    with pytest.raises(ValueError, match="several rows"):
        LinearModel.from_table(model_df)


def test_from_table_uses_stored_width_and_rejects_out_of_range_buckets(spark):
    model_df = create_local_df(
        spark,
        [(200_000, 1.0, 1.0, 250_000)],
        "bucket int, idf double, weight double, width int",
    )
    model = LinearModel.from_table(model_df)
    assert (list(model.buckets), model.width) == ([200_000], 250_000)
    with pytest.raises(ValueError, match="outside"):
        LinearModel.from_table(model_df.drop("width"))


def test_dropping_unused_buckets_does_not_change_fit(planted, monkeypatch):
    with training_set(planted, NUM_FEATURES) as train:
        sliced_model = fit_svm(train, SvmParams(max_iter=5))
        monkeypatch.setattr("tonescale.models.svm._WORTH_SLICING", 0)
        np.testing.assert_allclose(
            fit_svm(train, SvmParams(max_iter=5)).weight, sliced_model.weight
        )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_predicts_that_class(planted, label):
    with training_set(planted.where(col("label") == label), NUM_FEATURES) as train:
        model = fit_svm(train, SvmParams(max_iter=10))
    scored_df = model.predict(hash_splits(planted, "valid", width=NUM_FEATURES))
    assert scored_df.select("prediction").distinct().collect() == [(label,)]


def test_exported_weights_are_near_optimal(spark, typical_data):
    model = svm_weights(spark, typical_data).toPandas().set_index("bucket").sort_index()
    sql = "SELECT row_id, label FROM prepared_reviews WHERE split = 'train' ORDER BY row_id"
    train_pdf = run_sql(sql, typical_data).to_pandas()
    tfidf_pdf = run_sql(
        f"FROM ({TFIDF_FEATURES}) WHERE split = 'train'", typical_data
    ).to_pandas()
    features = tfidf_pdf.pivot(
        index="row_id", columns="bucket", values="tfidf"
    ).reindex(train_pdf.row_id)
    assert list(features.columns) == list(model.index)
    x = features.fillna(0).to_numpy()
    y = 2 * train_pdf.label.to_numpy() - 1
    std = x.std(axis=0, ddof=1)
    weight = model.weight.to_numpy()
    hinge_loss = np.maximum(0, 1 - y * (x @ weight + model.intercept.iloc[0]))
    objective = hinge_loss.mean() + 0.05 * np.sum((weight * std) ** 2)

    # Check the duality gap: any feasible dual point gives a lower bound on the optimum.
    signed_x = y[:, None] * (x - x.mean(axis=0)) / std
    gram, alpha = signed_x @ signed_x.T / 0.1, np.zeros(len(y))
    for i in np.tile(np.arange(len(y)), 30):
        alpha[i] = np.clip(alpha[i] + (1 - gram[i] @ alpha) / gram[i, i], 0, 1 / len(y))
    alpha_sums = {label: alpha[y == label].sum() for label in (-1, 1)}
    alpha *= [min(alpha_sums.values()) / alpha_sums[label] for label in y]
    assert 0 <= objective - (alpha.sum() - alpha @ gram @ alpha / 2) < 0.03

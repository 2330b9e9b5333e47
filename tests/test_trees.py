import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from tests.support import (
    append_parquet_file,
    to_dense_counts,
    pairwise_auc,
    collect_sorted_rows,
    run_sql,
)
from tonescale.execution import create_local_df
from tonescale.functions.splits import SEED
from tonescale.models.training import TrainingSet, hash_splits, training_set
from tonescale.models.trees import (
    compute_split_thresholds,
    sample_feature_buckets,
    fit_forest,
    fit_tree,
    with_bootstrap_weight,
)
from tonescale.operators.features import hash_text, scale_term_vector
from tonescale.plans.features_sql import TFIDF_FEATURES
from tonescale.plans.training import forest_word_importance, tree_rules

NUM_FEATURES = 128


@pytest.fixture(scope="module")
def train(planted):
    with training_set(planted, NUM_FEATURES) as train_set:
        yield train_set


@pytest.fixture(scope="module")
def forest(train):
    return fit_forest(train, n_trees=12, max_depth=3)


def weighted_gini(labels):
    """Return the Gini impurity multiplied by the number of rows."""
    return 2 * labels.sum() * (1 - labels).sum() / max(len(labels), 1)


def traverse_tree(nodes, counts):
    node_id = 1
    while (node := nodes[node_id]).bucket is not None:
        node_id = 2 * node_id + int(counts[node.bucket] >= node.min_count)
    return np.array([node.n_negative, node.n_positive])


def test_tree_splits_match_exhaustive_search(train):
    counts, labels = to_dense_counts(train.rows)
    features = counts * train.statistics.idf
    tree = fit_tree(train, max_depth=5)
    node_masks = {1: np.ones(len(labels), bool)}
    for _, node_id, node in tree.nodes():
        mask = node_masks[node_id]
        assert (node.n_negative, node.n_positive) == (
            (1 - labels[mask]).sum(),
            labels[mask].sum(),
        )
        if node_id >= 2**5:
            continue
        min_impurity = min(
            weighted_gini(labels[mask & (column <= value)])
            + weighted_gini(labels[mask & (column > value)])
            for column in features.T
            for value in np.unique(column)
        )
        assert node.gain == pytest.approx(
            weighted_gini(labels[mask]) - min_impurity, abs=1e-9
        )
        if node.bucket is not None:
            right = counts[:, node.bucket] >= node.min_count
            node_masks |= {2 * node_id: mask & ~right, 2 * node_id + 1: mask & right}

    nodes = {node_id: node for _, node_id, node in tree.nodes()}
    scores = (
        tree.predict(train.rows)
        .orderBy("row_id")
        .select("raw_neg", "raw_pos")
        .collect()
    )
    np.testing.assert_array_equal(scores, [traverse_tree(nodes, row) for row in counts])


def test_tree_predictions_match_mllib(train):
    features_df = scale_term_vector(train.rows, train.statistics.idf, "features")
    expected_df = (
        DecisionTreeClassifier(maxDepth=3).fit(features_df).transform(features_df)
    )
    scored_df = fit_tree(train, max_depth=3).predict(train.rows)
    columns = ("row_id", "prediction")
    assert collect_sorted_rows(scored_df.select(*columns)) == collect_sorted_rows(
        expected_df.select(*columns)
    )


def make_single_term_rows(spark, counts_and_labels):
    """Build hashed rows that each repeat one term a given number of times."""
    rows = [
        (i, label, "filler " + "word " * n)
        for i, (n, label) in enumerate(counts_and_labels)
    ]
    return hash_text(
        create_local_df(spark, rows, "row_id bigint, label int, text string"),
        NUM_FEATURES,
    )


def test_split_thresholds_match_mllib_for_high_term_counts(spark):
    train = TrainingSet.of(
        make_single_term_rows(spark, [(0, 0)] + [(40, 0), (80, 1)] * 50), NUM_FEATURES
    )
    test_df = make_single_term_rows(spark, [(n, 0) for n in (0, 40, 59, 61, 80, 500)])
    train_features, test_features = (
        scale_term_vector(df, train.statistics.idf, "features")
        for df in (train.rows, test_df)
    )
    expected = (
        DecisionTreeClassifier()
        .fit(train_features)
        .transform(test_features)
        .select("row_id", "prediction")
    )
    predicted = fit_tree(train).predict(test_df).select("row_id", "prediction")
    assert (
        collect_sorted_rows(predicted)
        == collect_sorted_rows(expected)
        == list(enumerate([0, 0, 0, 1, 1, 1]))
    )


def test_high_cardinality_bucket_gets_at_most_31_thresholds_across_full_range(spark):
    df = make_single_term_rows(spark, [(n, 0) for n in [*range(1, 201), *[1] * 50]])
    filler, word = sorted(
        (sorted(row.min_counts) for row in compute_split_thresholds(df).collect()),
        key=len,
    )
    assert filler == [1] and word[0] == 1 and word[-1] > 190 and 25 < len(word) <= 31


def test_single_class_training_set_yields_single_leaf(train):
    positives = TrainingSet.of(train.rows.where("label = 1"), NUM_FEATURES)
    scores = (
        fit_tree(positives)
        .predict(train.rows)
        .select("raw_neg", "raw_pos", "prediction")
    )
    assert scores.distinct().collect() == [(0, positives.statistics.n_rows, 1)]


def test_rejects_forest_too_large_to_send_to_tasks(train):
    with pytest.raises(ValueError, match="leaves"):
        fit_forest(train, n_trees=2, max_depth=15)


def test_forest_scores_sum_leaf_class_probabilities(planted, forest):
    valid_df = hash_splits(planted, "valid", width=NUM_FEATURES)
    counts, labels = to_dense_counts(valid_df)
    trees = [
        {i: node for t, i, node in forest.nodes() if t == tree} for tree in range(12)
    ]
    leaf_counts = np.array(
        [[traverse_tree(nodes, row) for nodes in trees] for row in counts]
    )
    expected = (leaf_counts / leaf_counts.sum(axis=2, keepdims=True)).sum(axis=1)
    scores = (
        forest.predict(valid_df)
        .orderBy("row_id")
        .select("raw_neg", "raw_pos")
        .collect()
    )
    np.testing.assert_allclose(scores, expected)
    assert pairwise_auc(labels, expected[:, 1]) > 0.9


def test_forest_node_counts_match_bootstrap_weights(train, forest):
    counts, labels = to_dense_counts(train.rows)
    row_tree_df = train.rows.selectExpr("row_id", "explode(sequence(0, 11)) AS tree")
    sampled = (
        with_bootstrap_weight(row_tree_df, SEED).orderBy("tree", "row_id").toPandas()
    )
    node_weights = {
        (tree, 1): rows.weight.to_numpy() for tree, rows in sampled.groupby("tree")
    }
    for tree, node_id, node in forest.nodes():
        weights = node_weights[tree, node_id]
        assert (node.n_negative, node.n_positive) == (
            weights @ (1 - labels),
            weights @ labels,
        )
        if node.bucket is not None:
            right = counts[:, node.bucket] >= node.min_count
            node_weights |= {
                (tree, 2 * node_id): weights * ~right,
                (tree, 2 * node_id + 1): weights * right,
            }
    assert len(forest.levels[3]) > 40


def test_feature_sampling_covers_all_buckets_including_unused():
    samples = [
        sample_feature_buckets(50_000, SEED, depth, slot)
        for depth in range(5)
        for slot in range(800)
    ]
    assert {len(set(sample)) for sample in samples} == {224}
    np.testing.assert_array_equal(np.unique(samples), np.arange(50_000))


def test_forest_nodes_choose_best_split_among_sampled_features(train, forest):
    counts, labels = to_dense_counts(train.rows)
    row_tree_df = train.rows.selectExpr("row_id", "explode(sequence(0, 11)) AS tree")
    sampled = (
        with_bootstrap_weight(row_tree_df, SEED).orderBy("tree", "row_id").toPandas()
    )
    node_indices = {
        (tree, 1): np.arange(len(labels)).repeat(rows.weight)
        for tree, rows in sampled.groupby("tree")
    }
    for tree, node_id, node in forest.nodes():
        indices, depth = node_indices[tree, node_id], node_id.bit_length() - 1
        if depth == 3:
            continue
        sampled_buckets = sample_feature_buckets(
            NUM_FEATURES, SEED, depth, ((tree - 1) << depth) + node_id
        )
        min_impurity = min(
            weighted_gini(labels[indices[column <= value]])
            + weighted_gini(labels[indices[column > value]])
            for column in (counts * train.statistics.idf)[indices].T[sampled_buckets]
            for value in np.unique(column)
        )
        assert node.gain == pytest.approx(
            weighted_gini(labels[indices]) - min_impurity, abs=1e-9
        )
        if node.bucket is not None:
            assert node.bucket in sampled_buckets
            right = counts[indices, node.bucket] >= node.min_count
            node_indices |= {
                (tree, 2 * node_id): indices[~right],
                (tree, 2 * node_id + 1): indices[right],
            }


def test_bootstrap_samples_differ_per_tree_and_approximate_training_size(train, forest):
    sizes = [root.n_negative + root.n_positive for root in forest.levels[0].values()]
    assert len(set(sizes)) > 6
    assert np.mean(sizes) == pytest.approx(train.statistics.n_rows, rel=0.05)


def test_forest_depends_on_seed_but_not_on_partitioning(train, forest):
    repartitioned = TrainingSet(train.rows.repartition(3), train.statistics)
    assert fit_forest(repartitioned, n_trees=12, max_depth=3).levels == forest.levels
    assert (
        fit_forest(train, n_trees=12, max_depth=1, seed=1).levels[0] != forest.levels[0]
    )


@pytest.mark.parametrize("data", ["typical_data", "odd_data"])
def test_exported_rules_reproduce_node_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = "SELECT row_id, label FROM prepared_reviews WHERE split = 'train'"
    rows_by_node = {1: run_sql(sql, data_dir).to_pandas()}
    terms = run_sql(TFIDF_FEATURES, data_dir).to_pandas()
    n_train, n_correct = len(rows_by_node[1]), 0
    for node in tree_rules(spark, data_dir).orderBy("node_id").collect():
        rows = rows_by_node.pop(node.node_id)
        assert (node.n_negative, node.n_positive) == (
            (rows.label == 0).sum(),
            rows.label.sum(),
        )
        if node.bucket is None:
            n_correct += max(node.n_negative, node.n_positive)
            continue
        right_ids = terms.row_id[
            (terms.bucket == node.bucket) & (terms.tfidf > node.threshold)
        ]
        left = rows[~rows.row_id.isin(right_ids)]
        right = rows[rows.row_id.isin(right_ids)]
        assert weighted_gini(left.label) + weighted_gini(right.label) < weighted_gini(
            rows.label
        )
        assert node.node_id < 2**10
        rows_by_node |= {2 * node.node_id: left, 2 * node.node_id + 1: right}
    assert not rows_by_node and n_correct > 0.65 * n_train


def test_marker_words_have_highest_feature_importance(spark, tmp_path):
    # Each node samples 1 in 223 buckets, so many marker words are needed for every node to sample some.
    rng = np.random.default_rng(0)

    def make_text(label):
        return " ".join(
            f"{prefix}{n}"
            for prefix in (f"marker{label}x", "filler")
            for n in rng.integers(800, size=200)
        )

    rows = [
        {"row_id": n, "split": "train", "label": n % 2, "text": make_text(n % 2)}
        for n in range(400)
    ]
    append_parquet_file(tmp_path, "prepared_reviews", rows)
    ranked = (
        forest_word_importance(spark, str(tmp_path))
        .orderBy("importance_rank")
        .collect()
    )
    assert [row.stem[:6] for row in ranked[:100]] == ["marker"] * 100
    assert sum(row.importance for row in ranked) == pytest.approx(1)

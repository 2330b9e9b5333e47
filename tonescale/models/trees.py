"""Gini decision trees and random forests, grown level by level with DataFrame aggregations.

MLlib's tree learner turns every row into a dense array of bins: 200 KB per review at 50,000
features, about a thousand times the size of the text. Here each level is one aggregation over the
nonzero terms, and counts for rows without a term are derived by subtraction from the node totals.
Only the best split of each node is collected.

A TF-IDF value is a term count times a positive constant, so splitting on counts is the same as
splitting on TF-IDF. Nodes are indexed by their `slot` within a level: the roots are slots 0, 1, ...
and the children of slot s are 2s and 2s + 1.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    lag,
    lit,
    map_from_arrays,
    max_by,
    row_number,
    sequence,
    shiftright,
    transform,
    try_divide,
    try_element_at,
    when,
)

from tonescale.execution import materialize, create_local_df
from tonescale.functions.labels import predicted_label
from tonescale.functions.numeric import array_literal
from tonescale.functions.splits import SEED
from tonescale.models.training import TrainingSet
from tonescale.operators.curves import count_labels
from tonescale.operators.features import unpack_term_vector

MAX_THRESHOLDS = 31

_NO_BUCKET = -1
# A Poisson(1) variate exceeds this with probability below 1e-10.
_MAX_BOOTSTRAP_WEIGHT = 12

# A level's split rules and candidate buckets are sent to every task, so cap the number of slots.
_MAX_SLOTS = 1 << 15


@dataclass
class Node:
    """A tree node with its training label counts.

    At an internal node, rows with a term count of at least `min_count` in `bucket` go right.
    """

    n_negative: int
    n_positive: int
    bucket: int | None = None
    min_count: int | None = None
    gain: float = 0.0


Level = dict[int, Node]


@dataclass(frozen=True, eq=False)
class TreeModel:
    """A decision tree or random forest, stored as nodes indexed by level and slot.

    A single tree scores a row by the label counts of its leaf. A forest (`vote=True`) sums the
    leaf label proportions across its trees.
    """

    levels: list[Level]
    idf: np.ndarray
    vote: bool

    @property
    def n_trees(self) -> int:
        return len(self.levels[0])

    def nodes(self) -> Iterator[tuple[int, int, Node]]:
        """Yield `(tree, node_id, node)`. A root is node 1, and node k's children are 2k and 2k + 1."""
        for depth, level in enumerate(self.levels):
            for slot, node in level.items():
                tree, position = divmod(slot, 1 << depth)
                yield tree, (1 << depth) + position, node

    def predict(self, hashed_df: DataFrame) -> DataFrame:
        """Add `raw_neg`, `raw_pos` and `prediction` to rows with a `tf` vector."""
        roots = sequence(lit(0), lit(self.n_trees - 1))
        leaves = transform(roots, lambda root: _route_to_slot(root, self.levels))
        scores = array_literal(self._leaf_scores().tolist(), "array<double>")

        def sum_leaf_scores(label: int) -> Column:
            return aggregate(
                "leaves", lit(0.0), lambda acc, slot: acc + scores[slot][label]
            )

        return (
            _with_term_map(hashed_df)
            .withColumn("leaves", leaves)
            .withColumns({"raw_neg": sum_leaf_scores(0), "raw_pos": sum_leaf_scores(1)})
            .withColumn("prediction", predicted_label(col("raw_neg"), col("raw_pos")))
            .drop("terms", "leaves")
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node. Samples whose TF-IDF in `bucket` is at most `threshold` go left."""
        rows = []
        for tree, node_id, node in self.nodes():
            is_leaf = node.bucket is None
            threshold = (
                None if is_leaf else (node.min_count - 0.5) * self.idf[node.bucket]
            )
            rows.append(
                (
                    tree,
                    node_id,
                    node.bucket,
                    threshold,
                    node.n_negative,
                    node.n_positive,
                )
            )
        rule_schema = "tree int, node_id int, bucket int, threshold double"
        return create_local_df(
            spark, rows, f"{rule_schema}, n_negative bigint, n_positive bigint"
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each split bucket's normalized impurity decrease, averaged over the trees."""
        splits = [
            (tree, node) for tree, _, node in self.nodes() if node.bucket is not None
        ]
        tree_gains = Counter()
        contributions = defaultdict(list)
        for tree, node in splits:
            tree_gains[tree] += node.gain
        for tree, node in splits:
            contributions[node.bucket].append(
                node.gain / tree_gains[tree] / len(tree_gains)
            )
        ranked_buckets = sorted(
            contributions, key=lambda bucket: (-sum(contributions[bucket]), bucket)
        )
        rows = [
            (rank, bucket, sum(contributions[bucket]), len(contributions[bucket]))
            for rank, bucket in enumerate(ranked_buckets, start=1)
        ]
        schema = "importance_rank int, bucket int, importance double, n_splits int"
        return create_local_df(spark, rows, schema)

    def _leaf_scores(self) -> np.ndarray:
        """Return both raw scores per last-level slot. Shallower leaves map to their leftmost descendant."""
        last_depth = len(self.levels) - 1
        scores = np.zeros((self.n_trees << last_depth, 2))
        for depth, level in enumerate(self.levels):
            for slot, node in level.items():
                scores[slot << (last_depth - depth)] = node.n_negative, node.n_positive
        if not self.vote:
            return scores
        leaf_sizes = scores.sum(axis=1, keepdims=True)
        return np.divide(
            scores, leaf_sizes, out=np.full_like(scores, 0.5), where=leaf_sizes > 0
        )


def fit_tree(train: TrainingSet, max_depth: int = 10) -> TreeModel:
    """Fit a decision tree on all rows, considering every bucket at every node."""
    statistics = train.statistics
    # A term in every row has an IDF of 0, which makes its feature constant.
    constant_buckets = np.flatnonzero(
        (statistics.idf == 0) & (statistics.doc_freq > 0)
    ).tolist()
    train_df = _with_term_map(train.rows)
    thresholds_df = compute_split_thresholds(train.rows)

    levels = _init_levels({0: Node(*statistics.rows.tolist())}, max_depth)
    while len(levels) <= max_depth and _impure_slots(levels[-1]):
        routed_df = train_df.withColumn("slot", _route_to_slot(lit(0), levels))
        terms_df = routed_df.selectExpr(
            "slot", "label", "explode(terms) AS (bucket, count)"
        )
        levels.append(
            _split_level(
                levels,
                terms_df.filter(~col("bucket").isin(constant_buckets)),
                thresholds_df,
            )
        )
    return TreeModel(levels, statistics.idf, vote=False)


def fit_forest(
    train: TrainingSet, n_trees: int = 50, max_depth: int = 5, seed: int = SEED
) -> TreeModel:
    """Fit a random forest, growing all trees in the same passes, each on its own Poisson bootstrap.

    A node's candidate buckets come from `sample_feature_buckets`. Few nodes sample any one bucket, so
    each term is joined to just those nodes, which is far cheaper than routing every row through every
    tree. The bootstrap hashes `row_id`, so the result is independent of partitioning and retries.
    """
    statistics = train.statistics
    spark = train.rows.sparkSession
    is_nonconstant = (statistics.idf > 0) & (statistics.doc_freq > 0)
    thresholds_df = compute_split_thresholds(train.rows)

    per_tree_df = train.rows.withColumn(
        "tree", explode(sequence(lit(0), lit(n_trees - 1)))
    )
    root_counts = count_labels(
        with_bootstrap_weight(per_tree_df, seed), "tree"
    ).collect()
    roots = {tree: Node(0, 0) for tree in range(n_trees)}
    levels = _init_levels(
        roots | {row.tree: Node(row.neg, row.pos) for row in root_counts}, max_depth
    )

    while len(levels) <= max_depth and (slots := _impure_slots(levels[-1])):
        depth = len(levels) - 1
        buckets_by_slot = {
            slot: sample_feature_buckets(statistics.width, seed, depth, slot)
            for slot in slots
        }
        candidates = [
            (slot >> depth, slot, buckets[is_nonconstant[buckets]])
            for slot, buckets in buckets_by_slot.items()
        ]
        candidates_df = create_local_df(
            spark, candidates, "tree int, slot int, buckets array<int>"
        ).selectExpr("tree", "slot", "explode(buckets) AS bucket")
        terms_df = _terms_with_rule_counts(train.rows, levels)
        routed_df = terms_df.join(broadcast(candidates_df), "bucket").filter(
            _reaches_slot(levels, max_depth)
        )
        levels.append(
            _split_level(levels, with_bootstrap_weight(routed_df, seed), thresholds_df)
        )
    return TreeModel(levels, statistics.idf, vote=True)


def sample_feature_buckets(
    num_features: int, seed: int, depth: int, slot: int
) -> np.ndarray:
    """Sample `ceil(sqrt(num_features))` candidate buckets for a forest node, without replacement."""
    rng = np.random.default_rng([seed, depth, slot])
    return rng.choice(
        num_features, math.ceil(math.sqrt(num_features)), replace=False
    ).astype(np.int32)


def compute_split_thresholds(hashed_df: DataFrame) -> DataFrame:
    """Materialize the candidate split thresholds (`min_counts`) of each non-empty `bucket`.

    Thresholds are the midpoints between a bucket's distinct term counts. If there are more than
    `MAX_THRESHOLDS`, keep the lowest plus a subset spaced evenly over both rows and distinct counts.
    """
    terms_df = unpack_term_vector(hashed_df).selectExpr(
        "inline(arrays_zip(buckets, counts)) AS (bucket, tf)"
    )
    tf_window = Window.partitionBy("bucket").orderBy("tf")
    bucket_window = Window.partitionBy("bucket")
    rank = row_number().over(tf_window) - 1
    n_values = count("*").over(bucket_window)
    fraction_below = (F.sum("count").over(tf_window) - col("count")) / F.sum(
        "count"
    ).over(bucket_window)
    quantile_bin = floor(MAX_THRESHOLDS * (fraction_below + rank / n_values) / 2)
    candidates_df = (
        terms_df.groupBy("bucket", "tf")
        .count()
        .select(
            "bucket",
            when(n_values <= MAX_THRESHOLDS, rank)
            .otherwise(quantile_bin)
            .alias("cell"),
            (shiftright(lag("tf", 1, 0).over(tf_window) + col("tf"), 1) + 1).alias(
                "min_count"
            ),
        )
    )
    thresholds_df = candidates_df.groupBy("bucket", "cell").agg(
        F.min("min_count").alias("min_count")
    )
    return materialize(
        thresholds_df.groupBy("bucket").agg(
            collect_list("min_count").alias("min_counts")
        ),
        "thresholds",
    )


def _init_levels(roots: Level, max_depth: int) -> list[Level]:
    """Initialize the levels from `roots`, raising if growing to `max_depth` could exceed `_MAX_SLOTS`."""
    if len(roots) << max_depth > _MAX_SLOTS:
        raise ValueError(f"The trees could have more than {_MAX_SLOTS} leaves in all.")
    return [roots]


def _impure_slots(level: Level) -> list[int]:
    return sorted(
        slot for slot, node in level.items() if node.n_negative and node.n_positive
    )


def _split_level(
    levels: Sequence[Level], terms_df: DataFrame, thresholds_df: DataFrame
) -> Level:
    """Set the best split on the last level's nodes in place and return their children.

    `terms_df` has the `label`, `bucket`, `count` and optional `weight` of each candidate term per `slot`.
    """
    level = levels[-1]
    totals = np.zeros((len(levels[0]) << (len(levels) - 1), 2), np.int64)
    totals[list(level)] = [
        (node.n_negative, node.n_positive) for node in level.values()
    ]
    children = {}
    for split in sorted(
        _find_best_splits(
            terms_df, thresholds_df, array_literal(totals.tolist(), "array<bigint>")
        )
    ):
        node = level[split.slot]
        node.bucket, node.min_count, node.gain = (
            split.bucket,
            split.min_count,
            split.gain,
        )
        children[2 * split.slot] = Node(
            node.n_negative - split.neg, node.n_positive - split.pos
        )
        children[2 * split.slot + 1] = Node(split.neg, split.pos)
    return children


def _find_best_splits(
    terms_df: DataFrame, thresholds_df: DataFrame, slot_totals: Column
) -> list[Row]:
    """Return the split with the highest Gini gain per slot, with the right child's `neg` and `pos`.

    Each term is exploded to one row per `min_count` it meets. Most terms occur once in a review, so
    this adds few rows and yields each candidate's right-child counts without a cumulative sum.
    Slots below a leaf have totals of 0 and therefore no gain.
    """
    met_threshold = expr(
        "explode(if(count = 1, array(1), filter(min_counts, least -> least <= count)))"
    )
    candidates_df = terms_df.join(broadcast(thresholds_df), "bucket").withColumn(
        "min_count", met_threshold
    )
    right_counts_df = count_labels(candidates_df, "slot", "bucket", "min_count")
    split_counts_df = right_counts_df.withColumn(
        "totals", slot_totals[col("slot")]
    ).selectExpr(
        "*",
        "double(totals[0] - neg) AS left_neg",
        "double(totals[1] - pos) AS left_pos",
    )
    # Impurity decrease weighted by node size, in a form that is exactly 0 for an uninformative split.
    gain = try_divide(
        expr("2 * pow(left_pos * neg - left_neg * pos, 2)"),
        expr("(left_neg + left_pos) * (neg + pos) * (totals[0] + totals[1])"),
    )
    best_split = max_by(
        expr("struct(gain, bucket, min_count, neg, pos)"),
        expr("struct(gain, -bucket, -min_count)"),
    )
    best_splits_df = (
        split_counts_df.withColumn("gain", gain)
        .groupBy("slot")
        .agg(best_split.alias("best"))
    )
    return best_splits_df.selectExpr("slot", "best.*").filter("gain > 0").collect()


def _with_term_map(hashed_df: DataFrame) -> DataFrame:
    # Wrapping the map in a generator stops Spark from inlining it into a lambda and rebuilding it at every step.
    term_map = explode(array(map_from_arrays("buckets", "counts")))
    return (
        unpack_term_vector(hashed_df)
        .withColumn("terms", term_map)
        .drop("buckets", "counts")
    )


def _terms_with_rule_counts(hashed_df: DataFrame, levels: Sequence[Level]) -> DataFrame:
    """Explode to one row per `bucket` and `count`, each with the original row's `terms` map.

    Map lookups are linear scans, so `terms` is filtered to the buckets used by split rules.
    """
    rule_buckets = ", ".join(
        {str(_rule(node)[0]) for level in levels for node in level.values()}
    )
    filtered_map_sql = f"map_filter(map_from_arrays(buckets, counts), (key, n) -> key IN ({rule_buckets}))"
    return (
        unpack_term_vector(hashed_df)
        .selectExpr("*", f"explode(array({filtered_map_sql})) AS terms")
        .selectExpr(
            "row_id",
            "label",
            "terms",
            "inline(arrays_zip(buckets, counts)) AS (bucket, count)",
        )
    )


def _rule(node: Node | None) -> list[int]:
    """Return a node's `[bucket, min_count]`. Leaves and empty slots get a rule that never matches."""
    return (
        [_NO_BUCKET, 1]
        if node is None or node.bucket is None
        else [node.bucket, node.min_count]
    )


def _branch_direction(rule: Column) -> Column:
    """Return 1 (right) if a row's `terms` satisfy the split rule, else 0 (left)."""
    return when(try_element_at("terms", rule[0]) >= rule[1], 1).otherwise(0)


def _route_to_slot(root: Column, levels: Sequence[Level]) -> Column:
    """Return the last-level slot that a row reaches from `root`.

    Here and in `_reaches_slot` the rules are array literals, so every level reuses the same generated code.
    """
    rules = [
        [_rule(level.get(slot)) for slot in range(len(levels[0]) << depth)]
        for depth, level in enumerate(levels[:-1])
    ]
    rules_by_level = array_literal(rules, "array<array<int>>")
    return aggregate(
        rules_by_level,
        root,
        lambda slot, level: 2 * slot + _branch_direction(level[slot]),
    )


def _reaches_slot(levels: Sequence[Level], max_depth: int) -> Column:
    """Return whether a row follows every branch on the path to its last-level `slot`."""
    depth = len(levels) - 1

    def get_ancestor_branch(slot: int, levels_up: int) -> list[int]:
        if levels_up > depth:
            return [*_rule(None), 0]
        return [
            *_rule(levels[depth - levels_up].get(slot >> levels_up)),
            (slot >> (levels_up - 1)) % 2,
        ]

    is_on_path = lit(True)
    for levels_up in range(1, max_depth):
        branches = [
            get_ancestor_branch(slot, levels_up)
            for slot in range(len(levels[0]) << depth)
        ]
        rule_and_direction = array_literal(branches, "array<int>")[col("slot")]
        is_on_path &= _branch_direction(rule_and_direction) == rule_and_direction[2]
    return is_on_path


def with_bootstrap_weight(df: DataFrame, seed: int) -> DataFrame:
    """Add `weight`, the Poisson(1) count of `row_id` in the bootstrap sample of `tree`."""
    uniform = expr(f"pmod(xxhash64({seed:d}, row_id, tree), {2**40}) / {2**40}")
    pmf = (math.exp(-1) / math.factorial(k) for k in range(_MAX_BOOTSTRAP_WEIGHT))
    weight = expr(" + ".join(f"int(chance >= {bound}D)" for bound in accumulate(pmf)))
    return df.withColumn("chance", uniform).withColumn("weight", weight)

"""Exact ROC and precision-recall curves for many models at once.

Input rows have a `label` (0 or 1), a `score`, the grouping columns `by` and, optionally, an integer
`weight`; none may be null. A curve needs cumulative counts in score order, and the data may be
heavily skewed towards one model. Scores are therefore split into quantile bins (the `band` column).
Counts are accumulated within each bin and offset by the totals of the higher bins. The bin edges
(`cuts`) only affect load balancing: the result is exact for any choice of edges.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from tonescale.execution import materialize, get_shuffle_partitions

_BINS_PER_PARTITION = 2
_COUNT_TYPE = "decimal(18, 0)"


def score_cuts(scored: DataFrame) -> list[float]:
    """Return `score` quantiles that split the rows into a few evenly sized bins per shuffle partition."""
    n_bins = _BINS_PER_PARTITION * get_shuffle_partitions(scored.sparkSession)
    probabilities = [i / n_bins for i in range(1, n_bins)]
    return sorted(
        {
            cut + 0.0
            for cut in scored.approxQuantile("score", probabilities, 0.25 / n_bins)
        }
    )


def curve_points(
    scored: DataFrame, by: Sequence[str], cuts: Sequence[float] | None = None
) -> DataFrame:
    """Return one row per group and distinct score (`threshold`).

    `pos` and `neg` count the rows of each label at the threshold, `tp` and `fp` those at or above
    it, and `all_pos` and `all_neg` those of the whole group. `scored` is read once.
    """
    return curve_points_from_counts(count_by_score(scored, by), by, cuts)


def count_by_score(scored: DataFrame, by: Sequence[str], *more: Column) -> DataFrame:
    """Materialize `pos`, `neg` and the extra aggregates in `more` per group and distinct `score`."""
    score = (col("score") + 0.0).alias("score")
    return materialize(count_labels(scored, *by, score, more=more), "score-tally")


def curve_points_from_counts(
    counts_df: DataFrame, by: Sequence[str], cuts: Sequence[float] | None = None
) -> DataFrame:
    """Compute `curve_points` from the output of `count_by_score`."""
    binned_df = _with_score_bin(counts_df.select(*by, "score", "pos", "neg"), cuts)
    bin_totals_df = binned_df.groupBy(*by, "band").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    )
    offsets_df = with_cumulative_counts(bin_totals_df, by, "band").selectExpr(
        *by,
        "band",
        "tp - pos AS pos_above",
        "fp - neg AS neg_above",
        "all_pos",
        "all_neg",
    )
    points_df = _cumulative_sum_within_bins(binned_df, by).join(
        offsets_df, [*by, "band"]
    )
    cumulative_exprs = ("tp + pos_above AS tp", "fp + neg_above AS fp")
    return points_df.selectExpr(
        *by, "threshold", "pos", "neg", *cumulative_exprs, "all_pos", "all_neg"
    )


def roc_area(
    scored: DataFrame,
    by: Sequence[str],
    cuts: Sequence[float] | None = None,
    also_sum: Sequence[str] = (),
    tallied: bool = False,
    is_large: Column | None = None,
) -> DataFrame:
    """Compute `all_pos`, `all_neg` and `auc_roc` per group. The AUC is null unless both labels occur.

    The AUC is also returned as the exact fraction `auc_numerator / auc_denominator`: each
    positive-negative pair counts 2 if the positive scores higher and 1 on a tie. Within-bin and
    cross-bin pair counts are additive, so unlike `curve_points` this needs no join. Columns in
    `also_sum` are summed in the same pass.

    If `tallied` is true, rows hold pre-aggregated `pos` and `neg` counts instead of a label, which
    skips the shuffle that merges ties. Ties are still allowed, but all rows with the same group and
    score go to one task. If `is_large`, a predicate on the `by` columns, is given, only matching
    groups are split into bins.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("pos", "neg", *also_sum)]
    pos = col("pos")
    neg = col("neg").cast(_COUNT_TYPE)
    # Cast to int: Spark would add a shuffle between a window and an aggregation that share a floating-point key.
    bin_id = col("band").cast("int")
    if is_large is not None:
        bin_id = when(is_large, bin_id).otherwise(0)
    binned_df = _with_score_bin(scored, cuts).withColumn("band", bin_id)
    # Each pair counts 1, plus 1 if the positive's score is >= the negative's, minus 1 if it is <=.
    net_concordant = neg * col("tp").cast(_COUNT_TYPE) - pos.cast(_COUNT_TYPE) * col(
        "fp"
    ).cast(_COUNT_TYPE)
    n_pairs = F.sum("pos").cast(_COUNT_TYPE) * F.sum("neg").cast(_COUNT_TYPE)
    bin_totals_df = (
        _count_within_bins(binned_df, by, also_sum, tallied)
        .groupBy(*by, "band")
        .agg(*sum_exprs, (n_pairs + F.sum(net_concordant)).alias("inside"))
    )
    if is_large is not None:
        # Each group takes few bytes here, so size-based coalescing would put too many in one task.
        bin_totals_df = bin_totals_df.repartition(
            get_shuffle_partitions(scored.sparkSession), *by
        )
    pos_above = F.sum("pos").over(_cumulative_window(by, "band")) - pos
    totals_df = (
        bin_totals_df.withColumn("across", neg * (2 * pos_above).cast(_COUNT_TYPE))
        .groupBy(*by)
        .agg(*sum_exprs, F.sum(col("inside") + col("across")).alias("auc_numerator"))
        .withColumn("auc_denominator", neg * (2 * pos).cast(_COUNT_TYPE))
        .withColumnsRenamed({"pos": "all_pos", "neg": "all_neg"})
    )
    auc = try_divide(col("auc_numerator").cast("double"), "auc_denominator")
    return totals_df.withColumn("auc_roc", auc)


def with_roc_rates(points_df: DataFrame) -> DataFrame:
    """Add `tpr` and `fpr` to `curve_points` output. A rate is null if the group has no rows of its label."""
    return points_df.withColumns(
        {"tpr": try_divide("tp", "all_pos"), "fpr": try_divide("fp", "all_neg")}
    )


def precision_recall_points(points_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the precision-recall curve from `curve_points` output, for groups that have positives."""
    predicted_positives = col("tp") + col("fp")
    return points_df.filter(col("all_pos") > 0).select(
        *by,
        "threshold",
        predicted_positives.alias("n_flagged"),
        (col("tp") / predicted_positives).alias("precision_rate"),
        (col("tp") / col("all_pos")).alias("recall_rate"),
    )


def compute_auc(points_df: DataFrame, by: Sequence[str], *more: Column) -> DataFrame:
    """Compute trapezoidal `auc_pr` and `auc_roc`, plus `more` aggregates, per group of `curve_points`.

    The precision-recall curve starts at recall 0 with the first point's precision. The previous point
    is derived by subtracting a point's own counts from its cumulative counts, so no sort is needed.
    """
    precision_df = points_df.withColumns(
        {
            "precision": expr("tp / (tp + fp)"),
            "previous": expr("try_divide(tp - pos, tp + fp - pos - neg)"),
        }
    )
    pr_sum = "sum(pos * (precision + coalesce(previous, precision)) / 2)"
    roc_sum = "sum(neg * (tp - pos / 2))"
    return precision_df.groupBy(*by).agg(
        expr(f"try_divide({pr_sum}, sum(pos)) AS auc_pr"),
        expr(f"try_divide({roc_sum}, double(sum(pos)) * sum(neg)) AS auc_roc"),
        *more,
    )


def select_best_threshold(points_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select the highest `threshold` that maximizes accuracy for each group of `curve_points`."""
    n_correct = col("tp") + col("all_neg") - col("fp")
    best = F.max(struct(n_correct.alias("n_correct"), "threshold"))
    return points_df.groupBy(*by).agg(best.alias("best")).select(*by, "best.*")


def roc_auc_confidence_interval(
    points_df: DataFrame, by: Sequence[str], z: float = 1.96
) -> DataFrame:
    """Compute each group's ROC AUC, standard error (DeLong et al., 1988) and confidence interval.

    Groups with fewer than two rows of either label are dropped.
    """
    pos, neg, all_pos, all_neg = (
        col(name) for name in ("pos", "neg", "all_pos", "all_neg")
    )
    pos_placement = (all_neg - col("fp") + neg / 2) / all_neg
    neg_placement = (col("tp") - pos / 2) / all_pos

    def weighted_mean(weight: Column, value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    def variance_of_mean(weight: Column, value: Column) -> Column:
        population_variance = (
            weighted_mean(weight, value * value) - weighted_mean(weight, value) ** 2
        )
        return greatest(population_variance, lit(0.0)) / (F.sum(weight) - 1)

    variance = variance_of_mean(pos, pos_placement) + variance_of_mean(
        neg, neg_placement
    )
    estimates_df = (
        points_df.filter((all_pos >= 2) & (all_neg >= 2))
        .groupBy(*by)
        .agg(
            weighted_mean(pos, pos_placement).alias("auc_roc"),
            sqrt(variance).alias("std_error"),
        )
    )
    auc = col("auc_roc")
    margin_of_error = z * col("std_error")
    low = greatest(auc - margin_of_error, lit(0.0))
    high = least(auc + margin_of_error, lit(1.0))
    return estimates_df.withColumns({"auc_low": low, "auc_high": high})


def count_labels(
    scored: DataFrame, *keys: Column | str, more: Sequence[Column] = ()
) -> DataFrame:
    """Count rows labelled 1 (`pos`) and 0 (`neg`) grouped by `keys`, plus the extra aggregates in `more`."""
    weight = "weight" if "weight" in scored.columns else "1"
    return scored.groupBy(*keys).agg(
        expr(f"sum(if(label = 1, {weight}, 0)) AS pos"),
        expr(f"sum(if(label = 0, {weight}, 0)) AS neg"),
        *more,
    )


def with_cumulative_counts(
    counts_df: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Add `tp`, `fp`, `all_pos` and `all_neg` to label counts. Groups must be of bounded size."""
    cumulative_window = _cumulative_window(by, order_col)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts_df.withColumns(
        {
            "tp": F.sum("pos").over(cumulative_window),
            "fp": F.sum("neg").over(cumulative_window),
            "all_pos": F.sum("pos").over(group_window),
            "all_neg": F.sum("neg").over(group_window),
        }
    )


def _with_score_bin(scored: DataFrame, cuts: Sequence[float] | None) -> DataFrame:
    cuts = score_cuts(scored) if cuts is None else cuts
    splits = [-math.inf, *(cuts or [0.0]), math.inf]
    # Adding zero normalizes -0.0 to 0.0, so that the two cannot fall into different bins.
    normalized_df = scored.withColumn("threshold", col("score") + 0.0)
    return Bucketizer(splits=splits, inputCol="threshold", outputCol="band").transform(
        normalized_df
    )


def _count_within_bins(
    binned_df: DataFrame, by: Sequence[str], also_sum: Sequence[str], tallied: bool
) -> DataFrame:
    """Compute cumulative counts within each bin, merging tied scores before the shuffle unless `tallied`."""
    if tallied:
        return _cumulative_sum_within_bins(binned_df, by, has_ties=True)
    sum_exprs = [F.sum(name).alias(name) for name in also_sum]
    return _cumulative_sum_within_bins(
        count_labels(binned_df, *by, "band", "threshold", more=sum_exprs), by
    )


def _cumulative_sum_within_bins(
    counts_df: DataFrame, by: Sequence[str], has_ties: bool = False
) -> DataFrame:
    window = _cumulative_window([*by, "band"], "threshold")
    if has_ties:
        window = window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return counts_df.withColumns(
        {"tp": F.sum("pos").over(window), "fp": F.sum("neg").over(window)}
    )


def _cumulative_window(by: Sequence[str], order_col: str) -> WindowSpec:
    window = Window.partitionBy(*by).orderBy(desc(order_col))
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

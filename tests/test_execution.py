"""Tests for scratch storage, execution helpers and the physical plans of jobs."""

import re
from types import SimpleNamespace

import pytest

from tests.support import executed_plans
from tonescale.catalog import JOBS
from tonescale.execution import (
    map_concurrently,
    materialize,
    get_shared_root,
    repartition_if_small,
)
from tonescale.operators.rejects import validate_lines, get_rejected_lines
from tonescale.plans.training import naive_bayes_validation
from tonescale.sources.tables import read_table


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_repartitions_only_scans_with_too_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 100, numPartitions=cores)
    assert repartition_if_small(partitioned_df) is partitioned_df
    assert (
        repartition_if_small(partitioned_df.coalesce(1)).rdd.getNumPartitions() == cores
    )


def test_map_concurrently_preserves_order_and_propagates_local_properties_and_errors(
    spark,
):
    context = spark.sparkContext
    context.setLocalProperty("test.owner", "me")
    results = map_concurrently(
        spark, lambda n: (n, context.getLocalProperty("test.owner")), range(20)
    )
    assert results == [(n, "me") for n in range(20)]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])


def test_training_unpersists_cached_data(spark, odd_data):
    n_cached_before = len(spark.sparkContext._jsc.getPersistentRDDs())
    naive_bayes_validation(spark, odd_data)
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= n_cached_before


@pytest.fixture
def plan_of(spark, typical_data, capsys):
    def explain(name):
        JOBS[name](spark, typical_data).explain()
        return capsys.readouterr().out

    return explain


def test_top_words_avoids_python_udfs_and_limits_before_final_shuffle(plan_of):
    plan = plan_of("top_words")
    assert "Python" not in plan and re.search(r"WindowGroupLimit .* 10, Partial", plan)
    assert "struct<sentiment:int,title:string,text:string>" in plan
    assert "PushedFilters: [IsNotNull(sentiment)" in plan


@pytest.mark.parametrize(
    "name", ["roc_curve", "metrics_by_product", "auc_by_score_choice"]
)
def test_score_windows_are_partitioned_by_band(plan_of, name):
    partition_specs = re.findall(
        r"Window .*, \[([^\[]*)\], \[threshold#", plan_of(name)
    )
    assert partition_specs and all("band#" in keys for keys in partition_specs)


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("roc_curve", "raw_pos"),
        ("metrics_report", "raw_pos"),
        ("best_threshold", "raw_pos"),
        ("idf_weights", "text"),
    ],
)
def test_large_table_is_scanned_once(spark, typical_data, name, column):
    with executed_plans(spark) as plans:
        JOBS[name](spark, typical_data).collect()
    scans = [
        re.findall(rf"ReadSchema: .*\b{column}:", plan)
        for plan in plans
        if "DeserializeToObject" not in plan
    ]
    assert sum(map(len, scans)) == 1


def test_review_preview_filters_reviews_before_shuffle(spark, typical_data):
    with executed_plans(spark) as plans:
        JOBS["review_preview"](spark, typical_data).collect()
    assert all("In(review_id" in plan for plan in plans if "hashpartitioning" in plan)


def test_mistake_words_deduplicates_without_sort_aggregate(plan_of):
    assert "SortAggregate" not in plan_of("mistake_words")


def test_rejected_lines_are_parsed_once(spark, typical_data, capsys):
    get_rejected_lines(
        validate_lines(read_table(spark, typical_data, "review_lines"))
    ).explain()
    assert capsys.readouterr().out.count("from_csv") == 1


def test_scoring_avoids_joins_and_stems_once(plan_of):
    plan = plan_of("score_reviews")
    assert "Join" not in plan and "BatchEvalPython" not in plan
    assert plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "name", ["explain_scores", "review_keywords", "top_words_by_field"]
)
def test_tokens_are_sorted_once_per_review(plan_of, name):
    assert plan_of(name).count("sort_array") == 1

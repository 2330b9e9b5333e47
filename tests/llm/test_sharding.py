import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
    transform,
)

from tests.llm.support import edge_case_rows, table
from tests.support import assert_same_rows, executed_plans, collect_sorted_rows, run_sql
from tonescale.llm.__main__ import main
from tonescale.llm.sharding import (
    fisher_yates,
    shuffle_into_shards,
    swap_index,
    write_shards,
)

ROWS = [(n, "a copied text" if n % 3 else f"text {n}") for n in range(2003)]


def assert_balanced_and_contiguous(sharded, num_shards):
    slots = sharded.select("shard", "slot").toPandas().groupby("shard").slot
    sizes = [len(slots.groups.get(shard, [])) for shard in range(num_shards)]
    assert set(slots.groups) <= set(range(num_shards)) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots))) for _, shard_slots in slots
    )


def test_fisher_yates_matches_sequential_swaps(spark):
    n, seed = col("n"), col("id")
    cases = spark.range(20).withColumn("n", explode(lit([1, 2, 3, 8, 65, 700])))
    swap_indices_col = transform(
        sequence(lit(0), n - 1), lambda step: swap_index(step, seed)
    )
    for swap_indices, positions in cases.select(
        swap_indices_col, fisher_yates(n, seed)
    ).collect():
        permutation = list(range(len(swap_indices)))
        for i, j in enumerate(swap_indices):
            permutation[i], permutation[j] = permutation[j], permutation[i]
        assert positions == np.argsort(permutation).tolist()


def test_fisher_yates_permutations_are_uniformly_distributed(spark):
    counts = (
        spark.range(12_000)
        .groupBy(fisher_yates(lit(4), col("id")))
        .count()
        .toPandas()["count"]
    )
    assert len(counts) == 24 and ((counts - 500) ** 2 / 500).sum() < 50


@pytest.mark.parametrize(
    "rows", [[], ROWS[:3], ROWS + edge_case_rows()], ids=["empty", "few", "odd"]
)
def test_sharding_assigns_unique_slots_and_preserves_columns(spark, rows):
    documents = table(spark, rows)
    sharded = shuffle_into_shards(
        documents.withColumn("shard", lit("old")), 8, bucket_bytes=200_000
    )
    assert_balanced_and_contiguous(sharded, 8)
    assert_same_rows(sharded.drop("shard", "slot"), documents)


def test_shuffle_order_depends_on_seed_not_input_order(spark):
    def collect_slots(df, seed):
        sharded = shuffle_into_shards(df, 1, seed, bucket_bytes=200_000)
        return [
            slot for _, slot in collect_sorted_rows(sharded.select("doc_id", "slot"))
        ]

    baseline = collect_slots(table(spark, ROWS), 1)
    assert baseline == collect_slots(table(spark, ROWS[::-1]).coalesce(1), 1)
    correlations = np.corrcoef(
        [baseline, collect_slots(table(spark, ROWS), 2), range(len(ROWS))]
    )
    assert np.abs(correlations - np.eye(3)).max() < 0.1


def test_heavily_duplicated_row_does_not_skew_buckets(spark):
    documents = table(spark, ROWS + [(None, None)] * 3000)
    sharded = shuffle_into_shards(documents, 4, bucket_bytes=260_000)
    assert_balanced_and_contiguous(sharded, 4)
    assert_same_rows(sharded.drop("shard", "slot"), documents)
    assert (
        max(
            n
            for _, n in sharded.groupBy(spark_partition_id())
            .agg(count("slot"))
            .collect()
        )
        < 700
    )


def test_shards_are_written_in_slot_order_without_python_udfs(spark, tmp_path):
    sharded = shuffle_into_shards(table(spark, ROWS), 3, bucket_bytes=100_000)
    with executed_plans(spark) as plans:
        write_shards(sharded, str(tmp_path / "shards"))
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = np.concatenate(
            [
                pq.read_table(file)["slot"]
                for file in sorted(shard_dir.glob("*.parquet"))
            ]
        )
        assert len(slots) > 600 and slots.tolist() == list(range(len(slots)))
    assert not any("Python" in plan or "Arrow" in plan for plan in plans)


def test_job_manifest_matches_written_shards(spark, typical_data, tmp_path):
    main(["shuffled_shards", "--data", typical_data, "--output", str(tmp_path)])
    manifest, shards = (
        spark.read.parquet(str(tmp_path / name)) for name in ("result", "shards")
    )
    assert_same_rows(
        manifest.select("doc_id", "shard", "slot"),
        shards.select("doc_id", "shard", "slot"),
    )
    assert_balanced_and_contiguous(manifest, 8)
    sql = "SELECT doc_id, strlen(text) + 1 AS size FROM documents"
    assert_same_rows(manifest.select("doc_id", "size"), run_sql(sql, typical_data))

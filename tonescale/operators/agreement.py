"""Pairwise agreement between an experiment's runs on which reviews they classify correctly."""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, row_number, when

from tonescale.execution import materialize

_COUNT_COLUMNS = ("n_both", "n_only_a", "n_only_b", "n_neither")
_PAIR_COUNT_FIELDS = ("experiment_id", "seat_a", "seat_b", *_COUNT_COLUMNS)
_RUNS_PER_BITMASK = 64


def compare_runs(predictions_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """For each pair of an experiment's runs, count shared reviews that both, one or neither gets right.

    A self-join of the predictions would produce a row per review and pair of runs. Instead, each
    review is aggregated into bitmasks of correct and incorrect runs, indexed by `seat`; duplicate
    predictions set the same bit. The Gram matrix of these bit vectors holds every pair's counts,
    so each task emits only one small matrix per experiment.
    """
    run_index = (
        row_number().over(Window.partitionBy("experiment_id").orderBy("run_id")) - 1
    )
    run_index_df = materialize(
        runs_df.select("experiment_id", "run_id", run_index.alias("seat")), "seats"
    )
    n_masks = math.ceil(
        ((run_index_df.agg(F.max("seat")).first()[0] or 0) + 1) / _RUNS_PER_BITMASK
    )

    is_correct = col("label") == col("prediction")
    run_bit = expr(f"shiftleft(1L, seat % {_RUNS_PER_BITMASK})")
    run_mask_index = expr(f"seat DIV {_RUNS_PER_BITMASK}")
    masks = [
        bit_or(when(outcome & (run_mask_index == i), run_bit).otherwise(0)).alias(
            f"{name}_{i}"
        )
        for name, outcome in (("right", is_correct), ("wrong", ~is_correct))
        for i in range(n_masks)
    ]
    masks_df = (
        predictions_df.join(run_index_df, "run_id")
        .groupBy("experiment_id", "review_id")
        .agg(*masks)
    )
    pairs_df = (
        masks_df.drop("review_id")
        .mapInArrow(
            _count_pair_outcomes,
            ", ".join(f"{name} bigint" for name in _PAIR_COUNT_FIELDS),
        )
        .groupBy("experiment_id", "seat_a", "seat_b")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    for side in "ab":
        run_lookup_df = run_index_df.toDF(
            "experiment_id", f"run_{side}", f"seat_{side}"
        )
        pairs_df = pairs_df.join(run_lookup_df, ["experiment_id", f"seat_{side}"])
    return pairs_df.select("run_a", "run_b", "experiment_id", *_COUNT_COLUMNS)


def _count_pair_outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    gram_matrices = defaultdict(int)
    for batch in batches:
        experiment_ids, *masks = (column.to_numpy() for column in batch.columns)
        packed = np.column_stack(masks).astype("<i8").view(np.uint8)
        for experiment_id in np.unique(experiment_ids):
            rows = packed[experiment_ids == experiment_id]
            bits = np.unpackbits(rows, axis=1, bitorder="little").astype(np.float64)
            gram_matrices[experiment_id] += (bits.T @ bits).astype(np.int64)
    for experiment_id, gram in gram_matrices.items():
        max_runs = len(gram) // 2
        by_outcome = gram.reshape(2, max_runs, 2, max_runs).swapaxes(1, 2)
        a, b = np.nonzero(np.triu(by_outcome.sum(axis=(0, 1)), k=1))
        counts = by_outcome[:, :, a, b].reshape(len(_COUNT_COLUMNS), len(a))
        yield pa.record_batch(
            [np.full(len(a), experiment_id), a, b, *counts], names=_PAIR_COUNT_FIELDS
        )

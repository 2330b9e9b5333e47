"""Verification of candidate cohort pairs: prefix filtering, then exact Jaccard similarity of shingle sets."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tonescale.llm.arrays import group_indices, concat_ranges, group_starts

_SHINGLES_PER_PRODUCT = 2048

# Concatenated shingles from several sets, and the number of shingles from each set.
RaggedArray = tuple[np.ndarray, np.ndarray]


class _Cohort:
    def __init__(self, sets: pa.StructArray):
        field_names = ("set_id", "class_id", "size", "matches", "prefix_length")
        self.ids, self.classes, self.sizes, self.matches, self._n_prefix = (
            sets.field(name).to_numpy() for name in field_names
        )
        self._shingles = sets.field("shingles").flatten().to_numpy()
        self._n_shared = sets.field("shingles").value_lengths().to_numpy()

    def prefixes(self) -> RaggedArray:
        return (
            self._shingles[concat_ranges(group_starts(self._n_shared), self._n_prefix)],
            self._n_prefix,
        )

    def whole(self, mask: np.ndarray) -> RaggedArray:
        return self._shingles[np.repeat(mask, self._n_shared)], self._n_shared * mask


def verify_candidates(
    candidates: DataFrame, blocks: DataFrame, percent: int
) -> DataFrame:
    """Return `(a, b, jaccard)` for the candidate set id pairs with a Jaccard similarity of at least `percent`%."""

    def find_unique_pairs(x: _Cohort, y: _Cohort) -> tuple[np.ndarray, ...]:
        rows, columns, jaccard = _find_similar_pairs(x, y, percent)
        keep_mask = ~np.isin(x.ids[rows], y.ids) | (rows < columns)
        return x.ids[rows[keep_mask]], y.ids[columns[keep_mask]], jaccard[keep_mask]

    return _compare(
        candidates,
        blocks,
        find_unique_pairs,
        {"a": "long", "b": "long", "jaccard": "double"},
    )


def merging_edges(candidates: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """Return edges `(a, b)` connecting the same classes as `verify_candidates`, at most one per cohort member."""

    def build_spanning_forest(x: _Cohort, y: _Cohort) -> tuple[np.ndarray, ...]:
        rows, columns, _ = _find_similar_pairs(x, y, percent)
        classes, endpoints = np.unique(
            [x.classes[rows], y.classes[columns]], return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        roots = np.arange(len(classes))
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            np.minimum.at(roots, endpoints.ravel(), roots[endpoints[::-1]].ravel())
            roots = roots[roots]
        return (
            classes[classes[roots] != classes],
            classes[roots][classes[roots] != classes],
        )

    return _compare(
        candidates, blocks, build_spanning_forest, {"a": "long", "b": "long"}
    )


def _compare(
    candidates: DataFrame,
    blocks: DataFrame,
    compare_fn: Callable,
    schema: dict[str, str],
) -> DataFrame:
    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                compare_fn(_Cohort(x.values), _Cohort(y.values))
                for x, y in zip(batch["x"], batch["y"])
            ]
            yield pa.record_batch(
                list(map(np.concatenate, zip(*results))), list(schema)
            )

    # Join the small side first, since only the first side joined is shuffled once per candidate pair.
    pairs = candidates.join(blocks.toDF("small", "x"), "small").join(
        blocks.toDF("large", "y"), "large"
    )
    return pairs.select("x", "y").mapInArrow(
        compare_batches, ", ".join(map(" ".join, schema.items()))
    )


def _find_similar_pairs(
    x: _Cohort, y: _Cohort, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the `x` indices, `y` indices and Jaccard similarities of similar sets from different classes."""
    passes_prefix_filter = _intersection_sizes(
        x.prefixes(), y.prefixes()
    ) >= np.minimum.outer(x.matches, y.matches)
    pair_mask = passes_prefix_filter & np.not_equal.outer(x.classes, y.classes)
    rows, columns = np.nonzero(pair_mask)
    intersection = _intersection_sizes(
        x.whole(pair_mask.any(axis=1)), y.whole(pair_mask.any(axis=0))
    )[pair_mask]
    union = x.sizes[rows] + y.sizes[columns] - intersection
    is_similar = 100 * intersection >= percent * union
    return (
        rows[is_similar],
        columns[is_similar],
        intersection[is_similar] / union[is_similar],
    )


def _intersection_sizes(x: RaggedArray, y: RaggedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the shingle lists in `x` and `y`."""
    common_shingles = np.intersect1d(x[0], y[0])

    def build_incidence_matrix(
        shingle_lists: RaggedArray, chunk: np.ndarray
    ) -> np.ndarray:
        shingles, lengths = shingle_lists
        in_range_indices = np.flatnonzero(
            (shingles >= chunk[0]) & (shingles <= chunk[-1])
        )
        columns = np.searchsorted(chunk, shingles[in_range_indices])
        in_chunk = chunk[columns] == shingles[in_range_indices]
        matrix = np.zeros((len(lengths), len(chunk)), np.float32)
        matrix[
            group_indices(lengths)[in_range_indices[in_chunk]], columns[in_chunk]
        ] = 1
        return matrix

    counts = np.zeros((len(x[1]), len(y[1])), np.int64)
    for start in range(0, len(common_shingles), _SHINGLES_PER_PRODUCT):
        chunk = common_shingles[start : start + _SHINGLES_PER_PRODUCT]
        counts += (
            build_incidence_matrix(x, chunk) @ build_incidence_matrix(y, chunk).T
        ).astype(np.int64)
    return counts

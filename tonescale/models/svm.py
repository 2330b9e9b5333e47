"""Linear support vector machine training with MLlib."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tonescale.execution import checkpointed, map_concurrently
from tonescale.models.linear import LinearModel
from tonescale.models.training import TrainingSet
from tonescale.operators.features import TermStatistics, scale_term_vector

# Bounds on the number of non-zero values per training partition. Each task returns a dense gradient
# on every solver iteration, so small partitions are only worthwhile when cores would otherwise be idle.
_FEWEST_VALUES = 1_000_000
_MOST_VALUES = 8_000_000
# Concurrent fits already saturate the cores, so their partitions may be larger by up to this
# factor. Each fit caches its own copy of the non-zero values, at 12 bytes per value.
_MOST_MERGED = 6
_CACHED_VALUES_PER_CORE = 64_000_000

_TASKS_PER_CORE = 4
_MAX_CONCURRENT_FITS = 12
_GRADIENTS_PER_MERGE = 64
_WORTH_SLICING = 0.9

# Label metadata that tells MLlib the problem is binary even if the training data contains only one class.
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class SvmParams:
    """Hyperparameters for the L2-regularized `LinearSVC`. The defaults define the baseline model."""

    reg_param: float = 0.1
    max_iter: int = 100
    tol: float = 1e-6
    fit_intercept: bool = True
    standardization: bool = True


def fit_svm(train: TrainingSet, settings: SvmParams = SvmParams()) -> LinearModel:
    """Minimize the mean hinge loss plus the L2 penalty. If the training set is empty, all margins are 0."""
    return fit_svms(train, [settings])[0]


def fit_svms(train: TrainingSet, candidates: Sequence[SvmParams]) -> list[LinearModel]:
    """Fit one model per candidate, from TF-IDF vectors that are built and checkpointed once.

    If a single fit cannot saturate the cluster, several run concurrently, highest `max_iter` first. Each
    caches its own scaled copy of the vectors, so fits run sequentially when the corpus fills the cluster.
    """
    spark = train.rows.sparkSession
    sorted_candidates = sorted(set(candidates), key=lambda settings: -settings.max_iter)
    with with_vectors(train, len(candidates)) as vectorized_train:
        n_partitions = max(vectorized_train.vectors.rdd.getNumPartitions(), 1)
        cores = spark.sparkContext.defaultParallelism
        n_nonzero = int(train.statistics.doc_freq.sum())
        parallelism = _choose_fit_parallelism(n_nonzero, n_partitions, cores)
        aggregation_depth = max(
            2, math.ceil(math.log(n_partitions, _GRADIENTS_PER_MERGE))
        )
        fit_fn = partial(
            _fit, vectorized_train.vectors, train.statistics, aggregation_depth
        )
        models = dict(
            zip(
                sorted_candidates,
                map_concurrently(spark, fit_fn, sorted_candidates, parallelism),
            )
        )
    return [models[settings] for settings in candidates]


@contextmanager
def with_vectors(train: TrainingSet, n_fits: int) -> Iterator[TrainingSet]:
    """Yield `train` with checkpointed `vectors` for `n_fits` fits. Vectors built here are released on exit."""
    if train.vectors is not None:
        yield train
        return
    cores = train.rows.sparkSession.sparkContext.defaultParallelism
    with checkpointed(_training_vectors(train, cores, n_fits)) as vectors:
        yield replace(train, vectors=vectors)


def _choose_fit_parallelism(values: int, n_partitions: int, cores: int) -> int:
    """Return enough concurrent fits to give every core a task, plus queued tasks if cache capacity allows."""
    cache_limit = max(
        math.ceil(cores / n_partitions),
        cores * _CACHED_VALUES_PER_CORE // max(values, 1),
    )
    return min(
        math.ceil(_TASKS_PER_CORE * cores / n_partitions),
        cache_limit,
        _MAX_CONCURRENT_FITS,
    )


def _select_active_buckets(statistics: TermStatistics) -> np.ndarray:
    """Return the buckets to train on. Unused buckets get zero weight but would add cost to every iteration."""
    if 0 < statistics.n_buckets < _WORTH_SLICING * statistics.width:
        return np.flatnonzero(statistics.doc_freq)
    return np.arange(statistics.width)


def _training_vectors(train: TrainingSet, cores: int, n_fits: int) -> DataFrame:
    """Build labelled TF-IDF vectors. A single fit large enough to use all cores keeps its input partitioning.

    Otherwise the rows are repartitioned into a few partitions, since each partition shuffles a gradient on
    every iteration of every fit. Rows are sorted for determinism, because the solver would amplify the
    floating-point differences caused by a varying row order.
    """
    label = col("label").cast("double").alias("label", metadata=_TWO_CLASSES)
    rows = train.rows
    buckets = _select_active_buckets(train.statistics)
    if len(buckets) < train.statistics.width:
        slicer = VectorSlicer(
            inputCol="all_tf", outputCol="tf", indices=buckets.tolist()
        )
        rows = slicer.transform(rows.withColumnRenamed("tf", "all_tf"))
    vectors = scale_term_vector(rows, train.statistics.idf[buckets], "features").select(
        "row_id", label, "features"
    )
    n_nonzero = int(train.statistics.doc_freq.sum())
    if n_fits > 1 or n_nonzero < cores * _MOST_VALUES:
        small_partition_count = min(cores // n_fits, n_nonzero // _FEWEST_VALUES)
        large_partition_count = math.ceil(
            min(cores / min(n_fits, _MAX_CONCURRENT_FITS), n_nonzero / _MOST_VALUES)
        )
        min_partitions = math.ceil(
            n_nonzero / (_MOST_VALUES * min(n_fits, _MOST_MERGED))
        )
        n_partitions = max(
            1, small_partition_count, large_partition_count, min_partitions
        )
        vectors = vectors.repartition(n_partitions, "row_id").sortWithinPartitions(
            "row_id"
        )
    return vectors.drop("row_id")


def _fit(
    vectors: DataFrame,
    statistics: TermStatistics,
    merge_levels: int,
    settings: SvmParams,
) -> LinearModel:
    weights = np.zeros(statistics.width)
    intercept = 0.0
    if statistics.n_rows:
        model = LinearSVC(
            regParam=settings.reg_param,
            maxIter=settings.max_iter,
            tol=settings.tol,
            fitIntercept=settings.fit_intercept,
            standardization=settings.standardization,
            aggregationDepth=merge_levels,
        ).fit(vectors)
        weights[_select_active_buckets(statistics)], intercept = (
            model.coefficients.toArray(),
            model.intercept,
        )
    seen_buckets = np.flatnonzero(statistics.doc_freq)
    return LinearModel(
        seen_buckets,
        statistics.idf[seen_buckets],
        weights[seen_buckets],
        intercept,
        statistics.width,
    )

"""Spark execution utilities for scratch storage, caching, partitioning and concurrent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonescale.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder until the application ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="tonescale-")
    file_system, path = files.resolve_path(spark, temp_dir)
    file_system.deleteOnExit(path)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch directory in shared storage that is deleted when the application exits."""
    scratch_dir = new_shared_path(spark, prefix)
    file_system, path = files.resolve_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir


def materialize(frame: DataFrame, prefix: str) -> DataFrame:
    """Write `frame` to a scratch Parquet table and read it back. The table is deleted on exit.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size
    statistics, so joins broadcast the table only if it is actually small.
    """
    spark = frame.sparkSession
    table_path = f"{create_scratch_dir(spark, prefix)}/table"
    frame.write.parquet(table_path)
    return spark.read.schema(frame.schema).parquet(table_path)


@contextmanager
def checkpointed(frame: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint `frame` to truncate its lineage, and delete the files when the `with` block exits.

    Unlike `materialize`, this preserves the partitioning.
    """
    spark = frame.sparkSession
    root = get_shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    checkpointed_df = frame.checkpoint()
    checkpoint_file = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    try:
        yield checkpointed_df
    finally:
        file_system, checkpoint_path = files.resolve_path(spark, checkpoint_file)
        file_system.delete(checkpoint_path, True)


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` in memory, spilling to disk, and unpersist it when the `with` block exits."""
    frame.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield frame
    finally:
        frame.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(
    frame: DataFrame, reference_df: DataFrame | None = None
) -> DataFrame:
    """Repartition `frame` across all cores if its partitions would leave at least half of them idle.

    A streaming DataFrame has no partition count; pass a batch read of the same files as `reference_df`.
    """
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        frame if reference_df is None else reference_df
    ).rdd.getNumPartitions()
    return frame.repartition(num_cores) if 2 * num_partitions <= num_cores else frame


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = 8,
) -> list[Result]:
    """Run one Spark job per item in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)

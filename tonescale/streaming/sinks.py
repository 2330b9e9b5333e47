"""Streaming sinks that write to tables using the `availableNow` trigger.

Each call processes the data that arrived since the previous call and then stops, so a scheduler
can refresh a table by calling it again. The checkpoint is stored next to the table, and a failed
run resumes from it.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tonescale.sources import files
from tonescale.sources.merged_table import MergeOnReadTable

# Duplicates can arrive arbitrarily late, so state cannot be evicted with a watermark. RocksDB keeps
# the unbounded state off-heap, and changelog checkpointing keeps commit cost proportional to batch
# size. Row count tracking is disabled because it adds a read to every write.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_OWNER_MARKER_PREFIX = "_stream-"


def append_rows(
    stream: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append the stream's new rows to a Parquet table exactly once, and return the whole table."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    _run_available_now(stream.sparkSession, writer, path)
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def upsert_counts(
    counts: DataFrame,
    keys: Sequence[str],
    path: str,
    keep: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Upsert a streaming aggregation into the table at `path`, and return the whole table.

    Each batch writes only the rows that changed; see `open_count_table` for `keys` and `keep`.
    """
    table = open_count_table(
        counts.sparkSession, path, counts.schema.toDDL(), keys, keep
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.add(f"batch-{batch_id}", batch_df):
            # This replayed batch is already in the table, but must still run to commit the stream's state.
            batch_df.write.format("noop").mode("append").save()

    for_each_batch(counts, path, upsert_batch)
    return table.read()


def open_count_table(
    spark: SparkSession,
    path: str,
    schema: str,
    keys: Sequence[str],
    keep: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> MergeOnReadTable:
    """Open the table that `upsert_counts` maintains at `path`.

    All columns other than `keys` must be non-decreasing counts, so that the maximum per key is the
    latest value. `keep` can prune the table to the rows with the highest counts.
    """

    def get_latest_counts(df: DataFrame) -> DataFrame:
        max_exprs = (F.max(name).alias(name) for name in df.columns if name not in keys)
        return keep(df.groupBy(*keys).agg(*max_exprs)).select(df.columns)

    return MergeOnReadTable(spark, path, schema, get_latest_counts)


def for_each_batch(
    stream: DataFrame, path: str, write_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call `write_batch` with each new micro-batch and its ID to update the table at `path`.

    Batch IDs are only unique within a checkpoint, so the table records its query ID in a marker file.
    If the table or the checkpoint is lost, the run fails instead of skipping batches.
    """
    spark = stream.sparkSession

    def write_if_owner(batch_df: DataFrame, batch_id: int) -> None:
        owner_marker = _OWNER_MARKER_PREFIX + spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        existing_markers = files.list_names_with_prefix(
            spark, path, _OWNER_MARKER_PREFIX
        )
        if not existing_markers and batch_id == 0:
            files.touch(spark, f"{path}/{owner_marker}")
        elif existing_markers != [owner_marker]:
            raise RuntimeError(
                f"{path} does not belong to the checkpoint beside it. Use a new output folder."
            )
        write_batch(batch_df, batch_id)

    _run_available_now(
        spark,
        stream.writeStream.outputMode("update").foreachBatch(write_if_owner),
        path,
    )


def _run_available_now(
    spark: SparkSession, writer: DataStreamWriter, path: str
) -> None:
    writer = writer.option("checkpointLocation", f"{path}_checkpoint").trigger(
        availableNow=True
    )
    with _apply_state_store_config(spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _apply_state_store_config(spark: SparkSession) -> Iterator[None]:
    """Temporarily set state store options the user left unset; a query copies them at startup."""
    unset_keys = [
        key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

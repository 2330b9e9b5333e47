"""Spark runtime helpers for text operators: scratch tables, model broadcasts and Arrow UDFs."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tonescale.execution import materialize
from tonescale.llm.expressions import or_empty
from tonescale.llm.words import SLICE_BYTES, iter_text_slices

Value = TypeVar("Value")

CHUNK_SCHEMA = "part binary, is_last boolean"
_CHUNK_BYTES = 200 << 10


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a `with` block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


@contextmanager
def row_by_row(spark: SparkSession) -> Iterator[None]:
    """Set the Parquet reader, cache and Arrow batch sizes to 1 within a `with` block. Use for large rows."""
    with (
        setting(spark, "spark.sql.parquet.columnarReaderBatchSize", "1"),
        setting(spark, "spark.sql.inMemoryColumnarStorage.batchSize", "1"),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "1"),
    ):
        yield


def split_into_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize batches into small `CHUNK_SCHEMA` rows, which must stay in order for `reassemble_chunks`.

    Streaming multi-megabyte values makes the JVM grow its heap and native buffers, and it releases neither.
    """
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write(batch)
        reader = pa.BufferReader(sink.getvalue())
        while chunk := reader.read(_CHUNK_BYTES):
            yield pa.record_batch(
                {"part": [chunk], "is_last": [reader.tell() == reader.size()]}
            )


def reassemble_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reconstruct the original batches from the output of `split_into_chunks`."""
    chunks = []
    for batch in batches:
        for chunk, is_last in zip(batch["part"], batch["is_last"].to_pylist()):
            chunks.append(chunk.as_buffer())
            if is_last:
                data, chunks = b"".join(chunks), []
                yield pa.ipc.open_stream(data).read_next_batch()


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` as a scratch table in the shared directory, with shuffle file cleanup enabled."""
    with setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize(df, purpose)


def broadcast_value(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast a value of bounded size and return a getter for tasks to call.

    The value is serialized with its class and deserialized once per worker, so its caches persist across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get_value() -> Value:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]

    return get_value


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to batches of about `max_bytes` of unsplit texts. Nulls are passed as empty strings."""

    @arrow_udf(return_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_text_slices(texts, max_bytes)]
        )

    return apply_in_slices(or_empty(text))


def limit_batch_bytes(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most about `max_bytes` in its `text` column, which must be non-null."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], max_bytes):
            yield batch[row_slice]

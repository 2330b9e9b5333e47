"""A persistent index of line hashes, stored as sorted runs with levelled compaction.

A run is a Parquet table bucketed and sorted by hash. Each batch is joined to the runs with a bucketed
sort-merge join, so only compaction ever shuffles the stored data.
"""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tonescale.execution import cached, get_shuffle_partitions
from tonescale.llm.runtime import setting, stored
from tonescale.sources import files

# keeper is set only in the first run that contains the key. Later runs only add to n_docs.
_RUN_SCHEMA = "key binary, keeper bigint, n_docs bigint"


@dataclass(frozen=True)
class Run:
    """A sorted run in the directory `name`, covering batches `first` (inclusive) to `end` (exclusive)."""

    name: str
    first: int
    end: int
    buckets: int


class LineRunStore:
    """A single-writer store of sorted runs under `path`, with batch ids starting at 0.

    Level 0 has one run per batch. Once there are `fan_out` of them, they are compacted into the single run of
    level 1. Each deeper level also holds one run, with `fan_out` times as many batches as the level above.

    A run is live from when its write commits until a compacted run supersedes it, so the writer can safely stop
    at any point. Superseded runs are deleted if this instance wrote them, and ignored otherwise. `buckets`
    applies only to a new index, and should be chosen for its expected final size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int | None = None,
        fan_out: int = 4,
    ):
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2.")
        self._spark = spark
        self._path = path
        self._fan_out = fan_out
        self._buckets = next(
            (run.buckets for run in self.runs()),
            buckets or get_shuffle_partitions(spark),
        )
        self._written: dict[str, str] = {}

    def runs(self) -> list[Run]:
        """Return the live runs, oldest first."""
        committed_runs = (
            Run(name, *map(int, name.split("-")[1:4]))
            for name in files.list_names_with_prefix(self._spark, self._path, "run-")
            if files.exists(self._spark, f"{self._path}/{name}/_SUCCESS")
        )
        live_runs: list[Run] = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.end)):
            if run.first == _next_batch_id(live_runs):
                live_runs.append(run)
        return live_runs

    def add(self, batch_id: int, keys: DataFrame) -> None:
        """Add a batch of `(doc_id, key)` rows for documents that were not in any earlier batch.

        The `keeper` of a new key is the largest `doc_id` in the batch that contains it. Replayed batches are
        ignored, so this method is idempotent and can be used with a stream's `foreachBatch`.
        """
        runs = self.runs()
        if batch_id < _next_batch_id(runs):
            return
        if batch_id > _next_batch_id(runs):
            raise ValueError(
                f"Batch {_next_batch_id(runs)} must be added before batch {batch_id}."
            )
        docs_by_key = keys.select("key", "doc_id").distinct().groupBy("key")
        key_stats = docs_by_key.agg(
            F.max("doc_id").alias("keeper"), count("*").alias("n_docs")
        )
        with cached(key_stats.repartition(self._buckets, "key")) as batch:
            new_keys = batch
            for run in runs:
                new_keys = new_keys.join(
                    self._scan(run).hint("merge"), "key", "left_anti"
                )
            new_keepers = new_keys.select("key", "keeper").hint("merge")
            self._write(
                batch.drop("keeper").join(new_keepers, "key", "left"),
                batch_id,
                batch_id + 1,
            )
        self._compact(batch_id + 1)

    def shared_keys(self, min_docs: int) -> DataFrame:
        """Return a scratch table of `(key, keeper, n_docs)` for keys seen in at least `min_docs` documents so far."""
        runs = self.runs()
        if not runs:
            raise ValueError("No batch has been added yet.")
        with self._trusting_order():
            return stored(
                self._merged(runs).filter(col("n_docs") >= min_docs), "shared-lines"
            )

    def _compact(self, n_batches: int) -> None:
        """Merge all full levels into the first level that has spare capacity."""
        capacity = self._fan_out
        while n_batches % capacity == 0:
            capacity *= self._fan_out
        if capacity == self._fan_out:
            return
        input_runs = [
            run for run in self.runs() if run.end > n_batches - n_batches % capacity
        ]
        self._write(
            self._merged(input_runs).repartition(self._buckets, "key"),
            input_runs[0].first,
            n_batches,
        )
        for run in input_runs:
            if run.name in self._written:
                file_system, run_path = files.resolve_path(
                    self._spark, self._written.pop(run.name)
                )
                file_system.delete(run_path, True)

    def _merged(self, runs: list[Run]) -> DataFrame:
        """Merge the runs from newest to oldest, so that the large older runs are read without a shuffle.

        A union followed by groupBy would miscount: Spark 4.1 skips that shuffle without aligning the buckets.
        """

        def merge(newer: DataFrame, older: DataFrame) -> DataFrame:
            joined = older.hint("merge").join(
                newer.toDF("key", "new_keeper", "n_more"), "key", "full"
            )
            keeper = "coalesce(keeper, new_keeper)"
            n_docs = "coalesce(n_docs, 0) + coalesce(n_more, 0)"
            return joined.selectExpr(
                "key", f"{keeper} AS keeper", f"{n_docs} AS n_docs"
            )

        return reduce(merge, map(self._scan, reversed(runs)))

    def _write(self, entries: DataFrame, first: int, end: int) -> None:
        name = f"run-{first}-{end}-{self._buckets}-{uuid.uuid4().hex}"
        run_path = f"{self._path}/{name}"
        writer = (
            entries.write.format("parquet").bucketBy(self._buckets, "key").sortBy("key")
        )
        with self._trusting_order(), self._table_name() as table:
            writer.option("path", run_path).saveAsTable(table)
        self._written[name] = run_path

    def _scan(self, run: Run) -> DataFrame:
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet "
                f"CLUSTERED BY (key) SORTED BY (key) INTO {run.buckets} BUCKETS LOCATION :folder",
                {"folder": f"{self._path}/{run.name}"},
            )
            return self._spark.table(table)

    def _trusting_order(self) -> AbstractContextManager:
        return setting(
            self._spark, "spark.sql.legacy.bucketedTableScan.outputOrdering", "true"
        )

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing requires a catalog entry. Dropping the table keeps its files."""
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def _next_batch_id(runs: list[Run]) -> int:
    return runs[-1].end if runs else 0

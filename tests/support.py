"""Shared test helpers for DuckDB views, table comparison and small synthetic datasets."""

import json
import os
import random
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonescale.execution import create_scratch_dir
from tonescale.sources.tables import SCHEMAS


def shared_tables_dir(scale: str) -> str:
    """Return the directory of the shared test tables for a scale factor, such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def append_parquet_file(
    data_dir: Path, table_name: str, rows: Iterable[dict] | pa.Table
) -> None:
    """Append one Parquet file to a table's directory. Columns missing from a row are null."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        )
    pq.write_table(
        rows, table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and allowing floating-point error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.null_count == expected_col.null_count, field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-11, err_msg=field.name
            )
        else:
            mismatches = [
                (a, b)
                for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if a != b
            ]
            assert not mismatches[:5], field.name


@contextmanager
def logged_events(spark: SparkSession) -> Iterator[list[dict]]:
    """Capture the Spark events emitted in the `with` block. The yielded list is populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = Path(create_scratch_dir(spark, "events"))
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "plans",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    events = []
    try:
        yield events
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events += map(json.loads, (log_dir / "plans").read_bytes().splitlines())


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of each query in the `with` block. The yielded list is populated on exit."""
    plans = []
    with logged_events(spark) as events:
        yield plans
    plans += [
        event["physicalPlanDescription"]
        for event in events
        if "ExecutionStart" in event["Event"]
    ]


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Capture per-task shuffle read row counts in the `with` block. The yielded list is populated on exit."""
    row_counts = []
    with logged_events(spark) as events:
        yield row_counts
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    row_counts += [
        metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in task_metrics
    ]


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float(((score_diffs > 0) + (score_diffs == 0) / 2).mean())


def write_review_files(data_dir: str, output_dir: Path) -> str:
    """Reconstruct the source CSV files from the `review_lines` table and return their directory."""
    sql = r"""SELECT file_id, string_agg(line, e'\n' ORDER BY line_no) AS content
        FROM review_lines GROUP BY file_id"""
    output_dir.mkdir(exist_ok=True)
    for file in run_sql(sql, data_dir).to_pylist():
        (output_dir / f"{file['file_id']}.csv").write_bytes(file["content"].encode())
    return str(output_dir)


def make_synthetic_reviews(n: int = 600, seed: int = 0) -> list[dict]:
    """Generate prepared reviews from shared filler tokens and sentiment words correlated with the label."""
    rng = random.Random(seed)
    sentiment_words = (
        ["awful", "broken", "dull", "flimsi"],
        ["superb", "sturdi", "fun", "love"],
    )
    rows = []
    for row_id in range(n):
        label = rng.randint(0, 1)
        tokens = [f"filler{rng.randint(0, 40)}" for _ in range(rng.randint(0, 8))]
        tokens += [
            rng.choice(sentiment_words[label ^ (rng.random() < 0.15)]) for _ in range(4)
        ]
        tokens += ["everywher"] * (1 + label)
        split = ("train", "train", "train", "valid", "test")[rng.randrange(5)]
        rows.append(
            {"row_id": row_id, "split": split, "text": " ".join(tokens), "label": label}
        )
    return rows


def to_dense_counts(hashed_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect a small DataFrame of hashed features into a dense term-count matrix and a label array."""
    rows = hashed_df.orderBy("row_id").collect()
    return np.array([row.tf.toArray() for row in rows]), np.array(
        [row.label for row in rows]
    )

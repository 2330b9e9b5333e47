"""Helpers for building small test corpora. All generated text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import run_sql
from tonescale.execution import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    """bucket component_id copy count digest document dropped key lane leaks n position
rank record row score size slice term text_hash ticket""".split()
)


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with internal column names."""
    extra_cols = dict.fromkeys(
        [name for name in CONFLICTING_COLUMNS if f"{name} " not in schema], lit("extra")
    )
    return (
        create_local_df(spark, rows, schema)
        .repartition(3)
        .withColumns(extra_cols | {"odd.name": lit(1)})
    )


def words(n: int, seed: object, alphabet: str = "abcdefghijklmnop") -> list[str]:
    """Generate `n` random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n)]


def random_text(n: int, seed: object, alphabet: str = "abcdefghijklmnop") -> str:
    return " ".join(words(n, seed, alphabet))


def edge_case_rows() -> list[tuple]:
    """Return `(doc_id, text)` rows with nulls, empty and very long texts, duplicate IDs and duplicate rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\n"),
        (9004, "é"),
        (9005, "😀 Ünïcödé text with\x00odd\x1fmarks"),
        (9006, random_text(60_000, "long")),
        (9007, "y" * 20_000),
        *[(9008, random_text(30, "repeated"))] * 2,
        (9008, random_text(30, "same id")),
        (None, random_text(30, "no id")),
        (None, None),
        (-(2**62), random_text(30, "negative")),
    ]


def load_shared_rows(
    data_dir: str, columns: str = "doc_id, text", source: str = "documents"
) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(f"SELECT {columns} FROM {source}", data_dir).to_pylist()
    ]


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, matching the order of `collect_sorted_rows`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )

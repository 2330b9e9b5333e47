"""Schemas and I/O for Parquet input tables, stored at `<data_dir>/<name>.parquet`, and result tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tonescale.sources import files

SCHEMAS = {
    # Raw supplier CSV files, one row per file.
    "export_files": "export_id bigint, origin string, content string",
    # The application's input CSV files, one row per line.
    "review_lines": "line_id bigint, file_id bigint, line_no bigint, line string",
    # The typed review feed. Rows with the same review_id are exact duplicates. Timestamps are UTC.
    "reviews": (
        "review_id bigint, product_id bigint, sentiment int, title string, text string, "
        "posted_at timestamp_ntz, received_at timestamp_ntz"
    ),
    # Cleaned and stemmed reviews with their split. row_id is unique.
    "prepared_reviews": (
        "row_id bigint, text string, label int, sentiment int, labeled_sentiment string, "
        "split string"
    ),
    # The prediction log. Rows with the same run_id and review_id are exact duplicates.
    "scored_reviews": (
        "run_id bigint, review_id bigint, label int, raw_neg double, raw_pos double, "
        "prediction int, scored_at timestamp_ntz"
    ),
    # One row per fitted model in the prediction log. trial is set for hyperparameter search runs.
    "model_runs": (
        "run_id bigint, experiment_id bigint, model string, trial int, reg_param double, "
        "max_iter int, tol double, fit_intercept boolean, standardization boolean"
    ),
    # A linear classifier with no intercept, one row per hash bucket seen in training.
    "linear_model": "bucket bigint, idf double, weight double",
    # Lowercase words removed during text cleaning.
    "stop_words": "word string",
}

MAX_STOP_WORDS = 100_000
MICRO_BATCH_BYTES_PER_CORE = 512 << 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a stream, picking up new files as they are added."""
    path = f"{data_dir}/{table_name}.parquet"
    if files.is_file(spark, path):
        # The file stream source accepts a directory or a glob pattern, but not a single file path.
        path = f"{data_dir}/{{{table_name}.parquet}}"
    return create_file_stream_reader(spark, SCHEMAS[table_name]).parquet(path)


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Create a file stream reader with bounded micro-batches, so a backlog is checkpointed incrementally."""
    max_batch_bytes = MICRO_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    # With the default `maxFileAge`, Spark would skip late files over a week older than the newest file.
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d"
    )


def read_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the sorted stop words. The list is size-limited because query plans embed it as a literal."""
    rows = read_table(spark, data_dir, "stop_words").take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"The stop-word list has more than {MAX_STOP_WORDS} entries.")
    return sorted(row.word for row in rows)


def read_prediction_log(
    spark: SparkSession, data_dir: str, *required_cols: str
) -> DataFrame:
    """Read the logged predictions where `label` and all `required_cols` are non-null.

    `score` is an alias for `raw_pos`, the column that reports use to rank rows.
    """
    log_df = read_table(spark, data_dir, "scored_reviews").withColumn(
        "score", col("raw_pos")
    )
    return log_df.filter(
        " AND ".join(
            f"{col_name} IS NOT NULL" for col_name in ("label", *required_cols)
        )
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with `df` as Parquet and return a DataFrame that reads the written files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

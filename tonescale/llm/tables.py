"""Schemas and reader for the corpus tables, each stored at `<data_dir>/<name>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

SCHEMAS = {
    # Corpus documents. lang is the document's language, if known.
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Binary (0 or 1) labels for a subset of the documents.
    "labels": "doc_id bigint, quality int, toxic int",
    # Evaluation items that must be excluded from training data.
    "benchmark": "item_id bigint, text string",
    # Crawled web pages.
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether a row is in the 20% holdout split, based on a hash of `doc_id`. Null if `doc_id` is null."""
    return crc32(col("doc_id").cast("string")) % 5 == 0

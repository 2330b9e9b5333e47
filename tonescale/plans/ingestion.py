"""Ingestion jobs: merge supplier exports, quarantine rejected lines and write prepared splits."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tonescale.execution import new_shared_path, repartition_if_small
from tonescale.functions.splits import SPLITS
from tonescale.operators import corpus, rejects
from tonescale.sources import review_csv, split_store
from tonescale.sources.review_csv import EXPORT_DIALECT, CsvDialect
from tonescale.sources.tables import read_stop_words, read_table, write_table


def merge_exports(
    spark: SparkSession, export_paths: str | list[str], output_dir: str
) -> DataFrame:
    """Merge supplier exports into the `merged_csv` dataset, then read it back and return it."""
    csv_path = f"{output_dir}/merged_csv"
    review_csv.write_reviews(
        review_csv.read_reviews(spark, export_paths, EXPORT_DIALECT), csv_path
    )
    return review_csv.read_reviews(spark, csv_path)


def read_complete_records(
    spark: SparkSession, csv_path: str, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Read review CSV files and drop records with a null sentiment, title or text."""
    return corpus.drop_incomplete(review_csv.read_reviews(spark, csv_path, dialect))


def audit_lines(
    lines_df: DataFrame, output_dir: str, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Write the raw lines of incomplete records to `quarantine` and count them by file and reject reason."""
    validated_df = rejects.validate_lines(lines_df, dialect)
    write_table(rejects.get_rejected_lines(validated_df), f"{output_dir}/quarantine")
    return rejects.reject_counts(validated_df)


def csv_reject_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report rejected record counts by input file and reason, and quarantine the rejected lines."""
    output_dir = output_dir or new_shared_path(spark, "rejects")
    return audit_lines(read_table(spark, data_dir, "review_lines"), output_dir)


def prepared_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate, clean and stem the complete reviews, assign splits and write the result for training.

    The output directory contains a `prepared_reviews` table, so it can be used as another job's `data_dir`.
    """
    path = f"{output_dir or new_shared_path(spark, 'corpus')}/prepared_reviews.parquet"
    complete_df = repartition_if_small(
        corpus.drop_incomplete(read_table(spark, data_dir, "reviews"))
    )
    split_store.write_splits(
        corpus.prepare_keyed_reviews(complete_df, read_stop_words(spark, data_dir)),
        path,
    )
    return split_store.read_splits(spark, path)


def stored_split_sizes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write prepared reviews partitioned by split, reload each split and report its size and class balance."""
    path = f"{output_dir or new_shared_path(spark, 'stored')}/splits"
    split_store.write_splits(read_table(spark, data_dir, "prepared_reviews"), path)
    split_dfs = (split_store.read_split(spark, path, split) for split in SPLITS)
    return corpus.split_sizes(reduce(DataFrame.unionByName, split_dfs))

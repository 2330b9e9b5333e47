"""Read and write prepared reviews as Parquet partitioned by split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonescale.sources.tables import SCHEMAS


def write_splits(prepared: DataFrame, path: str) -> None:
    """Write all splits in one pass. Static overwrite also removes the partitions of splits that are now empty."""
    writer = prepared.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("split").parquet(path)


def read_splits(spark: SparkSession, path: str) -> DataFrame:
    """Read all splits. Filtering on `split` enables partition pruning."""
    return spark.read.schema(SCHEMAS["prepared_reviews"]).parquet(path)


def read_split(spark: SparkSession, path: str, split: str) -> DataFrame:
    """Read a single split without scanning the other partitions."""
    return read_splits(spark, path).filter(col("split") == split)

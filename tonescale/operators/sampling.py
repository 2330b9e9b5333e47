"""Deterministic stratified sampling with exactly equal numbers of positive and negative reviews."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    expr,
    least,
    lit,
    md5,
    substring,
)

from tonescale.execution import materialize, get_shuffle_partitions
from tonescale.functions.labels import NEGATIVE_CODE, POSITIVE_CODE
from tonescale.functions.numeric import sum_where
from tonescale.operators.corpus import REVIEW_FIELDS

_RANGES_PER_PARTITION = 30
_MAX_RANGE_DIGITS = 4


def sample_balanced(
    reviews: DataFrame, percent: int = 10, salt: str = "sample"
) -> DataFrame:
    """Sample `percent` of the distinct positive and negative reviews, half from each class.

    Selects the reviews with the smallest salted MD5 digest of their ID in each class. If one class is
    too small, both quotas are reduced. Digests are uniformly distributed, so their hex prefixes split
    a class into evenly sized ranges. Counting IDs per range gives each range's quota, in a table of at
    most 131,072 rows. Only texts in ranges with a quota are shuffled, and no class is fully sorted.
    """
    target_num_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(
        reviews.sparkSession
    )
    prefix_length = min(math.ceil(math.log(target_num_ranges, 16)), _MAX_RANGE_DIGITS)
    sentiment = col("sentiment")
    range_size = col("count")
    labelled = (
        reviews.filter(sentiment.isin(NEGATIVE_CODE, POSITIVE_CODE))
        .select("review_id", *REVIEW_FIELDS)
        .withColumn(
            "digest", md5(concat(lit(f"{salt}:"), col("review_id").cast("string")))
        )
        .withColumn("digest_range", substring("digest", 1, prefix_length))
    )
    range_key = ["sentiment", "digest_range"]
    distinct_ids = labelled.select("review_id", *range_key).distinct()
    range_counts = materialize(
        distinct_ids.groupBy(*range_key).count(), "digest-ranges"
    )

    class_sizes = (
        sum_where(sentiment == code, range_size)
        for code in (NEGATIVE_CODE, POSITIVE_CODE)
    )
    class_quota = range_counts.agg(
        least(expr(f"sum(count) * {percent:d} DIV 200"), *class_sizes)
    )
    offset = (
        F.sum(range_size).over(Window.partitionBy("sentiment").orderBy("digest_range"))
        - range_size
    )
    quotas = range_counts.withColumn("before", offset).select(
        *range_key, (class_quota.scalar() - col("before")).alias("quota")
    )

    candidates = labelled.join(
        broadcast(quotas.filter(col("quota") > 0)), range_key
    ).distinct()
    row_number = F.row_number().over(
        Window.partitionBy(*range_key).orderBy("digest", "review_id")
    )
    sampled = candidates.withColumn("position", row_number).filter(
        col("position") <= col("quota")
    )
    return sampled.select("review_id", *REVIEW_FIELDS)

"""Hashed TF-IDF features for preprocessed text.

Each row stores its raw term counts in a sparse `tf` vector. Fitting on a corpus produces one small
table of per-bucket counts, whose size depends on the number of features rather than the row count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import ElementwiseProduct, HashingTF, Tokenizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    lit,
    log,
    unwrap_udt,
)

from tonescale.functions.numeric import sum_where

NUM_FEATURES = 50_000

# Sentinel bucket added exactly once to every row, so its counts are row counts.
ROW_COUNT_BUCKET = -1


def with_feature_tokens(df: DataFrame) -> DataFrame:
    """Add `tokens` by lowercasing `text` and splitting it on every whitespace character.

    Leading and interior empty tokens are kept and trailing ones are dropped. Empty text yields a
    single empty token.
    """
    return Tokenizer(inputCol="text", outputCol="tokens").transform(df)


def hash_tokens(df: DataFrame, num_features: int, output_col: str = "tf") -> DataFrame:
    """Add a sparse vector that counts the row's `tokens` per hash bucket."""
    # SQL's `hash` handles a string's trailing bytes differently and would produce different buckets.
    return HashingTF(
        inputCol="tokens", outputCol=output_col, numFeatures=num_features
    ).transform(df)


def hash_text(df: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Replace `text` with its term frequency vector, `tf`."""
    return hash_tokens(with_feature_tokens(df), num_features).drop("text", "tokens")


def with_bucket(df: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Add the `bucket` that each row's single `token` hashes to."""
    hashed = hash_tokens(
        df.withColumn("tokens", array("token")), num_features, "one_hot"
    )
    # The fallback is never used. It stops joins from adding a null check that would hash every token twice.
    bucket = coalesce(unwrap_udt("one_hot")["indices"][0], lit(ROW_COUNT_BUCKET))
    return hashed.select(*df.columns, bucket.alias("bucket"))


def unpack_term_vector(hashed: DataFrame) -> DataFrame:
    """Replace the `tf` vector with two parallel arrays, `buckets` and `counts`."""
    unwrapped = hashed.withColumn("tf", unwrap_udt("tf"))
    array_cols = {
        "buckets": col("tf.indices"),
        "counts": col("tf.values").cast("array<int>"),
    }
    return unwrapped.withColumns(array_cols).drop("tf")


def scale_term_vector(
    hashed: DataFrame, factors: np.ndarray, output_col: str
) -> DataFrame:
    """Add the element-wise product of the `tf` vector and `factors`."""
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(factors), inputCol="tf", outputCol=output_col
    )
    return scaler.transform(hashed)


def with_linear_score(
    hashed: DataFrame, weights: np.ndarray, intercept: float, output_col: str
) -> DataFrame:
    """Add `intercept` plus the dot product of `tf` and `weights`, without a join or a shuffle."""
    terms = unwrap_udt(output_col)["values"]
    score = aggregate(terms, lit(float(intercept)), lambda acc, term: acc + term)
    return scale_term_vector(hashed, weights, output_col).withColumn(output_col, score)


def inverse_document_frequency(n_rows: Column, doc_freq: Column) -> Column:
    """Return the smoothed IDF of a term that occurs in `doc_freq` of `n_rows` training rows."""
    return log((n_rows + 1) / (doc_freq + 1))


def compute_bucket_counts(hashed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `doc_freq` and term counts `tf_negative` and `tf_positive` per group and non-empty bucket.

    The same aggregation counts rows under `ROW_COUNT_BUCKET`, so a single pass over a batch or a
    stream yields all the statistics needed for IDF and naive Bayes.
    """
    terms = arrays_zip(
        array_prepend("buckets", ROW_COUNT_BUCKET), array_prepend("counts", 1)
    )
    exploded = unpack_term_vector(hashed).select(
        *by, "label", inline(terms).alias("bucket", "tf")
    )
    return exploded.groupBy(*by, "bucket").agg(
        count("*").alias("doc_freq"),
        sum_where(col("label") == 0, "tf").alias("tf_negative"),
        sum_where(col("label") == 1, "tf").alias("tf_positive"),
    )


def with_idf(bucket_counts: DataFrame) -> DataFrame:
    """Add `idf` to ungrouped `compute_bucket_counts` output and drop the row-count sentinel."""
    is_row_count = col("bucket") == ROW_COUNT_BUCKET
    n_rows = coalesce(
        bucket_counts.agg(sum_where(is_row_count, "doc_freq")).scalar(), lit(0)
    )
    idf = inverse_document_frequency(n_rows, col("doc_freq"))
    return bucket_counts.filter(~is_row_count).withColumn("idf", idf)


@dataclass(frozen=True, eq=False)
class TermStatistics:
    """One group of `compute_bucket_counts` as dense arrays. `rows` and `term_freq` are indexed by label."""

    rows: np.ndarray
    doc_freq: np.ndarray
    term_freq: np.ndarray

    @classmethod
    def of(
        cls, hashed: DataFrame, num_features: int = NUM_FEATURES
    ) -> "TermStatistics":
        """Compute statistics from labelled `tf` vectors."""
        return cls.from_counts(compute_bucket_counts(hashed).toArrow(), num_features)

    @classmethod
    def from_counts(
        cls, bucket_counts: pa.Table, num_features: int = NUM_FEATURES
    ) -> "TermStatistics":
        """Build dense arrays from collected `compute_bucket_counts` rows."""
        dense = np.zeros((3, num_features + 1), np.int64)
        dense[:, bucket_counts["bucket"].to_numpy()] = [
            bucket_counts[name].to_numpy()
            for name in ("doc_freq", "tf_negative", "tf_positive")
        ]
        return cls(
            dense[1:, ROW_COUNT_BUCKET],
            dense[0, :num_features],
            dense[1:, :num_features],
        )

    @property
    def width(self) -> int:
        return len(self.doc_freq)

    @property
    def n_rows(self) -> int:
        return int(self.rows.sum())

    @property
    def n_buckets(self) -> int:
        """The number of non-empty buckets."""
        return int(np.count_nonzero(self.doc_freq))

    @property
    def idf(self) -> np.ndarray:
        return np.log((self.n_rows + 1) / (self.doc_freq + 1))

    def __add__(self, other: "TermStatistics") -> "TermStatistics":
        return TermStatistics(
            self.rows + other.rows,
            self.doc_freq + other.doc_freq,
            self.term_freq + other.term_freq,
        )


def tfidf_terms(hashed: DataFrame, idf: np.ndarray) -> DataFrame:
    """Return TF-IDF vectors in long format: one row per input row and `bucket`, with `tf` and `tfidf`."""
    passthrough_cols = hashed.drop("tf").columns
    unpacked = unpack_term_vector(scale_term_vector(hashed, idf, "features"))
    terms = arrays_zip("buckets", "counts", unwrap_udt("features")["values"])
    return unpacked.select(
        *passthrough_cols, inline(terms).alias("bucket", "tf", "tfidf")
    )

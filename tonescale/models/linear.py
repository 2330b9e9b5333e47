"""A linear classifier over hashed TF-IDF features, with scoring, explanation and persistence."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, row_number

from tonescale.execution import get_shuffle_partitions
from tonescale.functions.labels import predicted_label
from tonescale.functions.stemming import build_model_text
from tonescale.operators.features import (
    NUM_FEATURES,
    hash_text,
    with_linear_score,
    with_bucket,
    with_feature_tokens,
)
from tonescale.operators.tokens import count_term_frequencies


@dataclass(frozen=True, eq=False)
class LinearModel:
    """Stores the `idf` and `weight` of each bucket seen in training; all other buckets have zero weight."""

    buckets: np.ndarray
    idf: np.ndarray
    weight: np.ndarray
    intercept: float = 0.0
    width: int = NUM_FEATURES

    @classmethod
    def from_table(cls, table: DataFrame, width: int = NUM_FEATURES) -> "LinearModel":
        """Load a model from a table of `bucket`, `idf`, `weight` and optional `intercept`, unique on `bucket`.

        A `width` column, as written by `save`, overrides the `width` argument.
        """
        if "width" in table.columns:
            width = table.agg(F.max("width")).first()[0] or width
        rows = table.limit(width + 1).toArrow()
        buckets, idf, weight = (
            rows[name].to_numpy() for name in ("bucket", "idf", "weight")
        )
        if not ((buckets >= 0) & (buckets < width)).all():
            raise ValueError(f"The model table has buckets outside 0 to {width - 1}.")
        if len(np.unique(buckets)) < len(buckets):
            raise ValueError("The model table has several rows for one bucket.")
        has_intercept = "intercept" in table.columns and len(rows) > 0
        return cls(
            buckets,
            idf,
            weight,
            rows["intercept"][0].as_py() if has_intercept else 0.0,
            width,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by `save`."""
        return cls.from_table(spark.read.parquet(path))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per `bucket` seen in training, with its `idf`, `weight` and the model's `intercept`."""
        columns = {
            "bucket": self.buckets.astype(np.int32),
            "idf": self.idf,
            "weight": self.weight,
        }
        return spark.createDataFrame(pa.table(columns)).withColumn(
            "intercept", lit(self.intercept)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted feature parameters and classifier weights to a single Parquet table."""
        table = self.to_table(spark).withColumn("width", lit(self.width))
        table.write.mode("overwrite").parquet(path)

    def with_margin(self, hashed: DataFrame, output_col: str) -> DataFrame:
        """Add the signed margin of each row's `tf` vector; higher values favor the positive class."""
        tf_weights = np.zeros(self.width)
        tf_weights[self.buckets] = self.idf * self.weight
        return with_linear_score(hashed, tf_weights, self.intercept, output_col)

    def predict(self, hashed: DataFrame) -> DataFrame:
        """Add the margin as `raw_pos`, its negation as `raw_neg`, and the `prediction`."""
        margin = col("raw_pos")
        return self.with_margin(hashed, "raw_pos").withColumns(
            {"raw_neg": -margin, "prediction": predicted_label(-margin, margin)}
        )

    def predict_reviews(
        self, reviews: DataFrame, stop_words: Sequence[str]
    ) -> DataFrame:
        """Preprocess raw reviews as in training and run `predict`, dropping rows with a null title or text."""
        valid_reviews = reviews.filter(
            col("title").isNotNull() & col("text").isNotNull()
        )
        prepared = valid_reviews.withColumn("text", build_model_text(stop_words))
        return self.predict(hash_text(prepared, self.width))

    def explain(self, prepared: DataFrame, k: int = 3) -> DataFrame:
        """Return each prepared row's `score` and its top `k` tokens by absolute `contribution`."""
        spark = prepared.sparkSession
        # Repartition before tokenizing so the window below does not have to shuffle every token.
        texts = prepared.select("row_id", "text").repartition(
            get_shuffle_partitions(spark), "row_id"
        )
        terms = count_term_frequencies(with_feature_tokens(texts), ["row_id"], "tokens")
        weighted = with_bucket(terms, self.width).join(
            broadcast(self.to_table(spark)), "bucket"
        )
        contributions = weighted.selectExpr(
            "row_id", "token", "tf * idf * weight AS contribution"
        )

        rank_window = Window.partitionBy("row_id").orderBy(
            F.abs("contribution").desc(), "token"
        )
        total_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = contributions.select(
            "row_id",
            row_number().over(rank_window).alias("token_rank"),
            "token",
            "contribution",
            F.sum("contribution").over(total_window).alias("score"),
        )
        return ranked.filter(col("token_rank") <= k)

"""Multinomial naive Bayes on TF-IDF features.

Each per-label feature sum is the label's term count times the term's IDF. The model can therefore be
derived from the statistics already collected for IDF, with no extra pass over the data. The statistics
are additive, so folds or streaming micro-batches can be merged without rescanning their rows.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tonescale.functions.labels import predicted_label
from tonescale.operators.features import (
    TermStatistics,
    compute_bucket_counts,
    with_linear_score,
)


@dataclass(frozen=True)
class NaiveBayesModel:
    """A naive Bayes classifier derived from `statistics`. Its arrays are indexed by label, then by bucket."""

    statistics: TermStatistics
    smoothing: float = 1.0

    @property
    def feature_sums(self) -> np.ndarray:
        return self.statistics.term_freq * self.statistics.idf

    @property
    def log_theta(self) -> np.ndarray:
        return self._log_shares(self.feature_sums)

    @property
    def log_prior(self) -> np.ndarray:
        return self._log_shares(self.statistics.rows)

    def predict(self, hashed: DataFrame) -> DataFrame:
        """Add each label's joint log-likelihood, as `raw_neg` and `raw_pos`, and the `prediction`."""
        weights = self.log_theta * self.statistics.idf
        for label, output_col in enumerate(("raw_neg", "raw_pos")):
            hashed = with_linear_score(
                hashed, weights[label], self.log_prior[label], output_col
            )
        return hashed.withColumn(
            "prediction", predicted_label(col("raw_neg"), col("raw_pos"))
        )

    def with_margin(self, hashed: DataFrame, output_col: str) -> DataFrame:
        """Add the log-odds of the positive label, which unlike `raw_pos` are not dominated by text length."""
        (theta_neg, theta_pos), (prior_neg, prior_pos) = self.log_theta, self.log_prior
        weights = (theta_pos - theta_neg) * self.statistics.idf
        return with_linear_score(hashed, weights, prior_pos - prior_neg, output_col)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per bucket for each label seen in training, with priors normalized over those labels."""
        labels = np.flatnonzero(self.statistics.rows)
        width = self.statistics.width
        columns = {
            "label": labels.repeat(width).astype(np.int32),
            "bucket": np.tile(np.arange(width, dtype=np.int32), len(labels)),
            "feature_sum": self.feature_sums[labels].ravel(),
            "log_theta": self.log_theta[labels].ravel(),
            "log_prior": self._log_shares(self.statistics.rows[labels]).repeat(width),
        }
        return spark.createDataFrame(pa.table(columns))

    def _log_shares(self, counts: np.ndarray) -> np.ndarray:
        smoothed = counts + self.smoothing
        return np.log(smoothed / smoothed.sum(axis=-1, keepdims=True))


def compute_statistics_by_key(
    hashed: DataFrame, key_col: str, widths: Mapping[int, int]
) -> dict[int, TermStatistics]:
    """Compute term statistics per `key_col` value in a single pass. `widths` maps each key to its feature count."""
    counts = compute_bucket_counts(hashed, [key_col]).toArrow()
    return {
        key: TermStatistics.from_counts(counts.filter(pc.field(key_col) == key), width)
        for key, width in widths.items()
    }


def predict_by_key(
    hashed: DataFrame, key_col: str, models: Mapping[int, NaiveBayesModel]
) -> DataFrame:
    """Return each row's `label`, log-odds `score` and `prediction`, using the model for its `key_col` value."""
    scores = []
    for key, model in models.items():
        hashed = model.with_margin(hashed, f"margin_{key}")
        scores.append(when(col(key_col) == key, col(f"margin_{key}")))
    scored = hashed.select(key_col, "label", coalesce(*scores).alias("score"))
    return scored.withColumn("prediction", predicted_label(lit(0.0), col("score")))

"""The training set and prediction interface shared by all classifiers."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from tonescale.execution import cached, repartition_if_small
from tonescale.functions.splits import in_split
from tonescale.operators.features import NUM_FEATURES, TermStatistics, hash_text


class Classifier(Protocol):
    def predict(self, hashed: DataFrame) -> DataFrame:
        """Add `raw_neg`, `raw_pos` and `prediction` to rows with a `tf` vector."""


@dataclass(frozen=True)
class TrainingSet:
    """Rows of `row_id`, `label` and `tf`, with term statistics computed from those rows only.

    `vectors` holds the same rows in the SVM input format, if they have already been materialized.
    """

    rows: DataFrame
    statistics: TermStatistics
    vectors: DataFrame | None = None

    @classmethod
    def of(cls, hashed: DataFrame, width: int = NUM_FEATURES) -> "TrainingSet":
        return cls(hashed, TermStatistics.of(hashed, width))


def hash_splits(
    prepared: DataFrame, *splits: str, width: int = NUM_FEATURES
) -> DataFrame:
    """Return the `row_id`, `split`, `label` and hashed `tf` vector of the prepared rows in the given splits."""
    rows = prepared.filter(in_split(*splits)).select("row_id", "split", "label", "text")
    return hash_text(repartition_if_small(rows), width)


@contextmanager
def training_set(
    prepared: DataFrame, width: int = NUM_FEATURES
) -> Iterator[TrainingSet]:
    """Yield the train split, hashed once and cached for the duration of the context."""
    with cached(hash_splits(prepared, "train", width=width).drop("split")) as hashed:
        yield TrainingSet.of(hashed, width)

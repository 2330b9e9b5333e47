"""Four-stage sentiment pipeline that turns review CSV files into a tuned classifier.

    explore   CSV files     -> class counts and top words per class
    prepare   CSV files     -> stored splits and their sizes
    compare   stored splits -> validation report for the baseline models
    tune      stored splits -> search trials, the best model, and its validation and test report

Each stage writes its tables to its own subdirectory of the output directory, so the stages can run
together or in separate batches. On completion, a stage writes a success marker to each of its
tables. Overwriting a table deletes its marker, so a partially written stage is never treated as
complete.
"""

import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cache

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tonescale.execution import repartition_if_small
from tonescale.functions.numeric import sum_where
from tonescale.functions.splits import SPLITS, SplitConfig, in_split
from tonescale.models.search import TRIALS
from tonescale.models.svm import with_vectors
from tonescale.models.training import TrainingSet, hash_splits, training_set
from tonescale.operators import corpus, words
from tonescale.operators.features import NUM_FEATURES
from tonescale.operators.metrics import METRICS
from tonescale.plans.ingestion import read_complete_records
from tonescale.plans.reporting import REPORT_KEY, Report
from tonescale.plans.training import BASELINES, validate_baselines
from tonescale.plans.tuning import write_holdout_report, tune_svm
from tonescale.sources import files, split_store
from tonescale.sources.review_csv import CsvDialect
from tonescale.sources.tables import write_table

STAGE_TABLES = {
    "explore": ("class_counts", "top_words"),
    "prepare": ("splits", "split_sizes"),
    "compare": Report._fields,
    "tune": ("trials", "best_settings", "model", *Report._fields),
}
STAGES = tuple(STAGE_TABLES)

_SUCCESS_MARKER_PREFIX = "_finished-"

logger = logging.getLogger(__name__)


class IncompleteStageError(RuntimeError):
    """Raised when a required stage's output is missing, partial or built from stale splits."""


@dataclass(frozen=True)
class Application:
    """Pipeline configuration and runner for a single output directory.

    `input_path` is required only by the stages that read the CSV files. `stop_words` defaults to
    Spark's English list.
    """

    spark: SparkSession
    output_dir: str
    input_path: str | None = None
    stop_words: Sequence[str] | None = None
    width: int = NUM_FEATURES
    models: Sequence[str] = tuple(BASELINES)
    trials: int = TRIALS
    dialect: CsvDialect = CsvDialect()
    split: SplitConfig = SplitConfig()

    def __post_init__(self) -> None:
        if not self.models or not set(self.models) <= set(BASELINES):
            raise ValueError(f"Choose one or more models from {', '.join(BASELINES)}.")
        if min(self.width, self.trials) < 1:
            raise ValueError("The width and the number of trials must be positive.")

    def run(self, stages: Sequence[str] = STAGES, resume: bool = False) -> None:
        """Run `stages` in pipeline order, skipping completed stages if `resume` is set."""
        with ExitStack() as exit_stack:
            get_features = cache(
                lambda: self._build_features(exit_stack, "tune" in stages)
            )
            stage_runners: dict[str, Callable[[str], None]] = {
                "explore": self._explore,
                "prepare": self._prepare,
                "compare": lambda stage_dir: self._compare(get_features(), stage_dir),
                "tune": lambda stage_dir: self._tune(get_features(), stage_dir),
            }
            for stage in sorted(set(stages), key=STAGES.index):
                if resume and self.is_finished(stage):
                    logger.info("Reusing the stored output of stage %s", stage)
                    continue
                logger.info("Running stage %s", stage)
                stage_runners[stage](f"{self.output_dir}/{stage}")
                marker = f"{_SUCCESS_MARKER_PREFIX}{self._inputs_digest(stage)}-{uuid.uuid4().hex}"
                for table in STAGE_TABLES[stage]:
                    files.touch(
                        self.spark, f"{self.output_dir}/{stage}/{table}/{marker}"
                    )

    def is_finished(self, stage: str) -> bool:
        """Return whether a stage's output is complete and up to date with its settings and splits."""
        return (self._stored_stamp(stage) or "").startswith(self._inputs_digest(stage))

    def table(self, stage: str, name: str) -> DataFrame:
        """Read an output table of a completed stage."""
        if not self.is_finished(stage):
            raise IncompleteStageError(
                f"Run the stage {stage!r} for {self.output_dir} first."
            )
        path = f"{self.output_dir}/{stage}/{name}"
        if name == "splits":
            return split_store.read_splits(self.spark, path)
        return self.spark.read.parquet(path)

    def metrics(self) -> DataFrame:
        """Return confusion counts, metrics and corpus size for the baselines and the tuned model."""
        n_complete = self.table("prepare", "split_sizes").agg(F.sum("n")).scalar()
        reports = self.table("compare", "metrics").unionByName(
            self.table("tune", "metrics")
        )
        count_cols = ("tp", "fp", "tn", "fn")
        return reports.select(
            *REPORT_KEY, n_complete.alias("n_complete"), *count_cols, *METRICS
        )

    def label_summary(self, model: str) -> DataFrame:
        """Count rows per label: in total, per split, and validation rows `model` predicted correctly."""
        sizes_by_label = self.table("prepare", "split_sizes").groupBy(
            col("label").cast("int").alias("label")
        )
        split_counts = (
            sum_where(in_split(split), "n").alias(f"n_{split}") for split in SPLITS
        )
        correct_counts = self.table("compare", "confusion_matrix").filter(
            (col("model") == model) & (col("label") == col("prediction"))
        )
        return (
            sizes_by_label.agg(F.sum("n").alias("n_reviews"), *split_counts)
            .join(
                correct_counts.select("label", col("n").alias("n_correct")),
                "label",
                "left",
            )
            .fillna(0)
        )

    def _explore(self, stage_dir: str) -> None:
        records = self._records()
        group_cols = ["class_name"]
        class_counts = write_table(
            corpus.class_counts(records), f"{stage_dir}/class_counts"
        )
        word_counts = words.word_counts(
            corpus.filter_labeled_reviews(records), group_cols, self._stop_words()
        )
        class_sizes = class_counts.select(*group_cols, col("n").alias("n_reviews"))
        write_table(
            words.top_k_words(word_counts, group_cols).join(class_sizes, group_cols),
            f"{stage_dir}/top_words",
        )

    def _prepare(self, stage_dir: str) -> None:
        prepared = corpus.prepare_unkeyed_records(
            self._records(), self._stop_words(), self.split
        )
        split_store.write_splits(prepared, f"{stage_dir}/splits")
        stored_splits = split_store.read_splits(self.spark, f"{stage_dir}/splits")
        write_table(corpus.split_sizes(stored_splits), f"{stage_dir}/split_sizes")

    def _build_features(self, exit_stack: ExitStack, for_tuning: bool) -> TrainingSet:
        """Build the training features shared by `compare` and `tune`, valid until `exit_stack` closes."""
        train = exit_stack.enter_context(
            training_set(self.table("prepare", "splits"), self.width)
        )
        return (
            exit_stack.enter_context(with_vectors(train, self.trials))
            if for_tuning
            else train
        )

    def _compare(self, train: TrainingSet, stage_dir: str) -> None:
        valid = hash_splits(self.table("prepare", "splits"), "valid", width=self.width)
        validate_baselines(train, valid, self.models, stage_dir)

    def _tune(self, train: TrainingSet, stage_dir: str) -> None:
        prepared = self.table("prepare", "splits")
        best_model, _ = tune_svm(
            train,
            hash_splits(prepared, "valid", width=self.width),
            self.trials,
            stage_dir,
        )
        write_holdout_report(best_model, prepared, stage_dir)

    def _records(self) -> DataFrame:
        if self.input_path is None:
            raise ValueError("The stages explore and prepare need an input path.")
        return repartition_if_small(
            read_complete_records(self.spark, self.input_path, self.dialect)
        )

    def _stop_words(self) -> Sequence[str]:
        if self.stop_words is None:
            return StopWordsRemover.loadDefaultStopWords("english")
        return self.stop_words

    def _stored_stamp(self, stage: str) -> str | None:
        """Return the success marker shared by all of the stage's tables, without its prefix, or None."""
        markers_per_table = (
            set(
                files.list_names_with_prefix(
                    self.spark,
                    f"{self.output_dir}/{stage}/{table}",
                    _SUCCESS_MARKER_PREFIX,
                )
            )
            for table in STAGE_TABLES[stage]
        )
        common_markers = set.intersection(*markers_per_table)
        return (
            common_markers.pop().removeprefix(_SUCCESS_MARKER_PREFIX)
            if common_markers
            else None
        )

    def _inputs_digest(self, stage: str) -> str:
        """Hash the settings a stage depends on, plus the `prepare` marker for `compare` and `tune`."""
        feature_inputs = (self._stored_stamp("prepare"), self.width)
        stage_inputs = {
            "explore": self.dialect,
            "prepare": (self.dialect, self.split),
            "compare": (feature_inputs, sorted(self.models)),
            "tune": (feature_inputs, self.trials),
        }
        return hashlib.sha256(repr(stage_inputs[stage]).encode()).hexdigest()[:32]

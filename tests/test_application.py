import math
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    write_review_files,
)
from tonescale.cli import main
from tonescale.models import svm
from tonescale.operators.features import TermStatistics
from tonescale.plans.application import STAGE_TABLES, Application, IncompleteStageError
from tonescale.plans.common_sql import IS_COMPLETE, RECORDS_CTE, stemmed_cte
from tonescale.sources import split_store


@pytest.fixture(scope="module")
def csv_files(typical_data, tmp_path_factory):
    return write_review_files(typical_data, tmp_path_factory.mktemp("csv"))


@pytest.fixture(scope="module")
def finished(spark, csv_files, tmp_path_factory):
    application = Application(
        spark, str(tmp_path_factory.mktemp("run")), csv_files, trials=3
    )
    application.run()
    return application


def get_modification_times(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def test_full_run_writes_all_tables_and_six_consistent_reports(finished):
    for stage, tables in STAGE_TABLES.items():
        assert not any(finished.table(stage, table).isEmpty() for table in tables)
    reports = {(row.model, row.split): row for row in finished.metrics().collect()}
    validation_reports = [row for row in reports.values() if row.split == "valid"]
    assert (
        len(reports) == 6
        and len({(row.tp + row.fn, row.tn + row.fp) for row in validation_reports}) == 1
    )
    for row in reports.values():
        split_fraction = (row.tp + row.fp + row.tn + row.fn) / row.n_complete
        assert abs(split_fraction - 0.2) < 3 / math.sqrt(row.n_complete)
    assert (
        min(reports["svm", "valid"].auc_roc, reports["tuned_svm", "test"].auc_roc)
        > 0.65
    )


def test_stored_splits_contain_all_complete_records(finished, typical_data):
    sql = f"WITH {RECORDS_CTE}, {stemmed_cte(f'records WHERE {IS_COMPLETE}')} SELECT text, sentiment FROM stemmed"
    stored = finished.table("prepare", "splits").select("text", "sentiment")
    assert_same_rows(stored, run_sql(sql, typical_data))


def test_resuming_finished_run_modifies_no_files(finished):
    mtimes_before = get_modification_times(finished.output_dir)
    replace(finished, input_path=None).run(resume=True)
    assert get_modification_times(finished.output_dir) == mtimes_before


def test_changed_settings_invalidate_only_the_affected_stage(finished):
    reconfigured = replace(finished, trials=4)
    assert [stage for stage in STAGE_TABLES if not reconfigured.is_finished(stage)] == [
        "tune"
    ]


@pytest.mark.parametrize(
    "settings", [{"models": []}, {"models": ["boosting"]}, {"trials": 0}]
)
def test_invalid_settings_are_rejected_before_any_stage_runs(spark, tmp_path, settings):
    with pytest.raises(ValueError):
        Application(spark, str(tmp_path), **settings)


def test_interrupted_stage_is_rerun_and_partial_output_is_not_used(
    spark, finished, csv_files, tmp_path, monkeypatch
):
    application = Application(spark, str(tmp_path), csv_files, models=["naive_bayes"])
    application.run(["prepare", "compare"])
    write_splits = split_store.write_splits

    def write_partial_and_fail(prepared, path):
        write_splits(prepared.where(col("label") == 1), path)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(split_store, "write_splits", write_partial_and_fail)
        application.run(["prepare"])
    with pytest.raises(IncompleteStageError):
        application.run(["compare"], resume=True)

    application.run(["prepare"], resume=True)
    restarted = replace(application, input_path=None)
    assert not restarted.is_finished("compare")
    restarted.run(["prepare", "compare"], resume=True)
    summaries = [
        collect_sorted_rows(run.label_summary("naive_bayes"))
        for run in (restarted, finished)
    ]
    assert summaries[0] == summaries[1]


def test_training_stages_build_features_once_and_clean_up(spark, csv_files, tmp_path):
    application = Application(
        spark, str(tmp_path), csv_files, width=64, models=["svm"], trials=1
    )
    cached_during_fit, original_fit = [], svm._fit

    def fit_spy(*args):
        cached_during_fit.append(
            vectors_spy.call_args.args[0].rows.storageLevel.useMemory
        )
        return original_fit(*args)

    with (
        mock.patch.object(
            svm, "_training_vectors", wraps=svm._training_vectors
        ) as vectors_spy,
        mock.patch.object(TermStatistics, "of", wraps=TermStatistics.of) as stats_spy,
        mock.patch.object(svm, "_fit", fit_spy),
    ):
        application.run(["prepare", "compare", "tune"])
    assert (vectors_spy.call_count, stats_spy.call_count, cached_during_fit) == (
        1,
        1,
        [True, False],
    )
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*"))


def test_cli_accepts_csv_dialect_and_split_options(spark, tmp_path):
    records = [f'{1 + n % 2},"A ""fine"", odd title","text {n}"' for n in range(3000)]
    (tmp_path / "reviews.csv").write_text("\n".join(["Sentiment,Title,Text", *records]))
    command = [
        "run",
        "--input",
        str(tmp_path / "reviews.csv"),
        "--output",
        str(tmp_path),
        "--doubled-quotes",
    ]
    train_texts = []
    for seed in ("1", "2"):
        main(
            [
                *command,
                "--stages",
                "prepare",
                "--resume",
                "--split",
                "80",
                "10",
                "10",
                "--seed",
                seed,
            ]
        )
        splits = split_store.read_splits(
            spark, str(tmp_path / "prepare/splits")
        ).toPandas()
        assert (
            len(splits) == 3000
            and splits.text.str.startswith("fine odd titl text ").all()
        )
        split_fractions = splits.split.value_counts(normalize=True).to_dict()
        assert split_fractions == pytest.approx(
            {"train": 0.8, "valid": 0.1, "test": 0.1}, abs=0.03
        )
        train_texts.append(set(splits.text[splits.split == "train"]))
    assert train_texts[0] != train_texts[1]


def test_cli_runs_individual_stages(spark, csv_files, tmp_path, capsys):
    (tmp_path / "stop.txt").write_text("a\nI\n")
    path_args = ["--input", csv_files, "--output", str(tmp_path / "out")]
    main(
        [
            "run",
            *path_args,
            "--stages",
            "explore",
            "--stop-words",
            str(tmp_path / "stop.txt"),
        ]
    )
    top_words = spark.read.parquet(str(tmp_path / "out/explore/top_words"))
    assert {row.word for row in top_words.where("word_rank = 1").collect()} == {"the"}
    with pytest.raises(SystemExit):
        main(["run", *path_args, "--stages", "tune"])
    assert "Run the stage 'prepare'" in capsys.readouterr().err


@pytest.mark.parametrize("job", ["class_distribution", "stream_daily_class_counts"])
def test_cli_writes_job_result(spark, odd_data, tmp_path, job):
    main(["job", job, "--data", odd_data, "--output", str(tmp_path)])
    assert "class_name" in spark.read.parquet(str(tmp_path / "result")).columns

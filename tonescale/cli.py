"""Command line for the sentiment application and its reporting jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from tonescale.catalog import JOBS
from tonescale.functions.splits import SEED, SplitConfig
from tonescale.models.search import TRIALS
from tonescale.operators.features import NUM_FEATURES
from tonescale.plans.application import STAGES, Application, IncompleteStageError
from tonescale.plans.ingestion import audit_lines, merge_exports
from tonescale.plans.training import BASELINES
from tonescale.sources.review_csv import CsvDialect, read_lines
from tonescale.sources.tables import write_table
from tonescale.streaming.feeds import ingest_csv_files

# Summary table to display for each stage.
_STAGE_SUMMARIES = {
    "explore": "top_words",
    "prepare": "split_sizes",
    "compare": "metrics",
    "tune": "metrics",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Cluster configuration comes from `spark-submit`."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tonescale").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("tonescale").config(
        "spark.ui.enabled", "false"
    )
    try:
        arguments.command(builder.getOrCreate(), arguments)
    except IncompleteStageError as error:
        parser.exit(1, f"{error}\n")


def _run_application(spark: SparkSession, arguments: argparse.Namespace) -> None:
    application = Application(
        spark,
        output_dir=arguments.output,
        input_path=arguments.input,
        stop_words=arguments.stop_words
        and arguments.stop_words.read_text().lower().split(),
        width=arguments.width,
        models=arguments.models,
        trials=arguments.trials,
        dialect=_build_dialect(arguments),
        split=SplitConfig(*arguments.split, seed=arguments.seed),
    )
    application.run(arguments.stages, arguments.resume)
    for stage in arguments.stages:
        application.table(stage, _STAGE_SUMMARIES[stage]).show()


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.name]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result_df = job(
        spark, arguments.data, *([arguments.output] if accepts_output_dir else [])
    )
    if arguments.output:
        result_df = write_table(result_df, f"{arguments.output}/result")
    result_df.show()


def _merge_exports(spark: SparkSession, arguments: argparse.Namespace) -> None:
    merge_exports(spark, arguments.input, arguments.output).show()


def _run_audit(spark: SparkSession, arguments: argparse.Namespace) -> None:
    dialect = _build_dialect(arguments)
    counts_df = audit_lines(
        read_lines(spark, arguments.input, dialect), arguments.output, dialect
    )
    write_table(counts_df, f"{arguments.output}/reject_counts").show(truncate=False)


def _run_ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    ingest_csv_files(
        spark, arguments.input, arguments.output, _build_dialect(arguments)
    ).show()


def _build_dialect(arguments: argparse.Namespace) -> CsvDialect:
    return CsvDialect(
        '"' if arguments.doubled_quotes else "\\",
        arguments.multi_line,
        not arguments.no_header,
    )


def _add_dialect_options(
    parser: argparse.ArgumentParser, multi_line: bool = True
) -> None:
    parser.add_argument(
        "--doubled-quotes",
        action="store_true",
        help='a quote is written "" and not \\"',
    )
    parser.add_argument(
        "--no-header", action="store_true", help="the first line is a record too"
    )
    parser.set_defaults(multi_line=False)
    if multi_line:
        parser.add_argument(
            "--multi-line",
            action="store_true",
            help="quoted fields may hold line breaks",
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tonescale", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run = subparsers.add_parser(
        "run", help="go from review CSV files to a tuned classifier"
    )
    run.add_argument(
        "--input", help="review CSV files; needed by the stages explore and prepare"
    )
    run.add_argument(
        "--output", required=True, help="folder for the tables of all stages"
    )
    run.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    run.add_argument(
        "--resume", action="store_true", help="skip stages that have finished"
    )
    run.add_argument(
        "--models", nargs="+", choices=tuple(BASELINES), default=tuple(BASELINES)
    )
    run.add_argument(
        "--trials", type=int, default=TRIALS, help="size of the random search"
    )
    run.add_argument(
        "--width", type=int, default=NUM_FEATURES, help="number of hashed features"
    )
    run.add_argument(
        "--stop-words", type=Path, help="text file to replace the English list"
    )
    run.add_argument(
        "--split",
        nargs=3,
        type=int,
        default=(),
        metavar="PERCENT",
        help="train, valid and test; 60 20 20",
    )
    run.add_argument("--seed", type=int, default=SEED, help="seed of the split")
    _add_dialect_options(run)
    run.set_defaults(command=_run_application)

    merge = subparsers.add_parser(
        "merge-exports", help="turn supplier exports into review CSV files"
    )
    merge.add_argument(
        "--input", required=True, nargs="+", help="export files or folders"
    )
    merge.add_argument("--output", required=True, help="folder for the combined files")
    merge.set_defaults(command=_merge_exports)

    audit = subparsers.add_parser(
        "audit", help="count and quarantine the incomplete records of CSV files"
    )
    audit.add_argument("--input", required=True, help="review CSV files")
    audit.add_argument(
        "--output", required=True, help="folder for the counts and the quarantine"
    )
    _add_dialect_options(audit, multi_line=False)
    audit.set_defaults(command=_run_audit)

    ingest = subparsers.add_parser(
        "ingest", help="append newly landed CSV files to a typed table"
    )
    ingest.add_argument("--input", required=True, help="folder in which the files land")
    ingest.add_argument(
        "--output", required=True, help="folder for the table and its checkpoint"
    )
    _add_dialect_options(ingest)
    ingest.set_defaults(command=_run_ingest)

    job = subparsers.add_parser(
        "job",
        help="run one job on a folder of Parquet tables",
        epilog="\n".join(
            f"{name}\n    {JOBS[name].__doc__.splitlines()[0]}" for name in JOBS
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    job.add_argument("name", choices=JOBS, metavar="name", help="one of the jobs below")
    job.add_argument("--data", required=True, help="folder that holds the input tables")
    job.add_argument(
        "--output", help="folder for the result and all else that the job stores"
    )
    job.set_defaults(command=_run_job)
    return parser

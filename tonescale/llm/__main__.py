"""Run one corpus job on a folder of Parquet tables."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tonescale.llm.jobs import JOBS


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result. Cluster configuration comes from `spark-submit`."""
    parser = argparse.ArgumentParser(
        prog="tonescale.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=JOBS, metavar="name", help="one of the jobs below"
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for all that the job stores"
    )
    arguments = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName("tonescale")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    job = JOBS[arguments.name]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result_df = job(
        spark, arguments.data, *([arguments.output] if accepts_output_dir else [])
    )
    result_df.write.parquet(f"{arguments.output}/result")


if __name__ == "__main__":
    main()

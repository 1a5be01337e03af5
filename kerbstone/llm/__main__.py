"""Run a corpus job on a folder of Parquet tables and store its result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from kerbstone.llm.queries import JOBS
from kerbstone.session import build_session
from kerbstone.sources.parquet import publish_table, working_tables_removed


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job, write its result to ``OUT/NAME.parquet`` and clean up its intermediate tables."""
    jobs = {job.__name__: job for job in JOBS}
    job_help = "\n".join(f"  {name}: {job.__doc__}" for name, job in jobs.items())
    parser = argparse.ArgumentParser(
        "kerbstone.llm",
        description=__doc__,
        epilog=job_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=jobs, metavar="NAME", help="one of the jobs below"
    )
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    args = parser.parse_args(argv)
    spark = spark or build_session(args.master)
    with working_tables_removed(spark):
        publish_table(jobs[args.name](spark, args.data), args.out, args.name)


if __name__ == "__main__":
    main()

"""Run one corpus job over a data folder."""

from argparse import ArgumentParser
from collections.abc import Sequence

from auditloom.llm.jobs import JOBS
from auditloom.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its full report if ``--output`` is set, and print the first rows."""
    parser = ArgumentParser(prog="python -m auditloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder that holds the input tables"
        )
        subparser.add_argument(
            "--output", help="new folder for the whole report, as Parquet"
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    spark = get_session()
    report = options.job(spark, options.data)
    if options.output:
        report.write.parquet(options.output)
        report = spark.read.parquet(options.output)
    report.show(10, truncate=40)


if __name__ == "__main__":
    main()

"""Run one corpus job on a data folder, and write its whole result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tillhouse.llm.jobs import JOBS
from tillhouse.session import create_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="tillhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "data_dir", help="folder with the input tables, each as <name>.parquet"
        )
        job_parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    args.job(create_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

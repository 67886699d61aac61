"""Run a job by name: ``python -m metrotrek JOB SOURCE [--output FOLDER] [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from metrotrek.catalog import FEED_JOBS, JOBS, Job
from metrotrek.session import build_session
from metrotrek.sources.storage import materialize

_COMMANDS = JOBS | FEED_JOBS


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job, then print the schema, the first rows and the row count of its result."""
    options = vars(_build_parser().parse_args(argv))
    job_name, result_dir, num_rows, max_width = (
        options.pop(name) for name in ("job", "result", "show", "truncate")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("metrotrek").setLevel(logging.INFO)
    result_df = _materialize_result(
        _COMMANDS[job_name](build_session(), **options), result_dir
    )
    result_df.printSchema()
    result_df.show(num_rows, max_width)
    print(f"{result_df.count()} rows")


def _materialize_result(df: DataFrame, result_dir: str | None) -> DataFrame:
    """Materialize the result to ``result_dir``, which must not exist, or to scratch space to avoid recomputation."""
    if result_dir is None:
        return materialize(df)
    df.write.parquet(result_dir, mode="errorifexists")
    return df.sparkSession.read.parquet(result_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="metrotrek", description="Travel-planning data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in _COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--result",
            metavar="FOLDER",
            help="store the result as Parquet in this new folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default 20)",
        )
        subparser.add_argument(
            "--truncate",
            type=int,
            default=20,
            metavar="WIDTH",
            help="cell width (default 20)",
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI argument for each job parameter after the session, inferring types from the defaults."""
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        option = f"--{name.replace('_', '-')}"
        default = parameter.default
        if default is parameter.empty:
            parser.add_argument(name, help=f"the {name} folder")
        elif default is None:
            parser.add_argument(
                option,
                metavar="FOLDER",
                help="where to store the products (default: scratch space)",
            )
        elif isinstance(default, bool):
            parser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=default
            )
        elif isinstance(default, tuple):
            parser.add_argument(
                option,
                type=type(default[0]),
                nargs="+",
                default=default,
                help=f"default {default}",
            )
        else:
            parser.add_argument(
                option, type=type(default), default=default, help=f"default {default}"
            )


if __name__ == "__main__":
    main()

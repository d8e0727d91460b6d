"""Command-line interface for running jobs."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

import blotter
from blotter.runtime import JOBS
from blotter.session import build_session

Jobs = Mapping[str, Callable[..., DataFrame]]

JOB_MODULES = (
    *(
        f"blotter.plans.{name}"
        for name in ("refresh", "integration", "deliveries", "mart", "star")
    ),
    "blotter.sources.delimited",
    *(
        f"blotter.{package}.jobs"
        for package in "integration mart star quality reports matching estimates models streaming".split()
    ),
)


def discover_jobs(modules: Sequence[str] = JOB_MODULES) -> Jobs:
    """Import the modules and return the jobs they register, keyed by name."""
    for module in modules:
        importlib.import_module(module)
    return {
        name: function
        for name, function in JOBS.items()
        if function.__module__ in modules
    }


def build_parser(modules: Sequence[str] = JOB_MODULES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its arguments from the job's signature."""
    parser = argparse.ArgumentParser(prog="blotter", description=blotter.__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, function in discover_jobs(modules).items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            arg_type = int if parameter.annotation is int else str
            if parameter.default is parameter.empty:
                command.add_argument(parameter.name, type=arg_type)
            else:
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=arg_type,
                    default=parameter.default,
                )
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result as Parquet to this new folder",
        )
        command.add_argument(
            "--show",
            type=int,
            default=40,
            metavar="ROWS",
            help="rows to print otherwise",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[str] = JOB_MODULES
) -> None:
    """Run the requested job and print or save its result."""
    arguments = vars(build_parser(modules).parse_args(argv))
    job_name, output_path, num_rows = (
        arguments.pop(key) for key in ("job", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("blotter").setLevel(logging.INFO)
    result = JOBS[job_name](build_session(f"blotter {job_name}"), **arguments)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=False)

"""Run any job or report from the command line, as ``python -m deedbook <job> <folder> [options]``."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from deedbook import plans, streaming
from deedbook.session import build_session
from deedbook.sources.reports import write_report
from deedbook.streaming.runner import Pace

JobRegistry = dict[str, Callable[..., DataFrame]]

_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}


def discover_jobs() -> JobRegistry:
    """Return all jobs in the ``plans`` and ``streaming`` packages, keyed by name."""
    registry = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            registry |= get_module_jobs(importlib.import_module(module.name))
    return registry


def get_module_jobs(module: ModuleType) -> JobRegistry:
    """Return the public functions defined in the module whose first parameters are ``spark, folder``, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def main(
    argv: Sequence[str] | None = None, available: JobRegistry | None = None
) -> None:
    """Run one job and show or save its result."""
    available = available or discover_jobs()
    options = vars(_build_parser(available).parse_args(argv))
    job_name, num_rows, output_path, file_format = (
        options.pop(name) for name in ("job", "show", "save", "save_as")
    )
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))
    result_df = available[job_name](build_session(), **options)
    if output_path:
        write_report(result_df, output_path, file_format)
    else:
        result_df.show(num_rows, truncate=40)


def _build_parser(available: JobRegistry) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="deedbook", description="Run a job or report."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in available.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "folder", help="an export folder, or the output of an earlier job"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result into this new folder instead",
        )
        subparser.add_argument(
            "--save-as", choices=["parquet", "csv", "json"], default="parquet"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if param_type is Pace:
        parser.add_argument("--files-per-batch", type=int)
        parser.add_argument(
            "--interval",
            help="keep running and look for new files this often, e.g. '1 minute'",
        )
        return
    option = "--" + parameter.name.replace("_", "-")
    if param_type is bool:
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=parameter.default
        )
        return
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    is_list = get_origin(param_type) is Sequence
    if is_list:
        param_type = get_args(param_type)[0]
    parser.add_argument(
        option,
        type=_PARSERS.get(param_type, param_type),
        nargs="+" if is_list else None,
        required=parameter.default is parameter.empty,
        default=datetime.now() if parameter.name == "as_of" else parameter.default,
    )

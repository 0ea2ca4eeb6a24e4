"""CLI: `python -m aerosol_qc JOB FOLDER [options]`. Options are generated from each job function's signature."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import datetime
from types import NoneType, UnionType

from aerosol_qc.plans import (
    classification,
    deliveries,
    ingestion,
    outliers,
    profiles,
    quality,
    readings,
    relations,
    upkeep,
)
from aerosol_qc.session import build_session
from aerosol_qc.streaming import readings as reading_streams
from aerosol_qc.streaming import series as series_streams

JOB_MODULES = (
    ingestion,
    deliveries,
    upkeep,
    readings,
    profiles,
    quality,
    relations,
    outliers,
    classification,
    reading_streams,
    series_streams,
)
JOBS = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}


def _get_job_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(function).parameters.items()
        if name != "spark"
    ]


def _add_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add an argument per parameter. Required parameters are positional, and dataclasses expand into their fields."""
    for parameter in _get_job_parameters(function):
        arg_type = parameter.annotation
        if isinstance(arg_type, UnionType):
            (arg_type,) = set(typing.get_args(arg_type)) - {NoneType}
        if is_dataclass(arg_type):
            _add_arguments(parser, arg_type)
            continue
        if arg_type is bool:
            options = {"action": argparse.BooleanOptionalAction}
        elif typing.get_origin(arg_type) is Sequence:
            options = {"nargs": "+", "type": typing.get_args(arg_type)[0]}
        else:
            options = {
                "type": datetime.fromisoformat if arg_type is datetime else arg_type
            }
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **options)
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            parser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **options
            )


def get_job_kwargs(function: Callable, args: argparse.Namespace) -> dict:
    """Build a job's keyword arguments from the parsed command-line arguments."""
    kwargs = {}
    for parameter in _get_job_parameters(function):
        name = parameter.name
        arg_type = parameter.annotation
        kwargs[name] = (
            arg_type(**get_job_kwargs(arg_type, args))
            if is_dataclass(arg_type)
            else getattr(args, name)
        )
    return kwargs


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        description="Run a job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_arguments(subparser, job)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet table"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("aerosol_qc").setLevel(logging.INFO)
    job = jobs[args.job]
    result_df = job(build_session(), **get_job_kwargs(job, args))
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=False)

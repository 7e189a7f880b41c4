"""Command-line job runner. Arguments and options are derived from each job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import warnings
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from playmart.loads.initial import LoadRejectedError
from playmart.registry import Job, discover_jobs
from playmart.session import build_session
from playmart.sources.scratch import temporary_intermediates
from playmart.sources.warehouse import WriteConflict

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}

_log = logging.getLogger("playmart")


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run one job. Return exit status 1 if it rejects its input or fails to publish."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    _log.setLevel(logging.INFO)

    spark = build_session(args.master, dict(args.conf))
    job_kwargs = {name: getattr(args, name) for name in _get_job_parameters(args.job)}
    try:
        with warnings.catch_warnings(), temporary_intermediates():
            warnings.simplefilter("error", LoadRejectedError)
            _output_result(args.job(spark, **job_kwargs), args)
    except (LoadRejectedError, WriteConflict, FileNotFoundError, ValueError) as error:
        _log.error("%s", error)
        return 1
    return 0


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``jobs`` defaults to the warehouse jobs."""
    parser = argparse.ArgumentParser(
        prog="playmart",
        description="A song-play warehouse on Spark.",
        epilog="@FILE stands for the arguments in that file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or discover_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
        _add_common_options(subparser)
    return parser


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    return {
        name: p
        for name, p in inspect.signature(job).parameters.items()
        if name != "spark"
    }


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    hints = get_type_hints(job)
    for name, parameter in _get_job_parameters(job).items():
        # Unwrap ``X | None`` and ``Sequence[X]`` to get the value type X.
        value_type, *_ = get_args(hints[name]) or [hints[name]]
        kwargs = {"type": _PARSERS.get(value_type, value_type)}
        if get_origin(hints[name]) is Sequence:
            kwargs["nargs"] = "+"
        if parameter.default is parameter.empty:
            parser.add_argument(name, **kwargs)
        else:
            kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
            parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    result = parser.add_argument_group("result")
    result.add_argument(
        "--output", help="a new folder to write the result to, instead of printing"
    )
    result.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "json", "csv"]
    )
    result.add_argument(
        "--show", type=int, default=20, metavar="N", help="the rows to print"
    )
    session = parser.add_argument_group("session")
    session.add_argument("--master", help="leave unset under spark-submit")
    session.add_argument(
        "--conf", type=_parse_conf, action="append", default=[], metavar="KEY=VALUE"
    )


def _parse_conf(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"not KEY=VALUE: {text}")
    return key, value


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.save(args.output, args.format, "errorifexists", header=True)
    else:
        result.show(args.show, truncate=False)

"""Command-line interface: ``python -m tillhouse <job> <data directory> [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from types import UnionType
from typing import Any, get_args, get_origin

from tillhouse.jobs import Job, get_all_jobs
from tillhouse.session import build_session
from tillhouse.sql import run_sql


def _get_argparse_options(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if get_origin(annotation) is UnionType:
        return _get_argparse_options(get_args(annotation)[0])
    if get_origin(annotation) is Sequence:
        return _get_argparse_options(get_args(annotation)[0]) | {"nargs": "+"}
    if get_origin(annotation) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if annotation is bool:
        return {"action": "store_true"}
    return {"type": date.fromisoformat if annotation is date else annotation}


def _describe(subparser: argparse.ArgumentParser, function: Job) -> None:
    _, *parameters = inspect.signature(function, eval_str=True).parameters.values()
    for parameter in parameters:
        arg_options = _get_argparse_options(parameter.annotation)
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, **arg_options)
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            help_text = None if parameter.default is None else "default: %(default)s"
            subparser.add_argument(
                flag, default=parameter.default, help=help_text, **arg_options
            )
    run_group = subparser.add_argument_group("running")
    run_group.add_argument(
        "--local-cores", type=int, help="run on this many cores of this machine"
    )
    run_group.add_argument(
        "--show", type=int, default=20, help="result rows to print; 0 for none"
    )
    run_group.add_argument(
        "--save", help="write the whole result to this new Parquet folder instead"
    )
    subparser.set_defaults(function=function)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to all warehouse jobs."""
    parser = argparse.ArgumentParser("tillhouse", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, function in (jobs or get_all_jobs() | {"sql": run_sql}).items():
        doc = inspect.getdoc(function)
        _describe(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc),
            function,
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one job. On failure, the process exits with a traceback and a non-zero status."""
    options = vars(build_parser(jobs).parse_args(argv))
    function, cores, show_rows, output_path = map(
        options.pop, ("function", "local_cores", "show", "save")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)

    result_df = function(build_session(cores), **options)
    if output_path:
        result_df.write.parquet(output_path)
    elif show_rows:
        result_df.show(show_rows, truncate=40)

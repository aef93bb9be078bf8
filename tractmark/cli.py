"""Command-line interface to list jobs, run a job, and report stale tables or superseded versions."""

import argparse
import ast
import inspect
import logging
import sys
from collections.abc import Sequence
from typing import Any

from tractmark.jobs import all_jobs
from tractmark.operators.joins import DuplicateKeyError
from tractmark.plans.reporting import format_for_display
from tractmark.session import build_session
from tractmark.sources.errors import InputError
from tractmark.sources.inputs import InputFolder, get_source_states
from tractmark.sources.lineage import is_stale
from tractmark.sources.store import TableStore


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Input errors are reported without a traceback."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tractmark").setLevel(logging.INFO)
    try:
        options.command(options)
    except (InputError, DuplicateKeyError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = all_jobs()[options.job]
    job_kwargs = dict(options.set)
    parameters = inspect.signature(job).parameters
    if unknown_params := sorted(job_kwargs.keys() - parameters.keys()):
        raise InputError(f"{options.job} has no parameter {', '.join(unknown_params)}")
    spark = build_session(options.master)
    if "output_dir" in parameters:
        result_df = job(spark, options.input, output_dir=options.output, **job_kwargs)
    else:
        result_df = job(spark, options.input, **job_kwargs)
        result_df = TableStore(spark, options.output).write(options.job, result_df)
    format_for_display(result_df).show(truncate=40)


def _show_status(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    inputs = InputFolder(spark, options.input)
    store = TableStore(spark, options.output)
    for table, states in get_source_states(inputs, store).items():
        details = [
            f"{name} {state}"
            for name, state in sorted(states.items())
            if state != "unchanged"
        ]
        status = "stale" if is_stale(states) else "current" if states else "untracked"
        print(f"{table:32} {status:10} {', '.join(details)}".rstrip())


def _list_superseded(options: argparse.Namespace) -> None:
    for path in TableStore(build_session(options.master), options.output).superseded():
        print(path)


def _parse_setting(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--output", required=True, help="folder of the tables that jobs write"
    )
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )

    parser = argparse.ArgumentParser(prog="tractmark", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="describe every job").set_defaults(
        command=_list_jobs
    )

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run a job and store its result"
    )
    run_parser.add_argument("job", choices=all_jobs(), metavar="JOB")
    run_parser.add_argument("--input", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="NAME=VALUE",
        help="a parameter of the job, such as seed=7",
    )
    run_parser.set_defaults(command=_run_job)

    status_parser = subparsers.add_parser(
        "status", parents=[common_parser], help="say which stored tables are stale"
    )
    status_parser.add_argument(
        "--input", required=True, help="folder of the input tables"
    )
    status_parser.set_defaults(command=_show_status)

    superseded_parser = subparsers.add_parser(
        "superseded", parents=[common_parser], help="list replaced table versions"
    )
    superseded_parser.set_defaults(command=_list_superseded)
    return parser

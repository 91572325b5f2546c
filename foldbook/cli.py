"""Command-line interface for listing and running the built-in jobs from a shell or scheduler."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from foldbook.plans.catalog import JOBS
from foldbook.session import build_session


def _parse_assignment(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="foldbook", description="Evaluate, tune and track models with Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the jobs and their options")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.add_argument(
        "--store",
        help="where the job keeps its tables; give the same folder again to carry on",
    )
    run_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; by default its first rows are shown",
    )
    run_parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    run_parser.add_argument(
        "--set",
        type=_parse_assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option, as JSON or text",
    )
    return parser


def _describe_job(name: str, job: Callable) -> str:
    parameters = inspect.signature(job).parameters
    flags = ["--store DIR"] if "store_dir" in parameters else []
    flags += [
        f"--set {option.name}={json.dumps(option.default, separators=(',', ':'))}"
        for option in parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]
    return f"{' '.join([name, *(f'[{flag}]' for flag in flags)])}\n    {inspect.getdoc(job).splitlines()[0]}"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(_describe_job(name, job) for name, job in JOBS.items()))
        return

    job, options = JOBS[args.job], dict(args.set)
    if args.store:
        options["store_dir"] = args.store
    try:
        inspect.signature(job).bind(None, args.data, **options)
    except TypeError as error:
        parser.error(
            f"{args.job} {error}; it is used as\n{_describe_job(args.job, job)}"
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("foldbook").setLevel(logging.INFO)
    result_df = job(build_session(args.master), args.data, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)

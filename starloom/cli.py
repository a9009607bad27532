"""Command-line interface: one subcommand per job, with the job's parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from starloom.catalog import Job, all_jobs
from starloom.session import build_session
from starloom.streaming.batches import Pace

# Option value parsers, keyed by type annotation. Booleans, lists and maps are passed as JSON.
_CONVERTERS = {
    "str": str,
    "int": int,
    "float": float,
    "bool": json.loads,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
    "Collection[str]": json.loads,
    "Mapping[str, str]": json.loads,
    "Mapping[str, range]": lambda text: {
        name: range(first, last + 1) for name, (first, last) in json.loads(text).items()
    },
    "Pace": lambda text: Pace(**json.loads(text)),
}


def _add_job(subparsers: argparse._SubParsersAction, name: str, job: Job) -> None:
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    subparser.set_defaults(job=job)
    _, source_parameter, *parameters = inspect.signature(job).parameters.values()
    subparser.add_argument(source_parameter.name)
    for parameter in parameters:
        if converter := _CONVERTERS.get(parameter.annotation.removesuffix(" | None")):
            is_required = parameter.default is parameter.empty
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=converter,
                required=is_required,
                default=argparse.SUPPRESS,
                help=None if is_required else f"default: {parameter.default}",
            )
    subparser.add_argument(
        "--output", help="write the result to this new folder, as Parquet"
    )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser for the given jobs, defaulting to the warehouse jobs."""
    parser = argparse.ArgumentParser(
        "starloom", description="Run one job and show its result."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or all_jobs()).items():
        _add_job(subparsers, name, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(50, truncate=60)

"""Command-line interface: one subcommand per job, with its keyword-only parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import SparkSession

from lintel.catalog import JOBS
from lintel.errors import LintelError
from lintel.session import create_local_session
from lintel.sinks.outputs import OutputStore

log = logging.getLogger("lintel")


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run the selected job. Return exit code 0 on success, or 1 if it raises ``LintelError``."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    cores = options.pop("local")
    input_dir = options.pop("input")
    output_dir = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)

    spark = (
        create_local_session(cores)
        if cores
        else SparkSession.builder.appName(job_name).getOrCreate()
    )
    job = jobs[job_name]
    try:
        if "output_dir" in inspect.signature(job).parameters:
            job(spark, input_dir, output_dir, **options)
        else:
            OutputStore(spark, output_dir).table(
                job_name, job(spark, input_dir, **options)
            )
    except LintelError as error:
        log.error("%s stopped: %s", job_name, error)
        return 1
    return 0


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lintel", description="Building statistics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder to publish results in"
        )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    type_hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        flag = "--" + name.replace("_", "-")
        arg_type = type_hints[name]
        if arg_type is bool:
            subparser.add_argument(flag, action="store_true")
            continue
        is_sequence = typing.get_origin(arg_type) is Sequence
        arg_type = typing.get_args(arg_type)[0] if is_sequence else arg_type
        # Require run_date, or a scheduled run that omits it would keep publishing a stale release.
        required = name == "run_date"
        subparser.add_argument(
            flag,
            type=date.fromisoformat if arg_type is date else arg_type,
            nargs="+" if is_sequence else None,
            default=parameter.default,
            required=required,
            help=None if is_sequence or required else "default: %(default)s",
        )

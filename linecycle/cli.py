"""Command-line interface that exposes each job as a subcommand and each job parameter as an option."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from linecycle.catalog import (
    discover_batch_jobs,
    get_job_summary,
    discover_streaming_jobs,
)
from linecycle.functions.spans import first_day, to_period
from linecycle.operators.expectations import ExpectationError
from linecycle.session import build_session
from linecycle.sources.folders import cleanup_scratch_folders
from linecycle.streaming.plumbing import read_table_stream

log = logging.getLogger(__name__)

_ARGUMENT_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
    float: float,
}
_HELP = {
    "source": "the folder that holds the warehouse, one <table>.parquet per table",
    "out": "the folder under which jobs keep their tables, exports, models and checkpoints",
    "every": "keep running at this interval, such as '1 minute', and don't stop once all files are read",
    "state_partitions": "into how many parts the stream's state is divided; fixed at the first start",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code: 1 if one of the job's validation checks failed, 0 on success."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    try:
        options.run(spark, options)
    except (ExpectationError, FileExistsError, FileNotFoundError) as exc:
        log.error("%s stopped: %s", options.job.__name__, exc)
        return 1
    finally:
        cleanup_scratch_folders(spark)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The parsed options include the selected ``job`` and its runner, ``run``."""
    parser = argparse.ArgumentParser(
        prog="linecycle", description="Subscriber-lifecycle analytics on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for jobs, runner in (
        (discover_batch_jobs(), _run_batch),
        (discover_streaming_jobs(), _run_stream),
    ):
        for name, job in jobs.items():
            command = subparsers.add_parser(
                name,
                help=get_job_summary(job).replace("%", "%%"),
                description=inspect.getdoc(job),
            )
            command.set_defaults(job=job, run=runner)
            for parameter in _get_job_parameters(job):
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_build_argument_spec(parameter),
                )
            if runner is _run_batch:
                command.add_argument(
                    "--save", help="write the result as Parquet to this new folder"
                )
                command.add_argument(
                    "--show",
                    type=int,
                    default=20,
                    help="rows to print without --save; default: 20",
                )
    return parser


def yyyymm(text: str) -> int:
    """Parse and validate a yyyymm period. An invalid one would match no rows and publish an empty table."""
    return to_period(first_day(int(text)))


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "spark"
    ]


def _build_argument_spec(parameter: inspect.Parameter) -> dict[str, Any]:
    """Build a parameter's ``add_argument`` kwargs. ``out`` is required because scratch folders are deleted on exit."""
    arg_type = parameter.annotation
    arg_type = get_args(arg_type)[0] if isinstance(arg_type, UnionType) else arg_type
    required = parameter.default is parameter.empty or parameter.name == "out"
    spec = {"required": required, "help": _HELP.get(parameter.name)}
    if not required and parameter.default is not None:
        defaults = (
            parameter.default
            if isinstance(parameter.default, tuple)
            else [parameter.default]
        )
        spec.update(
            default=parameter.default, help=f"default: {' '.join(map(str, defaults))}"
        )
    if arg_type is DataFrame:
        return {
            **spec,
            "help": f"the folder in which Parquet files of {parameter.name} arrive",
        }
    if arg_type is bool:
        return {**spec, "action": argparse.BooleanOptionalAction}
    if get_origin(arg_type) is Sequence:
        arg_type, spec["nargs"] = get_args(arg_type)[0], "+"
    return {
        **spec,
        "type": (
            yyyymm
            if parameter.name.startswith("period")
            else _ARGUMENT_PARSERS.get(arg_type, str)
        ),
    }


def _get_job_kwargs(options: argparse.Namespace) -> dict[str, Any]:
    return {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_job_parameters(options.job)
    }


def _run_batch(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = options.job(spark, **_get_job_kwargs(options))
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.show, truncate=False)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job_kwargs = _get_job_kwargs(options)
    tables = [
        parameter.name
        for parameter in _get_job_parameters(options.job)
        if parameter.annotation is DataFrame
    ]
    streams = {
        table: read_table_stream(spark, job_kwargs[table], table) for table in tables
    }
    options.job(**{**job_kwargs, **streams}).awaitTermination()

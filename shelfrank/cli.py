"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import signal
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from threading import Thread
from types import UnionType
from typing import Any, get_args

from pyspark.sql import SparkSession

from shelfrank.jobs import JOBS, Job
from shelfrank.operators.als import AlsSettings
from shelfrank.session import start_session
from shelfrank.streaming.runner import stop_streams

# Option parsers keyed by parameter type. Any other type is parsed as JSON.
_READERS: dict[Any, Callable[[str], Any]] = {
    str: str,
    int: int,
    float: float,
    datetime: datetime.fromisoformat,
    AlsSettings: lambda text: AlsSettings(*json.loads(text)),
    Sequence[AlsSettings]: lambda text: [
        AlsSettings(*values) for values in json.loads(text)
    ],
    Sequence[date]: lambda text: [date.fromisoformat(day) for day in json.loads(text)],
}


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser, deriving subcommands and options from the job signatures."""
    parser = argparse.ArgumentParser(prog="shelfrank", description="Run a job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for param in list(inspect.signature(job, eval_str=True).parameters.values())[
            1:
        ]:
            _add_cli_option(subparser, param)
        subparser.add_argument(
            "--result", help="write the result as Parquet to this new path"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run one job and show or write its result. Any failure exits with a non-zero status."""
    job_args = vars(build_parser(jobs).parse_args(argv))
    name = job_args.pop("job")
    result_path = job_args.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfrank").setLevel(logging.INFO)
    spark = start_session(f"shelfrank {name}")
    if job_args.get("poll_seconds") is not None:
        _stop_streams_on_signals(spark)
    result_df = jobs[name](spark, **job_args)
    if result_path is None:
        result_df.show(truncate=80)
    else:
        result_df.write.parquet(result_path)


def _stop_streams_on_signals(spark: SparkSession) -> None:
    """Register SIGINT and SIGTERM handlers that shut down a polling stream gracefully."""
    # Use a new thread: handlers run on the main thread, whose Spark connection is blocked
    # waiting for the stream.
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(
            signum, lambda *_: Thread(target=stop_streams, args=[spark]).start()
        )


def _add_cli_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = f"--{param.name.replace('_', '-')}"
    param_type = param.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if param_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=param.default
        )
    elif param.default is param.empty:
        parser.add_argument(flag, type=_READERS[param_type], required=True)
    else:
        default = (
            None if param.default is None else json.dumps(param.default, default=str)
        )
        parser.add_argument(
            flag,
            type=_READERS.get(param_type, json.loads),
            default=param.default,
            help=default and f"default: {default}",
        )

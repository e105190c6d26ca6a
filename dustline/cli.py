"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import importlib
import inspect
import json
import logging
import re
import typing
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from dustline.catalog import BATCH_JOBS, REPLAY_JOBS, STREAMING_JOBS, TOOLS
from dustline.functions.air_index import Breakpoints
from dustline.session import build_session, save
from dustline.streaming.forecast.scoring import Scorer
from dustline.streaming.runner import Mode, StreamRun

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``30s``, ``5m``, ``2h`` or ``7d``."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a duration like 30s, 5m, 2h or 7d"
        )
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def imported(text: str) -> Callable:
    """Import a callable from a ``package.module:function`` reference."""
    module_name, _, function_name = text.partition(":")
    try:
        return getattr(importlib.import_module(module_name), function_name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"{text!r} names no module:function ({error})"
        ) from error


# Keyword arguments for add_argument, by parameter type. Any other type is used as its own converter.
_OPTION_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    timedelta: {"type": duration, "metavar": "DURATION"},
    Sequence[str]: {"nargs": "+"},
    Breakpoints: {"type": json.loads, "metavar": "JSON"},
    Scorer: {"type": imported, "metavar": "MODULE:FUNCTION"},
    Mode: {"type": Mode, "choices": list(Mode)},
}

# Help text for common options. Job-specific options are documented in the job's docstring.
_OPTION_HELP = {
    "data_dir": "folder that holds each table as NAME.parquet",
    "source": "kafka://host:port/topic, or a folder of Parquet files",
    "reports": "the report topic: kafka://host:port/topic, or a folder",
    "alerts": "the alert topic: kafka://host:port/topic, or a folder",
    "output": "where the result goes",
    "table": "folder of the table that the job maintains",
    "quarantine": "folder for rejected messages, with their original bytes",
    "set_aside": "folder for input that the job cannot use",
    "threshold": "a level strictly above this is an alert",
    "lateness": "how long a window waits for stragglers",
    "checkpoint": "folder for progress and state; use it again to continue",
    "mode": "run until stopped, until caught up, or a last time with every window closed",
    "interval": "least time from one batch to the next",
    "batch_limit": "most files or broker records in a batch",
    "batch_bytes": "most bytes of files in a batch",
    "max_clock_lead": "set aside measurements stamped this far after their arrival",
    "fast_clocks": "where those go, if not to the folder fast_clocks in the checkpoint",
    "metrics": "folder of the table that gets progress and idle events",
    "archive": "folder of the table that gets the closed days of the metrics",
    "app_id": "this deployment's number in the metrics",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dustline", description="Air-quality analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*STREAMING_JOBS, *TOOLS, *BATCH_JOBS, *REPLAY_JOBS):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.partition("\n")[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        options = _get_job_options(job) | (
            _get_job_options(StreamRun) if job in STREAMING_JOBS else {}
        )
        if job in (*BATCH_JOBS, *REPLAY_JOBS):
            options["output"] = {"required": True, "help": _OPTION_HELP["output"]}
        for name, option_kwargs in options.items():
            subparser.add_argument(f"--{name.replace('_', '-')}", **option_kwargs)
    return parser


def run_job(spark: SparkSession, job: Callable, settings: dict) -> None:
    """Run a job to completion with the parsed command-line options."""
    job_kwargs = {name: settings[name] for name in _get_job_options(job)}
    if job in STREAMING_JOBS:
        with StreamRun(
            spark, **{name: settings[name] for name in _get_job_options(StreamRun)}
        ) as run:
            job(run, **job_kwargs)
        return
    result = job(spark, **job_kwargs)
    if isinstance(result, DataFrame) and "output" not in job_kwargs:
        save(result, settings["output"])
    elif isinstance(result, list):
        for line in result:
            print(line)


def main(argv: Sequence[str] | None = None) -> None:
    settings = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dustline").setLevel(logging.INFO)
    job = settings.pop("job")
    run_job(build_session(f"dustline {job.__name__}"), job, settings)


def _get_job_options(job: Callable) -> dict[str, dict]:
    options = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if name in ("spark", "run") or parameter.kind is parameter.KEYWORD_ONLY:
            continue
        option_type = parameter.annotation
        if type(None) in typing.get_args(option_type):
            option_type = typing.get_args(option_type)[0]
        help_text = _OPTION_HELP.get(name, "")
        if parameter.default is parameter.empty:
            option_kwargs = {"required": True, "help": help_text}
        else:
            option_kwargs = {
                "default": parameter.default,
                "help": f"{help_text} (default: %(default)s)",
            }
        options[name] = (
            _OPTION_KWARGS_BY_TYPE.get(option_type, {"type": option_type})
            | option_kwargs
        )
    return options

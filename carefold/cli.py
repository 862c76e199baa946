"""CLI that exposes each query or job as a subcommand, with its parameters as options."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from carefold.catalogue import get_runnable_commands
from carefold.jobs.exports import export_json
from carefold.jobs.runner import JobRejectedError
from carefold.plans.adhoc import NotASelectError
from carefold.session import create_session
from carefold.streaming.runner import Pace


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


# argparse settings for an option, keyed by the type of the parameter's default value.
_OPTION_TYPES = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    str: {},
    tuple: {"nargs": "+"},
    date: {"type": date.fromisoformat, "metavar": "DATE"},
    datetime: {"type": instant, "metavar": "INSTANT"},
    timedelta: {"type": minutes, "metavar": "MINUTES"},
}
_JSON_PARAMETERS = ("args", "selection")


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add options for the parameters of `function`. DataFrame parameters are Python-only."""
    for name, parameter in inspect.signature(function).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if name == "output":
            parser.add_argument(
                flag, help="folder to write; without it the run is a trial"
            )
        elif name == "pace":
            parser.add_argument(
                "--every", help='keep running, with a batch every "1 minute", say'
            )
            parser.add_argument(
                "--batch-bytes", type=int, help="size of the files of one batch"
            )
        elif name in _JSON_PARAMETERS:
            parser.add_argument(flag, type=json.loads, metavar="JSON")
        elif type(default) in _OPTION_TYPES:
            parser.add_argument(
                flag, help=f"default: {default}", **_OPTION_TYPES[type(default)]
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="carefold", description="Run a query or a job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, function in get_runnable_commands().items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "source", help="folder of extracts, or the output of a finished job"
        )
        subparser.add_argument(
            "--parquet", metavar="FOLDER", help="save the result as Parquet"
        )
        subparser.add_argument(
            "--json", metavar="FOLDER", help="save the result as JSON lines"
        )
        subparser.set_defaults(function=function)
        _add_options(subparser, function)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and save its result if requested; otherwise show the first rows."""
    options = vars(_build_parser().parse_args(argv))
    function = options.pop("function")
    parquet_path = options.pop("parquet", None)
    json_path = options.pop("json", None)
    if trigger := {
        name: options.pop(name) for name in ("every", "batch_bytes") if name in options
    }:
        options["pace"] = Pace(**trigger)

    logging.basicConfig(format="%(message)s")
    logging.getLogger("carefold").setLevel(logging.INFO)
    try:
        result = function(
            SparkSession.getActiveSession() or create_session(), **options
        )
    except (JobRejectedError, NotASelectError, OSError, AnalysisException) as error:
        print(error, file=sys.stderr)
        if isinstance(error, JobRejectedError):
            error.rows.show(truncate=80)
        return 1

    if parquet_path:
        result.write.parquet(parquet_path)
    if json_path:
        export_json(result, json_path)
    if not (parquet_path or json_path):
        result.show(truncate=80)
    return 0

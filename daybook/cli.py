"""Command-line interface with one subcommand per entry point and one option per parameter."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path

from daybook.accounts.reconciliation import BankIdMismatchError
from daybook.catalogue import entry_points
from daybook.period import Period
from daybook.policy import Patterns
from daybook.session import build_session
from daybook.sources.database import Database
from daybook.sources.sheets import MalformedExportError, MissingColumnError

_USER_ERRORS = (
    BankIdMismatchError,
    MalformedExportError,
    FileExistsError,
    FileNotFoundError,
    MissingColumnError,
)


def period(text: str) -> Period:
    """Parse a fiscal year such as ``2015`` or a date range such as ``2016-12-06:2017-03-25``."""
    if text.isdigit():
        return Period.fiscal_year(int(text))
    start, end = text.split(":")
    return Period(date.fromisoformat(start), date.fromisoformat(end))


def database(path: str) -> Database:
    """Load connection settings from a JSON file, which keeps passwords off the command line."""
    return Database(**json.loads(Path(path).read_text("utf-8")))


def patterns(path: str) -> Patterns:
    """Load pattern overrides from a JSON file, e.g. ``{"dinner": "Feast"}``."""
    return Patterns(**json.loads(Path(path).read_text("utf-8")))


_DATE = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

# argparse settings keyed by parameter type annotation. Unlisted types are read as strings.
_OPTION_KINDS = {
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: _DATE,
    date | None: _DATE,
    Period: {"type": period, "metavar": "YEAR|START:END"},
    Database: {"type": database, "metavar": "SETTINGS.json"},
    Patterns: {"type": patterns, "metavar": "PATTERNS.json"},
    Mapping[str, str] | None: {"type": json.loads, "metavar": "JSON"},
    Mapping[str, Mapping[str, str]] | None: {"type": json.loads, "metavar": "JSON"},
    Sequence[int]: {"type": int, "nargs": "*"},
    Iterable[str]: {"nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(prog="daybook")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, function in entry_points().items():
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=function)
        for param in list(inspect.signature(function).parameters.values())[1:]:
            subparser.add_argument(
                "--" + param.name.replace("_", "-"),
                # Require output_dir so that the output can be located and the job resumed.
                required=param.default is param.empty or param.name == "output_dir",
                default=argparse.SUPPRESS,
                **_OPTION_KINDS.get(param.annotation, {}),
            )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, save its result or show the first rows, and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("daybook").setLevel(logging.INFO)
    try:
        result = job(build_session(), **options)
    except _USER_ERRORS as error:
        print(f"daybook: {error}", file=sys.stderr)
        return 1
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=40)
    return 0

"""CLI argument parsing and command dispatch."""

import logging
import sys
from argparse import ArgumentParser
from collections.abc import Sequence
from datetime import date, datetime

import payloom
from payloom.cli import commands
from payloom.cli.context import Context
from payloom.cli.reports import REPORTS
from payloom.erp import ERPS
from payloom.errors import PayloomError
from payloom.quality.suites import REFRESH_SUITE, SUITES
from payloom.session import get_session
from payloom.silver.rules import DEFINITIONS, STANDARD
from payloom.silver.withdrawn import WithdrawnLoads

_SOURCE_SYSTEMS = [erp.name for erp in ERPS]
_TIMESTAMP_ARG_OPTIONS = {"type": datetime.fromisoformat, "metavar": "TIME"}
_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "DATE"}

_ARGUMENTS = {
    "--input": {
        "required": True,
        "help": "folder of the Bronze, landing and lookup tables",
    },
    "--input-in-catalog": {
        "action": "store_true",
        "help": "take --input as catalog.schema instead of a folder",
    },
    "--warehouse": {
        "required": True,
        "help": "folder of the tables that the jobs write",
    },
    "--definition": {
        "choices": DEFINITIONS,
        "default": STANDARD.name,
        "help": "the Silver definition",
    },
    "--sources": {
        "nargs": "+",
        "choices": _SOURCE_SYSTEMS,
        "default": _SOURCE_SYSTEMS,
        "help": "the cleared systems",
    },
    "--catalog-table": {
        "help": "qualified name of the Silver table, if it isn't kept in the warehouse"
    },
    "--typed-table": {"required": True, "help": "qualified name of the table to load"},
    "--sheet": {
        "help": "mapping sheet in CSV, to use instead of the field_mappings table"
    },
    "--loaded-before": {
        **_TIMESTAMP_ARG_OPTIONS,
        "help": "take only Bronze rows loaded before this UTC time",
    },
    "--full": {"action": "store_true", "help": "rebuild instead of updating"},
    "--months": {
        **_DATE_ARG_OPTIONS,
        "nargs": "+",
        "help": "a day of each month to write",
    },
    "--suite": {
        "choices": SUITES,
        "default": REFRESH_SUITE.name,
        "help": "the checks to run",
    },
    "--run-id": {
        "required": True,
        "help": "name of the run; give the same one again to resume it",
    },
    "--signed-off-at": {
        **_TIMESTAMP_ARG_OPTIONS,
        "help": "when Workday's data sharing was signed off",
    },
    "--landing": {"required": True, "help": "folder in which the CSV files land"},
    "--interval": {
        "help": "keep running, with a batch every so often, as in '30 seconds'"
    },
    "--files-per-batch": {
        "type": int,
        "help": "most new files that a batch takes from each table",
    },
    "--train-from": {
        **_DATE_ARG_OPTIONS,
        "required": True,
        "help": "first day to learn from",
    },
    "--train-before": {
        **_DATE_ARG_OPTIONS,
        "required": True,
        "help": "first day not to learn from",
    },
    "--days": {"type": int, "default": 91, "help": "number of days to predict"},
    "--at": {
        **_TIMESTAMP_ARG_OPTIONS,
        "help": "the moment for as-of, freshness and aging reports; by default now",
    },
    "--seed": {"type": int, "default": 0, "help": "seed of the audit sample"},
    "name": {
        "choices": sorted(REPORTS),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "loads": {
        "type": WithdrawnLoads.parse,
        "nargs": "+",
        "help": "a system, or SYSTEM,FROM,BEFORE with load times",
    },
    "table": {"help": "name of a table in the warehouse"},
}

_BATCH_ARGS = ("--input", "--input-in-catalog")
_STREAM_ARGS = ("--input", "--interval", "--files-per-batch")

_COMMANDS = {
    commands.run: ("--input", "--run-id", "--signed-off-at", "--sources"),
    commands.silver: (*_BATCH_ARGS, "--definition", "--sources", "--catalog-table"),
    commands.silver_refresh: (
        *_BATCH_ARGS,
        "--definition",
        "--sources",
        "--loaded-before",
        "--full",
    ),
    commands.silver_mapped: (*_BATCH_ARGS, "--sheet"),
    commands.silver_typed: ("--typed-table",),
    commands.silver_upgrade: _BATCH_ARGS,
    commands.snapshots: (*_BATCH_ARGS, "--months"),
    commands.lookback: _BATCH_ARGS,
    commands.check: ("--suite", "--catalog-table"),
    commands.gold: _BATCH_ARGS,
    commands.gold_refresh: (*_BATCH_ARGS, "--sources", "--loaded-before", "--full"),
    commands.gold_restate: _BATCH_ARGS,
    commands.withdraw: ("loads", *_BATCH_ARGS, "--sources"),
    commands.ingest_baan: (*_BATCH_ARGS, "--landing", "--interval"),
    commands.ingest_oracle: _STREAM_ARGS,
    commands.ingest_workday: (*_STREAM_ARGS, "--signed-off-at"),
    commands.ingest_sap: _STREAM_ARGS,
    commands.stream: (*_STREAM_ARGS, "--sources"),
    commands.stream_silver: _STREAM_ARGS,
    commands.stream_baan: _STREAM_ARGS,
    commands.stream_sap: _STREAM_ARGS,
    commands.stream_quality: _STREAM_ARGS,
    commands.stream_alerts: _STREAM_ARGS,
    commands.stream_spend: _STREAM_ARGS,
    commands.suggest_accounts: (*_BATCH_ARGS, "--train-before"),
    commands.forecast: ("--train-from", "--train-before", "--days"),
    commands.report: ("name", *_BATCH_ARGS, "--at", "--seed"),
    commands.show: ("table",),
    commands.compact: ("table",),
    commands.unused: ("table",),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = ArgumentParser(prog="payloom", description=payloom.__doc__)
    parser.set_defaults(input_in_catalog=False)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in (*arguments, "--warehouse"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if checks fail, or 2 on a ``PayloomError``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("payloom").setLevel(logging.INFO)
    try:
        return 1 if args.command(Context(get_session(), args)) is False else 0
    except PayloomError as error:
        print(f"payloom: {error}", file=sys.stderr)
        return 2

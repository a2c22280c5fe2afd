"""Command-line interface for publishing, encryption, queries, maintenance and plans."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date, datetime

from veilspan import commands
from veilspan.domain import DomainMismatch, TimeDomain
from veilspan.plans.catalog import PLANS
from veilspan.sources import scratch

# Registers a subcommand from its name, handler and shared options, and returns its parser.
AddCommand = Callable[..., ArgumentParser]

_SECRET_OPTIONS = ("--keys", "--token-map")
_TOPIC_HELP = "a folder, or kafka://<servers>/<topic>"
_STORE_HELP = "a folder, or jdbc:<url>#<table>"
_INDEX_HELP = "the folder of the store's token index"

# Options shared by several subcommands, mapped to their ``add_argument`` keyword arguments.
_SHARED_OPTIONS = {
    "--store": {"required": True, "help": _STORE_HELP},
    "--keys": {"required": True, "help": "key file, as made by new-keys"},
    "--token-map": {
        "required": True,
        "help": "a Parquet table, a .txt file with one token per line, or 'keyed'",
    },
    "--sealed": {"action": "store_true", "help": "the store is in the sealed layout"},
    "--index": {"help": f"{_INDEX_HELP}, to keep up to date"},
    "--reports": {
        "required": True,
        "help": "folder for quarantined rows, on the trusted side",
    },
    "--interval": {
        "default": "1 second",
        "help": "time between batches (default: %(default)s)",
    },
    "--once": {"action": "store_true", "help": "stop after what has arrived so far"},
    "--rows": {
        "type": int,
        "default": 20,
        "help": "rows to print (default: %(default)s)",
    },
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="veilspan", description="Encrypted WiFi session analytics."
    )
    default_domain = TimeDomain()
    parser.add_argument(
        "--first-day", type=date.fromisoformat, default=default_domain.first_day
    )
    parser.add_argument("--days", type=int, default=default_domain.days)
    parser.add_argument(
        "--chunk-minutes", type=int, default=default_domain.chunk_minutes
    )
    parser.add_argument(
        "--connection", help="JSON file of JDBC or Kafka options, such as logins"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *shared_options: str
    ) -> ArgumentParser:
        summary = handler.__doc__.splitlines()[0]
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.set_defaults(run=handler)
        for option in shared_options:
            sub.add_argument(option, **_SHARED_OPTIONS[option])
        return sub

    add_command("new-keys", commands.new_keys).add_argument("file")
    for add_command_group in (
        _add_load_commands,
        _add_read_commands,
        _add_maintenance_commands,
        _add_plan_commands,
    ):
        add_command_group(add_command)
    return parser


def _add_layout_options(sub: ArgumentParser) -> None:
    layout_group = sub.add_mutually_exclusive_group(required=True)
    layout_group.add_argument(
        "--token-map", help=_SHARED_OPTIONS["--token-map"]["help"]
    )
    layout_group.add_argument("--sealed", **_SHARED_OPTIONS["--sealed"])


def _add_load_commands(command: AddCommand) -> None:
    sub = command("publish", commands.publish, "--reports", "--interval", "--once")
    sub.add_argument("--source", required=True, help="a CSV file, or a folder of them")
    sub.add_argument("--target", required=True, help=_TOPIC_HELP)
    sub.add_argument("--first-id", type=int, default=1)
    mode_group = sub.add_mutually_exclusive_group(required=True)
    mode_group.add_argument(
        "--load-id", help="publish the source once, under this name"
    )
    mode_group.add_argument(
        "--checkpoint", help="follow the source folder, noting progress here"
    )
    sub.add_argument(
        "--copies", type=int, default=1, help="replay a load this many times"
    )
    sub.add_argument(
        "--days-apart", type=int, default=11, help="shift between replayed copies"
    )

    sub.add_argument(
        "--legacy-durations",
        action="store_true",
        help="add a day to durations without days, as the old producer did",
    )

    sub = command(
        "load", commands.load, "--store", *_SECRET_OPTIONS, "--reports", "--index"
    )
    sub.add_argument("--source", required=True, help="a CSV file, or a folder of them")
    sub.add_argument("--load-id", required=True)
    sub.add_argument("--first-id", type=int, default=1)
    sub.add_argument(
        "--empty-first", action="store_true", help="replace all rows of the store"
    )

    sub = command(
        "encrypt",
        commands.encrypt,
        *_SECRET_OPTIONS,
        "--reports",
        "--interval",
        "--once",
    )
    sub.add_argument("--source", required=True, help=_TOPIC_HELP)
    sub.add_argument("--target", required=True, help=_STORE_HELP)
    sub.add_argument(
        "--checkpoint", required=True, help="where to resume from after a stop"
    )
    sub.add_argument("--index", **_SHARED_OPTIONS["--index"])
    sub.add_argument(
        "--deduplicate", action="store_true", help="store redeliveries only once"
    )
    sub.add_argument(
        "--show", action="store_true", help="print each batch's first stored rows"
    )

    sub = command("seal", commands.seal, "--keys", "--reports", "--interval", "--once")
    sub.add_argument("--source", required=True, help=_TOPIC_HELP)
    sub.add_argument("--target", required=True, help="a folder")
    sub.add_argument(
        "--checkpoint", required=True, help="where to resume from after a stop"
    )

    sub = command("migrate", commands.migrate, "--store", "--keys", "--reports")
    sub.add_argument("--target", required=True, help="a folder")


def _add_read_commands(command: AddCommand) -> None:
    sub = command("preview", commands.preview, "--store", "--rows")
    sub.add_argument("--keys", help="key file; without it the rows stay encrypted")

    sub = command("ask", commands.ask, "--store", "--keys", "--reports", "--rows")
    sub.add_argument("kind", choices=commands.QUERY_TYPES)
    _add_layout_options(sub)
    query_group = sub.add_mutually_exclusive_group(required=True)
    query_group.add_argument("--questions", help="a Parquet table of questions")
    query_group.add_argument(
        "--between", nargs=2, type=datetime.fromisoformat, metavar="TIME"
    )
    sub.add_argument("--access-point")
    sub.add_argument("--mac-address")
    sub.add_argument("--index", help=_INDEX_HELP)
    sub.add_argument("--out", help="folder to write all answers to")

    sub = command("send", commands.send, "--store", *_SECRET_OPTIONS, "--reports")
    sub.add_argument("--range", help="a Parquet table of questions about places")
    sub.add_argument("--presence", help="a Parquet table of questions about devices")
    sub.add_argument(
        "--target", required=True, help="a folder that the store's side may read"
    )

    sub = command("match", commands.match, "--store", "--rows")
    sub.add_argument("--questions", required=True, help="the folder that send wrote")
    sub.add_argument("--index", help=_INDEX_HELP)
    sub.add_argument("--out", help="folder to write all matching rows to")


def _add_maintenance_commands(command: AddCommand) -> None:
    sub = command(
        "erase", commands.erase, "--store", "--keys", "--reports", "--sealed", "--index"
    )
    sub.add_argument(
        "--requests", required=True, help="a Parquet table of opt-out requests"
    )

    sub = command(
        "expire", commands.expire, "--store", "--keys", "--reports", "--index"
    )
    _add_layout_options(sub)
    sub.add_argument(
        "--before", required=True, type=datetime.fromisoformat, metavar="TIME"
    )

    command(
        "repair", commands.repair, "--store", *_SECRET_OPTIONS, "--reports", "--index"
    )
    command("compact", commands.compact, "--store", "--sealed", "--index")
    command("index", commands.index, "--store").add_argument(
        "--index", required=True, help=_INDEX_HELP
    )

    sub = command("upkeep", commands.upkeep, "--store", *_SECRET_OPTIONS, "--reports")
    sub.add_argument("--index", required=True, help=_INDEX_HELP)
    sub.add_argument(
        "--messages", required=True, help="a Parquet table of new messages"
    )
    sub.add_argument(
        "--requests", required=True, help="a Parquet table of new opt-out requests"
    )
    sub.add_argument(
        "--opt-outs", required=True, help="folder that remembers earlier requests"
    )
    sub.add_argument(
        "--before", required=True, type=datetime.fromisoformat, metavar="TIME"
    )
    sub.add_argument(
        "--load-id", required=True, help="names this run; repeat it after a failure"
    )

    sub = command("copy", commands.copy, "--store")
    sub.add_argument("--target", required=True, help=_STORE_HELP)
    sub.add_argument("--load-id", required=True)

    sub = command("rotate-key", commands.rotate_key, "--store", "--keys", "--reports")
    sub.add_argument("--target", required=True, help=_STORE_HELP)


def _add_plan_commands(command: AddCommand) -> None:
    command("plans", commands.list_plans)
    sub = command("run", commands.run_plan, "--rows")
    sub.add_argument("plan", choices=PLANS, metavar="plan")
    sub.add_argument("--data", required=True, help="folder of input tables")
    sub.add_argument(
        "--out", help="folder for the result and all else that the plan writes"
    )
    sub.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", dest="options"
    )
    keys_group = sub.add_mutually_exclusive_group(required=True)
    keys_group.add_argument("--keys", help=_SHARED_OPTIONS["--keys"]["help"])
    keys_group.add_argument(
        "--sample-keys", action="store_true", help="use the public sample keys"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        with scratch.scope():
            args.run(commands.Context(args))
    except (commands.UsageError, DomainMismatch) as error:
        parser.error(str(error))

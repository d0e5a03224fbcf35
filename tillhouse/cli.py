"""CLI entry point. Run with `python -m tillhouse COMMAND ...` or through spark-submit."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from tillhouse import commands
from tillhouse.entities import EntityRule
from tillhouse.reports import OPTION_PARSERS, REPORTS, get_report_options
from tillhouse.session import build_session

# Registers a subcommand given its name, handler and positional string argument names.
AddCommand = Callable[..., ArgumentParser]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result, if it has one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    result = args.command(SparkSession.getActiveSession() or build_session(), args)
    if result is not None:
        result.show(args.show, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description="CSV drops to lake tables.")
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Callable, *positionals: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    _add_landing_commands(add_command)
    _add_layer_commands(add_command)
    _add_maintenance_commands(add_command)
    _add_query_commands(add_command)
    return parser


def _add_landing_commands(add_command: AddCommand) -> None:
    load_parsers = [
        add_command("run", commands.run, "landing", "lake"),
        add_command("bronze", commands.bronze, "landing", "lake"),
        stream := add_command("stream", commands.stream, "landing", "lake"),
    ]
    inspection_parsers = [
        add_command("preview", commands.preview, "landing", "entity"),
        add_command("check-layout", commands.layout, "landing"),
    ]
    plan = add_command("plan", commands.plan, "landing", "lake")
    reload = add_command("reload", commands.reload, "landing", "lake")
    for parser in (*load_parsers, *inspection_parsers, plan, reload):
        help_text = (
            "route files by a word in their name; repeat it for all rules, in order"
        )
        parser.add_argument(
            "--rule",
            action="append",
            type=_parse_entity_rule,
            metavar="WORD=ENTITY",
            help=help_text,
        )
    for parser in (*load_parsers, *inspection_parsers, reload):
        _add_pascal_case_option(parser)
    for parser in load_parsers:
        parser.add_argument(
            "--fail-fast", action="store_true", help="stop at an unreadable file"
        )
    help_text = (
        "list the folder only once, leaving hidden names and retries to a later trigger"
    )
    stream.add_argument(
        "--no-sweep", dest="sweep", action="store_false", help=help_text
    )
    help_text = (
        "confirm that the customers erased from the lake are gone from the files too"
    )
    reload.add_argument("--landing-is-erased", action="store_true", help=help_text)


def _add_layer_commands(add_command: AddCommand) -> None:
    silver = add_command("silver", commands.silver, "lake")
    silver.add_argument(
        "--full-refresh", action="store_true", help="rebuild from all of bronze"
    )
    silver.add_argument(
        "--strict", action="store_true", help="fail on a value that doesn't parse"
    )
    add_command("stream-silver", commands.stream_silver, "lake")
    add_command("gold", commands.gold, "lake")
    add_command("merge-gold", commands.merge_gold, "lake").add_argument("run", type=int)


def _add_maintenance_commands(add_command: AddCommand) -> None:
    migrate = add_command("import", commands.migrate, "export", "lake")
    migrate.add_argument(
        "--former-landing", metavar="FOLDER", help="cut this off stored paths"
    )
    _add_pascal_case_option(migrate)
    withdraw_group = add_command(
        "withdraw", commands.withdraw, "lake"
    ).add_mutually_exclusive_group(required=True)
    withdraw_group.add_argument("batch", nargs="?")
    withdraw_group.add_argument(
        "--file", action="append", metavar="PATH", help="as in source_file_path"
    )
    erase_group = add_command(
        "erase", commands.erase, "lake"
    ).add_mutually_exclusive_group(required=True)
    erase_group.add_argument(
        "--ids", metavar="TABLE", help="a Parquet table with a column customer_id"
    )
    erase_group.add_argument("--absent-since", type=date.fromisoformat, metavar="DAY")
    add_command("gate", commands.gate, "lake").add_argument(
        "--require", action="append", metavar="COLUMN"
    )
    add_command("publish", commands.publish, "lake")
    backfill = add_command("backfill", commands.backfill, "lake")
    backfill.add_argument("first_day", type=date.fromisoformat)
    backfill.add_argument("last_day", type=date.fromisoformat)
    add_command("compact", commands.compact, "lake")
    add_command("audit", commands.audit, "lake")


def _add_query_commands(add_command: AddCommand) -> None:
    _add_pascal_case_option(add_command("sql", commands.sql, "lake", "query"))
    report_parser = add_command("report", commands.report)
    subparsers = report_parser.add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, report in REPORTS.items():
        description = inspect.getdoc(report)
        summary = description.partition("\n")[0].replace("%", "%%")
        parser = subparsers.add_parser(name, help=summary, description=description)
        parser.add_argument("lake", help="a lake, or a folder of bronze tables")
        parser.add_argument(
            "--store-in", metavar="FOLDER", help="store the result as a table"
        )
        for option, default in get_report_options(report).items():
            flag = "--" + option.replace("_", "-")
            converter = OPTION_PARSERS[type(default)]
            parser.add_argument(
                flag, type=converter, default=default, help=f"default: {default}"
            )


def _add_pascal_case_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--pascal-case", action="store_true", help="columns are named like StoreID"
    )


def _parse_entity_rule(text: str) -> EntityRule:
    keyword, _, entity = text.partition("=")
    if not keyword or not entity.isidentifier():
        raise ArgumentTypeError(f"{text} is not of the form WORD=ENTITY")
    return EntityRule(keyword, entity)

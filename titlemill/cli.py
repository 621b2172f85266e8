"""Command-line interface for running pipeline steps, querying the warehouse and running named plans."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from titlemill.jobs import sql
from titlemill.jobs.run import PASS, STEP_NAMES, CatalogRun, RunSettings
from titlemill.jobs.verification import verify_warehouse
from titlemill.plans.inputs import AS_OF_YEAR_SETTING, DEFAULT_AS_OF_YEAR
from titlemill.plans.listing import all_plans
from titlemill.session import create_session
from titlemill.sources.datasets import FORMATS, write_dataset
from titlemill.sources.files import EXPORT_FORMATS
from titlemill.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("titlemill").setLevel(logging.INFO)
    return arguments.command(arguments)


def _cmd_run(arguments: argparse.Namespace) -> int:
    settings = RunSettings(
        source=arguments.source,
        output=arguments.output,
        source_format=arguments.source_format,
        multi_line=arguments.multi_line,
        report_format=arguments.format,
        as_of_year=arguments.as_of_year,
        country_limit=arguments.country_limit,
        director_limit=arguments.director_limit,
    )
    results = CatalogRun(create_session(arguments.master), settings).run(
        arguments.step or STEP_NAMES
    )
    for result in results:
        detail = result.error or f"{result.title_rows:,} rows"
        print(
            f"{result.status}  {result.step_name:<20}{result.seconds:8.1f} s  {detail}"
        )
    return 0 if results[-1].status == PASS else 1


def _cmd_sql(arguments: argparse.Namespace) -> int:
    _output_result(
        sql.run_sql(
            _open_warehouse(arguments), arguments.statement, dict(arguments.param)
        ),
        "result",
        arguments,
    )
    return 0


def _cmd_script(arguments: argparse.Namespace) -> int:
    script = (
        arguments.file.read_text(encoding="utf-8")
        if arguments.file
        else sql.load_business_script()
    )
    for result in sql.run_script(
        _open_warehouse(arguments), script, arguments.output, arguments.format
    ):
        result.show(arguments.rows, truncate=40)
    return 0


def _cmd_verify(arguments: argparse.Namespace) -> int:
    results = verify_warehouse(_open_warehouse(arguments)).collect()
    for result in results:
        print(
            f"{result.table_name:<24}{result.row_count:>16,} rows{result.faulty_rows:>16,} faulty"
        )
    return 1 if any(result.faulty_rows for result in results) else 0


def _cmd_register(arguments: argparse.Namespace) -> int:
    _open_warehouse(arguments).register_in_catalog(arguments.database)
    return 0


def _cmd_plan(arguments: argparse.Namespace) -> int:
    plan = all_plans()[arguments.name]
    options = dict(arguments.option)
    if "output" in inspect.signature(plan).parameters:
        if not arguments.output:
            print(
                f"{arguments.name} stores tables; name their folder with --output",
                file=sys.stderr,
            )
            return 2
        options["output"] = arguments.output
    spark = create_session(arguments.master)
    if arguments.as_of_year is not None:
        spark.conf.set(AS_OF_YEAR_SETTING, arguments.as_of_year)
    _output_result(
        plan(spark, arguments.data, **options), f"{arguments.name}_result", arguments
    )
    return 0


def _cmd_list_plans(arguments: argparse.Namespace) -> int:
    for name, plan in all_plans().items():
        print(f"{name:<28}{inspect.getdoc(plan).splitlines()[0]}")
    return 0


def _open_warehouse(arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(create_session(arguments.master), arguments.warehouse)


def _output_result(result: DataFrame, name: str, arguments: argparse.Namespace) -> None:
    if arguments.save:
        result = write_dataset(result, arguments.save, name, arguments.format)
    result.show(arguments.rows, truncate=40)


def _parse_parameter(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    session_args = argparse.ArgumentParser(add_help=False)
    session_args.add_argument(
        "--master", help="Spark master; leave out under spark-submit"
    )
    common_args = argparse.ArgumentParser(add_help=False, parents=[session_args])
    common_args.add_argument(
        "--format", choices=FORMATS, default="parquet", help="format of written reports"
    )
    display_args = argparse.ArgumentParser(add_help=False, parents=[common_args])
    display_args.add_argument(
        "--rows", type=int, default=20, help="rows of a result to print"
    )
    save_args = argparse.ArgumentParser(add_help=False, parents=[display_args])
    save_args.add_argument(
        "--save", metavar="FOLDER", help="also write the whole result into this folder"
    )

    parser = argparse.ArgumentParser(
        prog="titlemill",
        description="Profile, clean, store and analyse a title catalog.",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    run = commands.add_parser(
        "run", parents=[common_args], help="turn a raw export into tables and reports"
    )
    run.add_argument("source", help="file, folder or pattern of the raw export")
    run.add_argument("output", help="folder for all outputs and the run log")
    run.add_argument("--source-format", choices=EXPORT_FORMATS, default="parquet")
    run.add_argument(
        "--multi-line", action="store_true", help="CSV fields may hold line breaks"
    )
    run.add_argument(
        "--step",
        choices=STEP_NAMES,
        action="append",
        help="run only this step; may be repeated",
    )
    run.add_argument(
        "--as-of-year", type=int, help="year that ages count from (default: this year)"
    )
    run.add_argument(
        "--country-limit",
        type=int,
        default=RunSettings.country_limit,
        help="countries in the analysis",
    )
    run.add_argument(
        "--director-limit",
        type=int,
        default=RunSettings.director_limit,
        help="directors in the analysis",
    )
    run.set_defaults(command=_cmd_run)

    query = commands.add_parser(
        "sql", parents=[save_args], help="run one SQL statement over a warehouse"
    )
    query.add_argument("warehouse")
    query.add_argument("statement")
    query.add_argument(
        "--param",
        type=_parse_parameter,
        action="append",
        default=[],
        help="NAME=VALUE for the marker :NAME",
    )
    query.set_defaults(command=_cmd_sql)

    script = commands.add_parser(
        "script", parents=[display_args], help="run a SQL script over a warehouse"
    )
    script.add_argument("warehouse")
    script.add_argument("output", help="folder for the statements' results")
    script.add_argument(
        "--file", type=Path, help="the script (default: the twelve business questions)"
    )
    script.set_defaults(command=_cmd_script)

    verify = commands.add_parser(
        "verify",
        parents=[session_args],
        help="check that the tables of a warehouse agree",
    )
    verify.add_argument("warehouse")
    verify.set_defaults(command=_cmd_verify)

    register = commands.add_parser(
        "register",
        parents=[session_args],
        help="publish a warehouse in the Spark catalog",
    )
    register.add_argument("warehouse")
    register.add_argument("database")
    register.set_defaults(command=_cmd_register)

    plan = commands.add_parser(
        "plan",
        parents=[save_args],
        help="run a named report or job on a folder of deliveries",
    )
    plan.add_argument("name", choices=all_plans(), metavar="name")
    plan.add_argument("data", help="folder of the delivered tables")
    plan.add_argument("--output", help="folder for the tables that the plan stores")
    plan.add_argument(
        "--option",
        type=_parse_parameter,
        action="append",
        default=[],
        help="NAME=VALUE, such as limit=5",
    )
    plan.add_argument(
        "--as-of-year",
        type=int,
        help=f"year that ages count from (default: {DEFAULT_AS_OF_YEAR})",
    )
    plan.set_defaults(command=_cmd_plan)

    commands.add_parser("plans", help="list the named reports and jobs").set_defaults(
        command=_cmd_list_plans
    )
    return parser

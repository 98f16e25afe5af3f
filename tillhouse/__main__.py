"""Command-line interface: ``python -m tillhouse <warehouse folder> <command> ...``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import date

from tillhouse.functions.calendar import Calendar
from tillhouse.model import MODELS, NORMALIZED
from tillhouse.plans.catalog import count_rows, run_sql
from tillhouse.plans.deliveries import load_new_lines, reload_dropped_lines
from tillhouse.plans.ingest import ingest_folder
from tillhouse.plans.loads import Scope, run_load
from tillhouse.plans.runs import LoadReport
from tillhouse.plans.settings import LoadSettings, utc_now
from tillhouse.plans.staging import landed_lines
from tillhouse.session import build_session
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import BY_ORDER_DAY, BY_ORDER_MONTH

_PARTITION_PERIODS = {"day": BY_ORDER_DAY, "month": BY_ORDER_MONTH}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a load fails."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(options.log_level)
    return options.command(Warehouse(build_session(), options.warehouse), options)


def _run_ingest(warehouse: Warehouse, options: argparse.Namespace) -> int:
    landed_count = ingest_folder(
        warehouse,
        options.folder,
        utc_now(),
        bulk=options.bulk,
        encoding=options.encoding,
    )
    print(f"Landed {landed_count} lines")
    return 0


def _load(warehouse: Warehouse, options: argparse.Namespace) -> int:
    report = run_load(
        warehouse,
        MODELS[options.model],
        landed_lines(warehouse),
        _build_load_settings(options),
        scope=options.scope,
        only=options.only,
        skip=options.skip,
        run_id=options.run_id,
    )
    return _report_load_result(report)


def _run_load_new(warehouse: Warehouse, options: argparse.Namespace) -> int:
    return _report_load_result(
        load_new_lines(warehouse, MODELS[options.model], _build_load_settings(options))
    )


def _run_load_dropped(warehouse: Warehouse, options: argparse.Namespace) -> int:
    return _report_load_result(reload_dropped_lines(warehouse, MODELS[options.model]))


def _run_repartition(warehouse: Warehouse, options: argparse.Namespace) -> int:
    warehouse.refile(
        MODELS[options.model].fact.table, _PARTITION_PERIODS[options.period]
    )
    return 0


def _list_tables(warehouse: Warehouse, _options: argparse.Namespace) -> int:
    if tables := warehouse.tables():
        count_rows(warehouse, tables).show(len(tables), truncate=False)
    return 0


def _run_sql(warehouse: Warehouse, options: argparse.Namespace) -> int:
    run_sql(warehouse, options.statement, options.values).show(
        options.rows, truncate=False
    )
    return 0


def _build_load_settings(options: argparse.Namespace) -> LoadSettings:
    calendar = Calendar(*options.calendar) if options.calendar else None
    return LoadSettings(
        calendar=calendar, strict=options.strict, per_delivery=options.per_delivery
    )


def _report_load_result(report: LoadReport | None) -> int:
    print(report.summary() if report else "No new lines")
    return 1 if report and report.failure else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail sales warehouse."
    )
    parser.add_argument(
        "warehouse", help="the warehouse's folder, local or on shared storage"
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["INFO", "WARNING", "ERROR"]
    )
    subparsers = parser.add_subparsers(required=True)

    ingest_parser = subparsers.add_parser(
        "ingest", help="land the CSV files that are new in a folder"
    )
    ingest_parser.set_defaults(command=_run_ingest)
    ingest_parser.add_argument("folder")
    ingest_parser.add_argument(
        "--bulk", action="store_true", help="a trusted export of any size"
    )
    ingest_parser.add_argument(
        "--encoding", default="utf-8", help="or one such as windows-1252"
    )

    base_load_parser = argparse.ArgumentParser(add_help=False)
    base_load_parser.add_argument("--model", choices=MODELS, default=NORMALIZED.name)
    base_load_parser.add_argument(
        "--strict", action="store_true", help="fail on malformed dates and numbers"
    )
    base_load_parser.add_argument(
        "--per-delivery", action="store_true", help="catch up on missed runs"
    )
    base_load_parser.add_argument(
        "--calendar", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )

    load_parser = subparsers.add_parser(
        "load", parents=[base_load_parser], help="load all landed lines"
    )
    load_parser.set_defaults(command=_load)
    load_parser.add_argument("--scope", type=Scope, choices=Scope, default=Scope.ALL)
    load_parser.add_argument(
        "--only", nargs="+", metavar="TABLE", help="load just these tables"
    )
    load_parser.add_argument(
        "--skip", nargs="+", metavar="TABLE", default=(), help="leave these alone"
    )
    load_parser.add_argument(
        "--run-id", help="name the run; giving the name again restarts it"
    )

    load_new_parser = subparsers.add_parser(
        "load-new", parents=[base_load_parser], help="load the lines that are new"
    )
    load_new_parser.set_defaults(command=_run_load_new)

    load_dropped_parser = subparsers.add_parser(
        "load-dropped", help="load the held lines that now fit"
    )
    load_dropped_parser.set_defaults(command=_run_load_dropped)
    load_dropped_parser.add_argument("--model", choices=MODELS, default=NORMALIZED.name)

    repartition_parser = subparsers.add_parser(
        "refile", help="partition the fact by order day or month"
    )
    repartition_parser.set_defaults(command=_run_repartition)
    repartition_parser.add_argument("period", choices=_PARTITION_PERIODS)
    repartition_parser.add_argument("--model", choices=MODELS, default=NORMALIZED.name)

    tables_parser = subparsers.add_parser(
        "tables", help="list the tables and count their rows"
    )
    tables_parser.set_defaults(command=_list_tables)

    sql_parser = subparsers.add_parser("sql", help="query the tables and staging views")
    sql_parser.set_defaults(command=_run_sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "values", nargs="*", help="bound to the statement's ? markers"
    )
    sql_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    return parser


if __name__ == "__main__":
    sys.exit(main())

"""Command-line interface. Exits with 1 if a check reports an error, and with 2 if arguments or input are missing."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs import all_jobs
from forecourt.operators.profile import profile_exact
from forecourt.plans.build import build_from_csv, build_and_report
from forecourt.plans.comparison import compare_builds
from forecourt.plans.load import export_extracts, load_extracts
from forecourt.plans.names import register_marts
from forecourt.plans.runs import (
    check_warehouse,
    require_marts,
    resume_run,
    run_all_models,
)
from forecourt.plans.warehouse import Warehouse
from forecourt.quality.report import Report, is_failed_report
from forecourt.quality.suite import ALL_CHECKS, waive_checks
from forecourt.rules import AS_OF
from forecourt.session import build_session
from forecourt.sources.schemas import RAW_SCHEMAS
from forecourt.sources.store import TableStore

_CHECKS_BY_NAME = {check.name: check for check in ALL_CHECKS}


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.data_dir, args.out_dir, args.as_of, args.derive)


def _build(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Load CSV extracts, then build and validate the models, blocking anything downstream of a failed check."""
    as_of = args.as_of or AS_OF
    checks = waive_checks(args.waive)
    return build_from_csv(
        spark, args.csv_dir, args.out_dir, as_of, checks, args.single_line, args.catalog
    )


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Like `build`, but start from raw tables already stored as Parquet."""
    return build_and_report(
        _create_warehouse(spark, args), waive_checks(args.waive), args.catalog
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the raw tables as CSV extracts."""
    export_extracts(spark, args.data_dir, args.csv_dir)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV extracts into typed raw tables and report control totals."""
    return profile_exact(
        load_extracts(args.csv_dir, TableStore(spark, args.out_dir), args.single_line)
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild all models without running data quality checks."""
    return run_all_models(
        spark, args.data_dir, args.out_dir, args.as_of or AS_OF, args.catalog
    )


def _resume(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build only the marts that are missing or stale."""
    return resume_run(spark, args.data_dir, args.out_dir, args.as_of or AS_OF)


def _check(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Run all checks on the marts published in OUT_DIR, or on the current input if OUT_DIR is omitted."""
    if args.out_dir and not args.derive:
        require_marts(TableStore(spark, args.out_dir))
    return check_warehouse(_create_warehouse(spark, args), waive_checks(args.waive))


def _violations(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the rows that violate a check."""
    return _CHECKS_BY_NAME[args.check].violations(_create_warehouse(spark, args))


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL query over the raw tables and models."""
    return _create_warehouse(spark, args).sql(args.query)


def _job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the jobs shown by `list`."""
    job = all_jobs()[args.job]
    options = inspect.signature(job).parameters.keys() & {"out_dir", "as_of"}
    return job(
        spark,
        args.data_dir,
        **{name: getattr(args, name) for name in options if getattr(args, name)},
    )


def _register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the current version of each stored mart as a view in a catalog database."""
    register_marts(TableStore(spark, args.out_dir), args.database)


def _compare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report the differences between two stored builds by mart and column."""
    return compare_builds(spark, args.old_dir, args.new_dir)


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of superseded table versions for a retention job. In-progress writes are never included."""
    store = TableStore(spark, args.out_dir)
    for table in store.tables():
        for folder in store.replaced(table):
            print(folder)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a ledger or streaming table and list the superseded folders. The table's job must be stopped first."""
    store = TableStore(spark, args.out_dir)
    store.compact(args.table)
    print(*store.superseded(args.table), sep="\n")


def _day(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="forecourt", description="Clean, check and model dealership data on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Name every job and say what it does.")
    choices = {"job": all_jobs(), "check": _CHECKS_BY_NAME}
    for action, arguments in {
        _build: ("csv_dir", "out_dir"),
        _rebuild: ("data_dir", "out_dir"),
        _export: ("data_dir", "csv_dir"),
        _load: ("csv_dir", "out_dir"),
        _run: ("data_dir", "out_dir"),
        _resume: ("data_dir", "out_dir"),
        _check: ("data_dir", "--out-dir"),
        _violations: ("check", "data_dir", "--out-dir"),
        _sql: ("query", "data_dir", "--out-dir"),
        _job: ("job", "data_dir", "--out-dir"),
        _register: ("database", "out_dir"),
        _compare: ("old_dir", "new_dir"),
        _superseded: ("out_dir",),
        _compact: ("table", "out_dir"),
    }.items():
        command = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action, derive=False)
        for name in arguments:
            command.add_argument(
                name,
                choices=choices.get(name),
                metavar=name.lstrip("-").replace("-", "_").upper(),
            )
        if action in (_build, _rebuild, _check):
            command.add_argument(
                "--waive",
                action="append",
                default=[],
                choices=_CHECKS_BY_NAME,
                metavar="CHECK",
                help="let a check only warn",
            )
        if action in (_build, _load):
            command.add_argument(
                "--single-line",
                action="append",
                default=[],
                choices=RAW_SCHEMAS,
                metavar="TABLE",
                help="promise that no value holds a line break, so that many tasks can share a file",
            )
        if action in (_build, _rebuild, _run):
            command.add_argument(
                "--catalog",
                metavar="PREFIX",
                help="refresh lasting names in the schemas PREFIX_*",
            )
        if action in (_check, _violations, _sql):
            command.add_argument(
                "--derive",
                action="store_true",
                help="derive outdated marts anew, unchecked",
            )
        command.add_argument(
            "--as-of",
            type=_day,
            help=f"the date to take as today, or 'today' ({AS_OF})",
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit supplies it"
        )
        command.add_argument(
            "--rows",
            type=int,
            default=150,
            help="rows of the result to print (%(default)s)",
        )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to a new Parquet folder instead",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in all_jobs().items():
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
        return 0

    spark = build_session(args.master)
    try:
        result = args.action(spark, args)
    except FileNotFoundError as error:
        print(f"forecourt: {error}", file=sys.stderr)
        return 2
    if result is None:
        return 0
    result_df = result.to_frame(spark) if isinstance(result, Report) else result
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=False)
    if isinstance(result, Report):
        print(result.summary())
    return int(is_failed_report(result_df))

"""Command-line interface for refreshing the warehouse or running a single job by name."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.bronze.load import (
    BRONZE_TABLES,
    LoadFailed,
    Sources,
    database_sources,
    extract_sources,
    plan_file_sources,
)
from tallyhouse.jobs import AREAS, Job, get_all_jobs, get_area_jobs, accepts_parameter
from tallyhouse.options import add_option, get_option_value
from tallyhouse.plans.refresh import STAGES, refresh
from tallyhouse.quality.suite import DataTestsFailed
from tallyhouse.session import session_builder, tune_shuffle_partitions
from tallyhouse.silver.report_lines import REPORT_LINES
from tallyhouse.sources.database import Database
from tallyhouse.sources.files import StoragePath
from tallyhouse.sources.warehouse import DEFAULT_NAME, TableNotBuilt, Warehouse
from tallyhouse.stock.slow_moving import DEFAULT_RULE, SlowMovingRule

log = logging.getLogger(__name__)

PASSWORD_ENV_VAR = "TALLYHOUSE_JDBC_PASSWORD"
MAX_DISPLAY_ROWS = 50

SUCCESS, STOPPED, TESTS_FAILED = 0, 1, 3


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        return _list_jobs()
    if (
        options.command == "refresh"
        and "bronze" in options.stages
        and not _has_required_sources(options)
    ):
        parser.error(
            "loading bronze needs --extracts, or --jdbc-url with --targets and --budgets"
        )
    if (
        options.command == "refresh"
        and "lines" in options.stages
        and not (options.extracts or options.jdbc_url)
    ):
        parser.error("loading the report lines needs --extracts or --jdbc-url")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    command = _refresh if options.command == "refresh" else _run_job
    try:
        return command(spark or session_builder().getOrCreate(), options)
    except (LoadFailed, TableNotBuilt) as error:
        log.error("Stopped: %s", error)
        return STOPPED
    except DataTestsFailed as failure:
        log.error("%s", failure)
        failure.report.filter("status != 'pass'").show(MAX_DISPLAY_ROWS, truncate=False)
        return TESTS_FAILED


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallyhouse", description="A Spark warehouse for ERP data."
    )
    parser.add_argument(
        "--name",
        default=DEFAULT_NAME,
        help="the prefix of the warehouse's namespaces in the catalog",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe all jobs")

    refresh_parser = subparsers.add_parser(
        "refresh", help="rebuild the warehouse from its sources"
    )
    refresh_parser.add_argument("warehouse", help="the warehouse's folder")
    refresh_parser.add_argument(
        "--extracts",
        metavar="FOLDER",
        help="Parquet extracts, for all sources not named otherwise",
    )
    refresh_parser.add_argument(
        "--jdbc-url",
        metavar="URL",
        help=f"the ERP database; its password is in ${PASSWORD_ENV_VAR}",
    )
    refresh_parser.add_argument("--jdbc-user", metavar="USER")
    refresh_parser.add_argument(
        "--jdbc-lines",
        metavar="VIEW",
        default=REPORT_LINES,
        help="its view of the report lines",
    )
    refresh_parser.add_argument(
        "--targets", metavar="FILE", help="the sales targets, as CSV or XLSX"
    )
    refresh_parser.add_argument(
        "--budgets", metavar="FILE", help="the purchase budgets, as CSV or XLSX"
    )
    refresh_parser.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    refresh_parser.add_argument(
        "--strict",
        action="store_true",
        help=f"exit with {TESTS_FAILED} if a data test fails",
    )
    add_option(refresh_parser, "rule", SlowMovingRule, DEFAULT_RULE)

    job_subparsers = subparsers.add_parser("run", help="run one job").add_subparsers(
        dest="job", metavar="JOB", required=True
    )
    for name, job in get_all_jobs().items():
        job_parser = job_subparsers.add_parser(name, description=inspect.getdoc(job))
        job_parser.add_argument(
            "folder",
            help="Parquet extracts or, for reports and dashboards, a refreshed warehouse",
        )
        job_parser.add_argument(
            "--output",
            metavar="FOLDER",
            help="a new folder for the result, in place of a preview",
        )
        job_parser.add_argument(
            "--format", choices=["parquet", "csv", "json"], default="parquet"
        )
        if accepts_parameter(job, "warehouse"):
            job_parser.add_argument(
                "--warehouse",
                metavar="FOLDER",
                help="where to store tables; default: a new folder",
            )
        for parameter in _get_job_parameters(job):
            add_option(
                job_parser, parameter.name, parameter.annotation, parameter.default
            )
    return parser


def _list_jobs() -> int:
    for area in AREAS:
        print(area)
        for name, job in get_area_jobs(area).items():
            print(f"  {name:32}{inspect.getdoc(job).splitlines()[0]}")
    return SUCCESS


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    rule = get_option_value(options, "rule", SlowMovingRule)
    warehouse = Warehouse(spark, options.warehouse, options.name)
    tune_shuffle_partitions(
        spark, StoragePath(spark, options.extracts or warehouse.bronze.location).size()
    )
    test_results = refresh(
        _build_sources(spark, options), warehouse, rule, options.stages
    )
    if options.strict and test_results:
        test_results.require_passed()
    return SUCCESS


def _has_required_sources(options: argparse.Namespace) -> bool:
    return bool(
        options.extracts or (options.jdbc_url and options.targets and options.budgets)
    )


def _build_sources(spark: SparkSession, options: argparse.Namespace) -> Sources:
    sources = (
        dict(extract_sources(spark, options.extracts, [*BRONZE_TABLES, REPORT_LINES]))
        if options.extracts
        else {}
    )
    if options.jdbc_url:
        credentials = _drop_empty_values(
            user=options.jdbc_user, password=os.environ.get(PASSWORD_ENV_VAR)
        )
        database = Database(spark, options.jdbc_url, credentials)
        sources |= {
            **database_sources(database),
            REPORT_LINES: lambda: database[options.jdbc_lines],
        }
    plan_files = _drop_empty_values(
        target_penjualan=options.targets, alokasi_anggaran=options.budgets
    )
    return sources | plan_file_sources(spark, plan_files)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> int:
    job = get_all_jobs()[options.job]
    job_kwargs = {
        parameter.name: get_option_value(options, parameter.name, parameter.annotation)
        for parameter in _get_job_parameters(job)
    }
    if getattr(options, "warehouse", None):
        job_kwargs["warehouse"] = Warehouse(spark, options.warehouse, options.name)
    tune_shuffle_partitions(spark, StoragePath(spark, options.folder).size())
    result = job(spark, options.folder, **job_kwargs)
    if options.output:
        result.write.save(options.output, options.format, header=True)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return SUCCESS


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return [
        parameter
        for name, parameter in parameters.items()
        if name not in ("spark", "data_dir", "warehouse")
    ]


def _drop_empty_values(**values: str | None) -> dict[str, str]:
    return {name: value for name, value in values.items() if value}

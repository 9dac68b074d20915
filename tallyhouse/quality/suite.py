"""Run the data test suite and report the results."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.quality.checks import Check, group_by_source, evaluate_checks
from tallyhouse.quality.rules import ALL_CHECKS
from tallyhouse.session import SPARK_ERRORS, run_concurrently, create_small_df
from tallyhouse.sources import Tables
from tallyhouse.sources.warehouse import Layer

log = logging.getLogger(__name__)

REPORT_TABLE = "test_report"
_REPORT_SCHEMA = (
    "test string, model string, column_name string, failures bigint, status string"
)
_NOT_PASSED = "status != 'pass'"


class DataTestsFailed(RuntimeError):
    """Raised when any data test fails or errors. ``report`` holds the full stored report."""

    def __init__(self, report: DataFrame) -> None:
        super().__init__(
            f"{report.filter(_NOT_PASSED).count()} of {report.count()} data tests did not pass."
        )
        self.report = report


@dataclass(frozen=True)
class SuiteResult:
    """The stored report, and whether every test in it passed."""

    report: DataFrame
    passed: bool

    def require_passed(self) -> None:
        if not self.passed:
            raise DataTestsFailed(self.report)


def all_passed(report: DataFrame) -> bool:
    """Return whether every test in the report passed. A test that errored counts as not passed."""
    return report.filter(_NOT_PASSED).isEmpty()


def run_suite(
    silver: Tables, audit_layer: Layer, checks: Sequence[Check] = ALL_CHECKS
) -> SuiteResult:
    """Run all checks and write a report with one row per check.

    Checks on the same table share one job. If that job fails, e.g. because the table is missing,
    its checks get the status 'error' and the other tables are still tested.
    """
    rows_per_table = run_concurrently(
        audit_layer.spark,
        partial(_run_checks, silver),
        group_by_source(checks).values(),
    )
    rows = [row for table_rows in rows_per_table for row in table_rows]
    pass_count = sum(status == "pass" for *_, status in rows)
    passed = pass_count == len(rows)
    log.log(
        logging.INFO if passed else logging.WARNING,
        "%d of %d data tests passed",
        pass_count,
        len(rows),
    )
    return SuiteResult(
        audit_layer.replace(
            REPORT_TABLE, create_small_df(audit_layer.spark, rows, _REPORT_SCHEMA)
        ),
        passed,
    )


def _run_checks(silver: Tables, checks: Sequence[Check]) -> list[tuple]:
    try:
        results = evaluate_checks(checks, silver).drop("rows_checked").collect()
    except (LookupError, *SPARK_ERRORS):
        log.exception("Could not test %s", checks[0].source)
        return [(*check.subject, None, "error") for check in checks]
    return [(*result, "fail" if result.failures else "pass") for result in results]

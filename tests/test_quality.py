"""Test each data quality check type on failing rows, the suite report, and the quarantine table."""

import pytest

from tallyhouse.quality import audits, checks, rules
from tallyhouse.quality.queries import dq_rejected_rows
from tallyhouse.quality.suite import REPORT_TABLE, run_suite
from tallyhouse.session import create_small_df
from tallyhouse.sources.extracts import Extracts
from tests.support import assert_rows, make_raw_table


@pytest.fixture(scope="module")
def tables(spark):
    rows = [
        (1, "it's", 0),
        (1, "it's", -1),
        (9, "", -2),
        (9, "", None),
        (9, None, 3),
        (None, "Ok", 4),
        (None, "ok", 5),
    ]
    return {
        "facts": create_small_df(
            spark, rows, "key bigint, state string, amount double"
        ),
        "parents": create_small_df(spark, [(1,), (1,), (2,), (None,)], "key bigint"),
        "nothing": create_small_df(spark, [], "key bigint"),
    }


EXPECTED_FAILURES = {
    checks.not_null("facts", "key")[0]: (2, [("null", 2)]),
    checks.unique("facts", "key"): (2, [("1", 2), ("9", 3)]),
    checks.accepted_values("facts", "state", ["it's", "ok"]): (2, [("", 2), ("Ok", 1)]),
    checks.relationship("facts", "key", "parents"): (3, [("9", 3)]),
    checks.unique_key("pairs", "facts", ["key", "state"]): (
        2,
        [("{1, it's}", 2), ("{9, }", 2)],
    ),
    checks.non_negative("signs", "facts", ["key", "amount"]): (2, [("amount", 2)]),
}


def test_checks_sharing_a_scan_count_failures_independently(tables):
    expected = [
        (*check.subject, 7, failures)
        for check, (failures, _) in EXPECTED_FAILURES.items()
    ]
    assert_rows(checks.evaluate_checks(list(EXPECTED_FAILURES), tables), expected)


def test_failing_values_are_reported_with_counts(tables):
    expected = [
        (*check.subject, *value_count)
        for check, (_, value_counts) in EXPECTED_FAILURES.items()
        for value_count in value_counts
    ]
    assert_rows(checks.find_failing_values(list(EXPECTED_FAILURES), tables), expected)


def test_silver_layer_has_62_distinct_checks():
    assert (
        len({check.subject for check in rules.ALL_CHECKS})
        == len(rules.ALL_CHECKS)
        == 62
    )


def test_empty_table_passes(tables, warehouse):
    result = run_suite(
        tables, warehouse.audit, [checks.relationship("nothing", "key", "parents")]
    )
    assert result.passed
    assert_rows(result.report, [("relationships", "nothing", "key", 0, "pass")])


def test_check_error_fails_suite_without_stopping_other_checks(tables, warehouse):
    suite_checks = [
        checks.unique("absent", "key"),
        checks.unique("nothing", "typo"),
        checks.unique("parents", "key"),
    ]
    assert not run_suite(tables, warehouse.audit, suite_checks).passed
    assert_rows(
        warehouse.audit[REPORT_TABLE].select("model", "failures", "status"),
        [("absent", None, "error"), ("nothing", None, "error"), ("parents", 1, "fail")],
    )


def test_quarantine_preserves_raw_values_and_row_counts_reconcile(
    spark, hostile_extracts, warehouse
):
    dq_rejected_rows(spark, hostile_extracts, warehouse)
    quarantined_rows = warehouse.audit[audits.QUARANTINE_TABLE].collect()
    for table in audits.TRANSACTION_TABLES:
        source_df = Extracts(spark, hostile_extracts)[table.source]
        source_rows = [row.asDict() for row in source_df.collect()]
        rejected_rows = [
            row.cells for row in quarantined_rows if row.table_name == table.source
        ]
        assert rejected_rows and all(record in source_rows for record in rejected_rows)
        assert len(rejected_rows) + table.clean(source_df).count() == len(source_rows)


def test_same_value_in_different_column_counts_as_distinct_version(spark):
    rows = [
        {"id": "1", "name": "a"},
        {"id": "1", "name": "a"},
        {"id": "1", "state": "a"},
        {"id": "2"},
        {"id": "?"},
    ]
    assert_rows(
        audits.audit_duplicates({"orders": make_raw_table(spark, "sale_order", *rows)}),
        [("orders", 5, 2, 1, 1, 1)],
    )

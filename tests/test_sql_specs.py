"""Test that every job with a SQL spec returns the same columns, types and rows as that spec."""

import pytest

from tallyhouse.jobs import get_all_jobs
from tallyhouse.session import run_concurrently
from tallyhouse.sql_specs import spec_files, build_statement
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "name", [name for name in get_all_jobs() if name in spec_files()]
)
def test_job_matches_sql_spec(
    spark, sample_extracts, hostile_extracts, empty_extracts, name
):
    def assert_matches_spec(extracts: str) -> None:
        assert_matches_sql(
            get_all_jobs()[name](spark, extracts), build_statement(name), extracts
        )

    run_concurrently(
        spark, assert_matches_spec, [sample_extracts, hostile_extracts, empty_extracts]
    )

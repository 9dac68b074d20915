"""Test that results depend only on shared storage, so they survive the loss of all executors."""

import pytest

from tallyhouse.llm import queries
from tests.stops import simulate_executor_loss
from tests.support import assert_rows

MULTI_STEP_JOBS = [
    queries.simhash_components,
    queries.substring_dedup,
    queries.suffix_array_dedup,
    queries.packed_pieces,
]


@pytest.mark.parametrize("job", MULTI_STEP_JOBS)
def test_result_is_unchanged_after_losing_all_executors(spark, small_extracts, job):
    result_df = job(spark, small_extracts)
    expected = result_df.collect()
    simulate_executor_loss(spark)
    assert_rows(result_df, expected)

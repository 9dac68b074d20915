"""Test where intermediate results are stored and that they survive executor loss."""

from contextlib import ExitStack
from unittest import mock

import pytest

from tallyhouse.jobs import get_all_jobs
from tallyhouse.session import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    setting,
    ensure_checkpoint_dir,
)
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sql_specs import build_statement
from tests.stops import simulate_executor_loss
from tests.support import assert_matches_sql, to_local_path


def test_checkpoints_and_scratch_tables_use_configured_checkpoint_dir(spark):
    checkpoint_dir = to_local_path(spark.conf.get(CHECKPOINT_DIR_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    numbers_df = materialize(spark.range(5))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert numbers_df.count() == 5
    assert to_local_path(Warehouse.scratch(spark).root).parent == checkpoint_dir


def test_cluster_without_checkpoint_dir_raises_instead_of_using_local_fallback():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        ensure_checkpoint_dir(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize(
    "name", ["backorder_chain_roots", "product_sales_bars", "segment_transitions"]
)
def test_checkpointed_result_survives_loss_of_all_executors(
    spark, hostile_extracts, name
):
    result_df = get_all_jobs()[name](spark, hostile_extracts)
    result_df.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, build_statement(name), hostile_extracts)


def test_setting_is_restored_after_last_overlapping_context_exits(spark):
    key = "spark.sql.codegen.hugeMethodLimit"
    original_value = spark.conf.get(key)
    with ExitStack() as stack:
        with setting(spark, key, 8000):
            stack.enter_context(setting(spark, key, 8000))
        assert spark.conf.get(key) == "8000"
    assert spark.conf.get(key) == original_value

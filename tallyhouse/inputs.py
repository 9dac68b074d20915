"""Load report inputs from a data directory.

A refreshed warehouse provides persisted tables. For a directory of extracts, silver models are computed
on the fly: no load step is needed, but each report incurs the cost of the parsing and joins it uses.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.periods import Period
from tallyhouse.segments.table import SLOW_MOVING, compute_slow_moving
from tallyhouse.session import materialize
from tallyhouse.silver.models import FEATURES, SilverViews
from tallyhouse.silver.report_lines import REPORT_LINES, read_report_lines
from tallyhouse.sources import Tables
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.pending import LazyTables
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.stock.slow_moving import DEFAULT_RULE


def load_bronze_tables(
    spark: SparkSession, data_dir: str, all_columns: bool = False
) -> Tables:
    """Load the raw ERP tables as strings. Extracts expose only declared columns unless ``all_columns`` is set."""
    warehouse = Warehouse.find(spark, data_dir)
    return warehouse.bronze if warehouse else Extracts(spark, data_dir, all_columns)


def load_silver_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Load the silver models."""
    warehouse = Warehouse.find(spark, data_dir)
    return warehouse.silver if warehouse else SilverViews(Extracts(spark, data_dir))


def load_materialized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movement features, materialized for reuse so that their four-table join runs at most once."""
    silver = load_silver_tables(spark, data_dir)
    return (
        materialize(silver[FEATURES])
        if isinstance(silver, SilverViews)
        else silver[FEATURES]
    )


def load_silver_with_segments(spark: SparkSession, data_dir: str) -> Tables:
    """Load the silver models and the slow-moving table. For extracts, the latter is fitted lazily on first access."""
    silver = load_silver_tables(spark, data_dir)
    if not isinstance(silver, SilverViews):
        return silver
    factories = {
        FEATURES: lambda: materialize(silver[FEATURES]),
        SLOW_MOVING: lambda: compute_slow_moving(tables[FEATURES], DEFAULT_RULE),
    }
    tables = LazyTables(factories, silver)
    return tables


def load_report_lines(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Load the typed ERP report lines. For a warehouse, passing ``period`` prunes all other months from the scan."""
    warehouse = Warehouse.find(spark, data_dir)
    return (
        read_report_lines(warehouse.silver, period)
        if warehouse
        else Extracts(spark, data_dir)[REPORT_LINES]
    )

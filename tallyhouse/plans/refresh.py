"""Full refresh of the warehouse.

Each stage reads only persisted tables and overwrites its own output, so an interrupted run can be
rerun from the start or resumed from the stage that failed.
"""

from collections.abc import Collection

from tallyhouse.bronze.load import (
    LoadFailed,
    Sources,
    describe,
    load_bronze,
    require_loaded,
)
from tallyhouse.kpi.monthly import build_kpi_overview
from tallyhouse.quality.suite import SuiteResult, run_suite
from tallyhouse.segments.table import (
    SLOW_MOVING,
    compute_slow_moving,
    store_slow_moving,
)
from tallyhouse.session import SPARK_ERRORS, run_concurrently
from tallyhouse.silver.models import FEATURES, build_silver
from tallyhouse.silver.report_lines import REPORT_LINES, store_report_lines
from tallyhouse.sources.pending import LazyTables
from tallyhouse.sources.warehouse import Layer, Warehouse
from tallyhouse.stock.slow_moving import DEFAULT_RULE, SlowMovingRule

KPI_TABLE = "monthly_kpis"
KPI_STAGES = ("bronze", "silver", "segments", "tests", "kpis")

# The last stage loads the report lines, which only the dashboards read.
STAGES = (*KPI_STAGES, "lines")


def refresh(
    sources: Sources,
    warehouse: Warehouse,
    rule: SlowMovingRule = DEFAULT_RULE,
    stages: Collection[str] = KPI_STAGES,
) -> SuiteResult | None:
    """Run ``stages`` in dependency order and return the data test results, or None if tests weren't selected.

    If a source required by silver fails to load, the run aborts after the bronze stage to avoid
    mixing stale and fresh data. Data test failures are reported but don't abort the run. Stages
    after silver run concurrently, and only consumers of the slow-moving table wait for it.
    """
    if unknown := set(stages) - set(STAGES):
        raise ValueError(f"Unknown stages {sorted(unknown)}; choose from {STAGES}.")
    silver = warehouse.silver
    if "bronze" in stages:
        text_sources = {
            table: source for table, source in sources.items() if table != REPORT_LINES
        }
        require_loaded(load_bronze(text_sources, warehouse, count_empty_cells=False))
    if "silver" in stages:
        build_silver(warehouse.bronze, silver)
    segment_builders = {
        SLOW_MOVING: lambda: store_slow_moving(
            compute_slow_moving(silver[FEATURES], rule), silver
        )
    }
    tables = LazyTables(segment_builders if "segments" in stages else {}, silver)
    downstream_stages = {
        "segments": lambda: tables[SLOW_MOVING],
        "tests": lambda: run_suite(tables, warehouse.audit),
        "kpis": lambda: warehouse.gold.replace(
            KPI_TABLE, build_kpi_overview(silver, tables[SLOW_MOVING])
        ),
        "lines": lambda: _load_lines(sources, silver),
    }
    selected_stages = [stage for stage in downstream_stages if stage in stages]
    return dict(
        zip(
            selected_stages,
            run_concurrently(
                warehouse.spark,
                lambda stage: downstream_stages[stage](),
                selected_stages,
            ),
        )
    ).get("tests")


def _load_lines(sources: Sources, silver: Layer) -> None:
    try:
        store_report_lines(sources[REPORT_LINES](), silver)
    except SPARK_ERRORS as error:
        raise LoadFailed(f"{REPORT_LINES}: {describe(error)}") from error

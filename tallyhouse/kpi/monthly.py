"""The five monthly KPIs. Facts are aggregated by month before being joined to targets or budgets."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from tallyhouse.functions.measures import ratio
from tallyhouse.functions.periods import month_index, truncate_to_month
from tallyhouse.kpi.goals import GOALS
from tallyhouse.kpi.vendors import compute_on_time_by_month
from tallyhouse.sources import Tables
from tallyhouse.stock.slow_moving import summarize_slow_stock

# Order states that count as confirmed.
CONFIRMED_SALE_STATES = ("sale", "done")
CONFIRMED_PURCHASE_STATES = ("purchase", "done")


def sales_achievement(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Compare confirmed sales with the target for each month that has one."""
    plan = _deduplicate_plan(targets, "target_penjualan", "target")
    return _compare_to_plan(
        "sales_achievement",
        plan,
        sum_confirmed_by_month(sales, CONFIRMED_SALE_STATES, "actual"),
    )


def budget_adherence(purchases: DataFrame, budgets: DataFrame) -> DataFrame:
    """Compare confirmed purchases with the budget for each month that has one."""
    plan = _deduplicate_plan(budgets, "jumlah_anggaran", "budget")
    return _compare_to_plan(
        "budget_adherence",
        plan,
        sum_confirmed_by_month(purchases, CONFIRMED_PURCHASE_STATES, "spend"),
    )


def sales_conversion(sales: DataFrame, count_cancelled: bool = True) -> DataFrame:
    """Compute the monthly quotation-to-order conversion rate. Every order starts as a quotation and counts as one."""
    status = col("status_transaksi")
    quotations = (
        sales if count_cancelled else sales.filter(~status.eqNullSafe("cancel"))
    )
    monthly_counts = quotations.groupBy(
        truncate_to_month("tanggal_transaksi").alias("periode_bulan")
    ).agg(
        count("*").alias("quotations"),
        count_if(status.isin(*CONFIRMED_SALE_STATES)).alias("orders"),
    )
    return GOALS["sales_conversion"].assess(
        monthly_counts, ratio("orders", "quotations")
    )


def slow_moving_share(
    stock_value: DataFrame, flagged_products: DataFrame, unsold_is_slow: bool = False
) -> DataFrame:
    """Compute each month's share of stock value held in products flagged as slow-moving that month."""
    monthly_stock = summarize_slow_stock(
        stock_value, flagged_products, ["periode_bulan"], unsold_is_slow
    ).drop("products", "slow_products")
    return GOALS["slow_moving_share"].assess(monthly_stock, col("ratio"))


def build_kpi_overview(silver: Tables, flagged_products: DataFrame) -> DataFrame:
    """Combine all five KPIs into one table, with one row per KPI and month."""
    kpis = {
        "vendor_on_time": compute_on_time_by_month(silver["silver_purchase_on_time"]),
        "budget_adherence": budget_adherence(
            silver["silver_purchase"], silver["silver_alokasi_anggaran"]
        ),
        "slow_moving_share": slow_moving_share(
            silver["silver_stock_value"], flagged_products
        ),
    }
    kpi_dfs = [
        df.select("periode_bulan", _evaluate_goal(kpi, col("ratio")).alias("kpi"))
        for kpi, df in kpis.items()
    ]
    combined = reduce(
        DataFrame.union,
        kpi_dfs,
        _compute_sales_kpis(silver["silver_sales"], silver["silver_target_penjualan"]),
    )
    return combined.select(
        "kpi.kpi", "periode_bulan", "kpi.ratio", "kpi.goal", "kpi.goal_met"
    )


def compute_month_over_month(overview: DataFrame) -> DataFrame:
    """Compute the month-over-month change and missed-goal streak for each row of :func:`build_kpi_overview`."""
    is_missed = col("goal_met").eqNullSafe(False)
    kpi_window = Window.partitionBy("kpi").orderBy("month")
    previous_month_window = kpi_window.rangeBetween(-1, -1)
    monthly_kpis = overview.withColumn(
        "month", month_index("periode_bulan")
    ).withColumns(
        {
            "previous_ratio": F.max("ratio").over(previous_month_window),
            "starts_run": count_if(is_missed).over(previous_month_window) == 0,
        }
    )
    streak_start = F.max(when(col("starts_run"), col("month"))).over(kpi_window)
    return monthly_kpis.select(
        "kpi",
        "periode_bulan",
        "ratio",
        "goal_met",
        "previous_ratio",
        F.round(col("ratio") - col("previous_ratio"), 9).alias("change"),
        when(is_missed, col("month") - streak_start + 1)
        .otherwise(0)
        .alias("months_missed"),
    )


def sum_confirmed_by_month(
    orders: DataFrame, states: Sequence[str], output_col: str
) -> DataFrame:
    """Sum the amounts of typed sales or purchase orders in ``states`` by month, as ``output_col``."""
    return (
        orders.filter(col("status_transaksi").isin(*states))
        .groupBy(truncate_to_month("tanggal_transaksi").alias("periode_bulan"))
        .agg(F.sum("total_belanja").alias(output_col))
    )


def _compute_sales_kpis(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute :func:`sales_achievement` and :func:`sales_conversion` in a single scan of the orders."""
    is_confirmed = col("status_transaksi").isin(*CONFIRMED_SALE_STATES)
    monthly_sales = sales.groupBy(
        truncate_to_month("tanggal_transaksi").alias("periode_bulan")
    ).agg(
        ratio(count_if(is_confirmed), count("*")).alias("conversion"),
        F.sum(when(is_confirmed, col("total_belanja"))).alias("actual"),
    )
    plan = _deduplicate_plan(targets, "target_penjualan", "target").withColumn(
        "is_planned", lit(True)
    )
    kpi_structs = array(
        when(
            col("is_planned"),
            _evaluate_goal("sales_achievement", _ratio_to_plan("actual", "target")),
        ),
        when(
            col("conversion").isNotNull(),
            _evaluate_goal("sales_conversion", col("conversion")),
        ),
    )
    joined = monthly_sales.join(plan, "periode_bulan", "full").fillna({"actual": 0.0})
    return joined.select("periode_bulan", explode(kpi_structs).alias("kpi")).filter(
        "kpi IS NOT NULL"
    )


def _evaluate_goal(kpi: str, value: Column) -> Column:
    goal = GOALS[kpi]
    fields = {
        "kpi": lit(kpi),
        "ratio": value,
        "goal": lit(goal.limit),
        "goal_met": goal.is_met_by(value),
    }
    return struct(*(field.alias(name) for name, field in fields.items()))


def _ratio_to_plan(actual_col: str, planned_col: str) -> Column:
    """Return the actual-to-planned ratio, or null if the planned amount is not positive."""
    return when(col(planned_col) > 0, ratio(actual_col, planned_col))


def _deduplicate_plan(plan: DataFrame, amount_col: str, output_col: str) -> DataFrame:
    """Keep the largest amount per month. Plans are maintained manually and may contain duplicate months."""
    return (
        plan.dropna(subset=["periode_bulan"])
        .groupBy(truncate_to_month("periode_bulan").alias("periode_bulan"))
        .agg(F.max(amount_col).alias(output_col))
    )


def _compare_to_plan(kpi: str, plan: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compare actuals with the plan. Both inputs must have the layout ``(periode_bulan, amount)``."""
    planned_col = plan.columns[1]
    actual_col = actuals.columns[1]
    joined = plan.join(actuals, "periode_bulan", "left").fillna({actual_col: 0.0})
    return GOALS[kpi].assess(joined, _ratio_to_plan(actual_col, planned_col))

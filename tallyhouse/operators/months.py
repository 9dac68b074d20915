"""Operators on monthly time series.

Inputs have one row per key and month, so window partition size is bounded by the number of months,
regardless of how many raw rows a key had.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
)

from tallyhouse.functions.periods import month_index

MONTH = "periode_bulan"


def forward_fill_months(
    df: DataFrame, key: str, start_date: date, end_date: date
) -> DataFrame:
    """Forward-fill missing months per key, from the month of ``start_date`` through that of ``end_date``.

    ``observed`` is true for original rows and false for filled ones. Rows before ``start_date`` are
    carried into the range. Each row is exploded over the gap after it, avoiding a calendar table join.
    """
    first_month = lit(start_date.replace(day=1))
    last_month = lit(end_date.replace(day=1))
    next_month = lead(MONTH).over(Window.partitionBy(key).orderBy(MONTH))
    spans = df.withColumns(
        {
            "_from": greatest(MONTH, first_month),
            "_to": least(add_months(next_month, -1), last_month),
        }
    )
    month_offsets = sequence(lit(0), month_index("_to") - month_index("_from"))
    month = add_months("_from", col("_step"))
    return (
        spans.filter(col("_from") <= col("_to"))
        .withColumn("_step", explode(month_offsets))
        .withColumns({"observed": month == col(MONTH), MONTH: month})
        .drop("_from", "_to", "_step")
    )


def with_streak_id(df: DataFrame, *keys: str) -> DataFrame:
    """Add a ``run`` column identifying each streak of consecutive months per key (gaps and islands)."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(MONTH))
    return df.withColumn("run", month_index(MONTH) - row_number)

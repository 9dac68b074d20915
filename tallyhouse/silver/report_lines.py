"""The ERP's typed analysis lines in the warehouse, partitioned by model and month."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from tallyhouse.functions.measures import total
from tallyhouse.functions.periods import Period, truncate_to_month
from tallyhouse.sources.warehouse import Layer

REPORT_LINES = "report_line"

_PARTITION_COLUMNS = ("model", "periode_bulan")
_AMOUNT_COLUMNS = ("quantity", "price_subtotal", "price_total", "balance")


def store_report_lines(lines: DataFrame, silver: Layer) -> None:
    """Overwrite the table with ``lines``, preserving all rows and columns."""
    silver.replace(
        REPORT_LINES,
        lines.withColumn("periode_bulan", truncate_to_month("doc_date")),
        _PARTITION_COLUMNS,
    )


def read_report_lines(silver: Layer, period: Period | None = None) -> DataFrame:
    """Read the stored lines, pruning to the month partitions that overlap ``period`` if one is given."""
    lines = silver[REPORT_LINES]
    if period:
        lines = lines.filter(
            col("periode_bulan").between(period.start.replace(day=1), period.as_of)
        )
    # The model is never null, but an empty string partition value is read back as null.
    return lines.withColumn("model", coalesce("model", lit(""))).drop("periode_bulan")


def compute_control_totals(lines: DataFrame) -> DataFrame:
    """Compute line counts, document counts and amount totals per model and month, for reconciliation with the ERP."""
    return lines.groupBy(
        "model", truncate_to_month("doc_date").alias("periode_bulan")
    ).agg(
        count("*").alias("line_count"),
        count_distinct("doc_name").alias("documents"),
        *(total(name).alias(name) for name in _AMOUNT_COLUMNS),
    )

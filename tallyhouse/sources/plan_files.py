"""Reader for the manually maintained plan files: monthly sales targets and purchase budgets."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.schemas import PLAN_AMOUNTS
from tallyhouse.sources.workbook import read_workbook

# Match spreadsheet CSV exports: quotes are escaped by doubling, and quoted fields may span lines.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}


def read_plan_file(spark: SparkSession, plan_name: str, path: str) -> DataFrame:
    """Read a plan from an ``.xlsx`` workbook or CSV export, with all columns as strings.

    A mismatched header or a CSV record with the wrong number of fields raises an error, because an
    amount shifted into another column would otherwise be accepted as valid.
    """
    amount_col = PLAN_AMOUNTS[plan_name]
    if path.lower().endswith(".xlsx"):
        return read_workbook(spark, path, ["month", amount_col], times=["month"])
    return (
        spark.read.schema(f"month string, {amount_col} string")
        .options(**_CSV_OPTIONS)
        .csv(path)
    )

"""Audits of the raw tables: rows rejected by the silver layer, unparseable ids, and duplicate rows."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.cells import integer, lenient_integer, raw, text
from tallyhouse.silver import typed
from tallyhouse.silver.typed import TypedTable

TRANSACTION_TABLES = (
    typed.SALES,
    typed.PURCHASES,
    typed.INVENTORY,
    typed.PICKINGS,
    typed.MOVES,
    typed.MOVE_LINES,
    typed.VALUATION,
)
QUARANTINE_TABLE = "rejected_rows"


def rejected_rows(
    bronze: Mapping[str, DataFrame], tables: Iterable[TypedTable] = TRANSACTION_TABLES
) -> DataFrame:
    """Return the raw rows each typed table rejects, with the first rejection reason and the raw values in ``cells``.

    Uses the typed tables' own validation rules, so valid and rejected rows always add up to the input row count.
    """
    return reduce(
        DataFrame.unionByName,
        (_find_rejected_rows(table, bronze[table.source]) for table in tables),
    )


def audit_parse_loss(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Count each id column's values that are missing, strictly parseable, only leniently parseable, or unparseable."""
    return reduce(
        DataFrame.unionByName,
        (_count_parse_loss(name, df) for name, df in bronze.items()),
    )


def audit_duplicates(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's distinct records, exact duplicates, additional versions and rows without a parseable id.

    Versions are compared by a 64-bit row hash to avoid shuffling full rows.
    """
    return reduce(
        DataFrame.unionByName,
        (_count_duplicates(name, df) for name, df in bronze.items()),
    )


def _find_rejected_rows(table: TypedTable, df: DataFrame) -> DataFrame:
    faults = table.faults()
    fault_details = (
        when(
            fault.applies,
            struct(
                lit(fault.reason).alias("reason"), raw(fault.column).alias("raw_value")
            ),
        )
        for fault in faults
    )
    raw_values = map_from_arrays(
        lit(df.columns), array(*(raw(name).cast("string") for name in df.columns))
    )
    return (
        df.filter(reduce(or_, (fault.applies for fault in faults)))
        .select(
            col("id").alias("raw_id"),
            coalesce(*fault_details).alias("fault"),
            raw_values.alias("cells"),
        )
        .select(lit(table.source).alias("table_name"), "raw_id", "fault.*", "cells")
    )


def _count_parse_loss(table_name: str, df: DataFrame) -> DataFrame:
    counts = (
        struct(
            lit(name).alias("column_name"),
            count(text(name)).alias("filled"),
            count(integer(name)).alias("strict_ok"),
            count(coalesce(integer(name), lenient_integer(name))).alias("readable"),
        )
        for name in df.columns
        if name == "id" or name.endswith("_id")
    )
    return (
        df.agg(count("*").alias("row_count"), array(*counts).alias("counts"))
        .select(lit(table_name).alias("table_name"), "row_count", inline("counts"))
        .selectExpr(
            "table_name",
            "column_name",
            "row_count - filled AS missing",
            "strict_ok",
            "readable - strict_ok AS recoverable",
            "filled - readable AS unreadable",
        )
    )


def _count_duplicates(table_name: str, df: DataFrame) -> DataFrame:
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = xxhash64(
        *(part for name in df.columns for part in (raw(name), raw(name).isNull()))
    )
    versions = (
        df.select(integer("id").alias("record"), row_hash.alias("content"))
        .groupBy("record", "content")
        .count()
    )
    records = versions.groupBy("record").agg(
        count("*").alias("versions"), F.sum("count").alias("row_count")
    )
    return records.selectExpr(
        f"'{table_name}' AS table_name",
        "coalesce(sum(row_count), 0) AS row_count",
        "count(record) AS records",
        "coalesce(sum(row_count - versions) FILTER (WHERE record IS NOT NULL), 0) AS exact_copies",
        "coalesce(sum(versions - 1) FILTER (WHERE record IS NOT NULL), 0) AS further_versions",
        "coalesce(sum(row_count) FILTER (WHERE record IS NULL), 0) AS without_id",
    )

"""Data quality check types and their evaluation.

Each check maps a row to a candidate failing value, or to null if the row passes, and derives its
failure count from the row count per value. All checks on a table therefore share one scan and one
aggregation, and even a heavily skewed value shuffles only one row per task. Only key checks
(uniqueness and relationships) need every row's value; a row that passes the others emits nothing for them.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.cells import quoted
from tallyhouse.sources import Tables

# The name of the table to check, or a function that builds the input from several tables.
Source = str | Callable[[Tables], DataFrame]

# SQL expressions for the failure count of each candidate value.
_FAILURE_PER_ROW = "row_count"
_FAILURE_PER_VALUE = "1"
_FAILURE_PER_DUPLICATE_VALUE = "IF(row_count > 1, 1, 0)"
_FAILURE_PER_ORPHAN_ROW = "IF(in_parent, 0, row_count)"


class CheckMetadata(NamedTuple):
    """The fields that identify a check in the test report."""

    test: str
    model: str = ""
    column_name: str = ""


@dataclass(frozen=True)
class Check:
    """A data quality check. ``suspect`` is a SQL expression evaluated on ``source`` and, if set, on ``parent``."""

    subject: CheckMetadata
    source: Source
    suspect: str
    failures: str
    parent: str | None = None

    @property
    def is_keyed(self) -> bool:
        """Whether evaluating the check requires grouping rows by key."""
        return self.failures in (_FAILURE_PER_DUPLICATE_VALUE, _FAILURE_PER_ORPHAN_ROW)


def not_null(model: str, *columns: str) -> list[Check]:
    """Build a not-null check for each column. Each null is one failure."""
    return [
        Check(
            CheckMetadata("not_null", model, column),
            model,
            f"IF({quoted(column)} IS NULL, 'null', NULL)",
            _FAILURE_PER_ROW,
        )
        for column in columns
    ]


def unique(model: str, column: str) -> Check:
    """Build a uniqueness check that ignores nulls. Each duplicated value is one failure."""
    return Check(
        CheckMetadata("unique", model, column),
        model,
        quoted(column),
        _FAILURE_PER_DUPLICATE_VALUE,
    )


def accepted_values(model: str, column: str, accepted: Sequence[str]) -> Check:
    """Build a check that every non-null value is in ``accepted``. Each distinct invalid value is one failure."""
    invalid_value = f"IF({quoted(column)} IN ({', '.join(map(_to_sql_literal, accepted))}), NULL, {quoted(column)})"
    return Check(
        CheckMetadata("accepted_values", model, column),
        model,
        invalid_value,
        _FAILURE_PER_VALUE,
    )


def relationship(model: str, column: str, parent: str) -> Check:
    """Build a check that non-null foreign keys exist in the same column of ``parent``. Each orphan row is one failure."""
    return Check(
        CheckMetadata("relationships", model, column),
        model,
        quoted(column),
        _FAILURE_PER_ORPHAN_ROW,
        parent,
    )


def unique_key(test_name: str, source: Source, columns: Sequence[str]) -> Check:
    """Build a named uniqueness check on the composite key ``columns``. Each duplicated key is one failure."""
    return Check(
        CheckMetadata(test_name),
        source,
        f"struct({', '.join(map(quoted, columns))})",
        _FAILURE_PER_DUPLICATE_VALUE,
    )


def non_negative(test_name: str, source: Source, columns: Sequence[str]) -> Check:
    """Build a named check that ``columns`` are non-negative. Each row with a negative value is one failure."""
    when_clauses = " ".join(
        f"WHEN {quoted(column)} < 0 THEN {_to_sql_literal(column)}"
        for column in columns
    )
    return Check(
        CheckMetadata(test_name), source, f"CASE {when_clauses} END", _FAILURE_PER_ROW
    )


def group_by_source(checks: Sequence[Check]) -> dict[Source, list[Check]]:
    """Group checks by source so that each group can share a scan."""
    groups = defaultdict(list)
    for check in checks:
        groups[check.source].append(check)
    return dict(groups)


def evaluate_checks(checks: Sequence[Check], tables: Tables) -> DataFrame:
    """Return one row per check with ``rows_checked`` and ``failures``, even if it passes or its source is empty."""
    groups = group_by_source(checks).values()
    row_level_groups = [
        group
        for group in groups
        if all(check.failures == _FAILURE_PER_ROW for check in group)
    ]
    results = [_count_row_failures(group, tables) for group in row_level_groups]
    if aggregate_checks := [
        check for group in groups if group not in row_level_groups for check in group
    ]:
        results.append(_aggregate_failures(aggregate_checks, tables))
    return reduce(DataFrame.unionByName, results)


def find_failing_values(checks: Sequence[Check], tables: Tables) -> DataFrame:
    """Return one row per check and failing ``value`` (as a string), with its ``row_count``."""
    return _with_check_metadata(
        _count_failures_by_value(checks, tables)
        .filter("failures > 0")
        .drop("failures"),
        checks,
    )


def find_failing_rows(check: Check, tables: Tables) -> DataFrame:
    """Return the full source rows that fail a row-level check."""
    return _rows(check.source, tables).filter(f"{check.suspect} IS NOT NULL")


def _count_row_failures(checks: Sequence[Check], tables: Tables) -> DataFrame:
    """Evaluate checks that share a table and count one failure per failing row."""
    counts = ", ".join(f"count_if({check.suspect} IS NOT NULL)" for check in checks)
    totals = _rows(checks[0].source, tables).selectExpr(
        "count(*) AS rows_checked", f"array({counts}) AS each"
    )
    return _with_check_metadata(
        totals.selectExpr("rows_checked", "posexplode(each) AS (check, failures)"),
        checks,
    )


def _aggregate_failures(checks: Sequence[Check], tables: Tables) -> DataFrame:
    """Evaluate checks of any type. ``rows_checked`` relies on at least one check per table counting every row."""
    grouped = _count_failures_by_value(checks, tables).groupBy("check")
    totals = grouped.agg(
        F.sum("row_count").alias("rows_checked"), F.sum("failures").alias("failures")
    )
    sources = list(group_by_source(checks))
    source_window = Window.partitionBy(
        lit([sources.index(check.source) for check in checks])[col("check")]
    )
    return _with_check_metadata(
        totals.withColumn("rows_checked", F.max("rows_checked").over(source_window)),
        checks,
    )


def _count_failures_by_value(checks: Sequence[Check], tables: Tables) -> DataFrame:
    """Return ``(check, value, row_count, failures)`` rows, where ``check`` is an index into ``checks``."""

    def build_candidates(
        source: Source, group: Sequence[Check], weight: int
    ) -> DataFrame:
        expressions = {checks.index(check): check.suspect for check in group}
        always_emit = [checks.index(check) for check in group if check.is_keyed] or [
            checks.index(group[0])
        ]
        return _explode_candidates(
            _rows(source, tables), expressions, always_emit, weight
        )

    candidates = [
        build_candidates(source, group, weight=1)
        for source, group in group_by_source(checks).items()
    ]
    # Zero-weight rows don't affect counts. Unioning the parent keys avoids a join, and a placeholder
    # row per check ensures that every check appears in the result.
    parents = dict.fromkeys(check.parent for check in checks if check.parent)
    parent_keys = [
        build_candidates(
            name, [check for check in checks if check.parent == name], weight=0
        )
        for name in parents
    ]
    indices = range(len(checks))
    placeholders = _explode_candidates(
        candidates[0].sparkSession.sql("SELECT 1"),
        dict.fromkeys(indices, "NULL"),
        indices,
        weight=0,
    )
    when_clauses = " ".join(
        f"WHEN check = {index} THEN {check.failures}"
        for index, check in enumerate(checks)
    )
    failures = f"CASE WHEN id IS NULL AND text IS NULL THEN 0 {when_clauses} END"
    return (
        reduce(DataFrame.unionByName, [*candidates, *parent_keys, placeholders])
        .groupBy("check", "id", "text")
        .agg(
            F.sum("weight").alias("row_count"),
            (F.min("weight") == 0).alias("in_parent"),
        )
        .selectExpr(
            "check",
            "coalesce(text, string(id)) AS value",
            "row_count",
            f"{failures} AS failures",
        )
    )


def _explode_candidates(
    df: DataFrame,
    expressions: Mapping[int, str],
    always_emit: Sequence[int],
    weight: int,
) -> DataFrame:
    """Emit each row once per check in ``always_emit``, or once for every check if any of the others flags it.

    Bigint ids stay numeric for faster grouping; all other values are cast to string.
    """
    values = df.selectExpr(
        *(f"{sql} AS value_{index}" for index, sql in expressions.items())
    )
    structs = {
        index: (
            f"struct({index} AS check, {name} AS id, string(NULL) AS text)"
            if sql_type == "bigint"
            else f"struct({index} AS check, bigint(NULL) AS id, string({name}) AS text)"
        )
        for index, (name, sql_type) in zip(expressions, values.dtypes)
    }
    is_flagged = " OR ".join(
        [
            "false",
            *(
                f"value_{index} IS NOT NULL"
                for index in structs
                if index not in always_emit
            ),
        ]
    )
    base_array, full_array = (
        f"array({', '.join(structs[index] for index in indices)})"
        for indices in (always_emit, structs)
    )
    return values.selectExpr(
        f"inline(IF({is_flagged}, {full_array}, {base_array}))", f"{weight} AS weight"
    )


def _with_check_metadata(results: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Replace the ``check`` index with that check's metadata columns."""
    metadata_columns = (
        f"array({', '.join(_to_sql_literal(getattr(check.subject, field)) for check in checks)})[check] AS {field}"
        for field in CheckMetadata._fields
    )
    return results.selectExpr(*metadata_columns, "*").drop("check")


def _rows(source: Source, tables: Tables) -> DataFrame:
    return tables[source] if isinstance(source, str) else source(tables)


def _to_sql_literal(text: str) -> str:
    """Convert ``text`` to a SQL string. Non-identifiers are hex-encoded, since escaping depends on a session setting."""
    return f"'{text}'" if text.isidentifier() else f"string(X'{text.encode().hex()}')"

"""Helpers to build small extracts and to compare results."""

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import create_small_df
from tallyhouse.sources.schemas import EXTRACTS
from tallyhouse.sql_specs import build_statement

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def write_extracts(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all extracts to ``folder`` and return its path. Omitted columns are null and omitted tables are empty."""
    for name in EXTRACTS:
        add_extract_file(folder, name, tables.get(name, []))
    return str(folder)


def add_extract_file(folder: Path | str, table: str, rows: Sequence[Mapping]) -> Path:
    """Append ``rows`` to ``table`` as a new Parquet file and return its path."""
    path = Path(folder) / f"{table}.parquet" / f"{uuid.uuid4().hex}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), _get_arrow_schema(table)), path)
    return path


def make_raw_table(spark: SparkSession, table: str, *rows: Mapping) -> DataFrame:
    """Build an extract DataFrame from the given rows, filling omitted columns with null."""
    columns = _get_arrow_schema(table).names
    assert all(set(row) <= set(columns) for row in rows)
    return create_small_df(
        spark,
        ([row.get(column) for column in columns] for row in rows),
        EXTRACTS[table],
    )


def month(text: str) -> date:
    """Parse a ``yyyy-MM`` string into the first day of that month."""
    return date.fromisoformat(f"{text}-01")


def to_local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def list_data_files(location: str) -> set[Path]:
    return set(to_local_path(location).rglob("*.parquet"))


def deliveries(*move_ids: str) -> dict[str, list[dict]]:
    """Return rows, keyed by table, that link the given stock moves to one completed delivery."""
    return {
        "stock_picking_type": [{"id": "1", "code": "outgoing"}],
        "stock_picking": [{"id": "1", "picking_type_id": "1", "state": "done"}],
        "stock_move": [{"id": move_id, "picking_id": "1.0"} for move_id in move_ids],
    }


def make_move_line(
    day: str,
    quantity: str | None,
    product: str = "1",
    move: str = "1",
    **overrides: str,
) -> dict:
    """Build a move line in the ``done`` state, timestamped at noon on ``day``."""
    line = {
        "id": "1",
        "state": "done",
        "move_id": move,
        "product_id": product,
        "quantity": quantity,
    }
    return {**line, "date": f"{day} 12:00:00", **overrides}


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in EXTRACTS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection.sql(sql)


def expected_rows(name: str, data_dir: str) -> list[tuple]:
    """Run the named SQL statement in DuckDB and return its rows."""
    return run_sql(build_statement(name), data_dir).fetchall()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    types = [
        _SPARK_TYPES.get(name, name)
        for name in (str(dtype).lower() for dtype in expected.types)
    ]
    assert result_df.dtypes == list(zip(expected.columns, types))
    assert_rows(result_df, expected.fetchall())


def assert_rows(
    result: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows are equal in any order, with a tolerance for floating-point summation error."""
    actual_sorted = sorted(
        map(tuple, result.collect() if isinstance(result, DataFrame) else result),
        key=_sort_key,
    )
    expected_sorted = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_sorted) == len(
        expected_sorted
    ), f"{len(actual_sorted)} rows instead of {len(expected_sorted)}: {actual_sorted[:5]} / {expected_sorted[:5]}"
    for row, expected_row in zip(actual_sorted, expected_sorted):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@cache
def _get_arrow_schema(table: str) -> pa.Schema:
    connection = duckdb.connect()
    connection.execute(
        f"CREATE TABLE t ({EXTRACTS[table].replace('`', '').replace('_ntz', '')})"
    )
    return connection.table("t").arrow().schema


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float | int):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (
            value is None,
            float(f"{round(value, 6):.9g}") if isinstance(value, float) else value,
        )
        for value in row
    ]

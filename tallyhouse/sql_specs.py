"""Reference SQL specs for the jobs' expected output, which the tests run in DuckDB.

Each package stores them in its ``sql`` directory, one file per result. They favor readability over
performance. A spec can select from any other by its file name, and can parse string columns with
the macros below.
"""

import re
from functools import cache
from pathlib import Path

_TIME_PATTERN = r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Macro name -> (validity predicate, value expression). @ is the placeholder for the argument.
_READERS = {
    "as_text": ("@ <> ''", "@"),
    "as_integer": ("regexp_full_match(@, '[+-]?[0-9]+')", "try_cast(@ AS BIGINT)"),
    "as_lenient_integer": (
        f"regexp_full_match(@, ' *{_NUMBER_PATTERN} *')",
        "try_cast(trunc(try_cast(@ AS DOUBLE)) AS BIGINT)",
    ),
    "as_number": (
        f"regexp_full_match(@, '{_NUMBER_PATTERN}') AND isfinite(try_cast(@ AS DOUBLE))",
        "try_cast(@ AS DOUBLE)",
    ),
    "as_time": (
        f"regexp_full_match(@, '{_DATE_PATTERN}{_TIME_PATTERN}') AND @ > '0001'",
        "try_cast(left(@, 19) AS TIMESTAMP)",
    ),
    "as_time_millis": (
        f"regexp_full_match(@, '{_DATE_PATTERN}{_TIME_PATTERN}') AND @ > '0001'",
        "try_cast(left(@, 23) AS TIMESTAMP)",
    ),
    "as_day": (
        f"regexp_full_match(@, '{_DATE_PATTERN}({_TIME_PATTERN})?') AND @ > '0001'",
        "try_cast(left(@, 10) AS DATE)",
    ),
}
_READER_CALL = re.compile(rf"\b({'|'.join(_READERS)})\(((?:[^()]|\([^()]*\))*)\)")
_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def spec_files() -> dict[str, Path]:
    """Return a mapping of spec names to SQL file paths."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_statement(name: str) -> str:
    """Compile the named spec into a single query over the extracts, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = spec_files()[cte_name].read_text(encoding="utf-8").strip()
        for table in _TABLE_NAME.findall(sql):
            if table in spec_files() and table not in ctes:
                add_cte(table)
        ctes[cte_name] = _READER_CALL.sub(_expand_reader, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def _expand_reader(call: re.Match) -> str:
    predicate, value_expr = _READERS[call[1]]
    return f"(CASE WHEN {predicate} THEN {value_expr} END)".replace("@", call[2])

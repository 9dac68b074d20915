"""Parsers that convert the string columns of an ERP extract to typed values.

Spark's casts are permissive: they accept ' 5 ', '5d', 'nan' or a bare year. Each parser therefore
validates the whole value against a regex first, and returns null if it doesn't match. This also keeps
malformed values out of ``try_cast``, which incurs the cost of a Java exception on every failure.

Each parser takes a string column name and stays within whole-stage code generation. Parsers are built
as SQL strings, which need a single JVM call, whereas the Column API needs one per operator.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    get,
    lit,
    map_values,
    try_element_at,
    when,
)

CellParser = Callable[[str], Column]

# Regexes for valid values. They avoid backslashes, whose meaning in SQL literals depends on a session setting.
_INTEGER_PATTERN = "[+-]?[0-9]++"
_NUMBER_PATTERN = "[+-]?(?:[0-9]++(?:[.][0-9]*+)?|[.][0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = " (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:[.][0-9]{1,6})?"
_END_ANCHOR = "(?!(?s:.))"

# Fast path: nearly all numbers match this pattern. They can't overflow, so they skip the range check.
_SHORT_NUMBER_PATTERN = "[+-]?[0-9]{1,18}+(?:[.][0-9]*+)?"

_DATE_WIDTH = len("yyyy-MM-dd")
_SECOND_WIDTH = len("yyyy-MM-dd HH:mm:ss")
_MILLISECOND_WIDTH = len("yyyy-MM-dd HH:mm:ss.SSS")


def quoted(name: str) -> str:
    """Quote ``name`` as an SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def is_non_empty(*names: str) -> Column:
    """Check that all the given columns are non-null and non-empty. Never evaluates to null."""
    return expr(
        " AND ".join(
            f"{col_sql} IS NOT NULL AND {col_sql} != ''"
            for col_sql in map(quoted, names)
        )
    )


def equals_ignore_case(name: str, expected: str) -> Column:
    """Check whether the column equals ``expected``, ignoring case and surrounding spaces."""
    column = raw(name)
    return (column == expected) | column.rlike(rf"^ *+(?i:{re.escape(expected)}) *+\z")


def raw(name: str) -> Column:
    """Return the column unchanged."""
    return col(quoted(name))


def text(name: str) -> Column:
    """Return the column with empty strings converted to null."""
    col_sql = quoted(name)
    return expr(f"CASE WHEN {col_sql} != '' THEN {col_sql} END")


def integer(name: str) -> Column:
    """Parse digits with an optional sign as a 64-bit integer; '5.0' and ' 5 ' become null."""
    return _parse_integer(quoted(name))


def padded_integer(name: str) -> Column:
    """Like :func:`integer`, but allow leading and trailing spaces."""
    return _parse_integer(f"trim({quoted(name)})")


def lenient_integer(name: str) -> Column:
    """Parse any number, ignoring surrounding spaces, and truncate it toward zero to a 64-bit integer.

    This recovers nullable foreign keys, which are exported as floats ('5.0').
    """
    col_sql = f"trim({quoted(name)})"
    value = f"try_cast({col_sql} AS DOUBLE)"
    in_range = f"{value} >= {-(2**63)}D AND {value} < {2**63}D"
    return expr(
        f"CASE WHEN {_is_number_sql(col_sql, in_range)} THEN try_cast({value} AS BIGINT) END"
    )


def number(name: str) -> Column:
    """Parse a finite double in decimal notation, with an optional exponent."""
    col_sql = quoted(name)
    value = f"try_cast({col_sql} AS DOUBLE)"
    is_finite = f"abs({value}) < double('inf')"
    return expr(f"CASE WHEN {_is_number_sql(col_sql, is_finite)} THEN {value} END")


def time(name: str) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` as a timestamp without time zone, truncated to seconds."""
    return _cast_prefix(
        quoted(name), _DATE_PATTERN + _TIME_PATTERN, _SECOND_WIDTH, "TIMESTAMP_NTZ"
    )


def time_millis(name: str) -> Column:
    """Like :func:`time`, but truncate to milliseconds."""
    return _cast_prefix(
        quoted(name), _DATE_PATTERN + _TIME_PATTERN, _MILLISECOND_WIDTH, "TIMESTAMP_NTZ"
    )


def date_of_time(name: str) -> Column:
    """Extract the date from a timestamp string accepted by :func:`time`."""
    return _cast_prefix(
        quoted(name), _DATE_PATTERN + _TIME_PATTERN, _DATE_WIDTH, "DATE"
    )


def day(name: str) -> Column:
    """Parse a valid ``yyyy-MM-dd``, optionally followed by a time of day, as a date."""
    return _cast_prefix(
        quoted(name), f"{_DATE_PATTERN}(?:{_TIME_PATTERN})?", _DATE_WIDTH, "DATE"
    )


def extract_translation(name: str, language: str, or_first: bool = True) -> Column:
    """The entry for ``language`` in a translation map such as ``{'en_US': 'Desk'}``.

    With ``or_first``, a map without that language gives its first entry. Any other text is kept as it is.
    """
    column = text(name)
    translations = when(
        column.startswith("{"), from_json(column, "map<string, string>")
    )
    fallbacks = [get(map_values(translations), 0), column] if or_first else [column]
    return coalesce(try_element_at(translations, lit(language)), *fallbacks)


def _regex_match_sql(col_sql: str, pattern: str) -> str:
    """Build a full-match SQL predicate. Empty strings are common, so a much cheaper comparison rejects them first."""
    return f"({col_sql} != '' AND {col_sql} RLIKE '^{pattern}{_END_ANCHOR}')"


def _parse_integer(col_sql: str) -> Column:
    return expr(
        f"CASE WHEN {_regex_match_sql(col_sql, _INTEGER_PATTERN)} THEN try_cast({col_sql} AS BIGINT) END"
    )


def _is_number_sql(col_sql: str, in_range: str) -> str:
    return f"{_regex_match_sql(col_sql, _SHORT_NUMBER_PATTERN)} OR ({_regex_match_sql(col_sql, _NUMBER_PATTERN)} AND {in_range})"


def _cast_prefix(col_sql: str, pattern: str, width: int, sql_type: str) -> Column:
    return expr(
        f"CASE WHEN {_regex_match_sql(col_sql, pattern)} THEN try_cast(substr({col_sql}, 1, {width}) AS {sql_type}) END"
    )

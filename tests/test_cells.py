"""Tests for cell parsers, using edge cases and fuzzing against pure Python reference implementations."""

import math
import random
from datetime import date, datetime

import pytest

from tallyhouse.functions import cells
from tallyhouse.functions.periods import (
    Period,
    days_between,
    is_time_before,
    is_time_from,
)
from tallyhouse.session import create_small_df
from tests.support import settings

NOON = datetime(2024, 2, 29, 12, 0, 5)

# Synthetic inputs, many deliberately malformed, mapped to their expected parsed values.
EXAMPLES = {
    cells.text: {"a": "a", " ": " ", "": None},
    cells.integer: {
        "+5": 5,
        "005": 5,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            ["9223372036854775808", "5.0", " 5 ", "5\n", "1e3", "٣", "-", ""]
        ),
    },
    cells.padded_integer: {" 5  ": 5, "\t5": None, "5.0": None, "  ": None},
    cells.lenient_integer: {
        "5.0": 5,
        " 5 ": 5,
        "5.7": 5,
        "-5.7": -5,
        "1e3": 1000,
        "1e19": None,
        "nan": None,
    },
    cells.number: {
        "5.": 5.0,
        ".5": 0.5,
        "-1E+3": -1000.0,
        "1" + "0" * 30: 1e30,
        **dict.fromkeys(
            ["nan", "inf", "1e999", "9" * 400, "5d", "1,5", " 5", "0x1p3", ".", "1e"]
        ),
    },
    cells.time: {
        "2024-02-29 12:00:05.999999": NOON,
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            [
                "2024-02-30 12:00:05",
                "2024-02-29T12:00:05",
                "2024-02-29",
                "2024-02-29 12:00:05.1234567",
            ]
        ),
    },
    cells.time_millis: {
        "2024-02-29 12:00:05.999999": NOON.replace(microsecond=999_000),
        "2024-02-29 12:00:05": NOON,
    },
    cells.date_of_time: {
        "2024-02-29 23:59:59.9": NOON.date(),
        "2024-02-29": None,
        "2024-02-29 24:00:00": None,
    },
    cells.day: {
        "2024-02-29": NOON.date(),
        "2024-02-29 12:00:05": NOON.date(),
        **dict.fromkeys(
            ["2024", "2024-2-9", "2023-02-29", "2024-02-29 12:61:00", "2024-02-29 "]
        ),
    },
}


def read(spark, parser, inputs):
    df = create_small_df(spark, [(text,) for text in inputs], "`odd. name` string")
    return [value for (value,) in df.select(parser("odd. name")).collect()]


@pytest.mark.parametrize("legacy", [False, True])
@pytest.mark.parametrize("reader", EXAMPLES)
def test_parser_handles_edge_cases(spark, reader, legacy):
    examples = {**EXAMPLES[reader], None: None}
    with settings(
        spark,
        {
            "spark.sql.ansi.enabled": not legacy,
            "spark.sql.parser.escapedStringLiterals": legacy,
        },
    ):
        assert dict(zip(examples, read(spark, reader, examples))) == examples


def plain_integer(text):
    value = int(text) if set(text) <= set("+-0123456789") else None
    return value if value is not None and -(2**63) <= value < 2**63 else None


def plain_number(text):
    return (
        float(text)
        if set(text) <= set("+-.eE0123456789") and math.isfinite(float(text))
        else None
    )


def plain_time(text):
    parsed = datetime.strptime(
        text, "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    )
    truncated = parsed.replace(microsecond=0)
    return (
        truncated
        if text.isascii() and str(truncated) == text.partition(".")[0]
        else None
    )


def parse_or_none(parser, text):
    try:
        return parser(text)
    except ValueError:
        return None


def generate_mutations(seeds, count=4000):
    """Yield synthetic fuzz inputs by applying up to two random character edits to valid seed strings."""
    rng = random.Random(3)
    for _ in range(count):
        text = rng.choice(seeds)
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *"0123456789 +-.:eEdTZ\t\n٣"])
                + text[pos + rng.randint(0, 1) :]
            )
        yield text


@pytest.mark.parametrize(
    ("reader", "plain_reader", "seeds"),
    [
        (cells.integer, plain_integer, ["7", "-120", "922337203685477580"]),
        (cells.number, plain_number, ["7", "-12.50", ".5e30"]),
        (cells.time, plain_time, ["2024-02-29 23:59:59", "1999-10-01 00:00:00.12345"]),
    ],
)
def test_parser_matches_python_reference(spark, reader, plain_reader, seeds):
    inputs = sorted(set(generate_mutations(seeds)))
    assert dict(zip(inputs, read(spark, reader, inputs))) == {
        text: parse_or_none(plain_reader, text) for text in inputs
    }


def test_equals_ignore_case_ignores_only_case_and_surrounding_spaces(spark):
    inputs = ["done", " DoNe  ", "done\t", "undone", None]
    assert read(
        spark, lambda col_name: cells.equals_ignore_case(col_name, "done"), inputs
    ) == [True, True, False, False, None]


def test_translation_falls_back_to_first_entry_or_raw_text(spark):
    names = [
        "{'id_ID': 'Meja', 'en_US': 'Desk'}",
        "{'id_ID': 'Kursi'}",
        "Lamp",
        "{broken",
        "",
    ]
    translations = read(
        spark, lambda col_name: cells.extract_translation(col_name, "en_US"), names
    )
    assert translations == ["Desk", "Kursi", "Lamp", "{broken", None]


def test_period_includes_full_start_and_end_days(spark):
    period = Period(date(2025, 12, 31), 90)
    in_range = ["2025-10-03 00:00:00", "2025-12-31 23:59:59.9"]
    out_of_range = ["2025-10-02 23:59:59.9", "2026-01-01 00:00:00", "2025-11-01"]
    assert read(spark, period.holds_text, in_range + out_of_range) == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert period.with_previous().start == date(2025, 7, 5)
    with pytest.raises(ValueError, match="at least one day"):
        Period(date(2025, 12, 31), 0)


@pytest.mark.parametrize(
    ("bound", "expected"),
    [(is_time_before, [True, False]), (is_time_from, [False, True])],
)
def test_time_predicates_return_false_for_unparseable_timestamps(
    spark, bound, expected
):
    timestamps = ["2025-06-30 23:59:59", "2025-07-01 00:00:00", "", "NaT", None]
    assert read(
        spark, lambda col_name: bound(col_name, date(2025, 7, 1)), timestamps
    ) == [*expected, False, False, False]


def test_durations_ignore_daylight_saving(spark):
    df = create_small_df(
        spark,
        [(datetime(2024, 3, 9, 12), datetime(2024, 3, 11))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert tuple(df.select(days_between("a", "b"), days_between("b", "a")).first()) == (
        1.5,
        -1.5,
    )

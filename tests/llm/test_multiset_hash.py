"""Tests for the algebraic properties of the additive multiset fingerprint."""

import pytest
from pyspark.sql.functions import array_repeat, col, concat_ws, lit

from tallyhouse.llm.multiset_hash import (
    LANES,
    to_hex,
    delete,
    fingerprint,
    compute_fingerprints,
    insert,
    estimate_cosine_similarity,
)
from tallyhouse.session import create_small_df
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import assert_rows, get_executed_plan


def evaluate_on_pairs(spark, pairs, build_expr) -> list:
    df = create_small_df(spark, pairs, "one string, other string")
    return [value for (value,) in df.select(build_expr(df.one, df.other)).collect()]


def test_fingerprint_depends_only_on_paragraph_multiset(spark):
    equal = [("a\nb\nc", "c\na\nb"), ("a\n\nb\n", "a\nb"), (None, "\n")]
    different = [
        ("a\na\nb", "a\nb"),
        ("a b", "b a"),
        ("ab", "a\nb"),
        ("a", "A"),
        ("x\n" * 2**16, ""),
    ]
    actual = evaluate_on_pairs(
        spark,
        equal + different,
        lambda left, right: fingerprint(left) == fingerprint(right),
    )
    assert actual == [True] * len(equal) + [False] * len(different)


def test_incremental_insert_and_delete_match_full_recompute(spark):
    def matches_recompute(base, delta):
        combined = fingerprint(concat_ws("\n", delta, base))
        return (insert(fingerprint(base), delta) == combined) & (
            delete(combined, delta) == fingerprint(base)
        )

    assert all(
        evaluate_on_pairs(
            spark,
            [("a\nb", "c"), ("a\nb", "b\nb"), (None, "é"), ("a", None)],
            matches_recompute,
        )
    )


def test_lane_overflow_wraps_and_is_reversible(spark):
    overflowed = insert(array_repeat(lit(2**31 - 1), LANES), lit("a"))
    wrapped, restored = (
        spark.range(1).select(overflowed, delete(overflowed, lit("a"))).first()
    )
    assert min(wrapped) < 0 and restored == [2**31 - 1] * LANES


def test_cosine_similarity_approximates_paragraph_overlap(spark):
    def make_text(start: int) -> str:
        return "\n".join(map(str, range(start, start + 100)))

    pairs = [(make_text(0), make_text(shift)) for shift in (0, 10, 50, 100)] + [
        (None, ""),
        ("", "a"),
    ]
    actual = evaluate_on_pairs(
        spark,
        pairs,
        lambda left, right: estimate_cosine_similarity(
            fingerprint(left), fingerprint(right)
        ),
    )
    assert actual[1:4] == pytest.approx([0.9, 0.5, 0], abs=0.2)
    assert [actual[0], *actual[4:]] == [1, 1, 0]


def test_fingerprints_edge_case_rows_without_python_udfs(spark):
    result = compute_fingerprints(documents(spark, make_edge_case_rows())).select(
        "doc_id", to_hex(col("fingerprint"))
    )
    assert not any(
        node in get_executed_plan(result) for node in ("Python", "MapInArrow")
    )
    rows = result.collect()
    hex_by_id = dict(rows)
    assert len(rows) == len(make_edge_case_rows()) and {
        len(digits) for digits in hex_by_id.values()
    } == {8 * LANES}
    assert (
        hex_by_id[0] == hex_by_id[1] == "0" * 8 * LANES
        and hex_by_id[50] == hex_by_id[51]
    )
    assert len(set(hex_by_id.values())) == len(hex_by_id) - 2


def test_empty_input_returns_no_rows(spark):
    assert_rows(compute_fingerprints(documents(spark, [])), [])

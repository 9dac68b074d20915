"""Test the generic operators against brute-force reference results."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.operators.forest import find_roots
from tallyhouse.operators.joins import semi_join, lookup_join
from tallyhouse.operators.months import forward_fill_months, with_streak_id
from tallyhouse.operators.ranking import (
    descending_sort_keys,
    top_n_per_group,
    top_n,
    with_row_number,
)
from tallyhouse.operators.reading import drop_nulls
from tallyhouse.operators.versions import max_per_key
from tallyhouse.session import create_small_df
from tests.support import assert_rows, month, settings


def test_drop_nulls_preserves_schema_and_nulls_in_other_columns(spark):
    df = create_small_df(
        spark, [(1, None, 3), (None, 2, 3), (1, 2, None)], "a int, b int, c int"
    )
    filtered_df = drop_nulls(df, ["c", "a"])
    assert filtered_df.dtypes == df.dtypes
    assert_rows(filtered_df, [(1, None, 3)])


def test_lookups_never_match_null_keys_or_duplicate_rows(spark):
    facts_df = create_small_df(
        spark, [(1, "a"), (1, "a"), (2, "b"), (None, "c")], "key int, fact string"
    )
    keys_df = create_small_df(spark, [(1,), (1,), (None,)], "key int")
    assert_rows(semi_join(facts_df, keys_df, "key"), [(1, "a"), (1, "a")])
    joined_df = lookup_join(facts_df, keys_df.groupBy("key").count(), "key", "left")
    assert_rows(
        joined_df, [(1, "a", 2), (1, "a", 2), (2, "b", None), (None, "c", None)]
    )


def test_max_per_key_returns_whole_row_and_ranks_nulls_lowest(spark):
    rows = [(1, 5, "a"), (1, 4, "z"), (1, None, "zz"), (2, None, None), (2, None, "")]
    versions_df = create_small_df(spark, rows, "key int, changed int, name string")
    assert_rows(
        max_per_key(versions_df, ["key"], ["changed", "name"]),
        [(1, 5, "a"), (2, None, "")],
    )


@pytest.fixture(scope="module")
def scores():
    """Return ``(id, team, score)`` rows by descending score; a third of the scores are tied and some are null."""
    rng = random.Random(1)
    rows = [
        (key, key % 3, rng.choice([7, rng.randint(0, 50), None])) for key in range(3000)
    ]
    return sorted(rows, key=lambda row: (row[2] is None, -(row[2] or 0), row[0]))


@pytest.fixture
def score_table(spark, scores):
    return create_small_df(spark, scores, "id int, team int, score int").repartition(5)


def test_row_numbers_are_consecutive_across_partitions(spark, score_table, scores):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = with_row_number(score_table, descending_sort_keys("score", "id"))
        assert numbered_df.select(spark_partition_id()).distinct().count() > 1
        assert_rows(
            numbered_df,
            [(*row, row_number) for row_number, row in enumerate(scores, 1)],
        )


def test_top_n_overall_and_per_group(score_table, scores):
    sort_keys = descending_sort_keys("score", "id")
    assert_rows(
        top_n(score_table, sort_keys, 4),
        [(rank, *row) for rank, row in enumerate(scores[:4], 1)],
    )
    expected = [
        (team, rank, key, score)
        for team in range(3)
        for rank, (key, _, score) in enumerate(
            [row for row in scores if row[1] == team][:2], 1
        )
    ]
    assert_rows(top_n_per_group(score_table, ["team"], sort_keys, 2), expected)


def test_forward_fill_covers_range_start_and_gaps(spark):
    rows = [
        (1, "2022-05", "a"),
        (1, "2022-11", "b"),
        (1, "2023-03", "c"),
        (2, "2023-04", "d"),
        (3, "2023-05", "e"),
    ]
    series_df = create_small_df(
        spark,
        [(k, month(m), v) for k, m, v in rows],
        "key int, periode_bulan date, value string",
    )
    assert_rows(
        forward_fill_months(
            series_df, "key", month("2023-01"), month("2023-04").replace(day=20)
        ),
        [
            (1, month("2023-01"), "b", False),
            (1, month("2023-02"), "b", False),
            (1, month("2023-03"), "c", True),
            (1, month("2023-04"), "c", False),
            (2, month("2023-04"), "d", True),
        ],
    )


def test_streak_spans_year_boundary_and_ends_at_gap(spark):
    rows = [(1, month(period)) for period in ("2023-12", "2024-01", "2024-03")]
    streaks_df = with_streak_id(
        create_small_df(spark, rows, "key int, periode_bulan date"), "key"
    ).orderBy("periode_bulan")
    december, january, march = (row.run for row in streaks_df.collect())
    assert december == january != march


def find_root(parents, node):
    for depth in range(len(parents) + 1):
        if node not in parents:
            return node, depth
        node = parents[node]
    return None, None


def test_find_roots_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(2)
    parents = {
        **{node: node - 1 for node in range(1, 130)},
        **{node: 200 for node in range(201, 300)},
        **{300: 300, 301: 302, 302: 303, 303: 301, 304: 303},
        **{node: rng.randint(400, 520) for node in range(400, 500)},
    }
    roots_df = find_roots(
        create_small_df(spark, parents.items(), "node bigint, parent bigint")
    )
    assert_rows(roots_df, [(node, *find_root(parents, node)) for node in parents])

"""Assign points to their nearest centre for multiple sets of centres in a single pass."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import from_json, lit, posexplode

from tallyhouse.session import setting

Centres = Sequence[Sequence[float]]

# The JVM won't JIT-compile methods above this bytecode size, making them ten times slower than a series of small ones.
_HUGE_METHOD_LIMIT = 8000


def with_nearest_centres(
    points: DataFrame, feature_cols: Sequence[str], **sets_by_role: Sequence[Centres]
) -> DataFrame:
    """Return one row per point and ``candidate``, with the nearest centre for each role.

    Each keyword argument names a role and lists one set of centres per candidate. It adds the columns
    ``<role>_distance`` (squared) and ``<role>_id``. Ties go to the lowest centre ID, and an empty set yields
    nulls. Centres are passed as data rather than inlined as SQL, so every iteration reuses the same compiled code.
    """
    candidates = [
        {
            role: [float(value) for centre in centres for value in centre]
            for role, centres in zip(sets_by_role, sets)
        }
        for sets in zip(*sets_by_role.values(), strict=True)
    ]
    fields = ", ".join(f"{role}: array<double>" for role in sets_by_role)
    candidates_col = from_json(lit(json.dumps(candidates)), f"array<struct<{fields}>>")
    centre_ids = range(
        max(2, *(len(centres) for sets in sets_by_role.values() for centres in sets))
    )

    distance_exprs, nearest_exprs = [], []
    for role in sets_by_role:
        for centre_id in centre_ids:
            indexed_cols = enumerate(feature_cols, centre_id * len(feature_cols))
            squared_diffs = (
                f"pow({name} - get(sets.{role}, {index}), 2)"
                for index, name in indexed_cols
            )
            distance_exprs.append(f"{' + '.join(squared_diffs)} AS {role}_{centre_id}")
        min_distance = (
            f"least({', '.join(f'{role}_{centre_id}' for centre_id in centre_ids)})"
        )
        when_clauses = " ".join(
            f"WHEN {role}_{centre_id} THEN {centre_id}" for centre_id in centre_ids
        )
        nearest_exprs += [
            f"{min_distance} AS {role}_distance",
            f"CASE {min_distance} {when_clauses} END AS {role}_id",
        ]
    exploded = points.select("*", posexplode(candidates_col).alias("candidate", "sets"))
    return exploded.selectExpr("*", *distance_exprs).selectExpr(
        *points.columns, "candidate", *nearest_exprs
    )


def collect_aggregates(aggregates: DataFrame) -> list[Row]:
    """Collect a small aggregate over the output of :func:`with_nearest_centres`.

    The codegen method size is capped because the generated code grows with the number of centres.
    """
    with setting(
        aggregates.sparkSession, "spark.sql.codegen.hugeMethodLimit", _HUGE_METHOD_LIMIT
    ):
        return aggregates.collect()

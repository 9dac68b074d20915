"""Helpers for building complex column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, lit, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does not eliminate common subexpressions in lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def large_literal(value: object, data_type: str) -> Column:
    """Build a large constant of SQL type ``data_type`` from one JSON string, which Catalyst folds into a literal."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)

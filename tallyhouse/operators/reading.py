"""Convert string columns to typed columns, parsing each value only once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct

from tallyhouse.functions.cells import CellParser

# Output column -> (parser, source string column).
ColumnSpecs = Mapping[str, tuple[CellParser, str]]


def parse_columns(
    df: DataFrame, column_specs: ColumnSpecs, required: Sequence[str] = ()
) -> DataFrame:
    """Parse ``df`` using ``column_specs``, dropping rows where a ``required`` column parses to null."""
    parsed_df = df.select(
        *(
            parser(source_col).alias(name)
            for name, (parser, source_col) in column_specs.items()
        )
    )
    return drop_nulls(parsed_df, required) if required else parsed_df


def drop_nulls(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows with nulls in ``subset`` without re-evaluating expensive column expressions.

    Catalyst pushes a filter below a projection by inlining the projected expression, and does the
    same with the null check it infers from every inner join. That would parse a key two or three
    times. Passing the columns through a generator blocks this predicate pushdown.
    """
    other_cols = [name for name in df.columns if name not in subset]
    computed_df = df.select(*other_cols, inline(array(struct(*subset))))
    return computed_df.dropna(subset=list(subset)).select(*df.columns)

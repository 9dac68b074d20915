"""Adapters for applying vectorized batch functions to Spark text columns."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.text.arrays import SLICE_SIZE, Ragged, iter_row_slices

Columns = Sequence[np.ndarray | pa.Array | list]


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to binary, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def to_valid_utf8_bytes(text: Column | str) -> Column:
    """Like ``to_utf8_bytes``, but replace malformed sequences with U+FFFD so the result is safe to decode."""
    return to_utf8_bytes(make_valid_utf8(text))


def select_id_and_bytes(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and binary ``text`` to avoid name collisions with an operator's internal columns."""
    return documents.select(
        col("doc_id").cast("bigint"), to_utf8_bytes("text").alias("text")
    )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, size: int = SLICE_SIZE
) -> Callable[..., Column]:
    """Create an Arrow UDF over a binary text column and any additional columns.

    ``func`` receives a slice of the texts as ``Ragged``, followed by the matching rows of the other
    columns, and returns one value per text.
    """

    def process_batch(*columns: pa.Array) -> pa.Array:
        texts = Ragged.of_binary(columns[0])
        slices = iter_row_slices(texts.offsets, size)
        return pa.concat_arrays(
            [
                func(texts[rows], *(column[rows] for column in columns[1:]))
                for rows in slices
            ]
        )

    # Mark the UDF as nondeterministic so Spark doesn't re-evaluate it for each reference to its result.
    return arrow_udf(process_batch, return_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields sequences of columns in ``schema_ddl`` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(process_partition, schema_ddl)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_SIZE
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Yield slices of ``batches``, each paired with the bytes of its ``text`` column."""
    for batch in batches:
        texts = Ragged.of_binary(batch["text"])
        for rows in iter_row_slices(texts.offsets, size):
            yield batch[rows], texts[rows]

"""Read a directory of WARC archives into a DataFrame of records."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import any_value, col, struct

from tallyhouse.llm.text.columns import Columns, map_batches
from tallyhouse.llm.warc.chunks import iter_archive_chunks, scan_archives
from tallyhouse.llm.warc.frames import ArchiveError, Frame, decode_frames
from tallyhouse.llm.warc.records import parse_record
from tallyhouse.operators.joins import lookup_join

MAX_RECORD_BYTES = 2**28

_RECORD_SCHEMA = "archive string, offset bigint, length bigint, fields map<string,string>, payload binary, error string"
_BATCH_BYTES = 2**22


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the archives at ``path`` into one ``(archive, offset, length, fields, payload, error)`` row per record.

    ``offset`` and ``length`` locate the record's frame, which can be decoded independently given the dictionary.
    ``fields`` maps lowercase header names to values. A corrupt or invalid record fails the job. If ``strict``
    is false, it yields a row with only its location and ``error``, and the other records are still read.

    Archives are read through Spark, so any storage system it supports will work. Each archive, whatever its size,
    streams through a single task that buffers one batch of frames at a time. Only files without an extension
    such as ``.zst`` are loaded fully into memory. An empty directory or empty archives yield no rows.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows, buffered_bytes = [], 0
        for archive, chunks in iter_archive_chunks(batches):
            for frame in decode_frames(chunks, max_record_bytes):
                rows.append(
                    (
                        archive,
                        frame.offset,
                        frame.length,
                        *_try_parse_record(archive, frame, strict),
                    )
                )
                buffered_bytes += len(archive) + len(frame.content or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield zip(*rows, strict=True)
                    rows, buffered_bytes = [], 0
        if rows:
            yield zip(*rows, strict=True)

    return map_batches(scan_archives(spark, path), read_partition, _RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Replace ``columns`` in each revisit record with the referenced record's values, or null if it is missing.

    Pass ``payload`` itself, or pass columns derived from it to avoid shuffling the payloads.
    """
    is_revisit = col("fields")["warc-type"].eqNullSafe("revisit")
    by_id = records.filter(~is_revisit).groupBy(
        col("fields")["warc-record-id"].alias("original_id")
    )
    originals = by_id.agg(any_value(struct(*columns)).alias("original"))
    revisits = records.filter(is_revisit).selectExpr(
        "struct(*) AS own", "fields['warc-refers-to'] AS original_id"
    )
    output_cols = (
        col("original" if name in columns else "own")[name].alias(name)
        for name in records.columns
    )
    return records.filter(~is_revisit).union(
        lookup_join(revisits, originals, "original_id", "left").select(*output_cols)
    )


def _try_parse_record(
    archive: str, frame: Frame, strict: bool
) -> tuple[dict | None, bytes | None, str | None]:
    try:
        if frame.error:
            raise ArchiveError(frame.error)
        return *parse_record(frame.content), None
    except ArchiveError as error:
        if strict:
            raise ArchiveError(f"{archive}, at byte {frame.offset}: {error}") from None
        return None, None, str(error)

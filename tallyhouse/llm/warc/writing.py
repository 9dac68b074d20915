"""Write web pages to WARC archives with payload deduplication."""

import hashlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, regexp_extract, sha2, unhex, when

from tallyhouse.llm.text.columns import (
    Columns,
    map_batches,
    iter_text_slices,
    to_utf8_bytes,
)
from tallyhouse.llm.warc.frames import (
    DICTIONARY_FRAME,
    SKIPPABLE_FRAMES,
    build_skippable_header,
)
from tallyhouse.llm.warc.records import serialize_record
from tallyhouse.operators.joins import lookup_join

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 2**24

# The standard WARC profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_DICTIONARY_BYTES = 2**16
_TRAINING_BYTES = 2**21
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to a new directory, in files of about ``archive_bytes``.

    Payloads of at least ``MIN_REVISIT_BYTES`` are deduplicated: the page with the lowest ID becomes a response
    record, and the others become revisit records that refer to it. Null HTML is written as an empty payload,
    a missing URL defaults to ``about:blank``, and a row without an ID is always a response. Duplicate rows
    produce duplicate records, and other columns are ignored.

    Files are committed by Spark's text writer, so task retries leave no duplicate output. As a result, they
    have a ``.txt`` extension, and the newline that the writer appends is wrapped in a skippable frame.
    """
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        records = (
            _build_page_record(date, **page)
            for batch, _ in iter_text_slices(batches)
            for page in batch.to_pylist()
        )
        for first_record in records:
            yield [[_build_archive(chain([first_record], records), archive_bytes)]]

    encoded_pages = pages.select("page_id", "url", to_utf8_bytes("html").alias("text"))
    dedup_candidates = encoded_pages.filter(length("text") >= MIN_REVISIT_BYTES).select(
        "page_id", _digest("text")
    )
    digest_stats = dedup_candidates.groupBy("digest").agg(
        F.min("page_id").alias("first_id"), count("*").alias("copies")
    )
    joined = lookup_join(
        encoded_pages.select("*", _digest("text")),
        digest_stats.filter("copies > 1"),
        "digest",
        "left",
    )
    original_id = when(col("page_id") > col("first_id"), col("first_id")).alias(
        "original_id"
    )
    archives = map_batches(
        joined.select("page_id", "url", "text", original_id),
        compress_partition,
        "content binary",
    )
    archives.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(path, "none")


def extract_page_id(record_id: Column) -> Column:
    """Extract the page ID from a record ID generated by ``write_archives``. Return null for any other ID."""
    return regexp_extract(record_id, r"^<urn:x-page:(-?\d+)>$", 1).try_cast("bigint")


def _digest(payload_col: str) -> Column:
    return unhex(sha2(payload_col, 256)).alias("digest")


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    text: bytes,
    original_id: int | None,
) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:x-page:{'unknown' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(text).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(text)}\r\n\r\n".encode()
    if original_id is None:
        return serialize_record(fields, http_header + text)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": f"<urn:x-page:{original_id}>",
    }
    return serialize_record(fields | revisit_fields, http_header)


def _build_archive(records: Iterator[bytes], archive_bytes: int) -> bytes:
    """Consume enough records to build one archive, training its compression dictionary on the initial records."""
    samples = _take_bytes(records, min(_TRAINING_BYTES, archive_bytes))
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=1024, d=8)
    except zstandard.ZstdError:
        # Too few records to train a dictionary. The format allows omitting it.
        dictionary, dictionary_frame = None, b""
    else:
        compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        dictionary_frame = (
            build_skippable_header(DICTIONARY_FRAME, len(compressed_dict))
            + compressed_dict
        )
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    ).compress
    frames = [dictionary_frame, *map(compress, samples)]
    frames += _take_bytes(map(compress, records), archive_bytes - sum(map(len, frames)))
    return b"".join(
        [*frames, build_skippable_header(SKIPPABLE_FRAMES.start, len(b"\n"))]
    )


def _take_bytes(items: Iterable[bytes], remaining_bytes: int) -> list[bytes]:
    """Take items until their total size reaches ``remaining_bytes``, including the item that reaches the limit."""
    batch = []
    for item in items:
        batch.append(item)
        remaining_bytes -= len(item)
        if remaining_bytes <= 0:
            break
    return batch

"""Test hand-built and library-written WARC archives. All pages and data corruption are synthetic."""

import base64
import hashlib
import random
import struct
from datetime import UTC, datetime
from itertools import accumulate, chain, islice, repeat

import pytest
import zstandard
from pyspark.sql.functions import col, isnull, substring_index

from tallyhouse.llm.warc.frames import FRAME_MAGIC, ArchiveError, decode_frames
from tallyhouse.llm.warc.reading import read_archives, resolve_revisits
from tallyhouse.llm.warc.records import parse_record
from tallyhouse.llm.warc.writing import extract_page_id, write_archives
from tallyhouse.session import SPARK_ERRORS, create_small_df
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_rows, settings

PAGES_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2024, 5, 6, 12, tzinfo=UTC)


def record(body: bytes, extra_headers: bytes = b"") -> bytes:
    headers = b"WARC-Type: resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: 2024-01-01T00:00:00Z\r\n"
    uri_header = b"warc-target-uri: http://example.org/\r\n"
    return b"WARC/1.0\r\n%b%b%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        headers,
        uri_header,
        extra_headers,
        len(body),
        body,
    )


RECORDS = [record(generate_text(seed, 100).encode()) for seed in range(60)]


def build_archive_frames(compress_dictionary: bool = False) -> list[bytes]:
    dictionary = zstandard.train_dictionary(2048, RECORDS)
    dictionary_bytes = (
        zstandard.compress(dictionary.as_bytes())
        if compress_dictionary
        else dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return [
        struct.pack("<II", 0x184D2A5D, len(dictionary_bytes)) + dictionary_bytes,
        *map(compressor.compress, RECORDS),
    ]


def read_frame_contents(archive: bytes, max_bytes: int = 10**6) -> list[bytes | None]:
    frames = list(decode_frames([archive], max_bytes))
    for size in (1, 7):
        assert (
            list(
                decode_frames(
                    (archive[i : i + size] for i in range(0, len(archive), size)),
                    max_bytes,
                )
            )
            == frames
        )
    assert all((frame.content is None) == (frame.error is not None) for frame in frames)
    return [frame.content for frame in frames]


@pytest.mark.parametrize("packed_dictionary", [False, True])
def test_decodes_frames_with_leading_dictionary(packed_dictionary):
    frames = build_archive_frames(packed_dictionary)
    frames.insert(5, struct.pack("<II", 0x184D2A53, 3) + b"ext")
    assert read_frame_contents(b"".join(frames)) == RECORDS
    assert read_frame_contents(b"".join(frames[1:])) == [None] * len(RECORDS)


def test_dictionary_and_content_sizes_are_optional():
    records = [record(b"x" * 500_000), record(b"")]
    archive = b"".join(
        map(zstandard.ZstdCompressor(write_content_size=False).compress, records)
    )
    assert read_frame_contents(archive) == records and read_frame_contents(b"") == []
    with_sizes = b"".join(map(zstandard.compress, records))
    assert (
        read_frame_contents(archive, max_bytes=1000)
        == read_frame_contents(with_sizes, max_bytes=1000)
        == [None, records[1]]
    )


def test_corrupt_frames_do_not_affect_other_frames():
    frames = build_archive_frames()
    frames[2] = frames[2][:40] + bytes([frames[2][40] ^ 1]) + frames[2][41:]
    frames[4] = b"not a frame"
    frames[-1] = frames[-1][:-9]
    assert read_frame_contents(b"".join(frames)) == [
        RECORDS[0],
        None,
        RECORDS[2],
        None,
        *RECORDS[4:-1],
        None,
    ]


def test_decodes_incrementally_after_invalid_frame_size():
    infinite_stream = chain(
        [struct.pack("<II", 0x184D2A53, 2**32 - 1)],
        repeat(zstandard.compress(RECORDS[0])),
    )
    assert [
        frame.content for frame in islice(decode_frames(infinite_stream, 10**6), 3)
    ] == [None, RECORDS[0], RECORDS[0]]


def test_parses_folded_and_repeatable_headers_and_base32_digests():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    extra_headers = (
        b"WARC-Block-Digest: sha1:%b\r\nNote: one\r\n\ttwo\r\nWARC-Protocol: h2\r\nWARC-Protocol: tls\r\n"
        % digest
    )
    fields, payload = parse_record(record(b"body", extra_headers))
    assert (fields["note"], fields["warc-protocol"], payload) == (
        "one two",
        "h2, tls",
        b"body",
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (record(b"body").replace(b"Length: 4", b"Length: 5"), "the block has 4 bytes"),
        (record(b"body").replace(b"Length: 4", b"Length: -4"), "no number"),
        (record(b"body") * 2, "Content-Length is 4"),
        (record(b"body").replace(b"1.0", b"9.9"), "no WARC version"),
        (record(b"body").replace(b"WARC-Date", b"Date"), "warc-date is missing"),
        (record(b"body").replace(b"01-01T", b"13-01T"), "no time"),
        (record(b"body").replace(b"resource", b"revisit"), "warc-profile is missing"),
        (record(b"body", b"Content-Length: 4\r\n"), "repeated"),
        (record(b"body", b"no colon\r\n"), "no header field"),
        (record(b"body", b"WARC-Payload-Digest: sha256:00\r\n"), "doesn't match"),
        (b"WARC/1.1\r\n", "doesn't end"),
    ],
)
def test_rejects_invalid_record(content, complaint):
    with pytest.raises(ArchiveError, match=complaint):
        parse_record(content)


def test_invalid_record_raises_in_strict_mode_and_yields_error_row_otherwise(
    spark, tmp_path
):
    valid = zstandard.compress(record(b"body"))
    invalid = zstandard.compress(b"HTTP/1.1 200 OK\r\n\r\n")
    (tmp_path / "crawl.warc.zst").write_bytes(valid + invalid + valid)
    with pytest.raises(SPARK_ERRORS, match=f"crawl.warc.zst, at byte {len(valid)}"):
        read_archives(spark, str(tmp_path)).collect()
    result_df = read_archives(spark, str(tmp_path), strict=False).select(
        "offset", "length", "payload", isnull("error")
    )
    size = len(valid)
    assert_rows(
        result_df,
        [
            (0, size, b"body", True),
            (size, len(invalid), None, False),
            (size + len(invalid), size, b"body", True),
        ],
    )


def test_reads_archives_across_splits_and_batches_regardless_of_filename(
    spark, tmp_path
):
    random_bytes = random.Random(1).randbytes
    bodies = [
        random_bytes(9000) + FRAME_MAGIC[: n % 4] + FRAME_MAGIC + random_bytes(9000)
        for n in range(40)
    ]
    frames = [zstandard.compress(record(body)) for body in bodies]
    assert b"".join(frames).count(FRAME_MAGIC) > len(frames)
    names = ("a.warc.zst", "b.warc.zst", "c.WARC.ZST", "d.zstd", "e.txt", "f")
    for name in names:
        (tmp_path / name).write_bytes(b"".join(frames) + FRAME_MAGIC)
    (tmp_path / "empty.warc.zst").touch()

    expected_per_file = list(
        zip(accumulate(map(len, frames), initial=0), [*bodies, None], strict=True)
    )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 50_000,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
    }
    for conf in (small_split_conf, {"spark.sql.files.openCostInBytes": 0}):
        with settings(spark, conf):
            records_df = read_archives(spark, str(tmp_path), strict=False)
            result_df = records_df.select(
                substring_index("archive", "/", -1), "offset", "payload"
            )
            assert_rows(
                result_df, [(name, *row) for name in names for row in expected_per_file]
            )


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html = "é" * 50
    small_html = "x" * 99
    embedded_record = record(b"inner").decode()
    htmls = [
        None,
        "",
        small_html,
        small_html,
        large_html,
        large_html,
        embedded_record,
        generate_text(0, 300_000),
    ]
    rows = [
        (page_id, "http://example.org/a b\r\nWARC-Type: x", html)
        for page_id, html in enumerate(htmls, -4)
    ]
    rows += [(0, None, large_html), (1, None, large_html), (None, "", large_html)]
    write_archives(
        with_conflicting_columns(
            create_small_df(spark, rows, PAGES_SCHEMA)
        ).repartition(2),
        str(tmp_path / "out"),
        NOON,
    )

    fields = col("fields")
    result_df = resolve_revisits(
        read_archives(spark, str(tmp_path / "out")), "payload"
    ).select(
        extract_page_id(fields["warc-record-id"]),
        extract_page_id(fields["warc-refers-to"]),
        "payload",
        fields["warc-target-uri"],
    )
    escaped_url = "http://example.org/a%20b%0D%0AWARC-Type:%20x"
    expected = [
        (
            page_id,
            0 if page_id == 1 else None,
            (html or "").encode(),
            escaped_url if url else "about:blank",
        )
        for page_id, url, html in rows
    ]
    assert_rows(result_df, expected)


def test_written_archives_are_size_limited_and_valid_zstandard(spark, tmp_path):
    pages_df = create_small_df(
        spark,
        [(seed, None, generate_text(seed, 300)) for seed in range(600)],
        PAGES_SCHEMA,
    )
    write_archives(pages_df, str(tmp_path / "out"), NOON, archive_bytes=150_000)
    archives = [path.read_bytes() for path in sorted((tmp_path / "out").glob("part-*"))]
    assert len(archives) > 2 and max(map(len, archives)) < 152_000
    assert read_archives(spark, str(tmp_path / "out")).count() == 600

    magic, size = struct.unpack_from("<II", archives[0])
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archives[0][8 : 8 + size])
    )
    decompressed = (
        zstandard.ZstdDecompressor(dictionary)
        .stream_reader(archives[0], read_across_frames=True)
        .read()
    )
    assert (
        magic == 0x184D2A5D
        and decompressed.startswith(b"WARC/1.1\r\nWARC-Type: response")
        and decompressed.endswith(b"\r\n\r\n")
    )


def test_empty_input_writes_no_records(spark, tmp_path):
    write_archives(
        create_small_df(spark, [], PAGES_SCHEMA), str(tmp_path / "out"), NOON
    )
    assert_rows(read_archives(spark, str(tmp_path / "out")), [])

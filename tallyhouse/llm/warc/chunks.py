"""Stream archives of any size to tasks from any storage system that Spark supports.

Spark's binary file source loads a whole file into one row, which needs several times the file's size in
memory and can't exceed 2 GB. The text source streams its input and leaves the bytes unchanged, so archives
are read as text with the frame magic number as the line separator. A chance occurrence of the magic number
inside a frame is harmless, because the tasks reassemble the lines.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower, regexp_extract

from tallyhouse.llm.text.columns import iter_text_slices
from tallyhouse.llm.warc.frames import FRAME_MAGIC, ArchiveError

_ONE_BYTE_ENCODING = "ISO-8859-1"


def scan_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` as ``(archive, size, text)`` lines, keeping each file in order in one partition.

    Hadoop's pass-through codec prevents files from being split or decompressed. Codecs are selected by file
    extension, so each extension gets its own scan. A file without an extension is read as a single line.
    """
    extension_col = lower(regexp_extract("_metadata.file_name", r"\.[A-Za-z]+$", 0))

    def scan_extension(extension: str) -> DataFrame:
        options = {
            "encoding": _ONE_BYTE_ENCODING,
            "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
            "io.compress.passthrough.extension": extension,
            # The same option, under the name used by Spark's shaded Hadoop client.
            "org.apache.hadoop.shaded.io.compress.passthrough.extension": extension,
        }
        reader = spark.read.options(**options)
        lines = reader.text(
            path,
            wholetext=not extension,
            lineSep=FRAME_MAGIC.decode(_ONE_BYTE_ENCODING),
        )
        return lines.filter(extension_col == extension).selectExpr(
            "_metadata.file_path AS archive",
            "_metadata.file_size AS size",
            "binary(value) AS text",
        )

    extensions = [
        ext
        for (ext,) in spark.read.format("binaryFile")
        .load(path)
        .select(extension_col)
        .distinct()
        .collect()
    ]
    return reduce(DataFrame.union, map(scan_extension, extensions or [""]))


def iter_archive_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Yield the path of each archive in a ``scan_archives`` partition, with its full contents as byte chunks."""
    lines = (
        line for batch, _ in iter_text_slices(batches) for line in batch.to_pylist()
    )
    for (archive, size), archive_lines in groupby(lines, itemgetter("archive", "size")):
        yield archive, _reassemble_chunks(
            archive, size, map(itemgetter("text"), archive_lines)
        )


def _reassemble_chunks(
    archive: str, size: int, lines: Iterator[bytes]
) -> Iterator[bytes]:
    for line in lines:
        chunk = line + FRAME_MAGIC if len(line) < size else line
        size -= len(chunk)
        yield chunk
    if size:
        raise ArchiveError(f"{archive}: what was read doesn't have the file's size")

"""Reader for the first sheet of Excel workbooks, for which Spark has no built-in data source.

Workbooks are not splittable and the format limits the rows per sheet, so each file is parsed in full
by a single task. This is the only place where Python runs on the executors.
"""

import io
import posixpath
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from string import digits
from xml.etree.ElementTree import Element, fromstring
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.cells import quoted

# Excel stores timestamps as serial dates: the number of days since one of these epochs.
_USUAL_EPOCH = datetime(1899, 12, 30)
_EPOCH_1904 = datetime(1904, 1, 1)


def read_workbook(
    spark: SparkSession, path: str, columns: Sequence[str], times: Sequence[str] = ()
) -> DataFrame:
    """Read ``columns`` by header name as strings, formatting serial dates in the ``times`` columns as timestamps."""
    schema = pa.schema([(name, pa.string()) for name in columns])

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                yield pa.RecordBatch.from_pylist(
                    list(_parse_records(content.as_py(), columns, times)), schema
                )

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(
        parse_batches, ", ".join(f"{quoted(name)} string" for name in columns)
    )


def _parse_records(
    content: bytes, columns: Sequence[str], times: Sequence[str]
) -> Iterator[dict[str, str | None]]:
    sheet = _FirstSheet(ZipFile(io.BytesIO(content)))
    rows = sheet.rows()
    col_letters = {sheet.text(cell): letter for letter, cell in next(rows, {}).items()}
    if missing := [name for name in columns if name not in col_letters]:
        raise ValueError(f"The workbook's first row lacks the columns {missing}.")
    for row in rows:
        yield {
            name: sheet.text(row[col_letters[name]], name in times)
            for name in columns
            if col_letters[name] in row
        }


class _FirstSheet:
    def __init__(self, archive: ZipFile) -> None:
        workbook = fromstring(archive.read("xl/workbook.xml"))
        relationships = fromstring(archive.read("xl/_rels/workbook.xml.rels"))
        rel_id = next(
            value
            for key, value in workbook.find("{*}sheets/{*}sheet").items()
            if key.endswith("}id")
        )
        sheet_path = posixpath.join(
            "/xl", relationships.find(f"*[@Id='{rel_id}']").get("Target")
        )
        self._sheet = fromstring(archive.read(sheet_path.lstrip("/")))
        has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
        self._strings = (
            list(fromstring(archive.read("xl/sharedStrings.xml")))
            if has_shared_strings
            else []
        )
        uses_1904_epoch = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.findall("{*}workbookPr")
        )
        self._epoch = _EPOCH_1904 if uses_1904_epoch else _USUAL_EPOCH

    def rows(self) -> Iterator[dict[str, Element]]:
        """Yield each row's non-empty cells keyed by column letter, skipping empty rows."""
        for row in self._sheet.iterfind("{*}sheetData/{*}row"):
            if cells := {
                cell.attrib["r"].rstrip(digits): cell
                for cell in row.iterfind("{*}c")
                if len(cell)
            }:
                yield cells

    def text(self, cell: Element, is_timestamp: bool = False) -> str | None:
        cell_type = cell.get("t", "n")
        value = cell.findtext("{*}v")
        if cell_type in ("s", "inlineStr"):
            element = (
                self._strings[int(value)] if cell_type == "s" else cell.find("{*}is")
            )
            return "".join(
                run.text or ""
                for run in [*element.iterfind("{*}t"), *element.iterfind("{*}r/{*}t")]
            )
        if (
            cell_type == "n"
            and is_timestamp
            and value
            and 0 <= float(value) < (datetime.max - self._epoch).days
        ):
            seconds = round(timedelta(days=float(value)).total_seconds())
            return str(self._epoch + timedelta(seconds=seconds))
        return value

"""Tests for bronze ingestion of extracts, database tables and plan files. Malformed files are synthetic."""

from datetime import date
from pathlib import Path
from zipfile import ZipFile

import pyarrow.parquet as pq
import pytest
from tallyhouse.sources.plan_files import read_plan_file
from tallyhouse.sources.schemas import PLAN_AMOUNTS
from tests.support import assert_rows


def read_source_cells(extracts: str, table: str) -> list[list[str]]:
    if table in PLAN_AMOUNTS:
        read_options = {
            "columns": ["month", PLAN_AMOUNTS[table]],
            "filters": [("sheet", "=", table)],
        }
        rows = pq.read_table(f"{extracts}/plan_sheet.parquet", **read_options)
    else:
        rows = pq.read_table(f"{extracts}/{table}.parquet")
    return [[cell or "" for cell in row.values()] for row in rows.to_pylist()]


def write_workbook(
    path: Path, rows: list[str], shared_strings: list[str], properties: str = ""
) -> str:
    """Write an XLSX workbook whose first sheet is not the first worksheet in the ZIP archive."""
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = (
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    )
    sheets = '<sheets><sheet name="Plan" r:id="rId2"/><sheet name="Notes" r:id="rId1"/></sheets>'
    relationships = "".join(
        f'<Relationship Id="rId{n}" Target="worksheets/sheet{n}.xml"/>' for n in (1, 2)
    )
    rows_xml = "".join(f"<row>{row}</row>" for row in rows)
    with ZipFile(path, "w") as archive:
        archive.writestr(
            "xl/workbook.xml",
            f"<workbook {main_ns} {rels_ns}><workbookPr {properties}/>{sheets}</workbook>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        archive.writestr(
            "xl/sharedStrings.xml",
            f"<sst {main_ns}>{''.join(f'<si>{s}</si>' for s in shared_strings)}</sst>",
        )
        archive.writestr(
            "xl/worksheets/sheet1.xml", f"<worksheet {main_ns}><sheetData/></worksheet>"
        )
        archive.writestr(
            "xl/worksheets/sheet2.xml",
            f"<worksheet {main_ns}><sheetData>{rows_xml}</sheetData></worksheet>",
        )
    return str(path)


HEADER = '<c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c>'


@pytest.mark.parametrize(
    ("properties", "new_year"), [("", 45292), ('date1904="1"', 43830)]
)
def test_reads_workbook_cells_as_strings(spark, tmp_path, properties, new_year):
    rows = [
        HEADER,
        f'<c r="A2" s="1"><v>{new_year}</v></c><c r="B2"><v>7</v></c><c r="C2"><v>1250.5</v></c>',
        f'<c r="A3"><v>{new_year}.9999999999</v></c><c r="C3" s="2"/>',
        '<c r="A4" s="1"/>',
        '<c r="A5" t="inlineStr"><is><t>2024-03-01</t></is></c><c r="C5" t="e"><v>#REF!</v></c>',
        '<c r="A6" t="s"><v>2</v></c><c r="C6"><f>SUM(C2:C3)</f><v>1250.5</v></c>',
        '<c r="A7"><v>20240401</v></c>',
    ]
    shared_strings = [
        "<t>month</t>",
        "<t>budget</t>",
        "<r><t>To</t></r><r><t>tal &amp; é</t></r>",
    ]
    path = write_workbook(tmp_path / "budgets.xlsx", rows, shared_strings, properties)
    assert_rows(
        read_plan_file(spark, "alokasi_anggaran", path),
        [
            ("2024-01-01 00:00:00", "1250.5"),
            ("2024-01-02 00:00:00", None),
            ("2024-03-01", "#REF!"),
            ("Total & é", "1250.5"),
            ("20240401", None),
        ],
    )

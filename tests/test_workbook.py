"""Workbook decoding on hand-built .xlsx files (contents made up for the test)."""

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import types as T

from cellarbook.sources.workbook import decode_workbook, scan_workbooks

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def build(sheet_rows: str, shared: list[str], second_sheet: bool = False) -> bytes:
    sheets = '<sheet name="Data" sheetId="1" r:id="rId7"/>'
    rels = f'<Relationship Id="rId7" Type="{_REL}/worksheet" Target="worksheets/data.xml"/>'
    if second_sheet:
        sheets += '<sheet name="Other" sheetId="2" r:id="rId8"/>'
        rels += f'<Relationship Id="rId8" Type="{_REL}/worksheet" Target="worksheets/other.xml"/>'
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}"><sheets>{sheets}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{_PKG}">{rels}</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{_MAIN}">{sst}</sst>')
        z.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{_MAIN}"><sheetData>{sheet_rows}</sheetData></worksheet>')
        if second_sheet:
            z.writestr("xl/worksheets/other.xml", f'<worksheet xmlns="{_MAIN}"><sheetData><row r="1"><c r="A1"><v>9</v></c></row></sheetData></worksheet>')
    return buf.getvalue()


SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("seen", T.TimestampNTZType()),
    ]
)

HEADER = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>'
    '<c r="D1" t="s"><v>3</v></c><c r="E1" t="s"><v>4</v></c></row>'
)
SHARED = ["id", "sku", "price", "active", "seen", "  A-12 "]


def test_cells_of_every_kind():
    rows = (
        HEADER
        + '<row r="2"><c r="A2"><v>1</v></c><c r="B2"><v>15298</v></c><c r="C2"><v>12.5</v></c>'
        '<c r="D2" t="b"><v>1</v></c><c r="E2"><v>45000.5</v></c></row>'
        + '<row r="4"><c r="A4"><v>2</v></c><c r="B4" t="s"><v>5</v></c>'
        '<c r="C4" t="str"><f>1+1</f><v>2</v></c><c r="E4" t="inlineStr"><is><t>2024-03-01 10:00:00</t></is></c></row>'
    )
    pdf = decode_workbook("a.xlsx", build(rows, SHARED, second_sheet=True), SCHEMA)
    got = pdf.astype(object).where(pdf.notna(), None).to_dict("records")
    assert got[0]["sku"] == "15298" and got[0]["price"] == 12.5 and got[0]["active"] is True
    assert got[0]["seen"] == dt.datetime(2023, 3, 15, 12, 0)
    assert got[1]["sku"] == "  A-12 " and got[1]["price"] == 2.0 and got[1]["active"] is None
    assert got[1]["seen"] == dt.datetime(2024, 3, 1, 10, 0)
    assert [r["source_row"] for r in got] == [2, 4]


def test_bad_cell_fails():
    rows = HEADER + '<row r="2"><c r="A2" t="inlineStr"><is><t>abc</t></is></c></row>'
    with pytest.raises(ValueError, match="not a number"):
        decode_workbook("bad.xlsx", build(rows, SHARED), SCHEMA)


def test_fraction_in_integer_column_fails():
    rows = HEADER + '<row r="2"><c r="A2"><v>2.5</v></c></row>'
    with pytest.raises(ValueError, match="whole number"):
        decode_workbook("bad.xlsx", build(rows, SHARED), SCHEMA)


def test_scan_reads_every_workbook(spark, scratch_dir):
    rows = HEADER + '<row r="2"><c r="A2"><v>7</v></c><c r="B2" t="inlineStr"><is><t>x</t></is></c></row>'
    for name in ("one.xlsx", "two.xlsx"):
        with open(os.path.join(scratch_dir, name), "wb") as fh:
            fh.write(build(rows, SHARED))
    got = sorted((r["source_file"], r["id"], r["sku"]) for r in scan_workbooks(spark, scratch_dir, SCHEMA).collect())
    assert got == [("one.xlsx", 7, "x"), ("two.xlsx", 7, "x")]


def test_scan_of_missing_folder_fails(spark, scratch_dir):
    with pytest.raises(Exception):
        scan_workbooks(spark, os.path.join(scratch_dir, "absent"), SCHEMA).collect()


def test_large_sheet_decodes_in_bounded_batches():
    rows = HEADER + "".join(f'<row r="{r}"><c r="A{r}"><v>{r}</v></c></row>' for r in range(2, 2502))
    from cellarbook.sources.workbook import decode_batches

    batches = list(decode_batches("big.xlsx", build(rows, SHARED), SCHEMA, batch_rows=1000))
    assert [len(b) for b in batches] == [1000, 1000, 500]
    assert [int(b["id"].iloc[0]) for b in batches] == [2, 1002, 2002]


def test_sheets_that_end_with_a_full_batch_or_have_no_rows(spark, scratch_dir):
    rows = "".join(f'<row r="{r}"><c r="A{r}"><v>{r}</v></c><c r="B{r}"><v>5</v></c></row>' for r in range(2, 10_002))
    for name, data in (("full.xlsx", rows), ("header_only.xlsx", "")):
        with open(os.path.join(scratch_dir, name), "wb") as fh:
            fh.write(build(HEADER + data, SHARED))
    got = scan_workbooks(spark, scratch_dir, SCHEMA).selectExpr("source_file", "id", "sku").collect()
    assert sorted(got) == [("full.xlsx", r, "5") for r in range(2, 10_002)]
    assert len(decode_workbook("header_only.xlsx", build(HEADER, SHARED), SCHEMA)) == 0

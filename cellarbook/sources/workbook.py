"""Scan a folder of spreadsheet workbooks (.xlsx) into one typed table.

Spark lists the files and hands each one, as bytes, to a task; the task
decodes the first worksheet with the standard library (a workbook is a zip
of XML parts) and returns typed rows tagged with the workbook name and the
sheet row.  A workbook cannot be split, so parallelism comes from the number
of files; stage the result to Parquet straight away.

Decoded cell kinds: shared strings, inline strings, numbers, booleans,
cached formula results, date serials (for columns declared as timestamps or
dates) and empty or skipped cells.  Row 1 holds the header;
its names are matched to the declared schema.  Text is kept exactly; a whole
number in a text column reads as '15298', never '15298.0'; a cell that
cannot take its declared type fails the scan.
"""

from __future__ import annotations

import datetime
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_REF = re.compile(r"([A-Z]+)(\d+)")


class WorkbookError(ValueError):
    """A workbook or one of its cells does not fit the declared schema."""


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", NS)
    if sheet is None:
        raise WorkbookError("workbook has no sheet")
    rid = sheet.get(f"{{{NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise WorkbookError("first sheet has no part")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    try:
        root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return ["".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")) for si in root.findall("m:si", NS)]


def _cell_value(c, strings: list[str]):
    kind = c.get("t", "n")
    if kind == "inlineStr":
        is_ = c.find("m:is", NS)
        return "".join(t.text or "" for t in is_.iter(f"{{{NS['m']}}}t")) if is_ is not None else None
    v = c.find("m:v", NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind in ("str", "e"):
        return v.text
    if kind == "b":
        return v.text.strip() == "1"
    return float(v.text)


def iter_rows(data: bytes) -> Iterator[tuple[int, dict[int, object]]]:
    """(sheet row, {column index: value}) of the first worksheet, in sheet
    order, parsed incrementally so memory stays bounded by one row.

    Values are str, float or bool; empty cells are absent.
    """
    row_tag = f"{{{NS['m']}}}row"
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        strings = _shared_strings(z)
        last = 0
        with z.open(_first_sheet_path(z)) as sheet:
            for _, elem in ET.iterparse(sheet, events=("end",)):
                if elem.tag != row_tag:
                    continue
                r_index = int(elem.get("r")) if elem.get("r") else last + 1
                last = r_index
                cells: dict[int, object] = {}
                next_col = 0
                for c in elem.findall("m:c", NS):
                    ref = c.get("r")
                    col = _column_index(_REF.match(ref).group(1)) if ref else next_col
                    next_col = col + 1
                    value = _cell_value(c, strings)
                    if value is not None:
                        cells[col] = value
                elem.clear()
                yield r_index, cells


def read_cells(data: bytes) -> dict[int, dict[int, object]]:
    """All cell values of the first worksheet: {sheet row: {column: value}}."""
    return dict(iter_rows(data))


def _as_text(v) -> str:
    if isinstance(v, bool):
        return "TRUE" if v else "FALSE"
    if isinstance(v, float):
        return str(int(v)) if v.is_integer() and abs(v) < 2**63 else repr(v)
    return v


def _as_integer(v, name: str, ref: str) -> int:
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        if not v.is_integer():
            raise WorkbookError(f"{ref}: {v!r} is not a whole number for {name}")
        return int(v)
    try:
        f = float(v)
    except ValueError as exc:
        raise WorkbookError(f"{ref}: {v!r} is not a number for {name}") from exc
    if not f.is_integer():
        raise WorkbookError(f"{ref}: {v!r} is not a whole number for {name}")
    return int(f)


# Day zero of spreadsheet date serials (1900 date system, as written by
# current spreadsheet programs): serial 1.0 is 1899-12-31 after the leap-year
# quirk, so counting from 1899-12-30 gives the right date from 1900-03-01 on.
SERIAL_EPOCH = datetime.datetime(1899, 12, 30)


def _as_timestamp(v, name: str, ref: str) -> datetime.datetime:
    if isinstance(v, float):
        # Serials are binary fractions of a day; spreadsheets keep milliseconds.
        return SERIAL_EPOCH + datetime.timedelta(milliseconds=round(v * 86_400_000))
    try:
        return datetime.datetime.fromisoformat(str(v))
    except ValueError as exc:
        raise WorkbookError(f"{ref}: {v!r} is not a date or time for {name}") from exc


def _as_double(v, name: str, ref: str) -> float:
    if isinstance(v, (bool, float)):
        return float(v)
    try:
        return float(v)
    except ValueError as exc:
        raise WorkbookError(f"{ref}: {v!r} is not a number for {name}") from exc


def _typed(v, f: T.StructField, ref: str):
    if v is None:
        return None
    if isinstance(f.dataType, (T.LongType, T.IntegerType)):
        return _as_integer(v, f.name, ref)
    if isinstance(f.dataType, T.DoubleType):
        return _as_double(v, f.name, ref)
    if isinstance(f.dataType, T.StringType):
        return _as_text(v)
    if isinstance(f.dataType, T.BooleanType):
        return bool(v) if isinstance(v, bool) else _as_text(v).upper() == "TRUE"
    if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
        return _as_timestamp(v, f.name, ref)
    if isinstance(f.dataType, T.DateType):
        return _as_timestamp(v, f.name, ref).date()
    raise WorkbookError(f"{ref}: unsupported declared type {f.dataType}")


def _no_rows(schema: T.StructType) -> dict[str, list]:
    return {name: [] for name in (*schema.fieldNames(), "source_file", "source_row")}


def _frame(out: dict[str, list], schema: T.StructType) -> pd.DataFrame:
    frame = pd.DataFrame(out)
    for f in schema.fields:
        if isinstance(f.dataType, (T.LongType, T.IntegerType)):
            frame[f.name] = frame[f.name].astype("Int64")
        elif isinstance(f.dataType, T.DoubleType):
            frame[f.name] = frame[f.name].astype("float64")
    frame["source_row"] = frame["source_row"].astype("int64")
    return frame


def decode_batches(
    name: str, data: bytes, schema: T.StructType, null_values=(), batch_rows: int = 10_000
) -> Iterator[pd.DataFrame]:
    """Typed rows of one workbook in batches of 1 to ``batch_rows`` rows: the
    declared columns plus source_file and source_row.  A sheet without data
    rows gives no batch."""
    rows = iter_rows(data)
    first = next(rows, None)
    header = first[1] if first is not None and first[0] == 1 else {}
    positions = {str(v): c for c, v in header.items()}
    missing = [f.name for f in schema.fields if f.name not in positions]
    if missing:
        raise WorkbookError(f"{name}: header lacks {missing}")

    out, n = _no_rows(schema), 0
    for r, cells in rows:
        for f in schema.fields:
            v = cells.get(positions[f.name])
            if isinstance(v, str) and v in null_values:
                v = None
            out[f.name].append(_typed(v, f, f"{name}!{f.name}{r}"))
        out["source_file"].append(name)
        out["source_row"].append(r)
        n += 1
        if n >= batch_rows:
            yield _frame(out, schema)
            out, n = _no_rows(schema), 0
    if n:
        yield _frame(out, schema)


def decode_workbook(name: str, data: bytes, schema: T.StructType, null_values=()) -> pd.DataFrame:
    """All typed rows of one workbook as one frame."""
    batches = list(decode_batches(name, data, schema, null_values))
    return pd.concat(batches or [_frame(_no_rows(schema), schema)], ignore_index=True)


def scan_workbooks(
    spark: SparkSession, folder: str, schema: T.StructType, pattern: str = "*.xlsx", null_values=()
) -> DataFrame:
    """One typed row per data row of every workbook in ``folder``.

    Raises when the folder is missing; a bad cell fails the job.
    """
    import cellarbook
    from cellarbook.config import ship_package

    ship_package(spark, cellarbook)
    out_schema = T.StructType(
        list(schema.fields) + [T.StructField("source_file", T.StringType()), T.StructField("source_row", T.LongType())]
    )
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select(F.element_at(F.split("path", "/"), -1).alias("name"), "content")
    )
    nulls = tuple(null_values)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                yield from decode_batches(name, bytes(content), schema, nulls)

    return files.mapInPandas(decode, out_schema)


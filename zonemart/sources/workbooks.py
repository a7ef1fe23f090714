"""Spreadsheet (XLSX) sheets as Spark rows, decoded on the executors.

Workbooks are read as ``binaryFile`` rows and decoded inside ``mapInPandas`` with
the standard library (an XLSX file is a ZIP of XML parts), so many workbooks are
decoded in parallel and nothing passes through the driver. A workbook is not
splittable: each one is decoded by one task.

Each decoded row carries the file path, its 1-based row number and a map from
header text (trimmed) to cell text. Typing happens afterwards in Spark, with the
lenient casts of :mod:`zonemart.functions.columns`: empty cells are NULL,
numbers stay exact text, and date columns accept either Excel serial days or
ISO text.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StructType, TimestampNTZType

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL = re.compile(r"([A-Z]+)([0-9]+)")

ROW_SCHEMA = "path string, row_no long, cells map<string,string>"


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def sheet_cells(content: bytes, sheet: str | None = None) -> list[dict[int, str]]:
    """Rows of one sheet (first sheet when ``sheet`` is None) as {column index: text}."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        book = ET.fromstring(z.read("xl/workbook.xml"))
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
        sheets = book.findall("m:sheets/m:sheet", _NS)
        chosen = sheets[0] if sheet is None else next((s for s in sheets if s.get("name") == sheet), None)
        if chosen is None:
            return []
        target = targets[chosen.get(f"{{{_NS['r']}}}id")].lstrip("/")
        target = target if target.startswith("xl/") else f"xl/{target}"
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        data = ET.fromstring(z.read(target))
    rows = []
    for row in data.iter(f"{{{_NS['m']}}}row"):
        values: dict[int, str] = {}
        for pos, c in enumerate(row.findall("m:c", _NS), start=1):
            ref = _CELL.match(c.get("r") or "")
            col = _col_index(ref.group(1)) if ref else pos
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "s" and v is not None:
                text = shared[int(v.text)]
            elif kind == "inlineStr":
                text = _text(c)
            elif kind == "b" and v is not None:
                text = "true" if v.text == "1" else "false"
            else:
                text = v.text if v is not None else None
            if text is not None and text != "":
                values[col] = text
        rows.append((int(row.get("r") or len(rows) + 1), values))
    return rows


def _decode(sheet: str | None, header_row: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                rows = sheet_cells(bytes(content), sheet)
                header = next((v for r, v in rows if r == header_row), {})
                names = {i: str(h).strip() for i, h in header.items()}
                for r, values in rows:
                    if r <= header_row or not values:
                        continue
                    out.append((path, r, {names[i]: v for i, v in values.items() if i in names}))
            yield pd.DataFrame(out, columns=["path", "row_no", "cells"])
    return run


def scan_workbooks(spark: SparkSession, path: str, sheet: str | None = None, header_row: int = 1) -> DataFrame:
    """Rows of ``sheet`` of every workbook under ``path`` (a folder or glob)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")
    return files.mapInPandas(_decode(sheet, header_row), ROW_SCHEMA)


def excel_date(text: Column) -> Column:
    """Cell text as a date: Excel serial days (1900 system) or 'yyyy-MM-dd...' text."""
    serial = text.rlike(r"^[0-9]+(\.[0-9]+)?$")
    as_serial = F.date_add(F.lit("1899-12-30").cast("date"), F.floor(text.try_cast("double")).cast("int"))
    return F.when(serial, as_serial).otherwise(F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def typed_columns(rows: DataFrame, schema: StructType) -> DataFrame:
    """Declared columns from the cell map (headers matched after trimming), cast leniently."""
    from zonemart.functions.columns import to_double

    cols = []
    for f in schema.fields:
        cell = F.col("cells").getItem(f.name.strip())
        t: DataType = f.dataType
        if isinstance(t, DateType):
            value = excel_date(cell)
        elif isinstance(t, TimestampNTZType):
            value = F.to_timestamp_ntz(F.try_to_timestamp(cell))
        elif t.typeName() in ("double", "float", "integer", "long", "short"):
            value = to_double(cell).try_cast(t)
        else:
            value = cell.cast(t)
        cols.append(value.alias(f.name))
    return rows.select(*cols)


def cell_columns(rows: DataFrame, names: list[str]) -> DataFrame:
    """The listed headers as text columns."""
    return rows.select(*[F.col("cells").getItem(n).alias(n) for n in names])

"""Reading named sheets of .xlsx workbooks, decoded on the executors.

Workbooks arrive as rows holding the whole file (a table of files, or a
folder read with the ``binaryFile`` source). ``mapInPandas`` decodes each
file where its partition lives: the zip container is opened with
``zipfile`` and the sheet XML parsed with ``xml.etree``; nothing is
collected to the driver. Shared strings, inline strings, sparse rows,
blank cells and a missing sheet are handled.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REL_ID = "{%s}id" % _NS["r"]
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter("{%s}t" % _NS["m"]))


def _sheet_part(z: zipfile.ZipFile, sheet: str) -> str | None:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    rel_id = None
    for s in book.iterfind("m:sheets/m:sheet", _NS):
        if s.get("name") == sheet:
            rel_id = s.get(_REL_ID)
    if rel_id is None:
        return None
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iterfind("p:Relationship", _NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    return None


def read_sheet(content: bytes, sheet: str) -> list[tuple[int, dict[str, object]]] | None:
    """Rows of one sheet as (1-based row number, {column letter: cell value}); None without the sheet.

    Text cells give ``str``, numeric cells ``float``, booleans ``bool``;
    blank cells are absent.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        part = _sheet_part(z, sheet)
        if part is None or part not in z.namelist():
            return None
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.iterfind("m:si", _NS)]
        root = ET.fromstring(z.read(part))
    rows = []
    next_row = 1
    for row in root.iterfind("m:sheetData/m:row", _NS):
        number = int(row.get("r") or next_row)
        next_row = number + 1
        cells: dict[str, object] = {}
        col_index = 0
        for c in row.iterfind("m:c", _NS):
            ref = _CELL_REF.match(c.get("r") or "")
            if ref:
                letter = ref.group(1)
            else:
                col_index += 1
                letter = _letter(col_index)
            col_index = _index(letter)
            kind = c.get("t", "n")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                node = c.find("m:is", _NS)
                value = _text(node) if node is not None else None
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind in ("str", "e"):
                value = v.text
            elif kind == "b":
                value = v.text == "1"
            else:
                value = float(v.text)
            if value is not None:
                cells[letter] = value
        rows.append((number, cells))
    return rows


def _index(letter: str) -> int:
    n = 0
    for ch in letter:
        n = n * 26 + ord(ch) - 64
    return n


def _letter(index: int) -> str:
    out = ""
    while index:
        index, rem = divmod(index - 1, 26)
        out = chr(65 + rem) + out
    return out


def _as(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, DoubleType):
        if isinstance(value, bool):
            return float(value)
        if isinstance(value, float):
            return value
        try:
            return float(value)
        except ValueError:
            return None
    if isinstance(value, float) and value.is_integer():
        return repr(value)
    return str(value)


def sheet_schema(columns: StructType) -> StructType:
    return StructType([StructField("workbook_id", LongType()), StructField("file_path", StringType()),
                       StructField("sheet_row", IntegerType()), *columns.fields])


def workbook_sheet_scan(workbooks: DataFrame, sheet: str, columns: StructType) -> DataFrame:
    """One row per data row of ``sheet`` in every workbook that has it.

    ``workbooks`` has workbook_id, file_path and content. The first sheet
    row is the header; ``columns`` are matched to header cells by name
    (missing headers give NULL). Workbooks without the sheet give no rows.
    """
    out = sheet_schema(columns)
    wanted = [(f.name, f.dataType) for f in columns.fields]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            records = []
            for wid, path, content in zip(batch["workbook_id"], batch["file_path"], batch["content"]):
                rows = read_sheet(bytes(content), sheet)
                if not rows:
                    continue
                header = {letter: str(v) for letter, v in rows[0][1].items()}
                by_name = {name: letter for letter, name in header.items()}
                for number, cells in rows[1:]:
                    records.append((wid, path, number,
                                    *[_as(cells.get(by_name.get(name)), dtype) for name, dtype in wanted]))
            yield pd.DataFrame.from_records(records, columns=out.fieldNames())

    return workbooks.select("workbook_id", "file_path", "content").mapInPandas(decode, out)


def workbook_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """Workbooks from a folder: id (hash of the path), path, modification time and content."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path_glob)
    return files.select(F.xxhash64("path").alias("workbook_id"), F.col("path").alias("file_path"),
                        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"), "content")


TARGET_COLUMNS = StructType([StructField("month", StringType()), StructField("revenue_target_huf", DoubleType())])
FEE_COLUMNS = StructType([StructField("corridor", StringType()), StructField("target_markup_pct", DoubleType()),
                          StructField("min_markup_pct", DoubleType()), StructField("max_markup_pct", DoubleType())])
TARGETS_SHEET = "Revenue_Targets"
FEES_SHEET = "FX_Fee_Schedule"

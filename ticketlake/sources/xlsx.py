"""Decoding ``.xlsx`` workbooks on the executors.

``read_workbooks`` lists workbook files as a ``binaryFile`` DataFrame and
decodes each file inside a task into cells (file, sheet, row, column, type,
value), the layout ``sources.workbooks.cells_to_rows`` turns into incident
rows.  A workbook is a zip of XML parts and cannot be split, so parallelism
is per file.  Cell types: ``s`` text (shared, inline or formula strings,
booleans), ``n`` number as stored, ``d`` a number whose style is a date or
time format, kept as its day serial.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.session import ship_with_tasks

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that show dates or times.
BUILTIN_DATE_FORMATS = set(range(14, 23)) | {45, 46, 47}

CELL_COLUMNS = ["file_name", "sheet_name", "row_num", "col_num", "cell_type", "cell_value"]
CELL_SCHEMA = ("file_name string, sheet_name string, row_num int, col_num int, "
               "cell_type string, cell_value string")


def column_number(ref: str) -> int:
    """1-based column of a cell reference such as ``AB12``."""
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n


def _is_date_format(code: str) -> bool:
    code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code.lower())
    return any(ch in code for ch in "ymdhs")


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{MAIN}t"))


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): f.get("formatCode", "")
              for f in root.iter(f"{MAIN}numFmt")}
    xfs = root.find(f"{MAIN}cellXfs")
    dates = set()
    for i, xf in enumerate(xfs if xfs is not None else []):
        fmt = int(xf.get("numFmtId", "0"))
        if fmt in BUILTIN_DATE_FORMATS or (fmt in custom and _is_date_format(custom[fmt])):
            dates.add(i)
    return dates


def _sheets(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{PKG_REL}Relationship")}
    out = []
    for s in book.iter(f"{MAIN}sheet"):
        target = targets.get(s.get(f"{REL}id"), "")
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
            posixpath.join("xl", target))
        out.append((s.get("name"), path))
    return out


def decode_workbook(name: str, content: bytes, sheets: set[str] | None = None) -> Iterator[tuple]:
    """Cells of one workbook as (file, sheet, row, column, type, value) tuples."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml"))
                      .iter(f"{MAIN}si")]
        dates = _date_styles(z)
        for sheet, path in _sheets(z):
            if sheets is not None and sheet not in sheets:
                continue
            for _, cell in ET.iterparse(z.open(path)):
                if cell.tag != f"{MAIN}c":
                    continue
                ref, kind = cell.get("r", ""), cell.get("t", "n")
                v = cell.find(f"{MAIN}v")
                if kind == "inlineStr":
                    value, out_type = _text(cell), "s"
                elif v is None or v.text is None:
                    cell.clear()
                    continue
                elif kind == "s":
                    value, out_type = shared[int(v.text)], "s"
                elif kind in ("str", "b", "e"):
                    value, out_type = v.text, "s"
                else:
                    style = int(cell.get("s", "0"))
                    value, out_type = v.text, ("d" if style in dates else "n")
                row = int(re.sub(r"^[A-Za-z]+", "", ref))
                yield (name, sheet, row, column_number(ref), out_type, value)
                cell.clear()


def _decode_batches(sheets: set[str] | None):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                name = posixpath.basename(path)
                rows = list(decode_workbook(name, bytes(content), sheets))
                yield pd.DataFrame(rows, columns=CELL_COLUMNS).astype(
                    {"row_num": "int32", "col_num": "int32"})
    return decode


def read_workbooks(spark: SparkSession, path: str, sheets: set[str] | None = None) -> DataFrame:
    """Decoded cells of every ``.xlsx`` file under ``path``, one file per group."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", True).load(path)
             .select("path", "content").repartition(F.col("path")))
    return files.mapInPandas(_decode_batches(sheets), CELL_SCHEMA)


ship_with_tasks(sys.modules[__name__])

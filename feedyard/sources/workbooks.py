"""Read one named sheet from many .xlsx workbooks as string columns.

Workbooks are read with Spark's ``binaryFile`` source and parsed on the
executors (one workbook per task, the sheet streamed with ``iterparse``), so
nothing passes through the driver. The first row of the sheet names the
columns; empty and missing cells read as ''.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.ooxml import MAIN_NS, REL_NS, column_index, decode_text
from feedyard.session import ship_code

ship_code()

_M = "{%s}" % MAIN_NS
_R = "{%s}" % REL_NS
BATCH_ROWS = 10_000


def _sheet_part(zf: zipfile.ZipFile, sheet: str | int) -> str | None:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = book.find(f"{_M}sheets")
    chosen = None
    for i, node in enumerate(sheets if sheets is not None else []):
        if (isinstance(sheet, int) and i == sheet) or node.get("name") == sheet:
            chosen = node.get(f"{_R}id")
            break
    if chosen is None:
        return None
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == chosen:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    return None


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    for _, node in ET.iterparse(zf.open("xl/sharedStrings.xml")):
        if node.tag == f"{_M}si":
            out.append(decode_text("".join(t.text or "" for t in node.iter(f"{_M}t"))))
            node.clear()
    return out


def _cell_text(cell: ET.Element, shared: list[str]) -> str:
    kind = cell.get("t")
    if kind == "inlineStr":
        return decode_text("".join(t.text or "" for t in cell.iter(f"{_M}t")))
    v = cell.find(f"{_M}v")
    raw = v.text if v is not None and v.text is not None else ""
    if kind == "s" and raw != "":
        return shared[int(raw)]
    if kind == "b":
        return "TRUE" if raw == "1" else "FALSE"
    return decode_text(raw)


def sheet_rows(content: bytes, sheet: str | int) -> Iterator[list[str]]:
    """Rows of one sheet as lists of text, sparse cells filled with ''."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    part = _sheet_part(zf, sheet)
    if part is None:
        return
    shared = _shared_strings(zf)
    for _, node in ET.iterparse(zf.open(part)):
        if node.tag != f"{_M}row":
            continue
        values: list[str] = []
        for cell in node.iter(f"{_M}c"):
            ref = cell.get("r")
            col = column_index(ref) if ref else len(values)
            while len(values) < col:
                values.append("")
            values.append(_cell_text(cell, shared))
        node.clear()
        yield values


def read_workbooks(spark: SparkSession, root: str, sheet: str | int, columns: Sequence[str],
                   glob: str = "*.xlsx") -> DataFrame:
    """``(file_name, <columns>...)`` from sheet ``sheet`` of every workbook under ``root``.

    ``file_name`` is the workbook's base name without '.xlsx'. Columns bind by
    the header row's names; a column a workbook lacks reads as ''.
    """
    names = list(columns)
    books = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
        .load(root).select("path", "content")
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                base = path.rsplit("/", 1)[-1]
                stem = base[:-5] if base.lower().endswith(".xlsx") else base
                rows = sheet_rows(bytes(content), sheet)
                header = next(rows, None)
                if header is None:
                    continue
                pos = {name: header.index(name) if name in header else None for name in names}
                out = []
                for values in rows:
                    out.append([stem] + [
                        (values[pos[n]] if pos[n] is not None and pos[n] < len(values) else "") for n in names
                    ])
                    if len(out) >= BATCH_ROWS:
                        yield pd.DataFrame(out, columns=["file_name", *names])
                        out = []
                if out:
                    yield pd.DataFrame(out, columns=["file_name", *names])

    schema = ", ".join(["file_name string"] + [f"`{n}` string" for n in names])
    return books.mapInPandas(run, schema).select("file_name", *[F.col(f"`{n}`") for n in names])

"""Write query results to .xlsx workbooks: one workbook per key, one sheet per sheet key.

Rows are hash-partitioned by workbook and sorted by sheet and order columns;
each task then streams its workbooks sheet by sheet into the zip package, so
memory holds one row at a time however large a sheet is. A sheet holds at
most 1,048,575 data rows under its header; further rows continue in sheets
suffixed ``_2``, ``_3``, ... in the given order. One workbook is one file and
so is written by one task.
"""

from __future__ import annotations

import datetime as dt
import decimal
import posixpath
import uuid
import zipfile
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.functions import ooxml
from feedyard.operators.filejobs import _fs, join_key, store_report
from feedyard.session import ship_code

ship_code()


def _cell_value(v):
    if v is None or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, pd.Timestamp | dt.datetime | dt.date):
        return str(v)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if hasattr(v, "item"):
        return v.item()
    return v


class _BookWriter:
    def __init__(self, target: str, workbook: str, leading: Mapping[str, Sequence[Sequence]]):
        self.fs, self.final = _fs(join_key(target, workbook))
        parent = posixpath.dirname(self.final)
        self.fs.create_dir(parent, recursive=True)
        self.tmp = posixpath.join(parent, f".{posixpath.basename(self.final)}.tmp-{uuid.uuid4().hex}")
        self.stream = self.fs.open_output_stream(self.tmp)
        self.zf = zipfile.ZipFile(self.stream, "w", compression=zipfile.ZIP_DEFLATED)
        self.sheets: list[str] = []
        self.current = None
        self.rows = 0
        for name, rows in leading.items():
            self.open_sheet(name, None)
            for r in rows:
                self.write_row(r)
            self.close_sheet()

    def open_sheet(self, name: str, header: Sequence[str] | None) -> None:
        self.sheets.append(name)
        self.current = self.zf.open(f"xl/worksheets/sheet{len(self.sheets)}.xml", "w", force_zip64=True)
        self.current.write(ooxml.SHEET_HEAD.encode())
        self.rows = 0
        if header is not None:
            self.write_row(list(header))

    def write_row(self, values) -> None:
        self.rows += 1
        self.current.write(ooxml.row_xml(self.rows, values).encode())

    def close_sheet(self) -> None:
        self.current.write(ooxml.SHEET_TAIL.encode())
        self.current.close()
        self.current = None

    def close(self) -> None:
        if self.current is not None:
            self.close_sheet()
        for part, text in ooxml.workbook_parts(self.sheets).items():
            self.zf.writestr(part, text)
        self.zf.close()
        self.stream.close()
        self.fs.move(self.tmp, self.final)


def write_workbooks(df: DataFrame, target: str, report_path: str, workbook_col: str, sheet_col: str,
                    order_by: Sequence[str], columns: Sequence[str],
                    leading_sheets: Mapping[str, Sequence[Sequence]] | None = None,
                    max_rows: int = ooxml.MAX_DATA_ROWS, partitions: int | None = None) -> DataFrame:
    """Write one workbook per ``workbook_col`` value under ``target``; returns ``(workbook, sheet, n_rows)``.

    ``leading_sheets`` are small fixed sheets (name to rows) placed first in
    every workbook; they are not reported.
    """
    cols = list(columns)
    leading = dict(leading_sheets or {})
    data = df.select(F.col(workbook_col).alias("_book"), F.col(sheet_col).alias("_sheet"), *order_by,
                     *[F.col(c).alias(f"_v{i}") for i, c in enumerate(cols)])
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ordered = data.repartition(n, "_book").sortWithinPartitions("_book", "_sheet", *order_by)
    first_value = 2 + len(order_by)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        book = None
        writer = None
        sheet_key = None
        part = 0
        report = []

        def finish_sheet():
            if writer is not None and writer.current is not None:
                report.append((book, writer.sheets[-1], writer.rows - 1))
                writer.close_sheet()

        for batch in batches:
            for rec in batch.itertuples(index=False, name=None):
                rec_book, rec_sheet = rec[0], rec[1]
                values = [_cell_value(v) for v in rec[first_value:]]
                if rec_book != book:
                    finish_sheet()
                    if writer is not None:
                        writer.close()
                    book, writer, sheet_key, part = rec_book, _BookWriter(target, rec_book, leading), None, 0
                if rec_sheet != sheet_key or writer.rows - 1 >= max_rows:
                    finish_sheet()
                    part = part + 1 if rec_sheet == sheet_key else 1
                    sheet_key = rec_sheet
                    writer.open_sheet(rec_sheet if part == 1 else f"{rec_sheet}_{part}", cols)
                writer.write_row(values)
        finish_sheet()
        if writer is not None:
            writer.close()
        yield pd.DataFrame(report, columns=["workbook", "sheet", "n_rows"])

    report = ordered.mapInPandas(run, "workbook string, sheet string, n_rows bigint")
    return store_report(report, report_path)

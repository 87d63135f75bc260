"""Delimited files that each follow a format of their own, parsed together in one pass.

A format is a row of a table: which file names it fits, the separator, the quote (or none), the names of the fields
(or none, if the first record has them), and how many lines to drop at both ends.

All files go through one parser for ``,`` and ``"``. For that, each line first has its own separator and quote
swapped with these two characters, and each field has them swapped back afterwards. A swap loses nothing, whatever the text holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.sources import lines as ln

_COMMON = ln.CSV.sep + ln.CSV.quote


def format_of_files(lines: DataFrame, formats: DataFrame) -> DataFrame:
    """One row per file of the lines ``(file, line_no, line)``: its first and last line to read, and its format.

    Of several formats whose ``name_expr`` is found in the file's name, the one with the lowest ``format_id`` counts. A file without
    one has nulls.
    """
    files = lines.groupBy("file").agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"))
    names = [c for c in formats.columns if c not in ("format_id", "name_expr")]
    fitting = files.join(formats, F.rlike("file", "name_expr")).groupBy("file").agg(F.min_by(F.struct("format_id", *names), "format_id").alias("_f"))
    return files.join(fitting, "file", "left").select(
        "file", (F.col("first") + F.coalesce("_f.skip_first", F.lit(0))).alias("first"), (F.col("last") - F.coalesce("_f.skip_last", F.lit(0))).alias("last"),
        "_f.format_id", "_f.delimiter", "_f.quote_char", F.col("_f.column_names").alias("header"))


def _translate(text: Column, one: Column, other: Column) -> Column:
    return F.call_function("translate", text, one, other)


def _swap(text: Column, sep: Column, quote: Column, back: bool = False) -> Column:
    """Swap a format's separator and quote with the common ones, or back again."""
    own = F.concat(sep, quote)
    one = F.concat(own, _translate(F.lit(_COMMON), own, F.lit("")))
    other = F.concat(F.lit(_COMMON), _translate(own, F.lit(_COMMON), F.lit("")))
    return _translate(text, other, one) if back else _translate(text, one, other)


def _unquoted_rows(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Lines of files without quoting: every line is a record, and every separator ends a field."""
    lines = lines.where("line != ''")
    first = lines.where("header IS NULL").groupBy("file").agg(F.min(F.struct("line_no", "line", "delimiter")).alias("_h"))

    def fields(line: Column, sep: Column) -> Column:
        swapped = F.split(_swap(line, sep, F.lit("")), ln.CSV.sep, -1)
        return F.transform(swapped, lambda x: _swap(x, sep, F.lit(""), back=True))

    first = first.select("file", F.col("_h.line_no").alias("_header_line"), fields(F.col("_h.line"), F.col("_h.delimiter")).alias("_names"))
    rows = lines.join(first, "file", "left").where("_header_line IS NULL OR line_no > _header_line")
    rows = rows.withColumns({"header": F.coalesce("header", "_names"), "fields": fields(F.col("line"), F.col("delimiter"))})
    reason = F.when(F.size("fields") > F.size("header"), F.lit(ln.TOO_MANY_FIELDS))
    return rows.select("file", F.col("line_no").alias("record_line_no"), "line_no", reason.alias("reason"), F.col("line").alias("text"), *[ln.field_by_name(c).alias(c) for c in columns])


def rows_by_format(lines: DataFrame, files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the lines of all files that have a format (see ``format_of_files``).

    Returns ``(file, format_id, record_line_no, line_no, reason, text, <columns>...)`` as ``lines.delimited_rows`` does with ``open_lines``.
    A column that a file lacks is null; a field that a record lacks is ''.
    """
    known = files.where("format_id IS NOT NULL")
    placed = lines.join(known, "file").where("line_no BETWEEN first AND last")
    sep, quote = F.col("delimiter"), F.col("quote_char")
    quoted = placed.where("quote_char IS NOT NULL").select("file", "line_no", _swap(F.col("line"), sep, quote).alias("line"))
    given = known.where("quote_char IS NOT NULL AND header IS NOT NULL").select("file", "header")
    parsed = ln.delimited_rows(quoted, columns, open_lines=True, given=given).join(known.select("file", "delimiter", "quote_char"), "file")
    parsed = parsed.withColumns({c: _swap(F.col(c), sep, quote, back=True) for c in ["text", *columns]}).drop("delimiter", "quote_char")
    plain = _unquoted_rows(placed.where("quote_char IS NULL"), columns)
    return parsed.unionByName(plain).join(known.select("file", "format_id"), "file").select("file", "format_id", *[c for c in plain.columns if c != "file"])

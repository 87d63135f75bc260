"""Files of different formats, parsed together, against Python's csv module file by file."""

import csv
import io
import os
import random
import re

import pytest

from feedyard.plans import loads
from feedyard.plans.extracts import ACCOUNT_COLUMNS
from feedyard.sources import formats
from tests.compare import duck

FORMAT = "format_id long, name_expr string, delimiter string, quote_char string, column_names array<string>, skip_first int, skip_last int"


def plain_rows(name, lines, kinds, columns):
    """(good rows, lines where bad records begin) of one file."""
    fitting = [k for k in kinds if re.search(k[1], name)]
    if not fitting:
        return [], []
    number, _, sep, quote, header, first, last = min(fitting)
    lines = [x.removesuffix("\r") for x in lines][first : len(lines) - last]
    how = {"delimiter": sep, "quotechar": quote} if quote else {"delimiter": sep, "quotechar": None, "quoting": csv.QUOTE_NONE}
    text = "\n".join(lines)
    records = [r for r in csv.reader(io.StringIO(text, newline=""), **how) if r]
    opened = bool(quote) and bool(records) and _left_open(text, sep, quote)
    if header is None:
        header, records = (records[0], records[1:]) if records else ([], [])
    if opened:
        records = records[:-1]
    good = [r for r in records if len(r) <= len(header)]
    return [(name, number, *((dict(zip(header, r + [""] * len(header))).get(c)) for c in columns)) for r in good], [r for r in records if len(r) > len(header)] + ["open"] * opened


def _left_open(text, sep, quote):
    inside, at_start, i = False, True, 0
    while i < len(text):
        c = text[i]
        if inside:
            if c == quote:
                if text[i + 1 : i + 2] == quote:
                    i += 1
                else:
                    inside = False
        elif c == quote and at_start:
            inside = True
        at_start = not inside and c in (sep, "\n")
        i += 1
    return inside


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_partner_files_equal_the_csv_module(spark, data_root, tmp_path, folder):
    tables = os.path.join(data_root, folder)
    con = duck(tables)
    kinds = con.execute("SELECT format_id, name_expr, delimiter, quote_char, column_names, skip_first, skip_last FROM partner_formats").fetchall()
    files = {}
    for name, line in con.execute("SELECT file_name, line FROM partner_lines ORDER BY file_name, line_no").fetchall():
        files.setdefault(name, []).append(line)
    want = [row for name, lines in files.items() for row in plain_rows(name, lines, kinds, ACCOUNT_COLUMNS)[0]]
    dest, aside = str(tmp_path / "dest"), str(tmp_path / "aside")
    for _ in range(2):
        got = loads.load_partner_files(spark, tables, dest, aside)
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    bad = sum(len(plain_rows(name, lines, kinds, ACCOUNT_COLUMNS)[1]) for name, lines in files.items())
    assert spark.read.parquet(aside).where("line_no = record_line_no").count() == bad > 0


def test_any_separator_and_quote(spark):
    # Made-up files: random text of the characters that matter, in formats that use each other's separators and quotes.
    pick = random.Random(6)
    kinds = [(1, "^a", ",", '"', ["x", "y"], 0, 0), (2, "^b", '"', ",", ["x", "y"], 0, 0), (3, "^c", ";", "'", None, 1, 1), (4, "^d", '"', None, ["y", "x"], 0, 2),
             (5, "^e", ",", None, None, 0, 0), (6, "^f", "'", '"', ["x"], 0, 0), (9, "^a", "|", None, None, 0, 0)]
    files = {f"{kind}{i}": ["".join(pick.choice(""",;'"xy|""") for _ in range(pick.randint(0, 7))) for _ in range(pick.randint(1, 6))] for kind in "abcdefg" for i in range(60)}
    lines = spark.createDataFrame([(name, i, line) for name, own in files.items() for i, line in enumerate(own, 1)], "file string, line_no long, line string")
    of_file = formats.format_of_files(lines, spark.createDataFrame(kinds, FORMAT))
    assert {r.file[0] for r in of_file.where("format_id IS NULL").collect()} == {"g"}
    got = formats.rows_by_format(lines, of_file, ["x", "y"]).where("reason IS NULL").select("file", "format_id", "x", "y")
    want = [row for name, own in files.items() for row in plain_rows(name, own, kinds, ["x", "y"])[0]]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)

"""The line-table CSV parser against a brute-force whole-file parser, on made-up extract lines."""

import random

import pytest

HEADER = "AccountNumber,Cycle,FirstName,LastName,Address"
COLUMNS = HEADER.split(",")

# Made-up extract files exercising every rule: padding, blanks, NA, doubled
# quotes, quoted newlines, blank lines, short and long rows, CRLF, an open quote.
FILES = {
    "acct_20240101_a.csv": [
        HEADER,
        "  501  ,6,Ira,Voss,\"A, 1\"",
        ",12,Noor,Lind,\"B, 2\"",
        "  77  ,18,Sam,,",
        "",
        "7",
        "1,2,3,4,5,6",
        "\"x\"\"y\",NA,\"multi",
        "line\",q,r",
        "8,\t8 ,Øvrebø,\"\",\"two",
        "",
        "blank inside\"",
        "9,9,9,9,\"open quote never closes",
        "more,text",
    ],
    "acct_20240101_b.csv": [
        HEADER + "\r",
        "1,2,\"crlf\r",
        "inside\",4,5\r",
        "3,3,3,3,3\r",
    ],
    "acct_20240101_empty.csv": [HEADER],
}


def brute_force(text: str):
    """Records of a whole file by an RFC 4180 state machine: (first line, fields, closed)."""
    records, fields, field, line_no, start = [], [], "", 1, 1
    in_quotes, quoted, i = False, False, 0
    while i < len(text):
        c = text[i]
        if in_quotes:
            if c == '"' and text[i + 1:i + 2] == '"':
                field += '"'
                i += 1
            elif c == '"':
                in_quotes = False
            else:
                field += c
                if c == "\n":
                    line_no += 1
        elif c == '"' and field == "" and not quoted:
            in_quotes, quoted = True, True
        elif c == ",":
            fields.append(field)
            field, quoted = "", False
        elif c == "\n":
            fields.append(field)
            if fields != [""] or quoted:
                records.append((start, fields, True))
            fields, field, quoted = [], "", False
            line_no += 1
            start = line_no
        else:
            field += c
        i += 1
    fields.append(field)
    if in_quotes:
        records.append((start, None, False))
    elif fields != [""] or quoted:
        records.append((start, fields, True))
    return records


def line_table(spark):
    rows = [(name, i, line) for name, lines in FILES.items() for i, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_text_file_lines_number_lines_across_splits(spark, tmp_path):
    from feedyard.sources.delimited import text_file_lines

    # Made-up files: one large enough to be cut into many splits, with blank,
    # CRLF-ended and long lines; a small one; an empty one.
    big = [("x" * (i % 97)) + f",{i}" + ("\r" if i % 5 == 0 else "") for i in range(4000)]
    big[10] = ""
    big[11] = '"open'
    big[12] = 'close"'
    (tmp_path / "big.txt").write_text("\n".join(big) + "\n")
    (tmp_path / "small.txt").write_text("a\n\nb")
    (tmp_path / "empty.txt").write_text("")
    expected = {("big.txt", i + 1, v) for i, v in enumerate(big)}
    expected |= {("small.txt", 1, "a"), ("small.txt", 2, ""), ("small.txt", 3, "b")}
    saved = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        lines = text_file_lines(spark, str(tmp_path), "*.txt")
        assert lines.rdd.getNumPartitions() > 20
        got = [tuple(r) for r in lines.collect()]
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert len(got) == len(expected)
    assert set(got) == expected

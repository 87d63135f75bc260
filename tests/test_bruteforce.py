"""Jobs without a SQL statement, checked against brute-force Python versions over the tables."""

import csv
import hashlib
import io
import math
import os
import re
import zipfile

import duckdb
import pandas as pd
import pytest

from feedyard.plans import accounts, extracts, feeds
from feedyard.functions.text import WHITE_SPACE


def frame(tables, sql):
    con = duckdb.connect()
    for t in ("account_records", "inbound_listing", "inbound_payloads", "extract_lines", "feed_specs"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables, t)}.parquet')")
    return con.execute(sql).df()


def parse_files(tables, pattern, skip=False):
    """Python csv over each whole file: (good records, bad record first lines)."""
    df = frame(tables, "SELECT file_name, line_no, line FROM extract_lines ORDER BY 1, 2")
    good, bad = {}, {}
    for name, g in df.groupby("file_name"):
        if not re.search(pattern, name):
            continue
        lines = [x[:-1] if x.endswith("\r") else x for x in g.line]
        if skip:
            lines = lines[1:-1]
        recs = [r for r in csv.reader(io.StringIO("\n".join(lines), newline=""), strict=False) if r != []]
        header = recs[0] if recs else []
        good[name], bad[name] = [], 0
        for r in recs[1:]:
            if len(r) > len(header):
                bad[name] += 1
            else:
                good[name].append(r + [""] * (len(header) - len(r)))
    return good, bad


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def sf1(data_root):
    return os.path.join(data_root, "sf0.1")


def test_approx_distinct_within_five_percent(spark, sf01):
    got = {r["billing_cycle"]: r["approx_accounts"] for r in accounts.approx_distinct_accounts(spark, sf01).collect()}
    df = frame(sf01, "SELECT billing_cycle, account_number FROM account_records")
    exact = {}
    for cycle, number in zip(df.billing_cycle.astype(object), df.account_number):
        key = number.strip(WHITE_SPACE)
        if key:
            exact.setdefault(None if cycle is None or cycle is pd.NA or cycle != cycle else int(cycle), set()).add(key)
    assert set(got) == set(exact)
    for cycle, keys in exact.items():
        assert abs(got[cycle] - len(keys)) <= 0.05 * len(keys)


def test_size_quantiles_rank_within_one_percent(spark, sf01):
    facts = {(r["feed"], r["path"]): r["size"] for r in feeds.latest_listing_per_path(spark, sf01).collect()}
    by_feed = {}
    for (feed, _), size in facts.items():
        by_feed.setdefault(feed, []).append(size)
    for r in feeds.approx_file_size_quantiles(spark, sf01).collect():
        sizes = sorted(by_feed[r["feed"]])
        n = len(sizes)
        assert r["n_files"] == n
        for q, value in ((0.5, r["p50_size"]), (0.95, r["p95_size"])):
            assert value in sizes
            target = math.ceil(q * n)
            ranks = [i + 1 for i, s in enumerate(sizes) if s == value]
            assert min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("text, expected", [
    (" 007 ", 7), ("+5", 5), ("-12", -12), ("", None), ("NA", None), ("x", None), ("1.5", None),
    ("2147483647", 2147483647), ("2147483648", None), (" 12\t", 12), ("٣", None),
])
def test_lenient_int(spark, text, expected):
    from feedyard.functions.text import lenient_int

    got = spark.createDataFrame([(text,)], "v string").select(lenient_int("v").alias("o")).first()["o"]
    assert got == expected


def test_latin1_encoding_fails_on_real_rows(spark, sf01):
    assert accounts.encode_account_text(spark, sf01, "utf-16le").count() > 0
    with pytest.raises(Exception):
        accounts.encode_account_text(spark, sf01, "latin-1").collect()


def test_load_counts_per_file(spark, sf1):
    good, _ = parse_files(sf1, extracts.PLAIN_ACCOUNT_CSV)
    got = {r["file_name"]: (r["rows_read"], r["rows_written"]) for r in extracts.load_counts(spark, sf1).collect()}
    want = {name: (len(rows), sum(1 for r in rows if r[0].strip(WHITE_SPACE) != "")) for name, rows in good.items()}
    assert got == want


def test_quarantine_counts_per_file(spark, sf1):
    _, bad_plain = parse_files(sf1, r"^(?!acctx_).*\.csv$")
    _, bad_banner = parse_files(sf1, extracts.BANNERED_CSV, skip=True)
    want = {k: v for k, v in {**bad_plain, **bad_banner}.items() if v}
    got = {}
    for r in extracts.quarantine_rows(spark, sf1).collect():
        assert r["reason"] == "too_many_fields"
        got[r["file_name"]] = got.get(r["file_name"], 0) + 1
    assert got == want


def payload_rows(tables):
    df = frame(tables, "SELECT DISTINCT path, name, content FROM inbound_payloads")
    return [(p, n, bytes(c)) for p, n, c in zip(df.path, df.name, df.content)]

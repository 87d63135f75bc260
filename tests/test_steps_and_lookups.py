"""Ordered steps and first-match lookups on small built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedyard.operators import history
from feedyard.operators import lookup as lk

ACCOUNTS = "AccountNumber string, Cycle bigint, FirstName string, LastName string, Address string"


def lookup_fixture(spark):
    source = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, None)], "id bigint, k string")
    lookup = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 1, None), (None, 1, "z"), ("a", 1, "x")],
                                   "k string, seq int, v string")
    return source, lookup


def test_first_match_keeps_source_multiplicity(spark):
    source, lookup = lookup_fixture(spark)
    out = lk.enrich_first_match(source, lookup, ["k"], ["seq", "v"], ["v"])
    got = sorted((r["id"], r["v"], r["matched"]) for r in out.collect())
    assert got == [(1, "x", True), (1, "x", True), (2, None, True), (3, None, False), (4, None, False)]
    inner = lk.enrich_first_match(source, lookup, ["k"], ["seq", "v"], ["v"], how="inner")
    assert sorted(r["id"] for r in inner.collect()) == [1, 1, 2]
    assert sorted(r["id"] for r in lk.no_match(source, lookup, ["k"]).collect()) == [3, 4]
    counts = lk.lookup_counts(out).first()
    assert (counts["rows_total"], counts["rows_match"], counts["rows_no_match"]) == (5, 3, 2)


def test_name_clash_is_rejected(spark):
    source, lookup = lookup_fixture(spark)
    with pytest.raises(ValueError):
        lk.enrich_first_match(source.withColumn("v", F.lit(1)), lookup, ["k"], ["seq"], ["v"])


def test_as_of_matches_brute_force(spark):
    def t(day):
        return dt.datetime(2024, 1, day)

    source = spark.createDataFrame(
        [(1, "a", t(5)), (2, "a", t(1)), (3, "a", t(10)), (3, "a", t(10)), (4, "b", t(3)), (5, None, t(9))],
        "id bigint, k string, ts timestamp_ntz")
    entries = [("a", t(2), 2, 10), ("a", t(2), 1, 11), ("a", t(10), 5, 12), ("a", t(10), 5, 9), ("b", t(4), 1, 13),
               (None, t(1), 1, 14)]
    lookup = spark.createDataFrame(entries, "k string, valid_from timestamp_ntz, seq int, entry_id bigint")
    out = lk.as_of_lookup(source, lookup, "k", "ts", "valid_from", ["seq", "entry_id"], ["entry_id", "valid_from"])
    got = sorted((r["id"], r["entry_id"]) for r in out.collect())
    want = []
    for sid, k, ts in [(1, "a", t(5)), (2, "a", t(1)), (3, "a", t(10)), (3, "a", t(10)), (4, "b", t(3))]:
        cands = [e for e in entries if e[0] == k and e[1] <= ts]
        if cands:
            best = sorted(cands, key=lambda e: (-e[1].timestamp(), e[2], e[3]))[0]
            want.append((sid, best[3]))
    assert got == sorted(want)


def test_as_of_random_rows_against_brute_force(spark):
    import random

    rnd = random.Random(7)
    base = dt.datetime(2023, 1, 1)
    keys = ["hot", "k1", "k2", None]

    def when():
        return base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 400))

    entries = [(rnd.choice(keys), when() if rnd.random() > 0.1 else base + dt.timedelta(days=40), rnd.randrange(3), i)
               for i in range(80)]
    source = [(i, rnd.choice(keys + ["hot"] * 4), when()) for i in range(400)]
    src = spark.createDataFrame(source, "id bigint, k string, ts timestamp_ntz")
    lkp = spark.createDataFrame(entries, "k string, valid_from timestamp_ntz, seq int, entry_id bigint")
    out = lk.as_of_lookup(src, lkp, "k", "ts", "valid_from", ["seq", "entry_id"], ["entry_id", "valid_from"])
    got = sorted((r["id"], r["entry_id"]) for r in out.collect())
    want = []
    for sid, k, ts in source:
        cands = [e for e in entries if k is not None and e[0] == k and e[1] <= ts]
        if cands:
            want.append((sid, sorted(cands, key=lambda e: (-e[1].timestamp(), e[2], e[3]))[0][3]))
    assert got == sorted(want)


def test_as_of_dense_hours_against_brute_force(spark):
    import random

    rnd = random.Random(11)
    base = dt.datetime(2023, 3, 31, 21)
    keys = ["hot", "k1", None]

    def when():
        # Six hours across a day and a month end; some times fall exactly on the hour.
        minutes = rnd.choice([rnd.randrange(0, 360), 60 * rnd.randrange(0, 6)])
        return base + dt.timedelta(minutes=minutes, seconds=rnd.choice([0, 0, 30]))

    entries = [(rnd.choice(keys), when(), rnd.randrange(2), i) for i in range(80)]
    source = [(i, rnd.choice(keys + ["hot"] * 3), when()) for i in range(300)]
    src = spark.createDataFrame(source, "id bigint, k string, ts timestamp_ntz")
    lkp = spark.createDataFrame(entries, "k string, valid_from timestamp_ntz, seq int, entry_id bigint")
    out = lk.as_of_lookup(src, lkp, "k", "ts", "valid_from", ["seq", "entry_id"], ["entry_id", "valid_from"])
    got = sorted((r["id"], r["entry_id"]) for r in out.collect())
    want = []
    for sid, k, ts in source:
        cands = [e for e in entries if k is not None and e[0] == k and e[1] <= ts]
        if cands:
            want.append((sid, sorted(cands, key=lambda e: (-e[1].timestamp(), e[2], e[3]))[0][3]))
    assert got == sorted(want)


def test_as_of_carries_entries_over_range_borders(spark):
    base = dt.datetime(2024, 1, 1)
    at = lambda second: base + dt.timedelta(seconds=second)
    entries = [("hot", at(0), 1, 0), ("hot", at(50), 1, 1), ("late", at(90), 1, 2)]
    source = [(i, "hot", at(i % 100)) for i in range(3000)] + [(i, "hot", at(60)) for i in range(3000, 6000)] + [(i, "late", at(i % 100)) for i in range(6000, 6100)]
    src = spark.createDataFrame(source, "id bigint, k string, ts timestamp_ntz")
    lkp = spark.createDataFrame(entries, "k string, valid_from timestamp_ntz, seq int, entry_id bigint")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows are one range
    try:
        out = lk.as_of_lookup(src, lkp, "k", "ts", "valid_from", ["seq", "entry_id"], ["entry_id"])
        assert spark.read.parquet(*{p.rsplit("/", 1)[0] for p in out.inputFiles()}).where("key = 'hot'").select("part").distinct().count() > 3
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    got = {r["id"]: r["entry_id"] for r in out.collect()}
    assert got == {i: 2 if k == "late" else int(ts >= at(50)) for i, k, ts in source if k == "hot" or ts >= at(90)}


def test_more_rows_are_put_in_order_by_more_tasks(spark, monkeypatch):
    start = dt.datetime(2024, 1, 1)
    rows = [(f"k{i % 3 if i % 5 else 0}", start + dt.timedelta(hours=7 * i), i, (i // 40) % 3 or None) for i in range(1200)]
    want = {}
    for key, time, _, state in rows:
        own = want.setdefault(key, [])
        if own and own[-1][2] == state:
            own[-1][3] += 1
        else:
            if own:
                own[-1][1] = time
            own.append([time, None, state, 1])
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, id int, state int")
    monkeypatch.setattr(history, "TASK_ROWS", 50)
    got = history.state_periods(df, "k", "t", ["state"], "id")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(((k, *p) for k, own in want.items() for p in own), key=str)
    assert got.rdd.getNumPartitions() == 1200 // 50 + 1

"""Column expressions, run intervals and spec routing on small built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedyard.functions import text, times
from feedyard.operators import checks
from feedyard.operators import manifest as mf

UTC = dt.timezone.utc


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_strip_removes_every_unicode_white_space(spark):
    assert one(spark, text.strip_ws("v"), " \t 12 34　\r\n") == "12 34"
    assert one(spark, text.is_blank("v"), "  \t") is True
    assert one(spark, text.strip_ws("v"), None) is None


def test_format_and_truncate_treats_null_as_empty(spark):
    df = spark.createDataFrame([(None, None), (" Ann ", "x" * 150)], "f string, l string")
    out = [r[0] for r in df.select(text.format_and_truncate("f", "l", 100)).collect()]
    assert out == [" ", "Ann " + "x" * 100]


def test_encodings(spark):
    assert one(spark, text.encode_text("v", "utf-16le"), "aé") == bytearray(b"a\x00\xe9\x00")
    assert one(spark, text.encode_text("v", "latin-1"), "é") == bytearray(b"\xe9")
    with pytest.raises(Exception):
        one(spark, text.encode_text("v", "latin-1"), "Ł")


@pytest.mark.parametrize("value, expected", [
    ("20240229235959", dt.datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC)),
    ("20240101120000.5", dt.datetime(2024, 1, 1, 12, 0, 0, 500000, tzinfo=UTC)),
    ("20240101120000.123456", dt.datetime(2024, 1, 1, 12, 0, 0, 123456, tzinfo=UTC)),
    ("20240231120000", None),
    ("20240101120060", None),
    ("20240101120000.", None),
    ("20240101120000.1234567", None),
    ("2024-04-01 10:00:00", None),
    ("", None),
    ("N/A", None),
])
def test_parse_compact_time(spark, value, expected):
    got = one(spark, times.parse_compact_time("v"), value)
    if expected is None:
        assert got is None
    else:
        assert got.replace(tzinfo=UTC) == expected.replace(tzinfo=UTC)


@pytest.mark.parametrize("ts, start", [
    (dt.datetime(2024, 1, 2, 12, 0, 0), dt.datetime(2024, 1, 1, 12)),
    (dt.datetime(2024, 1, 2, 12, 0, 0, 1), dt.datetime(2024, 1, 2, 12)),
    (dt.datetime(2024, 1, 2, 11, 59, 59), dt.datetime(2024, 1, 1, 12)),
    (dt.datetime(2024, 1, 1, 12, 0, 1), dt.datetime(2024, 1, 1, 12)),
])
def test_intervals_are_right_closed(spark, ts, start):
    got = one(spark, times.interval_start_of(F.col("v")), ts.replace(tzinfo=UTC), "v timestamp")
    assert got == start


def test_est_ignores_daylight_saving(spark):
    assert one(spark, times.est_text("v"), dt.datetime(2024, 7, 1, 12, 0, 0, 999, tzinfo=UTC),
               "v timestamp") == "2024-07-01 07:00:00"


def test_truncate_to_second_keeps_type(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 1, 2, 3, 999999),)], "v timestamp_ntz")
    out = df.select(times.truncate_to_second("v").alias("t"))
    assert out.schema["t"].dataType.typeName() == "timestamp_ntz"
    assert out.first()["t"] == dt.datetime(2024, 1, 1, 1, 2, 3)


def manifest_fixture(spark):
    rows = [("feed", "/in/P_0.ZIP", "P_0.ZIP", dt.datetime(2024, 1, 1, 12, 0, 0)),
            ("feed", "/in/P_1.ZIP", "P_1.ZIP", dt.datetime(2024, 1, 2, 12, 0, 0)),
            ("feed", "/in/notes.txt", "notes.txt", dt.datetime(2024, 1, 1, 18, 0, 0)),
            ("feed", "/in/P_2.ZIP", "P_2.ZIP", dt.datetime(2024, 1, 2, 12, 0, 1))]
    files = spark.createDataFrame([(f, p, n, t.replace(tzinfo=UTC)) for f, p, n, t in rows],
                                  "feed string, path string, name string, file_time timestamp")
    specs = spark.createDataFrame([(1, "feed", "^P.*ZIP$"), (2, "feed", "^P.*ZIP$"), (3, "feed", None)],
                                  "spec_id bigint, feed string, search_expr string")
    return files, specs


def test_interval_selection_and_routing(spark):
    files, specs = manifest_fixture(spark)
    lo, hi = dt.datetime(2024, 1, 1, 12, tzinfo=UTC), dt.datetime(2024, 1, 2, 12, tzinfo=UTC)
    selected = files.where(mf.in_interval(F.col("file_time"), lo, hi))
    routed = sorted((r["name"], r["spec_id"]) for r in mf.route(selected, specs).collect())
    assert routed == [("P_1.ZIP", 1), ("P_1.ZIP", 2), ("notes.txt", 3)]
    only = sorted((r["name"], r["spec_id"]) for r in mf.route(files, specs, only_catch_all=True).collect())
    assert only == [("notes.txt", 3)]


def test_mirror_pairs_compare_exact_names(spark):
    files, _ = manifest_fixture(spark)
    held = spark.createDataFrame([("t1", "P_0.ZIP"), ("t1", "p_1.zip"), ("t1", "P_0.ZIP "), ("t2", "other")],
                                 "target string, name string")
    pairs = mf.mirror_pairs(files.select("name"), held)
    assert pairs.where(~F.col("present")).count() == 7
    assert sorted(map(tuple, mf.pending_names(files.select("name"), held).collect())) == [("t1", 3), ("t2", 4)]


def test_routing_and_mirroring_take_any_number_of_specs_and_targets(spark):
    files, _ = manifest_fixture(spark)
    n = 10_001
    specs = spark.range(n).select(F.col("id").alias("spec_id"), F.lit("feed").alias("feed"),
                                  F.format_string("^P_%d\\.ZIP$", "id").alias("search_expr"))
    assert sorted((r["name"], r["spec_id"]) for r in mf.route(files, specs).collect()) == [
        ("P_0.ZIP", 0), ("P_1.ZIP", 1), ("P_2.ZIP", 2)]
    held = spark.range(n).select(F.format_string("t%d", "id").alias("target"), F.lit("P_0.ZIP").alias("name"))
    assert mf.mirror_pairs(files.select("name"), held).where("NOT present").count() == 3 * n


def test_readiness_is_first_cell_equal_to_one(spark):
    assert checks.readiness(spark.createDataFrame([(1,)], "c int")).first()["ready"] is True
    assert checks.readiness(spark.createDataFrame([(2,)], "c int")).first()["ready"] is False
    assert checks.readiness(spark.createDataFrame([], "c int")).first()["ready"] is False


def test_reconcile_fails_on_mismatch():
    assert checks.reconcile(3, 3)["ok"] is True
    with pytest.raises(RuntimeError):
        checks.reconcile(3, 2)

"""File jobs: round trips, unsafe archive members, keys, idempotent reruns and listings."""

import datetime as dt
import hashlib
import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from feedyard.operators import filejobs as fj
from feedyard.operators.workbook_sink import write_workbooks
from feedyard.sources.workbooks import read_workbooks


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="feedyard-files-")


def payloads(spark, items):
    return spark.createDataFrame(items, "path string, name string, content binary")


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", compression=compression) as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def test_zip_then_unzip_gives_back_the_bytes(spark, work):
    items = [("/a/MTR_20240101_1.csv", "MTR_20240101_1.csv", b"x,y\n1,2\n"),
             ("/a/MTR_20240101_2.csv", "MTR_20240101_2.csv", b""),
             ("/b/MTR_20240102_1.csv", "MTR_20240102_1.csv", bytes(range(256))),
             ("/b/MTR_20240102_1.csv", "MTR_20240102_1.csv", bytes(range(256)))]
    df = payloads(spark, items).withColumn("archive", fj.archive_of("name"))
    report = fj.zip_files(df, work + "/zips", work + "/r1")
    assert sorted((r["archive"], r["member"]) for r in report.collect()) == [
        ("MTR_20240101.zip", "MTR_20240101_1.csv"), ("MTR_20240101.zip", "MTR_20240101_2.csv"),
        ("MTR_20240102.zip", "MTR_20240102_1.csv")]
    archives = fj.read_files(spark, work + "/zips").select("path", "content")
    members = fj.zip_members(archives).collect()
    got = sorted((m["member"], m["sha256"]) for m in members)
    want = sorted({(n, hashlib.sha256(c).hexdigest()) for _, n, c in items})
    assert got == want
    with zipfile.ZipFile(os.path.join(work, "zips", "MTR_20240102.zip")) as zf:
        assert all(i.compress_type == zipfile.ZIP_STORED for i in zf.infolist())


def test_unzip_refuses_members_that_escape(spark, work):
    # Made-up archive with members that try to leave the target folder.
    data = make_zip([("ok.csv", b"1"), ("../evil.csv", b"2"), ("/abs.csv", b"3"), ("sub/../../x.csv", b"4"),
                     ("dir/", b""), ("dir/in.csv", b"5")])
    stored = make_zip([("s.csv", b"same")], zipfile.ZIP_STORED)
    df = payloads(spark, [("/r/A.ZIP", "A.ZIP", data), ("/r/B.ZIP", "B.ZIP", stored)])
    report = {(r["path"], r["member"]): r["status"] for r in fj.unzip_files(df, work + "/out", work + "/r").collect()}
    assert report == {("/r/A.ZIP", "ok.csv"): "extracted", ("/r/A.ZIP", "../evil.csv"): "rejected",
                      ("/r/A.ZIP", "/abs.csv"): "rejected", ("/r/A.ZIP", "sub/../../x.csv"): "rejected",
                      ("/r/A.ZIP", "dir/in.csv"): "extracted", ("/r/B.ZIP", "s.csv"): "extracted"}
    written = sorted(os.path.relpath(os.path.join(d, f), work + "/out") for d, _, fs in os.walk(work + "/out") for f in fs)
    assert written == ["r/A.ZIP/dir/in.csv", "r/A.ZIP/ok.csv", "r/B.ZIP/s.csv"]
    assert not os.path.exists(os.path.join(work, "evil.csv"))


def test_encrypt_then_decrypt_and_wrong_key(spark, work):
    key = bytes(range(32))  # made-up test key
    df = payloads(spark, [("/m/MTR_1.csv", "MTR_1.csv", b"secret rows\n"), ("/m/MTR_2.csv", "MTR_2.csv", b"")])
    enc = fj.encrypt_files(df, work + "/enc", key, work + "/r1")
    assert sorted((r["encrypted_name"], r["n_bytes"]) for r in enc.collect()) == [("MTR_1.csv.enc", 12), ("MTR_2.csv.enc", 0)]
    files = fj.read_files(spark, work + "/enc", r"\.enc$")
    bad = fj.decrypt_files(files, work + "/bad", bytes(32), work + "/r2")
    assert {r["status"] for r in bad.collect()} == {"failed"}
    with pytest.raises(ValueError):
        fj.decrypt_files(files, work + "/plain", key, work + "/r3", remove_sources=True)
    good = fj.decrypt_files(files, work + "/plain", key, work + "/r3", remove_sources=True, owned_root=work + "/enc")
    assert sorted((r["name"], r["n_bytes"]) for r in good.collect()) == [("MTR_1.csv", 12), ("MTR_2.csv", 0)]
    assert open(os.path.join(work, "plain", "MTR_1.csv"), "rb").read() == b"secret rows\n"
    assert not os.listdir(os.path.join(work, "enc")) or all(n.startswith(".") for n in os.listdir(work + "/enc"))


def test_copy_skips_held_names_and_fails_with_nothing_to_copy(spark, work):
    df = payloads(spark, [("/r/A", "A", b"1"), ("/r/B", "B", b"22"), ("/r/B", "B", b"22")])
    held = spark.createDataFrame([("B",)], "name string")
    rep = {r["name"]: (r["status"], r["n_bytes"]) for r in fj.copy_files(df, work + "/t", work + "/r", held).collect()}
    assert rep == {"A": ("copied", 1), "B": ("skipped", None)}
    with pytest.raises(fj.NoFilesError):
        fj.copy_files(df.where("name = 'B'"), work + "/t2", work + "/r2", held)


def test_move_deletes_source_only_after_copy(spark, work):
    src = os.path.join(work, "staging", "x.csv")
    os.makedirs(os.path.dirname(src))
    with open(src, "wb") as f:
        f.write(b"abc")
    manifest = spark.createDataFrame([("/in/x.csv", "x.csv", src)], "path string, name string, source_uri string")
    rep = fj.move_files(manifest, work + "/archive", work + "/r", owned_root=work + "/staging").first()
    assert rep["status"] == "moved" and rep["n_bytes"] == 3
    assert not os.path.exists(src)
    assert open(os.path.join(work, "archive", "x.csv"), "rb").read() == b"abc"


def test_move_keeps_sources_outside_the_runs_own_folder(spark, work):
    src = os.path.join(work, "elsewhere", "y.csv")
    os.makedirs(os.path.dirname(src))
    with open(src, "wb") as f:
        f.write(b"kept")
    manifest = spark.createDataFrame([("/in/y.csv", "y.csv", "file:" + src)], "path string, name string, source_uri string")
    rep = fj.move_files(manifest, work + "/archive2", work + "/r2", owned_root=work + "/staging").first()
    assert rep["status"] == "copied" and rep["n_bytes"] == 4
    assert open(src, "rb").read() == b"kept"
    assert open(os.path.join(work, "archive2", "y.csv"), "rb").read() == b"kept"


def test_files_that_share_a_name_are_each_reported_and_none_is_lost(spark, work):
    df = payloads(spark, [("/a/X", "X", b"1"), ("/b/X", "X", b"22"), ("/b/Y", "Y", b"3")])
    want = {"/a/X": "copied", "/b/X": "error", "/b/Y": "copied"}
    copied = fj.copy_files(df, work + "/t", work + "/copied").collect()
    assert len(copied) == 3 and {r["path"]: r["status"] for r in copied} == want
    assert fj.read_bytes(work + "/t/X") == b"1"

    fj.store_report(fj.stage_payloads(df, work + "/staging"), work + "/staged")
    manifest = df.select("path", "name", F.concat(F.lit(work + "/staging"), "path").alias("source_uri"))
    moved = fj.move_files(manifest, work + "/archive", work + "/moved", owned_root=work + "/staging").collect()
    assert {r["path"]: r["status"] for r in moved} == {"/a/X": "moved", "/b/X": "error", "/b/Y": "moved"}
    assert fj.read_bytes(work + "/staging/b/X") == b"22" and not fj.exists(work + "/staging/a/X")

    key = bytes(16)
    sealed = fj.encrypt_files(df, work + "/sealed", key, work + "/encrypted").collect()
    assert {r["path"]: r["status"] for r in sealed} == {"/a/X": "written", "/b/X": "error", "/b/Y": "written"}


def test_archives_that_share_a_name_keep_their_members_apart(spark, work):
    df = payloads(spark, [(f"/{d}/X.ZIP", "X.ZIP", make_zip([("m.csv", d.encode())])) for d in "ab"])
    assert fj.unzip_files(df, work + "/out", work + "/r").where("status = 'extracted'").count() == 2
    assert [fj.read_bytes(f"{work}/out/{d}/X.ZIP/m.csv") for d in "ab"] == [b"a", b"b"]


def test_mirroring_copies_the_bytes_to_every_target(spark, work):
    pairs = spark.createDataFrame([("t1", "X"), ("t2", "X"), ("t2", "gone")], "target string, name string")
    data = payloads(spark, [("/a/X", "X", b"1")])
    report = fj.copy_to_targets(pairs, data, {"t1": work + "/one"}, work + "/others", work + "/r").collect()
    assert {(r["target"], r["name"]): r["status"] for r in report} == {
        ("t1", "X"): "copied", ("t2", "X"): "copied", ("t2", "gone"): "not_fetched"}
    assert fj.read_bytes(work + "/one/X") == b"1"
    assert fj.read_files(spark, work + "/others").first()["content"] == b"1"


def test_land_latest_wins_and_rerun_changes_nothing(spark, work):
    def t(hour):
        return dt.datetime(2024, 3, 1, hour, tzinfo=dt.timezone.utc)

    rows = [("k1", "/a/f", t(1), b"old"), ("k1", "/b/f", t(2), b"new"), ("k1", "/b/f", t(2), b"new"),
            ("k2", "/c/g", t(3), b"g")]
    df = spark.createDataFrame(rows, "key string, path string, fetched_at timestamp, content binary")
    for run in range(2):
        rep = {r["key"]: r["path"] for r in fj.land_latest(df, work + "/land", work + f"/r{run}").collect()}
        assert rep == {"k1": "/b/f", "k2": "/c/g"}
        assert open(os.path.join(work, "land", "k1"), "rb").read() == b"new"


def test_listing_keeps_hidden_and_empty_files(spark, work):
    folder = os.path.join(work, "listing")
    os.makedirs(os.path.join(folder, "sub"))
    for name, data in [("a.csv", b"12"), ("_b", b""), (".c", b"3"), ("sub/d", b"4")]:
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    got = sorted((r["name"], r["size"]) for r in fj.list_directory(spark, folder).collect())
    assert got == [(".c", 1), ("_b", 0), ("a.csv", 2)]


def test_workbooks_round_trip_odd_text(spark, work):
    # Made-up cell values: blanks, padding, control characters, escapes and non-Latin text.
    values = ["", "  padded  ", "tab\tand\nnewline", "cr\rinside", "_x0041_ literal", "<&>\"'", "Łódź 東京", "\x01ctl"]
    rows = [("f1", i, v, "x") for i, v in enumerate(values)] + [("f2", 0, "only", "")]
    df = spark.createDataFrame(rows, "f string, i int, a string, b string").withColumn("_b", F.concat("f", F.lit(".xlsx")))
    rep = write_workbooks(df.withColumn("_s", F.lit("data")), work + "/books", work + "/r", "_b", "_s", ["i"],
                          ["a", "b"], leading_sheets={"cover": [["cover text"]]})
    assert sorted(tuple(r) for r in rep.collect()) == [("f1.xlsx", "data", len(values)), ("f2.xlsx", "data", 1)]
    back = read_workbooks(spark, work + "/books", "data", ["a", "b"])
    assert sorted(tuple(r) for r in back.collect()) == sorted((f, a, b) for f, _, a, b in rows)


def test_workbook_sheets_split_at_the_row_limit(spark, work):
    df = spark.createDataFrame([("w.xlsx", "s", i) for i in range(7)], "w string, s string, i int")
    rep = write_workbooks(df, work + "/books", work + "/r", "w", "s", ["i"], ["i"], max_rows=3)
    assert sorted(tuple(r) for r in rep.collect()) == [("w.xlsx", "s", 3), ("w.xlsx", "s_2", 3), ("w.xlsx", "s_3", 1)]


def test_a_damaged_member_leaves_the_others(spark, work):
    # A made-up archive in which one member's bytes were changed after packing.
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in (("good.csv", "a,b\n1,2\n"), ("bad.csv", "DAMAGED HERE"), ("last.csv", "x")):
            zf.writestr(name, data)
    df = spark.createDataFrame([("in/a.zip", buf.getvalue().replace(b"DAMAGED", b"damaged"))], "path string, content binary")
    report = {r["member"]: r["status"] for r in fj.unzip_files(df, work + "/out", work + "/report").collect()}
    assert report == {"good.csv": "extracted", "bad.csv": "error", "last.csv": "extracted"}
    assert {r["member"] for r in fj.member_lines(df).collect()} == {"good.csv", "last.csv"}


def test_member_lines_keep_every_line_of_a_long_member(spark):
    # A made-up archive: one member longer than a line batch, one short member
    # with a CRLF line, and a member path that escapes the archive folder.
    n = fj.MEMBER_LINE_BATCH + 4000
    long_text = "\n".join(f"{i},x" for i in range(n))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("big.csv", long_text)
        zf.writestr("small.csv", "a\r\nb\n")
        zf.writestr("../escape.csv", "no")
    df = spark.createDataFrame([("in/a.zip", buf.getvalue())], "path string, content binary")
    lines = fj.member_lines(df)
    got = lines.groupBy("member").agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("lo"),
                                      F.max("line_no").alias("hi"), F.count_distinct("line_no").alias("k"))
    assert sorted(tuple(r) for r in got.collect()) == [("big.csv", n, 1, n, n), ("small.csv", 3, 1, 3, 3)]
    tail = lines.where((F.col("member") == "big.csv") & (F.col("line_no") == n)).select("line").first()[0]
    assert tail == f"{n - 1},x"


def test_within_matches_whole_folders_only():
    assert fj.within("/w/staging/a.csv", "/w/staging")
    assert fj.within("file:/w/staging/sub/a.csv", "/w/staging/")
    assert fj.within("/w/staging/a.csv", "file:///w/staging")
    assert not fj.within("/w/staging2/a.csv", "/w/staging")
    assert not fj.within("/w/staging", "/w/staging")
    assert not fj.within("/w/staging/../other/a.csv", "/w/staging")

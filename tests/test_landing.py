"""Landing and importing feed files: against plain Python versions, and on made-up runs that meet on a key."""

import csv
import datetime as dt
import hashlib
import io
import os
import re
import zipfile

import pytest
from pyspark.sql import functions as F

from feedyard.operators import landing
from feedyard.plans import feeds
from tests.compare import duck

UTC = dt.timezone.utc
NAMES = ["AccountNumber", "Cycle", "FirstName", "LastName", "Address"]


def expected_landing(spark, tables):
    """The winner of each key with its bytes, worked out file by file."""
    latest = {}
    for path, fetched_at, content in duck(tables).execute("SELECT path, fetched_at, content FROM fetched_files").fetchall():
        if path not in latest or fetched_at > latest[path][0]:
            latest[path] = fetched_at, bytes(content)
    landed = {}
    for r in feeds.plan_backfill(spark, tables).collect():
        if r.path not in latest or r.gpg_decrypt:
            continue
        content, parts = latest[r.path][1], []
        if r.unzip:
            try:
                archive = zipfile.ZipFile(io.BytesIO(content))
                parts = [(i, m.filename, archive.read(m)) for i, m in enumerate(archive.infolist()) if not m.is_dir()]
            except Exception:
                continue
            parts = [p for p in parts if not p[1].startswith("/") and ".." not in p[1].split("/")]
        else:
            parts = [(0, None, content)]
        for number, member, data in parts:
            key = r.landing_dir + "/" + (member or r.name).rsplit("/", 1)[-1]
            rank = (r.interval_start, r.file_time, r.path.encode(), r.spec_id, number)
            if key not in landed or rank > landed[key][0]:
                landed[key] = rank, r, member, data
    return landed


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landing_and_import_equal_a_plain_version(spark, data_root, tmp_path, folder):
    tables, root = os.path.join(data_root, folder), str(tmp_path / "landing")
    want = expected_landing(spark, tables)
    got = feeds.land_feed_files(spark, tables, root).collect()
    assert len(got) == len(want) > 0
    for r in got:
        _, plan, member, data = want[r.landing_key]
        assert (r.spec_id, r.path, r.interval_start, r.member) == (plan.spec_id, plan.path, plan.interval_start, member)
        assert (r.n_bytes, r.sha256) == (len(data), hashlib.sha256(data).hexdigest())
        assert (tmp_path / "landing" / r.landing_key.lstrip("/")).read_bytes() == data

    rows = []
    for key, (_, plan, _, data) in want.items():
        pattern = plan.unzipped_search_expr or plan.search_expr
        if not plan.import_file or not pattern or not re.search(pattern, key.rsplit("/", 1)[-1]):
            continue
        lines, own = [x.removesuffix("\r") for x in data.decode().split("\n")], []
        if key.endswith(".dat"):
            own = [[x[0:12], x[12:15], x[15:30], x[30:50], x[50:90]] for x in lines if x]
        else:
            records = [r for r in csv.reader(io.StringIO("\n".join(lines), newline="")) if r]
            own = [(r + [""] * 5)[:5] for r in records[1:] if len(r) <= 5]
            assert not records or records[0] == NAMES
        rows += [(plan.spec_id, key, plan.interval_start.strftime(plan.output_date_format), *r) for r in own]
    dest = str(tmp_path / "imported")
    for _ in range(2 if folder == "odd" else 1):
        imported = feeds.import_feed_files(spark, tables, root, dest, str(tmp_path / "aside"))
        assert imported.columns == ["spec_id", "landing_key", "file_date", *NAMES]
        assert sorted(map(tuple, imported.collect())) == sorted(rows)


def make_zip(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, data in members:
            archive.writestr(name, data)
    return out.getvalue()


def test_runs_in_any_order_leave_the_same_files(spark, tmp_path):
    # Made-up files: archives that hold the same names, one that escapes its folder, one cut short, one that needs a key.
    first, second = make_zip([("in/A.CSV", b"one"), ("B.CSV", b"b"), ("../C.CSV", b"no")]), make_zip([("A.CSV", b"two"), ("x/A.CSV", b"three")])
    day = [dt.datetime(2024, 3, d, 12, tzinfo=UTC) for d in (1, 2, 3)]
    fetched = spark.createDataFrame(
        [("/1.ZIP", day[0], first[:40]), ("/1.ZIP", day[1], first), ("/1.ZIP", day[1], first), ("/2.ZIP", day[1], second), ("/cut.ZIP", day[1], second[:50]), ("/k.gpg", day[1], b"secret")],
        "path string, fetched_at timestamp, content binary")
    files = [(0, "/1.ZIP", True, False), (1, "/2.ZIP", True, False), (0, "/cut.ZIP", True, False), (1, "/k.gpg", False, True), (1, "/gone.csv", False, False), (0, "/1.ZIP", False, False)]
    plan = spark.createDataFrame([(day[d], day[d] + dt.timedelta(hours=1), 7, path, path[1:], "/land", unzip, key) for d, path, unzip, key in files],
                                 "interval_start timestamp, file_time timestamp, spec_id bigint, path string, name string, landing_dir string, unzip boolean, gpg_decrypt boolean")
    for order in ([0, 1], [1, 0, 0]):
        root = str(tmp_path / f"root{len(order)}")
        for number, d in enumerate(order):
            work = f"{root}-run{number}"
            state = landing.land_files(plan.where(F.col("interval_start") == day[d]), fetched, root, work)
        assert {r.landing_key: r.member for r in state.collect()} == {"/land/A.CSV": "x/A.CSV", "/land/B.CSV": "B.CSV", "/land/1.ZIP": None}
        assert {f.name: f.read_bytes() for f in (tmp_path / os.path.basename(root) / "land").iterdir()} == {"A.CSV": b"three", "B.CSV": b"b", "1.ZIP": first}
        problems = {r.path: r.problem for d in (0, 1) for r in spark.read.parquet(f"{root}-run{order.index(d)}/problems").collect()}
        assert problems == {"/1.ZIP": "rejected", "/cut.ZIP": "unreadable", "/k.gpg": "decrypt_failed", "/gone.csv": "not_fetched"}


def test_many_small_files_are_landed_by_several_tasks(spark, tmp_path):
    # Made-up files of a few bytes each.
    day, root, work = dt.datetime(2024, 3, 1, 12, tzinfo=UTC), str(tmp_path / "root"), str(tmp_path / "work")
    fetched = spark.createDataFrame([(f"/{i}.csv", day, b"%d" % i) for i in range(60)], "path string, fetched_at timestamp, content binary")
    plan = fetched.select(F.col("fetched_at").alias("interval_start"), F.col("fetched_at").alias("file_time"), F.lit(7).cast("bigint").alias("spec_id"), "path",
                          F.substring("path", 2, 99).alias("name"), F.lit("/land").alias("landing_dir"), F.lit(False).alias("unzip"), F.lit(False).alias("gpg_decrypt"))
    state = landing.land_files(plan, fetched, root, work)
    assert {r.landing_key: r.n_bytes for r in state.collect()} == {f"/land/{i}.csv": len(str(i)) for i in range(60)}
    written = spark.read.parquet(f"{work}/written").select("landing_key", F.input_file_name().alias("file"))
    assert written.count() == 60 and written.select("file").distinct().count() > 4

"""Streaming jobs across stops and restarts: nothing lost, nothing delivered or counted twice."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq


from feedyard.operators import lookup as lk
from feedyard.plans import streams
from feedyard.streaming import jobs
from tests.compare import spark_rows

UTC = dt.timezone.utc
LISTING = ("feed string, path string, name string, kind string, size bigint, mtime timestamp, modify string, "
           "listed_at timestamp")


def t(day, hour=0):
    return dt.datetime(2024, 3, day, hour, tzinfo=UTC)


# Made-up listing polls: repeats, a late file with an old time, an FTP time, a directory.
POLLS = [
    [("f", "/a/1", "1", "file", 10, t(2, 1), None, t(2, 2)), ("f", "/a/2", "2", "file", 5, t(2, 3), None, t(2, 4)),
     ("f", "/a", "a", "dir", None, None, None, t(2, 4))],
    [("f", "/a/1", "1", "file", 10, t(2, 1), None, t(2, 2)), ("f", "/a/2", "2", "file", 7, t(2, 3), None, t(3, 4)),
     ("f", "/a/old", "old", "file", 1, t(1, 1), None, t(9, 1))],
    [("g", "/g/x", "x", "file", 3, None, "20240304101010", t(4, 12)),
     ("g", "/g/y", "y", "file", 3, None, "bad", t(4, 13))],
]


ARROW_LISTING = pa.schema([("feed", pa.string()), ("path", pa.string()), ("name", pa.string()),
                           ("kind", pa.string()), ("size", pa.int64()), ("mtime", pa.timestamp("us", "UTC")),
                           ("modify", pa.string()), ("listed_at", pa.timestamp("us", "UTC"))])


def write_file(root, name, rows, schema):
    """One Parquet file per arrival, as a feed would drop it."""
    os.makedirs(root, exist_ok=True)
    path = os.path.join(root, name)
    if not os.path.exists(path):
        table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
        pq.write_table(table, path)


def write_polls(spark, root, upto):
    for i, rows in enumerate(POLLS[:upto]):
        write_file(root, f"poll_{i}.parquet", rows, ARROW_LISTING)


def test_new_files_are_delivered_once_across_restarts(spark):
    work = tempfile.mkdtemp(prefix="feedyard-stream-")
    src = os.path.join(work, "src")
    schema = spark.createDataFrame([], LISTING).schema
    for upto in (1, 2, 3, 3):
        write_polls(spark, src, upto)
        out = jobs.deliver_new_files(spark, src, schema, work + "/ckpt", work + "/sink", max_files_per_trigger=1)
    got = sorted((r["feed"], r["path"], r["first_listed_at"].replace(tzinfo=UTC)) for r in out.collect())
    assert got == [("f", "/a/1", t(2, 2)), ("f", "/a/2", t(2, 4)), ("f", "/a/old", t(9, 1)),
                   ("g", "/g/x", t(4, 12)), ("g", "/g/y", t(4, 13))]


def test_interval_counts_survive_restarts(spark):
    work = tempfile.mkdtemp(prefix="feedyard-stream-")
    src = os.path.join(work, "src")
    schema = spark.createDataFrame([], LISTING).schema
    for upto in (1, 2, 3):
        write_polls(spark, src, upto)
        out = jobs.count_files_per_interval(spark, src, schema, work + "/ckpt", work + "/sink", t(1, 12))
    got = sorted((r["feed"], r["interval_start"].replace(tzinfo=UTC), r["n_files"]) for r in out.collect())
    assert got == [("f", t(1, 12), 2), ("g", t(3, 12), 1)]


def test_lookup_load_stream_matches_batch(spark):
    work = tempfile.mkdtemp(prefix="feedyard-stream-")
    src = os.path.join(work, "src")
    schema = "id bigint, k string"
    batches = [[(1, "a"), (2, "b")], [(3, "c"), (3, "c"), (4, None)]]
    lookup = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 1, None)], "k string, seq int, v string")
    for i, rows in enumerate(batches):
        write_file(src, f"part_{i}.parquet", rows, pa.schema([("id", pa.int64()), ("k", pa.string())]))
        out = jobs.lookup_load_stream(spark, src, spark.createDataFrame([], schema).schema, lookup, ["k"],
                                      ["seq", "v"], ["v"], work + "/ckpt", work + "/sink")
    got = sorted((r["id"], r["v"], r[lk.MATCHED]) for r in out.collect())
    assert got == [(1, "x", True), (2, None, True), (3, None, False), (3, None, False), (4, None, False)]


def test_a_file_whose_time_changes_moves_to_its_new_interval(spark):
    work = tempfile.mkdtemp(prefix="feedyard-stream-")
    src = os.path.join(work, "src")
    schema = spark.createDataFrame([], LISTING).schema
    write_polls(spark, src, 2)
    jobs.count_files_per_interval(spark, src, schema, work + "/ckpt", work + "/sink", t(1, 12), max_files_per_trigger=1)
    # Made-up later polls: one file was written again, another now has a time that can't be read.
    later = [("f", "/a/1", "1", "file", 12, t(5, 1), None, t(5, 2)), ("f", "/a/2", "2", "file", 12, None, "bad", t(5, 2))]
    write_file(src, "later.parquet", later, ARROW_LISTING)
    out = jobs.count_files_per_interval(spark, src, schema, work + "/ckpt", work + "/sink", t(1, 12))
    assert sorted((r["interval_start"].replace(tzinfo=UTC), r["n_files"]) for r in out.collect()) == [(t(1, 12), 1), (t(4, 12), 1)]


def test_tables_stored_as_folders_stream_like_single_files(spark, small, tmp_path):
    for name in ("inbound_listing", "account_records", "account_directory"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (streams.stream_new_files, streams.stream_interval_counts, streams.stream_lookup_load):
        rows = spark_rows(job(spark, small))
        assert rows[1] and rows == spark_rows(job(spark, str(tmp_path)))

"""Files delivered to several targets, on small rows made up for these tests."""

import csv
import datetime as dt
import hashlib
import io
import os
import random
import struct
import zipfile
import zlib

from pyspark.sql import functions as F

from feedyard.operators import deliveries

KEY = b"0123456789abcdef"
SCHEMA = "id long, area string, note string, at timestamp_ntz"


def opened(spark, path):
    """The zip archive in an encrypted file, by decrypting its frames one by one."""
    data, frames = open(path, "rb").read(), []
    while data:
        place, size = struct.unpack_from(deliveries.FRAME, data)
        frames.append((place, f"{os.path.basename(path)[:-8]}:{place}", data[deliveries.FRAME_BYTES : deliveries.FRAME_BYTES + size]))
        data = data[deliveries.FRAME_BYTES + size :]
    assert frames == sorted(frames)
    plain = spark.createDataFrame(frames, "place long, known string, piece binary").select(
        "place", F.aes_decrypt("piece", F.lit(KEY), F.lit("GCM"), F.lit("DEFAULT"), F.col("known")))
    return zipfile.ZipFile(io.BytesIO(b"".join(bytes(r[1]) for r in sorted(plain.collect()))))


def places(spark, tmp_path):
    return spark.createDataFrame([(t, f"{tmp_path}/{t}") for t in ("east", "west")], "target string, root string")


def deliver(spark, rows, tmp_path, work):
    name = F.concat(F.lit("area_"), "area", F.lit(".csv"))
    got = deliveries.deliver(spark.createDataFrame(rows, SCHEMA), name, ["id"], places(spark, tmp_path), KEY, f"{tmp_path}/{work}")
    return {(r.target, r.file_name): r for r in got.collect()}


def test_checksums_of_pieces_join():
    rng = random.Random(1)
    for size in (0, 1, 7, 300, 70_000):
        a, b = rng.randbytes(11), rng.randbytes(size)
        assert deliveries.joined_crc(zlib.crc32(a), zlib.crc32(b), size) == zlib.crc32(a + b)


def test_a_large_group_is_one_ordered_archive_of_many_pieces(spark, tmp_path):
    rng = random.Random(2)
    notes = ["plain", " padded ", 'a "quoted" word', "comma, here", "two\nlines", "", None, "é" * 50]
    at = [None, dt.datetime(2024, 1, 2, 3, 4, 5), dt.datetime(2024, 1, 2, 3, 4, 5, 60)]
    rows = [(i, "N" if i % 10 else "S", rng.choice(notes) if i % 5000 else rng.randbytes(400_000).hex(), rng.choice(at)) for i in range(20_000)]
    rows += [rows[17]] * 3
    shuffled = rng.sample(rows, len(rows))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows end up in one task
    try:
        got = deliver(spark, shuffled, tmp_path, "first")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert set(got) == {(t, f"area_{a}.csv.zip.enc") for t in ("east", "west") for a in "NS"}
    for (target, name), row in got.items():
        archive = opened(spark, f"{tmp_path}/{target}/{name}")
        assert archive.testzip() is None and archive.namelist() == [name[:-8]]
        text = archive.read(name[:-8])
        wanted = sorted((r for r in rows if r[1] == name[5]), key=lambda r: r[0])
        stamp = lambda t: "" if t is None else t.isoformat(" ")
        csv.field_size_limit(1 << 24)
        assert list(csv.reader(io.StringIO(text.decode(), newline=""))) == [["id", "area", "note", "at"]] + [[str(i), a, n or "", stamp(t)] for i, a, n, t in wanted]
        assert (row.status, row.n_rows, row.csv_sha256) == ("delivered", len(wanted), hashlib.sha256(text).hexdigest())
    assert spark.read.parquet(f"{tmp_path}/first/pieces").where("file = 'area_N.csv'").select(F.col("place").bitwiseAND(~0xFFFFFFFF)).distinct().count() > 1


def test_a_second_delivery_replaces_files_and_leaves_no_others(spark, tmp_path):
    deliver(spark, [(1, "N", "old", None)], tmp_path, "first")
    got = deliver(spark, [(1, "N", "new", None), (2, "a/b", "x", None)], tmp_path, "second")
    assert os.listdir(f"{tmp_path}/east") == ["area_N.csv.zip.enc"]
    assert opened(spark, f"{tmp_path}/east/area_N.csv.zip.enc").read("area_N.csv") == b"id,area,note,at\n1,N,new,\n"
    failed = got["east", "area_a/b.csv.zip.enc"]
    assert (failed.status, failed.csv_sha256) == ("failed", None) and "slash" in failed.error
    assert deliver(spark, [], tmp_path, "third") == {}


def test_damage_is_noticed(spark, tmp_path):
    deliver(spark, [(1, "N", "x", None)], tmp_path, "first")
    path = tmp_path / "east" / "area_N.csv.zip.enc"
    whole = path.read_bytes()
    size = struct.unpack_from(deliveries.FRAME, whole)[1] + deliveries.FRAME_BYTES
    delivered = places(spark, tmp_path).where("target = 'east'").withColumn("file", F.lit("area_N.csv"))
    digest = lambda key=KEY: deliveries.read_back(delivered, key).first().csv_sha256
    assert digest() == hashlib.sha256(b"id,area,note,at\n1,N,x,\n").hexdigest()
    assert digest(b"f" * 16) is None
    second = struct.unpack_from(deliveries.FRAME, whole, size)[1] + deliveries.FRAME_BYTES
    for damaged in (whole[:size], whole[:size] + whole[size + second :], whole[:-3] + b"abc", whole[size:]):
        path.write_bytes(damaged)
        assert digest() is None

"""Landing fetched files: unpack and decrypt as their specs say, and keep one winner for each final key.

Archives hold members of one base name, and many archives hold the same names, so it is known only after unpacking
which files meet on a key. Landing therefore goes over the bytes twice. The first pass lists what each file
holds, with digests. Winners are then chosen on these small rows, and the second pass writes only them.

A log keeps the winners of every run. A key holds the greatest entry that the log has for it, whatever order
the runs came in, so rerunning any interval leaves the landing as it was.
"""

from __future__ import annotations

import hashlib
import io
import os
import subprocess
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from typing import IO, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.operators.filejobs import join_key, member_is_unsafe, open_file, store_report, write_stream

BLOCK = 1 << 20
#: Lines or parts of files that a task holds before it hands them to Spark, about.
LINE_BATCH = 65536

#: What decides between files that meet on one key, most important first; the greatest wins.
PRECEDENCE = ["interval_start", "file_time", "path", "spec_id", "number"]


class Part(NamedTuple):
    """A file to land: its place in the archive (0 for the file itself), stored name, base name, and how to read it."""

    number: int
    member: str | None
    name: str
    open: Callable[[], IO[bytes]]


def decrypt(data: bytes, gnupg_home: str | None) -> bytes:
    """Decrypt with the ``gpg`` tool and the keyring in ``gnupg_home``; raises ``ValueError`` with the reason if that fails."""
    if gnupg_home is None:
        raise ValueError("no key is given")
    with tempfile.TemporaryDirectory() as home:
        done = subprocess.run(["gpg", "--batch", "--yes", "--quiet", "--decrypt"], input=data, capture_output=True, env=dict(os.environ, GNUPGHOME=gnupg_home or home))
    if done.returncode:
        raise ValueError((done.stderr.decode("utf-8", "replace").strip().splitlines() or ["gpg failed"])[-1])
    return done.stdout


def parts_of(name: str, content: bytes, unzip: bool, encrypted: bool, gnupg_home: str | None = None) -> Iterator[Part]:
    """The files that a fetched file gives: its members if it is to be unzipped, else itself."""

    def part(number: int, member: str | None, base: str, source: Callable[[], IO[bytes]]) -> Part:
        if not encrypted:
            return Part(number, member, base, source)
        return Part(number, member, base.rsplit(".", 1)[0], lambda: io.BytesIO(decrypt(source().read(), gnupg_home)))

    if not unzip:
        yield part(0, None, name, lambda: io.BytesIO(content))
        return
    archive = zipfile.ZipFile(io.BytesIO(content))
    for number, info in enumerate(archive.infolist(), 1):
        if not info.is_dir():
            yield part(number, info.filename, info.filename.replace("\\", "/").rsplit("/", 1)[-1], lambda info=info: archive.open(info))


def _digest(stream: IO[bytes]) -> tuple[int, str]:
    size, digest = 0, hashlib.sha256()
    while block := stream.read(BLOCK):
        size += len(block)
        digest.update(block)
    return size, digest.hexdigest()


def list_parts(files: DataFrame, gnupg_home: str | None = None) -> DataFrame:
    """What each file ``(path, name, content, unzip, gpg_decrypt)`` holds, with sizes and digests; nothing is written.

    ``problem`` says why a part can't land: ``rejected`` (its stored name leaves the folder), ``decrypt_failed``, or
    ``unreadable``, in which case nothing of the file is listed but that.
    """
    columns = ["path", "unzip", "gpg_decrypt", "number", "member", "base", "n_bytes", "sha256", "problem", "reason"]

    def listed(row) -> list[tuple]:
        own = (row.path, row.unzip, row.gpg_decrypt)
        found = []
        try:
            for part in parts_of(row.name, bytes(row.content), row.unzip, row.gpg_decrypt, gnupg_home):
                here = (*own, part.number, part.member, part.name)
                try:
                    size, digest = _digest(part.open())
                except ValueError as failed:  # from decryption; the other members may still land
                    found.append((*here, None, None, "decrypt_failed", str(failed)))
                    continue
                unsafe = part.member is not None and member_is_unsafe(part.member)
                found.append((*here, size, digest, "rejected" if unsafe else None, None))
        except Exception as broken:  # damaged archives raise errors of many kinds
            return [(*own, 0, None, row.name, None, None, "unreadable", f"{type(broken).__name__}: {broken}")]
        return found

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: list[tuple] = []
            for row in batch.itertuples(index=False):
                found += listed(row)
                if len(found) >= LINE_BATCH:
                    yield pd.DataFrame(found, columns=columns)
                    found = []
            yield pd.DataFrame(found, columns=columns)

    schema = "path string, unzip boolean, gpg_decrypt boolean, number int, member string, base string, n_bytes bigint, sha256 string, problem string, reason string"
    return files.select("path", "name", "content", "unzip", "gpg_decrypt").mapInPandas(run, schema)


def _write_parts(files: DataFrame, root: str, gnupg_home: str | None) -> DataFrame:
    """Write the chosen parts of each file ``(path, name, content, unzip, gpg_decrypt, chosen)`` to their keys below ``root``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            written: list[str] = []
            for row in batch.itertuples(index=False):
                keys: dict[int, list[str]] = {}
                for one in row.chosen:
                    keys.setdefault(one["number"], []).append(one["landing_key"])
                for part in parts_of(row.name, bytes(row.content), row.unzip, row.gpg_decrypt, gnupg_home):
                    for key in keys.get(part.number, []):
                        write_stream(join_key(root, key), part.open())
                written += [key for of_part in keys.values() for key in of_part]
            yield pd.DataFrame({"landing_key": written}, dtype=object)

    return files.select("path", "name", "content", "unzip", "gpg_decrypt", "chosen").mapInPandas(run, "landing_key string")


def landed_state(log: DataFrame) -> DataFrame:
    """What each key holds, from the log of all runs."""
    values = [*PRECEDENCE, "member", "n_bytes", "sha256", "unzip", "gpg_decrypt"]
    return log.groupBy("landing_key").agg(F.max(F.struct(*values)).alias("_w")).select("landing_key", "_w.*")


def land_files(plan: DataFrame, fetched: DataFrame, root: str, work: str, gnupg_home: str | None = None) -> DataFrame:
    """Land the routed files of one or more run intervals below ``root``; returns what every key of the landing holds now.

    ``plan`` has a row for each file and spec: ``interval_start``, ``file_time``, ``spec_id``, ``path``, ``name``, ``landing_dir``,
    ``unzip`` and ``gpg_decrypt``. ``fetched`` (``path``, ``fetched_at``, ``content``) may hold a path several times; the latest counts.
    ``work`` is a new folder of this run. Its table ``problems`` lists routed files without bytes (``not_fetched``),
    unreadable archives, rejected members and failed decryptions. The other files land.
    """
    spark, log = plan.sparkSession, f"{root.rstrip('/')}.log"
    treatments = plan.groupBy("path", "unzip", "gpg_decrypt").agg(F.min("name").alias("name"))
    latest = fetched.select("path", "fetched_at").join(treatments.select("path").distinct(), "path", "left_semi").groupBy("path").agg(F.max("fetched_at").alias("fetched_at"))
    latest = store_report(latest, f"{work}/latest")

    def with_bytes(rows: DataFrame) -> DataFrame:
        """Rows by path, with the path's latest bytes; repeated rows of ``fetched`` give repeated rows.

        Files cost time by their number more than by their size, so they are dealt to a fixed number of tasks, which Spark doesn't merge.
        """
        found = fetched.select("path", "fetched_at", "content").join(rows.join(latest, "path"), ["path", "fetched_at"])
        return found.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path")

    parts = store_report(list_parts(with_bytes(treatments), gnupg_home).distinct(), f"{work}/parts")
    routed = plan.select("interval_start", "file_time", "spec_id", "path", "landing_dir", "unzip", "gpg_decrypt").distinct()
    found = routed.join(parts, ["path", "unzip", "gpg_decrypt"])
    missing = routed.join(latest, "path", "left_anti").select(
        "interval_start", "spec_id", "path", F.lit(None).cast("string").alias("member"), F.lit("not_fetched").alias("problem"), F.lit(None).cast("string").alias("reason"))
    store_report(found.where("problem IS NOT NULL").select("interval_start", "spec_id", "path", "member", "problem", "reason").unionByName(missing), f"{work}/problems")

    candidates = found.where("problem IS NULL").withColumn("landing_key", F.concat_ws("/", "landing_dir", "base"))
    winners = store_report(landed_state(candidates), f"{work}/winners")
    winners.write.mode("append").parquet(log)  # before the files: a run that stops between the two is repeated, and then writes them
    state = store_report(landed_state(spark.read.parquet(log)), f"{work}/state")
    chosen = (state.join(winners.select("landing_key", *PRECEDENCE), ["landing_key", *PRECEDENCE], "left_semi")
              .groupBy("path", "unzip", "gpg_decrypt").agg(F.collect_list(F.struct("landing_key", "number")).alias("chosen")))
    store_report(_write_parts(with_bytes(chosen.join(treatments, ["path", "unzip", "gpg_decrypt"])), root, gnupg_home), f"{work}/written")
    return state


def landed_lines(landed: DataFrame, root: str) -> DataFrame:
    """Lines ``(file, line_no, line)`` of the landed text files ``(landing_key)`` below ``root``, as UTF-8; ``file`` is the key."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows: list[tuple] = []
            for key in batch["landing_key"]:
                with open_file(join_key(root, key)) as stream:
                    for number, line in enumerate(io.TextIOWrapper(stream, "utf-8", "replace", newline="\n"), 1):
                        rows.append((key, number, line.removesuffix("\n")))
                        if len(rows) == LINE_BATCH:
                            yield pd.DataFrame(rows, columns=["file", "line_no", "line"])
                            rows = []
            yield pd.DataFrame(rows, columns=["file", "line_no", "line"])

    return landed.select("landing_key").mapInPandas(run, "file string, line_no bigint, line string")

"""File jobs over manifests: copy, move, unzip, zip, encrypt, decrypt and land files.

Every job maps over a manifest DataFrame on the executors and returns a
report DataFrame; file bytes never pass through the driver. Writes go through
``pyarrow.fs`` so that any store it supports (local, S3, GCS, HDFS) works
from Python tasks, and each file is written under a temporary name in its
target folder and then renamed, so a reader never sees a partial file and a
retried task simply writes the same bytes again.

Jobs have side effects, so each one runs exactly one Spark action that
writes its report to storage, and returns the stored report: re-reading the
result never repeats the work.
"""

from __future__ import annotations

import hashlib
import io
import os
import posixpath
import shutil
import subprocess
import tempfile
import uuid
import zipfile
from collections.abc import Iterator, Sequence
from typing import IO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.text import sha256_hex
from feedyard.session import ship_code

ship_code()

REPORT_SCHEMA = "key string, n_bytes bigint, sha256 string, status string, error string"


class NoFilesError(RuntimeError):
    """Raised when a job whose policy is 'fail' finds nothing to do."""


def _fs(uri: str):
    import pyarrow.fs as pafs

    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


def join_key(root: str, key: str) -> str:
    return root.rstrip("/") + "/" + key.lstrip("/")


def write_stream(uri: str, source: IO[bytes]) -> None:
    """Write what ``source`` gives to ``uri`` atomically: a temporary sibling, then a rename."""
    fs, path = _fs(uri)
    parent = posixpath.dirname(path)
    fs.create_dir(parent, recursive=True)
    tmp = posixpath.join(parent, f".tmp-{uuid.uuid4().hex}")  # names can be as long as the file system allows
    with fs.open_output_stream(tmp) as out:
        shutil.copyfileobj(source, out, 1 << 20)
    fs.move(tmp, path)


def write_bytes(uri: str, data: bytes) -> None:
    """Write ``data`` to ``uri`` atomically."""
    write_stream(uri, io.BytesIO(data))


def open_file(uri: str) -> IO[bytes]:
    """A file's bytes as a stream."""
    fs, path = _fs(uri)
    return fs.open_input_file(path)


def read_bytes(uri: str) -> bytes:
    fs, path = _fs(uri)
    with fs.open_input_stream(path) as f:
        return f.read()


def delete_file(uri: str) -> None:
    fs, path = _fs(uri)
    fs.delete_file(path)


def exists(uri: str) -> bool:
    import pyarrow.fs as pafs

    fs, path = _fs(uri)
    return fs.get_file_info(path).type == pafs.FileType.File


def within(uri: str, root: str) -> bool:
    """Whether ``uri`` lies inside the folder ``root`` (same file system, normalised paths)."""
    fs_u, path_u = _fs(uri)
    fs_r, path_r = _fs(root)
    return fs_u.type_name == fs_r.type_name and posixpath.normpath(path_u).startswith(
        posixpath.normpath(path_r).rstrip("/") + "/")


def _digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def store_report(report: DataFrame, path: str) -> DataFrame:
    """Materialise a job's report with one action and return it read back from storage."""
    report.write.mode("overwrite").parquet(path)
    return report.sparkSession.read.parquet(path)


def write_blobs(df: DataFrame, root: str, key_col: str, content_col: str = "content",
                carry: Sequence[str] = ()) -> DataFrame:
    """Write each row's bytes to ``root/<key>``; returns ``REPORT_SCHEMA`` rows with the ``carry`` columns (lazy).

    Rows with the same key must carry the same bytes (writes are idempotent).
    """
    carry = list(carry)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, data in zip(batch["_key"], batch["_content"]):
                data = bytes(data) if data is not None else b""
                try:
                    write_bytes(join_key(root, key), data)
                    out.append((key, len(data), _digest(data), "written", None))
                except Exception as exc:  # reported per file, the job goes on
                    out.append((key, None, None, "error", f"{type(exc).__name__}: {exc}"))
            report = pd.DataFrame(out, columns=["key", "n_bytes", "sha256", "status", "error"])
            yield report.assign(**{c: batch[c].to_numpy() for c in carry})

    schema = ", ".join([REPORT_SCHEMA, *(f"{c} {df.schema[c].dataType.simpleString()}" for c in carry)])
    return df.select(F.col(key_col).alias("_key"), F.col(content_col).alias("_content"), *carry).mapInPandas(run, schema)


def with_name_taken(files: DataFrame, name: str = "name") -> DataFrame:
    """Add ``taken_by``: the first path (by order) of a name that several paths share, null for that path itself.

    Files land under their names, so only one path of a name can be written;
    the others are reported and their sources kept. Only names and paths are shuffled to find them.
    """
    shared = files.groupBy(name).agg(F.min("path").alias("_first"), F.max("path").alias("_last")).where("_first != _last")
    joined = files.join(shared.select(name, "_first"), name, "left")
    return joined.withColumn("taken_by", F.when(F.col("path") != F.col("_first"), F.col("_first"))).drop("_first")


def _not_written(files: DataFrame, name: str = "name") -> DataFrame:
    """Report rows of the files whose name another path has taken."""
    return files.where("taken_by IS NOT NULL").select(
        "path", F.col(name).alias("name"), F.lit("error").alias("status"), F.lit(None).cast("bigint").alias("n_bytes"),
        F.lit(None).cast("string").alias("sha256"), F.concat(F.lit("name taken by "), "taken_by").alias("error"))


def stage_payloads(payloads: DataFrame, root: str) -> DataFrame:
    """Write fetched payloads under ``root`` at their path (leading '/' dropped); returns the report."""
    keyed = payloads.withColumn("_k", F.regexp_replace("path", "^(s3://|/)+", ""))
    return write_blobs(keyed, root, "_k")


def copy_files(files: DataFrame, target: str, report_path: str, existing_names: DataFrame | None = None,
               no_files_outcome: str = "fail") -> DataFrame:
    """Copy ``(path, name, content)`` rows to ``target/<name>``, skipping names the target holds.

    Returns ``(path, name, status, n_bytes, sha256, error)`` with status
    'copied', 'skipped' or 'error'; of several paths with one name the first is
    copied and the others are errors. When nothing is copied the outcome is
    'no files': an error under the 'fail' policy.
    """
    sel = files.select("path", "name", "content")
    if existing_names is not None:
        held = existing_names.select(F.col("name").alias("_held")).distinct()
        sel = sel.join(held, sel["name"] == held["_held"], "left").withColumn("_skip", F.col("_held").isNotNull())
    else:
        sel = sel.withColumn("_skip", F.lit(False))
    todo = with_name_taken(sel.where(~F.col("_skip")))
    written = write_blobs(todo.where("taken_by IS NULL"), target, "name", carry=["path", "name"])
    done = written.select(
        "path", "name",
        F.when(F.col("status") == "written", "copied").otherwise(F.col("status")).alias("status"),
        "n_bytes", "sha256", "error",
    ).unionByName(_not_written(todo))
    skipped = sel.where(F.col("_skip")).select(
        "path", "name", F.lit("skipped").alias("status"), F.lit(None).cast("bigint").alias("n_bytes"),
        F.lit(None).cast("string").alias("sha256"), F.lit(None).cast("string").alias("error"),
    )
    report = store_report(done.unionByName(skipped).distinct(), report_path)
    if no_files_outcome == "fail" and report.where(F.col("status") == "copied").limit(1).count() == 0:
        raise NoFilesError("no files copied")
    return report


def move_files(files: DataFrame, target: str, report_path: str, owned_root: str) -> DataFrame:
    """Move files: copy ``source_uri`` to ``target/<name>``, then delete the source.

    ``files`` holds ``(path, name, source_uri)``. Only sources inside
    ``owned_root``, a folder the calling run created (its staging area), are
    deleted, and only after the copy is complete and has the source's length;
    any other source is copied, kept and reported 'copied'. A retried task
    whose source is already gone reports the copy that exists. Of several
    paths with one name the first is moved; the others stay and are errors.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, name, src in zip(batch["path"], batch["name"], batch["source_uri"]):
                dest = join_key(target, name)
                try:
                    status = "moved"
                    if exists(src):
                        data = read_bytes(src)
                        write_bytes(dest, data)
                        if len(read_bytes(dest)) != len(data):
                            raise OSError("copy incomplete")
                        if within(src, owned_root):
                            delete_file(src)
                        else:
                            status = "copied"
                    else:
                        data = read_bytes(dest)
                    out.append((path, name, len(data), _digest(data), status, None))
                except Exception as exc:
                    out.append((path, name, None, None, "error", f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["path", "name", "n_bytes", "sha256", "status", "error"])

    schema = "path string, name string, n_bytes bigint, sha256 string, status string, error string"
    todo = with_name_taken(files.select("path", "name", "source_uri").distinct())
    report = todo.where("taken_by IS NULL").select("path", "name", "source_uri").mapInPandas(run, schema)
    return store_report(report.unionByName(_not_written(todo)), report_path)


def member_is_unsafe(member: str) -> bool:
    """True when an archive member's stored name is absolute or has a '..' segment."""
    norm = member.replace("\\", "/")
    if norm.startswith("/") or (len(norm) > 1 and norm[1] == ":"):
        return True
    return any(part == ".." for part in norm.split("/"))


def _archive_folder(path: str) -> str:
    """An archive's own folder below the target: its whole path, so that archives of one name stay apart."""
    return posixpath.normpath("/" + path.split("://", 1)[-1]).lstrip("/")


def zip_members(archives: DataFrame, target: str | None = None, member_filter: str | None = None) -> DataFrame:
    """One row per file member of each ``(path, content)`` archive (lazy).

    Members are streamed out of the archive (stored or deflated) while being
    hashed; with ``target`` set, safe members are written to
    ``target/<archive path>/<member>``. Unsafe members (absolute, or with a
    '..' segment) are reported as 'rejected' and never written.
    """
    import re

    pattern = re.compile(member_filter) if member_filter else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    zf = zipfile.ZipFile(io.BytesIO(bytes(content)))
                except zipfile.BadZipFile as exc:
                    out.append((path, None, None, None, "error", str(exc)))
                    continue
                for info in zf.infolist():
                    if info.is_dir():
                        continue
                    name = info.filename
                    if pattern is not None and not pattern.search(name.rsplit("/", 1)[-1]):
                        continue
                    try:
                        data = zf.read(info)
                    except Exception as exc:  # damaged members raise errors of many kinds; the others are still expanded
                        out.append((path, name, None, None, "error", f"{type(exc).__name__}: {exc}"))
                        continue
                    unsafe = member_is_unsafe(name)
                    status = "rejected" if unsafe else "extracted"
                    if not unsafe and target is not None:
                        write_bytes(join_key(target, _archive_folder(path) + "/" + name), data)
                    out.append((path, name, len(data), _digest(data), status, None))
            yield pd.DataFrame(out, columns=["path", "member", "n_bytes", "sha256", "status", "error"])

    schema = "path string, member string, n_bytes bigint, sha256 string, status string, error string"
    return archives.select("path", "content").mapInPandas(run, schema)


def unzip_files(archives: DataFrame, target: str, report_path: str) -> DataFrame:
    """Expand every member of every archive under ``target``; returns the stored report."""
    report = zip_members(archives, target).distinct()
    return store_report(report, report_path)


# Most lines of archive members a Python task holds before handing them to Spark.
MEMBER_LINE_BATCH = 65536


def member_lines(archives: DataFrame, member_filter: str | None = None) -> DataFrame:
    """Lines of the safe text members of ``(path, content)`` archives, as ``(path, member, line_no, line)``.

    Lets archived CSV files flow into the same distributed line parser as
    any other extract. Lines are yielded in batches of at most
    ``MEMBER_LINE_BATCH``, so a task holds one member's bytes and one batch
    of its lines at a time.
    """
    import re

    pattern = re.compile(member_filter) if member_filter else None
    columns = ["path", "member", "line_no", "line"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    zf = zipfile.ZipFile(io.BytesIO(bytes(content)))
                except zipfile.BadZipFile:
                    continue
                for info in zf.infolist():
                    name = info.filename
                    if info.is_dir() or member_is_unsafe(name):
                        continue
                    if pattern is not None and not pattern.search(name.rsplit("/", 1)[-1]):
                        continue
                    try:
                        text = zf.read(info).decode("utf-8", "replace")
                    except Exception:  # a damaged member; unzip_files reports it
                        continue
                    for i, line in enumerate(text.split("\n"), start=1):
                        rows.append((path, name, i, line))
                        if len(rows) >= MEMBER_LINE_BATCH:
                            yield pd.DataFrame(rows, columns=columns)
                            rows = []
            if rows:
                yield pd.DataFrame(rows, columns=columns)

    return archives.select("path", "content").mapInPandas(
        run, "path string, member string, line_no bigint, line string"
    )


def zip_files(files: DataFrame, target: str, report_path: str, archive_col: str = "archive",
              partitions: int | None = None) -> DataFrame:
    """Pack ``(archive, path, name, content)`` rows into one stored (uncompressed) zip per archive.

    Rows are hash-partitioned by archive and sorted, and each task streams
    its archives member by member into ``target/<archive>``, so memory holds
    one member at a time. Members get flat base names; a repeated path is
    packed once, and of two paths with the same name the first (by path) wins.
    """
    df = files.select(F.col(archive_col).alias("archive"), "path", "name", "content")
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ordered = df.repartition(n, "archive").sortWithinPartitions("archive", "name", "path")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = {"archive": None, "zf": None, "stream": None, "tmp": None, "final": None, "fs": None,
                 "last_name": None}
        out = []

        def close():
            if state["zf"] is not None:
                state["zf"].close()
                state["stream"].close()
                state["fs"].move(state["tmp"], state["final"])
            state.update(archive=None, zf=None, stream=None, last_name=None)

        for batch in batches:
            for archive, path, name, content in zip(batch["archive"], batch["path"], batch["name"], batch["content"]):
                if archive != state["archive"]:
                    close()
                    fs, final = _fs(join_key(target, archive))
                    parent = posixpath.dirname(final)
                    fs.create_dir(parent, recursive=True)
                    tmp = posixpath.join(parent, f".{posixpath.basename(final)}.tmp-{uuid.uuid4().hex}")
                    stream = fs.open_output_stream(tmp)
                    state.update(archive=archive, fs=fs, final=final, tmp=tmp, stream=stream,
                                 zf=zipfile.ZipFile(stream, "w", compression=zipfile.ZIP_STORED))
                if name == state["last_name"]:
                    continue
                state["last_name"] = name
                data = bytes(content) if content is not None else b""
                state["zf"].writestr(zipfile.ZipInfo(name, date_time=(1980, 1, 1, 0, 0, 0)), data)
                out.append((archive, name, len(data), _digest(data)))
        close()
        yield pd.DataFrame(out, columns=["archive", "member", "n_bytes", "sha256"])

    report = ordered.mapInPandas(run, "archive string, member string, n_bytes bigint, sha256 string")
    return store_report(report, report_path)


def read_files(spark: SparkSession, root: str, name_regex: str | None = None) -> DataFrame:
    """``(path, name, size, content)`` of the files under ``root`` (recursive), read on executors."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    df = reader.load(root).select(
        F.col("path"), F.element_at(F.split("path", "/"), -1).alias("name"),
        F.col("length").alias("size"), "content",
    )
    return df.where(F.col("name").rlike(name_regex)) if name_regex else df


def encrypt_files(files: DataFrame, target: str, key: bytes, report_path: str, suffix: str = ".enc",
                  remove_plaintext: bool = False, owned_root: str | None = None) -> DataFrame:
    """AES-GCM encrypt ``(path, name, content)`` rows to ``target/<name><suffix>``.

    Encryption runs inside Spark (``aes_encrypt``, a random IV per value), so
    two runs give different ciphertext that both decrypt to the plaintext.
    With ``remove_plaintext``, sources (``path`` URIs) inside ``owned_root``
    (a folder the calling run created) are deleted after their ciphertext is
    written; sources elsewhere are kept.
    """
    root = _required_root(owned_root) if remove_plaintext else None
    enc = with_name_taken(files.select("path", "name", "content")).select(
        "path", "name", "taken_by",
        F.concat("name", F.lit(suffix)).alias("encrypted_name"),
        F.length("content").cast("bigint").alias("plain_bytes"),
        F.aes_encrypt("content", F.lit(key), F.lit("GCM")).alias("content"),
    )
    written = write_blobs(enc.where("taken_by IS NULL"), target, "encrypted_name", carry=["path", "name", "plain_bytes"])
    done = written.select("path", "name", F.col("key").alias("encrypted_name"), F.col("plain_bytes").alias("n_bytes"), "status", "error")
    taken = _not_written(enc).withColumn("encrypted_name", F.concat("name", F.lit(suffix))).drop("sha256")
    report = store_report(done.unionByName(taken), report_path)
    if remove_plaintext:
        _delete_after_success(report, "path", root)
    return report


def decrypt_files(files: DataFrame, target: str, key: bytes, report_path: str,
                  remove_sources: bool = False, owned_root: str | None = None) -> DataFrame:
    """Decrypt AES-GCM ``(path, name, content)`` rows to ``target/<name minus last extension>``.

    A wrong key fails that file only (status 'failed'); with
    ``remove_sources`` a source inside ``owned_root`` (a folder the calling
    run created) is deleted after its plaintext is written.
    """
    root = _required_root(owned_root) if remove_sources else None
    dec = files.select(
        "path",
        F.regexp_replace("name", r"\.[^.]*$", "").alias("plain_name"),
        F.try_aes_decrypt("content", F.lit(key), F.lit("GCM")).alias("content"),
    )
    ok = with_name_taken(dec.where(F.col("content").isNotNull()), "plain_name")
    written = write_blobs(ok.where("taken_by IS NULL"), target, "plain_name", carry=["path"])
    done = written.select(
        "path", F.col("key").alias("name"), "n_bytes", "sha256",
        F.when(F.col("status") == "written", "decrypted").otherwise(F.col("status")).alias("status"), "error",
    ).unionByName(_not_written(ok, "plain_name"))
    failed = dec.where(F.col("content").isNull()).select(
        "path", F.col("plain_name").alias("name"), F.lit(None).cast("bigint").alias("n_bytes"),
        F.lit(None).cast("string").alias("sha256"), F.lit("failed").alias("status"),
        F.lit("cannot decrypt with the given key").alias("error"),
    )
    report = store_report(done.unionByName(failed), report_path)
    if remove_sources:
        _delete_after_success(report.where(F.col("status") == "decrypted"), "path", root)
    return report


def _required_root(owned_root: str | None) -> str:
    if not owned_root:
        raise ValueError("removing sources needs owned_root, the folder this run created them in")
    return owned_root


def _delete_after_success(report: DataFrame, uri_col: str, owned_root: str) -> None:
    """Delete the sources of successful rows inside ``owned_root``, on executors, after the report is stored."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            gone = []
            for uri in batch["_uri"]:
                if within(uri, owned_root) and exists(uri):
                    delete_file(uri)
                    gone.append(uri)
            yield pd.DataFrame({"_uri": gone})

    ok = report.where(F.col("status").isin("written", "copied", "decrypted", "moved"))
    ok.select(F.col(uri_col).alias("_uri")).distinct().mapInPandas(run, "_uri string").write.format("noop").mode(
        "overwrite").save()


def gpg_decrypt_files(files: DataFrame, target: str, report_path: str, gnupg_home: str | None = None) -> DataFrame:
    """Decrypt OpenPGP ``(path, name, content)`` rows with the ``gpg`` tool on the executors.

    The keyring is ``gnupg_home`` (a folder every executor can read). Files no
    key opens are reported 'failed' with gpg's message; nothing is written for them.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, name, content in zip(batch["path"], batch["name"], batch["content"]):
                plain_name = name.rsplit(".", 1)[0] if "." in name else name
                with tempfile.TemporaryDirectory() as home:
                    env = dict(os.environ, GNUPGHOME=gnupg_home or home)
                    try:
                        proc = subprocess.run(
                            ["gpg", "--batch", "--yes", "--quiet", "--decrypt"],
                            input=bytes(content), capture_output=True, env=env,
                        )
                    except (OSError, subprocess.SubprocessError) as exc:
                        out.append((path, plain_name, None, None, "failed", f"{type(exc).__name__}: {exc}"))
                        continue
                if proc.returncode != 0:
                    msg = proc.stderr.decode("utf-8", "replace").strip().splitlines()
                    out.append((path, plain_name, None, None, "failed", msg[-1] if msg else "gpg failed"))
                    continue
                write_bytes(join_key(target, plain_name), proc.stdout)
                out.append((path, plain_name, len(proc.stdout), _digest(proc.stdout), "decrypted", None))
            yield pd.DataFrame(out, columns=["path", "name", "n_bytes", "sha256", "status", "error"])

    schema = "path string, name string, n_bytes bigint, sha256 string, status string, error string"
    report = files.select("path", "name", "content").mapInPandas(run, schema)
    return store_report(report, report_path)


def land_latest(payloads: DataFrame, landing_root: str, report_path: str, key: str = "key") -> DataFrame:
    """Land ``(key, path, fetched_at, content)`` rows at ``landing_root/<key>``, the latest fetch winning.

    Winners are chosen on metadata only (the digest is computed before the
    shuffle, so file bytes are not moved by the aggregation); the winners'
    bytes are then written in place, replacing existing files. A rerun writes
    the same bytes to the same keys.
    """
    hashed = payloads.select(key, "path", "fetched_at", sha256_hex("content").alias("sha256"), "content")
    winners = hashed.groupBy(key).agg(F.max(F.struct("fetched_at", "path", "sha256")).alias("_w")).select(
        key, F.col("_w.fetched_at").alias("fetched_at"), F.col("_w.path").alias("path"),
        F.col("_w.sha256").alias("sha256"),
    )
    chosen = hashed.join(winners, [key, "fetched_at", "path", "sha256"], "left_semi")
    # Winners hold one row per key, so the chosen rows of a key agree on all four
    # columns (repeats are the same bytes); de-duplicating on the join keys reuses
    # the join's partitioning instead of shuffling the bytes again.
    written = write_blobs(chosen.dropDuplicates([key, "fetched_at", "path", "sha256"]), landing_root, key)
    report = winners.join(written.select(F.col("key").alias(key), "status", "error"), key)
    return store_report(report, report_path)


def list_directory(spark: SparkSession, uri: str) -> DataFrame:
    """Immediate child files of a folder on any Hadoop file system: ``(name, size, mtime)``.

    Uses the Hadoop ``FileSystem`` API (the same listing Spark uses to plan
    file scans) without opening any file, and keeps every child: empty files
    and names starting with '_' or '.' included.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(conf)
    rows = []
    it = fs.listStatusIterator(path)
    while it.hasNext():
        st = it.next()
        if st.isFile():
            rows.append((st.getPath().getName(), int(st.getLen()), int(st.getModificationTime())))
    df = spark.createDataFrame(rows, "name string, size bigint, mtime_ms bigint")
    return df.select("name", "size", F.timestamp_millis("mtime_ms").alias("mtime"))


def archive_of(name_col: str = "name", prefix: str = "MTR_") -> "F.Column":
    """Archive name for a file: ``<prefix><first 8-digit date in its name>.zip``."""
    return F.concat(F.lit(prefix), F.regexp_extract(F.col(name_col), r"(\d{8})", 1), F.lit(".zip"))


def dedupe_paths(payloads: DataFrame, columns: Sequence[str] = ("path", "name", "content")) -> DataFrame:
    """One row per path (repeated rows of a path hold the same bytes)."""
    return payloads.select(*columns).dropDuplicates(["path"])


def copy_to_targets(pairs: DataFrame, payloads: DataFrame, target_roots: dict[str, str], other_roots: str,
                    report_path: str) -> DataFrame:
    """Copy the bytes of ``(target, name)`` pairs to each target's root folder.

    A target that ``target_roots`` lacks gets a folder named by its digest
    below ``other_roots``. ``payloads`` gives ``(name, content)``; a name
    without fetched bytes is reported 'not_fetched'. Writes go under a
    temporary name and are renamed.
    """
    roots = dict(target_roots)
    data = payloads.select("name", "content").dropDuplicates(["name"])
    todo = pairs.select("target", "name").join(data, "name", "left")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for target, name, content in zip(batch["target"], batch["name"], batch["content"]):
                if content is None:
                    out.append((target, name, None, None, "not_fetched", None))
                    continue
                body = bytes(content)
                try:
                    root = roots.get(target) or join_key(other_roots, _digest(target.encode()))
                    write_bytes(join_key(root, name), body)
                    out.append((target, name, len(body), _digest(body), "copied", None))
                except Exception as exc:  # reported per file, the job goes on
                    out.append((target, name, None, None, "error", f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["target", "name", "n_bytes", "sha256", "status", "error"])

    schema = "target string, name string, n_bytes bigint, sha256 string, status string, error string"
    return store_report(todo.select("target", "name", "content").mapInPandas(run, schema), report_path)

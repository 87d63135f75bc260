"""Write web pages as WARC archives, and put their records together again.

A page becomes an HTTP response in chunked transfer framing. A long response is cut into a first
record and continuation records, which name their origin, their place and, at the end, the total
length. A page whose payload an earlier page already has becomes a ``revisit`` record without a body.

The reader parses archives one by one, groups the segments of a response by origin, orders them,
checks the total length and removes the chunk framing. Every record is a gzip member of its own.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators.filejobs import write_bytes
from feedyard.operators.sinks import table_exists
from feedyard.session import new_work_dir
from feedyard.tables import read_table

#: Payloads of fewer bytes are never stored as a revisit.
LEAST_SHARED = 100
#: Bytes of a response in one record, of a chunk within it, and of compressed records in one archive.
SEGMENT_BYTES, CHUNK_BYTES, ARCHIVE_BYTES = 32 << 10, 8 << 10, 8 << 20

_DATE = "2000-01-01T00:00:00Z"


def record(headers: dict[str, object], body: bytes) -> bytes:
    """One compressed WARC record."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items() if v is not None), f"Content-Length: {len(body)}", "", ""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + body + b"\r\n\r\n") + packer.flush()


def records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and body of every record of an archive."""
    while data:
        member = zlib.decompressobj(31)
        plain = member.decompress(data)
        data = member.unused_data
        head, _, rest = plain.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, rest[: int(headers["Content-Length"])]


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """A payload in chunked transfer framing."""
    chunks = (payload[i : i + size] for i in range(0, len(payload), size))
    return b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"


def unchunked(data: bytes) -> bytes:
    """The payload without its framing; extensions and trailers are passed over."""
    out, at = [], 0
    while True:
        end = data.index(b"\r\n", at)
        size = int(data[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(data[end + 2 : end + 2 + size])
        at = end + 4 + size


def payload_of(response: bytes) -> bytes:
    """The payload of an HTTP response."""
    head, _, body = response.partition(b"\r\n\r\n")
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def page_records(page_id: int | None, copy: int, url: str | None, payload: bytes, digest: str, first: int | None) -> Iterator[bytes]:
    """The records of one page: a revisit of page ``first``, or a response in one or more segments."""
    name = f"<urn:page:{'' if page_id is None else page_id}:{copy}>"
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "about:blank")
    common = {"WARC-Date": _DATE, "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha256:{digest}"}
    if first is not None:
        yield record({"WARC-Type": "revisit", "WARC-Record-ID": name, **common, "WARC-Refers-To": f"<urn:page:{first}:0>",
                      "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}, b"")
        return
    response = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = [response[i : i + SEGMENT_BYTES] for i in range(0, len(response), SEGMENT_BYTES)]
    for number, part in enumerate(parts, 1):
        yield record({
            "WARC-Type": "response" if number == 1 else "continuation", "WARC-Record-ID": name if number == 1 else f"{name[:-1]}:{number}>", **common,
            "Content-Type": "application/http; msgtype=response", "WARC-Segment-Number": number if len(parts) > 1 else None,
            "WARC-Segment-Origin-ID": name if number > 1 else None,
            "WARC-Segment-Total-Length": len(response) if number == len(parts) > 1 else None}, part)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row ``(page_id, url, html)`` to archives under ``folder``; returns the archives' names and record counts.

    Of pages with equal payloads of at least ``LEAST_SHARED`` bytes, that with the smallest id is the response and the
    others revisit it. A null page is empty. Rows without an id, and rows that repeat the response's id, are responses.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size"))
    total = pages.agg(F.sum(F.octet_length("html")), F.count("*")).first()
    large = known.where(F.col("size") >= LEAST_SHARED).select("page_id", "digest")
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    revisits = large.join(firsts, "digest").where("first < page_id").groupBy("page_id").agg(
        F.map_from_entries(F.collect_set(F.struct("digest", "first"))).alias("firsts"))
    # The pages themselves are shuffled once, by the key that also deals them to archives.
    dealt = known.repartition(((total[0] or 0) + 500 * total[1]) // (8 * ARCHIVE_BYTES) + 4, "page_id").join(revisits, "page_id", "left")
    dealt = dealt.withColumn("first", F.col("firsts")[F.col("digest")])
    body = F.when(F.col("first").isNull(), F.col("html").cast("binary"))  # a revisit has none

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, before, copy = TaskContext.get().partitionId(), None, 0
        waiting, size, n, done = [], 0, 0, []

        def close() -> None:
            name = f"{task:06d}-{len(done):04d}.warc.gz"
            write_bytes(f"{folder}/{name}", b"".join(waiting))
            done.append((name, n))

        for batch in batches:
            for page_id, url, digest, first, payload in zip(*(c.to_pylist() for c in batch.columns)):
                copy = copy + 1 if page_id == before else 0
                before = page_id
                for data in page_records(page_id, copy, url, payload or b"", digest, first):
                    waiting.append(data)
                    size, n = size + len(data), n + 1
                if size >= ARCHIVE_BYTES:
                    close()
                    waiting, size, n = [], 0, 0
        if waiting:
            close()
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], pa.string()), pa.array([x[1] for x in done], pa.int64())], ["archive", "n_records"])

    # Sorted rows make a repeated task write the same archives again.
    dealt.select("page_id", "url", "digest", "first", body.alias("body")).sortWithinPartitions("page_id", "digest", "url").mapInArrow(write, "archive string, n_records long").write.parquet(f"{folder}-written")
    return spark.read.parquet(f"{folder}-written")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The pages of all archives in ``folder``: ``record``, ``record_type``, ``refers_to``, ``payload_digest``, ``payload_bytes``.

    A response whose segments don't add up to its total length has no digest and no size. A folder that was never
    written to, as for a table without pages, holds none.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                out = []
                for h, body in records(batch.column(0)[i].as_buffer().to_pybytes()):
                    number = int(h.get("WARC-Segment-Number", 0))
                    payload = payload_of(body) if h["WARC-Type"] == "response" and not number else None
                    out.append((
                        h.get("WARC-Segment-Origin-ID", h["WARC-Record-ID"]), None if h["WARC-Type"] == "continuation" else h["WARC-Type"], h.get("WARC-Refers-To"),
                        h["WARC-Payload-Digest"].removeprefix("sha256:") if h["WARC-Type"] == "revisit" else None if payload is None else hashlib.sha256(payload).hexdigest(),
                        None if payload is None else len(payload), number, int(h.get("WARC-Segment-Total-Length", 0)), body if number else None))
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate(
                    [pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.binary()])],
                    ["record", "record_type", "refers_to", "digest", "size", "number", "total", "body"])

    schema = "record string, record_type string, refers_to string, digest string, size long, number int, total long, body binary"
    if table_exists(spark, folder):
        parts = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("content").mapInArrow(parse, schema)
    else:
        parts = spark.createDataFrame([], schema)
    whole = parts.groupBy("record").agg(
        *(F.max(c).alias(c) for c in ("record_type", "refers_to", "digest", "size", "total")),
        F.array_sort(F.collect_list(F.when(F.col("number") > 0, F.struct("number", "body")))).alias("segments"))

    def reassemble(segments: pa.Array, totals: pa.Array) -> pa.Array:
        digests, sizes = [], []
        for parts, total in zip(segments.to_pylist(), totals.to_pylist()):
            response = b"".join(p["body"] for p in parts or ())
            complete = bool(parts) and len(response) == total and [p["number"] for p in parts] == list(range(1, len(parts) + 1))
            payload = payload_of(response) if complete else None
            digests.append(None if payload is None else hashlib.sha256(payload).hexdigest())
            sizes.append(None if payload is None else len(payload))
        return pa.StructArray.from_arrays([pa.array(digests, pa.string()), pa.array(sizes, pa.int64())], ["digest", "size"])

    joined = whole.withColumn("_joined", F.arrow_udf(reassemble, "digest string, size long")("segments", "total"))
    return joined.select("record", "record_type", "refers_to", F.coalesce("digest", "_joined.digest").alias("payload_digest"), F.coalesce("size", "_joined.size").alias("payload_bytes"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages as archives, read the archives back, and return what they say of each page."""
    folder = f"{new_work_dir(spark, 'web_archives')}/archives"
    write_archives(read_table(spark, tables, "pages"), folder)
    found = read_archives(spark, folder)
    number = lambda name: F.regexp_extract(name, "^<urn:page:([0-9-]+):", 1).try_cast("long")
    sizes = found.where("record_type = 'response'").select(F.col("record").alias("_record"), F.col("payload_bytes").alias("_bytes"))
    return found.join(sizes, F.col("refers_to") == F.col("_record"), "left").select(
        number(F.col("record")).alias("page_id"), F.coalesce("payload_bytes", "_bytes").alias("payload_bytes"), "payload_digest", "record_type",
        number(F.col("refers_to")).alias("refers_to"))

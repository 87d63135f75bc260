"""Deliver one ordered text file per group of rows: zipped, encrypted, and put on every target.

A group may hold a third of all rows, so no task prepares a whole file. Rows are sorted by
ranges, and each task compresses and encrypts the pieces of its range. A file is then only
joined: its pieces are streamed in order, and the archive's checksum follows from those of
the pieces. Text is never stored unencrypted.

An encrypted file is a row of frames: place (8 bytes), length (4 bytes), and a piece under
AES-GCM. File name and place are authenticated, so pieces can't be swapped between files.
"""

from __future__ import annotations

import hashlib
import io
import struct
import zlib
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedyard.operators.filejobs import join_key, open_file, store_report, write_stream

#: Bytes of text in a piece, about; a single longer line is a piece of its own.
PIECE_BYTES = 1 << 18
#: Places of the pieces before and after a file's rows.
FIRST, LAST = -1, (1 << 62)
#: The archive's last block: empty, so that the pieces before it needn't know that they are last.
END_OF_DATA = b"\x03\x00"
FRAME, FRAME_BYTES = "<qI", 12


def csv_line(df: DataFrame) -> F.Column:
    """A row as comma-separated text: quotes only where needed, NULL as an empty field, times without a zero fraction."""

    def text(field: T.StructField) -> F.Column:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            value = F.regexp_replace(F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS"), r"\.000000$", "")
        value = F.coalesce(value.cast("string"), F.lit(""))
        return F.when(value.rlike('[,"\r\n]'), F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(value)

    return F.concat_ws(",", *(text(field) for field in df.schema.fields))


def _times(a: int, b: int) -> int:
    """Product of two polynomials modulo the CRC-32 polynomial; the highest bit is the constant term."""
    product = 0
    for power in range(31, -1, -1):
        if a >> power & 1:
            product ^= b
        b = b >> 1 ^ (0xEDB88320 if b & 1 else 0)
    return product


def joined_crc(first: int, second: int, second_bytes: int) -> int:
    """CRC-32 of two byte strings in a row, from their own CRCs and the length of the second."""
    shift, power = 1 << 31, 1 << 23  # one, and x to the 8th: a shift by one byte
    while second_bytes:
        if second_bytes & 1:
            shift = _times(shift, power)
        power, second_bytes = _times(power, power), second_bytes >> 1
    return _times(shift, first) ^ second


def deflated(text: bytes) -> bytes:
    """Compress a piece so that it ends on a whole byte and others can follow."""
    packer = zlib.compressobj(wbits=-15)
    return packer.compress(text) + packer.flush(zlib.Z_FULL_FLUSH)


def archive_ends(name: str, crc: int, size: int, packed: int) -> tuple[bytes, bytes]:
    """What stands before and after the compressed data in a zip archive (with 64-bit sizes) of one file."""
    raw, unknown = name.encode(), 0xFFFFFFFF
    sizes = struct.pack("<HHQQ", 1, 16, size, packed)
    common = struct.pack("<HHHHHIIIHH", 45, 0x0800, 8, 0, 0x21, crc, unknown, unknown, len(raw), len(sizes))
    head = b"PK\x03\x04" + common + raw + sizes
    entry = b"PK\x01\x02" + struct.pack("<H", 45) + common + struct.pack("<HHHII", 0, 0, 0, 0, 0) + raw + sizes
    at = len(head) + packed
    end = b"PK\x06\x06" + struct.pack("<QHHIIQQQQ", 44, 45, 45, 0, 0, 1, 1, len(entry), at)
    locator = b"PK\x06\x07" + struct.pack("<IQI", 0, at + len(entry), 1)
    return head, entry + end + locator + b"PK\x05\x06" + struct.pack("<HHHHIIH", 0, 0, 1, 1, len(entry), unknown, 0)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ``(file, part, line)`` rows to compressed pieces, in order."""
    names = ["file", "place", "n_rows", "n_bytes", "crc", "n_packed", "piece"]
    number = 0
    for (file, part), rows in groupby(_rows(batches), key=lambda r: r[:2]):
        lines, size = [], 0

        def piece() -> pa.RecordBatch:
            text = b"".join(lines)
            packed = deflated(text)
            return pa.RecordBatch.from_pylist([dict(zip(names, (file, (part << 32) + number, len(lines), len(text), zlib.crc32(text), len(packed), packed)))])

        for _, _, line in rows:
            lines.append(line.encode() + b"\n")
            size += len(lines[-1])
            if size >= PIECE_BYTES:
                yield piece()
                lines, size, number = [], 0, number + 1
        if lines:
            yield piece()
            number += 1


def _encrypted(pieces: DataFrame, key: bytes) -> DataFrame:
    """Encrypt column ``piece`` for its file and place."""
    known = F.concat_ws(":", "file", F.col("place").cast("string"))
    return pieces.withColumn("piece", F.aes_encrypt("piece", F.lit(key), F.lit("GCM"), F.lit("DEFAULT"), F.lit(b""), known))


def _ends(header: bytes):
    """Fold each file's piece sizes and checksums, in order, into what stands around its pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, rows in groupby(_rows(batches), key=lambda r: r[0]):
            first = deflated(header)
            count, size, crc, packed = 0, len(header), zlib.crc32(header), len(first) + len(END_OF_DATA)
            for _, _, n_rows, n_bytes, piece_crc, n_packed in rows:
                crc = joined_crc(crc, piece_crc, n_bytes)
                count, size, packed = count + n_rows, size + n_bytes, packed + n_packed
            head, tail = archive_ends(file, crc, size, packed)
            yield pa.RecordBatch.from_pylist([{"file": file, "place": FIRST, "n_rows": count, "piece": head + first},
                                              {"file": file, "place": LAST, "n_rows": 0, "piece": END_OF_DATA + tail}])

    return run


class _Frames(io.RawIOBase):
    """The frames of one file as a stream, so that a file is written without being held."""

    def __init__(self, rows: Iterator[tuple]) -> None:
        self.rows, self.left = rows, b""

    def read(self, size: int = -1) -> bytes:
        if not self.left:
            for _, place, piece in self.rows:
                self.left = struct.pack(FRAME, place, len(piece)) + bytes(piece)
                break
        out, self.left = (self.left, b"") if size < 0 else (self.left[:size], self.left[size:])
        return out


def _attempt(action) -> str | None:
    """Run a step for one file; an error is reported, and the other files go on."""
    try:
        action()
        return None
    except Exception as error:
        return f"{type(error).__name__}: {error}"


def _written(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, rows in groupby(_rows(batches), key=lambda r: r[0]):

            def write() -> None:
                if "/" in file:
                    raise ValueError("a file name can't hold a slash")
                write_stream(join_key(folder, file + ".zip.enc"), _Frames(rows))

            yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([_attempt(write)], pa.string())], ["file", "error"])

    return run


def _copied(staging: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for target, root, file, n_rows, error in _rows(batches):
            name = file + ".zip.enc"

            def copy() -> None:
                with open_file(join_key(staging, name)) as source:
                    write_stream(join_key(root, name), source)

            error = error or _attempt(copy)
            yield pa.RecordBatch.from_pylist([{"target": target, "root": root, "file": file, "n_rows": n_rows, "error": error}], REPORT)

    return run


REPORT = pa.schema([("target", pa.string()), ("root", pa.string()), ("file", pa.string()), ("n_rows", pa.int64()), ("error", pa.string())])


def _frames_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for target, root, file in _rows(batches):
        with open_file(join_key(root, file + ".zip.enc")) as stream:
            while frame := stream.read(FRAME_BYTES):
                place, size = struct.unpack(FRAME, frame)
                yield pa.RecordBatch.from_pylist([{"target": target, "file": file, "place": place, "piece": stream.read(size)}])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unzip each file from its decrypted pieces; no digest if a piece is missing, damaged or out of order."""
    for (target, file), rows in groupby(_rows(batches), key=lambda r: r[:2]):
        digest, crc, expected, unpacker, last, whole = hashlib.sha256(), 0, None, zlib.decompressobj(wbits=-15), FIRST - 1, True
        for _, _, place, piece in rows:
            whole = whole and piece is not None and place > last
            if not whole:
                continue
            last = place
            if place == FIRST:
                expected, name_bytes, extra_bytes = struct.unpack_from("<I8xHH", piece, 14)
                piece = piece[30 + name_bytes + extra_bytes :]
            text = unpacker.decompress(piece)
            digest.update(text)
            crc = zlib.crc32(text, crc)
        whole = whole and unpacker.eof and crc == expected
        yield pa.RecordBatch.from_arrays([pa.array([target]), pa.array([file]), pa.array([digest.hexdigest() if whole else None], pa.string())],
                                         ["target", "file", "csv_sha256"])


def read_back(delivered: DataFrame, key: bytes) -> DataFrame:
    """SHA-256 of the text in each delivered file (``target``, ``root``, ``file``); null if it can't be read with ``key``.

    Each file is read, decrypted and unzipped piece by piece within one task, without a shuffle of its bytes.
    """
    frames = delivered.select("target", "root", "file").repartition("target", "file").mapInArrow(
        _frames_of, "target string, file string, place long, piece binary")
    known = F.concat_ws(":", "file", F.col("place").cast("string"))
    plain = frames.withColumn("piece", F.try_aes_decrypt("piece", F.lit(key), F.lit("GCM"), F.lit("DEFAULT"), known))
    return plain.mapInArrow(_digests, "target string, file string, csv_sha256 string")


def deliver(rows: DataFrame, file: F.Column, order_by: Sequence[str], targets: DataFrame, key: bytes, work: str) -> DataFrame:
    """Write the rows of each ``file`` name to one CSV, zip and encrypt it, and put it on every target.

    ``targets`` has ``target`` and ``root``, the folder to write to. Rows are sorted by ``order_by``, equal ones
    by their text; repeated rows stay. A file of the same name is replaced at once, by a rename. Returns per
    target and file: ``target``, ``file_name`` (as delivered), ``n_rows``, ``csv_sha256`` of the text read back
    from the target, ``status`` (delivered, damaged or failed) and ``error``. Rows without a file name raise an error.
    """
    spark = rows.sparkSession
    named = F.coalesce(file, F.raise_error(F.lit("a row has no file name")).cast("string"))
    lines = rows.select(named.alias("file"), *(F.col(c).alias(f"_{i}") for i, c in enumerate(order_by)), csv_line(rows).alias("line"))
    order = ["file", *(f"_{i}" for i in range(len(order_by))), "line"]
    ranges = lines.repartitionByRange(*order).sortWithinPartitions(*order).select("file", F.spark_partition_id().cast("long").alias("part"), "line")
    pieces = ranges.mapInArrow(_pieces, "file string, place long, n_rows long, n_bytes long, crc long, n_packed long, piece binary")
    _encrypted(pieces, key).write.parquet(f"{work}/pieces")
    pieces = spark.read.parquet(f"{work}/pieces")

    header = (",".join(f'"{c.replace(chr(34), chr(34) * 2)}"' if set(c) & set(',"\r\n') else c for c in rows.columns) + "\n").encode()
    ends = pieces.drop("piece").repartition("file").sortWithinPartitions("file", "place").mapInArrow(
        _ends(header), "file string, place long, n_rows long, piece binary")
    _encrypted(ends, key).write.parquet(f"{work}/ends")
    ends = spark.read.parquet(f"{work}/ends")

    frames = pieces.select("file", "place", "piece").unionByName(ends.select("file", "place", "piece"))
    joined = frames.repartition("file").sortWithinPartitions("file", "place").mapInArrow(_written(f"{work}/files"), "file string, error string")
    files = store_report(joined, f"{work}/joined").join(ends.where(F.col("place") == FIRST).select("file", "n_rows"), "file")

    every = targets.select("target", "root").distinct().crossJoin(files).select("target", "root", "file", "n_rows", "error")  # the pairs are the job
    copies = store_report(
        every.repartition("target", "file").mapInArrow(_copied(f"{work}/files"), "target string, root string, file string, n_rows long, error string"),
        f"{work}/copies")
    found = read_back(copies.where("error IS NULL"), key)
    status = F.when(F.col("error").isNotNull(), "failed").when(F.col("csv_sha256").isNull(), "damaged").otherwise("delivered")
    return store_report(copies.join(found, ["target", "file"], "left").select(
        "target", F.concat("file", F.lit(".zip.enc")).alias("file_name"), "n_rows", "csv_sha256", status.alias("status"), "error"), f"{work}/report")

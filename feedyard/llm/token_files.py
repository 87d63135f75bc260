"""Token ids of documents as Huffman-coded files.

``write_token_files`` codes every document's ids with one canonical Huffman code, made from the
global counts of all ids, and writes the documents in ascending ``doc_id`` order. A folder holds

* ``code``: the code length of each id (the codes follow from the lengths);
* ``documents/part=<n>``: Parquet files whose parts follow each other in ``doc_id`` order. A row
  holds a document's number of ids, its bits, and the bit offset of every 256th id, so each
  stretch of 256 ids can be decoded without those before it.

The ids of a document end with ``end_id``. The writer reads the texts twice, once to count ids and
once to code them, instead of storing the ids between.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.huffman import Codec, code_lengths
from feedyard.llm.pieces import encoder
from feedyard.llm.token_counts import slices
from feedyard.llm.words import small_batches
from feedyard.session import new_work_dir
from feedyard.tables import read_table

#: Ids in one part of the output, about; a part is sorted by one task.
PART_IDS = 32_000_000


def id_counts(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """How often each id occurs in all documents, end ids included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        totals = np.zeros(max(end_id + 1, encode.size), dtype=np.int64)
        for batch in small_batches(batches, "text"):
            texts = [t or "" for t in batch.column(0).to_pylist()]
            totals[end_id] += len(texts)
            for part in slices(texts):
                encode.count_ids(texts[part], totals)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(totals[used], pa.int64())], ["id", "n"])

    return docs.select("text").mapInArrow(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _coded(docs: DataFrame, tokenizer: str, end_id: int, lengths: np.ndarray) -> DataFrame:
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, codec = encoder(tokenizer), Codec(lengths)
        for batch in small_batches(batches, "text"):
            texts = [t or "" for t in batch.column(2).to_pylist()]
            for part in slices(texts):
                ids = [np.append(x, end_id) for x in encode.encode(texts[part])]
                coded = [codec.encode(x) for x in ids]
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(i)[part.start : part.stop] for i in range(2)), pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([bits for bits, _ in coded], pa.binary()), pa.array([marks for _, marks in coded], pa.binary()),
                ], ["part", "doc_id", "n_tokens", "bits", "checkpoints"])

    return docs.mapInArrow(code, "part int, doc_id long, n_tokens long, bits binary, checkpoints binary")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> None:
    """Write the ids of all ``docs`` (``doc_id``, ``text``) to a new ``folder``.

    A null text counts as empty and has the end id only. Rows without a ``doc_id`` come first; rows
    that repeat one stand side by side.
    """
    spark = docs.sparkSession
    counts = id_counts(docs, tokenizer, end_id).collect()  # at most one row for each id of the vocabulary
    totals = np.zeros(max((r["id"] for r in counts), default=end_id) + 1, dtype=np.int64)
    for row in counts:
        totals[row["id"]] = row["n"]
    lengths = code_lengths(totals)
    spark.createDataFrame([(i, int(lengths[i])) for i in np.flatnonzero(lengths).tolist()], "id int, bits int").coalesce(1).write.parquet(f"{folder}/code")

    n_parts = -(-int(totals.sum()) // PART_IDS) or 1
    shares = [i / n_parts for i in range(1, n_parts)]
    cuts = sorted(set(docs.approxQuantile("doc_id", shares, 0.1 / n_parts))) if shares else []
    part = sum((F.coalesce(F.col("doc_id") > int(c), F.lit(False)).cast("int") for c in cuts), F.lit(0))
    coded = _coded(docs.select(part.alias("part"), "doc_id", "text"), tokenizer, end_id, lengths)
    (coded.repartition(len(cuts) + 1, "part").sortWithinPartitions("part", "doc_id", "n_tokens", "bits")
     .write.partitionBy("part").parquet(f"{folder}/documents"))


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("part int, doc_id long, n_tokens long, bits binary, checkpoints binary").parquet(f"{folder}/documents")


def _decoded(spark: SparkSession, folder: str, name: str, kind: str, use: Callable[[np.ndarray], object]) -> DataFrame:
    """Decode the files of ``folder``: ``part``, ``doc_id``, ``n_tokens``, and ``use(ids)`` as column ``name`` per document."""
    stored = spark.read.parquet(f"{folder}/code").collect()  # a row for each id of the vocabulary at most
    lengths = np.zeros(max((r["id"] for r in stored), default=0) + 1, dtype=np.uint8)
    for row in stored:
        lengths[row["id"]] = row["bits"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(lengths)
        for batch in batches:
            sizes = batch.column(2).to_numpy()
            part = np.cumsum(sizes) // (1 << 20)
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                ids = codec.decode(batch.column(3)[a:b].to_pylist(), batch.column(4)[a:b].to_pylist(), sizes[a:b].tolist())
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], batch.column(1)[a:b], pa.array([len(x) for x in ids], pa.int64()), pa.array([use(x) for x in ids])],
                                                 ["part", "doc_id", "n_tokens", name])

    return stored_documents(spark, folder).select("part", "doc_id", "n_tokens", "bits", "checkpoints").mapInArrow(
        decode, f"part int, doc_id long, n_tokens long, {name} {kind}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` with their ``ids`` as little-endian 32-bit integers."""
    return _decoded(spark, folder, "ids", "binary", lambda ids: ids.astype("<u4").tobytes())


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``folder`` back: where each document's ids start in the whole sequence, how many they are, their checksum."""
    docs = _decoded(spark, folder, "ids_crc32", "long", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))
    docs = docs.withColumn("_upto", F.expr("sum(n_tokens) OVER (PARTITION BY part ORDER BY doc_id, n_tokens, ids_crc32 ROWS UNBOUNDED PRECEDING)"))
    parts = stored_documents(spark, folder).groupBy("part").agg(F.sum("n_tokens").alias("_n"))  # a row for each part
    before = parts.select(F.col("part").alias("_part"), F.expr("sum(_n) OVER (ORDER BY part) - _n").alias("_before"))
    return docs.join(before, docs["part"] == before["_part"]).select(
        "doc_id", (F.col("_before") + F.col("_upto") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents, read them back, and return the index of what was read."""
    return token_files_of(read_table(spark, tables, "documents"), tokenizer_dir)


def token_files_of(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = new_work_dir(docs.sparkSession, "token_files")
    write_token_files(docs.select("doc_id", "text"), folder, tokenizer)
    return token_index(docs.sparkSession, folder)

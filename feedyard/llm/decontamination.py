"""Find benchmark passages in documents by winnowing.

Of every ``SPAN`` consecutive word 5-grams, the one with the smallest hash is a fingerprint. Two
texts that share a whole window of words therefore share a fingerprint, whatever stands around it.
Documents and benchmark items are joined on fingerprints, and each hit is then extended: all
windows of the item are looked up in the whole document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.words import LETTERS_AND_DIGITS, as_bytes, gram_hashes, small_batches, word_hashes
from feedyard.tables import read_table

#: Words in a fingerprint's k-gram.
GRAM = 5
#: Slots of the filter that is sent to all tasks. Its size is fixed, whatever the benchmark's size.
SLOTS = 1 << 20


def fingerprints(words: np.ndarray, window: int) -> np.ndarray:
    """Distinct winnowed fingerprints that any shared run of ``window`` words is sure to hit."""
    grams = gram_hashes(words, min(GRAM, window))
    span = window - min(GRAM, window) + 1
    n = len(grams) - span + 1
    if n <= 0:
        return grams[:0]
    least = grams[:n].copy()
    for i in range(1, span):
        np.minimum(least, grams[i : i + n], out=least)
    return np.unique(least)


def _prints(table: DataFrame, key: str, windows: list[int] | None, window: int, slots: np.ndarray | None = None) -> DataFrame:
    """Fingerprints ``(key, size, print)``: for items, of their own window size; else for each of ``windows``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            rows, sizes, prints = [], [], []
            for i, text in enumerate(as_bytes(batch.column(1))):
                words = word_hashes(text, LETTERS_AND_DIGITS)
                for size in windows or ([min(window, len(words))] if len(words) else []):
                    found = fingerprints(words, size)
                    if slots is not None:
                        found = found[slots[(found % np.uint64(SLOTS)).astype(np.int64)]]
                    rows.append(np.full(len(found), i))
                    sizes.append(np.full(len(found), size, dtype=np.int32))
                    prints.append(found.view(np.int64))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(prints))],
                                                 [key, "size", "print"])

    return table.select(key, "text").mapInArrow(run, f"{key} long, size int, print long")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with the words that stand inside any ``window`` consecutive words of a benchmark item.

    Adds ``n_words``, ``n_hit`` (words inside an occurrence), ``items`` (ids of the items found, sorted
    as text). An item of fewer words is one window; one without words is never found. Null texts have
    no words. Rows with one ``doc_id`` are searched each on its own. Items without an id count as hits
    and are named by an empty text.
    """
    items = _prints(benchmark, "item_id", None, window)
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())  # at most `window` numbers
    slots = np.zeros(SLOTS, dtype=bool)
    used = items.select(F.expr(f"cast(print & {SLOTS - 1} as int)").alias("slot")).distinct().toArrow()  # at most SLOTS numbers
    slots[used.column("slot").to_numpy()] = True

    keyed = benchmark.select(F.col("item_id").alias("_item"), F.col("text").alias("_text")).distinct()
    hits = _prints(docs, "doc_id", sizes, window, slots).join(items.distinct(), ["size", "print"]).select("doc_id", "item_id").distinct() if sizes else \
        docs.sparkSession.createDataFrame([], "doc_id long, item_id long")
    found = (hits.join(keyed, F.col("item_id").eqNullSafe(F.col("_item"))).groupBy("doc_id")
             .agg(F.collect_list(F.struct(F.coalesce(F.col("_item").cast("string"), F.lit("")).alias("id"), F.col("_text").alias("text"))).alias("_items"))
             .withColumnRenamed("doc_id", "_doc"))
    columns = docs.columns
    both = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_doc")), "left").select(*columns, "_items")

    def extend(texts: pa.Array, items: pa.Array) -> pa.Array:
        n_words, n_hit, names = [], [], []
        for text, near in zip(as_bytes(texts), items.to_pylist()):
            words = word_hashes(text, LETTERS_AND_DIGITS)
            hit, of, grams = np.zeros(len(words) + 1, dtype=np.int64), set(), {}
            for item in near or ():
                own = word_hashes((item["text"] or "").encode(), LETTERS_AND_DIGITS)
                size = min(window, len(own))
                if size not in grams:
                    grams[size] = gram_hashes(words, size)
                at = np.flatnonzero(np.isin(grams[size], gram_hashes(own, size)))
                if len(at):
                    of.add(item["id"])
                    hit[at] += 1
                    np.subtract.at(hit, at + size, 1)
            n_words.append(len(words))
            n_hit.append(int((np.cumsum(hit[:-1]) > 0).sum()))
            names.append(sorted(of))
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(names, pa.list_(pa.string()))],
                                          ["n_words", "n_hit", "items"])

    return both.withColumn("_found", F.arrow_udf(extend, "n_words long, n_hit long, items array<string>")("text", "_items")).select(*columns, "_found.*")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, and how much of them."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = contamination(docs, read_table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))

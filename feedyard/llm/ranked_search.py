"""Ranked search of all documents for each of a set of questions, exactly and without scoring them all.

Which of a question's terms a document holds is a row of bits, its mask. Documents with one mask form a group, and no
document of a group can score higher than the largest share of each of its terms together. The groups are
scored from the highest such bound down, until no group left can reach the lowest place that is still to win.

Documents are read once for each block of questions: a question set of any size is searched in blocks, each
small enough to be sent to all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.top_rows import first_rows
from feedyard.llm.words import LETTERS_AND_DIGITS, as_bytes, small_batches, word_hashes
from feedyard.session import new_work_dir
from feedyard.tables import read_table

#: Different terms in a block of questions (a single question may have more).
BLOCK_TERMS = 20_000
#: Documents times terms that are laid out as a table at a time.
CELLS = 1 << 23
#: Masks that are scored before the bound is looked at again.
MASKS = 256


def _question_terms(questions: DataFrame) -> DataFrame:
    """Distinct ``(item_id, term)``; a term is the hash of a word in small letters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            terms = [np.unique(word_hashes(t, LETTERS_AND_DIGITS)) for t in as_bytes(batch.column(1))]
            rows = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(np.concatenate(terms).view(np.int64))], ["item_id", "term"])

    return questions.select(F.col("item_id").cast("long"), "text").mapInArrow(run, "item_id long, term long").distinct()


def _blocks(terms: DataFrame) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    """Questions with their terms, in blocks of about ``BLOCK_TERMS`` terms."""
    block, size, at, own = [], 0, None, []
    for row in terms.orderBy("item_id", "term").toLocalIterator():
        if own and row.item_id != at:
            block.append((at, np.array(own, dtype=np.int64)))
            size, own = size + len(own), []
            if size >= BLOCK_TERMS:
                yield block
                block, size = [], 0
        at = row.item_id
        own.append(row.term)
    if own:
        yield [*block, (at, np.array(own, dtype=np.int64))]


def _postings(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Per document with words: ``n`` (its words), and which of the sorted ``terms`` it holds how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            sizes, at, times = [], [], []
            for text in as_bytes(batch.column(1)):
                words = word_hashes(text, LETTERS_AND_DIGITS).view(np.int64)
                near = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
                held, often = np.unique(near[terms[near] == words], return_counts=True)
                sizes.append(len(words))
                at.append(held.astype(np.int32))
                times.append(often.astype(np.int32))
            ends = pa.array(np.cumsum([0, *map(len, at)], dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x))) for x in (at, times))],
                ["doc_id", "n", "terms", "times"])

    schema = "doc_id long, n long, terms array<int>, times array<int>"
    return docs.select("doc_id", "text").mapInArrow(run, schema).where("n > 0")


def masks_of(held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns of a table of bits (terms by documents), as ``(masks by terms, mask number of each document)``."""
    packed = np.packbits(held, axis=0)
    wide = np.zeros((held.shape[1], -(-len(packed) // 8) * 8), dtype=np.uint8)
    wide[:, : len(packed)] = packed.T
    keys = wide.view(np.uint64)[:, 0] if wide.shape[1] == 8 else wide.view(f"V{wide.shape[1]}")[:, 0]
    _, first, number = np.unique(keys, return_index=True, return_inverse=True)
    return held[:, first].T, number


class Best:
    """The ``limit`` highest scores of one question so far, equal scores by ascending document id."""

    def __init__(self, limit: int) -> None:
        self.limit, self.scores, self.ids = limit, np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)

    def least(self) -> int:
        """A score below this one wins no place."""
        return int(self.scores[-1]) if len(self.scores) == self.limit else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        may = scores >= self.least()
        scores, ids = np.concatenate([self.scores, scores[may]]), np.concatenate([self.ids, ids[may]])
        first = np.lexsort((ids, -scores))[: self.limit]
        self.scores, self.ids = scores[first], ids[first]


def search(best: Best, shares: np.ndarray, held: np.ndarray, ids: np.ndarray) -> int:
    """Add a batch of documents to a question's best; gives back how many were scored.

    ``shares`` holds what each of the question's terms adds to each document's score, ``held`` whether it is there.
    """
    masks, number = masks_of(held)
    bounds = masks @ shares.max(axis=1)
    order = np.argsort(-bounds, kind="stable")
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    by_mask = np.argsort(place[number], kind="stable")
    ends = np.cumsum(np.bincount(place[number], minlength=len(order)))
    done, at = 0, 0
    while at < len(order) and bounds[order[at]] >= best.least():
        at = min(at + MASKS, len(order))
        docs = by_mask[done : ends[at - 1]]
        best.add(shares[:, docs].sum(axis=0), ids[docs])
        done = int(ends[at - 1])
    return done


def _search_block(postings: DataFrame, block: list[tuple[int | None, np.ndarray]], terms: np.ndarray, weights: np.ndarray, n_docs: int, n_terms: int, limit: int) -> DataFrame:
    """The best documents of each partition for every question of a block."""
    questions = [np.searchsorted(terms, own) for _, own in block]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(limit) for _ in questions]
        step = max(1, CELLS // len(terms))
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                ids, n, at, times = batch.columns
                ids, sizes = np.asarray(ids), np.diff(np.asarray(at.offsets))
                length = 50 + 50 * np.asarray(n) * n_docs // n_terms
                of, tf, doc = np.asarray(at.flatten()), np.asarray(times.flatten()).astype(np.int64), np.repeat(np.arange(len(ids)), sizes)
                table = np.zeros((len(terms), len(ids)), dtype=np.int64)
                table[of, doc] = weights[of] * (1_000_000_000 * tf // (1000 * tf + 20 * length[doc]))
                for own, found in zip(questions, best):
                    shares = table[own]
                    search(found, shares, shares > 0, ids)
        rows = [(i, s, d) for i, found in enumerate(best) for s, d in zip(found.scores.tolist(), found.ids.tolist())]
        items, scores, docs = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array([block[i][0] for i in items], pa.int64()), pa.array(docs, pa.int64()), pa.array(scores, pa.int64())], ["item_id", "doc_id", "score"])

    return postings.where("doc_id IS NOT NULL AND size(terms) > 0").select("doc_id", "n", "terms", "times").mapInArrow(run, "item_id long, doc_id long, score long")


def ranked_search(docs: DataFrame, questions: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` documents ``(doc_id, text)`` that match each question ``(item_id, text)`` best.

    Returns ``item_id``, ``rank``, ``doc_id`` and ``score``, for scores above 0. Terms are runs of ASCII letters, digits and
    non-ASCII characters, in small letters. A term counts by its rarity, with diminishing returns for
    repeats and a discount for long documents. Null or empty texts have no terms. Rows that share an ``item_id`` are one
    question. Rows that share a ``doc_id`` are ranked each on its own; rows without one count in the
    statistics but aren't returned.
    """
    spark, folder, parts = docs.sparkSession, new_work_dir(docs.sparkSession, "ranked_search"), []
    for number, block in enumerate(_blocks(_question_terms(questions))):
        terms = np.unique(np.concatenate([own for _, own in block]))
        _postings(docs, terms).write.parquet(f"{folder}/postings-{number}")
        postings = spark.read.parquet(f"{folder}/postings-{number}")
        n_docs, n_terms = postings.agg(F.count("*"), F.sum("n")).first()
        if not n_docs:
            continue
        held = np.zeros(len(terms), dtype=np.int64)
        for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per term of the block
            held[row["term"]] = row["count"]
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], dtype=np.int64)
        _search_block(postings, block, terms, weights, n_docs, n_terms, limit).write.parquet(f"{folder}/best-{number}")
        parts.append(f"{folder}/best-{number}")
    found = spark.read.parquet(*parts) if parts else spark.createDataFrame([], "item_id long, doc_id long, score long")
    return first_rows(found, ["item_id"], [F.desc("score"), F.asc("doc_id")], limit).select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))

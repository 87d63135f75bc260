"""Hard negatives for contrastive training: rows of another label that score close to a positive, but below it.

Scores are inner products of integer vectors. All rows that reach a threshold with an anchor are found as in a threshold
join: rows are indexed by coordinate, but not for the last coordinates, where the norm of what is left of a row and
of the anchor can't reach the threshold by itself. Partial scores add up coordinate by coordinate, and a pair is
dropped once the norms that remain can't lift it over the threshold. The threshold starts high and is lowered until
the anchor has all the rows it needs.

Anchors are taken in blocks, each small enough to be sent to all tasks. Coordinates are worked on in groups, and
rows in batches, as matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.top_rows import first_rows
from feedyard.session import new_work_dir
from feedyard.tables import read_table

#: Numbers in a block of anchors, and in a batch of rows.
ANCHOR_CELLS, ROW_CELLS = 1 << 20, 1 << 20
#: Anchors that are compared with a batch of rows at a time.
TILE = 256
#: Coordinates that are worked on together.
GROUP = 16
#: Where the threshold starts, and by which factor it is lowered.
START, LOWER = 0.8, 0.6


def remaining(rows: np.ndarray) -> np.ndarray:
    """The norm of each row from each group of coordinates on; last, 0."""
    groups = np.add.reduceat(rows * rows, np.arange(0, rows.shape[1], GROUP), axis=1)
    out = np.zeros((len(rows), groups.shape[1] + 1))
    out[:, :-1] = np.sqrt(np.cumsum(groups[:, ::-1], axis=1)[:, ::-1]) * (1 + 1e-9)
    return out


def reaching(anchors: np.ndarray, rows: np.ndarray, left: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(anchor, row, score)`` of all pairs whose score is at least the anchor's own threshold ``least``.

    ``left`` is what ``remaining`` gives for ``rows``.
    """
    own = remaining(anchors)
    sums = np.zeros((len(anchors), len(rows)))
    possible = own[:, :1] * left[:, 0] >= least[:, None]
    reach, lowest = own.max(axis=0), least.min()
    indexed = np.ones(len(rows), dtype=bool)
    for g in range(left.shape[1] - 1):
        indexed &= left[:, g] * reach[g] >= lowest  # from here on, the rest of the other rows can't reach any threshold by itself
        at = np.flatnonzero(indexed & possible.any(axis=0))
        if not len(at):
            break
        part = slice(g * GROUP, (g + 1) * GROUP)
        sums[:, at] += anchors[:, part] @ rows[at, part].T
        possible[:, at] &= sums[:, at] + own[:, g + 1, None] * left[at, g + 1] >= least[:, None]
    i, j = np.nonzero(possible)
    scores = sums[i, j]
    rest = ~indexed[j]
    scores[rest] = np.einsum("ij,ij->i", anchors[i[rest]], rows[j[rest]])
    keep = scores >= least[i]
    return i[keep], j[keep], scores[keep].astype(np.int64)


class Windows:
    """For each anchor some ranges of scores (``low`` to ``high``, one row of both for each anchor), each with its first ``limit`` rows so far."""

    def __init__(self, low: np.ndarray, high: np.ndarray, limit: int) -> None:
        self.low, self.high, self.limit = low, high, limit
        self.window = self.scores = self.ids = np.empty(0, dtype=np.int64)
        self.floors = np.where(low <= high, low, np.inf)

    def add(self, anchor: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Rows found with an anchor; each counts in all ranges that it lies in."""
        fits = (scores[:, None] >= self.floors[anchor]) & (scores[:, None] <= self.high[anchor])
        pair, slot = np.nonzero(fits)
        window = np.concatenate([self.window, anchor[pair] * self.low.shape[1] + slot])
        scores, ids = np.concatenate([self.scores, scores[pair]]), np.concatenate([self.ids, ids[pair]])
        order = np.lexsort((ids, -scores, window))
        window, scores, ids = window[order], scores[order], ids[order]
        place = np.arange(len(window)) - np.searchsorted(window, window)
        first = place < self.limit
        self.window, self.scores, self.ids = window[first], scores[first], ids[first]
        full = first & (place == self.limit - 1)
        self.floors.reshape(-1)[window[full]] = scores[full]

    def fill(self, anchors: np.ndarray, rows: np.ndarray, ids: np.ndarray, allowed) -> None:
        """Search a batch of rows; ``allowed(anchor, row)`` tells which pairs count."""
        left = remaining(rows)
        top = np.minimum(self.high.max(axis=1), remaining(anchors)[:, 0] * left[:, 0].max())
        above = np.full(len(anchors), np.inf)
        least = np.maximum(START * top, self.floors.min(axis=1))
        todo = np.flatnonzero(least < np.inf)
        while len(todo):
            i, j, scores = reaching(anchors[todo], rows, left, least[todo])
            i = todo[i]
            new = (scores < above[i]) & allowed(i, j)
            self.add(i[new], scores[new], ids[j[new]])
            above[todo] = least[todo]
            floors = self.floors.min(axis=1)
            todo = todo[least[todo] > floors[todo]]
            lower = LOWER * least[todo]
            least[todo] = np.where(lower > START * LOWER**4 * top[todo], np.maximum(lower, floors[todo]), floors[todo])


def _search(rows: DataFrame, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, low: np.ndarray, high: np.ndarray, limit: int, same: bool) -> DataFrame:
    """The first rows of each partition in every anchor's ranges, among rows of the same label or of others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = [slice(at, at + TILE) for at in range(0, len(anchors), TILE)]
        found = [Windows(low[tile], high[tile], limit) for tile in tiles]
        for whole in batches:
            step = max(1, ROW_CELLS // anchors.shape[1])
            for start in range(0, whole.num_rows, step):
                own_ids, own_labels, vectors = whole.slice(start, step).columns
                own_ids, own_labels = np.asarray(own_ids), np.asarray(own_labels)
                vectors = np.asarray(vectors.flatten()).reshape(len(own_ids), -1).astype(np.float64)
                for tile, windows in zip(tiles, found):
                    windows.fill(anchors[tile], vectors, own_ids,
                                 lambda i, j: ((labels[tile][i] == own_labels[j]) == same) & (ids[tile][i] != own_ids[j]))
        for tile, windows in zip(tiles, found):
            anchor, slot = np.divmod(windows.window, low.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(ids[tile][anchor]), pa.array(slot), pa.array(windows.ids), pa.array(windows.scores)], ["anchor_id", "slot", "vec_id", "score"])

    return rows.select("vec_id", "label", "vector").mapInArrow(run, "anchor_id long, slot long, vec_id long, score long")


def _blocks(anchors: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of the anchors, in blocks of vectors of one length."""
    block: list = []
    for row in anchors.orderBy(F.size("a.vector"), "vec_id").toLocalIterator():
        if block and (len(row.a.vector) != len(block[0].a.vector) or len(block) * len(row.a.vector) >= ANCHOR_CELLS):
            yield np.array([r.vec_id for r in block]), np.array([r.a.label for r in block]), np.array([r.a.vector for r in block], dtype=np.float64)
            block = []
        block.append(row)
    if block:
        yield np.array([r.vec_id for r in block]), np.array([r.a.label for r in block]), np.array([r.a.vector for r in block], dtype=np.float64)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """Negatives for each anchor and each of its best positives among all rows ``(vec_id, label, embedding)``.

    A component counts as the integer below ``scale`` times its value. An anchor's positives are the rows of its label
    with the highest scores; the negatives of each are the highest-scoring rows of other labels whose
    score is within ``percent`` of the positive's. Equal scores go by ascending ``vec_id``. Returns ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, with an empty vector, or with null or non-finite components take no part, and
    vectors of different lengths are never compared. Of anchors that share an id, the one with the smallest
    label and vector counts. Scores are exact up to 2**53.
    """
    spark, folder, parts = vectors.sparkSession, new_work_dir(vectors.sparkSession, "hard_negatives"), []
    values = F.col("embedding").cast("array<double>")
    fit = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(values) > 0) & F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = vectors.where(fit).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.transform(values, lambda x: F.floor(x * scale)).alias("vector"), is_anchor.alias("anchor"))
    whole.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    anchors = rows.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("a"))
    for number, (ids, labels, block) in enumerate(_blocks(anchors)):
        same_length = rows.where(F.size("vector") == block.shape[1])
        every = np.full((len(ids), 1), 1 << 62)
        best = first_rows(_search(same_length, ids, labels, block, -every, every, positives, True), ["anchor_id"], [F.desc("score"), F.asc("vec_id")], positives)
        low, high = np.ones((len(ids), positives), dtype=np.int64), np.zeros((len(ids), positives), dtype=np.int64)
        best.select("anchor_id", F.col("rank").cast("long").alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).write.parquet(f"{folder}/positives-{number}")
        best = spark.read.parquet(f"{folder}/positives-{number}")
        for row in best.collect():  # a few rows for each anchor of the block
            at = np.searchsorted(ids, row.anchor_id), row.slot - 1
            low[at], high[at] = -(-percent[0] * row.positive_score // 100), percent[1] * row.positive_score // 100
        found = _search(same_length, ids, labels, block, low, high, negatives, False)
        found.join(F.broadcast(best.withColumn("slot", F.col("slot") - 1)), ["anchor_id", "slot"]).write.parquet(f"{folder}/found-{number}")
        parts.append(f"{folder}/found-{number}")
    schema = "anchor_id long, slot long, vec_id long, score long, positive_id long, positive_score long"
    found = spark.read.parquet(*parts) if parts else spark.createDataFrame([], schema)
    first = first_rows(found, ["anchor_id", "slot"], [F.desc("score"), F.asc("vec_id")], negatives)
    return first.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_hard_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh label is moved on by one, as noise."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, tables, "embeddings").select("vec_id", label.alias("label"), "embedding")
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)

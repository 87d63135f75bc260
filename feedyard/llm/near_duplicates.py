"""Near-duplicate documents: MinHash signatures, an inverted join over their coordinates, exact confirmation.

1. Each document becomes its set of word shingles. Equal sets are one class, joined on its smallest id.
2. A class is posted under each (coordinate, value) pair of its signature. Two alike texts share at least
   ``least_shared`` of the pairs. So they also meet in a list if each class leaves out its longest lists, one
   fewer than that. Lists that many texts are in for a common passage are mostly left out this way.
3. The members of a list are compared with each other on their signatures. Long lists are cut into blocks,
   and each pair of blocks is compared by its own task. A list gives only links that connect its alike
   members, so it costs as many rows as it has members, never their pairs.
4. Texts connected by these links are compared on their full shingle sets, again in blocks. Texts that
   are already connected through others aren't compared again.
5. The confirmed links give the connected components.

Every table here grows with the documents, so all joins are merge joins: none is gathered on the driver for a broadcast.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.components import connected_components
from feedyard.llm.words import as_bytes, mix, shingle_set, small_batches
from feedyard.session import new_work_dir
from feedyard.tables import read_table

#: Signature coordinates, and the chance that a pair that is just alike enough shares too few of them to be compared.
COORDINATES = 48
MISSED = 1e-9
#: Members of one block of a posting list that are compared together.
BLOCK_MEMBERS = 4096
#: Shingles of one block of documents that are compared together.
BLOCK_SHINGLES = 400_000

_FACTORS = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """The smallest value of the set under each of several hash functions, 32 bits each."""
    out = np.empty(coordinates, dtype=np.uint32)
    for i in range(coordinates):
        out[i] = (shingles * _FACTORS[i]).min() >> np.uint64(32)
    return out


def least_shared(coordinates: int, percent: int, missed: float = MISSED) -> int:
    """The number of equal coordinates that sets with ``percent`` in common reach, but for a chance of ``missed``."""
    alike, below, shared = percent / 100, 0.0, 0
    while shared < coordinates:
        below += comb(coordinates, shared) * alike**shared * (1 - alike) ** (coordinates - shared)
        if below > missed:
            break
        shared += 1
    return max(shared, 1)


def sketches(docs: DataFrame, size: int, coordinates: int) -> DataFrame:
    """Per document: size of its shingle set, a digest of the set, its signature, and the last byte of each coordinate.

    All but the size are null for an empty set.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            sets = [shingle_set(t, size) for t in as_bytes(batch.column(1))]
            signatures = [signature(s, coordinates) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([None if s is None else s.view(np.int32) for s in signatures], pa.list_(pa.int32())),
                pa.array([None if s is None else s.astype(np.uint8).tobytes() for s in signatures], pa.binary()),
            ], ["doc_id", "n_shingles", "class", "signature", "short"])

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n_shingles long, class binary, signature array<int>, short binary")


def linked_signatures(begin: np.ndarray, short: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each group of rows, all that have ``shared`` equal columns, directly or through others.

    ``begin`` has the first row of each group, and after them the number of rows.
    """
    sizes = np.diff(begin)
    first = np.repeat(begin[:-1], sizes)
    alike = (short == short[first]).sum(axis=1) >= shared
    a, b = [first[alike]], [np.flatnonzero(alike)]
    apart = np.add.reduceat(~alike, begin[:-1], dtype=np.int64)
    for group in np.flatnonzero((apart > 0) & (sizes > 2)).tolist():
        rows = np.arange(begin[group], begin[group + 1])
        reached, left = rows[alike[rows]].tolist()[1:], rows[~alike[rows]]
        while len(left):
            if not reached:
                reached, left = [int(left[0])], left[1:]
            row = reached.pop()
            near = (short[left] == short[row]).sum(axis=1) >= shared
            if near.any():
                a.append(np.full(near.sum(), row))
                b.append(left[near])
                reached.extend(left[near].tolist())
                left = left[~near]
    a, b = np.concatenate(a), np.concatenate(b)
    return a[a != b], b[a != b]


def _candidates(lists: DataFrame, shared: int) -> DataFrame:
    """Links between members of a posting list, from rows ``(at, value, one, other, first_id, short)``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(keys: np.ndarray, ids: np.ndarray, short: np.ndarray) -> pa.RecordBatch:
            begin = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
            a, b = linked_signatures(np.append(begin, len(keys)), short, shared)
            found = np.unique(np.column_stack([ids[a], ids[b]]), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [np.column_stack([batch.column(i).to_numpy() for i in range(4)]), batch.column(4).to_numpy(),
                    np.frombuffer(b"".join(batch.column(5).to_pylist()), dtype=np.uint8).reshape(batch.num_rows, -1)]
            rest = rows if rest is None else [np.concatenate(x) for x in zip(rest, rows)]
            whole = int(np.flatnonzero((rest[0] != rest[0][-1]).any(axis=1))[-1:].sum() + 1) if (rest[0][0] != rest[0][-1]).any() else 0
            if whole:  # the last list may go on in the next batch
                yield links(*(x[:whole] for x in rest))
                rest = [x[whole:] for x in rest]
        if rest is not None:
            yield links(*rest)

    return lists.select("at", "value", "one", "other", "first_id", "short").mapInArrow(compare, "a long, b long")


def _in_blocks(rows: DataFrame, key: str) -> DataFrame:
    """Deal rows to their group's number of ``blocks`` by ``key``, and repeat each for all pairs ``(one, other)`` with its block."""
    own = F.pmod(F.xxhash64(key), F.col("blocks")).cast("int")
    return rows.select("*", own.alias("_own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("_with")).select(
        *[c for c in rows.columns if c != "blocks"], F.least("_own", "_with").alias("one"), F.greatest("_own", "_with").alias("other"))


def linked_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose overlap is at least ``percent`` of their union, directly or through others."""
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    order = np.argsort(sizes, kind="stable")
    sets, sizes, ids = [sets[i] for i in order], sizes[order], ids[order]
    distinct, flat = np.unique(np.concatenate(sets), return_inverse=True)
    begin = np.cumsum(sizes) - sizes
    # Start from the set that shares most with the others: it connects most of them at once.
    common = np.add.reduceat(np.bincount(flat)[flat], begin) / sizes
    first = int(np.argmax(common))
    marked = np.zeros(len(distinct), dtype=bool)
    for i in [first, *range(len(sets))]:
        if i != first and root(i) == root(first):
            continue  # every set outside this component is compared with all others
        low = int(np.searchsorted(sizes, -(-percent * sizes[i] // 100)))
        high = int(np.searchsorted(sizes, 100 * sizes[i] // percent, side="right"))
        own = flat[begin[i] : begin[i] + sizes[i]]
        marked[own] = True
        shared = np.add.reduceat(marked[flat[begin[low] : begin[high - 1] + sizes[high - 1]]], begin[low:high] - begin[low], dtype=np.int64)
        marked[own] = False
        for j in (np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes[low:high] - shared)) + low).tolist():
            parent[root(j)] = root(i)
    least: dict[int, int] = {}
    for i, name in enumerate(ids.tolist()):
        least[root(i)] = min(name, least.get(root(i), name))
    return [(name, least[root(i)]) for i, name in enumerate(ids.tolist()) if name != least[root(i)]]


def _compare(groups: DataFrame, size: int, percent: int) -> DataFrame:
    """Links within each group of rows ``(component, one, other, doc_id, text)``; a group is small enough for one task's memory."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets, links = None, [], [], []

        def close() -> None:
            if len(ids) > 1:
                links.extend(linked_sets(np.array(ids, dtype=np.int64), sets, percent))
            ids.clear(), sets.clear()

        for batch in small_batches(batches, "text"):
            for *now, name, text in zip(*(batch.column(i).to_pylist() for i in range(4)), as_bytes(batch.column(4))):
                if now != key:
                    close()
                    key = now
                ids.append(name)
                sets.append(shingle_set(text, size))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])
            links.clear()
        close()
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return groups.select("component", "one", "other", "doc_id", "text").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, coordinates: int = COORDINATES) -> DataFrame:
    """Components of documents whose sets of ``size``-word shingles overlap by ``percent`` of their union or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that can be reached) and
    ``kept`` (whether it is the document's own) for each row of ``docs``. Documents without words
    link with nothing. Rows that repeat a ``doc_id`` share its component; a row without one stands
    alone and is kept.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near_duplicates")
    sketches(docs, size, coordinates).write.parquet(f"{folder}/sketches")
    sketched = spark.read.parquet(f"{folder}/sketches")
    named = sketched.where("doc_id IS NOT NULL AND class IS NOT NULL")
    named.groupBy("class").agg(F.min("doc_id").alias("first_id"), *(F.first(c).alias(c) for c in ("n_shingles", "signature", "short"))).withColumn(
        "node", F.xxhash64("class")).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    shared = least_shared(coordinates, percent)
    posts = classes.select("node", F.posexplode("signature").alias("at", "value"))
    sizes = posts.groupBy("at", "value").agg(F.count("*").alias("_n")).where("_n > 1")
    by_size = posts.join(sizes.hint("merge"), ["at", "value"]).groupBy("node").agg(F.sort_array(F.collect_list(F.struct("_n", "at", "value"))).alias("_lists"))
    deciding = by_size.where(F.size("_lists") >= shared).select("node", F.explode(F.slice("_lists", 1, F.size("_lists") - (shared - 1))).alias("_l"))
    lists = _in_blocks(deciding.select("node", "_l.at", "_l.value", F.ceil(F.col("_l._n") / BLOCK_MEMBERS).cast("int").alias("blocks")), "node")
    lists = lists.join(classes.select("node", "first_id", "short").hint("merge"), "node").repartition("at", "value", "one", "other")
    near = connected_components(_candidates(lists.sortWithinPartitions("at", "value", "one", "other"), shared))
    near = near.join(classes.groupBy("first_id").agg(F.sum("n_shingles").alias("n_shingles")).hint("merge"), F.col("node") == F.col("first_id")).drop("node")

    blocks = near.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = _in_blocks(near.join(blocks.hint("merge"), "component").select("component", "first_id", "blocks"), "first_id")
    texts = docs.select("doc_id", "text").join(members.hint("merge"), F.col("doc_id") == F.col("first_id"))
    groups = texts.repartition("component", "one", "other").sortWithinPartitions("component", "one", "other")
    components = connected_components(_compare(groups, size, percent))

    whole = classes.select("class", "first_id").join(components.hint("merge"), F.col("first_id") == F.col("node"), "left").select(
        "class", F.coalesce("component", "first_id").alias("component"))
    found = named.join(whole.hint("merge"), "class").groupBy("doc_id").agg(F.min("component").alias("component"))
    out = sketched.select("doc_id", "n_shingles").join(found.hint("merge"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 85 % or more of their three-word shingles."""
    return near_duplicates(read_table(spark, tables, "documents"), size=3, percent=85)

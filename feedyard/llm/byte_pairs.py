"""Byte-level BPE: texts to token ids and back, by the merge ranks of a ``.tiktoken`` file.

A text is split into pieces, and the bytes of a piece are merged pair by pair, always the leftmost pair of the
lowest rank first. The pairs wait in a queue with one bucket per rank. A bitmap over the buckets, with a smaller
bitmap over its words and so on, finds the lowest rank in a few steps. Merged tokens form a linked list, so the
time grows with the length of a piece and not with its square, which long runs of letters need. All pieces that
a worker meets for the first time go through the queue together.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.token_counts import slices
from feedyard.llm.words import small_batches
from feedyard.tables import read_table

#: The split rule that public rank files are used with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that a worker remembers before it starts afresh, and the characters of the longest one it remembers.
REMEMBERED, SHORT = 500_000, 64
#: A word of the bitmaps has 2 to the power of this many bits.
WORD = 8
LOW = (1 << WORD) - 1


class RankQueue:
    """Positions in buckets by rank; ``lowest`` names the lowest rank that has a bucket with positions."""

    def __init__(self, ranks: int) -> None:
        self.buckets: list[list[int]] = [[] for _ in range(ranks)]
        self.levels: list[list[int]] = []
        while not self.levels or len(self.levels[-1]) > 1:
            ranks = (ranks + (1 << WORD) - 1) >> WORD
            self.levels.append([0] * ranks)

    def fill(self, rank: int, positions: list[int]) -> None:
        """Put ascending positions into a bucket that is empty."""
        self.buckets[rank] = positions
        for level in self.levels:
            word = rank >> WORD
            known = level[word]
            level[word] = known | 1 << (rank & LOW)
            if known:  # the levels above know of this word
                break
            rank = word

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets[rank]
        if bucket:
            heappush(bucket, position)
        else:
            self.fill(rank, [position])

    def lowest(self) -> int:
        """The lowest rank that has positions, or -1."""
        rank = 0
        for level in reversed(self.levels):
            word = level[rank]
            if not word:
                return -1
            rank = (rank << WORD) + (word & -word).bit_length() - 1
        return rank

    def close(self, rank: int) -> None:
        """Take a rank whose bucket has become empty off the bitmaps."""
        for level in self.levels:
            word = rank >> WORD
            level[word] &= ~(1 << (rank & LOW))
            if level[word]:
                break
            rank = word


class BytePairs:
    """Encodes and decodes with one rank file."""

    def __init__(self, path: str) -> None:
        import regex

        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.queue = RankQueue(max(self.tokens) + 1)
        self.of_two = np.array([self.ranks.get(bytes([a, b]), -1) for a in range(256) for b in range(256)], dtype=np.int32)
        self.pieces = regex.compile(SPLIT)
        self.known: dict[str, tuple[int, ...]] = {}

    def merged(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Ids of each piece. The pieces stand in one linked list, in which no pair crosses a border."""
        ranks, queue = self.ranks, self.queue
        whole = [ranks.get(piece) for piece in pieces]  # a piece that is a token needs no merges
        parts = [piece for piece, rank in zip(pieces, whole) if rank is None]
        data = b"".join(parts)
        n = len(data)
        starts = np.cumsum([0, *map(len, parts)])
        border = np.zeros(n + 1, dtype=bool)
        border[starts] = True

        raw = np.frombuffer(data, dtype=np.uint8).astype(np.int32)
        first = np.append(self.of_two[(raw[:-1] << 8) + raw[1:]], np.int32([-1, -1]))[: n + 1]
        first[starts - 1] = -1
        by_rank = np.argsort(first, kind="stable")[np.count_nonzero(first < 0) :]
        found, at = np.unique(first[by_rank], return_index=True)
        for rank, positions in zip(found.tolist(), np.split(by_rank, at[1:])):
            queue.fill(rank, positions.tolist())

        # A token starts at its position and ends where the next one starts; waits[i] is the rank of the pair that starts at i.
        after, before, waits, border = list(range(1, n + 2)), list(range(-1, n)), first.tolist(), border.tolist()
        rank_of, push = ranks.get, queue.push
        while (rank := queue.lowest()) >= 0:
            bucket, lowest = queue.buckets[rank], rank
            while bucket and lowest >= rank:
                i = heappop(bucket)
                if waits[i] != rank:  # one of the two tokens has been merged since
                    continue
                gone = after[i]
                end = after[i] = after[gone]
                waits[i] = waits[gone] = -1
                before[end] = i
                if not border[end] and (new := rank_of(data[i : after[end]], -1)) >= 0:
                    waits[i] = new
                    push(new, i)
                    if new < lowest:
                        lowest = new
                if not border[i]:
                    left = before[i]
                    new = waits[left] = rank_of(data[left:end], -1)
                    if new >= 0:
                        push(new, left)
                        if new < lowest:
                            lowest = new
            if not bucket:
                queue.close(rank)

        out, at = [], 0
        for rank in whole:
            if rank is not None:
                out.append((rank,))
                continue
            ids = []
            while not ids or not border[at]:
                ids.append(ranks[data[at : after[at]]])
                at = after[at]
            out.append(tuple(ids))
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        pieces = [self.pieces.findall(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        new = list(set().union(*pieces).difference(known))
        known.update(zip(new, self.merged([piece.encode() for piece in new])))
        out = [np.fromiter(chain.from_iterable(map(known.__getitem__, p)), dtype=np.int32) for p in pieces]
        for piece in new:
            if len(piece) > SHORT:
                del known[piece]
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _loaded(path: str) -> BytePairs:
    return BytePairs(path)


def _lists(found: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, dtype=np.int32), *found])))


def token_ids(text: Column, ranks: str) -> Column:
    """Token ids of a text as an array of integers; a null text has none, like an empty one.

    ``ranks`` is the path of the rank file, on every executor. Text that looks like a special token is ordinary text.
    """

    def encode(column: pa.Array) -> pa.Array:
        pairs, texts = _loaded(ranks), [text or "" for text in column.to_pylist()]
        found = [ids for part in slices(texts) for ids in pairs.encode(texts[part])]
        return _lists(found)

    # Marked so that a plan which uses the ids twice doesn't encode twice.
    return F.arrow_udf(encode, "array<int>").asNondeterministic()(text)


def token_bytes(ids: Column, ranks: str) -> Column:
    """The bytes that token ids stand for: those of the text, if they are all of its ids. Null stays null.

    An id that the rank file lacks raises ``KeyError``.
    """

    def decode(column: pa.Array) -> pa.Array:
        pairs = _loaded(ranks)
        return pa.array([pairs.decode(row.values.to_numpy()) if row.is_valid else None for row in column], pa.binary())

    return F.arrow_udf(decode, "binary")(ids)


def round_trips(docs: DataFrame, ranks: str) -> DataFrame:
    """``(doc_id, ids, decoded)`` for every document: its token ids, and the bytes that these stand for.

    Both are worked out by one Python worker, and for a few million characters at a time. A null text has no ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _loaded(ranks)
        for batch in small_batches(batches, "text", 1 << 21):
            found = pairs.encode([text or "" for text in batch.column(1).to_pylist()])
            decoded = pa.array([pairs.decode(ids) for ids in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(found), decoded], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def document_token_ids(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents with the public multilingual vocabulary and decode them again, with digests of both."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return round_trips(read_table(spark, tables, "documents"), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

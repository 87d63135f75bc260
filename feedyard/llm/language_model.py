"""A hierarchical Pitman-Yor language model of words, trained and applied as Spark jobs.

Every preceding word is a restaurant of the Chinese-restaurant process; its customers are the
words that follow it. All restaurants share one parent, the restaurant of words whatever precedes
them, whose customers are the tables below it, and which falls back on a uniform choice. Gibbs
sweeps seat all customers anew, given everyone else's tables as the previous sweep left them.
Predictions are averaged over sweeps.

How it is spread:

* Texts are cut into shards of bounded size where they are read, and kept as packed numbers. A shard
  asks once for each of its distinct words and pairs of neighbours, with their counts.
* Words and pairs are dealt to blocks by ranges of their hash, so a frequent word's pairs lie in
  all blocks. What shards and blocks tell each other is one row of packed numbers, in an order that both know.
* A pair that occurs once has one table in every sweep, so only the other pairs are seated.
* Random numbers follow from the pair and the sweep: a repeated task seats its customers alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.words import as_bytes, mix, small_batches, word_hashes
from feedyard.session import new_work_dir
from feedyard.tables import read_table

#: Bytes of text in a shard, about; a shard is counted and scored in one task's memory.
SHARD_BYTES = 16 << 20
#: What a text adds to that besides its own bytes, so that a shard has a bounded number of empty texts.
TEXT_BYTES = 16
#: Strength of every restaurant. Discounts follow from the counts.
STRENGTH = 1.0
#: Gibbs sweeps, and how many of the first are left out of the average.
SWEEPS, BURN_IN = 4, 2
#: So many frequent words are sent as short numbers instead of hashes.
SHORT_NUMBERS = 1 << 16
#: In so many strides customers are followed one by one.
STRIDES = 16

#: The token that ends every text; the first word of a text follows it too.
END = np.uint64(0)

#: What shards and blocks send: ``block`` gets or keeps the row, ``other`` is the shard or block at the other end,
#: ``a`` to ``d`` are totals, and ``data`` holds packed columns.
ROW = pa.schema([("kind", pa.string()), ("block", pa.int32()), ("other", pa.int64()), *((c, pa.int64()) for c in "abcd"), ("data", pa.list_(pa.binary()))])
ROW_TYPE = "kind string, block int, other long, a long, b long, c long, d long, data array<binary>"


def packed(numbers: np.ndarray, rising: bool = False) -> bytes:
    """Compressed numbers, all their lowest bytes first; of rising ones, the steps."""
    if rising:
        numbers = np.diff(numbers, prepend=numbers.dtype.type(0))
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), numbers.dtype.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes, kind: str, rising: bool = False) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], decompressed_size=size, codec="zstd", asbytes=True), dtype=np.uint8)
    numbers = np.ascontiguousarray(planes.reshape(width, size // width).T).view(kind).reshape(-1)
    return np.cumsum(numbers, dtype=kind) if rising else numbers


def row(kind: str, block: int, other: int = 0, data: list[bytes] | None = None, **totals: int) -> dict:
    return {"kind": kind, "block": int(block), "other": int(other), "data": data or [], **{c: int(totals.get(c, 0)) for c in "abcd"}}


def of_kind(table: pa.Table, kind: str) -> list[dict]:
    return table.filter(pa.compute.equal(table.column("kind"), kind)).to_pylist()


def short(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Words as they are sent: a frequent one by its place among the frequent ones, any other by its hash."""
    order = np.argsort(frequent)
    place = order[np.minimum(np.searchsorted(frequent[order], words), len(frequent) - 1)]
    return np.where(frequent[place] == words, place.astype(np.uint64), words)


def whole(sent: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The hashes of words that were sent."""
    return np.where(sent < len(frequent), frequent[np.minimum(sent, np.uint64(len(frequent) - 1)).astype(np.int64)], sent)


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + words)


def dealt(keys: np.ndarray, blocks: int) -> list[np.ndarray]:
    """The places of each block's keys, in order. Blocks own equal ranges of the key's upper half."""
    owner = ((keys >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.min_scalar_type(blocks))
    return np.split(np.argsort(owner, kind="stable"), np.cumsum(np.bincount(owner, minlength=blocks))[:-1])


def sharded(shard_bytes: int):
    """Cut the texts that a task reads into shards: distinct words, and each token as a place among them."""

    def shard(number: int, ids: list, held: list, found: list[np.ndarray], size: int) -> pa.RecordBatch:
        words, tokens = np.unique(np.concatenate(found), return_inverse=True)
        known = np.array([i is not None for i in ids])
        data = [packed(np.array([i or 0 for i in ids], dtype=np.int64)), packed(known), packed(np.array(held)), packed(np.array([len(f) for f in found])),
                packed(words, rising=True), packed(tokens.astype(np.uint32))]
        return pa.RecordBatch.from_pylist([row("texts", 0, (TaskContext.get().partitionId() << 32) + number, data, a=size)], schema=ROW)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, held, found, size = 0, [], [], [], 0
        for batch in small_batches(batches, "text"):
            for i, h, text in zip(batch.column("doc_id").to_pylist(), batch.column("held_out").to_pylist(), as_bytes(batch.column("text"))):
                ids.append(i)
                held.append(h)
                found.append(np.append(word_hashes(text), END))
                size += len(text or b"") + TEXT_BYTES
                if size >= shard_bytes:
                    yield shard(number, ids, held, found, size)
                    number, ids, held, found, size = number + 1, [], [], [], 0
        if ids:
            yield shard(number, ids, held, found, size)

    return run


def frequent_words(shard: dict | None) -> np.ndarray:
    """The most frequent words of a shard. They only make what is sent shorter, so one shard's will do."""
    if shard is None:
        return np.array([END])
    words = unpacked(shard["data"][4], "u8", rising=True)
    top = words[np.argsort(-np.bincount(unpacked(shard["data"][5], "u4"), minlength=len(words)), kind="stable")[:SHORT_NUMBERS]]
    return np.append(END, top[top != END])


class Shard:
    """A shard's distinct words and pairs in the order in which it asks for them."""

    def __init__(self, data: list[bytes], frequent: np.ndarray, blocks: int) -> None:
        self.held, self.sizes = unpacked(data[2], "?"), unpacked(data[3], "i8")
        words = unpacked(data[4], "u8", rising=True)
        order = np.argsort(short(words, frequent))
        self.words, place = words[order], np.empty(len(words), dtype=np.int64)
        place[order] = np.arange(len(words))
        self.tokens = place[unpacked(data[5], "u4")]
        # What stands before a text is the end of another. Each pair is sorted together with the text that it is in.
        texts = len(self.sizes)
        found = np.sort((np.roll(self.tokens, 1) * len(words) + self.tokens) * texts + np.repeat(np.arange(texts), self.sizes))
        pairs, self.text = np.divmod(found, texts)
        self.first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        self.before, self.word = np.divmod(pairs[self.first], len(words))
        self.pairs_of, self.words_of = dealt(pair_keys(self.words[self.before], self.words[self.word]), blocks), dealt(self.words, blocks)


def asked(frequent: np.ndarray, blocks: int):
    """Distinct pairs and words of a shard with their counts in training texts, packed by block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                number, data = batch.column("other")[i].as_py(), batch.column("data")[i].as_py()
                shard = Shard(data, frequent, blocks)
                sent, training = short(shard.words, frequent), ~shard.held
                pair_n = np.add.reduceat(training[shard.text], shard.first, dtype=np.uint32)
                word_n = np.bincount(shard.tokens[np.repeat(training, shard.sizes)], minlength=len(sent)).astype(np.uint32)
                for block, (p, w) in enumerate(zip(shard.pairs_of, shard.words_of)):
                    if len(p) or len(w):
                        columns = [packed(sent[shard.before[p]], rising=True), packed(sent[shard.word[p]]), packed(pair_n[p]), packed(sent[w], rising=True), packed(word_n[w])]
                        yield pa.RecordBatch.from_pylist([row("asked", block, number, columns)], schema=ROW)

    return run


def merged(frequent: np.ndarray, blocks: int):
    """Counts of a block's pairs and words over all shards.

    Gives the pairs to seat (``state``), the block's words (``words``), where each shard's pairs and words stand
    among them (``places``), and for the owners of all words in the block's pairs the tables that these have if
    each pair has one: of pairs that occur once, and of the others (``tables``).
    """

    def run(table: pa.Table) -> pa.Table:
        block, shards = table.column("block")[0].as_py(), table.column("other").to_pylist()
        columns = [[unpacked(data[k].as_py(), kind, rising) for data in table.column("data")] for k, (kind, rising) in enumerate((("u8", True), ("u8", False), ("u4", False), ("u8", True), ("u4", False)))]
        ends, word_ends = (np.cumsum([len(x) for x in columns[k]])[:-1] for k in (0, 3))
        before, word, asked_n, asked_words, words_n = map(np.concatenate, columns)
        del columns
        names, at = np.unique(np.concatenate([before, word]), return_inverse=True)
        pairs, where = np.unique(at[: len(before)] * len(names) + at[len(before) :], return_inverse=True)
        n = np.bincount(where, weights=asked_n, minlength=len(pairs)).astype(np.int64)
        before, word = np.divmod(pairs, max(len(names), 1))
        many = n > 1
        tables = [np.bincount(side[some], minlength=len(names)).astype(np.uint32) for some in (n == 1, many) for side in (word, before)]
        seated = tables[2] + tables[3] > 0
        slot = (np.cumsum(seated) - 1).astype(np.int32)
        out = [row("state", block, a=(n == 1).sum(), b=(n == 2).sum(), data=[
            packed(names[seated], rising=True), packed(slot[before[many]], rising=True), packed(slot[word[many]]), packed(n[many])])]
        for owner, mine in enumerate(dealt(whole(names, frequent), blocks)):
            mine = mine[sum(t[mine] for t in tables) > 0]
            if len(mine):
                out.append(row("tables", owner, block, [packed(names[mine], rising=True), *(packed(t[mine]) for t in tables)]))

        own, spot = np.unique(asked_words, return_inverse=True)
        count = np.bincount(spot, weights=words_n, minlength=len(own)).astype(np.int64)
        out.append(row("words", block, data=[packed(own, rising=True), packed(count)], a=count.sum(), b=(count > 0).sum(), c=(count == 1).sum(), d=(count == 2).sum()))
        place = (np.cumsum(many) - 1).astype(np.int32)
        for shard, p, w in zip(shards, np.split(where, ends), np.split(spot.astype(np.int32), word_ends)):
            out.append(row("places", block, shard, [packed(np.minimum(n[p], 2).astype(np.uint8)), packed(place[p[many[p]]], rising=True), packed(w, rising=True)]))
        return pa.Table.from_pylist(out, schema=ROW)

    return run


def owned(table: pa.Table) -> pa.Table:
    """The tables of a block's words that never change (``fixed``), and which words each block seats (``needed``), with their first tables (``moved``)."""
    words = of_kind(table, "words")[0]
    own = unpacked(words["data"][0], "u8", rising=True)
    fixed, out = np.zeros((2, len(own)), dtype=np.int64), []
    for r in of_kind(table, "tables"):
        at = np.searchsorted(own, unpacked(r["data"][0], "u8", rising=True)).astype(np.int32)
        tables = [unpacked(d, "u4") for d in r["data"][1:]]
        fixed[:, at] += tables[:2]
        seated = tables[2] + tables[3] > 0
        if seated.any():
            out += [row("needed", r["block"], r["other"], [packed(at[seated], rising=True)]), row("moved", r["block"], r["other"], [packed(t[seated]) for t in tables[2:]])]
    return pa.Table.from_pylist([row("fixed", words["block"], data=[*words["data"], *map(packed, fixed)]), *out], schema=ROW)


class Base:
    """A word's probability in the parent, from the tables it has below and in the parent, given the totals of both."""

    def __init__(self, customers: int, root_tables: int, uniform: float, discount: float) -> None:
        self.customers, self.discount, self.new = customers, discount, (STRENGTH + discount * root_tables) * uniform

    def __call__(self, inside: np.ndarray, root: np.ndarray) -> np.ndarray:
        return (inside - self.discount * root + self.new) / (STRENGTH + self.customers)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function by Stirling's series, which is exact enough from 8 on."""
    low = x < 8
    product = np.ones(int(low.sum()))
    for i in range(8):
        product *= x[low] + i
    x = np.where(low, x + 8, x)
    inverse = 1 / (x * x)
    out = (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + (1 / 12 - inverse * (1 / 360 - inverse * (1 / 1260 - inverse / 1680))) / x
    out[low] -= np.log(product)
    return out


def next_to_open(old: np.ndarray, new: np.ndarray, most: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Which of the next ``most`` customers opens a table, from 1; 0 if none does.

    ``old`` and ``new`` are the weights of joining and opening for the first of them. The chance that k customers
    in a row join is a product of k ratios. It is followed over some customers, the more the fewer dishes there are;
    for the rest it is a ratio of gamma functions.
    """
    found, at, joined, done = np.zeros(len(most), dtype=np.int64), np.arange(len(most)), np.ones(len(most)), 0
    o, both, c = old, old + new, chance
    for _ in range(STRIDES):
        if not len(at):
            return found
        k = done + np.arange(max(4096 // len(at), 1))
        joins = joined[:, None] * np.cumprod((o[:, None] + k) / (both[:, None] + k), axis=1)
        opens = joins <= c[:, None]
        some, done = opens[:, -1], done + len(k)
        step = done - len(k) + 1 + opens[some].argmax(axis=1)
        found[at[some]] = np.where(step <= most[at[some]], step, 0)
        more = ~some & (most[at] > done)
        at, joined, o, both, c = at[more], joins[more, -1], o[more], both[more], c[more]
    limit = np.log(c) + log_gamma(o) - log_gamma(both)

    def open_by(some: np.ndarray, k: np.ndarray) -> np.ndarray:
        return log_gamma(o[some] + k) - log_gamma(both[some] + k) <= limit[some]

    some = np.flatnonzero(open_by(np.arange(len(at)), most[at]))
    low, high = np.zeros(len(some), dtype=np.int64), most[at[some]]
    while len(wide := np.flatnonzero(high - low > 1)):
        middle = (low[wide] + high[wide]) // 2
        by_then = open_by(some[wide], middle)
        high[wide], low[wide] = np.where(by_then, middle, high[wide]), np.where(by_then, low[wide], middle)
    found[at[some]] = high
    return found


def seat(customers: np.ndarray, others: np.ndarray, discount: float, base: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Draw how many tables the customers of each dish take, who come one by one.

    ``others`` is the number of tables with other dishes in the restaurant, ``base`` the dish's probability in the
    parent. Instead of asking every customer, the next one to open a table is drawn.
    """
    tables = np.minimum(customers, 1)
    left = np.flatnonzero(customers > 1)
    # What is left is kept together, since a few dishes take many more tables than the others.
    n, others, base, seed, taken, seated = customers[left], others[left], base[left], seed[left], tables[left], tables[left]
    while len(left):
        seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
        chance = ((seed >> np.uint64(11)) + 0.5) * 2.0**-53
        step = next_to_open(seated - discount * taken, (STRENGTH + discount * (others + taken)) * base, n - seated, chance)
        taken, seated = taken + (step > 0), seated + step
        more = (step > 0) & (seated < n)
        tables[left[~more]] = taken[~more]
        left, n, others, base, seed, taken, seated = (x[more] for x in (left, n, others, base, seed, taken, seated))
    return tables


def with_root(frequent: np.ndarray, root_tables: int, uniform: float, discount: float, number: int):
    """Seat the parent's customers, the tables that each word has below, and tell the blocks that seat the word."""

    def run(table: pa.Table) -> pa.Table:
        fixed = of_kind(table, "fixed")[0]
        words, (inside, after) = whole(unpacked(fixed["data"][0], "u8", rising=True), frequent), (unpacked(d, "i8").copy() for d in fixed["data"][2:])
        needed = {r["other"]: unpacked(r["data"][0], "i4", rising=True) for r in of_kind(table, "needed")}
        for r in of_kind(table, "moved"):
            inside[needed[r["other"]]] += unpacked(r["data"][0], "u4")
            after[needed[r["other"]]] += unpacked(r["data"][1], "u4")
        root = seat(inside, np.full(len(words), root_tables - 1), discount, np.full(len(words), uniform), mix(words + np.uint64(number)))
        known = [inside, root, after]
        return pa.Table.from_pylist([row("root", fixed["block"], number, [packed(k) for k in known], a=inside.sum(), b=root.sum()),
                                     *(row("known", block, fixed["block"], [packed(k[at]) for k in known]) for block, at in needed.items())], schema=ROW)

    return run


def seated_pairs(frequent: np.ndarray, blocks: int, discount: float, base: Base, number: int):
    """Seat a block's pairs anew: its ``state``, the last sweep's ``seats``, and what is ``known`` of its words."""

    def run(table: pa.Table) -> pa.Table:
        state = of_kind(table, "state")[0]
        names, before, word, n = (unpacked(d, kind, rising) for d, kind, rising in zip(state["data"], ("u8", "i4", "i4", "i8"), (True, True, False, False)))
        if not len(n):
            return ROW.empty_table()
        names, last = whole(names, frequent), of_kind(table, "seats")
        tables = unpacked(last[0]["data"][0], "i4") if last else np.ones(len(n), dtype=np.int32)
        mine, known = dealt(names, blocks), np.zeros((3, len(names)), dtype=np.int64)
        for r in of_kind(table, "known"):
            known[:, mine[r["other"]]] = [unpacked(d, "i8") for d in r["data"]]
        seed = mix(pair_keys(names[before], names[word]) + np.uint64(number))
        new = seat(n, known[2][before] - tables, discount, base(known[0], known[1])[word], seed)
        moved = [np.bincount(side, weights=new, minlength=len(names)).astype(np.uint32) for side in (word, before)]
        return pa.Table.from_pylist([row("seats", state["block"], number, [packed(new.astype(np.int32))]),
                                     *(row("moved", owner, state["block"], [packed(m[at]) for m in moved]) for owner, at in enumerate(mine) if len(at))], schema=ROW)

    return run


def answers(discount: float):
    """What the shards asked of a block: a pair's own share, and a word's count and, by sweep, its tables."""

    def run(table: pa.Table) -> pa.Table:
        n, seats = unpacked(of_kind(table, "state")[0]["data"][3], "i8"), [unpacked(r["data"][0], "i4") for r in of_kind(table, "seats")]
        own = (n - discount * (sum(seats) / max(len(seats), 1))).astype(np.float32)
        roots = sorted(of_kind(table, "root"), key=lambda r: r["other"])
        words = [unpacked(of_kind(table, "fixed")[0]["data"][1], "i8"), *(unpacked(d, "i8") for r in roots for d in r["data"])]
        out = []
        for r in of_kind(table, "places"):
            times, place, spot = (unpacked(d, kind, rising) for d, kind, rising in zip(r["data"], ("u1", "i4", "i4"), (False, True, True)))
            share = np.array([0, 1 - discount, 0], dtype=np.float32)[times]
            share[times == 2] = own[place]
            out.append(row("answer", r["block"], r["other"], [packed(share), *(packed(w[spot]) for w in words)]))
        return pa.Table.from_pylist(out, schema=ROW)

    return run


def scored(frequent: np.ndarray, blocks: int, discount: float, bases: list[Base], total: int, known_words: int):
    """Score a shard's texts from the blocks' answers."""

    def run(table: pa.Table) -> pa.Table:
        data = of_kind(table, "texts")[0]["data"]
        shard = Shard(data, frequent, blocks)
        own, words = np.zeros(len(shard.before)), np.zeros((1 + 3 * len(bases), len(shard.words)), dtype=np.int64)
        for r in of_kind(table, "answer"):
            own[shard.pairs_of[r["block"]]] = unpacked(r["data"][0], "f4")
            words[:, shard.words_of[r["block"]]] = [unpacked(d, "i8") for d in r["data"][1:]]
        p = own
        for k, base in enumerate(bases):
            inside, root, after = words[1 + 3 * k : 4 + 3 * k]
            p += (STRENGTH + discount * after[shard.before]) * base(inside, root)[shard.word] / len(bases)
        p /= STRENGTH + words[0][shard.before]
        count, starts = words[0], np.cumsum(shard.sizes) - shard.sizes
        known, single = (np.add.reduceat(x[shard.tokens], starts) for x in ((count > 0).astype(np.int64), np.log10((count + 1) / (total + known_words + 1))))
        score = np.bincount(shard.text, weights=np.repeat(np.log10(p), np.diff(shard.first, append=len(shard.text))))
        return pa.table({"doc_id": pa.array(unpacked(data[0], "i8"), mask=~unpacked(data[1], "?")), "held_out": shard.held, "n_tokens": shard.sizes, "n_known": known,
                         "train_tokens": np.full(len(known), total), "base_score": single, "score": score})

    return run


def discount_of(once: int | None, twice: int | None) -> float:
    """The usual estimate of a discount from how many kinds occur once and twice."""
    once, twice = once or 0, twice or 0
    return min(max(once / (once + 2 * twice) if once else 0.5, 0.1), 0.95)


def language_model_scores(docs: DataFrame, held_out: F.Column, shard_bytes: int = SHARD_BYTES, sweeps: int = SWEEPS, burn_in: int = BURN_IN) -> DataFrame:
    """Score every text with a model of the texts that aren't ``held_out``.

    Returns per row ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (add-one unigram) and ``score`` (the model), both as log10 of
    the text's probability. A null text is empty: it has the end token only.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "language_model")

    def stored(name: str, *kinds: str) -> DataFrame:
        return spark.read.schema(ROW_TYPE).parquet(f"{folder}/{name}").where(F.col("kind").isin(*kinds))

    def step(name: str, run, *parts: DataFrame) -> None:
        """Give each block its rows, and store what it makes of them."""
        reduce(DataFrame.unionByName, parts).groupBy("block").applyInArrow(run, ROW_TYPE).write.partitionBy("kind").parquet(f"{folder}/{name}")

    shards = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")).mapInArrow(sharded(shard_bytes), ROW_TYPE)
    shards.write.parquet(f"{folder}/texts")
    texts = stored("texts", "texts")
    blocks = (texts.agg(F.sum("a")).first()[0] or 0) // shard_bytes + 1
    frequent = frequent_words(texts.first())
    step("counts", merged(frequent, blocks), texts.mapInArrow(asked(frequent, blocks), ROW_TYPE))
    step("owned", owned, stored("counts", "words", "tables"))

    discount = discount_of(*stored("counts", "state").agg(F.sum("a"), F.sum("b")).first())
    total, known_words, once, twice = (x or 0 for x in stored("counts", "words").agg(*(F.sum(c) for c in "abcd")).first())
    root_discount, uniform = discount_of(once, twice), 1.0 / (known_words + 1)

    state, fixed, moved, seats, root_tables = stored("counts", "state"), stored("owned", "fixed", "needed"), stored("owned", "moved"), [], known_words or 1
    kept, bases = [], []
    for number in range(sweeps + 1):
        step(f"words{number}", with_root(frequent, root_tables, uniform, root_discount, number), fixed, moved)
        root = stored(f"words{number}", "root")
        customers, root_tables = (x or 0 for x in root.agg(F.sum("a"), F.sum("b")).first())
        base = Base(customers, root_tables, uniform, root_discount)
        if number > burn_in:
            kept += [root, *seats]
            bases.append(base)
        if number < sweeps:
            step(f"sweep{number}", seated_pairs(frequent, blocks, discount, base, number), state, stored(f"words{number}", "known"), *seats)
            seats, moved = [stored(f"sweep{number}", "seats")], stored(f"sweep{number}", "moved")

    answer = reduce(DataFrame.unionByName, [stored("counts", "state", "places"), stored("owned", "fixed"), *kept]).groupBy("block").applyInArrow(answers(discount), ROW_TYPE)
    return texts.unionByName(answer).groupBy("other").applyInArrow(
        scored(frequent, blocks, discount, bases, total, known_words),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents; a seventh of them, chosen by a checksum of their id, is held out from training."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return language_model_scores(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)

"""Canonical length-limited Huffman codes over integer ids, coded and decoded with numpy."""

from __future__ import annotations

import numpy as np

#: Tokens between two checkpoints; every stretch between them can be decoded on its own.
STRETCH = 256


def code_lengths(counts: np.ndarray, limit: int | None = None) -> np.ndarray:
    """Bits for each id, at most ``limit``, so that the total is least; 0 for ids that don't occur.

    Package-merge: in every round, the cheapest items of the round before are joined in pairs and
    merged with the single ids. An id's length is the number of rounds whose chosen items hold it.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    limit = limit or max(18, int(len(used) - 1).bit_length() + 2)
    order = used[np.argsort(counts[used], kind="stable")]
    single = counts[order].astype(np.float64)
    packages, rounds = np.empty(0), []
    for _ in range(limit):
        items = np.concatenate([single, packages])
        where = np.argsort(items, kind="stable")
        rounds.append(where < len(single))
        merged = items[where]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for is_single in reversed(rounds):
        singles = int(is_single[:take].sum())
        lengths[order[:singles]] += 1
        take = 2 * (take - singles)
    return lengths


class Codec:
    """Codes follow from the lengths alone: shorter first, then by id."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths.astype(np.int64)
        self.width = max(1, int(lengths.max(initial=1)))
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        room = np.int64(1) << (self.width - self.lengths[ids])
        first = np.cumsum(room) - room
        self.codes = np.zeros(len(lengths), dtype=np.uint64)
        self.codes[ids] = (first >> (self.width - self.lengths[ids])).astype(np.uint64)
        self.id_at = np.repeat(ids, room).astype(np.uint32)  # by the next `width` bits
        self.bits_at = np.repeat(self.lengths[ids], room).astype(np.uint8)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The coded bits, and the bit offset of every ``STRETCH``-th id as little-endian 64-bit integers."""
        if not len(ids):
            return b"", b""
        size = self.lengths[ids]
        ends = np.cumsum(size)
        starts = ends - size
        word = starts >> 5
        # Every code lies in two neighbouring 32-bit words: place it in a 64-bit window over both.
        window = self.codes[ids] << (64 - size - (starts & 31)).astype(np.uint64)
        firsts = np.flatnonzero(np.diff(word, prepend=-1))
        both = np.bitwise_or.reduceat(window, firsts)
        out = np.zeros(int(word[-1]) + 2, dtype=np.uint32)
        out[word[firsts]] = both >> np.uint64(32)
        out[word[firsts] + 1] |= (both & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        return out.astype(">u4").tobytes()[: (int(ends[-1]) + 7) // 8], starts[::STRETCH].astype("<i8").tobytes()

    def decode(self, bits: list[bytes], checkpoints: list[bytes], sizes: list[int]) -> list[np.ndarray]:
        """The ids of many coded texts: all stretches advance together, one table look-up per id."""
        data = np.frombuffer(b"".join(bits) + bytes(8), dtype=np.uint8).astype(np.uint32)
        ahead = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        begin = 8 * np.cumsum([0, *map(len, bits)])[:-1]
        marks = [np.frombuffer(c, dtype="<i8") for c in checkpoints]
        sizes = np.asarray(sizes, dtype=np.int64)
        at = np.concatenate([m + b for m, b in zip(marks, begin)]) if marks else np.empty(0, dtype=np.int64)
        stretches = np.array([len(m) for m in marks], dtype=np.int64)
        left = np.full(len(at), STRETCH, dtype=np.int64)
        has = stretches > 0
        left[np.cumsum(stretches)[has] - 1] = sizes[has] - (stretches[has] - 1) * STRETCH
        ends = np.cumsum(left)
        out = np.empty(int(left.sum()), dtype=np.uint32)
        put, live = ends - left, np.argsort(-left, kind="stable")
        at, put, left = at[live], put[live], left[live]
        for step in range(int(left[0]) if len(left) else 0):
            n = int(np.searchsorted(-left, -step))  # stretches longer than `step`
            at, put = at[:n], put[:n]
            code = (ahead[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.width)
            out[put + step] = self.id_at[code]
            at = at + self.bits_at[code]
        return np.split(out, np.cumsum(sizes)[:-1]) if len(sizes) else []

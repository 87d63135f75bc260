"""Words of UTF-8 texts as 64-bit hashes, found and hashed with numpy instead of one by one.

A word is a maximal run of bytes outside a set of ASCII separators, so every non-ASCII
character belongs to a word. ``A-Z`` are folded to ``a-z``. Two words hash alike exactly
when their folded bytes are equal, up to 64-bit collisions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in pieces of about this many bytes, cut between words, to bound memory.
PIECE_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection on 64-bit integers)."""
    out = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        out ^= out >> np.uint64(shift)
        out *= np.uint64(factor)
    out ^= out >> np.uint64(31)
    return out


def _fold(byte: int) -> int:
    return byte + 32 if 65 <= byte <= 90 else byte


#: A random-looking 64-bit value for each byte, the same for a letter in either case.
_VALUES = mix(np.array([_fold(b) + 1 for b in range(256)], dtype=np.uint64) * _MULTIPLIER)

#: Words between white space: everything but space and 0x09-0x0D.
BETWEEN_SPACES = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
#: Words of ASCII letters, ASCII digits and all non-ASCII characters.
LETTERS_AND_DIGITS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, as long as the longest piece so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> None:
        if n > len(self.up):
            size = 1 << int(n - 1).bit_length()
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))


_POWERS = _Powers()


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each slice ``values[start:end]``, from one running sum over all values."""
    _POWERS.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _POWERS.up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _POWERS.down[starts])


def _piece(data: np.ndarray, is_word: np.ndarray) -> np.ndarray:
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = is_word[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return run_hashes(_VALUES[data], edges[::2], edges[1::2])


def word_hashes(text: bytes | None, is_word: np.ndarray = BETWEEN_SPACES) -> np.ndarray:
    """Hashes of the words of a text in order; none for a null or empty text."""
    if not text:
        return np.empty(0, dtype=np.uint64)
    data = np.frombuffer(text, dtype=np.uint8)
    found, at = [], 0
    while at < len(data):
        end = at + PIECE_BYTES
        while end < len(data):  # on to the next separator
            gap = np.flatnonzero(~is_word[data[end : end + PIECE_BYTES]])
            if len(gap):
                end += int(gap[0])
                break
            end += PIECE_BYTES
        found.append(_piece(data[at:end], is_word))
        at = end
    return np.concatenate(found)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = words[:n].copy()
    for i in range(1, size):
        total *= np.uint64(_BASE)
        total += words[i : i + n]
    return mix(total)


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles; a text of fewer words is one shingle."""
    words = word_hashes(text)
    if not len(words):
        return words
    return np.unique(gram_hashes(words, min(size, len(words))))


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column."""
    return column.cast(pa.large_binary()).to_pylist()


def small_batches(batches: Iterator[pa.RecordBatch], text: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of the text column, or one row."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64)
        part = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)

"""Byte-level BPE token ids of many texts, encoding each distinct word piece once.

A byte-level BPE tokenizer first splits a text into pieces (a word with the space before
it, a number, a run of signs, white space) and merges bytes only inside a piece. The split
is done here for a whole text at once with numpy. Each distinct piece is then encoded once
per Python worker, and its ids are looked up for every other place where it stands.

The results equal those of the ``tokenizers`` library for the same file. Texts that hold a
special token's string, or characters that this Python's Unicode tables don't know, are given
to that library whole.
"""

from __future__ import annotations

import sys
import types
import unicodedata

import numpy as np

from feedyard.llm.words import run_hashes

SPACE, LETTER, NUMBER, OTHER, UNKNOWN = range(5)
#: The split rule of byte-level BPE; the rank files of public tokenizers use the same one.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Endings that the split rule cuts off after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Distinct pieces, and pairs of tokens, that a worker remembers before it starts afresh.
REMEMBERED, PAIRS = 1_000_000, 300_000


def _kinds() -> np.ndarray:
    """The kind of every code point."""
    def kind(c: str) -> int:
        category = unicodedata.category(c)
        if category[0] in "LN":
            return LETTER if category[0] == "L" else NUMBER
        if category in ("Zs", "Zl", "Zp") or c in "\t\n\x0b\x0c\r\x85":
            return SPACE
        return UNKNOWN if category == "Cn" else OTHER

    return np.fromiter((kind(chr(i)) for i in range(sys.maxunicode + 1)), dtype=np.uint8, count=sys.maxunicode + 1)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def split_starts(codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where the pieces of a text start, given its code points and their kinds."""
    n = len(codes)
    kinds = np.where(kinds == UNKNOWN, OTHER, kinds)
    start = np.ones(n, dtype=bool)
    start[1:] = kinds[1:] != kinds[:-1]
    # The last white-space character before other text stands alone; a plain space joins what follows.
    follows = np.flatnonzero(start[1:] & (kinds[:-1] == SPACE)) + 1
    start[follows - 1] = True
    start[follows] = codes[follows - 1] != 32
    for at in np.flatnonzero(start[:-1] & (codes[:-1] == 39)).tolist():
        after = "".join(map(chr, codes[at + 1 : at + 3].tolist()))
        ending = next((e for e in ENDINGS if after.startswith(e)), "")
        if ending:
            start[at + 1] = False
            if at + 1 + len(ending) < n and kinds[at + 1 + len(ending)] == LETTER:
                start[at + 1 + len(ending)] = True
    return np.flatnonzero(start)


class Remembered:
    """Arrays of small integers by 64-bit key, in a hash table that is probed for many keys at once."""

    def __init__(self) -> None:
        self.clear()

    def clear(self) -> None:
        self.entry = np.full(1 << 16, -1, dtype=np.int32)
        self.keys = np.empty(0, dtype=np.uint64)
        self.at = self.size = np.empty(0, dtype=np.int32)
        self.flat = np.empty(0, dtype=np.uint16)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Entry number of each key; -1 where it is not known."""
        mask = len(self.entry) - 1
        slot = (keys & np.uint64(mask)).astype(np.int64)
        found = self.entry[slot]
        todo = np.flatnonzero(found >= 0)
        todo = todo[self.keys[found[todo]] != keys[todo]]
        while len(todo):  # the slot holds another key: try the next one
            slot[todo] = (slot[todo] + 1) & mask
            found[todo] = self.entry[slot[todo]]
            todo = todo[found[todo] >= 0]
            todo = todo[self.keys[found[todo]] != keys[todo]]
        return found

    def _place(self, numbers: np.ndarray) -> None:
        mask = len(self.entry) - 1
        slot = (self.keys[numbers] & np.uint64(mask)).astype(np.int64)
        while len(numbers):
            free = self.entry[slot] < 0
            self.entry[slot[free]] = numbers[free]
            left = self.entry[slot] != numbers
            numbers, slot = numbers[left], (slot[left] + 1) & mask

    def add(self, keys: np.ndarray, values: list) -> None:
        """Add distinct keys that are not known yet."""
        size = np.fromiter(map(len, values), dtype=np.int64, count=len(values))
        at = (len(self.flat) + np.cumsum(size) - size).astype(np.int32)
        flat = np.fromiter((x for v in values for x in v), dtype=np.uint32, count=int(size.sum()))
        if len(flat) and flat.max() > 0xFFFF:
            self.flat = self.flat.astype(np.uint32)
        self.flat = np.concatenate([self.flat, flat.astype(self.flat.dtype)])
        first = len(self.keys)
        self.keys, self.at, self.size = (np.concatenate(x) for x in ((self.keys, keys), (self.at, at), (self.size, size.astype(np.int32))))
        if 2 * len(self.keys) > len(self.entry):
            self.entry, first = np.full(4 << int(len(self.keys)).bit_length(), -1, dtype=np.int32), 0
        self._place(np.arange(first, len(self.keys), dtype=np.int32))

    def gather(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The arrays of all entries in one, and the length of each."""
        size = self.size[entries].astype(np.int64)
        ends = np.cumsum(size)
        steps = np.repeat(self.at[entries] - (ends - size), size)
        steps += np.arange(len(steps))
        return self.flat[steps], size


class PieceEncoder:
    """Encodes texts with one tokenizer file (byte-level BPE, ``tokenizers`` JSON).

    ``encode`` gives token ids, ``prefix_counts`` the number of tokens of every prefix.
    """

    def __init__(self, path: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        self.path, self.library = path, None  # loaded again when an odd text needs it
        library = Tokenizer.from_file(path)
        self.size = library.get_vocab_size()
        self.special = [t.content for t in library.get_added_tokens_decoder().values()]
        # The vocabulary writes each byte as a printable character: itself, or one from U+0100 on.
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        ranks = {bytes(byte[c] for c in token): i
                 for token, i in library.get_vocab(with_added_tokens=False).items() if token not in self.special}
        self.fast = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.longest = max(map(len, ranks))
        self.fits: dict[tuple[int, int], bool] = {}
        self.kinds = _kinds()
        self.ids = Remembered()
        self.counts = Remembered()

    def whole(self, text: str) -> list[int]:
        """Ids as the library gives them."""
        if self.library is None:
            from tokenizers import Tokenizer

            self.library = Tokenizer.from_file(self.path)
        return self.library.encode(text, add_special_tokens=False).ids

    def is_plain(self, text: str, kinds: np.ndarray) -> bool:
        return not (kinds == UNKNOWN).any() and not any(s in text for s in self.special)

    def _split(self, texts: list[str], plain: bool = False) -> tuple[list, list, list, list]:
        """Piece hashes and spans of the plain texts, which texts those are, and which are odd."""
        hashes, owner, spans, odd = [], [], [], []
        for i, text in enumerate(texts):
            codes = code_points(text)
            kinds = self.kinds[codes]
            if not plain and not self.is_plain(text, kinds):
                odd.append(i)
            elif len(codes):
                starts = split_starts(codes, kinds)
                ends = np.append(starts[1:], len(codes))
                hashes.append(run_hashes(codes.astype(np.uint64) + np.uint64(1), starts, ends))
                owner.append(i)
                spans.append((starts, ends))
        return hashes, owner, spans, odd

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        hashes, owner, spans, odd = self._split(texts)
        out = [np.empty(0, dtype=np.uint32)] * len(texts)
        for i in odd:
            out[i] = np.array(self.whole(texts[i]), dtype=np.uint32)
        if owner:
            entries = self._learn(self.ids, hashes, owner, spans, texts, self.fast.encode_ordinary)
            flat, size = self.ids.gather(entries)
            pieces = np.cumsum([0, *map(len, hashes)])
            cuts = np.append(0, np.cumsum(size))[pieces]
            for k, i in enumerate(owner):
                out[i] = flat[cuts[k] : cuts[k + 1]]
        return out

    def count_ids(self, texts: list[str], totals: np.ndarray) -> None:
        """Add how often each token id occurs in the texts to ``totals``, without writing out the ids."""
        hashes, owner, spans, odd = self._split(texts)
        for i in odd:
            np.add.at(totals, self.whole(texts[i]), 1)
        if owner:
            times = np.bincount(self._learn(self.ids, hashes, owner, spans, texts, self.fast.encode_ordinary))
            used = np.flatnonzero(times)
            flat, size = self.ids.gather(used)
            totals += np.bincount(flat, weights=np.repeat(times[used], size), minlength=len(totals)).astype(np.int64)

    def _fit(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when their bytes stand side by side; remembered in ``fits``."""
        before = b"" if left < 0 else self.tokens[left]
        fits = self.fast._encode_single_piece(before + self.tokens[right]) == [x for x in (left, right) if x >= 0]
        self.fits[left, right] = fits
        return fits

    def _piece_counts(self, piece: str) -> list[int]:
        """Tokens of every prefix of one piece.

        Dynamic programming over prefixes: the encoding of a prefix ends in the one token that fits
        the last token of the encoding before it, so its count is the count there plus one.
        """
        if piece[0] == "'" and piece[1:] in ENDINGS:  # a shorter prefix is split in another way
            return [len(self.fast.encode_ordinary(piece[:i])) for i in range(1, len(piece) + 1)]
        data, ranks, known = piece.encode(), self.ranks.get, self.fits.get
        counts, last = [0] * (len(data) + 1), [-1] * (len(data) + 1)
        for end in range(1, len(data) + 1):
            for at in range(max(0, end - self.longest), end):
                token = ranks(data[at:end])
                if token is None:
                    continue
                fits = known((last[at], token))
                if fits or fits is None and self._fit(last[at], token):
                    last[end], counts[end] = token, counts[at] + 1
                    break
        return [counts[i] for i in range(1, len(data) + 1) if i == len(data) or data[i] & 0xC0 != 0x80]

    def prefix_counts(self, texts: list[str], plain: bool = False) -> list[np.ndarray]:
        """For each text, the number of tokens of its first 1, 2, ... characters.

        ``plain`` takes special tokens' strings as ordinary text.
        """
        hashes, owner, spans, odd = self._split(texts, plain)
        out = [np.empty(0, dtype=np.int32)] * len(texts)
        for i in odd:
            out[i] = self._odd_counts(texts[i])
        if not owner:
            return out
        if len(self.fits) > PAIRS:
            self.fits.clear()
        entries = self._learn(self.counts, hashes, owner, spans, texts, self._piece_counts)
        flat, size = self.counts.gather(entries)
        ends = np.cumsum(size)
        totals = flat[ends - 1].astype(np.int64)
        pieces = np.cumsum([0, *map(len, hashes)])
        for k, i in enumerate(owner):
            of = slice(pieces[k], pieces[k + 1])
            before = np.cumsum(totals[of]) - totals[of]
            first = ends[of][0] - size[of][0]
            counts = (flat[first : ends[of][-1]] + np.repeat(before, size[of])).astype(np.int32)
            self._mend_spaces(texts[i], counts)
            out[i] = counts
        return out

    def _mend_spaces(self, text: str, counts: np.ndarray) -> None:
        """A prefix that ends in two or more white-space characters has them all in one piece."""
        space = self.kinds[code_points(text)] == SPACE
        ends = np.flatnonzero(space[1:-1] & space[:-2] & ~space[2:]) + 1
        for end in ends.tolist():
            start = end
            while start and space[start - 1]:
                start -= 1
            counts[end] = (counts[start - 1] if start else 0) + len(self.fast.encode_ordinary(text[start : end + 1]))

    def _odd_counts(self, text: str) -> np.ndarray:
        """Prefix counts of a text with special tokens: each is one token once its string is complete."""
        parts, total, at = [], 0, 0
        while at < len(text):
            found = min(((p, s) for s in self.special if (p := text.find(s, at)) >= 0), default=None)
            end = len(text) if found is None else found[0] + len(found[1])
            counts = np.append(0, self.prefix_counts([text[at : end - (found is not None)]], plain=True)[0])
            if found is not None:
                counts = np.append(counts, counts[found[0] - at] + 1)
            parts.append(total + counts[1:])
            total, at = total + int(counts[-1]), end
        return np.concatenate(parts).astype(np.int32)

    @staticmethod
    def _learn(known: Remembered, hashes: list, owner: list, spans: list, texts: list[str], encode) -> np.ndarray:
        """Entries of all pieces, after adding ``encode(piece)`` for those not known yet."""
        if len(known.keys) > REMEMBERED:
            known.clear()
        keys = np.concatenate(hashes)
        entries = known.find(keys)
        lacking = np.flatnonzero(entries < 0)
        if len(lacking):
            new, first = np.unique(keys[lacking], return_index=True)
            first = lacking[first]
            begin = np.cumsum([0, *map(len, hashes)])
            doc = np.searchsorted(begin, first, side="right") - 1
            known.add(new, [encode(texts[owner[d]][spans[d][0][j] : spans[d][1][j]])
                            for d, j in zip(doc.tolist(), (first - begin[doc]).tolist())])
            entries[lacking] = known.find(keys[lacking])
        return entries


def encoder(path: str) -> PieceEncoder:
    """The encoder of a tokenizer file, loaded once per Python worker.

    It is kept in a module entry of the process, which outlives the functions that a task unpickles.
    """
    kept = sys.modules.setdefault("feedyard_encoders", types.ModuleType("feedyard_encoders")).__dict__
    if path not in kept:
        kept[path] = PieceEncoder(path)
    return kept[path]

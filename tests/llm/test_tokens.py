"""Token ids, prefix counts and token files against the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedyard.llm import token_counts, token_files
from feedyard.llm.huffman import Codec, code_lengths
from feedyard.llm.pieces import PieceEncoder

PARTS = ["'", "s", "t", " ", "  ", "\n", "\t", "re", "ll", "x", "L", "é", "1", "२", "!", "..", " ", "中", "🙂", "'d", "\r\n", " '", "the", "ing", "==="]
SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    return ["".join(pick.choice(PARTS) for _ in range(pick.randint(0, 14))) for _ in range(3000)] + ["a<|endoftext|>b <|endo", "<|endoftext|>", "z" * 3000]


def test_ids_equal_the_library(path, texts):
    encoder = PieceEncoder(path)
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == encoder.whole(text), text


def test_every_prefix_is_counted_exactly(path, texts):
    encoder = PieceEncoder(path)
    some = [t for t in texts if len(t) < 60][:800] + texts[-3:-1]
    for text, counts in zip(some, encoder.prefix_counts(some)):
        assert counts.tolist() == [len(encoder.whole(text[:i])) for i in range(1, len(text) + 1)], text


def test_code_is_complete_and_limited():
    counts = np.array([0, 1, 1, 2, 4, 8, 16, 1 << 20, 1 << 30])
    for limit in (4, 8, 18):
        lengths = code_lengths(counts, limit)
        assert lengths[0] == 0 and lengths.max() <= limit
        assert sum(2.0 ** -int(x) for x in lengths if x) == 1


@pytest.mark.parametrize("ids", [[], [3], [3] * 600, list(range(50)) * 40])
def test_codec_round_trip(ids):
    ids = np.array(ids, dtype=np.uint32)
    codec = Codec(code_lengths(np.bincount(np.append(ids, [3, 7]), minlength=60)))
    bits, marks = codec.encode(ids)
    both = codec.decode([bits, b"", bits], [marks, b"", marks], [len(ids), 0, len(ids)])
    assert [x.tolist() for x in both] == [ids.tolist(), [], ids.tolist()]


def test_token_counts_of_odd_rows(spark, path):
    rows = [(1, None), (1, ""), (2, "one two  three"), (2, "one two  three"), (None, "x" * 20000)]
    got = token_counts.token_counts(spark.createDataFrame(rows, SCHEMA), path, limit=3).collect()
    library = Tokenizer.from_file(path)
    for row, (doc_id, text) in zip(got, rows):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (row.doc_id, row.n_bytes, row.n_tokens, row.over_limit) == (doc_id, len(text or ""), n, n > 3)
        assert len(library.encode((text or "")[: row.fitting_chars], add_special_tokens=False).ids) <= 3


@pytest.mark.parametrize("rows", [[], [(5, "b c"), (1, None), (3, "a" * 5000), (3, "a"), (None, "n")]])
def test_token_files_round_trip(spark, path, monkeypatch, rows):
    monkeypatch.setattr(token_files, "PART_IDS", 200)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted(token_files.token_files_of(docs).collect(), key=lambda r: r.start)
    library, start = Tokenizer.from_file(path), 0
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda x: (x is not None, x))
    texts = {}
    for doc_id, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        texts.setdefault(doc_id, []).append((len(ids), zlib.crc32(ids.tobytes())))
    for row in got:
        assert row.start == start and (row.n_tokens, row.ids_crc32) in texts[row.doc_id]
        start += row.n_tokens

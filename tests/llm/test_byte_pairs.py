"""Byte-pair encoding against the tiktoken library, and back to the same bytes."""

import hashlib
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from feedyard.llm import byte_pairs
from feedyard.llm.byte_pairs import BytePairs, RankQueue


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def pairs(path):
    return BytePairs(path)


@pytest.fixture(scope="module")
def library(pairs):
    return tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT, mergeable_ranks=pairs.ranks, special_tokens={})


def test_queue_gives_the_lowest_rank_first():
    pick, queue, waiting = random.Random(3), RankQueue(70_000), []
    for step in range(5000):
        if pick.random() < 0.6 or not waiting:
            waiting.append((pick.choice([5, 300, 69_999, pick.randrange(70_000)]), step))
            queue.push(*waiting[-1])
        else:
            rank = queue.lowest()
            assert (rank, min(queue.buckets[rank])) == min(waiting)
            waiting.remove((rank, queue.buckets[rank].pop(0)))
            queue.buckets[rank].sort()
            if not queue.buckets[rank]:
                queue.close(rank)


@pytest.mark.parametrize("parts", [list("ab"), list("eé中🙂 '\n1.-"), ["the", "ing", " ", "lo", "ö", "'s", " ", "\x00", "<|endoftext|>"]])
def test_ids_equal_the_library(pairs, library, parts):
    pick = random.Random(len(parts))
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 40))) for _ in range(3000)]
    for text, ids in zip(texts, pairs.encode(texts)):
        assert ids.tolist() == library.encode_ordinary(text), text
        assert pairs.decode(ids) == text.encode()


def test_pieces_without_a_break(pairs, library):
    pick = random.Random(8)
    texts = ["a" * 100_000, " " * 50_000 + "x", "".join(pick.choice("abcdefgh") for _ in range(200_000))]
    assert [ids.tolist() for ids in pairs.encode(texts)] == [library.encode_ordinary(t) for t in texts]


def test_a_full_memory_changes_nothing(path, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 5)
    monkeypatch.setattr(byte_pairs, "SHORT", 3)
    pairs = BytePairs(path)
    for text in ("one two three four five six seven", "seven eight one", "two nine ten eleven"):
        assert pairs.encode([text, text])[1].tolist() == library.encode_ordinary(text)


def test_documents_with_odd_rows(spark, path, library, tmp_path):
    rows = [(1, None), (1, ""), (2, "one two  three"), (2, "one two  three"), (None, "x" * 20_000)]
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    got = byte_pairs.document_token_ids(spark, str(tmp_path), os.path.dirname(path)).collect()
    for row, (doc_id, text) in zip(got, rows, strict=True):
        ids = library.encode_ordinary(text or "")
        assert (row.doc_id, row.n_tokens) == (doc_id, len(ids))
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_columns_of_ids_and_bytes(spark, path, library):
    rows = [("one  two",), (None,), ("",), ("ö" * 500,)]
    ids = spark.createDataFrame(rows, "text string").select("text", byte_pairs.token_ids(F.col("text"), path).alias("ids"))
    got = ids.select("*", byte_pairs.token_bytes(F.col("ids"), path).alias("back"), byte_pairs.token_bytes(F.lit(None).cast("array<int>"), path).alias("none")).collect()
    assert [(r.text, r.ids, r.back, r.none) for r in got] == [(t, library.encode_ordinary(t or ""), (t or "").encode(), None) for t, in rows]

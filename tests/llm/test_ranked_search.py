"""Ranked search against a plain search that scores every document."""

import math
import random
import re

import numpy as np
import pytest

from feedyard.llm import ranked_search
from feedyard.llm.ranked_search import Best, masks_of, search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return [w.translate(FOLD) for w in WORD.findall(text or "")]


def plain_search(docs, questions, limit):
    held = [(i, words(t)) for i, t in docs]
    held = [(i, w) for i, w in held if w]
    n_docs, total = len(held), sum(len(w) for _, w in held)
    asked = {}
    for item, text in questions:
        asked.setdefault(item, set()).update(words(text))
    out = []
    for item, terms in asked.items():
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in w for _, w in held) + 1))) for t in terms}
        scores = []
        for doc_id, own in held:
            m = 50 + 50 * len(own) * n_docs // total
            score = sum(weight[t] * (1_000_000_000 * own.count(t) // (1000 * own.count(t) + 20 * m)) for t in terms)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:limit], 1)]
    return sorted(out, key=repr)


def run(spark, docs, questions, limit):
    got = ranked_search.ranked_search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(questions, "item_id long, text string"), limit)
    return sorted((tuple(r) for r in got.collect()), key=repr)


def texts(seed, n, longest):
    pick = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in ("Zu", "é", "x1", "中", "o") for b in "abcdefghijklmnop"]
    return [" ".join(pick.choice(vocabulary[: pick.choice((5, 20, 80))]) for _ in range(pick.randint(0, longest))) for _ in range(n)]


@pytest.mark.parametrize("block", [1, 20_000])
def test_equals_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block)
    monkeypatch.setattr(ranked_search, "CELLS", 900)
    monkeypatch.setattr(ranked_search, "MASKS", 3)
    docs = list(enumerate(texts(1, 300, 60))) + [(7, "Zua, ZUA zub!"), (None, "Zua"), (301, None), (302, ""), (303, "Zua"), (304, "Zua")]
    questions = list(enumerate(texts(2, 6, 12))) + [(50, " ".join(texts(3, 40, 40))), (51, None), (52, "nowhere"), (53, "Zua"), (53, "éb"), (None, "x1c")]
    assert run(spark, docs, questions, 5) == plain_search(docs, questions, 5)


@pytest.mark.parametrize("docs, questions", [([], [(1, "a")]), ([(1, "a b")], []), ([(1, ""), (2, None)], [(1, "a")]), ([(1, "a b"), (2, "c")], [(1, "a")])])
def test_small_and_empty_tables(spark, docs, questions):
    assert run(spark, docs, questions, 50) == plain_search(docs, questions, 50)


def test_masks_that_cannot_win_are_left_out():
    pick = np.random.default_rng(4)
    shares = np.where(pick.random((70, 5000)) < 0.02, pick.integers(1, 100, (70, 5000)), 0)
    shares[:, :20] = 100
    best = Best(10)
    assert search(best, shares, shares > 0, np.arange(5000)) < 1000
    assert best.ids.tolist() == list(range(10)) and set(best.scores.tolist()) == {7000}
    masks, number = masks_of(shares > 0)
    assert (masks[number].T == (shares > 0)).all() and len(np.unique(masks, axis=0)) == len(masks)

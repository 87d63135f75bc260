"""Near duplicates of texts and vectors, and benchmark passages, against brute force on made-up rows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedyard.llm import decontamination, near_duplicates, similar_vectors
from feedyard.llm.components import connected_components

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def words(pick, n):
    return [pick.choice("abcdefgh") + str(pick.randint(0, 99)) for _ in range(n)]


def least_reachable(nodes, links):
    component = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    return component


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, None), (300, 299), (299, 300)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 299: 299, 300: 299}


def test_tables_of_documents_and_links_are_not_broadcast(spark, monkeypatch):
    frame, plans = type(spark.range(0)), []
    write = frame.write

    def watched(self):
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return write.fget(self)

    monkeypatch.setattr(frame, "write", property(watched))
    pick = random.Random(3)
    texts = [words(pick, 60) for _ in range(8)]
    rows = [(i, " ".join(texts[i % 8] + [f"end{i // 16}"])) for i in range(32)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i % 8 for i in range(32)}
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert any("SortMergeJoin" in p for p in plans) and not any("Broadcast" in p for p in plans)


def test_no_links_have_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 2000])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)  # the small one cuts the large group
    pick, rows = random.Random(2), []
    for size, copies in ((60, 120), (12, 5), (300, 8), (3, 3), (2, 2), (400, 1)):
        base = words(pick, size)
        for _ in range(copies):
            text = list(base)
            for _ in range(pick.choice([0, 0, 1, 2, 4])):
                text[pick.randrange(size)] = "new" + str(pick.randint(0, 999))
            rows.append((len(rows) * 3 + 1, " ".join(text).upper() if pick.random() < 0.3 else "\t".join(text)))
    rows += [(9000, None), (9001, ""), (9002, " \n"), (2, rows[0][1])]

    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(found[i : i + 3]) for i in range(max(1, len(found) - 2))} if found else set()

    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = least_reachable(sets, links)
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS), size=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), want[i], want[i] == i) for i in sets}


@pytest.mark.parametrize("members", [near_duplicates.BLOCK_MEMBERS, 7])
def test_near_copies_made_of_common_passages(spark, monkeypatch, members):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", members)  # the small one cuts the posting lists
    pick = random.Random(5)  # each passage stands in about 20 earlier texts
    pool = [words(pick, 20) for _ in range(200)]
    texts = [sum(pick.sample(pool, 10), []) for _ in range(400)]
    copies = [[*text[:-3], "other", "last", "words"] for text in texts[-100:]]
    rows = [(i, " ".join(text)) for i, text in enumerate(texts + copies)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS), size=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - 100 if i >= 400 else i for i in range(500)}


def test_near_duplicates_without_ids_or_rows(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    got = near_duplicates.near_duplicates(spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, "a b c"), (4, "a b c")], DOCS)).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in got) == [(0, True), (0, True), (4, True), (4, True)]


def test_similar_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "BLOCK", 50)
    make = np.random.default_rng(1)
    centres = make.standard_normal((40, 32))
    data = np.concatenate([centres[make.integers(0, 6, 300)] + 0.25 * make.standard_normal((300, 32)), centres]).astype("f4")
    rows = [(i * 2, v.tolist()) for i, v in enumerate(data)] + [(9001, data[0].tolist()), (9002, None), (9003, [0.0] * 32), (9004, [float("nan")] * 32), (9005, []), (9006, [None, 1.0])]
    full = {i: np.array(v, dtype=float) / np.linalg.norm(np.array(v, dtype=float)) for i, v in rows if i < 9002}
    ids = list(full)
    close = np.array([full[i] for i in ids]) @ np.array([full[i] for i in ids]).T >= 0.9
    links = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(close)) if a < b]
    got = {r.vec_id: r for r in similar_vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), missed=1e-6).collect()}
    want = least_reachable([i for i, _ in rows], links)
    assert {i: (r.component_id, r.kept) for i, r in got.items()} == {i: (c, c == i) for i, c in want.items()}
    assert {i: r.n_links for i, r in got.items() if i in full} == {i: int(n) - 1 for i, n in zip(ids, close.sum(axis=1))}
    assert all(got[i].n_links == 0 for i in range(9002, 9007))


def test_no_vectors(spark):
    assert similar_vectors.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_contamination_equals_brute_force(spark):
    pick = random.Random(3)
    items = [(i, " ".join(words(pick, n))) for i, n in enumerate([30, 12, 10, 9, 4, 1, 25])] + [(50, None), (51, "..."), (1, "中 中 中")]
    rows = [(0, None), (1, "")]
    for i in range(2, 60):
        text = words(pick, pick.randint(0, 60))
        for _ in range(pick.randint(0, 2)):
            own = (pick.choice(items)[1] or "").split(" ")
            at, start = pick.randint(0, len(text)), pick.randint(0, len(own))
            text[at:at] = own[start : start + pick.choice([9, 10, 11, 40])] if pick.random() < 0.7 else own
        rows.append((i, ", ".join(text).upper()))
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for name, text in items:
        own = split.findall((text or "").lower())
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            windows.setdefault(tuple(own[i : i + size]), set()).add(str(name))
    got = decontamination.contamination(spark.createDataFrame(rows, DOCS).withColumn("n_chars", F.length("text")), spark.createDataFrame(items, ITEMS)).collect()
    assert len(got) == len(rows)
    for row in got:
        own = split.findall((row.text or "").lower())
        hit, of = set(), set()
        for size in range(1, 11):
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    of |= windows[tuple(own[i : i + size])]
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(of))


def test_empty_benchmark_finds_nothing(spark):
    got = decontamination.contamination(spark.createDataFrame([(1, "a b")], DOCS), spark.createDataFrame([], ITEMS)).collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in got] == [(2, 0, [])]

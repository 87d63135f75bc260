"""Hard negatives against a plain search over all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedyard.llm import hard_negatives
from feedyard.llm.hard_negatives import reaching, remaining

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def plain_search(rows, step, positives, negatives):
    good = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v, _ in rows
            if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    anchors = {}
    for i, label, v in sorted(good, key=lambda r: (r[0], r[1], r[2])):
        if i % step == 0:
            anchors.setdefault(i, (label, v))
    out = []
    for anchor, (own, vector) in anchors.items():
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, label == own) for i, label, v in good if i != anchor and len(v) == len(vector))
        for p, positive, _ in [s for s in scores if s[2]][:positives]:
            near = [s for s in scores if not s[2] and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(near, 1)]
    return sorted(out)


def made_up(n, size, seed):
    """Clustered vectors with copies, so that many scores are equal."""
    pick = np.random.default_rng(seed)
    centres = pick.standard_normal((4, size))
    rows = [(i, i % 4, (centres[i % 3] * 0.5 + pick.standard_normal(size) * 0.3).tolist(), "x") for i in range(n)]
    return rows + [(n + i, i % 5, rows[0][2], "x") for i in range(40)]


@pytest.mark.parametrize("size, cells", [(3, 1 << 20), (40, 1 << 20), (40, 400)])
def test_equals_a_plain_search(spark, monkeypatch, size, cells):
    monkeypatch.setattr(hard_negatives, "ANCHOR_CELLS", cells)
    monkeypatch.setattr(hard_negatives, "ROW_CELLS", 20 * cells)
    monkeypatch.setattr(hard_negatives, "TILE", 7)
    rows = made_up(500, size, size)
    v = rows[0][2]
    rows += [(None, 1, v, ""), (20, None, v, ""), (40, 1, None, ""), (60, 1, [], ""), (80, 1, [None, *v[1:]], ""), (100, 1, [float("nan"), *v[1:]], ""),
             (120, 1, [float("inf"), *v[1:]], ""), (140, 1, v[1:], ""), (160, 1, v[1:], ""), (180, 2, v[1:], ""), (0, 3, v, ""), (0, 0, v, ""), (700, 0, [0.0] * size, "")]
    random.Random(1).shuffle(rows)
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, 3, 4)
    assert sorted(map(tuple, got.collect())) == plain_search(rows, 20, 3, 4)


@pytest.mark.parametrize("rows", [[], [(0, 1, [1.0], "")], [(1, 1, [1.0], ""), (2, 2, [1.0], "")], [(0, 1, [1.0], ""), (1, 1, [-1.0], ""), (2, 2, [-0.5], "")]])
def test_small_tables_have_none(spark, rows):
    assert hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).count() == 0


def test_pairs_over_a_threshold_are_all_found():
    pick = np.random.default_rng(2)
    anchors, rows = (np.floor(pick.standard_normal((n, 50)) * 2.0 ** -np.arange(50) * 1e4) for n in (30, 400))
    exact = anchors @ rows.T
    for least in (np.full(30, -np.inf), exact.max(axis=1) * 0.7, exact.mean(axis=1), exact.max(axis=1) + 1):
        i, j, scores = reaching(anchors, rows, remaining(rows), least)
        want = np.nonzero(exact >= least[:, None])
        assert (i.tolist(), j.tolist()) == (want[0].tolist(), want[1].tolist())
        assert (scores == exact[i, j]).all()

"""Quality, mixing, personal data, language model and archives on small made-up rows."""

import collections
import hashlib
import pathlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedyard.llm import language_model, mixing, personal_data, quality, web_archives
from feedyard.session import checkpoint_root
from feedyard.tables import read_table

DOCS = "doc_id long, text string"


def test_quality_on_held_out_labels(spark, data_root):
    tables = f"{data_root}/sf0.01"
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    model = quality.fit_on(docs, labels.where("doc_id % 3 != 0"))
    found = quality.quality(docs, model, F.col("source"), F.col("lang")).join(labels.where("doc_id % 3 = 0").withColumnRenamed("quality", "good"), "doc_id")
    right = found.agg(F.avg(((F.col("quality") >= 0.5) == (F.col("good") == 1)).cast("int"))).first()[0]
    assert right > 0.97


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (1, "", None), (None, "x y z", "a")], f"{DOCS}, source string")
    model = quality.fit_on(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.quality(docs, model, F.col("source"), F.lit(None)).where("quality BETWEEN 0 AND 1").count() == 3
    assert quality.quality(docs.limit(0), model, F.col("source"), F.lit("p")).count() == 0


def test_rates_reach_the_targets(spark, data_root):
    got = mixing.document_rates(spark, f"{data_root}/sf0.01").toPandas()
    tokens = [(got[f"p_{name}"] * got.rate * got.n_tokens).sum() for name in mixing.LANGUAGE_TARGETS]
    assert np.allclose(np.array(tokens) / sum(tokens), list(mixing.LANGUAGE_TARGETS.values()), atol=1e-4)
    assert (got.rate >= 0).all()


def test_mixing_keeps_every_document_and_column(spark):
    rows = [(i, "the house and the word", "en", 1) for i in range(30)] + [(i, "der straße über für", "de", 2) for i in range(30, 40)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, f"{DOCS}, lang string, n_tokens int")
    got = mixing.mixed(docs, {"en": 0.5, "de": 0.5})
    assert got.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in got.groupBy("doc_id").count().collect()}
    assert set(counts) == {r[0] for r in rows}
    assert min(counts[i] for i in range(30, 40)) > 1
    assert mixing.mixed(docs.limit(0), {"en": 0.5, "de": 0.5}).count() == 0


FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    doubled = sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(digits)))
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in found.split(".")), "card": 13 <= len(digits) <= 19 and doubled % 10 == 0,
            "phone": 9 <= len(digits) <= 15}[kind]


def test_known_formats_equal_a_plain_search(spark):
    pick = random.Random(4)  # the addresses and numbers are made up for the test
    parts = ["1", "23", " ", "-", "a", "@", ".", ".com", "+4", "(", "é", "555", "4111111111111111", "10.2.3.4", "_b", "\n", "🙂", "x@y.z"]
    rows = [(i, "".join(pick.choice(parts) for _ in range(pick.randint(0, 25)))) for i in range(1500)] + [(None, None), (7, "1 " * 3000), (7, "7" * 20000)]
    rows += [(8, f"{a}.{b}.0.{a}") for a in ("0", "00", "10", "127", "255", "256", "0255", "000") for b in ("0", "1", "300")]
    found = personal_data.known_formats(spark.createDataFrame(rows, DOCS)).select("text", *personal_data.FORMATS).collect()
    for row in found:
        for kind, pattern in FORMATS.items():
            want = [(m.start(), m.end()) for m in re.finditer(pattern, row.text or "") if valid(kind, m[0])]
            assert [(s.start, s.end) for s in row[kind]] == want, (kind, row.text[:200])


def test_contexts_give_away_other_identifiers(spark):
    rows = [(i, f"please write to user{i}@mail.example now") for i in range(9)] + [(50, "please write to agent-77421 now"), (51, "room 12 is free")]
    got = {r.doc_id: r for r in personal_data.personal_data(spark.createDataFrame(rows, DOCS)).collect()}
    assert [(s.start, s.end) for s in got[50].context] == [(16, 27)]
    assert not got[51].context and not got[3].context and len(got[3].email) == 1
    assert personal_data.personal_data(spark.createDataFrame([], DOCS)).count() == 0


def test_contexts_of_identifiers_without_digits(spark):
    # The addresses and the login are made up for the test.
    names = ["jane.doe", "ann", "li", "omar", "eva.k", "tom", "<ida", "max", "zoe"]
    rows = [(i, f"please write to {name}@mail.example now") for i, name in enumerate(names)] + [(50, "please write to blue-heron now"), (51, "the room is free")]
    got = {r.doc_id: [(s.start, s.end) for s in r.context] for r in personal_data.personal_data(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {**{i: [] for i in range(9)}, 50: [(16, 26)], 51: []}


def test_language_model_beats_single_words_on_held_out_texts(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.01", "documents").select("doc_id", "text")
    got = language_model.language_model_scores(docs, F.col("doc_id") % 5 == 0).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert got[0] > got[1]


def test_language_model_counts(spark):
    rows = [(1, "a b a"), (2, "A c"), (3, None), (4, "b d d"), (None, "")]
    got = {r.doc_id: r for r in language_model.language_model_scores(spark.createDataFrame(rows, DOCS), F.col("doc_id") == 4, shard_bytes=4).collect()}
    assert {i: (r.n_tokens, r.n_known, r.train_tokens) for i, r in got.items()} == {1: (4, 4, 9), 2: (3, 3, 9), 3: (1, 1, 9), 4: (4, 2, 9), None: (1, 1, 9)}
    base = lambda *counts: sum(np.log10((c + 1) / (9 + 4 + 1)) for c in counts)  # a: 3, b: 1, c: 1, end: 4
    assert got[1].base_score == pytest.approx(base(3, 1, 3, 4)) and got[4].base_score == pytest.approx(base(1, 0, 0, 4))
    assert all(r.score < 0 for r in got.values())


def test_tables_are_drawn_as_if_customers_came_one_by_one():
    rng = random.Random(1)
    for customers, others, discount, base in ((2, 0, 0.7, 0.3), (9, 4, 0.7, 0.1), (60, 30, 0.4, 0.05)):
        plain = []
        for _ in range(4000):
            tables = 1
            for seated in range(1, customers):
                new = (language_model.STRENGTH + discount * (others + tables)) * base
                tables += rng.random() < new / (new + seated - discount * tables)
            plain.append(tables)
        drawn = language_model.seat(np.full(4000, customers), np.full(4000, others), discount, np.full(4000, base), np.arange(4000, dtype=np.uint64))
        assert np.mean(drawn) == pytest.approx(np.mean(plain), rel=0.04) and np.std(drawn) == pytest.approx(np.std(plain), rel=0.08)


def test_language_model_keeps_less_than_the_texts(spark):
    rng = np.random.default_rng(2)
    texts = [" ".join(f"word{k}" for k in (20000 * rng.random(400) ** 3).astype(int)) for _ in range(500)]
    folder = pathlib.Path(checkpoint_root(spark).removeprefix("file:"), "feedyard-work", "language_model")
    before = set(folder.glob("*"))
    assert language_model.language_model_scores(spark.createDataFrame(list(enumerate(texts)), DOCS), F.col("doc_id") % 7 == 2).count() == len(texts)
    (run,) = set(folder.glob("*")) - before
    assert sum(f.stat().st_size for f in run.rglob("*.parquet")) < sum(map(len, texts))


def plain_model_score(training, text, sweeps=400, burn_in=20):
    """The same model in one process: customers come one by one, and predictions are averaged over many sweeps."""
    rng, end = random.Random(5), ""
    pairs = collections.Counter(p for t in training for p in zip([end, *t.split()], [*t.split(), end]))
    words = collections.Counter()
    for (_, w), n in pairs.items():
        words[w] += n
    once = lambda counts, k: sum(n == k for n in counts.values())
    d, top = (min(max(once(c, 1) / (once(c, 1) + 2 * once(c, 2)), 0.1), 0.95) for c in (pairs, words))
    uniform, tables, root = 1 / (len(words) + 1), dict.fromkeys(pairs, 1), dict.fromkeys(words, 1)

    def seat(customers, others, discount, base):
        taken = 1
        for seated in range(1, customers):
            new = (language_model.STRENGTH + discount * (others + taken)) * base
            taken += rng.random() < new / (new + seated - discount * taken)
        return taken

    asked = list(zip([end, *text.split()], [*text.split(), end]))
    chance = [0.0] * len(asked)
    for number in range(sweeps):
        inside, after, all_root = collections.Counter(), collections.Counter(), sum(root.values())
        for (u, w), t in tables.items():
            inside[w] += t
            after[u] += t
        root = {w: seat(inside[w], all_root - root[w], top, uniform) for w in words}
        new = (language_model.STRENGTH + top * sum(root.values())) * uniform
        p = lambda w: (inside[w] - top * root.get(w, 0) + new) / (language_model.STRENGTH + sum(inside.values()))
        if number >= burn_in:
            for i, (u, w) in enumerate(asked):
                own = pairs[u, w] - d * tables.get((u, w), 0)
                chance[i] += (own + (language_model.STRENGTH + d * after[u]) * p(w)) / (language_model.STRENGTH + words[u]) / (sweeps - burn_in)
        tables = {(u, w): seat(n, after[u] - tables[u, w], d, p(w)) for (u, w), n in pairs.items()}
    return sum(np.log10(c) for c in chance)


def test_language_model_equals_a_plain_version(spark):
    rng = random.Random(3)
    follows = {w: rng.sample("abcdefghij", 3) for w in "abcdefghij"}

    def text():
        words = [rng.choice("abcdefghij")]
        while len(words) < 12:
            words.append(rng.choice(follows[words[-1]]) if rng.random() < 0.9 else rng.choice("xy"))
            follows.setdefault(words[-1], ["a", "b", "c"])
        return " ".join(words)

    texts = [text() for _ in range(60)]
    for i in range(12):  # some words occur once and some twice, from which the parent's discount follows
        texts[i] += f" once{i} twice{i // 2}"
    rows = [*enumerate(texts), (100, texts[20][:9]), (101, "a x never b"), (102, "")]
    got = language_model.language_model_scores(spark.createDataFrame(rows, DOCS), F.col("doc_id") >= 50, shard_bytes=500, sweeps=8).collect()
    found = {r.doc_id: r.score for r in got}
    for i in (50, 51, 100, 101, 102):
        assert found[i] == pytest.approx(plain_model_score(texts[:50], dict(rows)[i]), rel=0.04)


def test_language_model_without_texts_or_training(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], DOCS)
    assert language_model.language_model_scores(docs.limit(0), F.lit(False)).count() == 0
    got = language_model.language_model_scores(docs, F.lit(True)).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.score) for r in got) == [(1, 3, 0, 0, 0.0), (2, 1, 0, 0, 0.0)]


def test_archives_round_trip(spark, tmp_path):
    long = "".join(chr(97 + i % 26) for i in range(100_000)) + "é"
    rows = [(1, "http://a/ b\r\n", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "x" * 100), (0, "u", "x" * 100), (0, "v", "x" * 100), (None, "u", long)]
    folder = f"{tmp_path}/archives"
    assert web_archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder).count() > 0
    got = web_archives.read_archives(spark, folder).collect()
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    assert sorted(r.payload_digest for r in got) == sorted(digest(h) for _, _, h in rows)
    by = {r.record: r for r in got}
    assert by["<urn:page:2:0>"].record_type == "revisit" and by["<urn:page:2:0>"].refers_to == "<urn:page:1:0>"
    assert by["<urn:page:6:0>"].refers_to == "<urn:page:0:0>" and by["<urn:page:0:1>"].record_type == "response"
    assert by["<urn:page:1:0>"].payload_bytes == len(long.encode()) and by["<urn:page:4:0>"].record_type == "response"


def test_no_pages_make_no_archives(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert web_archives.archived_pages(spark, str(tmp_path)).count() == 0


def test_an_archive_record_that_misses_a_segment_has_no_payload(spark, tmp_path):
    parts = list(web_archives.page_records(1, 0, "u", b"z" * 100_000, "0", None))
    (tmp_path / "one.warc.gz").write_bytes(b"".join(parts[:1] + parts[2:]))
    assert [r.payload_digest for r in web_archives.read_archives(spark, str(tmp_path)).collect()] == [None]

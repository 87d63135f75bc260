"""Mix documents so that each domain gets a target share of the tokens.

Documents needn't belong to one domain. A classifier, fitted on labelled rows, gives each document a
probability for each domain from the characters it uses. Each document then gets a rate (how often it
is to be used), such that the expected tokens of all domains match their targets: a least-squares fit
by projected gradient steps, where each step is one aggregation over the documents.

Everything is built from Spark's own functions. Only sums per domain come to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.session import new_work_dir
from feedyard.tables import read_table

#: Characters whose frequencies tell the domains apart, roughly from frequent to rare.
CHARACTERS = "eainrstoludcmhpgbfvqwkzyjxéäüóíñößèçê"
#: Neighbouring characters depend on each other, so each counts as this part of an observation.
WEIGHT = 0.1
#: Labelled rows that the classifier is fitted on at most, chosen by a hash of their id.
FIT_ROWS = 20_000

#: Shares of the tokens of a corpus in four languages.
LANGUAGE_TARGETS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def _uses(text: Column, characters: str) -> Column:
    """How often each character occurs, as an array.

    Each character is taken out of what the ones before it left, so the later ones have little text to search.
    """
    start = F.struct(F.lower(F.coalesce(text, F.lit(""))).alias("rest"), F.array().cast("array<int>").alias("sizes"))
    left = F.aggregate(
        F.array(*(F.lit(c) for c in characters)), start,
        lambda done, c: F.struct(F.replace(done["rest"], c, F.lit("")).alias("rest"),
                                 F.concat(done["sizes"], F.array(F.octet_length(done["rest"]))).alias("sizes")),
        lambda done: F.concat(done["sizes"], F.array(F.octet_length(done["rest"]))))
    widths = [float(len(c.encode())) for c in characters]
    return F.transform(F.array(left), lambda sizes: F.array(*((sizes[i] - sizes[i + 1]) / w for i, w in enumerate(widths))))[0]


def fit_domains(labelled: DataFrame, domains: list[str], characters: str = CHARACTERS) -> np.ndarray:
    """Log shares of each character in each domain (one row each), from rows ``(text, domain)``; last, the domain's log share."""
    counted = labelled.where(F.col("domain").isin(domains)).select("domain", _uses(F.col("text"), characters).alias("uses"))
    rows = {r["domain"]: r for r in counted.groupBy("domain").agg(F.count("*").alias("n"), *(F.sum(F.col("uses")[i]).alias(f"c{i}") for i in range(len(characters)))).collect()}
    counts = np.array([[(rows[d][f"c{i}"] if d in rows else 0) + 1.0 for i in range(len(characters))] for d in domains])
    sizes = np.array([(rows[d]["n"] if d in rows else 0) + 1.0 for d in domains])
    return np.column_stack([np.log(counts / counts.sum(axis=1, keepdims=True)), np.log(sizes / sizes.sum())])


def domain_posteriors(text: Column, model: np.ndarray, characters: str = CHARACTERS) -> Column:
    """The probability of each domain for a text, as an array. Texts without such characters get the domains' shares."""
    def likelihood(counts: Column) -> Column:
        return F.array(*(sum((counts[i] * float(WEIGHT * w) for i, w in enumerate(row[:-1])), F.lit(float(row[-1]))) for row in model))

    def normal(scores: Column) -> Column:
        raised = F.transform(scores, lambda s: F.exp(s - F.array_max(scores)))
        return F.transform(raised, lambda e: e / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))

    # transform() over a one-element array computes the counts once, however often they are used.
    return F.transform(F.transform(F.array(_uses(text, characters)), likelihood), normal)[0]


def profiled(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """``docs`` with ``n_tokens`` (words between white space) and ``domains`` (a probability for each)."""
    return docs.withColumns({"n_tokens": F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")).cast("long"), "domains": domain_posteriors(F.col("text"), model)})


def _rate(domains: Column, steps: list[np.ndarray], least: float) -> Column:
    """The rate after all steps taken so far, as one expression that works ``domains`` out once."""

    def after(p: Column) -> Column:
        rate = F.lit(1.0)
        for step in steps:
            rate = F.greatest(F.lit(least), rate - sum((p[i] * float(s) for i, s in enumerate(step)), F.lit(0.0)))
        return rate

    return F.transform(F.array(domains), after)[0]


def fit_rates(profiles: DataFrame, targets: list[float], least: float = 0.0, budget: float | None = None, most_steps: int = 40, tolerance: float = 1e-6) -> list[np.ndarray]:
    """Gradient steps that bring the expected tokens of each domain to its target share of ``budget``.

    A step changes every document's rate by the same amount per unit of domain probability, scaled by the
    inverse of the domains' overlap, and rates below ``least`` are raised to it. Without a ``budget``, it is the number
    of tokens there are, or with ``least`` above 0 the smallest with which no domain has to fall below that rate.
    """
    n, d = len(targets), F.col("domains")
    share = np.array(targets) / sum(targets)
    first = profiles.agg(*(F.sum(F.col("n_tokens") * d[i]) for i in range(n)), *(F.sum(F.col("n_tokens") * d[i] * d[j]) for i in range(n) for j in range(n))).first()
    sums = np.array([x or 0.0 for x in first], dtype=float)
    if not sums.sum():
        return []
    overlap = sums[n:].reshape(n, n) + np.eye(n) * sums[:n].sum() * 1e-9
    goal = share * (budget or (least * np.max(sums[:n] / share) if least else sums[:n].sum()))
    steps, now = [], sums[:n]
    while len(steps) < most_steps and np.abs(now - goal).max() > tolerance * goal.sum():
        steps.append(np.linalg.solve(overlap, now - goal))
        now = np.array(profiles.select("n_tokens", "domains", _rate(d, steps, least).alias("r")).agg(*(F.sum(F.col("r") * F.col("n_tokens") * d[i]) for i in range(n))).first(), dtype=float)
    return steps


def labelled_languages(docs: DataFrame, labels: DataFrame | None = None, rows: int = FIT_ROWS) -> DataFrame:
    """At most ``rows`` documents with a known language, as ``(text, domain)``; if ``labels`` is given, of those whose ``doc_id`` it holds.

    They are chosen by their ids alone, and the ids are sent to where the texts lie.
    """
    ids = docs.where("lang IS NOT NULL AND doc_id IS NOT NULL").select("doc_id").distinct()
    if labels is not None:
        ids = ids.join(labels, "doc_id", "left_semi")
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.where("lang IS NOT NULL").join(F.broadcast(chosen), "doc_id", "left_semi").select("text", F.col("lang").alias("domain"))


def document_rates(spark: SparkSession, tables: str) -> DataFrame:
    """How often to use each document for a corpus of four languages in target shares."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang", "source")
    names = list(LANGUAGE_TARGETS)
    model = fit_domains(labelled_languages(docs, read_table(spark, tables, "labels")), names)
    folder = new_work_dir(spark, "mixing")
    profiled(docs, model).select("doc_id", "source", "n_tokens", "domains").write.parquet(f"{folder}/profiles")
    profiles = spark.read.parquet(f"{folder}/profiles")
    steps = fit_rates(profiles, list(LANGUAGE_TARGETS.values()))
    return profiles.select("doc_id", "source", "n_tokens", *(F.col("domains")[i].alias(f"p_{name}") for i, name in enumerate(names)), _rate(F.col("domains"), steps, 0.0).alias("rate"))


def mixed(docs: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``docs`` with some repeated, so that the languages' shares of all tokens match ``targets``; every document stays.

    A rate of 2.3 gives two copies and, for three in ten documents by a hash of the id, a third.
    """
    spark, names = docs.sparkSession, list(targets)
    model = fit_domains(labelled_languages(docs), names)
    folder = new_work_dir(spark, "mixing")
    profiled(docs.select("text"), model).select("n_tokens", "domains").write.parquet(f"{folder}/profiles")
    steps = fit_rates(spark.read.parquet(f"{folder}/profiles"), list(targets.values()), least=1.0, tolerance=1e-3)
    part = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 20)) / float(1 << 20)

    def copies(rate: Column) -> Column:
        return (F.floor(rate) + (part < rate - F.floor(rate)).cast("int")).cast("int")

    rate = _rate(domain_posteriors(F.col("text"), model), steps, 1.0)
    copy = F.explode(F.sequence(F.lit(1), F.transform(F.array(rate), copies)[0]))
    return docs.select("*", copy.alias("_copy")).select(*docs.columns)

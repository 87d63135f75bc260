"""Quality of documents: what the text says, combined with what is known of the site it comes from.

A logistic model gives each text's own evidence. Sites are judged by empirical Bayes on two
levels: a path's share of good documents is shrunk towards its host's, and a host's towards the
share of all documents, the more so the fewer documents it has. A document's posterior joins both.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.words import as_bytes, word_hashes
from feedyard.session import new_work_dir
from feedyard.tables import read_table

#: Labelled documents that the text model is fitted on at most, chosen by a hash of their id.
FIT_ROWS = 20_000

FEATURES = ("log_words", "distinct_words", "top_word", "repeated_next", "repeated_pairs", "symbols", "capitals", "digits", "word_length", "stops", "lines")


def text_features(text: bytes | None) -> np.ndarray:
    """Shape of a text in a few numbers between about 0 and 10; all zero for a null or empty one."""
    words = word_hashes(text)
    if not len(words):
        return np.zeros(len(FEATURES))
    times = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    capitals, small, digits = times[65:91].sum(), times[97:123].sum(), times[48:58].sum()
    stops = times[33] + times[44] + times[46] + times[63]
    letters = capitals + small + times[128:].sum()
    marks = times[33:127].sum() - capitals - small - digits
    n = len(words)
    _, counts = np.unique(words, return_counts=True)
    pairs = words[:-1] * np.uint64(3) + words[1:]
    return np.array([
        np.log10(n), len(counts) / n, counts.max() / n, np.mean(words[1:] == words[:-1]) if n > 1 else 0,
        1 - len(np.unique(pairs)) / len(pairs) if n > 1 else 0, 5 * (marks - times[44] - times[46]) / len(text), capitals / max(letters, 1),
        digits / len(text), np.log10(len(text) / n), min(stops / n, 2), min(times[10] / n * 10, 5)])


@dataclass
class TextModel:
    """Logistic regression on the features, their squares, and their centre and spread."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def inputs(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.centre) / self.spread, -8, 8)
        return np.column_stack([np.ones(len(x)), x, x * x])

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.inputs(features) @ self.weights, -30, 30)))


def fit_text_model(features: np.ndarray, good: np.ndarray, ridge: float = 1.0) -> TextModel:
    """Fit by Newton steps; without labels, or with one kind only, the model gives their share everywhere."""
    if not len(good):
        features, good = np.zeros((2, len(FEATURES))), np.array([0.0, 1.0])
    model = TextModel(features.mean(axis=0), features.std(axis=0) + 1e-3, np.zeros(1 + 2 * features.shape[1]))
    x = model.inputs(features)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30)))
        slope = x.T @ (good - p) - ridge * model.weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1]), slope)
        model.weights = model.weights + step
        if np.abs(step).max() < 1e-6:
            break
    return model


def fit_on(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> TextModel:
    """Fit the text model on at most ``rows`` documents that ``labels`` (``doc_id``, ``quality`` 0 or 1) names."""
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("_good"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def features(column: pa.Array) -> pa.Array:
        return pa.array([text_features(t) for t in as_bytes(column)], pa.list_(pa.float64()))

    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select(F.arrow_udf(features, "array<double>")("text").alias("x"), "_good").toPandas()
    return fit_text_model(np.array(sample["x"].tolist(), dtype=float), sample["_good"].to_numpy(dtype=float))


def text_evidence(model: TextModel, text: Column) -> Column:
    """The probability that a text is good, from the text alone."""

    def score(column: pa.Array) -> pa.Array:
        rows = [text_features(t) for t in as_bytes(column)]
        return pa.array(model.probability(np.array(rows)) if rows else [], pa.float64())

    return F.arrow_udf(score, "double")(text)


def _shrunk(rates: DataFrame, level: str, prior: Column) -> Column:
    """A group's share of good documents, shrunk towards ``prior`` with the weight that the spread between groups suggests."""
    spread = rates.where(f"{level}_n > 0").agg(
        F.avg(F.pow(F.col(f"{level}_good") / F.col(f"{level}_n") - prior, 2)).alias("all"),
        F.avg(prior * (1 - prior) / F.col(f"{level}_n")).alias("chance"), F.avg(prior * (1 - prior)).alias("most")).first()
    between = max((spread["all"] or 0) - (spread["chance"] or 0), 1e-6)
    weight = min(max((spread["most"] or 0) / between - 1, 1.0), 1e6)
    return (F.col(f"{level}_good") + weight * prior) / (F.col(f"{level}_n") + weight)


def quality(docs: DataFrame, model: TextModel, host: Column, path: Column) -> DataFrame:
    """``docs`` with ``evidence`` (from the text), ``site`` (prior of its path) and ``quality`` (both together).

    Null or empty texts have a text's evidence of no features. A null host or path is a site of its own.
    """
    spark = docs.sparkSession
    scored = docs.withColumn("evidence", text_evidence(model, F.col("text"))).withColumns({"_host": host.cast("string"), "_path": path.cast("string")})
    folder = new_work_dir(spark, "quality")
    scored.groupBy("_host", "_path").agg(F.sum("evidence").alias("path_good"), F.count("*").alias("path_n")).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    whole = paths.agg(F.sum("path_good") / F.sum("path_n")).first()[0] or 0.5
    hosts = paths.groupBy("_host").agg(F.sum("path_good").alias("host_good"), F.sum("path_n").alias("host_n"))
    hosts = hosts.select(F.col("_host").alias("_h"), _shrunk(hosts, "host", F.lit(whole)).alias("_prior"))
    sites = paths.join(hosts, F.col("_host").eqNullSafe(F.col("_h"))).drop("_h")
    sites = sites.select(F.col("_host").alias("_h"), F.col("_path").alias("_p"), _shrunk(sites, "path", F.col("_prior")).alias("site"))
    odds = lambda p: F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6)) / (1 - F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6)))
    joint = odds(F.col("evidence")) * odds(F.col("site")) / odds(F.lit(whole))
    return (scored.join(sites, F.col("_host").eqNullSafe(F.col("_h")) & F.col("_path").eqNullSafe(F.col("_p")))
            .withColumn("quality", joint / (1 + joint)).drop("_host", "_path", "_h", "_p"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of all documents; a source is the host and each of its languages a path."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "source", "lang")
    model = fit_on(docs, read_table(spark, tables, "labels"))
    found = quality(docs, model, F.col("source"), F.col("lang"))
    return found.select("doc_id", "evidence", "site", "quality", (F.col("quality") >= 0.5).alias("accepted"))

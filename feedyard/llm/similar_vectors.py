"""Near-duplicate embeddings by randomly rotated binary codes.

A vector's code is the sign of each coordinate after a random rotation. With the stored correction
factor (the overlap of the vector with its own code), the code gives an unbiased estimate of the inner
product with any other vector, and a bound on its error. Only pairs whose bound reaches the
threshold are computed again from the full vectors, in double precision.

Vectors are compared within buckets: those whose codes agree in a band of bits. More bands than one
are tried, so that a pair at the threshold is missed with a probability of ``missed`` at most; more
similar pairs are missed far more rarely. Large buckets are cut into blocks, and each pair of
blocks is a unit of work of its own. Equal vectors are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.components import connected_components
from feedyard.session import new_work_dir
from feedyard.tables import read_table

#: Vectors of a bucket that are aimed at, and most in a block.
BUCKET, BLOCK = 256, 1024
#: Standard errors by which an estimate may be off before a pair is taken as decided.
CONFIDENCE = 4.0


def rotation(size: int, number: int) -> np.ndarray:
    """A random orthogonal matrix, always the same for one size and number."""
    q, r = np.linalg.qr(np.random.default_rng([size, number]).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def bands_for(threshold: float, bits: int, missed: float) -> int:
    """Bands of ``bits`` signs that leave a pair at the threshold apart with probability ``missed`` at most."""
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return max(1, math.ceil(math.log(missed) / math.log(1 - together)))


def coded(vectors: np.ndarray, bits: int, bands: int) -> np.ndarray:
    """The band values of each vector: signs after as many rotations as are needed."""
    size = vectors.shape[1]
    signs = np.concatenate([vectors @ rotation(size, i) > 0 for i in range(-(-bits * bands // size))], axis=1)
    return signs[:, : bits * bands].reshape(len(vectors), bands, bits) @ (1 << np.arange(bits))


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``left``, row of ``right``) of unit vectors whose inner product is at least ``threshold``."""
    size = left.shape[1]
    turned = [x @ rotation(size, 0) for x in (left, right)]
    signs = [np.where(x > 0, 1.0, -1.0) / math.sqrt(size) for x in turned]
    possible = True
    for code, own, other, flip in ((signs[0], turned[0], turned[1], False), (signs[1], turned[1], turned[0], True)):
        factor = np.einsum("ij,ij->i", code, own)
        error = CONFIDENCE * np.sqrt(np.maximum(1 - factor**2, 0) / factor**2 / max(size - 1, 1))
        reach = (code @ other.T) / factor[:, None] + error[:, None] >= threshold
        possible = possible & (reach.T if flip else reach)
    i, j = np.nonzero(possible)
    exact = np.einsum("ij,ij->i", left[i], right[j]) >= threshold
    return i[exact], j[exact]


def _least_linked(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the first row that links connect it with."""
    label = np.arange(n)
    while len(i):
        before = label.copy()
        np.minimum.at(label, i, label[j])
        np.minimum.at(label, j, label[i])
        label = label[label]
        if (label == before).all():
            break
    return label


def _unit(data: list[bytes]) -> np.ndarray:
    vectors = np.frombuffer(b"".join(data), dtype="<f4").reshape(len(data), -1).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _linked(blocks: DataFrame, threshold: float) -> DataFrame:
    """Within each unit of work: for each vector, how much weight it links with, and the first vector it is connected with."""
    schema = "vec_id long, weight long, first_id long"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []

        def close() -> pa.RecordBatch:
            rows.sort(key=lambda r: r[0])
            ids, weights, own = (np.array([r[k] for r in rows], dtype=np.int64) for k in range(3))
            vectors, bands = _unit([r[3] for r in rows]), np.array([r[4] for r in rows])
            _, band, _, one, other = key
            left, right = np.flatnonzero(own == one), np.flatnonzero(own == other)
            i, j = close_pairs(vectors[left], vectors[right], threshold)
            i, j = left[i], right[j]
            new = ~(bands[i, :band] == bands[j, :band]).any(axis=1)  # else an earlier band has the pair
            if one == other:
                new &= i < j
            i, j = i[new], j[new]
            linked = np.bincount(i, weights[j], len(ids)) + np.bincount(j, weights[i], len(ids))
            some = np.flatnonzero(linked)
            first = _least_linked(len(ids), i, j)
            return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(linked[some].astype(np.int64)), pa.array(ids[first[some]])], ["vec_id", "weight", "first_id"])

        for batch in batches:
            for *now, vec_id, weight, own, vector, bands in zip(*(c.to_pylist() for c in batch.columns)):
                if now != key:
                    if len(rows) > 1:
                        yield close()
                    key, rows = now, []
                rows.append((vec_id, weight, own, vector, bands))
        if len(rows) > 1:
            yield close()

    return blocks.select("size", "band", "bucket", "one", "other", "vec_id", "weight", "own", "vector", "bands").mapInArrow(compare, schema)


def similar_vectors(vectors: DataFrame, threshold: float = 0.9, missed: float = 0.005) -> DataFrame:
    """Links between all rows ``(vec_id, embedding)`` whose cosine is at least ``threshold``.

    Returns per row ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest id
    that links lead to) and ``kept`` (whether it is its own). Vectors that are null, empty, zero, or hold null or
    non-finite numbers link with nothing, nor do vectors of different lengths. Rows that repeat a
    ``vec_id`` count as vectors of their own and share the id's links.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "similar_vectors")

    def pack(column: pa.Array) -> pa.Array:
        def data(v: list | None) -> bytes | None:
            x = np.array(v or [np.nan], dtype=np.float32)  # a null becomes nan
            return x.astype("<f4").tobytes() if np.isfinite(x).all() and x.any() else None

        return pa.array([data(v) for v in column.to_pylist()], pa.binary())

    packed = vectors.select("vec_id", F.arrow_udf(pack, "binary")(F.col("embedding").cast("array<float>")).alias("vector"))
    packed.write.parquet(f"{folder}/packed")
    packed = spark.read.parquet(f"{folder}/packed")
    classes = packed.where("vector IS NOT NULL AND vec_id IS NOT NULL").groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("weight"))
    bits = min(24, max(1, round(math.log2(max(packed.count() / BUCKET, 2)))))
    bands = bands_for(threshold, bits, missed)

    def code(column: pa.Array) -> pa.Array:
        data = column.to_pylist()
        out: list = [None] * len(data)
        for size in {len(v) for v in data}:
            of = [i for i, v in enumerate(data) if len(v) == size]
            for i, values in zip(of, coded(_unit([data[i] for i in of]), bits, bands).tolist()):
                out[i] = values
        return pa.array(out, pa.list_(pa.int32()))

    classes.withColumn("bands", F.arrow_udf(code, "array<int>")("vector")).write.parquet(f"{folder}/coded")
    posts = spark.read.parquet(f"{folder}/coded").select("*", F.octet_length("vector").alias("size"), F.posexplode("bands").alias("band", "bucket"))
    buckets = posts.groupBy("size", "band", "bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    work = posts.join(buckets, ["size", "band", "bucket"]).withColumn("own", own).withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    work = work.withColumns({"one": F.least("own", "_with"), "other": F.greatest("own", "_with")})
    keys = ["size", "band", "bucket", "one", "other"]
    _linked(work.repartition(*keys).sortWithinPartitions(*keys), threshold).write.parquet(f"{folder}/linked")
    linked = spark.read.parquet(f"{folder}/linked")
    components = connected_components(linked.select(F.col("vec_id").alias("a"), F.col("first_id").alias("b")))

    direct = linked.groupBy("vec_id").agg(F.sum("weight").alias("linked"))
    whole = (classes.join(direct, "vec_id", "left").join(components, F.col("vec_id") == F.col("node"), "left")
             .select("vector", (F.coalesce("linked", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return packed.join(whole, "vector", "left").select(
        "vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), component).alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def similar_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more, whatever their labels."""
    return similar_vectors(read_table(spark, tables, "embeddings").select("vec_id", "embedding"))

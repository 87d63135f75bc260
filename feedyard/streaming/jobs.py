"""Streaming jobs over listings and account rows, with checkpoints and idempotent sinks.

Every job reads a Parquet table (a folder, or a single file) as a stream, keeps its
progress in a checkpoint folder, and writes each micro-batch so that a
replayed batch (after a crash between the write and the checkpoint commit)
replaces what the first attempt wrote instead of adding to it:

* ``deliver_new_files`` keeps one state entry per file in Spark's own state store, so a
  batch costs what its own rows cost, however many files were delivered before. Files seen for
  the first time go to ``<sink>/batch_id=<n>``. A file is delivered once, whatever its
  modification time, so late files with old times are not missed.
* ``count_files_per_interval`` keeps the same state and writes each batch's files with their
  current times. The counts are taken from each file's latest entry, so a file whose time
  changes leaves its old interval.
* ``lookup_load_stream`` joins each batch with a static first-match lookup
  and writes matched and unmatched rows to two sinks, again per batch id.

``trigger(availableNow=True)`` processes what is there and stops; running the
same job again later resumes from the checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedyard.operators import lookup as lk
from feedyard.operators import manifest as mf


def _read_stream(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = source.rstrip("/")
    return reader.parquet(f"{source[:-1]}[{source[-1]}]")  # as a pattern, the path may be a single file as well as a folder


def _files_so_far(stream: DataFrame) -> DataFrame:
    """Listed files with what all polls so far say of them, and the first and the latest batch that listed them."""
    rows = mf.listed_files(stream).withColumn("_batch", F.current_timestamp())  # a replayed batch has the same time
    timed = F.when(F.col("file_time").isNotNull(), F.col("listed_at"))
    return rows.groupBy("feed", "path").agg(
        F.min_by("name", "listed_at").alias("name"), F.min("listed_at").alias("first_listed_at"), F.max_by("file_time", timed).alias("file_time"),
        F.min("_batch").alias("first_batch"), F.max("_batch").alias("last_batch"))


def _path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def _existing(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The sink's rows so far; an empty frame with ``schema`` before any batch wrote."""
    if not _path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


DELIVERED_SCHEMA = "feed string, path string, name string, first_listed_at timestamp, batch_id bigint"


def deliver_new_files(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str, sink: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliver every listed file once; returns all files delivered so far."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.where("first_batch = last_batch").select("feed", "path", "name", "first_listed_at")
        new.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    files = _files_so_far(_read_stream(spark, source, schema, max_files_per_trigger))
    _run(files.writeStream.outputMode("update").foreachBatch(per_batch), checkpoint)
    return _existing(spark, sink, DELIVERED_SCHEMA).select("feed", "path", "name", "first_listed_at")


TIMES_SCHEMA = "feed string, path string, file_time timestamp, batch_id bigint"


def interval_counts(spark: SparkSession, sink: str, start: dt.datetime, anchor_hour: int = 12) -> DataFrame:
    """Files per feed and daily interval, from the latest time that the sink holds for each file."""
    times = _existing(spark, sink, TIMES_SCHEMA).groupBy("feed", "path").agg(F.max_by("file_time", "batch_id").alias("file_time"))
    return mf.with_interval(times.where(F.col("file_time") > F.lit(start)), anchor_hour).groupBy("feed", "interval_start").agg(F.count(F.lit(1)).alias("n_files"))


def count_files_per_interval(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str,
                             sink: str, start: dt.datetime, max_files_per_trigger: int | None = None,
                             anchor_hour: int = 12) -> DataFrame:
    """Running count of timed files per feed and daily interval; returns the latest counts."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        timed = batch.where(F.col("file_time").isNotNull()).select("feed", "path", "file_time")
        timed.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    files = _files_so_far(_read_stream(spark, source, schema, max_files_per_trigger))
    _run(files.writeStream.outputMode("update").foreachBatch(per_batch), checkpoint)
    return interval_counts(spark, sink, start, anchor_hour)


def lookup_load_stream(spark: SparkSession, source: str, schema: T.StructType, lookup: DataFrame,
                       keys, order_by, columns, checkpoint: str, sink: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Enrich streamed rows with a static first-match lookup into matched and unmatched sinks.

    Returns all rows written so far, with the lookup columns (NULL when
    unmatched) and ``matched``.
    """
    stream = _read_stream(spark, source, schema, max_files_per_trigger)
    enriched = lk.enrich_first_match(stream, lookup, keys, order_by, columns, how="left")
    source_cols = [f.name for f in schema.fields]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where(F.col(lk.MATCHED)).drop(lk.MATCHED).write.mode("overwrite").parquet(
                f"{sink}/match/batch_id={batch_id}")
            batch.where(~F.col(lk.MATCHED)).select(*source_cols).write.mode("overwrite").parquet(
                f"{sink}/no_match/batch_id={batch_id}")
        finally:
            batch.unpersist()

    _run(enriched.writeStream.foreachBatch(per_batch), checkpoint)
    lookup_schema = enriched.schema
    matched = _read_sink(spark, f"{sink}/match", lookup_schema, drop=[lk.MATCHED]).withColumn(lk.MATCHED, F.lit(True))
    unmatched = _read_sink(spark, f"{sink}/no_match", schema, drop=[])
    for c in columns:
        if c not in unmatched.columns:
            unmatched = unmatched.withColumn(c, F.lit(None).cast(lookup_schema[c].dataType))
    unmatched = unmatched.withColumn(lk.MATCHED, F.lit(False))
    return matched.unionByName(unmatched).select(*[f.name for f in lookup_schema.fields])


def _read_sink(spark: SparkSession, path: str, schema: T.StructType, drop) -> DataFrame:
    fields = [f for f in schema.fields if f.name not in drop]
    if not _path_exists(spark, path):
        return spark.createDataFrame([], T.StructType(fields))
    return spark.read.parquet(path).drop("batch_id")

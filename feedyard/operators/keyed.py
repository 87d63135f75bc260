"""Stored tables that are changed by key: a merge rewrites only the buckets that its keys fall into.

Rows lie in folders by a hash of their key. A merge reads the buckets it touches, stores the merged rows apart, and
then puts them in the place of the old ones. Merging the same rows again gives the same table, so a run
that was stopped half-way is simply repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from feedyard.operators.sinks import replace_partitions, table_exists
from feedyard.session import new_work_dir

#: Buckets of a table; a large table needs more. It must stay the same for as long as the table lives.
BUCKETS = 32


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int").alias("_bucket")


def _stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(StructType([*schema.fields, StructField("_bucket", IntegerType())])).parquet(path)


def read_keyed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of the table at ``path``, which may hold none; ``schema`` is that of the rows it was made of."""
    return _stored(spark, path, schema).drop("_bucket")


def merge_rows(rows: DataFrame, path: str, keys: Sequence[str], combine: Callable[[DataFrame], DataFrame], touched: DataFrame | None = None, buckets: int = BUCKETS) -> int:
    """Merge ``rows`` into the table at ``path``; returns how many rows the buckets hold that were written.

    ``combine`` makes new rows of the old and the given ones together (old ones first, with ``_new`` false). ``touched`` holds the keys
    whose buckets are rewritten, those of ``rows`` if it is left out.
    """
    spark, staged = rows.sparkSession, new_work_dir(rows.sparkSession, "merge")
    bucket = _bucket(keys, buckets)
    numbers = [r[0] for r in (touched if touched is not None else rows).select(bucket).distinct().collect()]  # at most `buckets`
    both = rows.withColumn("_new", F.lit(True))
    if table_exists(spark, path):
        old = _stored(spark, path, rows.schema).where(F.col("_bucket").isin(numbers)).drop("_bucket")
        both = old.withColumn("_new", F.lit(False)).unionByName(both)
    combine(both).drop("_new").withColumn("_bucket", bucket).write.parquet(staged)
    merged = spark.read.parquet(staged)
    return replace_partitions(merged.repartition("_bucket", F.spark_partition_id() % 8), path, ["_bucket"], spark.createDataFrame([(n,) for n in numbers], "_bucket int"))


def replace_rows(rows: DataFrame, path: str, keys: Sequence[str], covered: DataFrame, buckets: int = BUCKETS) -> int:
    """Put ``rows`` in the place of all rows with a key in ``covered``; returns how many of ``rows`` were written.

    A covered key without rows keeps none. Repeated rows stay repeated.
    """
    gone = covered.select(*keys).distinct().withColumn("_gone", F.lit(True))

    def combine(both: DataFrame) -> DataFrame:
        return both.join(gone, list(keys), "left").where("_new OR _gone IS NULL").drop("_gone")

    written = rows.count()
    merge_rows(rows, path, keys, combine, covered, buckets)
    return written

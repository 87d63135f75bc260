"""The first rows of each group, also where one group holds most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts into which every group is cut before its rows are ranked.
PARTS = 64


def first_rows(rows: DataFrame, keys: list[str], order: list[Column], limit: int) -> DataFrame:
    """The first ``limit`` rows of each group in ``order``, with their ``rank`` from 1.

    Each part of a group is ranked on its own first, so one task sees ``PARTS * limit`` rows of a group at most.
    """
    parts = rows.withColumn("_part", F.spark_partition_id() % PARTS)
    parts = parts.withColumn("rank", F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(*order))).where(F.col("rank") <= limit).drop("_part")
    return parts.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= limit)

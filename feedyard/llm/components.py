"""Connected components of a table of links, without collecting any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.session import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; a component is named by its smallest node.

    Each pass turns links towards the smallest neighbour, first from larger neighbours, then from
    smaller ones. Both steps keep what is connected; when nothing changes, every node points to the
    smallest node of its component. The number of passes grows with the logarithm of the longest
    chain. Links are stored in the shared work folder between passes, so lost executors cost a pass
    at most, and merge joins keep them off the driver. Null nodes and links of a node to itself are left out.
    """
    spark, folder = links.sparkSession, new_work_dir(links.sparkSession, "components")
    a, b = F.col("a"), F.col("b")
    turned = links.where(a.isNotNull() & b.isNotNull() & (a != b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    before, step = None, 0
    while True:
        turned.write.parquet(f"{folder}/{step}")
        stored = spark.read.parquet(f"{folder}/{step}")
        state = stored.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stored.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stored.select("b", "b").distinct())
        before, step = state, step + 1
        both = stored.union(stored.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        turned = large.join(smallest.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").union(
            smallest.select("a", F.col("m").alias("b"))).distinct()

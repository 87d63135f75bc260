"""First-match lookups: enrich rows with at most one lookup row per source row.

A lookup joins a source to a lookup table on key columns and keeps, per
source row, only the *first* lookup row in a given preference order, so that
repeated lookup rows never multiply source rows. Unmatched rows are either
dropped (inner), kept with NULL lookup columns and ``matched = false``
(enrich), or returned alone (no-match).

Plan shape, chosen for skewed keys (one account may hold a large share of the
source rows, and one key many lookup rows):

* The lookup is reduced to one row per key with ``min(struct(order..., cols...))``,
  an aggregate with map-side partial aggregation, so a hot lookup key is
  combined before the shuffle instead of being sorted in one task.
* The reduced lookup joins the source many-to-one. Adaptive execution turns
  it into a broadcast join when the reduced side is small at run time, and
  splits skewed source partitions otherwise.
* NULL keys never match (SQL equality).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedyard.session import new_work_dir

MATCHED = "matched"


def _key_pairs(keys: Sequence[str] | Sequence[tuple[str, str]]) -> list[tuple[str, str]]:
    return [(k, k) if isinstance(k, str) else (k[0], k[1]) for k in keys]


def first_per_key(lookup: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """One lookup row per key: the smallest by ``order_by`` (ties by the remaining columns).

    Returns ``keys`` + ``columns``; rows with a NULL key are left out.
    """
    rest = [c for c in columns if c not in order_by and c not in keys]
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    best = lookup.where(not_null).groupBy(*keys).agg(F.min(F.struct(*order_by, *rest)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns if c not in keys])


def enrich_first_match(source: DataFrame, lookup: DataFrame, keys, order_by: Sequence[str],
                       columns: Sequence[str], how: str = "left") -> DataFrame:
    """Source columns, then ``columns`` of the first matching lookup row, then ``matched``.

    ``keys`` are column names present on both sides, or ``(source, lookup)``
    name pairs. ``how='inner'`` drops source rows without a match.
    A match counts even when every lookup column is NULL.
    """
    pairs = _key_pairs(keys)
    lookup_keys = [lk for _, lk in pairs]
    clash = set(source.columns) & (set(columns) - set(lookup_keys))
    if clash:
        raise ValueError(f"lookup columns clash with source columns: {sorted(clash)}")
    best = first_per_key(lookup, lookup_keys, order_by, list(columns))
    renamed = best.select(
        *[F.col(lk).alias(f"_lk{i}") for i, (_, lk) in enumerate(pairs)],
        *[F.col(c) for c in columns if c not in lookup_keys],
        F.lit(True).alias("_hit"),
    )
    cond = None
    for i, (sk, _) in enumerate(pairs):
        term = source[sk] == renamed[f"_lk{i}"]
        cond = term if cond is None else cond & term
    joined = source.join(renamed, cond, "inner" if how == "inner" else "left")
    return joined.select(
        *[source[c] for c in source.columns],
        *[F.col(c) for c in columns if c not in lookup_keys],
        F.coalesce(F.col("_hit"), F.lit(False)).alias(MATCHED),
    )


def no_match(source: DataFrame, lookup: DataFrame, keys) -> DataFrame:
    """Source rows with no lookup row, source columns only (an anti join)."""
    pairs = _key_pairs(keys)
    keyset = lookup.select(*[F.col(lk).alias(f"_lk{i}") for i, (_, lk) in enumerate(pairs)]).distinct()
    cond = None
    for i, (sk, _) in enumerate(pairs):
        term = source[sk] == keyset[f"_lk{i}"]
        cond = term if cond is None else cond & term
    return source.join(keyset, cond, "left_anti")


def lookup_counts(enriched: DataFrame) -> DataFrame:
    """``rows_total``, ``rows_match`` and ``rows_no_match`` of an enriched DataFrame."""
    return enriched.agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(F.col(MATCHED)).alias("rows_match"),
        F.count_if(~F.col(MATCHED)).alias("rows_no_match"),
    )


def as_of_lookup(source: DataFrame, lookup: DataFrame, key: str, source_time: str, lookup_time: str,
                 tie_order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Give each source row the lookup row valid at its time (latest ``lookup_time`` <= ``source_time``).

    Among lookup rows with the same key and time the smallest by
    ``tie_order`` wins; source rows with no such lookup row, or without a key
    or time, are dropped.

    Both sides are merged by time instead of joined, so that no pairs are formed
    however busy a key is: all rows are sorted by key and time and cut into
    ranges of about equal size. Within a range each source row takes the last
    lookup row before it. The first rows of a range take the last lookup row
    of the key's earlier ranges, found among one row per key and range. The ranges
    are stored in the work folder, because rows must not change range between the two steps.
    """
    spark = source.sparkSession
    keep = [c for c in columns if c not in (key, lookup_time)]
    entries = (
        lookup.where(F.col(key).isNotNull() & F.col(lookup_time).isNotNull())
        .groupBy(F.col(key).alias("key"), F.col(lookup_time).alias("time"))
        .agg(F.min(F.struct(*tie_order, *[c for c in keep if c not in tie_order])).alias("best"))
        .select("key", "time", F.lit(0).alias("side"), F.lit(0).cast("bigint").alias("spread"),
                F.struct("time", F.struct(*[F.col(f"best.{c}").alias(c) for c in keep] or [F.lit(0).alias("none")]).alias("best")).alias("entry"))
    )
    rows = source.where(F.col(key).isNotNull() & F.col(source_time).isNotNull()).select(
        F.col(key).alias("key"), F.col(source_time).alias("time"), F.lit(1).alias("side"),
        F.xxhash64(*source.columns).alias("spread"),  # rows of one key and time can lie in several ranges
        F.struct(*source.columns).alias("row"),
    )
    ranges = entries.unionByName(rows, allowMissingColumns=True).repartitionByRange("key", "time", "side", "spread")
    folder = new_work_dir(spark, "as_of_lookup")
    ranges.withColumn("part", F.spark_partition_id()).write.parquet(folder)
    merged = spark.read.parquet(folder)

    so_far = Window.partitionBy("key", "part").orderBy("time", "side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = merged.groupBy("key", "part").agg(F.max_by("entry", F.when(F.col("side") == 0, F.col("time"))).alias("latest")).select(
        "key", "part", F.last("latest", ignorenulls=True).over(earlier).alias("carried")).where("carried IS NOT NULL")
    found = (
        merged.withColumn("entry", F.last("entry", ignorenulls=True).over(so_far)).where("side = 1")
        .join(carried, ["key", "part"], "left")
        .select("row", F.coalesce("entry", "carried").alias("entry")).where("entry IS NOT NULL")
    )
    extra = [F.col("entry.time").alias(lookup_time)] if lookup_time in columns else []
    return found.select(*[F.col(f"row.`{c}`").alias(c) for c in source.columns], *[F.col(f"entry.best.{c}").alias(c) for c in keep], *extra)

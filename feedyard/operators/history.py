"""Periods in which a keyed state stayed the same, also where one key holds a large part of all rows.

A key's rows are cut into months. Each month is put in order by itself, so a busy key is spread over many tasks. Only a
small row for each key and month is then needed to join the periods that go over a month's end. Rows are dealt to as many
tasks as their number asks for, so a task's memory stays the same when the table grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedyard.session import new_work_dir

#: Rows that a task puts in order, about.
TASK_ROWS = 500_000


def state_periods(rows: DataFrame, key: str, time: str, state: Sequence[str], latest: str) -> DataFrame:
    """One row per period: ``key``, ``valid_from``, ``valid_to`` (null for the last one), the ``state`` columns and ``n_rows``.

    A period begins with a key's first row, and wherever a row's state differs from the one before it; null equals null.
    Of rows with equal ``time``, the one with the greatest ``latest`` counts. Rows without a key or time are left out.
    The periods within each month are stored in the work folder first.
    """
    spark, folder = rows.sparkSession, new_work_dir(rows.sparkSession, "state_periods")
    rows = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    tasks = rows.count() // TASK_ROWS + 1
    dealt = rows.withColumn("_month", F.year(time) * 12 + F.month(time)).repartition(tasks, key, "_month")
    one = dealt.groupBy(key, "_month", time).agg(F.max_by(F.struct(*state), latest).alias("_state"))

    inside = Window.partitionBy(key, "_month").orderBy(time)
    before = F.lag("_state").over(inside)
    numbered = one.withColumn("_opens", (before.isNull() | ~before.eqNullSafe(F.col("_state"))).cast("int")).withColumn(
        "_period", F.sum("_opens").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    periods = numbered.groupBy(key, "_month", "_period").agg(F.min(time).alias("valid_from"), F.count("*").alias("n_rows"), F.min_by("_state", time).alias("_state"))
    following = F.lead("valid_from").over(Window.partitionBy(key, "_month").orderBy("_period"))
    periods.withColumn("_to", following).write.parquet(folder)
    periods = spark.read.parquet(folder)

    # A month's first period may go on with the last one of an earlier month.
    first = F.col("_period") == 1
    months = periods.groupBy(key, "_month").agg(
        F.max(F.when(first, F.struct("valid_from", "_to", "n_rows", "_state"))).alias("_one"), F.max("_period").alias("_last"), F.max_by("_state", "_period").alias("_end"))
    over_months = Window.partitionBy(key).orderBy("_month")
    earlier = over_months.rowsBetween(Window.unboundedPreceding, -1)
    later = over_months.rowsBetween(1, Window.unboundedFollowing)
    border = F.lag("_end").over(over_months)
    months = months.repartition(tasks, key).withColumn("_goes_on", border.isNotNull() & border.eqNullSafe(F.col("_one._state")))
    months = months.withColumn("_first", F.when(F.col("_goes_on"), F.col("_one._to")).otherwise(F.col("_one.valid_from")))
    months = months.select("*", F.count("_first").over(earlier).alias("_group"), F.first("_first", ignorenulls=True).over(later).alias("_next"))
    # The months between two that open periods have the same group; what goes on in them belongs to the month before them.
    more = F.sum(F.when(F.col("_goes_on"), F.col("_one.n_rows"))).over(Window.partitionBy(key, "_group"))
    months = months.withColumn("_more", more).select(key, "_month", "_goes_on", "_last", "_next", F.lead("_more").over(over_months).alias("_more"))

    ends = F.col("_period") == F.col("_last")
    if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):  # else the join deals its rows well enough
        periods, months = periods.repartition(tasks, key, "_month"), months.repartition(tasks, key, "_month")
    joined = periods.join(months.hint("merge"), [key, "_month"])
    return joined.where(~(first & F.col("_goes_on"))).select(
        key, "valid_from", F.when(ends, F.col("_next")).otherwise(F.col("_to")).alias("valid_to"), "_state.*",
        (F.col("n_rows") + F.when(ends, F.coalesce("_more", F.lit(0))).otherwise(0)).alias("n_rows"))

"""Checks and run bookkeeping: readiness, reconciliation, empty-input outcomes, run intervals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.functions.times import MICROS_PER_DAY

OUTCOMES = ("fail", "skip", "run")


def readiness(query: DataFrame) -> DataFrame:
    """One row, ``ready``: true only when the first cell of the query's first row equals 1.

    A query with no rows, or a first cell of any other value, gives false.
    """
    first = query.limit(1).select((F.col(query.columns[0]) == F.lit(1)).alias("_one"))
    return first.agg(F.coalesce(F.max("_one"), F.lit(False)).alias("ready"))


def empty_input_outcome(counts: DataFrame, count_col: str = "n_files", policy: str = "skip") -> DataFrame:
    """Add ``outcome``: 'run' when there is input, else the policy ('skip' or 'fail')."""
    if policy not in ("skip", "fail"):
        raise ValueError("policy must be 'skip' or 'fail'")
    return counts.withColumn(
        "outcome", F.when(F.col(count_col) > 0, F.lit("run")).otherwise(F.lit(policy))
    )


def since_last_run(run_log: DataFrame, earliest: dt.datetime) -> DataFrame:
    """Per job, the end of its last successful interval, else ``earliest``.

    Failed and running rows never move the bound; retries of an interval
    collapse because only the maximum matters.
    """
    ok_end = F.when(F.col("status") == F.lit("success"), F.col("interval_end"))
    return run_log.groupBy("job_name").agg(F.coalesce(F.max(ok_end), F.lit(earliest)).alias("lower_bound"))


def missed_intervals(run_log: DataFrame, first_start: dt.datetime) -> DataFrame:
    """Daily intervals from ``first_start`` to each job's latest interval end without a successful run.

    The expected intervals are generated per job with ``sequence`` (one row per
    day of the job's span), then anti-joined with successful runs and
    left-joined with the latest-started run of each interval for its status.
    """
    span = run_log.groupBy("job_name").agg(F.max("interval_end").alias("_last_end"))
    step = F.expr(f"make_dt_interval(0, 0, 0, {MICROS_PER_DAY // 1_000_000})")
    expected = span.where(F.col("_last_end") >= F.lit(first_start) + step).select(
        "job_name",
        F.explode(
            F.sequence(F.lit(first_start), F.col("_last_end") - step, step)
        ).alias("interval_start"),
    )
    done = run_log.where(F.col("status") == "success").select("job_name", "interval_start").distinct()
    latest = run_log.groupBy("job_name", "interval_start").agg(
        F.max_by("status", F.struct("started_at", "run_id")).alias("last_status")
    )
    missing = expected.join(done, ["job_name", "interval_start"], "left_anti")
    return missing.join(latest, ["job_name", "interval_start"], "left").select(
        "job_name", "interval_start", "last_status"
    )


def reconcile(rows_sent: int, rows_saved: int) -> dict:
    """Compare rows sent with rows the destination gained; raise on a mismatch."""
    ok = rows_sent == rows_saved
    if not ok:
        raise RuntimeError(f"load saved {rows_saved} rows but sent {rows_sent}")
    return {"rows_sent": rows_sent, "rows_saved": rows_saved, "ok": ok}

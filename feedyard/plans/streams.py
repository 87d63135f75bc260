"""Streaming jobs over the tables, each run to completion with a fresh checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedyard.plans import accounts
from feedyard.plans.feeds import FEED_DAILY_SUMMARY_SQL, FEED_START
from feedyard.session import new_work_dir, use_utc
from feedyard.streaming import jobs
from feedyard.tables import read_table, table_path


def stream_new_files(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Deliver each listed file once, by name difference rather than by modification time."""
    use_utc(spark)
    work = work or new_work_dir(spark, "stream_new_files")
    schema = read_table(spark, tables, "inbound_listing").schema
    return jobs.deliver_new_files(spark, table_path(tables, "inbound_listing"), schema, work + "/checkpoint", work + "/delivered")


def stream_interval_counts(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Running file counts per feed and daily interval while listings stream in."""
    use_utc(spark)
    work = work or new_work_dir(spark, "stream_interval_counts")
    schema = read_table(spark, tables, "inbound_listing").schema
    return jobs.count_files_per_interval(spark, table_path(tables, "inbound_listing"), schema, work + "/checkpoint", work + "/times", FEED_START)


def stream_lookup_load(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """The account lookup load, run continuously over account rows as they arrive."""
    use_utc(spark)
    work = work or new_work_dir(spark, "stream_lookup_load")
    schema = read_table(spark, tables, "account_records").schema
    return jobs.lookup_load_stream(
        spark, table_path(tables, "account_records"), schema, accounts.directory(spark, tables),
        [accounts.ACCOUNT_KEY], accounts.DIRECTORY_ORDER, accounts.DIRECTORY_COLUMNS,
        work + "/checkpoint", work + "/sinks",
    )


# Expected-result SQL (DuckDB dialect): what the streams hold once the whole table has streamed.

NEW_FILES_SQL = """
SELECT feed, path, arg_min(name, listed_at) AS name, min(listed_at) AS first_listed_at
FROM inbound_listing WHERE kind = 'file' GROUP BY feed, path"""

INTERVAL_COUNTS_SQL = f"SELECT feed, interval_start, n_files FROM ({FEED_DAILY_SUMMARY_SQL}) s"

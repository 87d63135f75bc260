"""Jobs on inputs that hold nothing for them to do."""

import datetime as dt

from feedyard.operators.checks import missed_intervals
from feedyard.plans import loads
from feedyard.tables import read_table


def test_lookup_load_with_an_empty_directory(spark, small, tmp_path):
    records = read_table(spark, small, "account_records")
    records.write.parquet(f"{tmp_path}/account_records.parquet")
    read_table(spark, small, "account_directory").limit(0).write.parquet(f"{tmp_path}/account_directory.parquet")
    got = loads.lookup_load(spark, str(tmp_path))
    assert got.count() == records.count() and got.where("matched").count() == 0


def test_a_job_that_ends_within_the_first_day_misses_nothing(spark):
    start = dt.datetime(2024, 3, 1, 12)
    end = start + dt.timedelta(hours=6)
    log = spark.createDataFrame([(1, "job", start - dt.timedelta(hours=18), end, end, "failed")],
                                "run_id long, job_name string, interval_start timestamp, interval_end timestamp, started_at timestamp, status string")
    assert missed_intervals(log, start).count() == 0

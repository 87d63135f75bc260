"""Second runs of loads and copies: nothing is copied twice, and what has become empty keeps no old rows."""

from feedyard.operators import sinks
from feedyard.plans import loads


def test_reload_without_rows_empties_only_the_partitions_it_covers(spark, tmp_path):
    path, schema = str(tmp_path / "table"), "n int, file string"
    odd_name = "b:1/2 %.csv"
    first = spark.createDataFrame([(1, "a.csv"), (2, odd_name), (3, "c.csv")], schema)
    sinks.replace_partitions(first, path, ["file"], first)
    again = spark.createDataFrame([(4, "a.csv")], schema)
    assert sinks.replace_partitions(again, path, ["file"], first.where("n < 3")) == 1
    stored = spark.read.schema(schema).parquet(path)
    assert sorted(map(tuple, stored.collect())) == [(3, "c.csv"), (4, "a.csv")]


def test_second_incremental_copy_adds_nothing(spark, small, tmp_path):
    places = {"dest": str(tmp_path / "dest"), "run_log_path": str(tmp_path / "log")}
    first = loads.incremental_copy(spark, small, **places).count()
    assert first > 0
    assert loads.incremental_copy(spark, small, **places).count() == first
    runs = spark.read.parquet(places["run_log_path"]).where("rows_written IS NOT NULL").orderBy("finished_at").collect()
    assert [r["rows_written"] for r in runs[-2:]] == [first, 0]

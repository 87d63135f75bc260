"""Stored tables that are merged by key: in any order, repeated, and emptied."""

import random

from feedyard.operators.keyed import read_keyed, replace_rows
from feedyard.plans import accounts
from tests.compare import assert_same, duck, spark_rows


def test_batches_merge_in_any_order(spark, small, tmp_path):
    rows = spark.read.parquet(f"{small}/account_records.parquet")
    parts = []
    for number, part in enumerate(rows.randomSplit([1.0, 1.0, 1.0], seed=4)):
        part.write.parquet(str(tmp_path / f"{number}" / "account_records.parquet"))
        parts.append(str(tmp_path / f"{number}"))
    for order in ([0, 1, 2], [2, 0, 2, 1]):
        state = str(tmp_path / f"state{len(order)}")
        for number in order:
            merged = accounts.latest_account_state(spark, parts[number], state)
        assert_same(merged, duck(small), accounts.LATEST_STATE_SQL)


def test_replaced_keys_keep_no_old_rows(spark, tmp_path):
    path, pick = str(tmp_path / "t"), random.Random(2)
    held = {}
    for step in range(5):
        keys = pick.sample("abcdefgh", 4)
        new = [(k, step) for k in keys[: pick.randint(0, 3)] for _ in range(2)]
        rows = spark.createDataFrame(new, "k string, n int")
        assert replace_rows(rows, path, ["k"], spark.createDataFrame([(k,) for k in keys], "k string"), buckets=3) == len(new)
        held.update({k: [r for r in new if r[0] == k] for k in keys})
        assert spark_rows(read_keyed(spark, path, rows.schema))[1] == sorted((r for own in held.values() for r in own), key=repr)

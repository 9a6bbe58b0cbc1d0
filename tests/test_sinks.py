"""The keyed upsert sink of streaming jobs: newest batch wins, retries are idempotent."""

from __future__ import annotations

from campaign_lake.sources.workspace import new_run_folder
from campaign_lake.streaming.sinks import KeyedTable


def test_newest_batch_wins_per_key_and_retry_is_idempotent(spark):
    t = KeyedTable(new_run_folder(spark, "test-sink"), ["k"])
    assert t.read(spark) is None
    schema = "k string, v bigint"
    t.write_batch(spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], schema), 0)
    t.write_batch(spark.createDataFrame([("a", 2), (None, 5)], schema), 1)
    t.write_batch(spark.createDataFrame([("a", 2), (None, 5)], schema), 1)
    got = {r["k"]: r["v"] for r in t.read(spark).collect()}
    assert got == {"a": 2, "b": 1, None: 5}
    t.write_batch(spark.createDataFrame([("b", 9)], schema), 12)
    got = {r["k"]: r["v"] for r in t.read(spark).collect()}
    assert got == {"a": 2, "b": 9, None: 5}


def test_readers_start_from_the_last_merged_table(spark):
    t = KeyedTable(new_run_folder(spark, "test-merged"), ["k"], merge_every=3)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 3), (None, 3)], [("b", 4)], [], [("a", 6)], [("c", 7)]]
    for i, rows in enumerate(batches):
        t.write_batch(spark.createDataFrame(rows, "k string, v bigint"), i)
    current = {("a", 6), ("b", 4), ("c", 7), (None, 3)}
    assert set(map(tuple, t.read(spark).collect())) == current
    read = {f.rsplit("/", 1)[0].removeprefix("file://") for f in t.read(spark).inputFiles()}
    assert read == {f"{t.path}/merged/batch=000000000005", f"{t.path}/batch=000000000006"}
    # A repeated batch whose merge was finished changes nothing.
    t.write_batch(spark.createDataFrame([("a", 6)], "k string, v bigint"), 5)
    assert set(map(tuple, t.read(spark).collect())) == current

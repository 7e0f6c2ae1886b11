"""Laws of the incremental loads: order does not matter, re-applying changes nothing,
a stopped load resumes where it stopped, and the result equals a full recomputation."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from oracle import assert_same_rows, duck
from pitwall.operators import BucketedTable, keep_latest, keep_newest_delivery
from pitwall.plans import incremental
from pitwall.sources import read_raw


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_any_order_and_reapplied_delivery(spark, sf_small):
    rows = incremental.snake(read_raw(spark, sf_small, "results"), incremental.RESULT_COLUMNS)
    batches = incremental.delivery_batches(rows, 3)
    results = []
    for order in (batches, list(reversed(batches)), [batches[1], *batches, batches[0]]):
        root = tempfile.mkdtemp(prefix="pitwall-upsert-")
        table = BucketedTable(f"{root}/t", ("result_id",), buckets=4)
        incremental.merge_deliveries(spark, table, order, keep_latest(["result_id"], "file_date"), root)
        results.append(_sorted(table.read(spark, rows.schema)))
    assert results[0] == results[1] == results[2]
    assert_same_rows(
        spark.createDataFrame(results[0], rows.schema), duck(sf_small), incremental.RESULTS_UPSERT_SQL
    )


def test_race_replacement_keeps_races_absent_from_a_delivery(spark, sf_small):
    rows = incremental.snake(read_raw(spark, sf_small, "pit_stops"), incremental.PIT_STOP_COLUMNS)
    root = tempfile.mkdtemp(prefix="pitwall-replace-")
    table = BucketedTable(f"{root}/t", ("race_id",), buckets=4)
    rule = keep_newest_delivery(["race_id"], ["race_id", "driver_id", "stop"], "file_date")
    incremental.merge_deliveries(spark, table, incremental.delivery_batches(rows, 2), rule, root)
    assert_same_rows(table.read(spark, rows.schema), duck(sf_small), incremental.PIT_STOPS_INCREMENTAL_SQL)


def test_stopped_load_resumes_without_loading_twice(spark, sf_small):
    rows = incremental.snake(read_raw(spark, sf_small, "results"), incremental.RESULT_COLUMNS)
    log = incremental.DeliveryLog(tempfile.mkdtemp(prefix="pitwall-log-"), ["result_id"])
    total = len(log.pending(spark, rows))
    assert log.load(spark, rows, per_commit=7, max_commits=2) == 2
    # A half-written commit: the next dates written but never committed, so not visible.
    nxt = log.pending(spark, rows)[:7]
    assert len(log.pending(spark, rows)) == total - 14
    half = rows.where(rows.file_date.isin(nxt)).limit(3).withColumn("_commit", F.lit(nxt[0].isoformat()))
    half.write.mode("append").partitionBy("_commit").parquet(log.data)
    visible = log.current(spark, rows.schema)
    assert visible.where(visible.file_date.isin(nxt)).count() == 0
    log.load(spark, rows, per_commit=7)
    assert log.pending(spark, rows) == []
    committed = [r[0] for r in log.committed(spark).collect()]
    assert len(committed) == len(set(committed)) == total
    assert_same_rows(log.current(spark, rows.schema), duck(sf_small), incremental.RESULTS_UPSERT_SQL)

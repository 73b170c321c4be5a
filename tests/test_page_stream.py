"""Pages that land in many files at once."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from helpers import item
from pricebook.streaming import pages as streaming


def test_files_landed_together_are_one_batch(spark, scratch):
    start = datetime(2026, 1, 5)
    rows = [(i, 1, i, 200, start + timedelta(hours=9 * i), start + timedelta(days=2), None, []) for i in range(4)]
    landed = spark.createDataFrame(rows, streaming.LANDED_PAGE_SCHEMA).repartition(4, "page_id")
    landed.write.option("maxRecordsPerFile", 1).parquet(f"{scratch}/landing")
    stream = streaming.read_landed_pages(spark, f"{scratch}/landing", max_files_per_trigger=None)
    streaming.start_page_arrival_windows(stream, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    counted = streaming.read_latest(spark, f"{scratch}/out", streaming.PAGE_WINDOW_SCHEMA, ["window_start"])
    assert sorted(r["window_start"] for r in counted.collect()) == [r[4] for r in rows]
    assert "batch_id=0" in os.listdir(f"{scratch}/out")


def test_a_batch_takes_a_bounded_share_of_the_files(spark, scratch):
    start = datetime(2026, 1, 5)
    rows = [(i, 1, i, 200, start + timedelta(hours=i), start + timedelta(days=2), None, []) for i in range(3)]
    landed = spark.createDataFrame(rows, streaming.LANDED_PAGE_SCHEMA).coalesce(1)
    landed.write.option("maxRecordsPerFile", 1).parquet(f"{scratch}/landing")
    stream = streaming.read_landed_pages(spark, f"{scratch}/landing", max_files_per_trigger=None, max_bytes_per_trigger=1)
    streaming.start_page_arrival_windows(stream, f"{scratch}/out", f"{scratch}/checkpoint", "9 days").awaitTermination()
    counted = streaming.read_latest(spark, f"{scratch}/out", streaming.PAGE_WINDOW_SCHEMA, ["window_start"])
    assert sorted((r["window_start"], r["pages"]) for r in counted.collect()) == [(r[4], 1) for r in rows]
    assert {"batch_id=0", "batch_id=1", "batch_id=2"} <= set(os.listdir(f"{scratch}/out"))


def test_a_longer_log_is_read_by_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(streaming, "LOG_ROWS_A_TASK", 2)
    for batch in range(2):
        spark.range(40).selectExpr("id", f"{batch} AS seen").write.parquet(f"{scratch}/log/batch_id={batch}")
    latest = streaming.read_latest(spark, f"{scratch}/log", "id bigint, seen int", ["id"])
    assert sorted(map(tuple, latest.collect())) == [(i, 1) for i in range(40)]
    assert latest.rdd.getNumPartitions() == 41


def test_machine_groups_stay_distributed_while_pages_are_priced(spark, scratch, capsys):
    day = datetime(2026, 1, 5)
    groups = [(1, "A", "eastus", 4, 2, 0), (1, "A", "eastus", 8, 2, 0), (1, "B", "eastus", 4, 2, 0)]
    key = ["run_id", "name", "location", "instance_memory", "vcpus", "gpus"]
    schema = "run_id bigint, name string, location string, instance_memory int, vcpus int, gpus int"
    stored = spark.createDataFrame(groups, schema).withColumn("instance_memory", F.col("instance_memory").cast("decimal(24,10)"))
    stored.write.parquet(f"{scratch}/groups")
    for page, (sku, price) in enumerate([("A", "3"), ("A", "5"), ("A", "4"), (None, "9"), ("C", "9")]):
        offer = item(page, 0, arm_sku_name=sku, sku_name="A", product_name="A Series", unit_price=price)
        rows = [(page, 1, page, 200, day, day, None, [offer[1:]])]
        spark.createDataFrame(rows, streaming.LANDED_PAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        if page % 2 == 0:  # the stream stops and resumes
            landed = streaming.read_landed_pages(spark, f"{scratch}/landing")
            query = streaming.start_vm_pricing(landed, spark.read.parquet(f"{scratch}/groups"), f"{scratch}/out", f"{scratch}/checkpoint")
            query.awaitTermination()
            query.explain()
            assert "Broadcast" not in capsys.readouterr().out
    priced = streaming.read_latest(spark, f"{scratch}/out", streaming.VM_PRICING_STREAM_SCHEMA, key).collect()
    assert sorted((r["name"], int(r["instance_memory"]), int(r["linux_on_demand_cost"])) for r in priced) == [("A", 4, 5), ("A", 8, 5)]

"""Small hand-written cases whose expected rows follow from the reports' definitions."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import  sku, skus_df
from pricebook import schemas
from pricebook.functions.text import parse_decimal, parse_int
from pricebook.operators import rates as rate_ops, sku_tables
from pricebook.plans import jobs


def test_numbers_with_a_line_break_are_not_numbers(spark):
    df = spark.createDataFrame([("0.096\n",), ("0.096",), ("7\n",)], "t string")
    got = df.select(parse_decimal(F.col("t")).alias("d"), parse_int(F.col("t")).alias("i")).collect()
    assert [r["d"] for r in got] == [None, Decimal("0.0960000000"), None]
    assert [r["i"] for r in got] == [None, None, None]


def test_null_location_is_null(spark):
    records = skus_df(spark, [sku(1, "A", locations="[null]", capabilities=[]), sku(1, "B", locations='["eastus"]', capabilities=[])])
    got = {r["name"]: r["locations"] for r in sku_tables.virtual_machines(records).collect()}
    assert got == {"A": None, "B": "eastus"}


def _rows(df):
    return sorted(map(str, df.drop("run_timestamp").collect()))


def test_history_follows_late_pages_and_leaves_other_runs_alone(spark, sf001, scratch):
    data, warehouse = f"{scratch}/data", f"{scratch}/warehouse"
    for table in ("refresh_runs", "sku_records", "price_items"):
        spark.read.parquet(f"{sf001}/{table}.parquet").write.parquet(f"{data}/{table}.parquet")
    pages = spark.read.parquet(f"{sf001}/price_pages.parquet")
    run = spark.read.parquet(f"{sf001}/refresh_runs.parquet").where("finished_at is not null").agg(F.max("run_id")).first()[0]
    late = (F.col("run_id") == run) & (F.col("page_id") % 2 == 0)
    pages.where(~late).write.parquet(f"{data}/price_pages.parquet")
    jobs.vm_pricing_history(spark, data, warehouse=warehouse).count()

    def files():
        top = f"{warehouse}/vm_pricing_history"
        return {d: sorted(os.listdir(f"{top}/{d}")) for d in os.listdir(top) if d.startswith("run_id=")}

    before = files()
    pages.where(late).write.mode("append").parquet(f"{data}/price_pages.parquet")
    got = jobs.vm_pricing_history(spark, data, warehouse=warehouse)
    columns = [c for c in schemas.column_names(schemas.VM_PRICING_HISTORY_SCHEMA) if c != "run_timestamp"]
    assert _rows(got) == _rows(jobs.vm_pricing(spark, data).select(*columns))
    after = files()
    assert {d for d in after if after[d] != before.get(d)} == {f"run_id={run}"}


def test_price_comparison_shuffles_no_unused_item_columns(spark, sf001):
    plan = jobs.vm_pricing(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "meter_name" in plan  # the page check reads it
    aggregates = [line for line in plan.splitlines() if "Aggregate" in line]
    assert aggregates and not any("meter_name" in line.split("], [")[0] for line in aggregates)

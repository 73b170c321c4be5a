"""Physical plan properties: no Python in any job, and row-local SKU builders."""

from __future__ import annotations

import pytest

from pricebook.plans import jobs, refresh

ROW_LOCAL = ["virtual_machines", "disks", "hosts", "availability_sets", "snapshots", "sku_capabilities"]
SAMPLE = ROW_LOCAL + ["rates", "vm_pricing", "sku_region_prices", "rejected_price_pages", "vm_rate_matches"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", SAMPLE)
def test_no_python_udf(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", ROW_LOCAL)
def test_sku_builders_do_not_shuffle(spark, sf0001, name):
    assert "Exchange" not in _plan(getattr(jobs, name)(spark, sf0001))


def test_sku_scan_is_pruned_and_filtered(spark, sf0001):
    """The price comparison reads five SKU columns, with the resource type pushed into the scan."""
    plan = _plan(jobs.vm_pricing(spark, sf0001))
    sku_scans = [part for part in plan.split("FileScan parquet")[1:] if "resource_type" in part.split("]")[0]]
    assert len(sku_scans) == 1
    columns = sku_scans[0].split("]")[0]
    for unused in ("tier", "family", "api_versions", "restrictions", "location_info"):
        assert unused not in columns
    assert "EqualTo(resource_type,virtualMachines)" in sku_scans[0]


def test_capabilities_parsed_a_bounded_number_of_times(spark, sf0001):
    plan = _plan(jobs.virtual_machines(spark, sf0001))
    assert plan.count("from_json") <= 8


def test_one_run_reads_the_range_of_its_own_pages(spark, sf0001):
    inputs = refresh.raw_inputs(spark, sf0001)
    run = inputs["refresh_runs"].orderBy("started_at").select("run_id").limit(1).collect()
    low, high = inputs["price_pages"].where(f"run_id = {run[0][0]}").selectExpr("min(page_id)", "max(page_id)").first()
    tables = refresh.build_tables(inputs, spark.createDataFrame(run, "run_id bigint"))
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    plans = {name: _plan(tables[name]) for name in ("rates", "rejected_price_pages")}
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    for plan in plans.values():
        scans = [part for part in plan.split("FileScan parquet")[1:] if "item_no" in part.split("]")[0]]
        assert scans and all(f"GreaterThanOrEqual(page_id,{low}), LessThanOrEqual(page_id,{high})" in scan for scan in scans)

"""The VM price comparison on a small hand-built case that fills all twelve measures."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from helpers import item, items_df, pages_df, plans, runs_df, sku, skus_df

from pricebook.operators import pricing, rates, sku_tables
from pricebook.plans.runs import finished_runs

D = Decimal


def _vm(name, region, memory, vcpus, gpus=None):
    caps = [("MemoryGB", memory), ("vCPUs", vcpus)] + ([("GPUs", gpus)] if gpus else [])
    return sku(1, name, locations=f'["{region}"]', capabilities=caps)


def test_golden_case(spark):
    vms = skus_df(spark, [
        _vm("D2", "eastus", "8", "2"),
        _vm("D2", "eastus", "8", "2"),
        _vm("A1", "eastus", "1.75", "1"),
        _vm("NC6", "westus", "56", "6", "1"),
        _vm("E2", "EastUS", "16", "2"),
        _vm("F2", "eastus", "4", "2"),
    ])
    rows = [
        ("D2", "D2 v3", "VM Series", "Consumption", None, "0.096", plans(("3 Years", 0.05), ("1 Year", 0.07))),
        ("D2", "D2 v3", "VM Series", "Consumption", None, "0.1", None),
        ("D2", "D2 v3 Spot", "VM Series", "Consumption", None, "0.02", None),
        ("D2", "D2 v3 Low Priority", "VM Series", "Consumption", None, "0.3", None),
        ("D2", "D2 v3", "VM Series", "Reservation", "1 Year", "525.6", None),
        ("D2", "D2 v3", "VM Series", "Reservation", "3 Years", "1000", None),
        ("D2", "D2 v3", "VM Series Windows", "Consumption", None, "0.188", plans(("1 Year", 0.16), ("3 Years", 0.14))),
        ("D2", "D2 v3 Spot", "VM Series Windows", "Consumption", None, "0.04", None),
        ("D2", "D2 v3", "VM Series Windows", "DevTestConsumption", None, "0.5", None),
        ("A1", "A1", "VM Series Basic", "Consumption", None, "0.023", None),
        ("A1", "A1 Low Priority", "VM Series Basic", "Consumption", None, "0.009", None),
        ("A1", "A1 Spot", "VM Series Basic", "Consumption", None, "0.005", None),
        ("A1", "A1", "VM Series Windows", "Consumption", None, "0.032", plans(("3 Years", 0.021), ("1 Year", 0.027))),
        ("A1", "A1", "VM Series Windows", "Reservation", "1 Year", "219", None),
        ("A1", "A1", "VM Series Windows", "Reservation", "3 Years", "525.6", None),
        ("NC6", "NC6", "VM Series Linux", "Consumption", None, "0.9", None),
        ("E2", "E2", "VM Series", "Consumption", None, "0.126", None),
        ("Z9", "Z9", "VM Series", "Consumption", None, "1", None),
    ]
    items = items_df(spark, [
        item(10, i, arm_sku_name=a, sku_name=s, product_name=p, type=t, reservation_term=term, unit_price=u,
             savings_plan=sp, arm_region_name="westus" if a == "NC6" else "eastus")
        for i, (a, s, p, t, term, u, sp) in enumerate(rows)
    ])
    pages = pages_df(spark, [(10, 1, 1, 200, None)])
    runs = runs_df(spark, [(1, "sub-1", "daily", datetime(2026, 1, 5), datetime(2026, 1, 5, 0, 5))])
    result = pricing.vm_pricing(finished_runs(runs), sku_tables.virtual_machines(vms), rates.rates(pages, items))
    got = {r["name"]: r.asDict() for r in result.collect()}
    assert sorted(got) == ["A1", "D2", "NC6"]
    a1, d2, nc6 = got["A1"], got["D2"], got["NC6"]
    assert (a1["linux_on_demand_cost"], a1["linux_spot_cost"]) == (D("0.023"), D("0.009"))
    assert a1["linux_savings_price_1_year"] is None and a1["linux_reservation_1_year"] is None
    assert (a1["windows_on_demand_cost"], a1["windows_savings_price_1_year"], a1["windows_savings_price_3_years"]) == (
        D("0.032"), D("0.027"), D("0.021"))
    assert (a1["windows_reservation_1_year"], a1["windows_reservation_3_years"]) == (D("0.025"), D("0.02"))
    assert a1["windows_spot_cost"] is None
    assert (d2["linux_on_demand_cost"], d2["linux_savings_price_1_year"], d2["linux_savings_price_3_years"]) == (
        D("0.1"), D("0.07"), D("0.05"))
    assert (d2["linux_reservation_1_year"], d2["linux_reservation_3_years"]) == (D("0.06"), D("0.0380517504"))
    assert d2["linux_spot_cost"] == D("0.02")
    assert d2["windows_on_demand_cost"] == D("0.188") and d2["windows_spot_cost"] == D("0.04")
    assert d2["windows_savings_price_1_year"] is None and d2["windows_savings_price_3_years"] is None
    assert d2["windows_reservation_1_year"] is None
    assert all(nc6[m] is None for m in nc6 if m.startswith(("linux_", "windows_")))
    assert (nc6["gpus"], nc6["vcpus"], nc6["instance_memory"]) == (1, 6, D("56"))
    assert result.count() == 3


def test_aggregate_first_equals_join_first(spark, sf001):
    """Aggregating rates per key before the join gives the same rows as joining every rate."""
    from pyspark.sql import functions as F

    from pricebook.functions.rules import measure_values
    from pricebook.plans import jobs
    from pricebook.schemas import MEASURES

    vms = jobs.virtual_machines(spark, sf001)
    rts = jobs.rates(spark, sf001)
    done = jobs._finished(spark, sf001)
    fast = pricing.vm_pricing(done, vms, rts)
    values = measure_values()
    joined = vms.join(done.select("run_id"), "run_id", "left_semi").alias("v").join(
        rts.alias("r"),
        (F.col("v.run_id") == F.col("r.run_id"))
        & (F.col("v.name") == F.col("r.arm_sku_name"))
        & (F.col("v.locations") == F.col("r.arm_region_name")),
    )
    slow = joined.groupBy(
        F.col("v.run_id").alias("run_id"), F.col("v.name").alias("name"), F.col("v.locations").alias("location"),
        F.col("v.memorygb").alias("instance_memory"), F.col("v.vcpus").alias("vcpus"), F.col("v.gpus").alias("gpus"),
    ).agg(*[F.max(values[m]).alias(m) for m in MEASURES])
    assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0

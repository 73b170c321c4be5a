"""Planning reports, price corrections and crawl history: hand-written cases and plain versions."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from helpers import item, items_df, pages_df, runs_df, sku, skus_df
from pricebook import schemas
from pricebook.operators import corrections, planning, pricing, rates, sku_tables
from pricebook.plans import jobs
from pricebook.sources import tables as src

START, END = datetime(2026, 1, 5), datetime(2026, 1, 5, 1)


def _vm(name, memory="8", vcpus="2", **more):
    caps = [("MemoryGB", memory), ("vCPUs", vcpus), *more.pop("caps", [])]
    return sku(1, name, capabilities=caps, **more)


def _price(page, number, name, price, **more):
    return item(page, number, arm_sku_name=name, sku_name=name, product_name="VM Series", unit_price=price, meter_id=name, **more)


def _priced(spark, vms, items):
    runs = runs_df(spark, [(1, "sub-1", "daily", START, END)])
    vms = sku_tables.virtual_machines(skus_df(spark, vms))
    found = rates.rates(pages_df(spark, [(10, 1, 1, 200, None)]), items_df(spark, items))
    return runs, vms, pricing.vm_pricing(runs, vms, found)


def test_deployable_sizes_and_their_zones(spark):
    blocked = lambda kind, *zones: json.dumps([{"type": kind, "values": ["EASTUS"], "restrictionInfo": {"zones": zones}, "reasonCode": "x"}])
    runs, vms, priced = _priced(spark, [
        _vm("Open"),
        _vm("Gone", caps=[("RetirementDateUtc", "2026-01-05")]),
        _vm("Later", caps=[("RetirementDateUtc", "2026-01-06")]),
        _vm("Blocked", restrictions=blocked("Location")),
        _vm("Part", restrictions=blocked("Zone", "1")),
        _vm("NoZones", restrictions=blocked("Zone", "1", "2")),
        _vm("Unknown", location_info="null"),
    ], [_price(10, i, n, "1") for i, n in enumerate(["Open", "Gone", "Later", "Blocked", "Part", "NoZones", "Unknown"])])
    got = planning.deployable_vm_prices(planning.latest_finished_runs(runs), vms, priced).collect()
    assert {r["name"]: r["zones"] for r in got} == {"Open": ["1", "2"], "Later": ["1", "2"], "Part": ["2"], "NoZones": [], "Unknown": []}
    assert all(r["linux_on_demand_cost"] == 1 and r["subscription_id"] == "sub-1" for r in got)


def test_cheapest_replacement_that_is_no_smaller(spark):
    ends = [("RetirementDateUtc", "2026-09-30")]
    names = {"Old": "1", "Small": "0.1", "Same": "0.9", "Also": "0.9", "Big": "2", "OldHuge": "9"}
    _, vms, priced = _priced(spark, [
        _vm("Old", caps=ends), _vm("Small", memory="4"), _vm("Same"), _vm("Also", memory="16"), _vm("Big", memory="32", vcpus="8"),
        _vm("OldHuge", memory="999", caps=ends), _vm("OldArm", caps=[*ends, ("CpuArchitectureType", "Arm64")]), _vm("Free"),
    ], [_price(10, i, n, p) for i, (n, p) in enumerate(names.items())])
    got = {r["name"]: (r["retires_on"], r["price"], r["replacement"], r["replacement_price"]) for r in planning.retirement_replacements(vms, priced).collect()}
    day = date(2026, 9, 30)
    assert got == {"Old": (day, D(1), "Also", D("0.9")), "OldHuge": (day, D(9), None, None), "OldArm": (day, None, None, None)}


def _measures(df):
    return {
        (r["run_id"], *(r[c] for c in schemas.PRICING_GROUP), m): r[m] for r in df.collect() for m in schemas.MEASURES if r[m] is not None
    }


def test_corrections_equal_the_difference_of_two_comparisons(spark, sf001):
    pages, items, vms = src.price_pages(spark, sf001), src.price_items(spark, sf001), jobs.virtual_machines(spark, sf001)
    ends = src.refresh_runs(spark, sf001).where("finished_at is not null").select("run_id")
    late, in_time = pages.where("page_id % 3 = 0"), pages.where("page_id % 3 <> 0")
    published = _measures(pricing.vm_pricing(ends, vms, rates.rates(in_time, items)))
    full = _measures(pricing.vm_pricing(ends, vms, rates.rates(pages, items)))
    late = late.join(ends, "run_id", "left_semi")
    got = corrections.snapshot_corrections(late, rates.rates(late, items, keep_copies=True), rates.rates(in_time, items, keep_copies=True), vms).collect()
    key = ("run_id", *schemas.PRICING_GROUP, "measure")
    assert got and {tuple(r[c] for c in key): (r["published_value"], r["corrected_value"]) for r in got} == {
        k: (published.get(k), v) for k, v in full.items() if published.get(k) != v
    }


def test_corrected_at_is_the_first_sight_of_the_highest_price(spark):
    hours = {1: 0, 2: 5, 3: 3, 4: 4}
    landed = F.coalesce(*[F.when(F.col("page_id") == p, F.lit(END + timedelta(hours=h)).cast("timestamp_ntz")) for p, h in hours.items()])
    pages = pages_df(spark, [(p, 1, p, 200, None) for p in hours]).withColumn("received_at", landed)
    items = items_df(spark, [_price(1, 0, "A", "1"), _price(2, 0, "A", "3"), _price(3, 0, "A", "2"), _price(4, 0, "A", "3")])
    late, in_time = pages.where("page_id > 1"), pages.where("page_id = 1")
    vms = sku_tables.virtual_machines(skus_df(spark, [_vm("A")]))
    (row,) = corrections.snapshot_corrections(late, rates.rates(late, items), rates.rates(in_time, items), vms).collect()
    assert (row["measure"], row["published_value"], row["corrected_value"], row["corrected_at"]) == ("linux_on_demand_cost", 1, 3, END + timedelta(hours=4))


def test_replay_loads_only_the_sound_items(spark):
    pages = pages_df(spark, [(1, 1, 1, 200, "more"), (2, 1, 2, 200, None)])
    bad = [_price(2, 1, "A", "N/A"), _price(2, 2, "A", "9", effective_start_date="soon")]
    items = items_df(spark, [_price(1, 0, "A", "1"), _price(2, 0, "A", "2"), _price(2, 0, "A", "2"), *bad, _price(2, 3, "B", "5")])
    sound, quarantined = corrections.rejected_page_items(pages, items)
    assert sorted((r["item_no"], r["unit_price"]) for r in sound.collect()) == [(0, D(2)), (3, D(5))]
    assert {r["item_no"]: r["reasons"] for r in quarantined.collect()} == {1: ["bad_number"], 2: ["bad_date"]}
    vms = sku_tables.virtual_machines(skus_df(spark, [_vm("A"), _vm("B")]))
    got = corrections.replayed_prices(sound, rates.rates(pages, items), vms).collect()
    assert sorted((r["name"], r["loaded_value"], r["replayed_value"]) for r in got) == [("A", D(1), D(2)), ("B", None, D(5))]


@pytest.mark.parametrize("name", ["refresh_failures", "price_history_by_meter", "snapshot_corrections", "deployable_vm_prices", "retirement_replacements"])
def test_odd_rows_give_unique_keys(spark, odd, name):
    keys = {"refresh_failures": ["run_id"], "price_history_by_meter": ["meter_id", "run_id"], "retirement_replacements": ["run_id", *schemas.PRICING_GROUP, "cpuarchitecturetype"]}
    df = getattr(jobs, name)(spark, odd)
    own = keys.get(name, ["run_id", *schemas.PRICING_GROUP, *(["measure"] if name == "snapshot_corrections" else [])])
    assert df.groupBy(*own).count().where("count > 1").count() == 0


def test_a_second_replay_gives_the_same_rows(spark, sf001, scratch):
    first, second = (sorted(map(str, jobs.replay_rejected_pages(spark, sf001, f"{scratch}/wh").collect())) for _ in range(2))
    assert first == second

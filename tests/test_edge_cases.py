"""Edge cases of the SKU and rate loading rules, on small hand-built rows."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from helpers import item, items_df, pages_df, plans, sku, skus_df

from pricebook.operators import rates, sku_tables


def _vm_rows(spark, rows):
    return sku_tables.virtual_machines(skus_df(spark, rows))


def test_text_sentinels_and_restrictions(spark):
    rows = [
        sku(1, "A", capabilities=[("vCPUs", "2")], kind="null", family="NULL", restrictions='"[]"'),
        sku(1, "B", capabilities=[("vCPUs", "2")], restrictions="[]"),
    ]
    got = {r["name"]: r for r in _vm_rows(spark, rows).collect()}
    assert got["A"]["kind"] is None and got["A"]["family"] == "NULL"
    assert got["A"]["restrictions"] is None and got["B"]["restrictions"] == "[]"


def test_capability_typing(spark):
    caps = [
        ("MemoryGB", "8"), ("vCPUs", "2"), ("LowPriorityCapable", "true"), ("PremiumIO", "False"),
        ("RetirementDateUtc", "9/30/2026"), ("GPUs", "null"), ("MaxNetworkInterfaces", "4"),
        ("MaxNetworkInterfaceS", "9"), ("Unrequested", "x"), ("Unrequested", "y"),
    ]
    row = _vm_rows(spark, [sku(1, "A", capabilities=caps)]).first()
    assert row["memorygb"] == Decimal("8") and row["vcpus"] == 2 and row["gpus"] is None
    assert row["lowprioritycapable"] is True and row["premiumio"] is False
    assert row["retirementdateutc"] == date(2026, 9, 30)
    assert row["maxnetworkinterfaces"] == 4


def test_quarantine_reasons(spark):
    rows = [
        sku(1, "ok", capabilities=[("vCPUs", "2")]),
        sku(1, "no_caps", capabilities=None),
        sku(1, "empty_caps", capabilities="[]"),
        sku(1, "two_regions", locations='["a","b"]', capabilities=[("vCPUs", "2")]),
        sku(1, "null_locations", locations="null", capabilities=[("vCPUs", "2")]),
        sku(1, "no_region", locations="[]", capabilities=[("vCPUs", "2")]),
        sku(1, "object_caps", capabilities="{}"),
        sku(1, "null_caps", capabilities="null"),
        sku(1, "dup", capabilities=[("vCPUs", "2"), ("vCPUs", "4")]),
        sku(1, "half", capabilities=[("vCPUs", "1.5")]),
        sku(1, "big", capabilities=[("vCPUs", "3000000000")]),
        sku(1, "avset", resource_type="availabilitySets", capabilities="{}"),
    ]
    df = skus_df(spark, rows)
    loaded = {r["name"]: r for r in sku_tables.virtual_machines(df).collect()}
    assert sorted(loaded) == ["empty_caps", "no_caps", "no_region", "ok"]
    assert loaded["no_region"]["locations"] is None and loaded["ok"]["locations"] == "eastus"
    reasons = {r["name"]: r["reason"] for r in sku_tables.sku_quarantine(df).collect()}
    assert reasons == {
        "two_regions": "locations",
        "null_locations": "locations",
        "object_caps": "capabilities_not_array",
        "null_caps": "capabilities_not_array",
        "dup": "duplicate_capability",
        "half": "bad_value",
        "big": "bad_value",
    }
    assert sku_tables.availability_sets(df).first()["maximumplatformfaultdomaincount"] is None


def test_both_capability_encodings_agree(spark):
    native = sku(1, "A", capabilities='[{"name":"vCPUs","value":"2"},{"name":"MemoryGB","value":"8"}]')
    spaced = sku(1, "A", capabilities='[ {"name": "vCPUs", "value": "2"}, {"name": "MemoryGB", "value": 8} ]')
    a, b = _vm_rows(spark, [native]).first(), _vm_rows(spark, [spaced]).first()
    assert (a["vcpus"], a["memorygb"]) == (b["vcpus"], b["memorygb"]) == (2, Decimal("8"))


def test_page_rejected_whole_and_repeats_count_once(spark):
    long_name = "m" * 101
    item_rows = [
        item(1, 0, unit_price="0.1", arm_sku_name="D2"),
        item(1, 1, unit_price="0.2", arm_sku_name="D2"),
        item(2, 0, unit_price="0.3", arm_sku_name="D2"),
        item(2, 1, unit_price="0.4", meter_name=long_name),
        item(3, 0, unit_price="0,096"),
        item(4, 0, unit_price="9.6E-05", effective_start_date="2024-03-01T23:30:00-05:00", savings_plan=plans(("1 Year", 0.5))),
        item(4, 0, unit_price="9.6E-05", effective_start_date="2024-03-01T23:30:00-05:00", savings_plan=plans(("1 Year", 0.5))),
        item(5, 0, unit_price="1", effective_start_date="2024-02-30"),
        item(6, 0, unit_price="1"),
    ]
    pages = pages_df(spark, [(1, 7, 1, 200, "x"), (2, 7, 2, 200, "x"), (3, 7, 3, 200, "x"), (4, 7, 4, 200, "x"),
                             (5, 7, 5, 200, "x"), (6, 7, 6, 503, None)])
    items = items_df(spark, item_rows)
    got = rates.rates(pages, items).collect()
    assert sorted((r["page_id"], r["item_no"]) for r in got) == [(1, 0), (1, 1), (4, 0)]
    p4 = [r for r in got if r["page_id"] == 4][0]
    assert p4["unit_price"] == Decimal("0.000096") and p4["run_id"] == 7
    assert p4["effective_start_date"] == datetime(2024, 3, 1)
    assert p4["savings_plan_term_3y"] == "1 Year" and p4["savings_plan_term_1y"] is None
    rejected = {r["page_id"]: r for r in rates.rejected_price_pages(pages, items).collect()}
    assert sorted(rejected) == [2, 3, 5]
    assert rejected[2]["long_text"] and not rejected[2]["bad_number"] and rejected[2]["bad_items"] == 1
    assert rejected[3]["bad_number"] and rejected[5]["bad_date"] and rejected[2]["items"] == 2


def test_sku_name_token_rules(spark):
    from pyspark.sql import functions as F

    from pricebook.functions.rules import rate_flags, sku_token_count

    df = spark.createDataFrame(
        [("D2 v3 ", "Consumption"), ("Spot", "Consumption"), ("D2 v3 Low Priority", "Consumption"), (None, "Consumption")],
        "sku_name string, type string",
    ).withColumn("savings_plan_term_1y", F.lit(None).cast("string")).withColumn(
        "savings_plan_term_3y", F.lit(None).cast("string")
    ).withColumn("reservation_term", F.lit(None).cast("string"))
    flags = rate_flags()
    got = df.select("sku_name", sku_token_count(F.col("sku_name")).alias("n"),
                    flags["on_demand_cost"].alias("od"), flags["spot_cost"].alias("spot")).collect()
    by_name = {r["sku_name"]: r for r in got}
    assert (by_name["D2 v3 "]["n"], by_name["D2 v3 "]["spot"], by_name["D2 v3 "]["od"]) == (3, True, False)
    assert (by_name["Spot"]["od"], by_name["Spot"]["spot"]) == (True, True)
    assert (by_name["D2 v3 Low Priority"]["od"], by_name["D2 v3 Low Priority"]["spot"]) == (False, False)
    assert (by_name[None]["od"], by_name[None]["spot"]) == (False, False)


def test_compat_bindings(spark):
    caps = [("MaxSizeGiB", "100"), ("MaxBurstBandwidthMBps", "7"), ("MaxIopsPerGiBReadOnly", "3"), ("MinIopsPerGiBReadOnly", "1")]
    df = skus_df(spark, [sku(1, "disk", resource_type="disks", capabilities=caps)])
    by_name = sku_tables.disks(df).first()
    shifted = sku_tables.disks(df, compat=True).first()
    assert (by_name["maxsizegib"], by_name["miniopspergibreadonly"]) == (100, 1)
    assert (shifted["maxsizegib"], shifted["miniopspergibreadonly"], shifted["maxiopspergibreadonly"]) == (7, 3, 3)
    vm = skus_df(spark, [sku(1, "vm", capabilities=[("MaxNetworkInterfaces", "4"), ("MaxNetworkInterfaceS", "9")])])
    assert sku_tables.virtual_machines(vm).first()["maxnetworkinterfaces"] == 4
    assert sku_tables.virtual_machines(vm, compat=True).first()["maxnetworkinterfaces"] == 9


def test_only_text_that_is_no_list_is_quarantined_as_such(spark):
    # made-up capability texts for the test
    texts = {"A": '{"name": "vCPUs"}', "B": "[", "C": "[]", "D": "[7]", "E": None, "F": '[{"name": "vCPUs", "value": "2"}]'}
    found = sku_tables.sku_quarantine(skus_df(spark, [sku(1, n, capabilities=t) for n, t in texts.items()]))
    assert sorted((r["name"], r["reason"]) for r in found.collect()) == [(n, "capabilities_not_array") for n in "AB"]

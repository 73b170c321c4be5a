"""Builders of small raw input frames for tests."""

from __future__ import annotations

import json
from datetime import datetime

from pricebook import schemas

ITEM_DEFAULTS = dict(
    currency_code="USD", tier_minimum_units="0", reservation_term=None, retail_price=None, unit_price=None,
    arm_region_name="eastus", location="East US", effective_start_date="2024-03-01T00:00:00Z", meter_id=None,
    meter_name="meter", product_id="P1", sku_id="S1", product_name=None, sku_name=None,
    service_name="Virtual Machines", service_id="SV1", service_family="Compute", unit_of_measure="1 Hour",
    type="Consumption", is_primary_meter_region=True, arm_sku_name=None, savings_plan=None,
)
ITEM_COLUMNS = schemas.column_names(schemas.PRICE_ITEMS_SCHEMA)


def item(page_id: int, item_no: int, **fields) -> tuple:
    values = {**ITEM_DEFAULTS, **fields, "page_id": page_id, "item_no": item_no}
    if values["retail_price"] is None:
        values["retail_price"] = values["unit_price"]
    return tuple(values[c] for c in ITEM_COLUMNS)


def plans(*pairs) -> list[tuple]:
    """Savings plans as (term, price) pairs, in source order."""
    return [(str(price), str(price), term) for term, price in pairs]


def items_df(spark, rows):
    return spark.createDataFrame(rows, schemas.PRICE_ITEMS_SCHEMA)


def pages_df(spark, rows):
    """rows: (page_id, run_id, page_no, status, next_page_link)."""
    ts = datetime(2026, 1, 5, 0, 0, 0)
    return spark.createDataFrame(
        [(p, r, n, s, ts, ts, link) for p, r, n, s, link in rows], schemas.PRICE_PAGES_SCHEMA
    )


def runs_df(spark, rows):
    """rows: (run_id, subscription_id, trigger, started_at, finished_at)."""
    return spark.createDataFrame(
        [(r, sub, trig, start, start, fin, "w1") for r, sub, trig, start, fin in rows],
        schemas.REFRESH_RUNS_SCHEMA,
    )


def sku(run_id, name, resource_type="virtualMachines", locations='["eastus"]', capabilities=None, **text):
    caps = json.dumps([{"name": k, "value": v} for k, v in capabilities]) if isinstance(capabilities, list) else capabilities
    values = dict(
        run_id=run_id, subscription_id="sub-1", resource_type=resource_type, name=name, tier="Standard",
        size="S", family="fam", kind="null", capacity="null", costs="null", api_versions="null",
        locations=locations, location_info='[{"location":"eastus","zones":["1","2"],"zoneDetails":[]}]',
        restrictions='"[]"', capabilities=caps,
    )
    values.update(text)
    return tuple(values[c] for c in schemas.SKU_RECORD_COLUMNS)


def skus_df(spark, rows):
    return spark.createDataFrame(rows, schemas.SKU_RECORDS_SCHEMA)

"""Buying reports: hand-written cases and plain versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal as D

import pytest
from pricebook import schemas
from pricebook.operators import analysis, rates
from pricebook.plans import jobs

START = datetime(2026, 1, 5)
HISTORY = schemas.VM_PRICING_HISTORY_SCHEMA


def _priced(spark, rows):
    """Rows of the price comparison from (run, name, memory, vcpus, gpus, {measure: price})."""
    columns = schemas.column_names(HISTORY)
    full = []
    for run, name, memory, vcpus, gpus, prices in rows:
        known = dict(run_id=run, name=name, location="eastus", instance_memory=None if memory is None else D(memory), vcpus=vcpus, gpus=gpus)
        known |= {m: D(str(p)) for m, p in prices.items()}
        full.append(tuple(known.get(c) for c in columns))
    return spark.createDataFrame(full, HISTORY)


def _unbeaten(machines):
    offer = lambda m: (m["vcpus"], m["instance_memory"], m["gpus"] or 0, -m["price"])
    beats = lambda b, a: all(x >= y for x, y in zip(offer(b), offer(a))) and offer(b) != offer(a)
    places = defaultdict(list)
    for m in machines:
        places[m["run_id"], m["location"], m["os"]].append(m)
    return Counter(tuple(a) for group in places.values() for a in group if not any(beats(b, a) for b in group))


def _machines(pricing):
    rows = analysis.by_os(pricing, {"price": "on_demand_cost"}).collect()
    return [r for r in rows if None not in (r["price"], r["vcpus"], r["instance_memory"])]


@pytest.mark.parametrize("name, more", [("purchase_backtest", ["measure"]), ("disk_pricing", None)])
def test_keys_are_unique_on_odd_rows(spark, odd, name, more):
    key = ["subscription_id", *schemas.PRICING_GROUP, *more] if more else ["run_id", "name", "size", "location", "maxsizegib", "maxiops", "maxbandwidthmbps", "redundancy"]
    rows = getattr(jobs, name)(spark, odd)
    assert rows.count() > 0 and rows.groupBy(*key).count().where("count > 1").count() == 0

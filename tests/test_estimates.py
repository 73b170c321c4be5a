"""Queries whose answers are estimates or models, checked against exact or brute-force versions."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from pricebook.plans import jobs


def test_approx_distinct_meters_within_five_percent(spark, sf001):
    approx = {(r["run_id"], r["service_family"]): r for r in jobs.approx_distinct_meters(spark, sf001).collect()}
    exact = (
        jobs.rates(spark, sf001)
        .where(F.col("meter_id").isNotNull())
        .groupBy("run_id", "service_family")
        .agg(F.count_distinct("meter_id").alias("meters"), F.count(F.lit(1)).alias("rows"))
        .collect()
    )
    assert len(approx) == len(exact)
    for r in exact:
        a = approx[(r["run_id"], r["service_family"])]
        assert a["rows"] == r["rows"]
        assert abs(a["meters"] - r["meters"]) <= 0.05 * r["meters"]


def test_approx_price_quantiles_within_rank_tolerance(spark, sf001):
    got = {(r["run_id"], r["service_name"]): r for r in jobs.approx_price_quantiles(spark, sf001).collect()}
    hourly = jobs.rates(spark, sf001).where(
        (F.col("type") == "Consumption") & (F.col("unit_of_measure") == "1 Hour") & F.col("unit_price").isNotNull()
    )
    groups = hourly.groupBy("run_id", "service_name").agg(F.sort_array(F.collect_list("unit_price")).alias("p")).collect()
    assert len(groups) == len(got)
    for g in groups:
        prices, n = g["p"], len(g["p"])
        row = got[(g["run_id"], g["service_name"])]
        assert row["items"] == n
        slack = math.ceil(0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(prices) if v == row[col]]
            assert ranks and min(ranks) <= target + slack and max(ranks) >= target - slack


def test_price_model_matches_least_squares(spark, sf001):
    rows = [r for r in jobs.vm_pricing(spark, sf001).collect()
            if r["vcpus"] and r["vcpus"] > 0 and r["instance_memory"] and r["instance_memory"] > 0]
    train = [r for r in rows if r["linux_on_demand_cost"] and r["linux_on_demand_cost"] > 0]
    x = np.array([[1.0, math.log(r["vcpus"]), math.log(float(r["instance_memory"])), float(r["gpus"] or 0)] for r in train])
    y = np.array([math.log(float(r["linux_on_demand_cost"])) for r in train])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = jobs.on_demand_price_model(spark, sf001).collect()
    assert len(got) == len(rows)
    for r in got[:200]:
        expected = math.exp(beta @ [1.0, math.log(r["vcpus"]), math.log(float(r["instance_memory"])), float(r["gpus"] or 0)])
        assert abs(r["predicted"] - expected) <= 1e-6 * expected
        if r["actual"] is None:
            assert r["ratio"] is None
        else:
            assert abs(r["ratio"] - float(r["actual"]) / r["predicted"]) <= 1e-9


def test_size_clusters_cover_every_size_once(spark, sf001):
    clusters = jobs.vm_size_clusters(spark, sf001)
    sizes = jobs.similar_sizes(spark, sf001).select("name").distinct().count()
    assert clusters.count() == clusters.select("name").distinct().count() >= sizes
    per_cluster = {r["cluster"]: r["cluster_sizes"] for r in clusters.select("cluster", "cluster_sizes").distinct().collect()}
    assert sum(per_cluster.values()) == clusters.count()


def test_price_model_prices_the_machines_once(spark, sf0001):
    plan = jobs.on_demand_price_model(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "arm_sku_name" not in plan

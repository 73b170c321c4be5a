"""Reports for planning deployments: what can be deployed now, and what replaces a retiring size."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.functions.json import parse_location_info, parse_restrictions
from pricebook.schemas import MEASURES, PRICING_GROUP


def latest_finished_runs(runs: DataFrame) -> DataFrame:
    """run_id, subscription_id and started_at of each subscription's latest finished run."""
    latest = runs.where("finished_at is not null").groupBy("subscription_id").agg(F.max(F.struct("started_at", "run_id")).alias("r"))
    return latest.select("r.run_id", "subscription_id", "r.started_at")


def _join_groups(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``left`` (as ``a``) and ``right`` (as ``b``) on equal pricing groups, NULLs equal.

    Run, name and region are never NULL in priced groups, so they are plain join keys.
    """
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("run_id", "name", "location")]
    same += [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("instance_memory", "vcpus", "gpus")]
    return left.alias("a").join(right.alias("b"), reduce(and_, same), how)


def _zones(entries: Column, zones) -> Column:
    """All zones of some JSON entries; an empty array for NULL."""
    none = F.array().cast("array<string>")
    return F.coalesce(F.flatten(F.transform(entries, lambda e: F.coalesce(zones(e), none))), none)


def deployable_vm_prices(latest: DataFrame, vms: DataFrame, pricing: DataFrame) -> DataFrame:
    """Prices of VM sizes that are neither retired nor blocked in their region, with the zones left to use.

    ``latest`` holds one run per subscription.  A restriction of type ``Zone`` only takes its zones away; any
    other one that names the region blocks the record.
    """
    here = F.lower("locations")
    applies = lambda e: F.coalesce(F.exists(e["values"], lambda v: F.lower(v) == here), F.lit(False))
    by_zone = lambda e: e["type"].eqNullSafe("Zone")
    restrictions = parse_restrictions(F.col("restrictions"))
    blocked = F.coalesce(F.exists(restrictions, lambda e: ~by_zone(e) & applies(e)), F.lit(False))
    retired = F.coalesce(F.col("retirementdateutc") <= F.to_date("started_at"), F.lit(False))
    offered = _zones(F.filter(parse_location_info(F.col("locationinfo")), lambda e: F.lower(e["location"]) == here), lambda e: e["zones"])
    taken = _zones(F.filter(restrictions, lambda e: by_zone(e) & applies(e)), lambda e: e["restrictionInfo"]["zones"])
    kept = vms.join(latest.select("run_id", "started_at"), "run_id").where(~retired & ~blocked)
    kept = kept.withColumn("_zones", F.array_compact(F.array_except(offered, taken)))
    groups = kept.groupBy(
        "run_id", "name", F.col("locations").alias("location"), F.col("memorygb").alias("instance_memory"), "vcpus", "gpus"
    ).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("_zones")))).alias("zones"))
    priced = _join_groups(pricing, groups).select(*[f"a.{c}" for c in ("run_id", *PRICING_GROUP)], "zones", *MEASURES)
    return priced.join(latest.select("run_id", "subscription_id"), "run_id").select("subscription_id", *priced.columns)


def retirement_replacements(vms: DataFrame, pricing: DataFrame) -> DataFrame:
    """Each retiring machine with the cheapest staying size of its region and architecture that is no smaller.

    Machines are compared by shape: candidates shrink to the cheapest name per distinct shape before the
    join, so its size follows from the shapes on offer, not from the number of names or records.
    """
    known = vms.where("name is not null and locations is not null and memorygb is not null and vcpus is not null")
    machines = ["run_id", *PRICING_GROUP]
    shapes = known.select("run_id", "name", F.col("locations").alias("location"), F.col("memorygb").alias("instance_memory"), "vcpus", "gpus", "cpuarchitecturetype").distinct()
    prices = pricing.select(*machines, F.col("linux_on_demand_cost").alias("price"))
    priced = _join_groups(shapes, prices, "left").select("a.*", "price")
    ends = known.groupBy("run_id", "name").agg(F.min("retirementdateutc").alias("retires_on"))
    priced = priced.join(ends, ["run_id", "name"]).withColumn("_gpus", F.coalesce("gpus", F.lit(0)))

    place = ["run_id", "location", "cpuarchitecturetype"]
    shape = ["instance_memory", "vcpus", "_gpus"]
    staying = priced.where("retires_on is null and price is not null").groupBy(*place, *shape).agg(F.min(F.struct("price", "name")).alias("offer")).alias("s")
    wanted = priced.where("retires_on is not null").select(*place, *shape).distinct().alias("w")
    arch = [F.col(f"{t}.cpuarchitecturetype") for t in ("w", "s", "r", "b")]
    fits = [F.col(f"w.{c}") == F.col(f"s.{c}") for c in ("run_id", "location")] + [F.col(f"s.{c}") >= F.col(f"w.{c}") for c in shape]
    fits = reduce(and_, fits, arch[0].eqNullSafe(arch[1]))
    best = wanted.join(staying, fits).groupBy(*[F.col(f"w.{c}") for c in (*place, *shape)]).agg(F.min("offer").alias("best")).alias("b")
    retiring = priced.where("retires_on is not null").alias("r")
    same = reduce(and_, [F.col(f"r.{c}") == F.col(f"b.{c}") for c in ("run_id", "location", *shape)], arch[2].eqNullSafe(arch[3]))
    return retiring.join(best, same, "left").select(
        *[f"r.{c}" for c in (*machines, "cpuarchitecturetype", "retires_on", "price")],
        F.col("best.name").alias("replacement"),
        F.col("best.price").alias("replacement_price"),
    )

"""The VM price comparison: twelve hourly prices per VM size and region.

For each finished run, the run's virtual machines are joined to the run's rates
on ``name = arm_sku_name`` and ``location = arm_region_name`` (exact text) and
grouped by run, name, location, memory, vCPUs and GPUs.  Each measure is the
maximum over the group's rates meeting the measure's rule.

Every measure depends only on rate columns and ``MAX`` ignores repeats, so the
rates are aggregated per (run, machine size, region) *before* the join: the
partial aggregate runs map-side, which removes the skew of a machine size that
holds a large share of all price items, and the join then sees one rates row
per key against the distinct VM groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.rules import feeds_any_measure, measure_values
from pricebook.schemas import MEASURES, PRICING_GROUP

RATE_KEY = ("run_id", "arm_sku_name", "arm_region_name")


def price_pivot(rates: DataFrame, keys: tuple[str, ...] = RATE_KEY, count_rates: bool = False) -> DataFrame:
    """Twelve conditional maxima per group of rates (partial, then final aggregate)."""
    values = measure_values()
    aggs = [F.max(values[m]).alias(m) for m in MEASURES]
    if count_rates:
        aggs = [F.count(F.lit(1)).alias("rates")] + aggs
    return rates.groupBy(*keys).agg(*aggs)


def vm_groups(vms: DataFrame) -> DataFrame:
    """Distinct pricing groups of VM rows: run, name, location, memory, vCPUs, GPUs."""
    return vms.select(
        "run_id",
        "name",
        F.col("locations").alias("location"),
        F.col("memorygb").alias("instance_memory"),
        "vcpus",
        "gpus",
    ).distinct()


def join_vm_rates(groups: DataFrame, keyed_rates: DataFrame) -> DataFrame:
    """Inner join of VM groups to per-key rate aggregates on run, name and region (exact text)."""
    cond = (
        (groups["run_id"] == keyed_rates["run_id"])
        & (groups["name"] == keyed_rates["arm_sku_name"])
        & (groups["location"] == keyed_rates["arm_region_name"])
    )
    return groups.join(keyed_rates, cond, "inner").select(
        groups["run_id"], *[groups[c] for c in PRICING_GROUP], *[keyed_rates[m] for m in MEASURES]
    )


def vm_pricing(run_ids: DataFrame, vms: DataFrame, rates: DataFrame) -> DataFrame:
    """The VM price comparison of the runs in ``run_ids`` (unordered; see :func:`order_pricing`).

    ``run_ids`` is a small frame of run ids, normally the finished runs.
    """
    done = run_ids.select("run_id")
    priced_keys = price_pivot(
        rates.join(done, "run_id", "left_semi").where(
            F.col("arm_sku_name").isNotNull() & F.col("arm_region_name").isNotNull()
        )
    )
    groups = vm_groups(vms.join(done, "run_id", "left_semi"))
    return join_vm_rates(groups, priced_keys)


def compat_columns(pricing: DataFrame) -> DataFrame:
    """The comparison with legacy columns: the GPU count stored as decimal
    ``instance_storage`` in place of ``gpus``."""
    cols = [
        F.col("gpus").cast("decimal(24,10)").alias("instance_storage") if c == "gpus" else F.col(c)
        for c in pricing.columns
    ]
    return pricing.select(*cols)


def order_pricing(pricing: DataFrame, *first: str) -> DataFrame:
    """Presentation order: the ``first`` columns, if any, then location and name, ascending in binary order.

    Spark sorts ranges of rows in parallel, so this holds for tables of any size.
    """
    return pricing.orderBy(*first, F.col("location").asc_nulls_last(), F.col("name").asc_nulls_last())


def sku_region_prices(rates: DataFrame) -> DataFrame:
    """The twelve measures per run, machine size and region, listed in the catalogue or not."""
    named = rates.where(F.col("arm_sku_name").isNotNull() & (F.col("arm_sku_name") != ""))
    pivot = price_pivot(named, count_rates=True)
    return pivot.select(*RATE_KEY, "rates", *MEASURES)


def vm_rate_matches(run_ids: DataFrame, vms: DataFrame, rates: DataFrame) -> DataFrame:
    """Per VM group of the given runs: joined rates, rates feeding a measure, and whether it is priced.

    A VM record repeated k times counts its rates k times.  Rates are counted per
    key map-side first, so no VM-rate pairs are ever materialised.
    """
    done = run_ids.select("run_id")
    values = measure_values()
    has_price = F.lit(False)
    for m in MEASURES:
        has_price = has_price | values[m].isNotNull()
    per_key = (
        rates.join(done, "run_id", "left_semi")
        .where(F.col("arm_sku_name").isNotNull() & F.col("arm_region_name").isNotNull())
        .groupBy(*RATE_KEY)
        .agg(
            F.count(F.lit(1)).alias("_rates"),
            F.count_if(feeds_any_measure()).alias("_priced"),
            F.max(has_price).alias("_has_price"),
        )
    )
    groups = (
        vms.join(done, "run_id", "left_semi")
        .groupBy(
            "run_id",
            "name",
            F.col("locations").alias("location"),
            F.col("memorygb").alias("instance_memory"),
            "vcpus",
            "gpus",
        )
        .agg(F.count(F.lit(1)).alias("_records"))
    )
    cond = (
        (groups["run_id"] == per_key["run_id"])
        & (groups["name"] == per_key["arm_sku_name"])
        & (groups["location"] == per_key["arm_region_name"])
    )
    joined = groups.join(per_key, cond, "left")
    return joined.select(
        groups["run_id"],
        *[groups[c] for c in PRICING_GROUP],
        (F.coalesce(per_key["_rates"], F.lit(0)) * groups["_records"]).alias("matched_rates"),
        (F.coalesce(per_key["_priced"], F.lit(0)) * groups["_records"]).alias("priced_rates"),
        F.coalesce(per_key["_has_price"], F.lit(False)).alias("has_price"),
    )

"""Reports over the SKU catalogue pulls.

All of these read raw ``sku_records`` or the typed SKU tables and aggregate
with partial (map-side) aggregation.  Per-group collections (regions, zones,
memory sizes) are bounded by the catalogue's vocabulary, never by row counts,
and are built from de-duplicated values so a hot group ships small sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.functions.json import (
    first_element,
    is_json_array,
    parse_capabilities,
    parse_location_info,
    parse_restrictions,
)
from pricebook.schemas import SKU_RECORD_COLUMNS


def sku_scan(records: DataFrame, subscription_id: str | DataFrame, resource_type: str) -> DataFrame:
    """SKU records of one subscription and resource type, all runs, columns unchanged.

    ``subscription_id`` is a literal or a one-column frame of subscriptions to
    keep; an unknown subscription or type gives no rows.
    """
    of_type = records.where(F.col("resource_type") == resource_type)
    if isinstance(subscription_id, str):
        picked = of_type.where(F.col("subscription_id") == subscription_id)
    else:
        picked = of_type.join(subscription_id.select("subscription_id"), "subscription_id", "left_semi")
    return picked.select(*SKU_RECORD_COLUMNS)


def latest_run_subscription(runs: DataFrame) -> DataFrame:
    """One-row frame: the subscription of the run with the latest start."""
    return runs.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(1).select("subscription_id")


def sku_capabilities(records: DataFrame) -> DataFrame:
    """One row per capability entry of every record whose capability list is a JSON array."""
    exploded = records.where(is_json_array(F.col("capabilities"))).select(
        "run_id",
        "resource_type",
        "name",
        first_element(F.col("locations")).alias("location"),
        F.posexplode(parse_capabilities(F.col("capabilities"))).alias("ordinal", "entry"),
    )
    return exploded.select(
        "run_id",
        "resource_type",
        "name",
        "location",
        F.col("ordinal").cast("int").alias("ordinal"),
        F.col("entry.name").alias("capability_name"),
        F.col("entry.value").alias("capability_value"),
    )


def capability_catalog(records: DataFrame) -> DataFrame:
    """Per resource type and capability name: how many records carry it, with how many values.

    Each entry knows whether it is the first occurrence of its name in its record
    and whether the name repeats there, so one explode and one aggregate suffice.
    """
    caps = records.where(is_json_array(F.col("capabilities"))).select(
        "run_id", "resource_type", parse_capabilities(F.col("capabilities")).alias("caps")
    )
    with_names = caps.withColumn("names", F.transform("caps", lambda e: e["name"]))
    entries = with_names.select(
        "run_id",
        "resource_type",
        "names",
        F.posexplode("caps").alias("pos", "entry"),
    )
    flagged = entries.select(
        "run_id",
        "resource_type",
        F.col("entry.name").alias("capability_name"),
        F.col("entry.value").alias("value"),
        (F.array_position("names", F.col("entry.name")) == F.col("pos") + 1).alias("first"),
        # The name repeats when its first and last positions differ (last found on the reversed list).
        (
            F.array_position("names", F.col("entry.name")) + F.array_position(F.reverse("names"), F.col("entry.name"))
            != F.size("names") + 1
        ).alias("repeated"),
    ).where(F.col("capability_name").isNotNull())
    return flagged.groupBy("resource_type", "capability_name").agg(
        F.count_if("first").alias("records"),
        F.count_distinct("value").alias("distinct_values"),
        F.count_if(F.col("first") & F.col("repeated")).alias("repeated_in_record"),
        F.min("run_id").alias("first_run"),
        F.max("run_id").alias("last_run"),
    )


def sku_region_coverage(vms: DataFrame) -> DataFrame:
    """Per pull and VM size: the regions offering it."""
    located = vms.where(F.col("locations").isNotNull())
    return located.groupBy("run_id", "name").agg(
        F.count_distinct("locations").alias("regions"),
        F.array_sort(F.collect_set("locations")).alias("region_list"),
        F.count(F.lit(1)).alias("records"),
    )


def catalogue_rollup(vms: DataFrame) -> DataFrame:
    """VM sizes, records and largest vCPU count per pull by family and region, with subtotals."""
    rolled = vms.groupingSets(
        [["run_id", "family", "locations"], ["run_id", "family"], ["run_id"]],
        "run_id",
        "family",
        "locations",
    ).agg(
        F.count_distinct("name").alias("sizes"),
        F.count(F.lit(1)).alias("records"),
        F.max("vcpus").alias("max_vcpus"),
        F.grouping("family").alias("_g_family"),
        F.grouping("locations").alias("_g_location"),
    )
    level = (
        F.when(F.col("_g_family") == 1, F.lit("all"))
        .when(F.col("_g_location") == 1, F.lit("family"))
        .otherwise(F.lit("family_location"))
    )
    return rolled.select(
        "run_id",
        level.alias("level"),
        "family",
        F.col("locations").alias("location"),
        "sizes",
        "records",
        "max_vcpus",
    )


def host_capacity_by_region(hosts: DataFrame) -> DataFrame:
    """Per pull and region: dedicated host types and their largest vCPU and core counts."""
    located = hosts.withColumn("location", first_element(F.col("locations")))
    return located.groupBy("run_id", "location").agg(
        F.count_distinct("name").alias("host_types"),
        F.max("vcpus").alias("max_vcpus"),
        F.max("cores").alias("max_cores"),
        F.count_distinct(F.when(F.col("supportsautoplacement"), F.col("name"))).alias("autoplacement_types"),
    )


def disk_performance_per_gib(disks: DataFrame) -> DataFrame:
    """IOPS and bandwidth per GiB of maximum size, per distinct disk spec of each pull."""
    keys = ["run_id", "name", "size", "maxsizegib", "maxiops", "maxbandwidthmbps"]
    sized = disks.where(F.col("maxsizegib") > 0)
    grouped = sized.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return grouped.select(
        *keys,
        (F.col("maxiops").cast("double") / F.col("maxsizegib").cast("double")).alias("iops_per_gib"),
        (F.col("maxbandwidthmbps").cast("double") / F.col("maxsizegib").cast("double")).alias("mbps_per_gib"),
        "rows",
    )


def zone_coverage(vms: DataFrame) -> DataFrame:
    """Per pull, VM size and region: the availability zones offered there."""
    located = vms.where(F.col("locations").isNotNull())
    info = parse_location_info(F.col("locationinfo"))
    here = F.filter(info, lambda e: F.lower(e["location"]) == F.lower(F.col("locations")))
    zones = F.array_sort(F.array_distinct(F.flatten(F.transform(here, lambda e: F.coalesce(e["zones"], F.array())))))
    per_row = located.select(
        "run_id",
        "name",
        F.col("locations").alias("location"),
        F.coalesce(zones, F.array().cast("array<string>")).alias("_zones"),
    )
    grouped = per_row.groupBy("run_id", "name", "location").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_zones")))).alias("zone_list"),
        F.count(F.lit(1)).alias("records"),
    )
    return grouped.select(
        "run_id", "name", "location", F.size("zone_list").alias("zones"), "zone_list", "records"
    )


def restricted_skus(records: DataFrame) -> DataFrame:
    """SKU restrictions per subscription: blocked values (regions or zones) with type and reason."""
    parsed = records.where(F.json_array_length(F.col("restrictions")) > 0).select(
        "run_id",
        "subscription_id",
        "resource_type",
        "name",
        F.explode(parse_restrictions(F.col("restrictions"))).alias("r"),
    )
    values = parsed.select(
        "run_id",
        "subscription_id",
        "resource_type",
        "name",
        F.col("r.type").alias("restriction_type"),
        F.col("r.reasonCode").alias("reason_code"),
        F.coalesce(F.col("r.restrictionInfo.zones"), F.array().cast("array<string>")).alias("_zones"),
        F.explode("r.values").alias("restricted_value"),
    )
    keys = ["run_id", "subscription_id", "resource_type", "name", "restriction_type", "reason_code", "restricted_value"]
    return values.groupBy(*keys).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_zones")))).alias("zones")
    )


def conflicting_vm_specs(vms: DataFrame) -> DataFrame:
    """VM sizes listed more than once in a pull for one region with different specs."""
    grouped = vms.groupBy("run_id", "name", F.col("locations").alias("location")).agg(
        F.count_distinct(F.struct("memorygb", "vcpus", "gpus")).alias("specs"),
        F.array_sort(F.collect_set("memorygb")).alias("memory_values"),
        F.count(F.lit(1)).alias("records"),
    )
    return grouped.where(F.col("specs") > 1)


def retirement_calendar(runs: DataFrame, records: DataFrame, vms: DataFrame) -> DataFrame:
    """Announced VM retirements in each subscription's latest pull, with regions still offered."""
    pulled = runs.join(records.select("run_id").distinct(), "run_id", "left_semi")
    latest = Window.partitionBy("subscription_id").orderBy(F.col("started_at").desc(), F.col("run_id").desc())
    latest_runs = pulled.withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") == 1).select(
        "run_id", "subscription_id"
    )
    retiring = vms.where(F.col("retirementdateutc").isNotNull()).join(latest_runs, "run_id")
    return retiring.groupBy("name", "retirementdateutc").agg(
        F.count_distinct("locations").alias("regions"),
        F.count_distinct("subscription_id").alias("subscriptions"),
    ).select(
        "name",
        "retirementdateutc",
        F.trunc("retirementdateutc", "month").alias("retire_month"),
        "regions",
        "subscriptions",
    )


def region_case_mismatches(rates: DataFrame, vms: DataFrame) -> DataFrame:
    """Region codes that miss the exact price join only by letter case or surrounding spaces."""
    values = (
        rates.where(F.col("arm_region_name").isNotNull())
        .select(F.lit("rates").alias("source"), F.col("arm_region_name").alias("value"))
        .unionByName(
            vms.where(F.col("locations").isNotNull()).select(
                F.lit("catalogue").alias("source"), F.col("locations").alias("value")
            )
        )
    )
    counted = values.groupBy("source", "value").agg(F.count(F.lit(1)).alias("rows"))
    canonical = (
        counted.where(F.col("value") == F.lower(F.trim(F.col("value"))))
        .select(F.col("value").alias("canonical"))
        .distinct()
    )
    odd = counted.where(F.col("value") != F.lower(F.trim(F.col("value"))))
    return odd.join(canonical, F.lower(F.trim(odd["value"])) == canonical["canonical"]).select(
        "source", "value", "canonical", "rows"
    )


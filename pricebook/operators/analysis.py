"""Analyses of the VM price comparison and of the rates behind it.

Everything here starts from ``vm_pricing`` rows (one row per run and pricing
group) or from typed rates, and uses aggregates and windows whose partitions
are a run and region or a run and size.  Top-k ranking uses ``row_number() <=
k``, which Spark limits per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebook.functions.rules import classify_os, rate_flags, sku_token_count
from pricebook.schemas import DECIMAL, PRICING_GROUP

GROUP = ("run_id", *PRICING_GROUP)
OSES = ("linux", "windows")
COMMITMENTS = ("savings_price_1_year", "savings_price_3_years", "reservation_1_year", "reservation_3_years")


def _ratio(num: Column, den: Column) -> Column:
    return num.cast("double") / den.cast("double")


def cheapest_region_per_size(pricing: DataFrame) -> DataFrame:
    """Per run and VM size: the region with the lowest Linux on-demand price, and the spread."""
    priced = pricing.where(F.col("linux_on_demand_cost").isNotNull())
    cheapest = F.min(F.struct(F.col("linux_on_demand_cost"), F.col("location")))
    grouped = priced.groupBy("run_id", "name").agg(
        cheapest.alias("_cheapest"),
        F.count_distinct("location").alias("regions_priced"),
        F.max("linux_on_demand_cost").alias("_max"),
    )
    return grouped.select(
        "run_id",
        "name",
        F.col("_cheapest.location").alias("location"),
        F.col("_cheapest.linux_on_demand_cost").alias("price"),
        "regions_priced",
        (F.col("_max") - F.col("_cheapest.linux_on_demand_cost")).cast(DECIMAL).alias("price_spread"),
    )


def by_os(pricing: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Unpivot the Linux and Windows measures into one row per group and OS."""
    rows = F.array(
        *[
            F.struct(F.lit(os_).alias("os"), *[F.col(f"{os_}_{src}").alias(dst) for dst, src in fields.items()])
            for os_ in OSES
        ]
    )
    return pricing.select(*GROUP, F.explode(rows).alias("_o")).select(*GROUP, "_o.*")


def spot_discount(pricing: DataFrame) -> DataFrame:
    """How much cheaper spot is than on-demand per pricing group and OS."""
    per_os = by_os(pricing, {"on_demand": "on_demand_cost", "spot": "spot_cost"})
    both = per_os.where((F.col("on_demand") > 0) & F.col("spot").isNotNull())
    return both.select(*GROUP, "os", "on_demand", "spot", (F.lit(1.0) - _ratio(F.col("spot"), F.col("on_demand"))).alias("discount"))


def windows_premium(pricing: DataFrame) -> DataFrame:
    """Hourly surcharge of Windows over Linux on-demand per pricing group."""
    both = pricing.where(F.col("linux_on_demand_cost").isNotNull() & F.col("windows_on_demand_cost").isNotNull())
    premium = (F.col("windows_on_demand_cost") - F.col("linux_on_demand_cost")).cast(DECIMAL)
    return both.select(
        *GROUP,
        premium.alias("premium"),
        F.when(F.col("vcpus") != 0, _ratio(premium, F.col("vcpus"))).alias("premium_per_vcpu"),
    )


def best_commitment_option(pricing: DataFrame) -> DataFrame:
    """Per pricing group and OS: the cheapest committed hourly price and its saving over on-demand."""
    per_os = by_os(pricing, {"on_demand": "on_demand_cost", **{c: c for c in COMMITMENTS}})
    options = F.array(
        *[F.struct(F.col(c).alias("hourly"), F.lit(i).alias("rank"), F.lit(c).alias("option")) for i, c in enumerate(COMMITMENTS)]
    )
    best = F.array_min(F.filter(options, lambda o: o["hourly"].isNotNull()))
    chosen = per_os.select(*GROUP, "os", "on_demand", best.alias("_best")).where(F.col("_best").isNotNull())
    return chosen.select(
        *GROUP,
        "os",
        F.col("_best.option").alias("option"),
        F.col("_best.hourly").alias("hourly"),
        "on_demand",
        F.when(F.col("on_demand") != 0, F.lit(1.0) - _ratio(F.col("_best.hourly"), F.col("on_demand"))).alias("saving"),
    )


def cheapest_per_vcpu_top10(pricing: DataFrame, k: int = 10) -> DataFrame:
    """Per run and region: the k VM groups with the lowest Linux on-demand price per vCPU."""
    priced = pricing.where(F.col("linux_on_demand_cost").isNotNull() & (F.col("vcpus") > 0)).withColumn(
        "per_vcpu", _ratio(F.col("linux_on_demand_cost"), F.col("vcpus"))
    )
    order = Window.partitionBy("run_id", "location").orderBy(
        "per_vcpu", "name", "instance_memory", F.col("gpus").asc_nulls_first()
    )
    ranked = priced.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(*GROUP, "per_vcpu", F.col("rank").cast("int").alias("rank"))


def region_price_index(pricing: DataFrame) -> DataFrame:
    """Per run and region: mean ratio of a size's price there to its cheapest region's price."""
    priced = pricing.where(F.col("linux_on_demand_cost") > 0)
    here = priced.groupBy("run_id", "location", "name").agg(F.min("linux_on_demand_cost").alias("price"))
    size_min = priced.groupBy("run_id", "name").agg(F.min("linux_on_demand_cost").alias("size_min"))
    return here.join(size_min, ["run_id", "name"]).groupBy("run_id", "location").agg(
        F.count_distinct("name").alias("sizes"),
        F.avg(_ratio(F.col("price"), F.col("size_min"))).alias("price_index"),
    )


def gpu_price_per_gpu(pricing: DataFrame) -> DataFrame:
    """GPU VM groups by hourly on-demand price per GPU, ranked within run and region."""
    gpu = pricing.where(
        (F.col("gpus") > 0) & (F.col("linux_on_demand_cost").isNotNull() | F.col("windows_on_demand_cost").isNotNull())
    ).select(
        *GROUP,
        _ratio(F.col("linux_on_demand_cost"), F.col("gpus")).alias("linux_per_gpu"),
        _ratio(F.col("windows_on_demand_cost"), F.col("gpus")).alias("windows_per_gpu"),
    )
    order = Window.partitionBy("run_id", "location").orderBy(F.col("linux_per_gpu").asc_nulls_last())
    return gpu.withColumn("rank_in_region", F.rank().over(order).cast("int"))


def on_demand_price_model(pricing: DataFrame) -> DataFrame:
    """Fit ln(Linux on-demand price) on ln(vCPUs), ln(memory) and GPUs; predict every sized group.

    Ordinary least squares through Spark ML's normal-equation solver: the 4 x 4
    Gram matrix is summed across the cluster and only it reaches the driver.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    sized = pricing.where((F.col("vcpus") > 0) & (F.col("instance_memory") > 0)).select(
        *GROUP,
        "linux_on_demand_cost",
        F.log(F.col("vcpus").cast("double")).alias("_ln_vcpus"),
        F.log(F.col("instance_memory").cast("double")).alias("_ln_memory"),
        F.coalesce(F.col("gpus"), F.lit(0)).cast("double").alias("_gpus"),
    )
    features = VectorAssembler(inputCols=["_ln_vcpus", "_ln_memory", "_gpus"], outputCol="_features")
    training = features.transform(
        sized.where(F.col("linux_on_demand_cost") > 0).withColumn(
            "_label", F.log(F.col("linux_on_demand_cost").cast("double"))
        )
    )
    model = LinearRegression(
        featuresCol="_features", labelCol="_label", solver="normal", regParam=0.0, standardization=False
    ).fit(training)
    b = model.coefficients.toArray().tolist()
    fitted = F.lit(model.intercept) + F.lit(b[0]) * F.col("_ln_vcpus") + F.lit(b[1]) * F.col("_ln_memory") + F.lit(
        b[2]
    ) * F.col("_gpus")
    predicted = F.exp(fitted)
    return sized.select(
        *GROUP,
        predicted.alias("predicted"),
        F.col("linux_on_demand_cost").alias("actual"),
        _ratio(F.col("linux_on_demand_cost"), predicted).alias("ratio"),
    )


def rate_offer_flags(rates: DataFrame) -> DataFrame:
    """Every rate tagged with the measures it can feed (OS aside) and its OS."""
    flags = rate_flags()
    return rates.select(
        "page_id",
        "item_no",
        "run_id",
        classify_os(F.col("product_name")).alias("os"),
        sku_token_count(F.col("sku_name")).cast("int").alias("sku_tokens"),
        flags["on_demand_cost"].alias("is_on_demand"),
        flags["spot_cost"].alias("is_spot"),
        flags["savings_price_1_year"].alias("has_savings_1_year"),
        flags["savings_price_3_years"].alias("has_savings_3_years"),
        flags["reservation_1_year"].alias("is_reservation_1_year"),
        flags["reservation_3_years"].alias("is_reservation_3_years"),
    )


def vms_without_rates(finished: DataFrame, vms: DataFrame, rates: DataFrame) -> DataFrame:
    """Catalogue VM sizes and regions of finished runs that no rate of the run matches."""
    pairs = (
        vms.join(finished.select("run_id"), "run_id", "left_semi")
        .select("run_id", "name", F.col("locations").alias("location"))
        .distinct()
    )
    keys = rates.select("run_id", "arm_sku_name", "arm_region_name").distinct()
    exact = (
        (pairs["run_id"] == keys["run_id"])
        & (pairs["name"] == keys["arm_sku_name"])
        & (pairs["location"] == keys["arm_region_name"])
    )
    unmatched = pairs.join(keys, exact, "left_anti")
    near_keys = keys.select(
        F.col("run_id").alias("_run"),
        F.lower(F.trim("arm_sku_name")).alias("_sku"),
        F.lower(F.trim("arm_region_name")).alias("_region"),
    ).distinct()
    near = (
        (unmatched["run_id"] == near_keys["_run"])
        & (F.lower(F.trim(unmatched["name"])) == near_keys["_sku"])
        & (F.lower(F.trim(unmatched["location"])) == near_keys["_region"])
    )
    return unmatched.join(near_keys, near, "left").select(
        "run_id", "name", "location", F.col("_run").isNotNull().alias("near_match")
    )


def rates_without_vms(finished: DataFrame, vms: DataFrame, rates: DataFrame) -> DataFrame:
    """Priced VM sizes and regions of finished runs that the run's catalogue pull lacks."""
    vm_rates = rates.join(finished.select("run_id"), "run_id", "left_semi").where(
        (F.col("service_name") == "Virtual Machines") & F.col("arm_sku_name").isNotNull() & (F.col("arm_sku_name") != "")
    )
    counted = vm_rates.groupBy("run_id", "arm_sku_name", "arm_region_name").agg(F.count(F.lit(1)).alias("rates"))
    listed = vms.select("run_id", "name", "locations").distinct()
    cond = (
        (counted["run_id"] == listed["run_id"])
        & (counted["arm_sku_name"] == listed["name"])
        & (counted["arm_region_name"] == listed["locations"])
    )
    return counted.join(listed, cond, "left_anti")


def approx_distinct_meters(rates: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per run and service family: an estimate of distinct meters (HyperLogLog++) and exact rows."""
    listed = rates.where(F.col("meter_id").isNotNull())
    return listed.groupBy("run_id", "service_family").agg(
        F.approx_count_distinct("meter_id", rsd).cast("double").alias("meters"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_price_quantiles(rates: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per run and service: estimated median, 90th and 99th percentile hourly consumption price."""
    hourly = rates.where(
        (F.col("type") == "Consumption") & (F.col("unit_of_measure") == "1 Hour") & F.col("unit_price").isNotNull()
    )
    q = F.percentile_approx("unit_price", [0.5, 0.9, 0.99], accuracy)
    grouped = hourly.groupBy("run_id", "service_name").agg(F.count(F.lit(1)).alias("items"), q.alias("_q"))
    return grouped.select(
        "run_id",
        "service_name",
        "items",
        F.col("_q")[0].cast(DECIMAL).alias("p50"),
        F.col("_q")[1].cast(DECIMAL).alias("p90"),
        F.col("_q")[2].cast(DECIMAL).alias("p99"),
    )

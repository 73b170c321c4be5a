"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a lazy DataFrame.

``data_dir`` holds the raw refresh inputs (``refresh_runs``, ``sku_records``,
``price_pages`` and ``price_items`` as Parquet).  Every job reads those tables,
so its work grows with them; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.operators import analysis, catalogue, corrections, crawl, planning, pricing, purchasing, rates as rate_ops, sizes, sku_tables, versions
from pricebook.plans import refresh
from pricebook.plans.runs import complete_crawl_runs, finished_runs
from pricebook.schemas import VIRTUAL_MACHINES
from pricebook.sources import tables as src


# -- typed tables -------------------------------------------------------------------------------

def virtual_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed VM SKU table of every run."""
    return sku_tables.virtual_machines(src.sku_records(spark, data_dir))


def disks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed disk SKU table of every run."""
    return sku_tables.disks(src.sku_records(spark, data_dir))


def hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed dedicated host SKU table of every run."""
    return sku_tables.hosts(src.sku_records(spark, data_dir))


def availability_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability set SKU table of every run."""
    return sku_tables.availability_sets(src.sku_records(spark, data_dir))


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot SKU table of every run."""
    return sku_tables.snapshots(src.sku_records(spark, data_dir))


def sku_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKU records the typed tables cannot load, with their reasons."""
    return sku_tables.sku_quarantine(src.sku_records(spark, data_dir))


def rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rates of every accepted status-200 page of every run."""
    return rate_ops.rates(src.price_pages(spark, data_dir), src.price_items(spark, data_dir))


def rejected_price_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status-200 pages the rate load rejects, with the rules they break."""
    return rate_ops.rejected_price_pages(src.price_pages(spark, data_dir), src.price_items(spark, data_dir))


# -- price comparison ---------------------------------------------------------------------------

def _finished(spark: SparkSession, data_dir: str) -> DataFrame:
    return finished_runs(src.refresh_runs(spark, data_dir))


def _rates_of(spark: SparkSession, data_dir: str, run_ids: DataFrame, keep_copies: bool = False) -> DataFrame:
    """Rates of the given runs only: their pages are picked before items are shuffled."""
    pages = src.price_pages(spark, data_dir).join(run_ids.select("run_id"), "run_id", "left_semi")
    return rate_ops.rates(pages, src.price_items(spark, data_dir), keep_copies)


def vm_pricing(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Twelve hourly prices per VM size and region, for every finished run.

    With a ``warehouse``, the verdicts on pages are kept there, and only pages that are new are checked.
    """
    done, inputs = _finished(spark, data_dir), refresh.raw_inputs(spark, data_dir)
    verdicts = refresh.stored_verdicts(spark, inputs, warehouse) if warehouse else None
    pages = inputs["price_pages"].join(done.select("run_id"), "run_id", "left_semi")
    rates = rate_ops.rates(pages, inputs["price_items"], keep_copies=True, verdicts=verdicts)
    return pricing.vm_pricing(done, virtual_machines(spark, data_dir), rates)


def sku_region_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve hourly prices per priced machine size and region, for every run."""
    return pricing.sku_region_prices(rates(spark, data_dir))


def vm_rate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per VM group: joined rates, rates feeding a measure, and whether it is priced."""
    done = _finished(spark, data_dir)
    return pricing.vm_rate_matches(done, virtual_machines(spark, data_dir), _rates_of(spark, data_dir, done))


def cheapest_region_per_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per finished run and VM size: the region with the lowest Linux on-demand price."""
    return analysis.cheapest_region_per_size(vm_pricing(spark, data_dir))


def spot_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot discount over on-demand per pricing group and OS."""
    return analysis.spot_discount(vm_pricing(spark, data_dir))


def windows_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows surcharge over Linux on-demand per pricing group."""
    return analysis.windows_premium(vm_pricing(spark, data_dir))


def best_commitment_option(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest committed hourly price per pricing group and OS."""
    return analysis.best_commitment_option(vm_pricing(spark, data_dir))


def cheapest_per_vcpu_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten cheapest VM groups per vCPU in each region and finished run."""
    return analysis.cheapest_per_vcpu_top10(vm_pricing(spark, data_dir))


def region_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's Linux on-demand prices against the cheapest region per size."""
    return analysis.region_price_index(vm_pricing(spark, data_dir))


def gpu_price_per_gpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-demand price per GPU of GPU VM groups, ranked within region."""
    return analysis.gpu_price_per_gpu(vm_pricing(spark, data_dir))


def on_demand_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-linear model of Linux on-demand price from VM specs, with predictions and ratios."""
    priced = refresh.written_once(vm_pricing(spark, data_dir), "priced-machines")  # read by the fit and by the predictions
    return analysis.on_demand_price_model(priced)


def rate_offer_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rate tagged with the measures it can feed."""
    return analysis.rate_offer_flags(rates(spark, data_dir))


def vms_without_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue VM sizes and regions no rate of the run matches."""
    done = _finished(spark, data_dir)
    return analysis.vms_without_rates(done, virtual_machines(spark, data_dir), _rates_of(spark, data_dir, done))


def rates_without_vms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced VM sizes and regions the run's catalogue pull lacks."""
    done = _finished(spark, data_dir)
    return analysis.rates_without_vms(done, virtual_machines(spark, data_dir), _rates_of(spark, data_dir, done))


def approx_distinct_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct meters per crawl and service family."""
    return analysis.approx_distinct_meters(rates(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated hourly price quantiles per crawl and service."""
    return analysis.approx_price_quantiles(rates(spark, data_dir))


# -- catalogue reports --------------------------------------------------------------------------

def sku_scan(spark: SparkSession, data_dir: str, subscription_id: str | None = None, resource_type: str = VIRTUAL_MACHINES) -> DataFrame:
    """SKU records of one subscription and type; by default the latest run's subscription and VMs."""
    records = src.sku_records(spark, data_dir)
    sub = subscription_id or catalogue.latest_run_subscription(src.refresh_runs(spark, data_dir))
    return catalogue.sku_scan(records, sub, resource_type)


def sku_capabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per capability entry of every SKU record."""
    return catalogue.sku_capabilities(src.sku_records(spark, data_dir))


def capability_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capability names per resource type, with frequency and value counts."""
    return catalogue.capability_catalog(src.sku_records(spark, data_dir))


def sku_region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions offering each VM size per pull."""
    return catalogue.sku_region_coverage(virtual_machines(spark, data_dir))


def catalogue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """VM sizes and vCPUs per family and region with subtotals, per pull."""
    return catalogue.catalogue_rollup(virtual_machines(spark, data_dir))


def host_capacity_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dedicated host types and capacity per region and pull."""
    return catalogue.host_capacity_by_region(hosts(spark, data_dir))


def disk_performance_per_gib(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disk IOPS and bandwidth per GiB of maximum size."""
    return catalogue.disk_performance_per_gib(disks(spark, data_dir))


def zone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability zones of each VM size per region and run."""
    return catalogue.zone_coverage(virtual_machines(spark, data_dir))


def restricted_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKU restrictions per subscription, by blocked value."""
    return catalogue.restricted_skus(src.sku_records(spark, data_dir))


def conflicting_vm_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """VM sizes listed twice in one pull and region with different specs."""
    return catalogue.conflicting_vm_specs(virtual_machines(spark, data_dir))


def retirement_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announced VM retirements in each subscription's latest pull."""
    return catalogue.retirement_calendar(
        src.refresh_runs(spark, data_dir), src.sku_records(spark, data_dir), virtual_machines(spark, data_dir)
    )


def region_case_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region codes that miss the exact join only by case or spaces."""
    return catalogue.region_case_mismatches(rates(spark, data_dir), virtual_machines(spark, data_dir))


# -- crawl audits -------------------------------------------------------------------------------

def run_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished, stopped and restarted runs per subscription, with durations."""
    return crawl.run_duration_stats(src.refresh_runs(spark, data_dir))


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: fetches, last page, completeness, items, rejected and empty pages."""
    return crawl.crawl_completeness(
        src.refresh_runs(spark, data_dir),
        src.price_pages(spark, data_dir),
        src.price_items(spark, data_dir),
        rejected_price_pages(spark, data_dir),
    )


def stopped_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that stopped early and the restart that took their slot."""
    return crawl.stopped_runs(src.refresh_runs(spark, data_dir), src.price_pages(spark, data_dir))


def refresh_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh attempts that could not commit, with the reasons."""
    return crawl.refresh_failures(
        src.refresh_runs(spark, data_dir), src.sku_records(spark, data_dir), src.price_pages(spark, data_dir)
    )


def retried_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page positions whose fetch failed and was retried."""
    return crawl.retried_pages(src.price_pages(spark, data_dir))


def duplicate_price_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meters listed more than once within one crawl."""
    return crawl.duplicate_price_items(src.price_pages(spark, data_dir), src.price_items(spark, data_dir))


def pagination_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page boundaries where the next page repeats the previous page's last item."""
    return crawl.pagination_overlaps(src.price_pages(spark, data_dir), src.price_items(spark, data_dir))


def late_pages(spark: SparkSession, data_dir: str, threshold_seconds: float = 3600.0) -> DataFrame:
    """Pages that landed long after they were fetched, and how many later pages overtook them."""
    return crawl.late_pages(src.price_pages(spark, data_dir), threshold_seconds)


def future_effective_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates whose effective date lies after the day their page was fetched."""
    return crawl.future_effective_dates(src.price_pages(spark, data_dir), rates(spark, data_dir))


def savings_plan_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumption rates by savings-plan order and terms."""
    return crawl.savings_plan_layouts(rates(spark, data_dir))


def price_effective_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from a price's effective date to its first observation, per service."""
    return crawl.price_effective_lag(src.price_pages(spark, data_dir), rates(spark, data_dir))


# -- history and change tracking ----------------------------------------------------------------

def _complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_crawl_runs(
        src.refresh_runs(spark, data_dir), src.price_pages(spark, data_dir), src.sku_records(spark, data_dir)
    )


def pricing_changes(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Price measures that changed between a subscription's consecutive finished runs, from the stored history."""
    return versions.pricing_changes(src.refresh_runs(spark, data_dir), refresh.vm_pricing_history(spark, data_dir, warehouse))


def daily_price_index(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Daily Linux on-demand price index per region, from the stored history."""
    return versions.daily_price_index(refresh.vm_pricing_history(spark, data_dir, warehouse))


def meter_price_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each meter's unit price across crawls."""
    return versions.meter_price_versions(src.refresh_runs(spark, data_dir), rates(spark, data_dir))


def meter_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meters added or removed between consecutive complete crawls."""
    return versions.meter_churn(_complete(spark, data_dir), rates(spark, data_dir))


def vm_catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """VM sizes and regions appearing or vanishing between a subscription's pulls."""
    return versions.vm_catalog_diff(
        src.refresh_runs(spark, data_dir), src.sku_records(spark, data_dir), virtual_machines(spark, data_dir)
    )


def vm_spec_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each VM size's spec per region."""
    return versions.vm_spec_versions(src.refresh_runs(spark, data_dir), virtual_machines(spark, data_dir))


def spot_price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement of spot prices across crawls."""
    return versions.spot_price_volatility(src.refresh_runs(spark, data_dir), rates(spark, data_dir))


def price_history_by_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unit price that every crawl saw for each meter."""
    runs = src.refresh_runs(spark, data_dir)
    return versions.price_history_by_meter(runs, _rates_of(spark, data_dir, runs, keep_copies=True))


def snapshot_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published prices that pages landing after their run's end have added or raised."""
    ends = src.refresh_runs(spark, data_dir).where("finished_at is not null").select("run_id", "finished_at")
    pages, items = src.price_pages(spark, data_dir).join(ends, "run_id"), src.price_items(spark, data_dir)
    late, in_time = pages.where("received_at > finished_at"), pages.where("received_at <= finished_at")
    late_rates, published = (rate_ops.rates(p.drop("finished_at"), items, keep_copies=True) for p in (late, in_time))
    return corrections.snapshot_corrections(late, late_rates, published, virtual_machines(spark, data_dir))


# -- planning -----------------------------------------------------------------------------------

def deployable_vm_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each subscription can deploy now, with prices and usable zones."""
    latest, vms = planning.latest_finished_runs(src.refresh_runs(spark, data_dir)), virtual_machines(spark, data_dir)
    prices = pricing.vm_pricing(latest, vms, _rates_of(spark, data_dir, latest, keep_copies=True))
    return planning.deployable_vm_prices(latest, vms, prices)


def retirement_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cheapest staying size that can take the place of each retiring one."""
    vms = virtual_machines(spark, data_dir).join(_finished(spark, data_dir).select("run_id"), "run_id", "left_semi")
    return planning.retirement_replacements(vms, vm_pricing(spark, data_dir))


def best_value_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines for which no other offers at least as much for at most the same price, per region and OS."""
    return purchasing.best_value_sizes(refresh.written_once(vm_pricing(spark, data_dir), "priced-machines"))


def commitment_plan(spark: SparkSession, data_dir: str, usage: DataFrame) -> DataFrame:
    """How many machines to commit to per fleet and price of the latest finished run.

    ``usage`` has one row ``fleet, used_at`` for every machine and hour that it runs.
    """
    order = [F.col("started_at").desc(), F.col("run_id").desc()]
    latest = _finished(spark, data_dir).orderBy(*order).limit(1)
    prices = pricing.vm_pricing(latest, virtual_machines(spark, data_dir), _rates_of(spark, data_dir, latest, keep_copies=True))
    return purchasing.commitment_plan(usage, analysis.best_commitment_option(prices))


def purchase_backtest(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """What one machine would have cost under each purchase option, from the stored history."""
    return purchasing.purchase_backtest(src.refresh_runs(spark, data_dir), refresh.vm_pricing_history(spark, data_dir, warehouse))


def disk_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price of every managed disk size per region and redundancy, for every finished run."""
    done = _finished(spark, data_dir)
    return purchasing.disk_pricing(done, disks(spark, data_dir), _rates_of(spark, data_dir, done, keep_copies=True))


# -- stored tables ------------------------------------------------------------------------------

def refresh_run(spark: SparkSession, data_dir: str, warehouse: str | None = None, run_id: int | None = None) -> DataFrame:
    """Refresh the latest (or given) run into the warehouse and return its pricing snapshot."""
    return refresh.refresh_run(spark, data_dir, warehouse, run_id)


def vm_pricing_history(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Snapshot every finished run into the stored history and return it."""
    return refresh.vm_pricing_history(spark, data_dir, warehouse)


def ensure_tables(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Create the stored tables of a data folder's warehouse when absent."""
    return refresh.ensure_tables(spark, warehouse or refresh.default_warehouse(spark, data_dir))


def current_rates_upsert(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge every complete crawl into the stored current-rate table and return it."""
    return refresh.current_rates_upsert(spark, data_dir, warehouse)


def storage_cleanup(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Refresh every run, drop what later refreshes replaced, and count the rows of the stored tables."""
    return refresh.storage_cleanup(spark, data_dir, warehouse)


def replay_rejected_pages(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the sound items of rejected pages apart from the rates, and return the prices they add or raise."""
    return refresh.replay_rejected_pages(spark, data_dir, warehouse)


# -- VM size lineage and similarity -------------------------------------------------------------

def parent_size_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top of each VM size's parent-size chain, with its depth."""
    return sizes.parent_size_roots(virtual_machines(spark, data_dir))


def similar_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three VM sizes nearest to each size in vCPUs, memory and GPUs."""
    return sizes.similar_sizes(virtual_machines(spark, data_dir))


def vm_size_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """VM sizes grouped into shape clusters by k-means."""
    return sizes.vm_size_clusters(virtual_machines(spark, data_dir))


# -- compatibility views --------------------------------------------------------------------------

def disks_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disk table with the legacy shifted capability bindings, for side-by-side checks."""
    return sku_tables.disks(src.sku_records(spark, data_dir), compat=True)


def virtual_machines_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """VM table reading the network-interface count under its legacy key."""
    return sku_tables.virtual_machines(src.sku_records(spark, data_dir), compat=True)


def vm_pricing_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price comparison with the legacy columns (GPU count as decimal instance_storage)."""
    return pricing.compat_columns(vm_pricing(spark, data_dir))

"""What late or rejected price pages change in the VM price comparison.

Every measure is a maximum, so further pages can only add or raise prices.  Both reports therefore
aggregate the few further rates on their own and compare them with the prices of the same machine
sizes and regions; the comparison as a whole is never built twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.operators.pricing import RATE_KEY, price_pivot, vm_groups
from pricebook.operators.rates import checked_items, page_verdicts, typed_rates
from pricebook.schemas import MEASURES, PRICING_GROUP, RATES_COLUMNS


def _measure_rows(rates: DataFrame, *extra: str) -> DataFrame:
    """One row per run, machine size, region and measure with a price."""
    keys = [*RATE_KEY, *extra]
    named = rates.where(F.col("arm_sku_name").isNotNull() & F.col("arm_region_name").isNotNull())
    return price_pivot(named, tuple(keys)).unpivot(keys, list(MEASURES), "measure", "value").where("value is not null")


def _raised(more: DataFrame, rates: DataFrame, vms: DataFrame, before: str, after: str, *extra: str) -> DataFrame:
    """Rows of ``more`` (per key and measure, with ``value``) above what ``rates`` give, per pricing group."""
    keys = more.select(*RATE_KEY).distinct()
    known = _measure_rows(rates.join(keys, list(RATE_KEY), "left_semi")).withColumnRenamed("value", "_known")
    raised = more.join(known, [*RATE_KEY, "measure"], "left").where("_known is null or _known < value")
    raised = raised.withColumnsRenamed({"arm_sku_name": "name", "arm_region_name": "location"})
    return vm_groups(vms).join(raised, ["run_id", "name", "location"]).select(
        "run_id", *PRICING_GROUP, "measure", F.col("_known").alias(before), F.col("value").alias(after), *extra
    )


def snapshot_corrections(late_pages: DataFrame, late_rates: DataFrame, published_rates: DataFrame, vms: DataFrame) -> DataFrame:
    """Prices that pages landing after a run's end have added or raised, and when the right one was known.

    ``late_rates`` come from ``late_pages``, ``published_rates`` from the pages that landed in time.
    """
    landed = late_rates.join(late_pages.select("page_id", "received_at"), "page_id")
    best = _measure_rows(landed, "received_at").groupBy(*RATE_KEY, "measure").agg(
        F.max("value").alias("value"),
        F.min_by("received_at", F.struct(-F.col("value"), "received_at")).alias("corrected_at"),
    )
    return _raised(best, published_rates, vms, "published_value", "corrected_value", "corrected_at")


def rejected_page_items(pages: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Items of rejected pages: the sound ones as typed rates, and the bad ones with the rules they break."""
    rejected = page_verdicts(pages, items).where("_rejected").select("page_id")
    found = checked_items(pages, items.join(rejected, "page_id", "left_semi")).distinct()
    rules = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in ("bad_date", "bad_number", "long_text")]))
    bad = found.where("bad").withColumn("reasons", rules).drop("bad", "bad_date", "bad_number", "long_text")
    return typed_rates(found.where("not bad")).select(*RATES_COLUMNS), bad


def replayed_prices(replayed_rates: DataFrame, rates: DataFrame, vms: DataFrame) -> DataFrame:
    """Prices that the sound items of rejected pages would add or raise."""
    return _raised(_measure_rows(replayed_rates), rates, vms, "loaded_value", "replayed_value")

"""Typed rates from the fetched retail price list.

Every status-200 page fetch contributes its items.  A page is rejected whole
when any of its items holds a number text that is not a decimal number, an
effective date that does not start with a valid ``yyyy-mm-dd`` date, or a text
longer than its column's limit.  Accepted pages become one typed rates row per
item position: an item repeated with the same ``page_id`` and ``item_no`` (a
page delivered twice) counts once.

Plan: repeated positions (identical copies) collapse in a partial hash
aggregate before any item is shuffled, the page verdicts are a partial aggregate per
page, and accepted positions are joined to their page.  Nothing gathers a
whole page, so a page (or a group of copies) holding a large share of all
items never lands in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.functions.text import is_bad_decimal, leading_date, midnight_of, parse_decimal
from pricebook.schemas import (
    RATE_NUMBER_COLUMNS,
    RATE_TEXT_LIMITS,
    RATES_COLUMNS,
    SAVINGS_PLAN_TERM_LIMIT,
)


def _any(flags: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, flags, F.lit(False))


def item_checks(get=F.col) -> dict[str, Column]:
    """Per price item: bad_number, bad_date and long_text flags (never NULL).

    ``get`` maps an item field name to its Column: ``F.col`` for flat item rows,
    or ``lambda f: item[f]`` for an item struct inside an array (so a whole page
    can be judged row-locally with ``exists``).
    """
    plan = get("savings_plan")
    bad_plan_number = F.exists(
        plan, lambda e: is_bad_decimal(e["unit_price"]) | is_bad_decimal(e["retail_price"])
    )
    bad_number = _any(
        [is_bad_decimal(get(c)) for c in RATE_NUMBER_COLUMNS] + [F.coalesce(bad_plan_number, F.lit(False))]
    )
    esd = get("effective_start_date")
    bad_date = esd.isNotNull() & leading_date(esd).isNull()
    long_plan_term = F.exists(plan, lambda e: F.length(e["term"]) > SAVINGS_PLAN_TERM_LIMIT)
    long_text = _any(
        [F.coalesce(F.length(get(c)) > n, F.lit(False)) for c, n in RATE_TEXT_LIMITS]
        + [F.coalesce(long_plan_term, F.lit(False))]
    )
    return {"bad_number": bad_number, "bad_date": bad_date, "long_text": long_text}


def item_is_bad(item: Column) -> Column:
    """True when an item struct breaks any rate rule."""
    checks = item_checks(lambda f: item[f])
    return checks["bad_number"] | checks["bad_date"] | checks["long_text"]


def checked_items(pages: DataFrame, items: DataFrame) -> DataFrame:
    """Items of status-200 pages with their run and per-item check flags."""
    checks = item_checks()
    flagged = items.select(
        "*",
        *[v.alias(k) for k, v in checks.items()],
    ).withColumn("bad", F.col("bad_number") | F.col("bad_date") | F.col("long_text"))
    ok_pages = pages.where(F.col("status") == 200).select("page_id", "run_id")
    return flagged.join(ok_pages, "page_id")


def typed_rates(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed rate columns of flat item rows that carry their page's run_id.

    ``extra`` names further columns to pass through unchanged (after the rate columns).
    """
    plan = F.col("savings_plan")
    slot3, slot1 = F.get(plan, 0), F.get(plan, 1)
    return df.select(
        "run_id",
        "page_id",
        "item_no",
        "currency_code",
        parse_decimal(F.col("tier_minimum_units")).alias("tier_minimum_units"),
        "reservation_term",
        parse_decimal(F.col("retail_price")).alias("retail_price"),
        parse_decimal(F.col("unit_price")).alias("unit_price"),
        "arm_region_name",
        "location",
        midnight_of(F.col("effective_start_date")).alias("effective_start_date"),
        "meter_id",
        "meter_name",
        "product_id",
        "sku_id",
        "product_name",
        "sku_name",
        "service_name",
        "service_id",
        "service_family",
        "unit_of_measure",
        "type",
        "is_primary_meter_region",
        "arm_sku_name",
        parse_decimal(slot3["unit_price"]).alias("savings_plan_unit_price_3y"),
        parse_decimal(slot3["retail_price"]).alias("savings_plan_retail_price_3y"),
        slot3["term"].alias("savings_plan_term_3y"),
        parse_decimal(slot1["unit_price"]).alias("savings_plan_unit_price_1y"),
        parse_decimal(slot1["retail_price"]).alias("savings_plan_retail_price_1y"),
        slot1["term"].alias("savings_plan_term_1y"),
        *extra,
    )


def page_verdicts(pages: DataFrame, items: DataFrame) -> DataFrame:
    """One row per status-200 page: its run and whether any of its items breaks a rule.

    A partial (map-side) aggregate, so even a page holding a large share of all
    items ships one row per task.  Pages without items are never rejected.
    """
    checks = item_checks()
    bad = checks["bad_number"] | checks["bad_date"] | checks["long_text"]
    per_page = items.groupBy("page_id").agg(F.max(bad).alias("_rejected"))
    ok_pages = pages.where(F.col("status") == 200).select("page_id", "run_id")
    return ok_pages.join(per_page, "page_id", "left").select(
        "page_id", "run_id", F.coalesce(F.col("_rejected"), F.lit(False)).alias("_rejected")
    )


def rates(pages: DataFrame, items: DataFrame, keep_copies: bool = False, verdicts: DataFrame | None = None) -> DataFrame:
    """One typed rates row per item position of every accepted status-200 page.

    Repeated positions are copies (rows equal in page and position are equal in
    every column), so they are dropped with a hash aggregate over the whole row
    that runs partially map-side: copies collapse before they are shuffled; each page's verdict comes from
    a small per-page aggregate and is joined back (broadcast when the page table
    is small, otherwise a shuffle join that adaptive execution splits if one
    page is very large).  Items are first restricted to the given status-200
    pages, so loading one run reads only that run's items past the scan.  No
    step ever gathers a whole page into one group.  ``keep_copies`` leaves the
    copies in, for uses that only take maxima: then items aren't shuffled here.
    ``verdicts`` (``page_id, rejected``) spares the checks; then columns that the
    use doesn't need are never read.
    """
    ok_pages = pages.where(F.col("status") == 200).select("page_id", "run_id")
    on_ok_pages = items.join(ok_pages.select("page_id"), "page_id", "left_semi")
    positions = on_ok_pages if keep_copies else on_ok_pages.distinct()
    if verdicts is None:
        accepted = page_verdicts(ok_pages.withColumn("status", F.lit(200)), on_ok_pages).where(~F.col("_rejected"))
    else:
        accepted = ok_pages.join(verdicts.where("rejected"), "page_id", "left_anti")
    return typed_rates(positions.join(accepted.select("page_id", "run_id"), "page_id")).select(*RATES_COLUMNS)


def rejected_price_pages(pages: DataFrame, items: DataFrame) -> DataFrame:
    """Every status-200 page the rate load rejects, with the rules it breaks.

    ``items`` counts distinct positions, ``bad_items`` the positions breaking a
    rule.  A partial aggregate per page keeps the shuffle to one row per page
    per task.
    """
    checked = checked_items(pages, items)
    per_page = checked.groupBy("page_id").agg(
        F.count_distinct("item_no").alias("items"),
        F.count_distinct(F.when(F.col("bad"), F.col("item_no"))).alias("bad_items"),
        F.max("bad_number").alias("bad_number"),
        F.max("bad_date").alias("bad_date"),
        F.max("long_text").alias("long_text"),
    )
    rejected = per_page.where(F.col("bad_number") | F.col("bad_date") | F.col("long_text"))
    page_info = pages.where(F.col("status") == 200).select("page_id", "run_id", "page_no")
    return rejected.join(page_info, "page_id").select(
        "page_id", "run_id", "page_no", "items", "bad_items", "bad_number", "bad_date", "long_text"
    )

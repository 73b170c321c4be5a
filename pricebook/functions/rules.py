"""Price classification rules of the VM price comparison.

A rate row feeds a price measure when it passes that measure's rule.  The
rules are deliberately literal: matching is case-sensitive and untrimmed, the
operating system comes from the last word of the product name, and a spot
offer is recognised by its SKU name.  Rules overlap, so one rate can feed
several measures (on-demand and both savings-plan columns, for example).
A NULL input makes a rule false, so that rate contributes no price.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricebook.schemas import DECIMAL, MEASURES

# Hours spread over by a reservation of each term.
HOURS_PER_YEAR = 8760
RESERVATION_HOURS = {"1 Year": HOURS_PER_YEAR, "3 Years": 3 * HOURS_PER_YEAR}


def sku_token_count(sku_name: Column) -> Column:
    """Pieces of ``sku_name`` split at white-space runs; an edge space adds an empty piece."""
    return F.size(F.split(sku_name, r"\s+"))


def classify_os(product_name: Column) -> Column:
    """``linux`` for products ending in ``Series`` or ``Basic``, ``windows`` for ``Windows``, else NULL."""
    return (
        F.when(product_name.endswith("Series") | product_name.endswith("Basic"), F.lit("linux"))
        .when(product_name.endswith("Windows"), F.lit("windows"))
    )


def _true(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def is_on_demand(type_: Column, sku_name: Column, tokens: Column) -> Column:
    """Consumption rate whose SKU name has one piece, or two pieces and no ``Spot`` ending."""
    return _true(
        (type_ == "Consumption") & ((tokens == 1) | ((tokens == 2) & ~sku_name.endswith("Spot")))
    )


def is_spot(type_: Column, sku_name: Column, tokens: Column) -> Column:
    """Consumption rate whose SKU name ends in ``Spot`` or has exactly three pieces."""
    return _true((type_ == "Consumption") & (sku_name.endswith("Spot") | (tokens == 3)))


def has_savings(type_: Column, term: Column, expected: str) -> Column:
    """Consumption rate whose savings-plan slot carries the expected term."""
    return _true((type_ == "Consumption") & (term == expected))


def is_reservation(type_: Column, reservation_term: Column, expected: str) -> Column:
    """Reservation rate of the expected term (``1 Year`` or ``3 Years``)."""
    return _true((type_ == "Reservation") & (reservation_term == expected))


def reservation_hourly(unit_price: Column, term: str) -> Column:
    """Whole-term reservation price spread over the term's hours, rounded to 10 decimals."""
    hours = F.lit(RESERVATION_HOURS[term]).cast("decimal(10,0)")
    return F.round(unit_price / hours, 10).cast(DECIMAL)


def rate_flags() -> dict[str, Column]:
    """The six offer flags of a rates row, keyed by measure suffix, OS not included."""
    type_, sku, tokens = F.col("type"), F.col("sku_name"), sku_token_count(F.col("sku_name"))
    return {
        "on_demand_cost": is_on_demand(type_, sku, tokens),
        "savings_price_1_year": has_savings(type_, F.col("savings_plan_term_1y"), "1 Year"),
        "savings_price_3_years": has_savings(type_, F.col("savings_plan_term_3y"), "3 Years"),
        "reservation_1_year": is_reservation(type_, F.col("reservation_term"), "1 Year"),
        "reservation_3_years": is_reservation(type_, F.col("reservation_term"), "3 Years"),
        "spot_cost": is_spot(type_, sku, tokens),
    }


def measure_values() -> dict[str, Column]:
    """Per rates row, each of the twelve measures' candidate value (NULL when the rule fails).

    The maximum of these over a group of rates is the group's measure.
    """
    flags = rate_flags()
    value = {
        "on_demand_cost": F.col("unit_price"),
        "savings_price_1_year": F.col("savings_plan_unit_price_1y"),
        "savings_price_3_years": F.col("savings_plan_unit_price_3y"),
        "reservation_1_year": reservation_hourly(F.col("unit_price"), "1 Year"),
        "reservation_3_years": reservation_hourly(F.col("unit_price"), "3 Years"),
        "spot_cost": F.col("unit_price"),
    }
    os_ = classify_os(F.col("product_name"))
    out = {}
    for measure in MEASURES:
        os_name, suffix = measure.split("_", 1)
        out[measure] = F.when(_true(os_ == os_name) & flags[suffix], value[suffix]).cast(DECIMAL)
    return out


def feeds_any_measure() -> Column:
    """True when the rate passes some measure rule (value may be NULL), OS included."""
    os_ = classify_os(F.col("product_name"))
    any_flag = F.lit(False)
    for flag in rate_flags().values():
        any_flag = any_flag | flag
    return os_.isNotNull() & any_flag

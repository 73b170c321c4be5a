"""Properties of the loading rules: repeats and re-paging change nothing; parsers agree with Python."""

from __future__ import annotations

from datetime import date
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricebook.functions.text import parse_date, parse_decimal, parse_int
from pricebook.operators import pricing, rates
from pricebook.plans.runs import finished_runs
from pricebook.sources import tables as src


def _comparison(spark, data_dir, pages, items):
    runs = src.refresh_runs(spark, data_dir)
    from pricebook.plans import jobs

    return pricing.vm_pricing(finished_runs(runs), jobs.virtual_machines(spark, data_dir), rates.rates(pages, items))


def test_repeated_pages_change_nothing(spark, sf001):
    pages, items = src.price_pages(spark, sf001), src.price_items(spark, sf001)
    base = _comparison(spark, sf001, pages, items)
    doubled = _comparison(spark, sf001, pages, items.unionByName(items))
    assert base.exceptAll(doubled).count() == 0 and doubled.exceptAll(base).count() == 0


def test_repaging_changes_nothing(spark, sf001):
    """Moving every item of a page to a new page of the same run gives the same comparison."""
    pages, items = src.price_pages(spark, sf001), src.price_items(spark, sf001)
    base = _comparison(spark, sf001, pages, items)
    offset = 10**12
    moved_pages = pages.withColumn("page_id", F.col("page_id") + offset)
    moved_items = items.withColumn("page_id", F.col("page_id") + offset)
    repaged = _comparison(spark, sf001, moved_pages, moved_items)
    assert base.exceptAll(repaged).count() == 0 and repaged.exceptAll(base).count() == 0


def _py_decimal(text):
    try:
        value = Decimal(text)
    except InvalidOperation:
        return None
    if not value.is_finite() or text != text.strip() or any(c in text for c in "_ ") or text.lower().startswith(("nan", "inf", "+inf", "-inf")):
        return None
    quantized = value.quantize(Decimal("1e-10"))
    return quantized if abs(quantized) < Decimal(10) ** 14 else None


number_text = st.one_of(
    st.decimals(allow_nan=False, allow_infinity=False, places=4, min_value=-10**6, max_value=10**6).map(str),
    st.from_regex(r"[+-]?[0-9]{1,6}(\.[0-9]{0,5})?([eE][+-]?[0-9])?", fullmatch=True),
    st.sampled_from(["N/A", "", "0,096", ".5", "5.", "1e", "--1", "1.2.3"]),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(number_text, min_size=1, max_size=20))
def test_decimal_parser_agrees_with_python(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_decimal(F.col("t")).alias("d")).collect()
    for r in rows:
        assert r["d"] == _py_decimal(r["t"]), r["t"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.integers(-2**31, 2**31 - 1).map(str), st.integers(2**31, 2**40).map(str), st.sampled_from(["1.5", "", "x", "+7", "-0"])), min_size=1, max_size=20))
def test_int_parser_accepts_32_bit_whole_numbers(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_int(F.col("t")).alias("i")).collect()
    for r in rows:
        try:
            expected = int(r["t"]) if r["t"].lstrip("+-").isdigit() else None
        except ValueError:
            expected = None
        if expected is not None and not -(2**31) <= expected < 2**31:
            expected = None
        assert r["i"] == expected, r["t"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.dates(min_value=date(1900, 1, 1), max_value=date(2100, 12, 31)), min_size=1, max_size=10))
def test_both_date_styles_parse_to_the_same_day(spark, days):
    texts = [(d.isoformat(), f"{d.month}/{d.day}/{d.year}") for d in days]
    rows = spark.createDataFrame(texts, "iso string, us string").select(
        parse_date(F.col("iso")).alias("a"), parse_date(F.col("us")).alias("b")
    ).collect()
    assert [(r["a"], r["b"]) for r in rows] == [(d, d) for d in days]


def test_every_record_is_loaded_or_quarantined(spark, odd):
    from pricebook.operators import sku_tables
    from pricebook.schemas import SKU_SPECS

    records = src.sku_records(spark, odd)
    quarantined = {r["resource_type"]: r["n"] for r in sku_tables.sku_quarantine(records).groupBy("resource_type").agg(F.count(F.lit(1)).alias("n")).collect()}
    for table, spec in SKU_SPECS.items():
        source = records.where(F.col("resource_type") == spec.resource_type).count()
        loaded = sku_tables.build_sku_table(records, spec).count()
        assert loaded + quarantined.get(spec.resource_type, 0) == source, table

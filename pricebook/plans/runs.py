"""Which refresh runs a job should use.

A run is *finished* when it has a ``finished_at``.  Its crawl is *complete*
when the successful fetch of the highest page number it fetched carries no
next-page link; a refresh additionally needs the run's SKU pull.  These sets
are tiny (one row per run), so joining them to the large tables costs a
broadcast of a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finished_runs(runs: DataFrame) -> DataFrame:
    """run_id, subscription_id and started_at of runs that finished."""
    return runs.where(F.col("finished_at").isNotNull()).select("run_id", "subscription_id", "started_at")


def crawl_status(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Per run: pages_ok, failed_fetches, last_page_no and whether the crawl reached its end."""
    per_run = pages.groupBy("run_id").agg(
        F.count_if(F.col("status") == 200).alias("pages_ok"),
        F.count_if(F.col("status") != 200).alias("failed_fetches"),
        F.max("page_no").alias("last_page_no"),
    )
    last_ok = (
        pages.where((F.col("status") == 200) & F.col("next_page_link").isNull())
        .select("run_id", F.col("page_no").alias("_end_page_no"))
        .distinct()
    )
    status = runs.select("run_id").join(per_run, "run_id", "left")
    ended = status.join(
        last_ok,
        (status["run_id"] == last_ok["run_id"]) & (status["last_page_no"] == last_ok["_end_page_no"]),
        "left",
    )
    return ended.select(
        status["run_id"],
        F.coalesce(status["pages_ok"], F.lit(0)).alias("pages_ok"),
        F.coalesce(status["failed_fetches"], F.lit(0)).alias("failed_fetches"),
        status["last_page_no"],
        F.col("_end_page_no").isNotNull().alias("complete"),
    )


def items_of_pages(pages: DataFrame, items: DataFrame) -> DataFrame:
    """``items`` within the range of ids of ``pages``.

    Page ids grow from crawl to crawl, so the scan of one run's items skips the files and row groups of
    the others.  Items of other pages may remain; joins on the page drop them.
    """
    low, high = pages.agg(F.min("page_id"), F.max("page_id")).first()
    return items.where(F.lit(False)) if low is None else items.where(F.col("page_id").between(low, high))


def complete_crawl_runs(runs: DataFrame, pages: DataFrame, records: DataFrame) -> DataFrame:
    """run_id, subscription_id and started_at of runs with a complete crawl and a SKU pull."""
    complete = crawl_status(runs, pages).where(F.col("complete")).select("run_id")
    with_skus = records.select("run_id").distinct()
    return (
        runs.join(complete, "run_id", "left_semi")
        .join(with_skus, "run_id", "left_semi")
        .select("run_id", "subscription_id", "started_at")
    )

"""Readers for the raw refresh inputs stored as Parquet tables.

A data folder holds one Parquet dataset per input: ``refresh_runs``,
``sku_records``, ``price_pages`` and ``price_items`` (a dataset is a file or a
folder of files named ``<table>.parquet``).  Readers return lazy DataFrames, so
Catalyst prunes columns and pushes filters down into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REFRESH_RUNS = "refresh_runs"
SKU_RECORDS = "sku_records"
PRICE_PAGES = "price_pages"
PRICE_ITEMS = "price_items"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read one input dataset of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def refresh_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REFRESH_RUNS)


def sku_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SKU_RECORDS)


def price_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRICE_PAGES)


def price_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRICE_ITEMS)

"""Each query with reference SQL equals DuckDB's answer over the same tables."""

from __future__ import annotations

import decimal
import glob
import os
from collections import Counter
from pathlib import Path

import duckdb
import pytest

import pricebook
from pricebook.plans import jobs

SQL_FILES = sorted(Path(pricebook.__file__).parent.glob("*/*.sql"))


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _duckdb(data_dir: str, sql: str) -> Counter:
    con = duckdb.connect()
    for f in glob.glob(f"{data_dir}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda p: p.stem)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, sql_file, folder):
    data_dir = f"{data_root}/{folder}"
    expected = _duckdb(data_dir, sql_file.read_text())
    got = Counter(tuple(_norm(v) for v in row) for row in getattr(jobs, sql_file.stem)(spark, data_dir).collect())
    assert got == expected

"""Stored tables: refresh replaces as a set, the history keeps one snapshot per run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pricebook.plans import jobs, refresh
from pricebook.plans.runs import complete_crawl_runs
from pricebook.sinks import warehouse as wh


def test_refresh_twice_keeps_one_snapshot(spark, sf001, scratch):
    first = jobs.refresh_run(spark, sf001, warehouse=scratch).collect()
    n = len(first)
    assert n > 0 and len({r["run_id"] for r in first}) == 1
    again = jobs.refresh_run(spark, sf001, warehouse=scratch)
    assert again.count() == n
    history = wh.read_history(spark, scratch, refresh.schemas.VM_PRICING_HISTORY_SCHEMA)
    assert history.count() == n
    assert wh.read_current(spark, scratch, "vm_pricing").count() == n
    stamps = wh.read_current(spark, scratch, "rates").select("run_timestamp").distinct().collect()
    assert len(stamps) == 1 and stamps[0][0] == first[0]["run_timestamp"]


def test_incomplete_run_changes_nothing(spark, sf001, scratch):
    runs = spark.read.parquet(f"{sf001}/refresh_runs.parquet")
    stopped = runs.where(F.col("finished_at").isNull()).select("run_id").first()
    jobs.refresh_run(spark, sf001, warehouse=scratch)
    before = wh.current_version(spark, scratch)
    if stopped is not None:
        out = jobs.refresh_run(spark, sf001, warehouse=scratch, run_id=stopped["run_id"])
        assert out.count() == 0
    assert wh.current_version(spark, scratch) == before


def test_history_rerun_replaces(spark, sf001, scratch):
    a = jobs.vm_pricing_history(spark, sf001, warehouse=scratch).count()
    b = jobs.vm_pricing_history(spark, sf001, warehouse=scratch).count()
    assert a == b == jobs.vm_pricing(spark, sf001).count()


def test_ensure_tables_leaves_existing_tables(spark, sf001, scratch):
    created = {r["table"]: r["created"] for r in jobs.ensure_tables(spark, sf001, warehouse=scratch).collect()}
    assert len(created) == 8 and all(created.values())
    again = {r["table"]: r["created"] for r in jobs.ensure_tables(spark, sf001, warehouse=scratch).collect()}
    assert not any(again.values())


def test_current_rates_merge_is_idempotent(spark, sf001, scratch):
    a = jobs.current_rates_upsert(spark, sf001, warehouse=scratch)
    rows_a = sorted(map(tuple, a.collect()), key=str)
    b = jobs.current_rates_upsert(spark, sf001, warehouse=scratch)
    assert sorted(map(tuple, b.collect()), key=str) == rows_a
    assert a.select("meter_id").distinct().count() == a.count()


def test_history_appends_only_missing_runs(spark, sf001, scratch):
    jobs.vm_pricing_history(spark, sf001, warehouse=scratch).count()
    parts = sorted(p for p in os.listdir(f"{scratch}/vm_pricing_history") if p.startswith("run_id="))
    stamps = {p: sorted(os.listdir(f"{scratch}/vm_pricing_history/{p}")) for p in parts}
    jobs.vm_pricing_history(spark, sf001, warehouse=scratch).count()
    assert {p: sorted(os.listdir(f"{scratch}/vm_pricing_history/{p}")) for p in parts} == stamps


@pytest.mark.parametrize("step", ["stage_table", "stage_snapshots", "commit_version"])
def test_refresh_failing_at_any_step_changes_nothing(spark, sf0001, scratch, monkeypatch, step):
    jobs.refresh_run(spark, sf0001, warehouse=scratch).count()
    state = lambda: (wh.last_commit(spark, scratch), sorted(map(str, refresh.stored_rows(spark, scratch).collect())))
    before, write, calls = state(), getattr(wh, step), []

    def failing(*args, **kwargs):
        calls.append(step)
        if step != "stage_table" or len(calls) == 4:
            if step == "stage_snapshots":
                write(*args, **kwargs)
            raise RuntimeError("storage unavailable")  # made up for the test: a write that fails midway
        return write(*args, **kwargs)

    monkeypatch.setattr(wh, step, failing)
    with pytest.raises(RuntimeError):
        jobs.refresh_run(spark, sf0001, warehouse=scratch)
    assert calls and state() == before


def test_history_forgets_the_rows_of_a_run_that_has_none_any_more(spark, sf0001, scratch):
    inputs = refresh.raw_inputs(spark, sf0001)
    rows = refresh.pricing_snapshots(inputs)
    runs = [r["run_id"] for r in rows.select("run_id").distinct().collect()]
    for version, df in (("a", rows), ("b", rows.where(F.col("run_id") != runs[0]))):
        wh.commit_version(spark, scratch, None, None, None, {r: (v, 1) for r, v in wh.stage_snapshots(df, scratch, version, runs).items()})
    history = wh.read_history(spark, scratch, refresh.schemas.VM_PRICING_HISTORY_SCHEMA)
    assert {r["run_id"] for r in history.select("run_id").distinct().collect()} == set(runs[1:])


def test_cleanup_removes_only_what_nothing_needs(spark, sf0001, scratch):
    folders = lambda: set(os.listdir(f"{scratch}/versions"))
    jobs.refresh_run(spark, sf0001, warehouse=scratch).count()
    with wh.open_tables(spark, scratch) as tables:
        n, first = tables["rates"].count(), folders()
        for _ in range(2):
            jobs.refresh_run(spark, sf0001, warehouse=scratch).count()
        os.makedirs(f"{scratch}/versions/of-another-process")
        rows = sorted(map(str, refresh.stored_rows(spark, scratch).collect()))
        refresh.clean_storage(spark, scratch)
        assert tables["rates"].count() == n and first < folders() and len(folders()) == 3
    refresh.clean_storage(spark, scratch)
    left = folders()
    assert len(left) == 2 and "of-another-process" in left and not first & left
    assert sorted(map(str, refresh.stored_rows(spark, scratch).collect())) == rows
    refresh.clean_storage(spark, scratch)
    assert folders() == left


def test_page_texts_are_checked_once(spark, sf0001, scratch):
    rows = lambda df: sorted(map(str, df.collect()))
    expected = rows(jobs.vm_pricing(spark, sf0001))
    assert rows(jobs.vm_pricing(spark, sf0001, scratch)) == expected
    again = jobs.vm_pricing(spark, sf0001, scratch)
    plan = again._jdf.queryExecution().executedPlan().toString()
    assert "meter_name" not in plan and "tier_minimum_units" not in plan and rows(again) == expected
    files = os.listdir(f"{scratch}/page_verdicts")
    jobs.vm_pricing(spark, sf0001, scratch)
    assert os.listdir(f"{scratch}/page_verdicts") == files


def _merged_rows(spark, data_dir, warehouse):
    return sorted(map(str, jobs.current_rates_upsert(spark, data_dir, warehouse=warehouse).collect()))


def test_current_rates_merge_only_new_crawls(spark, sf001, scratch, monkeypatch):
    inputs, first = refresh.raw_inputs(spark, sf001), f"{scratch}/first"
    complete = complete_crawl_runs(inputs["refresh_runs"], inputs["price_pages"], inputs["sku_records"])
    latest = complete.orderBy("started_at", "run_id").collect()[-1]["run_id"]
    inputs["refresh_runs"].where(F.col("run_id") != latest).write.parquet(f"{first}/refresh_runs.parquet")
    for name in ("sku_records", "price_pages", "price_items"):
        os.symlink(f"{sf001}/{name}.parquet", f"{first}/{name}.parquet")

    priced = []  # runs whose pages were loaded
    load = refresh.rate_ops.rates
    monkeypatch.setattr(refresh.rate_ops, "rates", lambda pages, *a: priced.append({r["run_id"] for r in pages.select("run_id").distinct().collect()}) or load(pages, *a))
    fewer = _merged_rows(spark, first, f"{scratch}/a")
    both = _merged_rows(spark, sf001, f"{scratch}/a")
    assert priced[1] == {latest} and latest not in priced[0]
    assert _merged_rows(spark, sf001, f"{scratch}/a") == both and len(priced) == 2
    assert _merged_rows(spark, sf001, f"{scratch}/b") == both != fewer
    assert _merged_rows(spark, first, f"{scratch}/a") == fewer  # a crawl that is gone takes its prices along


def test_several_runs_are_refreshed_in_one_commit(spark, sf001, scratch):
    inputs = refresh.raw_inputs(spark, sf001)
    runs = refresh.refresh_runs(spark, inputs, f"{scratch}/all")
    assert len(runs) > 1 and wh.commits(spark, f"{scratch}/all").count() == 1
    for run in runs:
        jobs.refresh_run(spark, sf001, f"{scratch}/each", run)
    state = lambda warehouse: sorted(map(str, refresh.stored_rows(spark, warehouse).collect()))
    assert state(f"{scratch}/all") == state(f"{scratch}/each")

"""The daily refresh: load one run's catalogue pull and price crawl, price it, snapshot it.

:func:`refresh_run` builds every stored table of one run in dependency order
and replaces the previous set only after all of them are written.  Typed
tables are written once and read back by the steps that need them, which cuts
the lineage and keeps each step's plan small.  All tables of a refresh carry
the same run timestamp: the run's start.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook import schemas
from pricebook.operators import corrections, pricing, rates as rate_ops, sku_tables
from pricebook.plans.runs import complete_crawl_runs, finished_runs, items_of_pages
from pricebook.session import scratch_path
from pricebook.sinks import warehouse as wh
from pricebook.sources import json_exports, tables as src

log = logging.getLogger(__name__)

SKU_TABLES = ("availability_sets", "snapshots", "disks", "hosts", "virtual_machines")
STORED_TABLES = (*SKU_TABLES, "rates", "vm_pricing")
QUARANTINE_TABLES = ("sku_quarantine", "rejected_price_pages")


def default_warehouse(spark: SparkSession, data_dir: str) -> str:
    """A warehouse folder for one source data folder, under the session's warehouse directory."""
    base = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{base.rstrip('/')}/pricebook/{key}"


def _stamp(df: DataFrame, run_timestamp) -> DataFrame:
    return df.withColumn("run_timestamp", F.lit(run_timestamp).cast("timestamp_ntz"))


def _with_id(df: DataFrame) -> DataFrame:
    """A surrogate id, unique within one load; nothing joins on it."""
    return df.select(F.monotonically_increasing_id().alias("id"), "*")


def empty_inputs(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "refresh_runs": spark.createDataFrame([], schemas.REFRESH_RUNS_SCHEMA),
        "sku_records": spark.createDataFrame([], schemas.SKU_RECORDS_SCHEMA),
        "price_pages": spark.createDataFrame([], schemas.PRICE_PAGES_SCHEMA),
        "price_items": spark.createDataFrame([], schemas.PRICE_ITEMS_SCHEMA),
    }


def raw_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four input tables of a data folder."""
    return {name: src.read_table(spark, data_dir, name) for name in (src.REFRESH_RUNS, src.SKU_RECORDS, src.PRICE_PAGES, src.PRICE_ITEMS)}


def build_tables(inputs: dict[str, DataFrame], run_ids: DataFrame) -> dict[str, DataFrame]:
    """Every refresh table of the runs in ``run_ids``, lazily, from raw inputs."""
    records = inputs["sku_records"].join(run_ids.select("run_id"), "run_id", "left_semi")
    pages = inputs["price_pages"].join(run_ids.select("run_id"), "run_id", "left_semi")
    items = items_of_pages(pages, inputs["price_items"])
    out = {t: sku_tables.build_sku_table(records, schemas.SKU_SPECS[t]) for t in SKU_TABLES}
    out["rates"] = rate_ops.rates(pages, items)
    out["vm_pricing"] = pricing.vm_pricing(run_ids, out["virtual_machines"], out["rates"])
    out["sku_quarantine"] = sku_tables.sku_quarantine(records)
    out["rejected_price_pages"] = rate_ops.rejected_price_pages(pages, items)
    return out


def empty_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Empty stored tables with their exact schemas, derived from the builders themselves."""
    built = build_tables(empty_inputs(spark), spark.createDataFrame([], "run_id bigint"))
    out = {}
    for t in STORED_TABLES:
        df = _stamp(built[t], None)
        out[t] = _with_id(df) if t != "vm_pricing" else df
    return out


def ensure_tables(spark: SparkSession, warehouse: str) -> DataFrame:
    """Create the eight stored tables when absent; existing tables keep their rows."""
    return wh.ensure_tables(spark, warehouse, empty_tables(spark), schemas.VM_PRICING_HISTORY_SCHEMA)


def _pick_run(runs: DataFrame, run_id: int | None):
    if run_id is None:
        chosen = runs.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(1)
    else:
        chosen = runs.where(F.col("run_id") == run_id)
    rows = chosen.select("run_id", "started_at").collect()
    return rows[0] if rows else None


def _stage_tables(frames: dict[str, DataFrame], warehouse: str, version: str) -> dict[str, DataFrame]:
    """Write independent tables of a version as concurrent Spark jobs, and read them back, which cuts their lineage."""
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        staged = {t: pool.submit(wh.stage_table, df, warehouse, version, t) for t, df in frames.items()}
        paths = {t: done.result() for t, done in staged.items()}
    return {t: df.sparkSession.read.schema(df.schema).parquet(paths[t]) for t, df in frames.items()}


def _store_runs(spark: SparkSession, inputs: dict[str, DataFrame], warehouse: str, runs: list) -> None:
    """Build the tables of ``runs``, replace the stored ones with those of the last run, and add a snapshot of each.

    All runs are built together, so the number of Spark jobs doesn't grow with them.  Of several runs, the
    tables are written to a version of their own first, which the last run's then replace, in one commit.
    """
    last, ids = runs[-1], [r["run_id"] for r in runs]
    starts = spark.createDataFrame([(r["run_id"], r["started_at"]) for r in runs], "run_id bigint, run_timestamp timestamp_ntz")
    stamp = lambda df: df.join(F.broadcast(starts), "run_id").select(*df.columns, "run_timestamp")
    version = wh.new_version(last["run_id"])
    built_in = version if len(runs) == 1 else wh.new_version(None)
    with wh.in_use(*{f"{warehouse.rstrip('/')}/versions/{v}" for v in (version, built_in)}):
        built = build_tables(inputs, starts.select("run_id"))
        frames = {t: _with_id(stamp(built[t])) for t in (*SKU_TABLES, "rates")}
        frames.update({t: stamp(built[t]) for t in QUARANTINE_TABLES})
        staged = _stage_tables(frames, warehouse, built_in)
        priced = stamp(pricing.vm_pricing(starts, staged["virtual_machines"], staged["rates"]))
        staged |= _stage_tables({"vm_pricing": priced}, warehouse, built_in)
        if built_in != version:
            _stage_tables({t: df.where(F.col("run_id") == last["run_id"]) for t, df in staged.items()}, warehouse, version)
        snapshots = wh.stage_snapshots(staged["vm_pricing"], warehouse, version, ids)
        wh.commit_version(spark, warehouse, version, last["run_id"], last["started_at"], {r: (v, None) for r, v in snapshots.items()})


def refresh_run(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, run_id: int | None = None
) -> DataFrame:
    """Refresh one run (default: the latest started) and return its stored pricing snapshot.

    The run's crawl must be complete (its SKU pull exists and the successful
    fetch of its last page has no next link); otherwise nothing is replaced and
    an empty frame is returned.  Rerunning a run replaces its snapshot.
    """
    warehouse, inputs = warehouse or default_warehouse(spark, data_dir), raw_inputs(spark, data_dir)
    run = _pick_run(inputs["refresh_runs"], run_id)
    if run is None:
        log.error("refresh failed: run %s not found", run_id)
        return spark.createDataFrame([], schemas.VM_PRICING_HISTORY_SCHEMA)
    rid = run["run_id"]
    complete = complete_crawl_runs(inputs["refresh_runs"], inputs["price_pages"], inputs["sku_records"])
    if complete.where(F.col("run_id") == rid).limit(1).count() == 0:
        log.error("refresh of run %s failed: crawl incomplete or no SKU pull; tables unchanged", rid)
        return spark.createDataFrame([], schemas.VM_PRICING_HISTORY_SCHEMA)
    _store_runs(spark, inputs, warehouse, [run])
    return wh.read_history(spark, warehouse, schemas.VM_PRICING_HISTORY_SCHEMA, [rid])


def refresh_runs(spark: SparkSession, inputs: dict[str, DataFrame], warehouse: str) -> list[int]:
    """Refresh every run with a complete crawl; returns their ids in the order in which they started.

    The stored tables are then those of the last one.  Other runs are logged and change nothing.
    """
    order = inputs["refresh_runs"].select("run_id", "started_at").orderBy("started_at", "run_id").collect()
    complete = complete_crawl_runs(inputs["refresh_runs"], inputs["price_pages"], inputs["sku_records"])
    complete = {r["run_id"] for r in complete.select("run_id").collect()}
    for run in order:
        if run["run_id"] not in complete:
            log.error("refresh of run %s failed: crawl incomplete or no SKU pull; tables unchanged", run["run_id"])
    runs = list({r["run_id"]: r for r in order if r["run_id"] in complete}.values())
    if runs:
        _store_runs(spark, inputs, warehouse, runs)
    return [r["run_id"] for r in runs]


def refresh_from_exports(spark: SparkSession, runs: DataFrame, exports: str, warehouse: str) -> DataFrame:
    """Refresh every run from exported JSON files, and return their snapshots ordered by run, location and name.

    ``runs`` is the table of refresh runs; ``exports`` is described in :mod:`pricebook.sources.json_exports`.
    The files are parsed once, into Parquet tables under the checkpoint folder; all runs are then
    refreshed from these as from stored inputs.
    """
    records, pages = json_exports.read_sku_exports(spark, f"{exports}/skus"), json_exports.scan_price_pages(spark, f"{exports}/pages")
    nested = written_once(pages, "exports-pages")
    inputs = {
        "refresh_runs": runs,
        "sku_records": written_once(records, "exports-sku-records"),
        "price_pages": nested.drop("items", "page_file"),
        "price_items": written_once(json_exports.items_of_scanned_pages(nested), "exports-price-items"),
    }
    refreshed = refresh_runs(spark, inputs, warehouse)
    history = wh.read_history(spark, warehouse, schemas.VM_PRICING_HISTORY_SCHEMA, refreshed)
    return pricing.order_pricing(history, "run_timestamp", "run_id")


def _scratch(df: DataFrame, name: str) -> str:
    """Write ``df`` under the checkpoint folder; returns its path."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return path


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the checkpoint folder and read back, for plans that use it several times."""
    return df.sparkSession.read.schema(df.schema).parquet(_scratch(df, name))


def clean_storage(spark: SparkSession, warehouse: str) -> None:
    """Merge small files of the current tables, then remove replaced versions and leftovers. No row changes."""
    wh.merge_small_files(spark, warehouse)
    wh.remove_replaced(spark, warehouse)


def stored_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """``table_name, run_id, rows`` of the seven current tables and the history."""
    history = wh.read_history(spark, warehouse, schemas.VM_PRICING_HISTORY_SCHEMA)
    tables = {t: wh.read_current(spark, warehouse, t) for t in STORED_TABLES} | {wh.HISTORY: history}
    counts = [df.groupBy("run_id").agg(F.count("*").alias("rows")).select(F.lit(t).alias("table_name"), "run_id", "rows") for t, df in tables.items()]
    return reduce(DataFrame.union, counts)


def storage_cleanup(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Refresh all runs, clean up behind them, and count what is stored.

    The default warehouse is one of its own, so that tables kept for other uses stay as they are.
    """
    warehouse = warehouse or f"{default_warehouse(spark, data_dir)}-daily"
    if not refresh_runs(spark, raw_inputs(spark, data_dir), warehouse):
        ensure_tables(spark, warehouse)
    clean_storage(spark, warehouse)
    return stored_rows(spark, warehouse)


def stored_verdicts(spark: SparkSession, inputs: dict[str, DataFrame], warehouse: str) -> DataFrame:
    """Which pages the rate load rejects, kept in the warehouse: each page's texts are checked once.

    A page is judged again when it has got more items.  Only page ids are read to find out.
    """
    items = inputs["price_items"]
    counts = items.groupBy("page_id").agg(F.count("*").alias("items"))
    new = counts.join(wh.page_verdicts(spark, warehouse), ["page_id", "items"], "left_anti")
    new = spark.read.schema("page_id bigint, items bigint").parquet(_scratch(new, "new-pages"))
    if not new.isEmpty():
        pages = inputs["price_pages"].join(new, "page_id", "left_semi")
        judged = rate_ops.page_verdicts(pages, items_of_pages(new, items).join(new, "page_id", "left_semi"))
        wh.add_page_verdicts(new.join(judged, "page_id").select("page_id", "items", F.col("_rejected").alias("rejected")), warehouse)
    return wh.page_verdicts(spark, warehouse)


def pricing_snapshots(inputs: dict[str, DataFrame], runs: DataFrame | None = None, verdicts: DataFrame | None = None) -> DataFrame:
    """vm_pricing rows of every finished run (or of ``runs`` among them), stamped with the run's start."""
    done = finished_runs(inputs["refresh_runs"])
    if runs is not None:
        done = done.join(runs.select("run_id"), "run_id", "left_semi")
    records = inputs["sku_records"]
    vms = sku_tables.virtual_machines(records)
    pages = inputs["price_pages"].join(done.select("run_id"), "run_id", "left_semi")
    rates = rate_ops.rates(pages, items_of_pages(pages, inputs["price_items"]), keep_copies=True, verdicts=verdicts)
    priced = pricing.vm_pricing(done, vms, rates)
    stamped = priced.join(done.select("run_id", F.col("started_at").alias("run_timestamp")), "run_id")
    cols = schemas.column_names(schemas.VM_PRICING_HISTORY_SCHEMA)
    return stamped.select(*cols)


def input_digests(inputs: dict[str, DataFrame]) -> DataFrame:
    """``run_id, digest`` of every finished run: a hash over its SKU records, its pages and their item counts.

    Hashes are combined without regard to order, so each task sends one row per run or page.
    """
    done = finished_runs(inputs["refresh_runs"]).select("run_id", "started_at")
    records = inputs["sku_records"]
    skus = records.groupBy("run_id").agg(F.count("*").alias("skus"), F.sum(F.xxhash64(*records.columns).cast("decimal(38,0)")).alias("sku_hash"))
    digest = F.xxhash64("started_at", "skus", "sku_hash", "pages", "page_hash").alias("digest")
    return done.join(skus, "run_id", "left").join(_page_digests(inputs), "run_id", "left").select("run_id", digest)


def _page_digests(inputs: dict[str, DataFrame]) -> DataFrame:
    """``run_id, pages, page_hash``: a hash over each run's pages and their item counts."""
    counts = inputs["price_items"].groupBy("page_id").agg(F.count("*").alias("items"))
    pages = inputs["price_pages"].join(counts, "page_id", "left")
    return pages.groupBy("run_id").agg(F.count("*").alias("pages"), F.bit_xor(F.xxhash64("page_id", "status", "items")).alias("page_hash"))


def vm_pricing_history(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store a snapshot of every finished run and return them.

    Each run's snapshot lands in a folder of its own, and the commit notes a digest of
    the inputs it was built from.  Only runs that are new, or whose inputs have changed
    since (pages can land hours late), are built; other snapshots are not
    touched.  Snapshots of runs that never finished are not returned.
    """
    warehouse = warehouse or default_warehouse(spark, data_dir)
    inputs = raw_inputs(spark, data_dir)
    changed = input_digests(inputs).join(wh.snapshot_inputs(spark, warehouse), ["run_id", "digest"], "left_anti").collect()
    if changed:
        digests = {r["run_id"]: r["digest"] for r in changed}  # one row per run
        runs = spark.createDataFrame(changed, "run_id bigint, digest bigint")
        written = wh.stage_snapshots(pricing_snapshots(inputs, runs, stored_verdicts(spark, inputs, warehouse)), warehouse, wh.new_version(None), digests)
        wh.commit_version(spark, warehouse, None, None, None, {r: (v, digests[r]) for r, v in written.items()})
    finished = [r["run_id"] for r in finished_runs(inputs["refresh_runs"]).select("run_id").collect()]
    return wh.read_history(spark, warehouse, schemas.VM_PRICING_HISTORY_SCHEMA, finished)


CURRENT_RATES = "current_rates"
CURRENT_RATES_SCHEMA = (
    "meter_id string, run_id bigint, arm_sku_name string, arm_region_name string, product_name string, "
    "sku_name string, type string, reservation_term string, unit_price decimal(24,10), "
    "effective_start_date timestamp_ntz, page_id bigint, item_no int, first_seen timestamp_ntz, "
    "last_seen timestamp_ntz, listed_in_latest boolean"
)
MERGED_CRAWLS_SCHEMA = "run_id bigint, started_at timestamp_ntz, digest bigint"


def current_rates_upsert(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge every complete crawl, in run order, into the stored current-rate table, and return it.

    Each version of the table notes the crawls merged into it, with a digest of their pages.  Only the
    items of new crawls are read and merged; without any, the table stays as it is.  If a merged crawl has
    changed or gone, the table is built from all crawls again, since merging can't take a price back.
    """
    from pricebook.operators.versions import CURRENT_RATE_COLUMNS, merge_current_rates

    warehouse = warehouse or default_warehouse(spark, data_dir)
    root = f"{warehouse.rstrip('/')}/{CURRENT_RATES}"
    inputs = raw_inputs(spark, data_dir)
    complete = complete_crawl_runs(inputs["refresh_runs"], inputs["price_pages"], inputs["sku_records"])
    digest = F.xxhash64("started_at", "pages", "page_hash").alias("digest")
    crawls = complete.join(_page_digests(inputs), "run_id").select("run_id", "started_at", digest).collect()  # one row per run

    version = wh.current_version(spark, root)
    merged = wh.read_or_empty(spark, f"{root}/versions/{version}/crawls", MERGED_CRAWLS_SCHEMA).collect() if version else []
    if set(merged) <= set(crawls):
        new = set(crawls) - set(merged)
    else:
        merged, new = [], set(crawls)
    if new or not merged:
        state = wh.read_or_empty(spark, f"{root}/versions/{version}/current", CURRENT_RATES_SCHEMA) if merged else spark.createDataFrame([], CURRENT_RATES_SCHEMA)
        runs = spark.createDataFrame(sorted(new), MERGED_CRAWLS_SCHEMA).select("run_id", "started_at")
        pages = inputs["price_pages"].join(runs, "run_id", "left_semi")
        rates = rate_ops.rates(pages, items_of_pages(pages, inputs["price_items"])).join(runs, "run_id")
        noted = spark.createDataFrame(crawls, MERGED_CRAWLS_SCHEMA)
        version = wh.new_version(None)
        wh.stage_table(merge_current_rates(state, rates, noted), root, version, "current")
        wh.stage_table(noted, root, version, "crawls")
        wh.commit_version(spark, root, version, None, None)
    stored = spark.read.schema(CURRENT_RATES_SCHEMA).parquet(f"{root}/versions/{version}/current")
    return stored.select(*CURRENT_RATE_COLUMNS)


def replay_rejected_pages(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replay rejected price pages without their bad items; returns the prices this adds or raises.

    Each replay writes two tables to a folder of its own that is never committed, so the stored rates and
    prices stay as they are: ``replayed_rates``, and ``quarantined_items`` with the rules they break.
    """
    warehouse, version = warehouse or default_warehouse(spark, data_dir), f"replay-{uuid.uuid4().hex[:12]}"
    pages, items = src.price_pages(spark, data_dir), src.price_items(spark, data_dir)
    sound, bad = corrections.rejected_page_items(pages, items)
    wh.stage_table(bad, warehouse, version, "quarantined_items")
    replayed = spark.read.schema(sound.schema).parquet(wh.stage_table(sound, warehouse, version, "replayed_rates"))
    done = finished_runs(src.refresh_runs(spark, data_dir)).select("run_id")
    loaded = rate_ops.rates(pages.join(done, "run_id", "left_semi"), items, keep_copies=True)
    vms = sku_tables.virtual_machines(src.sku_records(spark, data_dir))
    return corrections.replayed_prices(replayed.join(done, "run_id", "left_semi"), loaded, vms)

"""Structured Streaming jobs over price pages as they land in storage.

Pages land as Parquet files in a landing folder; each row is one page fetch
with its items nested as an array (a page's items always arrive together).
The file source picks up new files in arrival order, and every job keeps its
progress in a checkpoint folder, so a restart resumes after the last committed
micro-batch without losing or repeating pages.

Sinks are exactly-once: each micro-batch is written to a folder named after its
batch id with overwrite, so a batch replayed after a failure replaces its own
output.  Jobs whose state changes over time (windows, latest prices, price
maxima) write the rows each batch updates; readers take the latest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricebook.functions.rules import measure_values
from pricebook.operators import rates as rate_ops
from pyspark.sql.types import LongType, StructType
from pyspark.sql.utils import AnalysisException

from pricebook.schemas import MEASURES, PRICE_ITEMS_SCHEMA, PRICE_PAGES_SCHEMA, PRICING_GROUP

ITEM_FIELDS = PRICE_ITEMS_SCHEMA.split(", ", 1)[1]
LANDED_PAGE_SCHEMA = PRICE_PAGES_SCHEMA + f", items array<struct<item_no int, {ITEM_FIELDS.split(', ', 1)[1]}>>"


def read_landed_pages(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = 1, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """A stream of landed page rows, oldest files first.

    With ``max_files_per_trigger`` None, each batch takes all files that have landed since the last one:
    use it where pages land in many files at once, which have no order among them.  Then
    ``max_bytes_per_trigger`` can bound a batch, and so the memory of its tasks, for jobs that need no order.
    """
    reader = spark.readStream.schema(LANDED_PAGE_SCHEMA)
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def split_pages(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pages, items) frames of landed page rows, in the shape of the raw tables."""
    pages = landed.select(*[c.split(" ")[0] for c in PRICE_PAGES_SCHEMA.split(", ")])
    items = landed.select("page_id", F.explode("items").alias("_i")).select("page_id", "_i.*")
    return pages, items


def accepted_items(landed: DataFrame) -> DataFrame:
    """Flat item rows (with run and fetch time) of landed status-200 pages the rate rules accept.

    A page is judged row-locally with ``exists`` over its item array, so this
    works inside a streaming query without any state.
    """
    ok = landed.where((F.col("status") == 200) & ~F.coalesce(F.exists("items", rate_ops.item_is_bad), F.lit(False)))
    return ok.select("page_id", "run_id", "fetched_at", F.explode("items").alias("_i")).select(
        "page_id", "run_id", "fetched_at", "_i.*"
    )


def accepted_rates(landed: DataFrame) -> DataFrame:
    """Typed rates of accepted landed pages, with each page's fetch time."""
    return rate_ops.typed_rates(accepted_items(landed), extra=("fetched_at",))


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def start_rates_stream(
    landed: DataFrame, target: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append typed rates of accepted pages to ``target``; rejected pages go to ``quarantine``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Two outputs come from one micro-batch: keep it for both instead of reading its files twice.
        batch.persist()
        try:
            pages, items = split_pages(batch)
            rate_ops.rates(pages, items).write.mode("overwrite").parquet(_batch_path(target, batch_id))
            rejected = rate_ops.rejected_price_pages(pages, items)
            rejected.write.mode("overwrite").parquet(_batch_path(quarantine, batch_id))
        finally:
            batch.unpersist()

    writer = landed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _with_batch_id(schema: str | StructType) -> StructType:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return StructType([*struct.fields]).add("batch_id", LongType())


def read_batches(spark: SparkSession, root: str, schema: str | StructType) -> DataFrame:
    """All rows written by a batch sink (without the batch id)."""
    try:
        return spark.read.schema(_with_batch_id(schema)).parquet(root).drop("batch_id")
    except AnalysisException:
        return spark.createDataFrame([], schema)


LOG_ROWS_A_TASK = 500_000  # updates that one task sorts to find the latest


def read_latest(spark: SparkSession, root: str, schema: str, key: list[str]) -> DataFrame:
    """The latest row per key from an update log written by :func:`_log_updates`."""
    try:
        log = spark.read.schema(_with_batch_id(schema)).parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), log.count() // LOG_ROWS_A_TASK + 1)
    log = log.repartition(tasks, *key)
    latest = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    cols = [c for c in log.columns if c != "batch_id"]
    return log.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).select(*cols)


def _log_updates(query_df: DataFrame, root: str, checkpoint: str, output_mode: str, available_now: bool) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(root, batch_id))

    writer = (
        query_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


PAGE_WINDOW_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, pages bigint, failed bigint, runs bigint"


def start_page_arrival_windows(
    landed: DataFrame, target: str, checkpoint: str, lateness: str = "2 hours", available_now: bool = True
) -> StreamingQuery:
    """Hourly fetch counts by fetch time; pages up to ``lateness`` late still count.

    Window state is kept only up to the watermark, so state stays bounded.
    """
    events = landed.select(
        F.col("fetched_at").cast("timestamp").alias("event_time"), "status", "run_id"
    ).withWatermark("event_time", lateness)
    counts = events.groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("status") != 200).alias("failed"),
        F.collect_set("run_id").alias("_runs"),
    )
    shaped = counts.select(
        F.col("window.start").cast("timestamp_ntz").alias("window_start"),
        F.col("window.end").cast("timestamp_ntz").alias("window_end"),
        "pages",
        "failed",
        F.size("_runs").cast("bigint").alias("runs"),
    )
    return _log_updates(shaped, target, checkpoint, "update", available_now)


CURRENT_PRICE_SCHEMA = (
    "meter_id string, page_id bigint, run_id bigint, fetched_at timestamp_ntz, arm_sku_name string, "
    "arm_region_name string, sku_name string, type string, unit_price decimal(24,10), "
    "effective_start_date timestamp_ntz"
)


def start_current_prices(landed: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Latest price of every meter: the item of the latest-fetched page wins, late pages never override."""
    typed = accepted_rates(landed)
    latest = typed.where(F.col("meter_id").isNotNull()).groupBy("meter_id").agg(
        F.max(
            F.struct(
                "fetched_at", "page_id", "item_no", "run_id", "arm_sku_name", "arm_region_name", "sku_name",
                "type", "unit_price", "effective_start_date",
            )
        ).alias("_l")
    )
    shaped = latest.select(
        "meter_id", "_l.page_id", "_l.run_id", "_l.fetched_at", "_l.arm_sku_name", "_l.arm_region_name",
        "_l.sku_name", "_l.type", "_l.unit_price", "_l.effective_start_date",
    )
    return _log_updates(shaped, target, checkpoint, "update", available_now)


VM_PRICING_STREAM_SCHEMA = (
    "run_id bigint, name string, location string, instance_memory decimal(24,10), vcpus int, gpus int, "
    + ", ".join(f"{m} decimal(24,10)" for m in MEASURES)
)


def start_vm_pricing(
    landed: DataFrame, vm_groups: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the VM price comparison up to date as pages land.

    ``vm_groups`` is the static frame of distinct pricing groups of the runs to
    price; pass a stored table (it is read again by every micro-batch).  Each
    landed rate joins its run's groups (a stream-static join) and
    the twelve maxima are kept as streaming state per group; a repeated page
    changes nothing because every measure is a maximum.
    """
    typed = accepted_rates(landed)
    values = measure_values()
    candidates = typed.select(
        F.col("run_id").alias("_run"),
        F.col("arm_sku_name").alias("_sku"),
        F.col("arm_region_name").alias("_region"),
        *[values[m].alias(m) for m in MEASURES],
    )
    cond = (
        (candidates["_run"] == vm_groups["run_id"])
        & (candidates["_sku"] == vm_groups["name"])
        & (candidates["_region"] == vm_groups["location"])
    )
    # Stored groups compress well, so a size-based broadcast could put all of them in every
    # task's memory; a merge join keeps them distributed.
    joined = candidates.join(vm_groups.hint("shuffle_merge"), cond)
    priced = joined.groupBy("run_id", *PRICING_GROUP).agg(*[F.max(m).alias(m) for m in MEASURES])
    return _log_updates(priced, target, checkpoint, "update", available_now)

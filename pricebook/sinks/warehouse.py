"""Stored tables of the refresh and the history of its price comparisons, committed together.

Layout of a warehouse folder (any Hadoop-compatible path, e.g. shared object
storage):

``versions/<version>/<table>/``
    One complete set of replaced tables per successful refresh.
``vm_pricing_history/run_id=<run>/version=<version>/``
    Snapshots of the price comparison.  A snapshot is written once and never
    changed; building a run again adds another version of it.
``_commits/``
    An append-only log.  Each row is a whole manifest: the version of the
    tables, and for every run the version of its snapshot.  All files are
    written before the row that names them, so a refresh that fails at any step
    leaves tables and history as they were, and readers never see a mixture.

Only Spark's own Parquet writer is used; there is no service to run.  One
refresh at a time may commit to a warehouse.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pricebook.schemas import column_names

COMMITS = "_commits"
HISTORY = "vm_pricing_history"
COMMIT_SCHEMA = (
    "version string, run_id bigint, run_timestamp timestamp_ntz, committed_at timestamp_ntz, "
    "snapshots map<bigint,struct<version:string,digest:bigint>>"
)
FILE_BYTES = 128 << 20  # files of stored tables are merged up to this size

_written: set[str] = set()  # folders that this process has written; only these are ever removed
_in_use: Counter[str] = Counter()


def _path(warehouse: str, *parts: str) -> str:
    return "/".join([warehouse.rstrip("/"), *parts])


def new_version(run_id: int | None) -> str:
    """A fresh, unique version name for one refresh attempt."""
    return f"{run_id if run_id is not None else 'empty'}-{uuid.uuid4().hex[:12]}"


def stage_table(df: DataFrame, warehouse: str, version: str, table: str) -> str:
    """Write one table of a version; returns its path.  The version is not current yet."""
    path = _path(warehouse, "versions", version, table)
    _written.add(_path(warehouse, "versions", version))
    df.write.mode("overwrite").parquet(path)
    return path


def stage_snapshots(snapshots: DataFrame, warehouse: str, version: str, runs: Iterable[int]) -> dict[int, str | None]:
    """Write a version of the given runs' snapshots, in order of location and name.

    Returns the version per run, None for a run without rows.  The snapshots are not current yet.
    """
    ordered = snapshots.withColumn("version", F.lit(version))
    ordered = ordered.orderBy("run_id", "version", F.col("location").asc_nulls_last(), F.col("name").asc_nulls_last())
    _written.update(_snapshot_path(warehouse, run, version) for run in runs)
    ordered.write.mode("append").partitionBy("run_id", "version").parquet(history_path(warehouse))
    written = read_or_empty(snapshots.sparkSession, history_path(warehouse), "run_id bigint, version string")
    found = {r["run_id"] for r in written.where(F.col("version") == version).select("run_id").distinct().collect()}
    return {run: version if run in found else None for run in runs}


def commit_version(
    spark: SparkSession, warehouse: str, version: str | None, run_id: int | None, run_timestamp,
    snapshots: dict[int, tuple[str | None, int | None]] | None = None,
) -> None:
    """Make staged tables and snapshots current, all at once, by appending a manifest.

    ``snapshots`` has the version and the digest of the inputs of each run that changes; the other
    runs keep theirs.  Without a ``version`` the tables stay as they are.
    """
    last = last_commit(spark, warehouse)
    kept = dict(last["snapshots"] or {}) if last else {}
    row = [(version or (last and last["version"]), run_id, run_timestamp, datetime.now(timezone.utc).replace(tzinfo=None), kept | (snapshots or {}))]
    spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(_path(warehouse, COMMITS))


PAGE_VERDICTS = "page_verdicts"


def page_verdicts(spark: SparkSession, warehouse: str) -> DataFrame:
    """``page_id, items, rejected``: the stored verdict on each page, with the number of items it was judged by."""
    stored = read_or_empty(spark, _path(warehouse, PAGE_VERDICTS), "page_id bigint, items bigint, rejected boolean")
    return stored.groupBy("page_id").agg(F.max("items").alias("items"), F.max_by("rejected", "items").alias("rejected"))


def add_page_verdicts(verdicts: DataFrame, warehouse: str) -> None:
    """Append verdicts on new pages, or on pages that have got more items since."""
    verdicts.write.mode("append").parquet(_path(warehouse, PAGE_VERDICTS))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``; empty as long as nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def commits(spark: SparkSession, warehouse: str) -> DataFrame:
    """The commit log; empty when nothing was committed yet."""
    return read_or_empty(spark, _path(warehouse, COMMITS), COMMIT_SCHEMA)


def last_commit(spark: SparkSession, warehouse: str) -> Row | None:
    """The manifest that is in force."""
    latest = commits(spark, warehouse).orderBy(F.col("committed_at").desc(), F.col("version").desc()).limit(1).collect()
    return latest[0] if latest else None


def current_version(spark: SparkSession, warehouse: str) -> str | None:
    """Name of the latest committed version of the tables, or None."""
    last = last_commit(spark, warehouse)
    return last["version"] if last else None


def read_current(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """The current version of a replaced table."""
    version = current_version(spark, warehouse)
    if version is None:
        raise FileNotFoundError(f"no committed version in {warehouse}")
    return spark.read.parquet(_path(warehouse, "versions", version, table))


def history_path(warehouse: str) -> str:
    return _path(warehouse, HISTORY)


def _snapshot_path(warehouse: str, run_id: int, version: str) -> str:
    return _path(warehouse, HISTORY, f"run_id={run_id}", f"version={version}")


def snapshot_inputs(spark: SparkSession, warehouse: str) -> DataFrame:
    """``run_id, digest`` of the inputs behind each current snapshot; the digest is null if it wasn't noted."""
    last = last_commit(spark, warehouse)
    noted = [(run, s["digest"]) for run, s in (last["snapshots"] or {}).items()] if last else []
    return spark.createDataFrame(noted, "run_id bigint, digest bigint")


def read_history(spark: SparkSession, warehouse: str, schema: str, runs: Iterable[int] | None = None) -> DataFrame:
    """The current snapshots of all runs, or of ``runs``, columns in ``schema`` order. Other snapshots aren't touched."""
    last = last_commit(spark, warehouse)
    current = dict(last["snapshots"] or {}) if last else {}
    wanted = current if runs is None else set(runs)
    paths = [_snapshot_path(warehouse, run, s["version"]) for run, s in current.items() if run in wanted and s["version"]]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", history_path(warehouse)).parquet(*paths).select(*column_names(schema))


@contextmanager
def in_use(*paths: str) -> Iterator[None]:
    """Spare versions from removal while they are being written or read."""
    _in_use.update(paths)
    try:
        yield
    finally:
        _in_use.subtract(paths)


@contextmanager
def open_tables(spark: SparkSession, warehouse: str) -> Iterator[dict[str, DataFrame]]:
    """The current tables by name; their version is spared while the block runs, whatever is refreshed meanwhile."""
    root = _path(warehouse, "versions", current_version(spark, warehouse) or "none")
    with in_use(root):
        fs, folder = _hadoop(spark, root)
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        yield {name: spark.read.parquet(f"{root}/{name}") for name in names}


def _hadoop(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def remove_replaced(spark: SparkSession, warehouse: str) -> int:
    """Remove what this process has written and no manifest in force names: replaced versions, and what failed
    refreshes and replays left behind.  Returns the number of folders removed.

    Versions in use are spared, and so is everything that other processes have written: whether they
    still need it can't be known here.
    """
    last = last_commit(spark, warehouse)
    current = {_path(warehouse, "versions", last["version"])} if last and last["version"] else set()
    current |= {_snapshot_path(warehouse, run, s["version"]) for run, s in (last["snapshots"] or {}).items() if s["version"]} if last else set()
    own = {p for p in _written if p.startswith(_path(warehouse, ""))}
    gone = [p for p in own - current if not _in_use[p]]
    for path in gone:
        fs, folder = _hadoop(spark, path)
        fs.delete(folder, True)
        _written.discard(path)
    return len(gone)


def merge_small_files(spark: SparkSession, warehouse: str, file_bytes: int = FILE_BYTES) -> bool:
    """Write the current tables anew if they have more files than their size needs. Returns whether that was so.

    The rows stay the same; the tables are replaced as a set, like in a refresh.
    """
    last = last_commit(spark, warehouse)
    if last is None or last["version"] is None:
        return False
    with open_tables(spark, warehouse) as tables:
        needed, files = {}, {}
        for name in tables:
            fs, folder = _hadoop(spark, _path(warehouse, "versions", last["version"], name))
            size = fs.getContentSummary(folder).getLength()
            needed[name] = int(size // file_bytes) + 1
            files[name] = sum(f.getPath().getName().startswith("part-") for f in fs.listStatus(folder))
        if all(files[name] <= needed[name] for name in tables):
            return False
        version = new_version(last["run_id"])
        for name, df in tables.items():
            stage_table(df.coalesce(needed[name]), warehouse, version, name)
        commit_version(spark, warehouse, version, last["run_id"], last["run_timestamp"])
    return True


def ensure_tables(spark: SparkSession, warehouse: str, empty_tables: dict[str, DataFrame], history_schema: str) -> DataFrame:
    """Create the stored tables with their schemas when absent; existing tables are left untouched.

    Returns one row per table: its name, whether it was created now, and its location.
    """
    created = []
    if current_version(spark, warehouse) is None:
        version = new_version(None)
        for table, df in empty_tables.items():
            stage_table(df, warehouse, version, table)
        commit_version(spark, warehouse, version, None, None)
        created.extend(empty_tables)
    location = {t: _path(warehouse, "versions", current_version(spark, warehouse), t) for t in empty_tables}
    fs, folder = _hadoop(spark, history_path(warehouse))
    if fs.mkdirs(folder) if not fs.exists(folder) else False:
        created.append(HISTORY)
    location[HISTORY] = history_path(warehouse)
    rows = [(t, t in created, location[t]) for t in [*empty_tables, HISTORY]]
    return spark.createDataFrame(rows, "table string, created boolean, location string")


def replace_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Full refresh of a database table: truncate it and insert the rows, keeping its definition.

    Needs the database's JDBC driver on the classpath; rows are written in
    parallel by the DataFrame's partitions.
    """
    df.write.option("truncate", "true").jdbc(url, table, mode="overwrite", properties=properties)

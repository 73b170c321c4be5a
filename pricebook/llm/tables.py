"""Intermediate tables in shared storage, and connected components over links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later jobs then start from files that outlive any executor, nothing is computed twice, and the
    optimizer knows the real size of the table.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


BROADCAST_ROWS = 2_000_000  # rows of an id or two each that are sent to every executor at most


def sized(df: DataFrame, name: str, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` stored, and marked for a broadcast join if it is known to be short; else joins shuffle."""
    df = stored(df, name)
    return F.broadcast(df) if df.count() <= rows else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(id, component_id)`` for every id in ``links``: the smallest id reachable from it.

    Alternates two steps until nothing changes: every id hands its larger neighbours, then its
    smaller ones, the smallest id it knows.  Path lengths shrink geometrically, no neighbourhood is
    gathered in one place (minima are partial aggregates; the join back can be split), and each
    round is written to shared storage.
    """
    edges = stored(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct(), "links"
    )
    state = _state(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.greatest("v", "m").alias("u"), F.least("v", "m").alias("v"))
        edges = stored(small.union(least).where("u <> v").distinct(), "links")
        now = _state(edges)
        if now == state:
            break
        state = now
    # Every id now points straight at its smallest; that one has no row of its own yet.
    pairs = edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
    return pairs.union(edges.select("v", "v").distinct())


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u", "u"))).first()
    return tuple(row)

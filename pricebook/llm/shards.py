"""Shards of near equal size, packed by best fit decreasing, with copies of a text kept together.

Two levels keep the packing parallel.  Tasks first pack their share of the text groups into bundles,
each a small fixed part of a shard; the few thousand bundles are then packed into shards.  Both use
the same routine: items by falling size, each into the open bin with the least room that still takes it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.llm.tables import read_table, stored

BUNDLES_PER_SHARD = 128
_UNIT = ["text_hash", "text_crc32", "size", "piece"]


class RoomTree:
    """Numbers below a limit in a perfect binary tree; finds the smallest one that is at least x."""

    def __init__(self, limit: int):
        self.leaves = 1 << limit.bit_length()
        self.below: dict[int, int] = {}
        self.bins: dict[int, list[int]] = {}

    def add(self, room: int, number: int) -> None:
        self.bins.setdefault(room, []).append(number)
        node = self.leaves + room
        while node:
            self.below[node] = self.below.get(node, 0) + 1
            node >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return ``(room, bin)`` with the tightest sufficient room."""
        node = self.leaves + least
        if not self.below.get(node):
            while node > 1 and (node & 1 or not self.below.get(node ^ 1)):
                node >>= 1
            if node <= 1:
                return None
            node ^= 1
            while node < self.leaves:
                node = 2 * node if self.below.get(2 * node) else 2 * node + 1
        room = node - self.leaves
        while node:
            self.below[node] -= 1
            node >>= 1
        return room, self.bins[room].pop()


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """Bin of every item. An item beyond the capacity gets a bin of its own."""
    tree, out, bins = RoomTree(capacity), [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = tree.take(sizes[i]) if sizes[i] <= capacity else None
        if found is None:
            found = (max(capacity, sizes[i]), bins)
            bins += 1
        room, out[i] = found
        if sizes[i] <= capacity:
            tree.add(room - sizes[i], out[i])
    return out


def _bundle(capacity: int):
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [b for b in batches if b.num_rows]
        if tables:
            units = pa.Table.from_batches(tables).sort_by([(c, "ascending") for c in _UNIT])
            bins = best_fit_decreasing(units.column("bytes").to_pylist(), capacity)
            first = TaskContext.get().partitionId() << 32
            yield from units.append_column("bundle", pa.array([first + b for b in bins], pa.int64())).to_batches()

    return bundle


def _place(bundles: list, shards: int) -> list[tuple[int, int, int]]:
    """``(bundle, shard, first slot)``. Bundles with the same ``whole`` stay in one shard.

    The smallest capacity that needs no further shard is looked for, so shards come out near equal.
    """
    groups: dict = {}
    for b in sorted(bundles, key=lambda b: b.bundle):
        groups.setdefault(("whole", *b.whole) if b.whole else ("bundle", b.bundle), []).append(b)
    members = list(groups.values())
    sizes = [sum(b.bytes for b in own) for own in members]
    low = max([-(-sum(sizes) // shards), *sizes, 1])
    high = 2 * low + 1
    while low < high:
        middle = (low + high) // 2
        if max(best_fit_decreasing(sizes, middle), default=0) < shards:
            high = middle
        else:
            low = middle + 1
    out, slots = [], [0] * shards
    for own, shard in zip(members, best_fit_decreasing(sizes, high)):
        for b in own:
            out.append((b.bundle, shard, slots[shard]))
            slots[shard] += b.rows
    return out


def assign_shards(documents: DataFrame, shards: int = 40) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot``: every document's shard and its gapless place there.

    A document counts the UTF-8 bytes of its text and 16 more.  Documents with equal texts (null like
    an empty one) share a shard, unless together they exceed one: then they are dealt out in pieces.
    Rows that share an id are placed separately.  Extra columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    docs = stored(
        documents.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("text_hash")),
        "sizes",
    )
    spark, total = docs.sparkSession, docs.agg(F.sum("size")).first()[0] or 0
    share = max(1, total // shards)
    capacity = max(1, share // BUNDLES_PER_SHARD)
    # Groups larger than a bundle are cut into pieces; there can't be more than shards * BUNDLES_PER_SHARD.
    key = _UNIT[:-1]
    large = docs.groupBy(*key).agg((F.count("*") * F.col("size")).alias("all")).where((F.col("all") > capacity) & (F.col("all") > F.col("size")))
    large = stored(large.select(*key, F.ceil(F.col("all") / capacity).alias("pieces"), (F.col("all") <= share).alias("whole")), "large")
    piece = F.coalesce(F.pmod(F.xxhash64("doc_id", F.lit(1)), "pieces") + 1, F.lit(0)).alias("piece")
    docs = docs.join(F.broadcast(large), key, "left").select("doc_id", *key, piece, F.coalesce("whole", F.lit(False)).alias("whole"))
    units = docs.groupBy(*_UNIT, "whole").agg(F.count("*").alias("rows"), (F.count("*") * F.col("size")).alias("bytes"))
    packed = stored(units.mapInArrow(_bundle(capacity), ", ".join(f"{c} {t}" for c, t in units.dtypes) + ", bundle long"), "bundles")
    # A piece of a whole group must not share its bundle: it moves with its group.
    alone = F.when(F.col("whole"), F.xxhash64(*_UNIT)).otherwise(F.col("bundle"))
    packed = packed.withColumn("bundle", alone)
    bundles = packed.groupBy("bundle").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"), F.max(F.when(F.col("whole"), F.array(*key))).alias("whole")).collect()
    places = spark.createDataFrame(_place(bundles, shards), "bundle long, shard int, first long")
    return (
        docs.drop("whole")
        .join(packed.select(*_UNIT, "bundle"), _UNIT)
        .join(F.broadcast(places), "bundle")
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.row_number().over(Window.partitionBy("bundle").orderBy("doc_id")) - 1).alias("slot"))
    )


def sharded_documents(spark, folder: str) -> DataFrame:
    """All ``documents`` in shards 0 to 39 of near equal bytes."""
    placed = assign_shards(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

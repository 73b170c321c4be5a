"""Comparing all members of a group without ever holding more than two blocks of it.

Groups are cut into blocks of bounded size, and every pair of blocks becomes a group of its own.
Inside one, links are condensed to one row per member, never written out pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 2048
STRIPE = 512


def block_pairs(rows: DataFrame, key: str, member: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` of groups with two members or more, with ``block, low, high``: group by key, low and high.

    A member of a group of k blocks appears k times, once with each block.
    """
    counts = rows.groupBy(key).agg(F.count("*").alias("n")).where("n > 1")
    counts = counts.select(key, F.ceil(F.col("n") / block_rows).cast("int").alias("blocks"))
    dealt = rows.join(counts, key).withColumn("block", F.pmod(F.xxhash64(member, key), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.select(*rows.columns, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def open_block_pairs(rows: DataFrame, key: str, member: str, settled: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Like :func:`block_pairs`, but members that are ``settled`` only meet those that are not.

    They have blocks of their own, and no pair of these is dealt: a group with few open members costs
    one copy of each settled one, however many there are.
    """
    blocks = lambda state: F.ceil(F.count_if(F.col(settled) == state) / block_rows).cast("int")
    counts = rows.groupBy(key).agg(F.count("*").alias("n"), blocks(False).alias("open"), blocks(True).alias("closed"))
    dealt = rows.join(counts.where("n > 1 and open > 0").drop("n"), key)
    number = F.pmod(F.xxhash64(member, key), F.when(F.col(settled), F.col("closed")).otherwise(F.col("open"))).cast("int")
    dealt = dealt.withColumn("block", number + F.when(F.col(settled), F.col("open")).otherwise(0))
    met = F.when(F.col(settled), F.col("open")).otherwise(F.col("open") + F.col("closed"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
    return dealt.select(*rows.columns, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def pairs_in_stripes(block: np.ndarray, near) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Pairs a < b for which ``near(first, last)``, a matrix of rows against all, is true.

    Of two different blocks only the pairs across them count.
    """
    across = len(block) > 0 and block.min() != block.max()
    for at in range(0, len(block), STRIPE):
        a, b = np.nonzero(near(at, min(at + STRIPE, len(block))))
        a += at
        keep = (a < b) & ((block[a] != block[b]) | (not across))
        yield at, a[keep], b[keep]


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For members 0 to n - 1 the smallest one that links reach."""
    name = np.arange(n)
    while len(a):
        low, before = np.minimum(name[a], name[b]), name.copy()
        np.minimum.at(name, a, low)
        np.minimum.at(name, b, low)
        name = name[name]
        if (name == before).all():
            break
    return name

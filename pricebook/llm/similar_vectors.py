"""Near-duplicate embeddings by lattice hashing.

Random projections take each unit vector to eight dimensions, where it falls into a cell of the E8
lattice, the densest packing there: near vectors mostly share a cell or sit in neighbouring ones.
Several independent tables and a probe of the next cells make up for unlucky borders.  Vectors that
meet in a cell are compared exactly.  Equal vectors of a label go as one that counts for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.blocks import STRIPE, block_pairs, pairs_in_stripes, smallest_reachable
from pricebook.llm.tables import connected_components, read_table, sized, stored
from pricebook.llm.words import mix64

TABLES = 5
SPREAD = 0.7  # length after projection, in lattice units, of a difference at the similarity threshold


def _nearest_even(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest integer points with even sum (the D8 lattice), and the next nearest that differ in two places."""
    point = np.rint(x)
    off = x - point
    step = np.where(off >= 0, 1.0, -1.0)
    far = np.argsort(-np.abs(off), axis=1)
    rows = np.arange(len(x))
    odd = point.sum(axis=1) % 2 != 0
    point[rows[odd], far[odd, 0]] += step[odd, far[odd, 0]]
    second = point.copy()
    # An even point moves in its two weakest places; one already moved in the first tries the second instead.
    second[rows, far[:, 0]] += np.where(odd, -1, 1) * step[rows, far[:, 0]]
    second[rows, far[:, 1]] += step[rows, far[:, 1]]
    return point, second


def lattice_cells(x: np.ndarray) -> np.ndarray:
    """Per row of eight coordinates: the nearest E8 point and three close ones, doubled to integers.

    E8 is D8 together with D8 shifted by one half.
    """
    a, a2 = _nearest_even(x)
    b, b2 = (p + 0.5 for p in _nearest_even(x - 0.5))
    points = np.stack([a, b, a2, b2], axis=1)
    order = np.argsort(((x[:, None, :] - points) ** 2).sum(axis=2), axis=1, kind="stable")
    return (2 * np.take_along_axis(points, order[:, :, None], axis=1)).astype(np.int64)


def _matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Usable vectors as unit rows in double precision, zero-padded, and their row numbers."""
    rows, found = [], []
    for i, v in enumerate(column.to_numpy(zero_copy_only=False)):
        if v is not None and len(v):
            v = np.asarray(v, np.float64)  # a null component becomes NaN
            norm = np.sqrt(v @ v)
            if np.isfinite(norm) and norm > 0:
                rows.append(i)
                found.append(v / norm)
    width = max(map(len, found), default=0)
    out = np.zeros((len(found), width))
    for i, v in enumerate(found):
        out[i, : len(v)] = v
    return out, np.array(rows, np.int64)


def _hash(tables: int, similarity: float):
    scale = SPREAD / np.sqrt(8 * 2 * (1 - similarity))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit, rows = _matrix(batch.column("embedding"))
            if not len(rows):
                continue
            label = batch.column("label").take(pa.array(rows)).to_numpy(zero_copy_only=False).astype(np.int64)
            keys = []
            for table in range(tables):
                # A coordinate's weights don't depend on how many there are.
                plane = np.stack([np.random.default_rng([table, i]).standard_normal(8) for i in range(unit.shape[1])])
                cell = lattice_cells(unit @ plane * scale)
                key = mix64(label.view(np.uint64) * np.uint64(1000) + np.uint64(table))[:, None]
                for axis in range(8):
                    key = mix64(key ^ cell[:, :, axis].view(np.uint64)) + np.uint64(axis)
                keys.append(key)
            keys = np.concatenate(keys, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(rows)) for c in ("vec_id", "embedding", "copies")), pa.array(list(keys), pa.list_(pa.int64()))],
                ["vec_id", "embedding", "copies", "cells"],
            )

    return cells


def _earlier_cells(cells: np.ndarray, own: int) -> np.ndarray:
    """Which vectors share which of the cells with a smaller key than ``own``, as a 0/1 matrix."""
    row, column = np.nonzero(cells < own)
    keys, which, often = np.unique(cells[row, column], return_inverse=True, return_counts=True)
    shared = often > 1
    out = np.zeros((len(cells), int(shared.sum())), np.float32)
    some = shared[which]
    out[row[some], (np.cumsum(shared) - 1)[which[some]]] = 1
    return out


def _met_before(earlier: np.ndarray, at: int) -> np.ndarray:
    """Of the stripe of rows from ``at`` with all rows: whether the two share an earlier cell."""
    return earlier[at : at + STRIPE] @ earlier.T > 0


def _link(similarity: float):
    """Links between the vectors of one cell, or between two blocks of a full one.

    Gives per vector the links that no earlier common cell has counted, and one that it connects to.
    """

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        unit, _ = _matrix(table.column("embedding").combine_chunks())
        ids = table.column("vec_id").to_numpy()
        cells = np.stack(table.column("cells").combine_chunks().to_numpy(zero_copy_only=False))
        block, own, count = table.column("block").to_numpy(), table.column("cell")[0].as_py(), np.zeros(len(ids), np.int64)
        order = np.argsort(ids, kind="stable")  # the smallest number is then the smallest id
        unit, ids, cells, block = unit[order], ids[order], cells[order], block[order]
        copies = table.column("copies").to_numpy()[order]
        left, right, earlier = [], [], _earlier_cells(cells, own)
        for at, a, b in pairs_in_stripes(block, lambda i, j: unit[i:j] @ unit.T >= similarity):
            left.append(a)
            right.append(b)
            first = ~_met_before(earlier, at)[a - at, b]
            np.add.at(count, a[first], copies[b[first]])
            np.add.at(count, b[first], copies[a[first]])
        a, b = np.concatenate(left), np.concatenate(right)
        name = smallest_reachable(len(ids), a, b)
        met = np.zeros(len(ids), bool)
        met[a] = met[b] = True
        return pa.table({"vec_id": ids[met], "n_links": count[met], "to": ids[name[met]]})

    return link


def similar_vectors(vectors: DataFrame, similarity: float = 0.98, tables: int = TABLES) -> DataFrame:
    """``vec_id, n_links, component_id, kept``: links between embeddings of one label by cosine similarity.

    ``vectors`` has ``vec_id, embedding, label``.  Every link reported has at least ``similarity``,
    computed in double precision; lattice hashing may miss a few near the threshold.  Null or zero
    vectors, those with a null or non-finite component, and null labels link with nothing.
    ``component_id`` is the smallest id that links reach; ``kept`` marks it.  One row per input row;
    rows that share an id should not occur.  Extra columns are ignored.
    """
    usable = vectors.select("vec_id", "embedding", F.col("label").cast("long").alias("label")).where("label is not null and embedding is not null")
    same = [F.xxhash64("label", "embedding").alias("same_a"), F.xxhash64(F.lit(1), "label", "embedding").alias("same_b")]
    one = F.min(F.struct("vec_id", "label", "embedding")).alias("one")
    groups_of_equals = stored(usable.groupBy(*same).agg(one, F.count("*").alias("copies")), "distinct-vectors")
    placed = groups_of_equals.select("one.*", "copies").mapInArrow(
        _hash(tables, similarity), f"vec_id long, embedding {dict(vectors.dtypes)['embedding']}, copies long, cells array<bigint>"
    )
    placed = stored(placed, "cells")
    cell = F.explode(F.array_distinct("cells")).alias("cell")
    dealt = block_pairs(placed.select("vec_id", cell), "cell", "vec_id")
    met = dealt.join(placed, "vec_id").groupBy("cell", "low", "high").applyInArrow(_link(similarity), "vec_id long, n_links long, to long")
    met = stored(met, "vector-links")
    groups = connected_components(met.select(F.col("vec_id").alias("a"), F.col("to").alias("b"))).withColumnRenamed("id", "vec_id")
    links = met.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    found = placed.select("vec_id", "copies").join(links, "vec_id", "left").join(groups, "vec_id", "left")
    found = found.select(
        F.col("vec_id").alias("one"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).where("n_links > 0")
    equals = groups_of_equals.select("same_a", "same_b", F.col("one.vec_id").alias("one")).join(found, "one").drop("one")
    linked = usable.select("vec_id", *same).join(sized(equals, "linked-vectors"), ["same_a", "same_b"]).drop("same_a", "same_b")
    out = vectors.select("vec_id").join(linked, "vec_id", "left")
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def similar_embeddings(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings`` with equal labels and a cosine of 0.98 or more."""
    return similar_vectors(read_table(spark, folder, "embeddings"), 0.98)

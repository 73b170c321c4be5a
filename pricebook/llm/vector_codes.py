"""Short codes for embedding vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are refined over all vectors.  Each task searches them and sends back sums per entry, so
what travels does not grow with the table.  All arithmetic is on integers, so reruns give the same codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm.tables import read_table, sized, stored

SCALE = 1024  # a component x counts as floor(SCALE * x)
LARGEST = 1 << 28  # components are held within this size, so that sums of squares stay exact
SEARCHED_AT_ONCE = 1 << 15
STRETCH = 128  # entries of a list compared at once


class OrchardSearch:
    """Exact nearest entries of a codebook, the one of lower index on a tie.

    Every entry has a list of all entries, nearest first.  A search walks the list of its best entry so
    far, jumps to the list of any better one it meets, and ends where the list is more than twice as far
    away as the query: nothing behind can be nearer.  Searches in the same list walk together, a stretch
    at a time, and pass over entries that all of them have met.
    """

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = np.stack([((entries - e) ** 2).sum(axis=1) for e in entries])
        self.lists = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.lists, axis=1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry and squared distance to it, for every row."""
        exact = max(np.abs(points).max(initial=0), np.abs(self.entries).max()) < 1 << 22  # sums of squares in doubles
        self.x, self.e = (v.astype(np.float64 if exact else np.int64) for v in (points, self.entries))
        self.x2, self.e2 = ((v**2).sum(axis=1) for v in (self.x, self.e))
        sums = self.e.sum(axis=1)
        by_sum = np.argsort(sums, kind="stable")
        near = np.searchsorted(sums[by_sum], self.x.sum(axis=1))
        self.best = by_sum[np.minimum(near, len(sums) - 1)]  # any start will do
        self.distance = ((self.x - self.e[self.best]) ** 2).sum(axis=1)
        self.met = np.zeros((len(points), len(sums)), bool)
        moved = np.arange(len(points))
        while len(moved):
            moved = moved[np.argsort(self.best[moved], kind="stable")]
            lists = np.flatnonzero(np.diff(self.best[moved], prepend=-1))
            moved = np.concatenate([self._walk(rows) for rows in np.split(moved, lists[1:])])
        return self.best, self.distance.astype(np.int64)

    def _walk(self, rows: np.ndarray) -> np.ndarray:
        """Go through the list of the one best entry of ``rows``; returns those that have found a better one."""
        entry, moved = self.best[rows[0]], [rows[:0]]
        for at in range(0, len(self.e), STRETCH):
            rows = rows[self.gaps[entry, at] <= 4 * self.distance[rows]]  # squares, hence four times
            if not len(rows):
                break
            some = np.sort(self.lists[entry, at : at + STRETCH])
            some = some[~self.met[rows].all(axis=0)[some]]
            if not len(some):
                continue
            self.met[rows] |= np.isin(np.arange(len(self.e)), some)
            found = self.x2[rows, None] + self.e2[some] - 2 * (self.x[rows] @ self.e[some].T)
            first = found.argmin(axis=1)
            found, index = found[np.arange(len(rows)), first], some[first]
            better = (found < self.distance[rows]) | ((found == self.distance[rows]) & (index < self.best[rows]))
            self.best[rows[better]], self.distance[rows[better]] = index[better], found[better]
            moved.append(rows[better])
            rows = rows[~better]
        return np.concatenate(moved)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, whole``: components times SCALE, rounded down; rows without a sound vector are left out."""
    x = F.col("embedding")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(v.cast("double") * SCALE))).cast("int"))
    return vectors.where(x.isNotNull() & sound & (F.size(x) > 0)).select("vec_id", "label", whole.alias("whole"))


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    """Rows x parts x components; zeros fill the last part up."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)
    return np.pad(x, ((0, 0), (0, -x.shape[1] % parts))).reshape(len(x), parts, -1)


def _searched(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[tuple]:
    searches = [OrchardSearch(entries) for entries in codebooks]
    for batch in batches:
        for at in range(0, batch.num_rows, SEARCHED_AT_ONCE):
            rows = batch.slice(at, SEARCHED_AT_ONCE)
            points = _parts(rows.column("whole"), len(codebooks))
            found = [search.nearest(points[:, p]) for p, search in enumerate(searches)]
            yield rows, points, np.stack([f[0] for f in found], axis=1), sum(f[1] for f in found)


def _entry_sums(codebooks: np.ndarray):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = codebooks.shape
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for _, points, codes, _ in _searched(batches, codebooks):
            slots = (codes + np.arange(parts) * entries).ravel()
            np.add.at(sums, slots, points.reshape(-1, width))
            counts += np.bincount(slots, minlength=len(counts))
        used = np.flatnonzero(counts)
        slot, at = np.repeat(used, width), np.tile(np.arange(width), len(used))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (slot, at, sums[used].ravel(), counts[slot])], ["slot", "at", "total", "n"])

    return add


def fit_codebooks(whole: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray | None:
    """Codebooks (parts x entries x components) for the vectors of ``whole_vectors``; None if there are none.

    They start from the vectors of the smallest ids (fewer than ``entries`` if the table is smaller).
    Each round finds the nearest entry of every part and moves each entry to the mean, rounded down, of
    its parts; an entry without any stays.
    """
    start = whole.orderBy("vec_id", "whole").limit(entries).select("whole").toArrow().column("whole").combine_chunks()
    if not len(start):
        return None
    codebooks = _parts(start, parts).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        sums = whole.select("whole").mapInArrow(_entry_sums(codebooks), "slot long, at long, total long, n long")
        sums = sums.groupBy("slot", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
        slot, at, total, n = (sums.column(c).to_numpy() for c in ("slot", "at", "total", "n"))
        codebooks.reshape(-1, codebooks.shape[2])[slot, at] = total // n
    return codebooks


def encode_vectors(whole: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error``: two hex digits a part (four for over 256 entries), and the squared distance."""
    digits = 2 if codebooks.shape[1] <= 256 else 4

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, codes, errors in _searched(batches, codebooks):
            text = codes.astype(">u1" if digits == 2 else ">u2").tobytes().hex()
            width = digits * len(codebooks)
            code = pa.array([text[i : i + width] for i in range(0, len(text), width)], pa.string())
            yield pa.RecordBatch.from_arrays([rows.column("vec_id"), rows.column("label"), code, pa.array(errors)], ["vec_id", "label", "code", "error"])

    schema = whole.select("vec_id", "label").schema.add("code", "string").add("error", "long")
    return whole.mapInArrow(encode, schema)


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """Codes of ``vec_id, embedding, label`` rows, with the error of each, of its label and a digest of the codebooks.

    Vectors that are null, empty or hold a null or non-finite component are left out, and so are those
    whose length is not that of the smallest sound id.  Components beyond LARGEST / SCALE count as that.
    Rows that share an id are coded each; null labels count as one.  Extra columns are ignored.
    """
    whole = whole_vectors(vectors)
    first = whole.orderBy("vec_id", "whole").select(F.size("whole")).first()
    whole = stored(whole.where(F.size("whole") == (first[0] if first else 0)), "whole-vectors")
    codebooks = fit_codebooks(whole, parts, entries, rounds)
    if codebooks is None:
        columns = "cast(null as string) code", "0L error", "0L label_error", "'' codebooks_sha256"
        return whole.selectExpr("vec_id", *columns)
    codes = stored(encode_vectors(whole, codebooks), "vector-codes")
    totals = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    joined = codes.join(sized(totals, "label-errors"), F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the whole ``embeddings`` table: four bytes a vector."""
    return compress_vectors(read_table(spark, folder, "embeddings"))

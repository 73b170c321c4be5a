"""Removal of passages that an earlier document already holds.

Every run of ``width`` words gets a Rabin-Karp hash.  Hashes are dealt to slices of the hash range,
where equal ones meet and the smallest document id per hash is found; each later document learns
which of its windows are repeats, merges them into maximal intervals and drops the words inside.

A window common to very many documents costs one entry per chunk of documents, not one per
document: within a chunk all but the first holder are already known to repeat it.  Slices and chunks
have a bounded number of windows whatever the corpus size, so no task holds more than one slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.tables import read_table
from pricebook.llm.words import BLANK_SEPARATED, chunks, hash_words, window_hashes

CHUNK_WORDS = 1 << 20  # words looked at together: a window repeated among them is sent on once
SLICE_WINDOWS = 1 << 21  # windows of the whole corpus that meet in one group, on average

BUCKET_BYTES = 16 << 20  # text of documents that are stripped together

_SLICES = "slice int, done boolean, hashes binary, holders binary, doc_ids binary"
_REPEATS = "bucket int, holders binary, hashes binary"


def document_windows(text: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and start (word number within all rows) of every window that lies in one row."""
    words = hash_words(text, BLANK_SEPARATED)
    hashes = window_hashes(words.hashes, width)
    row = np.repeat(np.arange(len(text)), words.counts())
    inside = row[width - 1 :] == row[: len(hashes)] if len(hashes) else np.zeros(0, bool)
    at = np.flatnonzero(inside)
    return hashes[at], row[at], at


_PRIME = 2**31 - 1


def _spread(doc_id, parts: int):
    """A part of 0 to ``parts`` - 1 for each id, even if ids come in steps. Takes numbers of numpy or a column of Spark."""
    if isinstance(doc_id, np.ndarray):
        return doc_id % _PRIME * 48271 % _PRIME % parts
    return F.pmod(F.pmod(doc_id, F.lit(_PRIME)) * 48271, F.lit(_PRIME)) % parts


def _deal(width: int, slices: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, CHUNK_WORDS):
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            hashes, row, _ = document_windows(batch.column("text"), width)
            if not len(hashes):
                continue
            order = np.lexsort((ids[row], hashes))
            hashes, holder = hashes[order], ids[row[order]]
            new = np.ones(len(hashes), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (holder[1:] != holder[:-1])
            hashes, holder = hashes[new], holder[new]
            first = np.ones(len(hashes), bool)
            first[1:] = hashes[1:] != hashes[:-1]
            place = (hashes >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)
            out: dict[str, list] = {k: [] for k in ("slice", "done", "hashes", "holders", "doc_ids")}
            for done in (False, True):
                h, d, p = (x[first != done] for x in (hashes, holder, place))
                if done:  # known repeats needn't meet: dealt by document, one passage never fills a slice
                    p = _spread(d, slices)
                    order = np.argsort(p, kind="stable")
                    h, d, p = h[order], d[order], p[order]
                cuts = np.flatnonzero(np.diff(p)) + 1
                for a, b in zip([0, *cuts], [*cuts, len(h)]):
                    if b > a:
                        known, index = np.unique(d[a:b], return_inverse=True)
                        out["slice"].append(int(p[a]))
                        out["done"].append(done)
                        out["hashes"].append(_planes(h[a:b]))
                        out["holders"].append(_planes(index.astype(np.uint32)))
                        out["doc_ids"].append(known.astype(np.int64).tobytes())
            yield pa.RecordBatch.from_pydict(
                out, pa.schema([("slice", pa.int32()), ("done", pa.bool_()), *((k, pa.binary()) for k in ("hashes", "holders", "doc_ids"))])
            )

    return deal


def _planes(values: np.ndarray) -> bytes:
    """Values as bytes, all first bytes first: sorted hashes and small numbers then compress in the shuffle."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _unplane(data: bytes, dtype) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(dtype).ravel()


def _settle(buckets: int):
    def settle(table: pa.Table) -> pa.Table:
        """Of one slice: the hashes that documents repeat from one with a smaller id, by bucket of documents."""
        repeats, hashes, holders = [], [], []
        for row in table.select(["done", "hashes", "holders", "doc_ids"]).to_pylist():
            h = _unplane(row["hashes"], np.uint64)
            d = np.frombuffer(row["doc_ids"], np.int64)[_unplane(row["holders"], np.uint32)]
            (repeats if row["done"] else hashes).append((h, d))
        if hashes:
            h, d = (np.concatenate(x) for x in zip(*hashes))
            order = np.lexsort((d, h))
            h, d = h[order], d[order]
            again = np.zeros(len(h), bool)
            again[1:] = h[1:] == h[:-1]
            repeats.append((h[again], d[again]))
        h, d = (np.concatenate(x) for x in zip(*repeats))
        bucket = _spread(d, buckets)
        order = np.lexsort((d, bucket))
        h, d, bucket = h[order], d[order], bucket[order]
        cuts = np.flatnonzero(np.diff(bucket)) + 1
        spans = [(a, b) for a, b in zip([0, *cuts], [*cuts, len(d)]) if b > a]
        return pa.table(
            {
                "bucket": pa.array([int(bucket[a]) for a, _ in spans], pa.int32()),
                "holders": pa.array([_planes(d[a:b]) for a, b in spans], pa.binary()),
                "hashes": pa.array([h[a:b].tobytes() for a, b in spans], pa.binary()),
            }
        )

    return settle


def _strip(width: int):
    """Drop the repeated windows of one bucket of documents."""

    def strip(documents: pa.Table, repeats: pa.Table) -> pa.Table:
        found = [(_unplane(r["holders"], np.int64), np.frombuffer(r["hashes"], np.uint64)) for r in repeats.select(["holders", "hashes"]).to_pylist()]
        holders, hashes = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
        order = np.argsort(holders, kind="stable")
        holders, hashes = holders[order], hashes[order]
        rows = documents.select(["doc_id", "text"]).to_batches()
        out = [_strip_batch(batch, width, holders, hashes) for batch in chunks(iter(rows), CHUNK_WORDS)]
        return pa.Table.from_batches(out, out[0].schema if out else pa.schema(_KEPT_FIELDS))

    return strip


_KEPT_FIELDS = [
    ("doc_id", pa.int64()),
    ("n_words", pa.int64()),
    ("n_removed", pa.int64()),
    ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ("kept_text", pa.string()),
]


def _strip_batch(batch: pa.RecordBatch, width: int, holders: np.ndarray, known: np.ndarray) -> pa.RecordBatch:
    text, ids = batch.column("text"), batch.column("doc_id").to_pylist()
    words = hash_words(text, BLANK_SEPARATED)
    hashes, row, at = document_windows(text, width)
    repeated = np.zeros(len(hashes), bool)
    edges = np.searchsorted(row, np.arange(batch.num_rows + 1))
    for i, doc in enumerate(ids):
        if doc is not None:
            a, b = np.searchsorted(holders, [doc, doc + 1])
            if b > a:
                repeated[edges[i] : edges[i + 1]] = np.isin(hashes[edges[i] : edges[i + 1]], known[a:b])
    # Overlapping windows merge: a word is inside an interval while more have begun than ended.
    depth = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(depth, at[repeated], 1)
    np.add.at(depth, at[repeated] + width, -1)
    removed = np.cumsum(depth[:-1]) > 0
    data, first = words.data.tobytes(), words.first
    kept_text, gone, spans = [], [], []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        keep = np.flatnonzero(~removed[a:b]) + a
        kept_text.append(b" ".join([data[s:e] for s, e in zip(words.starts[keep].tolist(), words.ends[keep].tolist())]).decode())
        gone.append(b - a - len(keep))
        flags = np.diff(np.concatenate([[0], removed[a:b].view(np.int8), [0]]))
        spans.append([{"start": s, "end": e} for s, e in zip(np.flatnonzero(flags == 1).tolist(), np.flatnonzero(flags == -1).tolist())])
    columns = [batch.column("doc_id"), np.diff(first), gone, spans, kept_text]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t) for c, (_, t) in zip(columns, _KEPT_FIELDS)], schema=pa.schema(_KEPT_FIELDS))


def remove_repeated_passages(documents: DataFrame, width: int = 13, slice_windows: int = SLICE_WINDOWS, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Drop every word covered by a ``width``-word window that also starts in a document with a smaller id.

    Returns ``doc_id, n_words, n_removed, removed`` (maximal intervals of word numbers, end exclusive)
    and ``kept_text`` (the other words joined by one space).  Words are runs of anything but ASCII
    white space; windows are judged on the input.  A null or blank text has no words and keeps an
    empty text.  Rows that share an id are one document to each other: neither is a repeat of the
    other.  A row with a null id is kept whole and makes no other a repeat.  Extra columns are ignored.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices, buckets = int(size // 6 // slice_windows) + 1, int(size // bucket_bytes) + 1
    text = documents.select("doc_id", "text")
    dealt = text.where("doc_id is not null").mapInArrow(_deal(width, slices), _SLICES)
    repeats = dealt.groupBy("slice").applyInArrow(_settle(buckets), _REPEATS)
    text = text.withColumn("bucket", F.coalesce(_spread(F.col("doc_id"), buckets), F.lit(0)).cast("int"))
    return text.groupBy("bucket").cogroup(repeats.groupBy("bucket")).applyInArrow(
        _strip(width), "doc_id long, n_words long, n_removed long, removed array<struct<start: int, end: int>>, kept_text string"
    )


def deduplicated_documents(spark, folder: str) -> DataFrame:
    """Per document of ``documents``: word count, words removed as repeats, and a digest of what is left."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))

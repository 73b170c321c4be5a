"""Near-duplicate documents by the Jaccard similarity of their word n-grams, with adaptive prefixes.

Shingles have one global order, rare ones first.  Two sets with similarity ``t`` share at least
``ceil(t * n)`` shingles (n: the larger size), so their prefixes of ``n - ceil(t * n) + k`` shingles
share at least ``k``.  Each document picks its ``k`` by estimated cost: a longer prefix meets more
documents, but more matches are asked for before a pair is compared in full.

What keeps groups of thousands of near copies affordable is that only connected groups are asked
for.  Equal sets are collapsed first.  Then each document is compared with a likely centre of its
surroundings.  Those that it doesn't link are compared with all others around the same centre by
their short differences from it, block by block.  Afterwards only pairs that are not yet connected
are looked for.  No link between different groups is lost, and no group is expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.llm.blocks import open_block_pairs, pairs_in_stripes, smallest_reachable
from pricebook.llm.tables import connected_components, read_table, sized, stored
from pricebook.llm.words import BLANK_SEPARATED, chunks, hash_words, mix64, window_hashes

MAX_MATCHES = 4  # longest prefix extension, and so the most matches asked for
PARTS = 4  # parts of the hash range; a document offers whole parts until its longest prefix fits

_SETS = "doc_id long, n int, key_a long, key_b long, offered array<int>"
_SHINGLES = "doc_id long, shingles array<long>"


def shingle_sets(text: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of every row, ascending within the row, and where each row's begin.

    A text with fewer than ``size`` words is one shingle; one without words has none.
    """
    words = hash_words(text, BLANK_SEPARATED, lower=True)
    counts = words.counts()
    row = np.repeat(np.arange(len(text)), counts)
    hashes = window_hashes(words.hashes, size)
    inside = row[size - 1 :] == row[: len(hashes)] if len(hashes) else np.zeros(0, bool)
    hashes, row = hashes[inside], row[: len(inside)][inside]
    short = np.flatnonzero((counts > 0) & (counts < size))
    few = [window_hashes(words.hashes[words.first[i] : words.first[i + 1]], int(counts[i])) for i in short]
    # The length goes into a short text's hash: three words never equal a longer shingle.
    few = [mix64(h + np.uint64(int(counts[i]))) for h, i in zip(few, short)]
    hashes, row = np.concatenate([hashes, *few]), np.concatenate([row, short])
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    hashes, row = hashes[new], row[new]
    return hashes, np.searchsorted(row, np.arange(len(text) + 1))


def _required(n: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that a set of size n must share with any partner."""
    return -(-n * percent // 100)


def _describe(size: int, percent: int):
    """Size and digest of every set, and how many shingles the document offers for its prefix per part."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            hashes, first = shingle_sets(batch.column("text"), size)
            total = np.zeros((2, len(hashes) + 1), np.uint64)
            np.cumsum(hashes, out=total[0, 1:])
            np.cumsum(mix64(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)), out=total[1, 1:])
            keys = (total[:, first[1:]] - total[:, first[:-1]]).view(np.int64)
            n = np.diff(first)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(n, pa.int32()),
                    pa.array(keys[0]),
                    pa.array(keys[1]),
                    pa.array(_offered(hashes, first, percent).tolist(), pa.list_(pa.int32())),
                ],
                ["doc_id", "n", "key_a", "key_b", "offered"],
            )

    return describe


def _offered(hashes: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """Per row and part of the hash range: how many shingles are offered (0 for parts not needed)."""
    n = np.diff(first)
    part = (hashes >> np.uint64(64 - PARTS.bit_length() + 1)).astype(np.int64)
    row = np.repeat(np.arange(len(n)), n)
    counts = np.bincount(row * PARTS + part, minlength=len(n) * PARTS).reshape(-1, PARTS)
    before = np.cumsum(counts, axis=1) - counts
    return np.where(before < (n - _required(n, percent) + MAX_MATCHES)[:, None], counts, 0)


def _offer(size: int, percent: int):
    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            hashes, first = shingle_sets(batch.column("text"), size)
            ends = first[:-1] + _offered(hashes, first, percent).sum(axis=1)  # parts are ascending ranges
            keep = np.arange(len(hashes)) < np.repeat(ends, np.diff(first))
            lengths = np.concatenate([[0], np.cumsum(ends - first[:-1])])
            lists = pa.LargeListArray.from_arrays(pa.array(lengths, pa.int64()), pa.array(hashes[keep].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists.cast(pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return offer


def _place(percent: int):
    """Put each document's shared shingles in the global order and keep those within its longest prefix."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["token", "doc_id", "n", "pos", "need", "k"]
        for batch in batches:
            rows = []
            sizes, offered = (batch.column(c).to_pylist() for c in ("n", "offered"))
            columns = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "tokens", "dfs"))
            for n, counts, doc, tokens, dfs in zip(sizes, offered, *columns):
                tokens, first = np.unique(tokens.astype(np.int64).view(np.uint64), return_index=True)
                dfs, part = dfs[first], (tokens >> np.uint64(64 - PARTS.bit_length() + 1)).astype(np.int64)
                order = np.lexsort((tokens, dfs, part))
                tokens, dfs, part = tokens[order], dfs[order], part[order]
                # Ahead of a shingle: what earlier parts offer, then its part's unshared ones, then shared ones in order.
                alone = np.array(counts) - np.bincount(part, minlength=PARTS)
                pos = np.arange(len(tokens)) + np.cumsum(alone)[part]
                fewest = int(_required(n, percent))  # no pair is asked for more matches than it must have
                base = n - fewest
                # Every meeting costs a row, and one in k a comparison at most: shared shingles come in runs, so
                # pairs with one match mostly have several. A comparison costs about four rows. A set of the
                # same size and order is met only up to half of what two similar ones have not in common.
                half = n - int(np.ceil(2 * n * percent / (100 + percent) - 1e-9))
                cost = [dfs[(pos < base + k) & (pos < half + k)].sum() * (1 + 4 / k) for k in range(1, min(MAX_MATCHES, fewest) + 1)]
                keep = np.flatnonzero(pos < base + MAX_MATCHES)
                one = np.ones(len(keep), np.int64)
                rows.append((tokens[keep].view(np.int64), doc * one, n * one, pos[keep], np.maximum(1, pos[keep] - base + 1), (1 + int(np.argmin(cost))) * one))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64() if i < 2 else pa.int32()) for i, c in enumerate(zip(*rows))], names)

    return place


def _prefixes(offers: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(token, doc_id, n, pos, need, k)``: shingles of every document's longest useful prefix.

    ``pos`` is the place in the global order (part, document frequency, hash), ``need`` the smallest
    number of matches whose prefix reaches that place, and ``k`` the number this document asks for.
    Shingles of one document only keep their places but need no rows.
    """
    tokens = offers.select("doc_id", F.explode("shingles").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    met = tokens.join(shared, "token").groupBy("doc_id").agg(F.collect_list(F.struct("token", "df")).alias("s"))
    met = met.join(sets, "doc_id").select("doc_id", "n", "offered", F.col("s.token").alias("tokens"), F.col("s.df").alias("dfs"))
    return met.mapInArrow(_place(percent), "token long, doc_id long, n int, pos int, need int, k int")


def _possible(k: Column, percent: int) -> Column:
    """Whether a shingle met by x and y can be one of the first ``k`` that a similar pair shares.

    The sizes must be close enough.  What precedes the shingle in either order is, but for the
    earlier common ones, in one of the two sets only, and a similar pair has few such shingles.
    """
    small, large, both = F.least("x.n", "y.n"), F.greatest("x.n", "y.n"), F.col("x.n") + F.col("y.n")
    apart = both - 2 * F.ceil(both * percent / (100.0 + percent) - 1e-9)
    return (small * 100 >= large * percent) & (F.col("x.pos") + F.col("y.pos") <= apart + 2 * (k - 1))


def _compare(size: int, percent: int):
    """Compare whole sets: are they similar enough, and unless they are far apart, in which shingles do they differ?"""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                (a, fa), (b, fb) = (shingle_sets(part.column(c), size) for c in ("text_a", "text_b"))
                similar, n, apart = [], np.diff(fa), []
                for i in range(part.num_rows):
                    x, y = a[fa[i] : fa[i + 1]], b[fb[i] : fb[i + 1]]
                    differ = np.setxor1d(x, y, assume_unique=True)
                    common = (len(x) + len(y) - len(differ)) // 2
                    similar.append(_alike(common, len(x) + len(y), percent) and common > 0)
                    apart.append(differ.view(np.int64) if 3 * common >= len(differ) else None)
                columns = [part.column("a"), part.column("b"), pa.array(similar), pa.array(n, pa.int32()), pa.array(apart, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b", "similar", "n", "apart"])

    return compare


def _alike(common, both, percent: int):
    return 100 * common >= percent * (both - common)


def _compared(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """``a, b, similar, n, apart`` of every pair; ``n`` is the size of a's set."""
    pairs = stored(pairs, "pairs")
    involved = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = stored(documents.join(sized(involved, "involved"), "doc_id", "left_semi"), "texts")
    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"
    )
    compared = both.select("a", "b", "text_a", "text_b").mapInArrow(_compare(size, percent), "a long, b long, similar boolean, n int, apart array<long>")
    return stored(compared, "compared")


def _link_around(percent: int):
    """Links between documents that are known by their difference from one centre.

    What two of them have not in common is what only one of the two differences holds, so short lists
    stand for whole sets.  Gives each linked document one that it connects to.
    """

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("a").combine_chunks()
        ids, n, block = (table.column(c).to_numpy() for c in ("a", "n", "block"))
        lists = table.column("apart").combine_chunks()
        size = lists.value_lengths().to_numpy().astype(np.int64)
        _, which, often = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared, row = often > 1, np.repeat(np.arange(len(ids)), size)
        column, some = (np.cumsum(shared) - 1)[which], shared[which]
        row, column = row[some], column[some]

        def near(i: int, j: int) -> np.ndarray:
            both = np.zeros((j - i, len(ids)), np.float32)
            for at in range(0, int(shared.sum()), 4096):
                now = (column >= at) & (column < at + 4096)
                has = np.zeros((len(ids), 4096), np.float32)
                has[row[now], column[now] - at] = 1
                both += has[i:j] @ has.T
            total = n[i:j, None].astype(np.int64) + n
            common = (total - (size[i:j, None] + size - 2 * both.astype(np.int64))) // 2
            return _alike(common, total, percent)

        pairs = [(a, b) for _, a, b in pairs_in_stripes(block, near)]
        a, b = (np.concatenate(x) for x in zip(*pairs))
        name = smallest_reachable(len(ids), a, b)
        met = np.flatnonzero(name != np.arange(len(ids)))
        return pa.table({"a": ids[met], "b": ids[name[met]]})

    return link


def similar_groups(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id``: groups of documents linked by n-gram similarity.

    Words are lower-cased (A-Z) runs of anything but ASCII white space; a document's set holds its
    distinct shingles of ``size`` words, or its whole text if it has fewer.  Documents link when
    their common shingles are at least ``percent`` per cent of the union; ``component_id`` is the
    smallest id that links reach.  A null or blank text has no shingles and stays alone.  Several
    rows with one id count as copies and give one row, with the largest set.  Extra columns are
    ignored.
    """
    documents = documents.select("doc_id", "text")
    sets = stored(documents.mapInArrow(_describe(size, percent), _SETS), "sets")
    copies = sets.where("n > 0").groupBy("key_a", "key_b", "n").agg(F.min("doc_id").alias("rep"), F.first("offered").alias("offered"))
    copies = stored(copies, "copies")
    reps = copies.select(F.col("rep").alias("doc_id"), "n", "offered")

    offers = documents.mapInArrow(_offer(size, percent), _SHINGLES)
    prefixes = stored(_prefixes(offers.join(sized(reps.select("doc_id"), "reps"), "doc_id", "left_semi"), reps, percent), "prefixes")

    # Two likely centres per document: of the hubs of its shingles, the one it meets most and the one most documents meet.
    hubs = prefixes.groupBy("token").agg(F.min(F.struct("pos", "doc_id", "n")).alias("hub"))
    met = prefixes.alias("x").join(hubs.select("token", "hub.*").alias("y"), "token")
    met = met.where((F.col("x.doc_id") != F.col("y.doc_id")) & _possible(F.lit(MAX_MATCHES), percent))
    met = stored(met.groupBy(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).agg(F.count("*").alias("c")), "hubs")
    fame = met.groupBy("b").agg(F.count("*").alias("fame"))
    centres = met.join(fame, "b").groupBy("a").agg(F.array_distinct(F.array(F.max_by("b", F.struct("c", "b")), F.max_by("b", F.struct("fame", "b")))).alias("b"))
    compared = _compared(centres.select("a", F.explode("b").alias("b")), documents, size, percent)
    around = compared.where("apart is not null").join(fame, "b").groupBy("a").agg(F.max_by(F.struct("b", "n", "apart", "similar"), F.struct("fame", "b")).alias("c"))
    around = stored(around.select("a", F.col("c.b").alias("centre"), "c.n", "c.apart", "c.similar"), "around")
    # Documents linked to their centre are in one group already: only the others are compared.
    # Each pair of blocks is a task's work of its own, so a large centre is spread by more than its id.
    dealt = open_block_pairs(around, "centre", "a", "similar").repartition("centre", "low", "high")
    close = dealt.groupBy("centre", "low", "high").applyInArrow(_link_around(percent), "a long, b long")
    links = stored(compared.where("similar").select("a", "b").union(close), "near")
    known = stored(connected_components(links), "near_groups")

    # Only pairs across groups can add anything: shingles met within one group are dropped at once.
    placed = prefixes.join(known.withColumnRenamed("id", "doc_id"), "doc_id", "left").join(around.select(F.col("a").alias("doc_id"), "centre"), "doc_id", "left")
    placed = placed.select(*prefixes.columns, "centre", F.coalesce("component_id", "doc_id").alias("grp"))
    open_tokens = placed.groupBy("token").agg(F.min("grp").alias("lo"), F.max("grp").alias("hi")).where("lo < hi").select("token")
    placed = stored(placed.join(open_tokens, "token", "left_semi"), "open")
    x, y = placed.alias("x"), placed.alias("y")
    # x, the larger (by size, then id), sets the number of matches for the pair.
    ahead = (F.col("x.n") > F.col("y.n")) | ((F.col("x.n") == F.col("y.n")) & (F.col("x.doc_id") > F.col("y.doc_id")))
    reach = (F.col("x.need") <= F.col("x.k")) & (F.col("y.need") <= F.col("x.k"))
    new = F.coalesce(F.col("x.centre") != F.col("y.centre"), F.lit(True))  # those around one centre are settled
    pairs = (
        x.join(y, (F.col("x.token") == F.col("y.token")) & ahead & reach & (F.col("x.grp") != F.col("y.grp")) & new & _possible(F.col("x.k"), percent))
        .groupBy(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"), F.col("x.k").alias("k"))
        .agg(F.count("*").alias("c"))
        .where("c >= k")
        .select("a", "b")
    )
    links = links.union(_compared(pairs, documents, size, percent).where("similar").select("a", "b"))
    groups = connected_components(links).select(F.col("id").alias("rep"), "component_id")
    # Representatives are the smallest ids of their copies, so a group's smallest one is its id.
    named = copies.drop("offered").join(groups, "rep", "left").select("key_a", "key_b", "n", F.coalesce("component_id", "rep").alias("component_id"))
    out = sets.where("n > 0").join(named, ["key_a", "key_b", "n"])
    out = out.select("doc_id", F.col("n").cast("long").alias("n_shingles"), "component_id")
    alone = sets.where("n = 0").select("doc_id", F.lit(0).cast("long").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return out.union(alone).groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), F.min("component_id").alias("component_id"))


def drop_similar_documents(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with the one of smallest id of each group of similar ones; all columns stay.

    Of rows that share a kept id all stay, and rows with a null id go.
    """
    groups = similar_groups(documents, size, percent).where("doc_id = component_id").select("doc_id")
    return documents.join(sized(groups, "first-of-group"), "doc_id", "left_semi")


def similar_document_groups(spark, folder: str) -> DataFrame:
    """Groups of ``documents`` whose sets of four-word shingles are at least 85% alike."""
    return similar_groups(read_table(spark, folder, "documents"), size=4, percent=85)

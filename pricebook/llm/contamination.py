"""Benchmark texts inside training documents, found with a positional inverted index.

The index holds, per term, where it stands in the training documents, with the words around it.  A
phrase is looked up through its rarest terms: their position lists, each shifted by the term's place
in the phrase, must agree on a start; the words around then decide.  Only the lists that some phrase
needs are built, so the index stays small next to the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.llm.tables import read_table, sized, stored
from pricebook.llm.words import ALPHANUMERIC, chunks, hash_words

BLOCK_WORDS = 200_000  # benchmark words looked up at once; more items take further passes
_COUNTS = "doc_id long, n_words long, term long, found long"
_POSTINGS = "term long, doc_id long, pos int, before int, around array<long>"
_MATCHES = "doc_id long, start int, length int, phrase int"


def _words(text: pa.Array):
    return hash_words(text, ALPHANUMERIC, lower=True)


def _count(terms: np.ndarray):
    """Words per document, and how often each of ``terms`` (sorted) occurs in the task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms) + 1, np.int64)
        schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "n_words", "term", "found")])
        for batch in chunks(batches):
            words = _words(batch.column("text"))
            total += np.bincount(_places(words.hashes, terms), minlength=len(total))
            none = pa.nulls(batch.num_rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words.counts()), none, none], schema=schema)
        seen = np.flatnonzero(total[:-1])
        none = pa.nulls(len(seen), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, pa.array(terms[seen].view(np.int64)), pa.array(total[seen])], schema=schema)

    return count


def _places(hashes: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Index of each hash in ``terms`` (sorted), or their number if it isn't there."""
    if not len(terms):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    return np.where(terms[at] == hashes, at, len(terms))


def _post(terms: np.ndarray, reach: int):
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = _words(batch.column("text"))
            at = np.flatnonzero(_places(words.hashes, terms) < len(terms))
            row = np.searchsorted(words.first, at, "right") - 1
            low = np.maximum(at - reach, words.first[row])
            high = np.minimum(at + reach + 1, words.first[row + 1])
            ends = np.cumsum(high - low)
            near = np.repeat(high - ends, high - low) + np.arange(ends[-1] if len(ends) else 0)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(words.hashes[at].view(np.int64)),
                    pa.array(ids[row], pa.int64(), from_pandas=True),
                    pa.array(at - words.first[row], pa.int32()),
                    pa.array(at - low, pa.int32()),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(words.hashes[near].view(np.int64))),
                ],
                ["term", "doc_id", "pos", "before", "around"],
            )

    return post


def positional_index(documents: DataFrame, terms: np.ndarray, reach: int) -> DataFrame:
    """``term, doc_id, pos, before, around``: every place of the given hashed terms, ``reach`` words
    of context on either side (``before`` of them ahead of the term)."""
    return stored(documents.select("doc_id", "text").mapInArrow(_post(np.unique(terms), reach), _POSTINGS), "postings")


def phrase_matches(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """``doc_id, start, length, phrase``: exact occurrences of phrases.

    ``phrases`` has a number, its ``terms``, and the two rarest terms with their places
    (``term_a, at_a, term_b, at_b``; the same one twice if it is the only one).
    """
    p = F.broadcast(phrases)  # one block of items
    a = index.join(p, index.term == p.term_a).where("before >= least(at_a, pos) and pos >= at_a")
    a = a.where(F.slice("around", F.col("before") - F.col("at_a") + 1, F.size("terms")) == F.col("terms"))
    a = a.select("doc_id", (F.col("pos") - F.col("at_a")).alias("start"), F.size("terms").alias("length"), "phrase")
    b = index.join(p.select("phrase", "term_b", "at_b"), F.col("term") == F.col("term_b"))
    b = b.select("doc_id", (F.col("pos") - F.col("at_b")).alias("start"), "phrase")
    return a.join(b, ["doc_id", "start", "phrase"], "left_semi").select("doc_id", "start", "length", "phrase")


def proximity_matches(index: DataFrame, phrases: DataFrame, span: int) -> DataFrame:
    """``doc_id, start, phrase``: places from which all distinct ``terms`` of a phrase occur within ``span`` words.

    Order and repeats don't matter.  The index must hold every term of the phrases.
    """
    wanted = phrases.select("phrase", F.size(F.array_distinct("terms")).alias("needed"), F.explode(F.array_distinct("terms")).alias("term"))
    ahead = Window.partitionBy("doc_id", "phrase").orderBy("pos").rangeBetween(0, span - 1)
    met = index.select("term", "doc_id", "pos").join(wanted, "term").withColumn("met", F.size(F.collect_set("term").over(ahead)))
    return met.where("met = needed").select("doc_id", F.col("pos").alias("start"), "phrase").distinct()


def _blocks(items: DataFrame) -> Iterator[tuple[list, pa.Array]]:
    """Benchmark items in blocks of a bounded number of words, or of one item."""
    ids, texts, size = [], [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        if row.text:
            ids.append(row.item_id)
            texts.append(row.text)
            size += len(row.text) // 5 + 1
            if size >= BLOCK_WORDS:
                yield ids, pa.array(texts, pa.string())
                ids, texts, size = [], [], 0
    if ids:
        yield ids, pa.array(texts, pa.string())


def _phrases(ids: list, text: pa.Array, width: int) -> dict[bytes, set]:
    """Distinct windows of the items (hashed words as bytes), each with the items that hold it."""
    words, found = _words(text), {}
    for i, item in enumerate(ids):
        own = words.hashes[words.first[i] : words.first[i + 1]]
        for at in range(max(1, len(own) - width + 1) if len(own) else 0):
            found.setdefault(own[at : at + width].tobytes(), set()).add(item)
    return found


def benchmark_matches(documents: DataFrame, items: DataFrame, width: int = 13) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Where item windows occur in documents: ``(doc_id, n_words)``, ``(doc_id, start, length)`` and ``(doc_id, item_id)``."""
    spark, sizes, spans, holders = documents.sparkSession, None, [], []
    text = documents.select("doc_id", "text")
    for ids, block in _blocks(items):
        found = _phrases(ids, block, width)
        windows = [np.frombuffer(w, np.uint64) for w in found]
        terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *windows]))
        counts = stored(text.mapInArrow(_count(terms), _COUNTS), "counts")
        sizes = sizes or counts.where("n_words is not null").select("doc_id", "n_words")
        often = counts.where("term is not null").groupBy("term").agg(F.sum("found").alias("found")).toPandas()
        frequency = np.zeros(len(terms), np.int64)
        frequency[np.searchsorted(terms, often["term"].to_numpy(np.int64).view(np.uint64))] = often["found"]
        phrases, holding = [], []
        for number, (window, held) in enumerate(zip(windows, found.values())):
            often = frequency[np.searchsorted(terms, window)]
            if often.min() > 0:  # else some word of it is in no document
                a, b = (*np.argsort(often, kind="stable")[:2], 0)[:2] if len(window) > 1 else (0, 0)
                own = window.view(np.int64).tolist()
                phrases.append((number, own, own[a], int(a), own[b], int(b)))
                holding += [(number, item) for item in held]
        if not phrases:
            continue
        wanted = np.array([[p[2], p[4]] for p in phrases], np.int64).view(np.uint64)
        index = positional_index(text, wanted.ravel(), width - 1)
        table = spark.createDataFrame(phrases, "phrase int, terms array<long>, term_a long, at_a int, term_b long, at_b int")
        matches = stored(phrase_matches(index, table), "matches")
        spans.append(matches.select("doc_id", "start", "length"))
        held = F.broadcast(spark.createDataFrame(holding, "phrase int, item_id long"))
        holders.append(matches.select("doc_id", "phrase").distinct().join(held, "phrase").select("doc_id", "item_id"))
    if sizes is None:
        sizes = text.mapInArrow(_count(np.zeros(0, np.uint64)), _COUNTS).where("n_words is not null").select("doc_id", "n_words")
    none = spark.createDataFrame([], "doc_id long, start int, length int"), spark.createDataFrame([], "doc_id long, item_id long")
    for more in spans:
        none = none[0].union(more), none[1]
    for more in holders:
        none = none[0], none[1].union(more)
    return sizes, none[0].distinct(), none[1].distinct()


def contamination(documents: DataFrame, items: DataFrame, width: int = 13, share: float = 0.05) -> DataFrame:
    """``doc_id, n_words, n_hit, items, contaminated``: how much of each document repeats benchmark items.

    Words are lower-cased (A-Z) runs of ASCII letters, digits and any other character beyond ASCII.
    A window is ``width`` consecutive words of an item, or the whole of a shorter one; a document word
    is hit if any occurrence of a window covers it.  A document is contaminated if it has hits and
    they are at least ``share`` of its words.  Null and wordless texts have no words, hits or windows.
    Rows that share an id count as one document where they are hit, and give a row each.  Extra
    columns are ignored.
    """
    sizes, spans, holders = benchmark_matches(documents, items, width)
    order = Window.partitionBy("doc_id").orderBy("start", "length")
    reached = F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", "reached"))
    hits = spans.withColumn("end", F.col("start") + F.col("length")).withColumn("reached", reached)
    hits = hits.groupBy("doc_id").agg(F.sum(fresh).alias("n_hit"))
    held = holders.groupBy("doc_id").agg(F.collect_set("item_id").alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (
        sizes.join(hits.join(held, "doc_id", "left"), "doc_id", "left")
        .select("doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<long>")).alias("items"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.ceil(F.col("n_words") * share - 1e-9)))
    )


def drop_contaminated(documents: DataFrame, items: DataFrame, width: int = 13, share: float = 0.05) -> DataFrame:
    """``documents`` without the contaminated ones; all columns stay."""
    found = contamination(documents, items, width, share).where("contaminated").select("doc_id").distinct()
    return documents.join(sized(found, "contaminated"), "doc_id", "left_anti")


def contaminated_documents(spark, folder: str) -> DataFrame:
    """Overlap of all ``documents`` with all ``benchmark`` items, the items as count and digest."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), "contaminated")

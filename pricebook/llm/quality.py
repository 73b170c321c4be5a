"""Document quality by ordinal regression on graded ratings.

A cumulative-link model: one weight per hashed text feature, shared by all grades, and one ordered
threshold between neighbouring grades.  With ``s`` the sum of a document's weights,
``P(grade > j) = logistic(s - threshold_j)``; the expected grade is the sum of these.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.tables import read_table, stored
from pricebook.llm.words import ALPHANUMERIC, BLANK_SEPARATED, chunks, hash_words, mix64

BUCKETS = 1 << 20  # hashed features
FIT_ROWS = 20_000  # rated documents that the model is fitted on at most
MIN_DOCUMENTS = 5  # a feature of fewer rated documents gets no weight
SHAPE_STEPS = 8

_FEATURES = "doc_id long, features array<int>"


def _shares(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return (total[first[1:]] - total[first[:-1]]) / np.maximum(np.diff(first), 1)


def text_features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of every row, and where each row's begin.

    They are the lower-cased words without punctuation, and the text's shape: which share of its
    blank-separated words is distinct, is all capitals, and ends in a symbol other than a full stop
    or comma, each in a few steps.
    """
    plain = hash_words(text, ALPHANUMERIC, lower=True)
    row = np.repeat(np.arange(len(text)), plain.counts())
    words = hash_words(text, BLANK_SEPARATED)
    n = words.counts()
    at = np.repeat(np.arange(len(text)), n)
    order = np.lexsort((words.hashes, at))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (at[order][1:] != at[order][:-1])
    data = words.data if len(words.data) else np.zeros(1, np.uint8)
    last, head = data[words.ends - 1], data[words.starts]
    symbol = (last < 0x80) & ~ALPHANUMERIC[last] & (last != 0x2E) & (last != 0x2C)
    second = data[np.minimum(words.starts + 1, words.ends - 1)]
    capital = (head >= 65) & (head <= 90) & (second >= 65) & (second <= 90) & (words.ends - words.starts > 1)
    # Longer texts repeat more words, so distinctness is judged against what their length allows.
    shapes = [_shares(fresh, words.first) * np.log2(n + 2) / 4, _shares(capital, words.first), _shares(symbol, words.first)]
    extra = [np.uint64(1000 * (i + 1)) + np.minimum(np.ceil(s * SHAPE_STEPS), 4 * SHAPE_STEPS).astype(np.uint64) for i, s in enumerate(shapes)]
    has = np.flatnonzero(n > 0)
    hashes = np.concatenate([plain.hashes, *(mix64(x[has]) for x in extra)])
    row = np.concatenate([row, *[has] * len(extra)])
    key = np.unique(row.astype(np.int64) * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64))
    return key % BUCKETS, np.searchsorted(key // BUCKETS, np.arange(len(text) + 1))


@dataclass
class OrdinalModel:
    weights: np.ndarray  # one per bucket
    thresholds: np.ndarray  # ascending, one fewer than grades

    def tails(self, text: pa.Array) -> np.ndarray:
        """Per row: the probability of exceeding each grade but the highest."""
        features, first = text_features(text)
        total = np.concatenate([[0.0], np.cumsum(self.weights[features], dtype=np.float64)])
        return _logistic((total[first[1:]] - total[first[:-1]])[:, None] - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(features: np.ndarray, first: np.ndarray, grades: np.ndarray, n_grades: int, decay: float = 1e-4, rounds: int = 300) -> OrdinalModel:
    """Fit by adaptive gradient steps on the ordinal likelihood: every threshold is a yes-or-no question
    with the same weights. Classes count alike, however many documents each has."""
    n, row = len(grades), np.repeat(np.arange(len(grades)), np.diff(first))
    often = np.bincount(features, minlength=BUCKETS)
    keep = often[features] >= MIN_DOCUMENTS
    used, column = np.unique(features[keep], return_inverse=True)
    row = row[keep]
    # Common features tell little for a step of the same size: scale them down.
    scale = 1 / np.sqrt(1 + np.log(np.maximum(often[used], 1)))
    above = grades[:, None] > np.arange(n_grades - 1)
    up = above.mean(axis=0).clip(1e-3, 1 - 1e-3)
    balance = np.where(above, 0.5 / up, 0.5 / (1 - up)) / n
    w, t = np.zeros(len(used)), -np.log(up / (1 - up)) * 0
    mean, spread = np.zeros(len(used) + len(t)), np.zeros(len(used) + len(t))
    for step in range(1, rounds + 1):
        score = np.bincount(row, (w * scale)[column], minlength=n)
        error = (_logistic(score[:, None] - t) - above) * balance
        slope = np.bincount(column, error.sum(axis=1)[row], minlength=len(used)) * scale + decay * w
        g = np.concatenate([slope, -error.sum(axis=0)])
        mean, spread = 0.9 * mean + 0.1 * g, 0.99 * spread + 0.01 * g * g
        move = 0.1 * (1 - step / (rounds + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        w, t = w - move[: len(w)], np.maximum.accumulate(t - move[len(w) :])
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = w * scale
    return OrdinalModel(weights, t)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        features, first = text_features(batch.column("text"))
        lists = [features[a:b] for a, b in zip(first[:-1], first[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lists, pa.list_(pa.int32()))], ["doc_id", "features"])


def _keep_features(known: np.ndarray):
    """Drop all features but the known ones, of which there are ``BUCKETS`` at most."""
    wanted = np.zeros(BUCKETS, bool)
    wanted[known] = True

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("features")
            features = lists.flatten().to_numpy()
            kept = wanted[features]
            ends = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], np.cumsum(lists.value_lengths())])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(features[kept]))], ["doc_id", "features"])

    return keep


def fit_quality_model(documents: DataFrame, ratings: DataFrame, n_grades: int = 3, fit_rows: int = FIT_ROWS) -> OrdinalModel:
    """Fit on at most ``fit_rows`` documents of ``ratings`` (``doc_id, grade``), those with the smallest id hashes.

    Without ratings the model has no weights and rates every text alike.
    """
    chosen = ratings.where("doc_id is not null and grade is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    rated = documents.select("doc_id", "text").join(F.broadcast(stored(chosen, "ratings")), "doc_id")
    found = stored(rated.select("doc_id", "text").mapInArrow(_extract, _FEATURES), "features")
    often = found.select(F.explode("features").alias("f")).groupBy("f").count().where(F.col("count") >= MIN_DOCUMENTS)
    table = found.mapInArrow(_keep_features(often.select("f").toArrow().column("f").to_numpy()), _FEATURES)
    table = table.join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toArrow()
    if not table.num_rows:
        return OrdinalModel(np.zeros(BUCKETS, np.float32), np.arange(n_grades - 1, dtype=float))
    lists = table.column("features").combine_chunks()
    first = np.concatenate([[0], np.cumsum(lists.value_lengths())]).astype(np.int64)
    return fit_ordinal(lists.flatten().to_numpy(zero_copy_only=False), first, table.column("grade").to_numpy(), n_grades)


def _rate(model: OrdinalModel, accept: float):
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            tails = model.tails(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(tails.sum(axis=1)), pa.array(tails[:, -1]), pa.array(tails[:, -1] >= accept)],
                ["doc_id", "expected_grade", "top_probability", "accepted"],
            )

    return rate


def rate_documents(documents: DataFrame, model: OrdinalModel, accept: float = 0.5) -> DataFrame:
    """``doc_id, expected_grade, top_probability, accepted`` of every whole text.

    A document is accepted if its probability of the highest grade is at least ``accept``.  A null or
    blank text has no features and is judged by the thresholds alone.  One row per input row.
    """
    return documents.select("doc_id", "text").mapInArrow(_rate(model, accept), "doc_id long, expected_grade double, top_probability double, accepted boolean")


def keep_accepted(documents: DataFrame, model: OrdinalModel, accept: float = 0.5) -> DataFrame:
    """``documents`` whose probability of the highest grade is at least ``accept``; all columns stay."""
    place = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield batch.filter(pa.array(model.tails(batch.column(place))[:, -1] >= accept))

    return documents.mapInArrow(keep, documents.schema)


def document_grades(labels: DataFrame) -> DataFrame:
    """Grades from the two yes-or-no labels: 0 toxic, 1 harmless but poor, 2 good."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2).alias("grade"))


def rated_documents(spark, folder: str) -> DataFrame:
    """Expected grade of all ``documents`` by a model fitted on the rated ones."""
    documents = read_table(spark, folder, "documents")
    return rate_documents(documents, fit_quality_model(documents, document_grades(read_table(spark, folder, "labels"))))

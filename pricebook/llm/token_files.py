"""Token ids of a corpus in ORC files, ordered by document id, and their reading.

ORC stores the ids with integer run-length encoding, keeps a row index per stripe and a Bloom filter
on the document id, so readers take stripes in parallel and skip those without the wanted documents.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebook.llm.tables import read_table
from pricebook.llm.words import BLANK_SEPARATED, chunks, hash_words
from pricebook.session import scratch_path

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "10000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
KNOWN_WORDS = 2_000_000  # words whose ids a Python worker remembers; then it starts anew
_WORDS_AT_ONCE = 20_000
CHUNK_WORDS = 1 << 18  # words encoded together; each distinct one of them is looked up once


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    Right for tokenizers that drop white space, join characters neither across it nor from a letter or
    digit to a punctuation mark behind it, and take a run of letters as one piece.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core already
        self.tokenizer = Tokenizer.from_file(path)
        special = [(i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special]
        self.border, self.mark = special[0] if special else (None, None)
        self.special = [content.encode() for _, content in special]
        self.lower = self.tokenizer.encode("A").ids == self.tokenizer.encode("a").ids
        self.model = self.tokenizer.model  # each access makes a new copy of the handle
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts, self.lengths, self.ids = (np.zeros(0, np.int64) for _ in range(3))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words and their number per word.

        Runs of ASCII letters need no splitting and go straight to the model, which takes half the time.
        """
        plain = np.array([w.isascii() and w.isalpha() for w in words], bool)
        found = [[t.id for t in self.model.tokenize(w.lower() if self.lower else w)] for w, p in zip(words, plain) if p]
        other_ids, other_lengths = self._split_and_encode([w for w, p in zip(words, plain) if not p])
        lengths = np.zeros(len(words), np.int64)
        lengths[plain], lengths[~plain] = [len(own) for own in found], other_lengths
        ids, of_plain = np.zeros(lengths.sum(), np.int64), np.repeat(plain, lengths)
        ids[of_plain], ids[~of_plain] = [i for own in found for i in own], other_ids
        return ids, lengths

    def _split_and_encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same by the whole tokenizer. Words go in as one text, with a special token as border."""
        ids, lengths = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for at in range(0, len(words), _WORDS_AT_ONCE):
            some = words[at : at + _WORDS_AT_ONCE]
            if self.mark is None:
                found = [e.ids for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
                ids.append(np.array([i for own in found for i in own], np.int64))
                lengths.append(np.array([len(own) for own in found], np.int64))
            else:
                all_ids = np.array(self.tokenizer.encode_batch_fast([self.mark.join(some)], add_special_tokens=False)[0].ids, np.int64)
                border = all_ids == self.border
                ids.append(all_ids[~border])
                lengths.append(np.diff(np.concatenate([[-1], np.flatnonzero(border), [len(all_ids)]])) - 1)
        return np.concatenate(ids), np.concatenate(lengths)

    def encode(self, text: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all rows, ``end_id`` behind each row, and the number of ids per row."""
        words = hash_words(text, BLANK_SEPARATED, self.lower, cut_marks=True)
        data = words.data.tobytes()
        if any(mark in data for mark in self.special):  # a text spells a special token: no shortcuts
            found = self.tokenizer.encode_batch_fast(text.fill_null("").to_pylist(), add_special_tokens=False)
            return np.array([i for e in found for i in (*e.ids, end_id)], np.int32), np.array([len(e.ids) + 1 for e in found], np.int64)
        distinct, example, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > KNOWN_WORDS:
            self.forget()
        new = np.flatnonzero(~np.isin(distinct, self.hashes, assume_unique=True))
        if len(new):
            spelled = [data[a:b].decode() for a, b in zip(words.starts[example[new]].tolist(), words.ends[example[new]].tolist())]
            ids, lengths = self._encode_words(spelled)
            hashes = np.concatenate([self.hashes, distinct[new]])
            order = np.argsort(hashes)
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])[order]
            self.lengths = np.concatenate([self.lengths, lengths])[order]
            self.hashes, self.ids = hashes[order], np.concatenate([self.ids, ids])
        at = np.searchsorted(self.hashes, distinct)[which]
        lengths = self.lengths[at]
        before = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.starts[at] - before[:-1], lengths) + np.arange(before[-1])]
        per_row = before[words.first[1:]] - before[words.first[:-1]]
        out = np.full(len(ids) + len(text), end_id, np.int32)
        out[np.arange(len(ids)) + np.repeat(np.arange(len(text)), per_row)] = ids
        return out, per_row + 1


_encoders: dict[str, WordEncoder] = {}  # by file, for the life of a Python worker


def _encode(tokenizer: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.setdefault(tokenizer, None) or WordEncoder(tokenizer)
        _encoders[tokenizer] = encoder
        part, start = TaskContext.get().partitionId(), 0
        for batch in chunks(batches, CHUNK_WORDS):
            ids, counts = encoder.encode(batch.column("text"), end_id)
            ends = np.cumsum(counts)
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(n, part, np.int32)),
                    batch.column("doc_id"),
                    pa.array(start + ends - counts),
                    pa.array(counts),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids)),
                ],
                ["part", "doc_id", "part_start", "n_tokens", "ids"],
            )
            start += int(ends[-1]) if n else 0

    return encode


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text and write ``doc_id, n_tokens, ids`` in ascending doc_id order as ORC files.

    ``tokenizer`` is a file of the tokenizers library, readable on every executor, whose vocabulary
    ignores white space; no special tokens are added but ``end_id`` behind each document.  A null or
    empty text gives ``end_id`` alone.  Rows that share an id are written one after the other; a null
    id comes first.  Extra columns are ignored.
    """
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = ordered.mapInArrow(_encode(tokenizer, end_id), "part int, doc_id long, part_start long, n_tokens long, ids array<int>")
    rows.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str, only: Column | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` from token files; ``start`` counts the ids of all documents before.

    ``only`` is a condition on doc_id; it reaches the files, which skip stripes by their indexes.
    """
    rows = spark.read.schema("part int, doc_id long, part_start long, n_tokens long, ids array<int>").orc(path)
    # One row per written partition.
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    if only is not None:
        rows = rows.where(only)
    return rows.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        ids, at = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4"), np.concatenate([[0], np.cumsum(lists.value_lengths())])
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:])]
        columns = [batch.column(c) for c in ("doc_id", "start", "n_tokens")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document of token files: place, number of ids and CRC-32 of the ids as little-endian 32-bit numbers."""
    return read_token_files(spark, path).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_documents(spark: SparkSession, documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write token files of ``documents`` to a new shared folder and return their digests, read from the files."""
    path = scratch_path(spark, "token-files")
    write_token_files(documents, path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return token_digests(spark, path)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of the whole ``documents`` table, as digests read back from them."""
    return encode_documents(spark, read_table(spark, folder, "documents"))

"""Document operators against plain versions on small rows; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from pricebook.llm import contamination, mixture, repeated_passages, shards, similar_documents, token_files
from pricebook.llm.words import ALPHANUMERIC, BLANK_SEPARATED, hash_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
SCHEMA = "doc_id long, text string, source string, bucket int, cell string"  # the last two clash with inner names


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghié", k=rng.randint(1, 7))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=rng.choice([3, 12, 13, 60, 200]))) for _ in range(40)]
    near = []
    for text in base[:20]:
        own = text.split(" ")
        own[len(own) // 2] = "Changed"
        near.append(" ".join(own))
    shared = " ".join(rng.choices(words, k=30))
    mixed = [f"{rng.choice(words)} {shared}\n{rng.choice(base)}" for _ in range(10)]
    return [*base, *near, *base[:5], *mixed, None, "", " \t\n", "one", "One", "same " * 50, " ".join(rng.choices(words, k=30_000)), "x" * 70_000]


@pytest.fixture(scope="module")
def rows():
    return [(i * 3, t, None if i % 7 == 0 else f"s{i % 4}", i, "c") for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_words_are_those_of_the_pattern():
    texts = [t for t in _texts()] + ["a.b-c é;Z", "\x0b\x0c x"]
    for pattern, kind, lower in ((WORD, BLANK_SEPARATED, False), (PLAIN, ALPHANUMERIC, True)):
        found, known = hash_words(pa.array(texts), kind, lower), {}
        for i, text in enumerate(texts):
            own = pattern.findall((text or "").translate(LOWER) if lower else text or "")
            hashes = found.hashes[found.first[i] : found.first[i + 1]].tolist()
            assert len(own) == len(hashes)
            assert all(known.setdefault(w, h) == h for w, h in zip(own, hashes))
        assert len(set(known.values())) == len(known)


def test_repeated_passages_go_from_later_documents(documents, rows):
    first: dict = {}
    for i, text, *_ in rows:
        own = WORD.findall(text or "")
        for at in range(len(own) - 12):
            first.setdefault(tuple(own[at : at + 13]), i)
    got = {r["doc_id"]: r for r in repeated_passages.remove_repeated_passages(documents, slice_windows=5_000, bucket_bytes=50_000).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        own = WORD.findall(text or "")
        gone = [False] * len(own)
        for at in range(len(own) - 12):
            if first[tuple(own[at : at + 13])] < i:
                gone[at : at + 13] = [True] * 13
        assert got[i]["kept_text"] == " ".join(w for w, g in zip(own, gone) if not g)
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(own), sum(gone))
        assert sum(s["end"] - s["start"] for s in got[i]["removed"]) == sum(gone)


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_similar_groups_are_the_connected_ones(documents, rows, size, percent):
    sets = {}
    for i, text, *_ in rows:
        own = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(own[a : a + size]) for a in range(max(1, len(own) - size + 1))} if own else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b]) if a < b else 0
            if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents.similar_groups(documents, size, percent).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_contamination_finds_every_window(spark, documents, rows):
    passage = rows[3][1]
    items = [(1, passage), (2, "  ".join(WORD.findall(rows[70][1] or "")[2:20])), (3, "ONE"), (4, None), (5, "..."), (10, passage)]
    windows = defaultdict(set)
    for item, text in items:
        own = PLAIN.findall((text or "").translate(LOWER))
        for at in range(max(1, len(own) - 12) if own else 0):
            windows[tuple(own[at : at + 13])].add(item)
    got = {r["doc_id"]: r for r in contamination.contamination(documents, spark.createDataFrame(items, "item_id long, text string")).collect()}
    hit_somewhere = 0
    for i, text, *_ in rows:
        own = PLAIN.findall((text or "").translate(LOWER))
        hit, held = [False] * len(own), set()
        for length in {len(w) for w in windows}:
            for at in range(len(own) - length + 1):
                if found := windows.get(tuple(own[at : at + length])):
                    hit[at : at + length] = [True] * length
                    held |= found
        assert (got[i]["n_words"], got[i]["n_hit"], set(got[i]["items"])) == (len(own), sum(hit), held)
        assert got[i]["contaminated"] == (any(hit) and 20 * sum(hit) >= len(own))
        hit_somewhere += any(hit)
    assert hit_somewhere >= 3


def test_proximity_ignores_order(spark):
    documents = spark.createDataFrame([(1, "red x green y blue"), (2, "blue red z z z z green")], "doc_id long, text string")
    terms = hash_words(pa.array(["green red blue"]), ALPHANUMERIC, True).hashes
    index = contamination.positional_index(documents, terms, 2)
    phrases = spark.createDataFrame([(0, terms.view(np.int64).tolist())], "phrase int, terms array<long>")
    assert [tuple(r) for r in contamination.proximity_matches(index, phrases, 5).collect()] == [(1, 0, 0)]


def test_mixture_reaches_its_targets(documents, rows):
    size = Counter()
    for _, text, source, *_ in rows:
        size[source] += len(WORD.findall(text or ""))
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight, full = {s: i % 3 + 1 for i, s in enumerate(order)}, set()
    while True:
        level = (sum(size.values()) - sum(3 * size[s] for s in full)) / sum(weight[s] for s in order if s not in full)
        more = {s for s in order if s not in full and level * weight[s] > 3 * size[s]}
        if not more:
            break
        full |= more
    got = mixture.mixture_copies(documents).collect()
    assert sorted(map(str, got)) == sorted(map(str, mixture.mixture_copies(documents).collect()))
    for r in got:
        assert r["target"] == pytest.approx(3 * size[r["source"]] if r["source"] in full else level * weight[r["source"]])
        assert 0 <= r["copies"] <= 3
    assert mixture.mix_sources(documents).count() == sum(r["copies"] for r in got)


def test_shards_are_even_and_keep_copies_together(documents, rows):
    small = documents.where("length(text) < 2000 or text is null")
    got, text = shards.assign_shards(small, 4).collect(), {i: t or "" for i, t, *_ in rows}
    sizes, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        data = text[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[data].add(r["shard"])
    assert len(got) == small.count() and all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.1 * min(sizes.values())


def test_best_fit_takes_the_tightest_bin():
    assert shards.best_fit_decreasing([5, 7, 3, 2, 3], 10) == [1, 0, 0, 1, 1]
    assert len(set(shards.best_fit_decreasing([20, 4, 4], 10))) == 2


def test_token_files_round_trip(spark, documents, rows, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    extra = spark.createDataFrame([(10**6, "It's <|startoftext|>so, (isn't) it?! A.B x'", None, 0, "")], SCHEMA)
    token_files.write_token_files(documents.union(extra), f"{scratch}/tokens", path, end_id=2)
    got = {r["doc_id"]: r for r in token_files.read_token_files(spark, f"{scratch}/tokens").collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    for i, text, *_ in [*rows, *extra.collect()]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[i]["start"], got[i]["ids"]) == (start, ids)
        start += len(ids)
    digest = {r["doc_id"]: r["ids_crc32"] for r in token_files.token_digests(spark, f"{scratch}/tokens").collect()}
    assert all(digest[i] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for i, r in got.items())


def test_empty_tables_give_empty_results(spark):
    none, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert similar_documents.similar_groups(none).count() == 0
    assert contamination.contamination(none, items).count() == 0
    assert mixture.mix_sources(none).count() == 0
    assert shards.assign_shards(none).count() == 0


def test_digest_of_kept_text(spark, sf0001):
    r = repeated_passages.deduplicated_documents(spark, sf0001).where("n_words = n_removed").first()
    assert r is None or r["kept_sha256"] == hashlib.sha256(b"").hexdigest()


def test_small_sets_ask_for_no_more_matches_than_similar_ones_share():
    # One very common shingle makes many matches cheap; at 75%, sets of four and three shingles share three.
    tokens = [1, (1 << 62) + 1, 1 - (1 << 63), 1 - (1 << 62)]
    rows = pa.RecordBatch.from_pylist([{"doc_id": 1, "n": 4, "offered": [1, 1, 1, 1], "tokens": tokens, "dfs": [1000, 2, 2, 2]}])
    assert max(next(similar_documents._place(75)(iter([rows]))).column("k").to_pylist()) == 3

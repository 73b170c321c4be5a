"""Conversation trie, chat formatting and vector codes against plain versions; all rows are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from pricebook.llm import chat_windows, vector_codes
from pricebook.llm.conversation_trie import DoubleArrayTrie, prefix_nodes, turn_arrays

SCHEMA = "conv_id long, turn long, role string, text string, key string, turns int"  # the last two clash with inner names


def _conversations() -> dict[int, list[tuple]]:
    rng = random.Random(11)
    said = [("user", "Hi"), ("assistant", "Hello"), ("user", None), (None, "é"), ("assistant", "x" * 9_000), ("system", "")]
    out = {c: [rng.choice(said[: rng.choice([2, 6])]) for _ in range(rng.randint(1, 7))] for c in range(0, 600, 2)}
    out |= {c: [("system", "Be kind"), ("user", "Again")] for c in range(1001, 1200)}  # copies
    out |= {1300: [("user", "a")] * 700, 1301: [("user", "a")] * 699 + [("user", "b")], 1302: [("user", "a")] * 300}
    return out


@pytest.fixture(scope="module")
def conversations():
    return _conversations()


@pytest.fixture(scope="module")
def rows(spark, conversations):
    rows = [(c, None if i == 0 else i, role, text, "k", i) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _plain_nodes(conversations: dict[int, list[tuple]]) -> Counter:
    members, below = defaultdict(list), defaultdict(list)
    whole = {c: tuple((role or "", text or "") for role, text in turns) for c, turns in sorted(conversations.items())}
    for c, turns in whole.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own = members[node]
        leaves[node] = sum(leaves[b] for b in below[node]) or 1
        saved[node] = sum(saved[b] for b in below[node]) + ((len(own) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in own if len(whole[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        out.append((own[0], len(node), parent, len(own), len(below[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return Counter(out)


@pytest.mark.parametrize("shard_turns", [1 << 19, 2000, 50])
def test_prefix_nodes_match_plain_tree(rows, conversations, shard_turns):
    turns = turn_arrays(rows)
    assert Counter(map(tuple, prefix_nodes(turns, shard_turns).collect())) == _plain_nodes(conversations)


def test_conversations_without_turns_count_at_the_root(spark):
    turns = turn_arrays(spark.createDataFrame([(5, 1, "user", "a", "", 0)], SCHEMA))
    bare = turns.selectExpr("conv_id - 4", "slice(turns, 1, 0)")
    assert Counter(map(tuple, prefix_nodes(turns.union(bare)).collect())) == _plain_nodes({5: [("user", "a")], 1: []})
    assert prefix_nodes(turns.where("false")).count() == 0


def test_double_array_holds_wide_and_narrow_nodes():
    rng = np.random.default_rng(4)
    sequences = [rng.choice([3, 40, 900, 5000, 5001], rng.integers(0, 6)) for _ in range(500)] + [np.array([i]) for i in range(5002)]
    first = np.concatenate([[0], np.cumsum([len(s) for s in sequences])])
    trie = DoubleArrayTrie(np.concatenate(sequences).astype(np.int64), first)
    paths, known = trie.paths(), {}
    for i, s in enumerate(sequences):
        for d, node in enumerate(paths[first[i] + i : first[i + 1] + i + 1].tolist()):
            assert known.setdefault(node, tuple(s[:d])) == tuple(s[:d])
    assert len(known) == len(set(known.values())) and len(trie.check) < 40_000


TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize("budget", [60, 400, 100_000])
def test_formatted_conversations_read_back(rows, conversations, budget):
    windows = chat_windows.format_conversations(rows, TOKENIZER, budget, budget // 4)
    got = {r["conv_id"]: r for r in chat_windows.conversation_digests(windows).collect()}
    assert len(got) == len(conversations)
    for c, turns in conversations.items():
        turns = [(role or "", text or "") for role, text in turns]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert got[c]["n_turns"] == len(turns) and got[c]["loss_chars"] == len(learned)
        assert got[c]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert got[c]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


def test_windows_repeat_the_system_turn_and_keep_to_the_budget(spark):
    said = [(9, 0, "system", "Be brief", "", 0)]
    said += [(9, i, ("assistant", "user")[i % 2], " ".join(["word"] * (i % 30)), "", 0) for i in range(1, 200)]
    windows = chat_windows.format_conversations(spark.createDataFrame(said, SCHEMA), TOKENIZER, 300, 80).orderBy("window").collect()
    encoder = chat_windows.WordEncoder(TOKENIZER)
    new = []
    for w in windows:
        turns = chat_windows.read_turns(w["text"])
        assert turns[0] == ("system", "Be brief") and (w["window"] == 0 or w["n_repeated"] > 1)
        assert len(encoder.tokenizer.encode(w["text"], add_special_tokens=False).ids) <= 300
        assert turns[1 if w["window"] else 0 : w["n_repeated"]] == new[len(new) - w["n_repeated"] + 1 :][: w["n_repeated"]]
        new += turns[w["n_repeated"] :]
    assert new == [(role, text) for _, _, role, text, _, _ in said]


@pytest.mark.parametrize("text", ["<|end|>", "<\\|end|>", "<\\\\|turn|><|text|>", "<<|end|>\n<|turn|>", "\\", "<|", "", "a\n<|end|>\n"])
def test_control_strings_survive(text):
    safe = chat_windows.safe_text(text)
    assert chat_windows.plain_text(safe) == text and not any(mark in safe for mark in ("<|turn|>", "<|text|>", "<|end|>"))
    formatted = f"<|turn|>{safe}<|text|>{safe}<|end|>\n" * 2
    assert chat_windows.read_turns(formatted) == [(text, text)] * 2


def _plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int) -> Counter:
    whole = np.array([[int(np.floor(1024 * float(v))) for v in r[1]] for r in rows]).reshape(len(rows), parts, -1)
    books = [[whole[i, p].copy() for i in range(min(entries, len(rows)))] for p in range(parts)]
    nearest = lambda: [[min((int(((x - e) ** 2).sum()), i) for i, e in enumerate(books[p])) for x in whole[:, p]] for p in range(parts)]
    for _ in range(rounds):
        found = nearest()
        for p in range(parts):
            for i in range(len(books[p])):
                own = [whole[r, p] for r, (_, j) in enumerate(found[p]) if i == j]
                if own:
                    books[p][i] = np.sum(own, axis=0) // len(own)
    found = nearest()
    error, of_label = [sum(found[p][r][0] for p in range(parts)) for r in range(len(rows))], Counter()
    for row, e in zip(rows, error):
        of_label[row[2]] += e
    digest = hashlib.sha256(",".join(str(v) for book in books for e in book for v in e).encode()).hexdigest()
    return Counter((row[0], "".join(f"{found[p][r][1]:02x}" for p in range(parts)), error[r], of_label[row[2]], digest) for r, row in enumerate(rows))


def test_vector_codes_match_all_comparisons(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((9, 12))
    rows = [(i, (centres[i % 9] + rng.standard_normal(12) * 0.3).round(2).tolist(), None if i % 5 == 0 else i % 3) for i in range(10, 330)]
    rows += [(400 + i, rows[3][1], 1) for i in range(40)] + [(500, [0.0] * 12, 2), (501, [-3e4] * 12, 2)]
    odd = [(0, None, 1), (1, [], 1), (2, [None] * 12, 1), (3, [float("nan")] * 12, 1), (4, [float("inf")] * 12, None), (600, [1.0] * 5, 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, label int, whole string").repartition(4)
    for parts, entries in ((4, 40), (3, 256), (1, 1)):
        got = vector_codes.compress_vectors(table, parts, entries, rounds=3)
        assert Counter(map(tuple, got.collect())) == _plain_codes(rows, parts, entries, 3)


def test_no_vectors_give_no_codes(spark):
    for rows in ([], [(1, None, 2)]):
        got = vector_codes.compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
        assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"] and got.count() == 0

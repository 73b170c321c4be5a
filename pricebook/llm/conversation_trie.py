"""Prefix tree of conversations: which opening turns are shared, by how many, and what sharing saves.

Conversations are dealt to shards in the order of their turns, so a shard holds whole subtrees, but for
the nodes on the paths of its first and its last conversation.  Each shard packs its conversations into
a double-array trie and finishes every node that it holds alone.  The two open paths go on with what the
shard knows about their nodes, and are packed again, until one trie joins them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.tables import sized, stored

SHARD_TURNS = 1 << 19  # turns packed at once
SHARD_ROWS = 8  # conversations packed at once at least, however long, so that joining the shards ends
_TURN = pa.struct([("a", pa.int64()), ("b", pa.int64()), ("chars", pa.int64())])
_PART = pa.struct([(c, pa.int64()) for c in ("n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens")])
# A row is a finished node (it has a depth), members that end at an open one (ends), or an open path (turns).
_COLUMNS = {
    "key": pa.binary(), "parent_key": pa.binary(), "conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(),
    "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(),
    "ends": pa.string(), "turns": pa.list_(_TURN), "parts": pa.list_(_PART),
}
_TURNS_DDL = "array<struct<a:bigint,b:bigint,chars:bigint>>"
_PARTS_DDL = "array<struct<n_convs:bigint,conv_id:bigint,n_children:bigint,n_leaves:bigint,saved_tokens:bigint>>"
_DDL = (
    "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    f"n_leaves long, saved_tokens long, ends_sha256 string, ends string, turns {_TURNS_DDL}, parts {_PARTS_DDL}"
)
_NOBODY = np.iinfo(np.int64).max
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_arrays(rows: DataFrame) -> DataFrame:
    """``conv_id, turns``: per conversation its turns in order, as a 128-bit hash and the length of the text.

    Texts stay where they are; only hashes are shuffled.  A null role or text counts as empty.  Rows of
    the same turn number are ordered by role and hash, null numbers come first, repeated rows stay.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        "turn", role.alias("role"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
        F.length(text).cast("long").alias("chars"),
    )
    lists = rows.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return lists.select("conv_id", F.transform("t", lambda t: F.struct(t["a"], t["b"], t["chars"])).cast(_TURNS_DDL).alias("turns"))


class DoubleArrayTrie:
    """Sequences of dense turn ids as two arrays: turn t leads from node s to ``base[s] + t`` if ``check`` there is s.

    The root is node 0.  ``levels`` lists the nodes of each depth.
    """

    def __init__(self, ids: np.ndarray, first: np.ndarray):
        self.ids, self.first = ids, first
        lengths = np.diff(first)
        self._by_length = np.argsort(-lengths, kind="stable")
        self._reaching = np.searchsorted(np.sort(-lengths), -np.arange(lengths.max(initial=0)), "left")
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1, np.int64)
        self.check[0] = 0
        self._free, self._end = 1, 1  # no slot below the first is free, none from the second on is taken
        self.levels = [np.zeros(1, np.int64)]
        kinds, state = int(ids.max(initial=0)) + 1, np.zeros(len(lengths), np.int64)
        for depth, n in enumerate(self._reaching):
            rows = self._by_length[:n]
            turn = ids[first[rows] + depth]
            self._add(np.unique(state[rows] * kinds + turn), kinds)
            state[rows] = self.base[state[rows]] + turn

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def _add(self, edges: np.ndarray, kinds: int) -> None:
        """Place the children of some nodes; ``edges`` are node * kinds + turn, ascending."""
        node, turn = edges // kinds, edges % kinds
        at = np.flatnonzero(np.diff(node, prepend=-1))
        sizes = np.diff(at, append=len(node))
        slots = np.empty(len(node), np.int64)
        for a, n in zip(at[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            slots[a : a + n] = self._place(turn[a : a + n])
            self.check[slots[a : a + n]] = node[a]
        single = at[sizes == 1]  # an only child can take any slot
        if len(single):
            self._reserve(self._end + len(single))
            free = self._free + np.flatnonzero(self.check[self._free : self._end + len(single)] < 0)[: len(single)]
            slots[single], self.check[free] = free, node[single]
            self._free, self._end = int(free[-1]) + 1, max(self._end, int(free[-1]) + 1)
        self.base[node] = slots - turn
        self.levels.append(slots)

    def _place(self, turns: np.ndarray) -> np.ndarray:
        """Slots for siblings: the first free place that fits among some, else behind all others."""
        offsets = turns - turns[0]
        self._reserve(self._end + 4096 + int(offsets[-1]) + 1)
        while self._free < self._end and (self.check[self._free : self._free + 4096] >= 0).all():
            self._free = min(self._end, self._free + 4096)
        starts = self._free + np.flatnonzero(self.check[self._free : self._free + 4096] < 0)[: max(1, 4096 // len(turns))]
        starts = np.append(starts[starts < self._end], self._end)
        fits = (self.check[starts[:, None] + offsets] < 0).all(axis=1)
        slots = starts[np.argmax(fits)] + offsets
        self._end = max(self._end, int(slots[-1]) + 1)
        return slots

    def paths(self) -> np.ndarray:
        """The node after each number of turns, 0 included, of every sequence, one behind the other."""
        rows = len(self.first) - 1
        begin = self.first[:-1] + np.arange(rows)
        out, state = np.zeros(len(self.ids) + rows, np.int64), np.zeros(rows, np.int64)
        for depth, n in enumerate(self._reaching):
            some = self._by_length[:n]
            after = self.base[state[some]] + self.ids[self.first[some] + depth]
            assert (self.check[after] == state[some]).all()
            state[some] = out[begin[some] + depth + 1] = after
        return out


def _dense_ids(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Equal turns get equal numbers from 0 on, in order of appearance, so that siblings get close ones."""
    if not len(a):
        return np.zeros(0, np.int64)
    order = np.lexsort((b, a))
    new = np.ones(len(a), bool)
    new[1:] = (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0)
    begins = np.flatnonzero(new)
    rank = np.empty(len(begins), np.int64)
    rank[np.argsort(np.minimum.reduceat(order, begins))] = np.arange(len(begins))
    out = np.empty(len(a), np.int64)
    out[order] = rank[np.cumsum(new) - 1]
    return out


def _prefix_keys(turns: np.ndarray) -> list[bytes]:
    """A name for the first 0, 1, 2 ... turns that is the same in every shard."""
    chain = hashlib.blake2b(digest_size=16)
    keys = [chain.digest()]
    for turn in turns:
        chain.update(turn.tobytes())
        keys.append(chain.digest())
    return keys


def _batch(**columns) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[c], kind) if c in columns else pa.nulls(n, kind) for c, kind in _COLUMNS.items()], names=list(_COLUMNS)
    )


def _lists(kind: pa.StructType, columns: list[np.ndarray], lengths: list[int]) -> pa.Array:
    values = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(kind))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values)


def _pack(rows: pa.Table, whole: bool) -> Iterator[pa.RecordBatch]:
    """Finished nodes, members ending at open nodes, and open paths of consecutive rows; ``whole`` if they are all."""
    lists = rows.column("turns").combine_chunks()
    first = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    a, b, chars = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
    trie = DoubleArrayTrie(_dense_ids(a, b), first)
    at, begin = trie.paths(), first + np.arange(len(first))
    conversations = rows.column("parts").null_count > 0
    if conversations:
        ids = rows.column("conv_id").to_numpy()
        own = [np.ones(len(at), np.int64), np.repeat(ids, np.diff(begin))] + [np.zeros(len(at), np.int64)] * 3
    else:
        own = [x.to_numpy(zero_copy_only=False) for x in rows.column("parts").combine_chunks().flatten().flatten()]
    size = len(trie.check)
    n_convs, smallest = np.zeros(size, np.int64), np.full(size, _NOBODY)
    children, leaves, saved, last_chars = (np.zeros(size, np.int64) for _ in range(4))
    np.minimum.at(smallest, at, own[1])
    for total, part in zip((n_convs, children, leaves, saved), (own[0], *own[2:])):
        np.add.at(total, at, part)
    inner = np.ones(len(at), bool)
    inner[begin[:-1]] = False
    last_chars[at[inner]] = chars

    edges = [at[begin[0] : begin[1]], at[begin[-2] : begin[-1]]]
    if np.array_equal(*edges):
        edges.pop()
    open_ = np.zeros(size, bool)
    if not whole:
        open_[np.concatenate(edges)] = True
    for depth in range(len(trie.levels) - 1, -1, -1):
        done = trie.levels[depth]
        done = done[~open_[done]]
        leaves[done] += children[done] == 0
        saved[done] += (n_convs[done] - 1) * last_chars[done]
        if depth:
            for total, part in ((children, 1), (leaves, leaves[done]), (saved, saved[done])):
                np.add.at(total, trie.check[done], part)

    keys: dict[int, bytes] = {}  # of the nodes that other shards may hold too
    for row in {0, len(first) - 2} if conversations else range(len(first) - 1):
        turns = np.stack([a[first[row] : first[row + 1]], b[first[row] : first[row + 1]]], axis=1)
        keys.update(zip(at[begin[row] : begin[row + 1]].tolist(), _prefix_keys(turns)))

    ends: dict[int, str] = {}
    if conversations:
        final = at[begin[1:] - 1]
        cuts = np.flatnonzero(np.diff(final, prepend=-1)).tolist()
        names = [str(i) for i in ids.tolist()]
        members = {int(final[i]): (int(ids[i]), ",".join(names[i:j])) for i, j in zip(cuts, [*cuts[1:], len(names)])}
        shared = {node: m for node, m in members.items() if open_[node]}
        if shared:
            yield _batch(key=[keys[n] for n in shared], conv_id=[m[0] for m in shared.values()], ends=[m[1] for m in shared.values()])
        ends = {node: hashlib.sha256(m[1].encode()).hexdigest() for node, m in members.items()}

    depths = np.repeat(np.arange(len(trie.levels)), [len(x) for x in trie.levels])
    nodes = np.concatenate(trie.levels)
    depths, nodes = depths[~open_[nodes]], nodes[~open_[nodes]]
    parents = trie.check[nodes]
    hanging = open_[parents]
    yield _batch(
        key=[keys.get(n) for n in nodes.tolist()] if not conversations else pa.nulls(len(nodes), pa.binary()),
        parent_key=[keys[p] if h else None for p, h in zip(parents.tolist(), hanging.tolist())],
        conv_id=smallest[nodes], depth=depths, parent_conv_id=pa.array(smallest[parents], mask=hanging | (nodes == 0)),
        n_convs=n_convs[nodes], n_children=children[nodes], n_leaves=leaves[nodes], saved_tokens=saved[nodes],
        ends_sha256=[ends.get(n, _NO_ENDS) for n in nodes.tolist()],
    )
    if whole:
        return
    parts = [np.concatenate([x[e] for e in edges]) for x in (n_convs, smallest, children, leaves, saved)]
    if len(edges) > 1:  # nodes on both paths count once
        again = len(edges[0]) + np.flatnonzero(np.isin(edges[1], edges[0]))
        for part, nothing in zip(parts, (0, _NOBODY, 0, 0, 0)):
            part[again] = nothing
    turns = [np.concatenate([x[first[0] : first[1]], x[first[-2] : first[-1]]][: len(edges)]) for x in (a, b, chars)]
    yield _batch(turns=_lists(_TURN, turns, [len(e) - 1 for e in edges]), parts=_lists(_PART, parts, [len(e) for e in edges]))


def _shards(whole: bool, shard_turns: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns, rows = [], 0, 0
        for batch in batches:
            lengths = batch.column("turns").value_lengths().to_numpy(zero_copy_only=False)
            at = 0
            while at < batch.num_rows:
                reached = turns + np.cumsum(lengths[at:]) + np.arange(1, batch.num_rows - at + 1)
                end = batch.num_rows if whole else min(batch.num_rows, at + max(int(np.searchsorted(reached, shard_turns)) + 1, SHARD_ROWS - rows))
                held.append(batch.slice(at, end - at))
                turns, rows, at = int(reached[end - at - 1]), rows + end - at, end
                if not whole and turns >= shard_turns and rows >= SHARD_ROWS:
                    yield from _pack(pa.Table.from_batches(held), whole)
                    held, turns, rows = [], 0, 0
        if rows:
            yield from _pack(pa.Table.from_batches(held), whole)

    return pack


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node over its members, which arrive in order and in parts."""
    key, digest = None, None
    for batch in batches:
        done = []
        for k, part in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if k != key:
                if digest:
                    done.append((key, digest.hexdigest()))
                key, digest = k, hashlib.sha256(part.encode())
            else:
                digest.update(b"," + part.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.binary(), pa.string()))], ["key", "digest"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["key", "digest"])


def prefix_nodes(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct opening of the given ``conv_id, turns`` (see ``turn_arrays``), the empty one included.

    ``conv_id`` is the smallest conversation that opens so, ``depth`` the number of turns,
    ``parent_conv_id`` that of the opening one turn shorter (null for the root), ``n_convs`` the
    conversations that open so, ``n_children`` the different next turns, ``n_leaves`` the openings
    below, itself included, that nothing continues, and ``saved_tokens`` the characters that storing
    each turn of the subtree once saves.  ``ends_sha256`` digests the ids, ascending and joined by
    commas, of the conversations that end here.  A conversation without turns counts at the root; no
    conversations give no rows.  A conversation is one row: 24 bytes a turn have to fit in a task.
    """
    rows = conversations.select("conv_id", "turns", F.lit(None).cast(_PARTS_DDL).alias("parts"))
    ordered = rows.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    packed = stored(ordered.mapInArrow(_shards(False, shard_turns), _DDL), "trie-shards")
    lower, ends = packed.where("depth is not null"), packed.where("ends is not null")

    upper, paths = None, packed.where("turns is not null")
    while True:
        n, turns = paths.agg(F.count("*"), F.coalesce(F.sum(F.size("turns") + 1), F.lit(0))).first()
        shards = min(turns // shard_turns, n // SHARD_ROWS)
        paths = paths.select("conv_id", "turns", "parts")
        last = shards <= 1
        paths = paths.coalesce(1) if last else paths.repartitionByRange(shards, "turns")
        joined = stored(paths.sortWithinPartitions("turns").mapInArrow(_shards(last, shard_turns), _DDL), "trie-joined")
        found = joined.where("depth is not null")
        upper = found if upper is None else upper.union(found)
        if last:
            break
        paths = joined.where("turns is not null")

    digests = ends.select("key", "conv_id", "ends").repartition("key").sortWithinPartitions("key", "conv_id")
    digests = digests.mapInArrow(_digest_ends, "key binary, digest string")
    upper = upper.join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("digest", "ends_sha256")).select(lower.columns)
    upper = sized(upper, "trie-upper")
    parents = upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    nodes = lower.union(upper)
    hanging = nodes.where("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("_parent"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return nodes.where("parent_key is null").select(columns).union(hanging.select(columns))


def conversation_prefixes(rows: DataFrame) -> DataFrame:
    """``prefix_nodes`` of ``conv_id, turn, role, text`` rows; other columns are ignored."""
    return prefix_nodes(turn_arrays(rows))

"""Dealing the members of large groups into pairs of blocks."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

from pricebook.llm.blocks import open_block_pairs


def test_every_open_pair_meets_once_and_settled_ones_never(spark):
    rows = [(g, i, i % share != 0) for g, n, share in (("many", 40, 5), ("open", 9, 1), ("one", 30, 30), ("pair", 2, 2)) for i in range(n)]
    rows += [("settled", i, True) for i in range(20)] + [("alone", 0, False)]
    dealt = open_block_pairs(spark.createDataFrame(rows, "grp string, id int, done boolean"), "grp", "id", "done", block_rows=4).collect()
    tables, met = defaultdict(list), defaultdict(int)
    for r in dealt:
        tables[r["grp"], r["low"], r["high"]].append(r)
    for (group, low, high), members in tables.items():
        for a, b in combinations(sorted(members, key=lambda r: r["id"]), 2):
            if (a["block"] != b["block"]) == (low != high):
                met[group, a["id"], b["id"]] += 1
    done = {(g, i): d for g, i, d in rows}
    wanted = {(g, a, b) for (g, a), (h, b) in combinations(sorted(done), 2) if g == h and not (done[g, a] and done[g, b])}
    assert dict(met) == dict.fromkeys(wanted, 1)

"""Shares of the sources before and after mixing."""

from __future__ import annotations

from collections import Counter

from pricebook.llm.mixture import mix_sources, mixture_report, source_shares

SCHEMA = "doc_id long, source string, text string"


def _shares(df):
    return {r["source"]: tuple(r)[1:] for r in df.collect()}


def test_shares_equal_counting_the_mix(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    count = lambda rows: sum((Counter({r["source"]: len((r["text"] or "").split())}) for r in rows), Counter())
    before, after = count(documents.select("source", "text").collect()), count(mix_sources(documents).select("source", "text").collect())
    got = _shares(mixture_report(spark, odd))
    assert set(got) == {r["source"] for r in documents.select("source").distinct().collect()}
    for source, (words, share, mixed, mixed_share) in got.items():
        assert (words, mixed) == (before[source], after[source])
        assert abs(share - words / before.total()) < 1e-12 and abs(mixed_share - mixed / after.total()) < 1e-12


def test_white_space_of_any_script_parts_words(spark):
    rows = [(1, "a", "one two　three four\x85five"), (2, None, "six, -"), (3, "blank", " \n"), (4, "blank", None)]
    got = _shares(source_shares(spark.createDataFrame(rows, SCHEMA)))
    assert {s: v[:2] for s, v in got.items()} == {"a": (5, 5 / 7), None: (2, 2 / 7), "blank": (0, 0.0)}


def test_no_words_give_no_shares(spark):
    assert _shares(source_shares(spark.createDataFrame([(1, "a", ""), (2, None, None)], SCHEMA))) == {"a": (0, None, 0, None), None: (0, None, 0, None)}
    assert _shares(source_shares(spark.createDataFrame([], SCHEMA))) == {}

"""Mixing sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebook.llm.tables import read_table, sized, stored

SALTS = 64  # draws tried per source
WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: str) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], max_repeats: float) -> DataFrame:
    """``source, source_size, target`` for a table of ``source, size`` rows.

    Sources in code point order, null last, take the weights in turn and share the size of all
    sources.  A source stops at ``max_repeats`` times its own size, and what it can't take goes to
    the others by weight.  With sources in the order of room over weight, the level per weight rises
    while sources are stopped and falls afterwards, so its maximum is the level that all others get.
    One row per source is sorted here, never documents.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    filling = Window.orderBy("ratio", F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cycle = F.array(*map(F.lit, map(float, weights)))
    room = F.col("source_size") * F.lit(float(max_repeats))
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    filled = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(cycle, (F.row_number().over(order) - 1) % len(weights)))
        .withColumn("room", room)
        .withColumn("ratio", F.col("room") / F.col("weight"))
        .withColumn("share", share)
        .withColumn("level", F.max("share").over(everything))
    )
    return filled.select("source", "source_size", F.least("room", F.col("level") * F.col("weight")).alias("target"))


def _extra(salt: Column) -> Column:
    """Whether a document gets the copy that the fraction of its rate stands for."""
    draw = F.pmod(F.xxhash64("doc_id", salt), F.lit(1 << 30)) / float(1 << 30)
    return draw < F.col("rate") - F.floor("rate")


def mixture_copies(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies``: how often the mix takes each document.

    A source's rate is its target over its size.  Each document is taken the whole part of the rate,
    and once more with the fraction as probability, drawn from a hash of its id and a salt.  Of
    ``SALTS`` salts a source uses the one that brings it nearest to its target, since a few very long
    documents can carry a single draw far off.  The same rows and ``seed`` always give the same mix.
    A null text has size 0; a source without words has the rate 0.  Rows that share an id draw alike.
    """
    sizes = stored(documents.select("doc_id", "source", n_words("text").alias("size")), "sizes")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stored(source_targets(sizes, list(weights), max_repeats).withColumn("rate", rate), "targets")
    same = F.col("d.source").eqNullSafe(F.col("t.source"))
    rated = sizes.alias("d").join(targets.alias("t"), same).select("d.*", "source_size", "target", "rate")
    salts = [seed * SALTS + i for i in range(SALTS)]
    taken = [F.sum(F.when(_extra(F.lit(salt)), F.col("size")).otherwise(0)) for salt in salts]
    missing = F.first("target") - F.floor(F.first("rate")) * F.first("source_size")
    tried = rated.groupBy("source").agg(F.array(*taken).alias("taken"), missing.alias("missing"))
    off = F.transform("taken", lambda t, i: F.named_struct(F.lit("off"), F.abs(t - F.col("missing")), F.lit("salt"), i + F.lit(salts[0])))
    chosen = stored(tried.select("source", F.array_min(off)["salt"].alias("salt")), "salts")
    copies = (F.floor("rate") + _extra(F.col("salt")).cast("long")).alias("copies")
    return rated.alias("d").join(chosen.alias("t"), same).select("doc_id", "d.source", "size", "source_size", "target", copies)


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """The mix itself: every document as many times as ``mixture_copies`` says, all columns kept.

    Rows with a null id go.
    """
    times = "_copies"
    while times in documents.columns:
        times += "_"
    copies = mixture_copies(documents, weights, max_repeats, seed).where("copies > 0").select("doc_id", F.col("copies").alias(times)).distinct()
    again = F.explode(F.array_repeat(F.lit(0), F.col(times).cast("int"))).alias(times)
    return documents.join(sized(copies, "copies"), "doc_id").select(*documents.columns, again).drop(times)


def mixed_documents(spark, folder: str) -> DataFrame:
    """All ``documents`` mixed with source weights 1, 2, 3 in turn; ``taken`` counts words with repeats."""
    mix = mixture_copies(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def source_shares(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """``source, words_before, share_before, words_after, share_after``: what mixing with ``weights`` makes of each source.

    Words are runs of anything but Unicode white space; a null text has none.  A document that the mix
    takes several times counts each time.  Shares are null if there are no words at all.  Only one row
    per source is ever compared with the totals.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\p{IsWhite_Space}]+")), F.lit(0)).cast("long")
    total = lambda rows, name: rows.groupBy("source").agg(F.sum("words").alias(name))
    documents = documents.select("doc_id", "source", "text")
    before = total(documents.select("source", words.alias("words")), "words_before")
    after = total(mix_sources(documents, weights).select("source", words.alias("words")), "words_after")
    both = before.alias("b").join(after.alias("a"), F.col("b.source").eqNullSafe(F.col("a.source")), "left")
    both = both.select("b.source", "words_before", F.coalesce("words_after", F.lit(0)).alias("words_after"))
    everything = Window.partitionBy()
    share = lambda c: F.col(c) / F.nullif(F.sum(c).over(everything), F.lit(0))
    return both.select("source", "words_before", share("words_before").alias("share_before"), "words_after", share("words_after").alias("share_after"))


def mixture_report(spark, folder: str) -> DataFrame:
    """Each source's share of the words of ``documents`` before and after mixing."""
    return source_shares(read_table(spark, folder, "documents"))

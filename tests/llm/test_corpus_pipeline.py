"""The whole corpus pipeline on a small corpus; its texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_drops_what_each_stage_is_for(spark, scratch):
    rng = random.Random(9)
    good, bad = (["".join(rng.choices(letters, k=6)) for _ in range(150)] for letters in ("abcdefghij", "mnopqrstuv"))
    text = lambda words, n=60: " ".join(rng.choices(words, k=n))
    rows = [(i, text(good), f"s{i % 3}", i) for i in range(200)] + [(i, text(bad), "s1", i) for i in range(200, 300)]
    item = text(good, 30)
    rows += [(300 + i, rows[7][1], "s2", 0) for i in range(20)]  # copies
    rows += [(400, f"{text(good, 20)} {item} {text(good, 20)}", "s0", 0), (401, None, None, 0), (402, "", "s1", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, _copies int").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 200), int(i >= 250)) for i in range(0, 300, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = [r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect()]
    assert kept == sorted(kept)
    documents = set(kept)
    assert not documents & (set(range(200, 300)) | set(range(300, 320)) | {400})
    assert len(documents & set(range(200))) > 100
    copies, stages = spark.read.parquet(f"{scratch}/documents.parquet"), dict(corpus_pipeline.STAGES)
    good_ones = stages["quality"](spark, copies, scratch)
    assert good_ones.columns == copies.columns and {r[0] for r in good_ones.select("doc_id").collect()} >= set(range(200)) | set(range(300, 320))
    clean = stages["decontamination"](spark, copies, scratch)
    assert {r[0] for r in clean.select("doc_id").collect()} == {r[0] for r in rows} - {400}

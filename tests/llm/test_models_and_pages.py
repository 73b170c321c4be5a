"""Embeddings, page text, quality and licences; all rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricebook.llm import licences, page_text, quality, similar_vectors
from pricebook.llm.tables import read_table


def test_similar_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows, base = [], rng.standard_normal((40, 32))
    for i in range(300):
        rows.append((i, (base[i % 40] + rng.standard_normal(32) * rng.choice([0.02, 0.1, 0.14])).tolist(), i % 40 % 3))
    odd = [(300, None, 1), (301, [0.0] * 32, 1), (302, [float("nan")] * 32, 1), (303, rows[0][1], None), (304, [None] * 32, 0)]
    got = {r["vec_id"]: r for r in similar_vectors.similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    x, label = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = (x @ x.T >= 0.98) & (label[:, None] == label)
    expected = near.sum(axis=1) - 1
    found = np.array([got[i]["n_links"] for i in range(300)])
    assert (found <= expected).all() and found.sum() >= 0.98 * expected.sum() > 0
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i in range(300, 305))


def test_thousands_of_equal_vectors_count_each_other(spark):
    rng = np.random.default_rng(8)
    one, other = rng.standard_normal((2, 16))
    rows = [(i, one.tolist(), 1) for i in range(5, 5005)] + [(i, (one + 0.001).tolist(), 1) for i in range(6000, 6003)]
    rows += [(7000, other.tolist(), 1), (7001, one.tolist(), 2), (7002, one.tolist(), None)] + [(i, [0.0] * 16, 1) for i in range(8000, 8010)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in similar_vectors.similar_vectors(table).collect()}
    assert got == {i: (5002, 5, i == 5) if i < 7000 else (0, i, True) for i, *_ in rows}


PAGE = """<html><head><title>T</title><script>var x = "</p><p>no";</script></head><body><header>Site</header><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Caf&eacute; &amp; bar {0}</h1><p>First <b>bold</b>
 line {0}.<p>Second&nbsp;line<br>goes on.<aside>More</aside><div class="comments"><p>Nice!</p></div></article><footer>(c)</footer></body></html>"""


def test_article_without_its_surroundings(spark):
    rows = [(i, f"https://a.example/{i}", PAGE.replace("{0}", str(i))) for i in range(4)]
    rows += [(4, None, PAGE), (5, "https://b.example/", None), (6, "odd", ""), (7, "https://b.example/x", "<p>Only text, cut o"), (8, "//a.example/z", "<main><p>Other layout</main>")]
    got = {r["page_id"]: r["text"] for r in page_text.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(4):
        assert got[i] == f"Café & bar {i}\n\nFirst bold line {i}.\n\nSecond line goes on."
    assert (got[5], got[6], got[7], got[8]) == ("", "", "Only text, cut o", "Other layout")
    assert got[4].startswith("Café & bar {0}")


WRAPPED = [
    '<div class="content has-sidebar"><article><p>{0}</p></article><div class="sidebar"><p>Latest posts</p></div></div>',
    '<form action="/"><main><p>{0}</p></main><input name="q"></form>',
    '<form action="/"><div id="top"><p>{0}</p></div><div class="ad">Buy</div></form>',
    '<div class="page with-banner"><div class="banner">Sale</div><p>{0}</p></div>',
    '<header>Site<article><p>{0}</p></article>',
    '<div class="story">{0}</div><aside><article>Another story</article></aside>',
]


@pytest.mark.parametrize("page", WRAPPED)
def test_wrappers_named_like_chrome_keep_their_article(page):
    text = "The mill by the river was rebuilt in spring, and the boats came back."
    found = page_text.article_text(f"<html><body><nav><a href=/>Home</a></nav>{page.replace('{0}', text)}</body></html>", None)
    assert text in found.split("\n\n") and not {"Home", "Latest posts", "Buy", "Sale", "Site"} & set(found.split("\n\n"))


def test_text_shared_by_a_hosts_pages_is_left_out(spark):
    menu = '<div class="top-links"><a href=/>Home</a> <a href=/shop>Shop</a></div><div class="left-col"><p>Try our new boots today.</p></div>'
    section = '<div class="rivers"><p>All about rivers.</p></div>'
    rows = [(i, f"https://a.example/{i}", f"<html><body>{menu}{section * (i % 2)}<div class=text><p>Story {i} begins.<p>It ends {i}.</div></body></html>") for i in range(12)]
    copy = "<html><body><p>The same story.<p>On every page.</body></html>"
    rows += [(20 + i, f"https://b.example/{i}", copy) for i in range(12)]
    got = {r["page_id"]: r["text"] for r in page_text.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i} begins.\n\nIt ends {i}." for i in range(12)} | {20 + i: "The same story.\n\nOn every page." for i in range(12)}


@pytest.mark.parametrize("box", ["article", "div class=recipe"])
def test_recurring_headings_stay_however_many_pages_a_host_has(spark, box):
    menu = '<div class="top-links"><a href=/>Home</a></div><div class="left-col"><p>Try our new boots today.</p></div>'
    recipe = "<h1>Soup {0}</h1><h2>Ingredients</h2><p>{0} onions and a litre of stock.</p><h2>Method</h2><p>Boil for {0} minutes, then rest it.</p>"
    page = f"<html><body>{menu}<{box}>{recipe}</{box.split()[0]}><div class=end><p>All rights with us.</p></div></body></html>"
    rows = [(100 * n + i, f"https://{n}.example/{i}", page.replace("{0}", str(i))) for n in (3, 12) for i in range(n)]
    got = {r["page_id"]: r["text"] for r in page_text.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    wanted = "Soup {0}\n\nIngredients\n\n{0} onions and a litre of stock.\n\nMethod\n\nBoil for {0} minutes, then rest it."
    assert got == {100 * n + i: wanted.replace("{0}", str(i)) for n in (3, 12) for i in range(n)}


def test_quality_on_held_out_ratings(spark, data_root):
    folder = f"{data_root}/sf0.1"
    documents, grades = read_table(spark, folder, "documents"), quality.document_grades(read_table(spark, folder, "labels"))
    model = quality.fit_quality_model(documents, grades.where("doc_id % 4 <> 0"))
    assert (np.diff(model.thresholds) >= 0).all()
    rated = quality.rate_documents(documents, model).join(grades.where("doc_id % 4 = 0"), "doc_id")
    right = rated.agg(F.avg((F.col("accepted") == (F.col("grade") == 2)).cast("double")), F.avg(F.when(F.col("grade") == 2, F.col("accepted").cast("double")))).first()
    assert right[0] > 0.9 and right[1] > 0.93


def test_quality_is_fitted_on_all_features_of_a_text():
    rows = pa.RecordBatch.from_pylist([{"doc_id": 1, "text": " ".join(f"word{i}" for i in range(5000))}])
    features, _ = quality.text_features(rows.column("text"))
    assert next(quality._extract(iter([rows]))).column("features").to_pylist() == [features.tolist()] and len(features) > 4900


def test_quality_without_ratings_or_text(spark):
    documents = spark.createDataFrame([(1, None), (2, ""), (3, "word")], "doc_id long, text string")
    model = quality.fit_quality_model(documents, spark.createDataFrame([], "doc_id long, grade int"))
    assert quality.rate_documents(documents, model).count() == 3
    assert quality.keep_accepted(documents, model, accept=0.0).count() == 3


@pytest.fixture(scope="module")
def licensed(spark):
    rows = [(i, f"The river {i} ran past old mills\nand nobody had seen the boats since spring {i}.") for i in range(300)]
    rows += [(900, "Intro.\nReleased under the MIT License.\nMore."), (901, "Licensed under the Apache License, Version 2.0."), (902, None), (903, "")]
    return {r["doc_id"]: r for r in licences.document_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}


def test_licence_statements(licensed):
    assert len(licensed) == 304
    assert {i: r["families"] for i, r in licensed.items() if r["families"]} == {900: ["mit"], 901: ["apache"]}


# Wordings that aren't among the known statements, but for the first three.
FORMS = [
    ("MIT License", "mit"),
    ("SPDX-License-Identifier: MIT", "mit"),
    ("License: MIT", "mit"),
    ("// SPDX-License-Identifier: GPL-2.0-or-later", "gpl"),
    ("# License: BSD-3-Clause, see LICENSE.txt", "bsd"),
    ("Distributed under the terms of the Apache License 2.0", "apache"),
    ("The photos are available under CC BY-SA 3.0.", "cc-by-sa"),
    ("GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999", "lgpl"),
    ("of this software and associated documentation files (the \"Software\"), to deal", "mit"),
    ("   * Redistributions of source code must retain the above copyright notice,", "bsd"),
    ("SPDX-License-Identifier: MIT OR Apache-2.0", "apache mit"),
    ("Dual licensed under the MIT and GPL licenses.", "gpl mit"),
    ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", "apache mit"),
    ("GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007", "agpl"),
    ("SPDX-License-Identifier: ISC", None),
    ("Licensed under the Eclipse Public License 2.0", None),
    ("He lost his driving licence in spring.", None),
]


def test_licence_forms(spark):
    rows = [(i, f"The river {i} ran past old mills and the software of the town\nand nobody had seen the boats since spring {i}.") for i in range(300)]
    rows += [(1000 + i, f"Intro.\n{text}\nMore.") for i, (text, _) in enumerate(FORMS)]
    got = {r["doc_id"]: r["families"] for r in licences.document_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(text, got[1000 + i]) for i, (text, _) in enumerate(FORMS)] == [(text, (families or "").split()) for text, families in FORMS]
    assert not any(got[i] for i in range(300))


def test_licence_bound_counts_all_ordinary_text(spark):
    # One source fills the first rows; the text that looks most like a licence comes last, next to a real one.
    rows = [(i, "The same old line.") for i in range(5000)]
    rows += [(5000 + i, f"Boat {i} left.\nThe driving licence of captain {i} is in the drawer.\nReleased under the MIT License.") for i in range(50)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = licences.licence_statements(documents).collect()
    assert sum(r["families"] == ["mit"] for r in found) == 50 and sum(not r["families"] for r in found) <= 5
    _, trained = licences.fit_licence_model(documents)
    _, again = licences.fit_licence_model(documents.orderBy(F.desc("doc_id")))
    assert {r[0] for r in trained.collect()} == {r[0] for r in again.collect()}
    scores = spark.range(501, 1001).select((F.col("id") / 1000).alias("confidence"))
    assert abs(licences.confidence_bound(scores, 100_000) - 0.9) < 0.002 and licences.confidence_bound(scores, 1_000_000) == 0.5

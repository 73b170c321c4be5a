"""Licence statements in documents, by a trained paragraph classifier.

Words and word pairs feed a sparse multinomial logistic regression that tells licence
families from ordinary text.  It is trained here on the statements below and on ordinary paragraphs
of the corpus.  A family counts only above a confidence that hardly any of the ordinary paragraphs
outside the training reaches, and only if the paragraph shares enough wording with one of its statements, or is a part of one, as in
licence texts with short lines.
"""

from __future__ import annotations

from textwrap import wrap

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm.tables import read_table, stored

ORDINARY_PARAGRAPHS = 4_000  # unlabelled paragraphs used for training at most
FALSE_ALARMS = 0.001  # share of all ordinary paragraphs outside the training that may pass the confidence bound
WORDING = 0.6  # share of a statement's words and word pairs that a paragraph must have, or the statement of the paragraph's
SHARED_TERMS = 3  # words and word pairs that the two must share at least

# Names and short names of each licence family.
NAMES = {
    "agpl": (["GNU Affero General Public License", "GNU AGPL"], ["AGPL", "AGPLv3", "AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"]),
    "apache": (["Apache License", "Apache License 2.0", "Apache Software License"], ["Apache", "Apache-2.0", "Apache 2.0"]),
    "bsd": (["BSD License", "BSD 3-Clause License", "BSD 2-Clause License", "New BSD License", "Simplified BSD License"], ["BSD", "BSD-3-Clause", "BSD-2-Clause"]),
    "cc-by": (["Creative Commons Attribution 4.0 International License", "Creative Commons Attribution License"], ["CC BY", "CC BY 4.0", "CC-BY-3.0"]),
    "cc-by-nc": (["Creative Commons Attribution-NonCommercial 4.0 International License", "Creative Commons Attribution-NonCommercial License"], ["CC BY-NC", "CC BY-NC 4.0", "CC-BY-NC-3.0"]),
    "cc-by-sa": (["Creative Commons Attribution-ShareAlike 4.0 International License", "Creative Commons Attribution-ShareAlike License"], ["CC BY-SA", "CC BY-SA 4.0", "CC-BY-SA-3.0"]),
    "cc0": (["CC0 1.0 Universal Public Domain Dedication", "Creative Commons Zero License"], ["CC0", "CC0-1.0", "CC0 1.0"]),
    "gpl": (["GNU General Public License", "GNU General Public License v3.0", "GNU GPL"], ["GPL", "GPLv2", "GPLv3", "GPL-2.0", "GPL-3.0", "GPL-2.0-only", "GPL-3.0-or-later"]),
    "lgpl": (["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL"], ["LGPL", "LGPLv3", "LGPL-2.1", "LGPL-3.0", "LGPL-2.1-only", "LGPL-3.0-or-later"]),
    "mit": (["MIT License", "MIT/Expat License"], ["MIT"]),
    "mpl": (["Mozilla Public License", "Mozilla Public License 2.0"], ["MPL", "MPL-2.0", "MPL 2.0"]),
}
# Headings, sentences and tags that they stand in.
_NAME_FORMS = ["{}", "Licensed under the {}.", "Released under the {}.", "License: {}", "This project is licensed under the terms of the {}, see the LICENSE file for details."]
_SHORT_FORMS = ["SPDX-License-Identifier: {}", "License: {}", "{} License", "{} licensed", "Licensed under {}.", "Released under the {} license."]

# Documents with these words give no examples of ordinary text.
_LEGAL = r"(?i)licen[sc]e|copyright|public domain|free software|CC BY|redistribut|warrant(y|ies)|merchantab|hereby granted|the .software.\)"
# Paragraphs that state a licence, if maybe an unknown one, are no ordinary text.
_GRANT = r"(?i)\b(licen[sc]ed|released|distributed|available) under\b|\bSPDX-|\bpublic licen[sc]e\b|\ball rights reserved\b"

# Usual statements without those, and paragraphs of the full licence texts and notices.
STATEMENTS = {
    "agpl": ["Licensed under the GNU Affero General Public License.", "This program is free software under the GNU Affero General Public License, version 3."],
    "apache": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License.", "You may not use this file except in compliance with the License."],
    "bsd": ["Released under the BSD License.", "Licensed under the 3-Clause BSD License.", "Redistribution and use in source and binary forms, with or without modification, are permitted."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc0": ["Released under CC0 1.0.", "This work is dedicated to the public domain."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU General Public License, version 2.", "Released under the GPL."],
    "lgpl": ["Licensed under the GNU Lesser General Public License.", "Released under the LGPL."],
    "mit": ["Released under the MIT License.", "Licensed under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License.", "Licensed under the Mozilla Public License 2.0."],
}
_TEXTS = {
    "agpl": ["Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently offer all users interacting with it remotely through a computer network an opportunity to receive the Corresponding Source of your version."],
    "apache": [
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "See the License for the specific language governing permissions and limitations under the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "bsd": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.",
    ],
    "cc0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program. If not, see https://www.gnu.org/licenses/.",
    ],
    "lgpl": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation."],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
        "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ],
    "mpl": ["If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
}
for _family, (_names, _short) in NAMES.items():
    STATEMENTS[_family] += _TEXTS.get(_family, []) + [f.format(n) for f in _NAME_FORMS for n in _names] + [f.format(n) for f in _SHORT_FORMS for n in _short]
FAMILIES = sorted(STATEMENTS)
_LEADS = ["", "Copyright 2020 The Authors. ", "Notice: ", "All files here: "]


def _once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """``rows`` with a column that later steps read but never compute again: Spark merges no step across ``explode``."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


def _with_terms(rows: DataFrame) -> DataFrame:
    """``rows`` with ``terms``: the lower-cased words of ``text`` and its pairs of neighbouring words."""
    rows = _once(rows, "_words", F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), ""))
    n_pairs = F.greatest(F.size("_words") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("_words", 1, n_pairs), F.slice("_words", 2, n_pairs), lambda a, b: F.concat(a, F.lit(" "), b))
    return _once(rows, "terms", F.concat("_words", pairs)).drop("_words")


def paragraphs(documents: DataFrame) -> DataFrame:
    """``doc_id, number, text``: every line of every document that isn't blank."""
    lines = documents.select("doc_id", F.posexplode(F.split("text", r"\n")).alias("number", "text"))
    return lines.where(F.trim("text") != "")


def fit_licence_model(documents: DataFrame, ordinary: int = ORDINARY_PARAGRAPHS) -> tuple[PipelineModel, DataFrame]:
    """The classifier, and the ordinary paragraphs (``text``) that it was trained on. Class 0 is ordinary text.

    These are different texts with the smallest hashes, so neither the order of the input nor copies matter.
    """
    spark = documents.sparkSession
    known = [(float(FAMILIES.index(f) + 1), lead + s) for f, own in STATEMENTS.items() for s in own for lead in _LEADS]
    # Licence texts often come in short lines, each a paragraph of its own.
    known += [(float(FAMILIES.index(f) + 1), line) for f, own in _TEXTS.items() for s in own for width in (60, 72, 80) for line in wrap(s, width)]
    plain = paragraphs(documents.where(~F.coalesce("text", F.lit("")).rlike(_LEGAL)))
    # Half of all texts stay outside the training at least; of many, only few are sorted.
    key, share = F.shiftrightunsigned(F.xxhash64("text"), 1), min(0.5, 4 * ordinary / max(1, plain.count()))
    plain = plain.select("text", key.alias("key")).where(F.col("key") < int(share * 2**63)).distinct()
    plain = stored(plain.orderBy("key", "text").limit(ordinary).select("text"), "ordinary")
    rows = plain.select(F.lit(0.0).alias("family"), "text").union(spark.createDataFrame(known, "family double, text string"))
    # A text without any term of the statements is ordinary, even if the corpus has no such example.
    rows = rows.union(spark.createDataFrame([(0.0, "")], "family double, text string"))
    weight = F.when(F.col("text") == "", ordinary / 4).when(F.col("family") == 0, 1.0).otherwise(ordinary / len(known))
    rows = stored(_with_terms(rows).select("family", "terms", weight.alias("weight")).coalesce(1), "statements")
    # Terms of the statements tell licences from other text; all the rest would only cost time.
    vocabulary = CountVectorizer(inputCol="terms", outputCol="features", binary=True).fit(rows.where("family > 0"))
    regression = LogisticRegression(labelCol="family", weightCol="weight", family="multinomial", elasticNetParam=1.0, regParam=1e-4, maxIter=60, standardization=False)
    model = Pipeline(stages=[vocabulary, regression]).fit(rows)
    return model, plain


def confidence_bound(likely: DataFrame, n_ordinary: int, false_alarms: float = FALSE_ALARMS) -> float:
    """The confidence that a share of ``false_alarms`` of all ordinary paragraphs exceeds, 0.5 at least.

    ``likely`` holds the ``confidence`` of those of the ``n_ordinary`` that exceed 0.5; the others need no place in it.
    """
    n, allowed = likely.count(), false_alarms * n_ordinary
    return likely.approxQuantile("confidence", [1 - allowed / n], 0.0001)[0] if n > allowed else 0.5


def _scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(_with_terms(rows))
    return _once(scored, "scores", vector_to_array("probability")).drop("features", "rawPrediction", "probability", "prediction")


def _wording(spark: SparkSession) -> DataFrame:
    """Per family: the terms of each statement, those that no other family's statements have, and which of these its names have."""
    rows = stored(_with_terms(spark.createDataFrame([(f, s) for f in FAMILIES for s in STATEMENTS[f]], "family string, text string")), "wording")
    own = rows.select("family", F.explode("terms").alias("term")).groupBy("term").agg(F.collect_set("family").alias("f")).where("size(f) = 1")
    own = own.groupBy(F.col("f")[0].alias("family")).agg(F.collect_list("term").alias("own"))
    names = _with_terms(spark.createDataFrame([(f, " ".join(n for own in NAMES[f] for n in own)) for f in FAMILIES], "family string, text string"))
    own = own.join(names.select("family", F.col("terms").alias("named")), "family")
    own = own.select("family", "own", F.array_intersect("own", "named").alias("own_names"))
    return rows.groupBy("family").agg(F.collect_list("terms").alias("statements")).join(own, "family")


def licence_statements(documents: DataFrame) -> DataFrame:
    """``doc_id, number, text, families, confidence``: paragraphs that state a licence, or several.

    A paragraph is a line.  ``families`` is empty where the classifier is sure of a licence but no known
    statement confirms which.  Null and blank texts have no paragraphs.  Extra columns are ignored.
    """
    model, trained = fit_licence_model(documents)
    lines = paragraphs(documents)
    found = _scores(model, lines).where((1 - F.col("scores")[0]) > 0.5)
    likely = F.array_position(F.col("scores"), F.array_max(F.slice("scores", 2, len(FAMILIES)))).cast("int") - 2
    likely = F.array(*map(F.lit, FAMILIES))[likely].alias("likely")
    found = found.select("doc_id", "number", "text", "terms", likely, (1 - F.col("scores")[0]).alias("confidence"))
    found = stored(found.withColumn("line", F.monotonically_increasing_id()), "likely-statements")
    size = F.size(F.array_distinct("terms"))
    enough = lambda s: F.greatest(F.lit(SHARED_TERMS), WORDING * F.least(size, F.size(F.array_distinct(s))))
    shared = F.arrays_overlap("own", "terms") & F.exists("statements", lambda s: F.size(F.array_intersect(s, F.col("terms"))) >= enough(s))
    # A line may name several licences. The likeliest is compared, and each other one whose name has a term of its own in it.
    wording = stored(_wording(documents.sparkSession), "families")
    own = F.broadcast(wording.select("family", F.explode("own_names").alias("term")))
    named = found.select("line", "terms", F.explode(F.array_distinct("terms")).alias("term")).join(own, "term").select("line", "terms", "family")
    named = named.union(found.select("line", "terms", "likely")).distinct()
    named = named.join(F.broadcast(wording), "family").where(shared).groupBy("line").agg(F.array_sort(F.collect_set("family")).alias("families"))
    families = F.coalesce("families", F.array().cast("array<string>")).alias("families")
    found = stored(found.join(named, "line", "left").select("doc_id", "number", "text", families, "confidence"), "statements-found")

    key = F.xxhash64("text").alias("key")
    trained = F.broadcast(trained.select(key))
    states = (F.size("families") > 0) | F.col("text").rlike(_GRANT)
    n_ordinary = lines.count() - lines.select(key).join(trained, "key", "left_semi").count() - found.where(states).count()
    bound = confidence_bound(found.where(~states).select(key, "confidence").join(trained, "key", "left_anti"), n_ordinary)
    return found.where(F.col("confidence") > bound)


def document_licences(documents: DataFrame) -> DataFrame:
    """``doc_id, families, n_statements, n_unknown``: one row per document, lists in alphabetical order.

    Rows that share an id share their findings.
    """
    found = licence_statements(documents).groupBy("doc_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("families")))).alias("families"), F.count("*").alias("n_statements"), F.count_if(F.size("families") == 0).alias("n_unknown")
    )
    none = F.lit(0).cast("long")
    return documents.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("families", F.array().cast("array<string>")).alias("families"), F.coalesce("n_statements", none).alias("n_statements"), F.coalesce("n_unknown", none).alias("n_unknown")
    )


def licensed_documents(spark, folder: str) -> DataFrame:
    """Licence families stated in each of all ``documents``."""
    return document_licences(read_table(spark, folder, "documents"))

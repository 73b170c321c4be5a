"""From raw documents to training token files, in five stages.

``run(spark, folder)`` takes the ``documents`` table of a folder through all of them.  Each stage works
on what the one before has kept, written to shared storage, and a lost executor repeats part of one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricebook.llm.contamination import drop_contaminated
from pricebook.llm.mixture import mix_sources
from pricebook.llm.quality import document_grades, fit_quality_model, keep_accepted
from pricebook.llm.similar_documents import drop_similar_documents
from pricebook.llm.tables import read_table, stored
from pricebook.llm.token_files import encode_documents


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what a model fitted on the rated documents takes for poor or toxic."""
    return keep_accepted(docs, fit_quality_model(docs, document_grades(read_table(spark, folder, "labels"))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return drop_similar_documents(docs, size=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin documents so that sources reach their target weights."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files and return their digest per document."""
    return encode_documents(spark, docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixture", mix),
    ("token files", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``; the last one's result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes the documents that the one before it kept and returns
documents again; the last returns their places in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.common import store
from hostlens.llm.exact_dedup import find_duplicates
from hostlens.llm.jaccard_join import link_documents
from hostlens.llm.language_id import LETTER, UNKNOWN, fit_languages, identify_languages
from hostlens.llm.packing import pack_documents
from hostlens.llm.queries import default_vocabulary
from hostlens.llm.source_mixing import mix_sources
from hostlens.sources.tables import read_table


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, null included."""
    kept = ids.select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept"]), "left_semi")


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a letter; those without a stated language get the predicted.

    It stays null where no document states one to learn from.
    """
    # Other columns stand aside, whatever their names.
    others = F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("document")
    found = identify_languages(docs.select("text", others), fit_languages(docs)).where(F.col("text").rlike(LETTER))
    known = {"text": F.col("text"), "lang": F.coalesce("document.lang", F.nullif("lang_pred", F.lit(UNKNOWN)))}
    return found.select(*[known.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts, and one row of each document."""
    return _only(docs, find_duplicates(docs).where("kept")).dropDuplicates(["doc_id", "text"])


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles."""
    return _only(docs, link_documents(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them, a row for each time."""
    copies = mix_sources(docs).groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies")).where("copies > 0")
    times = copies.select(F.col("doc_id").alias("taken"), F.explode(F.sequence(F.lit(1), "copies")))
    return docs.join(times, docs["doc_id"].eqNullSafe(times["taken"])).select(*[docs[c] for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document in training sequences."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("language", with_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("sequences", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs

"""The corpus jobs: each reads its tables from a folder and returns a DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.chat_format import format_conversations, read_back
from hostlens.llm.common import store
from hostlens.llm.exact_dedup import find_duplicates
from hostlens.llm.hard_negatives import mine_hard_negatives
from hostlens.llm.jaccard_join import link_documents
from hostlens.llm.language_id import fit_languages, identify_languages
from hostlens.llm.license_scan import PHRASES, scan_licenses
from hostlens.llm.middle_filling import fill_in_middle, restore_texts
from hostlens.llm.packing import pack_documents
from hostlens.llm.quality_rules import judge, learn_rules, text_statistics
from hostlens.llm.simhash_dedup import group_documents
from hostlens.llm.source_mixing import mix_sources
from hostlens.llm.substring_dedup import remove_repeats
from hostlens.llm.toxicity import fit_toxicity, score_toxicity
from hostlens.sources.tables import read_table


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and statements of every document."""
    found = scan_licenses(read_table(spark, data_dir, "documents"))
    places = [F.col("places")[label] for label in PHRASES.values()]
    everywhere = F.concat(*places)
    base = F.array_compact(F.array(*[F.when(F.size(p) > 0, F.lit(label)) for p, label in zip(places, PHRASES.values())]))
    own = F.transform("hits", lambda h: h["label"])
    score = F.array_max(F.concat(F.transform("hits", lambda h: h["confidence"]),
                                 F.array(F.when(F.size(everywhere) > 0, 0.6).otherwise(0.0))))
    return found.select(
        "doc_id", "n_words", F.size(everywhere).cast("long").alias("n_base"),
        F.array_min(everywhere).cast("long").alias("first_word"), F.array_max(everywhere).cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(base, own))), ",").alias("labels"), score.alias("score"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Digests of all conversations as read back from their training windows."""
    back = read_back(format_conversations(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    mix = mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", F.col("source_size").cast("long").alias("source_size"), "target",
                      (F.col("copies") * F.col("size")).alias("taken"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether fixed and learned rules keep it."""
    statistics = store(text_statistics(read_table(spark, data_dir, "documents")), "quality-statistics")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    rules = learn_rules(statistics.join(labels, "doc_id"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judge(statistics, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("rule") == 0)).alias("kept"), "rule")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays of each group of equal texts."""
    return find_duplicates(read_table(spark, data_dir, "documents"))


def default_vocabulary() -> bytes:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_vocabulary())


def _fold(folds: int) -> Column:
    """A document's fold: rows kept back from training have a fixed one."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(_fold(5) != 0))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(_fold(4) != 2)
    found = score_toxicity(docs, fit_toxicity(docs, labels))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "score",
                        (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents without passages of 13 words that earlier ones have."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return link_documents(read_table(spark, data_dir, "documents"), width=3, percent=90)


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector of a table with ``vec_id, label, embedding``."""
    rows = vectors.select("vec_id", "label", F.col("embedding").alias("vector"))
    found = mine_hard_negatives(rows, F.col("vec_id") % 100 == 0)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def middle_filled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents rearranged to fill in their middle, and of what is read back."""
    back = restore_texts(fill_in_middle(read_table(spark, data_dir, "documents")))
    return back.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
                       F.sha2("text", 256).alias("restored_sha256"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in three bits at most."""
    return group_documents(read_table(spark, data_dir, "documents"))

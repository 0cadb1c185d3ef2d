"""Corpus jobs over a folder of stored tables: `documents`, `pages`, `benchmark`, `labels`, `conversations`."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.llm import (
    chat_roles, decontamination, exact_duplicates, language_model, merkle_manifest, mixing, near_duplicates, quality,
    repeated_paragraphs, repeated_strings, token_alignment, toxicity, web_archive,
)
from casewatch.llm.labels import fold

# A document is kept as good from this score on.
GOOD_QUALITY = 0.3

# A document is reported as toxic from this score on.
TOXIC = 0.7

# The corpus tree: kind of document by length, then language, then source.
# Sources share equally, so a source that delivers most of the text does not dominate.
MIX_WEIGHTS = {
    ("long",): 3.0, ("medium",): 2.0, ("short",): 1.0,
    **{(kind, lang): w for kind in ("long", "medium", "short") for lang, w in (("en", 4.0), ("de", 2.0))},
}


def mix_levels() -> list[Column]:
    length = F.coalesce(F.length("text"), F.lit(0))
    kind = F.when(length >= 5000, "long").when(length >= 1000, "medium").otherwise("short")
    return [kind, F.col("lang"), F.col("source")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back, repeated pages as revisits."""
    pages = _table(spark, tables_dir, "pages")
    records = pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("target_uri"), F.col("html").alias("payload"))
    return web_archive.archived_payloads(records).withColumnRenamed("record_id", "page_id")


def repaired_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation with legal roles, rendered turn by turn."""
    return chat_roles.repair_roles(_table(spark, tables_dir, "conversations"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paragraph that stands, nearly the same, in another place of the corpus."""
    return repeated_paragraphs.repeated_paragraphs(_table(spark, tables_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays of all documents with the same text."""
    return exact_duplicates.exact_duplicates(_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, from labels outside the held-out fold."""
    docs = _table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    model = quality.fit_quality(docs, _table(spark, tables_dir, "labels"), "quality", ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = decontamination.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    items = F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, from labels outside the held-out fold."""
    docs = _table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    model = toxicity.fit_toxicity(docs, _table(spark, tables_dir, "labels"), "toxic", ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document's text is to a model of the documents outside the held-out fold."""
    docs = _table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 7) == 2
    model = language_model.fit_language_model(docs.where(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        language_model.text_scores(model, F.col("text")).alias("scores"),
    )
    return scored.select("doc_id", "held_out", "train_tokens", "scores.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the group of near copies that it belongs to."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def mixed_reading_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the mixed corpus reads, in which epoch and place."""
    levels = mix_levels()
    measured = mixing.store(mixing.measure(_table(spark, tables_dir, "documents"), levels), "measured")
    plan = mixing.mixing_plan(measured, len(levels), MIX_WEIGHTS)
    return mixing.read_epochs(measured, plan, len(levels)).select(
        "doc_id", F.col("level_0").alias("kind"), F.col("level_1").alias("lang"), F.col("level_2").alias("source"),
        "tokens", "epoch", "place",
    )


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle manifest of the documents, and whether it notices texts that were lower-cased."""
    docs = _table(spark, tables_dir, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    touched = F.when(fold("doc_id", 3) == 0, lowered).otherwise(F.col("text"))
    rows = docs.select(
        "doc_id", "lang", merkle_manifest.leaf_digest(*fields, F.col("text")).alias("leaf"),
        merkle_manifest.leaf_digest(*fields, touched).alias("found_leaf"),
    )
    manifest = merkle_manifest.merkle_manifest(rows, "lang", ["doc_id"])
    folded = merkle_manifest.folded_root(F.col("found_leaf"), F.col("path"))
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", merkle_manifest.proof_digest(F.col("path")).alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier in the corpus."""
    cut = repeated_strings.cut_repeated_strings(_table(spark, tables_dir, "documents"))
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentence piece tokenizer line up in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in (token_alignment.BYTE_TOKENIZER, token_alignment.PIECE_TOKENIZER)]
    aligned = token_alignment.align_tokens(_table(spark, tables_dir, "documents"), *paths)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rated = token_alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

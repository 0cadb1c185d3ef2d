"""Exact duplicates with a two-pass Bloom filter.

The first pass counts how many texts hit each slot of a filter of fixed size and
keeps the slots that were hit more than once. The second pass tests every text
against them: a text with a slot of its own is unique and passes straight
through, and only the others are shuffled and grouped by their full digest.
A filter that is too small for the table sends more texts to the shuffle; the
result stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.llm.storage import store

# 64 slots make a word of the filter, so at most 1,048,576 words of 16 bytes are broadcast.
FILTER_SLOTS = 1 << 26

WHITESPACE = r"[ \t-\r]+"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without spaces, tabs and line breaks; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), WHITESPACE, "").cast("binary"), 256)


def _slots(digest: Column, slots: int) -> list[Column]:
    return [F.pmod(F.xxhash64(digest, F.lit(seed)), F.lit(slots)) for seed in (1, 2)]


def repeated_slots(digests: DataFrame, slots: int = FILTER_SLOTS) -> DataFrame:
    """First pass: the filter's words, with a bit set for each slot hit more than once."""
    hits = digests.select(F.explode(F.array(*_slots(F.col("text_sha256"), slots))).alias("slot"))
    return (
        hits.groupBy("slot").agg(F.count("*").alias("n")).where("n > 1")
        .groupBy(F.expr("slot div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits"))
    )


def mark_repeats(rows: DataFrame, filter_words: DataFrame, slots: int = FILTER_SLOTS) -> DataFrame:
    """Second pass: add `maybe_repeated`, false only for digests that occur once."""
    test = F.lit(True)
    for k, slot in enumerate(_slots(F.col("text_sha256"), slots)):
        words = filter_words.select(F.col("word").alias(f"word_{k}"), F.col("bits").alias(f"bits_{k}"))
        rows = rows.withColumn(f"slot_{k}", slot)
        rows = rows.join(F.broadcast(words), F.expr(f"slot_{k} div 64 = word_{k}"), "left")
        test &= F.expr(f"coalesce(shiftright(bits_{k}, cast(slot_{k} % 64 as int)) & 1, 0) = 1")
    helpers = [f"{name}_{k}" for k in (0, 1) for name in ("slot", "word", "bits")]
    return rows.withColumn("maybe_repeated", test).drop(*helpers)


def exact_duplicates(docs: DataFrame, slots: int = FILTER_SLOTS) -> DataFrame:
    """Which document stays for each text.

    Takes `doc_id` and `text`; other columns are ignored. Of equal texts the one
    with the most characters before normalisation stays, then the smallest
    doc_id; one without a doc_id stays only if no other has one. Returns one row
    per document: `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256`. Null
    and empty texts equal each other. Rows with the same text and doc_id, null
    included, share their fate.
    """
    digests = store(
        docs.select(
            "doc_id", text_digest(F.col("text")).alias("text_sha256"),
            F.coalesce(F.length(F.col("text").cast("string")), F.lit(0)).alias("length"),
        ),
        "digests",
    )
    marked = mark_repeats(digests, store(repeated_slots(digests, slots), "filter"), slots)
    contested = marked.where("maybe_repeated")
    groups = (
        contested.groupBy("text_sha256")
        .agg(F.count("*").alias("group_size"), F.min(F.struct(F.isnull("doc_id"), -F.col("length"), "doc_id")).alias("best"))
        .where("group_size > 1").select("text_sha256", "group_size", F.col("best.doc_id").alias("keep_id"))
    )
    alone = marked.where("not maybe_repeated").select(
        "doc_id", "text_sha256", F.lit(1).cast("long").alias("group_size"), F.col("doc_id").alias("keep_id")
    )
    grouped = contested.join(groups, "text_sha256", "left").select(
        "doc_id", "text_sha256", F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
    )
    return alone.union(grouped).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, slots: int = FILTER_SLOTS) -> DataFrame:
    """The documents that stay, with all their columns.

    Only documents whose text may be repeated are shuffled with their text.
    """
    decisions = store(exact_duplicates(docs, slots), "decisions")
    filter_words = store(repeated_slots(decisions, slots), "filter")
    rows = docs.select(
        F.struct("*").alias("document"), F.col("doc_id").alias("id"), text_digest(F.col("text")).alias("text_sha256")
    )
    marked = mark_repeats(rows, filter_words, slots)
    key = [F.col("doc_id").alias("keep_id"), F.col("text_sha256").alias("keep_sha256")]
    staying = decisions.where("kept and group_size > 1").select(*key).distinct()
    unique = decisions.where("group_size = 1")
    unique = mark_repeats(unique, filter_words, slots).where("maybe_repeated").select(*key)
    same = F.expr("text_sha256 = keep_sha256 and id <=> keep_id")
    contested = marked.where("maybe_repeated").join(staying.union(unique), same, "left_semi")
    return marked.where("not maybe_repeated").select("document.*").union(contested.select("document.*"))

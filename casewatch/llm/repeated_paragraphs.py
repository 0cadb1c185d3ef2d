"""Passages that repeat across documents, found by paragraph.

The texts' own lines do not tell where a repeated passage starts: it may be wrapped
anew or stand inside a longer line. So paragraphs are cut from the stream of words
at places that the words themselves choose: of every 26 neighbouring places, the
one whose first words have the smallest hash starts a paragraph of 26 words. Two
copies of a passage of more than 50 words have at least one such paragraph in common.

Every paragraph is a set of word shingles. Two sets with a Jaccard similarity of 0.75
or more have one of a few leading shingles in common, whatever words differ, so each
paragraph meets all that are similar to it. Those that meet are compared on their full
sets, and the confirmed links are joined to clusters. Of each cluster the first
document keeps its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm.near_duplicates import SHINGLE, linked_sets, shared_buckets
from casewatch.llm.storage import store
from casewatch.llm.words import SPACED_WORDS, hash_windows, hash_words, mix, smallest, text_data, text_slices
from casewatch.session import broadcast_if_small

# Passages of at least this many words are found.
PASSAGE = 51
WORDS = 26


class Paragraphs(NamedTuple):
    """Paragraphs of several texts, one entry each."""

    rows: np.ndarray  # the text
    starts: np.ndarray  # first byte in the text
    stops: np.ndarray  # byte after the last word's first one
    shingles: np.ndarray  # one row each, sorted; a shingle can occur twice


def paragraphs(texts: pa.Array) -> Paragraphs:
    """The paragraphs of all texts that have enough words for a passage."""
    words = hash_words(texts, SPACED_WORDS)
    ends = text_data(texts)[1]
    per_text = np.diff(words.bounds)
    shingles = hash_windows(words.hashes, SHINGLE)
    n = len(words.hashes) - PASSAGE + 1
    if n <= 0:
        none = np.empty(0, np.int64)
        return Paragraphs(none, none, none, np.empty((0, WORDS - SHINGLE + 1), np.uint64))
    # The place in the lowest bits makes the first of equal starts the smallest.
    place = np.uint64((1 << len(shingles).bit_length()) - 1)
    keys = (shingles & ~place) | np.arange(len(shingles), dtype=np.uint64)
    chosen = (smallest(keys, PASSAGE - WORDS + 1)[:n] & place).astype(np.int64)
    inside = np.arange(n) + PASSAGE <= np.repeat(words.bounds[1:], per_text)[:n]
    chosen = chosen[inside]
    chosen = chosen[np.diff(chosen, prepend=-1) != 0]
    rows = np.searchsorted(words.bounds, chosen, "right") - 1
    own = np.sort(np.lib.stride_tricks.sliding_window_view(shingles, WORDS - SHINGLE + 1)[chosen], axis=1)
    next_starts = np.append(words.starts, ends[-1])[chosen + WORDS]
    stops = np.minimum(next_starts, ends[rows + 1])
    return Paragraphs(rows, words.starts[chosen] - ends[rows], stops - ends[rows], own)


def _distinct(shingles: np.ndarray) -> np.ndarray:
    """Where each row of sorted shingles has a new value."""
    return np.diff(shingles, axis=1, prepend=shingles[:, :1] + np.uint64(1)) != 0


def _set_ids(shingles: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """Equal sets have equal ids."""
    sums = np.where(distinct, mix(shingles), np.uint64(0)).sum(axis=1, dtype=np.uint64)
    return mix(sums + distinct.sum(axis=1).astype(np.uint64)).view(np.int64)


def _leading(distinct: np.ndarray) -> np.ndarray:
    """Where each row of sorted shingles has those that a similar set must share one of.

    Similar sets have three quarters of either in common. So of the n shingles of a
    set, no more than n // 4 can come before the first common one, in any fixed order.
    Here the largest hashes come first: paragraphs start at small ones, so that
    unlike paragraphs often have these in common.
    """
    after = np.cumsum(distinct[:, ::-1], axis=1)[:, ::-1]
    return distinct & (after <= after[:, :1] // 4 + 1)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, limit=1 << 20):
        found = paragraphs(batch.column("text"))
        distinct = _distinct(found.shingles)
        leading = _leading(distinct)
        ends = np.append(0, np.cumsum(leading.sum(axis=1)))
        yield pa.record_batch({
            "doc_id": batch.column("doc_id").take(pa.array(found.rows)), "start": found.starts, "stop": found.stops,
            "set_id": _set_ids(found.shingles, distinct), "n_shingles": distinct.sum(axis=1),
            "bands": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.shingles[leading].view(np.int64))),
        })


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, limit=1 << 20):
        shingles = paragraphs(batch.column("text")).shingles
        distinct = _distinct(shingles)
        ends = np.append(0, np.cumsum(distinct.sum(axis=1) * 8)).astype(np.int32)
        sets = pa.BinaryArray.from_buffers(
            pa.binary(), len(shingles), [None, pa.py_buffer(ends), pa.py_buffer(shingles[distinct].tobytes())]
        )
        yield pa.record_batch({"doc_id": _set_ids(shingles, distinct), "shingles": sets})


def repeated_paragraphs(docs: DataFrame) -> DataFrame:
    """Every paragraph that has a near copy in another document.

    Takes `doc_id` (integer, unique) and `text`; other columns are ignored.
    Returns `doc_id`, `start` and `stop` (its bytes in the UTF-8 text),
    `n_shingles`, `cluster_id`, `copies`, `keep_doc_id` and `keep_start` (the copy
    with the smallest doc_id and start) and `kept` (whether it stands in that
    document). Texts of fewer than 51 words,
    null and empty ones included, have no paragraphs.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, start long, stop long, set_id long, n_shingles long, bands array<long>"
    found = store(texts.mapInArrow(_sketch, schema), "paragraphs")
    # Equal sets are one node of the search, named by their digest.
    distinct = found.select(F.col("set_id").alias("doc_id"), "n_shingles", "bands").dropDuplicates(["doc_id"])
    members = shared_buckets(distinct)
    wanted = store(members.select("doc_id").distinct(), "wanted")
    sets = texts.mapInArrow(_sets, "doc_id long, shingles binary")
    sets = store(sets.join(broadcast_if_small(wanted), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "sets")
    components = linked_sets(members, sets).withColumnRenamed("node", "set_id")
    labelled = found.drop("bands").join(components, "set_id", "left").withColumn(
        "cluster_id", F.coalesce("component", "set_id")
    )
    clusters = labelled.groupBy("cluster_id").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "start")).alias("keep"), F.max("doc_id").alias("last")
    )
    # Neighbouring paragraphs overlap and may resemble each other; only other documents count.
    return labelled.join(clusters.where("keep.doc_id < last").drop("last"), "cluster_id").select(
        "doc_id", "start", "stop", "n_shingles", "cluster_id", "copies", F.col("keep.doc_id").alias("keep_doc_id"),
        F.col("keep.start").alias("keep_start"), (F.col("doc_id") == F.col("keep.doc_id")).alias("kept"),
    )


def drop_repeated_paragraphs(docs: DataFrame) -> DataFrame:
    """All documents, without the paragraphs that another copy stands for."""
    dropped = repeated_paragraphs(docs).where("not kept").groupBy(F.col("doc_id").alias("id")).agg(
        F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("spans")
    )

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def rest(text: str, spans: np.ndarray) -> str:
            data, kept, at = text.encode(), [], 0
            for span in spans:
                kept.append(data[at : span["start"]])
                at = max(at, span["stop"])
            return b"".join([*kept, data[at:]]).decode()

        return pd.Series([text if own is None else rest(text, own) for text, own in zip(texts, spans, strict=True)])

    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("id"))
    rows = rows.join(store(dropped, "dropped"), "id", "left")
    text = cut(F.col("document.text").cast("string"), "spans")
    return rows.select(F.col("document").withField("text", text).alias("document")).select("document.*")

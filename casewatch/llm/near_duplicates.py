"""Near-duplicate documents by one-permutation hashing.

Every word shingle of a document falls into one of 128 bins by the top bits of
its hash, and each bin keeps its smallest hash. Empty bins borrow from full
ones in an order that is fixed for each bin (optimal densification), so similar
documents borrow alike. Four bins make a band. Documents that agree in a band
meet in a bucket, and every bucket proposes one star: its hub with each other
member. The number of proposed pairs is therefore bounded by documents times
bands, whatever the size of a bucket. Proposed pairs are confirmed on the full
shingle sets; members that stay apart from their hub meet other hubs as long as
that links many. Documents whose buckets still hold several components then go
through an exact search by their rarest shingles, so no link among them is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch.llm.components import connected_components
from casewatch.llm.storage import store
from casewatch.llm.words import SPACED_WORDS, hash_windows, hash_words, mix, text_data, text_slices
from casewatch.session import broadcast_if_small

SHINGLE = 5
BINS = 128
BAND_ROWS = 4

_BIN_SHIFT = np.uint64(64 - BINS.bit_length() + 1)
_BORROW = np.stack([np.random.default_rng(i).permutation(BINS) for i in range(BINS)])
_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; short texts are one shingle, empty ones none."""
    words = hash_words(texts, SPACED_WORDS)
    windows = hash_windows(words.hashes, SHINGLE)
    for start, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if end - start >= SHINGLE:
            yield np.unique(windows[start : end - SHINGLE + 1])
        else:
            yield hash_windows(words.hashes[start:end], end - start) if end > start else windows[:0]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of bin minima for each non-empty set, with empty bins filled."""
    out = np.full((len(sets), BINS), _EMPTY, np.uint64)
    for row, hashes in enumerate(sets):
        bins, first = np.unique(hashes >> _BIN_SHIFT, return_index=True)
        out[row, bins.astype(np.int64)] = hashes[first]
    full = out.copy()
    rows, bins = np.nonzero(out == _EMPTY)
    for attempt in range(BINS):
        if not len(rows):
            break
        found = full[rows, _BORROW[bins, attempt]]
        out[rows, bins] = found
        left = found == _EMPTY
        rows, bins = rows[left], bins[left]
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature; the band's number is part of it."""
    bands = signature.reshape(len(signature), BINS // BAND_ROWS, BAND_ROWS)
    keys = np.arange(bands.shape[1], dtype=np.uint64)[None, :] + np.zeros((len(bands), 1), np.uint64)
    for k in range(BAND_ROWS):
        keys = mix(keys + bands[:, :, k])
    return keys.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        sets = list(shingle_sets(batch.column("text")))
        sizes = np.array([len(s) for s in sets], np.int64)
        digests = np.array([[mix(s).sum(), np.bitwise_xor.reduce(mix(s + np.uint64(1)))] for s in sets], np.uint64)
        some = np.flatnonzero(sizes)
        keys = band_keys(signatures([sets[i] for i in some]))
        ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BINS // BAND_ROWS, 0))])
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "n_shingles": sizes,
            "set_sum": digests[:, 0].view(np.int64) if len(some) else np.zeros(len(sets), np.int64),
            "set_xor": digests[:, 1].view(np.int64) if len(some) else np.zeros(len(sets), np.int64),
            "bands": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel())),
        })


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        sets = [s.tobytes() for s in shingle_sets(batch.column("text"))]
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "shingles": pa.array(sets, pa.binary())})


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shared = [
            len(np.intersect1d(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64), True))
            for a, b in zip(batch.column("a_shingles"), batch.column("b_shingles"), strict=True)
        ]
        yield batch.drop_columns(["a_shingles", "b_shingles"]).append_column("shared", pa.array(shared, pa.int64()))


def shared_buckets(sketches: DataFrame) -> DataFrame:
    """Rows of the buckets with several documents, with how central each document is.

    The text from which a group of near copies stems shares more buckets with
    the group than any copy does, so it makes the best hub.
    """
    buckets = sketches.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    sizes = buckets.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = store(buckets.join(sizes, "band"), "buckets")
    central = shared.groupBy("doc_id").agg(F.sum("size").alias("central"))
    return store(shared.drop("size").join(central, "doc_id"), "members")


def _stars(members: DataFrame, turn: int) -> DataFrame:
    """The members of buckets that still hold several components, each with its bucket's hub.

    Later turns draw other hubs, for documents that resemble part of a group but
    not its centre.
    """
    order = F.xxhash64("doc_id", "band", F.lit(turn)) if turn else -F.col("central")
    hub = F.min(F.struct(order.alias("place"), "doc_id", "n_shingles", "component")).alias("hub")
    hubs = members.groupBy("band").agg(hub, F.min("component").alias("low"), F.max("component").alias("high"))
    return members.join(hubs.where("low < high").select("band", "hub"), "band")


def _star_pairs(stars: DataFrame) -> DataFrame:
    """Each member with its hub, unless they are linked or their sizes rule out a link."""
    return (
        stars.where("component <> hub.component")
        .where("100 * least(n_shingles, hub.n_shingles) >= 75 * greatest(n_shingles, hub.n_shingles)")
        .select(F.col("doc_id").alias("a"), F.col("hub.doc_id").alias("b"), F.col("component").alias("a_part"),
                F.col("hub.component").alias("b_part"), F.col("n_shingles").alias("a_size"),
                F.col("hub.n_shingles").alias("b_size"))
        .dropDuplicates(["a", "b"])
    )


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "shingles"):
        data, ends = text_data(batch.column("shingles"))
        hashes = np.frombuffer(data[ends[0] : ends[-1]].tobytes(), np.int64)
        lists = pa.ListArray.from_arrays(pa.array((ends - ends[0]) // 8, pa.int32()), pa.array(hashes))
        yield batch.drop_columns(["shingles"]).append_column("shingles", lists)


def _rare_pairs(apart: DataFrame, sets: DataFrame) -> DataFrame:
    """Every pair of different components that can be similar enough, by shared rare shingles.

    All sets are put in one order, rarest shingles first. From the first shingle
    that two sets share, neither has more left than their overlap can be. With
    sizes s and t a link needs an overlap of 3 (s + t) / 7, so a shingle at place
    p of its set (from 0) counts only for partners of at most (4 s - 7 p) / 3
    shingles. What a large group has in common stands behind that bound.
    """
    schema = "doc_id long, component long, n_shingles long, shingles array<long>"
    held = sets.join(broadcast_if_small(apart), "doc_id").select("doc_id", "component", "n_shingles", "shingles")
    held = held.mapInArrow(_listed, schema).withColumn("shingle", F.explode("shingles")).drop("shingles")
    holders = held.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = held.join(broadcast_if_small(store(holders, "holders")), "shingle")
    # Shingles of a single set come first; they are counted but not listed.
    own = Window.partitionBy("doc_id")
    place = F.col("n_shingles") - F.count("*").over(own) + F.row_number().over(own.orderBy("holders", "shingle")) - 1
    early = shared.withColumn("place", place).withColumn("most", F.expr("(4 * n_shingles - 7 * place) div 3"))
    early = store(early.where("4 * most >= 3 * n_shingles").drop("place", "holders"), "early")
    a, b = (
        early.select("shingle", F.col("doc_id").alias(k), F.col("component").alias(f"{k}_part"),
                     F.col("n_shingles").alias(f"{k}_size"), F.col("most").alias(f"{k}_most"))
        for k in "ab"
    )
    fits = F.expr("a < b and a_part <> b_part and a_size <= b_most and b_size <= a_most")
    return a.join(b, "shingle").where(fits).select("a", "b", "a_part", "b_part", "a_size", "b_size").distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between components (`a`, `b`), by pairs whose full shingle sets are similar enough."""
    a, b = (sets.select(F.col("doc_id").alias(k), F.col("shingles").alias(f"{k}_shingles")) for k in "ab")
    schema = "a_part long, b_part long, a_size long, b_size long, shared long"
    return (
        pairs.join(a, "a").join(b, "b").drop("a", "b").mapInArrow(_overlaps, schema)
        .where("100 * shared >= 75 * (a_size + b_size - shared)")
        .select(F.col("a_part").alias("a"), F.col("b_part").alias("b")).distinct()
    )


def _relabelled(labels: DataFrame, moved: DataFrame) -> DataFrame:
    """The labels after some components were joined to others."""
    # A component that had a single document is not among the labels yet.
    alone = moved.join(labels, "node", "left_anti")
    new = moved.select(F.col("node").alias("component"), F.col("component").alias("new"))
    labels = labels.join(new, "component", "left").select("node", F.coalesce("new", "component").alias("component"))
    return store(labels.union(alone), "labels")


def linked_sets(members: DataFrame, sets: DataFrame) -> DataFrame:
    """The component of every linked document.

    Stars join large groups cheaply; a turn works on the buckets that the turns
    before left in several components. When a turn links less than a tenth of
    their documents, the rest is searched exactly.
    """
    members, labels, turn, many = members.withColumn("component", F.col("doc_id")), None, 0, True
    while many:
        stars = store(_stars(members, turn), "stars")
        found = store(_confirmed(_star_pairs(stars), sets), "links")
        many = 10 * found.count() > stars.select("doc_id").distinct().count()
        moved = connected_components(found)
        labels = moved if labels is None else _relabelled(labels, moved)
        new = moved.select(F.col("node").alias("component"), F.col("component").alias("new"))
        members = stars.drop("hub").join(new, "component", "left")
        members = members.withColumn("component", F.coalesce("new", "component")).drop("new")
        turn += 1
    apart = store(_stars(members, turn).select("doc_id", "component", "n_shingles").distinct(), "apart")
    found = store(_confirmed(store(_rare_pairs(apart, sets), "pairs"), sets), "links")
    return _relabelled(labels, connected_components(found))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of 0.75 or more.

    Takes `doc_id` (integer, unique) and `text`; other columns are ignored.
    Returns `doc_id`, `n_shingles`, `component_id` (the smallest doc_id that
    links reach) and `kept` (whether that is the document itself). Null and
    empty texts have no shingles and are linked with nothing. Equal sets are one
    document to the search, so thousands of copies cost no more than one.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = store(
        texts.mapInArrow(_sketch, "doc_id long, n_shingles long, set_sum long, set_xor long, bands array<long>"),
        "sketches",
    )
    same_set = ["n_shingles", "set_sum", "set_xor"]
    full = sketches.where("n_shingles > 0")
    firsts = full.groupBy(*same_set).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    repeated = store(firsts.where("copies > 1").drop("copies"), "repeated")
    copies = store(
        full.drop("bands").join(repeated, same_set).where("doc_id <> first_id").select("doc_id", "first_id"), "copies"
    )
    distinct = full.join(copies, "doc_id", "left_anti")
    members = shared_buckets(distinct)
    wanted = store(members.select("doc_id").distinct(), "wanted")
    sets = store(
        texts.join(broadcast_if_small(wanted), "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles binary"),
        "sets",
    )
    components = linked_sets(members, sets)
    first = F.coalesce("first_id", "doc_id")
    found = F.coalesce("component", "first_id", "doc_id")
    return (
        sketches.select("doc_id", "n_shingles").join(copies, "doc_id", "left")
        .withColumn("node", first).join(components, "node", "left")
        .select("doc_id", "n_shingles", found.alias("component_id"), (found == F.col("doc_id")).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, with all its columns."""
    dropped = store(near_duplicates(docs).where("not kept").select("doc_id"), "dropped")
    return docs.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])

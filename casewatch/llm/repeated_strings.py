"""Byte strings of a threshold length that repeat anywhere in a corpus.

Every suffix of every text is ordered by its first 100 bytes only, as a radix sort
that reads more of each suffix in every pass. Suffixes that no longer have an
equal are done and leave the sort; what is still equal after 100 bytes is exactly
what repeats.

Three things keep the sort far smaller than one row per byte:

* The first pass reads the suffix's anchor, the piece of 48 bytes with the smallest
  hash among all that start in its first 53 bytes. Equal suffixes have equal
  anchors, and neighbouring suffixes mostly share one, so a run of them is one row.
* Runs with the same text stand for each other: one goes on, the copies are done.
* Later passes split the runs that are left and compare what all suffixes of a
  part have in common: 85, then 97, then all 100 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm.storage import store
from casewatch.llm.words import BASE, mix, smallest, text_data
from casewatch.session import BROADCAST_MAX_ROWS, broadcast_if_small

LENGTH = 100
ANCHOR = 48
# Suffixes in a part, pass by pass.
PARTS = (16, 4, 1)

# Rows with one 64-bit hash each that are broadcast at most.
MAX_HASHES = 4_000_000

BLOCK = 1 << 15
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_POWERS = np.multiply.accumulate(np.append(np.uint64(1), np.full(BLOCK + 4096, BASE, np.uint64)))
_INVERSES = np.multiply.accumulate(np.append(np.uint64(1), np.full(BLOCK + 4096, pow(BASE, -1, 1 << 64), np.uint64)))


def _piece_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of the `size` values from each place on, put together from runs of doubling length."""
    n = len(values) - size + 1
    out, done, length, doubled = np.zeros(n, np.uint64), 0, 1, values
    while True:
        if size & length:
            out = out * np.uint64(pow(BASE, length, 1 << 64)) + doubled[done : done + n]
            done += length
        if done == size:
            return out
        doubled = doubled[:-length] * np.uint64(pow(BASE, length, 1 << 64)) + doubled[length:]
        length *= 2


def anchored_runs(data: np.ndarray, ends: np.ndarray, length: int, anchor: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of neighbouring suffixes with the same anchor, in texts that follow each other in `data`.

    Text i has the bytes ends[i]:ends[i + 1]. Yields arrays, one entry per run:
    start of the first suffix, number of suffixes, distance to the anchor, hash
    of the anchor, and hash of all that the suffixes cover. Suffixes that end
    before `length` bytes are left out. Long texts are read in blocks; a run ends
    with its block.
    """
    place = np.uint64((1 << (BLOCK + length).bit_length()) - 1)
    for at in range(int(ends[0]), int(ends[-1]) - length + 1, BLOCK):
        block = _VALUES[data[at : min(at + BLOCK + length - 1, int(ends[-1]))]]
        n = len(block) - length + 1
        # Suffixes that are too short: the last ones of every text.
        near = ends[max(0, np.searchsorted(ends, at, "right") - 1) : np.searchsorted(ends, at + n + length) + 1]
        short = np.zeros(n + 1, np.int32)
        np.add.at(short, np.clip(np.maximum(near[1:] - length + 1, near[:-1]) - at, 0, n), 1)
        np.add.at(short, np.clip(near[1:] - at, 0, n), -1)
        whole = np.cumsum(short[:-1]) == 0
        hashes = _piece_hashes(block, anchor)
        # The place in the lowest bits makes the first of equal pieces the smallest.
        keys = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
        anchors = (smallest(keys, length - anchor + 1) & place).astype(np.int64)
        cuts = np.flatnonzero((np.diff(anchors, prepend=-1) != 0) | (np.diff(whole, prepend=False) != 0))
        counts = np.diff(cuts, append=n)
        kept = whole[cuts]
        starts, counts = cuts[kept], counts[kept]
        sums = np.append(np.uint64(0), np.cumsum(block * _POWERS[: len(block)], dtype=np.uint64))
        covered = (sums[starts + counts + length - 1] - sums[starts]) * _INVERSES[starts]
        yield (starts + at, counts, anchors[starts] - starts, hashes[anchors[starts]],
               mix(covered + counts.astype(np.uint64)))


def _texts(docs: DataFrame) -> DataFrame:
    """Texts with the key `row`; rows that repeat doc_id and text have the same key."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key")).alias("row"), text.alias("text"))


ROW = "row struct<doc_id: long, text_key: long>"


def _settled(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One pass: the copies of earlier runs, and the runs to be read further.

    `core` is what all suffixes of a run have in common, `whole` all they cover.
    Runs with equal wholes repeat the first of them. A run goes on if another
    whole has the same core.
    """
    rest = [name for name in runs.columns if name not in ("core", "whole")]
    firsts = store(
        runs.groupBy("core", "whole").agg(F.min(F.struct(*rest)).alias("first"), F.count("*").alias("copies")), "firsts"
    )
    repeated = store(firsts.where("copies > 1").select("core", "whole", "first.row", "first.start").toDF("core", "whole", "first_row", "first_start"), "repeated")
    copies = runs.join(broadcast_if_small(repeated), ["core", "whole"]).where("row <> first_row or start <> first_start")
    shared = store(firsts.groupBy("core").count().where("count > 1").select("core"), "shared")
    return copies.select("row", "start", "suffixes"), firsts.join(broadcast_if_small(shared, MAX_HASHES), "core").select("first.*")


def _split(runs: DataFrame, length: int, part: int) -> DataFrame:
    """Runs cut into parts of at most `part` suffixes, with what each part has in common.

    Parts are counted from the anchor, so that equal suffixes fall into equal parts.
    """
    runs = runs.withColumn("part", F.explode(F.expr(f"sequence((reach - suffixes + 1) div {part}, reach div {part})")))
    runs = runs.withColumn("skipped", F.expr(f"greatest(0, reach - part * {part} - {part - 1})"))
    runs = runs.withColumn("taken", F.expr(f"least(suffixes, reach - part * {part} + 1) - skipped"))
    core = F.expr(f"substring(bytes, cast(reach - part * {part} + 1 as int), {length - part + 1})")
    covered = F.expr(f"substring(bytes, cast(skipped + 1 as int), cast(taken + {length - 1} as int))")
    return runs.select(
        "row", (F.col("start") + F.col("skipped")).alias("start"), F.col("taken").alias("suffixes"),
        (F.col("reach") - F.col("skipped")).alias("reach"), covered.alias("bytes"), F.xxhash64(core).alias("core"),
        F.unhex(F.md5(covered)).alias("whole"),
    )


def repeated_strings(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """The stretches of each text (`row`, `text`) covered by strings of `length` bytes that also start earlier.

    Returns `row` and the `starts` and `stops` of its stretches, for texts that have any.
    """
    anchor = length * ANCHOR // LENGTH

    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_data(batch.column("text"))
            for starts, suffixes, reach, core, whole in anchored_runs(data, ends, length, anchor):
                rows = np.searchsorted(ends, starts, "right") - 1
                yield pa.record_batch({
                    "row": batch.column("row").take(pa.array(rows)), "start": starts - ends[rows], "suffixes": suffixes,
                    "reach": reach, "core": core.view(np.int64), "whole": whole.view(np.int64),
                })

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for starts, stops in zip(batch.column("starts"), batch.column("stops"), strict=True):
                starts, stops = np.sort(starts.values.to_numpy()), np.sort(stops.values.to_numpy())
                apart = starts[1:] > stops[:-1]
                spans.append((starts[np.append(True, apart)], stops[np.append(apart, True)]))
            ends = pa.array(np.cumsum([0, *[len(starts) for starts, _ in spans]]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, np.concatenate(column)) for column in zip(*spans, strict=True)]
            yield pa.record_batch([batch.column("row"), *lists], ["row", "starts", "stops"])

    runs = texts.mapInArrow(first_pass, f"{ROW}, start long, suffixes long, reach long, core long, whole long")
    cores = store(runs.groupBy("core").count().where("count > 1").select("core"), "cores")
    found, left = _settled(store(runs.join(broadcast_if_small(cores, MAX_HASHES), "core", "left_semi"), "runs"))
    covered = F.expr(f"substring(cast(text as binary), cast(start + 1 as int), cast(suffixes + {length - 1} as int))")
    left = texts.join(broadcast_if_small(store(left, "left")), "row").select("row", "start", "suffixes", "reach", covered.alias("bytes"))
    for part in PARTS:
        copies, left = _settled(_split(left, length, part))
        found = found.union(copies)
    lists = found.groupBy("row").agg(
        F.collect_list("start").alias("starts"), F.collect_list(F.expr(f"start + suffixes + {length - 1}")).alias("stops")
    )
    return lists.mapInArrow(merge, f"{ROW}, starts array<long>, stops array<long>")


def cut_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every text without the bytes of strings that also start earlier in the corpus.

    Takes `doc_id` (integer) and `text`; other columns are ignored. A string of
    `length` UTF-8 bytes starts earlier in a smaller doc_id, null being the
    smallest, or further ahead in the same text. Strings are judged on the texts
    as given. Returns one row per document: `doc_id`, `n_bytes`, `n_removed`,
    `n_spans` (removed stretches) and `kept` (the bytes that are left, which may
    break a character). Null counts as empty. Texts that share a doc_id follow
    each other in a fixed order; rows that repeat doc_id and text are treated alike.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_data(batch.column("text"))
            removed, spans, kept = [], [], []
            for first, end, starts, stops in zip(
                ends[:-1], ends[1:], batch.column("starts"), batch.column("stops"), strict=True
            ):
                starts = starts.values.to_numpy() if starts.is_valid else ends[:0]
                stops = stops.values.to_numpy() if stops.is_valid else ends[:0]
                removed.append(int((stops - starts).sum()))
                spans.append(len(starts))
                between = zip([0, *stops], [*starts, end - first], strict=True)
                kept.append(b"".join(data[first + a : first + b].tobytes() for a, b in between))
            yield pa.record_batch({
                "doc_id": batch.column("row").field("doc_id"), "n_bytes": np.diff(ends),
                "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
                "kept": pa.array(kept, pa.binary()),
            })

    texts = _texts(docs)
    found = store(repeated_strings(texts, length), "repeats")
    # A text can have many stretches, so their number decides about a broadcast.
    stretches = found.agg(F.sum(F.size("starts"))).first()[0] or 0
    found = F.broadcast(found) if stretches <= BROADCAST_MAX_ROWS else found
    joined = texts.join(found, "row", "left")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")

"""Benchmark passages in training text.

The word windows of the benchmark's items are hashed and broadcast. Every
document is scanned once; windows whose hash occurs in the benchmark are then
compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.llm.storage import store
from casewatch.llm.words import LETTER_WORDS, array_slices, hash_windows, hash_words, text_data

WINDOW = 10
# Benchmark text that one broadcast may hold. A larger benchmark is searched for in several passes.
BLOCK_BYTES = 32 << 20

_FOLD = bytes((b + 32 if 0x41 <= b <= 0x5A else b) if LETTER_WORDS[b] else 0x20 for b in range(256))
_PREFIX = np.uint64(44)

FOUND = "struct<n_words:bigint,spans:array<struct<first:int,last:int>>,items:array<string>>"
_SPAN = pa.struct([("first", pa.int32()), ("last", pa.int32())])


def fold_words(text: bytes) -> list[bytes]:
    """Words of letters and digits, with A-Z in lower case."""
    return text.translate(_FOLD).split()


class WindowSet:
    """The windows of benchmark items, by length and hash."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        owners: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item_id, text in items:
            words = fold_words((text or "").encode())
            size = min(window, len(words))
            for k in range(len(words) - size + 1 if size else 0):
                owners[size][b" ".join(words[k : k + size])].add(item_id)
        self.sizes = {}
        for size, windows in owners.items():
            texts = pa.array(list(windows), pa.binary()).cast(pa.string())
            # Each text holds exactly `size` words, so every size-th run is one window.
            hashes = hash_windows(hash_words(texts, LETTER_WORDS).hashes, size)[::size]
            order = np.argsort(hashes, kind="stable")
            near = np.zeros(1 << 20, bool)
            near[hashes >> _PREFIX] = True
            self.sizes[size] = hashes[order], near, {w: sorted(ids) for w, ids in windows.items()}

    def find(self, texts: pa.Array) -> list[dict]:
        """For each text: the number of words, the spans of words hit and the items they come from."""
        words = hash_words(texts, LETTER_WORDS)
        data, ends = text_data(texts)
        found = [{"n_words": int(n), "spans": [], "items": set()} for n in np.diff(words.bounds)]
        for size, (known, near, owners) in self.sizes.items():
            hashes = hash_windows(words.hashes, size)
            hits = np.flatnonzero(near[hashes >> _PREFIX])
            places = np.minimum(np.searchsorted(known, hashes[hits]), len(known) - 1)
            hits = hits[known[places] == hashes[hits]]
            rows = np.searchsorted(words.bounds, hits, side="right") - 1
            inside = hits + size <= words.bounds[rows + 1]
            for hit, row in zip(hits[inside].tolist(), rows[inside].tolist(), strict=True):
                # The next word's first byte, or the text's end, bounds the window's last word.
                end = words.starts[hit + size] if hit + size < len(words.starts) else ends[-1]
                ids = owners.get(b" ".join(fold_words(data[words.starts[hit] : end].tobytes())[:size]))
                if ids:
                    first = hit - int(words.bounds[row])
                    spans = found[row]["spans"]
                    if spans and first <= spans[-1][1] and first >= spans[-1][0]:
                        spans[-1] = (spans[-1][0], max(spans[-1][1], first + size))
                    else:
                        spans.append((first, first + size))
                    found[row]["items"].update(ids)
        return found


def _finder(windows) -> Column:
    @F.arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [x for part in array_slices(texts) for x in windows.value.find(part)]
            yield pa.StructArray.from_arrays(
                [
                    pa.array([x["n_words"] for x in found], pa.int64()),
                    pa.array([[{"first": a, "last": b} for a, b in x["spans"]] for x in found], pa.list_(_SPAN)),
                    pa.array([sorted(x["items"]) for x in found], pa.list_(pa.string())),
                ],
                ["n_words", "spans", "items"],
            )

    return find(F.coalesce(F.col("text").cast("string"), F.lit("")))


def _block_count(benchmark: DataFrame, block_bytes: int) -> int:
    total = benchmark.agg(F.coalesce(F.sum(F.octet_length(F.col("text").cast("string"))), F.lit(0))).first()[0]
    return total // block_bytes + 1


def _blocks(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[Column]:
    """The search for one block of items after the other; each broadcast has a bounded size."""
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("string")
    )
    n = _block_count(benchmark, block_bytes)
    for k in range(n):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k)
        yield _finder(benchmark.sparkSession.sparkContext.broadcast(WindowSet([tuple(r) for r in block.collect()], window)))


# Words in the union of spans that may overlap.
_COVERED = """aggregate(array_sort(spans), struct(0L as words, 0 as reach),
    (s, x) -> struct(s.words + greatest(0, x.last - greatest(x.first, s.reach)), greatest(s.reach, x.last)),
    s -> s.words)"""


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Which words of each document stand inside a benchmark window.

    `docs` has `doc_id` and `text`, `benchmark` has `item_id` and `text`. A
    window is `window` consecutive words of an item; a shorter item is one
    window. Returns `doc_id`, `n_words`, `n_hit` (words inside a window),
    `spans` (first word and the one after the last, may overlap), `items` and
    `contaminated`. Null and empty texts have no words and items without words
    have no windows. Repeated documents each get their row.
    """
    found, rows = None, docs.select("doc_id", "text", F.lit(0).alias("row"))
    if _block_count(benchmark, block_bytes) > 1:
        # Several passes over the texts: their results meet by a key that each row keeps.
        rows = store(rows.withColumn("row", F.monotonically_increasing_id()), "texts")
    for search in _blocks(benchmark, window, block_bytes):
        part = rows.select("row", "doc_id", search.alias("found")).select("row", "doc_id", "found.*")
        found = part if found is None else (
            store(found, "found").union(store(part, "found")).groupBy("row", "doc_id").agg(
                F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
                F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
            )
        )
    return found.drop("row").withColumn("n_hit", F.expr(_COVERED)).withColumn("contaminated", F.col("n_hit") > 0)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents without any benchmark window, with all their columns."""
    clean = None
    for search in _blocks(benchmark, window, block_bytes):
        rows = docs if clean is None else store(clean, "clean")
        clean = (
            rows.select(F.struct("*").alias("document"), F.size(search["spans"]).alias("n_spans"))
            .where("n_spans = 0").select("document.*")
        )
    return clean


def cut_contaminated_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                           block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """All documents, with the words inside benchmark windows cut from their texts."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        words, data = hash_words(texts, LETTER_WORDS), text_data(texts)[0]
        ends = text_data(texts)[1]
        out = []
        for row, (text, cuts) in enumerate(zip(texts, spans, strict=True)):
            if not cuts.as_py():
                out.append(text.as_py())
                continue
            starts = np.append(words.starts[words.bounds[row] : words.bounds[row + 1]], ends[row + 1])
            keep = np.ones(ends[row + 1] - ends[row], bool)
            for span in cuts.as_py():
                keep[starts[span["first"]] - ends[row] : starts[span["last"]] - ends[row]] = False
            out.append(data[ends[row] : ends[row + 1]][keep].tobytes().decode())
        return pa.array(out, pa.string())

    for k, search in enumerate(_blocks(benchmark, window, block_bytes)):
        rows = store(docs, "cut") if k else docs
        marked = rows.select(F.struct("*").alias("document"), search["spans"].alias("spans"))
        text = cut(F.col("document.text"), F.col("spans"))
        docs = marked.select(F.col("document").withField("text", text).alias("document")).select("document.*")
    return docs

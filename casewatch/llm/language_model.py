"""A word-pair language model with interpolated modified Kneser-Ney smoothing.

Spark counts the pairs of the whole training corpus in shards by hash. Each
shard is written as a sorted array, and workers map the arrays into memory to
look pairs up. A second pass over the corpus takes from them what smoothing
needs about each word: how many different words follow it once, twice or more
often, and how many different words it follows. Memory for building grows with
the size of a shard, never with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.llm.storage import map_array, new_file, shared_folder, store
from casewatch.llm.words import BASE, SPACED_WORDS, array_slices, hash_words, mix

# Training text for each shard of pairs, and for each shard of words.
PAIR_SHARD_BYTES, WORD_SHARD_BYTES = 32 << 20, 256 << 20
SLICE_BYTES = 4 << 20
# Keys that a task gathers before it sends them on.
GATHERED = 4_000_000

START, END = mix(np.array([1, 2], np.uint64))

SCORES = "struct<n_tokens:bigint,n_known:bigint,base_score:double,score:double>"


def token_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token with the one before it, and each text's first position. Each text ends with an end token."""
    words = hash_words(texts, SPACED_WORDS)
    tokens = np.insert(words.hashes, words.bounds[1:], END)
    bounds = words.bounds + np.arange(len(words.bounds))
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[bounds[:-1]] = START
    return before, tokens, bounds


def pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(BASE) + tokens)


def _shards(keys: np.ndarray, n: int) -> np.ndarray:
    """The shard of each key; shards follow the order of the keys."""
    return ((keys >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


def _pack(values: np.ndarray) -> bytes:
    """Compress numbers byte by byte of their width, as the high bytes hardly differ."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack(data: bytes, dtype: str, width: int = 1) -> np.ndarray:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    size = np.dtype(dtype).itemsize * width
    return np.ascontiguousarray(raw.reshape(size, -1).T).view(dtype).reshape(-1, width)


def _merge(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their rows of values."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(values, first, axis=0)


def _gathered(batches: Iterator[pa.RecordBatch], count: Callable, n: int) -> Iterator[pa.RecordBatch]:
    """Sum what `count` finds in each slice of text and send it on by shard."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def send() -> Iterator[pa.RecordBatch]:
        keys, values = _merge(*(np.concatenate(x) for x in zip(*held, strict=True)))
        ends = np.searchsorted(_shards(keys, n), np.arange(n + 1))
        for shard in np.flatnonzero(np.diff(ends)):
            part = slice(ends[shard], ends[shard + 1])
            steps = np.diff(keys[part], prepend=np.uint64(0))
            yield pa.record_batch({
                "shard": pa.array([int(shard)], pa.int64()), "steps": pa.array([_pack(steps)], pa.binary()),
                "sums": pa.array([_pack(values[part])], pa.binary()),
            })

    for batch in batches:
        for texts in array_slices(batch.column("text"), SLICE_BYTES):
            held.append(count(texts))
            if sum(len(keys) for keys, _ in held) >= GATHERED:
                yield from send()
                held.clear()
    if held:
        yield from send()


def _shard_sums(table: pa.Table, dtype: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    keys = [np.cumsum(_unpack(x.as_py(), "u8")[:, 0], dtype=np.uint64) for x in table["steps"]]
    return _merge(np.concatenate(keys), np.concatenate([_unpack(x.as_py(), dtype, width) for x in table["sums"]]))


def _save(folder: str, values: np.ndarray) -> str:
    with new_file(folder, ".bin") as (uri, stream):
        stream.write(np.ascontiguousarray(values))
    return uri


class SortedShards:
    """Sorted hash arrays in files, mapped into memory when first needed."""

    def __init__(self, shards: list[tuple[int, str, str | None]], n: int, dtype: str, width: int):
        self.uris = {shard: (keys, values) for shard, keys, values in shards}
        self.n, self.dtype, self.width, self.open = n, dtype, width, {}

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The values of sorted keys; zeros for unknown ones, ones if the shards hold keys only."""
        out = np.zeros((len(keys), self.width), self.dtype)
        ends = np.searchsorted(_shards(keys, self.n), np.arange(self.n + 1))
        for shard in np.flatnonzero(np.diff(ends)):
            if shard not in self.uris:
                continue
            if shard not in self.open:
                key_file, value_file = self.uris[shard]
                values = map_array(value_file, self.dtype).reshape(-1, self.width) if value_file else None
                self.open[shard] = map_array(key_file, "u8"), values
            known, values = self.open[shard]
            if not len(known):
                continue
            own = keys[ends[shard] : ends[shard + 1]]
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            hit = np.flatnonzero(known[at] == own)
            out[ends[shard] + hit] = 1 if values is None else values[at[hit]]
        return out


class PairCounts:
    """How often each pair occurs. Pairs that occur once are kept as bare keys."""

    def __init__(self, shards: list[tuple[int, str, str, str]], n: int):
        self.once = SortedShards([(s, once, None) for s, once, _, _ in shards], n, "i8", 1)
        self.more = SortedShards([(s, keys, counts) for s, _, keys, counts in shards], n, "i8", 1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        distinct, inverse = np.unique(keys, return_inverse=True)
        counts = self.more.find(distinct)[:, 0]
        rest = np.flatnonzero(counts == 0)
        counts[rest] = self.once.find(distinct[rest])[:, 0]
        return counts[inverse]


def discounts(counts_of_counts: list[int]) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and 3 or more, from how many keys occur 1 to 4 times."""
    n1, n2, n3, n4 = counts_of_counts
    if not (n1 and n2 and n3):
        return np.array([0.0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    found = np.array([0.0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(found, [0, 0.01, 0.01, 0.01], [0, 0.99, 1.99, 2.99])


@dataclass(frozen=True)
class LanguageModel:
    """Where the sorted arrays lie, and the sums over the whole corpus."""

    pairs: list[tuple[int, str, str, str]]
    pair_shards: int
    words: list[tuple[int, str, str]]
    word_shards: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    train_tokens: int
    vocabulary: int
    pair_types: int
    spared: float  # what the discounts leave for words that follow nothing known

    def scorer(self) -> Scorer:
        return Scorer(self)


class Scorer:
    """Looks up words and pairs in the mapped arrays."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.pairs = PairCounts(model.pairs, model.pair_shards)
        self.words = SortedShards(model.words, model.word_shards, "f8", 5)

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        model = self.model
        before, tokens, bounds = token_pairs(texts)
        distinct, inverse = np.unique(np.concatenate([tokens, before, [END]]), return_inverse=True)
        table = self.words.find(distinct)
        own, context = table[inverse[: len(tokens)]], table[inverse[len(tokens) : -1]]
        base = np.log10((own[:, 0] + 1) / (model.train_tokens + model.vocabulary + 1))
        # Each text has one start, so starts are as frequent as ends.
        total = np.where(before == START, table[inverse[-1], 0], context[:, 0])
        follows = own[:, 4]
        lower = np.full(len(tokens), 1 / (model.vocabulary + 1))
        if model.pair_types:
            taken = model.word_discounts[np.minimum(follows, 3).astype(np.int64)]
            lower = (follows - taken + model.spared * lower) / model.pair_types
        pair = self.pairs.find(pair_keys(before, tokens))
        taken = model.pair_discounts[np.minimum(pair, 3)]
        left = context[:, 1:4] @ model.pair_discounts[1:]
        seen = total > 0
        chance = np.where(seen, (pair - taken + left * lower) / np.where(seen, total, 1), lower)

        def sums(x: np.ndarray) -> np.ndarray:
            return np.add.reduceat(x, bounds[:-1]) if len(texts) else x

        return {
            "n_tokens": np.diff(bounds), "n_known": sums((own[:, 0] > 0).astype(np.int64)).astype(np.int64),
            "base_score": sums(base), "score": sums(np.log10(chance)),
        }


def _count_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    before, tokens, _ = token_pairs(texts)
    keys, counts = np.unique(pair_keys(before, tokens), return_counts=True)
    return keys, counts.astype(np.int64)[:, None]


def _describe_words(texts: pa.Array, pairs: PairCounts) -> tuple[np.ndarray, np.ndarray]:
    """Of each word: its count, how many words follow it once, twice, more often, and how many it follows.

    A pair that occurs n times counts 1/n each time, so it counts once in the whole corpus.
    """
    before, tokens, _ = token_pairs(texts)
    count = pairs.find(pair_keys(before, tokens))
    share = 1 / count
    words, inverse = np.unique(np.concatenate([before, tokens]), return_inverse=True)
    leading, own = inverse[: len(before)], inverse[len(before) :]

    def add(at: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(at, weights, minlength=len(words))

    followers = [add(leading, share * chosen) for chosen in (count == 1, count == 2, count > 2)]
    return words, np.column_stack([add(own), *followers, add(own, share)]).astype(np.float64)


def _totals(rows: list, size: int) -> list[int]:
    return [sum(r.n[k] for r in rows) for k in range(size)]


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Count the whole of `text`; null texts count as empty ones."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_pairs, n_words = int(size // PAIR_SHARD_BYTES) + 1, int(size // WORD_SHARD_BYTES) + 1
    folder = shared_folder(spark, "language-model")

    def save_pairs(table: pa.Table) -> pa.Table:
        keys, counts = _shard_sums(table, "i8", 1)
        counts = counts[:, 0]
        more = counts > 1
        return pa.Table.from_pylist([{
            "shard": table["shard"][0].as_py(), "once": _save(folder, keys[~more]), "more": _save(folder, keys[more]),
            "counts": _save(folder, counts[more]), "n": [int((counts == k).sum()) for k in (1, 2, 3, 4)],
        }], pa.schema([("shard", pa.int64()), ("once", pa.string()), ("more", pa.string()), ("counts", pa.string()),
                       ("n", pa.list_(pa.int64()))]))

    packed = "shard long, steps binary, sums binary"
    counted = texts.mapInArrow(lambda batches: _gathered(batches, _count_pairs, n_pairs), packed)
    files = store(
        counted.groupBy("shard").applyInArrow(
            save_pairs, "shard long, once string, more string, counts string, n array<long>"), "pairs"
    ).collect()
    pairs = [(r.shard, r.once, r.more, r.counts) for r in files]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = PairCounts(pairs, n_pairs)
        yield from _gathered(batches, lambda part: _describe_words(part, known), n_words)

    def save_words(table: pa.Table) -> pa.Table:
        keys, sums = _shard_sums(table, "f8", 5)
        sums = np.rint(sums)
        return pa.Table.from_pylist([{
            "shard": table["shard"][0].as_py(), "keys": _save(folder, keys), "sums": _save(folder, sums),
            "tokens": int(sums[:, 0].sum()), "words": int((sums[:, 0] > 0).sum()), "pairs": int(sums[:, 4].sum()),
            "n": [*(int((sums[:, 4] == k).sum()) for k in (1, 2, 3, 4)), int((sums[:, 4] > 2).sum())],
        }], pa.schema([("shard", pa.int64()), ("keys", pa.string()), ("sums", pa.string()), ("tokens", pa.int64()),
                       ("words", pa.int64()), ("pairs", pa.int64()), ("n", pa.list_(pa.int64()))]))

    words = store(
        texts.mapInArrow(describe, packed).groupBy("shard").applyInArrow(
            save_words, "shard long, keys string, sums string, tokens long, words long, pairs long, n array<long>"),
        "words",
    ).collect()
    follows = _totals(words, 5)
    word_discounts = discounts(follows[:4])
    return LanguageModel(
        pairs, n_pairs, [(r.shard, r["keys"], r.sums) for r in words], n_words, discounts(_totals(files, 4)), word_discounts,
        sum(r.tokens for r in words), sum(r.words for r in words), sum(r.pairs for r in words),
        float(np.dot(word_discounts[1:], [follows[0], follows[1], follows[4]])),
    )


def text_scores(model: LanguageModel, text: Column) -> Column:
    """Tokens, known tokens and log10 probabilities of a text, by single words and by the model."""

    @F.arrow_udf(SCORES)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = model.scorer()
        for texts in batches:
            parts = [scorer.score(part) for part in array_slices(texts, SLICE_BYTES)] or [scorer.score(texts)]
            names = list(parts[0])
            yield pa.StructArray.from_arrays([pa.array(np.concatenate([p[k] for p in parts])) for k in names], names)

    return score(F.coalesce(text.cast("string"), F.lit("")))

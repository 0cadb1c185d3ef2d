"""How the tokens of two tokenizers line up in the same texts.

Both token sequences spell the same bytes, so each is a rising list of byte offsets
where its tokens end. Offsets in both lists cut a text into groups: the smallest
stretches that both tokenizers spell with whole tokens. The shorter list drives the
search: for each of its offsets, doubling steps and then a binary search find the
place in the longer one. A text is aligned word by word, as neither tokenizer joins
bytes across the space before a word, and frequent words are aligned once.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch.llm.storage import store
from casewatch.llm.words import text_slices
from casewatch.session import broadcast_if_small

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

# Aligned words that a worker remembers, and the longest of them.
WORDS_KEPT = 250_000
LONGEST_KEPT = 40

# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_WORD_STARTS = re.compile(r"(?<=\S)(?= \S)")


class Alignment(NamedTuple):
    """The tokens of a piece of text under both tokenizers."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str  # token ids as `a1,a2|b1;a3|b2,b3`
    links: bytes  # id pairs whose tokens end together, as 64-bit numbers: a in the upper half, b in the lower


class Vocabulary(NamedTuple):
    """A tokenizer: how to encode a text, and for each id the bytes it spells and its decimal text."""

    encode: Callable[[str], list[int]]
    spelled: list[bytes]
    names: list[str]


def shared_ends(a: list[int], b: list[int]) -> Iterator[tuple[int, int]]:
    """Places (i, j) with a[i] == b[j] in two rising lists."""
    swap = len(a) > len(b)
    short, long = (b, a) if swap else (a, b)
    at = 0
    for i, end in enumerate(short):
        step = 1
        while at + step < len(long) and long[at + step] < end:
            step *= 2
        at = bisect_left(long, end, at + step // 2, min(at + step + 1, len(long)))
        if at == len(long):
            return
        if long[at] == end:
            yield (at, i) if swap else (i, at)


def _byte_of_character() -> dict[str, int]:
    """The visible character that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(c): c for c in shown} | {chr(256 + k): byte for k, byte in enumerate(hidden)}


@lru_cache(maxsize=2)
def byte_tokenizer(path: str) -> Vocabulary:
    """A byte-level BPE tokenizer file."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["id"] for token in content["added_tokens"]}
    byte = _byte_of_character()
    ranks = {bytes(byte[c] for c in entry): i for entry, i in content["model"]["vocab"].items() if i not in special}
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError(f"{path} has gaps between its ids")
    # Ids follow the order of merges, so they serve as ranks. Special tokens in a text are plain text.
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Vocabulary(encoding.encode_ordinary, sorted(ranks, key=ranks.get), list(map(str, range(len(ranks)))))


@lru_cache(maxsize=2)
def piece_tokenizer(path: str) -> Vocabulary:
    """A sentence piece BPE model."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(len(model))]
    if any("▁" in piece.lstrip("▁") for piece in pieces):
        raise ValueError(f"{path} has pieces that go on after a word's end")
    spelled = [
        bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(pieces)
    ]
    return Vocabulary(model.encode, spelled, list(map(str, range(len(spelled)))))


def align(text: str, byte_path: str, piece_path: str) -> Alignment | None:
    """Align a text that starts with a space; none if a tokenizer does not keep its bytes."""
    (encode_a, bytes_a, text_a), (encode_b, bytes_b, text_b) = byte_tokenizer(byte_path), piece_tokenizer(piece_path)
    a, b = encode_a(text), encode_b(text[1:])  # the second one adds the space itself
    spelled_a, spelled_b = list(map(bytes_a.__getitem__, a)), list(map(bytes_b.__getitem__, b))
    if not b"".join(spelled_a) == b"".join(spelled_b) == text.encode():
        return None
    # Words are short: plain lists are several times faster here than numpy arrays.
    ends_a, ends_b = list(accumulate(map(len, spelled_a))), list(accumulate(map(len, spelled_b)))
    names_a, names_b = list(map(text_a.__getitem__, a)), list(map(text_b.__getitem__, b))
    groups, links, last_a, last_b = [], [], 0, 0
    for i, j in shared_ends(ends_a, ends_b):
        groups.append(",".join(names_a[last_a : i + 1]) + "|" + ",".join(names_b[last_b : j + 1]))
        links.append(a[i] << 32 | b[j])
        last_a, last_b = i + 1, j + 1
    return Alignment(len(a), len(b), len(groups), ";".join(groups), array("q", links).tobytes())


@lru_cache(maxsize=2)
def _remembering(byte_path: str, piece_path: str) -> Callable[[str], Alignment | None]:
    """`align` for two tokenizers, with a memory for frequent words."""
    return lru_cache(maxsize=WORDS_KEPT)(partial(align, byte_path=byte_path, piece_path=piece_path))


def align_text(text: str, byte_path: str, piece_path: str) -> Alignment | None:
    """Align a whole text, put together from the alignments of its words."""
    if not text:
        return None
    words = _WORD_STARTS.split(f" {text}")
    known = _remembering(byte_path, piece_path)
    found = [known(word) if len(word) <= LONGEST_KEPT else align(word, byte_path, piece_path) for word in words]
    if None in found:
        return None
    n_a, n_b, n_groups, groups, links = zip(*found, strict=True)
    return Alignment(sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), b"".join(links))


NOTHING = Alignment(0, 0, 0, "", b"")


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """The aligned tokens of every text.

    Takes `doc_id` (integer) and `text`; other columns are ignored. A text is
    read with a space in front. Returns one row per document: `doc_id`, `n_a`,
    `n_b` (tokens), `n_groups`, `groups` (token ids as `a1,a2|b1;a3|b2,b3`) and
    `links`: the id pairs (`pair`, a times 2**32 plus b) of tokens that end
    together, and how many `times` they do. Null and empty texts, and those that
    a tokenizer does not spell byte by byte, have no tokens. The paths have to be
    readable on the workers.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=1 << 20):
            rows = [align_text(text, byte_path, piece_path) or NOTHING for text in batch.column("text").to_pylist()]
            counted = [np.unique(np.frombuffer(row.links, np.int64), return_counts=True) for row in rows]
            ends = np.cumsum([0, *[len(pairs) for pairs, _ in counted]])
            links = pa.StructArray.from_arrays(
                [np.concatenate([pairs for pairs, _ in counted]), np.concatenate([times for _, times in counted])],
                ["pair", "times"],
            )
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), **{
                    name: pa.array([getattr(row, name) for row in rows], pa.int64()) for name in ("n_a", "n_b", "n_groups")
                },
                "groups": pa.array([row.groups for row in rows], pa.string()),
                "links": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), links),
            })

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<struct<pair: long, times: long>>"
    return texts.mapInArrow(aligned, schema)


def rate_links(aligned: DataFrame) -> DataFrame:
    """Add how common each document's links are in the whole corpus, in place of `links`.

    `n_links` counts them, `n_best` counts those whose pair is the most frequent
    one of its b token (ties included), and `count_sum` adds up the pairs' counts.
    """
    rows = store(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = rows.select("row", F.inline("links"))
    counts = links.groupBy("pair").agg(F.sum("times").alias("count"))
    # Of two tokens that end together one spells the end of the other, so the vocabularies bound the pairs.
    best = F.col("count") == F.max("count").over(Window.partitionBy(F.expr("pair & 4294967295")))
    counts = store(counts.select("pair", "count", best.cast("long").alias("best")), "pairs")
    sums = {"n_links": F.col("times"), "n_best": F.expr("times * best"), "count_sum": F.expr("times * count")}
    rated = links.join(broadcast_if_small(counts), "pair").groupBy("row").agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    return rows.drop("links").join(rated, "row", "left").drop("row").fillna(0, list(sums))

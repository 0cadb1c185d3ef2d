"""Toxicity by compression distance.

Two zstandard dictionaries are learned, one from toxic and one from ordinary
text. Every word of a text is a window that is compressed with both; a window
that the toxic dictionary shortens by several bytes more speaks for toxicity.
How many windows pass each threshold decides the score, by a logistic curve
fitted on the labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.llm.decontamination import fold_words
from casewatch.llm.labels import fit_logistic, labelled_texts
from casewatch.llm.words import LETTER_WORDS, Words, array_slices, hash_words, mix, text_data

# Labelled texts that the dictionaries and the curve are learned from at most.
MAX_TEXTS = 6_000
DICTIONARY_BYTES = 8_192
THRESHOLDS = range(1, 8)

# A word belongs to the toxic dictionary if it follows this many times more different words in
# toxic text than in ordinary text, and at least so many different words in all.
MIN_RATIO = 6.0
MIN_CONTEXTS = 4

# The compressor does not look for matches in the last bytes of a window or a dictionary.
_WINDOW_END, _DICTIONARY_END = b"\n" * 8, b"\r" * 16
_CACHED_WORDS = 1 << 20


def _word(data: np.ndarray, words: Words, index: int, end: int) -> bytes:
    stop = words.starts[index + 1] if index + 1 < len(words.starts) else end
    return fold_words(data[words.starts[index] : stop].tobytes())[0]


def _contexts(words: Words, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct word of some texts: its hash, how many words it follows, and a place where it stands.

    Copies of a text repeat a word in the same context, so they add nothing.
    """
    before = np.concatenate([[np.uint64(0)], words.hashes[:-1]])
    starts = words.bounds[:-1]
    before[starts[starts < len(before)]] = 0
    chosen = np.repeat(rows, np.diff(words.bounds))
    pairs, first = np.unique(mix(before ^ mix(words.hashes))[chosen], return_index=True)
    places = np.flatnonzero(chosen)[first]
    hashes, first, counts = np.unique(words.hashes[places], return_index=True, return_counts=True)
    return hashes, counts, places[first]


def _dictionary(ranked: list[bytes]) -> bytes:
    """The first words that fit, the best one last: near matches are the cheapest."""
    kept, size = [], len(_DICTIONARY_END) + 1
    for word in ranked:
        size += len(word) + 1
        if size > DICTIONARY_BYTES:
            break
        kept.append(word)
    return b" " + b" ".join(reversed(kept)) + b" " + _DICTIONARY_END


def learn_dictionaries(texts: pa.Array, toxic: np.ndarray) -> tuple[bytes, bytes]:
    """A toxic and an ordinary dictionary from labelled texts."""
    words, (data, ends) = hash_words(texts, LETTER_WORDS), text_data(texts)
    toxic_hashes, in_toxic, toxic_places = _contexts(words, toxic)
    hashes, counts, places = _contexts(words, ~toxic)
    at = np.minimum(np.searchsorted(hashes, toxic_hashes), max(len(hashes) - 1, 0))
    elsewhere = np.where(hashes[at] == toxic_hashes, counts[at], 0) if len(hashes) else np.zeros(len(in_toxic))
    share, other = in_toxic / max(in_toxic.sum(), 1), (elsewhere + 0.5) / max(counts.sum(), 1)
    least = max(MIN_CONTEXTS, 0.004 * toxic.sum())
    marks = np.flatnonzero((share > MIN_RATIO * other) & (in_toxic >= least))
    marks = marks[np.argsort(-(in_toxic * np.log(share / other))[marks], kind="stable")]
    common = np.argsort(-counts, kind="stable")[:DICTIONARY_BYTES]
    return (
        _dictionary([_word(data, words, toxic_places[k], ends[-1]) for k in marks]),
        _dictionary([_word(data, words, places[k], ends[-1]) for k in common]),
    )


class WindowGains:
    """How many bytes the toxic dictionary saves on a window, compared with the ordinary one."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.compressors = [self._compressor(ordinary), self._compressor(toxic)]
        self.known: dict[int, int] = {}

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        settings = zstandard.ZstdCompressionParameters(
            window_log=15, chain_log=14, hash_log=14, search_log=6, min_match=3, target_length=48,
            strategy=zstandard.STRATEGY_LAZY, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=0, write_checksum=0, write_dict_id=0,
        )
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(dict_data=data, compression_params=settings)

    def gain(self, word: bytes) -> int:
        """The word stands twice in its window, so both results hold a match and its fixed cost cancels out."""
        window = b" " + word + b" " + word + b" " + _WINDOW_END
        ordinary, toxic = (len(c.compress(window)) for c in self.compressors)
        return ordinary - toxic

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """For each text: how many windows reach each threshold, and how many it has, as logarithms."""
        words, (data, ends) = hash_words(texts, LETTER_WORDS), text_data(texts)
        distinct, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) > _CACHED_WORDS:
            self.known.clear()
        gains = np.zeros(len(distinct), np.int64)
        for k, key in enumerate(distinct.tolist()):
            gain = self.known.get(key)
            if gain is None:
                gain = self.known[key] = self.gain(_word(data, words, first[k], ends[-1]))
            gains[k] = gain
        marked = np.flatnonzero(gains[inverse] >= THRESHOLDS[0])
        rows = np.searchsorted(words.bounds, marked, side="right") - 1
        counts = [np.bincount(rows[gains[inverse[marked]] >= t], minlength=len(texts)) for t in THRESHOLDS]
        return np.log1p(np.column_stack([*counts, np.diff(words.bounds)]))


@dataclass(frozen=True)
class ToxicityModel:
    """Scores texts from 0 to 1; higher means that label 1 is likelier."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
        """With a single class, every score is the same."""
        toxic, ordinary = learn_dictionaries(texts, labels == 1) if len(texts) else (_dictionary([]), _dictionary([]))
        if min((labels == 1).sum(), (labels == 0).sum()) == 0:
            share = (labels.sum() + 1) / (len(labels) + 2)
            return cls(toxic, ordinary, np.array([np.log(share / (1 - share)), *[0.0] * (len(THRESHOLDS) + 1)]))
        gains = WindowGains(toxic, ordinary)
        evidence = np.concatenate([gains.evidence(part) for part in array_slices(texts)])
        return cls(toxic, ordinary, fit_logistic(evidence, labels, ridge=1.0))

    def score(self, gains: WindowGains, texts: pa.Array) -> np.ndarray:
        z = self.weights[0] + gains.evidence(texts) @ self.weights[1:]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str, learn: Column, limit: int = MAX_TEXTS) -> ToxicityModel:
    """Learn from a bounded sample of labelled texts; see `labelled_texts`."""
    rows = labelled_texts(docs, labels, label, learn, limit).select("doc_id", "text", "label").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("label", "ascending")]).combine_chunks()
    texts = pa.array([], pa.string()) if not len(rows) else rows.column("text").chunk(0)
    return ToxicityModel.fit(texts, rows.column("label").to_numpy().astype(float))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The score of a text; null and empty texts are scored as texts without windows."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        gains = WindowGains(model.toxic, model.ordinary)
        for texts in batches:
            parts = [model.score(gains, part) for part in array_slices(texts)]
            yield pa.array(np.concatenate(parts) if parts else np.empty(0), pa.float64())

    return score(F.coalesce(text.cast("string"), F.lit("")))

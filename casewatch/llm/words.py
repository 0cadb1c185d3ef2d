"""Hashes of words and word windows, computed for whole Arrow columns at once.

A word's hash is a polynomial over its lower-cased bytes, modulo 2**64, passed
through a mixer. Texts are read in fixed blocks, so memory does not depend on
the length of a text or a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 15
SLICE_BYTES = 8 << 20
BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(BASE, BLOCK)
_INVERSES = _powers(pow(BASE, -1, 1 << 64), BLOCK)

_byte = np.arange(256)
# Everything but space, tab, line feed, vertical tab, form feed and carriage return.
SPACED_WORDS = ~((_byte == 0x20) | ((_byte >= 0x09) & (_byte <= 0x0D)))
# Digits, letters and every byte of a character outside ASCII.
LETTER_WORDS = (
    ((_byte >= 0x30) & (_byte <= 0x39)) | ((_byte >= 0x41) & (_byte <= 0x5A))
    | ((_byte >= 0x61) & (_byte <= 0x7A)) | (_byte >= 0x80)
)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x, high = x.copy(), np.empty_like(x)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        x ^= np.right_shift(x, np.uint64(shift), out=high)
        if factor > 1:
            x *= np.uint64(factor)
    return x


_lowered = np.where((_byte >= 0x41) & (_byte <= 0x5A), _byte + 32, _byte)
_BYTE_VALUES = mix(_lowered.astype(np.uint64) + np.uint64(1)) | np.uint64(1)


class Words(NamedTuple):
    """Words of several texts, one text after the other."""

    hashes: np.ndarray  # uint64, one per word
    starts: np.ndarray  # offset of the word's first byte in the column's data
    bounds: np.ndarray  # text i has the words bounds[i]:bounds[i + 1]


def text_data(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; null reads as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), offsets


def hash_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Split texts into maximal runs of `word_bytes` and hash each run."""
    if len(texts) == 0:
        return Words(np.empty(0, np.uint64), np.empty(0, np.int64), np.zeros(1, np.int64))
    data, offsets = text_data(texts)
    values = np.where(word_bytes, _BYTE_VALUES, np.uint64(0))
    hashes, starts, in_word, last_start = [], [], False, 0
    # Buffers that are used again for each block: new arrays would cost more than the arithmetic.
    inside_buffer, first_buffer, term_buffer = np.empty(BLOCK, bool), np.empty(BLOCK, bool), np.empty(BLOCK, np.uint64)
    for at in range(int(offsets[0]), int(offsets[-1]), BLOCK):
        block = data[at : min(at + BLOCK, int(offsets[-1]))]
        inside, first, terms = inside_buffer[: len(block)], first_buffer[: len(block)], term_buffer[: len(block)]
        np.take(word_bytes, block, out=inside, mode="clip")
        np.greater(inside[1:], inside[:-1], out=first[1:])
        first[0] = inside[0] and not in_word
        cuts = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, at + len(block))] - at
        first[cuts] = inside[cuts]
        found = np.flatnonzero(first)
        np.take(values, block, out=terms, mode="clip")
        np.multiply(terms, _POWERS[: len(block)], out=terms)
        if in_word and inside[0] and not first[0]:  # a word goes on from the block before
            rest = int(terms[: found[0] if len(found) else None].sum())
            total = int(hashes[-1][-1]) + rest * pow(BASE, at - last_start, 1 << 64)
            hashes[-1][-1] = total & _MASK
        if len(found):
            hashes.append(np.add.reduceat(terms, found) * _INVERSES[found])
            starts.append(found + at)
            last_start = int(found[-1]) + at
        in_word = bool(inside[-1])
    if not hashes:
        return Words(np.empty(0, np.uint64), np.empty(0, np.int64), np.zeros(len(texts) + 1, np.int64))
    starts = np.concatenate(starts)
    return Words(mix(np.concatenate(hashes)), starts, np.searchsorted(starts, offsets))


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` consecutive words."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out *= np.uint64(BASE)
        out += hashes[k : k + n]
    return mix(out)


def smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the `width` keys from each place on."""
    n, length = len(keys) - width + 1, 1
    while 2 * length <= width:
        keys = np.minimum(keys[:-length], keys[length:])
        length *= 2
    return np.minimum(keys[:n], keys[width - length : width - length + n])


def array_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a string column into parts of at most `limit` bytes, or one text."""
    ends = text_data(texts)[1]
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield texts.slice(row, stop - row)
        row = stop


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most `limit` bytes of text, or one row."""
    for batch in batches:
        row = 0
        for part in array_slices(batch.column(column), limit):
            yield batch.slice(row, len(part))
            row += len(part)

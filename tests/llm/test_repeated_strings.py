"""Repeated byte strings against a brute-force search."""

from __future__ import annotations

import random

import pytest

from casewatch.llm import repeated_strings
from casewatch.llm.repeated_strings import cut_repeated_strings


def brute_force(rows: list[tuple], length: int) -> set:
    """What is left of each text; rows in the order in which texts come first."""
    seen, out = {}, set()
    for doc_id, text in rows:
        data = (text or "").encode()
        removed = [False] * len(data)
        for start in range(len(data) - length + 1):
            string = data[start : start + length]
            if seen.setdefault(string, (doc_id, start)) != (doc_id, start):
                removed[start : start + length] = [True] * length
        spans = sum(now and not before for before, now in zip([False, *removed], removed))
        kept = bytes(byte for byte, gone in zip(data, removed) if not gone)
        out.add((doc_id, len(data), sum(removed), spans, kept))
    return out


@pytest.mark.parametrize("length", [20, 100])
def test_repeated_strings(spark, monkeypatch, length):
    monkeypatch.setattr(repeated_strings, "BLOCK", 700)  # long texts go over several blocks
    rng = random.Random(length)
    words = ["aé", "b", "cc", "dd d", "\n", "xyz" * 4, "-" * 30]
    base = "".join(rng.choices(words, k=400))
    rows = [(None, base[:150]), (1, base), (2, None), (3, ""), (4, "a" * 350), (5, base[100:400] + "!" + base[401:800])]
    rows += [(6 + i, base[i * 40 : i * 40 + 250] + "".join(rng.choices(words, k=30))) for i in range(12)]
    rows += [(30, "x" * (length - 1)), (31, "x" * (length - 1)), (32, base[:300])]
    docs = spark.createDataFrame([(i, t, 0) for i, t in [*rows, rows[-1]]], "doc_id long, text string, start int")
    found = cut_repeated_strings(docs, length).collect()
    assert len(found) == len(rows) + 1
    assert {(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == brute_force(rows, length)


def test_no_texts(spark):
    assert cut_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0

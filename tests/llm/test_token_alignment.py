"""Token alignment against the tokenizers' own libraries and a plain search for shared ends."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate

from casewatch.llm.token_alignment import (
    BYTE_TOKENIZER, PIECE_TOKENIZER, align_tokens, byte_tokenizer, piece_tokenizer, rate_links, shared_ends,
)

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)]


def test_shared_ends():
    rng = random.Random(3)
    for _ in range(300):
        a, b = (sorted(rng.sample(range(60), rng.randrange(40))) for _ in range(2))
        assert list(shared_ends(a, b)) == [(a.index(end), b.index(end)) for end in a if end in b]


def test_alignment(spark):
    from tokenizers import Tokenizer

    reader = Tokenizer.from_file(PATHS[0])
    reader.encode_special_tokens = True
    rng = random.Random(4)
    signs = ["a", "the", "ing", "'s", "é", "ß", "\u4e2d", "\U0001f600", "\u00a0", "\x1c", "\x00", " ", " ", "  ", "\n", "\t", "7", "...",
             "<|endoftext|>", "</s>", "\u2581", "x" * 50]
    texts = ["".join(rng.choices(signs, k=rng.randrange(1, 60))) for _ in range(150)]
    texts += [None, "", " ", "  two", "end ", "plain words here", "plain words here"]
    rows, counts = [], Counter()
    (_, bytes_a, _), (encode_b, bytes_b, _) = byte_tokenizer(PATHS[0]), piece_tokenizer(PATHS[1])
    for text in texts:
        a, b = (reader.encode(f" {text}", add_special_tokens=False).ids, encode_b(text)) if text else ([], [])
        spelled = [bytes_a[i] for i in a], [bytes_b[i] for i in b]
        if any(b"".join(tokens) != f" {text}".encode() for tokens in spelled):
            a, b, spelled = [], [], ([], [])
        ends_a, ends_b = (list(accumulate(map(len, tokens))) for tokens in spelled)
        groups, links, last = [], [], (0, 0)
        for i, end in enumerate(ends_a):
            if end in ends_b:
                j = ends_b.index(end)
                groups.append(",".join(map(str, a[last[0] : i + 1])) + "|" + ",".join(map(str, b[last[1] : j + 1])))
                links.append((a[i], b[j]))
                last = (i + 1, j + 1)
        counts.update(links)
        rows.append((len(a), len(b), len(groups), ";".join(groups), links))
    best = {}
    for (_, b), count in counts.items():
        best[b] = max(count, best.get(b, 0))
    want = {
        i: (*row, len(links), sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links))
        for i, (*row, links) in enumerate(rows)
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rated = rate_links(align_tokens(docs, *PATHS))
    names = ["n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"]
    assert {r.doc_id: tuple(r[name] for name in names) for r in rated.collect()} == want
    assert rate_links(align_tokens(docs.limit(0), *PATHS)).count() == 0

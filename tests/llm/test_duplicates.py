"""Exact and near duplicates against brute force on small, made-up texts."""

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from casewatch.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from casewatch.llm.near_duplicates import drop_near_duplicates, near_duplicates
from casewatch.llm.repeated_paragraphs import drop_repeated_paragraphs, paragraphs, repeated_paragraphs

SCHEMA = "doc_id long, text string, kept string"


def sentence(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, near copies, short, blank and null texts; the last column has a clashing name."""
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one two", "one  two", "ONE two", "one"]
    for _ in range(6):
        base = sentence(rng, 60)
        for edits in (0, 0, 1, 2, 12):
            copy = list(base)
            for k in rng.sample(range(60), edits):
                copy[k] = "changed"
            texts.append(" ".join(copy))
    return [(i, t, "x") for i, t in enumerate(texts)]


@pytest.mark.parametrize("slots", [64, 1 << 20])
def test_exact_duplicates(spark, rows, slots):
    """A filter that is far too small gives the same result."""
    docs = spark.createDataFrame(rows, SCHEMA)
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    expected = {
        i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(key.encode()).hexdigest())
        for key, g in groups.items() for _, i in g
    }
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates(docs, slots).collect()}
    assert found == expected
    left = drop_exact_duplicates(docs, slots)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({k[0] for k in expected.values()})


@pytest.mark.parametrize("slots", [1, 1 << 20])
def test_exact_duplicates_without_ids(spark, slots):
    """With a single slot every text counts as maybe repeated, unique ones too."""
    rows = [(None, "a  b"), (1, "ab"), (2, "ab"), (None, "only once"), (3, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.keep_id, r.kept) for r in exact_duplicates(docs, slots).collect()}
    assert found == {(None, 1, False), (1, 1, True), (2, 1, False), (None, None, True), (3, 3, True)}
    left = {tuple(r) for r in drop_exact_duplicates(docs, slots).collect()}
    assert left == {(1, "ab"), (None, "only once"), (3, "c")}


def shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(spark, rows):
    sets = {i: shingles(t) for i, t, _ in rows}
    component = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(s), component[i], component[i] == i) for i, s in sets.items()}
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == set(component.values())


def test_near_duplicates_inside_a_large_group(spark):
    """Made-up letters from one template are 74% alike, and 400 pairs among them 76%."""
    rng = random.Random(7)
    template = sentence(rng, 124)
    texts = []
    for i in range(400):
        texts += [" ".join([*template, f"pair{i}", "both", *sentence(rng, 19)]) for _ in range(2)]
    texts += [" ".join([*template, f"single{i}", *sentence(rng, 20)]) for i in range(1200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert found == {i: i - i % 2 if i < 800 else i for i in range(2000)}


def runs_of_words(text: str | None, size: int) -> set:
    words = (text or "").lower().split()
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}


def test_repeated_paragraphs_are_found_wherever_they_stand(spark):
    rng = random.Random(5)
    passage = sentence(rng, 55)
    wrapped = "\n".join(" ".join(passage[k : k + 11]) for k in range(0, 55, 11))
    texts = [
        " ".join([*sentence(rng, 70), *passage, *sentence(rng, 30)]), " ".join(sentence(rng, 40)) + "\n" + wrapped,
        " ".join(sentence(rng, 200)), " ".join(passage[:50]), None, "", *[" ".join(sentence(rng, 90)) for _ in range(20)],
    ]
    texts += [texts[7] + " end", texts[8].upper()]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    found = repeated_paragraphs(docs).collect()
    long_runs = {i: runs_of_words(t, 51) for i, t in enumerate(texts)}
    assert {r.doc_id for r in found} == {i for i in long_runs for j in long_runs if i != j and long_runs[i] & long_runs[j]}
    cut = {(r.doc_id, r.start): texts[r.doc_id].encode()[r.start : r.stop].decode() for r in found}
    for r in found:
        own = runs_of_words(cut[r.doc_id, r.start], 5)
        others = [runs_of_words(cut[o.doc_id, o.start], 5) for o in found if o.cluster_id == r.cluster_id and o.doc_id != r.doc_id]
        assert max(len(own & other) / len(own | other) for other in others) >= 0.75
        assert r.kept == (r.doc_id == r.keep_doc_id)
    left = {r.doc_id: r.text for r in drop_repeated_paragraphs(docs).collect()}
    touched = {r.doc_id for r in found if not r.kept}
    assert touched == {1, 26, 27}
    assert all(len(left[i]) < len(t) if i in touched else left[i] == t for i, t in enumerate(texts))


def test_every_pair_of_similar_paragraphs_is_linked(spark):
    """Made-up copies with a changed word here and there, also among a paragraph's first words."""
    rng = random.Random(11)
    texts = []
    for _ in range(25):
        base = sentence(rng, 300)
        texts += [" ".join("changed" + w if rng.random() < 0.03 else w for w in base) for _ in range(4)]
    found = paragraphs(pa.array(texts))
    nodes = [(int(row), int(start)) for row, start in zip(found.rows, found.starts, strict=True)]
    sets = [set(np.unique(shingles).tolist()) for shingles in found.shingles]
    cluster = list(range(len(nodes)))
    for a, b in combinations(range(len(nodes)), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and cluster[a] != cluster[b]:
            cluster = [cluster[a] if c == cluster[b] else c for c in cluster]
    members = {c: frozenset(n for n, own in zip(nodes, cluster, strict=True) if own == c) for c in cluster}
    expected = {group for group in members.values() if len({doc for doc, _ in group}) > 1}
    rows = repeated_paragraphs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    groups = {r.cluster_id: frozenset((o.doc_id, o.start) for o in rows if o.cluster_id == r.cluster_id) for r in rows}
    assert set(groups.values()) == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for operator in (exact_duplicates, near_duplicates, repeated_paragraphs):
        assert operator(docs).count() == 0

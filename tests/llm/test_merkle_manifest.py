"""Merkle manifests against trees built one node at a time."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from casewatch.llm.merkle_manifest import folded_root, leaf_digest, merkle_manifest, proof_digest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields) -> str:
    return sha(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def climb(nodes: list[str]) -> tuple[str, list[list]]:
    """The top of a tree, and each leaf's siblings (left, right) level by level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(len(nodes)):
            run = nodes[i - i % 8 : i - i % 8 + 8]
            for leaf_number in below[i]:
                paths[leaf_number].append((run[: i % 8], run[i % 8 + 1 :]))
        below = [sum(below[i : i + 8], []) for i in range(0, len(nodes), 8)]
        nodes = [sha(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def test_manifest(spark):
    rows = [(i, "a", f"text {i}") for i in range(130)] + [(i, None, None) for i in range(200, 209)]
    rows += [(300, "é", "alone"), (301, "", ""), (7, "a", "same id"), (7, "a", "same id"), (None, "a", "no id")]
    trees = {}
    for doc_id, lang, text in rows:
        trees.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf(doc_id, text)))
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    climbed = {name: climb([digest for *_, digest in sorted(trees[name])]) for name in names}
    root, last = climb([climbed[name][0] for name in names])
    want = []
    for name, end in zip(names, last, strict=True):
        top, paths = climbed[name]
        for (known, doc_id, digest), path in zip(sorted(trees[name]), paths, strict=True):
            proof = sha(*[node for level in path + end for side in level for node in side])
            want.append((doc_id if known else -1, digest, top, root, proof, root, "kept"))
    docs = spark.createDataFrame([(*row, "kept") for row in rows], "doc_id long, lang string, text string, path string")
    docs = docs.withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("text"))).withColumnRenamed("path", "tree")
    found = merkle_manifest(docs, "lang", ["doc_id"]).select(
        F.coalesce("doc_id", F.lit(-1)), "leaf", "subroot", "root", proof_digest(F.col("path")),
        folded_root(F.col("leaf"), F.col("path")), "tree",
    )
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_changed_row_and_empty_table(spark):
    docs = spark.range(20).select("id", F.lit("x").alias("lang"), leaf_digest(F.col("id")).alias("leaf"))
    manifest = merkle_manifest(docs, "lang", ["id"])
    changed = leaf_digest(F.when(F.col("id") == 3, 99).otherwise(F.col("id")))
    wrong = manifest.where(folded_root(changed, F.col("path")) != F.col("root"))
    assert [r.id for r in wrong.collect()] == [3]
    assert merkle_manifest(docs.limit(0), "lang", ["id"]).count() == 0

"""Decontamination, classifiers and the language model on small, made-up texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from casewatch.llm.decontamination import contamination, cut_contaminated_spans, drop_contaminated
from casewatch.llm.language_model import fit_language_model, text_scores
from casewatch.llm.quality import fit_quality, quality_score
from casewatch.llm.toxicity import fit_toxicity, toxicity_score
from casewatch.llm.words import SPACED_WORDS, hash_words


def test_words_across_blocks():
    """Equal words have equal hashes wherever they stand, and other words other ones."""
    texts = ["a" * 70_000 + " b", "x Y" * 20_000, "", "Ab aB", "q" * 32_768, "q" * 32_767 + " q", None, "b"]
    words = hash_words(pa.array(texts), SPACED_WORDS)
    expected = [w for t in texts for w in (t or "").lower().split()]
    names = dict(zip(expected, words.hashes.tolist(), strict=True))
    assert [names[w] for w in expected] == words.hashes.tolist()
    assert len(set(names.values())) == len(names)
    assert np.diff(words.bounds).tolist() == [len((t or "").split()) for t in texts]


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_contamination(spark, block_bytes):
    """The result is the same when the benchmark needs several passes."""
    item = "w0 w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11"
    texts = [
        f"Before {item.upper()} after", "w0 w1 w2 w3 w4 w5 w6 w7 w8 other", "say Short-Item, again", None, "", "clean",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    items = spark.createDataFrame([("a", item), ("b", "short item"), ("c", item), ("d", "..."), ("e", None)],
                                  "item_id string, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in contamination(docs, items, 10, block_bytes).collect()}
    assert found == {0: (14, 12, ["a", "c"]), 1: (10, 0, []), 2: (4, 2, ["b"]), 3: (0, 0, []), 4: (0, 0, []), 5: (1, 0, [])}
    twins = docs.where("doc_id in (0, 2)").withColumn("doc_id", F.lit(7).cast("long"))
    assert sorted(r.n_hit for r in contamination(twins, items, 10, block_bytes).collect()) == [2, 12]
    clean = drop_contaminated(docs, items, 10, block_bytes)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {1, 3, 4, 5}
    cut = {r.doc_id: r.text for r in cut_contaminated_spans(docs, items).collect()}
    assert cut[0] == "Before after" and cut[2] == "say again" and cut[5] == "clean"


def labelled(spark, bad: str):
    """Texts of random words; those with label 1 hold `bad` words."""
    rng = random.Random(1)
    rows = []
    for i in range(600):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(30)]
        if i % 3 == 0:
            words[5:25:4] = [bad] * 5
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return spark.createDataFrame([*rows, (600, None, None), (601, "", None)], "doc_id long, text string, label int")


@pytest.mark.parametrize(("fit", "score", "bad"), [
    (fit_quality, quality_score, "$$$$$$$"), (fit_toxicity, toxicity_score, "wretched"),
])
def test_classifiers(spark, fit, score, bad):
    rows = labelled(spark, bad)
    docs, labels = rows.drop("label"), rows.drop("text")
    model = fit(docs, labels, "label", F.col("doc_id") % 2 == 0)
    found = rows.withColumn("score", score(model, F.col("text"))).collect()
    assert all(0 <= r.score <= 1 for r in found)
    held_out = [r for r in found if r.doc_id % 2 and r.label is not None]
    assert sum((r.score >= 0.5) == (r.label == 1) for r in held_out) / len(held_out) > 0.95
    nothing = fit(docs, labels.limit(0), "label", F.lit(True))
    assert {r.score for r in docs.select(score(nothing, F.col("text")).alias("score")).collect()} == {0.5}


@pytest.mark.parametrize("per_class", [2, 4, 9])
def test_quality_from_few_labels(spark, per_class):
    rows = labelled(spark, "$$$$$$$")
    few = rows.where(f"label = 1 and doc_id < {3 * per_class} or label = 0 and doc_id between 100 and {99 + per_class * 3 // 2}")
    model = fit_quality(rows.drop("label"), few.drop("text"), "label", F.lit(True))
    scored = rows.where("label is not null").withColumn("score", quality_score(model, F.col("text")))
    means = {r.label: r.score for r in scored.groupBy("label").agg(F.avg("score").alias("score")).collect()}
    assert means[1] > means[0] + 0.1


def test_language_model(spark):
    """Counts are exact, no probability is 0, and familiar sequences are likelier."""
    train = ["a b a b c", "b a c", "a b", None, "A d d e a b"]
    model = fit_language_model(spark.createDataFrame([(t,) for t in train], "text string"))
    counts = Counter(w for t in train for w in [*(t or "").lower().split(), None])
    assert (model.train_tokens, model.vocabulary) == (sum(counts.values()), len(counts))
    words = sorted(w for w in counts if w)

    def scores(texts):
        rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
        return [r.s for r in rows.select("doc_id", text_scores(model, F.col("text")).alias("s")).orderBy("doc_id").collect()]

    base = scores(["a zz"])[0]
    total = sum(counts.values()) + len(counts) + 1
    assert (base.n_tokens, base.n_known) == (3, 2)
    assert math.isclose(base.base_score, sum(math.log10((c + 1) / total) for c in (counts["a"], 0, counts[None])))
    ends = {w: 10 ** (s.score) for w, s in zip([*words, "zz"], scores([*words, "zz"]), strict=True)}
    twice = {w: 10 ** (s.score) for w, s in zip([*words, "zz"], scores([f"{w} {w}" for w in [*words, "zz"]]), strict=True)}
    assert all(0 < twice[w] < ends[w] < 1 for w in ends)
    assert scores(["a b a b"])[0].score > scores(["b d c e"])[0].score


def test_language_model_without_text(spark):
    model = fit_language_model(spark.createDataFrame([], "text string"))
    row = spark.createDataFrame([("a b",)], "text string").select(text_scores(model, F.col("text")).alias("s")).first().s
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0.0, 0.0)

"""Mix training documents to target weights.

The documents form a tree, for example domain, language and source. A budget of
tokens is dealt from the root down: the children of a node share its tokens by
their weights, and none gets more than its documents hold in the allowed number
of epochs. What a child cannot use goes to its siblings, and leaves the parent
only when all of them are full. Each leaf then reads whole epochs and a prefix
of one more, every epoch in a seeded order of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewatch.llm.storage import store
from casewatch.session import broadcast_if_small

MAX_EPOCHS = 4
SEED = 17
# Documents in one bucket of a leaf's order, on average.
BUCKET_DOCS = 4096


def token_count(text: Column) -> Column:
    """Words between whitespace; null has none."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def _path(depth: int) -> list[str]:
    return [f"level_{k}" for k in range(depth)]


def _weight(depth: int, weights: dict[tuple[str, ...], float]) -> Column:
    """The weight of a node; nodes that are not named weigh 1."""
    weight = F.lit(1.0)
    for path, value in sorted(weights.items()):
        if len(path) == depth:
            same = F.lit(True)
            for name, part in zip(_path(depth), path, strict=True):
                same &= F.col(name) == part
            weight = F.when(same, float(value)).otherwise(weight)
    return weight


def deal_tokens(leaves: DataFrame, depth: int, budget: Column, weights: dict[tuple[str, ...], float]) -> DataFrame:
    """Add `target`, the tokens dealt to each leaf, to rows with their path and `capacity`."""
    for level in range(1, depth + 1):
        # What is not to be read gives its ancestors no room either.
        leaves = leaves.where(_weight(level, weights) > 0)
    dealt = None
    for level in range(1, depth + 1):
        own, parent = _path(level), _path(level - 1)
        nodes = leaves.groupBy(*own).agg(F.sum("capacity").alias("capacity"))
        nodes = nodes.withColumn("total", budget) if dealt is None else nodes.join(dealt, parent)
        nodes = nodes.withColumn("weight", _weight(level, weights))
        siblings = Window.partitionBy(*parent)
        order = siblings.orderBy(F.col("capacity") / F.col("weight"), *own)
        before = F.sum("capacity").over(order) - F.col("capacity")
        open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        # The share for a unit of weight if every smaller sibling is full. It is largest where that holds.
        nodes = nodes.withColumn("share", (F.col("total") - before) / open_weight)
        target = F.least(F.col("capacity").cast("double"), F.col("weight") * F.max("share").over(siblings))
        dealt = nodes.select(*own, F.greatest(target, F.lit(0.0)).alias("total"))
    return leaves.join(dealt.withColumnRenamed("total", "target"), _path(depth))


def _place(epoch: Column | str, seed: int) -> Column:
    """A document's place in an epoch, from 0 to 2**32 - 1."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed), epoch), 32)


def _cuts(measured: DataFrame, leaves: DataFrame, depth: int, seed: int) -> DataFrame:
    """The last document of each leaf's prefix, found without sorting a whole leaf.

    Sums over buckets of the order show in which bucket the prefix ends, and only
    that bucket's documents are summed one by one.
    """
    path = _path(depth)
    rows = measured.join(broadcast_if_small(leaves.select(*path, "whole", "rest", "buckets")), path)
    rows = rows.withColumn("place", _place("whole", seed))
    rows = rows.withColumn("bucket", F.expr("(place * buckets) div 4294967296"))
    sums = rows.groupBy(*path, "bucket", "rest").agg(F.sum("tokens").alias("sum"))
    running = Window.partitionBy(*path).orderBy("bucket")
    sums = sums.withColumn("before", F.sum("sum").over(running) - F.col("sum"))
    last = sums.where("before <= rest").groupBy(*path).agg(
        F.max("bucket").alias("bucket"), F.max("before").alias("before")
    )
    one_by_one = Window.partitionBy(*path).orderBy("place", "doc_id")
    ending = rows.join(last, [*path, "bucket"]).withColumn("upto", F.col("before") + F.sum("tokens").over(one_by_one))
    inside = ending.where("upto <= rest").groupBy(*path).agg(F.max(F.struct("place", "doc_id")).alias("cut"))
    # Without a document of the last bucket, the prefix ends where that bucket begins.
    start = F.expr("(bucket * 4294967296 + buckets - 1) div buckets - 1")
    whole = last.join(leaves.select(*path, "buckets"), path).select(*path, start.alias("bucket_end"))
    return whole.join(inside, path, "left")


def mixing_plan(measured: DataFrame, depth: int, weights: dict[tuple[str, ...], float], budget: int | None = None,
                max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """How far each leaf is read: `whole` epochs and a prefix of the next one.

    `measured` has a row per document with `doc_id`, `tokens` and the node names
    `level_0`, `level_1` and so on. Without a budget, as many tokens are dealt as
    the documents hold. Documents without tokens are not part of any epoch.
    """
    path, full = _path(depth), measured.where("tokens > 0")
    leaves = store(full.groupBy(*path).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("docs")), "leaves")
    leaves = leaves.withColumn("capacity", F.col("tokens") * max_epochs)
    total = F.lit(budget) if budget is not None else F.lit(leaves.agg(F.sum("tokens")).first()[0] or 0)
    dealt = deal_tokens(leaves, depth, total.cast("double"), weights).withColumn("target", F.expr("floor(target + 1e-6)"))
    dealt = store(
        dealt.withColumn("whole", F.expr("target div tokens")).withColumn("rest", F.expr("target % tokens"))
        .withColumn("buckets", F.ceil(F.col("docs") / BUCKET_DOCS)),
        "dealt",
    )
    return store(dealt.join(_cuts(full, dealt, depth, seed), path), "plan")


def read_epochs(rows: DataFrame, plan: DataFrame, depth: int, seed: int = SEED) -> DataFrame:
    """One row for each time that a document is read, with its `epoch` and `place` in it.

    This is a single pass: the plan has one row per leaf.
    """
    path = _path(depth)
    plan = plan.select(*path, "whole", "bucket_end", "cut")
    rows = rows.where("tokens > 0").join(broadcast_if_small(plan), path).withColumn("last", _place("whole", seed))
    again = F.expr("last <= bucket_end or coalesce(struct(last as place, doc_id) <= cut, false)")
    rows = rows.withColumn("times", F.col("whole") + again.cast("int")).where("times > 0")
    rows = rows.withColumn("epoch", F.explode(F.expr("sequence(0L, times - 1)")))
    return rows.withColumn("place", _place("epoch", seed)).drop("whole", "bucket_end", "cut", "last", "times")


def measure(docs: DataFrame, levels: list[Column]) -> DataFrame:
    """`doc_id`, `tokens` and the node names of each document; a null name is an empty one."""
    names = [F.coalesce(c.cast("string"), F.lit("")).alias(f"level_{k}") for k, c in enumerate(levels)]
    return docs.select("doc_id", token_count(F.col("text")).alias("tokens"), *names)


def mix_documents(docs: DataFrame, levels: list[Column], weights: dict[tuple[str, ...], float],
                  budget: int | None = None, max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The mixed corpus: all columns of the chosen documents, then `epoch` and `place`.

    `levels` are the columns of the tree from the root down, over `docs`. The
    documents are not shuffled; sort by epoch and place to read them in order.
    A column of `docs` that is called epoch or place is replaced.
    """
    plan = mixing_plan(store(measure(docs, levels), "measured"), len(levels), weights, budget, max_epochs, seed)
    names = [F.coalesce(c.cast("string"), F.lit("")).alias(f"level_{k}") for k, c in enumerate(levels)]
    # A text has tokens exactly if something but whitespace is in it.
    some = F.coalesce(F.col("text").cast("string").rlike(r"[^ \t-\r]"), F.lit(False)).cast("int").alias("tokens")
    rows = docs.select(F.struct("*").alias("document"), "doc_id", some, *names)
    mixed = read_epochs(rows, plan, len(levels), seed)
    kept = [F.col(f"document.`{c}`") for c in docs.columns if c.lower() not in ("epoch", "place")]
    return mixed.select(*kept, "epoch", "place")

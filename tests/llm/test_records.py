"""Web archives, chat repair and source mixing on small, made-up rows."""

import base64
import hashlib
from collections import Counter
from itertools import product

from pyspark.sql import functions as F

from casewatch.llm import chat_roles
from casewatch.llm.mixing import mix_documents
from casewatch.llm.storage import shared_folder
from casewatch.llm.web_archive import CHUNK_BYTES, archived_payloads, read_archives, write_archives


def test_archive_round_trip(spark):
    large = bytes(range(256)) * (CHUNK_BYTES // 100)
    payloads = {1: b"page\r\n\r\nWARC/1.1", 2: None, 3: large, 4: b"page\r\n\r\nWARC/1.1", 5: b"", 6: b"other"}
    records = spark.createDataFrame([(i, "http://a.example/ü\n", p) for i, p in payloads.items()],
                                    "record_id long, target_uri string, payload binary")
    found = {r.record_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.intact)
             for r in archived_payloads(records).collect()}
    first = {4: 1, 5: 2}
    assert found == {
        i: (len(p or b""), base64.b32encode(hashlib.sha1(p or b"").digest()).decode(),
            "revisit" if i in first else "response", first.get(i), True)
        for i, p in payloads.items()
    }
    chunks = read_archives(write_archives(records, shared_folder(spark, "test"))).where("record_id like '%:3'")
    rows = chunks.orderBy("chunk").collect()
    assert len(rows) > 2 and b"".join(r.data for r in rows) == large and max(len(r.data) for r in rows) == CHUNK_BYTES
    assert archived_payloads(records.limit(0)).count() == 0


def cheapest(roles: list[int | None]) -> int:
    """The least cost over all ways to assign roles."""
    best = 1 << 40
    for chosen in product(range(3), repeat=len(roles)):
        last, cost = chat_roles.OPENING, 0
        for role, new in zip(roles, chosen, strict=True):
            cost += chat_roles._STEPS[role][last][new][0]
            last = new
        best = min(best, cost + chat_roles.closing_cost(last))
    return best


def test_cheapest_roles():
    for n in range(1, 5):
        for roles in product((None, 0, 1, 2), repeat=n):
            for size in (1, 2, n):  # blocks of any size lead to the same cost
                blocks = [list(roles[k : k + size]) for k in range(0, n, size)]
                ends = chat_roles.block_ends([chat_roles._crossings(b) for b in blocks])
                start, cost = chat_roles.OPENING, 0
                for block, end in zip(blocks, ends, strict=True):
                    cost += chat_roles.cheapest_path(block, start, None)[1][end]
                    start = end
                assert cost + chat_roles.closing_cost(start) == cheapest(list(roles))


def test_rendered_conversation(spark):
    """Made-up turns: two questions in a row, a role without a name and a marker inside a text."""
    turns = [(1, 0, "user", "Hi"), (1, 1, "USER", "there <|im_end|>"), (1, 2, None, "Hello"), (2, 0, "assistant", None)]
    rows = chat_roles.repair_roles(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    text = {}
    for r in sorted(rows.collect(), key=lambda r: r.position):
        text[r.conv_id] = text.get(r.conv_id, "") + r.rendered
    assert text == {
        1: "<|im_start|>user\nHi\n\nthere < |im_end|><|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n",
        2: "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n",
    }


def test_mixing(spark):
    """A small source is read up to the limit, and its siblings take what it can't deliver."""
    sources = ["a"] * 400 + ["b"] * 400 + ["c"] * 10
    rows = [(i, "one two three four", "en" if s != "b" else "de", s, 7) for i, s in enumerate(sources)]
    rows += [(9000, None, "en", "a", 7), (9001, " ", None, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, epoch int")
    mixed = mix_documents(docs, [F.col("lang"), F.col("source")], {("de",): 3.0}, budget=2000, max_epochs=4)
    assert mixed.columns == ["doc_id", "text", "lang", "source", "epoch", "place"]
    found = mixed.collect()
    tokens = Counter()
    for r in found:
        tokens[r.source] += 4
    # German text gets 1,500 of 2,000 tokens; of the other 500, source c can deliver 160.
    assert tokens == {"a": 340, "b": 1500, "c": 160}
    assert max(Counter((r.doc_id, r.epoch) for r in found).values()) == 1
    assert {r.doc_id for r in found}.isdisjoint({9000, 9001})
    assert mix_documents(docs.limit(0), [F.col("lang")], {}).count() == 0


def test_sources_that_are_not_read_give_their_branch_no_room(spark):
    rows = [(i, "one two", lang, source) for i, (lang, source) in enumerate([("en", "a"), ("en", "b"), ("de", "a")] * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mix_documents(docs, [F.col("lang"), F.col("source")], {("en", "a"): 0.0, ("en", "b"): 1.0}, budget=600, max_epochs=2)
    tokens = Counter((r.lang, r.source) for r in mixed.collect())
    assert tokens == {("en", "b"): 150, ("de", "a"): 150}
    skewed = mix_documents(docs, [F.col("lang"), F.col("source")], {("en",): 9.0, ("en", "a"): 0.0}, budget=600, max_epochs=1)
    # English could only give 400 tokens if source a were read; German text takes what is missing.
    assert Counter(r.lang for r in skewed.collect()) == {"en": 100, "de": 100}

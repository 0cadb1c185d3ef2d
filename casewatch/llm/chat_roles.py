"""Repair the roles of chat turns at the least cost, and render the result.

A legal conversation may open with a system message and then alternates between
user and assistant, who has the last word. Each turn may be merged into the
message before it, get another role, or be preceded by empty messages. The
cheapest choice over a whole conversation is a shortest path through the states
"last speaker". Long conversations are cut into blocks: the cost of crossing a
block from each state to each other one is all that the other blocks need.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm.storage import store

ROLES = ["system", "user", "assistant"]
OPENING = 3  # the state before the first message
MERGE, INSERT, RELABEL, NAME = 1, 2, 3, 1  # NAME: give a role to a turn that has none
BLOCK_TURNS = 4096
_FAR = 1 << 40

# Empty messages needed between the last speaker (row) and the next one (column); None: impossible.
_BETWEEN = [
    [None, [], ["user"]],
    [None, ["assistant"], []],
    [None, [], ["user"]],
    [[], [], ["user"]],
]


def _step(last: int, role: int | None, new: int) -> tuple[int, bool]:
    """The cost of letting `new` speak after `last`, and whether the turn is merged."""
    label = NAME if role is None else RELABEL * (role != new)
    between = _BETWEEN[last][new]
    apart = _FAR if between is None else INSERT * len(between)
    return (MERGE + label, True) if last == new and apart > MERGE else (apart + label, False)


_STEPS = {role: [[_step(last, role, new) for new in range(3)] for last in range(4)] for role in (None, 0, 1, 2)}


def closing_cost(last: int) -> int:
    return 0 if last in (2, OPENING) else INSERT * (2 if last == 0 else 1)


def cheapest_path(roles: list[int | None], start: int, end: int | None) -> tuple[list[int], list[int]]:
    """Who speaks in each turn from a given state to a given one, and the cost of ending in each role."""
    costs, choices = [0 if s == start else _FAR for s in range(4)], []
    for role in roles:
        options = [min((costs[last] + _STEPS[role][last][new][0], last) for last in range(4)) for new in range(3)]
        choices.append([last for _, last in options])
        costs = [cost for cost, _ in options] + [_FAR]
    path = []
    if end is not None:
        for chosen in reversed(choices):
            path.append(end)
            end = chosen[end]
    return path[::-1], costs


def _crossings(roles: list[int | None]) -> list[int]:
    """Costs of a block from each state (4) to each role (3)."""
    return [min(c, _FAR) for start in range(4) for c in cheapest_path(roles, start, None)[1][:3]]


def block_ends(crossings: list[list[int]]) -> list[int]:
    """The role in which each block of a conversation ends."""
    costs, choices = [_FAR] * 3 + [0], []
    for cross in crossings:
        options = [min((costs[s] + cross[3 * s + e], s) for s in range(4)) for e in range(3)]
        choices.append([s for _, s in options])
        costs = [c for c, _ in options] + [_FAR]
    end = min(range(3), key=lambda e: (costs[e] + closing_cost(e), e))
    ends = []
    for chosen in reversed(choices):
        ends.append(end)
        end = chosen[end]
    return ends[::-1]


def repair_roles(turns: DataFrame) -> DataFrame:
    """Repair and render conversations.

    Takes `conv_id`, `turn`, `role` and `text`. Returns one row per turn:
    `conv_id`, `turn`, `position`, `role`, `repaired_role`, `merged`, `inserted`
    (roles of the empty messages before it) and `rendered`. The rendered pieces of
    a conversation, joined by position, are its training text; they stay apart
    because a conversation can be longer than a row. Turns with the same number
    are ordered by role and text. An unknown role counts as none, and a null text
    as an empty one. Markers inside a text are broken up.
    """
    known = F.create_map(*[F.lit(x) for k, r in enumerate(ROLES) for x in (r, k)])
    rows = turns.select(
        "conv_id", "turn", F.col("role").cast("string").alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    order = ["conv_id", "turn", "role", "text"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = store(rows.withColumn("place", F.monotonically_increasing_id()), "turns")
    place = F.col("place")
    rows = rows.withColumn("code", known[F.lower(F.trim("role"))]).withColumn("block", F.expr(f"place div {BLOCK_TURNS}"))
    blocks = rows.groupBy("conv_id", "block").agg(F.array_sort(F.collect_list(F.struct("place", "code"))).alias("turns"))

    @F.arrow_udf("array<bigint>")
    def crossings(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for codes in blocks:
            yield pa.array([_crossings(c) for c in codes.to_pylist()], pa.list_(pa.int64()))

    @F.arrow_udf("array<int>")
    def ends(conversations: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for costs in conversations:
            yield pa.array([block_ends(c) for c in costs.to_pylist()], pa.list_(pa.int32()))

    @F.arrow_udf("array<int>")
    def speakers(codes: pa.Array, start: pa.Array, end: pa.Array) -> pa.Array:
        found = zip(codes.to_pylist(), start.to_pylist(), end.to_pylist(), strict=True)
        return pa.array([cheapest_path(c, s, e)[0] for c, s, e in found], pa.list_(pa.int32()))

    blocks = store(blocks.withColumn("costs", crossings(F.col("turns.code"))), "blocks")
    whole = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "costs"))).alias("blocks"))
    whole = whole.withColumn("ends", ends(F.col("blocks.costs")))
    states = whole.select(
        F.col("conv_id").alias("conversation"),
        F.explode(F.expr("""transform(blocks, (b, i) -> struct(b.block as number, i = 0 as first,
            i = size(blocks) - 1 as last, if(i = 0, 3, ends[i - 1]) as start, ends[i] as end))""")).alias("state"),
    )
    same = F.col("conv_id").eqNullSafe(F.col("conversation")) & (F.col("block") == F.col("state.number"))
    solved = blocks.join(states, same).withColumn(
        "speakers", speakers(F.col("turns.code"), F.col("state.start"), F.col("state.end"))
    )
    steps = solved.select(F.explode(F.expr("""transform(turns, (t, i) -> struct(t.place as at, speakers[i] as speaker,
        if(i = 0, state.start, speakers[i - 1]) as last, state.last and i = size(turns) - 1 as is_final))""")).alias("s"))
    return _rendered(rows.join(steps.select("s.*"), place == F.col("at")))


def _rendered(rows: DataFrame) -> DataFrame:
    names = F.array(*[F.lit(r) for r in ROLES])
    table = F.array(*[
        F.array(*[F.array(*[F.lit(r) for r in (between or [])]).cast("array<string>") for between in line])
        for line in _BETWEEN
    ])
    merged = F.col("last") == F.col("speaker")
    inserted = F.when(merged, F.array().cast("array<string>")).otherwise(table[F.col("last")][F.col("speaker")])
    rows = rows.withColumn("merged", merged).withColumn("inserted", inserted).withColumn("name", names[F.col("speaker")])
    text = F.replace("text", F.lit("<|"), F.lit("< |"))
    empty = F.expr("array_join(transform(inserted, r -> concat('<|im_start|>', r, '\\n<|im_end|>\\n')), '')")
    close = F.when(F.col("last") == OPENING, "").otherwise("<|im_end|>\n")
    opened = F.concat(close, empty, F.lit("<|im_start|>"), "name", F.lit("\n"), text)
    answer = F.lit("<|im_start|>assistant\n<|im_end|>\n")
    asked = F.lit("<|im_start|>user\n<|im_end|>\n")
    ending = F.when(F.col("speaker") == 2, "").when(F.col("speaker") == 1, answer).otherwise(F.concat(asked, answer))
    piece = F.when(F.col("merged"), F.concat(F.lit("\n\n"), text)).otherwise(opened)
    piece = F.concat(piece, F.when(F.col("is_final"), F.concat(F.lit("<|im_end|>\n"), ending)).otherwise(""))
    return rows.select(
        "conv_id", "turn", F.col("place").alias("position"), "role", F.col("name").alias("repaired_role"), "merged",
        "inserted", piece.alias("rendered"),
    )

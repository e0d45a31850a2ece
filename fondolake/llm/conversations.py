"""Repair of conversation structure by the cheapest edits.

A well-formed conversation opens with at most one system turn and then alternates
between user and assistant, ending with the assistant. Keeping a turn is free, giving it
another role costs 1, deleting it 2 and inserting an empty turn 5; a truncated turn that
stays costs 5 more. Blank and repeated turns must go.

All edits of one conversation form a lattice: how many turns are read, and which role came
last. Two Dijkstra searches run over it, from the start and from the end, until no cheaper
or equally cheap crossing is left. Among the cheapest ways, the one whose letters
(``D``, ``I``, ``K``, ``R``) come first in the alphabet is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
# The role that came last: none, system, user, assistant. Each is followed by these roles.
FOLLOWERS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
# The one role of user and assistant that may follow.
NEXT_SPEAKER = ("u", "u", "a", "u")
ROLES = {"u": "user", "a": "assistant"}
STEPS = "conv_id {id}, step int, edit string, place int, new_role string"


def edits_after(turns: list[tuple[str, bool, bool]], node: int) -> Iterator[tuple[str, int, int]]:
    """Edit, next node and cost, in the order of the edits' letters; a node is 4 * turns read + last role."""
    read, last = divmod(node, 4)
    speaker = FOLLOWERS[last][NEXT_SPEAKER[last]]
    if read < len(turns):
        role, must_go, truncated = turns[read]
        yield "D", node + 4, DELETE
    yield "I", 4 * read + speaker, INSERT
    if read < len(turns) and not must_go:
        if role in FOLLOWERS[last]:
            yield "K", 4 * read + 4 + FOLLOWERS[last][role], KEEP + TRUNCATED * truncated
        yield "R", 4 * read + 4 + speaker, REROLE + TRUNCATED * truncated


def edits_before(turns: list[tuple[str, bool, bool]], node: int) -> Iterator[tuple[int, int]]:
    """The nodes from which one edit leads to ``node``, with its cost."""
    first = node - node % 4
    for start in range(max(first - 4, 0), first + 4):
        for _, end, cost in edits_after(turns, start):
            if end == node:
                yield start, cost


def cheapest_edits(turns: list[tuple[str, bool, bool]]) -> str:
    """The letters of the cheapest edits for turns given as role initial, must go, truncated."""
    goals = (4 * len(turns), 4 * len(turns) + 3)
    labels = ({0: 0}, dict.fromkeys(goals, 0))
    heaps = ([(0, 0)], [(0, goal) for goal in goals])
    done: tuple[dict[int, int], dict[int, int]] = ({}, {})
    best = float("inf") if turns else 0
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(len(heaps[1]) < len(heaps[0]))
        cost, node = heappop(heaps[side])
        if node in done[side]:
            continue
        done[side][node] = cost
        moves = edits_before(turns, node) if side else (move[1:] for move in edits_after(turns, node))
        for other, more in moves:
            if cost + more < labels[side].get(other, float("inf")):
                labels[side][other] = cost + more
                heappush(heaps[side], (cost + more, other))
                if other in labels[1 - side]:
                    best = min(best, cost + more + labels[1 - side][other])

    # Nodes reached from the start that lie on a cheapest way: first those at a crossing, then what leads to them.
    ahead, behind = done[0], dict.fromkeys(goals, 0) | done[1]
    useful = {node for node, cost in ahead.items()
              if cost + behind.get(node, best + 1) == best
              or any(cost + more + behind.get(end, best + 1) == best for _, end, more in edits_after(turns, node))}
    front = list(useful)
    while front:
        node = front.pop()
        for start, more in edits_before(turns, node):
            if start not in useful and ahead.get(start, best + 1) + more == ahead[node]:
                useful.add(start)
                front.append(start)

    node, spent, letters = 0, 0, []
    while node not in goals or spent < best:
        for letter, end, more in edits_after(turns, node):
            if (spent + more + behind.get(end, best + 1) == best
                    or end in useful and ahead[end] == spent + more):
                node, spent = end, spent + more
                letters.append(letter)
                break
    return "".join(letters)


def judge_turns(rows: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with each turn's ``place``, first ``fault`` and ``illegal``.

    Turns are ordered by ``turn`` (nulls first), equal ones by role and text. The fault is
    ``blank`` (nothing but white space), ``duplicate`` (role and text stood before),
    ``truncated`` (doesn't end with ``.``, ``!`` or ``?``) or null. ``illegal`` marks a turn
    whose role can't follow the one before it. A null role or text counts as one space, a
    null ``conv_id`` as a conversation of its own. Other columns are left out.
    """
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    last = F.rtrim("text", F.lit(WHITE_SPACE))
    initial = F.substring("role", 1, 1)
    return (rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
            .withColumn("place", F.row_number().over(in_order) - 1)
            .withColumn("illegal", F.coalesce(~F.concat(F.lag(initial).over(in_order), initial).isin("su", "ua", "au"),
                                              F.lit(False)))
            .withColumn("fault", F.when(last == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
                        .when(~F.right(last, F.lit(1)).isin(".", "!", "?"), "truncated")))


def _plan(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The edits of every conversation, from its turns in order; a turn takes a few bytes."""
    def edits(conv, turns):
        place, last, rows = 0, 0, []
        for step, letter in enumerate(cheapest_edits(turns)):
            role = ROLES[NEXT_SPEAKER[last]] if letter in "IR" else None
            rows.append((conv, step, letter, None if letter == "I" else place, role))
            if letter != "D":
                last = FOLLOWERS[last][role[0] if role else turns[place][0]]
            place += letter != "I"
        return rows

    def table(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    conv, turns, rows = None, [], []
    for batch in batches:
        for key, role, fault in zip(*(column.to_pylist() for column in batch.columns)):
            if turns and key != conv:
                rows += edits(conv, turns)
                turns = []
                if len(rows) > 10_000:
                    yield table(rows)
                    rows = []
            conv = key
            turns.append((role, fault in ("blank", "duplicate"), fault == "truncated"))
    if turns:
        rows += edits(conv, turns)
    if rows:
        yield table(rows)


def repair(judged: DataFrame) -> DataFrame:
    """One row for each edit: ``conv_id, step, edit, role, text, cost``.

    ``judged`` comes from :func:`judge_turns`. The rows other than deletions, in the order of
    ``step``, are the repaired conversation. Role and text of a deleted turn are as they were.
    An empty table gives an empty result. The searches read only each turn's initial and
    fault, so a conversation of very many or very long turns fits.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    ddl = STEPS.format(id=judged.schema["conv_id"].dataType.simpleString())
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    plan = (judged.select("conv_id", "place", F.substring("role", 1, 1).alias("initial"), "fault")
            .repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place")
            .mapInArrow(lambda batches: _plan(batches, schema), ddl))
    old = judged.select(F.col("conv_id").alias("of"), F.col("place").alias("at"), "role", "text", "fault")
    edit_cost = F.when(F.col("edit") == "D", DELETE).when(F.col("edit") == "I", INSERT).otherwise(
        F.when(F.col("edit") == "R", REROLE).otherwise(KEEP)
        + F.when(F.col("fault") == "truncated", TRUNCATED).otherwise(0))
    return (plan.join(old, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("place") == F.col("at")), "left")
            .select("conv_id", "step", "edit", F.coalesce("new_role", "role").alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"), edit_cost.alias("cost")))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    open_one = None
    for batch in batches:
        out = []
        for conv, edit, role, text, cost in zip(*(column.to_pylist() for column in batch.columns)):
            if open_one is None or conv != open_one[0]:
                if open_one is not None:
                    out.append(open_one)
                open_one = [conv, 0, [], hashlib.sha256(), b""]
            open_one[1] += cost
            open_one[2].append(edit)
            if edit != "D":
                open_one[3].update(open_one[4] + f"{role}:{text}".encode())
                open_one[4] = b"\n"
        if out:
            yield _digest_rows(out, batch.schema.field(0).type)
    if open_one is not None:
        yield _digest_rows([open_one], batch.schema.field(0).type)


def _digest_rows(found: list, id_type: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([f[0] for f in found], id_type), pa.array([f[1] for f in found], pa.int64()),
         pa.array(["".join(f[2]) for f in found]), pa.array([f[3].hexdigest() for f in found])],
        names=["conv_id", "cost", "audit", "repaired_sha256"])


def digests(repaired: DataFrame) -> DataFrame:
    """Cost, edit letters and SHA-256 of the repaired ``role:text`` lines of each conversation.

    Turns stream through the hash, so no conversation is held whole.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "step")
            .select("conv_id", "edit", "role", "text", "cost")
            .mapInArrow(_digests, f"conv_id {kind}, cost long, audit string, repaired_sha256 string"))

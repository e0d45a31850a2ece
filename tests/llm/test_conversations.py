"""Conversation repair: exhaustive search on random turns, and hand-worked conversations."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

from fondolake.llm.conversations import cheapest_edits, digests, judge_turns, repair

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def every_way(turns) -> tuple[int, str]:
    """Cost and letters of the best repair, by trying all edits with at most two insertions in a row."""
    @lru_cache(None)
    def best(read, last, inserted):
        ways = [(0, "")] if read == len(turns) and last in ("", "a") else []
        speaker = "a" if last == "u" else "u"
        if inserted < 2:
            ways.append(then(5, "I", best(read, speaker, inserted + 1)))
        if read < len(turns):
            role, must_go, truncated = turns[read]
            ways.append(then(2, "D", best(read + 1, last, 0)))
            if not must_go:
                ways.append(then(1 + 5 * truncated, "R", best(read + 1, speaker, 0)))
                if role and role in FOLLOWS[last]:
                    ways.append(then(5 * truncated, "K", best(read + 1, role, 0)))
        return min(ways, default=(10 ** 6, ""))

    def then(cost, letter, rest):
        return cost + rest[0], letter + rest[1]

    return best(0, "", 0)


def test_cheapest_edits_equal_an_exhaustive_search():
    draw = random.Random(4)
    for _ in range(1500):
        turns = [(draw.choice(["s", "u", "a", "u", "a", " ", "t", ""]), draw.random() < 0.2, draw.random() < 0.3)
                 for _ in range(draw.randrange(8))]
        assert cheapest_edits(turns) == every_way(tuple(turns))[1], turns


def test_faults_and_repair_of_invented_turns(spark):
    # Invented chat turns, some damaged on purpose.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 0, "user", "Same."), (2, 0, "user", "Same."), (2, 1, "assistant", "Cut off"),
        (3, None, None, None), (3, 1, "assistant", "Alone."),
        (None, 0, "user", "No id."), (None, 1, "assistant", "Still a talk. \n"),
    ]
    judged = judge_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    faults = {(r.conv_id, r.place): r.fault for r in judged.collect()}
    assert {k for k, v in faults.items() if v} == {(2, 1), (2, 2), (3, 0)}
    assert (faults[2, 1], faults[2, 2], faults[3, 0]) == ("duplicate", "truncated", "blank")

    found = {r.conv_id: r for r in digests(repair(judged)).collect()}
    assert {k: (r.cost, r.audit) for k, r in found.items()} == {1: (0, "KKK"), 2: (6, "DDD"), 3: (4, "DD"), None: (0, "KK")}
    whole = "system:Be brief.\nuser:Hello?\nassistant:Hi."
    assert found[1].repaired_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert found[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()


def test_empty_table_and_more_columns(spark):
    rows = spark.createDataFrame([(1, 0, "user", "Hi.", "x", 7)],
                                 "conv_id long, turn long, role string, text string, fault string, place int")
    assert judge_turns(rows).first().fault is None
    assert digests(repair(judge_turns(rows.limit(0)))).count() == 0


def test_a_long_conversation_of_long_turns(spark):
    # Invented turns that alternate properly.
    turns = spark.range(4000).selectExpr(
        "1L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat(repeat(id, 2000), '.') AS text")
    row = digests(repair(judge_turns(turns))).first()
    assert (row.cost, row.audit) == (0, "K" * 4000)

"""Removal of repeated passages compared with a look at every 50-byte string."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fondolake.llm.repeats import COVER, PERIOD, fingerprints, remove_repeats


def by_hand(docs: list[tuple[int, str | None]]) -> dict[int, bytes]:
    """What each document keeps, from the set of strings of all earlier ones."""
    seen, kept = set(), {}
    for doc, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        strings = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = {i + k for i, s in enumerate(strings) if s in seen for k in range(50)}
        kept[doc] = bytes(b for i, b in enumerate(data) if i not in gone)
        seen |= set(strings)
    return kept


def test_every_distance_meets_in_the_cover():
    assert {(a - b) % PERIOD for a in COVER.tolist() for b in COVER.tolist()} == set(range(PERIOD))


@pytest.mark.parametrize("length", [1, 2, 20, 50, 51])
def test_equal_strings_have_equal_fingerprints(length):
    data = np.frombuffer(b"abcab" * 30, np.uint8)
    marks = fingerprints(data, length)
    assert len(marks) == len(data) - length + 1
    strings = [data[i:i + length].tobytes() for i in range(len(marks))]
    assert len(set(zip(strings, marks.tolist()))) == len(set(strings)) == len(set(marks.tolist()))


def test_kept_bytes_equal_a_look_at_every_string(spark):
    draw = random.Random(6)
    letters = "abcdé "
    passages = ["".join(draw.choice(letters) for _ in range(draw.randrange(45, 200))) for _ in range(12)]
    docs = []
    for doc in range(150):
        parts = [draw.choice(passages)[draw.randrange(20):] if draw.random() < 0.6
                 else "".join(draw.choice(letters) for _ in range(draw.randrange(120))) for _ in range(draw.randrange(6))]
        docs.append((doc, "".join(parts)))
    docs += [(200, None), (201, ""), (202, "x" * 49), (203, "x" * 49), (204, "x" * 5000), (205, "x" * 50), (206, docs[0][1])]
    table = spark.createDataFrame([(d, t, "own") for d, t in draw.sample(docs, len(docs))],
                                  "doc_id long, text string, kept string")
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(table.repartition(7)).collect()}
    assert got == by_hand(docs)


def test_spans_name_the_removed_bytes(spark):
    passage = "A sentence that is long enough to be noticed when it comes again."
    rows = [(1, passage), (2, "Before. " + passage + " After."), (2, "Before. " + passage + " After."), (None, passage)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [[(s.start, s.length) for s in r.spans] for r in got if r.doc_id == 2] == [[(8, len(passage))]] * 2
    assert [bytes(r.kept).decode() for r in got if r.doc_id in (1, None)] == [passage] * 2


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0

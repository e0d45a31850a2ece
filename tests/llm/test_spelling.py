"""Spelling variants compared with all pairs of a small vocabulary."""

from __future__ import annotations

import random

from fondolake.llm import spelling


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    return any(a[:i] == b[:i] and a[i + (len(a) == len(b)):] == b[i + 1:] for i in range(len(b)))


def all_pairs(counts: dict[str, int], ratio: int) -> set[tuple]:
    form, near = {}, {}
    for word, n in counts.items():
        near[word] = [other for other in counts if one_edit(word, other)]
        best = min(near[word], key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best is not None and counts[best] >= ratio * n else None

    def root(word):
        while form[word]:
            word = form[word]
        return word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def vocabulary() -> dict[str, int]:
    draw = random.Random(5)
    words = {"".join(draw.choice("abé") for _ in range(draw.randrange(1, 9))) for _ in range(700)}
    return {word: 3 * 10 ** draw.randrange(4) + draw.randrange(3) for word in sorted(words)}


def test_variants_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 60)  # so that words of one prefix lie in several blocks
    counts = vocabulary()
    table = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n long")
    got = {tuple(r) for r in spelling.spelling_variants(table).collect()}
    assert got == all_pairs(counts, 10)
    assert any(form for _, form, *_ in got)


def test_forms_are_followed_to_the_last(spark):
    chain = {"abcdefg": 1, "abcdefgh": 10, "abcdefghi": 100, "abcdefghij": 1000, "abcdefghijk": 10_000}
    got = spelling.spelling_variants(spark.createDataFrame(list(chain.items()), "word string, n int")).collect()
    assert {r.root for r in got} == {"abcdefghijk"}


def test_empty_vocabulary(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_of_odd_texts(spark):
    texts = [(1, None), (2, ""), (3, "Él ÉL 12x3"), (4, "a" * 300_000 + " ß")]
    found = spelling.words(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.word) for r in found if r.doc_id < 4) == [(3, "x"), (3, "Él"), (3, "Él")]
    assert [len(r.word) for r in found if r.doc_id == 4] == [300_000, 1]

"""Name and catalog matching on small tables, and the candidate join against brute force."""

from __future__ import annotations

import random

from helpers import most_rows

from fondolake.operators import matching as mt


def test_name_score_examples(spark):
    registry = spark.createDataFrame([("1-1", 1, 1, "RENTA LOCAL PLUS")],
                                     "run string, page_id bigint, item_no int, name string")
    queries = ["renta_local_plus", "renta local", "plus renta otro", "renta otro", "", None]
    requests = spark.createDataFrame(list(enumerate(queries)), "request_id bigint, query string")
    got = {r.request_id: r.score for r in mt.fund_name_match(requests, registry).collect()}
    assert got == {0: 100.0, 1: 80.0, 2: 40.0, 3: None, 4: None, 5: None}


def test_name_match_ties_go_to_earlier_row(spark):
    registry = spark.createDataFrame([("2-2", 2, 1, "fondo alfa"), ("1-1", 1, 5, "fondo alfa")],
                                     "run string, page_id bigint, item_no int, name string")
    requests = spark.createDataFrame([(1, "FONDO ALFA")], "request_id bigint, query string")
    assert mt.fund_name_match(requests, registry).collect()[0].run == "1-1"


def test_provider_match_first_catalog_row_and_blanks(spark):
    catalog = spark.createDataFrame(
        [("p2", 2, 1, "Renta Global", "RG"), ("p1", 1, 3, "Renta Chile", "RCH"), ("p3", 3, 1, "", None)],
        "provider_id string, response_id bigint, pos int, name string, symbol string")
    requests = spark.createDataFrame(
        [(1, "renta"), (2, "rch"), (3, "Mi Renta Global Plus"), (4, "   "), (5, " renta"), (6, None)],
        "request_id bigint, query string")
    got = {r.request_id: r.provider_id for r in mt.provider_match(requests, catalog).collect()}
    assert got == {1: "p1", 2: "p1", 3: "p2", 4: None, 5: None, 6: None}


def test_containment_pairs_equal_brute_force(spark):
    rnd = random.Random(7)
    alphabet = "abcñ á"
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(120)]
    needles = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 5))) for _ in range(60)]
    nd = spark.createDataFrame([(n,) for n in needles], "needle string")
    tx = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {(r.needle, r.text) for r in mt.containment_pairs(nd, tx).collect()}
    want = {(n, t) for n in set(needles) for t in set(texts) if n and t and n in t}
    assert got == want


def test_containment_copies_no_ngrams_to_workers(spark):
    """Short texts make many n-grams, which are exchanged rather than copied whole to every worker."""
    texts = spark.createDataFrame([(f"fondo mutuo casa{i:03} renta fija corporativa",) for i in range(300)], "text string")
    needles = spark.createDataFrame([(f"casa{i:03} renta",) for i in range(0, 600, 2)], "needle string")
    pairs = mt.containment_pairs(needles, texts)
    assert most_rows(pairs, "BroadcastExchange") <= 600
    assert {(r.needle, r.text) for r in pairs.collect()} == {
        (f"casa{i:03} renta", f"fondo mutuo casa{i:03} renta fija corporativa") for i in range(0, 300, 2)}


def test_common_words_list_no_names(spark):
    """Every name holds the word ``fondo``; a query lists only the names of its rarer words."""
    names = [(f"{i}-1", 1, i, f"fondo alfa{i} renta{i % 7}") for i in range(60)]
    registry = spark.createDataFrame(names, "run string, page_id bigint, item_no int, name string")
    requests = spark.createDataFrame([(1, "fondo alfa33 renta5"), (2, "renta3 fondo")], "request_id bigint, query string")
    got = {r.request_id: (r.run, r.score) for r in mt.fund_name_match(requests, registry).collect()}
    assert got == {1: ("33-1", 100.0), 2: ("3-1", 60.0)}


def test_queries_of_common_words_are_not_paired_with_all_their_names(spark):
    """Every name and query holds ``renta`` and ``plus``, and no two names are equal."""
    registry = spark.createDataFrame([(f"{i}-1", 1, i, f"renta casa{i:03} plus") for i in range(400)],
                                     "run string, page_id bigint, item_no int, name string")
    requests = spark.createDataFrame([(i, f"plus renta otra{i:03}") for i in range(400)], "request_id bigint, query string")
    matched = mt.fund_name_match(requests, registry)
    assert most_rows(matched) < 400 * 400 / 10
    assert {(r.run, r.score) for r in matched.collect()} == {("0-1", 40.0)}


def test_names_that_hold_many_query_words_are_not_listed_by_all_their_sets(spark):
    """Each name holds eleven query words, of which every query has two."""
    parts = ["abcdefghijkl"[i:i + 3] for i in range(10)]
    registry = spark.createDataFrame([(f"{i}-1", 1, i, f"casa{i:03} abcdefghijkl") for i in range(200)],
                                     "run string, page_id bigint, item_no int, name string")
    requests = spark.createDataFrame([(i, f"{parts[i % 10]} casa{i:03}") for i in range(200)], "request_id bigint, query string")
    matched = mt.fund_name_match(requests, registry)
    assert most_rows(matched) < 200 * 2 ** 11 / 10
    assert {r.request_id: (r.run, r.score) for r in matched.collect()} == {i: (f"{i}-1", 60.0) for i in range(200)}


def test_name_match_equals_all_pairs(spark):
    """Short and long names and queries, with repeated words and words inside others, against every pair."""
    rnd = random.Random(5)
    words = ["a", "fi", "fija", "renta", "plus", "ii", "iii", "uf", "corto", "plazo", "mixto", "rentas", "b", "c1", "d2", "e3", "f4", "g5"]

    def phrase():
        return " ".join(rnd.choice(words) for _ in range(rnd.choice([1, 2, 3, 4, 5, 16, 30])))

    names, queries = [phrase() for _ in range(150)], [phrase() for _ in range(150)]
    registry = spark.createDataFrame([(f"{i}-1", 1, i, n) for i, n in enumerate(names)],
                                     "run string, page_id bigint, item_no int, name string")
    requests = spark.createDataFrame(list(enumerate(queries)), "request_id bigint, query string")

    def score(q, n):
        if q == n:
            return 100.0
        if q in n:
            return 80.0
        return 60.0 * sum(any(w in x for x in n.split()) for w in q.split()) / len(q.split())

    want = {}
    for i, q in enumerate(queries):
        best, first = max((score(q, n), -k) for k, n in enumerate(names))
        want[i] = (f"{-first}-1", best) if best > 30 else (None, None)
    assert {r.request_id: (r.run, r.score) for r in mt.fund_name_match(requests, registry).collect()} == want

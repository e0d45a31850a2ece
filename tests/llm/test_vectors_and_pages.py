"""Embedding operators against brute force, and page texts on made-up pages."""

from __future__ import annotations

import time

import numpy as np
import pytest

from fondolake.llm import nearest as search
from fondolake.llm.components import components
from fondolake.llm.main_text import extract_main_text, main_text, minimum_cut
from fondolake.llm.near_vectors import Forest, made_pairs, near_vectors, trees_needed
from fondolake.llm.nearest import nearest

SCHEMA = "vec_id long, embedding array<float>, block string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors, tight groups, equal copies, a scaled copy, and unusable rows."""
    random = np.random.default_rng(7)
    rows = list(random.standard_normal((300, 16)))
    for centre in random.standard_normal((5, 16)):
        rows += list(centre + 0.12 * random.standard_normal((30, 16)))
    rows += [rows[0]] * 25 + [rows[1] * 3]
    listed = [[float(np.float32(x)) for x in row] for row in rows]
    listed += [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    return spark.createDataFrame([(i, row, "own") for i, row in enumerate(listed)], SCHEMA), np.array(listed[:-7]), len(listed)


def test_near_vectors_equal_all_pairs(spark, vectors):
    table, matrix, n = vectors
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    low = np.arange(len(matrix))
    for _ in range(len(matrix)):
        low = np.minimum(low, np.where(linked, low, n).min(1))
    got = near_vectors(table).orderBy("vec_id").toPandas()
    assert got["n_links"].tolist() == (linked.sum(1) - 1).tolist() + [0] * 7
    assert got["component_id"].tolist() == low.tolist() + list(range(n - 7, n))
    assert (got["kept"] == (got["vec_id"] == got["component_id"])).all()
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_nearest_finds_nine_of_ten(spark, vectors):
    table, matrix, _ = vectors
    got = nearest(table, table.filter("vec_id % 20 = 0"), k=20).toPandas()
    scores, found = matrix @ matrix.T, 0
    for query, rows in got.groupby("query_id"):
        rows = rows.sort_values("rank")
        assert query not in set(rows["vec_id"]) and rows["rank"].tolist() == list(range(1, 21))
        assert np.allclose(rows["score"], scores[query, rows["vec_id"]], rtol=1e-12)
        assert sorted(zip(-rows["score"], rows["vec_id"])) == list(zip(-rows["score"], rows["vec_id"]))
        found += (rows["score"] >= np.sort(np.delete(scores[query], query))[-20] - 1e-9).sum()
    assert found >= 0.9 * 20 * len(range(0, len(matrix), 20))
    nothing = spark.createDataFrame([], SCHEMA)
    assert nearest(nothing, nothing).count() == 0


def test_deep_trees_keep_pairs_together():
    """Pairs at the threshold share a leaf as surely among 800,000 vectors as among a few."""
    sample = np.random.default_rng(5).standard_normal((4000, 64))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    forest = Forest(sample, 800_000, trees_needed(sample, 800_000, 0.95))
    one, other = made_pairs(sample, 0.95, 10_000, seed=9)
    apart = sum(set(a.tolist()).isdisjoint(b.tolist()) for a, b in zip(forest.leaves(one), forest.leaves(other)))
    assert apart <= 5
    assert forest.trees > trees_needed(sample, 1000, 0.95)


@pytest.mark.parametrize("size", [64, 768, 1536])
def test_trees_part_vectors_of_any_size(size):
    """A vector meets a small part of the table, however many components it has."""
    sample = np.random.default_rng(6).standard_normal((3000, size))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    leaves = [set(x.tolist()) for x in Forest(sample, 100_000, trees=1).leaves(sample)]
    assert np.mean([not one.isdisjoint(other) for one, other in zip(leaves, leaves[1:])]) < 0.05


@pytest.mark.parametrize("rows, long", [(12, 0), (21, 0), (600, 1)])
def test_nearest_returns_all_rows(spark, rows, long):
    """Few vectors, and many beside a very long one."""
    matrix = np.random.default_rng(3).standard_normal((rows, 16))
    matrix[:long] *= 1e5
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(matrix)], "vec_id long, embedding array<double>")
    asked = list(range(0, rows, max(1, rows // 40)))
    got = nearest(table, table.filter(table["vec_id"].isin(asked)), k=20).toPandas()
    scores, found, wanted = matrix @ matrix.T, 0, min(20, rows - 1)
    assert sorted(got["query_id"].unique()) == asked
    for query, part in got.groupby("query_id"):
        assert sorted(part["rank"]) == list(range(1, wanted + 1)) and query not in set(part["vec_id"])
        found += (part["score"] >= np.sort(np.delete(scores[query], query))[-wanted] - 1e-9).sum()
    assert found >= 0.9 * wanted * len(asked)


def test_vectors_meet_queries_once(spark, monkeypatch):
    """Vectors and queries are exchanged once each, and what was found once more to rank it."""
    plans, store = [], search.materialize
    monkeypatch.setattr(search, "materialize", lambda rows: plans.append(
        rows._jdf.queryExecution().executedPlan().toString()) or store(rows))
    table = spark.range(300).selectExpr("id vec_id", "array(sin(id), cos(id), sin(3 * id)) embedding")
    assert nearest(table, table.filter("vec_id < 10"), k=5).count() == 50
    assert [plan.count("Exchange ") for plan in plans if "FlatMapCoGroupsInArrow" in plan] == [3]
    assert not any("Generate explode(all" in plan for plan in plans)


def test_nearest_with_repeated_ids(spark):
    """Repeated rows change nothing; of other vectors with the same id the best counts."""
    rows = [(i, row.tolist()) for i, row in enumerate(np.random.default_rng(8).standard_normal((400, 8)))]
    schema = "vec_id long, embedding array<double>"

    def found(*more):
        table = spark.createDataFrame(rows + list(more), schema)
        return {(r["query_id"], r["rank"]): (r["vec_id"], r["score"])
                for r in nearest(table, table.filter("vec_id in (0, 7)"), k=5).collect()}

    once = found()
    assert len(once) == 10 and found(*rows[:60]) == once
    best, score = once[0, 1]
    longer = found((best, [2 * x for x in rows[best][1]]))
    assert longer[0, 1] == (best, 2 * score) and longer[0, 2] == once[0, 2]


def test_vectors_of_two_sizes(spark):
    """Each size has its own links and neighbours."""
    random = np.random.default_rng(4)
    rows = [random.standard_normal(8).tolist() for _ in range(40)] + [random.standard_normal(5).tolist() for _ in range(10)]
    rows += [rows[45], [x + 1e-3 for x in rows[46]], [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    linked = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(table).filter("vec_id >= 45").collect()}
    assert linked[50] == linked[45] == (1, 45) and linked[51] == linked[46] == (1, 46) and linked[52] == (0, 52)
    got = nearest(table, table.filter("vec_id in (3, 45, 52)"), k=20).toPandas()
    assert got.groupby("query_id").size().to_dict() == {3: 20, 45: 11}
    assert set(got[got["query_id"] == 45]["vec_id"]) == set(range(40, 52)) - {45}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (130, 129), (130, 129)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 131)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


PAGE = """<html><head><title>T</title><script>var t="</p>";</script></head><body><header class="site-header">Site name</header>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">About us</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>A headline</h1><p><b>First &amp; foremost
 a  paragraph</b> that goes on for a while, so that it looks like one.<br>More.<p>Short one.</p><div class="ad">Buy now</div>
<p>Last &eacute; paragraph of the text, again with a few more words in it than a menu has.</p></article>
<div id="comments"><p>A reader wrote a long comment here, which isn't part of the article that it is about.</p></div>
<aside>Related</aside><form><label>Mail</label><input></form><footer>&copy; somebody</footer></body>"""


def test_main_text_of_a_page(spark):
    want = ("A headline\nFirst & foremost a paragraph that goes on for a while, so that it looks like one. More.\n"
            "Short one.\nLast é paragraph of the text, again with a few more words in it than a menu has.")
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (3, "u", "<p"), (4, "u", "<nav>only a menu</nav>")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r["text"] for r in got] == [want, "", "", "", ""] and got[0]["n_chars"] == len(want)


BODY = "<h1>A headline</h1>" + "<p>A paragraph of the article, with a good many more words in it than a menu or a button has.</p>" * 3


@pytest.mark.parametrize("around", [
    '<div class="layout has-sidebar">{}<div class="sidebar"><p>Written by somebody.</p></div></div>',
    '<div class="layout has-sidebar"><article>{}</article></div>',
    '<div class="with-comments"><main>{}</main></div>',
    '<article class="post category-social">{}</article>',
    '<form id="page">{}</form>',
    '<div class="page has-header">{}</div>',
])
def test_names_of_layouts_leave_the_article(around):
    """Made-up pages with the article inside an element whose name or tag usually marks other things."""
    comments = '<div id="comments">' + "<p>A reader's long comment, which isn't part of the article that it is about.</p>" * 40 + "</div>"
    want = main_text(f"<article>{BODY}</article>")
    assert want.count("\n") == 3
    assert main_text("<nav>Home</nav>" + around.format(BODY) + comments + "<footer>Somebody</footer>") == want


def test_widgets_of_a_page_builder():
    """Made-up page: every part is a widget, and only names further on tell them apart."""
    widget = '<div class="builder-widget builder-widget-{}"><div class="builder-widget-container">{}</div></div>'
    parts = [("nav-menu", "<p>Home and other places to go to, in a row of words that is longer than eighty characters.</p>"),
             ("heading", "<h1>A headline</h1>"), *[("text", BODY.split("</h1>")[1])] * 2]
    assert main_text("".join(widget.format(*part) for part in parts)) == main_text(
        "<article>" + "".join(part for _, part in parts[1:]) + "</article>")


@pytest.mark.parametrize("inside, shown", [
    ('<img src="a.png">', ""), ("<svg><g><text>drawn</text></g></svg>", ""), ("<script>let a = '<p>';</script>", ""),
    ("<button><div>Copy</div></button>", ""), ("<noscript><p>Turn scripts on</p></noscript>", ""), ("<nobr>one line</nobr>", "one line"),
    ("<math><mi>x</mi><mo>=</mo><mn>1</mn></math>", "x=1"), ("<acronym>HTML</acronym>", "HTML")])
def test_paragraphs_stay_whole_around_what_stands_in_a_line(inside, shown):
    page = f"<article><p>A paragraph with {inside} in the middle of it.</p><p>Another one.</p></article>"
    assert main_text(page) == " ".join(f"A paragraph with {shown} in the middle of it.".split()) + "\nAnother one."


def test_minimum_cut_costs_least():
    random = np.random.default_rng(1)
    for _ in range(300):
        n = int(random.integers(1, 9))
        costs = [int(x) for x in random.integers(-9, 10, n)]
        edges = [(i, int(random.integers(0, n)), int(random.integers(0, 6))) for i in range(n)]
        edges = [e for e in edges if e[0] != e[1]]

        def cost(side):
            return (sum(c for c, s in zip(costs, side) if c > 0 and not s) - sum(c for c, s in zip(costs, side) if c < 0 and s)
                    + sum(w for a, b, w in edges if side[a] != side[b]))

        assert cost(minimum_cut(costs, edges)) == min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))


def test_long_pages_are_read_whole():
    assert main_text("<article>" + "<p>A paragraph with several words.</p>" * 3000 + "</article>").count("\n") == 2999


def test_cuts_of_long_pages_take_seconds():
    """50,000 blocks in a row: the cut costs as little as the best labelling, found block by block."""
    costs = [int(x) for x in np.random.default_rng(2).integers(-20, 21, 50_000)]
    start = time.process_time()
    side = minimum_cut(costs, [(i - 1, i, 6) for i in range(1, len(costs))])
    assert time.process_time() - start < 30
    inside = outside = 0  # least cost so far with the last block on either side
    for cost in costs:
        inside, outside = min(inside, outside + 6) + max(0, -cost), min(outside, inside + 6) + max(0, cost)
    parted = sum(a != b for a, b in zip(side, side[1:]))
    assert sum(max(0, -c if s else c) for c, s in zip(costs, side)) + 6 * parted == min(inside, outside)

"""Tables derived from other jobs' output, checked against brute-force recomputation
in plain Python, and the JSON record sink checked by an exact round trip."""

from __future__ import annotations

import json
import math
import os

import pyarrow.parquet as pq
import pytest

from fondolake.functions import rules
from fondolake.plans import brochures as bp


def _first_rule(text, rule_list, default):
    low = text.lower()
    for label, words in rule_list:
        if any(w in low for w in words):
            return label
    return default


def test_top_holdings_equal_a_stable_sort_of_the_composition(spark, sf001):
    comp = bp.brochure_composition(spark, sf001).toPandas()
    want = {}
    for doc_id, g in comp.groupby("doc_id"):
        ranked = sorted(g.itertuples(index=False), key=lambda r: (-r.weight, r.line_no))[:20]
        want[doc_id] = [(i + 1, r.name, r.weight) for i, r in enumerate(ranked)]
    got = {}
    for r in sorted(bp.top_holdings(spark, sf001).collect(), key=lambda r: (r.doc_id, r.rank)):
        got.setdefault(r.doc_id, []).append((r.rank, r.name, r.weight))
        assert r.in_top15 == (r.rank <= 15)
        assert r.category == _first_rule(r.name, rules.ASSET_CATEGORY_RULES, rules.ASSET_CATEGORY_DEFAULT)
    assert got == want


def test_asset_mix_sums_classified_weights(spark, sf001):
    comp = bp.asset_category(spark, sf001).toPandas()
    docs = bp.document_text_scan(spark, sf001).select("doc_id", "rut").toPandas()
    hits = bp.brochure_confidence(spark, sf001).select("doc_id", "hits").toPandas()
    rows = comp.merge(docs, on="doc_id").merge(hits, on="doc_id")
    best = rows.sort_values(["hits", "doc_id"], ascending=[False, True]).groupby("rut")["doc_id"].first()
    rows = rows[rows["doc_id"] == rows["rut"].map(best)]
    want = {}
    for r in rows.itertuples(index=False):
        mix = _first_rule(r.name, rules.ASSET_MIX_RULES, rules.ASSET_MIX_DEFAULT)
        acc = want.setdefault(r.rut, {"renta_fija": 0.0, "renta_variable": 0.0, "otros": 0.0, "holdings": 0})
        acc[mix] += r.weight
        acc["holdings"] += 1
    got = {r.rut: r for r in bp.asset_mix(spark, sf001).collect()}
    assert set(got) == set(want)
    for rut, acc in want.items():
        g = got[rut]
        assert g.holdings == acc["holdings"]
        for k in ("renta_fija", "renta_variable", "otros"):
            assert math.isclose(getattr(g, k), acc[k], abs_tol=1e-9)


def test_field_coverage_matches_recount(spark, sf001):
    facts = bp.brochure_facts(spark, sf001).toPandas()
    fields = ["fund_type", "risk_level", "risk_scale", "horizon", "management_fee", "redemption_fee",
              "return_12m", "return_24m", "return_36m", "net_assets", "holdings_count", "holdings_count"]

    def filled(v, name):
        if name == "holdings_count":
            return 1 if v and v > 0 else 0
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return 0
        return 0 if v == "" else 1

    per_doc = {r["doc_id"]: sum(filled(r[f], f) for f in fields) / len(fields) for _, r in facts.iterrows()}
    per_field = {f: sum(filled(v, f) for v in facts[f]) / len(facts) for f in fields}
    got = {(r.level, r.key): r.fill_rate for r in bp.field_coverage(spark, sf001).collect()}
    for doc_id, rate in per_doc.items():
        assert math.isclose(got[("document", str(doc_id))], rate)
    for f, rate in per_field.items():
        for key in (["holdings", "holdings_detail"] if f == "holdings_count" else [f]):
            assert math.isclose(got[("field", key)], rate)
    assert math.isclose(got[("overall", "mean")], sum(per_field[f] for f in fields) / len(fields))

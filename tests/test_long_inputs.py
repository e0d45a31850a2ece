"""Fund lists, holdings files and values pages of any length: right rows, each text parsed once."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from fondolake.functions.columns import strip_ws
from fondolake.operators import brochures
from fondolake.plans.funds import fund_sources
from fondolake.plans.holdings import holding_files
from fondolake.sources.brochures import document_text_scan
from fondolake.sources.holdings import holdings_file_scan


def _fund_list(page_id, first, n):
    items = ", ".join(f'"{k}-5  FONDO MUTUO {k}"' for k in range(first, first + n))
    return page_id, 1, f"<script>var fondos_{page_id}=new Array({items});</script>"


def test_holdings_files_are_split_only_after_they_are_dealt_out(spark, sf001):
    plan = holdings_file_scan(holding_files(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    before = plan[plan.index("Exchange hashpartitioning(file_id"):]
    assert "split(" not in before


def test_stored_brochures_leave_out_their_text(spark, sf001):
    stored = fund_sources(spark, sf001, store=False).brochures.columns
    assert "holdings" in stored
    assert not {"text", "top_holdings", "holdings_detail"} & set(stored)


def test_white_space_is_what_the_pattern_takes(spark):
    texts = [(f"{chr(c)}{chr(c)}a {chr(c)} b{chr(c)}",) for c in range(1, 0x3100) if not 0xD800 <= c < 0xE000] + [("",), (" \n",), (None,)]
    rows = spark.createDataFrame(texts, "t string").select(strip_ws(F.col("t")), F.regexp_replace("t", r"(?U)^\s+|\s+$", "")).collect()
    assert all(got == want for got, want in rows)


def test_white_space_inside_a_brochure_costs_its_length_only(spark):
    text = "a" + " " * 150_000 + "b"
    pages = spark.createDataFrame([(1, 1, "7", "A", text, None)], "doc_id long, page_no int, rut string, series string, text string, ocr_text string")
    start = time.monotonic()
    assert [(r.method, r.text) for r in document_text_scan(pages).collect()] == [("text", text)]
    assert time.monotonic() - start < 5


def test_a_holding_is_matched_once_for_each_of_its_parts(spark):
    docs = spark.createDataFrame([(1, "Cartera de inversiones\nBONO A  1.234.567  12,5%\nBONO B 7%")], "doc_id long, text string")
    held = brochures.with_lines(docs).select(brochures.composition(F.col("_lines")).alias("h"))
    assert [(h.name, h.weight) for h in held.first().h] == [("BONO A", 0.125), ("BONO B", 0.07)]
    assert held._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract(") == 4

"""Hand-worked cases for cleaning, matching, quotes and compositions. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fondolake.operators import brochures as b
from fondolake.operators import holdings as h
from fondolake.operators import matching as mt
from fondolake.plans import holdings, markets
from fondolake.sources import responses as r


def _one(spark, column):
    return spark.range(1).select(column.alias("x")).first()["x"]


@pytest.mark.parametrize("text, amount, fraction", [
    ("1.234,5", 1234.5, None), ("12.5", 125.0, None), ("-3", 3.0, None), ("0", 0.0, None), ("BTP 2030", 2030.0, None),
    ("12,5%", 12.5, 0.125), ("12.5 %", 125.0, 0.125), ("-3%", 3.0, -0.03), ("none", None, None)])
def test_cells_as_amounts_and_fractions(spark, text, amount, fraction):
    assert _one(spark, h.amount_value(F.lit(text))) == amount
    assert _one(spark, h.percent_value(F.lit(text))) == (pytest.approx(fraction) if fraction is not None else None)


def test_every_cell_is_read(spark, sf001):
    cells = sum(len(row["cells"]) for row in holdings.holdings_file_scan(spark, sf001).select("cells").collect())
    assert holdings.clean_amounts(spark, sf001).count() == cells
    shares = holdings.clean_percentages(spark, sf001)
    assert 0 < shares.count() < cells and shares.filter("not cell like '%\\%%'").count() == 0


def test_numeric_fields_are_counted_for_all_tickers(spark, sf001):
    rows = markets.numeric_field_detect(spark, sf001).collect()
    assert sum(row["numeric"] for row in rows) == markets.numeric_normalize(spark, sf001).count()
    assert all(max(row["percent"], row["unparsed"]) <= row["numeric"] <= row["filled"] <= row["tickers"] for row in rows)


def test_quote_history_keeps_all_quotes_once(spark):
    quote = {"1. From_Currency Code": "USD", "3. To_Currency Code": "CLP", "5. Exchange Rate": "900.5", "8. Bid Price": "-",
             "9. Ask Price": "0", "6. Last Refreshed": "2024-03-01 10:00:00"}
    body = json.dumps({"Realtime Currency Exchange Rate": quote})
    rows = [(1, body), (1, body), (2, body), (3, "{}"), (4, "broken")]
    table = spark.createDataFrame(rows, "response_id long, body string").selectExpr(
        "*", "'fx_rate' kind", "'USD/CLP' entity", "200 http_status", "timestamp_ntz'2024-03-02' fetched_at")
    got = r.fx_quote_scan(table).orderBy("response_id").collect()
    assert [(q["response_id"], q["rate"], q["bid"], q["ask"]) for q in got] == [(1, 900.5, None, 0.0), (2, 900.5, None, 0.0)]


def test_a_blank_catalog_name_matches_nothing(spark):
    catalog = spark.createDataFrame([("p1", 1, 1, " ", None), ("p2", 1, 2, "Renta Local Plus", "RLP")],
                                    "provider_id string, response_id long, pos int, name string, symbol string")
    requests = spark.createDataFrame([(1, "renta local"), (2, "other fund")], "request_id long, query string")
    got = {row["request_id"]: row["provider_id"] for row in mt.provider_match(requests, catalog).collect()}
    assert got == {1: "p2", 2: None}


def test_net_assets_keep_the_currency_before_a_no_break_space(spark):
    assert b.NET_ASSETS and _one(spark, F.regexp_extract(F.lit("USD $ 1.500"), b.NET_ASSETS, 1)) == "USD"


@pytest.mark.parametrize("text, minimum", [
    ("Inversión mínima: UF 1.000,5", (1000.5, "UF", "1000.50 UF")), ("Inversión mínima $ 5.000", (5000.0, "CLP", "$5,000 CLP")),
    ("Inversión mínima 2 millones", (2e6, "CLP", "$2,000,000 CLP")), ("Inversión mínima 50 mil pesos", (5e4, "CLP", "$50,000 CLP")),
    ("Inversión mínima USD 500", (500.0, "USD", "$500.00 USD")), ("Inversión mínima $ 900", (900.0, "CLP", "$900 CLP")),
    ("Inversión mínima\nUS$ 5.000", (5000.0, "USD", "$5,000.00 USD")), ("Inversión mínima: sin monto", None)])
def test_minimum_investment_forms(spark, text, minimum):
    docs = b.with_lines(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    got = docs.select(b.minimum_investment(F.col("_lines")).alias("m")).first()["m"]
    assert (tuple(got) if got else None) == minimum


def _page(rows: str, tab: int, day: int = 1) -> tuple:
    return (day, " 77 ", tab, "u", f"<html><body>{rows}</body></html>", dt.datetime(2024, 1, day))


PAGE = "page_id long, rut string, tab int, url string, html string, fetched_at timestamp_ntz"

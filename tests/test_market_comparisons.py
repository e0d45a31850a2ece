"""Currencies, correlations, administrators and portfolios compared: against SQL and by hand-worked rows.

The rows in this file are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from helpers import  most_rows

from fondolake.operators import currencies as cu
from fondolake.operators import peers as p
from fondolake.operators import portfolios as pf
from fondolake.plans import holdings, registry
from fondolake.streaming import feeds

T0 = dt.datetime(2024, 3, 1, 12, 0)
RESPONSES = ("response_id long, kind string, entity string, fetched_at timestamp_ntz, http_status int, body string, "
             "transport_error string")


def _at(days=0, hours=0):
    return T0 + dt.timedelta(days=days, hours=hours)


# ------------------------------------------------------------------ currencies

def test_pesos_use_the_last_quote_refreshed_in_time(spark):
    caps = spark.createDataFrame(
        [(1, "A", _at(0), "USD", 10.0), (2, "A", _at(1), "USD", 10.0), (3, "A", _at(5), "USD", None), (4, "B", _at(5), "CLP", 7.0),
         (5, "C", _at(5), None, 7.0), (6, "D", _at(5), "EUR", 7.0)],
        "response_id long, symbol string, fetched_at timestamp_ntz, currency string, market_cap double")
    quotes = spark.createDataFrame(
        [(21, "USD", "CLP", 900.0, _at(0, 1)), (22, "USD", "CLP", 910.0, _at(1)), (23, "USD", "CLP", 920.0, _at(1)),
         (24, "USD", "CLP", 930.0, _at(1, 1)), (25, "USD", "CLP", 0.0, _at(4)), (26, "USD", "EUR", 1.0, _at(4)),
         (27, "EUR", "CLP", 990.0, None), (28, "CLP", "CLP", 2.0, _at(1))],
        "response_id long, from_code string, to_code string, rate double, refreshed timestamp_ntz")
    got = {row["response_id"]: (row["quote_id"], row["rate"], row["market_cap_clp"]) for row in cu.caps_in_pesos(caps, quotes).collect()}
    assert got == {1: (None, None, None), 2: (23, 920.0, 9200.0), 3: (24, 930.0, None), 4: (None, 1.0, 7.0),
                   5: (None, None, None), 6: (None, None, None)}


def _quote(response_id, refreshed, rate, pair="USD/CLP"):
    body = {"Realtime Currency Exchange Rate": {"5. Exchange Rate": str(rate), "6. Last Refreshed": str(refreshed)}}
    return response_id, "fx_rate", pair, _at(9), 200, json.dumps(body), None


def test_bars_stay_right_after_a_stop_with_late_and_replayed_quotes(spark, tmp_path):
    base, state = str(tmp_path / "landing"), str(tmp_path / "state")

    def land(*quotes):
        spark.createDataFrame(list(quotes), RESPONSES).coalesce(1).write.mode("append").parquet(os.path.join(base, "api_responses.parquet"))

    def bars():
        return sorted(tuple(row) for row in feeds.fx_daily_bars(spark, base, state).collect())

    land(_quote(2, _at(0, 1), 5), _quote(2, _at(0, 1), 5), _quote(3, _at(0, 2), 4), _quote(4, _at(0, 3), 0))
    day = T0.date()
    assert bars() == bars() == [("USD/CLP", day, 5.0, 5.0, 4.0, 4.0, 2)]
    land(_quote(1, _at(0), 4.5), _quote(3, _at(0, 2), 4), _quote(5, _at(0, 2), 9), _quote(6, _at(1), 1))
    assert bars() == [("USD/CLP", day, 4.5, 9.0, 4.0, 9.0, 4), ("USD/CLP", _at(1).date(), 1.0, 1.0, 1.0, 1.0, 1)]


@pytest.mark.parametrize("symbols_per_block", [1, 64])
def test_correlations_take_common_days_only(spark, symbols_per_block):
    series = {"A": [0.1, 0.2, 0.3, None], "B": [0.2, 0.4, 0.6, 5.0], "C": [0.3, 0.2, 0.1, 0.0], "D": [0.5, 0.5, None, 0.5],
              "E": [None, None, 0.1, None]}
    rows = [(s, _at(i).date(), v) for s, values in series.items() for i, v in enumerate(values)]
    returns = spark.createDataFrame(rows, "symbol string, day date, daily_return double")
    got = {(r["symbol_a"], r["symbol_b"]): (r["days"], r["correlation"])
           for r in cu.return_correlations(returns, symbols_per_block).collect()}
    assert got.pop(("B", "C")) == (4, pytest.approx(-0.8174, abs=1e-4))
    assert got == {("A", "B"): (3, pytest.approx(1)), ("A", "C"): (3, pytest.approx(-1)), ("A", "D"): (2, None),
                   ("B", "D"): (3, None), ("C", "D"): (3, None)}
    assert cu.return_correlations(returns.limit(0), symbols_per_block).count() == 0


# ------------------------------------------------------------------ funds

def test_funds_count_once_for_their_first_administrator(spark):
    listed = spark.createDataFrame([("1", "x", 1, 1), ("1", "y", 1, 2), ("2", "x", 1, 3), ("3", "x", 2, 1), ("4", "y", 2, 2)],
                                   "rut string, admin_id string, page_id long, item_no int")
    status = spark.createDataFrame([("1", "Vigente"), ("2", "Fusionado"), ("3", "Desconocido")], "rut string, status string")
    values = spark.createDataFrame([("1", _at(0).date(), 5.0), ("1", _at(1).date(), None), ("2", _at(0).date(), 9.0), ("3", _at(0).date(), 15.0)],
                                   "rut string, day date, net_assets double")
    funds = p.administrator_funds(listed, status, values)
    assert sorted(tuple(r) for r in p.with_market_share(funds).collect()) == [("x", 3, 1, 1, 1, 20.0, 1.0), ("y", 1, 0, 0, 1, 0.0, 0.0)]
    assert [r["market_share"] for r in p.with_market_share(funds.filter("admin_id = 'y'")).collect()] == [None]


def _reports(spark, portfolios):
    """One report for each (fund, month), and its lines of (issuer, name, amount)."""
    reports = [(i, rut, _at(30 * month).date(), _at(i)) for i, (rut, month, _) in enumerate(portfolios)]
    lines = [(i, *line) for i, (_, _, held) in enumerate(portfolios) for line in held]
    return (spark.createDataFrame(reports, "report_id long, rut string, report_month date, fetched_at timestamp_ntz"),
            spark.createDataFrame(lines, "report_id long, issuer string, name string, amount double"))


def test_issuers_count_whatever_their_case_and_spacing(spark):
    reports, lines = _reports(spark, [("1", 0, [("X", "a", 99.0)]), ("1", 0, [("Sur  S.A.", "a", 30.0), ("SUR S.A. ", "b", 20.0), (" ", "c", 50.0)]),
                                      ("2", 0, [("sur s.a.", "a", 10.0), (None, "b", 290.0)]), ("3", 0, [("Sur S.A.", "a", 0.0)])])
    assert [tuple(r)[1:] for r in pf.issuer_exposure(reports, lines).collect()] == [("SUR S.A.", 2, 3, 60.0, 0.15, 0.5)]


def test_overlap_compares_latest_reports_by_instrument(spark):
    cash = (None, "CAJA", 10.0)
    reports, lines = _reports(spark, [
        ("1", 0, [(None, "Bono Z", 1.0)]), ("1", 1, [(None, "Bono  Sur", 20.0), (None, "bono sur", 20.0), (None, "Nada", 0.0), cash, (None, "q", 50.0)]),
        ("2", 0, [(None, " BONO SUR", 30.0), (None, "Nada", 0.0), cash, (None, "r", 60.0)]),
        ("3", 0, [cash, (None, "s", 90.0)]), ("4", 0, [cash]), ("5", 0, [cash])])
    weights = pf.latest_weights(reports, lines)
    got = sorted((r["rut_a"], r["rut_b"], r["shared"], round(r["overlap"], 9)) for r in pf.fund_overlap(weights).collect())
    assert got == [("1", "2", 2, 0.4), ("4", "5", 1, 1.0)]
    assert pf.fund_overlap(weights, 0.05).count() == 10
    with pytest.raises(ValueError):
        pf.fund_overlap(weights, 0)


def test_overlap_exchanges_no_pairs_of_funds(spark):
    """All funds hold the same 20 instruments: 7,140 pairs, each with 20 instruments in common."""
    weights = spark.createDataFrame([(f"{f:03}", T0.date(), f"bono {i}", 0.05) for f in range(120) for i in range(20)],
                                    "rut string, month date, instrument string, weight double")
    overlaps = pf.fund_overlap(weights)
    assert most_rows(overlaps) <= 120 * 119 // 2
    assert {(r["shared"], round(r["overlap"], 9)) for r in overlaps.collect()} == {(20, 1.0)}
    pairs = {(r["rut_a"], r["rut_b"]) for r in pf.fund_overlap(weights, block_funds=25).collect()}
    assert len(pairs) == 120 * 119 // 2 and all(a < b for a, b in pairs)


# ------------------------------------------------------------------ equity records

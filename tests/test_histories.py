"""Histories and peer comparisons against SQL, related jobs and hand-worked rows, which are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import assert_same, duckdb_over
from fondolake.operators import peers as p
from fondolake.plans import histories, markets

T0 = dt.datetime(2024, 3, 1, 23, 0)


def _hours(n):
    return T0 + dt.timedelta(hours=n)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (histories.crypto_risk_history, histories.CRYPTO_RISK_HISTORY_SQL),
    (histories.source_outages, histories.SOURCE_OUTAGES_SQL),
    (histories.fund_peer_ranking, histories.FUND_PEER_RANKING_SQL)], ids=["crypto", "outages", "peers"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert assert_same(job(spark, base), duckdb_over(base), sql, tol=1e-6) > 0


def test_last_bands_are_those_of_the_latest_overview(spark, sf001):
    rows = histories.equity_band_changes(spark, sf001).collect()
    last = {}
    for row in sorted(rows, key=lambda r: (r["symbol"], r["fetched_at"], r["response_id"])):
        before = last.get(row["symbol"])
        expected = [None] * 3 if before is None else [row[b] != before[b] for b in ("pe_band", "beta_band", "dividend_band")]
        assert [row["pe_changed"], row["beta_changed"], row["dividend_changed"]] == expected
        last[row["symbol"]] = row
    assert {s: r["pe_band"] for s, r in last.items()} == {
        r["symbol"]: r["pe_band"] for r in markets.equity_valuation(spark, sf001).collect()}


def test_sector_peers_share_ranks_and_take_the_lower_median(spark):
    members = spark.createDataFrame([("A", "X", 50.0, 10.0), ("B", "X", 50.0, 20.0), ("C", "X", 100.0, -1.0), ("D", "X", None, None)],
                                    "symbol string, sector string, market_cap double, pe double")
    got = {r["symbol"]: r for r in p.equity_sector_peers(members).collect()}
    assert {s: (r["cap_rank"], r["cap_share"], r["pe_to_median"]) for s, r in got.items()} == {
        "A": (2, 0.25, 1.0), "B": (2, 0.25, 2.0), "C": (1, 0.5, None), "D": (None, None, None)}
    assert all(r["tickers"] == 4 and r["median_pe"] == 10.0 for r in got.values())


def test_fees_meet_by_trimmed_fund_and_series_in_any_case(spark):
    series = spark.createDataFrame([("p", 1, " Serie A", 0.01, None), ("p", 2, "", 0.02, None)],
                                   "provider_id string, pos int, series string, management_fee double, redemption_fee double")
    ids = spark.createDataFrame([("p", "9")], "provider_id string, rut string")
    facts = spark.createDataFrame([(1, "9 ", "SERIE A", None, 0.03), (2, "9", "", 0.5, 0.5), (3, "8", "Serie A", 0.5, 0.5)],
                                  "doc_id long, rut string, series string, management_fee double, redemption_fee double")
    assert [tuple(r) for r in p.fund_fee_check(series, ids, facts).collect()] == [("p", 1, 1, "9 ", "SERIE A", 0.01, None, None, 0.03)]

"""Jobs that follow prices, bands, outages, fund lists and allocations over time or compare peers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fondolake.operators import brochures as b
from fondolake.operators import currencies as cu
from fondolake.operators import health as hl
from fondolake.operators import histories as hs
from fondolake.operators import matching as mt
from fondolake.operators import peers as p
from fondolake.plans.brochures import BROCHURE_FUND_TYPE_SQL, BROCHURE_MANAGEMENT_FEE_SQL, BROCHURE_RETURNS_SQL
from fondolake.plans.documents import ENDPOINT_CHECKS_SQL
from fondolake.plans.markets import CRYPTO_DAILY_SCAN_SQL
from fondolake.session import materialize
from fondolake.sources import responses as r
from fondolake.sources.brochures import document_text_scan
from fondolake.sources.tables import read_table


def _facts(spark: SparkSession, base: str) -> DataFrame:
    return b.brochure_facts(document_text_scan(read_table(spark, base, "brochure_pages")))


def fund_value_history(spark: SparkSession, base: str) -> DataFrame:
    return hs.fund_value_history(read_table(spark, base, "fund_pages"))


def crypto_risk_history(spark: SparkSession, base: str) -> DataFrame:
    return hs.crypto_risk_history(r.crypto_daily_scan(read_table(spark, base, "api_responses")))


def crypto_correlation(spark: SparkSession, base: str) -> DataFrame:
    """How closely every two digital currencies move together."""
    return cu.return_correlations(materialize(crypto_risk_history(spark, base).select("symbol", "day", "daily_return")))


def equity_band_changes(spark: SparkSession, base: str) -> DataFrame:
    return hs.equity_band_changes(materialize(hs.equity_bands(read_table(spark, base, "api_responses"))))


def source_outages(spark: SparkSession, base: str) -> DataFrame:
    return hs.source_outages(hl.endpoint_checks(read_table(spark, base, "probe_log")))


def registry_changes(spark: SparkSession, base: str) -> DataFrame:
    snapshots = read_table(spark, base, "registry_snapshots")
    return hs.registry_changes(snapshots, materialize(hs.snapshot_funds(snapshots)))


def fund_allocation_history(spark: SparkSession, base: str) -> DataFrame:
    reports = read_table(spark, base, "holding_reports")
    return hs.fund_allocation_history(reports, materialize(hs.report_classes(reports)))


def fund_peer_ranking(spark: SparkSession, base: str) -> DataFrame:
    return p.fund_peer_ranking(materialize(_facts(spark, base).select(
        "doc_id", "rut", "series", "fund_type", "return_12m", "management_fee")))


def equity_sector_peers(spark: SparkSession, base: str) -> DataFrame:
    return p.equity_sector_peers(materialize(p.sector_members(r.latest_overviews(read_table(spark, base, "api_responses")))))


def fund_fee_check(spark: SparkSession, base: str) -> DataFrame:
    responses = read_table(spark, base, "api_responses")
    return p.fund_fee_check(r.provider_series_scan(responses), mt.clean_fund_ids(r.provider_catalog_scan(responses)),
                            _facts(spark, base))


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what some of these jobs return. The tests run them on an
# independent SQL engine and compare the results with the jobs.

CRYPTO_RISK_HISTORY_SQL = f"""
WITH bars AS (SELECT symbol, day, close FROM ({CRYPTO_DAILY_SCAN_SQL}) WHERE close > 0),
     moves AS (SELECT *, close / lag(close) OVER (PARTITION BY symbol ORDER BY day) - 1 AS daily_return FROM bars)
SELECT *, stddev_samp(daily_return) OVER (PARTITION BY symbol ORDER BY day ROWS 29 PRECEDING) AS volatility_30,
       1 - close / max(close) OVER (PARTITION BY symbol ORDER BY day ROWS UNBOUNDED PRECEDING) AS drawdown
FROM moves
"""

CRYPTO_CORRELATION_SQL = f"""
WITH r AS (SELECT symbol, day, daily_return FROM ({CRYPTO_RISK_HISTORY_SQL}) WHERE daily_return IS NOT NULL)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS days,
       CASE WHEN min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
            THEN corr(a.daily_return, b.daily_return) END AS correlation
FROM r a JOIN r b ON a.day = b.day AND a.symbol < b.symbol GROUP BY ALL HAVING count(*) >= 2
"""

SOURCE_OUTAGES_SQL = f"""
WITH graded AS (SELECT e.target, e.probe_id, p.probed_at, e.status
                FROM ({ENDPOINT_CHECKS_SQL}) e JOIN (SELECT DISTINCT probe_id, probed_at FROM probe_log) p USING (probe_id)),
     probes AS (
  SELECT *, row_number() OVER w - row_number() OVER (PARTITION BY target, status = 'critical' ORDER BY probed_at, probe_id) AS run,
         min(CASE WHEN status <> 'critical' THEN probed_at END) OVER (
           PARTITION BY target ORDER BY probed_at, probe_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS recovery
  FROM graded WINDOW w AS (PARTITION BY target ORDER BY probed_at, probe_id))
SELECT arg_min(probe_id, (probed_at, probe_id)) AS first_probe_id, target, min(probed_at) AS started_at,
       max(probed_at) AS last_failed_at, max(recovery) AS recovered_at, count(*) AS failed_probes
FROM probes WHERE status = 'critical' GROUP BY target, run
"""

FUND_PEER_RANKING_SQL = f"""
WITH peers AS (
  SELECT DISTINCT doc_id, d.rut, d.series, fund_type, return_12m, management_fee
  FROM ({BROCHURE_FUND_TYPE_SQL}) JOIN ({BROCHURE_RETURNS_SQL}) USING (doc_id) JOIN ({BROCHURE_MANAGEMENT_FEE_SQL}) USING (doc_id)
  JOIN (SELECT doc_id, any_value(rut) AS rut, any_value(series) AS series FROM brochure_pages GROUP BY doc_id) d USING (doc_id)
  WHERE fund_type IS NOT NULL AND return_12m IS NOT NULL)
SELECT *, count(*) OVER t AS peers, rank() OVER (PARTITION BY fund_type ORDER BY return_12m DESC) AS return_rank,
       quantile_disc(return_12m, 0.5) OVER t AS median_return, quantile_disc(management_fee, 0.5) OVER t AS median_fee
FROM peers WINDOW t AS (PARTITION BY fund_type)
"""

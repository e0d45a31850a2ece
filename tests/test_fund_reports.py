"""The short fund report and the coverage of fund profiles, recounted from the merged record."""

from __future__ import annotations

import pytest

from fondolake.plans import funds


@pytest.fixture(scope="module")
def merged(spark, odd_dir):
    return {r.request_id: r for r in funds.merge_sources(spark, odd_dir).collect()}


def test_short_report_has_every_request(spark, odd_dir, merged, tmp_path):
    out = str(tmp_path / "report")
    rows = funds.fund_short_report(spark, odd_dir, out).collect()
    assert sorted(r.request_id for r in rows) == sorted(merged) == sorted(r.request_id for r in spark.read.parquet(out).collect())
    for r in rows:
        m = merged[r.request_id]
        closed = m.status in ("Liquidado", "Fusionado")
        assert (r.fund_type, r.risk_level) == ((None, None) if closed else (m.fund_type, m.risk_level))
        assert r.annual_return == "N/A" if m.annual_return is None else float(r.annual_return) == m.annual_return
        assert (r.name is None) == (m.query is None)


def test_coverage_counts_requests(spark, odd_dir, merged, tmp_path):
    out = str(tmp_path / "coverage")
    rows = funds.fund_profile_coverage(spark, odd_dir, out).collect()
    assert {r.request_id: (r.found, r.has_holdings) for r in rows} == {
        k: (m.run is not None, m.run is not None and bool(m.composition)) for k, m in merged.items()}
    rates = {r.flag: (r.with_flag, r.share) for r in spark.read.parquet(f"{out}/rates").collect()}
    assert rates["found"] == (sum(r.found for r in rows), pytest.approx(sum(r.found for r in rows) / len(rows)))
    assert set(rates) == set(funds.PROFILE_FLAGS)

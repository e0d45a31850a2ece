"""Holdings jobs against their reference SQL, on two table sets."""

from __future__ import annotations

import pytest
from helpers import assert_same, duckdb_over

from fondolake.plans import holdings as hp

CASES = [
    (hp.holdings_file_scan, hp.HOLDINGS_FILE_SCAN_SQL),
    (hp.holdings_overlay, hp.HOLDINGS_OVERLAY_SQL),
    (hp.holdings_resolve, hp.HOLDINGS_RESOLVE_SQL),
    (hp.instrument_class, hp.INSTRUMENT_CLASS_SQL),
    (hp.portfolio_allocation, hp.PORTFOLIO_ALLOCATION_SQL),
    (hp.instrument_class_basic, hp.INSTRUMENT_CLASS_BASIC_SQL),
    (hp.investment_type, hp.INVESTMENT_TYPE_SQL),
    (hp.portfolio_allocation_basic, hp.PORTFOLIO_ALLOCATION_BASIC_SQL),
    (hp.holdings_quality, hp.HOLDINGS_QUALITY_SQL),
    (hp.fund_diversification, hp.FUND_DIVERSIFICATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duckdb_over(base), sql) >= 0

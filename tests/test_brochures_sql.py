"""Brochure jobs against their reference SQL, on two table sets."""

from __future__ import annotations

import pytest
from helpers import assert_same, duckdb_over

from fondolake.plans import brochures as bp

CASES = [
    (bp.document_text_scan, bp.DOCUMENT_TEXT_SQL),
    (bp.brochure_fund_type, bp.BROCHURE_FUND_TYPE_SQL),
    (bp.brochure_risk, bp.BROCHURE_RISK_SQL),
    (bp.brochure_investor_profile, bp.BROCHURE_INVESTOR_PROFILE_SQL),
    (bp.brochure_horizon, bp.BROCHURE_HORIZON_SQL),
    (bp.brochure_management_fee, bp.BROCHURE_MANAGEMENT_FEE_SQL),
    (bp.brochure_redemption_fee, bp.BROCHURE_REDEMPTION_FEE_SQL),
    (bp.brochure_redemption_terms, bp.BROCHURE_REDEMPTION_TERMS_SQL),
    (bp.brochure_duration, bp.BROCHURE_DURATION_SQL),
    (bp.brochure_net_assets, bp.BROCHURE_NET_ASSETS_SQL),
    (bp.brochure_returns, bp.BROCHURE_RETURNS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duckdb_over(base), sql) >= 0

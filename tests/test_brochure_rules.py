"""Brochure facts from hand-written documents. The brochure texts are made up for the tests."""

from __future__ import annotations

import pytest

from fondolake.operators import brochures as b
from fondolake.sources.brochures import document_text_scan

DOCS = {
    1: "Rentabilidades anualizadas\n3 Años 4,0%\n5 Años 6,0%",
    2: "Nivel R5, perfil conservador",
    3: "Fondo de riesgo moderado\nHorizonte: 12 meses",
    4: "Horizonte: 1 año",
    5: "Perfil del inversionista: agresivo\nRemuneración: 1,5% anual IVA incluido\n"
       "Comisión máxima de rescate: 0 dias\ncomision rescate 2,00%",
    6: "Composición de la cartera del fondo\nBonos Banco Central 1.000 45,5%\nDepósitos 500 20,0%\n"
       "Rentabilidad 3,0 4,0%\nOtros 10 1,0%",
    7: "",
    8: "R8 no es escala; R12 tampoco\nhorizonte sin dato\nhorizonte largo plazo",
}


@pytest.fixture(scope="module")
def facts(spark):
    docs = spark.createDataFrame([(k, v) for k, v in DOCS.items()], "doc_id bigint, text string")
    return {r.doc_id: r for r in b.brochure_facts(docs).collect()}


def test_returns_last_match_in_window_order(facts):
    f = facts[1]
    assert (f.return_12m, f.return_24m, f.return_36m) == (None, None, 0.06)


def test_risk_scale_and_keyword_fallback(facts):
    assert (facts[2].risk_scale, facts[2].risk_level) == ("R5", "Alto")
    assert (facts[3].risk_scale, facts[3].risk_level) == (None, "Medio")
    assert facts[8].risk_scale is None


def test_horizon_numbers_override_keywords(facts):
    assert (facts[3].horizon, facts[3].horizon_months) == ("Mediano Plazo", 12)
    assert (facts[4].horizon, facts[4].horizon_months) == ("Corto Plazo", 12)
    # The first horizon line gives nothing, so the next one decides.
    assert (facts[8].horizon, facts[8].horizon_months) == ("Largo Plazo", 60)


def test_fees(facts):
    f = facts[5]
    assert f.management_fee == pytest.approx(0.015)
    # The first redemption line has no decimal number, so the second one gives the fee.
    assert f.redemption_fee == pytest.approx(0.02)


def test_returns_are_no_holdings(facts):
    got = [(h.line_no, h.name, round(h.weight, 6)) for h in facts[6].holdings]
    assert got == [(1, "Bonos Banco Central", 0.455), (2, "Depósitos", 0.2), (4, "Otros", 0.01)]


AROUND = "TAC Serie A 4,5%\nComisión máxima de rescate 2%\n1 año 14,7%\n2 años -3,0%\n"
NOTICE = "Página 1 de 3\nLa rentabilidad pasada no garantiza rentabilidades futuras.\n"


@pytest.mark.parametrize("text, holdings", [
    (AROUND + "Composición de la cartera\nCAJA 4,6%\n" + NOTICE + "BONO TESORERÍA BTP 2034 7%\nTotal cartera 100,0%\nIVA 19%",
     [("CAJA", 0.046), ("BONO TESORERÍA BTP 2034", 0.07)]),
    (AROUND + "Composición de la cartera del fondo\nBONO BCU 2043 682.511.428 3,5%\nETF S&P 500 12 20,5%\nTotal 100%",
     [("BONO BCU 2043", 0.035), ("ETF S&P 500", 0.205)]),
    (AROUND + "Instrumento %\nORO FÍSICO 1,72\n" + NOTICE + "ACCIONES SUR\u00a0S.A. 20,90%\nSerie 2024",
     [("ORO FÍSICO", 0.0172), ("ACCIONES SUR S.A.", 0.209)]),
    (AROUND + "ACCIONES NORTE 12,5%\nTotal activos 100%", [("ACCIONES NORTE", 0.125)]),
    (AROUND + "Composición de la cartera\n" + "".join(f"BONO {i + 2000} 2,5%\n" for i in range(40)),
     [(f"BONO {i + 2000}", 0.025) for i in range(40)]),
    (AROUND, []),
])
def test_only_holdings_count_as_holdings(spark, text, holdings):
    found = b.brochure_facts(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().holdings
    assert [(h.name, round(h.weight, 6)) for h in found] == holdings


def test_empty_document_gives_no_facts(facts):
    f = facts[7]
    assert f.fund_type is None and f.risk_level is None and f.holdings == [] and f.confidence == "low"


def test_text_assembly_falls_back_to_ocr(spark):
    pages = spark.createDataFrame(
        [(1, 2, "9", "A", "", "pagina dos " * 20), (1, 1, "9", "A", "  ", "pagina uno " * 20),
         (2, 1, "8", "B", "texto directo " * 10, None)],
        "doc_id bigint, page_no int, rut string, series string, text string, ocr_text string")
    got = {r.doc_id: r for r in document_text_scan(pages).collect()}
    assert got[1].method == "ocr" and got[1].text.startswith("pagina uno")
    assert got[2].method == "text"

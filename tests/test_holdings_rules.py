"""Holdings files: delimiter, header roles, kept lines, value picks, classes and allocations.

The file contents below are made up for the tests.
"""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from fondolake.operators import holdings as h
from fondolake.plans.holdings import resolved_lines
from fondolake.sources.holdings import holdings_file_scan

SEMICOLON_FILE = (
    "  Instrumento;Emisor;Monto;Porcentaje\n"
    "Bono Gobierno 2030;Tesoreria;1.234.567;12,5%\n"
    "\n"
    "Accion Chile SQM;SQM;-12.5;3%\n"
    ";Empresa X;500;\n"
    "TOTAL;;1.234.579;100%\n"
    "fuente: 10446\n"
)
# Comma and pipe appear twice each: the earlier candidate (comma) wins the tie.
TIED_FILE = "activo,monto,x\np|q|r fondo 20000\n"
NO_HEADER_ROLES = "a\tb\tc\nDeposito a plazo fijo banco\t1.000\t10\n"


def _files(spark):
    return spark.createDataFrame(
        [(1, "10446", 1, SEMICOLON_FILE), (2, "20000", 1, TIED_FILE), (3, "30000", 1, NO_HEADER_ROLES)],
        "file_id bigint, rut string, source_rank int, content string")


def test_scan_detects_delimiter_roles_and_kept_lines(spark):
    rows = {(r.file_id, r.line_no): r for r in holdings_file_scan(_files(spark)).collect()}
    # Line 2 is blank and dropped, but still counted; the rut line is kept for the fund mention.
    assert sorted(k[1] for k in rows if k[0] == 1) == [1, 3, 4, 5, 6]
    first = rows[(1, 1)]
    assert (first.instrument, first.issuer, first.amount_cell, first.pct_cell) == (
        "Bono Gobierno 2030", "Tesoreria", "1.234.567", "12,5%")
    assert rows[(1, 6)].cells == ["fuente: 10446"]
    assert rows[(2, 1)].cells == ["p|q|r fondo 20000"]
    assert rows[(3, 1)].instrument is None


def test_resolve_reads_amounts_and_percentages(spark):
    scan = holdings_file_scan(_files(spark))
    got = {(r.rut, r.line_no): r for r in h.holdings_resolve(h.holdings_overlay(scan)).collect()}
    bono = got[("10446", 1)]
    assert (bono.name, bono.amount, bono.percentage) == ("Bono Gobierno 2030", 1234567.0, 0.125)
    # Signs are lost and the dot is read as a thousands mark: -12.5 gives 125.
    assert got[("10446", 3)].amount == 125.0
    # A present but empty instrument cell leaves the line without a name.
    assert got[("10446", 4)].name is None
    # Without an instrument or issuer column the first long non-numeric cell names the line.
    assert got[("30000", 1)].name == "Deposito a plazo fijo banco"


def test_overlay_prefers_higher_rank_per_line(spark):
    files = spark.createDataFrame(
        [(1, "1", 1, "Instrumento;Monto;x\nA uno largo;10;1\nB dos largo;20;2\n"),
         (2, "1", 2, "Instrumento;Monto;x\nC tres largo;30;3\n")],
        "file_id bigint, rut string, source_rank int, content string")
    lines = h.holdings_resolve(h.holdings_overlay(holdings_file_scan(files)))
    assert sorted((r.line_no, r.name) for r in lines.collect()) == [(1, "C tres largo"), (2, "B dos largo")]


def test_lines_are_resolved_before_the_exchange(spark):
    """Funds exchange what was read from a line, not its cells; null keys and repeated files change nothing."""
    files = _files(spark).union(_files(spark)).union(spark.createDataFrame(
        [(4, "10446", 2, "Instrumento;Monto;x\nBono nuevo largo;10;1\n"), (5, None, 1, SEMICOLON_FILE), (None, "7", None, SEMICOLON_FILE),
         (6, "8", 1, None), (7, "9", 1, "")], "file_id bigint, rut string, source_rank int, content string"))
    scan = holdings_file_scan(files)
    lines = resolved_lines(scan)
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert not any("cells#" in row.replace("numeric_cells#", "") for row in plan.splitlines() if "Aggregate" in row)
    expected = h.holdings_resolve(h.holdings_overlay(scan))
    assert lines.columns == expected.columns
    assert sorted(map(repr, lines.collect())) == sorted(map(repr, expected.collect()))
    assert lines.filter("rut = '10446' and line_no = 1").first().name == "Bono nuevo largo"


def test_percentages_need_a_sign(spark):
    texts = ["12,5%", "-3 %", "7\u00a0% y 8%", "12,5", "%", "a%", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(h.percent_value(F.col("t"))).collect()] == [0.125, -0.03, 0.07, None, None, None, None, None]


def test_instrument_classes_follow_rule_order(spark):
    names = ["Bono Gobierno Chile 2030", "ETF global", "ABC", "Pagare serie 2025 A", "Cartera varia sin clase"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(h.instrument_class(F.col("name"))).collect()]
    assert got == ["Bonos Gobierno", "Acciones Extranjeras", "Instrumentos de Corto Plazo",
                   "Instrumentos con Vencimiento", "Otros Instrumentos"]


def test_allocation_shares_sum_to_one_and_keep_top_15(spark):
    rows = [("f1", i, f"Instrumento numero {i:02d} xx", float(i + 1)) for i in range(40)]
    lines = spark.createDataFrame(rows, "rut string, line_no int, name string, amount double")
    classified = lines.withColumn("instrument_class", F.concat(F.lit("c"), (F.col("line_no") % 20).cast("string")))
    full = h.portfolio_allocation(classified, top=None).collect()
    assert math.isclose(sum(r.share for r in full), 1.0)
    top = h.portfolio_allocation(classified).collect()
    assert len(top) == 15
    assert min(r.share for r in top) >= sorted((r.share for r in full), reverse=True)[14]
    assert all(len(r.first_lines) <= 5 for r in top)


def test_funds_without_positive_total_have_no_allocation(spark):
    lines = spark.createDataFrame([("f0", 1, "Bono cero", 0.0, "Bonos")],
                                  "rut string, line_no int, name string, amount double, instrument_class string")
    assert h.portfolio_allocation(lines).count() == 0

"""Brochure jobs: assembled document text and the facts read from it.

Documents are assembled with one aggregate per document; every fact after that
is a narrow projection over the document's lines, so the extraction stage has
no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondolake.functions import rules
from fondolake.operators import brochures as b
from fondolake.sources.brochures import document_text_scan as assemble
from fondolake.session import materialize
from fondolake.sources.tables import read_table


def _docs(spark: SparkSession, base: str) -> DataFrame:
    return assemble(read_table(spark, base, "brochure_pages"))


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return b.with_lines(_docs(spark, base))


def document_text_scan(spark: SparkSession, base: str) -> DataFrame:
    return _docs(spark, base)


def brochure_fund_type(spark: SparkSession, base: str) -> DataFrame:
    return _docs(spark, base).select("doc_id", b.fund_type(F.col("text")).alias("fund_type"))


def brochure_risk(spark: SparkSession, base: str) -> DataFrame:
    t = F.col("text")
    return _docs(spark, base).select("doc_id", b.risk_scale(t).alias("risk_scale"),
                                     b.risk_level(t).alias("risk_level"))


def brochure_investor_profile(spark: SparkSession, base: str) -> DataFrame:
    d = _lines(spark, base)
    return d.select("doc_id", b.tolerance(F.col("text"), F.col("_lines")).alias("tolerance"),
                    b.investor_profile(F.col("_lines")).alias("investor_profile"))


def brochure_horizon(spark: SparkSession, base: str) -> DataFrame:
    h = b.horizon(F.col("_lines"))
    return _lines(spark, base).select("doc_id", h["label"].alias("horizon"),
                                      h["months"].cast("int").alias("horizon_months"))


def brochure_management_fee(spark: SparkSession, base: str) -> DataFrame:
    return _lines(spark, base).select("doc_id", b.management_fee(F.col("_lines")).alias("management_fee"))


def brochure_redemption_fee(spark: SparkSession, base: str) -> DataFrame:
    return _lines(spark, base).select("doc_id", b.redemption_fee(F.col("_lines")).alias("redemption_fee"))


def brochure_redemption_terms(spark: SparkSession, base: str) -> DataFrame:
    L = F.col("_lines")
    return _lines(spark, base).select("doc_id", b.redeemable(L).alias("redeemable"),
                                      b.redeem_days(L).alias("redeem_days"))


def brochure_duration(spark: SparkSession, base: str) -> DataFrame:
    return _lines(spark, base).select("doc_id", b.duration(F.col("_lines")).alias("duration"))


def brochure_minimum(spark: SparkSession, base: str) -> DataFrame:
    m = b.minimum_investment(F.col("_lines"))
    return _lines(spark, base).select("doc_id", m["value"].alias("minimum_value"),
                                      m["currency"].alias("minimum_currency"),
                                      m["display"].alias("minimum_display"))


def brochure_returns(spark: SparkSession, base: str) -> DataFrame:
    r = b.returns(F.col("_lines"))
    return _lines(spark, base).select("doc_id", r["return_12m"].alias("return_12m"),
                                      r["return_24m"].alias("return_24m"),
                                      r["return_36m"].alias("return_36m"))


def brochure_net_assets(spark: SparkSession, base: str) -> DataFrame:
    n = b.net_assets(F.col("_lines"))
    return _lines(spark, base).select("doc_id", n["value"].alias("net_assets"),
                                      n["currency"].alias("currency"))


def _facts(spark: SparkSession, base: str) -> DataFrame:
    """All facts per document; a job that selects a few of them extracts only those."""
    return b.brochure_facts(_docs(spark, base))


def brochure_composition(spark: SparkSession, base: str) -> DataFrame:
    return b.holdings_rows(_facts(spark, base)).select("doc_id", "pos", "line_no", "name", "weight")


def brochure_confidence(spark: SparkSession, base: str) -> DataFrame:
    return _facts(spark, base).select("doc_id", "hits", "confidence")


def asset_category(spark: SparkSession, base: str) -> DataFrame:
    return b.holdings_rows(_facts(spark, base)).select("doc_id", "pos", "name", "weight", "category")


def top_holdings(spark: SparkSession, base: str) -> DataFrame:
    return b.top_holdings(_facts(spark, base))


def asset_mix(spark: SparkSession, base: str) -> DataFrame:
    return b.asset_mix(materialize(_facts(spark, base).select("doc_id", "rut", "series", "holdings", "hits")))


def field_coverage(spark: SparkSession, base: str) -> DataFrame:
    return b.field_coverage(materialize(_facts(spark, base).select("doc_id", *b.COVERAGE_FIELDS)))


def brochure_facts(spark: SparkSession, base: str) -> DataFrame:
    """All brochure facts per document, with every holding that its composition lists."""
    f = _facts(spark, base)
    return f.select(
        "doc_id", "rut", "series", "method", "fund_type", "risk_scale", "risk_level", "tolerance",
        "investor_profile", "horizon", "horizon_months", "management_fee", "redemption_fee",
        "redeemable", "redeem_days", "duration", "minimum_value", "minimum_currency",
        "minimum_display", "return_12m", "return_24m", "return_36m", "net_assets",
        "net_assets_currency", F.size("holdings").alias("holdings_count"),
        F.transform("holdings", lambda h: F.struct(h["name"].alias("name"), h["weight"].alias("weight"))).alias("holdings"),
        "hits", "confidence")


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what the brochure jobs return, over the landing tables
# registered as views under their own names. The tests run them on an
# independent SQL engine and compare the results with the jobs.

_WS = r"[\s\x0B\x85\pZ]"


def _stripped_len(x: str) -> str:
    return f"length(regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g'))"


DOCUMENT_TEXT_SQL = f"""
SELECT doc_id, rut, series, pages,
       CASE WHEN use_ocr THEN 'ocr' ELSE 'text' END AS method, CASE WHEN use_ocr THEN ocr ELSE direct END AS text
FROM (SELECT *, {_stripped_len('direct')} < 100 AND {_stripped_len('ocr')} > {_stripped_len('direct')} AS use_ocr
      FROM (SELECT doc_id, any_value(rut) AS rut, any_value(series) AS series, CAST(count(*) AS INTEGER) AS pages,
                   string_agg(coalesce(text, ''), '' ORDER BY page_no) AS direct,
                   coalesce(string_agg(ocr_text, '' ORDER BY page_no)
                            FILTER (WHERE page_no BETWEEN 1 AND 3 AND ocr_text IS NOT NULL), '') AS ocr
            FROM brochure_pages GROUP BY doc_id))
"""

_LINES_SQL = f"SELECT doc_id, text, lower(text) AS low, string_split(text, chr(10)) AS lines FROM ({DOCUMENT_TEXT_SQL})"


def _any_sql(text: str, words) -> str:
    return "(" + " OR ".join(f"contains({text}, '{w}')" for w in words) + ")"


def _rules_sql(text: str, rules_) -> str:
    return "CASE " + " ".join(f"WHEN {_any_sql(text, words)} THEN '{label}'" for label, words in rules_) + " END"


def _first_sql(value: str) -> str:
    """The first non-null ``value`` over the lines (lambda variable ``l``) in order."""
    return f"list_filter(list_transform(lines, lambda l: {value}), lambda v: v IS NOT NULL)[1]"


def _decimal_sql(x: str) -> str:
    return f"TRY_CAST(replace(nullif({x}, ''), ',', '.') AS DOUBLE)"


BROCHURE_FUND_TYPE_SQL = f"SELECT doc_id, {_rules_sql('low', rules.FUND_TYPE_RULES)} AS fund_type FROM ({_LINES_SQL})"

_RISK_SCALE_SQL = "nullif(regexp_extract(text, '(^|[^\\pL\\pN_])(R[1-7])([^\\pL\\pN_]|$)', 2), '')"

BROCHURE_RISK_SQL = f"""
SELECT doc_id, {_RISK_SCALE_SQL} AS risk_scale,
       CASE WHEN {_RISK_SCALE_SQL} IS NULL THEN {_rules_sql('low', rules.RISK_KEYWORD_RULES)}
            WHEN substr({_RISK_SCALE_SQL}, 2, 1) IN ('1', '2') THEN 'Bajo'
            WHEN substr({_RISK_SCALE_SQL}, 2, 1) IN ('3', '4') THEN 'Medio' ELSE 'Alto' END AS risk_level
FROM ({_LINES_SQL})
"""

_PROFILE_LINE_SQL = _first_sql(f"CASE WHEN {_any_sql('lower(l)', rules.PROFILE_LINE_WORDS)} THEN lower(l) END")

BROCHURE_INVESTOR_PROFILE_SQL = f"""
SELECT doc_id,
       coalesce(CASE {' '.join(f"WHEN {_any_sql('p', words)} THEN '{tol}'" for _, tol, words in rules.PROFILE_RULES)} END,
                {_rules_sql('low', rules.TOLERANCE_RULES)}) AS tolerance,
       CASE {' '.join(f"WHEN {_any_sql('p', words)} THEN '{prof}'" for prof, _, words in rules.PROFILE_RULES)} END
         AS investor_profile
FROM (SELECT *, {_PROFILE_LINE_SQL} AS p FROM ({_LINES_SQL}))
"""

_HORIZON_LINE_SQL = """CASE
  WHEN NOT contains(lower(l), 'horizonte') THEN NULL
  WHEN regexp_matches(lower(l), '(\\d+)[\\s\\pZ]*meses') THEN
    {'label': CASE WHEN CAST(regexp_extract(lower(l), '(\\d+)[\\s\\pZ]*meses', 1) AS INTEGER) < 12 THEN 'Corto Plazo'
                   WHEN CAST(regexp_extract(lower(l), '(\\d+)[\\s\\pZ]*meses', 1) AS INTEGER) <= 36 THEN 'Mediano Plazo'
                   ELSE 'Largo Plazo' END,
     'months': CAST(regexp_extract(lower(l), '(\\d+)[\\s\\pZ]*meses', 1) AS INTEGER)}
  WHEN regexp_matches(lower(l), '(\\d+)[\\s\\pZ]*años?') THEN
    {'label': CASE WHEN CAST(regexp_extract(lower(l), '(\\d+)[\\s\\pZ]*años?', 1) AS INTEGER) <= 1 THEN 'Corto Plazo'
                   WHEN CAST(regexp_extract(lower(l), '(\\d+)[\\s\\pZ]*años?', 1) AS INTEGER) <= 3 THEN 'Mediano Plazo'
                   ELSE 'Largo Plazo' END,
     'months': 12 * CAST(regexp_extract(lower(l), '(\\d+)[\\s\\pZ]*años?', 1) AS INTEGER)}
  WHEN contains(lower(l), 'corto plazo') THEN {'label': 'Corto Plazo', 'months': 12}
  WHEN contains(lower(l), 'mediano plazo') OR contains(lower(l), 'medio plazo')
    THEN {'label': 'Mediano Plazo', 'months': 24}
  WHEN contains(lower(l), 'largo plazo') THEN {'label': 'Largo Plazo', 'months': 60}
END"""

BROCHURE_HORIZON_SQL = f"""
SELECT doc_id, h.label AS horizon, CAST(h.months AS INTEGER) AS horizon_months
FROM (SELECT doc_id, {_first_sql(_HORIZON_LINE_SQL)} AS h FROM ({_LINES_SQL}))
"""

BROCHURE_MANAGEMENT_FEE_SQL = f"""
SELECT doc_id, {_first_sql(f"CASE WHEN {_any_sql('lower(l)', rules.MANAGEMENT_FEE_WORDS)} THEN "
                           f"{_decimal_sql(chr(39).join(['regexp_extract(l, ', '(\\d*[.,]?\\d+)', ', 1)']))} / 100 END")}
       AS management_fee
FROM ({_LINES_SQL})
"""

_REDEMPTION_VALUE = _decimal_sql("regexp_extract(l, '(\\d+[.,]\\d+)', 1)")

BROCHURE_REDEMPTION_FEE_SQL = f"""
SELECT doc_id, {_first_sql(f"CASE WHEN {_any_sql('lower(l)', rules.REDEMPTION_FEE_WORDS)} "
                           f"AND {_REDEMPTION_VALUE} > 0 THEN {_REDEMPTION_VALUE} / 100 END")} AS redemption_fee
FROM ({_LINES_SQL})
"""

BROCHURE_REDEMPTION_TERMS_SQL = f"""
SELECT doc_id,
       {_first_sql(f"CASE WHEN {_any_sql('lower(l)', rules.REDEEMABLE_WORDS)} THEN NOT (contains(lower(l), 'rescatable') "
                   f"AND {_any_sql('lower(l)', rules.NOT_REDEEMABLE_WORDS)}) END")} AS redeemable,
       {_first_sql(f"CASE WHEN {_any_sql('lower(l)', rules.REDEEM_DAYS_WORDS)} THEN "
                   f"TRY_CAST(nullif(regexp_extract(lower(l), '(\\d+)[\\s\\pZ]*días?', 1), '') AS INTEGER) END")}
         AS redeem_days
FROM ({_LINES_SQL})
"""

BROCHURE_DURATION_SQL = f"""
SELECT doc_id, {_first_sql(f'''CASE
  WHEN {_any_sql('lower(l)', rules.DURATION_WORDS)} THEN
    CASE WHEN regexp_matches(lower(l), '(\\d+)[\\s\\pZ]*años?') THEN regexp_extract(lower(l), '(\\d+)[\\s\\pZ]*años?', 1) || ' años'
         WHEN regexp_matches(lower(l), '(\\d+)[\\s\\pZ]*meses') THEN regexp_extract(lower(l), '(\\d+)[\\s\\pZ]*meses', 1) || ' meses'
    END
  WHEN {_any_sql('lower(l)', rules.INDEFINITE_WORDS)} THEN 'Indefinido' END''')} AS duration
FROM ({_LINES_SQL})
"""

_NET_ASSETS_RX = "([A-Z]{3})?\\s*\\$?\\s*([\\d.,]+)"
_NET_ASSETS_LINE = (f"CASE WHEN {_any_sql('lower(l)', rules.NET_ASSETS_WORDS)} AND TRY_CAST(nullif(regexp_replace("
                    f"regexp_extract(l, '{_NET_ASSETS_RX}', 2), '[.,]', '', 'g'), '') AS DOUBLE) IS NOT NULL THEN "
                    f"{{'value': TRY_CAST(regexp_replace(regexp_extract(l, '{_NET_ASSETS_RX}', 2), '[.,]', '', 'g') "
                    f"AS DOUBLE), 'currency': coalesce(nullif(regexp_extract(l, '{_NET_ASSETS_RX}', 1), ''), 'CLP')}} "
                    f"END")

BROCHURE_NET_ASSETS_SQL = f"""
SELECT doc_id, n.value AS net_assets, n.currency AS currency
FROM (SELECT doc_id, {_first_sql(_NET_ASSETS_LINE)} AS n FROM ({_LINES_SQL}))
"""

_OPENS = _any_sql("lower(x)", rules.RETURNS_WINDOW_WORDS)


def _return_sql(pattern: str) -> str:
    covered = f"len(list_filter(lines[greatest(1, i - 9):i], lambda x: {_OPENS})) > 0"
    value = _decimal_sql(f"regexp_extract(l, '{pattern}', 1)")
    return (f"list_filter(list_transform(lines, lambda l, i: CASE WHEN {covered} THEN {value} / 100 END), "
            f"lambda v: v IS NOT NULL)[-1]")


BROCHURE_RETURNS_SQL = f"""
SELECT doc_id, {_return_sql('(?i)1[\\s\\pZ]+año[\\s\\pZ]+(-?\\d*[.,]?\\d+)[\\s\\pZ]*%')} AS return_12m,
       {_return_sql('(?i)2[\\s\\pZ]+años?[\\s\\pZ]+(-?\\d*[.,]?\\d+)[\\s\\pZ]*%')} AS return_24m,
       {_return_sql('(?i)[35][\\s\\pZ]+años?[\\s\\pZ]+(-?\\d*[.,]?\\d+)[\\s\\pZ]*%')} AS return_36m
FROM ({_LINES_SQL})
"""

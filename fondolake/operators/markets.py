"""Equity, digital-currency and currency-pair analyses.

All operators take the table of latest overviews (one row per ticker, see
``sources.responses.latest_overviews``) or the latest bars and quotes, and add
typed metrics and Spanish band labels with plain column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondolake.functions import rules
from fondolake.functions.columns import fixed_decimals, overview_number, parse_float
from fondolake.sources.responses import field_text


def num(name: str) -> Column:
    """A named overview field as a number (see ``overview_number``)."""
    return overview_number(field_text(name))


def iso_date(name: str) -> Column:
    return F.try_to_date(field_text(name), "yyyy-MM-dd")


# ------------------------------------------------------------------ bands

def beta_band(beta: Column) -> Column:
    return (F.when(beta.isNull() | (beta == 0), "No disponible")
            .when(beta < 0.5, "Muy Baja Volatilidad")
            .when(beta < 1, "Baja Volatilidad")
            .when(beta < 1.5, "Volatilidad Moderada")
            .when(beta < 2, "Alta Volatilidad")
            .otherwise("Muy Alta Volatilidad"))


def pe_band(pe: Column) -> Column:
    return (F.when(pe.isNull() | (pe == 0), "No disponible")
            .when(pe < 15, "Potencialmente Subvalorada")
            .when(pe < 25, "Valoración Razonable")
            .when(pe < 40, "Posible Sobrevaloración")
            .otherwise("Altamente Sobrevalorada"))


def roe_band(roe: Column) -> Column:
    return (F.when(roe.isNull() | (roe == 0), "No disponible")
            .when(roe > 0.20, "Excelente Rentabilidad")
            .when(roe > 0.15, "Buena Rentabilidad")
            .when(roe > 0.10, "Rentabilidad Moderada")
            .when(roe > 0, "Baja Rentabilidad")
            .otherwise("Sin Rentabilidad"))


def growth_band(g: Column) -> Column:
    return (F.when(g.isNull() | (g == 0), "No disponible")
            .when(g > 0.25, "Alto Crecimiento")
            .when(g > 0.10, "Crecimiento Moderado")
            .when(g > 0, "Crecimiento Lento")
            .otherwise("Decrecimiento"))


def dividend_band(y: Column) -> Column:
    return (F.when(y.isNull() | (y == 0), "Sin dividendos")
            .when(y > 0.06, "Alto dividendo")
            .when(y > 0.03, "Dividendo moderado")
            .when(y > 0, "Bajo dividendo")
            .otherwise("Sin dividendos"))


def governance_band(share: Column) -> Column:
    s = F.coalesce(share, F.lit(0.0))
    return (F.when(s > 0.70, "Excelente - Alta confianza institucional")
            .when(s > 0.50, "Buena - Confianza institucional moderada")
            .when(s > 0.30, "Regular - Baja confianza institucional")
            .otherwise("Pobre - Muy baja confianza institucional"))


def consensus_label(strong_buy, buy, hold, sell, strong_sell, total) -> Column:
    buy_share = (strong_buy + buy) / total
    sell_share = (sell + strong_sell) / total
    return (F.when(total == 0, "Sin cobertura")
            .when(buy_share > 0.6, "Fuertemente Positivo")
            .when(buy_share > 0.4, "Moderadamente Positivo")
            .when(sell_share > 0.4, "Negativo")
            .otherwise("Neutral"))


def crypto_band(v: Column) -> Column:
    return (F.when(v > 10, "Muy Alta Volatilidad")
            .when(v > 5, "Alta Volatilidad")
            .when(v > 2, "Volatilidad Moderada")
            .otherwise("Baja Volatilidad"))


# ------------------------------------------------------------------ equity groups

def equity_fundamentals(ov: DataFrame) -> DataFrame:
    return ov.select(
        "symbol", "fetched_at",
        num("MarketCapitalization").alias("market_cap"),
        num("EBITDA").alias("ebitda"),
        num("RevenueTTM").alias("revenue_ttm"),
        num("GrossProfitTTM").alias("gross_profit"),
        num("BookValue").alias("book_value"),
        num("SharesOutstanding").alias("shares_outstanding"),
        num("SharesFloat").alias("shares_float"),
    )


def equity_technicals(ov: DataFrame) -> DataFrame:
    return ov.select(
        "symbol",
        num("52WeekHigh").alias("week52_high"),
        num("52WeekLow").alias("week52_low"),
        num("50DayMovingAverage").alias("ma50"),
        num("200DayMovingAverage").alias("ma200"),
        num("Beta").alias("beta"),
    ).withColumn("beta_band", beta_band(F.col("beta")))


RATING_FIELDS = (
    ("strong_buy", "AnalystRatingStrongBuy"),
    ("buy", "AnalystRatingBuy"),
    ("hold", "AnalystRatingHold"),
    ("sell", "AnalystRatingSell"),
    ("strong_sell", "AnalystRatingStrongSell"),
)


def analyst_consensus(ov: DataFrame) -> DataFrame:
    counts = [F.coalesce(num(f).try_cast("int"), F.lit(0)).alias(n) for n, f in RATING_FIELDS]
    df = ov.select("symbol", num("AnalystTargetPrice").alias("target_price"), *counts)
    total = sum((F.col(n) for n, _ in RATING_FIELDS), F.lit(0))
    df = df.withColumn("total", total.cast("int"))
    return df.withColumn("consensus", consensus_label(
        F.col("strong_buy"), F.col("buy"), F.col("hold"), F.col("sell"),
        F.col("strong_sell"), F.col("total")))


def equity_valuation(ov: DataFrame) -> DataFrame:
    return ov.select(
        "symbol",
        num("PERatio").alias("pe"),
        num("PEGRatio").alias("peg"),
        num("PriceToBookRatio").alias("price_to_book"),
        num("PriceToSalesRatioTTM").alias("price_to_sales"),
        num("EVToRevenue").alias("ev_to_revenue"),
        num("EVToEBITDA").alias("ev_to_ebitda"),
        num("TrailingPE").alias("trailing_pe"),
        num("ForwardPE").alias("forward_pe"),
    ).withColumn("pe_band", pe_band(F.col("pe")))


def equity_profitability(ov: DataFrame) -> DataFrame:
    return ov.select(
        "symbol",
        num("ProfitMargin").alias("profit_margin"),
        num("OperatingMarginTTM").alias("operating_margin"),
        num("ReturnOnAssetsTTM").alias("roa"),
        num("ReturnOnEquityTTM").alias("roe"),
        num("EPS").alias("eps"),
    ).withColumn("roe_band", roe_band(F.col("roe")))


def equity_growth(ov: DataFrame) -> DataFrame:
    return ov.select(
        "symbol",
        num("QuarterlyEarningsGrowthYOY").alias("earnings_growth"),
        num("QuarterlyRevenueGrowthYOY").alias("revenue_growth"),
    ).withColumn("growth_band", growth_band(F.col("earnings_growth")))


def equity_dividends(ov: DataFrame) -> DataFrame:
    return ov.select(
        "symbol",
        num("DividendPerShare").alias("dividend_per_share"),
        num("DividendYield").alias("dividend_yield"),
        iso_date("DividendDate").alias("dividend_date"),
        iso_date("ExDividendDate").alias("ex_dividend_date"),
    ).withColumn("dividend_band", dividend_band(F.col("dividend_yield")))


def equity_ownership(ov: DataFrame) -> DataFrame:
    """Insider and institutional share as given (``65.3`` stays 65.3) and a band."""
    return ov.select(
        "symbol",
        num("PercentInsiders").alias("insider_share"),
        num("PercentInstitutions").alias("institutional_share"),
    ).withColumn("governance_band", governance_band(F.col("institutional_share")))


# ------------------------------------------------------------------ field typing

def _overview_entries(ov: DataFrame) -> DataFrame:
    """One row per top-level field of each latest overview, with its JSON type."""
    return ov.select(
        "symbol", "response_id", F.posexplode("fields").alias("p0", "field", "v")
    ).select(
        "symbol", "response_id", (F.col("p0") + 1).alias("pos"), "field",
        F.variant_get("v", "$", "string").alias("value"),
        (F.schema_of_variant("v") == "STRING").alias("is_string"),
    )


def _contains_any(text: Column, words) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def identifier_names():
    names = []
    for n in rules.IDENTIFIER_FIELDS:
        for v in (n, n.lower(), n.upper()):
            if v not in names:
                names.append(v)
    return names


def text_field_detect(ov: DataFrame) -> DataFrame:
    """Descriptive string fields to translate; identifiers are excluded."""
    e = _overview_entries(ov).filter("is_string")
    v = F.col("value")
    name = F.lower(F.col("field"))
    stripped = F.regexp_replace(v, r"[.,\-%$]", "")
    is_text = (
        (v != "") & (v != "None") & ~stripped.rlike(r"^\d+$")
        & (_contains_any(name, rules.TEXT_FIELD_WORDS)
           | ((F.length(v) > 50) & v.contains(" ")))
        & ~F.col("field").isin(*identifier_names())
    )
    return e.filter(is_text).select("symbol", "field", "value", "pos")


def numeric_normalize(ov: DataFrame) -> DataFrame:
    """A numeric twin for every numeric or percentage string field."""
    e = _overview_entries(ov).filter("is_string")
    v = F.col("value")
    name = F.lower(F.col("field"))
    detect = F.trim(F.regexp_replace(v, r"[,$%\-]", ""))
    parses = parse_float(detect).isNotNull()
    is_numeric = (
        v.isNotNull() & (v != "") & (v != "None") & (detect != "") & (detect != "None")
        & (parses | _contains_any(name, rules.NUMERIC_FIELD_WORDS))
    )
    is_percent = parses & (v.contains("%") | _contains_any(name, rules.PERCENT_FIELD_WORDS))
    cleaned = F.regexp_replace(v, r"[,$%]", "")
    value = parse_float(cleaned)
    normalized = F.when(v.contains("%"), value / 100).otherwise(value)
    return e.filter(is_numeric).select(
        "symbol", "field", "value", normalized.alias("normalized"),
        is_percent.alias("is_percent"), "pos")


def numeric_field_detect(ov: DataFrame) -> DataFrame:
    """Per field name: how many tickers have it, fill it, and hold a number or percentage there."""
    entries = _overview_entries(ov).filter("is_string")
    filled = (F.col("value") != "") & (F.col("value") != "None")
    counts = entries.groupBy("field").agg(F.count("*").alias("tickers"), F.count_if(filled).alias("filled"))
    numbers = numeric_normalize(ov).groupBy("field").agg(
        F.count("*").alias("numeric"), F.count_if("is_percent").alias("percent"),
        F.count_if(F.col("normalized").isNull()).alias("unparsed"))
    return counts.join(numbers, "field", "left").na.fill(0)


def translate_fields(text_fields: DataFrame, translations: DataFrame) -> DataFrame:
    """Spanish twin per text field from the stored translations; the original otherwise.

    Translations are reduced to one per source text before the join, so repeated
    rows never multiply fields.
    """
    es = (translations.filter(F.col("target_lang") == "es")
          .groupBy("source_text").agg(F.min("translated_text").alias("translated_text")))
    j = text_fields.join(es, text_fields["value"] == es["source_text"], "left")
    return j.select(
        "symbol", "field", "value",
        F.coalesce(F.col("translated_text"), F.col("value")).alias("value_es"),
        F.col("source_text").isNotNull().alias("translated"),
    )


# ------------------------------------------------------------------ display

def large_number_display(x: Column) -> Column:
    """``$1.23T``, ``B``, ``M``, ``K``; null or 0 gives ``N/A``; negatives unscaled."""
    def fmt(v, suffix):
        return F.concat(F.lit("$"), fixed_decimals(v, 2), F.lit(suffix))
    return (F.when(x.isNull() | (x == 0), "N/A")
            .when(x >= 1e12, fmt(x / 1e12, "T"))
            .when(x >= 1e9, fmt(x / 1e9, "B"))
            .when(x >= 1e6, fmt(x / 1e6, "M"))
            .when(x >= 1e3, fmt(x / 1e3, "K"))
            .otherwise(fmt(x, "")))


def display_columns(ov: DataFrame) -> DataFrame:
    cap = parse_float(F.regexp_replace(field_text("MarketCapitalization"), r"[,$]", ""))
    return ov.select("symbol", cap.alias("market_cap")).withColumn(
        "market_cap_display", large_number_display(F.col("market_cap")))


def percent_display(x: Column, places: int = 2) -> Column:
    """Fraction as ``12.34%``; null or zero gives an empty cell."""
    return F.when(x.isNull() | (x == 0), F.lit("")).otherwise(
        F.concat(fixed_decimals(x * 100, places), F.lit("%")))


def money_display(x: Column, places: int = 2, grouped: bool = False) -> Column:
    text = F.format_number(x, places) if grouped else fixed_decimals(x, places)
    return F.when(x.isNull() | (x == 0), F.lit("")).otherwise(F.concat(F.lit("$"), text))


# ------------------------------------------------------------------ crypto and FX

def crypto_volatility(latest_bars: DataFrame, keep=("symbol", "day", "close")) -> DataFrame:
    h, l, c = F.col("high"), F.col("low"), F.col("close")
    ok = h.isNotNull() & l.isNotNull() & c.isNotNull() & (h != 0) & (l != 0) & (c != 0)
    v = F.when(c > 0, (h - l) / c * 100).otherwise(F.lit(0.0))
    return latest_bars.select(
        *keep, F.when(ok, F.round(v, 2)).alias("range_pct"),
        F.when(ok, crypto_band(v)).alias("band"),
    )


def fx_spread(quotes: DataFrame, keep=()) -> DataFrame:
    b, a = F.col("bid"), F.col("ask")
    ok = b.isNotNull() & a.isNotNull() & (b != 0) & (a != 0)
    return quotes.select(
        "pair", "from_code", "to_code", "rate", "bid", "ask", "refreshed",
        F.when(ok, F.round(a - b, 6)).alias("spread"),
        F.when(ok, F.when(a > 0, F.round((a - b) / a * 100, 4)).otherwise(F.lit(0.0))).alias("spread_pct"),
        *keep,
    )


# ------------------------------------------------------------------ full profile

# Columns of the analysis and the overview fields that hold their numbers.
ANALYSIS_NUMBERS = {
    "market_cap": "MarketCapitalization", "ebitda": "EBITDA", "revenue_ttm": "RevenueTTM", "gross_profit": "GrossProfitTTM",
    "book_value": "BookValue", "shares_outstanding": "SharesOutstanding", "shares_float": "SharesFloat",
    "week52_high": "52WeekHigh", "week52_low": "52WeekLow", "ma50": "50DayMovingAverage", "ma200": "200DayMovingAverage",
    "beta": "Beta", "target_price": "AnalystTargetPrice",
    "pe": "PERatio", "peg": "PEGRatio", "price_to_book": "PriceToBookRatio", "price_to_sales": "PriceToSalesRatioTTM",
    "ev_to_revenue": "EVToRevenue", "ev_to_ebitda": "EVToEBITDA", "trailing_pe": "TrailingPE", "forward_pe": "ForwardPE",
    "profit_margin": "ProfitMargin", "operating_margin": "OperatingMarginTTM", "roa": "ReturnOnAssetsTTM",
    "roe": "ReturnOnEquityTTM", "eps": "EPS",
    "earnings_growth": "QuarterlyEarningsGrowthYOY", "revenue_growth": "QuarterlyRevenueGrowthYOY",
    "dividend_per_share": "DividendPerShare", "dividend_yield": "DividendYield",
    "insider_share": "PercentInsiders", "institutional_share": "PercentInstitutions",
}
ANALYSIS_GROUPS = ("fundamentals", "technicals", "analysts", "valuation", "profitability",
                   "growth", "dividends", "ownership")


def equity_analysis(ov: DataFrame) -> DataFrame:
    """The eight analysis groups of every ticker as struct columns.

    Every number is parsed once, by one expression over an array of the fields, which keeps the
    generated code small; bands and display texts read the parsed numbers.
    """
    fields = ANALYSIS_NUMBERS | dict(RATING_FIELDS)
    numbers = F.transform(F.array(*(field_text(field) for field in fields.values())), overview_number)
    of = {name: F.col("numbers")[i] for i, name in enumerate(fields)}
    parsed = ov.select("symbol", "response_id", "fetched_at", "text", numbers.alias("numbers")).select(
        "symbol", "response_id", "fetched_at", "text", *(of[name].alias(name) for name in ANALYSIS_NUMBERS),
        *(F.coalesce(of[name].try_cast("int"), F.lit(0)).alias(name) for name, _ in RATING_FIELDS),
        iso_date("DividendDate").alias("dividend_date"), iso_date("ExDividendDate").alias("ex_dividend_date"))
    ratings = [F.col(name) for name, _ in RATING_FIELDS]
    total = sum(ratings[1:], ratings[0])
    return parsed.select(
        "symbol", "response_id", "fetched_at",
        F.struct("market_cap", large_number_display(F.col("market_cap")).alias("market_cap_display"), "ebitda", "revenue_ttm",
                 "gross_profit", "book_value", "shares_outstanding", "shares_float").alias("fundamentals"),
        F.struct("week52_high", "week52_low", "ma50", "ma200", "beta",
                 beta_band(F.col("beta")).alias("beta_band")).alias("technicals"),
        F.struct("target_price", *ratings, total.alias("total"),
                 consensus_label(*ratings, total).alias("consensus")).alias("analysts"),
        F.struct("pe", "peg", "price_to_book", "price_to_sales", "ev_to_revenue", "ev_to_ebitda", "trailing_pe", "forward_pe",
                 pe_band(F.col("pe")).alias("pe_band")).alias("valuation"),
        F.struct("profit_margin", "operating_margin", "roa", "roe", "eps",
                 roe_band(F.col("roe")).alias("roe_band")).alias("profitability"),
        F.struct("earnings_growth", "revenue_growth",
                 growth_band(F.col("earnings_growth")).alias("growth_band")).alias("growth"),
        F.struct("dividend_per_share", "dividend_yield", "dividend_date", "ex_dividend_date",
                 dividend_band(F.col("dividend_yield")).alias("dividend_band")).alias("dividends"),
        F.struct("insider_share", "institutional_share",
                 governance_band(F.col("institutional_share")).alias("governance_band")).alias("ownership"),
        "text")

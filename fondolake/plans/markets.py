"""Market-data jobs over stored API responses.

Each job takes a session and the folder holding the landing tables and returns a
DataFrame. The latest usable overview per ticker is chosen with a partial plus
final ``max_by`` aggregate, so a ticker holding a large share of the responses is
reduced on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondolake.operators import currencies as cu
from fondolake.operators import markets as m
from fondolake.sources import responses as r
from fondolake.session import materialize, scratch_dir
from fondolake.sources.tables import read_table


def _responses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "api_responses")


def _overviews(spark: SparkSession, base: str) -> DataFrame:
    return r.latest_overviews(_responses(spark, base))


def response_triage(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct response sorted into usable, retry or fatal.

    The three sets are written as one table partitioned by outcome, and the
    refetch list (distinct kind and entity of the retry rows) beside it; the
    rows returned are read back from the written sets.
    """
    out = scratch_dir(spark, "triage")
    triage = r.triage(_responses(spark, base))
    triage.write.partitionBy("outcome").parquet(f"{out}/responses")
    # Read back with the known schema: an empty result leaves no partition files.
    triaged = spark.read.schema(triage.schema).parquet(f"{out}/responses")
    r.refetch_list(triaged).write.parquet(f"{out}/refetch")
    return triaged.select("response_id", "kind", "entity", "fetched_at", "outcome", "reason")


def equity_overview_scan(spark: SparkSession, base: str) -> DataFrame:
    """Usable overview bodies as ordered field/value rows."""
    return r.equity_overview_scan(_responses(spark, base))


def equity_fundamentals(spark: SparkSession, base: str) -> DataFrame:
    return m.equity_fundamentals(_overviews(spark, base))


def equity_technicals(spark: SparkSession, base: str) -> DataFrame:
    return m.equity_technicals(_overviews(spark, base))


def analyst_consensus(spark: SparkSession, base: str) -> DataFrame:
    return m.analyst_consensus(_overviews(spark, base))


def equity_valuation(spark: SparkSession, base: str) -> DataFrame:
    return m.equity_valuation(_overviews(spark, base))


def equity_profitability(spark: SparkSession, base: str) -> DataFrame:
    return m.equity_profitability(_overviews(spark, base))


def equity_growth(spark: SparkSession, base: str) -> DataFrame:
    return m.equity_growth(_overviews(spark, base))


def equity_dividends(spark: SparkSession, base: str) -> DataFrame:
    return m.equity_dividends(_overviews(spark, base))


def equity_ownership(spark: SparkSession, base: str) -> DataFrame:
    return m.equity_ownership(_overviews(spark, base))


def text_field_detect(spark: SparkSession, base: str) -> DataFrame:
    return m.text_field_detect(_overviews(spark, base)).drop("pos")


def numeric_normalize(spark: SparkSession, base: str) -> DataFrame:
    return m.numeric_normalize(_overviews(spark, base)).drop("pos")


def numeric_field_detect(spark: SparkSession, base: str) -> DataFrame:
    """Which overview fields hold numbers or percentages, and how many of their values don't parse."""
    return m.numeric_field_detect(_overviews(spark, base))


def translate_fields(spark: SparkSession, base: str) -> DataFrame:
    fields = m.text_field_detect(_overviews(spark, base))
    return m.translate_fields(fields, read_table(spark, base, "text_translations"))


def display_columns(spark: SparkSession, base: str) -> DataFrame:
    return m.display_columns(_overviews(spark, base))


def crypto_daily_scan(spark: SparkSession, base: str) -> DataFrame:
    return r.crypto_daily_scan(_responses(spark, base))


def crypto_latest_bar(spark: SparkSession, base: str) -> DataFrame:
    return r.crypto_latest_bar(_responses(spark, base))


def crypto_volatility(spark: SparkSession, base: str) -> DataFrame:
    return m.crypto_volatility(r.crypto_latest_bar(_responses(spark, base)))


def fx_quote_scan(spark: SparkSession, base: str) -> DataFrame:
    """The full typed quote history of every currency pair."""
    return r.fx_quote_scan(_responses(spark, base))


def fx_spread(spark: SparkSession, base: str) -> DataFrame:
    return m.fx_spread(r.fx_latest_quotes(_responses(spark, base)))



def equity_caps_in_pesos(spark: SparkSession, base: str) -> DataFrame:
    """Every stored overview's market capitalisation in pesos, at the rate known when it was fetched."""
    responses = _responses(spark, base)
    return cu.caps_in_pesos(materialize(cu.overview_caps(responses)), materialize(r.fx_quote_scan(responses)))


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what the market jobs return, over the landing tables
# registered as views under their own names. The tests run them on an
# independent SQL engine and compare the results with the jobs.

# A strict decimal number, as the jobs accept it; anything else reads as null.
_NUMBER_SQL = "CASE WHEN regexp_full_match({x}, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*') " \
              "THEN TRY_CAST(trim({x}) AS DOUBLE) END"


def _number_sql(x: str) -> str:
    return _NUMBER_SQL.format(x=x)


_IS_OBJECT_SQL = "(json_valid(body) AND json_type(body) = 'OBJECT')"

RESPONSE_TRIAGE_SQL = f"""
WITH r AS (
  SELECT DISTINCT response_id, kind, entity, fetched_at, http_status, body, transport_error,
         CASE WHEN body IS NOT NULL AND {_IS_OBJECT_SQL} THEN json_keys(body) END AS keys
  FROM api_responses)
SELECT response_id, kind, entity, fetched_at, o.outcome, o.reason FROM (
  SELECT *, CASE
    WHEN transport_error IS NOT NULL THEN {{'outcome': 'retry', 'reason': 'transport error: ' || transport_error}}
    WHEN http_status IS DISTINCT FROM 200 AND kind IN ('equity_overview', 'crypto_daily', 'fx_rate')
      THEN {{'outcome': 'retry', 'reason': 'market API HTTP ' || coalesce(CAST(http_status AS VARCHAR), 'no status')}}
    WHEN kind IN ('fund_catalog', 'fund_series') AND http_status IN (404, 503)
      THEN {{'outcome': 'retry', 'reason': 'provider HTTP ' || CAST(http_status AS VARCHAR)}}
    WHEN coalesce(list_contains(keys, 'Note'), false) THEN {{'outcome': 'retry', 'reason': 'rate limit note'}}
    WHEN http_status IS DISTINCT FROM 200
      THEN {{'outcome': 'fatal', 'reason': 'HTTP ' || coalesce(CAST(http_status AS VARCHAR), 'no status')}}
    WHEN body IS NULL OR body = '' THEN {{'outcome': 'fatal', 'reason': 'empty body'}}
    WHEN keys IS NULL THEN {{'outcome': 'fatal', 'reason': 'body is not a JSON object'}}
    WHEN len(keys) = 0 THEN {{'outcome': 'fatal', 'reason': 'empty JSON object'}}
    WHEN list_contains(keys, 'Error Message') THEN {{'outcome': 'fatal', 'reason': 'error message'}}
    ELSE {{'outcome': 'usable', 'reason': 'ok'}} END AS o
  FROM r)
"""

BATCH_SUMMARY_SQL = f"""
WITH k AS (
  SELECT kind, entity, http_status,
         CASE WHEN body IS NOT NULL AND {_IS_OBJECT_SQL} THEN json_keys(body) END AS keys
  FROM api_responses),
e AS (
  SELECT kind, entity, bool_or(coalesce(http_status = 200 AND len(keys) > 0
                                        AND NOT list_contains(keys, 'Error Message')
                                        AND NOT list_contains(keys, 'Note'), false)) AS ok
  FROM k GROUP BY kind, entity)
SELECT kind, count(*) AS total, count(*) FILTER (WHERE ok) AS succeeded,
       count(*) FILTER (WHERE NOT ok) AS failed
FROM e GROUP BY kind
"""

_FX = "'$.\"Realtime Currency Exchange Rate\".\"{k}\"'"

_FX_QUOTES_SQL = f"""
  SELECT DISTINCT response_id, fetched_at, entity AS pair,
         json_extract_string(body, {_FX.format(k='1. From_Currency Code')}) AS from_code,
         json_extract_string(body, {_FX.format(k='3. To_Currency Code')}) AS to_code,
         {_number_sql("json_extract_string(body, " + _FX.format(k='5. Exchange Rate') + ")")} AS rate,
         {_number_sql("json_extract_string(body, " + _FX.format(k='8. Bid Price') + ")")} AS bid,
         {_number_sql("json_extract_string(body, " + _FX.format(k='9. Ask Price') + ")")} AS ask,
         TRY_CAST(json_extract_string(body, {_FX.format(k='6. Last Refreshed')}) AS TIMESTAMP) AS refreshed
  FROM api_responses
  WHERE kind = 'fx_rate' AND http_status = 200 AND json_valid(body)
    AND json_type(body, '$."Realtime Currency Exchange Rate"') = 'OBJECT'
"""

FX_SPREAD_SQL = f"""
WITH q AS (SELECT * FROM ({_FX_QUOTES_SQL})
           QUALIFY row_number() OVER (PARTITION BY pair ORDER BY fetched_at DESC, response_id DESC) = 1)
SELECT pair, from_code, to_code, rate, bid, ask, refreshed,
       CASE WHEN bid <> 0 AND ask <> 0 THEN round(ask - bid, 6) END AS spread,
       CASE WHEN bid <> 0 AND ask <> 0 THEN CASE WHEN ask > 0 THEN round((ask - bid) / ask * 100, 4) ELSE 0.0 END
       END AS spread_pct
FROM q
"""

FX_DAILY_BARS_SQL = f"""
SELECT pair, CAST(refreshed AS DATE) AS day, arg_min(rate, (refreshed, response_id)) AS open, max(rate) AS high, min(rate) AS low,
       arg_max(rate, (refreshed, response_id)) AS close, count(*) AS quotes
FROM ({_FX_QUOTES_SQL}) WHERE rate > 0 AND refreshed IS NOT NULL GROUP BY ALL
"""

_SERIES = "'$.\"Time Series (Digital Currency Daily)\"'"

_CRYPTO_BARS_SQL = f"""
SELECT r.response_id, r.entity AS symbol, r.fetched_at, TRY_CAST(strptime(k, '%Y-%m-%d') AS DATE) AS day,
       {_number_sql("json_extract_string(r.ts, '$.\"' || k || '\".\"1. open\"')")} AS open,
       {_number_sql("json_extract_string(r.ts, '$.\"' || k || '\".\"2. high\"')")} AS high,
       {_number_sql("json_extract_string(r.ts, '$.\"' || k || '\".\"3. low\"')")} AS low,
       {_number_sql("json_extract_string(r.ts, '$.\"' || k || '\".\"4. close\"')")} AS close,
       {_number_sql("json_extract_string(r.ts, '$.\"' || k || '\".\"5. volume\"')")} AS volume,
       {_number_sql("json_extract_string(r.ts, '$.\"' || k || '\".\"6. market cap (USD)\"')")} AS market_cap,
       json_extract_string(r.body, '$."Meta Data"."4. Market Code"') AS market,
       json_extract_string(r.body, '$."Meta Data"."6. Last Refreshed"') AS refreshed
FROM (SELECT DISTINCT response_id, entity, fetched_at, body, json_extract(body, {_SERIES}) AS ts
      FROM api_responses
      WHERE kind = 'crypto_daily' AND http_status = 200 AND json_valid(body)
        AND json_type(body, {_SERIES}) = 'OBJECT') r,
     unnest(json_keys(r.ts)) AS t(k)
"""

CRYPTO_DAILY_SCAN_SQL = f"""
SELECT symbol, day, open, high, low, close, volume, market_cap, market, refreshed, response_id
FROM ({_CRYPTO_BARS_SQL}) WHERE day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, day ORDER BY fetched_at DESC, response_id DESC) = 1
"""

CRYPTO_LATEST_BAR_SQL = f"""
SELECT symbol, day, open, high, low, close, volume
FROM ({_CRYPTO_BARS_SQL}) WHERE day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY day DESC, fetched_at DESC, response_id DESC) = 1
"""

_USABLE_OVERVIEWS_SQL = f"""
SELECT response_id, entity AS symbol, fetched_at, body FROM (
  SELECT DISTINCT response_id, entity, fetched_at, http_status, body,
         CASE WHEN body IS NOT NULL AND {_IS_OBJECT_SQL} THEN json_keys(body) END AS keys
  FROM api_responses WHERE kind = 'equity_overview')
WHERE http_status = 200 AND len(keys) > 0 AND NOT list_contains(keys, 'Error Message')
  AND NOT list_contains(keys, 'Note')
"""

_LATEST_OVERVIEW_SQL = f"""
SELECT symbol, fetched_at, body FROM ({_USABLE_OVERVIEWS_SQL})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, response_id DESC) = 1
"""


def _field_sql(name: str) -> str:
    """An overview field as a number: `,` `$` `%` removed, divided by 100 only when it had `%`."""
    text = f"json_extract_string(body, '$.\"{name}\"')"
    value = _number_sql(f"regexp_replace({text}, '[,$%]', '', 'g')")
    return f"(CASE WHEN contains({text}, '%') THEN {value} / 100 ELSE {value} END)"


EQUITY_FUNDAMENTALS_SQL = f"""
SELECT symbol, fetched_at, {_field_sql('MarketCapitalization')} AS market_cap, {_field_sql('EBITDA')} AS ebitda,
       {_field_sql('RevenueTTM')} AS revenue_ttm, {_field_sql('GrossProfitTTM')} AS gross_profit,
       {_field_sql('BookValue')} AS book_value, {_field_sql('SharesOutstanding')} AS shares_outstanding,
       {_field_sql('SharesFloat')} AS shares_float
FROM ({_LATEST_OVERVIEW_SQL})
"""

# Every overview against every earlier quote of its currency.
EQUITY_CAPS_IN_PESOS_SQL = f"""
WITH o AS (SELECT response_id, symbol, fetched_at, {_field_sql('MarketCapitalization')} AS market_cap,
                  upper(nullif(nullif(nullif(trim(json_extract_string(body, '$.Currency')), ''), 'None'), '-')) AS currency
           FROM ({_USABLE_OVERVIEWS_SQL})),
q AS (SELECT * FROM ({_FX_QUOTES_SQL}) WHERE to_code = 'CLP' AND rate > 0),
v AS (SELECT o.response_id, symbol, o.fetched_at, currency, market_cap, arg_max(q.response_id, (q.refreshed, q.response_id)) AS quote_id,
             CASE WHEN currency = 'CLP' THEN 1.0 ELSE arg_max(rate, (q.refreshed, q.response_id)) END AS rate
      FROM o LEFT JOIN q ON from_code = currency AND currency <> 'CLP' AND q.refreshed <= o.fetched_at
      GROUP BY o.response_id, symbol, o.fetched_at, currency, market_cap)
SELECT *, market_cap * rate AS market_cap_clp FROM v
"""

EQUITY_TECHNICALS_SQL = f"""
SELECT symbol, week52_high, week52_low, ma50, ma200, beta,
       CASE WHEN beta IS NULL OR beta = 0 THEN 'No disponible' WHEN beta < 0.5 THEN 'Muy Baja Volatilidad'
            WHEN beta < 1 THEN 'Baja Volatilidad' WHEN beta < 1.5 THEN 'Volatilidad Moderada'
            WHEN beta < 2 THEN 'Alta Volatilidad' ELSE 'Muy Alta Volatilidad' END AS beta_band
FROM (SELECT symbol, {_field_sql('52WeekHigh')} AS week52_high, {_field_sql('52WeekLow')} AS week52_low,
             {_field_sql('50DayMovingAverage')} AS ma50, {_field_sql('200DayMovingAverage')} AS ma200,
             {_field_sql('Beta')} AS beta
      FROM ({_LATEST_OVERVIEW_SQL}))
"""

ANALYST_CONSENSUS_SQL = f"""
SELECT *, CASE WHEN total = 0 THEN 'Sin cobertura'
               WHEN (strong_buy + buy) / total > 0.6 THEN 'Fuertemente Positivo'
               WHEN (strong_buy + buy) / total > 0.4 THEN 'Moderadamente Positivo'
               WHEN (sell + strong_sell) / total > 0.4 THEN 'Negativo' ELSE 'Neutral' END AS consensus
FROM (SELECT *, strong_buy + buy + hold + sell + strong_sell AS total FROM (
  SELECT symbol, {_field_sql('AnalystTargetPrice')} AS target_price,
         coalesce(TRY_CAST({_field_sql('AnalystRatingStrongBuy')} AS INTEGER), 0) AS strong_buy,
         coalesce(TRY_CAST({_field_sql('AnalystRatingBuy')} AS INTEGER), 0) AS buy,
         coalesce(TRY_CAST({_field_sql('AnalystRatingHold')} AS INTEGER), 0) AS hold,
         coalesce(TRY_CAST({_field_sql('AnalystRatingSell')} AS INTEGER), 0) AS sell,
         coalesce(TRY_CAST({_field_sql('AnalystRatingStrongSell')} AS INTEGER), 0) AS strong_sell
  FROM ({_LATEST_OVERVIEW_SQL})))
"""

EQUITY_VALUATION_SQL = f"""
SELECT *, CASE WHEN pe IS NULL OR pe = 0 THEN 'No disponible' WHEN pe < 15 THEN 'Potencialmente Subvalorada'
               WHEN pe < 25 THEN 'Valoración Razonable' WHEN pe < 40 THEN 'Posible Sobrevaloración'
               ELSE 'Altamente Sobrevalorada' END AS pe_band
FROM (SELECT symbol, {_field_sql('PERatio')} AS pe, {_field_sql('PEGRatio')} AS peg,
             {_field_sql('PriceToBookRatio')} AS price_to_book, {_field_sql('PriceToSalesRatioTTM')} AS price_to_sales,
             {_field_sql('EVToRevenue')} AS ev_to_revenue, {_field_sql('EVToEBITDA')} AS ev_to_ebitda,
             {_field_sql('TrailingPE')} AS trailing_pe, {_field_sql('ForwardPE')} AS forward_pe
      FROM ({_LATEST_OVERVIEW_SQL}))
"""

EQUITY_OWNERSHIP_SQL = f"""
SELECT *, CASE WHEN coalesce(institutional_share, 0) > 0.70 THEN 'Excelente - Alta confianza institucional'
               WHEN coalesce(institutional_share, 0) > 0.50 THEN 'Buena - Confianza institucional moderada'
               WHEN coalesce(institutional_share, 0) > 0.30 THEN 'Regular - Baja confianza institucional'
               ELSE 'Pobre - Muy baja confianza institucional' END AS governance_band
FROM (SELECT symbol, {_field_sql('PercentInsiders')} AS insider_share,
             {_field_sql('PercentInstitutions')} AS institutional_share
      FROM ({_LATEST_OVERVIEW_SQL}))
"""

CRYPTO_VOLATILITY_SQL = f"""
SELECT symbol, day, close,
       CASE WHEN ok THEN round(v, 2) END AS range_pct,
       CASE WHEN ok THEN CASE WHEN v > 10 THEN 'Muy Alta Volatilidad' WHEN v > 5 THEN 'Alta Volatilidad'
                              WHEN v > 2 THEN 'Volatilidad Moderada' ELSE 'Baja Volatilidad' END END AS band
FROM (SELECT *, coalesce(high <> 0 AND low <> 0 AND close <> 0, false) AS ok,
             CASE WHEN close > 0 THEN (high - low) / close * 100 ELSE 0.0 END AS v
      FROM ({CRYPTO_LATEST_BAR_SQL}))
"""

EQUITY_PROFITABILITY_SQL = f"""
SELECT *, CASE WHEN roe IS NULL OR roe = 0 THEN 'No disponible' WHEN roe > 0.20 THEN 'Excelente Rentabilidad'
               WHEN roe > 0.15 THEN 'Buena Rentabilidad' WHEN roe > 0.10 THEN 'Rentabilidad Moderada'
               WHEN roe > 0 THEN 'Baja Rentabilidad' ELSE 'Sin Rentabilidad' END AS roe_band
FROM (SELECT symbol, {_field_sql('ProfitMargin')} AS profit_margin,
             {_field_sql('OperatingMarginTTM')} AS operating_margin, {_field_sql('ReturnOnAssetsTTM')} AS roa,
             {_field_sql('ReturnOnEquityTTM')} AS roe, {_field_sql('EPS')} AS eps
      FROM ({_LATEST_OVERVIEW_SQL}))
"""

EQUITY_GROWTH_SQL = f"""
SELECT *, CASE WHEN earnings_growth IS NULL OR earnings_growth = 0 THEN 'No disponible'
               WHEN earnings_growth > 0.25 THEN 'Alto Crecimiento' WHEN earnings_growth > 0.10 THEN 'Crecimiento Moderado'
               WHEN earnings_growth > 0 THEN 'Crecimiento Lento' ELSE 'Decrecimiento' END AS growth_band
FROM (SELECT symbol, {_field_sql('QuarterlyEarningsGrowthYOY')} AS earnings_growth,
             {_field_sql('QuarterlyRevenueGrowthYOY')} AS revenue_growth
      FROM ({_LATEST_OVERVIEW_SQL}))
"""

EQUITY_DIVIDENDS_SQL = f"""
SELECT *, CASE WHEN dividend_yield IS NULL OR dividend_yield = 0 THEN 'Sin dividendos'
               WHEN dividend_yield > 0.06 THEN 'Alto dividendo' WHEN dividend_yield > 0.03 THEN 'Dividendo moderado'
               WHEN dividend_yield > 0 THEN 'Bajo dividendo' ELSE 'Sin dividendos' END AS dividend_band
FROM (SELECT symbol, {_field_sql('DividendPerShare')} AS dividend_per_share,
             {_field_sql('DividendYield')} AS dividend_yield,
             TRY_CAST(json_extract_string(body, '$.DividendDate') AS DATE) AS dividend_date,
             TRY_CAST(json_extract_string(body, '$.ExDividendDate') AS DATE) AS ex_dividend_date
      FROM ({_LATEST_OVERVIEW_SQL}))
"""

_OVERVIEW_FIELDS_SQL = f"""
SELECT symbol, k AS field, json_extract_string(body, '$."' || k || '"') AS value,
       json_type(body, '$."' || k || '"') = 'VARCHAR' AS is_string
FROM ({_LATEST_OVERVIEW_SQL}), unnest(json_keys(body)) AS t(k)
"""


def _any_word_sql(text: str, words) -> str:
    return "(" + " OR ".join(f"contains({text}, '{w}')" for w in words) + ")"


_IDENTIFIERS = ", ".join(sorted({f"'{v}'" for n in ("Symbol", "Exchange", "Currency", "AssetType", "CIK",
                                                      "FiscalYearEnd", "Ticker", "ISIN", "CUSIP")
                                  for v in (n, n.lower(), n.upper())}))
# Field-name words of descriptive text fields.
_TEXT_WORDS = ("name", "description", "sector", "industry", "address", "assettype", "country", "currency",
               "exchange", "officialsite")
# Field-name words of numeric fields, and of percentage fields.
_NUMERIC_WORDS = ("capitalization", "ebitda", "ratio", "value", "eps", "revenue", "profit", "margin", "return",
                  "share", "growth", "price", "target", "beta", "week", "moving", "average", "outstanding",
                  "float", "percent", "rating")
_PERCENT_WORDS = ("yield", "margin", "return", "growth", "percent")

TEXT_FIELD_DETECT_SQL = f"""
SELECT symbol, field, value FROM ({_OVERVIEW_FIELDS_SQL})
WHERE is_string AND value <> '' AND value <> 'None'
  AND NOT regexp_full_match(regexp_replace(value, '[.,\\-%$]', '', 'g'), '[0-9]+')
  AND ({_any_word_sql('lower(field)', _TEXT_WORDS)} OR (length(value) > 50 AND contains(value, ' ')))
  AND field NOT IN ({_IDENTIFIERS})
"""

NUMERIC_NORMALIZE_SQL = f"""
SELECT symbol, field, value,
       CASE WHEN contains(value, '%') THEN {_number_sql("regexp_replace(value, '[,$%]', '', 'g')")} / 100
            ELSE {_number_sql("regexp_replace(value, '[,$%]', '', 'g')")} END AS normalized,
       parses AND (contains(value, '%') OR {_any_word_sql('lower(field)', _PERCENT_WORDS)}) AS is_percent
FROM (SELECT *, {_number_sql('detect')} IS NOT NULL AS parses
      FROM (SELECT *, trim(regexp_replace(value, '[,$%\\-]', '', 'g')) AS detect FROM ({_OVERVIEW_FIELDS_SQL})))
WHERE is_string AND value <> '' AND value <> 'None' AND detect <> '' AND detect <> 'None'
  AND (parses OR {_any_word_sql('lower(field)', _NUMERIC_WORDS)})
"""

TRANSLATE_FIELDS_SQL = f"""
WITH es AS (SELECT source_text, min(translated_text) AS translated_text FROM text_translations
            WHERE target_lang = 'es' GROUP BY source_text)
SELECT f.symbol, f.field, f.value, coalesce(es.translated_text, f.value) AS value_es,
       es.source_text IS NOT NULL AS translated
FROM ({TEXT_FIELD_DETECT_SQL}) f LEFT JOIN es ON f.value = es.source_text
"""

_MARKET_CAP_SQL = _number_sql("regexp_replace(json_extract_string(body, '$.MarketCapitalization'), '[,$]', '', 'g')")

DISPLAY_COLUMNS_SQL = f"""
SELECT symbol, market_cap,
       CASE WHEN market_cap IS NULL OR market_cap = 0 THEN 'N/A'
            WHEN market_cap >= 1e12 THEN '$' || printf('%.2f', market_cap / 1e12) || 'T'
            WHEN market_cap >= 1e9 THEN '$' || printf('%.2f', market_cap / 1e9) || 'B'
            WHEN market_cap >= 1e6 THEN '$' || printf('%.2f', market_cap / 1e6) || 'M'
            WHEN market_cap >= 1e3 THEN '$' || printf('%.2f', market_cap / 1e3) || 'K'
            ELSE '$' || printf('%.2f', market_cap) END AS market_cap_display
FROM (SELECT symbol, {_MARKET_CAP_SQL} AS market_cap FROM ({_LATEST_OVERVIEW_SQL}))
"""

ASSET_UNION_SQL = f"""
WITH r AS (
  SELECT DISTINCT response_id, kind, entity, fetched_at, http_status, body,
         CASE WHEN body IS NOT NULL AND {_IS_OBJECT_SQL} THEN json_keys(body) END AS keys
  FROM api_responses WHERE kind IN ('equity_overview', 'crypto_daily', 'fx_rate')),
u AS (
  SELECT * FROM r
  WHERE http_status = 200 AND len(keys) > 0 AND NOT list_contains(keys, 'Error Message')
    AND NOT list_contains(keys, 'Note')
    AND CASE WHEN kind <> 'crypto_daily' THEN true
             WHEN coalesce(json_type(body, {_SERIES}) = 'OBJECT', false)
               THEN len(json_keys(body, {_SERIES})) > 0
             ELSE false END)
SELECT CASE kind WHEN 'equity_overview' THEN 'equity' WHEN 'crypto_daily' THEN 'crypto' ELSE 'fx' END AS asset_kind,
       entity, response_id, fetched_at
FROM u QUALIFY row_number() OVER (PARTITION BY kind, entity ORDER BY fetched_at DESC, response_id DESC) = 1
"""

EQUITY_OVERVIEW_SCAN_SQL = f"""
WITH r AS (
  SELECT DISTINCT response_id, entity, http_status, body,
         CASE WHEN body IS NOT NULL AND {_IS_OBJECT_SQL} THEN json_keys(body) END AS keys
  FROM api_responses WHERE kind = 'equity_overview')
SELECT response_id, entity AS symbol, CAST(i AS INTEGER) AS pos, keys[i] AS field,
       json_extract_string(body, '$."' || keys[i] || '"') AS value
FROM r, unnest(generate_series(1, len(keys))) AS t(i)
WHERE http_status = 200 AND len(keys) > 0 AND NOT list_contains(keys, 'Error Message')
  AND NOT list_contains(keys, 'Note')
"""

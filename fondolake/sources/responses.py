"""Stored API responses: triage and typed scans.

``api_responses`` holds one row per stored call to the market API or the fund
provider. Replayed rows share a ``response_id``; scans that emit one row per
response de-duplicate on it, while "latest per entity" picks are idempotent and
need no de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondolake.functions.columns import latest_by, parse_float

MARKET_KINDS = ("equity_overview", "crypto_daily", "fx_rate")
PROVIDER_KINDS = ("fund_catalog", "fund_series")
# HTTP statuses of the provider that are worth asking again.
PROVIDER_RETRY_STATUSES = (404, 503)

CRYPTO_SERIES_KEY = "Time Series (Digital Currency Daily)"
FX_KEY = "Realtime Currency Exchange Rate"


def body_keys(body: Column) -> Column:
    """Top-level keys of a JSON object body, in text order; null when not an object."""
    return F.json_object_keys(body)


def is_usable(df_http_status: Column, body: Column) -> Column:
    """Status 200 and a non-empty JSON object without ``Error Message`` or ``Note``."""
    keys = body_keys(body)
    return (
        (df_http_status == 200)
        & keys.isNotNull()
        & (F.size(keys) > 0)
        & ~F.array_contains(keys, "Error Message")
        & ~F.array_contains(keys, "Note")
    ).eqNullSafe(True)


def triage(responses: DataFrame) -> DataFrame:
    """Outcome per distinct response: ``usable``, ``retry`` or ``fatal``.

    Transport errors, market-API HTTP errors, provider 404/503 and rate-limit
    notes are worth a retry; other HTTP errors, bodies that are not a non-empty
    JSON object and ``Error Message`` bodies are fatal.
    """
    keys = body_keys(F.col("body"))
    status = F.col("http_status")
    not_ok = status.isNull() | (status != 200)
    is_market = F.col("kind").isin(*MARKET_KINDS)
    is_provider = F.col("kind").isin(*PROVIDER_KINDS)
    has_note = F.coalesce(F.array_contains(keys, "Note"), F.lit(False))
    has_error = F.coalesce(F.array_contains(keys, "Error Message"), F.lit(False))
    outcome_reason = (
        F.when(F.col("transport_error").isNotNull(),
               F.struct(F.lit("retry").alias("o"), F.concat(F.lit("transport error: "), F.col("transport_error")).alias("r")))
        .when(not_ok & is_market,
              F.struct(F.lit("retry").alias("o"), F.concat(F.lit("market API HTTP "), F.coalesce(status.cast("string"), F.lit("no status"))).alias("r")))
        .when(is_provider & status.isin(*PROVIDER_RETRY_STATUSES),
              F.struct(F.lit("retry").alias("o"), F.concat(F.lit("provider HTTP "), status.cast("string")).alias("r")))
        .when(has_note, F.struct(F.lit("retry").alias("o"), F.lit("rate limit note").alias("r")))
        .when(not_ok, F.struct(F.lit("fatal").alias("o"), F.concat(F.lit("HTTP "), F.coalesce(status.cast("string"), F.lit("no status"))).alias("r")))
        .when(F.col("body").isNull() | (F.col("body") == ""), F.struct(F.lit("fatal").alias("o"), F.lit("empty body").alias("r")))
        .when(keys.isNull(), F.struct(F.lit("fatal").alias("o"), F.lit("body is not a JSON object").alias("r")))
        .when(F.size(keys) == 0, F.struct(F.lit("fatal").alias("o"), F.lit("empty JSON object").alias("r")))
        .when(has_error, F.struct(F.lit("fatal").alias("o"), F.lit("error message").alias("r")))
        .otherwise(F.struct(F.lit("usable").alias("o"), F.lit("ok").alias("r")))
    )
    # Replayed rows are copies, so they are dropped once only the narrow outcome is left to move.
    judged = responses.select("response_id", "kind", "entity", "fetched_at", outcome_reason.alias("judged"))
    return judged.dropDuplicates(["response_id"]).select(
        "response_id", "kind", "entity", "fetched_at", F.col("judged.o").alias("outcome"), F.col("judged.r").alias("reason"))


def refetch_list(triaged: DataFrame) -> DataFrame:
    """Distinct (kind, entity) with a retry outcome: the calls to make again."""
    return triaged.filter(F.col("outcome") == "retry").select("kind", "entity").distinct()


def usable_responses(responses: DataFrame, kind: str | None = None) -> DataFrame:
    r = responses
    if kind is not None:
        r = r.filter(F.col("kind") == kind)
    return r.filter(is_usable(F.col("http_status"), F.col("body")))


def latest_usable(responses: DataFrame, kind: str | None = None) -> DataFrame:
    """Latest usable response per ``(kind, entity)``: greatest fetched_at, then response_id."""
    r = usable_responses(responses, kind).select(
        "kind", "entity", "response_id", "fetched_at", "body")
    return latest_by(r, ["kind", "entity"], ["fetched_at", "response_id"])


# ---------------------------------------------------------------- equity overview

def overview_fields(body: Column) -> Column:
    """Body as an ordered ``MAP<STRING, VARIANT>`` keeping each value's JSON type."""
    return F.from_json(body, "map<string,variant>")


def variant_text(v: Column) -> Column:
    """String value unchanged; other JSON values as their JSON text; JSON null as null."""
    return F.variant_get(v, "$", "string")


def latest_overviews(responses: DataFrame) -> DataFrame:
    """Latest usable equity overview per ticker.

    Columns: symbol, response_id, fetched_at, fields (``MAP<STRING,VARIANT>``) and
    text (``MAP<STRING,STRING>``, each value as text).
    """
    return overviews_of(latest_usable(responses, "equity_overview"))


def overviews_of(latest: DataFrame) -> DataFrame:
    """Parsed overview fields of latest usable responses (see ``latest_overviews``)."""
    return latest.select(
        F.col("entity").alias("symbol"), "response_id", "fetched_at",
        overview_fields(F.col("body")).alias("fields"),
    ).withColumn(
        "text", F.expr("transform_values(fields, (k, v) -> variant_get(v, '$', 'string'))")
    )


def field_text(name: str) -> Column:
    """A named overview field as text (null when absent)."""
    return F.try_element_at(F.col("text"), F.lit(name))


def equity_overview_scan(responses: DataFrame) -> DataFrame:
    """Each usable overview body as ordered ``(pos, field, value)`` rows."""
    r = (usable_responses(responses, "equity_overview")
         .select("response_id", "entity", "body")
         .dropDuplicates(["response_id"]))
    return r.select(
        "response_id", F.col("entity").alias("symbol"),
        F.posexplode(overview_fields(F.col("body"))),
    ).select(
        "response_id", "symbol",
        (F.col("pos") + 1).cast("int").alias("pos"),
        F.col("key").alias("field"),
        variant_text(F.col("value")).alias("value"),
    )


# ---------------------------------------------------------------- crypto and FX

CRYPTO_SCHEMA = (
    "struct<`Meta Data`: map<string,string>, "
    "`Time Series (Digital Currency Daily)`: map<string, map<string,string>>>"
)
FX_SCHEMA = "struct<`Realtime Currency Exchange Rate`: map<string,string>>"

# Field names inside a daily bar, in API order.
BAR_FIELDS = (
    ("open", "1. open"),
    ("high", "2. high"),
    ("low", "3. low"),
    ("close", "4. close"),
    ("volume", "5. volume"),
    ("market_cap", "6. market cap (USD)"),
)


def crypto_bars(responses: DataFrame) -> DataFrame:
    """Every daily bar of every stored series with a non-empty daily object.

    One row per response and day key, before choosing among responses.
    """
    parsed = (responses
              .filter((F.col("kind") == "crypto_daily") & (F.col("http_status") == 200))
              .select("response_id", "entity", "fetched_at",
                      F.from_json("body", CRYPTO_SCHEMA).alias("j")))
    series = F.col("j").getField(CRYPTO_SERIES_KEY)
    meta = F.col("j").getField("Meta Data")
    with_series = parsed.filter(series.isNotNull() & (F.size(series) > 0))
    exploded = with_series.select(
        "response_id", F.col("entity").alias("symbol"), "fetched_at",
        F.try_element_at(meta, F.lit("3. Digital Currency Name")).alias("name"),
        F.try_element_at(meta, F.lit("4. Market Code")).alias("market"),
        F.try_element_at(meta, F.lit("5. Market Name")).alias("market_name"),
        F.try_element_at(meta, F.lit("6. Last Refreshed")).alias("refreshed"),
        F.try_element_at(meta, F.lit("7. Time Zone")).alias("time_zone"),
        F.explode(series).alias("day_key", "bar"),
    )
    cols = [parse_float(F.try_element_at(F.col("bar"), F.lit(k))).alias(n) for n, k in BAR_FIELDS]
    return exploded.select(
        "symbol", "response_id", "fetched_at", "name", "market", "market_name", "refreshed",
        "time_zone", F.try_to_date(F.col("day_key"), "yyyy-MM-dd").alias("day"), *cols,
    ).filter(F.col("day").isNotNull())


def crypto_daily_scan(responses: DataFrame) -> DataFrame:
    """One bar per symbol and day, from the latest response holding that day."""
    bars = crypto_bars(responses)
    picked = latest_by(bars, ["symbol", "day"], ["fetched_at", "response_id"])
    return picked.select(
        "symbol", "day", "open", "high", "low", "close", "volume", "market_cap",
        "market", "refreshed", "response_id")


def crypto_latest_bar(responses: DataFrame, full: bool = False) -> DataFrame:
    """The bar with the greatest day per symbol; later responses win for that day.

    With ``full`` the series metadata of the chosen response is kept as well.
    """
    bars = crypto_bars(responses)
    picked = latest_by(bars, ["symbol"], ["day", "fetched_at", "response_id"])
    if full:
        return picked
    return picked.select("symbol", "day", "open", "high", "low", "close", "volume")


def _typed_quotes(responses: DataFrame) -> DataFrame:
    parsed = (responses
              .filter((F.col("kind") == "fx_rate") & (F.col("http_status") == 200))
              .select("response_id", "entity", "fetched_at",
                      F.from_json("body", FX_SCHEMA).getField(FX_KEY).alias("q"))
              .filter(F.col("q").isNotNull()))

    def q(key):
        return F.try_element_at(F.col("q"), F.lit(key))

    return parsed.select(
        F.col("entity").alias("pair"), "response_id", "fetched_at",
        q("1. From_Currency Code").alias("from_code"),
        q("2. From_Currency Name").alias("from_name"),
        q("3. To_Currency Code").alias("to_code"),
        q("4. To_Currency Name").alias("to_name"),
        parse_float(q("5. Exchange Rate")).alias("rate"),
        parse_float(q("8. Bid Price")).alias("bid"),
        parse_float(q("9. Ask Price")).alias("ask"),
        q("6. Last Refreshed").try_cast("timestamp_ntz").alias("refreshed"),
        q("7. Time Zone").alias("time_zone"),
    )


def fx_quote_scan(responses: DataFrame) -> DataFrame:
    """Every stored quote of every currency pair, replayed responses once."""
    return _typed_quotes(responses).dropDuplicates(["response_id"]).select(
        "response_id", "pair", "from_code", "from_name", "to_code", "to_name", "rate", "bid", "ask",
        "refreshed", "fetched_at")


def fx_latest_quotes(responses: DataFrame) -> DataFrame:
    """Latest quote per currency pair with typed rate, bid, ask and refresh time."""
    return latest_by(_typed_quotes(responses), ["pair"], ["fetched_at", "response_id"])


# ---------------------------------------------------------------- fund provider

CATALOG_SCHEMA = (
    "struct<data: array<struct<id: string, attributes: struct<name: string, symbol: string, "
    "category: string, currency: string, run: string, data_source: string>>>>"
)
SERIES_SCHEMA = (
    "struct<data: array<struct<id: string, attributes: struct<serie: string, name: string, "
    "symbol: string, last_day: struct<price: string, date: string>, total_assets: string, "
    "total_net_assets: string, fixed_management_fee: string, redemption_fee: string, "
    "shareholders: string>>>>"
)


def provider_catalog_scan(responses: DataFrame) -> DataFrame:
    """One row per provider fund id, from the latest catalog response listing it."""
    parsed = (responses
              .filter((F.col("kind") == "fund_catalog") & (F.col("http_status") == 200))
              .select("response_id", "fetched_at",
                      F.from_json("body", CATALOG_SCHEMA).getField("data").alias("data"))
              .filter(F.col("data").isNotNull()))
    entries = parsed.select("response_id", "fetched_at", F.posexplode("data").alias("p0", "e"))
    a = F.col("e.attributes")
    flat = entries.select(
        F.col("e.id").alias("provider_id"), "response_id", "fetched_at",
        (F.col("p0") + 1).cast("int").alias("pos"),
        (-F.col("p0")).alias("neg_pos"),
        a.getField("name").alias("name"), a.getField("symbol").alias("symbol"),
        a.getField("category").alias("category"), a.getField("currency").alias("currency"),
        a.getField("run").alias("run"), a.getField("data_source").alias("data_source"),
    ).filter(F.col("provider_id").isNotNull())
    picked = latest_by(flat, ["provider_id"], ["fetched_at", "response_id", "neg_pos"])
    return picked.select("provider_id", "response_id", "pos", "name", "symbol", "category",
                         "currency", "run", "data_source")


def provider_series_scan(responses: DataFrame) -> DataFrame:
    """Share series of each provider fund from its latest series response."""
    parsed = (responses
              .filter((F.col("kind") == "fund_series") & (F.col("http_status") == 200))
              .select("response_id", "entity", "fetched_at",
                      F.from_json("body", SERIES_SCHEMA).getField("data").alias("data"))
              .filter(F.col("data").isNotNull()))
    latest = latest_by(parsed, ["entity"], ["fetched_at", "response_id"])
    rows = latest.select(F.col("entity").alias("provider_id"), F.posexplode("data").alias("p0", "e"))
    a = F.col("e.attributes")
    return rows.select(
        "provider_id",
        (F.col("p0") + 1).cast("int").alias("pos"),
        a.getField("serie").alias("series"),
        a.getField("name").alias("name"),
        a.getField("symbol").alias("symbol"),
        parse_float(a.getField("last_day").getField("price")).alias("last_price"),
        F.try_to_date(a.getField("last_day").getField("date"), "yyyy-MM-dd").alias("last_date"),
        parse_float(a.getField("total_assets")).alias("total_assets"),
        parse_float(a.getField("total_net_assets")).alias("total_net_assets"),
        parse_float(a.getField("fixed_management_fee")).alias("management_fee"),
        parse_float(a.getField("redemption_fee")).alias("redemption_fee"),
        a.getField("shareholders").try_cast("bigint").alias("shareholders"),
    )

"""Exchange rates and digital currencies over time: values in pesos, daily bars of quotes, correlations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fondolake.operators.holdings import strip_ws
from fondolake.operators.markets import num
from fondolake.sources import responses as r

PESO = "CLP"
SYMBOLS_PER_BLOCK = 64


# ------------------------------------------------------------------ values in pesos

def overview_caps(responses: DataFrame) -> DataFrame:
    """Currency and market capitalisation that each stored overview states; replayed rows count once."""
    currency = strip_ws(r.field_text("Currency"))
    return r.overviews_of(r.usable_responses(responses, "equity_overview")).select(
        "response_id", "symbol", "fetched_at", F.upper(F.when(~currency.isin("", "None", "-"), currency)).alias("currency"),
        num("MarketCapitalization").alias("market_cap")).dropDuplicates(["response_id"])


def caps_in_pesos(caps: DataFrame, quotes: DataFrame) -> DataFrame:
    """Market capitalisations in pesos, at the last quote refreshed by the time the overview was fetched.

    Overviews and quotes are ordered within a day; where a day has no quote yet, the last one of the
    days before counts. So a currency that most tickers use is worked on by many tasks.
    """
    rates = quotes.filter((F.col("to_code") == PESO) & (F.col("rate") > 0) & F.col("refreshed").isNotNull()).select(
        F.col("from_code").alias("currency"), F.col("refreshed").alias("at"), F.struct("refreshed", "response_id", "rate").alias("quote"))
    events = caps.withColumn("at", F.col("fetched_at")).unionByName(rates, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    days_before = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("currency", "day").agg(F.max("quote").alias("last_quote")).select(
        "currency", "day", F.max("last_quote").over(days_before).alias("carried"))
    # Ordering by time alone makes the window end with the last event of the same time.
    so_far = F.max("quote").over(Window.partitionBy("currency", "day").orderBy("at"))
    valued = events.withColumn("so_far", so_far).filter("response_id is not null").join(carried, ["currency", "day"], "left")
    quote = F.when(F.col("currency").eqNullSafe(PESO), None).otherwise(F.coalesce("so_far", "carried"))
    rate = F.when(F.col("currency") == PESO, 1.0).otherwise(F.col("quote.rate"))
    return valued.withColumn("quote", quote).select(
        "response_id", "symbol", "fetched_at", "currency", "market_cap", F.col("quote.response_id").alias("quote_id"),
        rate.alias("rate"), (F.col("market_cap") * rate).alias("market_cap_clp"))


# ------------------------------------------------------------------ daily bars

def partial_bars(quotes: DataFrame) -> DataFrame:
    """First, last, greatest and smallest rate per pair and day of some distinct quotes, and their number."""
    quote = F.struct("refreshed", "response_id", "rate")
    return quotes.filter((F.col("rate") > 0) & F.col("refreshed").isNotNull()).groupBy(
        "pair", F.to_date("refreshed").alias("day")).agg(
        F.min(quote).alias("first"), F.max("rate").alias("high"), F.min("rate").alias("low"), F.max(quote).alias("last"),
        F.count("*").alias("quotes"))


def merged_bars(partial: DataFrame) -> DataFrame:
    """One bar per pair and day from the ``partial_bars`` of any number of sets of quotes."""
    return partial.groupBy("pair", "day").agg(
        F.min("first").getField("rate").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max("last").getField("rate").alias("close"), F.sum("quotes").alias("quotes"))


# ------------------------------------------------------------------ correlations

def _correlations(rows: pd.DataFrame) -> pd.DataFrame:
    """Correlations of the symbols of one block with those of another, or among each other in a single block."""
    table = rows.pivot(index=["block", "symbol"], columns="day", values="daily_return")
    blocks, symbols = (table.index.get_level_values(level).to_numpy() for level in ("block", "symbol"))
    values, (one, other) = table.to_numpy(), rows[["one", "other"]].iloc[0]
    found = []
    for i in np.flatnonzero(blocks == one):
        partners = np.flatnonzero((blocks == other) & ((symbols > symbols[i]) if one == other else True))
        days = ~np.isnan(values[i])
        theirs = values[partners][:, days]
        common = ~np.isnan(theirs)
        partners, theirs, common = (a[common.sum(axis=1) >= 2] for a in (partners, theirs, common))
        if not len(partners):
            continue
        sides = [np.where(common, side, np.nan) for side in (values[i][days], theirs)]
        moving = np.logical_and(*(np.nanmin(side, axis=1) < np.nanmax(side, axis=1) for side in sides))
        a, b = (np.nan_to_num(side - np.nanmean(side, axis=1, keepdims=True)) for side in sides)
        spread = np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
        correlation = np.divide((a * b).sum(axis=1), spread, out=np.full(len(partners), np.nan), where=moving & (spread > 0))
        found += [(min(symbols[i], symbols[j]), max(symbols[i], symbols[j]), n, c) for j, n, c in zip(
            partners, common.sum(axis=1), correlation.clip(-1, 1))]
    return pd.DataFrame(found, columns=["symbol_a", "symbol_b", "days", "correlation"])


def return_correlations(returns: DataFrame, symbols_per_block: int = SYMBOLS_PER_BLOCK) -> DataFrame:
    """Correlation of the daily returns of every two digital currencies over the days that both have.

    The symbols are dealt into blocks, and one task compares two blocks as matrices of symbols by days.
    That moves each return once per block; a join by day would make a row for every pair and day.
    """
    moves = returns.filter("daily_return is not null").select(
        "symbol", F.unix_date("day").alias("day"), "daily_return")
    blocks = max(1, math.ceil(moves.select("symbol").distinct().count() / symbols_per_block))
    dealt = moves.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(blocks))).withColumn(
        "facing", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    facing = dealt.select("block", F.least("block", "facing").alias("one"), F.greatest("block", "facing").alias("other"),
                          "symbol", "day", "daily_return")
    return facing.groupBy("one", "other").applyInPandas(
        _correlations, "symbol_a string, symbol_b string, days bigint, correlation double")

"""Comparisons among peers: brochures of one fund type, tickers of one sector, fees of two sources.

Ranks are taken over the distinct values of a group and joined back, so a group that holds
a large share of all rows is never sorted whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fondolake.functions.columns import earliest_by, latest_by
from fondolake.operators import markets as m
from fondolake.sources.responses import field_text

NO_SECTOR = ("", "NONE", "-")
CLOSED = ("Liquidado", "Fusionado")


def lower_median(value: str, where: str = "true"):
    """The middle value, and of two middle ones the smaller; nulls don't count."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {value}) FILTER (WHERE {where})")


def with_rank(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """1 plus the number of rows of the group with a greater value; null without a value."""
    counts = rows.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.count("*").alias("n"))
    above = Window.partitionBy(group).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(group, value, (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).alias(name))
    return rows.join(ranks, [group, value], "left")


def fund_peer_ranking(facts: DataFrame) -> DataFrame:
    """Each brochure's 12-month return ranked within its fund type, and the type's medians."""
    peers = facts.filter("fund_type is not null and return_12m is not null")
    types = peers.groupBy("fund_type").agg(F.count("*").alias("peers"), lower_median("return_12m").alias("median_return"),
                                           lower_median("management_fee").alias("median_fee"))
    return with_rank(peers, "fund_type", "return_12m", "return_rank").join(types, "fund_type").select(
        "doc_id", "rut", "series", "fund_type", "return_12m", "management_fee", "peers", "return_rank",
        "median_return", "median_fee")


def sector_members(overviews: DataFrame) -> DataFrame:
    """Sector, market capitalisation and price-to-earnings of every ticker that states a sector."""
    sector = F.upper(F.trim(field_text("Sector")))
    return overviews.select("symbol", sector.alias("sector"), m.num("MarketCapitalization").alias("market_cap"),
                            m.num("PERatio").alias("pe")).filter(~F.col("sector").isin(*NO_SECTOR))


def equity_sector_peers(members: DataFrame) -> DataFrame:
    """Each ticker's rank and share of its sector's capitalisation, and its price-to-earnings to the median."""
    sectors = members.groupBy("sector").agg(F.count("*").alias("tickers"), F.sum("market_cap").alias("total"),
                                            lower_median("pe", "pe > 0").alias("median_pe"))
    return with_rank(members, "sector", "market_cap", "cap_rank").join(sectors, "sector").select(
        "symbol", "sector", "market_cap", "pe", "tickers", "cap_rank",
        F.when(F.col("total") != 0, F.col("market_cap") / F.col("total")).alias("cap_share"), "median_pe",
        F.when(F.col("pe") > 0, F.col("pe") / F.col("median_pe")).alias("pe_to_median"))


def fund_fee_check(series: DataFrame, fund_ids: DataFrame, facts: DataFrame) -> DataFrame:
    """Fees of a fund series by the provider beside those that its brochures state."""
    def key(c):
        return F.lower(F.trim(c))

    listed = series.join(fund_ids.select("provider_id", F.trim("rut").alias("fund")).distinct(), "provider_id").select(
        "provider_id", "pos", "fund", key("series").alias("class"), F.col("management_fee").alias("provider_management_fee"),
        F.col("redemption_fee").alias("provider_redemption_fee"))
    stated = facts.select("doc_id", "rut", "series", F.trim("rut").alias("fund"), key("series").alias("class"),
                          F.col("management_fee").alias("brochure_management_fee"),
                          F.col("redemption_fee").alias("brochure_redemption_fee"))
    return listed.filter("fund <> '' and class <> ''").join(stated, ["fund", "class"]).select(
        "provider_id", "pos", "doc_id", "rut", "series", "provider_management_fee", "brochure_management_fee",
        "provider_redemption_fee", "brochure_redemption_fee")


def administrator_funds(registry: DataFrame, status: DataFrame, values: DataFrame) -> DataFrame:
    """Per administrator: its funds by status and the latest net assets of those that aren't closed.

    A fund belongs to the administrator that lists it first. ``values`` is the funds' value history.
    """
    funds = earliest_by(registry, ["rut"], ["page_id", "item_no"], ["admin_id"])
    assets = latest_by(values.filter("net_assets is not null"), ["rut"], ["day"], ["net_assets"])
    closed = F.coalesce(F.col("status").isin(*CLOSED), F.lit(False))
    counts = funds.join(status.select("rut", "status"), "rut", "left").join(assets, "rut", "left").groupBy("admin_id").agg(
        F.count("*").alias("funds"), F.count_if(F.col("status") == "Vigente").alias("active"), F.count_if(closed).alias("closed"),
        F.coalesce(F.sum(F.when(~closed, F.col("net_assets"))), F.lit(0.0)).alias("net_assets"))
    return counts.select("admin_id", "funds", "active", "closed", (F.col("funds") - F.col("active") - F.col("closed")).alias("unknown"),
                         "net_assets")


def with_market_share(administrators: DataFrame) -> DataFrame:
    """Each administrator's part of all net assets; null where there are none."""
    total = administrators.select(F.sum("net_assets")).scalar()
    return administrators.withColumn("market_share", F.try_divide("net_assets", total))

"""Holding lines, instrument classes, allocations and concentration per fund.

Per-fund aggregates are partial plus final aggregates; "first lines" and top-k
cuts use ranking windows with a row limit, which Spark applies on the map side
before the shuffle, so a fund holding a large share of all lines never gathers
more than the limit in one task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fondolake.functions import rules
from fondolake.functions.columns import computed_once, extract, first_rule, latest_by, parse_float, strip_ws

ALLOCATION_TOP = 15
BASIC_ALLOCATION_TOP = 10
FIRST_LINES = 5
DEFAULT_AS_OF = _dt.date(2024, 12, 31)
PERIOD_LOOKBACK_DAYS = 30


def amount_value(text: Column) -> Column:
    """Dots dropped, comma read as a point, then the last number (signs are lost)."""
    t = F.replace(F.replace(text, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    found = F.regexp_extract_all(t, F.lit(r"(\d+\.?\d*)"), 1)
    return F.try_element_at(found, F.lit(-1)).try_cast("double")


def percent_value(text: Column) -> Column:
    """The first signed percentage as a fraction; a comma is a decimal point."""
    pattern = r"(?U)(-?\d+(?:[.,]\d+)?)\s?%"
    m = F.when(text.contains("%"), extract(text, pattern))  # most cells have no percent sign
    return parse_float(F.replace(m, F.lit(","), F.lit("."))) / 100


def holdings_overlay(scan: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per fund and line number, the line of the best-ranked file (then the greater id).

    ``columns`` names what to keep of a line, by default everything.
    """
    return latest_by(scan, ["rut", "line_no"], ["source_rank", "file_id"], columns)


def overlay_errors(files: DataFrame, overlay: DataFrame) -> DataFrame:
    """One error row for each fund whose files yield no holding line."""
    funds = files.select("rut").distinct()
    return funds.join(overlay.select("rut").distinct(), "rut", "left_anti").select(
        "rut", F.lit("no holding lines in the fund's files").alias("error"))


def holdings_resolve(overlay: DataFrame, key: str = "rut", keep: Sequence[str] = ()) -> DataFrame:
    """Name, amount and percentage of each line through column and cell fallbacks.

    ``key`` names what the lines belong to: a fund, or ``file_id`` for single files.
    ``keep`` names further columns to pass on.
    """
    cells = F.col("cells")
    name_fallback = F.get(F.filter(F.transform(cells, strip_ws), lambda c: (F.length(c) > 10) & ~F.regexp_replace(
        c, r"[.,]", "").rlike(r"^\d+$")), 0)
    name = (F.when(F.col("has_instrument"), F.col("instrument"))
            .when(F.col("has_issuer"), F.col("issuer"))
            .otherwise(name_fallback))
    name = F.when(name != "", name)
    amounts = F.transform(cells, amount_value)
    nonzero = F.filter(amounts, lambda a: a.isNotNull() & (a != 0))
    col_amount = computed_once(amount_value(F.col("amount_cell")), lambda a: F.when(a != 0, a))
    amount = F.coalesce(col_amount, F.get(nonzero, 0), F.lit(0.0))
    pct = F.coalesce(percent_value(F.col("pct_cell")),
                     F.get(F.filter(F.transform(cells, percent_value), lambda p: p.isNotNull()), 0))
    return overlay.select(
        key, "line_no", name.alias("name"), amount.alias("amount"), pct.alias("percentage"),
        F.size(nonzero).cast("int").alias("numeric_cells"), *keep)


def instrument_class(name: Column) -> Column:
    n = F.lower(name)
    by_rule = first_rule(n, rules.INSTRUMENT_CLASS_RULES)
    return F.coalesce(by_rule, F.when(F.length(name) < 10, rules.SHORT_NAME_CLASS)
                      .when(name.rlike(r"\d"), rules.DATED_NAME_CLASS)
                      .otherwise(rules.OTHER_INSTRUMENT_CLASS))


def basic_class(name: Column) -> Column:
    return first_rule(F.lower(name), rules.BASIC_CLASS_RULES, rules.OTHER_INSTRUMENT_CLASS)


def investment_type(name: Column) -> Column:
    return first_rule(F.lower(name), rules.INVESTMENT_TYPE_RULES, rules.OTHER_INSTRUMENT_CLASS)


def named_lines(resolved: DataFrame) -> DataFrame:
    return resolved.filter(F.col("name").isNotNull())


def _fund_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("rut").agg(F.sum("amount").alias("total"), F.count("*").alias("lines_total"))


def _class_allocation(lines: DataFrame, cls: str) -> DataFrame:
    """Amount, line count and share per fund and class, for funds with a positive total."""
    totals = _fund_totals(lines).filter(F.col("total") > 0)
    per_class = lines.groupBy("rut", cls).agg(F.sum("amount").alias("amount"), F.count("*").alias("lines"))
    return per_class.join(totals, "rut").withColumn("share", F.col("amount") / F.col("total"))


def portfolio_allocation(classified: DataFrame, top: int | None = ALLOCATION_TOP) -> DataFrame:
    """Per fund and instrument class: amount, lines, share and first five line names.

    ``classified`` holds named lines with ``instrument_class`` and ``amount``.
    """
    alloc = _class_allocation(classified, "instrument_class")
    w_first = Window.partitionBy("rut", "instrument_class").orderBy("line_no")
    firsts = (classified.withColumn("rk", F.row_number().over(w_first))
              .filter(F.col("rk") <= FIRST_LINES)
              .groupBy("rut", "instrument_class")
              .agg(F.array_sort(F.collect_list(F.struct("line_no", "name"))).alias("fl")))
    out = alloc.join(firsts, ["rut", "instrument_class"], "left").select(
        "rut", "instrument_class", "amount", "lines", "share",
        F.transform("fl", lambda x: x["name"]).alias("first_lines"))
    if top is None:
        return out
    w = Window.partitionBy("rut").orderBy(F.col("share").desc(), F.col("instrument_class"))
    return out.withColumn("rk", F.row_number().over(w)).filter(F.col("rk") <= top).drop("rk")


def portfolio_allocation_basic(classified: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    alloc = _class_allocation(classified, "basic_class")
    w = Window.partitionBy("rut").orderBy(F.col("share").desc(), F.col("basic_class"))
    period = F.date_format(F.date_sub(F.lit(as_of).cast("date"), PERIOD_LOOKBACK_DAYS), "yyyy-MM")
    return (alloc.withColumn("rk", F.row_number().over(w)).filter(F.col("rk") <= BASIC_ALLOCATION_TOP)
            .select("rut", "basic_class", "share", "lines_total", period.alias("period")))


def holdings_quality(resolved: DataFrame, classified: DataFrame) -> DataFrame:
    """Score from class count, named lines and numeric cells (at most 13)."""
    classes = portfolio_allocation(classified, top=None).groupBy("rut").agg(F.count("*").alias("classes"))
    per_fund = resolved.groupBy("rut").agg(
        F.count_if(F.col("name").isNotNull()).alias("named"),
        F.sum("numeric_cells").alias("numeric"))
    j = per_fund.join(classes, "rut", "left").fillna(0, ["classes"])
    score = (F.least(F.lit(10), F.col("classes") * 2)
             + F.when(F.col("named") > 10, 2).otherwise(0)
             + F.when(F.col("numeric") > 5, 1).otherwise(0))
    return j.select("rut", F.col("classes").cast("bigint").alias("classes"), "named",
                    F.col("numeric").cast("bigint").alias("numeric"), score.cast("int").alias("score"))


def diversification_level(holdings: Column, top_weight: Column) -> Column:
    return (F.when((holdings > 15) & (top_weight < 0.2), "Alta")
            .when((holdings > 8) & (top_weight < 0.3), "Media")
            .otherwise("Baja"))


def fund_diversification(named: DataFrame) -> DataFrame:
    """Holding count, largest weight and level per fund, taken before any top-k cut."""
    agg = named.groupBy("rut").agg(F.count("*").alias("holdings"), F.sum("amount").alias("total"),
                                   F.max("amount").alias("top_amount")).filter(F.col("total") > 0)
    top = F.col("top_amount") / F.col("total")
    return agg.select("rut", "holdings", top.alias("top_weight"),
                      diversification_level(F.col("holdings"), top).alias("level"))

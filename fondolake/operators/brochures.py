"""Brochure facts from assembled document text.

Every rule is a column expression over the document's lines (the text split at
``\\n``), so extraction is one narrow projection per document with no shuffle.
"Line picks" filter the line array and take the first (or last) value in line
order, which keeps the first-match and last-match rules of each fact exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fondolake.functions import rules
from fondolake.functions.columns import comma_decimal, computed_once, contains_any, first_rule, parse_float
from fondolake.operators.composition import composition

# Share of the twelve scored fields needed for each confidence level.
CONFIDENCE_FIELDS = 12
HIGH_SHARE = 0.70
MEDIUM_SHARE = 0.40
RETURN_WINDOW = 10
TOP_HOLDINGS = 15
TOP_HOLDINGS_DETAIL = 20


def lines_of(text: Column) -> Column:
    """The text's lines as ``struct(i, raw, low)`` in order."""
    return F.transform(F.split(text, "\n"), lambda l, i: F.struct(
        i.alias("i"), l.alias("raw"), F.lower(l).alias("low")))


def with_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``_lines``: every line as ``struct(i, raw, low, windows)``.

    ``windows`` counts the return windows covering the line: a window opens at a
    returns heading and spans it and the next nine lines.
    """
    b = F.col("_base")

    def windows(l):
        start = F.greatest(l["i"] - (RETURN_WINDOW - 1), F.lit(0))
        return F.size(F.filter(F.slice(b, start + 1, l["i"] - start + 1),
                               lambda x: contains_any(x["low"], rules.RETURNS_WINDOW_WORDS)))

    lines = F.transform(b, lambda l: F.struct(
        l["i"].alias("i"), l["raw"].alias("raw"), l["low"].alias("low"), windows(l).cast("int").alias("windows")))
    return docs.withColumn("_base", lines_of(F.col(text))).withColumn("_lines", lines).drop("_base")


def first_value(lines: Column, value) -> Column:
    """The first non-null ``value(line)`` in line order."""
    return F.get(F.filter(F.transform(lines, value), lambda v: v.isNotNull()), 0)


def last_value(lines: Column, value) -> Column:
    return F.try_element_at(F.filter(F.transform(lines, value), lambda v: v.isNotNull()), F.lit(-1))


def _rx(c: Column, pattern: str, group: int = 1) -> Column:
    """Regex group, null when the pattern does not match."""
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


# ------------------------------------------------------------------ single facts

def fund_type(text: Column) -> Column:
    return first_rule(F.lower(text), rules.FUND_TYPE_RULES)


RISK_SCALE = r"(?<![\p{L}\p{N}_])R[1-7](?![\p{L}\p{N}_])"


def risk_scale(text: Column) -> Column:
    return _rx(text, RISK_SCALE, 0)


def risk_level(text: Column) -> Column:
    digit = F.substring(risk_scale(text), 2, 1).cast("int")
    by_scale = F.when(digit <= 2, "Bajo").when(digit <= 4, "Medio").when(digit <= 7, "Alto")
    return F.coalesce(by_scale, first_rule(F.lower(text), rules.RISK_KEYWORD_RULES))


def _profile_line(lines: Column) -> Column:
    return first_value(lines, lambda l: F.when(contains_any(l["low"], rules.PROFILE_LINE_WORDS), l["low"]))


def investor_profile(lines: Column) -> Column:
    return computed_once(_profile_line(lines), lambda line: first_rule(
        line, [(profile, words) for profile, _, words in rules.PROFILE_RULES]))


def tolerance(text: Column, lines: Column) -> Column:
    implied = computed_once(_profile_line(lines), lambda line: first_rule(
        line, [(tol, words) for _, tol, words in rules.PROFILE_RULES]))
    return F.coalesce(implied, first_rule(F.lower(text), rules.TOLERANCE_RULES))


def _horizon_of_line(low: Column) -> Column:
    months_n = _rx(low, r"(?U)(\d+)\s*meses").try_cast("int")
    years_n = _rx(low, r"(?U)(\d+)\s*años?").try_cast("int")
    keyword = (F.when(low.contains("corto plazo"), F.struct(F.lit("Corto Plazo").alias("label"), F.lit(12).alias("months")))
               .when(low.contains("mediano plazo") | low.contains("medio plazo"),
                     F.struct(F.lit("Mediano Plazo").alias("label"), F.lit(24).alias("months")))
               .when(low.contains("largo plazo"), F.struct(F.lit("Largo Plazo").alias("label"), F.lit(60).alias("months"))))
    by_months = F.struct(
        F.when(months_n < 12, "Corto Plazo").when(months_n <= 36, "Mediano Plazo").otherwise("Largo Plazo").alias("label"),
        months_n.alias("months"))
    by_years = F.struct(
        F.when(years_n <= 1, "Corto Plazo").when(years_n <= 3, "Mediano Plazo").otherwise("Largo Plazo").alias("label"),
        (years_n * 12).alias("months"))
    value = F.when(months_n.isNotNull(), by_months).when(years_n.isNotNull(), by_years).otherwise(keyword)
    return F.struct(value["label"].alias("label"), value["months"].alias("months"),
                    keyword.isNotNull().alias("by_keyword"))


def horizon(lines: Column) -> Column:
    """struct(label, months, by_keyword) from the first horizon line that yields a label."""
    return first_value(lines, lambda l: F.when(
        l["low"].contains(rules.HORIZON_LINE_WORD) & _horizon_of_line(l["low"])["label"].isNotNull(),
        _horizon_of_line(l["low"])))


def management_fee(lines: Column) -> Column:
    return first_value(lines, lambda l: F.when(
        contains_any(l["low"], rules.MANAGEMENT_FEE_WORDS),
        comma_decimal(_rx(l["raw"], r"(?U)(\d*[.,]?\d+)")) / 100))


def redemption_fee(lines: Column) -> Column:
    def value(l):
        v = comma_decimal(_rx(l["raw"], r"(?U)(\d+[.,]\d+)"))
        return F.when(contains_any(l["low"], rules.REDEMPTION_FEE_WORDS) & (v > 0), v / 100)
    return first_value(lines, value)


def redeemable(lines: Column) -> Column:
    def value(l):
        low = l["low"]
        blocked = low.contains("rescatable") & contains_any(low, rules.NOT_REDEEMABLE_WORDS)
        return F.when(contains_any(low, rules.REDEEMABLE_WORDS), ~blocked)
    return first_value(lines, value)


def redeem_days(lines: Column) -> Column:
    return first_value(lines, lambda l: F.when(
        contains_any(l["low"], rules.REDEEM_DAYS_WORDS),
        _rx(l["low"], r"(?U)(\d+)\s*días?").try_cast("int")))


def duration(lines: Column) -> Column:
    def value(l):
        low = l["low"]
        trigger = contains_any(low, rules.DURATION_WORDS)
        years = _rx(low, r"(?U)(\d+)\s*años?")
        months = _rx(low, r"(?U)(\d+)\s*meses")
        return (F.when(trigger & years.isNotNull(), F.concat(years, F.lit(" años")))
                .when(trigger & months.isNotNull(), F.concat(months, F.lit(" meses")))
                .when(~trigger & contains_any(low, rules.INDEFINITE_WORDS), F.lit("Indefinido")))
    return first_value(lines, value)


NUMBER = r"(\d+(?:[.,]\d+)*)"
# Ways to state an amount, the most specific first: currency, pattern and factor.
MINIMUM_FORMS = (
    ("USD", rf"(?:us\$|usd|d[oó]lares)[\s:]*{NUMBER}", 1),
    ("USD", rf"{NUMBER}\s*(?:us\$|usd|d[oó]lar)", 1),
    ("UF", rf"\buf[\s:.]*{NUMBER}", 1),
    ("UF", rf"{NUMBER}\s*uf\b", 1),
    ("CLP", rf"{NUMBER}\s*mill[oó]n", 1_000_000),
    ("CLP", rf"{NUMBER}\s*mil\b", 1_000),
    ("CLP", rf"(?:\$|\bclp)\s*{NUMBER}", 1),
    ("CLP", rf"{NUMBER}\s*(?:peso|clp)", 1),
)
# A mark before exactly three digits groups thousands; any other is the decimal mark.
GROUPING = r"[.,](?=\d{3}(?!\d))"


def _money(value: Column, currency: str) -> Column:
    if currency == "UF":
        text = F.replace(F.format_number(value, 2), F.lit(","), F.lit(""))
    else:
        text = F.concat(F.lit("$"), F.format_number(value, 0 if currency == "CLP" else 2))
    return F.concat(text, F.lit(f" {currency}"))


def minimum_investment(lines: Column) -> Column:
    """struct(value, currency, display) from the first trigger line that, with the next three lines, states an amount."""
    def amount(text, currency, pattern, factor):
        number = F.regexp_replace(F.regexp_extract(text, f"(?U){pattern}", 1), GROUPING, "")
        value = computed_once(number, lambda digits: comma_decimal(digits) * factor)
        return computed_once(value, lambda v: F.when(v > 0, F.struct(
            v.alias("value"), F.lit(currency).alias("currency"), _money(v, currency).alias("display"))))

    def stated(l):
        text = F.lower(F.array_join(F.transform(F.slice(lines, l["i"] + 1, F.lit(4)), lambda x: x["raw"]), " "))
        return F.when(contains_any(l["low"], rules.MINIMUM_WORDS),
                      computed_once(text, lambda t: F.coalesce(*(amount(t, *form) for form in MINIMUM_FORMS))))

    return first_value(lines, stated)


RETURN_PATTERNS = (
    ("return_12m", r"(?iU)1\s+año\s+(-?\d*[.,]?\d+)\s*%"),
    ("return_24m", r"(?iU)2\s+años?\s+(-?\d*[.,]?\d+)\s*%"),
    ("return_36m", r"(?iU)[35]\s+años?\s+(-?\d*[.,]?\d+)\s*%"),
)


def returns(lines: Column) -> Column:
    """struct(return_12m, return_24m, return_36m, matches) over ``with_lines`` lines.

    Lines opening a window cover themselves and the next nine lines; the last
    match in window order wins, which is the match on the last covered line.
    ``matches`` counts matches once per covering window.
    """
    def value_of(pattern):
        def value(l):
            return F.when(l["windows"] > 0, computed_once(_rx(l["raw"], pattern), comma_decimal) / 100)
        return value

    def coverage_of(pattern):
        def cover(l):
            return F.when((l["windows"] > 0) & l["raw"].rlike(pattern), l["windows"]).otherwise(F.lit(0))
        return cover

    fields = []
    count = F.lit(0)
    for name, pattern in RETURN_PATTERNS:
        fields.append(last_value(lines, value_of(pattern)).alias(name))
        count = count + F.aggregate(F.transform(lines, coverage_of(pattern)), F.lit(0),
                                    lambda acc, x: acc + x)
    return F.struct(*fields, count.alias("matches"))


NET_ASSETS = r"([A-Z]{3})?(?U:\s*)\$?(?U:\s*)([\d.,]+)"


def net_assets(lines: Column) -> Column:
    """struct(value, currency) from the first net-assets line whose amount parses."""
    def value(l):
        digits = F.regexp_replace(_rx(l["raw"], NET_ASSETS, 2), r"[.,]", "")
        amount = parse_float(digits)
        cur = F.coalesce(_rx(l["raw"], NET_ASSETS, 1), F.lit("CLP"))
        cur = F.when(cur == "", "CLP").otherwise(cur)
        return F.when(contains_any(l["low"], rules.NET_ASSETS_WORDS) & amount.isNotNull(),
                      F.struct(amount.alias("value"), cur.alias("currency")))
    return first_value(lines, value)


# ------------------------------------------------------------------ holdings

def asset_category(name: Column) -> Column:
    return first_rule(F.lower(name), rules.ASSET_CATEGORY_RULES, rules.ASSET_CATEGORY_DEFAULT)


def top_by_weight(holdings: Column, k: int) -> Column:
    """Stable sort by weight, descending, then the first ``k``."""
    keyed = F.transform(holdings, lambda h: F.struct((-h["weight"]).alias("w"), h["line_no"].alias("o"), h.alias("h")))
    return F.slice(F.transform(F.array_sort(keyed), lambda x: x["h"]), 1, k)


# ------------------------------------------------------------------ all facts

def brochure_facts(docs: DataFrame) -> DataFrame:
    """Every brochure fact in one projection over assembled documents.

    Input columns: doc_id, text (plus any others, which are kept).
    """
    d = with_lines(docs)
    L, T = F.col("_lines"), F.col("text")
    d = d.select(
        "*",
        fund_type(T).alias("fund_type"),
        risk_scale(T).alias("risk_scale"),
        risk_level(T).alias("risk_level"),
        tolerance(T, L).alias("tolerance"),
        investor_profile(L).alias("investor_profile"),
        horizon(L).alias("_horizon"),
        management_fee(L).alias("management_fee"),
        redemption_fee(L).alias("redemption_fee"),
        redeemable(L).alias("redeemable"),
        redeem_days(L).alias("redeem_days"),
        duration(L).alias("duration"),
        minimum_investment(L).alias("_minimum"),
        returns(L).alias("_returns"),
        net_assets(L).alias("_net_assets"),
        composition(L).alias("holdings"),
        first_rule(F.lower(T), rules.TOLERANCE_RULES).alias("_tolerance_keyword"),
    )
    d = d.select(
        *[c for c in d.columns if not c.startswith("_")],
        F.col("_horizon.label").alias("horizon"),
        F.col("_horizon.months").alias("horizon_months"),
        F.col("_minimum.value").alias("minimum_value"),
        F.col("_minimum.currency").alias("minimum_currency"),
        F.col("_minimum.display").alias("minimum_display"),
        F.col("_returns.return_12m").alias("return_12m"),
        F.col("_returns.return_24m").alias("return_24m"),
        F.col("_returns.return_36m").alias("return_36m"),
        F.col("_net_assets.value").alias("net_assets"),
        F.col("_net_assets.currency").alias("net_assets_currency"),
        _hits().alias("hits"),
    )
    share = F.col("hits") / CONFIDENCE_FIELDS
    return d.withColumn(
        "confidence", F.when(share >= HIGH_SHARE, "high").when(share >= MEDIUM_SHARE, "medium").otherwise("low")
    ).withColumn(
        "top_holdings", top_by_weight(F.col("holdings"), TOP_HOLDINGS)
    ).withColumn(
        "holdings_detail", F.transform(top_by_weight(F.col("holdings"), TOP_HOLDINGS_DETAIL), lambda h: F.struct(
            h["line_no"].alias("line_no"), h["name"].alias("name"), h["weight"].alias("weight"),
            asset_category(h["name"]).alias("category")))
    )


def _flag(c: Column) -> Column:
    return F.when(c.isNotNull(), 1).otherwise(0)


def _hits() -> Column:
    """Extraction hits: one per fact found; returns count once per match and window."""
    return (_flag(F.col("fund_type")) + _flag(F.col("risk_level"))
            + _flag(F.col("_tolerance_keyword")) + _flag(F.col("investor_profile"))
            + F.when(F.col("_horizon.by_keyword"), 1).otherwise(0)
            + _flag(F.col("management_fee")) + _flag(F.col("redemption_fee"))
            + _flag(F.col("redeemable")) + _flag(F.col("redeem_days")) + _flag(F.col("duration"))
            + _flag(F.col("_minimum")) + F.col("_returns.matches") + _flag(F.col("_net_assets"))
            + F.when(F.size("holdings") > 0, 1).otherwise(0)).cast("int")


# ------------------------------------------------------------------ derived tables

def holdings_rows(facts: DataFrame) -> DataFrame:
    """One row per extracted brochure holding with its category.

    The outer form of explode keeps Spark from testing the extracted array for emptiness
    first, which would extract it again.
    """
    return facts.select("doc_id", "rut", "series", F.posexplode_outer("holdings").alias("pos", "h")).filter("h is not null").select(
        "doc_id", "rut", "series", (F.col("pos") + 1).cast("int").alias("pos"),
        F.col("h.line_no").alias("line_no"), F.col("h.name").alias("name"),
        F.col("h.weight").alias("weight"), asset_category(F.col("h.name")).alias("category"))


def top_holdings(facts: DataFrame) -> DataFrame:
    """The 15 largest holdings per brochure, and the 20 largest with category."""
    rows = holdings_rows(facts)
    w = Window.partitionBy("doc_id").orderBy(F.col("weight").desc(), F.col("line_no"))
    ranked = rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= TOP_HOLDINGS_DETAIL)
    return ranked.select("doc_id", "rank", "name", "weight", "category",
                         (F.col("rank") <= TOP_HOLDINGS).alias("in_top15"))


def asset_mix(facts: DataFrame) -> DataFrame:
    """Per fund: the holding weights of one brochure summed into fixed income, equity and other.

    Funds have a brochure for each series, which list the same portfolio. The one with
    the most extracted facts counts, and of equal ones the lowest ``doc_id``.
    """
    listed = facts.filter(F.size("holdings") > 0).select("doc_id", "rut", "series", "holdings", "hits")
    best = listed.groupBy("rut").agg(F.min_by(F.struct("doc_id", "series", "holdings"),
                                              F.struct(-F.col("hits"), "doc_id")).alias("best"))
    rows = holdings_rows(best.select("rut", "best.*"))
    cls = first_rule(F.lower(F.col("name")), rules.ASSET_MIX_RULES, rules.ASSET_MIX_DEFAULT)
    c = rows.withColumn("mix", cls)
    return c.groupBy("rut").agg(
        F.sum(F.when(F.col("mix") == "renta_fija", F.col("weight")).otherwise(0.0)).alias("renta_fija"),
        F.sum(F.when(F.col("mix") == "renta_variable", F.col("weight")).otherwise(0.0)).alias("renta_variable"),
        F.sum(F.when(F.col("mix") == "otros", F.col("weight")).otherwise(0.0)).alias("otros"),
        F.count("*").alias("holdings"))


COVERAGE_FIELDS = ("fund_type", "risk_level", "risk_scale", "horizon", "management_fee",
                   "redemption_fee", "return_12m", "return_24m", "return_36m", "net_assets",
                   "holdings", "holdings_detail")


def field_coverage(facts: DataFrame) -> DataFrame:
    """Fill rate of the twelve scored fields: per document, per field and overall mean.

    Null, empty text and empty lists count as unfilled. Rows with ``level``
    ``document`` give one document's rate, ``field`` one field's rate across
    documents, and ``overall`` the mean of the field rates.
    """
    def filled(name):
        c = F.col(name)
        if name.startswith("holdings"):
            return F.when(F.size(c) > 0, 1).otherwise(0)
        dtype = dict(facts.dtypes)[name]
        if dtype == "string":
            return F.when(c.isNotNull() & (c != ""), 1).otherwise(0)
        return F.when(c.isNotNull(), 1).otherwise(0)

    long = facts.select("doc_id", F.explode(F.array(*[
        F.struct(F.lit(n).alias("field"), filled(n).alias("filled")) for n in COVERAGE_FIELDS])).alias("f")
    ).select("doc_id", "f.field", "f.filled")
    per_doc = long.groupBy("doc_id").agg(F.avg("filled").alias("fill_rate")).select(
        F.lit("document").alias("level"), F.col("doc_id").cast("string").alias("key"), "fill_rate")
    per_field = long.groupBy("field").agg(F.avg("filled").alias("fill_rate"))
    overall = per_field.agg(F.avg("fill_rate").alias("fill_rate")).select(
        F.lit("overall").alias("level"), F.lit("mean").alias("key"), "fill_rate")
    return per_doc.unionByName(per_field.select(F.lit("field").alias("level"), F.col("field").alias("key"), "fill_rate")) \
        .unionByName(overall)

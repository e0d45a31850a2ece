"""The holdings that a brochure lists, told apart from its returns, fees and totals.

A brochure lists its holdings under a heading, one per line, up to a total. Tables differ in
their columns: name and share; name, amount and share; or name and share without a percent
sign, where the heading has it. Other lines with percentages stand around the list, and page
footers and notices inside it, so every line is judged by how it begins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fondolake.functions.columns import comma_decimal, computed_once

HEADING = (r"(?iU)^\s*(composici[oó]n|cartera de inversi|distribuci[oó]n de (la )?cartera"
           r"|principales (activos|instrumentos|inversiones|posiciones)|instrumentos?\b.*%)\D*$")
TOTAL = r"(?iU)^\s*(sub-?)?total\b"
# How lines begin that state a return, a fee or another figure of the fund itself.
FUND_FIGURE = (r"(?iU)^\s*(\d+\s*(años?|mes(es)?|d[ií]as?)\b|rentabilidad|retorno|tac\b|remuneraci[oó]n|comisi[oó]n"
               r"|gastos?\b|iva\b|patrimonio|duraci[oó]n|volatilidad|benchmark)")
# Up to the first letter of a line, in the only way there is, so that lines that don't match are soon given up.
TO_LETTER = r"[^\p{L}\n\r\x85\u2028\u2029]*+\p{L}"
SHARE = r"(\d{1,3}(?:[.,]\d+)?)\s*%\s*$"
NAMED_SHARE = rf"(?U)^\s*({TO_LETTER}.*?)[\s:]+" + SHARE
NAMED_AMOUNT = rf"(?U)^\s*({TO_LETTER}.*?)[\s:]+[\d.,]+\s+" + SHARE
GROUPED_AMOUNT = r"(?U)\p{L}.*\s(\d{1,3}([.,]\d{3})+|\d{5,})([.,]\d+)?\s+" + SHARE


def _table_lines(lines: Column, heading: Column) -> Column:
    """The lines from the heading to the total; without a heading, all lines."""
    body = F.slice(lines, F.coalesce(heading["i"], F.lit(-1)) + 2, F.size(lines) + 1)
    total = F.get(F.filter(F.transform(body, lambda l: F.when(l["raw"].rlike(TOTAL), l["i"])), lambda i: i.isNotNull()), 0)
    return computed_once(total, lambda end: F.filter(body, lambda l: end.isNull() | (l["i"] < end)))


def _shares(lines: Column, heading: Column) -> Column:
    """The table's lines that state a share, with the percent sign that the heading may state for all."""
    def signed(l):
        bare = heading["raw"].contains("%") & ~l["raw"].contains("%") & l["raw"].rlike(r"(?U)\s\d{1,3}[.,]\d+\s*$")
        return F.struct(l["i"].alias("i"), F.when(bare, F.concat(l["raw"], F.lit("%"))).otherwise(l["raw"]).alias("raw"))

    return F.filter(F.transform(_table_lines(lines, heading), signed),
                    lambda l: l["raw"].contains("%") & ~l["raw"].rlike(FUND_FIGURE))


def _holding(line: Column, amounts: Column) -> Column:
    def part(group):
        with_amount = F.when(amounts, F.regexp_extract(line["raw"], NAMED_AMOUNT, group))
        return computed_once(with_amount, lambda found: F.when(found != "", found).otherwise(
            F.regexp_extract(line["raw"], NAMED_SHARE, group)))

    return F.struct(line["i"].alias("line_no"), F.regexp_replace(part(1), r"(?U)\s+", " ").alias("name"),
                    (computed_once(part(2), comma_decimal) / 100).alias("weight"))


def composition(lines: Column) -> Column:
    """An array of ``line_no``, ``name`` and ``weight`` (a fraction) in line order.

    ``lines`` is an array of lines with their number ``i`` and text ``raw``.
    """
    heading = F.get(F.filter(lines, lambda l: l["raw"].rlike(HEADING)), 0)
    shares = computed_once(heading, lambda head: _shares(lines, head))
    held = computed_once(shares, lambda table: computed_once(F.exists(table, lambda l: l["raw"].rlike(GROUPED_AMOUNT)),
                                             lambda amounts: F.transform(table, lambda l: _holding(l, amounts))))
    return F.filter(held, lambda h: (F.length(h["name"]) > 1) & (h["weight"] > 0) & (h["weight"] <= 1))

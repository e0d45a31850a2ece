"""Shared column expressions.

Everything here builds JVM-side Catalyst expressions, so the jobs that use them
stay inside whole-stage code generation. Patterns use Java regex; ``(?U)`` makes
``\\s``, ``\\d`` and ``\\w`` Unicode-aware so that no-break spaces and accented
letters behave as in the source documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number as Python's float() reads it (sign, digits, optional
# fraction, optional exponent, surrounding white space allowed).
FLOAT_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# The characters that ``\\s`` stands for in a Unicode-aware pattern.
WHITE_SPACE = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def parse_float(text: Column) -> Column:
    """Text to double when it is a plain decimal number, else null.

    Spark's cast also accepts forms such as ``1d`` or ``nan``; the guard keeps
    only what a strict number reader accepts.
    """
    return F.when(text.rlike(FLOAT_PATTERN), F.trim(text).try_cast("double"))


def overview_number(text: Column) -> Column:
    """A market-API field value as a number.

    ``,``, ``$`` and ``%`` are removed; the value is divided by 100 only when it
    carried ``%``. Placeholders (``None``, ``-``), dates and other text give null.
    """
    cleaned = F.regexp_replace(text, r"[,$%]", "")
    value = parse_float(cleaned)
    return F.when(text.contains("%"), value / 100).otherwise(value)


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is read there."""
    return F.get(F.transform(F.array(value), use), 0)


def strip_ws(c: Column) -> Column:
    """Leading and trailing white space removed, Unicode-aware. Unlike a pattern, this looks only at the ends."""
    return F.trim(c, F.lit(WHITE_SPACE))


def nullif_empty(c: Column) -> Column:
    return F.when(c != "", c)


def extract(text: Column, pattern: str, group: int = 1) -> Column:
    """First regex match group, null (not ``''``) when there is no match."""
    return nullif_empty(F.regexp_extract(text, pattern, group))


def comma_decimal(text: Column) -> Column:
    """Number text with ``,`` as the decimal mark, as a double."""
    return parse_float(F.regexp_replace(text, ",", "."))


def european_number(text: Column) -> Column:
    """``1.234,56`` style: dots dropped, comma read as the decimal point."""
    return parse_float(F.regexp_replace(F.regexp_replace(text, r"\.", ""), ",", "."))


def contains_any(text: Column, words) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def first_rule(text: Column, rules, default=None) -> Column:
    """Ordered substring taxonomy: the label of the first rule whose words occur.

    ``rules`` is a sequence of ``(label, words)`` pairs tested in order.
    """
    expr = None
    for label, words in rules:
        cond = contains_any(text, words)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if default is not None:
        expr = expr.otherwise(F.lit(default))
    return expr


def strip_markup(html: Column) -> Column:
    """Page text without comments, scripts, styles and tags; common entities decoded.

    Tags are removed with no separator, so adjacent cells run together as a DOM
    text walk would join them.
    """
    t = F.regexp_replace(html, r"(?s)<!--.*?-->", "")
    t = F.regexp_replace(t, r"(?is)<script\b[^>]*>.*?</script\s*>", "")
    t = F.regexp_replace(t, r"(?is)<style\b[^>]*>.*?</style\s*>", "")
    t = F.regexp_replace(t, r"(?s)<[^>]*>", "")
    return decode_entities(t)


def decode_entities(t: Column) -> Column:
    for ent, ch in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'),
                    ("&#39;", "'"), ("&aacute;", "á"), ("&eacute;", "é"), ("&iacute;", "í"),
                    ("&oacute;", "ó"), ("&uacute;", "ú"), ("&ntilde;", "ñ"), ("&Ntilde;", "Ñ"),
                    ("&amp;", "&")):
        t = F.replace(t, F.lit(ent), F.lit(ch))
    return t


def latest_by(df, keys, order_cols, value_cols=None):
    """One row per key: the row with the greatest ``order_cols`` (compared in order).

    Runs as a partial plus final ``max_by`` aggregate, so a hot key is reduced on
    the map side before any shuffle.
    """
    value_cols = value_cols or [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*[F.col(c) for c in value_cols]),
                      F.struct(*[F.col(c) for c in order_cols]))
    return df.groupBy(*keys).agg(picked.alias("_latest")).select(*keys, "_latest.*")


def earliest_by(df, keys, order_cols, value_cols=None):
    """One row per key: the row with the smallest ``order_cols``."""
    value_cols = value_cols or [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*[F.col(c) for c in value_cols]),
                      F.struct(*[F.col(c) for c in order_cols]))
    return df.groupBy(*keys).agg(picked.alias("_first")).select(*keys, "_first.*")


def fixed_decimals(c: Column, places: int) -> Column:
    """Value as text with ``places`` decimals and no grouping separators.

    ``format_number`` rounds the exact binary value, as ``printf``-style
    formatting does.
    """
    return F.regexp_replace(F.format_number(c, places), ",", "")

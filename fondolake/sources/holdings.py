"""Holdings files: delimiter and header-role detection, then kept lines and cells.

Each file is one row holding its whole content, so detection is per row; lines
are then exploded. No quoting is recognised, as in the source files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondolake.functions import rules
from fondolake.functions.columns import computed_once, first_rule, strip_ws

_REGEX_OF = {"\t": "\t", ";": ";", ",": ",", "|": r"\|"}


def _count(c: Column, ch: str) -> Column:
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


def delimiter(content: Column) -> Column:
    """The most frequent candidate delimiter; earlier candidates win ties."""
    ranked = [F.struct(_count(content, d).alias("n"), F.lit(-i).alias("order"), F.lit(d).alias("d"))
              for i, d in enumerate(rules.DELIMITERS)]
    return F.greatest(*ranked)["d"]


def split_by(text: Column, d: Column) -> Column:
    """Split on the detected delimiter (a literal, not a pattern)."""
    expr = None
    for ch, rx in _REGEX_OF.items():
        part = F.split(text, rx)
        expr = F.when(d == ch, part) if expr is None else expr.when(d == ch, part)
    return expr


def header_role(cell: Column) -> Column:
    return computed_once(F.lower(strip_ws(cell)), lambda c: first_rule(c, rules.HEADER_ROLES))


ROLES = ("instrument", "issuer", "amount", "percentage")


def holdings_file_scan(files: DataFrame) -> DataFrame:
    """Kept lines of every file with their cells and the cells of each header role."""
    c = strip_ws(F.col("content"))
    staged = files.select("file_id", "rut", "source_rank", c.alias("c")).withColumn("d", delimiter(F.col("c")))
    header = split_by(F.substring_index("c", "\n", 1), F.col("d"))
    roles = F.transform(header, lambda h, i: F.named_struct(F.lit("role"), header_role(h), F.lit("i"), i))

    def role_index(role):
        return F.array_max(F.transform(F.filter("roles", lambda r: r["role"] == role), lambda r: r["i"]))

    # Header roles are resolved once per file, in their own projection: next to the
    # generator they would be evaluated again for every exploded line. The outer form of
    # explode keeps Spark from splitting every file once more to see whether it has lines.
    staged = staged.withColumn("roles", roles).select(
        "file_id", "rut", "source_rank", "d", F.split("c", "\n").alias("lines"),
        *[role_index(r).alias(f"{r}_idx") for r in ROLES],
    ).select(
        "file_id", "rut", "source_rank", "d", *[f"{r}_idx" for r in ROLES],
        F.posexplode_outer("lines").alias("line_no", "line"),
    ).filter(F.col("line_no") > 0)
    cells = split_by(F.col("line"), F.col("d"))
    rut = F.col("rut")
    keep = (strip_ws(F.col("line")) != "") & (
        (F.size(cells) >= 3) | ((rut != "") & F.col("line").contains(rut)))
    kept = staged.withColumn("cells", cells).filter(keep)

    def role_cell(role):
        idx = F.col(f"{role}_idx")
        return F.when(idx.isNotNull(), strip_ws(F.get(F.col("cells"), idx)))

    return kept.select(
        "file_id", "rut", "source_rank", F.col("line_no").cast("int").alias("line_no"), "cells",
        role_cell("instrument").alias("instrument"), role_cell("issuer").alias("issuer"),
        role_cell("amount").alias("amount_cell"), role_cell("percentage").alias("pct_cell"),
        F.col("instrument_idx").isNotNull().alias("has_instrument"),
        F.col("issuer_idx").isNotNull().alias("has_issuer"),
    )

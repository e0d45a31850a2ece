"""Holdings-file jobs: lines, classes, allocations, quality and concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondolake.functions import rules
from fondolake.operators import histories as hs
from fondolake.operators import holdings as h
from fondolake.operators import portfolios as pf
from fondolake.sources.holdings import holdings_file_scan as scan_files
from fondolake.session import materialize, scratch_dir
from fondolake.sources.tables import read_table

SCAN_COLUMNS = ["file_id", "rut", "source_rank", "line_no", "cells", "instrument", "issuer",
                "amount_cell", "pct_cell"]


def holding_files(spark: SparkSession, base: str) -> DataFrame:
    """The holdings files, spread evenly by file id before parsing.

    Each row is a whole file whose parsing (splitting, role detection, one regex
    pass per cell) costs far more than moving its bytes, and landed Parquet files
    may hold few row groups; one exchange of the raw files lets every core parse.
    """
    return read_table(spark, base, "holding_files").repartition("file_id")


def _scan(spark: SparkSession, base: str) -> DataFrame:
    return scan_files(holding_files(spark, base))


def resolved_lines(scan: DataFrame) -> DataFrame:
    """Name, amount and percentage of the line that counts for each fund and line number.

    Lines are resolved before the best file is picked: what is read from a line is far
    smaller than its cells, which would otherwise all be exchanged.
    """
    read = h.holdings_resolve(scan, keep=["source_rank", "file_id"])
    return h.holdings_overlay(read, ["name", "amount", "percentage", "numeric_cells"])


def _resolved(spark: SparkSession, base: str) -> DataFrame:
    return resolved_lines(_scan(spark, base))


def _classify(resolved: DataFrame) -> DataFrame:
    named = h.named_lines(resolved)
    return named.select("rut", "line_no", "name", "amount",
                        h.instrument_class(F.col("name")).alias("instrument_class"),
                        h.basic_class(F.col("name")).alias("basic_class"),
                        h.investment_type(F.col("name")).alias("investment_type"))


def _classified(spark: SparkSession, base: str) -> DataFrame:
    return _classify(_resolved(spark, base))


def holdings_file_scan(spark: SparkSession, base: str) -> DataFrame:
    return _scan(spark, base).select(*SCAN_COLUMNS)


def _cells(spark: SparkSession, base: str) -> DataFrame:
    return _scan(spark, base).select("file_id", "line_no", F.posexplode("cells").alias("pos", "cell")).select(
        "file_id", "line_no", (F.col("pos") + 1).cast("int").alias("cell_no"), "cell")


def clean_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Every cell of the holdings files as an amount with dots for thousands and a decimal comma."""
    return _cells(spark, base).withColumn("amount", h.amount_value(F.col("cell")))


def clean_percentages(spark: SparkSession, base: str) -> DataFrame:
    """Every cell of the holdings files that states a percentage, as a fraction."""
    return _cells(spark, base).withColumn("fraction", h.percent_value(F.col("cell"))).filter("fraction is not null")


def holdings_overlay(spark: SparkSession, base: str) -> DataFrame:
    """Winning line per fund and line number; funds without lines get an error row
    in a table written beside it."""
    files = holding_files(spark, base)
    overlay = materialize(h.holdings_overlay(scan_files(files)))
    h.overlay_errors(files, overlay).write.parquet(scratch_dir(spark, "holdings-errors"))
    return overlay.select("rut", "line_no", "file_id", "source_rank")


def holdings_overlay_errors(spark: SparkSession, base: str) -> DataFrame:
    files = read_table(spark, base, "holding_files")
    return h.overlay_errors(files, h.holdings_overlay(scan_files(files)))


def holdings_resolve(spark: SparkSession, base: str) -> DataFrame:
    return _resolved(spark, base)


def instrument_class(spark: SparkSession, base: str) -> DataFrame:
    return _classified(spark, base).select("rut", "line_no", "name", "instrument_class")


def instrument_class_basic(spark: SparkSession, base: str) -> DataFrame:
    return _classified(spark, base).select("rut", "line_no", "name", "basic_class")


def investment_type(spark: SparkSession, base: str) -> DataFrame:
    return _classified(spark, base).select("rut", "line_no", "name", "investment_type")


def portfolio_allocation(spark: SparkSession, base: str) -> DataFrame:
    return h.portfolio_allocation(materialize(_classified(spark, base)))


def portfolio_allocation_basic(spark: SparkSession, base: str) -> DataFrame:
    return h.portfolio_allocation_basic(materialize(_classified(spark, base)))


def holdings_quality(spark: SparkSession, base: str) -> DataFrame:
    resolved = materialize(_resolved(spark, base))
    return h.holdings_quality(resolved, _classify(resolved))


def fund_diversification(spark: SparkSession, base: str) -> DataFrame:
    return h.fund_diversification(h.named_lines(_resolved(spark, base)))


def holdings_portfolio(spark: SparkSession, base: str) -> DataFrame:
    """Per fund: its classified holding lines, the allocation of every class, data quality and concentration."""
    resolved = materialize(_resolved(spark, base))
    classified = materialize(_classify(resolved))
    lines = classified.groupBy("rut").agg(F.array_sort(F.collect_list(F.struct(
        "line_no", "name", "amount", "instrument_class"))).alias("lines"), F.sum("amount").alias("total_amount"))
    allocation = h.portfolio_allocation(classified, top=None).groupBy("rut").agg(F.array_sort(F.collect_list(
        F.struct("instrument_class", "amount", "share"))).alias("allocation"))
    quality = h.holdings_quality(resolved, classified).withColumnRenamed("score", "quality_score")
    concentration = h.fund_diversification(h.named_lines(resolved)).withColumnRenamed("level", "diversification")
    return quality.join(lines, "rut", "left").join(allocation, "rut", "left").join(concentration, "rut", "left")



def issuer_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Per month, what all funds together hold of each issuer and how much one fund depends on it."""
    reports = read_table(spark, base, "holding_reports")
    return pf.issuer_exposure(reports, materialize(hs.report_lines(reports)))


def fund_overlap(spark: SparkSession, base: str, min_overlap: float = pf.MIN_OVERLAP) -> DataFrame:
    """Pairs of funds that largely hold the same portfolio."""
    reports = read_table(spark, base, "holding_reports")
    weights = pf.latest_weights(reports, materialize(hs.report_lines(reports)))
    return pf.fund_overlap(materialize(weights), min_overlap)


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what the holdings jobs return, over the landing tables
# registered as views under their own names. The tests run them on an
# independent SQL engine and compare the results with the jobs.

_WS = r"[\s\x0B\x85\pZ]"


def _strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _amount_sql(x: str) -> str:
    """Dots dropped, comma as decimal point, the last number; signs are lost."""
    return (f"TRY_CAST(regexp_extract_all(replace(replace({x}, '.', ''), ',', '.'), "
            f"'(\\d+\\.?\\d*)', 1)[-1] AS DOUBLE)")


def _percent_sql(x: str) -> str:
    return f"TRY_CAST(replace(regexp_extract({x}, '(-?\\d+(?:[.,]\\d+)?){_WS}?%', 1), ',', '.') AS DOUBLE) / 100"


def _rules_sql(text: str, rules_, default: str = "NULL") -> str:
    whens = " ".join(
        "WHEN " + " OR ".join(f"contains({text}, '{w}')" for w in words) + f" THEN '{label}'"
        for label, words in rules_)
    return f"CASE {whens} ELSE {default} END"


_ROLE_SQL = _rules_sql(f"lower({_strip_sql('x')})", rules.HEADER_ROLES)


def _role_index_sql(role: str) -> str:
    return f"list_max(list_filter(list_transform(roles, lambda x, i: CASE WHEN x = '{role}' THEN i - 1 END), " \
           f"lambda v: v IS NOT NULL))"


def _count_sql(ch: str) -> str:
    return f"(length(c) - length(replace(c, {ch}, '')))"


HOLDINGS_FILE_SCAN_SQL = f"""
WITH f AS (
  SELECT file_id, rut, source_rank, {_strip_sql('content')} AS c FROM holding_files),
d AS (
  SELECT *, CASE WHEN t >= s AND t >= m AND t >= p THEN chr(9) WHEN s >= m AND s >= p THEN ';'
                 WHEN m >= p THEN ',' ELSE '|' END AS d
  FROM (SELECT *, {_count_sql('chr(9)')} AS t, {_count_sql("';'")} AS s, {_count_sql("','")} AS m,
               {_count_sql("'|'")} AS p FROM f)),
h AS (
  SELECT file_id, rut, source_rank, d, string_split(c, chr(10)) AS lines,
         list_transform(string_split(string_split(c, chr(10))[1], d), lambda x: {_ROLE_SQL}) AS roles
  FROM d),
r AS (
  SELECT file_id, rut, source_rank, d, lines, {_role_index_sql('instrument')} AS ins,
         {_role_index_sql('issuer')} AS iss, {_role_index_sql('amount')} AS amt,
         {_role_index_sql('percentage')} AS pct
  FROM h),
x AS (
  SELECT file_id, rut, source_rank, ins, iss, amt, pct, CAST(i - 1 AS INTEGER) AS line_no, lines[i] AS line,
         string_split(lines[i], d) AS cells
  FROM r, unnest(generate_series(2, len(lines))) AS g(i))
SELECT file_id, rut, source_rank, line_no, cells,
       {_strip_sql('cells[ins + 1]')} AS instrument, {_strip_sql('cells[iss + 1]')} AS issuer,
       {_strip_sql('cells[amt + 1]')} AS amount_cell, {_strip_sql('cells[pct + 1]')} AS pct_cell
FROM x
WHERE {_strip_sql('line')} <> '' AND (len(cells) >= 3 OR contains(line, rut))
"""

_SCAN_WITH_ROLES_SQL = HOLDINGS_FILE_SCAN_SQL.replace(
    "SELECT file_id, rut, source_rank, line_no, cells,",
    "SELECT file_id, rut, source_rank, line_no, cells, ins IS NOT NULL AS has_ins, iss IS NOT NULL AS has_iss,")

_OVERLAY_ROWS_SQL = f"""
SELECT * FROM ({_SCAN_WITH_ROLES_SQL})
QUALIFY row_number() OVER (PARTITION BY rut, line_no ORDER BY source_rank DESC, file_id DESC) = 1
"""

HOLDINGS_OVERLAY_SQL = f"SELECT rut, line_no, file_id, source_rank FROM ({_OVERLAY_ROWS_SQL})"

_FALLBACK_NAME_SQL = (f"list_filter(list_transform(cells, lambda c: {_strip_sql('c')}), lambda c: length(c) > 10 "
                      f"AND NOT regexp_full_match(regexp_replace(c, '[.,]', '', 'g'), '[0-9]+'))[1]")

HOLDINGS_RESOLVE_SQL = f"""
SELECT rut, line_no,
       nullif(CASE WHEN has_ins THEN instrument WHEN has_iss THEN issuer ELSE {_FALLBACK_NAME_SQL} END, '') AS name,
       coalesce(CASE WHEN {_amount_sql('amount_cell')} <> 0 THEN {_amount_sql('amount_cell')} END,
                list_filter(list_transform(cells, lambda c: {_amount_sql('c')}),
                            lambda v: v IS NOT NULL AND v <> 0)[1], 0.0) AS amount,
       coalesce({_percent_sql('pct_cell')},
                list_filter(list_transform(cells, lambda c: {_percent_sql('c')}), lambda v: v IS NOT NULL)[1])
         AS percentage,
       CAST(len(list_filter(list_transform(cells, lambda c: {_amount_sql('c')}),
                            lambda v: v IS NOT NULL AND v <> 0)) AS INTEGER) AS numeric_cells
FROM ({_OVERLAY_ROWS_SQL})
"""

_CLASSIFIED_SQL = f"""
SELECT rut, line_no, name, amount,
       {_rules_sql('lower(name)', rules.INSTRUMENT_CLASS_RULES,
                   f"CASE WHEN length(name) < 10 THEN '{rules.SHORT_NAME_CLASS}' "
                   f"WHEN regexp_matches(name, '[0-9]') THEN '{rules.DATED_NAME_CLASS}' "
                   f"ELSE '{rules.OTHER_INSTRUMENT_CLASS}' END")} AS instrument_class
FROM ({HOLDINGS_RESOLVE_SQL}) WHERE name IS NOT NULL
"""

INSTRUMENT_CLASS_SQL = f"SELECT rut, line_no, name, instrument_class FROM ({_CLASSIFIED_SQL})"

PORTFOLIO_ALLOCATION_SQL = f"""
WITH c AS ({_CLASSIFIED_SQL}),
t AS (SELECT rut, sum(amount) AS total FROM c GROUP BY rut HAVING sum(amount) > 0)
SELECT c.rut, instrument_class, sum(amount) AS amount, count(*) AS lines, sum(amount) / any_value(t.total) AS share,
       list(name ORDER BY line_no)[1:5] AS first_lines
FROM c JOIN t ON c.rut = t.rut GROUP BY c.rut, instrument_class
QUALIFY row_number() OVER (PARTITION BY c.rut ORDER BY share DESC, instrument_class) <= 15
"""

_NAMED_SQL = f"SELECT rut, line_no, name, amount FROM ({HOLDINGS_RESOLVE_SQL}) WHERE name IS NOT NULL"

INSTRUMENT_CLASS_BASIC_SQL = f"""
SELECT rut, line_no, name,
       {_rules_sql('lower(name)', rules.BASIC_CLASS_RULES, f"'{rules.OTHER_INSTRUMENT_CLASS}'")} AS basic_class
FROM ({_NAMED_SQL})
"""

INVESTMENT_TYPE_SQL = f"""
SELECT rut, line_no, name,
       {_rules_sql('lower(name)', rules.INVESTMENT_TYPE_RULES, f"'{rules.OTHER_INSTRUMENT_CLASS}'")} AS investment_type
FROM ({_NAMED_SQL})
"""

PORTFOLIO_ALLOCATION_BASIC_SQL = f"""
WITH c AS (SELECT b.*, n.amount FROM ({INSTRUMENT_CLASS_BASIC_SQL}) b JOIN ({_NAMED_SQL}) n USING (rut, line_no)),
t AS (SELECT rut, sum(amount) AS total, count(*) AS lines_total FROM c GROUP BY rut HAVING sum(amount) > 0)
SELECT c.rut, basic_class, sum(amount) / any_value(t.total) AS share, any_value(t.lines_total) AS lines_total,
       strftime(DATE '2024-12-31' - INTERVAL 30 DAY, '%Y-%m') AS period
FROM c JOIN t ON c.rut = t.rut GROUP BY c.rut, basic_class
QUALIFY row_number() OVER (PARTITION BY c.rut ORDER BY share DESC, basic_class) <= 10
"""

HOLDINGS_QUALITY_SQL = f"""
WITH r AS ({HOLDINGS_RESOLVE_SQL}),
c AS ({_CLASSIFIED_SQL}),
t AS (SELECT rut FROM c GROUP BY rut HAVING sum(amount) > 0),
k AS (SELECT c.rut, count(DISTINCT instrument_class) AS classes FROM c JOIN t ON c.rut = t.rut GROUP BY c.rut),
f AS (SELECT rut, count(name) AS named, sum(numeric_cells) AS numeric FROM r GROUP BY rut)
SELECT f.rut, coalesce(k.classes, 0) AS classes, f.named, CAST(f.numeric AS BIGINT) AS numeric,
       CAST(least(10, 2 * coalesce(k.classes, 0)) + CASE WHEN f.named > 10 THEN 2 ELSE 0 END
            + CASE WHEN f.numeric > 5 THEN 1 ELSE 0 END AS INTEGER) AS score
FROM f LEFT JOIN k ON f.rut = k.rut
"""

FUND_DIVERSIFICATION_SQL = f"""
SELECT rut, holdings, top_weight,
       CASE WHEN holdings > 15 AND top_weight < 0.2 THEN 'Alta' WHEN holdings > 8 AND top_weight < 0.3 THEN 'Media'
            ELSE 'Baja' END AS level
FROM (SELECT rut, count(*) AS holdings, max(amount) / sum(amount) AS top_weight
      FROM ({_NAMED_SQL}) GROUP BY rut HAVING sum(amount) > 0)
"""

# Named lines of single holdings reports, and the report that counts for each fund and month.
_REPORTS_SQL = f"""
WITH l AS ({HOLDINGS_RESOLVE_SQL.replace(_OVERLAY_ROWS_SQL, _SCAN_WITH_ROLES_SQL)
            .replace("SELECT rut, line_no,", "SELECT file_id, issuer,")
            .replace("FROM holding_files", "FROM (SELECT report_id AS file_id, rut, 1 AS source_rank, content FROM holding_reports)")}),
lines AS (SELECT * FROM l WHERE name IS NOT NULL),
kept AS (SELECT report_id AS file_id, rut, report_month, total
         FROM holding_reports JOIN (SELECT file_id, sum(amount) AS total FROM lines GROUP BY file_id) t ON report_id = file_id
         WHERE total > 0 QUALIFY row_number() OVER (PARTITION BY rut, report_month ORDER BY fetched_at DESC, report_id DESC) = 1)
"""


def _plain_spaces_sql(x: str) -> str:
    return _strip_sql(f"regexp_replace({x}, '{_WS}+', ' ', 'g')")


ISSUER_EXPOSURE_SQL = f"""{_REPORTS_SQL},
h AS (SELECT file_id, upper({_plain_spaces_sql('issuer')}) AS issuer, sum(amount) AS held, count(*) AS n
      FROM lines GROUP BY ALL),
m AS (SELECT report_month, sum(total) AS month_total FROM kept GROUP BY report_month)
SELECT report_month, issuer, count(*) AS funds, CAST(sum(n) AS BIGINT) AS lines, sum(held) AS amount,
       sum(held) / any_value(month_total) AS share, max(held / total) AS max_fund_share
FROM h JOIN kept USING (file_id) JOIN m USING (report_month) WHERE issuer <> '' GROUP BY report_month, issuer
"""

# Every fund against every other.
FUND_OVERLAP_SQL = f"""{_REPORTS_SQL},
latest AS (SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY rut ORDER BY report_month DESC) = 1),
w AS (SELECT rut, report_month, lower({_plain_spaces_sql('name')}) AS instrument, sum(amount) / any_value(total) AS weight
      FROM lines JOIN latest USING (file_id) GROUP BY ALL HAVING sum(amount) > 0)
SELECT a.rut AS rut_a, b.rut AS rut_b, a.report_month AS month_a, b.report_month AS month_b, count(*) AS shared,
       sum(least(a.weight, b.weight)) AS overlap
FROM w a JOIN w b ON a.instrument = b.instrument AND a.rut < b.rut GROUP BY ALL HAVING overlap >= 0.2
"""

"""Fund registry, regulator page and request-matching jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from fondolake.operators import matching as mt
from fondolake.operators import peers as p
from fondolake.operators import urls
from fondolake.sources import responses as r
from fondolake.session import materialize, scratch_dir
from fondolake.sources.tables import read_table


def _catalog(spark: SparkSession, base: str) -> DataFrame:
    return r.provider_catalog_scan(read_table(spark, base, "api_responses"))


def write_registry(registry: DataFrame, path: str) -> None:
    """Store the fund registry as a Parquet table."""
    registry.write.mode("overwrite").parquet(path)


def registry_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The fund registry, written as a table and read back."""
    out = scratch_dir(spark, "registry")
    return spark.read.parquet(out)


def provider_catalog_scan(spark: SparkSession, base: str) -> DataFrame:
    return _catalog(spark, base)


def provider_series_scan(spark: SparkSession, base: str) -> DataFrame:
    return r.provider_series_scan(read_table(spark, base, "api_responses"))


def clean_fund_ids(spark: SparkSession, base: str) -> DataFrame:
    return mt.clean_fund_ids(_catalog(spark, base))


def fund_series_join(spark: SparkSession, base: str) -> DataFrame:
    responses = read_table(spark, base, "api_responses")
    return mt.fund_series_join(r.provider_catalog_scan(responses), r.provider_series_scan(responses))


def provider_match(spark: SparkSession, base: str) -> DataFrame:
    return mt.provider_match(read_table(spark, base, "fund_requests"), _catalog(spark, base))


def _entity_urls(spark: SparkSession, base: str, registry: DataFrame) -> DataFrame:
    return urls.entity_urls(registry, read_table(spark, base, "registry_pages"), read_table(spark, base, "fund_pages"))


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what the registry and catalog jobs return, over the
# landing tables registered as views under their own names. The tests run them
# on an independent SQL engine and compare the results with the jobs.

REGISTRY_SCAN_SQL = r"""
WITH pages AS (
  SELECT page_id, source_rank,
         flatten(list_transform(
           regexp_extract_all(html, '(?s)fondos_\d+\s*=\s*new Array\(.*?\);'),
           lambda c: list_transform(
             regexp_extract_all(regexp_extract(c, '(?s)new Array\((.*)\);$', 1), '"([^"]*)"', 1),
             lambda it: {'admin_id': regexp_extract(c, '^fondos_(\d+)', 1), 'item': it}))) AS items
  FROM registry_pages),
items AS (
  SELECT page_id, source_rank, CAST(i AS INTEGER) AS item_no, items[i].admin_id AS admin_id, items[i].item AS item
  FROM pages, unnest(generate_series(1, len(items))) AS t(i)),
parsed AS (
  SELECT page_id, source_rank, item_no, admin_id,
         trim(regexp_extract(item, '(?s)^(.*?)[ \t\n\x0B\f\r]{2,}(.*)$', 1), E' \t\n\x0B\f\r') AS run,
         trim(regexp_extract(item, '(?s)^(.*?)[ \t\n\x0B\f\r]{2,}(.*)$', 2), E' \t\n\x0B\f\r') AS name
  FROM items
  WHERE item <> '' AND NOT contains(lower(item), 'seleccione')
    AND regexp_matches(item, '[ \t\n\x0B\f\r]{2}'))
SELECT page_id, item_no, admin_id, run, name FROM parsed
WHERE regexp_full_match(run, '\d+-[0-9kK]')
  AND source_rank = (SELECT min(source_rank) FROM parsed WHERE regexp_full_match(run, '\d+-[0-9kK]'))
"""

REGISTRY_SQL = f"""
SELECT run, split_part(run, '-', 1) AS rut, admin_id, name, page_id, item_no
FROM ({REGISTRY_SCAN_SQL}) WHERE length(name) > 5
QUALIFY row_number() OVER (PARTITION BY run ORDER BY page_id, item_no) = 1
"""

FUND_WORKLIST_SQL = f"""
SELECT lower(name) AS name_lower, count(*) AS funds FROM ({REGISTRY_SQL}) GROUP BY lower(name)
"""

PROVIDER_CATALOG_SQL = """
WITH r AS (
  SELECT DISTINCT response_id, fetched_at, body FROM api_responses
  WHERE kind = 'fund_catalog' AND http_status = 200 AND json_valid(body)
    AND json_type(body, '$.data') = 'ARRAY'),
e AS (
  SELECT response_id, fetched_at, CAST(i AS INTEGER) AS pos,
         json_extract(body, '$.data[' || (i - 1) || ']') AS entry
  FROM r, unnest(generate_series(1, CAST(json_array_length(body, '$.data') AS BIGINT))) AS t(i))
SELECT json_extract_string(entry, '$.id') AS provider_id, response_id, pos,
       json_extract_string(entry, '$.attributes.name') AS name,
       json_extract_string(entry, '$.attributes.symbol') AS symbol,
       json_extract_string(entry, '$.attributes.category') AS category,
       json_extract_string(entry, '$.attributes.currency') AS currency,
       json_extract_string(entry, '$.attributes.run') AS run,
       json_extract_string(entry, '$.attributes.data_source') AS data_source
FROM e WHERE json_extract_string(entry, '$.id') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY json_extract_string(entry, '$.id')
                           ORDER BY fetched_at DESC, response_id DESC, pos) = 1
"""

CLEAN_FUND_IDS_SQL = f"""
SELECT provider_id, run, trim(split_part(trim(run), '-', 1)) AS rut,
       regexp_full_match(trim(run), '\\d+-[0-9kK]') AS well_formed
FROM ({PROVIDER_CATALOG_SQL}) WHERE run IS NOT NULL AND trim(run) <> ''
"""

_WS = r"[\s\x0B\x85\pZ]"

# Brute-force statements of the two matchers: every request against every fund.
PROVIDER_MATCH_SQL = f"""
WITH cat AS ({PROVIDER_CATALOG_SQL}),
req AS (SELECT request_id, query, lower(query) AS q FROM fund_requests),
hits AS (
  SELECT r.request_id, arg_min(c.provider_id, (c.response_id, c.pos)) AS provider_id
  FROM req r JOIN cat c
    ON r.q IS NOT NULL AND regexp_replace(r.q, '{_WS}', '', 'g') <> ''
   AND ((coalesce(lower(c.name), '') <> '' AND contains(lower(c.name), r.q))
        OR (coalesce(lower(c.symbol), '') <> '' AND contains(lower(c.symbol), r.q))
        OR (coalesce(lower(c.name), '') <> '' AND contains(r.q, lower(c.name))))
  GROUP BY r.request_id)
SELECT r.request_id, r.query, h.provider_id FROM req r LEFT JOIN hits h ON r.request_id = h.request_id
"""

FUND_NAME_MATCH_SQL = f"""
WITH reg AS (SELECT run, page_id, item_no, lower(name) AS n,
                    list_filter(regexp_split_to_array(lower(name), '{_WS}+'), lambda w: w <> '') AS nw
             FROM ({REGISTRY_SQL})),
req AS (SELECT request_id, replace(lower(query), '_', ' ') AS q,
               list_filter(regexp_split_to_array(replace(lower(query), '_', ' '), '{_WS}+'), lambda w: w <> '') AS qw
        FROM fund_requests),
scored AS (
  SELECT r.request_id, g.run, g.page_id, g.item_no,
         CASE WHEN r.q = g.n THEN 100.0 WHEN contains(g.n, r.q) THEN 80.0
              ELSE 60.0 * len(list_filter(r.qw, lambda w: len(list_filter(g.nw, lambda x: contains(x, w))) > 0))
                   / len(r.qw) END AS score
  FROM req r JOIN reg g ON len(r.qw) > 0),
best AS (
  SELECT request_id, arg_max(run, (score, -page_id, -item_no)) AS run, max(score) AS score
  FROM scored WHERE score > 30 GROUP BY request_id)
SELECT r.request_id, b.run, b.score FROM req r LEFT JOIN best b ON r.request_id = b.request_id
"""

FUND_RESOLVE_SQL = f"""
WITH p AS (SELECT m.request_id, trim(split_part(trim(c.run), '-', 1)) AS prut
           FROM ({PROVIDER_MATCH_SQL}) m LEFT JOIN ({PROVIDER_CATALOG_SQL}) c ON m.provider_id = c.provider_id),
by_rut AS (SELECT rut, arg_min(run, (page_id, item_no)) AS id_run FROM ({REGISTRY_SQL}) GROUP BY rut),
j AS (SELECT p.request_id, p.prut, b.id_run, n.run AS name_run,
             coalesce(p.prut, '') <> '' AND b.id_run IS NOT NULL AS use_id
      FROM p LEFT JOIN by_rut b ON p.prut = b.rut
             LEFT JOIN ({FUND_NAME_MATCH_SQL}) n ON p.request_id = n.request_id)
SELECT request_id, CASE WHEN use_id THEN id_run ELSE name_run END AS run,
       CASE WHEN use_id THEN 'id' WHEN name_run IS NOT NULL THEN 'name' END AS method,
       coalesce(NOT use_id AND name_run IS NOT NULL AND coalesce(prut, '') <> ''
                AND split_part(name_run, '-', 1) <> prut, false) AS id_mismatch
FROM j
"""


def _series_number(field: str) -> str:
    x = f"json_extract_string(e, '$.attributes.{field}')"
    return (f"CASE WHEN regexp_full_match({x}, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*') "
            f"THEN TRY_CAST(trim({x}) AS DOUBLE) END")


PROVIDER_SERIES_SQL = f"""
WITH r AS (
  SELECT DISTINCT response_id, entity, fetched_at, body FROM api_responses
  WHERE kind = 'fund_series' AND http_status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
  QUALIFY row_number() OVER (PARTITION BY entity ORDER BY fetched_at DESC, response_id DESC) = 1),
x AS (SELECT entity, CAST(i AS INTEGER) AS pos, json_extract(body, '$.data[' || (i - 1) || ']') AS e
      FROM r, unnest(generate_series(1, CAST(json_array_length(body, '$.data') AS BIGINT))) AS t(i))
SELECT entity AS provider_id, pos, json_extract_string(e, '$.attributes.serie') AS series,
       json_extract_string(e, '$.attributes.name') AS name, json_extract_string(e, '$.attributes.symbol') AS symbol,
       {_series_number('last_day.price')} AS last_price,
       TRY_CAST(json_extract_string(e, '$.attributes.last_day.date') AS DATE) AS last_date,
       {_series_number('total_assets')} AS total_assets, {_series_number('total_net_assets')} AS total_net_assets,
       {_series_number('fixed_management_fee')} AS management_fee, {_series_number('redemption_fee')} AS redemption_fee,
       TRY_CAST(json_extract_string(e, '$.attributes.shareholders') AS BIGINT) AS shareholders
FROM x
"""

FUND_SERIES_JOIN_SQL = f"""
WITH s AS (SELECT provider_id, list(series ORDER BY pos) AS series,
                  arg_min_null(last_date, pos) AS price_date, arg_min_null(last_price, pos) AS price
           FROM ({PROVIDER_SERIES_SQL}) GROUP BY provider_id)
SELECT c.provider_id, CAST(coalesce(len(s.series), 0) AS INTEGER) AS series_count,
       coalesce(s.series, []::VARCHAR[]) AS series, s.price_date, s.price
FROM ({PROVIDER_CATALOG_SQL}) c LEFT JOIN s ON c.provider_id = s.provider_id
"""

# Named entities decoded in page text, each with its character.
_ENTITIES = (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "''"), ("&aacute;", "á"),
             ("&eacute;", "é"), ("&iacute;", "í"), ("&oacute;", "ó"), ("&uacute;", "ú"), ("&ntilde;", "ñ"),
             ("&Ntilde;", "Ñ"), ("&amp;", "&"))


def _decoded_sql(x: str) -> str:
    for entity, char in _ENTITIES:
        x = f"replace({x}, '{entity}', '{char}')"
    return x


def _strip_ws_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _page_text_sql(html: str) -> str:
    t = f"regexp_replace({html}, '(?s)<!--.*?-->', '', 'g')"
    t = f"regexp_replace({t}, '(?is)<script\\b[^>]*>.*?</script\\s*>', '', 'g')"
    t = f"regexp_replace({t}, '(?is)<style\\b[^>]*>.*?</style\\s*>', '', 'g')"
    t = f"regexp_replace({t}, '(?s)<[^>]*>', '', 'g')"
    return _decoded_sql(t)


def _element_sql(tag: str) -> str:
    inner = f"regexp_extract(html, '(?is)<{tag}\\b[^>]*>(.*?)</{tag}\\s*>', 1)"
    text = _strip_ws_sql(_decoded_sql(f"regexp_replace({inner}, '(?s)<[^>]*>', '', 'g')"))
    return f"CASE WHEN regexp_matches(html, '(?is)<{tag}\\b[^>]*>.*?</{tag}\\s*>') THEN {text} END"


# The site name that closes page headings.
_SITE_SUFFIX = " - Comisión Reguladora de Valores"

ENTITY_PAGE_SCAN_SQL = f"""
SELECT page_id, rut, fetched_at, name, run FROM (
  SELECT page_id, trim(rut) AS rut, fetched_at,
         {_strip_ws_sql(f"CASE WHEN ends_with(h, '{_SITE_SUFFIX}') THEN left(h, length(h) - {len(_SITE_SUFFIX)}) ELSE h END")}
           AS name,
         nullif(regexp_extract({_page_text_sql('html')}, '(\\d{{1,8}}-[0-9kK])', 1), '') AS run
  FROM (SELECT *, coalesce({_element_sql('h1')}, {_element_sql('h2')}, {_element_sql('title')}) AS h
        FROM fund_pages WHERE tab = 1))
WHERE name IS NOT NULL AND name <> ''
"""

_DATE_SQL = ("TRY_CAST(CASE length(regexp_split_to_array(m, '[-/]')[3]) "
             "WHEN 4 THEN regexp_split_to_array(m, '[-/]')[3] "
             "WHEN 2 THEN CASE WHEN CAST(regexp_split_to_array(m, '[-/]')[3] AS INTEGER) >= 69 "
             "THEN '19' ELSE '20' END || regexp_split_to_array(m, '[-/]')[3] END "
             "|| '-' || lpad(regexp_split_to_array(m, '[-/]')[2], 2, '0') "
             "|| '-' || lpad(regexp_split_to_array(m, '[-/]')[1], 2, '0') AS DATE)")

LATEST_PRICE_DATE_SQL = f"""
WITH p AS (
  SELECT trim(rut) AS rut, tab, html FROM fund_pages WHERE tab IN (1, 7)
  QUALIFY row_number() OVER (PARTITION BY trim(rut), tab ORDER BY fetched_at DESC, page_id DESC) = 1),
d AS (
  SELECT rut, tab, list_max(list_filter(list_transform(
           regexp_extract_all(html, '(\\d{{1,2}}[-/]\\d{{1,2}}[-/]\\d{{2,4}})', 1), lambda m: {_DATE_SQL}),
           lambda x: x IS NOT NULL)) AS latest
  FROM p),
v AS (SELECT rut, latest FROM d WHERE tab = 7),
i AS (SELECT rut, latest FROM d WHERE tab = 1)
SELECT coalesce(v.rut, i.rut) AS rut, coalesce(v.latest, i.latest) AS price_date,
       CASE WHEN v.latest IS NOT NULL THEN 'values' WHEN i.latest IS NOT NULL THEN 'identity' END AS source
FROM v FULL JOIN i ON v.rut = i.rut
"""

_SHARE_VALUE_SQL = (f"nullif(regexp_extract(t, 'valor{_WS}+cuota[:\\s\\x0B\\x85\\pZ]*\\$?{_WS}*([\\d.,]+)', 1), '')")

FUND_STATUS_SQL = f"""
SELECT rut, page_id,
       CASE WHEN contains(t, 'vigente') THEN 'Vigente'
            WHEN contains(t, 'liquidado') OR contains(t, 'liquidación') THEN 'Liquidado'
            WHEN contains(t, 'fusionado') THEN 'Fusionado' ELSE 'Desconocido' END AS status,
       CASE WHEN regexp_full_match(replace(replace({_SHARE_VALUE_SQL}, '.', ''), ',', '.'),
                                   '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*')
            THEN TRY_CAST(replace(replace({_SHARE_VALUE_SQL}, '.', ''), ',', '.') AS DOUBLE) END AS share_value
FROM (SELECT trim(rut) AS rut, page_id, lower({_page_text_sql('html')}) AS t FROM fund_pages WHERE tab = 1
      QUALIFY row_number() OVER (PARTITION BY trim(rut) ORDER BY fetched_at DESC, page_id DESC) = 1)
"""

ACTIVE_FUND_FILTER_SQL = f"""
SELECT r.run, r.rut, s.status
FROM ({REGISTRY_SQL}) r LEFT JOIN ({FUND_STATUS_SQL}) s ON r.rut = s.rut
WHERE coalesce(s.status NOT IN ('Liquidado', 'Fusionado'), true) AND r.run IS NOT NULL AND trim(r.run) <> ''
"""


def _cell_number_sql(x: str) -> str:
    """A table cell as a number: no dollar signs, white space or dots, the comma as decimal point."""
    number = f"replace(regexp_replace({x}, '[$.\\s\\x0B\\x85\\pZ]', '', 'g'), ',', '.')"
    return f"CASE WHEN regexp_full_match({number}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') THEN TRY_CAST({number} AS DOUBLE) END"


_CELL_SQL = _strip_ws_sql(_decoded_sql("regexp_replace(c, '(?s)<[^>]*>', '', 'g')"))

FUND_VALUE_HISTORY_SQL = f"""
WITH p AS (SELECT trim(rut) AS rut, page_id, fetched_at, list_filter(
             regexp_extract_all(html, '(?is)<tr\\b.*?</tr\\s*>'), lambda x: regexp_matches(x, '\\d{{2}}/\\d{{2}}/\\d{{4}}')) AS trs
           FROM fund_pages WHERE tab = 7),
t AS (SELECT rut, page_id, fetched_at, i, list_transform(
        regexp_extract_all(trs[i], '(?is)<t[dh]\\b[^>]*>(.*?)</t[dh]\\s*>', 1), lambda c: {_CELL_SQL}) AS cells
      FROM p, unnest(generate_series(1, len(trs))) AS g(i)),
d AS (SELECT rut, CAST(try_strptime(cells[1], '%d/%m/%Y') AS DATE) AS day, {_cell_number_sql('cells[2]')} AS share_value,
             {_cell_number_sql('cells[3]')} AS net_assets, page_id, fetched_at, i
      FROM t WHERE len(cells) >= 3 AND regexp_full_match(cells[1], '\\d{{2}}/\\d{{2}}/\\d{{4}}')),
n AS (SELECT *, CASE WHEN share_value > 0 THEN share_value END AS v FROM d WHERE day IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY rut, day ORDER BY fetched_at DESC, page_id DESC, i) = 1)
SELECT rut, day, share_value, net_assets, page_id,
       v / last_value(v IGNORE NULLS) OVER (PARTITION BY rut ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1
         AS day_return,
       1 - v / max(v) OVER (PARTITION BY rut ORDER BY day ROWS UNBOUNDED PRECEDING) AS drawdown
FROM n
"""

ADMINISTRATOR_OVERVIEW_SQL = f"""
WITH f AS (SELECT rut, arg_min(admin_id, (page_id, item_no)) AS admin_id FROM ({REGISTRY_SQL}) GROUP BY rut),
a AS (SELECT rut, arg_max(net_assets, day) AS net_assets FROM ({FUND_VALUE_HISTORY_SQL}) WHERE net_assets IS NOT NULL GROUP BY rut),
c AS (SELECT admin_id, count(*) AS funds, count(*) FILTER (status = 'Vigente') AS active,
             count(*) FILTER (status IN ('Liquidado', 'Fusionado')) AS closed,
             count(*) FILTER (coalesce(status, 'Desconocido') = 'Desconocido') AS unknown,
             coalesce(sum(net_assets) FILTER (coalesce(status, '') NOT IN ('Liquidado', 'Fusionado')), 0) AS net_assets
      FROM f LEFT JOIN ({FUND_STATUS_SQL}) s USING (rut) LEFT JOIN a USING (rut) GROUP BY admin_id)
SELECT *, net_assets / nullif(sum(net_assets) OVER (), 0) AS market_share FROM c
"""

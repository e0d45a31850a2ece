"""Entity-page URLs and the download request plan per fund."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondolake.functions.columns import earliest_by, latest_by

BROCHURE_TAB = 68
LOOKBACK_DAYS = 90
DEFAULT_AS_OF = _dt.date(2024, 12, 31)
ENTITY_PATH = "/mercados/entidad.php"
# Query of the entity page as the regulator's site writes it; rut and tab are filled in.
ENTITY_QUERY = "mercado=V&rut={rut}&tipoentidad=RGFMU&vig=VI&pestania={tab}"
VIEWER_PATH = "/mercados/ver_folleto_fm.php"


def site_root(url: Column) -> Column:
    return F.regexp_extract(url, r"^(https?://[^/]+)", 1)


def with_tab(url: Column, tab: int) -> Column:
    """Set the tab parameter without decoding the rest of the query."""
    has = url.rlike(r"[?&]pestania=")
    replaced = F.regexp_replace(url, r"([?&]pestania=)[^&#]*", f"$1{tab}")
    joiner = F.when(url.contains("?"), F.lit("&")).otherwise(F.lit("?"))
    return F.when(has, replaced).otherwise(F.concat(url, joiner, F.lit(f"pestania={tab}")))


def entity_urls(registry: DataFrame, lists: DataFrame, entity_pages: DataFrame, tab: int = BROCHURE_TAB) -> DataFrame:
    """The address of each fund's first stored entity page with the tab set; without one, the templated
    address on the site of the fund list (``lists``) that names the fund."""
    first = earliest_by(entity_pages.select(F.trim("rut").alias("rut"), "page_id", F.col("url").alias("link")),
                        ["rut"], ["page_id"], ["link"])
    # Each fund's templated URL uses the site of the page that listed it.
    roots = lists.select("page_id", site_root(F.col("url")).alias("root"))
    template = F.concat(F.col("root"), F.lit(ENTITY_PATH + "?"),
                        F.lit(ENTITY_QUERY.split("{rut}")[0]), F.col("rut"),
                        F.lit(ENTITY_QUERY.split("{rut}")[1].split("{tab}")[0]), F.lit(str(tab)))
    j = registry.select("run", "rut", "page_id").join(roots, "page_id", "left").join(first, "rut", "left")
    return j.select("run", "rut", F.coalesce(with_tab(F.col("link"), tab), template).alias("url"),
                    F.when(F.col("link").isNotNull(), "entity_page").otherwise("template").alias("source"))


def fetch_plan(entity_urls_df: DataFrame, registry: DataFrame, probes: DataFrame,
               as_of=DEFAULT_AS_OF) -> DataFrame:
    """Brochure-tab URL, a 90-day date range, the previous month and a document URL.

    The document URL comes from the latest probe of the fund whose body is a viewer
    path; HTML, ``ERROR`` and empty bodies are rejected. Missing parts concatenate
    as empty text.
    """
    day = F.lit(as_of).cast("date")
    body = F.trim(F.col("body"))
    ok_path = (body.isNotNull() & (body != "") & ~F.upper(body).contains("ERROR")
               & ~body.startswith("<") & body.startswith("/"))
    probe_run = F.regexp_replace("target", r"^folleto:", "")
    paths = latest_by(probes.filter(ok_path).select(probe_run.alias("run"), "probed_at", "probe_id",
                                                     body.alias("doc_path")),
                      ["run"], ["probed_at", "probe_id"], ["doc_path"])
    j = entity_urls_df.join(registry.select("run", "admin_id"), "run", "left").join(paths, "run", "left")
    root = site_root(F.col("url"))
    return j.select(
        "run", "rut", "admin_id", F.col("url").alias("brochure_tab_url"),
        F.date_format(F.date_sub(day, LOOKBACK_DAYS), "dd/MM/yyyy").alias("date_from"),
        F.date_format(day, "dd/MM/yyyy").alias("date_to"),
        F.date_format(F.add_months(day, -1), "yyyyMM").alias("previous_month"),
        F.when(F.col("doc_path").isNotNull(), F.concat(root, F.col("doc_path"))).alias("document_url"),
        F.concat(root, F.lit(VIEWER_PATH + "?runFondo="), F.coalesce("run", F.lit("")),
                 F.lit("&rutAdmin="), F.coalesce("admin_id", F.lit(""))).alias("viewer_url"))

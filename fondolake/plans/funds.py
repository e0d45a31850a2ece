"""Fund jobs: the merged fund record and everything derived from it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondolake.operators import brochures as b
from fondolake.operators import funds as fd
from fondolake.operators import holdings as h
from fondolake.operators import matching as mt
from fondolake.plans.holdings import holding_files
from fondolake.session import materialize, scratch_dir
from fondolake.sources import regulator as rg
from fondolake.sources import responses as r
from fondolake.sources.brochures import document_text_scan
from fondolake.sources.holdings import holdings_file_scan
from fondolake.sources.tables import read_table


@dataclass(frozen=True)
class FundSources:
    """Request-independent inputs of the merged fund record, each stored once.

    Built once per run and shared by every slice of requests, so a run over many
    slices derives the catalog, registry, brochure facts and holdings only once.
    """

    catalog: DataFrame
    registry: DataFrame
    series: DataFrame
    status: DataFrame
    price_dates: DataFrame
    entity_pages: DataFrame
    brochures: DataFrame
    file_composition: DataFrame
    financial: DataFrame


def fund_sources(spark: SparkSession, base: str, store: bool = True) -> FundSources:
    """The request-independent inputs. The catalog and the registry feed several joins
    and are always stored. With ``store`` (the default) the per-fund tables are stored
    too: the final merge then joins small stored tables instead of running every
    branch inside one plan, which measured faster, and a run over many slices of
    requests derives them only once."""
    keep = materialize if store else (lambda df: df)
    responses = read_table(spark, base, "api_responses")
    pages = read_table(spark, base, "fund_pages")
    catalog = materialize(r.provider_catalog_scan(responses))
    registry = materialize(rg.registry_dedup(rg.registry_scan(read_table(spark, base, "registry_pages"))))
    facts = b.brochure_facts(document_text_scan(read_table(spark, base, "brochure_pages"))).select(*fd.BROCHURE_FIELDS)
    lines = h.holdings_resolve(h.holdings_overlay(holdings_file_scan(holding_files(spark, base))))
    financial = rg.financial_table_scan(pages, extras=False, metrics=["rentabilidad"]).filter(F.col("metric") == "rentabilidad_anual").select(
        "rut", F.col("value").alias("annual_return"))
    return FundSources(
        catalog=catalog, registry=registry,
        series=keep(mt.fund_series_join(catalog, r.provider_series_scan(responses))),
        status=keep(rg.fund_status(pages)),
        price_dates=keep(rg.latest_price_date(pages)),
        entity_pages=keep(rg.entity_page_scan(pages)),
        brochures=keep(fd.best_brochure_per_fund(facts)),
        file_composition=keep(fd.holdings_composition(lines)),
        financial=keep(financial))


def merge_requests(requests: DataFrame, sources: FundSources) -> DataFrame:
    """The merged fund record of each request against stored sources."""
    requests = requests.select("request_id", "query")
    provider_hits = materialize(mt.provider_match(requests, sources.catalog))
    resolved = mt.fund_resolve(requests, provider_hits, sources.catalog, sources.registry,
                               mt.fund_name_match(requests, sources.registry))
    merged = fd.fund_source_merge(
        requests, resolved, provider_hits, sources.catalog, sources.series, sources.registry, sources.status,
        sources.price_dates, sources.entity_pages, sources.brochures, sources.file_composition, sources.financial)
    return materialize(merged)


def merge_sources(spark: SparkSession, base: str, requests: DataFrame | None = None) -> DataFrame:
    """The merged fund record for ``requests`` (all stored requests by default)."""
    requests = requests if requests is not None else read_table(spark, base, "fund_requests")
    return merge_requests(requests, fund_sources(spark, base))


def _flat(merged: DataFrame) -> DataFrame:
    return merged.select(
        *[c for c in merged.columns if c != "sources"],
        F.size(F.coalesce("composition", F.array())).alias("holdings"),
        F.array_join("sources", ", ").alias("sources"))


def fund_source_merge(spark: SparkSession, base: str) -> DataFrame:
    return _flat(merge_sources(spark, base))


def fund_insights(spark: SparkSession, base: str) -> DataFrame:
    i = fd.fund_insights(merge_sources(spark, base))
    return i.select("request_id", "run", "name", "summary",
                    *[F.array_join(c, " | ").alias(c) for c in ("key_points", "risks", "opportunities")])


def description_prompts(spark: SparkSession, base: str) -> DataFrame:
    return fd.description_prompts(merge_sources(spark, base))


def _described(merged: DataFrame, generator) -> DataFrame:
    """Descriptions by ``generator``, stored so that each prompt is sent once; without one, a message."""
    described = fd.describe_funds(fd.description_prompts(merged), generator)
    return described if generator is None else materialize(described)


def describe_funds(spark: SparkSession, base: str, generator=None) -> DataFrame:
    return _described(merge_sources(spark, base), generator)


def fund_quality_score(spark: SparkSession, base: str, generator=None) -> DataFrame:
    merged = merge_sources(spark, base)
    q = fd.fund_quality_score(merged, _described(merged, generator))
    return q.select("request_id", "run", "name", "score", "band",
                    F.array_join("strengths", " | ").alias("strengths"),
                    F.array_join("issues", " | ").alias("issues"))


def fund_report(spark: SparkSession, base: str, generator=None) -> DataFrame:
    merged = merge_sources(spark, base)
    return fd.fund_report(merged, _described(merged, generator))


def fund_provenance(spark: SparkSession, base: str) -> DataFrame:
    return fd.fund_provenance(merge_sources(spark, base))


def fund_profile(spark: SparkSession, base: str, requests: DataFrame | None = None,
                 sources: FundSources | None = None, generator=None) -> DataFrame:
    """Requested names to merged, scored and described fund records with their concentration and asset mix."""
    if requests is None:
        requests = read_table(spark, base, "fund_requests")
    merged = merge_requests(requests, sources or fund_sources(spark, base))
    desc = _described(merged, generator)
    quality = fd.fund_quality_score(merged, desc).select(
        "request_id", F.col("score").alias("quality_score"), F.col("band").alias("quality_band"))
    return (_flat(merged).join(fd.composition_measures(merged), "request_id", "left").join(quality, "request_id", "left")
            .join(desc.select("request_id", "description"), "request_id", "left"))


def financial_table_scan(spark: SparkSession, base: str) -> DataFrame:
    return rg.financial_table_scan(read_table(spark, base, "fund_pages"))


def fund_short_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Name, type, risk and annual return of every requested fund, written to ``out`` and read back.

    Closed funds have no type or risk. Without ``out``, a new folder under the checkpoint folder is used.
    """
    m = merge_sources(spark, base)
    is_open = ~F.coalesce(F.col("status").isin("Liquidado", "Fusionado"), F.lit(False))
    asked = fd.title_case(F.replace("query", F.lit("_"), F.lit(" ")))
    report = m.select(
        "request_id", F.when(F.col("provider_id").isNotNull(), F.col("name")).otherwise(asked).alias("name"),
        *(F.when(is_open, F.col(c)).alias(c) for c in ("fund_type", "risk_level")),
        F.coalesce(F.col("annual_return").cast("string"), F.lit("N/A")).alias("annual_return"))
    folder = out or scratch_dir(spark, "fund-short-report")
    report.write.parquet(folder)
    return spark.read.schema(report.schema).parquet(folder)


PROFILE_FLAGS = ("found", "has_price_date", "has_return", "has_holdings")


def coverage_rates(coverage: DataFrame) -> DataFrame:
    """For each flag of :func:`fund_profile_coverage`, how many requests have it and their share."""
    counts = coverage.agg(F.count("*").alias("requests"), *(F.count_if(c).alias(c) for c in PROFILE_FLAGS))
    return counts.unpivot("requests", list(PROFILE_FLAGS), "flag", "with_flag").select(
        "flag", "with_flag", F.try_divide("with_flag", "requests").alias("share"))


def fund_profile_coverage(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Which requests find a fund, a price date, an annual return and holdings.

    The rows go to ``requests`` and the rates of :func:`coverage_rates` to ``rates`` in the folder
    ``out``, by default a new one under the checkpoint folder.
    """
    found = F.col("run").isNotNull()
    coverage = merge_sources(spark, base).select(
        "request_id", found.alias("found"), F.col("price_date").isNotNull().alias("has_price_date"),
        F.col("annual_return").isNotNull().alias("has_return"),
        (found & (F.size(F.coalesce("composition", F.array())) > 0)).alias("has_holdings"))
    folder = out or scratch_dir(spark, "fund-profile-coverage")
    coverage.write.parquet(f"{folder}/requests")
    stored = spark.read.schema(coverage.schema).parquet(f"{folder}/requests")
    coverage_rates(stored).write.parquet(f"{folder}/rates")
    return stored

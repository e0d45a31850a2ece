"""Reading the landing tables.

Every landing table is one Parquet dataset under a base folder. Readers select
columns late so that Catalyst prunes the scan to what each job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = (
    "api_responses",
    "registry_pages",
    "fund_pages",
    "brochure_pages",
    "holding_files",
    "fund_requests",
    "doc_manifest",
    "doc_files",
    "probe_log",
    "monitor_baseline",
    "text_translations",
)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One landing table, ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")

"""The brochure document store: manifest snapshots, freshness, reuse and checks.

The store is a manifest table plus a file listing. Snapshots are written as new
tables and never modified in place; expired entries are listed, never deleted.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondolake.functions.columns import latest_by
from fondolake.session import materialize

DEFAULT_EXPIRY_DAYS = 30
DEFAULT_AS_OF = _dt.datetime(2024, 12, 31, 0, 0, 0)
PDF_SIGNATURE = b"%PDF"
MIN_DOCUMENT_BYTES = 100 * 1024
MIN_FEED_BYTES = 10 * 1024
BYTES_PER_MIB = 1024 * 1024


def as_of_literal(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("timestamp_ntz")


def manifest_upsert(entries: DataFrame, previous: DataFrame | None = None,
                    expiry_days: int = DEFAULT_EXPIRY_DAYS) -> DataFrame:
    """Newest download per (rut, series); a missing expiry is download time plus the default.

    ``previous`` is an earlier snapshot; re-running over it plus the same entries
    gives the same snapshot, because the pick is a deterministic maximum.
    """
    cols = ["rut", "series", "entry_id", "path", "downloaded_at", "expires_at", "size_bytes"]
    rows = entries.select(*cols)
    if previous is not None:
        rows = rows.unionByName(previous.select(*cols))
    snap = latest_by(rows, ["rut", "series"], ["downloaded_at", "entry_id"])
    expires = F.coalesce(F.col("expires_at"), F.col("downloaded_at") + F.expr(f"INTERVAL {expiry_days} DAYS"))
    return snap.select("rut", "series", "entry_id", "path", "downloaded_at",
                       expires.cast("timestamp_ntz").alias("expires_at"), "size_bytes")


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write a snapshot as a new table; an existing table at ``path`` is an error."""
    df.write.mode("errorifexists").parquet(path)


def manifest_expire(snapshot: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return snapshot.select("rut", "series", "path", "expires_at",
                           F.coalesce(as_of_literal(as_of) > F.col("expires_at"), F.lit(False)).alias("expired"))


def write_expiry_lists(expiry: DataFrame, kept_path: str, expired_path: str) -> None:
    """Write kept and expired entries as two tables. No document file is deleted."""
    expiry.filter(~F.col("expired")).write.mode("errorifexists").parquet(kept_path)
    expiry.filter(F.col("expired")).write.mode("errorifexists").parquet(expired_path)


def wanted_pairs(handler_pairs: DataFrame, manifest: DataFrame) -> DataFrame:
    return handler_pairs.select("rut", "series").unionByName(
        manifest.select("rut", "series")).distinct()


def document_freshness(wanted: DataFrame, snapshot: DataFrame, files: DataFrame,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """Absent, file missing, expired or hit for each wanted (rut, series), in that order."""
    present = files.select(F.col("path").alias("file_path")).distinct()
    j = (wanted.join(snapshot.select("rut", "series", "path", "expires_at"), ["rut", "series"], "left")
         .join(present, F.col("path") == F.col("file_path"), "left"))
    state = (F.when(F.col("path").isNull(), "absent")
             .when(F.col("file_path").isNull(), "file_missing")
             .when(F.coalesce(as_of_literal(as_of) > F.col("expires_at"), F.lit(False)), "expired")
             .otherwise("hit"))
    return j.select("rut", "series", "path", state.alias("state"))


def reuse_list(freshness: DataFrame) -> DataFrame:
    """Pairs whose stored document can be reused."""
    return freshness.filter(F.col("state") == "hit").select("rut", "series", "path")


def refetch_list(freshness: DataFrame) -> DataFrame:
    """Pairs whose document must be downloaded again."""
    return freshness.filter(F.col("state") != "hit").select("rut", "series", "state")


def document_reuse_stats(freshness: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Hits, misses, downloads, hit rate, and the stored count and size, in one aggregate."""
    rows = freshness.select(F.lit("wanted").alias("src"), "state",
                            F.lit(None).cast("bigint").alias("size_bytes")).unionByName(
        snapshot.select(F.lit("stored").alias("src"), F.lit(None).cast("string").alias("state"),
                        "size_bytes"))
    wanted = F.col("src") == "wanted"
    stored = F.col("src") == "stored"
    a = rows.agg(
        F.count_if(wanted & (F.col("state") == "hit")).alias("hits"),
        F.count_if(wanted & (F.col("state") != "hit")).alias("misses"),
        F.count_if(stored).alias("stored"),
        F.coalesce(F.sum(F.when(stored, F.col("size_bytes"))), F.lit(0)).alias("stored_bytes"))
    total = F.col("hits") + F.col("misses")
    return a.select(
        "hits", "misses", F.col("misses").alias("downloads"),
        F.when(total > 0, F.col("hits") / total).alias("hit_rate"), "stored",
        (F.col("stored_bytes") / BYTES_PER_MIB).cast("double").alias("stored_mib"))


def duplicate_documents(files: DataFrame) -> DataFrame:
    """Groups of stored files with identical content (MD5), two or more paths each.

    Every file's content is read once, for its digest. Digests are counted with a partial
    aggregate first, so only shared digests carry their paths into the final grouping.
    """
    digests = materialize(files.select("path", "length", F.md5("content").alias("md5")))
    shared = digests.groupBy("md5").agg(F.count("*").alias("copies")).filter(F.col("copies") > 1)
    return (digests.join(shared, "md5", "left_semi")
            .groupBy("md5").agg(F.count("*").alias("copies"), F.max("length").alias("length"),
                                F.array_sort(F.collect_list("path")).alias("paths")))


def document_checks(files: DataFrame) -> DataFrame:
    """PDF signature and size check per stored file."""
    is_pdf = F.coalesce(F.substring("content", 1, 4) == F.lit(PDF_SIGNATURE), F.lit(False))
    status = (F.when(~is_pdf, "critical").when(F.col("length") < MIN_DOCUMENT_BYTES, "warning")
              .otherwise("ok"))
    return files.select("path", "length", (F.col("length") / 1024).alias("size_kib"),
                        is_pdf.alias("is_pdf"), status.alias("status"), is_pdf.alias("accepted"))


def feed_filter(files: DataFrame) -> DataFrame:
    """Landed PDF files over 10 KiB; the content itself is not inspected."""
    return files.filter(F.col("path").endswith(".pdf") & (F.col("length") > MIN_FEED_BYTES)).select(
        "path", "modification_time", "length")


def output_inventory(listing: DataFrame) -> DataFrame:
    """JSON and workbook outputs with size in KiB, their record kind and how many files have the same kind.

    ``listing`` has ``path`` and ``length``. The record kind is the first word of a name like
    ``fondo_123.json``; files in a ``kind=`` folder have that kind.
    """
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    kind = F.when(name.endswith(".json"), "json").when(name.endswith(".xlsx"), "workbook")
    files = listing.select(
        "path", name.alias("name"), kind.alias("kind"), F.round(F.col("length") / 1024, 2).alias("size_kib"),
        F.coalesce(F.nullif(F.regexp_extract("path", r"/kind=([^/]+)/", 1), F.lit("")),
                   F.regexp_extract(name, r"^(\p{L}+)[_-]", 1)).alias("record_kind")).filter(F.col("kind").isNotNull())
    counts = files.groupBy("kind", "record_kind").agg(F.count("*").alias("files_of_kind"))
    return files.join(counts, ["kind", "record_kind"])

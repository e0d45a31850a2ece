"""Restartable jobs: the document feed and manifest upserts give the batch result on rerun.

The file listings below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from fondolake.operators import documents as d
from fondolake.streaming.feeds import run_document_feed

T0 = dt.datetime(2024, 3, 1, 12, 0)


def _write_listing(spark, folder, rows):
    df = spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content binary")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "doc_files.parquet"))


def test_document_feed_emits_each_path_once_across_restarts(spark, tmp_path):
    base = str(tmp_path / "landing")
    rows = [("/d/a.pdf", T0, 20000, b"%PDF-1"), ("/d/b.pdf", T0, 10240, b"%PDF-1"),
            ("/d/c.pdf.crdownload", T0, 50000, b"%PDF-1"), ("/d/d.tmp", T0, 50000, b""),
            ("/d/e.PDF", T0, 50000, b"%PDF-1"), ("/d/f.pdf", T0, 30000, b"<html>error</html>")]
    _write_listing(spark, base, rows)
    state = str(tmp_path / "state")
    out = run_document_feed(spark, base, state)
    first = sorted(r.path for r in spark.read.parquet(out).collect())
    assert first == ["/d/a.pdf", "/d/f.pdf"]
    # A restart over the same landing table emits nothing new.
    run_document_feed(spark, base, state)
    again = [r.path for r in spark.read.parquet(out).collect()]
    assert sorted(again) == first
    # Of files that land later, only those not seen before.
    more = spark.createDataFrame([("/d/a.pdf", T0, 20000, b"%PDF-1"), ("/d/g.pdf", T0, 20000, b"%PDF-1")],
                                 "path string, modification_time timestamp_ntz, length bigint, content binary")
    more.coalesce(1).write.mode("append").parquet(os.path.join(base, "doc_files.parquet"))
    run_document_feed(spark, base, state)
    assert sorted(r.path for r in spark.read.parquet(out).collect()) == [*first, "/d/g.pdf"]


def test_manifest_upsert_is_idempotent(spark):
    entries = spark.createDataFrame(
        [(1, "10", "A", "/d/1.pdf", T0, None, 100),
         (2, "10", "A", "/d/2.pdf", T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=8), 200),
         (3, "10", "A", "/d/3.pdf", T0 + dt.timedelta(days=1), None, 300),
         (4, "11", "B", "/d/4.pdf", T0, None, 400)],
        "entry_id bigint, rut string, series string, path string, downloaded_at timestamp_ntz, "
        "expires_at timestamp_ntz, size_bytes bigint")
    snap = d.manifest_upsert(entries)
    rows = {(r.rut, r.series): r for r in snap.collect()}
    # Equal download times go to the greater entry id; a missing expiry is 30 days on.
    assert rows[("10", "A")].entry_id == 3
    assert rows[("10", "A")].expires_at == T0 + dt.timedelta(days=31)
    again = d.manifest_upsert(entries, previous=snap)
    assert sorted(again.collect()) == sorted(snap.collect())


def test_resumed_fund_run_equals_the_first_batch(spark, data_dir, tmp_path):
    from fondolake.plans.funds import fund_profile
    from fondolake.streaming.feeds import incremental_fund_run

    source = os.path.join(data_dir, "sf0.001")
    base, state = tmp_path / "landing", str(tmp_path / "state")
    base.mkdir()
    for name in os.listdir(source):
        if name.endswith(".parquet") and name != "fund_requests.parquet":
            (base / name).symlink_to(os.path.join(source, name))
    requests = spark.read.parquet(os.path.join(source, "fund_requests.parquet"))
    slices = [requests.filter(f"request_id % 2 = {i}").coalesce(1) for i in (0, 1)]
    columns = ["request_id", "run", "method", "name", "quality_score", "description"]
    batch = sorted(tuple(r) for r in fund_profile(spark, source).select(*columns).collect())

    slices[0].write.parquet(str(base / "fund_requests.parquet"))
    first = incremental_fund_run(spark, str(base), state).count()
    assert first == slices[0].count()
    # While the run is stopped, the registry loses all its pages and more requests land.
    (base / "registry_pages.parquet").unlink()
    spark.read.parquet(os.path.join(source, "registry_pages.parquet")).limit(0).write.parquet(str(base / "registry_pages.parquet"))
    slices[1].write.mode("append").parquet(str(base / "fund_requests.parquet"))
    resumed = incremental_fund_run(spark, str(base), state).select(*columns)
    assert sorted(tuple(r) for r in resumed.collect()) == batch


def test_small_files_of_requests_share_a_slice(spark, tmp_path):
    from fondolake.streaming.feeds import run_fund_requests

    base = str(tmp_path / "landing")
    spark.range(30).selectExpr("id AS request_id", "'fondo' AS query").repartition(3).write.parquet(f"{base}/fund_requests.parquet")

    def slices(name, **size):
        out = run_fund_requests(spark, base, str(tmp_path / name), lambda spark, base, requests: requests, **size)
        rows = spark.read.parquet(out)
        assert sorted(r.request_id for r in rows.collect()) == list(range(30))
        return rows.select("slice").distinct().count()

    assert slices("together") == 1
    assert slices("apart", slice_bytes=1) == 3

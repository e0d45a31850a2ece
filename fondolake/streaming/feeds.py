"""Incremental jobs on Structured Streaming.

The jobs read a landing table as a file stream and keep their progress in a
checkpoint under the shared folder named by ``spark.checkpoint.dir``, so a
stopped job resumes where it left off and the result equals one batch run.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from fondolake.operators.currencies import merged_bars, partial_bars
from fondolake.operators.documents import feed_filter
from fondolake.plans.funds import FundSources, fund_profile, fund_sources
from fondolake.session import checkpoint_root
from fondolake.sources.responses import fx_quote_scan
from fondolake.sources.tables import read_table


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# Stored requests of one slice, some fifty thousand. Each slice is matched with all funds, however few requests it has.
SLICE_BYTES = 1 << 20
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, for state that grows with all rows ever seen."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(jpath).isDirectory()


def _table_stream(spark: SparkSession, base: str, name: str, **options) -> DataFrame:
    """A landing table read as a file stream (only that table's files).

    A table stored as a folder of Parquet files is streamed from that folder, so
    files added to it later are picked up; a table stored as one file is streamed
    from its parent folder, filtered to that file name.
    """
    path = f"{base.rstrip('/')}/{name}.parquet"
    schema = read_table(spark, base, name).schema
    reader = spark.readStream.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def run_document_feed(spark: SparkSession, base: str, state_dir: str) -> str:
    """Emit each new qualifying PDF once into ``state_dir/out``; returns that folder.

    Paths are de-duplicated in the stream's state, so a restart with the same
    ``state_dir`` emits no path twice. The state lies on disk (RocksDB), since it grows with
    every path ever seen.
    """
    files = _table_stream(spark, base, "doc_files")
    feed = feed_filter(files).dropDuplicates(["path"])
    out = os.path.join(state_dir, "out")
    with _state_on_disk(spark):
        q = (feed.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
             .outputMode("append").trigger(availableNow=True).start())
        q.awaitTermination()
    return out


def new_document_feed(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Landed PDF files over 10 KiB, emitted once each, read back from the sink.

    A later call with the same ``state_dir`` adds only new files; without it the feed starts afresh.
    """
    state = state_dir or os.path.join(checkpoint_root(spark), f"document-feed-{uuid.uuid4().hex}")
    out = run_document_feed(spark, base, state)
    return spark.read.parquet(out)


def run_quote_bars(spark: SparkSession, base: str, state_dir: str, **options) -> str:
    """Sum up each slice of newly landed quotes as partial daily bars; returns their folder.

    Response ids already seen are kept in the stream's state, so replayed rows count once. No quote
    is too late: a bar is merged from the parts of all slices. A slice that is run again after a
    failure replaces its own part.
    """
    out = os.path.join(state_dir, "out")
    quotes = fx_quote_scan(_table_stream(spark, base, "api_responses", **options))

    def write_slice(batch: DataFrame, batch_id: int) -> None:
        partial_bars(batch).write.mode("overwrite").parquet(os.path.join(out, f"slice={batch_id}"))

    with _state_on_disk(spark):
        q = (quotes.writeStream.foreachBatch(write_slice)
             .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
             .trigger(availableNow=True).start())
        q.awaitTermination()
    return out


def fx_daily_bars(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Opening, highest, lowest and closing rate of every currency pair and day, from the quote stream.

    A later call with the same ``state_dir`` reads only newly landed responses and brings the bars up to date.
    """
    state = state_dir or os.path.join(checkpoint_root(spark), f"quote-bars-{uuid.uuid4().hex}")
    return merged_bars(spark.read.parquet(run_quote_bars(spark, base, state)))


def run_fund_requests(spark: SparkSession, base: str, state_dir: str, process,
                      slice_bytes: int = SLICE_BYTES) -> str:
    """Process fund requests as a restartable stream in slices of ``slice_bytes``, or of one larger file.

    ``process(spark, base, requests)`` turns one slice of requests into result
    rows. Each slice is written under its batch id with overwrite, so a batch
    replayed after a failure replaces its own output and nothing else.
    """
    out = os.path.join(state_dir, "out")
    requests = _table_stream(spark, base, "fund_requests", maxBytesPerTrigger=str(slice_bytes))

    def write_slice(batch: DataFrame, batch_id: int) -> None:
        result = process(spark, base, batch)
        result.write.mode("overwrite").parquet(os.path.join(out, f"slice={batch_id}"))

    q = (requests.writeStream.foreachBatch(write_slice)
         .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return out


def stored_sources(spark: SparkSession, base: str, state_dir: str) -> FundSources:
    """The funds' sources as they were when the run that keeps its state in ``state_dir`` began.

    They are written to a folder of their own, which counts once ``sources-version`` names it,
    so a run that stops while writing starts them anew.
    """
    version = os.path.join(state_dir, "sources-version")
    if not _exists(spark, os.path.join(version, "_SUCCESS")):
        folder = f"sources-{uuid.uuid4().hex}"
        sources = fund_sources(spark, base, store=False)
        for field in fields(FundSources):
            getattr(sources, field.name).write.parquet(os.path.join(state_dir, folder, field.name))
        spark.createDataFrame([(folder,)], "folder string").write.mode("append").parquet(version)
    folder = os.path.join(state_dir, spark.read.parquet(version).first()["folder"])
    return FundSources(**{f.name: spark.read.parquet(os.path.join(folder, f.name)) for f in fields(FundSources)})


def incremental_fund_run(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Fund profiles built slice by slice from the request stream, read back.

    A later call with the same ``state_dir`` resumes after the last finished slice, against the
    same version of the sources, so that all slices together equal one batch.
    """
    state = state_dir or os.path.join(checkpoint_root(spark), f"fund-run-{uuid.uuid4().hex}")
    sources = stored_sources(spark, base, state)
    out = run_fund_requests(spark, base, state, lambda s, b, reqs: fund_profile(s, b, reqs, sources))
    return spark.read.parquet(out).drop("slice")

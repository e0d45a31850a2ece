"""Holdings reports compared across funds: what they hold of each issuer, and which funds hold the same."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondolake.functions.columns import latest_by
from fondolake.operators.histories import counting_reports
from fondolake.operators.holdings import strip_ws
from fondolake.session import materialize

MIN_OVERLAP = 0.2
# Funds in a block; a task compares two blocks.
BLOCK_FUNDS = 4000
# Pairs that a task hands on at a time.
BATCH_PAIRS = 100_000
OVERLAP_SCHEMA = pa.schema([("rut_a", pa.string()), ("rut_b", pa.string()), ("month_a", pa.date32()), ("month_b", pa.date32()),
                            ("shared", pa.int64()), ("overlap", pa.float64())])


def plain_spaces(text: Column) -> Column:
    """Text without outer white space and with every inner run of it as one space."""
    return strip_ws(F.regexp_replace(text, r"(?U)\s+", " "))


def issuer_exposure(reports: DataFrame, lines: DataFrame) -> DataFrame:
    """Per month and issuer: the funds that hold it, their amount, its share of all and of the most exposed fund.

    ``lines`` comes from ``histories.report_lines``. Lines without an issuer count only in the totals.
    """
    kept = counting_reports(reports, lines)
    months = kept.groupBy("report_month").agg(F.sum("total").alias("month_total"))
    held = lines.withColumn("issuer", F.upper(plain_spaces("issuer"))).filter("issuer != ''").groupBy("report_id", "issuer").agg(
        F.sum("amount").alias("held"), F.count("*").alias("held_lines"))
    issuers = held.join(kept, "report_id").groupBy("report_month", "issuer").agg(
        F.count("*").alias("funds"), F.sum("held_lines").alias("lines"), F.sum("held").alias("amount"),
        F.max(F.col("held") / F.col("total")).alias("max_fund_share"))
    return issuers.join(months, "report_month").select(
        "report_month", "issuer", "funds", "lines", "amount", (F.col("amount") / F.col("month_total")).alias("share"),
        "max_fund_share")


def latest_weights(reports: DataFrame, lines: DataFrame) -> DataFrame:
    """The weight of every instrument in each fund's latest report; instruments without an amount are left out."""
    latest = latest_by(counting_reports(reports, lines), ["rut"], ["report_month"], ["report_month", "report_id", "total"])
    instruments = lines.filter("amount > 0").groupBy("report_id", F.lower(plain_spaces("name")).alias("instrument")).agg(
        F.sum("amount").alias("amount"))
    return instruments.join(latest, "report_id").select(
        "rut", F.col("report_month").alias("month"), "instrument", (F.col("amount") / F.col("total")).alias("weight"))


def _block_overlaps(min_overlap: float):
    """Compares the funds of two blocks, or of one with itself; each fund is a row with its instruments and weights."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches).combine_chunks()
        ruts = group["rut"].to_pylist()
        block, first, second = (group[c].to_numpy() for c in ("block", "first", "second"))
        rank = np.empty(len(ruts), dtype=np.int64)
        rank[sorted(range(len(ruts)), key=ruts.__getitem__)] = np.arange(len(ruts))
        instruments = [np.asarray(x) for x in group["instruments"].to_pylist()]
        weights = [np.asarray(x) for x in group["weights"].to_pylist()]
        left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
        if not len(left) or not len(right):
            return

        # Who of the right block holds each instrument, as ranges of arrays sorted by instrument.
        held = np.concatenate([instruments[r] for r in right])
        order = np.argsort(held, kind="stable")
        held, held_weight = held[order], np.concatenate([weights[r] for r in right])[order]
        holder = np.repeat(np.arange(len(right)), [len(instruments[r]) for r in right])[order]
        rut, month = (group[c].combine_chunks() for c in ("rut", "month"))

        def pairs(found):
            a, b, shared, overlap = (np.concatenate(x) for x in zip(*found))
            return pa.record_batch([rut.take(pa.array(a)), rut.take(pa.array(b)), month.take(pa.array(a)), month.take(pa.array(b)),
                                    pa.array(shared), pa.array(overlap)], schema=OVERLAP_SCHEMA)

        found, waiting = [], 0
        for i in left:
            overlap, shared = np.zeros(len(right)), np.zeros(len(right), dtype=np.int64)
            starts, ends = np.searchsorted(held, instruments[i]), np.searchsorted(held, instruments[i], side="right")
            for weight, start, end in zip(weights[i], starts, ends):
                overlap[holder[start:end]] += np.minimum(held_weight[start:end], weight)
                shared[holder[start:end]] += 1
            enough = overlap >= min_overlap
            if first[0] == second[0]:
                enough &= rank[right] > rank[i]
            near = np.flatnonzero(enough)
            others = right[near]
            found.append((np.where(rank[others] > rank[i], i, others), np.where(rank[others] > rank[i], others, i),
                          shared[near], overlap[near]))
            waiting += len(near)
            if waiting >= BATCH_PAIRS:
                yield pairs(found)
                found, waiting = [], 0
        if found:
            yield pairs(found)
    return compare


def fund_overlap(weights: DataFrame, min_overlap: float = MIN_OVERLAP, block_funds: int = BLOCK_FUNDS) -> DataFrame:
    """Pairs of funds whose portfolios agree in at least ``min_overlap`` of their weight.

    ``weights`` comes from ``latest_weights``. Funds are dealt into blocks of about ``block_funds``, and each
    pair of blocks is compared in one task. So what is exchanged are the portfolios, once for each block, and
    never the pairs of funds, of which widely held instruments such as cash make very many.
    """
    if not 0 < min_overlap <= 1:
        raise ValueError("min_overlap must be above 0 and at most 1")
    # An instrument of a single fund is in no overlap. The others get numbers, which are stored so that they stay the same.
    common = materialize(weights.groupBy("instrument").agg(F.count("*").alias("holders")).filter("holders > 1")
                         .select("instrument", F.monotonically_increasing_id().alias("number")))
    funds = materialize(weights.join(common, "instrument").groupBy("rut", "month").agg(
        F.collect_list(F.struct("number", "weight")).alias("held")))
    blocks = max(1, math.ceil(funds.count() / block_funds))
    dealt = (funds.select("rut", "month", F.col("held.number").alias("instruments"), F.col("held.weight").alias("weights"),
                          F.pmod(F.xxhash64("rut"), F.lit(blocks)).cast("int").alias("block"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .select("*", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")).drop("other"))
    return dealt.groupBy("first", "second").applyInArrow(
        _block_overlaps(min_overlap), "rut_a string, rut_b string, month_a date, month_b date, shared bigint, overlap double")

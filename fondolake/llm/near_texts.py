"""Near-duplicate texts: similarity sketches, banding, and exact verification.

1. Every whole text becomes its set of word shingles and a similarity sketch of the
   set, and the sketch becomes a few band hashes. Texts with equal sets are one class
   from here on.
2. Classes that share a band hash may be near. Each is tied to the smallest of its
   bucket, so a bucket of any size gives one row per member, and connected components
   turn these ties into clusters. Every near pair lies within a cluster.
3. Within clusters the full sets are compared exactly. Large clusters are compared
   block by block in separate tasks. A task follows links from the sets outside the
   largest connected part until no pair of parts is left unchecked, so it need not
   visit all pairs of a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondolake.llm.batches import slices
from fondolake.llm.components import components
from fondolake.llm.shingles import bands, mix, shingles, sketch
from fondolake.session import materialize

# 24 bands of 5 coordinates: two sets that overlap by 0.8 share no band once in 14,000 times.
BANDS = 24
BAND_ROWS = 5
BLOCK_ROWS = 1000


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, two keys that only equal sets share, and ``bands`` (null without shingles)."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, keys, banded = [], [], []
            for text in batch.column(1).to_pylist():
                items = shingles(text, words)
                sizes.append(len(items))
                keys.append((items.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(items), initial=0)))
                banded.append(_signed(bands(sketch(items, BANDS * BAND_ROWS), BAND_ROWS)) if len(items) else None)
            keys = _signed(np.array(keys, np.uint64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]),
                 pa.array(banded, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "key_a", "key_b", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, n_shingles long, key_a long, key_b long, bands array<long>")


def linked_parts(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it is linked with over any number of steps.

    Sets are linked when ``100 * intersection >= percent * union``. A set is compared
    with all others at once, and sets of the largest part are visited last: when all
    others have been, no link between two parts can remain.
    """
    sizes = np.array([len(s) for s in sets])
    _, items = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    part, visited = np.arange(len(sets)), np.zeros(len(sets), bool)
    marked = np.zeros(items.max(initial=0) + 1, bool)
    while True:
        largest = np.bincount(part).argmax()
        todo = np.flatnonzero(~visited & (part != largest))
        if not len(todo):
            return part
        at = todo[0]
        own = items[starts[at]:starts[at] + sizes[at]]
        marked[own] = True
        common = np.add.reduceat(marked[items], starts, dtype=np.int64)
        marked[own] = False
        visited[at] = True
        joined = np.unique(part[100 * common >= percent * (sizes + sizes[at] - common)])
        part[np.isin(part, joined)] = joined[0]


def near_texts(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: its number of distinct shingles and its group of near-duplicates.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over links of
    ``percent`` Jaccard similarity or more) and ``kept`` (whether that is the document's
    own). Null, empty and blank texts have no shingles and link with nothing. Repeated
    rows come back as often as they occur. An empty table gives an empty result.
    """
    signed = materialize(signatures(docs, words))
    keys = ["key_a", "key_b", "n_shingles"]
    classes = signed.filter("n_shingles > 0").groupBy(*keys).agg(F.min("doc_id").alias("rep"))
    banded = (signed.filter("n_shingles > 0").join(classes.select("rep").distinct(), F.col("doc_id") == F.col("rep"))
              .select("rep", F.posexplode("bands").alias("band", "hash")))
    buckets = banded.groupBy("band", "hash").agg(F.min("rep").alias("low"), F.max("rep").alias("high"))
    ties = banded.join(buckets.filter("low < high"), ["band", "hash"]).select(F.col("rep").alias("a"), F.col("low").alias("b"))
    clusters = materialize(components(ties.distinct()))

    def as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingles(text, words).tobytes() for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sets, pa.binary())],
                                             ["component", "node", "items"])

    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    members = (clusters.join(docs.select(F.col("doc_id").alias("node"), "text").dropDuplicates(["node"]), "node")
               .select("component", "node", "text").mapInArrow(as_sets, "component long, node long, items binary")
               .join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("component", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
                       "node", "items"))

    def verify(table: pa.Table) -> pa.Table:
        ids = table["node"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table["items"].to_pylist()]
        low = ids[linked_parts(sets, percent)]
        return pa.table({"a": ids[low != ids], "b": low[low != ids]})

    links = members.groupBy("component", "first", "second").applyInArrow(verify, "a long, b long")
    groups = components(links).withColumnRenamed("node", "rep")
    named = classes.join(groups, "rep", "left").select(*keys, F.coalesce("component", "rep").alias("component_id"))
    return (signed.join(named, keys, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))

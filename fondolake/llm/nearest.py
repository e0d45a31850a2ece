"""Nearest neighbours by inner product, with multi-probe p-stable hashing.

Each table cuts a few random Gaussian projections of the vectors into intervals, and
the interval numbers name a vector's bucket. A query visits its own bucket and then
buckets next to it, in the order in which they are expected to hold near vectors.
Every vector in a visited bucket counts, and the best are scored exactly. Visits reach
most of the table, so vectors are dealt out evenly, whatever their buckets, and each
meets a query once.

One more component brings all vectors to the same length, so that the nearest by
distance are those with the largest inner product. Vectors are hashed in bands of similar
length, because beside a much longer one they would all look alike. A query whose buckets
hold too few vectors is compared with all of them.
"""

from __future__ import annotations

import heapq
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fondolake.llm.vectors import matrix, row_counts, usable
from fondolake.session import materialize

# Wide intervals and many probes: the nearest vectors of embeddings without tight
# clusters are hardly nearer than the rest, and recall comes only from looking widely.
TABLES = 3
PROJECTIONS = 5
WIDTH = 2.0
PROBES = 52
# Bucket numbers hold the band from this bit on, above the projections and the table.
BAND_BIT = 10 * PROJECTIONS + 2
# Vectors and queries that meet in one task: rows, or more of them up to so many components.
GROUP_ROWS, GROUP_COMPONENTS = 5000, 2 ** 20
QUERY_ROWS, QUERY_COMPONENTS = 3000, 2 ** 19
# Queries that are scored at once, and vectors that are ranked before all others.
SCORED_QUERIES = 500
SAMPLE_ROWS = 2000


def probe_order(projections: int, probes: int) -> list[tuple[int, ...]]:
    """Sets of steps to neighbouring intervals, most promising first.

    A step is named by its place when all steps of a query are sorted by the distance to
    the border that they cross. The expected squared distance of each place ranks the sets.
    """
    k = projections
    squared = [j * (j + 1) / (4 * (k + 1) * (k + 2)) for j in range(1, k + 1)]
    squared += [1 - (2 * k + 1 - j) / (k + 1) + (2 * k + 1 - j) * (2 * k + 2 - j) / (4 * (k + 1) * (k + 2))
                for j in range(k + 1, 2 * k + 1)]
    found, heap = [()], [(squared[0], (0,))]
    while heap and len(found) < probes:
        cost, steps = heapq.heappop(heap)
        if all(2 * k - 1 - step not in steps for step in steps):  # not both ways in one projection
            found.append(steps)
        last = steps[-1]
        if last + 1 < 2 * k:
            heapq.heappush(heap, (cost - squared[last] + squared[last + 1], (*steps[:-1], last + 1)))
            heapq.heappush(heap, (cost + squared[last + 1], (*steps, last + 1)))
    return found


class Tables:
    """Bucket numbers of vectors and of the probes of queries.

    ``longest`` has the length of the longest vector of each band, in descending order.
    """

    def __init__(self, dimensions: int, longest: list[float], seed: int = 0):
        random = np.random.default_rng(seed)
        self.longest = np.array(longest)
        self.directions = random.standard_normal((TABLES, dimensions + 1, PROJECTIONS))
        self.shifts = random.uniform(0, WIDTH, (TABLES, PROJECTIONS))
        self.order = probe_order(PROJECTIONS, PROBES)

    def _number(self, table: int, cells: np.ndarray) -> np.ndarray:
        """One number per bucket of a band: 10 bits for each projection, and the table."""
        shifted = (cells.astype(np.int64) + 512) & 1023
        return (shifted << (10 * np.arange(PROJECTIONS))).sum(-1) + (table << 10 * PROJECTIONS)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        lengths = np.linalg.norm(vectors, axis=1)
        # The last band whose longest vector is as long, but for rounding.
        band = np.maximum(np.searchsorted(-self.longest, -lengths * (1 - 1e-9), side="right") - 1, 0)
        scaled = vectors / self.longest[band, None]
        last = np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(1, keepdims=True)))
        full = np.hstack([scaled, last])
        return np.stack([self._number(t, np.floor((full @ self.directions[t] + self.shifts[t]) / WIDTH))
                         for t in range(TABLES)], 1) + (band[:, None] << BAND_BIT)

    def probes(self, queries: np.ndarray) -> np.ndarray:
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        full, found = np.hstack([unit, np.zeros((len(unit), 1))]), []
        for t in range(TABLES):
            at = (full @ self.directions[t] + self.shifts[t]) / WIDTH
            cell = np.floor(at)
            steps = np.argsort(np.hstack([at - cell, cell + 1 - at]), axis=1)
            for chosen in self.order:
                moved = cell.copy()
                for place in chosen:
                    way, projection = np.divmod(steps[:, place], PROJECTIONS)
                    moved[np.arange(len(moved)), projection] += 2 * way - 1
                found.append(self._number(t, moved))
        found = np.stack(found, 1)
        return np.hstack([found + (band << BAND_BIT) for band in range(len(self.longest))])


def _visited(tables: Tables, queries: np.ndarray, which: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Whether each query id visits each of the sorted ``buckets``. ``which`` numbers the ids of ``queries``."""
    probes = tables.probes(queries)
    place = np.minimum(np.searchsorted(buckets, probes), len(buckets) - 1)
    query, probe = np.nonzero(buckets[place] == probes)
    visited = np.zeros((which.max() + 1, len(buckets)), bool)
    visited[which[query], place[query, probe]] = True
    return visited


def _best(queries: pa.Table, vectors: pa.Table, k: int, tables: Tables | None) -> pa.Table:
    """The ``k`` best of ``vectors`` for each query among those in buckets that it visits, or among all without ``tables``.

    Rows with the same query id visit each other's buckets too. Of vectors with the same id the best counts.
    """
    query_ids, vec_ids = queries["query_id"].to_numpy(), vectors["vec_id"].to_numpy()
    asked, stored = matrix(queries["embedding"]), matrix(vectors["embedding"])
    found: list[tuple] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    ids = np.unique(query_ids) if len(stored) else []
    if len(ids):
        own = tables.buckets(stored) if tables else np.zeros((len(stored), 1), np.int64)
        buckets, places = np.unique(own, return_inverse=True)
        places = places.reshape(own.shape)
        different = np.unique(vec_ids, return_index=True)[1]
        sample = different[::-(-len(different) // SAMPLE_ROWS)]
        sample_ids, sample_places = vec_ids[sample], places[sample]
        rounding = 1e-9 * np.linalg.norm(stored, axis=1).max() * np.linalg.norm(asked, axis=1)
    for start in range(0, len(ids), SCORED_QUERIES):
        some = ids[start:start + SCORED_QUERIES]
        rows = np.flatnonzero(np.isin(query_ids, some))
        which = np.searchsorted(some, query_ids[rows])
        visited = _visited(tables, asked[rows], which, buckets) if tables else np.ones((len(some), 1), bool)
        scores = (score for first in range(0, len(rows), SCORED_QUERIES)
                  for score in asked[rows[first:first + SCORED_QUERIES]] @ stored.T)
        for row, number, score in zip(rows, which, scores):
            query_id, seen = query_ids[row], visited[number]
            # The k best of a sample show what the k best of all reach at least.
            few = score[sample[seen[sample_places].any(1) & (sample_ids != query_id)]]
            least = np.partition(few, -k)[-k] - rounding[row] if len(few) >= k else -np.inf
            near = np.flatnonzero(score >= least)
            near = near[seen[places[near]].any(1) & (vec_ids[near] != query_id)]
            exact = (stored[near] * asked[row]).sum(1)
            order = np.lexsort((vec_ids[near], -exact))
            best = order[np.sort(np.unique(vec_ids[near[order]], return_index=True)[1])[:k]]
            found.append((np.full(len(best), query_id), vec_ids[near[best]], exact[best]))
    result = pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))
    return result.group_by(result.column_names).aggregate([])  # a repeated query finds the same again


def _nearest_of_size(stored: DataFrame, asked: DataFrame, k: int, seed: int) -> DataFrame:
    """:func:`nearest` for usable vectors with equally many components."""
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    shape = stored.agg(F.count("*").alias("n"), F.max(length).alias("longest"),
                       F.max(F.size("embedding")).alias("dimensions")).first()
    # Each band reaches down to half the length of the longest vector.
    bands = (stored.select(length.alias("length")).groupBy(F.floor(F.log2(F.lit(shape["longest"]) / F.col("length"))))
             .agg(F.max("length").alias("longest")).orderBy(F.desc("longest")).collect())
    tables = Tables(shape["dimensions"] or 1, [band["longest"] for band in bands] or [1.0], seed)

    group_rows = max(GROUP_ROWS, GROUP_COMPONENTS // (shape["dimensions"] or 1))
    query_rows = max(QUERY_ROWS, QUERY_COMPONENTS // (shape["dimensions"] or 1))

    def met(asked: DataFrame, tables: Tables | None) -> DataFrame:
        """The best of ``stored`` for each query. Each group of vectors meets each block of queries in one task."""
        def best(left: pa.Table, right: pa.Table) -> pa.Table:
            return _best(left, right, k, tables)

        groups, blocks = -(-shape["n"] // group_rows) or 1, -(-asked.count() // query_rows) or 1
        queries = (asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
                   .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
        vectors = (stored.withColumn("group", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(groups)).cast("int"))
                   .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
        found = (queries.groupBy("group", "block").cogroup(vectors.groupBy("group", "block"))
                 .applyInArrow(best, "query_id long, vec_id long, score double"))
        ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))

    found = materialize(met(asked, tables))
    enough = found.groupBy("query_id").count().filter(F.col("count") >= min(k, shape["n"]))
    short = materialize(asked.join(enough, "query_id", "left_anti"))
    if short.isEmpty():
        return found
    return found.join(enough, "query_id", "left_semi").select(*found.columns).unionByName(met(short, None))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, seed: int = 0) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each row of ``queries``, itself left out.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product of the
    original vectors; ties go to the smaller ``vec_id``. Vectors that are null, zero or not
    finite take no part, and others meet only vectors of as many components. Fewer than ``k`` rows come back only
    where there are fewer others. An empty table gives an empty result.
    """
    # Of equal vectors no query needs more than the first k, and one more for itself.
    copies = Window.partitionBy("key_a", "key_b").orderBy("vec_id")
    stored = materialize(usable(vectors).withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)
                         .select("vec_id", "embedding"))
    asked = materialize(usable(queries).select(F.col("vec_id").alias("query_id"), "embedding"))
    # Vectors compare only with those of as many components.
    sizes = sorted(row_counts(stored).keys() & row_counts(asked).keys()) or [0]
    size = F.size("embedding")
    return reduce(DataFrame.unionByName, [_nearest_of_size(stored.filter(size == n), asked.filter(size == n), k, seed) for n in sizes])

"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree splits the vectors again and again by their projection on a random
direction. Vectors close to a split go to both sides, so that near vectors seldom
part, and several trees make up for those that do. Larger tables have deeper trees, which
part more pairs, so made pairs show how many trees a table needs. Vectors are compared
only within a leaf, with exact cosines.

The splits follow from a seed and from a bounded sample that every task holds; below
the sample's resolution they go on with the last part of it. A group of nearly equal
vectors is left whole, because every split would send most of it both ways. A leaf
with many vectors is compared block by block in separate tasks. Tasks return counts
and the shape of each connected part, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondolake.llm.components import components
from fondolake.llm.vectors import matrix, row_counts, unit_vectors, usable, with_keys
from fondolake.session import materialize

SAMPLE = 10_000
# At least; more are taken until so few of this many made pairs share no leaf.
TREES = 4
LOSS = 0.0002
MADE_PAIRS = 20_000
LEAF_ROWS = 200
BLOCK_ROWS = 1500
# On either side of a split, in standard deviations of a unit vector's projection on a random
# direction. These shrink with the root of the dimensions, as do distances between projections.
OVERLAP = 0.16


class Forest:
    """Assigns unit vectors to the leaves of random-projection trees."""

    def __init__(self, sample: np.ndarray, rows: int, trees: int = TREES, leaf_rows: int = LEAF_ROWS,
                 overlap: float = OVERLAP, seed: int = 0):
        self.sample, self.rows, self.trees = sample, rows, trees
        self.leaf_rows, self.overlap, self.seed = leaf_rows, overlap / np.sqrt(max(1, sample.shape[1])), seed
        self.splits: dict = {}

    def _split(self, tree: int, node: int, part: np.ndarray) -> tuple[np.ndarray, float] | None:
        """Direction and threshold of a node; none where over half of it would go both ways."""
        if (tree, node) not in self.splits:
            direction = np.random.default_rng([self.seed, tree, node]).standard_normal(self.sample.shape[1])
            direction /= np.linalg.norm(direction)
            at = self.sample[part] @ direction
            middle = float(np.median(at))
            whole = np.mean(np.abs(at - middle) <= self.overlap) > 0.5
            self.splits[tree, node] = None if whole else (direction, middle)
        return self.splits[tree, node]

    def leaves(self, vectors: np.ndarray, first: int = 0) -> list[np.ndarray]:
        """The leaf numbers of each vector from tree ``first`` on, ascending; equal numbers mean a shared leaf."""
        found, who = [], []
        for tree in range(first, self.trees):
            todo = [(1, float(self.rows), np.arange(len(self.sample)), np.arange(len(vectors)))]
            while todo:
                node, size, part, rows = todo.pop()
                split = self._split(tree, node, part) if size > self.leaf_rows and node < 1 << 52 else None
                if split is None:
                    found.append(np.full(len(rows), (tree << 53) + node))
                    who.append(rows)
                    continue
                direction, middle = split
                at, of_sample = vectors[rows] @ direction - middle, self.sample[part] @ direction - middle
                for child, side in ((2 * node, -1), (2 * node + 1, 1)):
                    inside = rows[side * at >= -self.overlap]
                    if len(inside):
                        smaller = part[side * of_sample >= -self.overlap]
                        todo.append((child, size / 2, smaller if len(smaller) >= 16 else part, inside))
        leaf, row = np.concatenate(found), np.concatenate(who)
        order = np.lexsort((leaf, row))
        return np.split(leaf[order], np.cumsum(np.bincount(row, minlength=len(vectors)))[:-1])


def made_pairs(sample: np.ndarray, threshold: float, n: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """``n`` vectors of the sample, and for each a vector in a random direction at cosine ``threshold``."""
    random = np.random.default_rng([seed, n])
    some = sample[random.integers(0, len(sample), n)]
    across = random.standard_normal(some.shape)
    across -= (across * some).sum(1, keepdims=True) * some
    across /= np.maximum(np.linalg.norm(across, axis=1, keepdims=True), 1e-9)
    return some, threshold * some + np.sqrt(max(0.0, 1 - threshold ** 2)) * across


def trees_needed(sample: np.ndarray, rows: int, threshold: float, seed: int = 0) -> int:
    """How many trees bring all but a share ``LOSS`` of pairs at ``threshold`` together in a leaf."""
    if rows <= LEAF_ROWS:
        return TREES
    one, other = made_pairs(sample, threshold, MADE_PAIRS, seed)
    trees = 0
    while trees < TREES or LOSS * MADE_PAIRS < len(one) and trees < 1000:  # leaf numbers have room for 1023
        if len(one):
            forest = Forest(sample, rows, trees + 1, seed=seed)
            apart = [set(a.tolist()).isdisjoint(b.tolist()) for a, b in zip(forest.leaves(one, trees), forest.leaves(other, trees))]
            one, other = one[apart], other[apart]
        trees += 1
    return trees


def _parts(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that can be reached from it."""
    low = np.arange(len(linked))
    while True:
        reach = np.where(linked, low[None, :], len(low)).min(1)
        new = np.minimum(low, reach)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _compare(leaf: int, first: int, second: int, table: pa.Table, threshold: float) -> pa.Table:
    vectors, ids = matrix(table["unit"]), table["rep"].to_numpy()
    copies, block = table["copies"].to_numpy(), table["block"].to_numpy()
    order = np.argsort(ids)
    vectors, ids, copies, block = vectors[order], ids[order], copies[order], block[order]
    linked = vectors @ vectors.T >= threshold
    np.fill_diagonal(linked, False)
    if first != second:
        linked &= block[:, None] != block[None, :]
    some = np.flatnonzero(linked.any(1))
    linked, ids, copies = linked[np.ix_(some, some)], ids[some], copies[some]
    parts = _parts(linked) if len(some) else some
    if len(some):
        # A pair counts in the first leaf that both share, and nowhere else.
        leaves = [x.as_py() for x in table["leaves"].take(order[some])]
        earlier = sorted({x for row in leaves for x in row if x < leaf})
        column = {x: i for i, x in enumerate(earlier)}
        member = np.zeros((len(some), len(earlier) or 1), np.float32)
        for i, row in enumerate(leaves):
            member[i, [column[x] for x in row if x < leaf]] = 1
        linked &= member @ member.T == 0
    return pa.table({"rep": pa.array(ids, pa.int64()), "links": pa.array(linked @ copies, pa.int64()),
                     "low": pa.array(ids[parts], pa.int64())})


def _found_links(classes: DataFrame, rows: int, threshold: float, seed: int) -> DataFrame:
    """Links among ``rows`` different vectors with equally many components: ``rep``, ``links`` and ``low`` by task."""
    picked = classes.select("embedding").orderBy(F.xxhash64(F.lit(seed), "rep")).limit(SAMPLE).toArrow()
    sample = unit_vectors(picked["embedding"])
    forest = Forest(sample, rows, trees_needed(sample, rows, threshold, seed), seed=seed)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unit = unit_vectors(batch.column("embedding"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("rep"), batch.column("copies"), pa.array(list(unit), pa.list_(pa.float64())),
                     pa.array(forest.leaves(unit), pa.list_(pa.int64()))], ["rep", "copies", "unit", "leaves"])

    placed = materialize(classes.select("rep", "copies", "embedding").mapInArrow(
        assign, "rep long, copies long, unit array<double>, leaves array<long>"))
    sizes = placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().filter("count > 1")
    sizes = sizes.select("leaf", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    members = (placed.withColumn("leaf", F.explode("leaves")).join(sizes, "leaf").withColumn("block", block)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other")))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        return _compare(*(k.as_py() for k in key), table, threshold)

    return materialize(members.select("leaf", "first", "second", "rep", "copies", "unit", "leaves", "block")
                        .groupBy("leaf", "first", "second").applyInArrow(compare, "rep long, links long, low long"))


def near_vectors(vectors: DataFrame, threshold: float = 0.95, seed: int = 0) -> DataFrame:
    """Per row of ``vectors``: how many others have a cosine of ``threshold`` or more, and their component.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. Returns ``vec_id``,
    ``n_links``, ``component_id`` (the smallest ``vec_id`` reachable over links) and
    ``kept`` (whether that is the row's own). Vectors that are null, zero or not
    finite link with nothing, and others only with vectors of as many components. Equal vectors are compared once and counted
    as often as they occur. An empty table gives an empty result.
    """
    keys = ["key_a", "key_b"]
    classes = materialize(usable(vectors).groupBy(*keys).agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")))
    # Vectors compare only with those of as many components; one alone has nothing to link with.
    found = vectors.sparkSession.createDataFrame([], "rep long, links long, low long")
    for size, rows in sorted(row_counts(classes).items()):
        if rows > 1:
            found = found.unionByName(_found_links(classes.filter(F.size("embedding") == size), rows, threshold, seed))
    groups = components(found.select(F.col("rep").alias("a"), F.col("low").alias("b")))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    result = (classes.select(*keys, "rep", "copies").join(links, "rep", "left")
              .join(groups.withColumnRenamed("node", "rep"), "rep", "left")
              .select(*keys, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "rep").alias("component_id")))
    return (with_keys(vectors).join(result, keys, "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))

"""A uniform shuffle into shards of exact sizes, with one exchange of the rows.

How many rows of each input partition go to each cell of each shard is drawn in
advance, as a uniform shuffle would have it (multivariate hypergeometric). A partition
then deals its rows to the cells in random order, the rows are exchanged, and each cell
is put in random order again, in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondolake.llm.batches import extended

# Rows that are put in order together, about.
CELL_ROWS = 1_000_000


def communication_matrix(partition_rows: list[int], cell_rows: list[int], random: np.random.Generator) -> np.ndarray:
    """Rows from each partition to each cell, drawn so that both totals are met exactly."""
    left, drawn = np.array(cell_rows, np.int64), []
    for rows in partition_rows:
        drawn.append(random.multivariate_hypergeometric(left, rows, method="marginals"))
        left = left - drawn[-1]
    return np.array(drawn).reshape(len(partition_rows), len(cell_rows))


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, a uniformly random place; shard sizes differ by one at most.

    All columns are kept, whatever they hold; columns named ``shard`` or ``slot`` are
    replaced. Slots run from 0 without gaps. Repeated rows each get a place. An empty table
    gives an empty result. ``rows`` must be a stored table or a plain selection of one, so that its partitions hold
    the same rows each time; a partition that differs from its count fails.
    """
    sizes = {row["part"]: row["count"] for row in rows.groupBy(F.spark_partition_id().alias("part")).count().collect()}
    total = sum(sizes.values())
    shard_rows = [total // shards + (i < total % shards) for i in range(shards)]
    cells = -(-max(shard_rows) // CELL_ROWS) or 1
    cell_rows = [n // cells + (i < n % cells) for n in shard_rows for i in range(cells)]
    first_slot = np.concatenate([np.cumsum([0, *cell_rows[i:i + cells]])[:-1] for i in range(0, len(cell_rows), cells)])
    parts = sorted(sizes)
    matrix = dict(zip(parts, communication_matrix([sizes[p] for p in parts], cell_rows, np.random.default_rng(seed))))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        random, left = np.random.default_rng([seed, part]), matrix.get(part, np.zeros(len(cell_rows), np.int64))
        for batch in batches:
            if batch.num_rows > left.sum():
                raise ValueError("a partition holds more rows than were counted; store the table first")
            taken = random.multivariate_hypergeometric(left, batch.num_rows, method="marginals")
            left = left - taken
            cell = random.permutation(np.repeat(np.arange(len(taken), dtype=np.int32), taken))
            yield (batch.append_column("_cell", pa.array(cell))
                   .append_column("_order", pa.array(random.integers(0, 1 << 62, batch.num_rows))))
        if left.any():
            raise ValueError("a partition holds fewer rows than were counted; store the table first")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = -1, 0
        for batch in batches:
            cell = batch.column("_cell").to_numpy()
            starts = np.flatnonzero(np.diff(cell, prepend=last - 1 if not len(cell) or cell[0] != last else last))
            place = np.arange(len(cell)) + seen
            for start, end in zip(starts, [*starts[1:], len(cell)]):
                place[start:end] = np.arange(end - start)
            if len(cell):
                last, seen = int(cell[-1]), int(place[-1]) + 1
            yield (batch.drop_columns(["_cell", "_order"]).append_column("shard", pa.array((cell // cells).astype(np.int32)))
                   .append_column("slot", pa.array(first_slot[cell] + place)))

    kept = rows.select(*[c for c in rows.columns if c not in ("shard", "slot")])
    dealt = kept.mapInArrow(deal, extended(kept.schema, "_cell int, _order long"))
    return (dealt.repartitionById(len(cell_rows), "_cell").sortWithinPartitions("_cell", "_order")
            .mapInArrow(number, extended(kept.schema, "shard int, slot long")))

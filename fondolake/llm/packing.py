"""Packing tokenized documents into sequences of a fixed length with little padding.

The length of a sequence bounds the number of distinct piece lengths, so the bin
packing problem is solved on counts by length, whatever the number of documents:

1. Dominance reduction: a longest piece gets its partner for good when that pair is
   at least as good as every other way to use the piece. This holds when the partner
   fills the sequence exactly, when the partner is the longest that fits and no two
   pieces fit together, and when nothing fits at all.
2. Best fit, longest pieces first, packs what the reduction left.

The result is a short list of sequence patterns with their numbers. Spark then
numbers the pieces of each length and looks up the place of each number.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fondolake.llm.batches import extended, slices
from fondolake.llm.token_ids import encoder, tokenizer_json
from fondolake.session import materialize

CAPACITY = 2048
# Pieces of one length are numbered in so many groups at once.
NUMBERING_GROUPS = 256

Pattern = tuple[tuple[int, int], ...]  # (length, how often) in a sequence, in order


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None,
                 with_ids: bool = False, known_words: int = 150_000) -> DataFrame:
    """Every document's token ids in pieces of at most ``capacity``, as one row per piece.

    Takes ``doc_id`` and ``text``; other columns are ignored. A null text counts as
    empty and gives one piece with the end id alone. Only documents over ``capacity``
    are cut; their first piece takes the remainder. Repeated rows give repeated pieces.
    ``ids`` is added on request; ``ids_crc32`` is the checksum of the ids as unsigned
    little-endian 32-bit integers. Each Python worker keeps the ids of up to ``known_words``
    words, at about 200 bytes each; more of them make it faster.
    """
    vocabulary = tokenizer_json(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            doc, piece, start, length, crc, kept = [], [], [], [], [], []
            doc_ids = batch.column(0).to_pylist()
            for doc_id, ids in zip(doc_ids, encoder(vocabulary, known_words).encode(batch.column(1).to_pylist())):
                first = len(ids) % capacity or capacity
                edges = [0, *range(first, len(ids) + 1, capacity)]
                for number, (a, b) in enumerate(zip(edges, edges[1:])):
                    part = ids[a:b].astype("<u4")
                    doc.append(doc_id), piece.append(number), start.append(a), length.append(b - a)
                    crc.append(zlib.crc32(part.tobytes()))
                    if with_ids:
                        kept.append(part.astype("i4"))
            columns = [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                       pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            if with_ids:
                columns.append(pa.array(kept, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names[:len(columns)])

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def _reduce(counts: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Takes out of ``counts`` the sequences that some best packing is sure to have."""
    fixed: list[tuple[Pattern, int]] = []
    lengths = sorted(counts)

    def take(length: int, n: int) -> None:
        counts[length] -= n
        if not counts[length]:
            del counts[length]
            lengths.remove(length)

    for longest in sorted(counts, reverse=True):
        while counts.get(longest):
            room = capacity - longest
            if not lengths or lengths[0] > room:
                fixed.append((((longest, 1),), counts[longest]))
                take(longest, counts[longest])
                continue
            partner = lengths[bisect.bisect_right(lengths, room) - 1]
            two_smallest = 2 * lengths[0] if counts[lengths[0]] > 1 else sum(lengths[:2])
            if partner != room and two_smallest <= room:
                break
            if partner == longest:
                n = counts[longest] // 2
                if not n:
                    break
                fixed.append((((longest, 2),), n))
                take(longest, 2 * n)
            else:
                n = min(counts[longest], counts[partner])
                fixed.append((((longest, 1), (partner, 1)), n))
                take(longest, n)
                take(partner, n)
    return fixed


def _best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Best fit, longest first, for all pieces of a length at a time."""
    open_by_room: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    rooms: list[int] = []

    def put(room: int, pattern: Pattern, n: int) -> None:
        if n and not open_by_room[room]:
            bisect.insort(rooms, room)
        if n:
            open_by_room[room].append((pattern, n))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                room, pattern, n = capacity, (), left
            else:
                room = rooms[at]
                pattern, n = open_by_room[room].pop()
                if not open_by_room[room]:
                    rooms.pop(at)
            each = min(room // length, left)
            used = min(n, left // each)
            left -= used * each
            put(room - each * length, (*pattern, (length, each)), used)
            if pattern:
                put(room, pattern, n - used)
    return [group for room in rooms for group in open_by_room[room]]


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[Pattern, int]]:
    """Sequence patterns and their numbers that hold exactly the pieces counted by length."""
    left = dict(counts)
    fixed = _reduce(left, capacity)
    return fixed + _best_fit(left, capacity)


def _places(plan: list[tuple[Pattern, int]]) -> np.ndarray:
    """Rows of (length, number of the first piece, first sequence, pieces in each sequence, offset), sorted."""
    rows, numbered, sequence = [], defaultdict(int), 0
    for pattern, n in plan:
        offset = 0
        for length, each in pattern:
            rows.append((length, numbered[length], sequence, each, offset))
            numbered[length] += n * each
            offset += length * each
        sequence += n
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the sequence that each goes to and its offset there.

    Takes ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and keeps all other
    columns. Each sequence is filled without gaps from offset 0. ``pieces`` is read
    twice, so it should be a stored table. Repeated rows are packed one by one; an
    empty table gives an empty result.
    """
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(NUMBERING_GROUPS))
    sizes = pieces.groupBy("length", group.alias("_group")).count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count")
    sizes = materialize(sizes.withColumn("_before", before))
    counts = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = _places(plan_sequences(counts, capacity))
    keys = (places[:, 0] << 44) + places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "_number"))
            _, first, sequence, each, offset = places[np.searchsorted(keys, (length << 44) + number, "right") - 1].T
            turn, slot = np.divmod(number - first, each)
            yield (batch.drop_columns(["_number"]).append_column("sequence_id", pa.array(sequence + turn))
                   .append_column("offset", pa.array(offset + slot * length)))

    order = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    numbered = (pieces.withColumn("_group", group)
                .withColumn("_rank", F.row_number().over(order).cast("long"))
                .join(sizes.select("length", "_group", "_before"), ["length", "_group"])
                .select(*pieces.columns, (F.col("_before") + F.col("_rank") - 1).alias("_number")))
    return numbered.mapInArrow(place, extended(pieces.schema, "sequence_id long, offset long"))

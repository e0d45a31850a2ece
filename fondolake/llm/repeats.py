"""Removes passages that an earlier document also holds, byte for byte.

Sorting the suffixes of all texts would bring equal passages together, but a collection
has as many suffixes as bytes. Two steps keep the sort small:

1. Only positions of a difference cover are looked at: 6 of every 31. Whatever the distance
   of two equal passages, one position in 31 is in the cover in both of them. The 20 bytes
   behind each position are compared across documents, one bucket of suffixes at a time.
2. Around positions that recur, the neighbouring bytes are cut out and dealt to buckets by
   the recurring 20 bytes. A bucket then sorts its strings, which all have the full length,
   so ties are settled within 80 bytes and no bucket needs the texts themselves.

Strings are compared by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondolake.llm.batches import slices

PERIOD = 31
COVER = np.array([0, 1, 3, 8, 12, 18])  # every difference modulo 31 occurs once
LENGTH = 50
SHARED = LENGTH - PERIOD + 1  # what two equal strings share from an aligned position on, at least
BEFORE, AROUND = PERIOD - 1, PERIOD - 1 + LENGTH
# Text whose suffixes form one bucket.
BUCKET_BYTES = 32 << 20
STRETCH = 1 << 21
# Documents of one batch from which a common code counts as recurring without a look at its bucket.
MANY = 8
FACTOR = 0x9E3779B97F4A7C15
LETTERS = np.random.default_rng(0).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOUND = "doc_id long, codes array<bigint>"
PLACES = "doc_id long, places array<int>, masks array<int>"


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(FACTOR, exponent, 1 << 64))


def fingerprints(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit fingerprint of every string of ``length`` bytes in ``data``, built up from halves."""
    part, size, whole, done = LETTERS[data], 1, None, 0
    while size <= length:
        if length & size:
            whole = part if whole is None else whole[:len(part) - done] * _power(size) + part[done:len(whole) + done]
            done += size
        part = part[:-size] * _power(size) + part[size:] if len(part) > size else part[:0]
        size *= 2
    whole = whole[:max(len(data) - length + 1, 0)]
    return (whole ^ (whole >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


class Texts:
    """The texts of an Arrow column of bytes, end to end."""

    def __init__(self, column: pa.Array):
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
        data = column.buffers()[2]
        self.data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
        self.start = offsets.astype(np.int64) - offsets[0]

    def samples(self, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document number, position and code of every cover position.

        A code names the bucket, the fingerprint of the bytes behind, and the place in the cover.
        """
        found = []
        for first in range(0, len(self.data), STRETCH):
            marks = fingerprints(self.data[first:first + STRETCH + SHARED - 1], SHARED)
            place = np.arange(first, first + len(marks))
            doc = np.searchsorted(self.start, place, "right") - 1
            member = np.searchsorted(COVER, (place - self.start[doc]) % PERIOD)
            take = ((COVER[np.minimum(member, len(COVER) - 1)] == (place - self.start[doc]) % PERIOD)
                    & (place + SHARED <= self.start[doc + 1]))
            mark = marks[take]
            bucket = ((mark >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            low = (mark & np.uint64((1 << 29) - 1)) << np.uint64(3) | member[take].astype(np.uint64)
            found.append((doc[take], place[take], (bucket << np.uint64(32) | low).astype(np.int64)))
        return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 3


def _lists(values: np.ndarray, starts: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), pa.array(values, kind))


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where a run of equal keys starts."""
    if not len(keys[0]):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], np.any([k[1:] != k[:-1] for k in keys], axis=0)]))


def _sample(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Codes for the buckets. Of a code that many documents of a batch share, only one goes to its bucket."""
    for batch in slices(batches, 2000):
        ids, texts = batch["doc_id"].to_numpy(), Texts(batch["text"])
        doc, _, code = texts.samples(buckets)
        doc = ids[doc]
        order = np.lexsort((doc, code))
        doc, code = doc[order], code[order]
        once = _runs(code, doc)
        doc, code = doc[once], code[once]
        groups = _runs(code)
        size = np.diff(np.append(groups, len(code)))
        shared = np.repeat(size > MANY, size)
        sent = ~shared
        sent[groups] = True
        for known in (False, True):
            pick = np.flatnonzero(shared if known else sent)
            of, what = doc[pick], code[pick]
            bucket = what >> 32
            order = np.lexsort((of, bucket))
            of, what, bucket = of[order], what[order], bucket[order]
            rows, owners = _runs(bucket), _runs(bucket, of)
            home = bucket[rows].astype(np.int32)
            yield pa.record_batch({
                "to": (home + int(ids[0])) % buckets if known else home, "bucket": home,
                "known": np.full(len(rows), known),
                "ids": _lists(of[owners], np.searchsorted(owners, rows), pa.int64()),
                "counts": _lists(np.diff(np.append(owners, len(of))), np.searchsorted(owners, rows), pa.int32()),
                "codes": _lists((what & 0xFFFFFFFF).astype(np.uint32).view(np.int32), rows, pa.int32()),
            }, schema=pa.schema([("to", pa.int32()), ("bucket", pa.int32()), ("known", pa.bool_()),
                                 ("ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())),
                                 ("codes", pa.list_(pa.int32()))]))


def _flat(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _recurring(table: pa.Table) -> pa.Table:
    """The codes of one bucket that several documents hold, by document."""
    sizes = np.array([len(codes) for codes in table["codes"]])
    doc = np.repeat(_flat(table, "ids"), _flat(table, "counts"))
    code = np.repeat(table["bucket"].to_numpy().astype(np.int64), sizes) << 32 | _flat(table, "codes").view(np.uint32)
    known = np.repeat(table["known"].to_numpy(), sizes)
    order = np.flatnonzero(~known)
    order = order[np.lexsort((doc[order], code[order] >> 3))]
    text, place, of = code[order] >> 3, code[order] & 7, doc[order]
    groups = _runs(text)
    if len(groups):
        size = np.diff(np.append(groups, len(of)))
        several = np.minimum.reduceat(of, groups) < np.maximum.reduceat(of, groups)
        # Where all stand at the same place of the cover, one place is enough.
        mixed = np.minimum.reduceat(place, groups) < np.maximum.reduceat(place, groups)
        known[order] = np.repeat(several & (mixed | (place[groups] == 0)), size)
    doc, code = doc[known], code[known]
    order = np.argsort(doc, kind="stable")
    doc, code = doc[order], code[order]
    rows = _runs(doc)
    return pa.table({"doc_id": doc[rows], "codes": _lists(code, rows, pa.int64())})


AROUND_SCHEMA = pa.schema([("to", pa.int32()), ("known", pa.bool_()), ("ids", pa.list_(pa.int64())),
                           ("places", pa.list_(pa.int32())), ("masks", pa.list_(pa.int32())),
                           ("around", pa.binary())])


def _masks(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Bit k: the string that starts k bytes before the position lies within the document."""
    bits = np.arange(PERIOD)
    return (((before[:, None] >= bits) & (after[:, None] >= LENGTH - bits)) << bits).sum(axis=1)


def _cut(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The bytes around recurring positions. Of equal ones in a batch, only the first document's go to a bucket."""
    for batch in slices(batches, 2000):
        batch = batch.filter(pc.greater(pc.list_value_length(batch["codes"]), 0))
        ids, texts = batch["doc_id"].to_numpy(), Texts(batch["text"])
        doc, place, code = texts.samples(buckets)
        wanted = batch["codes"]
        bounds = np.searchsorted(doc, np.arange(len(ids) + 1))
        take = np.concatenate([a + np.flatnonzero(np.isin(code[a:b], w.values.to_numpy())) for a, b, w
                               in zip(bounds, bounds[1:], wanted)] or [np.zeros(0, np.int64)]).astype(np.int64)
        doc, place, code = doc[take], place[take], code[take]
        before = np.minimum(place - texts.start[doc], BEFORE)
        after = np.minimum(texts.start[doc + 1] - place, LENGTH)
        offset = np.arange(-BEFORE, LENGTH)
        inside = (offset >= -before[:, None]) & (offset < after[:, None])
        around = np.where(inside, texts.data[np.where(inside, place[:, None] + offset, 0)], 0).astype(np.uint8)
        mask, at, of = _masks(before, after), place - texts.start[doc], ids[doc]
        mark = np.zeros(len(around), np.uint64)
        for column in around.T:
            mark = mark * np.uint64(FACTOR) + LETTERS[column]
        order = np.lexsort((of, mask, mark))
        groups = _runs(mark[order], mask[order])
        first = np.repeat(of[order][groups], np.diff(np.append(groups, len(order))))
        known = np.empty(len(order), bool)
        known[order] = of[order] > first
        to = np.where(known, of % buckets, code >> 32)
        order = np.lexsort((code, to, known))  # equal codes side by side, which packs well
        rows = _runs(to[order], known[order])
        for row in np.split(order, rows[1:]) if len(order) else []:
            yield pa.record_batch([[int(to[row[0]])], [bool(known[row[0]])], [of[row]], [at[row]], [mask[row]],
                                   [b"" if known[row[0]] else pa.compress(around[row].tobytes(), "zstd", asbytes=True)]],
                                  schema=AROUND_SCHEMA)


def _earlier(table: pa.Table) -> pa.Table:
    """For each position of one bucket, which of the strings around it an earlier document holds."""
    known = np.repeat(table["known"].to_numpy(), [len(ids) for ids in table["ids"]])
    doc, place, mask = _flat(table, "ids"), _flat(table, "places"), _flat(table, "masks").astype(np.int64)
    packed = [(text, AROUND * len(ids)) for text, ids in zip(table["around"].to_pylist(), table["ids"]) if text]
    around = np.frombuffer(b"".join(pa.decompress(text, size, "zstd", asbytes=True) for text, size in packed),
                           np.uint8).reshape(-1, AROUND)
    here = np.flatnonzero(~known)
    of, valid, held = doc[here], mask[here], np.zeros(len(here), np.int64)
    mark = np.zeros(len(here), np.uint64)
    for column in range(BEFORE, AROUND):
        mark = mark * np.uint64(FACTOR) + LETTERS[around[:, column]]
    back, top = np.uint64(pow(FACTOR, -1, 1 << 64)), _power(LENGTH - 1)
    for bit in range(PERIOD):
        if bit:  # one byte further to the left
            mark = (mark - LETTERS[around[:, AROUND - bit]]) * back + LETTERS[around[:, BEFORE - bit]] * top
        rows = np.flatnonzero(valid >> bit & 1)
        rows = rows[np.lexsort((of[rows], mark[rows]))]
        groups = _runs(mark[rows])
        first = np.repeat(of[rows][groups], np.diff(np.append(groups, len(rows))))
        held[rows] |= (of[rows] > first).astype(np.int64) << bit
    mask[here] = held
    order = np.argsort(doc, kind="stable")
    order = order[mask[order] > 0]
    rows = _runs(doc[order])
    return pa.table({"doc_id": doc[order][rows], "places": _lists(place[order], rows, pa.int32()),
                     "masks": _lists(mask[order].astype(np.int32), rows, pa.int32())})


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))
    for batch in slices(batches, 2000):
        texts = Texts(batch["text"])
        edge = np.zeros(len(texts.data) + 1, np.int32)
        place = batch["places"].flatten().to_numpy().astype(np.int64)
        place += np.repeat(texts.start[:-1], batch["places"].value_lengths().to_numpy())
        mask = batch["masks"].flatten().to_numpy()
        for bit in range(PERIOD):
            start = place[mask >> bit & 1 == 1] - bit
            np.add.at(edge, start, 1)
            np.add.at(edge, start + LENGTH, -1)
        gone = np.cumsum(edge[:-1]) > 0
        kept, spans = [], []
        for a, b in zip(texts.start, texts.start[1:]):
            turn = np.flatnonzero(np.diff(gone[a:b].view(np.int8), prepend=0, append=0))
            spans.append([{"start": s, "length": e - s} for s, e in zip(turn[::2], turn[1::2])])
            kept.append(texts.data[a:b][~gone[a:b]].tobytes())
        yield pa.record_batch([batch["doc_id"], pa.array(spans, spans_type), pa.array(kept, pa.binary())],
                              names=["doc_id", "spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``spans`` removed from its text, and the bytes ``kept``.

    A byte goes if a string of 50 bytes around it also stands in a document of smaller ``doc_id``.
    A null text counts as empty. Documents without an id keep their text and take nothing from
    others; rows of the same id don't take from each other. Other columns are left out. An empty
    table gives an empty result. Texts are cut and compared whole, however long.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = max(-(-size // BUCKET_BYTES), 2 * docs.sparkSession.sparkContext.defaultParallelism)
    with_id = docs.filter("doc_id is not null")
    codes = (with_id.mapInArrow(lambda b: _sample(b, buckets), "to int, bucket int, known boolean, ids array<bigint>, "
                                "counts array<int>, codes array<int>")
             .groupBy("to").applyInArrow(_recurring, FOUND)
             .groupBy("doc_id").agg(F.flatten(F.collect_list("codes")).alias("codes")))
    # Both joins keep all documents, so Spark deals the texts out once for the two.
    places = (docs.join(codes.hint("shuffle_hash"), "doc_id", "left")
              .select("doc_id", "text", F.coalesce("codes", F.array().cast("array<bigint>")).alias("codes"))
              .mapInArrow(lambda b: _cut(b, buckets), "to int, known boolean, ids array<bigint>, places array<int>, "
                          "masks array<int>, around binary")
              .groupBy("to").applyInArrow(_earlier, PLACES)
              .groupBy("doc_id").agg(F.flatten(F.collect_list("places")).alias("places"),
                                     F.flatten(F.collect_list("masks")).alias("masks")))
    none = F.array().cast("array<int>")
    return (docs.join(places.hint("shuffle_hash"), "doc_id", "left")
            .select("doc_id", "text", F.coalesce("places", none).alias("places"), F.coalesce("masks", none).alias("masks"))
            .mapInArrow(_strip, "doc_id long, spans array<struct<start: int, length: int>>, kept binary"))

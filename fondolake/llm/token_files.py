"""Token ids on disk: frequency ranks in a byte-aligned code with separate control bytes.

A token is stored as its rank by frequency over the whole collection, in one to four
bytes, so the 256 commonest take one byte each. The lengths of four values stand in
one control byte, apart from the data bytes, and numpy decodes a document with a
table lookup on its control bytes.

A token store is a folder with three Parquet datasets:

- ``tokens``: one row per document in ascending ``doc_id`` order over the files, with
  ``file_no``, ``start_in_file``, ``n_tokens``, ``control`` and ``data``;
- ``ranks``: the token id of every rank;
- ``files``: how many ids precede each file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondolake.llm.batches import slices
from fondolake.llm.token_ids import encoder, tokenizer_json
from fondolake.session import scratch_dir

# The four byte lengths that each control byte states, and their sum.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
POWERS = np.array([1, 4, 16, 64], np.uint8)


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit values."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[:len(ranks)] = extra
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return (padded.reshape(-1, 4) * POWERS).sum(1, dtype=np.uint8).tobytes(), data.tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values that :func:`encode_ranks` wrote."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    at = np.cumsum(lengths) - lengths
    stored = np.frombuffer(data + b"\0\0\0", np.uint8)
    values = stored[at].astype("<u4")
    for byte in range(1, int(lengths.max(initial=1))):
        values |= np.where(lengths > byte, stored[at + byte], 0).astype("<u4") << np.uint32(8 * byte)
    return values


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Encodes the whole text of every row of ``docs`` and writes a token store to ``path``.

    Takes ``doc_id`` and ``text``. A null text counts as empty; every document ends
    with the end id. Rows with equal ids are kept, next to each other, and null ids
    come first. An empty table gives a store without documents.
    """
    spark = docs.sparkSession
    vocabulary = tokenizer_json(tokenizer)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = encoder(vocabulary).encode(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x.tobytes() for x in ids], pa.binary()),
                 pa.array([len(x) for x in ids], pa.int64())], ["doc_id", "ids", "n_tokens"])

    staged = scratch_dir(spark, "token-ids")
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .mapInArrow(tokenize, "doc_id long, ids binary, n_tokens long")
     .write.option("compression", "zstd").parquet(staged))
    tokens = spark.read.schema("doc_id long, ids binary, n_tokens long").parquet(staged)

    def as_ids(ids: bytes, n: int) -> np.ndarray:
        return np.frombuffer(ids, f"<u{len(ids) // n}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in slices(batches):
            for ids, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen = np.bincount(as_ids(ids, n), minlength=len(total))
                seen[:len(total)] += total
                total = seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token_id", "n"])

    # One row per token of the vocabulary at most, whatever the number of documents.
    counts = (tokens.select("ids", "n_tokens").mapInArrow(count, "token_id long, n long")
              .groupBy("token_id").agg(F.sum("n").alias("n")).toPandas()
              .sort_values(["n", "token_id"], ascending=[False, True]))
    order = counts["token_id"].to_numpy(np.int64)
    rank_of = np.zeros(int(order.max(initial=0)) + 1, "<u4")
    rank_of[order] = np.arange(len(order))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in slices(batches):
            lengths = batch.column("n_tokens").to_numpy()
            coded = [encode_ranks(rank_of[as_ids(ids, n)]) for ids, n in zip(batch.column("ids").to_pylist(), lengths)]
            ends = start + np.cumsum(lengths)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("file_no"), pa.array(ends - lengths), batch.column("n_tokens"),
                 pa.array([c for c, _ in coded], pa.binary()), pa.array([d for _, d in coded], pa.binary())],
                ["doc_id", "file_no", "start_in_file", "n_tokens", "control", "data"])
            start = int(ends[-1])

    (tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
     .withColumn("file_no", F.spark_partition_id())
     .mapInArrow(write, TOKENS).write.option("compression", "zstd").parquet(f"{path}/tokens"))
    ranks = [(rank, int(token)) for rank, token in enumerate(order)]
    spark.createDataFrame(ranks, "rank long, token_id long").coalesce(1).write.parquet(f"{path}/ranks")
    totals = (spark.read.schema(TOKENS).parquet(f"{path}/tokens").groupBy("file_no")
              .agg(F.sum("n_tokens").alias("n")).orderBy("file_no").collect())
    before = np.cumsum([0, *(row["n"] for row in totals)]).tolist()
    (spark.createDataFrame([(row["file_no"], first) for row, first in zip(totals, before)], "file_no int, start long")
     .coalesce(1).write.parquet(f"{path}/files"))


TOKENS = "doc_id long, file_no int, start_in_file long, n_tokens long, control binary, data binary"


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of a token store: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, on request, ``ids``.

    ``start`` counts the ids of all documents before this one, and ``ids_crc32`` is the
    checksum of the decoded ids as unsigned little-endian 32-bit integers.
    """
    ranks = spark.read.schema("rank long, token_id long").parquet(f"{path}/ranks").toPandas()
    files = spark.read.schema("file_no int, start long").parquet(f"{path}/files").collect()
    token_of = ranks.sort_values("rank")["token_id"].to_numpy("<u4")
    start_of = np.zeros(max((row["file_no"] for row in files), default=0) + 1, np.int64)
    for row in files:
        start_of[row["file_no"]] = row["start"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_tokens = batch.column("n_tokens").to_pylist()
            ids = [token_of[decode_ranks(*coded)] for coded in
                   zip(batch.column("control").to_pylist(), batch.column("data").to_pylist(), n_tokens)]
            start = start_of[batch.column("file_no").to_numpy()] + batch.column("start_in_file").to_numpy()
            columns = [batch.column("doc_id"), pa.array(start), batch.column("n_tokens"),
                       pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64())]
            if with_ids:
                columns.append(pa.array([x.astype("i4") for x in ids], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:len(columns)])

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return spark.read.schema(TOKENS).parquet(f"{path}/tokens").mapInArrow(decode, schema)

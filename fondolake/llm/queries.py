"""Jobs over the ``documents``, ``pages``, ``labels`` and ``embeddings`` tables of a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondolake.llm import near_texts as texts
from fondolake.llm import near_vectors as vectors
from fondolake.llm import packing, token_files
from fondolake.llm.language import learn_languages, predict_languages
from fondolake.llm.main_text import extract_main_text
from fondolake.llm.nearest import nearest
from fondolake.llm.pieces import encode_pieces, letter_pieces, piece_file, read_vocabulary
from fondolake.llm.quality import learn_quality, score_quality
from fondolake.llm.repeats import remove_repeats
from fondolake.llm.sharding import shuffle_into_shards
from fondolake.llm.token_ids import KNOWN_WORDS
from fondolake.session import materialize, scratch_dir
from fondolake.sources.tables import read_table


def near_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Links of cosine 0.95 or more among all embeddings, as a count and a group for each."""
    return vectors.near_vectors(read_table(spark, base, "embeddings"), threshold=0.95)


def token_store(spark: SparkSession, base: str) -> DataFrame:
    """Every document's token ids, written as a token store and read back as position, number and checksum."""
    path = scratch_dir(spark, "token-store")
    token_files.write_token_files(read_table(spark, base, "documents"), path)
    return token_files.read_token_files(spark, path, with_ids=False)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 2048 tokens."""
    return packing.pack(materialize(packing.token_pieces(
        read_table(spark, base, "documents"), known_words=KNOWN_WORDS)))


def near_texts(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose sets of word pairs overlap by 0.8 or more."""
    return texts.near_texts(read_table(spark, base, "documents"), words=2, percent=80)


def _fold(folds: int):
    """The cross-validation fold of a document, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every stored web page."""
    return extract_main_text(read_table(spark, base, "pages"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's predicted language; fold 2 of 4 is never learned from."""
    docs = read_table(spark, base, "documents")
    model = learn_languages(docs.filter(_fold(4) != 2), letter_pieces())
    return predict_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Every document's quality score; fold 0 of 5 is never learned from."""
    docs = read_table(spark, base, "documents")
    model = learn_quality(docs, read_table(spark, base, "labels").filter(_fold(5) != 0))
    return score_quality(docs.select("doc_id", "text"), model, threshold=0.3).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def shuffled_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, uniformly shuffled, with a digest of each text."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(docs, shards=24).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest embeddings by inner product for every embedding whose id is divisible by 20."""
    table = read_table(spark, base, "embeddings")
    return nearest(table, table.filter(F.col("vec_id") % 20 == 0), k=20)


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Every document's SentencePiece ids."""
    return encode_pieces(read_table(spark, base, "documents"), read_vocabulary(piece_file()))


def passages_removed(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes or more that an earlier one holds."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return remove_repeats(read_table(spark, base, "documents")).select(
        "doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

"""Prepares a document collection for language-model training, stage by stage.

Each stage takes the documents that the one before it kept. Its result is stored in the
shared checkpoint folder and read again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondolake.llm.language import learn_languages, predict_languages
from fondolake.llm.near_texts import near_texts
from fondolake.llm.packing import pack, token_pieces
from fondolake.llm.pieces import letter_pieces
from fondolake.llm.quality import learn_quality, score_quality
from fondolake.session import materialize
from fondolake.sources.tables import read_table


def _scored(docs: DataFrame, score: Callable[[DataFrame], DataFrame], accepted: str) -> DataFrame:
    """The accepted documents with their own columns, also those named like the scorer's."""
    aside = {name: f"_own_{name}" for name in docs.columns if name != "text"}
    found = score(docs.withColumnsRenamed(aside)).filter(accepted)
    return found.select(*(F.col(aside.get(name, name)).alias(name) for name in docs.columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the ``labels`` table."""
    model = learn_quality(docs, read_table(spark, sf_dir, "labels"))
    return _scored(docs, lambda rows: score_quality(rows, model), "predicted = 1")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a language: those whose text has no letter go."""
    model = learn_languages(docs, letter_pieces())
    return _scored(docs, lambda rows: predict_languages(rows, model), "lang_pred <> 'und'")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: five-word shingles, Jaccard similarity 0.8.

    Rows are told apart by a number of their own, so null and repeated ids lose nothing and
    of a repeated row one stays. Texts without a word stay.
    """
    numbered = materialize(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = near_texts(numbered.select(F.col("_row").alias("doc_id"), "text"), words=5, percent=80)
    return (numbered.join(groups.filter("kept").select(F.col("doc_id").alias("_row")), "_row", "left_semi")
            .select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces with their places in training sequences of 2048 tokens."""
    return pack(materialize(token_pieces(docs)))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

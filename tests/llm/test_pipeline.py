"""The corpus pipeline over a whole table."""

from __future__ import annotations

import corpus_pipeline
from fondolake.session import materialize
from fondolake.sources.tables import read_table


def test_stages_keep_good_documents_once(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality classifier", "language identification", "near-duplicate removal", "sequence packing"]
    packed = corpus_pipeline.run(spark, sf001).select("doc_id").distinct()
    labels = read_table(spark, sf001, "labels").join(packed, "doc_id", "left_semi")
    assert labels.filter("quality = 0").count() <= 2
    assert packed.join(docs, "doc_id", "left_anti").count() == 0
    texts = packed.join(docs, "doc_id")
    assert texts.select("text").distinct().count() == texts.count() > 0.5 * docs.count()


# Made up for the test.
PROSE = [
    "Heat the oven, rub the butter into the flour and knead the dough until it no longer sticks to your hands.",
    "Paracetamol eases mild pain and lowers a fever; adults must not take more than four grams in one day.",
    "The visitors scored twice before half-time, but a late penalty gave the home side a deserved draw.",
    "Pele las patatas, córtelas en láminas finas y fríalas a fuego lento con la cebolla antes de batir los huevos.",
    "El ayuntamiento aprobó ayer las obras del nuevo puente, que unirá los dos barrios a partir de primavera.",
]


def test_language_stage_keeps_ordinary_prose(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    more = spark.createDataFrame([(-1 - i, text, None, "prose", len(text)) for i, text in enumerate([*PROSE, "²½ 1234", "", None] )
                                  if text is not None] + [(-99, None, None, None, None)], docs.schema)
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(more), sf001).filter("doc_id < 0")
    assert sorted(r.doc_id for r in kept.collect()) == [-5, -4, -3, -2, -1]


def test_stages_on_odd_rows(spark, sf001):
    schema = "doc_id long, text string, lang string, source string, n_chars long, score string, predicted string, lang_pred string"
    text = PROSE[0] + " " + PROSE[1]
    rows = [(1, text, "en", "a", 1, "own", "own", "own"), (1, text, "en", "a", 1, "own", "own", "own"),
            (None, text + " Again.", None, None, None, "own", "own", "own"), (None, PROSE[4], None, None, None, "own", "own", "own"),
            (5, "", "en", None, None, "own", "own", "own"), (6, None, None, None, None, "own", "own", "own")]
    docs = materialize(spark.createDataFrame(rows, schema))
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns
        assert {(r.score, r.predicted, r.lang_pred) for r in kept.collect()} <= {("own", "own", "own")}
        assert stage(spark, docs.limit(0), sf001).count() == 0
    alone = corpus_pipeline.keep_one_of_each(spark, docs, sf001).collect()
    assert len(alone) == 4 and sum(r.text is not None and r.text.startswith(text) for r in alone) == 1
    assert corpus_pipeline.pack_sequences(spark, docs, sf001).count() == len(rows)
